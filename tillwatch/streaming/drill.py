"""Fault injection to verify, on real storage, that the scoring job recovers at its two worst failure points."""

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.values import fill_null
from tillwatch.session import run_concurrently
from tillwatch.streaming.scoring import ScoringJob, count_rows_by_key


class InjectedFailure(RuntimeError):
    """Raised deliberately by the recovery drill to simulate a crash."""


class RecoveryDrill(ScoringJob):
    """A scoring job that injects two crashes and restarts from its checkpoint after each.

    The first crash occurs between writing a batch's transactions and updating its profiles. The second occurs
    after the store commit but before Spark checkpoints the batch, so Spark replays an already committed batch.
    """

    crashes: tuple[str, ...] = ()

    def perform(
        self,
        write_transactions: Callable[[], None],
        *update_profiles: Callable[[], None],
    ) -> None:
        write_transactions()
        self._crash_once("between writes")
        run_concurrently(self.spark, *update_profiles)

    def handle(self, df: DataFrame, trigger_id: int) -> None:
        super().handle(df, trigger_id)
        self._crash_once("after commit")

    def run(
        self,
        stream_df: DataFrame,
        every: str | None = None,
        stop_after: float | None = None,
    ) -> StreamingQuery:
        previous_crashes = self.crashes
        try:
            return super().run(stream_df, every, stop_after)
        except StreamingQueryException:
            if self.crashes == previous_crashes:
                raise
            return self.run(stream_df, every, stop_after)

    def _crash_once(self, failure_point: str) -> None:
        if failure_point not in self.crashes:
            self.crashes += (failure_point,)
            raise InjectedFailure(f"recovery drill: planned crash {failure_point}")


def reconcile_merchant_counts(job: ScoringJob) -> DataFrame:
    """Return each merchant's transaction and alert row counts alongside the ``txn_count`` in its profile."""
    store = job.tables()
    tables = {"transaction_rows": "transactions", "alert_rows": "alerts"}
    sources = {
        name: store.read(table, {"merchant_id": "string"})
        for name, table in tables.items()
    }
    return (
        count_rows_by_key("merchant_id", **sources)
        .join(job.profiles("merchant_profiles", store), "merchant_id", "full")
        .select(
            "merchant_id",
            *(fill_null(name, 0).alias(name) for name in sources),
            "txn_count",
        )
    )
