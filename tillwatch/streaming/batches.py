"""Base classes for transaction scoring jobs, which need all rows of each feed batch."""

from abc import abstractmethod
from bisect import bisect_right

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.config import Rules
from tillwatch.operators.dedup import is_complete, get_top_n_per_key
from tillwatch.operators.ingest import get_quarantined_rows
from tillwatch.schemas import ALERT_SCHEMA, EVENT_SCHEMA
from tillwatch.session import run_concurrently
from tillwatch.sources.scratch import cached, materialize_keys, materialize
from tillwatch.sources.store import Store
from tillwatch.streaming.arrivals import deduplicate_stream
from tillwatch.streaming.job import StreamJob

# Target transactions per partition for a trigger's new batches. A late row forces a scan of its partition.
PARTITION_ROWS = 5_000_000
# Reopened partitions are rewritten if their row count is at most this or the trigger's, whichever is larger.
REWRITE_ROWS = 10_000

# Fewer rows do not justify a separate task. A trigger that fits in one task aggregates without a shuffle.
_ROWS_PER_TASK = 5_000
# A trigger writes few partitions, so no shuffle is needed to produce reasonably sized files.
_ROWS_PER_WRITER = 50_000
_METADATA_COLUMNS = ("is_new", "displaces", "low_batch", "high_batch", "last_message")
_GROUP_KEYS = ["user_id", "batch_id"]


class RescoringScope:
    """The batches one trigger must score: those with new (``fresh``) transactions, including their stored rows.

    Scored tables are range-partitioned by batch, and each partition is identified by its first batch ID. New batches
    go to new partitions. The latest batch gets its own, because the next trigger may add to it. Older partitions
    are reopened only if they gain or lose a row.

    Always rewriting reopened partitions would reprocess the full history whenever files arrive out of order. Large
    ones are instead amended with the new rows and the stored rows whose scores they can affect. A score depends on
    other rows only through the user's count in the batch, and is constant for counts above ``saturation_count``.

    Attributes:
        summary: the trigger's aggregates, including those from :meth:`BatchScoringJob.figures`.
        stored: the stored transactions to rescore and rewrite; ``None`` if no partition is reopened.
        displaced: the stored transactions superseded by a duplicate with a lower ``message_id``, or ``None``.
        history: all stored transactions that are not superseded; set only when ``displaced`` is.
    """

    def __init__(
        self,
        store: Store,
        new_df: DataFrame,
        summary: Row,
        superseded_ids_df: DataFrame,
        saturation_count: int,
    ):
        self.store = store
        self.fresh = new_df
        self.summary = summary
        self.stored = self.displaced = self.history = self._winners = self._settled = (
            self._withdrawn
        ) = None
        self._added: dict[str, DataFrame] = {}
        starts = sorted(store.partitions("transactions"))
        reopened = {
            starts[index - 1]
            for batch_id in summary.old_batches
            if (index := bisect_right(starts, batch_id))
        }
        if summary.low_batch is not None:
            first_index = max(bisect_right(starts, summary.low_batch) - 1, 0)
            reopened.update(
                starts[first_index : bisect_right(starts, summary.high_batch)]
            )
        self._reopened = reopened
        self._before = store.snapshot()
        if reopened and summary.low_batch is not None:
            self._winners = materialize_keys(superseded_ids_df)
            self.displaced = materialize(
                store.read("transactions", only=reopened, among=self._winners)
            )
            self.history = self._staying()
        self._writers = summary.transactions // _ROWS_PER_WRITER + 1
        if reopened and store.rows_written("transactions", reopened) > max(
            summary.transactions, REWRITE_ROWS
        ):
            self._choose_amendments(saturation_count)
        elif reopened:
            self.stored = self._staying(reopened)

        self._partitions = reopened | set(
            sorted(b for b in summary.old_batches if not bisect_right(starts, b))[:1]
        )
        if summary.first_batch is not None:
            num_ranges = summary.transactions // PARTITION_ROWS + 1
            span = summary.last_batch - summary.first_batch
            self._partitions.update(
                summary.first_batch + span * i // num_ranges
                for i in range(num_ranges + 1)
            )
            store.notes["last_batch"] = summary.last_batch

    def whole(self, df: DataFrame) -> DataFrame:
        """Union a projection of the new transactions with the stored transactions that affect their scores."""
        for stored_df in (self.stored, self._settled):
            df = df if stored_df is None else df.union(stored_df.select(*df.columns))
        return df

    def beside(self, key: str) -> DataFrame | None:
        """Return a superset of the retained stored transactions that share ``key`` and batch with a new one."""
        if self._withdrawn is None:
            return self.stored
        return self._staying(
            self._reopened,
            materialize_keys(self.fresh.select(key, "batch_id").distinct()),
        )

    def write(self, name: str, rows: DataFrame) -> None:
        """Replace a table's rows for the ``fresh`` and ``stored`` transactions with ``rows``."""
        starts_sql = ", ".join(f"{start}L" for start in self._partitions)
        partition = F.expr(
            f"array_max(filter(array({starts_sql}), start -> start <= batch_id))"
        )
        rows = self.store.versioned(rows)
        if self._withdrawn is None:
            self.store.overwrite(name, rows, partition, self._partitions, self._writers)
        else:
            changed_df = rows.join(
                self._settled_ids, "transaction_id", "left_anti"
            ).select(*rows.columns)
            self._added[name] = self.store.amend(
                name, changed_df, partition, self._withdrawn, self._writers
            )

    def written(self, name: str) -> DataFrame:
        """Return the rows that :meth:`write` wrote to a table."""
        return (
            self._added[name]
            if name in self._added
            else self.store.read(name, only=self._partitions)
        )

    def _staying(
        self, only: set[int] | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        stored_df = self._before.read("transactions", only=only, among=among)
        return (
            stored_df
            if self._winners is None
            else stored_df.join(self._winners, "transaction_id", "left_anti")
        )

    def _choose_amendments(self, saturation_count: int) -> None:
        """Select the stored rows to rescore and the keys to tombstone.

        A group that retains more than ``saturation_count`` rows is settled: new rows cannot change its stored scores.
        Using ``saturation_count + 1`` of its rows gives its new rows the same scores as using the whole group.
        """

        def union_superseded(rows: DataFrame, *columns: str) -> DataFrame:
            rows = rows.select(*columns)
            return (
                rows
                if self.displaced is None
                else rows.union(self.displaced.select(*columns))
            )

        groups_df = materialize_keys(
            union_superseded(self.fresh, *_GROUP_KEYS).distinct()
        )
        peers_df = get_top_n_per_key(
            self._staying(self._reopened, groups_df),
            _GROUP_KEYS,
            ["message_id"],
            saturation_count + 1,
        )
        is_settled = (
            F.max("position").over(Window.partitionBy(*_GROUP_KEYS)) > saturation_count
        )
        peers_df = materialize(
            peers_df.withColumn("settled", is_settled).drop("position")
        )
        self.stored, self._settled = peers_df.filter("NOT settled").drop(
            "settled"
        ), peers_df.filter("settled")
        self._settled_ids = materialize_keys(self._settled.select("transaction_id"))
        self._withdrawn = union_superseded(
            self.stored, "transaction_id", "merchant_id", *_GROUP_KEYS
        )


class BatchScoringJob(StreamJob):
    """Writes incomplete events to ``quarantine`` and scores deduplicated transactions by batch.

    The rapid rule and the profile updates are defined per ``batch_id``, but a trigger may end in the middle of a
    batch, and a late row may belong to any batch. Buffering batches would delay every alert, so they are scored
    immediately and rescored from the stored transactions whenever they change.

    Deduplication keeps the row with the lowest ``message_id``, even if it arrives later. IDs in a multi-partition
    topic do not increase monotonically; for such topics, ``by_trigger`` keeps the row from the earliest trigger.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        progress: str | None = None,
        rules: Rules = Rules(),
        by_trigger: bool = False,
    ):
        super().__init__(spark, output, progress)
        self.rules = rules
        self.by_trigger = by_trigger

    @abstractmethod
    def score(self, scope: RescoringScope) -> None:
        """Score and write the batches in ``scope``. The ``transactions`` table must retain all event columns."""

    @property
    def telling_count(self) -> int:
        """The transaction count per user and batch above which further transactions no longer affect a score."""
        return self.rules.rapid_count

    def figures(self, store: Store, is_new_txn: Column) -> dict[str, Column]:
        """Return any extra aggregates that :meth:`score` needs over the events matching ``is_new_txn``."""
        return {}

    def plan(self, stream_df: DataFrame) -> DataFrame:
        keys = F.when(is_complete(), F.col("transaction_id")), F.when(
            ~is_complete(), F.col("message_id")
        )
        bounds = {
            "low_batch": F.min("batch_id"),
            "high_batch": F.max("batch_id"),
            "last_message": F.max("message_id"),
        }
        return deduplicate_stream(
            stream_df, keys, "message_id", self.by_trigger, **bounds
        )

    def write(self, rows: DataFrame, store: Store) -> None:
        with cached(rows) as deduped_df:
            summary = self._summarize(deduped_df, store)
            num_tasks = (summary.transactions + summary.invalid) // _ROWS_PER_TASK + 1
            events_df = (
                deduped_df.filter("is_new").drop(*_METADATA_COLUMNS).coalesce(num_tasks)
            )
            steps = []
            if summary.transactions:
                new_df = events_df.filter(is_complete()).select(*EVENT_SCHEMA)
                superseded_ids_df = (
                    deduped_df.filter(F.col("displaces") & is_complete())
                    .select("transaction_id")
                    .coalesce(num_tasks)
                )
                steps.append(
                    lambda: self.score(
                        RescoringScope(
                            store,
                            new_df,
                            summary,
                            superseded_ids_df,
                            self.telling_count,
                        )
                    )
                )
            if summary.invalid:
                steps.append(
                    lambda: store.append(
                        "quarantine", get_quarantined_rows(events_df).hint("rebalance")
                    )
                )
            run_concurrently(self.spark, *steps)
        if summary.last_message is not None:
            store.notes["last_message"] = max(
                summary.last_message, store.notes.get("last_message", -(2**63))
            )

    def add(self, events_df: DataFrame, store: Store) -> None:
        """Score complete events from outside the stream. Their IDs must not be stored yet. The caller must commit."""
        metadata = dict.fromkeys(_METADATA_COLUMNS, F.lit(None).cast("bigint")) | {
            "is_new": F.lit(True),
            "displaces": F.lit(False),
        }
        BatchScoringJob.write(
            self, events_df.select(*EVENT_SCHEMA).withColumns(metadata), store
        )

    def alerts(self) -> DataFrame:
        """Return the current alerts table."""
        return self.tables().read("alerts", ALERT_SCHEMA)

    def _summarize(self, deduped_df: DataFrame, store: Store) -> Row:
        last_batch_id = store.notes.get("last_batch")
        is_old_batch = (
            "false" if last_batch_id is None else f"batch_id <= {last_batch_id}"
        )
        aggs = {
            "transactions": F.expr("count_if(fresh)"),
            "invalid": F.expr("count_if(is_new AND NOT fresh)"),
            "last_message": F.max("last_message"),
            "old_batches": F.expr(
                f"collect_set(batch_id) FILTER (WHERE fresh AND {is_old_batch})"
            ),
            "first_batch": F.expr(
                f"min(batch_id) FILTER (WHERE fresh AND NOT {is_old_batch})"
            ),
            "last_batch": F.expr(
                f"max(batch_id) FILTER (WHERE fresh AND NOT {is_old_batch})"
            ),
            "low_batch": F.expr("min(low_batch) FILTER (WHERE displaces)"),
            "high_batch": F.expr("max(high_batch) FILTER (WHERE displaces)"),
            **self.figures(store, F.col("fresh")),
        }
        flagged_df = deduped_df.withColumn("fresh", F.col("is_new") & is_complete())
        return flagged_df.agg(
            *(expr.alias(name) for name, expr in aggs.items())
        ).collect()[0]
