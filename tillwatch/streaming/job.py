"""Base class for streaming jobs: query lifecycle, checkpoint recovery and exactly-once micro-batch writes."""

import json
import logging
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.session import overridden
from tillwatch.sources import files
from tillwatch.sources.scratch import new_scratch_path
from tillwatch.sources.store import Store, run_transaction
from tillwatch.sources.tables import Tables

log = logging.getLogger(__name__)

# Use RocksDB because streaming state outgrows the heap. Existing session settings override these defaults.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_AQE_ENABLED_CONF = "spark.sql.adaptive.enabled"
_POLL_SECONDS = 0.05
# Starting a query temporarily overrides the session config, so starts must be serialized across threads.
_START_LOCK = threading.Lock()


class CheckpointMismatch(RuntimeError):
    """The checkpoint does not match the output tables; continuing would lose or duplicate rows."""


class StreamJob(ABC):
    """A streaming query that writes to a :class:`Store` at ``output`` and checkpoints to ``progress``.

    Spark's checkpoint alone determines which input is new. After a failure, Spark replays the last micro-batch with
    the same rows. The trigger ID is committed atomically with the tables, so a committed micro-batch is skipped and
    an uncommitted one is fully reprocessed. Each micro-batch starts from the latest commit by any writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        progress: str | None = None,
    ):
        self.spark = spark
        self.output = output or new_scratch_path(spark, "output")
        self.progress = progress or f"{self.output}/progress"

    @abstractmethod
    def plan(self, stream_df: DataFrame) -> DataFrame:
        """Build the job's streaming transformations, which run in update mode."""

    @abstractmethod
    def write(self, batch_df: DataFrame, store: Store) -> None:
        """Write one micro-batch. The caller is responsible for committing."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def tables(self) -> Store:
        """Return a consistent snapshot of all the job's tables."""
        return Store(self.spark, self.output)

    def remembered(self, name: str, compute_value: Callable[[], object]):
        """Return a small JSON value that is computed on the first run and persisted for later runs."""
        return files.load_or_create_json(
            self.spark, f"{self.progress}/{name}", compute_value
        )

    def in_runs(
        self, tables: Tables, table_name: str, num_runs: int
    ) -> list[DataFrame]:
        """Return one stream per run to process a table incrementally by ``message_id`` in ``num_runs`` runs."""
        boundaries = self.remembered(
            "cuts", lambda: tables.even_cuts(table_name, "message_id", num_runs)
        )
        return tables.growing_streams(table_name, "message_id", boundaries)

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``. If omitted, process the available data and stop."""
        trigger_options = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.plan(stream_df)
            .writeStream.outputMode("update")
            .trigger(**trigger_options)
            .foreachBatch(self.handle)
        )
        with _START_LOCK:
            defaults = {
                key: value
                for key, value in STATE_STORE_DEFAULTS.items()
                if self.spark.conf.get(key, None) is None
            }
            with overridden(self.spark, defaults):
                return writer.start(checkpointLocation=self.progress)

    @contextmanager
    def running(
        self, stream_df: DataFrame, every: str | None = None
    ) -> Iterator[StreamingQuery]:
        """Start the query and stop it when the ``with`` block exits."""
        query = self.start(stream_df, every)
        try:
            yield query
        finally:
            query.stop()

    def run(
        self,
        stream_df: DataFrame,
        every: str | None = None,
        stop_after: float | None = None,
    ) -> StreamingQuery:
        """Run until the query terminates or ``stop_after`` seconds pass, letting any in-flight micro-batch commit."""
        with self.running(stream_df, every) as query:
            query.awaitTermination(stop_after)
            last_timestamp = _get_last_trigger_timestamp(query)
            while (
                _is_busy(query) and _get_last_trigger_timestamp(query) == last_timestamp
            ):
                query.awaitTermination(_POLL_SECONDS)
            return query

    def consume(self, tables: Tables, table_name: str) -> DataFrame:
        """Stream a stored table through the job and return the result. Later calls process only new files."""
        self.run(tables.stream(table_name))
        return self.result()

    def handle(self, batch_df: DataFrame, trigger_id: int) -> None:
        """Write and commit one micro-batch, skipping it if it is already committed."""
        metadata = self.tables().notes
        stream_id = json.loads(
            files.read_text(self.spark, f"{self.progress}/metadata")
        )["id"]
        last_trigger_id = metadata.get("trigger", -1)
        if metadata.get("stream_id", stream_id) != stream_id or trigger_id not in (
            last_trigger_id,
            last_trigger_id + 1,
        ):
            raise CheckpointMismatch(
                f"{self.progress} is not the progress of the tables in {self.output}"
            )
        if trigger_id == last_trigger_id:
            log.info("trigger %d is already in %s", trigger_id, self.output)
            # Spark commits a micro-batch's state only if its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
            return

        def write_batch(store: Store) -> None:
            self.write(batch_df, store)
            store.notes.update(stream_id=stream_id, trigger=trigger_id)

        # Spark disables AQE for stateful streaming; restore the session's setting for the downstream batch work.
        with overridden(
            batch_df.sparkSession,
            {_AQE_ENABLED_CONF: self.spark.conf.get(_AQE_ENABLED_CONF)},
        ):
            run_transaction(self.spark, self.output, write_batch)


def _is_busy(query: StreamingQuery) -> bool:
    status = query.status
    return query.isActive and (
        status["isTriggerActive"] or status["message"].startswith("Initializing")
    )


def _get_last_trigger_timestamp(query: StreamingQuery) -> str | None:
    progress = query.lastProgress if query.isActive else None
    return progress and progress["timestamp"]
