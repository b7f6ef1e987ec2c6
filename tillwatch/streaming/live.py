"""Time-based batching for live scoring, and lag metrics from streaming query progress."""

import json
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from uuid import UUID

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tillwatch.functions.times import SECOND, seconds_between, time_bucket
from tillwatch.functions.values import safe_divide
from tillwatch.sources import files
from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.store import Store, run_transaction
from tillwatch.streaming.job import StreamJob

_ARRIVALS_OBSERVATION = "arrivals"
_TRIGGER_SCHEMA = {
    "trigger": "bigint",
    "finished_at": "timestamp",
    "messages": "bigint",
    "busy_sec": "double",
    "oldest_arrival": "bigint",
    "end_offset": "bigint",
    "taken": "bigint",
}
_LAST_EVENT_SECONDS = 600


def assign_time_batches(
    messages_df: DataFrame, after_id: int | None, batch_seconds: int
) -> DataFrame:
    """Return the messages after ``after_id``, batched into ``batch_seconds`` windows by broker timestamp.

    Using broker time yields the same batches whether messages are processed live or from a backlog.
    """
    filtered_df = (
        messages_df
        if after_id is None
        else messages_df.filter(F.col("message_id") > after_id)
    )
    return filtered_df.withColumn(
        "batch_id", time_bucket("received_at", batch_seconds * SECOND)
    )


def observe_arrival_times(messages_df: DataFrame) -> DataFrame:
    """Report each micro-batch's earliest arrival time as an observed metric, leaving the rows unchanged."""
    return messages_df.observe(
        _ARRIVALS_OBSERVATION, F.min(F.unix_micros("received_at")).alias("oldest")
    )


@contextmanager
def recording_triggers(job: StreamJob, end_offset: Callable[[], int]) -> Iterator[None]:
    """Append each micro-batch's progress metrics to the ``triggers`` table in ``<output>/lag`` as it completes.

    The ``with`` block must run the job once, on messages from :func:`observe_arrival_times`. ``end_offset`` returns
    the current number of messages in the source.
    """
    recorder = _ProgressRecorder(job, end_offset)
    job.spark.streams.addListener(recorder)
    try:
        yield
        recorder.finish()
    finally:
        job.spark.streams.removeListener(recorder)


def build_lag_report(job: StreamJob, committed_offset: int) -> DataFrame:
    """Return throughput, maximum end-to-end latency and backlog per micro-batch logged by :func:`recording_triggers`.

    ``committed_offset`` is the number of messages the job has consumed so far. Backlog is the source's end offset
    when the micro-batch completed, minus the messages consumed up to that point.
    """
    lag_store = Store(job.spark, _get_lag_log_folder(job))
    consumed_since = lag_store.notes.get("taken", 0) - F.col("taken")
    return lag_store.read("triggers", _TRIGGER_SCHEMA).select(
        "trigger",
        "finished_at",
        "messages",
        "busy_sec",
        safe_divide("messages", "busy_sec").alias("messages_per_sec"),
        seconds_between(F.timestamp_micros("oldest_arrival"), "finished_at").alias(
            "max_delay_sec"
        ),
        (F.col("end_offset") - committed_offset + consumed_since).alias("backlog"),
    )


def _get_lag_log_folder(job: StreamJob) -> str:
    return f"{job.output}/lag"


class _ProgressRecorder(StreamingQueryListener):
    """Persists one job's progress events, since Spark retains only the most recent ones."""

    def __init__(self, job: StreamJob, end_offset: Callable[[], int]):
        self._job, self._end_offset = job, end_offset
        self._ended = threading.Event()
        self._failure: Exception | None = None

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        # Spark only logs listener exceptions, so re-raise them in finish() to avoid silent gaps in the report.
        try:
            if event.progress.numInputRows and self._is_own(event.progress.id):
                self._save(event.progress)
        except Exception as exc:
            self._failure = exc

    def onQueryTerminated(self, event) -> None:
        if self._is_own(event.id):
            self._ended.set()

    def finish(self) -> None:
        """Wait for the query's termination event, and raise if any progress event could not be saved."""
        if not self._ended.wait(_LAST_EVENT_SECONDS):
            raise TimeoutError(
                f"the last triggers of the job in {self._job.output} were not reported"
            )
        if self._failure:
            raise self._failure

    def _is_own(self, query_id: UUID) -> bool:
        spark = self._job.spark
        metadata_path = f"{self._job.progress}/metadata"
        return files.exists(spark, metadata_path) and json.loads(
            files.read_text(spark, metadata_path)
        )["id"] == str(query_id)

    def _save(self, progress: StreamingQueryProgress) -> None:
        duration_sec = progress.durationMs["triggerExecution"] / 1000
        finished_at = datetime.fromisoformat(progress.timestamp) + timedelta(
            seconds=duration_sec
        )
        oldest_arrival = progress.observedMetrics[_ARRIVALS_OBSERVATION]["oldest"]
        metrics = (
            progress.batchId,
            finished_at,
            progress.numInputRows,
            duration_sec,
            oldest_arrival,
            self._end_offset(),
        )

        def append_metrics(store: Store) -> None:
            store.notes["taken"] = store.notes.get("taken", 0) + progress.numInputRows
            store.append(
                "triggers",
                create_literal_df(
                    store.spark, _TRIGGER_SCHEMA, [(*metrics, store.notes["taken"])]
                ),
            )

        run_transaction(self._job.spark, _get_lag_log_folder(self._job), append_metrics)
