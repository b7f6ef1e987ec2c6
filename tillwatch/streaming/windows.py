"""Streaming event-time aggregations. Each micro-batch upserts the windows that it changed.

By default there is no watermark, so state is retained indefinitely. With a ``lateness`` such as ``"3 days"``,
Spark drops rows older than the watermark and evicts the state of expired windows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.config import Rules
from tillwatch.functions.times import DAY, time_bucket
from tillwatch.functions.values import finite_or_null, flag
from tillwatch.operators.sequences import with_session_start
from tillwatch.sources.keyed import KeyedTable
from tillwatch.sources.scratch import cached
from tillwatch.sources.store import Store
from tillwatch.streaming.job import StreamJob

_VOLUME_SCHEMA = {"txn_count": "bigint", "total_amount": "double"}


class WindowJob(StreamJob):
    """Base class for jobs that upsert window aggregates by ``KEY`` into ``TABLE``, with schema ``LAYOUT``.

    The last key column must be a timestamp. The table is partitioned by day on that column.
    """

    TABLE: str
    KEY: tuple[str, ...]
    LAYOUT: dict[str, str]

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        progress: str | None = None,
        rules: Rules = Rules(),
        lateness: str | None = None,
    ):
        super().__init__(spark, output, progress)
        self.rules = rules
        self.lateness = lateness

    def write(self, batch_df: DataFrame, store: Store) -> None:
        table = KeyedTable(
            store, self.TABLE, self.LAYOUT, self.KEY, time_bucket(self.KEY[-1], DAY)
        )
        with cached(batch_df) as updates_df:
            table.upsert(updates_df, table.touched_by(updates_df))

    def result(self) -> DataFrame:
        return self.tables().read(self.TABLE, self.LAYOUT)

    def _on_time(self, stream_df: DataFrame, *required_cols: str) -> DataFrame:
        valid_df = stream_df.dropna(subset=["timestamp", *required_cols])
        return (
            valid_df.withWatermark("timestamp", self.lateness)
            if self.lateness
            else valid_df
        )


class RapidWindowsJob(WindowJob):
    """Tracks windows in which a user's transaction count exceeds ``rules.rapid_count``.

    Windows overlap if ``slide`` is shorter than ``length``.
    """

    TABLE = "rapid_windows"
    KEY = ("user_id", "window_start")
    LAYOUT = {
        "user_id": "string",
        "window_start": "timestamp",
        "window_end": "timestamp",
        **_VOLUME_SCHEMA,
        "max_amount": "double",
    }

    def __init__(
        self,
        spark: SparkSession,
        length: str = "1 day",
        slide: str | None = None,
        **kwargs,
    ):
        super().__init__(spark, **kwargs)
        self.length = length
        self.slide = slide

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return (
            self._on_time(stream_df, "user_id")
            .groupBy("user_id", F.window("timestamp", self.length, self.slide))
            .agg(
                *_volume_aggregates(),
                F.max(finite_or_null("amount")).alias("max_amount"),
            )
            .filter(F.col("txn_count") > self.rules.rapid_count)
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                }
            )
        )


class SessionsJob(WindowJob):
    """Groups each user's activity into sessions separated by gaps of more than ``quiet_seconds``.

    Spark's session windows do not support update mode, and they shuffle all of a user's rows to one task. Instead,
    the state holds tumbling windows as long as the session gap, which late rows can only add to. These windows
    are merged into sessions on read.
    """

    TABLE = "activity_slots"
    KEY = ("user_id", "slot")
    LAYOUT = {
        "user_id": "string",
        "slot": "timestamp",
        "first_ts": "timestamp",
        "last_ts": "timestamp",
        **_VOLUME_SCHEMA,
    }

    def __init__(self, spark: SparkSession, quiet_seconds: int = 1800, **kwargs):
        super().__init__(spark, **kwargs)
        self.quiet_seconds = quiet_seconds

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return (
            self._on_time(stream_df, "user_id")
            .groupBy("user_id", F.window("timestamp", f"{self.quiet_seconds} seconds"))
            .agg(
                F.min("timestamp").alias("first_ts"),
                F.max("timestamp").alias("last_ts"),
                *_volume_aggregates(),
            )
            .withColumn("slot", F.col("window.start"))
        )

    def result(self) -> DataFrame:
        return (
            with_session_start(super().result(), "user_id", self.quiet_seconds)
            .groupBy("user_id", F.col("episode_start").alias("first_ts"))
            .agg(
                F.max("last_ts").alias("last_ts"),
                *(F.sum(name).alias(name) for name in _VOLUME_SCHEMA),
            )
            .withColumn("is_rapid", flag(F.col("txn_count") > self.rules.rapid_count))
        )


def _volume_aggregates() -> list[Column]:
    return [
        F.count("*").alias("txn_count"),
        F.sum(finite_or_null("amount")).alias("total_amount"),
    ]
