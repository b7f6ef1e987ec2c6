"""Streaming deduplication jobs for transactions, new devices and high-severity alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.signals import is_unknown_device
from tillwatch.operators.dedup import alert_dedup_key, is_complete
from tillwatch.operators.enrich import with_user_profile
from tillwatch.operators.skew import prune_by_keys
from tillwatch.schemas import (
    EVENT_SCHEMA,
    ALERT_LOG_SCHEMA,
    TRANSACTION_SCHEMA,
    select_fields,
)
from tillwatch.sources.scratch import cached
from tillwatch.sources.store import Store
from tillwatch.streaming.arrivals import deduplicate_stream, append_first_arrivals
from tillwatch.streaming.job import StreamJob


class DedupJob(StreamJob):
    """Appends the first complete record of each transaction to ``transactions``."""

    LAYOUT = select_fields(EVENT_SCHEMA, "message_id", *TRANSACTION_SCHEMA)

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream_df.select(*self.LAYOUT).filter(is_complete()),
            ["transaction_id"],
            "message_id",
        )

    def write(self, df: DataFrame, store: Store) -> None:
        append_first_arrivals(store, "transactions", df, ["transaction_id"])

    def result(self) -> DataFrame:
        return self.tables().read("transactions", self.LAYOUT)


class NewDeviceJob(StreamJob):
    """Appends to ``device_alerts`` when a user in ``users`` first pays from a device that is not in their profile.

    The stream is deduplicated by user and device before the profile join, so the join processes very few rows.
    """

    PAIR = ("user_id", "device_type")
    LAYOUT = select_fields(
        EVENT_SCHEMA, *PAIR, "message_id", "transaction_id", "country", "timestamp"
    )

    def __init__(
        self,
        spark: SparkSession,
        users: DataFrame,
        output: str | None = None,
        progress: str | None = None,
    ):
        super().__init__(spark, output, progress)
        self.users = users

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream_df.select(*self.LAYOUT).dropna(subset=self.PAIR),
            self.PAIR,
            "message_id",
        )

    def write(self, df: DataFrame, store: Store) -> None:
        with cached(df.filter("is_new")) as first_uses_df:
            # count() consumes every row, so the streaming state is saved even if the join turns out to be empty.
            if first_uses_df.count():
                enriched_df = with_user_profile(
                    first_uses_df,
                    prune_by_keys(self.users, first_uses_df, "user_id"),
                    "normal_devices",
                )
                append_first_arrivals(
                    store,
                    "device_alerts",
                    enriched_df.filter(is_unknown_device()).select(*df.columns),
                    self.PAIR,
                )

    def result(self) -> DataFrame:
        return self.tables().read("device_alerts", self.LAYOUT)


class HighSeverityFeedJob(StreamJob):
    """Appends each high-severity alert to ``feed`` exactly once, even if it is replayed."""

    LAYOUT = select_fields(
        ALERT_LOG_SCHEMA,
        "alert_id",
        "transaction_id",
        "user_id",
        "merchant_id",
        "fraud_type",
        "amount",
        "created_at",
    )

    def plan(self, stream_df: DataFrame) -> DataFrame:
        high_severity_df = stream_df.filter(F.col("severity") == "HIGH").select(
            *self.LAYOUT
        )
        return deduplicate_stream(high_severity_df, alert_dedup_key(), "alert_id")

    def write(self, df: DataFrame, store: Store) -> None:
        append_first_arrivals(store, "feed", df, ["transaction_id"])

    def result(self) -> DataFrame:
        return self.tables().read("feed", self.LAYOUT)
