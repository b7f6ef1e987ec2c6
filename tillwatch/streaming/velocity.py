"""Streaming velocity detection based on event time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.config import Rules
from tillwatch.functions.times import SECOND, time_bucket
from tillwatch.operators.dedup import is_complete
from tillwatch.operators.detectors import with_velocity
from tillwatch.operators.skew import lookup
from tillwatch.schemas import EVENT_SCHEMA, REQUIRED_FIELDS, select_fields
from tillwatch.sources.scratch import cached
from tillwatch.sources.store import Store
from tillwatch.streaming.arrivals import deduplicate_stream, append_first_arrivals
from tillwatch.streaming.job import StreamJob


class VelocityJob(StreamJob):
    """Appends a payment to ``rapid_payments`` when its user exceeds the velocity limit in its trailing window.

    Unlike the per-batch rule, this is not triggered by a backlog, and a late payment can still cause subsequent
    ones to be flagged. Each micro-batch evaluates only the stored ``payments`` close in time to a new payment by
    the same user. Counts decrease only when duplicates arrive out of order and an earlier record replaces a later
    one; all of that user's payments are then re-evaluated.
    """

    LAYOUT = select_fields(
        EVENT_SCHEMA, "transaction_id", "user_id", "merchant_id", "amount", "timestamp"
    )

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        progress: str | None = None,
        rules: Rules = Rules(),
    ):
        super().__init__(spark, output, progress)
        self.rules = rules

    def plan(self, stream_df: DataFrame) -> DataFrame:
        complete_df = stream_df.select("message_id", *REQUIRED_FIELDS).filter(
            is_complete()
        )
        return deduplicate_stream(complete_df, ["transaction_id"], "message_id")

    def write(self, batch_df: DataFrame, store: Store) -> None:
        changed_df, replaced_df = append_first_arrivals(
            store, "payments", batch_df, ["transaction_id"]
        )
        if replaced_df is not None:
            users_df = replaced_df.select("user_id").distinct()
            store.replace(
                rapid_payments=store.read("rapid_payments").join(
                    users_df, "user_id", "left_anti"
                )
            )
            changed_df = changed_df.unionByName(
                lookup(
                    store.read("payments"),
                    users_df,
                    ["user_id"],
                    ["transaction_id"],
                    "inner",
                )
            )
        min_us, max_us = changed_df.agg(
            F.unix_micros(F.min("timestamp")), F.unix_micros(F.max("timestamp"))
        ).first()
        if min_us is None:
            return
        window_us = self.rules.velocity_seconds * SECOND
        # Literal timestamp bounds let the scans skip files outside the time range.
        in_range = F.col("timestamp").between(
            *(
                F.timestamp_micros(F.lit(bound))
                for bound in (min_us - window_us, max_us + window_us)
            )
        )
        bucket = time_bucket("timestamp", window_us)
        affected_buckets_df = changed_df.select(
            "user_id", F.explode(F.sequence(bucket - 1, bucket + 1)).alias("block")
        ).distinct()
        payments_df = (
            store.read("payments").filter(in_range).withColumn("block", bucket)
        )
        with cached(
            lookup(
                payments_df,
                affected_buckets_df,
                ["user_id", "block"],
                ["transaction_id"],
                "inner",
            )
        ) as candidates_df:
            rapid_df = with_velocity(candidates_df, self.rules).filter(
                F.col("is_rapid") == 1
            )
            existing_df = store.read("rapid_payments", self.LAYOUT).filter(in_range)
            store.append(
                "rapid_payments",
                rapid_df.join(existing_df, "transaction_id", "left_anti").select(
                    *self.LAYOUT
                ),
            )

    def result(self) -> DataFrame:
        return self.tables().read("rapid_payments", self.LAYOUT)
