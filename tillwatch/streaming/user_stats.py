"""Cumulative payment amount statistics per user."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.config import Rules
from tillwatch.functions.measures import running_moments_measure
from tillwatch.functions.moments import (
    merge_moments,
    moments,
    outlier_threshold,
    sample_std,
)
from tillwatch.functions.values import is_finite, fill_null
from tillwatch.operators.sequences import with_running_aggregates
from tillwatch.operators.skew import lookup, prune_by_keys
from tillwatch.schemas import MOMENTS_TYPE
from tillwatch.sources.keyed import KeyedTable
from tillwatch.sources.store import Store
from tillwatch.streaming.ordered import OrderedJob


class UserStatsJob(OrderedJob):
    """Maintains ``user_stats`` and counts payments that are outliers relative to the user's prior history.

    Each payment is compared with all of the user's earlier payments, once there are at least ``min_history``. The
    baseline merges stored moments with running moments from the micro-batch, which avoids a sequential scan of each
    user's rows and spreads a hot key across many tasks.
    """

    LOG, KEY, ORDER = "payments", "user_id", "message_id"
    LAYOUT = {
        "user_id": "string",
        "amounts": MOMENTS_TYPE,
        "outliers": "bigint",
        "last_outlier_id": "bigint",
    }

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        progress: str | None = None,
        rules: Rules = Rules(),
        min_history: int = 5,
    ):
        super().__init__(spark, output, progress)
        self.rules = rules
        self.min_history = min_history

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(F.isnotnull("user_id") & is_finite("amount")).select(
            "user_id", "message_id", "amount"
        )

    def advance(
        self, batch_df: DataFrame, reset_keys_df: DataFrame | None, store: Store
    ) -> None:
        table = KeyedTable(store, "user_stats", self.LAYOUT, [self.KEY])
        partitions = table.touched_by(batch_df)
        state_df = prune_by_keys(
            self.without(table.read(partitions), reset_keys_df), batch_df, "user_id"
        )
        batch_stats_df = (
            self._judge(batch_df, state_df)
            .groupBy("user_id")
            .agg(
                moments("amount").alias("new_amounts"),
                F.count("outlier_id").alias("new_outliers"),
                F.max("outlier_id").alias("outlier_id"),
            )
        )
        updates_df = batch_stats_df.join(state_df, "user_id", "left").select(
            "user_id",
            merge_moments(F.col("amounts"), F.col("new_amounts")).alias("amounts"),
            (fill_null("outliers", 0) + F.col("new_outliers")).alias("outliers"),
            F.greatest("last_outlier_id", "outlier_id").alias("last_outlier_id"),
        )
        table.upsert(updates_df, partitions)

    def result(self) -> DataFrame:
        stats_df = self.tables().read("user_stats", self.LAYOUT)
        return stats_df.select(
            "user_id",
            F.col("amounts.n").alias("txn_count"),
            F.col("amounts.mean").alias("avg_amount"),
            sample_std("amounts").alias("std_amount"),
            "outliers",
            "last_outlier_id",
        )

    def _judge(self, payments_df: DataFrame, state_df: DataFrame) -> DataFrame:
        running_df = with_running_aggregates(
            payments_df,
            ["user_id"],
            ["message_id"],
            before={"recent": running_moments_measure("amount")},
        )
        baseline = F.col("known")
        is_outlier = (baseline["n"] >= self.min_history) & (
            F.col("amount") > outlier_threshold(baseline, self.rules.outlier_z)
        )
        return (
            lookup(
                running_df,
                state_df.select("user_id", "amounts"),
                ["user_id"],
                ["message_id"],
                like=payments_df,
            )
            .withColumn("known", merge_moments(F.col("amounts"), F.col("recent")))
            .select(
                "user_id",
                "amount",
                F.when(is_outlier, F.col("message_id")).alias("outlier_id"),
            )
        )
