"""Streaming aggregation of the live dashboard's metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.config import Rules
from tillwatch.functions.signals import high_amount, risky_merchant
from tillwatch.functions.times import DAY, hour_start, time_bucket
from tillwatch.functions.values import finite_or_null
from tillwatch.sources.keyed import KeyedTable
from tillwatch.sources.scratch import cached
from tillwatch.sources.store import Store
from tillwatch.streaming.job import StreamJob


class HourlyDashboardJob(StreamJob):
    """Maintains ``hourly_figures``: traffic and risk metrics per hour, country and payment method.

    All metrics are additive, so the table itself is the state: a trigger updates the affected daily partitions,
    however old they are. Rows are pre-aggregated by group and merchant before the profile join, so even the
    busiest merchant contributes only one row per group.
    """

    CELL = {"hour_start": "timestamp", "country": "string", "payment_method": "string"}
    FIGURES = {
        "txn_count": "bigint",
        "total_amount": "double",
        "high_amount_count": "bigint",
        "risky_merchant_count": "bigint",
    }

    def __init__(
        self,
        spark: SparkSession,
        merchants: DataFrame,
        output: str | None = None,
        progress: str | None = None,
        rules: Rules = Rules(),
    ):
        super().__init__(spark, output, progress)
        self.merchants = merchants
        self.rules = rules

    def plan(self, stream_df: DataFrame) -> DataFrame:
        hourly_df = stream_df.filter(F.isnotnull("timestamp")).withColumn(
            "hour_start", hour_start("timestamp")
        )
        return hourly_df.select(*self.CELL, "merchant_id", "amount")

    def write(self, df: DataFrame, store: Store) -> None:
        risky_df = self.merchants.filter(
            risky_merchant(self.rules, "risk_score")
        ).select("merchant_id", "risk_score")
        sums = [F.sum(name).alias(name) for name in self.FIGURES]
        increments_df = (
            df.groupBy(*self.CELL, "merchant_id")
            .agg(
                F.count("*").alias("txn_count"),
                F.sum(finite_or_null("amount")).alias("total_amount"),
                F.count_if(high_amount(self.rules)).alias("high_amount_count"),
            )
            .join(risky_df, "merchant_id", "left")
            .withColumn(
                "risky_merchant_count",
                F.when(F.isnotnull("risk_score"), F.col("txn_count")).otherwise(0),
            )
            .groupBy(*self.CELL)
            .agg(*sums)
        )
        table = KeyedTable(
            store,
            "hourly_figures",
            self.CELL | self.FIGURES,
            list(self.CELL),
            time_bucket("hour_start", DAY),
        )
        with cached(increments_df):
            partitions = table.touched_by(increments_df)
            table.write(
                increments_df.unionByName(table.read(partitions))
                .groupBy(*self.CELL)
                .agg(*sums),
                partitions,
            )

    def result(self) -> DataFrame:
        return self.tables().read("hourly_figures", self.CELL | self.FIGURES)
