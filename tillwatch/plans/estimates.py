"""Approximate aggregation jobs that accept a small, documented error to run in a single cheap pass."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import sketches
from tillwatch.sources.tables import Tables


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per merchant, as a basis for merchant-specific thresholds."""
    return sketches.estimate_merchant_amount_quantiles(
        Tables(spark, data_dir).transactions
    )


def approx_merchant_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users and IP addresses for each merchant."""
    return sketches.estimate_merchant_reach(Tables(spark, data_dir)["txn_events"])


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 7-day active users per country, the denominator for per-user alert rates."""
    return sketches.estimate_rolling_active_users(Tables(spark, data_dir)["txn_events"])


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users, merchants and IP addresses that account for a large share of events."""
    return sketches.find_heavy_hitters(Tables(spark, data_dir)["txn_events"])


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily ingestion latency percentiles and count the payments that meet the one-second target."""
    return sketches.estimate_daily_latency_quantiles(
        Tables(spark, data_dir)["txn_events"]
    )
