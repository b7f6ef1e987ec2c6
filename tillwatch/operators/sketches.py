"""Approximate aggregations using mergeable, bounded-size sketches. Shuffling sketches instead of rows avoids skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.times import seconds_between, utc_day
from tillwatch.functions.values import is_finite

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Distinct counts are exact up to 2**14 values and have a standard error of 0.8% above that.
_DISTINCT_LOG_SIZE = 14
_MERGE_GROUPS = 1024


def estimate_merchant_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 transaction amounts for each merchant."""
    by_merchant = transactions.filter(is_finite("amount")).groupBy("merchant_id")
    return by_merchant.agg(
        F.count("*").alias("txn_count"), *_approx_quantiles(F.col("amount"))
    )


def estimate_daily_latency_quantiles(events: DataFrame) -> DataFrame:
    """Estimate ingestion latency quantiles in seconds per arrival day, and count events with sub-second latency."""
    latency = seconds_between("timestamp", "received_at")
    by_day = events.filter(F.isnotnull("timestamp")).groupBy(
        utc_day("received_at").alias("day")
    )
    subsecond_count = F.count_if((latency >= 0) & (latency < 1))
    return by_day.agg(
        F.count("*").alias("row_count"),
        subsecond_count.alias("under_1s"),
        *_approx_quantiles(latency),
    )


def estimate_merchant_reach(events: DataFrame) -> DataFrame:
    """Estimate the number of distinct users and IP addresses for each merchant."""
    by_merchant = events.filter(F.isnotnull("merchant_id")).groupBy("merchant_id")
    return by_merchant.agg(
        F.count("*").alias("row_count"),
        F.theta_sketch_estimate(_theta_sketch("user_id")).alias("users"),
        F.theta_sketch_estimate(_theta_sketch("ip_address")).alias("addresses"),
    )


def estimate_rolling_active_users(events: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day active users per country by merging daily sketches."""
    daily_sketches = (
        events.dropna(subset=["user_id", "timestamp"])
        .groupBy(utc_day("timestamp").alias("seen"), "country")
        .agg(F.count("*").alias("rows"), _theta_sketch("user_id").alias("users"))
    )
    is_same_day = F.col("age") == 0
    return (
        daily_sketches.withColumn("age", F.explode(F.lit(list(range(7)))))
        .groupBy(F.date_add("seen", "age").alias("day"), "country")
        .agg(
            F.max(F.when(is_same_day, F.col("rows"))).alias("row_count"),
            F.max(F.when(is_same_day, F.theta_sketch_estimate("users"))).alias(
                "users_1d"
            ),
            F.theta_sketch_estimate(
                F.theta_union_agg("users", _DISTINCT_LOG_SIZE)
            ).alias("users_7d"),
        )
        .filter(F.isnotnull("row_count"))
    )


def find_heavy_hitters(
    events: DataFrame,
    columns: Sequence[str] = ("user_id", "merchant_id", "ip_address"),
    min_support: float = 0.005,
    max_error: float = 0.0005,
) -> DataFrame:
    """Return estimated counts for the values of each string column with a frequency of at least ``min_support``.

    Counts are off by at most ``max_error`` times the number of rows, so values just below the threshold may appear.
    Each task builds one frequent-items sketch per column. The sketches are merged in two stages so that no single
    task reads them all.
    """
    max_items_tracked = F.lit(math.ceil(4 / max_error))
    # Null is counted like any other value, so it may occupy one of the top-k slots.
    top_k = F.lit(math.ceil(1 / (min_support - 2 * max_error)) + 1)
    partial_sketches = events.groupBy(
        F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS))
    ).agg(
        F.count("*").alias("rows"),
        *(
            F.call_function(
                "approx_top_k_accumulate", F.col(name), max_items_tracked
            ).alias(name)
            for name in columns
        ),
    )

    def estimate_frequent_items(col_name: str) -> Column:
        merged_sketch = F.call_function(
            "approx_top_k_combine", F.col(col_name), max_items_tracked
        )
        items = F.call_function("approx_top_k_estimate", merged_sketch, top_k)
        return F.struct(F.lit(col_name).alias("field"), items.alias("items"))

    return (
        partial_sketches.groupBy(F.lit(True).alias("all"))
        .agg(
            F.sum("rows").alias("rows"),
            F.array(*map(estimate_frequent_items, columns)).alias("fields"),
        )
        .select("rows", F.inline("fields"))
        .select("rows", "field", F.inline("items"))
        .filter(
            F.isnotnull("item")
            & (F.col("count") >= F.col("rows") * (min_support - max_error))
        )
        .select("field", "item", F.col("count").alias("estimated_rows"))
    )


def _approx_quantiles(value: Column) -> list[Column]:
    estimates = F.percentile_approx(value, list(QUANTILES.values()), _QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(QUANTILES)]


def _theta_sketch(col_name: str) -> Column:
    """Build a theta sketch, which depends only on the set of values. Hash them first, as it ignores empty strings."""
    return F.theta_sketch_agg(
        F.when(F.isnotnull(col_name), F.xxhash64(col_name)), _DISTINCT_LOG_SIZE
    )
