"""Risk reports over scored transactions. Reports aggregate before joining the profiles to keep the joins small."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.config import DEFAULT_RISK, UNKNOWN_CATEGORY
from tillwatch.functions.signals import risk_or_default
from tillwatch.functions.times import utc_day
from tillwatch.functions.values import finite_or_null, fill_null, safe_divide
from tillwatch.operators.skew import lookup
from tillwatch.sources.scratch import materialize


def compute_category_trend(scored: DataFrame, merchants: DataFrame) -> DataFrame:
    """Compute the flag rate, rolling seven-day flag rate and mean merchant risk per day and merchant category."""
    risk = fill_null(finite_or_null("risk_score"), DEFAULT_RISK)
    daily_totals = (
        scored.groupBy(utc_day("timestamp").alias("day"), "merchant_id")
        .agg(*_flag_counts())
        .join(
            merchants.select("merchant_id", "category", "risk_score"),
            "merchant_id",
            "left",
        )
        .groupBy("day", fill_null("category", UNKNOWN_CATEGORY).alias("category"))
        .agg(
            *_sums_or_zero("txn_count", "flagged"),
            F.sum(risk * F.col("txn_count")).alias("total_risk"),
        )
    )
    week_window = (
        Window.partitionBy("category").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    )
    return daily_totals.select(
        "day",
        "category",
        "txn_count",
        "flagged",
        safe_divide("flagged", "txn_count").alias("flag_rate"),
        safe_divide("total_risk", "txn_count").alias("avg_merchant_risk"),
        safe_divide(
            F.sum("flagged").over(week_window), F.sum("txn_count").over(week_window)
        ).alias("flag_rate_7d"),
    )


def aggregate_location_totals(scored: DataFrame) -> DataFrame:
    """Roll up flagged transaction counts and amounts by city, by country and overall."""
    flagged_amount = F.sum(
        F.when(F.col("is_fraud") == 1, finite_or_null("amount"))
    ).alias("flagged_amount")
    city_totals = materialize(
        scored.groupBy("country", "city").agg(*_flag_counts(), flagged_amount)
    )

    def roll_up(level: str, *group_cols: str) -> DataFrame:
        totals = city_totals.groupBy(*group_cols).agg(
            *_sums_or_zero("txn_count", "flagged", "flagged_amount")
        )
        return totals.withColumn("level", F.lit(level))

    return (
        roll_up("city", "country", "city")
        .unionByName(roll_up("country", "country"), allowMissingColumns=True)
        .unionByName(roll_up("all"), allowMissingColumns=True)
        .withColumn("flag_rate", safe_divide("flagged", "txn_count"))
        .select(
            "level",
            "country",
            "city",
            "txn_count",
            "flagged",
            "flag_rate",
            "flagged_amount",
        )
    )


def build_user_overview(
    scored: DataFrame, labels: DataFrame, users: DataFrame, alert_log: DataFrame
) -> DataFrame:
    """Return one row per user with stored risk, activity, rule hits, confirmed fraud and past alerts."""
    activity = (
        scored.join(labels.filter(F.col("label") == 1), "transaction_id", "left")
        .groupBy("user_id")
        .agg(
            *_flag_counts(),
            F.count("label").alias("confirmed"),
            F.sum(finite_or_null("amount")).alias("total_amount"),
            F.max("timestamp").alias("last_transaction"),
        )
    )
    alert_history = (
        alert_log.filter(F.isnotnull("user_id"))
        .groupBy("user_id")
        .agg(
            F.count_distinct("transaction_id").alias("past_alerts"),
            F.max("created_at").alias("last_alert"),
        )
    )
    metric_cols = "txn_count", "flagged", "confirmed", "total_amount", "past_alerts"
    join_inputs = [activity, alert_history, users.select("user_id", "risk_score")]
    return reduce(
        lambda left, right: left.join(right, "user_id", "full"), join_inputs
    ).select(
        "user_id",
        risk_or_default("risk_score").alias("risk_score"),
        *(fill_null(name, 0).alias(name) for name in metric_cols),
        "last_transaction",
        "last_alert",
    )


def build_merchant_scorecard(scored: DataFrame, merchants: DataFrame) -> DataFrame:
    """Return each merchant's flag rate and stored risk, with its lift and rank within its category.

    Ranks are computed from a histogram of flagged counts to avoid sorting every merchant in a category. With
    n flagged transactions there are at most about sqrt(2n) distinct counts.
    """
    merchant_stats = materialize(
        scored.groupBy("merchant_id")
        .agg(*_flag_counts(), F.count_distinct("user_id").alias("users"))
        .join(
            merchants.select("merchant_id", "category", "risk_score"),
            "merchant_id",
            "left",
        )
        .withColumns(
            {
                "category": fill_null("category", UNKNOWN_CATEGORY),
                "risk_score": risk_or_default("risk_score"),
            }
        )
    )
    category_window = Window.partitionBy("category")
    more_flagged_window = category_window.orderBy(F.desc("flagged")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    category_flagged = F.sum(F.col("flagged") * F.col("merchants")).over(
        category_window
    )
    category_ranks = (
        merchant_stats.groupBy("category", "flagged")
        .agg(F.count("*").alias("merchants"), *_sums_or_zero("txn_count"))
        .select(
            "category",
            "flagged",
            safe_divide(
                category_flagged, F.sum("txn_count").over(category_window)
            ).alias("category_rate"),
            (fill_null(F.sum("merchants").over(more_flagged_window), 0) + 1).alias(
                "category_rank"
            ),
        )
    )
    flag_rate = safe_divide("flagged", "txn_count")
    return lookup(
        merchant_stats, category_ranks, ["category", "flagged"], ["merchant_id"]
    ).select(
        "merchant_id",
        "category",
        "risk_score",
        "txn_count",
        "flagged",
        "users",
        flag_rate.alias("flag_rate"),
        safe_divide(flag_rate, "category_rate").alias("lift"),
        "category_rank",
    )


def _flag_counts() -> list[Column]:
    return [F.count("*").alias("txn_count"), F.sum("is_fraud").alias("flagged")]


def _sums_or_zero(*names: str) -> list[Column]:
    return [fill_null(F.sum(name), 0).alias(name) for name in names]
