"""Build search documents, dashboard metrics and cases from stored alerts. Inputs must be deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.config import UNKNOWN_CATEGORY
from tillwatch.functions.payloads import to_json_line
from tillwatch.functions.times import SECOND, time_bucket, utc_day, week_start
from tillwatch.functions.values import distinct_sorted, finite_or_null, fill_null
from tillwatch.operators.dedup import get_top_n_per_key
from tillwatch.operators.sequences import with_session_start
from tillwatch.operators.skew import lookup
from tillwatch.schemas import ALERT_SCHEMA
from tillwatch.sources.scratch import materialize

DOCUMENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DRILL_DOWN_DIMENSIONS = ("fraud_type", "severity", "country", "payment_method")


def build_search_documents(alerts: DataFrame) -> DataFrame:
    """Build one JSON document per alert, keyed by transaction id. Alerts without a transaction id are dropped."""
    return alerts.filter(F.isnotnull("transaction_id")).select(
        F.col("transaction_id").alias("doc_id"),
        "alert_id",
        to_json_line(ALERT_SCHEMA, DOCUMENT_TIME_FORMAT).alias("document"),
    )


def aggregate_daily_metrics(alerts: DataFrame) -> DataFrame:
    """Aggregate alert counts, distinct users and merchants, and amounts by day, fraud type and severity."""
    amount = finite_or_null("amount")
    return alerts.groupBy(
        utc_day("created_at").alias("day"), "fraud_type", "severity"
    ).agg(
        F.count("*").alias("alerts"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("merchant_id").alias("merchants"),
        F.sum(amount).alias("total_amount"),
        F.avg(amount).alias("avg_amount"),
        F.max(amount).alias("max_amount"),
    )


def build_drill_down_cube(alerts: DataFrame) -> DataFrame:
    """Build a cube of totals over :data:`DRILL_DOWN_DIMENSIONS`; ``rolled_up`` is a bitmask of omitted dimensions.

    The cube expands each input row 16 times, so alerts are pre-aggregated by user and all dimensions.
    """
    pre_aggregated = alerts.groupBy(*DRILL_DOWN_DIMENSIONS, "user_id").agg(
        F.count("*").alias("alerts"), F.sum(finite_or_null("amount")).alias("amount")
    )
    totals = pre_aggregated.cube(*DRILL_DOWN_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("alerts").alias("alerts"),
        F.count_distinct("user_id").alias("users"),
        F.sum("amount").alias("total_amount"),
    )
    return totals.select(
        "rolled_up", *DRILL_DOWN_DIMENSIONS, "alerts", "users", "total_amount"
    )


def rank_weekly_top_merchants(
    alerts: DataFrame, merchants: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` merchants by alert count for each week and category."""
    weekly_counts = (
        alerts.dropna(subset=["merchant_id", "created_at"])
        .groupBy(week_start("created_at").alias("week_start"), "merchant_id")
        .agg(
            F.count("*").alias("alerts"),
            F.count_if(F.col("severity") == "HIGH").alias("high_alerts"),
        )
        .join(merchants.select("merchant_id", "category"), "merchant_id", "left")
        .withColumn("category", fill_null("category", UNKNOWN_CATEGORY))
    )
    order_by = [F.desc("alerts"), F.desc("high_alerts"), "merchant_id"]
    return get_top_n_per_key(
        weekly_counts, ["week_start", "category"], order_by, top_n
    ).select(
        "week_start", "category", "position", "merchant_id", "alerts", "high_alerts"
    )


def sessionize_alerts(alerts: DataFrame, session_gap_seconds: int = 86400) -> DataFrame:
    """Sessionize each user's alerts into cases. A gap longer than ``session_gap_seconds`` starts a new case."""
    return aggregate_case_metrics(with_case_start(alerts, session_gap_seconds))


def with_case_start(alerts: DataFrame, session_gap_seconds: int = 86400) -> DataFrame:
    """Add each alert's case start time as ``opened_at``, dropping alerts without a user or creation time."""
    bucketed = materialize(
        alerts.dropna(subset=["user_id", "created_at"])
        .select(
            "alert_id",
            "user_id",
            "merchant_id",
            "fraud_type",
            "severity",
            "amount",
            "created_at",
        )
        .withColumn("slot", time_bucket("created_at", session_gap_seconds * SECOND))
    )
    bucket_bounds = bucketed.groupBy("user_id", "slot").agg(
        F.min("created_at").alias("first_ts"), F.max("created_at").alias("last_ts")
    )
    case_starts = with_session_start(
        bucket_bounds, "user_id", session_gap_seconds
    ).select("user_id", "slot", F.col("episode_start").alias("opened_at"))
    return lookup(bucketed, case_starts, ["user_id", "slot"], ["alert_id"]).drop("slot")


def aggregate_case_metrics(alerts: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`with_case_start` to one row per case."""
    metrics = {
        "closed_at": F.max("created_at"),
        "alerts": F.count("*"),
        "merchants": F.count_distinct("merchant_id"),
        "total_amount": F.sum(finite_or_null("amount")),
        "fraud_types": distinct_sorted("fraud_type"),
        "severity": F.when(F.bool_or(F.col("severity") == "HIGH"), "HIGH").otherwise(
            "MEDIUM"
        ),
    }
    first_alert_id = F.min(
        F.when(F.col("created_at") == F.col("opened_at"), F.col("alert_id"))
    )
    return (
        alerts.groupBy("user_id", "opened_at")
        .agg(
            first_alert_id.alias("case_id"),
            *(metric.alias(name) for name, metric in metrics.items())
        )
        .select("case_id", "user_id", "opened_at", *metrics)
    )
