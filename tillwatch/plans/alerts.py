"""Jobs on stored alerts: export, deduplication, dashboard metrics and case grouping."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import alerts, dedup
from tillwatch.sources.exports import export_new_documents
from tillwatch.sources.scratch import new_scratch_path
from tillwatch.sources.store import publish_table
from tillwatch.sources.tables import Tables


def alert_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export alerts to a directory as JSON Lines for a search index, one document per transaction."""
    documents = alerts.build_search_documents(Tables(spark, data_dir).alerts)
    export_new_documents(
        documents, output or new_scratch_path(spark, "documents"), "transaction_id"
    )
    return documents


def remove_replayed_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a deduplicated ``alert_log`` with the first alert per transaction, and return the removed duplicates."""
    tables = Tables(spark, data_dir)
    return dedup.find_duplicate_alerts(
        tables["alert_log"], publish_table(tables.alerts, output, "alert_log")
    )


def alert_kpis_daily(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the ``alert_kpis`` dashboard table: counts and amounts by day, fraud type and severity."""
    return publish_table(
        alerts.aggregate_daily_metrics(Tables(spark, data_dir).alerts),
        output,
        "alert_kpis",
    )


def alert_kpis_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alerts into a drill-down cube over fraud type, severity, country and payment method."""
    return alerts.build_drill_down_cube(Tables(spark, data_dir).alerts)


def top_alerted_merchants(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Rank the merchants with the most alerts in each week and category."""
    tables = Tables(spark, data_dir)
    return alerts.rank_weekly_top_merchants(
        tables.alerts, tables["merchant_profiles"], count
    )


def alert_cases(
    spark: SparkSession, data_dir: str, quiet_seconds: int = 86400
) -> DataFrame:
    """Sessionize each user's alerts into cases so that investigators can review related alerts together."""
    return alerts.sessionize_alerts(Tables(spark, data_dir).alerts, quiet_seconds)
