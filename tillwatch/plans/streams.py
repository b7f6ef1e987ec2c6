"""Stateful streaming jobs over the stored event and alert tables.

When rerun with the same ``output``, a job resumes from its checkpoint and processes only new rows.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources.tables import Tables
from tillwatch.streaming.dashboard import HourlyDashboardJob
from tillwatch.streaming.firsts import DedupJob, HighSeverityFeedJob, NewDeviceJob
from tillwatch.streaming.notices import ThrottledNoticesJob
from tillwatch.streaming.user_stats import UserStatsJob
from tillwatch.streaming.velocity import VelocityJob
from tillwatch.streaming.windows import RapidWindowsJob, SessionsJob


def stream_dedup_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate transactions, regardless of how often or how late producers retry them."""
    return DedupJob(spark, output).consume(Tables(spark, data_dir), "txn_events")


def stream_rapid_tumbling(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect rapid activity in one-day tumbling event-time windows."""
    job = RapidWindowsJob(spark, "1 day", output=output)
    return job.consume(Tables(spark, data_dir), "txn_events").drop("max_amount")


def stream_rapid_sliding(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect rapid activity in one-day sliding windows, which catch bursts that cross midnight."""
    return RapidWindowsJob(spark, "1 day", "12 hours", output=output).consume(
        Tables(spark, data_dir), "txn_events"
    )


def stream_rule_velocity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert on payments that exceed the velocity limit in their trailing hour, counting all late arrivals."""
    return VelocityJob(spark, output).consume(Tables(spark, data_dir), "txn_events")


def stream_activity_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each user's payments with a 30-minute inactivity gap, and flag sessions with rapid activity."""
    return SessionsJob(spark, output=output).consume(
        Tables(spark, data_dir), "txn_events"
    )


def stream_running_user_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running amount statistics per user, and count the payments that were outliers on arrival."""
    return UserStatsJob(spark, output).consume(Tables(spark, data_dir), "txn_events")


def stream_new_device_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert once when a known user first pays from a device that is not in their profile."""
    tables = Tables(spark, data_dir)
    return NewDeviceJob(spark, tables["user_profiles"], output).consume(
        tables, "txn_events"
    )


def stream_high_severity_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the alerts table and publish each high-severity alert once for the notification service."""
    return HighSeverityFeedJob(spark, output).consume(
        Tables(spark, data_dir), "alert_log"
    )


def stream_throttled_notices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Notify users of high-severity alerts at most once an hour, counting the suppressed alerts per notification."""
    return ThrottledNoticesJob(spark, output).consume(
        Tables(spark, data_dir), "alert_log"
    )


def stream_dashboard_hourly(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain hourly volume and risk metrics per country and payment method, including late-arriving rows."""
    tables = Tables(spark, data_dir)
    return HourlyDashboardJob(
        spark, tables["merchant_profiles"], output=output
    ).consume(tables, "txn_events")
