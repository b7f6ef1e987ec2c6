"""Jobs that monitor the scoring stream and its output."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.config import HealthLimits
from tillwatch.operators import health
from tillwatch.sources.store import Store
from tillwatch.sources.tables import Tables
from tillwatch.streaming.health import HealthJob

# Default time range for the archive checks.
ARCHIVE_START = datetime(2025, 3, 3, tzinfo=UTC)
ARCHIVE_END = datetime(2025, 3, 31, tzinfo=UTC)


def health_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limits: HealthLimits = HealthLimits(),
) -> DataFrame:
    """Check lag and freshness for each probe; write ``health_notices`` and ``restart_requests`` for unhealthy ones."""
    probe_results = _load_and_evaluate_probes(spark, data_dir, limits).select(
        "probe_id", "topic", "check_ts", "lag", "gap_sec", "issues", "healthy"
    )
    store = Store(spark, output)
    store.replace(health_checks=probe_results)
    checks = store.read("health_checks")
    store.replace(
        health_notices=health.health_notices(checks),
        restart_requests=health.restart_requests(checks),
    )
    store.commit()
    return checks


def restart_breaker(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limits: HealthLimits = HealthLimits(),
) -> DataFrame:
    """Count failed restarts since each topic's last healthy check; write ``critical_notices`` on each breaker trip."""
    probe_results = _load_and_evaluate_probes(spark, data_dir, limits).select(
        "probe_id", "topic", "check_ts", "healthy", "restart_failed"
    )
    store = Store(spark, output)
    with health.breaker_states(probe_results, limits) as computed_states:
        store.replace(breaker_states=computed_states.drop("restart_failed"))
    states = store.read("breaker_states")
    store.replace(critical_notices=health.trip_notices(states))
    store.commit()
    return states


def stream_health_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limits: HealthLimits = HealthLimits(),
) -> DataFrame:
    """Evaluate new probes incrementally, restoring each topic's restart counter from the previous run."""
    tables = Tables(spark, data_dir)
    return HealthJob(spark, tables, output, limits=limits).consume(
        tables, "health_probes"
    )


def health_incidents(
    spark: SparkSession, data_dir: str, limits: HealthLimits = HealthLimits()
) -> DataFrame:
    """Group consecutive unhealthy probes into incidents with their time span, peak lag and failed restart count."""
    return health.aggregate_incidents(
        _load_and_evaluate_probes(spark, data_dir, limits), limits
    )


def check_consumer_lag(
    spark: SparkSession, data_dir: str, limits: HealthLimits = HealthLimits()
) -> DataFrame:
    """Report each topic's current consumer lag by partition to identify bottlenecks."""
    tables = Tables(spark, data_dir)
    return health.get_current_partition_lag(
        tables["health_probes"], tables["topic_offsets"], limits
    )


def consumer_lag_trend(
    spark: SparkSession, data_dir: str, limits: HealthLimits = HealthLimits()
) -> DataFrame:
    """Aggregate consumer lag and output row growth by topic and hour."""
    return health.aggregate_hourly_lag(
        _load_and_evaluate_probes(spark, data_dir, limits), limits
    )


def check_table_output(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    limits: HealthLimits = HealthLimits(),
) -> DataFrame:
    """Check that the transaction events are non-empty and fresh at ``as_of``, which defaults to the current time."""
    return health.run_table_checks(Tables(spark, data_dir)["txn_events"], as_of, limits)


def check_archive_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the transaction events are non-empty and fresh as of the end of the archive period."""
    return check_table_output(spark, data_dir, ARCHIVE_END)


def freshness_timeline(
    spark: SparkSession,
    data_dir: str,
    start: datetime = ARCHIVE_START,
    end: datetime = ARCHIVE_END,
    limits: HealthLimits = HealthLimits(),
) -> DataFrame:
    """Replay the freshness check for every minute to find when the feed was stale or had future timestamps."""
    return health.compute_freshness_by_minute(
        Tables(spark, data_dir)["txn_events"], start, end, limits
    )


def _load_and_evaluate_probes(
    spark: SparkSession, data_dir: str, limits: HealthLimits
) -> DataFrame:
    tables = Tables(spark, data_dir)
    return health.evaluate_probes(
        tables["health_probes"], tables["topic_offsets"], limits
    )
