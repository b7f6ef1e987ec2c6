"""Stream health: consumer lag, output freshness, outages and the restart circuit breaker."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.config import HealthLimits
from tillwatch.functions.measures import max_measure, min_measure, sum_measure
from tillwatch.functions.times import (
    MINUTE,
    format_wire_time,
    hour_start,
    seconds_between,
)
from tillwatch.functions.values import flag, floor_div, fill_null
from tillwatch.operators.sequences import with_running_aggregates
from tillwatch.sources.scratch import cached, materialize

PROBE_ORDER = ("check_ts", "probe_id")

# Alerting rules match on the text of these issue messages.
LAG_ISSUE = "Kafka lag too high: %d"
GAP_ISSUE = "DB freshness gap invalid: %s"
TOPIC_ISSUE = "Topic not found"
ISSUE_SEPARATOR = " | "


def compute_partition_lag(offsets: DataFrame) -> DataFrame:
    """Compute consumer lag per probe and partition. A missing committed offset is treated as 0."""
    lag = F.col("end_offset") - fill_null("committed", 0)
    return offsets.select("probe_id", "partition_no", lag.alias("lag")).distinct()


def evaluate_probes(
    probes: DataFrame, offsets: DataFrame, limits: HealthLimits = HealthLimits()
) -> DataFrame:
    """Add each probe's ``lag``, ``gap_sec``, ``issues`` message and ``healthy`` flag."""
    lag, gap = F.col("lag"), F.col("gap_sec")
    gap_text = F.when(gap.isNull(), "None").otherwise(F.format_string("%.6f", gap))
    issues = F.concat_ws(
        ISSUE_SEPARATOR,
        F.when(lag > limits.max_lag, F.format_string(LAG_ISSUE, lag)),
        F.when(~_is_fresh(gap, limits), F.format_string(GAP_ISSUE, gap_text)),
    )
    lag_by_probe = (
        compute_partition_lag(offsets).groupBy("probe_id").agg(F.sum(lag).alias("lag"))
    )
    return (
        probes.join(lag_by_probe, "probe_id", "left")
        .withColumn("gap_sec", seconds_between("latest_txn", "check_ts"))
        .withColumn("issues", F.when(lag.isNull(), TOPIC_ISSUE).otherwise(issues))
        .withColumn(
            "healthy", fill_null(lag <= limits.max_lag, False) & _is_fresh(gap, limits)
        )
    )


def health_notices(judged: DataFrame) -> DataFrame:
    """Build an on-call email notification for each unhealthy probe."""
    body = F.format_string(
        "%s. Lag: %s. Freshness gap in seconds: %s. Checked at %s UTC. A restart was requested.",
        "issues",
        fill_null(F.col("lag").cast("string"), "unknown"),
        fill_null(F.col("gap_sec").cast("string"), "unknown"),
        format_wire_time(F.col("check_ts")),
    )
    subject = F.format_string("Stream %s is unhealthy", "topic")
    return judged.filter(~F.col("healthy")).select(
        "probe_id",
        "topic",
        "check_ts",
        "lag",
        "gap_sec",
        subject.alias("subject"),
        body.alias("body"),
    )


def restart_requests(judged: DataFrame) -> DataFrame:
    """Build one restart request per unhealthy probe for the stream supervisor."""
    return judged.filter(~F.col("healthy")).select(
        "probe_id",
        "topic",
        F.col("check_ts").alias("requested_at"),
        F.col("issues").alias("reason"),
    )


@contextmanager
def breaker_states(
    judged: DataFrame,
    limits: HealthLimits = HealthLimits(),
    counters: DataFrame | None = None,
) -> Iterator[DataFrame]:
    """Yield probes with the circuit breaker state and the ``failed_restarts`` since their topic was last healthy.

    Write the result inside the ``with`` block, while the intermediate DataFrames are cached.
    ``counters`` holds the initial ``failed_restarts`` per ``topic``; if omitted, all counts start at 0.
    """
    failures = F.col("failures")
    timeline = judged.withColumn("failures", flag(_restart_failed()))
    if counters is not None:
        # Stored counters have a null timestamp, so they sort before all probes.
        initial_counts = counters.select(
            "topic",
            F.col("failed_restarts").alias("failures"),
            F.lit(False).alias("healthy"),
        )
        timeline = timeline.unionByName(initial_counts, allowMissingColumns=True)
    failed_restarts = fill_null("earlier", 0) + failures
    preceding_measures = {"earlier": sum_measure(failures)}
    with cached(timeline), cached(
        _with_recovery(timeline).withColumn("outage", F.col("recovery.probe_id"))
    ) as outages:
        running_counts = with_running_aggregates(
            outages,
            ["topic", "outage", "healthy"],
            PROBE_ORDER,
            before=preceding_measures,
        )
        yield running_counts.filter(F.isnotnull("probe_id")).select(
            *judged.columns,
            failed_restarts.alias("failed_restarts"),
            (failed_restarts > limits.max_failed_restarts).alias("tripped"),
            (
                (failures == 1) & (failed_restarts == limits.max_failed_restarts + 1)
            ).alias("newly_tripped"),
        )


def trip_notices(states: DataFrame) -> DataFrame:
    """Build a critical notification for each circuit breaker trip."""
    subject = F.format_string("CRITICAL: automatic restarts of %s must stop", "topic")
    body = F.format_string(
        "%d restarts failed since the last healthy check, the latest at %s UTC. Someone has to step in.",
        "failed_restarts",
        format_wire_time(F.col("check_ts")),
    )
    return states.filter("newly_tripped").select(
        "probe_id",
        "topic",
        "check_ts",
        "failed_restarts",
        subject.alias("subject"),
        body.alias("body"),
    )


def aggregate_incidents(
    judged: DataFrame, limits: HealthLimits = HealthLimits()
) -> DataFrame:
    """Aggregate each topic's consecutive unhealthy probes into one row per incident."""
    incidents = (
        _with_recovery(
            materialize(
                judged.select("topic", *PROBE_ORDER, "lag", "healthy", "restart_failed")
            )
        )
        .filter(~F.col("healthy"))
        .groupBy("topic", "recovery")
        .agg(
            F.min(F.struct(*PROBE_ORDER)).alias("first"),
            F.count("*").alias("probes"),
            F.max("lag").alias("peak_lag"),
            F.count_if(_restart_failed()).alias("failed_restarts"),
        )
    )
    return incidents.select(
        F.col("first.probe_id").alias("first_probe_id"),
        "topic",
        F.col("first.check_ts").alias("started_at"),
        F.col("recovery.check_ts").alias("recovered_at"),
        "probes",
        "peak_lag",
        "failed_restarts",
        (F.col("failed_restarts") > limits.max_failed_restarts).alias("tripped"),
    )


def get_current_partition_lag(
    probes: DataFrame, offsets: DataFrame, limits: HealthLimits = HealthLimits()
) -> DataFrame:
    """Return partition lag at each topic's latest probe with offsets, along with each partition's peak lag."""
    lag_sample = F.when(F.isnotnull("lag"), F.struct(*PROBE_ORDER, "lag"))
    partition_lags = (
        probes.join(compute_partition_lag(offsets), "probe_id", "left")
        .groupBy("topic", "partition_no")
        .agg(F.max(lag_sample).alias("last"), F.max("lag").alias("peak_lag"))
    )
    topic_window = Window.partitionBy("topic")
    return (
        partition_lags.withColumn("current", F.max("last").over(topic_window))
        .filter(F.col("last.probe_id").eqNullSafe(F.col("current.probe_id")))
        .withColumn("topic_lag", F.sum("last.lag").over(topic_window))
        .select(
            "topic",
            "partition_no",
            "last.probe_id",
            "last.lag",
            "topic_lag",
            "peak_lag",
        )
        .withColumn("ok", fill_null(F.col("topic_lag") <= limits.max_lag, False))
    )


def aggregate_hourly_lag(
    judged: DataFrame, limits: HealthLimits = HealthLimits()
) -> DataFrame:
    """Aggregate consumer lag and output table growth by topic and hour."""
    sort_key = F.when(F.isnotnull("stored_rows"), F.struct(*PROBE_ORDER))
    return judged.groupBy("topic", hour_start("check_ts").alias("hour_start")).agg(
        F.count("*").alias("probes"),
        F.count_if(F.col("lag") > limits.max_lag).alias("over_limit"),
        F.avg("lag").alias("avg_lag"),
        F.max("lag").alias("max_lag"),
        (F.max_by("stored_rows", sort_key) - F.min_by("stored_rows", sort_key)).alias(
            "rows_added"
        ),
    )


def run_table_checks(
    table: DataFrame,
    as_of: datetime | None = None,
    limits: HealthLimits = HealthLimits(),
) -> DataFrame:
    """Check that the table is non-empty and fresh at ``as_of`` (default: now), returning one row per check."""
    row_count = F.count("*")
    gap = seconds_between(
        F.max("timestamp"), F.current_timestamp() if as_of is None else F.lit(as_of)
    )
    checks = [
        F.struct(
            F.lit(name).alias("check_name"),
            value.cast("double").alias("measured"),
            passed.alias("ok"),
        )
        for name, value, passed in [
            ("non_empty", row_count, row_count > 0),
            ("freshness", gap, _is_fresh(gap, limits)),
        ]
    ]
    return table.agg(F.array(*checks).alias("checks")).select(F.inline("checks"))


def compute_freshness_by_minute(
    events: DataFrame,
    start: datetime,
    end: datetime,
    limits: HealthLimits = HealthLimits(),
) -> DataFrame:
    """Reconstruct freshness check results at one-minute intervals from ``start`` through ``end``."""
    num_checks = (end - start) // timedelta(minutes=1) + 1
    start_micros = F.unix_micros(F.lit(start))
    first_visible_minute = F.greatest(
        -floor_div(start_micros - F.unix_micros("received_at"), MINUTE), F.lit(0)
    )
    arrivals = events.select(
        first_visible_minute.alias("minute"), "received_at", "timestamp"
    ).filter(F.col("minute") < num_checks)
    time_spine = events.sparkSession.range(num_checks).toDF("minute")
    arrivals_by_minute = materialize(
        arrivals.unionByName(time_spine, allowMissingColumns=True)
        .groupBy("minute")
        .agg(
            F.count("received_at").alias("arrived"), F.max("timestamp").alias("newest")
        )
    )
    preceding_measures = {
        "arrived_earlier": sum_measure("arrived"),
        "newest_earlier": max_measure("newest"),
    }
    return (
        with_running_aggregates(
            arrivals_by_minute, [], ["minute"], before=preceding_measures
        )
        .select(
            F.timestamp_micros(start_micros + F.col("minute") * MINUTE).alias(
                "check_ts"
            ),
            (F.col("arrived") + fill_null("arrived_earlier", 0)).alias("visible_rows"),
            F.greatest("newest", "newest_earlier").alias("latest_txn"),
        )
        .withColumn("gap_sec", seconds_between("latest_txn", "check_ts"))
        .withColumn("fresh", _is_fresh(F.col("gap_sec"), limits))
    )


def _is_fresh(gap: Column, limits: HealthLimits) -> Column:
    """Check the freshness gap. A negative gap fails because it indicates clock skew, which could mask a stall."""
    return fill_null(gap.between(0, limits.max_gap_seconds), False)


def _restart_failed() -> Column:
    return ~F.col("healthy") & F.col("restart_failed").eqNullSafe(1)


def _with_recovery(judged: DataFrame) -> DataFrame:
    """Add the topic's next healthy probe as ``recovery``. All probes in the same outage share this value."""
    next_healthy = min_measure(F.when(F.col("healthy"), F.struct(*PROBE_ORDER)))
    return with_running_aggregates(
        judged, ["topic"], PROBE_ORDER, after={"recovery": next_healthy}
    )
