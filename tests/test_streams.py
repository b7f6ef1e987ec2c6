"""Tests that stateful streaming jobs produce the same tables regardless of micro-batch boundaries and restarts."""

import pytest

from tests.builders import timestamp_at, event, write_tables
from tests.compare import assert_matches_sql, assert_same_rows, collect_tuples
from tests.landing import split_rows
from tillwatch.plans import streams, streams_sql
from tillwatch.schemas import ALERT_LOG_SCHEMA
from tillwatch.session import overridden
from tillwatch.sources.feeds import TRIGGER_BYTES_CONF
from tillwatch.sources.store import Store
from tillwatch.sources.tables import Tables
from tillwatch.streaming.dashboard import HourlyDashboardJob
from tillwatch.streaming.firsts import DedupJob, HighSeverityFeedJob, NewDeviceJob
from tillwatch.streaming.notices import ThrottledNoticesJob
from tillwatch.streaming.user_stats import UserStatsJob
from tillwatch.streaming.velocity import VelocityJob
from tillwatch.streaming.windows import RapidWindowsJob, SessionsJob

# Each entry is (job class, profile tables, extra keyword arguments, source table, reference SQL).
JOBS = [
    (DedupJob, [], {}, "txn_events", streams_sql.FIRST_ARRIVALS),
    (
        RapidWindowsJob,
        [],
        {"slide": "12 hours"},
        "txn_events",
        streams_sql.RAPID_SLIDING_WINDOWS,
    ),
    (VelocityJob, [], {}, "txn_events", streams_sql.RAPID_PAYMENTS),
    (SessionsJob, [], {}, "txn_events", streams_sql.SESSIONS),
    (UserStatsJob, [], {}, "txn_events", streams_sql.USER_STATS),
    (NewDeviceJob, ["user_profiles"], {}, "txn_events", streams_sql.NEW_DEVICES),
    (
        HourlyDashboardJob,
        ["merchant_profiles"],
        {},
        "txn_events",
        streams_sql.HOURLY_METRICS,
    ),
    (HighSeverityFeedJob, [], {}, "alert_log", streams_sql.HIGH_SEVERITY_FEED),
    (
        ThrottledNoticesJob,
        [],
        {"stretch_size": 10},
        "alert_log",
        streams_sql.THROTTLED_NOTICES,
    ),
]


@pytest.mark.parametrize(
    "kind, profiles, settings, source, statement",
    JOBS,
    ids=[job[0].__name__ for job in JOBS],
)
def test_exactly_once_across_restarts_and_out_of_order_files(
    spark,
    odd,
    odd_dir,
    landing,
    output,
    as_at_scale,
    kind,
    profiles,
    settings,
    source,
    statement,
):
    tables = Tables(spark, odd_dir)
    first_chunk, *later_chunks = split_rows(
        odd[source],
        "alert_id" if source == "alert_log" else "message_id",
        [60, 350, 700],
    )
    for stream in landing.deliveries(source, [*later_chunks, first_chunk]):
        job = kind(
            spark, *(tables[name] for name in profiles), output=output, **settings
        )
        job.run(stream)

    assert job.tables().version == 4
    assert_matches_sql(job.result(), statement, odd_dir)


@pytest.mark.parametrize(
    "job, statement",
    [
        pytest.param(
            streams.stream_dedup_transactions,
            streams_sql.FIRST_ARRIVALS,
            id="first arrivals",
        ),
        pytest.param(
            streams.stream_rapid_tumbling,
            streams_sql.RAPID_TUMBLING_WINDOWS,
            id="windows",
        ),
    ],
)
def test_ingests_unordered_files_incrementally_in_small_triggers(
    spark, odd, odd_dir, landing, output, job, statement
):
    early_events, later_events = split_rows(odd["txn_events"], "message_id", [600])
    landing.send("txn_events", later_events[::2])
    landing.send("txn_events", later_events[1::2])
    with overridden(spark, {TRIGGER_BYTES_CONF: "1"}):
        job(spark, landing.data_dir, output)
    landing.send("txn_events", early_events)

    assert_matches_sql(job(spark, landing.data_dir, output), statement, odd_dir)
    assert Store(spark, output).version == 3


def test_late_payment_merges_two_sessions(spark, landing, output):
    payments = [
        event(i, timestamp=timestamp_at(seconds))
        for i, seconds in enumerate([0, 3600, 5400.000001, 1800])
    ]
    job = SessionsJob(spark, output=output)
    for stream in landing.deliveries("txn_events", [payments[:3], payments[3:]]):
        job.run(stream)
    assert_same_rows(
        collect_tuples(job.result().select("first_ts", "last_ts", "txn_count")),
        [
            (timestamp_at(0), timestamp_at(3600), 3),
            (timestamp_at(5400.000001), timestamp_at(5400.000001), 1),
        ],
    )


def test_late_payment_flags_subsequent_payment_once_and_backlog_is_not_flagged(
    spark, landing, output
):
    event_seconds = [3700, 3800, 7000, 20_000, 30_000, 3400, 3500]
    payments = [
        event(i, timestamp=timestamp_at(seconds))
        for i, seconds in enumerate(event_seconds)
    ]
    lower_id_duplicate = event(-1, transaction_id="t6", timestamp=timestamp_at(50_000))
    job = VelocityJob(spark, output)
    flagged_per_run = []
    for stream in landing.deliveries(
        "txn_events",
        [*split_rows(payments, "message_id", [5, 6]), [lower_id_duplicate]],
    ):
        job.run(stream)
        flagged_per_run.append(
            sorted(collect_tuples(job.result().select("transaction_id")))
        )
    assert flagged_per_run == [[], [("t2",)], [("t1",), ("t2",)], [("t2",)]]


def test_late_rows_are_dropped_only_when_lateness_is_set(spark, landing):
    payments = [
        event(i, timestamp=timestamp_at(seconds))
        for i, seconds in enumerate([0, 1, 2, 3, 5 * 86400, 4])
    ]
    job_with_limit = RapidWindowsJob(spark, lateness="1 hour")
    job_without_limit = RapidWindowsJob(spark)
    for stream in landing.deliveries("txn_events", [payments[:5], payments[5:]]):
        job_with_limit.run(stream)
        job_without_limit.run(stream)

    assert collect_tuples(job_with_limit.result().select("txn_count")) == [(4,)]
    assert collect_tuples(job_without_limit.result().select("txn_count")) == [(5,)]


def test_dashboard_reads_and_rewrites_only_affected_day_partitions(
    spark, landing, output, monkeypatch
):
    landing.send("txn_events", [event(1), event(2, timestamp=timestamp_at(86400))])
    streams.stream_dashboard_hourly(spark, landing.data_dir, output)
    (first_day, first_day_path), second_day_entry = (
        Store(spark, output).partitions("hourly_figures").items()
    )
    original_read = Store.read
    requested_partitions = []

    def spy_read(store, name, layout=None, only=None):
        requested_partitions.append(only)
        return original_read(store, name, layout, only)

    monkeypatch.setattr(Store, "read", spy_read)
    landing.send("txn_events", [event(3)])
    metrics_df = streams.stream_dashboard_hourly(spark, landing.data_dir, output)

    assert requested_partitions[:-1] == [{first_day}]
    assert collect_tuples(metrics_df.orderBy("hour_start").select("txn_count")) == [
        (2,),
        (1,),
    ]
    partitions = Store(spark, output).partitions("hourly_figures")
    assert (
        second_day_entry in partitions.items()
        and partitions[first_day] != first_day_path
    )


def test_suppressed_alerts_do_not_extend_cooldown(spark, tmp_path):
    alert_seconds = [0, 3599.999999, -9000, 3600, 7000, 100, 7200, 50_000]
    alert_log = [
        dict.fromkeys(ALERT_LOG_SCHEMA)
        | {
            "alert_id": i,
            "user_id": "u1",
            "severity": "HIGH",
            "created_at": timestamp_at(seconds),
        }
        for i, seconds in enumerate(alert_seconds)
    ]
    notices = streams.stream_throttled_notices(
        spark, write_tables(tmp_path, alert_log=alert_log)
    )
    assert_same_rows(
        collect_tuples(notices.select("alert_id", "suppressed")),
        [(0, 2), (3, 2), (6, 0), (7, 0)],
    )
