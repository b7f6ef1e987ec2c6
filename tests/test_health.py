"""Tests for lag and freshness checks, the circuit breaker, and their output tables."""

import json

from pyspark.sql import functions as F

from tests.builders import timestamp_at, event, make_df, write_tables
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    collect_dicts,
    collect_tuples,
)
from tillwatch.operators import health
from tillwatch.plans import health as jobs
from tillwatch.plans import health_sql
from tillwatch.sources import probes
from tillwatch.sources.store import Store


def readings(*states: tuple) -> dict[str, list[dict]]:
    """Build probe and offset rows, one probe per minute, from (lag, freshness gap, restart failed) tuples."""
    tables = {"health_probes": [], "topic_offsets": []}
    for i, (lag, gap, failed) in enumerate(states):
        timestamps = {
            "check_ts": timestamp_at(60 * i),
            "latest_txn": None if gap is None else timestamp_at(60 * i - gap),
        }
        tables["health_probes"].append(
            {"probe_id": i, "topic": "payments", "restart_failed": failed, **timestamps}
        )
        if lag is not None:
            tables["topic_offsets"] += [
                {"probe_id": i, "partition_no": 0, "end_offset": lag}
            ] * 2
    return tables


def test_unhealthy_probes_produce_issue_messages_notices_and_restart_requests(
    spark, tmp_path, output
):
    cases = {
        (40_000, 300, 0): "",
        (40_001, 0, 0): "Kafka lag too high: 40001",
        (0, 300.5, 0): "DB freshness gap invalid: 300.500000",
        (0, -1, 0): "DB freshness gap invalid: -1.000000",
        (
            2**33,
            None,
            0,
        ): "Kafka lag too high: 8589934592 | DB freshness gap invalid: None",
        (None, None, 0): "Topic not found",
    }
    checks_df = jobs.health_monitor(
        spark, write_tables(tmp_path, **readings(*cases)), output
    )
    assert collect_by_key(checks_df, "probe_id", "issues") == dict(
        enumerate(cases.values())
    )

    store = Store(spark, output)
    notices = collect_by_key(store.read("health_notices"), "probe_id", "body")
    assert (
        notices.keys()
        == collect_by_key(store.read("restart_requests"), "probe_id").keys()
        == {1, 2, 3, 4, 5}
    )
    assert all(
        part in notices[2] for part in ("Lag: 0.", "300.5", "2025-03-22T00:02:00")
    )


def test_circuit_breaker_trips_on_fourth_failure_and_resets_only_when_healthy(
    spark, tmp_path, output
):
    failed = (0, None, 1)
    restarted = (0, None, 0)
    unknown = (0, None, None)
    healthy = (0, 0, 1)
    history = readings(
        failed,
        failed,
        restarted,
        failed,
        unknown,
        failed,
        restarted,
        failed,
        healthy,
        failed,
    )
    states = collect_dicts(
        jobs.restart_breaker(spark, write_tables(tmp_path, **history), output).orderBy(
            "probe_id"
        )
    )

    assert [state["failed_restarts"] for state in states] == [
        1,
        2,
        2,
        3,
        3,
        4,
        4,
        5,
        0,
        1,
    ]
    assert [state["probe_id"] for state in states if state["tripped"]] == [5, 6, 7]
    notices_df = Store(spark, output).read("critical_notices")
    assert collect_tuples(
        notices_df.select("topic", "failed_restarts", "check_ts")
    ) == [("payments", 4, timestamp_at(300))]


def test_restart_counters_persist_across_runs_with_tied_or_late_probes(
    spark, odd, odd_dir, landing, output, as_at_scale
):
    landing.send("topic_offsets", odd["topic_offsets"])
    sorted_probes = odd["health_probes"]
    assert (
        sorted_probes[47]["check_ts"] < sorted_probes[48]["check_ts"]
        and sorted_probes[97]["check_ts"] == sorted_probes[98]["check_ts"]
    )
    for batch in (
        sorted_probes[1:48],
        sorted_probes[48:98],
        sorted_probes[98:] + sorted_probes[:1],
    ):
        landing.send("health_probes", batch)
        checks_df = jobs.stream_health_monitor(spark, landing.data_dir, output)

    assert_matches_sql(checks_df, health_sql.HEALTH_CHECKS, odd_dir)
    assert (
        Store(spark, output).read("critical_notices").count()
        == checks_df.filter("newly_tripped").count()
        > 0
    )


def test_monitor_does_not_reprocess_history_for_duplicate_probe_or_lagging_topic(
    spark, landing, output
):
    first_probe = {
        "probe_id": 1,
        "topic": "payments",
        "check_ts": timestamp_at(60),
        "restart_failed": 1,
    }
    landing.send("health_probes", [first_probe])
    jobs.stream_health_monitor(spark, landing.data_dir, output)
    partitions_before = Store(spark, output).partitions("health_checks")
    landing.send(
        "health_probes",
        [
            first_probe,
            first_probe
            | {"probe_id": 2, "topic": "refunds", "check_ts": timestamp_at(59)},
        ],
    )
    checks_df = jobs.stream_health_monitor(spark, landing.data_dir, output)

    assert collect_by_key(checks_df, "probe_id", "failed_restarts") == {1: 1, 2: 1}
    assert (
        partitions_before.items()
        < Store(spark, output).partitions("health_checks").items()
    )


def test_table_checks_use_given_time_or_default_to_now(spark):
    df = make_df(spark, [event(0)])
    assert collect_tuples(health.run_table_checks(df, timestamp_at(300))) == [
        ("non_empty", 1.0, True),
        ("freshness", 300.0, True),
    ]
    assert (
        collect_by_key(
            health.run_table_checks(df, timestamp_at(-1)), "check_name", "ok"
        )["freshness"]
        is False
    )
    assert (
        collect_by_key(health.run_table_checks(df), "check_name", "ok")["freshness"]
        is False
    )
    fresh_df = df.withColumn("timestamp", F.current_timestamp())
    assert (
        collect_by_key(health.run_table_checks(fresh_df), "check_name", "ok")[
            "freshness"
        ]
        is True
    )


def test_kafka_lag_uses_offsets_of_last_committed_trigger(spark, tmp_path, output):
    store = Store(spark, output)
    assert probes.read_checkpoint_offsets(store, str(tmp_path)) == {}

    # Synthetic checkpoint offset file in the format of Spark's Kafka source.
    (tmp_path / "offsets").mkdir()
    (tmp_path / "offsets" / "4").write_text(
        "v1\n{}\n" + json.dumps({"payments": {"0": 10, "1": 7}})
    )
    store.notes["trigger"] = 4

    offsets_df = probes.get_kafka_offsets(
        store, str(tmp_path), "payments", ends={0: 12, 1: 7, 2: 1}
    )
    assert_same_rows(collect_tuples(offsets_df), [(0, 12, 10), (1, 7, 7), (2, 1, None)])


def test_table_offsets_require_only_message_ids(spark, output):
    ids_df = make_df(spark, [event(i) for i in (3, 10, 11)]).select("message_id")
    store = Store(spark, output)
    assert collect_tuples(probes.get_table_offsets(store, ids_df)) == [(0, 3, None)]
    store.notes["last_message"] = 10
    assert collect_tuples(probes.get_table_offsets(store, ids_df)) == [(0, 3, 2)]
