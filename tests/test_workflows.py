"""Integration tests for jobs that consume each other's output. The malformed payloads are synthetic."""

import json

import pytest

from tests.builders import timestamp_at, event, message
from tests.compare import collect_by_key, collect_tuples
from tillwatch import cli
from tillwatch.plans import alerts, health, profiles, scoring, workflows
from tillwatch.sources.store import Store


def written(message_id: int, **overrides) -> dict:
    """Build a message with the given fields overridden in its JSON payload."""
    base_message = message(event(message_id))
    return base_message | {
        "value": json.dumps(json.loads(base_message["value"]) | overrides).encode()
    }


def test_redelivery_preserves_alert_ids_and_does_not_duplicate_output(
    spark, landing, output
):
    initial_events = [
        event(1, amount=5000.0),
        *(event(i, user_id="u2") for i in range(11, 15)),
    ]
    landing.send("txn_messages", map(message, initial_events))
    before = collect_by_key(
        workflows.stream_alert_distribution(spark, landing.data_dir, output),
        "transaction_id",
    )
    landing.send(
        "txn_messages",
        map(
            message,
            [
                *initial_events,
                event(2),
                event(3),
                event(20, timestamp=timestamp_at(86404)),
            ],
        ),
    )
    after = collect_by_key(
        workflows.stream_alert_distribution(spark, landing.data_dir, output),
        "transaction_id",
    )

    assert tuple(before["t1"].values()) == (
        "t1",
        1,
        "HIGH_AMOUNT",
        1,
        0,
        1,
        timestamp_at(1),
    )
    assert tuple(after["t1"].values()) == (
        "t1",
        1,
        "HIGH_AMOUNT + RAPID_TXN",
        1,
        1,
        1,
        timestamp_at(1),
    )
    assert [after[key]["case_opened_at"] for key in ("t3", "t14", "t20")] == [
        timestamp_at(1),
        timestamp_at(11),
        timestamp_at(86404),
    ]
    assert len(after) == 8 and {
        (alert["documents"], alert["published"]) for alert in after.values()
    } == {(1, 1)}
    assert sorted(
        collect_by_key(Store(spark, f"{output}/notices").read("outbox"), "alert_id")
    ) == [1, 11, 20]
    assert collect_by_key(
        Store(spark, f"{output}/reports").read("cases"), "case_id", "alerts"
    ) == {1: 3, 11: 4, 20: 1}
    assert (
        sum(
            count
            for (count,) in collect_tuples(
                alerts.alert_kpis_daily(spark, output).select("alerts")
            )
        )
        == 8
    )


def test_refreshed_risk_scores_apply_to_next_batch(spark, landing, output):
    landing.send("txn_messages", [message(event(1))])
    scoring.stream_score_transactions(spark, landing.data_dir, output)
    landing.send("txn_events", [event(0, amount=5000.0)])
    refreshed = collect_by_key(
        profiles.refresh_risk_scores(spark, landing.data_dir, f"{output}/risks"),
        "entity",
        "risk_score",
    )
    assert (
        cli.main(["correct", "--output", output, "--scores", f"{output}/risks"], spark)
        == cli.EXIT_OK
    )

    landing.send(
        "txn_messages", [message(event(2, batch_id=2)), message(event(3, batch_id=3))]
    )
    scoring.stream_score_transactions(spark, landing.data_dir, output)
    for entity, risk_score in refreshed.items():
        applied_scores = collect_by_key(
            Store(spark, output).read("transactions"),
            "transaction_id",
            f"risk_score_{entity}",
        )
        assert applied_scores == {
            "t1": 0.1,
            "t2": risk_score,
            "t3": 0.5,
        } and risk_score not in (0.1, 0.5)


def test_profile_correction_applies_once_and_persists_until_next_update(
    spark, landing, output
):
    payments = [
        event(1),
        event(2, batch_id=2, device_type=None),
        event(3, batch_id=3),
        event(4, batch_id=4),
    ]
    landing.send(
        "user_profiles_staging",
        [{"user_id": "u1", "risk_score": 0.9, "normal_devices": ["WEB"]}],
    )
    for chunk in (payments[:3], payments[3:]):
        landing.send("txn_messages", map(message, chunk))
        scored_df = workflows.stream_profile_corrections(
            spark, landing.data_dir, output, cutoff=timestamp_at(2)
        )
    assert collect_by_key(scored_df, "batch_id", "risk_score_user") == {
        1: 0.1,
        2: 0.9,
        3: 0.9,
        4: 0.5,
    }


def test_probes_track_backlog_and_feed_health_jobs(spark, landing, output):
    landing.send(
        "txn_messages",
        [message(event(1), value=b"?"), message(event(5)), message(event(400))],
    )
    for _ in range(2):
        probes = workflows.monitor_scoring_job(
            spark,
            landing.data_dir,
            output,
            cutoff=timestamp_at(6),
            as_of=timestamp_at(700),
        )
        assert sorted(collect_tuples(probes)) == [
            (0, 3, None, 3, 0, None, None, False),
            (1, 3, 2, 1, 1, timestamp_at(5), 695.0, False),
            (2, 3, 3, 0, 2, timestamp_at(400), 300.0, True),
        ]
    assert sorted(
        collect_by_key(
            Store(spark, f"{output}/health").read("restart_requests"), "probe_id"
        )
    ) == [0, 1]
    assert health.restart_breaker(spark, f"{output}/health").count() == 3


@pytest.fixture
def recover(spark, landing, output):
    def run_recovery(*messages: dict) -> dict:
        landing.send("txn_messages", messages)
        outcomes = workflows.recover_quarantined_messages(
            spark, landing.data_dir, output
        )
        return {row[0]: row[1:] for row in collect_tuples(outcomes)}

    return run_recovery


def test_recovered_payments_trigger_rapid_rule_and_are_deduplicated(
    spark, recover, output
):
    unrecoverable = [
        written(20, amount="1e3"),
        written(21, amount="12."),
        written(22, timestamp="2025-02-30 00:00:00"),
        written(23, timestamp="2025-03-22T00:00:00+01:00"),
        written(24, timestamp="2025-03-22T00:00:00.Z"),
        written(25, amount="5", user_id=None),
    ]
    outcomes = recover(
        written(1),
        written(2, amount="-12.50"),
        written(3, timestamp="2025-03-22 00:00:03Z", amount="7"),
        written(4, transaction_id="t3", timestamp="2025-03-22T00:00:04.5Z"),
        written(5, transaction_id="t6", amount="9"),
        written(6),
        *unrecoverable,
    )
    assert (
        outcomes
        == recover()
        == {
            2: ("recovered", "t2", -12.5, timestamp_at(2), 1),
            3: ("recovered", "t3", 7.0, timestamp_at(3), 1),
            4: ("duplicate", "t3", 100.0, timestamp_at(4.5), None),
            5: ("duplicate", "t6", 9.0, timestamp_at(5), None),
            **dict.fromkeys(range(20, 26), ("unusable", None, None, None, None)),
        }
    )
    store = Store(spark, output)
    assert collect_by_key(
        store.read("alerts"), "alert_id", "severity"
    ) == dict.fromkeys([1, 2, 3, 6], "HIGH")
    quarantined = collect_by_key(store.read("quarantine"), "message_id", "value")
    assert quarantined == {row["message_id"]: row["value"] for row in unrecoverable}


def test_valid_message_replaces_recovered_duplicate(spark, recover, output):
    assert recover(written(1, amount="5000"))[1][0] == "recovered"
    assert (
        recover(written(2, transaction_id="t1") | {"batch_id": 2})[1][0] == "duplicate"
    )
    assert collect_by_key(
        Store(spark, output).read("transactions"), "transaction_id", "message_id"
    ) == {"t1": 2}
    assert Store(spark, output).read("alerts").isEmpty()
