"""Boundary tests with hand-computed results for jobs that are otherwise checked against reference SQL."""

import pytest

from tests.builders import timestamp_at, event, write_tables
from tests.compare import collect_by_key, collect_tuples
from tillwatch.models import scorecard
from tillwatch.plans import alerts, detection, ingest, learning


def test_exact_one_day_gap_extends_case_and_replayed_alert_does_not_merge_cases(
    spark, tmp_path
):
    alert_specs = [
        (1, "a", 0),
        (2, "b", 86400),
        (3, "c", 172800.000001),
        (4, "a", 100_000),
    ]
    alert_log = [
        {
            "alert_id": alert_id,
            "transaction_id": transaction_id,
            "user_id": "u1",
            "created_at": timestamp_at(seconds),
        }
        for alert_id, transaction_id, seconds in alert_specs
    ]
    cases_df = alerts.alert_cases(spark, write_tables(tmp_path, alert_log=alert_log))
    actual = sorted(collect_tuples(cases_df.select("case_id", "alerts", "closed_at")))
    assert actual == [
        (1, 2, timestamp_at(86400)),
        (3, 1, timestamp_at(alert_specs[2][2])),
    ]


def test_row_is_late_only_when_over_one_hour_behind_earlier_batch(spark, tmp_path):
    event_specs = [(1, 7200), (1, 0), (2, 3600), (2, 3599.999999)]
    events = [
        event(i, batch_id=batch_id, timestamp=timestamp_at(seconds))
        for i, (batch_id, seconds) in enumerate(event_specs)
    ]
    assert list(
        collect_by_key(
            ingest.late_arrivals(spark, write_tables(tmp_path, txn_events=events)),
            "message_id",
        )
    ) == [3]


def test_batch_uses_profile_from_latest_prior_batch_with_device(spark, tmp_path):
    events = [
        event(1, amount=10.0),
        event(2, amount=30.0),
        event(3, batch_id=2, amount=500.0, device_type=None),
        event(4, batch_id=3, amount=60.0),
    ]
    data_dir = write_tables(
        tmp_path,
        txn_events=events,
        user_profiles=[{"user_id": "u1", "avg_amount": 5.0}],
    )
    scored_df = detection.score_with_evolving_profiles(spark, data_dir).orderBy(
        "transaction_id"
    )
    assert collect_tuples(scored_df.select("source_batch", "amount_ratio")) == [
        (None, 2.0),
        (None, 6.0),
        (1, 25.0),
        (1, 3.0),
    ]


def test_raises_when_rule_weights_do_not_converge(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scorecard, "_MAX_STEPS", 1)
    labels = [{"transaction_id": f"t{i}", "confirmed_fraud": i} for i in (0, 1)]
    data_dir = write_tables(
        tmp_path, txn_events=[event(0), event(1, amount=5000.0)], txn_labels=labels
    )
    with pytest.raises(RuntimeError, match="did not settle"):
        learning.learned_rule_weights(spark, data_dir)
