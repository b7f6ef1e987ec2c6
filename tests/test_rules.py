"""Tests for rule and detector boundary conditions and the resulting alerts."""

import json
import math
from datetime import datetime

from tests.builders import timestamp_at, event, finite_or_none, make_df, write_tables
from tests.compare import (
    assert_same_rows,
    collect_by_key,
    collect_dicts,
    collect_tuples,
)
from tillwatch.config import Rules
from tillwatch.operators import detectors, scoring
from tillwatch.plans import alerts, detection
from tillwatch.schemas import ALERT_SCHEMA, MERCHANT_PROFILE_SCHEMA, USER_PROFILE_SCHEMA
from tillwatch.sources.store import Store


def test_high_amount_rule_flags_only_nan_and_amounts_above_threshold(spark):
    amounts = [1200.0, 1200.01, math.nan, -5000.0]
    payments_df = make_df(
        spark, [event(i, amount=amount) for i, amount in enumerate(amounts)]
    )
    assert collect_by_key(
        scoring.score(payments_df), "message_id", "fraud_high_amount"
    ) == {0: 0, 1: 1, 2: 1, 3: 0}


def test_rapid_rule_flags_all_user_payments_in_batch_when_count_exceeds_threshold(
    spark,
):
    batch_ids = [1, 1, 1, 2, 2, 2, 2]
    payments_df = make_df(
        spark, [event(i, batch_id=batch_id) for i, batch_id in enumerate(batch_ids)]
    )

    def get_rapid_flags(rules: Rules) -> list[int]:
        return [
            row["fraud_rapid_txn"]
            for row in collect_dicts(
                scoring.score(payments_df, rules).orderBy("message_id")
            )
        ]

    assert get_rapid_flags(Rules()) == [0, 0, 0, 1, 1, 1, 1]
    assert get_rapid_flags(Rules(rapid_count=4)) == [0] * 7


def test_alerts_are_classified_by_triggered_rules(spark):
    non_rapid_events = [
        event(1, user_id="calm"),
        event(2, user_id="calm", amount=2000.0),
    ]
    rapid_events = [event(3, amount=2000.0), event(4), event(5), event(6)]
    alerts_df = scoring.raise_alerts(
        scoring.score(make_df(spark, non_rapid_events + rapid_events))
    )

    assert_same_rows(
        collect_tuples(
            alerts_df.select(
                "transaction_id", "fraud_type", "severity", "created_at", "model_score"
            )
        ),
        [
            ("t2", "HIGH_AMOUNT", "MEDIUM", timestamp_at(2), 0.0),
            ("t3", "HIGH_AMOUNT + RAPID_TXN", "HIGH", timestamp_at(3), 0.0),
            *((f"t{i}", "RAPID_TXN", "HIGH", timestamp_at(i), 0.0) for i in (4, 5, 6)),
        ],
    )


def test_velocity_window_is_inclusive_and_stays_exact_after_large_amount_expires(spark):
    times_and_amounts = [
        (0, 1e300),
        (3600, 1.0),
        (3600, 2.0),
        (3600.000001, 4.0),
        (7200.000001, math.nan),
    ]
    payments = [
        event(i, timestamp=timestamp_at(seconds), amount=amount)
        for i, (seconds, amount) in enumerate(times_and_amounts)
    ]
    velocity_df = detectors.with_velocity(make_df(spark, payments)).orderBy(
        "message_id"
    )

    expected = [(1, 1e300), (3, 1e300), (3, 1e300), (3, 7.0), (2, 4.0)]
    assert (
        collect_tuples(velocity_df.select("recent_count", "recent_amount")) == expected
    )


def test_profile_detectors_return_ordered_flags_and_require_profile(spark):
    users = [
        {
            "user_id": "u1",
            "home_country": "XA",
            "avg_amount": 100.0,
            "normal_devices": [None, "MOBILE"],
        }
    ]
    merchants = [
        {"merchant_id": "m1", "risk_score": 0.7},
        {"merchant_id": "m2", "risk_score": 0.71},
    ]
    payments = [
        event(1, amount=400.0),
        event(2, amount=400.01, country="XB", merchant_id="m2"),
        event(3, device_type="WEB"),
        event(4, country=None, device_type=None, amount=math.inf),
        event(5, user_id="stranger", merchant_id="unknown", amount=9999.0),
    ]
    anomalies_df = detectors.detect_profile_anomalies(
        make_df(spark, payments),
        make_df(spark, users, USER_PROFILE_SCHEMA),
        make_df(spark, merchants, MERCHANT_PROFILE_SCHEMA),
    )
    assert collect_by_key(anomalies_df, "transaction_id", "flags") == {
        "t2": ["HIGH_AMOUNT", "GEO_DEVICE_CHANGE", "HIGH_RISK_MERCHANT"],
        "t3": ["GEO_DEVICE_CHANGE"],
    }


def test_backfill_overwrites_previous_backfill(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path, txn_events=[event(1, amount=1500.0), event(2), event(3, user_id=None)]
    )
    detection.backfill_alerts(spark, data_dir, output, Rules(high_amount=50.0))
    detection.backfill_scored_transactions(spark, data_dir, output)

    store = Store(spark, output)
    assert collect_by_key(store.read("transactions"), "transaction_id", "is_fraud") == {
        "t1": 1,
        "t2": 0,
    }
    assert collect_by_key(store.read("alerts"), "transaction_id", "fraud_type") == {
        "t1": "HIGH_AMOUNT"
    }
    assert collect_by_key(store.read("quarantine"), "transaction_id", "bad_fields") == {
        "t3": ["user_id"]
    }


def test_alert_documents_match_first_alert_per_transaction_and_are_exported_once(
    spark, odd, odd_dir, tmp_path, output
):
    sorted_alerts = sorted(odd["alert_log"], key=lambda alert: alert["alert_id"])
    alerts.alert_documents(
        spark, write_tables(tmp_path, alert_log=sorted_alerts[:100]), output
    )
    documents = collect_by_key(alerts.alert_documents(spark, odd_dir, output), "doc_id")

    first_alerts = {
        alert["transaction_id"]: alert
        for alert in reversed(sorted_alerts)
        if alert["transaction_id"] is not None
    }
    assert documents.keys() == first_alerts.keys()
    for doc_id, alert in first_alerts.items():
        parsed = json.loads(documents[doc_id]["document"])
        parsed["created_at"] = parsed["created_at"] and datetime.fromisoformat(
            parsed["created_at"]
        )
        assert parsed == {name: alert[name] for name in ALERT_SCHEMA} | {
            "amount": finite_or_none(alert["amount"])
        }
        assert documents[doc_id]["alert_id"] == alert["alert_id"]
    assert_same_rows(
        collect_tuples(spark.read.text(output)),
        [(row["document"],) for row in documents.values()],
    )
