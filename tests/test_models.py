"""Tests that the models detect fraud injected into synthetic payments, without label leakage."""

import math
import re
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest

from tests.builders import (
    expected_accepted_events,
    timestamp_at,
    event,
    finite_or_none,
    make_df,
    write_tables,
)
from tests.compare import collect_by_key, collect_dicts
from tests.landing import split_rows
from tillwatch.models.fraud import with_model_features
from tillwatch.operators.skew import lookup
from tillwatch.plans import learning
from tillwatch.plans.learning import TRAINING_CUTOFF
from tillwatch.schemas import EVENT_SCHEMA, MERCHANT_PROFILE_SCHEMA, USER_PROFILE_SCHEMA
from tillwatch.sources.store import Store
from tillwatch.sources.tables import Tables
from tillwatch.streaming.learning import ModelScoringJob, RetrainingJob


@pytest.fixture(scope="module")
def tables(odd):
    """Extend the edge-case tables with users and payments with 10% fraud: amount spikes, often abroad or on a new device."""
    rng = Random(5)
    customers = [
        {
            "user_id": f"c{i}",
            "home_country": "XA",
            "avg_amount": 100.0 + i,
            "normal_devices": ["MOBILE"],
        }
        for i in range(300)
    ]
    events, label_rows = [], []
    for i in range(2000, 5000):
        customer = rng.choice(customers)
        is_fraud = rng.random() < 0.1
        seconds = 100 * (i - 2000)
        amount = customer["avg_amount"] * (
            rng.uniform(2, 8) if is_fraud else rng.uniform(0.6, 1.4)
        )
        fraud_signals = (
            rng.choice([{"country": "XB"}, {"device_type": "WEB"}, {}])
            if is_fraud
            else {}
        )
        arrival_fields = {
            "batch_id": i // 5,
            "received_at": timestamp_at(seconds),
            "timestamp": timestamp_at(seconds),
        }
        events.append(
            event(
                i,
                user_id=customer["user_id"],
                amount=amount,
                **arrival_fields,
                **fraud_signals,
            )
        )
        label_rows.append(
            {
                "transaction_id": f"t{i}",
                "confirmed_fraud": int(is_fraud),
                "labeled_at": timestamp_at(seconds + 3600),
            }
        )
    return odd | {
        "txn_events": odd["txn_events"] + events,
        "txn_labels": odd["txn_labels"] + label_rows,
        "user_profiles": odd["user_profiles"] + customers,
    }


@pytest.fixture(scope="module")
def data_dir(tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("planted"), **tables)


@pytest.fixture(scope="module")
def payments(tables):
    """Return accepted transactions by ID, with the flags of the high-amount and rapid-transaction rules."""
    rows = expected_accepted_events(tables["txn_events"])
    batch_counts = Counter((row["user_id"], row["batch_id"]) for row in rows)
    return {
        row["transaction_id"]: row
        | {
            "high": not row["amount"] <= 1200,
            "rapid": batch_counts[row["user_id"], row["batch_id"]] > 3,
        }
        for row in rows
    }


@pytest.fixture(scope="module")
def labels(tables):
    labeled_rows = [
        row for row in tables["txn_labels"] if row["confirmed_fraud"] is not None
    ]
    return dict(
        sorted((row["transaction_id"], row["confirmed_fraud"]) for row in labeled_rows)
    )


@pytest.fixture(scope="module")
def models(tmp_path_factory):
    return str(tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module")
def scores(spark, data_dir, models):
    return collect_by_key(
        learning.fraud_model_scores(spark, data_dir, models),
        "transaction_id",
        "model_score",
    )


def roc_auc(scores: dict[str, float], labels: dict[str, int]) -> float:
    positive_scores, negative_scores = (
        np.array([scores[key] for key in scores if labels.get(key) == label])
        for label in (1, 0)
    )
    return (1 + np.sign(positive_scores[:, None] - negative_scores).mean()) / 2


def test_fraud_model_achieves_high_auc_on_holdout_set(scores, payments, labels):
    assert scores.keys() == {
        key for key, row in payments.items() if row["timestamp"] >= TRAINING_CUTOFF
    }
    assert all(0 <= score <= 1 for score in scores.values())
    assert roc_auc(scores, labels) > 0.85


def test_threshold_metrics_count_scores_at_or_above_threshold(
    spark, data_dir, scores, payments, labels
):
    metrics_by_threshold = collect_by_key(
        learning.fraud_model_thresholds(spark, data_dir), "threshold"
    )
    fraud_ids = {key for key in scores if labels.get(key) == 1}

    assert sorted(metrics_by_threshold) == [step / 20 for step in range(20)]
    for threshold, metrics in metrics_by_threshold.items():
        alerts = {key for key, score in scores.items() if score >= threshold}
        true_positives, labeled_alerts = alerts & fraud_ids, alerts & labels.keys()
        expected = {
            "threshold": threshold,
            "alerts": len(alerts),
            "true_pos": len(true_positives),
            "false_pos": len(labeled_alerts - true_positives),
            "caught_amount": sum(
                finite_or_none(payments[key]["amount"]) or 0 for key in true_positives
            ),
            "precision": (
                len(true_positives) / len(labeled_alerts) if labeled_alerts else None
            ),
            "recall": len(true_positives) / len(fraud_ids),
        }
        assert metrics == pytest.approx(expected)


def test_streaming_scores_match_batch_when_holdout_labels_are_flipped(
    spark, tables, payments, scores, tmp_path
):
    flipped_labels = [
        (
            row | {"confirmed_fraud": int(not row["confirmed_fraud"])}
            if row["transaction_id"] in scores
            else row
        )
        for row in tables["txn_labels"]
    ]
    data_dir = write_tables(tmp_path, **tables | {"txn_labels": flipped_labels})
    alerts = collect_by_key(
        learning.stream_model_scored_alerts(spark, data_dir), "transaction_id"
    )

    assert alerts.keys() == {
        key for key in scores if payments[key]["high"] or payments[key]["rapid"]
    }
    for key, alert in alerts.items():
        assert alert["severity"] == ("HIGH" if payments[key]["rapid"] else "MEDIUM")
        assert alert["model_score"] == pytest.approx(scores[key], abs=1e-6)


def test_batch_counts_and_user_join_share_one_payment_shuffle(spark, as_at_scale):
    events = [
        event(i, user_id="guest" if i % 2 else f"u{i // 4}", batch_id=i // 50)
        for i in range(120)
    ]
    users_df = make_df(
        spark,
        [{"user_id": key, "risk_score": 0.4} for key in ("guest", "u1")],
        USER_PROFILE_SCHEMA,
    )
    features_df = with_model_features(
        make_df(spark, events, EVENT_SCHEMA),
        users_df,
        make_df(spark, [], MERCHANT_PROFILE_SCHEMA),
    )

    plan = spark._jvm.PythonSQLUtils.explainString(
        features_df._jdf.queryExecution(), "formatted"
    )
    assert (
        len(
            re.findall(
                r"Exchange\nInput .*ip_address.*\nArguments: hashpartitioning\(user_id",
                plan,
            )
        )
        == 1
    )
    batch_counts = Counter((row["user_id"], row["batch_id"]) for row in events)
    rows = features_df.select(
        "transaction_id", "user_id", "batch_id", "batch_count", "inputs.user_risk"
    ).collect()
    assert sorted(row.transaction_id for row in rows) == sorted(
        row["transaction_id"] for row in events
    )
    for row in rows:
        assert row.batch_count == batch_counts[row.user_id, row.batch_id]
        assert row.user_risk == (0.4 if row.user_id in ("guest", "u1") else 0.1)


def test_splitting_batch_across_triggers_preserves_scores(
    spark, tables, data_dir, models, scores, landing, output
):
    job = ModelScoringJob(
        spark, models, *Tables(spark, data_dir).profiles, output=output
    )
    for stream in landing.deliveries(
        "txn_events", split_rows(tables["txn_events"], "message_id", [1035])
    ):
        job.run(stream)
    streaming_scores = collect_by_key(job.result(), "transaction_id", "model_score")
    assert {key: streaming_scores[key] for key in scores} == pytest.approx(scores)


def test_each_day_is_scored_by_model_trained_on_previous_days(
    spark, data_dir, payments, labels
):
    scored = collect_by_key(
        learning.stream_model_refresh(spark, data_dir, period=timedelta(days=1)),
        "transaction_id",
    )

    days = {
        key: (row["received_at"] - timestamp_at(0)).days
        for key, row in payments.items()
    }
    assert {key: row["model_version"] for key, row in scored.items()} == {
        key: day or None for key, day in days.items()
    }
    assert all(
        (row["model_score"] is None) == (days[key] == 0) for key, row in scored.items()
    )
    assert (
        roc_auc(
            {
                key: row["model_score"]
                for key, row in scored.items()
                if row["model_version"]
            },
            labels,
        )
        > 0.85
    )


def test_unlabeled_transactions_are_filtered_out_before_label_join(
    spark, as_at_scale, landing, output, monkeypatch
):
    def spy_lookup(labels_df, transactions_df, *args):
        join_input_counts.append(transactions_df.count())
        return lookup(labels_df, transactions_df, *args)

    join_input_counts = []
    expected_labels = {f"t{i}": 0 for i in range(0, 500, 25)}
    monkeypatch.setattr("tillwatch.streaming.learning.lookup", spy_lookup)
    landing.send("txn_events", map(event, range(500)))
    landing.send(
        "txn_labels",
        [
            {"transaction_id": key, "confirmed_fraud": 0}
            for key in (*expected_labels, "unseen", None)
        ],
    )
    assert learning.stream_model_refresh(spark, landing.data_dir, output).count() == 500

    store = Store(spark, output)
    assert join_input_counts == [len(expected_labels)]
    assert (
        collect_by_key(store.read("examples"), "transaction_id", "confirmed_fraud")
        == expected_labels
    )
    assert collect_by_key(
        store.read("waiting_verdicts"), "transaction_id", "confirmed_fraud"
    ) == {"unseen": 0, None: 0}


def test_running_stream_switches_to_retrained_models_without_losing_labels(
    spark, landing
):
    def make_label(
        message_id: int, confirmed_fraud: int, seconds: float | None
    ) -> dict:
        return {
            "transaction_id": f"t{message_id}",
            "confirmed_fraud": confirmed_fraud,
            "labeled_at": seconds and timestamp_at(seconds),
        }

    def send_and_wait(message_id: int, seconds: float, *label_rows: dict) -> None:
        landing.send("txn_labels", label_rows)
        query.processAllAvailable()
        landing.send(
            "txn_events",
            [event(message_id, batch_id=message_id, received_at=timestamp_at(seconds))],
        )
        while job.tables().notes.get("last_message") != message_id:
            query.processAllAvailable()

    inputs = Tables(spark, landing.data_dir)
    job = RetrainingJob(
        spark, inputs.stream("txn_labels"), *inputs.profiles, timedelta(days=1)
    )
    with job.running(inputs.stream("txn_events"), "100 milliseconds") as query:
        send_and_wait(1, 1, make_label(1, 0, 5), make_label(3, 0, 6))
        send_and_wait(2, 86400)
        partitions_before = job.tables().partitions("examples")
        send_and_wait(3, 86401, make_label(2, 0, None))
        assert job.tables().partitions("examples") == partitions_before
        send_and_wait(4, 2 * 86400)

    assert collect_by_key(job.result(), "transaction_id", "model_version") == {
        "t1": None,
        "t2": 1,
        "t3": 1,
        "t4": 2,
    }
    assert [model["examples"] for _, model in job.tables().notes["models"]] == [1, 3]


def test_rule_weights_minimize_regularized_log_loss(
    spark, tables, data_dir, payments, labels
):
    home_countries = {
        row["user_id"]: row["home_country"] for row in tables["user_profiles"]
    }
    risky_merchants = {
        row["merchant_id"]
        for row in tables["merchant_profiles"]
        if (finite_or_none(row["risk_score"]) or 0) > 0.7
    }

    def build_features(row: dict) -> list[bool]:
        countries = {row["country"], home_countries.get(row["user_id"])}
        return [
            True,
            row["high"],
            row["rapid"],
            len(countries - {None}) == 2,
            row["merchant_id"] in risky_merchants,
        ]

    weights_by_term = collect_by_key(
        learning.learned_rule_weights(spark, data_dir), "term", "weight"
    )
    weights = np.array(
        [
            weights_by_term[term]
            for term in "intercept high_amount rapid geo_change risky_merchant".split()
        ]
    )
    labeled_ids = [key for key in payments if key in labels]
    design_matrix = np.array(
        [build_features(payments[key]) for key in labeled_ids], float
    )
    residuals = 1 / (1 + np.exp(-design_matrix @ weights)) - [
        labels[key] for key in labeled_ids
    ]
    gradient = design_matrix.T @ residuals / len(labeled_ids) + 0.01 * weights * [
        0,
        1,
        1,
        1,
        1,
    ]
    assert np.abs(gradient).max() < 1e-10


def test_anomaly_scores_detect_fraud_without_labels(
    spark, tables, data_dir, payments, labels, tmp_path
):
    scored = collect_by_key(
        learning.unsupervised_anomaly_scores(spark, data_dir), "transaction_id"
    )
    unlabeled_dir = write_tables(tmp_path, **tables | {"txn_labels": []})
    unlabeled_scores = collect_by_key(
        learning.unsupervised_anomaly_scores(spark, unlabeled_dir),
        "transaction_id",
        "anomaly_score",
    )

    assert {key: row["label"] for key, row in scored.items()} == {
        key: labels.get(key) for key in payments
    }
    assert {
        key: row["anomaly_score"] for key, row in scored.items()
    } == unlabeled_scores
    assert all(map(math.isfinite, unlabeled_scores.values()))
    assert roc_auc(unlabeled_scores, labels) > 0.85


def test_segmentation_computes_user_features_and_reduces_within_cluster_variance(
    spark, data_dir, payments
):
    payments_by_user = defaultdict(list)
    for row in payments.values():
        if math.isfinite(row["amount"]):
            payments_by_user[row["user_id"]].append(
                [
                    math.log1p(max(row["amount"], 0)),
                    row["device_type"] == "WEB",
                    row["high"],
                ]
            )
    users = collect_by_key(learning.user_behavior_segments(spark, data_dir), "user_id")

    assert users.keys() == payments_by_user.keys()
    feature_names = ("log_count", "mean_log_amount", "web_share", "high_share")
    features = np.array(
        [[users[user][name] for name in feature_names] for user in payments_by_user]
    )
    np.testing.assert_allclose(
        features,
        [
            [math.log(len(rows)), *np.mean(rows, axis=0)]
            for rows in payments_by_user.values()
        ],
    )

    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([users[user]["segment"] for user in payments_by_user])
    assert set(segments) == set(range(5))
    inertia = sum(
        scaled_features[segments == segment].var(axis=0).sum()
        * (segments == segment).sum()
        for segment in range(5)
    )
    assert inertia <= 0.6 * (scaled_features**2).sum()


def test_models_fall_back_to_defaults_with_single_training_example(spark, tmp_path):
    payments = [event(1), event(2, timestamp=TRAINING_CUTOFF)]
    data_dir = write_tables(
        tmp_path,
        txn_events=payments,
        txn_labels=[{"transaction_id": "t1", "confirmed_fraud": 0}],
    )

    assert set(
        collect_by_key(
            learning.learned_rule_weights(spark, data_dir), "term", "weight"
        ).values()
    ) == {None}
    scores = collect_by_key(
        learning.fraud_model_scores(spark, data_dir), "transaction_id", "model_score"
    )
    assert scores == {"t2": pytest.approx(1 / 3)}
    assert collect_by_key(
        learning.user_behavior_segments(spark, data_dir), "user_id", "segment"
    ) == {"u1": 0}


@pytest.mark.parametrize(
    "job",
    [
        learning.stream_model_scored_alerts,
        learning.stream_model_refresh,
        learning.unsupervised_anomaly_scores,
        learning.user_behavior_segments,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert collect_dicts(job(spark, write_tables(tmp_path))) == []
