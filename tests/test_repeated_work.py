"""Tests that the scoring job and its workflows avoid redundant computation. The edge-case rows are synthetic."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import timestamp_at, event, make_df, message
from tests.compare import assert_same_rows, collect_by_key, collect_tuples
from tillwatch.operators import enrich, skew
from tillwatch.plans import workflows
from tillwatch.schemas import PROFILE_METADATA_SCHEMA
from tillwatch.session import overridden
from tillwatch.sources.store import Store
from tillwatch.streaming.notices import ThrottledNoticesJob

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def samples(monkeypatch):
    """Record the join key columns each time a lookup samples for hot keys."""
    sampled_keys = []
    original_sample = skew.sample_hot_keys

    def spy_sample_hot_keys(df, keys, row_id):
        sampled_keys.append(keys)
        return original_sample(df, keys, row_id)

    monkeypatch.setattr(skew, "sample_hot_keys", spy_sample_hot_keys)
    return sampled_keys


@pytest.fixture
def payment_shuffles(capsys):
    """Return a function that counts the shuffles of full payment rows in a physical plan."""

    def count_shuffles(df: DataFrame) -> int:
        df.explain("formatted")
        return len(
            re.findall(r"\) Exchange\nInput .*ip_address", capsys.readouterr().out)
        )

    return count_shuffles


def make_risk_profiles(spark, entity: str, *rows: tuple) -> DataFrame:
    schema = {
        f"{entity}_id": "string",
        "risk_score": "double",
    } | PROFILE_METADATA_SCHEMA
    return make_df(spark, (dict(zip(schema, row)) for row in rows), schema)


@pytest.mark.parametrize("entity", ["user", "merchant"])
def test_risk_enrichment_samples_and_shuffles_hot_key_payments_once(
    spark, as_at_scale, samples, payment_shuffles, entity
):
    payments_df = make_df(spark, map(event, range(100)))
    scored_df = enrich.with_current_risk(
        payments_df, make_risk_profiles(spark, entity, ("u1", 0.3)), entity, payments_df
    )
    assert (samples, payment_shuffles(scored_df)) == ([[f"{entity}_id"]], 1)


@pytest.mark.parametrize("threshold", ["-1", "10m"], ids=["shuffled", "broadcast"])
def test_risk_enrichment_handles_null_ids_duplicate_rows_and_null_devices(
    spark, as_at_scale, threshold
):
    stored_profiles = [
        ("hot", 0.3),
        ("quiet", 0.7),
        ("late", 0.5, 2, 0.8),
        ("twice", 0.2),
        ("twice", 0.2),
        (None, 0.9),
    ]
    cases = [
        *[("hot", 1, None, 0.3), ("hot", 2, "WEB", 0.3), ("hot", 3, "WEB", 0.5)] * 20,
        ("quiet", 1, None, 0.7),
        ("quiet", 2, None, 0.7),
        ("late", 2, "WEB", 0.8),
        ("stranger", 1, "WEB", 0.1),
        ("stranger", 2, "WEB", 0.5),
        (None, 1, "WEB", 0.1),
        (None, 2, "WEB", 0.1),
        ("twice", 1, "WEB", 0.2),
    ]
    events = [
        event(i, user_id=user, batch_id=batch, device_type=device)
        for i, (user, batch, device, _) in enumerate(cases)
    ]
    payments_df = make_df(spark, [*events, events[0]])
    users_df = make_risk_profiles(spark, "user", *stored_profiles)
    with overridden(spark, {BROADCAST_THRESHOLD_KEY: threshold}):
        scored_df = enrich.with_current_risk(payments_df, users_df, "user", payments_df)
        actual = collect_tuples(
            scored_df.select("user_id", "batch_id", "device_type", "risk_score_user")
        )
        assert enrich.with_current_risk(
            make_df(spark, []), users_df, "user", make_df(spark, [])
        ).isEmpty()
    assert_same_rows(actual, [*cases, cases[0], cases[-1]])


def test_corrected_profiles_are_looked_up_once_per_trigger(
    spark, landing, as_at_scale, samples
):
    landing.send(
        "user_profiles_staging",
        [{"user_id": "u1", "risk_score": 0.9, "normal_devices": ["WEB"]}],
    )
    landing.send("txn_messages", [message(event(i, batch_id=i)) for i in (1, 2, 3)])
    scored_df = workflows.stream_profile_corrections(
        spark, landing.data_dir, cutoff=timestamp_at(2)
    )
    assert collect_by_key(scored_df, "batch_id", "risk_score_user") == {
        1: 0.1,
        2: 0.9,
        3: 0.5,
    }
    assert samples.count(["user_id"]) == samples.count(["merchant_id"]) == 2


def make_high_severity_alert(
    alert_id: int, seconds: int | None, user_id: str | None = "u1"
) -> dict:
    created_at = None if seconds is None else timestamp_at(seconds)
    return {
        "alert_id": alert_id,
        "user_id": user_id,
        "created_at": created_at,
        "severity": "HIGH",
    }


def test_notices_job_scans_logged_alerts_once(spark, landing, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    original_append = Store.append
    count_reads_udf = F.udf(lambda _: rows_read.add(1) or True, "boolean")

    def spy_append(store, name, df):
        written_df = original_append(store, name, df)
        return (
            written_df.filter(count_reads_udf("alert_id"))
            if name == ThrottledNoticesJob.LOG
            else written_df
        )

    monkeypatch.setattr(Store, "append", spy_append)
    landing.send("alert_log", [make_high_severity_alert(i, i) for i in range(20)])
    ThrottledNoticesJob(spark).run(landing.stream("alert_log"))
    # Hot-key sampling may read a few extra rows.
    assert 20 <= rows_read.value < 30


def test_notices_job_counts_late_and_duplicate_alerts_and_skips_empty_triggers(
    spark, landing
):
    job = ThrottledNoticesJob(spark, stretch_size=2)
    invalid_alerts = [
        make_high_severity_alert(1, 0, None),
        make_high_severity_alert(2, None),
    ]
    out_of_order_alerts = [
        make_high_severity_alert(3, 100),
        make_high_severity_alert(4, 50),
        make_high_severity_alert(5, 60),
        make_high_severity_alert(5, 60),
        make_high_severity_alert(6, 3700),
        make_high_severity_alert(7, 0),
    ]
    for stream in landing.deliveries(
        "alert_log", [[], invalid_alerts, out_of_order_alerts]
    ):
        job.run(stream)
    assert sorted(collect_tuples(job.result())) == [
        (3, "u1", timestamp_at(100), 3),
        (6, "u1", timestamp_at(3700), 1),
    ]
