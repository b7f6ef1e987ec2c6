"""Tests for the streaming scoring job: split batches, restarts, redelivery and processing-time triggers."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import timestamp_at, event, make_df, message
from tests.compare import (
    assert_matches_sql,
    collect_by_key,
    collect_dicts,
    collect_tuples,
)
from tests.landing import LandingZone, split_rows
from tillwatch.config import Rules
from tillwatch.operators import profiles
from tillwatch.plans import scoring as jobs
from tillwatch.plans import scoring_sql
from tillwatch.plans.profiles import merge_staged_profiles
from tillwatch.schemas import (
    MERCHANT_PROFILE_SCHEMA,
    MESSAGE_SCHEMA,
    USER_PROFILE_SCHEMA,
)
from tillwatch.session import overridden
from tillwatch.sources import feeds
from tillwatch.sources.keyed import NUM_BUCKETS_CONF
from tillwatch.sources.tables import Tables
from tillwatch.streaming import batches
from tillwatch.streaming.scoring import ScoringJob


class Topic:
    """A file-backed message topic that creates a new scoring job for each run."""

    def __init__(self, landing: LandingZone, output: str):
        self.spark = landing.spark
        self.landing = landing
        self.output = output
        self.folder = landing.folder / "txn_messages.parquet"

    def send(self, *events: dict):
        return self.landing.send("txn_messages", map(message, events))

    def job(self, **settings) -> ScoringJob:
        users = make_df(
            self.spark, [{"user_id": "u1", "risk_score": 0.3}], USER_PROFILE_SCHEMA
        )
        merchants = make_df(
            self.spark,
            [{"merchant_id": "m1", "txn_count": 10}],
            MERCHANT_PROFILE_SCHEMA,
        )
        return ScoringJob(
            self.spark, self.output, users=users, merchants=merchants, **settings
        )

    def run(self, **settings) -> bool:
        return self.job(**settings).run_and_check(self.landing.stream("txn_messages"))

    def column(self, table: str, key_col: str, value_col: str) -> dict:
        return collect_by_key(self.job().tables().read(table), key_col, value_col)

    def ledger(self) -> list[tuple]:
        return sorted(
            collect_tuples(
                self.job().ledger(
                    feeds.read_folder_messages(self.spark, str(self.folder))
                )
            )
        )


@pytest.fixture
def topic(landing, output):
    return Topic(landing, output)


@pytest.mark.parametrize(
    "order", [(0, 1, 2, 3), (3, 1, 2, 0)], ids=["in order", "out of order"]
)
def test_batches_split_across_triggers_match_reference_sql(
    spark, odd, odd_dir, landing, output, monkeypatch, order
):
    monkeypatch.setattr(batches, "PARTITION_ROWS", 30)
    tables = Tables(spark, odd_dir)
    chunks = split_rows(odd["txn_messages"], "message_id", [210, 500, 600])
    job = ScoringJob(
        spark,
        output,
        users=tables["user_profiles"],
        merchants=tables["merchant_profiles"],
    )
    for stream in landing.deliveries("txn_messages", (chunks[i] for i in order)):
        job.run(stream)

    assert job.tables().version == 4
    assert_matches_sql(job.result(), scoring_sql.SCORED_TRANSACTIONS, odd_dir)
    assert_matches_sql(job.alerts(), scoring_sql.ALERTS, odd_dir)
    assert_matches_sql(
        job.profiles("user_profiles"), scoring_sql.USER_PROFILES, odd_dir
    )
    assert_matches_sql(
        job.profiles("merchant_profiles"), scoring_sql.MERCHANT_PROFILES, odd_dir
    )
    assert_matches_sql(
        job.ledger(tables["txn_messages"]), scoring_sql.BATCH_LEDGER, odd_dir
    )
    if order[0] == 0:
        risks = (
            job.tables()
            .read("transactions")
            .select("transaction_id", "risk_score_user", "risk_score_merchant")
        )
        assert_matches_sql(risks, scoring_sql.CURRENT_RISKS, odd_dir)


def test_late_row_flags_old_batch_as_rapid_without_rewriting_other_partitions(
    spark, topic
):
    topic.send(event(1), event(2), event(3))
    for batch_id in (2, 3):
        topic.send(event(10 * batch_id, batch_id=batch_id, user_id=f"u{batch_id}"))
    with overridden(spark, {feeds.TRIGGER_BYTES_CONF: "1", NUM_BUCKETS_CONF: "64"}):
        topic.run()
    before = topic.job().tables()
    os.utime(topic.send(event(99)), (1e9, 1e9))
    topic.run()

    assert before.version == 3
    assert topic.column("alerts", "alert_id", "fraud_type") == dict.fromkeys(
        [1, 2, 3, 99], "RAPID_TXN"
    )
    for table in ("transactions", "user_profiles"):
        old = before.partitions(table)
        new = topic.job().tables().partitions(table)
        assert len(old) == len(new) == 3 and len(old.items() & new.items()) == 2


def test_late_rows_do_not_rewrite_large_partitions(spark, topic):
    def run_and_count_written_rows() -> int:
        jobs.live_stream_lag(spark, topic.landing.data_dir, topic.output)
        return sum(
            pq.read_metadata(path).num_rows
            for path in Path(topic.output, "transactions").rglob("*.parquet")
        )

    guest_events = [event(i, user_id="guest") for i in range(100, 12_100)]
    topic.send(
        *guest_events,
        event(11),
        event(12),
        event(13),
        *(event(i, user_id="u2") for i in range(21, 25)),
    )
    rows_before = run_and_count_written_rows()
    topic.send(
        event(1),
        event(2, user_id="guest"),
        event(3, transaction_id="t21", user_id="u3"),
    )
    assert run_and_count_written_rows() - rows_before == 9

    rapid_ids = sorted([1, 2, 11, 12, 13, *range(100, 12_100)])
    flags = collect_tuples(
        topic.job()
        .tables()
        .read("transactions")
        .select("message_id", "fraud_rapid_txn")
    )
    assert sorted(flags) == sorted(
        [*((i, 1) for i in rapid_ids), (3, 0), (22, 0), (23, 0), (24, 0)]
    )
    output_tables = Tables(spark, topic.output)
    streamed_rows = []
    assert (
        sorted(
            row.alert_id
            for row in output_tables["alert_log"].select("alert_id").collect()
        )
        == rapid_ids
    )
    writer = (
        output_tables.stream("alert_log")
        .select("alert_id")
        .writeStream.trigger(availableNow=True)
    )
    writer.foreachBatch(
        lambda batch_df, _: streamed_rows.extend(batch_df.collect())
    ).start().awaitTermination()
    assert sorted(row.alert_id for row in streamed_rows) == rapid_ids


def test_amended_then_rewritten_partitions_match_reference_sql(
    spark, odd, odd_dir, landing, output, monkeypatch
):
    job = ScoringJob(spark, output, None, Rules(), *Tables(spark, odd_dir).profiles)
    messages = odd["txn_messages"]
    for chunk, limit in (
        (messages[::2], 0),
        (messages[1::6], 0),
        (messages[3::6], 0),
        (messages[5::6], 1000),
    ):
        monkeypatch.setattr(batches, "REWRITE_ROWS", limit)
        landing.send("txn_messages", chunk)
        job.run(landing.stream("txn_messages"))

    assert_matches_sql(job.result(), scoring_sql.SCORED_TRANSACTIONS, odd_dir)
    assert_matches_sql(job.alerts(), scoring_sql.ALERTS, odd_dir)
    assert_matches_sql(
        job.profiles("user_profiles"), scoring_sql.USER_PROFILES, odd_dir
    )
    assert_matches_sql(
        job.profiles("merchant_profiles"), scoring_sql.MERCHANT_PROFILES, odd_dir
    )


def test_trigger_reads_each_message_once_with_bounded_spark_job_count(spark, topic):
    topic.send(event(0, batch_id=0))
    topic.run()
    topic.send(*(event(i, user_id=f"u{i % 20}") for i in range(100, 200)))
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    job = topic.job()
    jobs_before = scheduler.numTotalJobs()
    query = job.run(topic.landing.stream("txn_messages"))

    assert [progress.numInputRows for progress in query.recentProgress] == [100]
    assert scheduler.numTotalJobs() - jobs_before <= 25


def test_concurrent_profile_merge_is_preserved_and_applied_to_current_batch(
    spark, topic, monkeypatch
):
    topic.send(event(1))
    topic.run()
    topic.landing.send(
        "merchant_profiles_staging",
        [{"merchant_id": "m1", "txn_count": 100, "risk_score": 0.9}],
    )
    original_write, merges = ScoringJob.write, []

    def write_with_concurrent_merge(job, batch_df, store):
        original_write(job, batch_df, store)
        if not merges:
            merges.append(
                merge_staged_profiles(spark, topic.landing.data_dir, topic.output)
            )

    monkeypatch.setattr(ScoringJob, "write", write_with_concurrent_merge)
    topic.send(event(2, batch_id=2), event(3, batch_id=3))
    topic.run()
    assert topic.column("transactions", "transaction_id", "risk_score_merchant") == {
        "t1": 0.1,
        "t2": 0.9,
        "t3": 0.5,
    }
    assert topic.column("merchant_profiles", "merchant_id", "txn_count") == {"m1": 113}


def test_failed_trigger_commits_nothing_and_is_replayed_on_restart(topic, monkeypatch):
    topic.send(event(1), event(2, user_id="stranger"))
    topic.run()
    topic.send(event(3, batch_id=2, amount=5000.0))

    def raise_storage_error(*_):
        raise OSError("storage is away")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage is away"
    ):
        patch.setattr(profiles, "user_updates", raise_storage_error)
        topic.run()
    assert topic.column("merchant_profiles", "merchant_id", "txn_count") == {"m1": 12}
    assert topic.column("transactions", "transaction_id", "is_fraud") == {
        "t1": 0,
        "t2": 0,
    }

    topic.run()
    assert topic.column("merchant_profiles", "merchant_id", "txn_count") == {"m1": 13}
    assert topic.column("user_profiles", "user_id", "avg_amount") == {
        "u1": 5000.0,
        "stranger": 100.0,
    }
    assert topic.column("alerts", "transaction_id", "severity") == {"t3": "MEDIUM"}
    assert topic.column("transactions", "transaction_id", "risk_score_user") == {
        "t1": 0.3,
        "t2": 0.1,
        "t3": 0.5,
    }


def test_message_redelivery_is_idempotent(topic):
    batch = event(1), event(2, transaction_id="t1"), event(3, amount=None)
    for _ in range(2):
        topic.send(*batch)
        topic.run()
    version = topic.job().tables().version
    topic.run()

    assert topic.job().tables().version == version
    assert topic.ledger() == [(1, 3, 1, 1, 1, 0, 1, True)]
    assert topic.column("merchant_profiles", "merchant_id", "txn_count") == {"m1": 11}
    assert topic.column("quarantine", "message_id", "value") == {
        3: message(batch[2])["value"]
    }


@pytest.mark.parametrize(
    "by_trigger, winner, user",
    [(False, 5, "u1"), (True, 900, "u9")],
    ids=["table", "partitions"],
)
def test_deduplicates_late_message_with_lower_id(topic, by_trigger, winner, user):
    for payment in (
        event(900, transaction_id="t", user_id="u9"),
        event(5, transaction_id="t", batch_id=2),
    ):
        topic.send(payment)
        topic.run(by_trigger=by_trigger)

    assert topic.column("transactions", "transaction_id", "message_id") == {"t": winner}
    assert [batch[3] for batch in topic.ledger()] == ([0, 1] if by_trigger else [1, 0])
    assert topic.column("user_profiles", "user_id", "risk_score") == {"u1": 0.3} | {
        user: 0.5
    }
    assert topic.column("merchant_profiles", "merchant_id", "txn_count") == {"m1": 11}


def test_run_without_valid_messages_writes_no_transactions_and_fails_data_check(topic):
    topic.send(event(1, user_id=None))
    assert topic.run() is False
    assert topic.job().tables().names == ["quarantine"]


def test_scheduled_runs_record_checks_and_ingest_late_file_with_lower_ids(spark, topic):
    topic.send(event(10, user_id=None), event(20, batch_id=2))
    jobs.scheduled_scoring_runs(spark, topic.landing.data_dir, topic.output)
    topic.send(event(1, batch_id=0), event(19, batch_id=2))
    ledger = jobs.scheduled_scoring_runs(spark, topic.landing.data_dir, topic.output)

    assert collect_by_key(ledger, "batch_id", "written") == {0: 1, 1: 0, 2: 2}
    checks = collect_tuples(
        topic.job().runs().orderBy("run").select("table_rows", "has_data")
    )
    assert checks == [(0, False), (1, True), (2, True), (3, True)]


def test_rejects_mismatched_checkpoint(topic, tmp_path):
    topic.send(event(1, user_id=None))
    topic.run()
    with pytest.raises(
        StreamingQueryException, match="is not the progress of the tables"
    ):
        topic.run(progress=str(tmp_path / "other"))


def test_live_topic_starts_after_latest_message_and_keeps_start_id_on_restart(
    spark, topic
):
    job, topic_dir = topic.job(), str(topic.folder)
    topic.send(event(1))
    assert feeds.get_or_create_start_id(spark, topic_dir, job.progress) == 1
    topic.send(*(event(i, batch_id=i) for i in range(2, 6)))
    job.run(
        feeds.read_message_stream(
            spark,
            topic_dir,
            feeds.get_or_create_start_id(spark, topic_dir, job.progress),
        )
    )

    assert collect_by_key(job.result(), "transaction_id", "fraud_rapid_txn") == {
        "t2": 1,
        "t3": 1,
        "t4": 1,
        "t5": 1,
    }


def test_processing_time_query_stops_at_timeout(spark, topic):
    topic.job().run(
        feeds.read_message_stream(spark, str(topic.folder)),
        every="100 milliseconds",
        stop_after=1,
    )
    assert spark.streams.active == []


def test_in_flight_trigger_is_committed_at_timeout(spark, topic):
    arrival_seconds = {1: 0, 2: 60, 3: 70, 4: 80, 5: 119.9, 6: 120}
    topic.send(
        *(
            event(i, batch_id=i, received_at=timestamp_at(seconds))
            for i, seconds in arrival_seconds.items()
        )
    )
    scored_df = jobs.live_clock_scoring(
        spark, topic.landing.data_dir, start=timestamp_at(1), stop_after=0.01
    )
    assert collect_by_key(scored_df, "transaction_id", "fraud_rapid_txn") == {
        "t2": 1,
        "t3": 1,
        "t4": 1,
        "t5": 1,
        "t6": 0,
    }


def test_live_scoring_skips_existing_messages_and_processes_new_arrivals(spark, topic):
    def wait_for_version(version: int) -> None:
        while topic.job().tables().version < version and not future.done():
            time.sleep(0.1)

    topic.send(event(1))
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            jobs.live_clock_scoring,
            spark,
            topic.landing.data_dir,
            topic.output,
            stop_after=90,
        )
        wait_for_version(1)
        topic.send(event(2))
        wait_for_version(2)
        spark.streams.active[0].processAllAvailable()
        spark.streams.active[0].stop()
    assert list(collect_by_key(future.result(), "transaction_id")) == ["t2"]


def test_lag_report_accounts_for_every_message(spark, odd, landing):
    for chunk in split_rows(odd["txn_messages"], "message_id", [300, 900]):
        landing.send("txn_messages", chunk)
    with overridden(spark, {feeds.TRIGGER_BYTES_CONF: "1"}):
        triggers = collect_dicts(
            jobs.live_stream_lag(spark, landing.data_dir).orderBy("trigger")
        )

    assert sum(trigger["messages"] for trigger in triggers) == len(odd["txn_messages"])
    assert [trigger["backlog"] for trigger in triggers] == [
        400 - triggers[0]["messages"],
        triggers[2]["messages"],
        0,
    ]
    for trigger in triggers:
        assert trigger["max_delay_sec"] >= trigger["busy_sec"] > 0
        assert trigger["messages_per_sec"] == pytest.approx(
            trigger["messages"] / trigger["busy_sec"]
        )


def test_lag_report_retains_triggers_beyond_recent_progress_and_across_runs(
    spark, topic
):
    def collect_lag_report(**options) -> list[tuple]:
        triggers = jobs.live_stream_lag(
            spark, topic.landing.data_dir, topic.output, **options
        )
        return sorted(collect_tuples(triggers.select("trigger", "messages", "backlog")))

    def send(*message_ids: int) -> None:
        os.utime(topic.send(*map(event, message_ids)), (message_ids[0], message_ids[0]))

    for message_id in (1, 2, 3):
        send(message_id)
    with overridden(
        spark,
        {
            feeds.TRIGGER_BYTES_CONF: "1",
            "spark.sql.streaming.numRecentProgressUpdates": "2",
        },
    ):
        assert (first_report := collect_lag_report()) == [
            (0, 1, 2),
            (1, 1, 1),
            (2, 1, 0),
        ]

    send(4)
    send(5, 6)
    assert (
        collect_lag_report(trigger_bytes=1)
        == [*first_report, (3, 1, 2), (4, 2, 0)]
        == collect_lag_report()
    )


def test_kafka_message_ids_are_unique_and_increase_with_offset(spark):
    records = [
        {"partition": partition, "offset": offset}
        for offset in (0, 1, 2**40)
        for partition in (0, 5)
    ]
    schema = {
        "partition": "int",
        "offset": "bigint",
        "timestamp": "timestamp",
        "value": "binary",
    }
    messages = feeds.from_kafka_records(make_df(spark, records, schema))

    ids = [row["message_id"] for row in collect_dicts(messages)]
    assert ids == sorted(set(ids))
    assert messages.dtypes == list(MESSAGE_SCHEMA.items())
