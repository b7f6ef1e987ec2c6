"""Jobs that score the stored payment topic and return views of the output tables.

To score a Kafka topic, use :class:`~tillwatch.streaming.scoring.ScoringJob` or the ``score`` command.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.config import Rules
from tillwatch.session import overridden
from tillwatch.sources.feeds import TRIGGER_BYTES_CONF
from tillwatch.sources.probes import get_table_offsets
from tillwatch.sources.tables import Tables
from tillwatch.streaming import live
from tillwatch.streaming.drill import RecoveryDrill, reconcile_merchant_counts
from tillwatch.streaming.scoring import ScoringJob


def stream_score_transactions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    rules: Rules = Rules(),
) -> DataFrame:
    """Score the payment topic, writing transactions, alerts and both profile tables; return the transactions."""
    tables = Tables(spark, data_dir)
    return ScoringJob(spark, output, progress, rules, *tables.profiles).consume(
        tables, "txn_messages"
    )


def stream_raise_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    rules: Rules = Rules(),
) -> DataFrame:
    """Score the payment topic and return classified fraud alerts for analyst review."""
    job = ScoringJob(spark, output, progress, rules)
    job.run(Tables(spark, data_dir).stream("txn_messages"))
    return job.alerts()


def stream_user_profiles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
) -> DataFrame:
    """Upsert user profiles from the payment topic; each batch overwrites the profiles of its users."""
    tables = Tables(spark, data_dir)
    job = ScoringJob(spark, output, progress, users=tables["user_profiles"])
    job.run(tables.stream("txn_messages"))
    return job.profiles("user_profiles")


def stream_merchant_profiles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
) -> DataFrame:
    """Upsert merchant profiles from the payment topic, keeping the latest batch's mean and a cumulative count."""
    tables = Tables(spark, data_dir)
    job = ScoringJob(spark, output, progress, merchants=tables["merchant_profiles"])
    job.run(tables.stream("txn_messages"))
    return job.profiles("merchant_profiles")


def stream_restart_recovery(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    runs: int = 2,
) -> DataFrame:
    """Crash and restart the scoring job, then reconcile its tables to verify exactly-once processing."""
    tables = Tables(spark, data_dir)
    job = RecoveryDrill(spark, output, progress, Rules(), *tables.profiles)
    for messages in job.in_runs(tables, "txn_messages", runs):
        job.run(messages)
    return reconcile_merchant_counts(job)


def scheduled_scoring_runs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    rules: Rules = Rules(),
    runs: int = 2,
) -> DataFrame:
    """Score the topic in bounded runs, recording a data presence check after each; return the batch audit log."""
    tables = Tables(spark, data_dir)
    job = ScoringJob(spark, output, progress, rules)
    for messages in job.in_runs(tables, "txn_messages", runs):
        job.run_and_check(messages)
    return job.ledger(tables["txn_messages"])


def live_clock_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: datetime | None = None,
    batch_seconds: int = 60,
    every: str | None = "1 second",
    stop_after: float = 200.0,
    rules: Rules = Rules(),
) -> DataFrame:
    """Score the live topic from its latest offset for a limited time, batching messages by arrival time.

    The first run starts after the latest message, or after the latest one received before ``start``. Later runs
    resume where the previous one stopped. If ``every`` is None, the job stops as soon as it has caught up.
    """
    tables = Tables(spark, data_dir)
    job = ScoringJob(spark, output, None, rules, *tables.profiles)
    skipped = (
        tables["txn_messages"]
        if start is None
        else tables["txn_messages"].filter(F.col("received_at") < start)
    )
    last_skipped_id = job.remembered(
        "starting-point", lambda: skipped.agg(F.max("message_id")).first()[0]
    )
    job.run(
        live.assign_time_batches(
            tables.stream("txn_messages"), last_skipped_id, batch_seconds
        ),
        every,
        stop_after,
    )
    return job.result()


def live_scoring_since_opening(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay a recorded topic through the live scoring job from the earliest offset, stopping once caught up."""
    return live_clock_scoring(
        spark, data_dir, output, start=datetime.fromtimestamp(0, UTC), every=None
    )


def live_stream_lag(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    stop_after: float | None = None,
    trigger_bytes: int = 16 << 20,
) -> DataFrame:
    """Run the scoring job and report its backlog, throughput and end-to-end latency per trigger.

    Each trigger reads whole files up to ``trigger_bytes``, and always at least one file. A limit set in the session
    config takes precedence. The report includes triggers from earlier calls with the same ``output``.
    """
    tables = Tables(spark, data_dir)
    job = ScoringJob(spark, output)
    with overridden(
        spark,
        {
            TRIGGER_BYTES_CONF: spark.conf.get(TRIGGER_BYTES_CONF, None)
            or str(trigger_bytes)
        },
    ):
        messages = live.observe_arrival_times(tables.stream("txn_messages"))
    with live.recording_triggers(job, lambda: tables["txn_messages"].count()):
        job.run(messages, every, stop_after)
    offsets = get_table_offsets(job.tables(), tables["txn_messages"]).first()
    return live.build_lag_report(job, offsets.committed or 0)
