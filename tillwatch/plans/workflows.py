"""Workflows that chain the scoring job with other jobs, each reading the previous job's output."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.config import HealthLimits, Rules
from tillwatch.functions.times import utc_day
from tillwatch.functions.values import fill_null
from tillwatch.operators import alerts
from tillwatch.operators.skew import lookup
from tillwatch.plans.alerts import alert_documents
from tillwatch.plans.profiles import merge_staged_profiles
from tillwatch.plans.streams import stream_high_severity_feed, stream_throttled_notices
from tillwatch.schemas import EVENT_SCHEMA, ALERT_LOG_SCHEMA, select_fields
from tillwatch.session import run_concurrently
from tillwatch.sources import probes
from tillwatch.sources.store import Store, run_transaction
from tillwatch.sources.tables import Tables
from tillwatch.streaming import recovery
from tillwatch.streaming.health import HealthJob
from tillwatch.streaming.scoring import ScoringJob, count_rows_by_key

# Default timestamps for pausing the replay of the stored topic (cutoff) and for checking its health (as_of).
PAUSE_AT = datetime(2025, 4, 3, tzinfo=UTC)
TOPIC_CLOSED_AT = datetime(2025, 4, 7, tzinfo=UTC)

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


def stream_alert_distribution(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: Rules = Rules(),
) -> DataFrame:
    """Generate alerts with IDs, then derive documents, notifications, daily metrics and cases from them.

    Writes to ``documents``, ``feed``, ``notices`` and ``reports`` under the output directory. Returns one row per
    alert, summarizing its downstream records.
    """
    job = ScoringJob(spark, output, rules=rules)
    job.run(Tables(spark, data_dir).stream("txn_messages"))
    output_dir = job.output
    if "alerts" not in job.tables():
        run_transaction(
            spark,
            output_dir,
            lambda store: store.overwrite(
                "alerts", store.read("alerts", ALERT_LOG_SCHEMA), F.lit(0)
            ),
        )
    alerts_df = Tables(spark, output_dir)["alert_log"]

    def write_reports(store: Store) -> None:
        store.replace(
            alert_kpis=alerts.aggregate_daily_metrics(alerts_df),
            case_alerts=alerts.with_case_start(alerts_df),
        )
        store.replace(cases=alerts.aggregate_case_metrics(store.read("case_alerts")))

    reports, feed, *_ = run_concurrently(
        spark,
        lambda: run_transaction(spark, f"{output_dir}/reports", write_reports),
        lambda: stream_high_severity_feed(spark, output_dir, f"{output_dir}/feed"),
        lambda: stream_throttled_notices(spark, output_dir, f"{output_dir}/notices"),
        lambda: alert_documents(spark, output_dir, f"{output_dir}/documents"),
    )
    documents = spark.read.schema("transaction_id string").json(
        f"{output_dir}/documents"
    )
    daily_counts = (
        reports.read("alert_kpis")
        .groupBy("day", "fraud_type")
        .agg(F.sum("alerts").alias("day_alerts"))
    )
    cases = reports.read("case_alerts").select(
        "alert_id", F.col("opened_at").alias("case_opened_at")
    )
    return (
        lookup(
            alerts_df.withColumn("day", utc_day("created_at")),
            daily_counts,
            ["day", "fraud_type"],
            ["alert_id"],
        )
        .join(
            count_rows_by_key("transaction_id", documents=documents, published=feed),
            "transaction_id",
            "left",
        )
        .join(cases, "alert_id", "left")
        .select(
            "transaction_id",
            "alert_id",
            "fraud_type",
            "documents",
            "published",
            "day_alerts",
            "case_opened_at",
        )
    )


def stream_profile_corrections(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = PAUSE_AT,
    rules: Rules = Rules(),
) -> DataFrame:
    """Score the topic, merging profile corrections mid-stream, and return the risk scores used for each payment.

    The merge runs just before the first batch that contains a message received at or after the cutoff.
    """
    tables = Tables(spark, data_dir)
    job = ScoringJob(spark, output, None, rules, *tables.profiles)
    post_cutoff_df = tables["txn_messages"].filter(F.col("received_at") >= cutoff)
    split_points = job.remembered(
        "cuts", post_cutoff_df.agg(fill_null(F.min("batch_id"), _HIGHEST)).first
    )
    pre_cutoff_stream, full_stream = tables.growing_streams(
        "txn_messages", "batch_id", split_points
    )
    job.run(pre_cutoff_stream)
    merge_staged_profiles(spark, data_dir, job.output)
    job.run(full_stream)
    id_schema = select_fields(
        EVENT_SCHEMA, "transaction_id", "batch_id", "user_id", "merchant_id"
    )
    return job.tables().read(
        "transactions",
        id_schema | {"risk_score_user": "double", "risk_score_merchant": "double"},
    )


def monitor_scoring_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = PAUSE_AT,
    as_of: datetime = TOPIC_CLOSED_AT,
    limits: HealthLimits = HealthLimits(),
) -> DataFrame:
    """Probe the scoring job before it processes a backlog, after the pre-cutoff messages, and at the end.

    Writes probes, health check results, notifications and restart requests to ``health`` under the output directory.
    """
    tables = Tables(spark, data_dir)
    job = ScoringJob(spark, output)
    messages = tables["txn_messages"]
    health_dir = f"{job.output}/health"
    health_tables = Tables(spark, health_dir)
    pre_cutoff_df = messages.filter(F.col("received_at") < cutoff)
    split_points = job.remembered(
        "cuts", pre_cutoff_df.agg(fill_null(F.max("message_id") + 1, _LOWEST)).first
    )

    def run_probe(probe_id: int) -> int:
        scoring_store = job.tables()
        offsets = probes.get_table_offsets(scoring_store, messages)
        return probes.record_probe(
            health_tables,
            "txn_messages",
            scoring_store,
            offsets,
            as_of,
            probe_id=probe_id,
        )

    job.remembered("probe-0", partial(run_probe, 0))
    for probe_id, stream in enumerate(
        tables.growing_streams("txn_messages", "message_id", split_points), 1
    ):
        job.run(stream)
        job.remembered(f"probe-{probe_id}", partial(run_probe, probe_id))

    checks = HealthJob(spark, health_tables, health_dir, limits=limits).consume(
        health_tables, "health_probes"
    )
    metric_columns = (
        "end_offset",
        "committed",
        "lag",
        "stored_rows",
        "latest_txn",
        "gap_sec",
        "healthy",
    )
    joined = checks.join(health_tables["health_probes"], "probe_id").join(
        health_tables["topic_offsets"], "probe_id"
    )
    return joined.select(
        F.col("probe_id").cast("int").alias("probe_no"), *metric_columns
    ).distinct()


def recover_quarantined_messages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: Rules = Rules(),
) -> DataFrame:
    """Score the topic, then repair and score messages quarantined only for their amount or timestamp format."""
    job = ScoringJob(spark, output, rules=rules)
    job.run(Tables(spark, data_dir).stream("txn_messages"))
    return recovery.get_recovery_outcomes(recovery.recover(job))
