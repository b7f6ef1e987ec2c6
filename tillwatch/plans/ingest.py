"""Payment ingestion jobs: decoding, quarantine, deduplication and data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators import dedup, enrich, ingest, quality
from tillwatch.schemas import EVENT_SCHEMA
from tillwatch.sources.exports import export_missing_lines
from tillwatch.sources.scratch import new_scratch_path
from tillwatch.sources.store import Store
from tillwatch.sources.tables import Tables


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw topic payloads into typed transactions; unparseable values become null."""
    return ingest.decode(
        Tables(spark, data_dir)["txn_messages"].select("message_id", "value")
    ).drop("value")


def quarantine_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split messages into ``clean`` and ``quarantine`` tables; return quarantined rows with their invalid fields."""
    decoded = ingest.with_bad_fields(
        ingest.decode(Tables(spark, data_dir)["txn_messages"])
    )
    target_table = F.when(F.isnull("bad_fields"), "clean").otherwise("quarantine")
    store = Store(spark, output)
    store.split(
        decoded, target_table, clean=list(EVENT_SCHEMA), quarantine=decoded.columns
    )
    store.commit()
    payload_size = F.octet_length("value").cast("bigint")
    return store.read("quarantine").select(
        "message_id", "batch_id", "bad_fields", payload_size.alias("value_bytes")
    )


def encode_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode stored transactions as topic payloads and write those not yet exported, one per line."""
    payloads = ingest.encode(Tables(spark, data_dir)["txn_events"])
    export_missing_lines(
        payloads.select("payload"), output or new_scratch_path(spark, "payloads")
    )
    return payloads


def normalize_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp amounts to a minimum of 10, round them to whole cents and report the adjustment applied."""
    normalized = ingest.with_normalized_amount(Tables(spark, data_dir)["txn_events"])
    return normalized.select(
        "message_id", "transaction_id", "normalized_amount", "adjustment"
    )


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each invalid currency, device type, payment method or location in an event."""
    tables = Tables(spark, data_dir)
    return quality.find_domain_violations(
        tables["txn_events"], tables["country_cities"]
    )


def reject_duplicate_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split a bulk load into ``accepted`` and ``duplicates``, distinguishing exact duplicates from conflicts."""
    flagged_events = dedup.flag_duplicates(Tables(spark, data_dir)["txn_events"])
    target_table = F.when(F.col("is_first"), "accepted").otherwise("duplicates")
    store = Store(spark, output)
    store.split(
        flagged_events,
        target_table,
        accepted=[*EVENT_SCHEMA, "copies"],
        duplicates=list(EVENT_SCHEMA),
    )
    store.commit()
    columns = [
        "transaction_id",
        "message_id",
        "batch_id",
        "user_id",
        "merchant_id",
        "amount",
        "timestamp",
        "copies",
    ]
    return dedup.with_conflict_flag(
        store.read("accepted"), store.read("duplicates")
    ).select(*columns, "conflicting")


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every archived event with its location and the stored user and merchant risk scores."""
    tables = Tables(spark, data_dir)
    enriched = enrich.with_risk_scores(
        enrich.with_display_columns(tables["txn_events"]), *tables.profiles
    )
    return enriched.select(
        "message_id",
        "transaction_id",
        "user_id",
        "merchant",
        "location",
        "risk_score_user",
        "risk_score_merchant",
    )


def field_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank and distinct values per field and day to detect upstream data quality regressions."""
    return quality.compute_daily_field_quality(Tables(spark, data_dir)["txn_events"])


def late_arrivals(
    spark: SparkSession, data_dir: str, lateness_seconds: int = 3600
) -> DataFrame:
    """List the late events a watermark would drop, to assess it before applying it to the event-time rules."""
    return quality.find_late_events(
        Tables(spark, data_dir)["txn_events"], lateness_seconds
    )
