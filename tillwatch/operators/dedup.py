"""Deduplication of retried transactions, replayed alerts and repeated analyst verdicts."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.values import fill_null
from tillwatch.operators.skew import lookup
from tillwatch.schemas import ALERT_SCHEMA, REQUIRED_FIELDS, TRANSACTION_SCHEMA
from tillwatch.sources.scratch import materialize


def get_top_n_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``position``.

    Spark also applies row number limits (up to 1,000) within each task before the shuffle, so a hot key
    shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", row_number).filter(F.col("position") <= n)


def get_first_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key."""
    return get_top_n_per_key(df, keys, order_by, 1).drop("position")


def is_complete() -> Column:
    """Return a predicate that checks that all required transaction fields are non-null."""
    return reduce(and_, map(F.isnotnull, REQUIRED_FIELDS))


def deduplicate_transactions(events: DataFrame) -> DataFrame:
    """Keep the first complete record per transaction, so an incomplete attempt never displaces a valid retry."""
    return get_first_per_key(
        events.filter(is_complete()), ["transaction_id"], ["message_id"]
    )


def flag_duplicates(events: DataFrame) -> DataFrame:
    """Return complete rows with a per-transaction count (``copies``) and a first-occurrence flag (``is_first``).

    Duplicates are found using only the id columns, so full rows only need to be joined to that small result.
    """
    complete_events = events.filter(is_complete())
    duplicate_counts = materialize(
        complete_events.groupBy("transaction_id")
        .agg(F.min("message_id").alias("first_message"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return lookup(
        complete_events, duplicate_counts, ["transaction_id"], ["message_id"]
    ).select(
        *events.columns,
        fill_null("copies", 1).alias("copies"),
        fill_null(F.col("message_id") == F.col("first_message"), True).alias(
            "is_first"
        ),
    )


def with_conflict_flag(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Add ``conflicting``, true if any rejected duplicate differs. ``accepted`` must have a ``copies`` column."""
    payload = F.struct(*TRANSACTION_SCHEMA)
    payload_bounds = rejected.groupBy("transaction_id").agg(
        F.min(payload).alias("least"), F.max(payload).alias("greatest")
    )
    has_conflict = (F.col("least") != payload) | (F.col("greatest") != payload)
    without_duplicates = accepted.filter(F.col("copies") == 1).withColumn(
        "conflicting", F.lit(False)
    )
    with_duplicates = accepted.filter(F.col("copies") > 1).join(
        payload_bounds, "transaction_id"
    )
    return without_duplicates.unionByName(
        with_duplicates.select(*accepted.columns, has_conflict.alias("conflicting"))
    )


def alert_dedup_key() -> list[Column]:
    """Return the alert deduplication key: ``transaction_id``, falling back to ``alert_id`` when it is null."""
    return [
        F.col("transaction_id"),
        F.when(F.isnull("transaction_id"), F.col("alert_id")),
    ]


def deduplicate_alerts(alert_log: DataFrame) -> DataFrame:
    """Remove replayed alerts, keeping the lowest ``alert_id`` per deduplication key."""
    return get_first_per_key(alert_log, alert_dedup_key(), ["alert_id"])


def find_duplicate_alerts(alert_log: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return alerts absent from ``deduplicated``, with the original alert's id and whether the payloads match."""
    payload = F.struct(*ALERT_SCHEMA)
    originals = deduplicated.filter(F.isnotnull("transaction_id")).select(
        "transaction_id",
        F.col("alert_id").alias("kept_alert_id"),
        payload.alias("original"),
    )
    duplicates = alert_log.join(deduplicated, "alert_id", "left_anti")
    return lookup(
        duplicates, originals, ["transaction_id"], ["alert_id"], "inner"
    ).select(
        "alert_id",
        "transaction_id",
        "kept_alert_id",
        (payload == F.col("original")).alias("identical"),
    )


def resolve_labels(verdicts: DataFrame) -> DataFrame:
    """Return one ``label`` per transaction with a valid verdict: 1 if any analyst confirmed fraud, else 0."""
    valid_verdicts = verdicts.filter(F.col("confirmed_fraud").isin(0, 1))
    return valid_verdicts.groupBy("transaction_id").agg(
        F.max("confirmed_fraud").alias("label")
    )
