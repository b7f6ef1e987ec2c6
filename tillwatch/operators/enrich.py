"""Enrich payments with stored profiles. Joins never drop or duplicate rows; unmatched ids get nulls.

See :func:`~tillwatch.operators.skew.lookup` for hot key handling and for ``row_id``, ``like`` and ``placed``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.signals import location, risk_at_batch_start, risk_or_default
from tillwatch.operators.skew import Partitioning, lookup, lookup_both, prune_by_keys


def with_user_profile(
    events: DataFrame,
    users: DataFrame,
    *columns: str,
    row_id: str = "message_id",
    like: DataFrame | None = None,
    placed: Partitioning | None = None,
) -> DataFrame:
    """Add the given user profile columns. Request the profile's risk score as ``user_risk``."""
    profiles = users.withColumnRenamed("risk_score", "user_risk").select(
        "user_id", *columns
    )
    return lookup(events, profiles, ["user_id"], [row_id], like=like, placed=placed)


def with_profiles(
    transactions: DataFrame,
    users: DataFrame,
    merchants: DataFrame,
    *user_columns: str,
    row_id: str = "transaction_id",
    like: DataFrame | None = None,
    placed: Partitioning | None = None,
) -> DataFrame:
    """Add the given user profile columns, and the merchant's stored risk score as ``merchant_risk``.

    Sampling uses ``transaction_id`` by default because Spark can push that filter below deduplication.
    """
    like = transactions if like is None else like
    merchant_risks = merchants.select(
        "merchant_id", F.col("risk_score").alias("merchant_risk")
    )
    enriched = with_user_profile(
        transactions, users, *user_columns, row_id=row_id, like=like, placed=placed
    )
    return lookup(enriched, merchant_risks, ["merchant_id"], [row_id], like=like)


def with_display_columns(events: DataFrame) -> DataFrame:
    """Add the ``merchant`` and ``location`` display columns used in reports."""
    return events.withColumns(
        {"merchant": F.col("merchant_id"), "location": location()}
    )


def with_risk_scores(
    events: DataFrame, users: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Add ``risk_score_user`` and ``risk_score_merchant``, using the default when no score is stored."""
    return with_profiles(
        events, users, merchants, "user_risk", row_id="message_id"
    ).select(
        *events.columns,
        risk_or_default("user_risk").alias("risk_score_user"),
        risk_or_default("merchant_risk").alias("risk_score_merchant"),
    )


def with_current_risk(
    transactions: DataFrame, profiles: DataFrame, entity: str, batches: DataFrame
) -> DataFrame:
    """Add ``risk_score_<entity>`` to transactions from ``batches``, as of the start of each transaction's batch.

    ``profiles`` is the ``user`` or ``merchant`` state before these batches, with the scoring job's metadata columns.
    """
    join_key = f"{entity}_id"
    update_batch_id = (
        F.when(F.isnotnull("device_type"), F.col("batch_id"))
        if entity == "user"
        else F.col("batch_id")
    )
    first_updates = batches.groupBy(join_key).agg(
        F.min(update_batch_id).alias("updated_by")
    )
    stored_risks = prune_by_keys(
        profiles.select(join_key, "risk_score", "_batch", "_risk_before"),
        batches,
        join_key,
    )
    joined = lookup_both(
        transactions,
        first_updates,
        stored_risks,
        [join_key],
        ["transaction_id"],
        like=batches,
    )
    return joined.select(
        *transactions.columns,
        risk_or_default(risk_at_batch_start()).alias(f"risk_score_{entity}"),
    )
