"""Profile maintenance: per-batch updates, compaction of staged updates, upserts and lifetime totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.config import UNKNOWN_CATEGORY, UPDATED_RISK
from tillwatch.functions.moments import merge_moments, moments, sample_std
from tillwatch.functions.signals import risk_at_batch_start
from tillwatch.functions.values import (
    distinct_sorted,
    finite_or_null,
    is_finite,
    fill_null,
)
from tillwatch.schemas import INPUT_TABLES, MERCHANT_PROFILE_SCHEMA, USER_PROFILE_SCHEMA


def user_updates(transactions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Build one profile update per batch and user from that batch alone, including any ``extra_aggs``."""
    amount_moments = moments(finite_or_null("amount"))
    return transactions.groupBy("batch_id", "user_id").agg(
        F.min_by("country", "message_id").alias("home_country"),
        amount_moments["mean"].alias("avg_amount"),
        sample_std(amount_moments).alias("std_amount"),
        distinct_sorted("device_type").alias("normal_devices"),
        F.max("timestamp").alias("last_transaction"),
        F.lit(UPDATED_RISK).alias("risk_score"),
        *extra_aggs,
    )


def build_merchant_updates(transactions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Build one profile update per batch and merchant from that batch alone; ``txn_count`` is an increment."""
    return transactions.groupBy("batch_id", "merchant_id").agg(
        F.avg(finite_or_null("amount")).alias("avg_amount"),
        F.count("*").alias("txn_count"),
        F.lit(UNKNOWN_CATEGORY).alias("category"),
        F.lit(UPDATED_RISK).alias("risk_score"),
        *extra_aggs,
    )


def apply_batch_updates(
    stored: DataFrame, batches: DataFrame, entity: str, version: int
) -> DataFrame:
    """Apply complete batches to the ``user`` or ``merchant`` profiles and update their metadata columns.

    Only groups with a ``changed`` row update a profile, and each ``is_new`` row increments a merchant's count.
    All other values come from the highest batch ID, regardless of the order in which batches are applied.
    """
    key, *fields = INPUT_TABLES[f"{entity}_profiles"]
    extra_aggs = F.bool_or("changed").alias("changed"), F.count_if("is_new").alias(
        "added"
    )
    updates = (
        user_updates(batches, *extra_aggs)
        if entity == "user"
        else build_merchant_updates(batches, *extra_aggs)
    )
    net_updates = (
        updates.filter(
            F.col("changed") & has_devices() if entity == "user" else "changed"
        )
        .groupBy(key)
        .agg(
            F.expr(f"max_by(struct({', '.join(fields)}), batch_id) AS latest"),
            F.expr("max(batch_id) AS batch_id"),
            F.expr("min(batch_id) AS updated_by"),
            F.expr("sum(added) AS added"),
        )
    )
    update_condition = "batch_id >= coalesce(_batch, batch_id)"
    values = {
        name: F.expr(f"if({update_condition}, latest.{name}, {name})")
        for name in fields
    }
    if entity == "merchant":
        values["txn_count"] = F.expr("coalesce(txn_count + added, added, txn_count)")
    values["_batch"] = F.greatest("_batch", "batch_id")
    values["_risk_before"] = F.when(
        F.expr(update_condition), risk_at_batch_start()
    ).otherwise(F.col("_risk_before"))
    values["_version"] = F.expr(
        f"coalesce(if(added IS NULL, _version, NULL), {version}L)"
    )
    return stored.join(net_updates, key, "full").select(
        key, *(value.alias(name) for name, value in values.items())
    )


def roll_back_profiles(
    stored: DataFrame, initial: DataFrame | None, superseded: DataFrame, entity: str
) -> DataFrame:
    """Return the stored profiles, resetting those affected by ``superseded`` transactions to their initial values.

    A merchant keeps its count, minus those transactions. An affected profile with no initial row is dropped, unless
    it is a merchant with a nonzero remaining count.
    """
    key, *fields = INPUT_TABLES[f"{entity}_profiles"]
    superseded_counts = superseded.groupBy(key).agg(F.count("*").alias("lost"))
    initial_profiles = (stored.limit(0) if initial is None else initial).select(
        key, F.struct(*fields).alias("start")
    )
    values = {name: F.col("start")[name] for name in fields}
    should_keep = F.isnotnull("start")
    if entity == "merchant":
        values["txn_count"] = F.col("txn_count") - F.col("lost")
        should_keep |= values["txn_count"] != 0
    reset_profiles = (
        stored.join(superseded_counts, key)
        .join(initial_profiles, key, "left")
        .filter(should_keep)
    )
    reset_profiles = reset_profiles.select(
        key, *(value.alias(name) for name, value in values.items())
    )
    return stored.join(superseded_counts, key, "left_anti").unionByName(
        reset_profiles, allowMissingColumns=True
    )


def has_devices() -> Column:
    """Check whether a user update lists at least one device. Updates without devices are ignored."""
    return F.array_size("normal_devices") > 0


def compact_user_updates(staged: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Aggregate staged rows into one update per user, with the row count in ``staged_rows``.

    Averages weight each row by its number of devices. Rows with none are ignored, or count once with ``keep_empty``.
    """
    devices = (F.posexplode_outer if keep_empty else F.posexplode)("normal_devices")
    exploded = staged.filter(F.isnotnull("user_id")).select(
        "*", devices.alias("place", "entry")
    )
    return exploded.groupBy("user_id").agg(
        *(F.max(name).alias(name) for name in ("home_country", "last_transaction")),
        *(
            F.avg(name).alias(name)
            for name in ("avg_amount", "std_amount", "risk_score")
        ),
        distinct_sorted("entry").alias("normal_devices"),
        F.count_if(fill_null("place", 0) == 0).alias("staged_rows"),
    )


def compact_merchant_updates(staged: DataFrame) -> DataFrame:
    """Aggregate staged rows into one update per merchant, with the row count in ``staged_rows``."""
    return (
        staged.filter(F.isnotnull("merchant_id"))
        .groupBy("merchant_id")
        .agg(
            F.avg("avg_amount").alias("avg_amount"),
            F.sum("txn_count").alias("txn_count"),
            F.max("category").alias("category"),
            F.avg("risk_score").alias("risk_score"),
            F.count("*").alias("staged_rows"),
        )
    )


def upsert_users(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert one update per user, overwriting every field. Return all profiles with the ``action`` taken."""
    return _upsert(stored, updates, USER_PROFILE_SCHEMA)


def upsert_merchants(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert one update per merchant, summing the counts. Return all profiles with the ``action`` taken."""
    return _upsert(stored, updates, MERCHANT_PROFILE_SCHEMA, additive=("txn_count",))


def build_merge_report(users: DataFrame, merchants: DataFrame) -> DataFrame:
    """Combine the results of upserting compacted user and merchant updates into one report."""

    def select_report_columns(
        merged: DataFrame, entity: str, txn_count: Column
    ) -> DataFrame:
        return merged.select(
            F.lit(entity).alias("entity"),
            F.col(f"{entity}_id").alias("entity_id"),
            "action",
            fill_null("staged_rows", 0).alias("staged_rows"),
            "avg_amount",
            "risk_score",
            txn_count.cast("bigint").alias("txn_count"),
        )

    return select_report_columns(users, "user", F.lit(None)).unionByName(
        select_report_columns(merchants, "merchant", F.col("txn_count"))
    )


def user_totals(transactions: DataFrame) -> DataFrame:
    """Compute per-user partial aggregates that :func:`merge_user_totals` can combine across any split of the input."""
    return transactions.groupBy("user_id").agg(
        F.count("*").alias("txn_count"),
        moments(finite_or_null("amount")).alias("amounts"),
        distinct_sorted("device_type").alias("normal_devices"),
        F.min("timestamp").alias("first_transaction"),
        F.max("timestamp").alias("last_transaction"),
    )


def merge_user_totals(stored: DataFrame, increments: DataFrame) -> DataFrame:
    """Merge ``increments`` with the stored totals, returning only the users in ``increments``."""
    old = F.col("old")
    previous_totals = stored.select("user_id", F.struct(*stored.columns).alias("old"))
    devices = F.sort_array(F.array_union(old["normal_devices"], "normal_devices"))
    return increments.join(previous_totals, "user_id", "left").select(
        "user_id",
        (fill_null(old["txn_count"], 0) + F.col("txn_count")).alias("txn_count"),
        merge_moments(old["amounts"], F.col("amounts")).alias("amounts"),
        F.coalesce(devices, "normal_devices").alias("normal_devices"),
        F.least(old["first_transaction"], "first_transaction").alias(
            "first_transaction"
        ),
        F.greatest(old["last_transaction"], "last_transaction").alias(
            "last_transaction"
        ),
    )


def build_lifetime_user_profiles(totals: DataFrame) -> DataFrame:
    """Convert user totals to lifetime profiles, replacing the amount moments with a mean and standard deviation."""
    return totals.select(
        "user_id",
        "txn_count",
        F.col("amounts.mean").alias("avg_amount"),
        sample_std("amounts").alias("std_amount"),
        "normal_devices",
        "first_transaction",
        "last_transaction",
    )


def accumulate_merchants(stored: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return all merchant profiles with finite amounts merged into their cumulative mean and counted in ``added``.

    Existing categories and risk scores are preserved.
    """
    increments = (
        transactions.filter(is_finite("amount"))
        .groupBy("merchant_id")
        .agg(F.count("*").alias("added"), F.sum("amount").alias("added_amount"))
    )
    added_count = F.col("added")
    has_profile = F.col("known")
    old_count = F.greatest("txn_count", F.lit(0))
    old_mean = finite_or_null("avg_amount")
    weight = F.when(old_mean.isNotNull(), old_count).otherwise(0)
    mean = (fill_null(old_mean, 0.0) * weight + F.col("added_amount")) / (
        weight + added_count
    )
    return (
        stored.withColumn("known", F.lit(True))
        .join(increments, "merchant_id", "full")
        .select(
            "merchant_id",
            F.coalesce(mean, "avg_amount").alias("avg_amount"),
            F.coalesce(old_count + added_count, "txn_count").alias("txn_count"),
            F.when(has_profile, F.col("category"))
            .otherwise(UNKNOWN_CATEGORY)
            .alias("category"),
            F.when(has_profile, F.col("risk_score"))
            .otherwise(UPDATED_RISK)
            .alias("risk_score"),
            fill_null(added_count, 0).alias("added"),
        )
    )


def _upsert(
    stored: DataFrame,
    updates: DataFrame,
    schema: dict[str, str],
    additive: tuple[str, ...] = (),
) -> DataFrame:
    key, *fields = schema
    old, new = F.col("old"), F.col("new")
    extra_stored_cols, extra_update_cols = (
        [name for name in df.columns if name not in schema] for df in (stored, updates)
    )

    def merge_field(name: str) -> Column:
        # Check for the update row rather than the field value, so that a null can overwrite a stored value.
        updated = (
            fill_null(old[name], 0) + fill_null(new[name], 0)
            if name in additive
            else new[name]
        )
        return F.when(new.isNull(), old[name]).otherwise(updated).alias(name)

    action = (
        F.when(new.isNull(), "kept").when(old.isNull(), "inserted").otherwise("updated")
    )
    return (
        stored.select(key, F.struct(*fields).alias("old"), *extra_stored_cols)
        .join(
            updates.select(key, F.struct(*fields).alias("new"), *extra_update_cols),
            key,
            "full",
        )
        .select(
            key,
            *map(merge_field, fields),
            action.alias("action"),
            *extra_stored_cols,
            *extra_update_cols,
        )
    )
