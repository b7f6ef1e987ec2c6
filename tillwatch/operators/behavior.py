"""Compare stored profiles with observed user and merchant behavior."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillwatch.config import DEFAULT_RISK, UPDATED_RISK
from tillwatch.functions.measures import max_measure, min_measure, sum_measure
from tillwatch.functions.signals import risk_or_default
from tillwatch.functions.values import finite_or_null, flag, fill_null, safe_divide
from tillwatch.operators.sequences import with_running_aggregates
from tillwatch.operators.skew import lookup, with_group_aggregates
from tillwatch.sources.scratch import materialize


def compute_device_usage(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Compute usage per user and device type, flagging the primary device and those listed in the profile."""
    keys = ["user_id", "device_type"]
    usage = materialize(
        transactions.filter(F.isnotnull("device_type"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("txn_count"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    sort_key = F.struct(-F.col("txn_count"), "device_type")
    usage_with_totals = with_group_aggregates(
        usage,
        ["user_id"],
        keys,
        total=sum_measure("txn_count"),
        primary=min_measure(sort_key),
    )
    return lookup(
        usage_with_totals, users.select("user_id", "normal_devices"), ["user_id"], keys
    ).select(
        *keys,
        "txn_count",
        safe_divide("txn_count", "total").alias("share"),
        "first_seen",
        "last_seen",
        (F.col("device_type") == F.col("primary.device_type")).alias("is_primary"),
        fill_null(
            F.array_contains("normal_devices", F.col("device_type")), False
        ).alias("in_profile"),
    )


def compute_profile_drift(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Compare each active, profiled user's mean amount and most frequent country with the stored values."""
    amount = finite_or_null("amount")
    by_country = transactions.groupBy("user_id", "country").agg(
        F.count("*").alias("payments"),
        F.count(amount).alias("amounts"),
        F.sum(amount).alias("total"),
    )
    sort_key = F.when(F.isnotnull("country"), F.struct(-F.col("payments"), "country"))
    observed = by_country.groupBy("user_id").agg(
        F.sum("payments").alias("txn_count"),
        safe_divide(F.sum("total"), F.sum("amounts")).alias("observed_avg"),
        F.min(sort_key)["country"].alias("observed_country"),
    )
    return observed.join(users, "user_id").select(
        "user_id",
        "txn_count",
        "observed_avg",
        safe_divide("observed_avg", finite_or_null("avg_amount")).alias("avg_ratio"),
        "home_country",
        "observed_country",
        fill_null(F.col("home_country") != F.col("observed_country"), False).alias(
            "country_moved"
        ),
    )


def compute_profile_coverage(
    transactions: DataFrame, users: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Classify each user and merchant as dormant (profile only), unprofiled (transactions only) or active (both)."""
    activity = _group_by_entity(transactions).agg(
        F.count("*").alias("txn_count"), F.max("timestamp").alias("last_seen")
    )
    profiles = _union_stored_risks(users, merchants).withColumn(
        "unscored", F.isnull("risk_score") | F.isnan("risk_score")
    )
    status = (
        F.when(F.isnull("txn_count"), "dormant")
        .when(F.isnull("unscored"), "unprofiled")
        .otherwise("active")
    )
    return activity.join(profiles, ["entity", "entity_id"], "full").select(
        "entity",
        "entity_id",
        status.alias("status"),
        fill_null("txn_count", 0).alias("txn_count"),
        "last_seen",
        fill_null("unscored", True).alias("default_risk"),
    )


def recompute_risk_scores(
    scored: DataFrame,
    labels: DataFrame,
    users: DataFrame,
    merchants: DataFrame,
    prior_weight: float = 20.0,
) -> DataFrame:
    """Rescore each active user and merchant as a weighted average of stored risk and suspicious transaction rate.

    A transaction is suspicious if an analyst confirmed fraud or, when unlabeled, if the rules flagged it. The stored
    score acts as a prior worth ``prior_weight`` transactions, so one bad transaction does not dominate a new
    account's score.
    """
    outcomes = scored.join(labels, "transaction_id", "left").withColumn(
        "outcome", F.coalesce("label", "is_fraud")
    )
    entity_counts = _group_by_entity(outcomes).agg(
        F.count("*").alias("txn_count"), F.sum("outcome").alias("suspicious")
    )
    stored_risk = risk_or_default("risk_score")
    return entity_counts.join(
        _union_stored_risks(users, merchants), ["entity", "entity_id"], "left"
    ).select(
        *entity_counts.columns,
        stored_risk.alias("stored_risk"),
        (
            (F.col("suspicious") + prior_weight * stored_risk)
            / (F.col("txn_count") + prior_weight)
        ).alias("risk_score"),
    )


def score_with_point_in_time_profiles(
    transactions: DataFrame, users: DataFrame
) -> DataFrame:
    """Score each transaction against the user's profile as of the start of its batch.

    Uses an as-of join instead of replaying batches. Each profile update depends only on its own batch, so all
    updates are computed at once and sorted after their batch's transactions. Each transaction then takes the latest
    preceding update. The stored profile is treated as an update with a null batch id, which sorts first.
    """
    payments = materialize(
        transactions.select(
            "transaction_id",
            "user_id",
            "batch_id",
            "message_id",
            "country",
            "device_type",
            "amount",
        )
    ).withColumn("amount", finite_or_null("amount"))

    def build_update(
        batch_id: Column, avg_amount: Column, country: Column, risk: Column
    ) -> Column:
        fields = (
            batch_id.alias("batch"),
            avg_amount.alias("mean"),
            country.alias("country"),
            risk.alias("risk"),
        )
        return F.struct(*fields).alias("update")

    null_batch_id = F.lit(None).cast("bigint")
    stored_risk = fill_null(finite_or_null("risk_score"), DEFAULT_RISK)
    initial_profiles = users.select(
        "user_id",
        build_update(
            null_batch_id, F.col("avg_amount"), F.col("home_country"), stored_risk
        ),
    )
    batch_updates = (
        payments.groupBy("user_id", "batch_id")
        .agg(
            build_update(
                F.col("batch_id"),
                F.avg("amount"),
                F.min_by("country", "message_id"),
                F.lit(UPDATED_RISK),
            ),
            F.min("message_id").alias("message_id"),
            F.count("device_type").alias("devices"),
        )
        .filter(F.col("devices") > 0)
    )
    timeline = (
        payments.unionByName(initial_profiles, allowMissingColumns=True)
        .unionByName(batch_updates, allowMissingColumns=True)
        .withColumn("is_update", F.isnotnull("update"))
    )
    enriched = with_running_aggregates(
        timeline,
        ["user_id"],
        ["batch_id", "is_update", "message_id"],
        before={"profile": max_measure("update")},
        like=payments.withColumn("is_update", F.lit(False)),
    )
    profile_avg = finite_or_null("profile.mean")
    return enriched.filter(~F.col("is_update")).select(
        "transaction_id",
        "user_id",
        "batch_id",
        F.col("profile.batch").alias("source_batch"),
        profile_avg.alias("profile_avg"),
        F.col("profile.country").alias("profile_country"),
        fill_null("profile.risk", DEFAULT_RISK).alias("profile_risk"),
        safe_divide("amount", profile_avg).alias("amount_ratio"),
        flag(F.col("country") != F.col("profile.country")).alias("geo_changed"),
    )


def _entity_key_columns(entity: str) -> list[Column]:
    return [F.lit(entity).alias("entity"), F.col(f"{entity}_id").alias("entity_id")]


def _group_by_entity(transactions: DataFrame) -> GroupedData:
    """Group transactions by user and by merchant in a single pass."""
    entity_keys = F.array(
        F.struct(*_entity_key_columns("user")),
        F.struct(*_entity_key_columns("merchant")),
    )
    return transactions.select("*", F.inline(entity_keys)).groupBy(
        "entity", "entity_id"
    )


def _union_stored_risks(users: DataFrame, merchants: DataFrame) -> DataFrame:
    return users.select(*_entity_key_columns("user"), "risk_score").unionByName(
        merchants.select(*_entity_key_columns("merchant"), "risk_score")
    )
