"""Jobs that maintain user and merchant profiles and validate them against observed transactions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwatch.config import Rules
from tillwatch.operators import baselines, behavior, profile_loads, profiles, scoring
from tillwatch.schemas import MERCHANT_PROFILE_SCHEMA, USER_PROFILE_SCHEMA
from tillwatch.session import run_concurrently
from tillwatch.sources.store import Store, publish_table, run_transaction
from tillwatch.sources.tables import Tables
from tillwatch.streaming.lifetime import LifetimeProfilesJob


def user_batch_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite ``user_profiles_staging`` with one profile update per batch and user."""
    return publish_table(
        profiles.user_updates(Tables(spark, data_dir).transactions),
        output,
        "user_profiles_staging",
    )


def merchant_batch_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite ``merchant_profiles_staging`` with one profile update per batch and merchant."""
    return publish_table(
        profiles.build_merchant_updates(Tables(spark, data_dir).transactions),
        output,
        "merchant_profiles_staging",
    )


def upsert_user_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate the staged user updates and upsert them into ``user_profiles``."""
    return _merge_staged_profiles(spark, data_dir, output, "user")[0].select(
        *USER_PROFILE_SCHEMA
    )


def upsert_merchant_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate the staged merchant updates and upsert them into ``merchant_profiles`` without double counting."""
    return _merge_staged_profiles(spark, data_dir, output, "merchant")[0].select(
        *MERCHANT_PROFILE_SCHEMA
    )


def merge_staged_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge both staging tables into the profiles in one commit and report the merge action for each profile.

    ``output`` may be shared with a running scoring job, which picks up the merged profiles in its next batch.
    """
    return profiles.build_merge_report(
        *_merge_staged_profiles(spark, data_dir, output, "user", "merchant")
    )


def incremental_user_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None, loads: int = 3
) -> DataFrame:
    """Aggregate archived transactions into cumulative lifetime user profiles through incremental loads."""
    job = LifetimeProfilesJob(spark, output)
    for events in job.in_runs(Tables(spark, data_dir), "txn_events", loads):
        job.run(events)
    return job.result()


def incremental_merchant_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each merchant's cumulative mean and count from archived transactions, preserving category and risk."""
    tables = Tables(spark, data_dir)
    merged = profiles.accumulate_merchants(
        tables["merchant_profiles"], tables.transactions
    )
    return publish_table(merged, output, "lifetime_merchant_profiles")


def user_device_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize activity per user and device type, and flag whether the device is in the stored profile."""
    tables = Tables(spark, data_dir)
    return behavior.compute_device_usage(tables.transactions, tables["user_profiles"])


def user_profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored user profiles with observed transactions to detect drift in mean amount and home country."""
    tables = Tables(spark, data_dir)
    return behavior.compute_profile_drift(tables.transactions, tables["user_profiles"])


def profile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which users and merchants fall back to the default risk score and which profiles are dormant."""
    tables = Tables(spark, data_dir)
    return behavior.compute_profile_coverage(tables.transactions, *tables.profiles)


def refresh_risk_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: Rules = Rules(),
) -> DataFrame:
    """Write ``risk_scores``: each user's and merchant's fraud rate, smoothed with the stored risk as a prior."""
    tables = Tables(spark, data_dir)
    risk_scores = behavior.recompute_risk_scores(
        scoring.score(tables.transactions, rules), tables.labels, *tables.profiles
    )
    return publish_table(risk_scores, output, "risk_scores")


def robust_user_baselines(
    spark: SparkSession, data_dir: str, rules: Rules = Rules()
) -> DataFrame:
    """Compute each user's baseline amount, excluding high outliers so that fraud does not inflate it."""
    return baselines.compute_clipped_baselines(
        Tables(spark, data_dir).transactions, rules
    )


def _merge_staged_profiles(
    spark: SparkSession, data_dir: str, output: str | None, *entities: str
) -> list[DataFrame]:
    tables, merged = Tables(spark, data_dir), {}

    def merge_entity(store: Store, entity: str) -> None:
        initial_profiles = (
            None if f"{entity}_profiles" in store else tables[f"{entity}_profiles"]
        )
        merged[entity] = profile_loads.merge_staged(
            store, entity, tables[f"{entity}_profiles_staging"], initial_profiles
        )

    run_transaction(
        spark,
        output,
        lambda store: run_concurrently(
            spark, *(partial(merge_entity, store, entity) for entity in entities)
        ),
    )
    return [merged[entity] for entity in entities]
