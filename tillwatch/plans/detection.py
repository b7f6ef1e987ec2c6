"""Jobs that run fraud detection on archived payments and evaluate rule performance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.config import Rules
from tillwatch.operators import behavior, dedup, detectors, ingest, scoring, tuning
from tillwatch.schemas import ALERT_SCHEMA, ENVELOPE_SCHEMA, SCORED_TRANSACTION_SCHEMA
from tillwatch.sources.store import Store
from tillwatch.sources.tables import Tables


def backfill_scored_transactions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: Rules = Rules(),
) -> DataFrame:
    """Batch-score the archive and overwrite ``transactions``, ``alerts`` and ``quarantine`` in a single commit."""
    return (
        _backfill(spark, data_dir, output, rules)
        .read("transactions")
        .select(*SCORED_TRANSACTION_SCHEMA)
    )


def backfill_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: Rules = Rules(),
) -> DataFrame:
    """Batch-score the archive and return the classified alerts for analysts to review after a rule change."""
    return (
        _backfill(spark, data_dir, output, rules).read("alerts").select(*ALERT_SCHEMA)
    )


def rule_velocity(
    spark: SparkSession, data_dir: str, rules: Rules = Rules()
) -> DataFrame:
    """Flag payments over the velocity limit in a trailing one-hour event-time window, ignoring batch boundaries."""
    return detectors.with_velocity(Tables(spark, data_dir).transactions, rules).select(
        "transaction_id",
        "user_id",
        "timestamp",
        F.col("recent_count").alias("count_1h"),
        F.col("recent_amount").alias("amount_1h"),
        "is_rapid",
    )


def rule_amount_ratio(
    spark: SparkSession, data_dir: str, rules: Rules = Rules()
) -> DataFrame:
    """Flag amounts that exceed a configured multiple of the user's profile average."""
    tables = Tables(spark, data_dir)
    scored = detectors.with_amount_spike(
        tables["txn_events"], tables["user_profiles"], rules
    )
    return scored.select("message_id", "transaction_id", "amount_ratio", "is_spike")


def rule_amount_zscore(
    spark: SparkSession, data_dir: str, rules: Rules = Rules()
) -> DataFrame:
    """Flag amounts whose z-score against the user's profile exceeds the threshold."""
    tables = Tables(spark, data_dir)
    scored = detectors.with_amount_outlier(
        tables["txn_events"], tables["user_profiles"], rules
    )
    return scored.select("message_id", "transaction_id", "amount_z", "is_outlier")


def rule_geo_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payments made outside the user's home country or from a device not listed in their profile."""
    tables = Tables(spark, data_dir)
    scored = detectors.with_geo_device_change(
        tables["txn_events"], tables["user_profiles"]
    )
    return scored.select(
        "message_id", "transaction_id", "geo_changed", "device_changed", "is_geo_device"
    )


def rule_high_risk_merchant(
    spark: SparkSession, data_dir: str, rules: Rules = Rules()
) -> DataFrame:
    """Return payments made at merchants whose profile has a high risk score."""
    tables = Tables(spark, data_dir)
    payments = detectors.filter_high_risk_merchant_payments(
        tables["txn_events"], tables["merchant_profiles"], rules
    )
    return payments.select(
        "message_id",
        "transaction_id",
        "user_id",
        "merchant_id",
        "amount",
        "category",
        "risk_score",
    )


def anomaly_flags(
    spark: SparkSession, data_dir: str, rules: Rules = Rules()
) -> DataFrame:
    """Run the three profile-based detectors and return each suspicious transaction with its list of flags."""
    tables = Tables(spark, data_dir)
    return detectors.detect_profile_anomalies(
        tables.transactions, *tables.profiles, rules
    )


def rule_country_hop(
    spark: SparkSession, data_dir: str, rules: Rules = Rules()
) -> DataFrame:
    """Detect a user's consecutive payments from different countries within an hour, without needing a profile."""
    return detectors.detect_country_hops(Tables(spark, data_dir).transactions, rules)


def score_with_evolving_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each archived transaction against the user's point-in-time profile from earlier batches."""
    tables = Tables(spark, data_dir)
    return behavior.score_with_point_in_time_profiles(
        tables.transactions, tables["user_profiles"]
    )


def rule_backtest(
    spark: SparkSession, data_dir: str, rules: Rules = Rules()
) -> DataFrame:
    """Measure the precision and recall of each rule against analyst labels."""
    tables = Tables(spark, data_dir)
    return tuning.backtest_rules(
        tuning.aggregate_signal_outcomes(
            tables.transactions, tables.labels, *tables.profiles, rules
        )
    )


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert volume for candidate amount and count thresholds before changing the production rules."""
    return tuning.sweep_rule_thresholds(Tables(spark, data_dir).transactions)


def rapid_rule_comparison(
    spark: SparkSession, data_dir: str, rules: Rules = Rules()
) -> DataFrame:
    """Compare the per-batch and event-time rapid rules by day to find disagreements, such as after an outage."""
    return tuning.compare_rapid_rules(Tables(spark, data_dir).transactions, rules)


def _backfill(
    spark: SparkSession, data_dir: str, output: str | None, rules: Rules
) -> Store:
    events = Tables(spark, data_dir)["txn_events"]
    scored = scoring.score(dedup.deduplicate_transactions(events), rules)
    store = Store(spark, output)
    store.replace(
        transactions=scored.select(*SCORED_TRANSACTION_SCHEMA, *ENVELOPE_SCHEMA),
        quarantine=ingest.get_quarantined_rows(events),
    )
    store.replace(alerts=scoring.raise_alerts(store.read("transactions")))
    store.commit()
    return store
