"""Detectors that supplement the real-time rules: profile anomalies, event-time velocity and country hops."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tillwatch.config import Rules
from tillwatch.functions import signals
from tillwatch.functions.measures import Measure, count_measure, sum_measure
from tillwatch.functions.times import seconds_between
from tillwatch.functions.values import finite_or_null, flag, matching_condition_names
from tillwatch.operators.enrich import with_profiles, with_user_profile
from tillwatch.operators.sequences import with_lookback, with_trailing_aggregates
from tillwatch.operators.skew import lookup
from tillwatch.schemas import PAYMENT_ORDER


def with_amount_spike(
    events: DataFrame, users: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Add ``amount_ratio``, relative to the user's stored average, and the ``is_spike`` flag."""
    return with_user_profile(events, users, "avg_amount").withColumns(
        {
            "amount_ratio": signals.amount_ratio(),
            "is_spike": flag(signals.is_amount_spike(rules)),
        }
    )


def with_amount_outlier(
    events: DataFrame, users: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Add ``amount_z``, the z-score from the user's stored mean and standard deviation, and ``is_outlier``."""
    z_score = signals.amount_z_score()
    return with_user_profile(events, users, "avg_amount", "std_amount").withColumns(
        {"amount_z": z_score, "is_outlier": flag(z_score > rules.outlier_z)}
    )


def with_geo_device_change(events: DataFrame, users: DataFrame) -> DataFrame:
    """Add flags for a country or device that does not match the user's profile."""
    geo_changed = signals.is_outside_home_country()
    device_changed = signals.is_unknown_device()
    return with_user_profile(
        events, users, "home_country", "normal_devices"
    ).withColumns(
        {
            "geo_changed": flag(geo_changed),
            "device_changed": flag(device_changed),
            "is_geo_device": flag(geo_changed | device_changed),
        }
    )


def filter_high_risk_merchant_payments(
    events: DataFrame, merchants: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Return payments at high-risk merchants, with the merchant's category and risk score."""
    high_risk_merchants = merchants.filter(
        signals.risky_merchant(rules, "risk_score")
    ).select("merchant_id", "category", "risk_score")
    return lookup(events, high_risk_merchants, ["merchant_id"], ["message_id"], "inner")


def detect_profile_anomalies(
    transactions: DataFrame,
    users: DataFrame,
    merchants: DataFrame,
    rules: Rules = Rules(),
) -> DataFrame:
    """Return transactions flagged by any profile-based detector, each with its list of reasons."""
    conditions = {
        "HIGH_AMOUNT": signals.is_amount_spike(rules),
        "GEO_DEVICE_CHANGE": signals.is_outside_home_country()
        | signals.is_unknown_device(),
        "HIGH_RISK_MERCHANT": signals.risky_merchant(rules),
    }
    return (
        with_profiles(
            transactions,
            users,
            merchants,
            "avg_amount",
            "home_country",
            "normal_devices",
        )
        .withColumn("flag_count", sum(map(flag, conditions.values())))
        .filter(F.col("flag_count") > 0)
        .select(
            "transaction_id",
            "user_id",
            "merchant_id",
            matching_condition_names(conditions).alias("flags"),
            "flag_count",
        )
    )


def with_velocity(transactions: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Add the user's ``recent_count`` and ``recent_amount`` in the trailing window, and ``is_rapid``."""

    def build_velocity_measures(in_window: Column) -> dict[str, Measure]:
        return {
            "recent_count": count_measure(in_window),
            "recent_amount": sum_measure(F.when(in_window, finite_or_null("amount"))),
        }

    velocity_df = with_trailing_aggregates(
        transactions,
        ["user_id"],
        "timestamp",
        "transaction_id",
        rules.velocity_seconds,
        build_velocity_measures,
    )
    return velocity_df.withColumn(
        "is_rapid", flag(F.col("recent_count") > rules.rapid_count)
    )


def detect_country_hops(transactions: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return payments made within ``rules.hop_seconds`` of the user's previous one but in a different country."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            f"previous_{name}": F.lag(name).over(window)
            for name in ("transaction_id", "country", "timestamp")
        }

    known_country_df = transactions.filter(F.isnotnull("country")).select(
        "user_id", "country", *PAYMENT_ORDER
    )
    return (
        with_lookback(
            known_country_df, ["user_id"], PAYMENT_ORDER, 1, build_lag_columns
        )
        .withColumn("gap_sec", seconds_between("previous_timestamp", "timestamp"))
        .filter(
            (F.col("country") != F.col("previous_country"))
            & (F.col("gap_sec") <= rules.hop_seconds)
        )
        .select(
            "transaction_id",
            "user_id",
            "country",
            "previous_transaction_id",
            "previous_country",
            "gap_sec",
        )
    )
