"""Fraud signals computed from a single payment, alone or joined with the stored profiles.

Profile columns use the names assigned by :mod:`tillwatch.operators.enrich`. A condition is null when a
required input is missing; :func:`~tillwatch.functions.values.flag` treats that as "did not fire".
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.config import DEFAULT_RISK, UPDATED_RISK, Rules
from tillwatch.functions.values import finite_or_null, fill_null, safe_divide


def location() -> Column:
    """Concatenate country and city with a comma, skipping nulls."""
    return F.concat_ws(",", "country", "city")


def risk_or_default(score: Column | str) -> Column:
    """Return the stored risk score, replacing null and NaN with the default."""
    return F.nanvl(fill_null(score, DEFAULT_RISK), F.lit(DEFAULT_RISK))


def risk_at_batch_start() -> Column:
    """Return a profile's risk score as of the start of ``batch_id``.

    ``updated_by`` is the first batch not yet applied to the profile. Remaining rows of the batch that last
    updated the profile, and any older rows, get the score from before that update.
    """
    batch_id = F.col("batch_id")
    updated_risk = F.when(batch_id > F.col("updated_by"), UPDATED_RISK)
    return updated_risk.when(
        batch_id <= F.col("_batch"), F.col("_risk_before")
    ).otherwise(F.col("risk_score"))


def high_amount(rules: Rules) -> Column:
    """Check whether the amount exceeds the fixed threshold. True for NaN, so such amounts are flagged for review."""
    return F.col("amount") > rules.high_amount


def amount_ratio() -> Column:
    """Return the ratio of the amount to the user's stored average."""
    return safe_divide(finite_or_null("amount"), finite_or_null("avg_amount"))


def amount_z_score() -> Column:
    """Return the amount's z-score, based on the user's stored average and standard deviation."""
    return safe_divide(
        finite_or_null("amount") - finite_or_null("avg_amount"),
        finite_or_null("std_amount"),
    )


def is_amount_spike(rules: Rules) -> Column:
    """Check whether the amount exceeds ``spike_ratio`` times the user's stored average."""
    average = finite_or_null("avg_amount")
    return (average > 0) & (finite_or_null("amount") > rules.spike_ratio * average)


def is_outside_home_country() -> Column:
    """Check whether the payment was made outside the user's home country."""
    return F.col("country") != F.col("home_country")


def is_unknown_device() -> Column:
    """Check whether the device is absent from the user's known devices; null if either input is null."""
    is_known = fill_null(
        F.array_contains("normal_devices", F.col("device_type")), False
    )
    return F.when(F.isnotnull("normal_devices") & F.isnotnull("device_type"), ~is_known)


def risky_merchant(rules: Rules, score_col: str = "merchant_risk") -> Column:
    """Check whether the merchant's stored risk score exceeds the threshold."""
    return finite_or_null(score_col) > rules.risky_merchant
