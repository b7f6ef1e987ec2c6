"""Unsupervised anomaly scoring.

Implements the histogram-based outlier score (HBOS) of Goldstein and Dengel (2012): each payment feature is binned,
and the score sums the rarity of those bins. Amount and velocity are measured against each user's own baseline, so
high spenders and busy shared accounts are not scored as anomalous for their normal activity.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.config import Rules
from tillwatch.functions import signals
from tillwatch.functions.values import clamp, finite_or_null, flag, fill_null
from tillwatch.operators.enrich import with_profiles
from tillwatch.sources.scratch import materialize


def compute_anomaly_scores(
    scored: DataFrame, users: DataFrame, merchants: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Compute a finite ``anomaly_score`` for each transaction. Higher scores are more anomalous."""
    payments = materialize(
        scored.select(
            "transaction_id",
            "user_id",
            "merchant_id",
            "amount",
            "country",
            "device_type",
            "batch_count",
        )
    )
    baselines = materialize(_compute_user_baselines(payments, users))
    enriched_df = with_profiles(payments, baselines, merchants, *baselines.columns[1:])

    feature_bins = _bin_features(rules)
    binned_df = materialize(
        enriched_df.select(
            "transaction_id", "user_id", F.array(*feature_bins).alias("bins")
        )
    )
    score = _fit_histogram_score(binned_df, len(feature_bins))
    return binned_df.select("transaction_id", "user_id", score.alias("anomaly_score"))


def _log_amount(col_name: str) -> Column:
    return F.log2(1 + clamp(finite_or_null(col_name), 0.0, math.inf))


def _compute_user_baselines(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Compute each user's baseline log amount (from the stored average if available) and payments per batch."""
    user_stats = payments.groupBy("user_id").agg(
        F.avg(_log_amount("amount")).alias("observed_amount"),
        F.count("*").alias("payments"),
        F.round(F.sum(1 / F.col("batch_count"))).alias("batches"),
    )
    # Smooth with a prior of single-payment batches so one burst cannot set the baseline of a user with little history.
    pseudocount = 20
    stored_amount = F.when(F.col("avg_amount") > 0, _log_amount("avg_amount"))
    return user_stats.join(users, "user_id", "left").select(
        "user_id",
        "home_country",
        "normal_devices",
        F.coalesce(stored_amount, "observed_amount").alias("usual_amount"),
        ((F.col("payments") + pseudocount) / (F.col("batches") + pseudocount)).alias(
            "usual_pace"
        ),
    )


def _bin_features(rules: Rules) -> list[Column]:
    """Return each feature's bin. Amounts use log2 bins, plus one for invalid values; the other features are flags."""
    amount_bin = F.round(
        clamp(_log_amount("amount") - F.col("usual_amount"), -2.0, 2.0)
    )
    baseline_velocity = F.col("usual_pace")
    return [
        fill_null(amount_bin.cast("int"), 3),
        flag(
            F.col("batch_count")
            > baseline_velocity
            + 3 * (baseline_velocity - 1) / F.sqrt(baseline_velocity)
        ),
        flag(signals.is_outside_home_country()),
        flag(signals.is_unknown_device()),
        flag(signals.risky_merchant(rules)),
    ]


def _fit_histogram_score(binned_df: DataFrame, num_features: int) -> Column:
    """Collect the per-feature histograms (about a dozen counts in total) and return the HBOS scoring expression."""
    histograms = [{} for _ in range(num_features)]
    for feature_idx, bin_value, count in (
        binned_df.select(F.posexplode("bins")).groupBy("pos", "col").count().collect()
    ):
        histograms[feature_idx][bin_value] = count

    score = F.lit(0.0)
    for feature_idx, counts in enumerate(histograms):
        for bin_value, count in sorted(counts.items()):
            score += flag(F.col("bins")[feature_idx] == bin_value) * math.log(
                max(counts.values()) / count
            )
    return score
