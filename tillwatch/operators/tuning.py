"""Backtests and threshold sweeps for tuning the fraud rules."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.config import Rules
from tillwatch.functions import signals
from tillwatch.functions.times import utc_day
from tillwatch.functions.values import finite_or_null, flag, fill_null, safe_divide
from tillwatch.operators.detectors import with_velocity
from tillwatch.operators.enrich import with_profiles
from tillwatch.operators.scoring import score
from tillwatch.schemas import PAYMENT_ORDER
from tillwatch.sources.scratch import materialize

SIGNALS = ("high_amount", "rapid", "geo_change", "risky_merchant")


def aggregate_signal_outcomes(
    transactions: DataFrame,
    labels: DataFrame,
    users: DataFrame,
    merchants: DataFrame,
    rules: Rules = Rules(),
) -> DataFrame:
    """Count ``fraud`` and ``genuine`` payments for each observed combination of :data:`SIGNALS` (at most 16)."""
    labeled = score(transactions, rules).join(labels, "transaction_id")
    enriched = with_profiles(
        labeled, users, merchants, "home_country", like=transactions
    )
    return enriched.groupBy(
        F.col("fraud_high_amount").alias("high_amount"),
        F.col("fraud_rapid_txn").alias("rapid"),
        flag(signals.is_outside_home_country()).alias("geo_change"),
        flag(signals.risky_merchant(rules)).alias("risky_merchant"),
    ).agg(
        F.count_if(F.col("label") == 1).alias("fraud"),
        F.count_if(F.col("label") == 0).alias("genuine"),
    )


def backtest_rules(outcomes: DataFrame) -> DataFrame:
    """Compute each rule's confusion matrix, precision and recall from :func:`aggregate_signal_outcomes` output."""
    is_high_amount, is_rapid, is_geo_change, is_risky_merchant = (
        F.col(name) == 1 for name in SIGNALS
    )
    rule_conditions = {
        "HIGH_AMOUNT": is_high_amount,
        "RAPID_TXN": is_rapid,
        "EITHER": is_high_amount | is_rapid,
        "GEO_CHANGE": is_geo_change,
        "HIGH_RISK_MERCHANT": is_risky_merchant,
    }
    confusion_matrices = [
        F.struct(
            F.lit(name).alias("rule"),
            _sum_if("fraud", condition).alias("true_pos"),
            _sum_if("genuine", condition).alias("false_pos"),
            _sum_if("fraud", ~condition).alias("false_neg"),
            _sum_if("genuine", ~condition).alias("true_neg"),
        )
        for name, condition in rule_conditions.items()
    ]
    true_pos = F.col("true_pos")
    metrics = {
        "precision": safe_divide(true_pos, true_pos + F.col("false_pos")),
        "recall": safe_divide(true_pos, true_pos + F.col("false_neg")),
    }
    return (
        outcomes.agg(F.array(*confusion_matrices).alias("rules"))
        .select(F.inline("rules"))
        .withColumns(metrics)
    )


def sweep_rule_thresholds(
    transactions: DataFrame,
    amount_limits: Sequence[int] = (600, 900, 1200, 1800, 2400),
    count_limits: Sequence[int] = (2, 3, 5, 8),
) -> DataFrame:
    """Compute the alert volume for every pair of amount and count thresholds.

    The pairs are computed as columns and unpivoted at the end, which avoids replicating input rows.
    """
    txn_count = F.col("size")
    amount_cols = {limit: f"above_{index}" for index, limit in enumerate(amount_limits)}
    user_batch_counts = transactions.groupBy("user_id", "batch_id").agg(
        F.count("*").alias("size"),
        *(
            F.count_if(F.col("amount") > limit).alias(name)
            for limit, name in amount_cols.items()
        ),
    )

    rapid_cols = {count: f"rapid_{index}" for index, count in enumerate(count_limits)}
    alert_cols = {
        pair: f"alerts_{index}"
        for index, pair in enumerate(product(amount_limits, count_limits))
    }
    user_counts = user_batch_counts.groupBy("user_id").agg(
        F.sum(txn_count).alias("payments"),
        *(
            _sum_if("size", txn_count > count).alias(name)
            for count, name in rapid_cols.items()
        ),
        *(
            F.sum(
                F.when(txn_count > count, txn_count).otherwise(
                    F.col(amount_cols[amount])
                )
            ).alias(name)
            for (amount, count), name in alert_cols.items()
        ),
    )
    alert_volumes = [
        F.struct(
            F.lit(amount).alias("amount_limit"),
            F.lit(count).alias("count_limit"),
            fill_null(F.sum(name), 0).alias("alerts"),
            fill_null(F.sum(rapid_cols[count]), 0).alias("high_severity"),
            F.count_if(F.col(name) > 0).alias("alerted_users"),
            safe_divide(F.sum(name), F.sum("payments")).alias("alert_rate"),
        )
        for (amount, count), name in alert_cols.items()
    ]
    return user_counts.agg(F.array(*alert_volumes).alias("loads")).select(
        F.inline("loads")
    )


def sweep_score_thresholds(
    scores: DataFrame, labels: DataFrame, num_bins: int = 20
) -> DataFrame:
    """Compute alert volume and detection metrics at ``model_score`` thresholds spaced ``1 / num_bins`` apart.

    Precision, recall and ``caught_amount`` use labeled payments only; ``alerts`` also counts unlabeled payments.
    """
    is_fraud = F.col("label") == 1
    measures = {
        "alerts": F.count("*"),
        "true_pos": F.count_if(is_fraud),
        "false_pos": F.count_if(~is_fraud),
        "caught_amount": F.sum(F.when(is_fraud, finite_or_null("amount"))),
    }
    score_bin = F.least(
        F.floor(F.col("model_score") * num_bins), F.lit(num_bins - 1)
    ).alias("band")
    scores_with_labels = scores.join(labels, "transaction_id", "left")
    bin_totals = scores_with_labels.groupBy(score_bin).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )

    # Only ``num_bins`` rows remain, so the unpartitioned windows are cheap.
    cumulative_window = Window.orderBy(F.desc("band"))
    running_totals = {
        name: fill_null(F.sum(name).over(cumulative_window), 0) for name in measures
    }
    true_pos = running_totals["true_pos"]
    return bin_totals.join(
        scores.sparkSession.range(num_bins).toDF("band"), "band", "right"
    ).select(
        (F.col("band") / num_bins).alias("threshold"),
        *(total.alias(name) for name, total in running_totals.items()),
        safe_divide(true_pos, true_pos + running_totals["false_pos"]).alias(
            "precision"
        ),
        safe_divide(true_pos, F.sum("true_pos").over(Window.partitionBy())).alias(
            "recall"
        ),
    )


def compare_rapid_rules(transactions: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Count payments per day flagged by the per-batch rapid rule, the event-time rule, both or neither."""
    rapid_by_batch = F.col("fraud_rapid_txn") == 1
    rapid_by_time = F.col("is_rapid") == 1
    scored = materialize(
        score(transactions, rules).select(
            "user_id", *PAYMENT_ORDER, "amount", "fraud_rapid_txn"
        )
    )
    return (
        with_velocity(scored, rules)
        .groupBy(utc_day("timestamp").alias("day"))
        .agg(
            F.count_if(rapid_by_batch & rapid_by_time).alias("both_rules"),
            F.count_if(rapid_by_batch & ~rapid_by_time).alias("batch_only"),
            F.count_if(~rapid_by_batch & rapid_by_time).alias("time_only"),
            F.count_if(~rapid_by_batch & ~rapid_by_time).alias("neither"),
        )
    )


def _sum_if(col_name: str, condition: Column) -> Column:
    return fill_null(F.sum(F.when(condition, F.col(col_name))), 0)
