"""Per-user amount baselines with high outliers removed."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.config import Rules
from tillwatch.functions.moments import moments, outlier_threshold, sample_std
from tillwatch.functions.values import is_finite
from tillwatch.operators.skew import lookup
from tillwatch.sources.scratch import materialize, materialize_with_metrics


def compute_clipped_baselines(
    transactions: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Compute each user's mean and standard deviation after iteratively sigma-clipping high outliers.

    A user's threshold only decreases, so each iteration needs just the amounts and the latest thresholds. Users
    converge and drop out once they have no outliers. The amounts are rematerialized whenever at least half of
    them are no longer needed.
    """
    finite_amounts = transactions.filter(is_finite("amount")).select(
        "user_id", "message_id", "amount"
    )
    materialized, metrics = materialize_with_metrics(finite_amounts, rows=F.count("*"))
    amount_stats = F.col("amounts")
    threshold = F.col("limit")
    remaining = materialized.withColumn("total", F.lit(0))
    materialized_count = metrics["rows"]
    converged_dfs = []
    while True:
        user_stats, metrics = materialize_with_metrics(
            remaining.groupBy("user_id")
            .agg(
                moments("amount").alias("amounts"),
                F.greatest(F.max("total"), F.count("*")).alias("total"),
            )
            .withColumn("limit", outlier_threshold(amount_stats, rules.outlier_z))
            .withColumn("limit", F.when(amount_stats["high"] > threshold, threshold)),
            rows=F.sum(F.when(threshold.isNotNull(), amount_stats["n"])),
        )
        converged_dfs.append(
            user_stats.filter(threshold.isNull()).withColumn(
                "rounds", F.lit(len(converged_dfs))
            )
        )
        if not metrics["rows"]:
            break
        users_with_outliers = user_stats.filter(threshold.isNotNull()).select(
            "user_id", "total", threshold
        )
        remaining = lookup(
            materialized, users_with_outliers, ["user_id"], ["message_id"], "inner"
        ).filter(F.col("amount") <= threshold)
        if 2 * metrics["rows"] <= materialized_count:
            remaining = materialize(remaining.drop("limit"))
            materialized = remaining.drop("total")
            materialized_count = metrics["rows"]

    return reduce(DataFrame.unionByName, converged_dfs).select(
        "user_id",
        amount_stats["n"].alias("kept"),
        (F.col("total") - amount_stats["n"]).alias("removed"),
        "rounds",
        amount_stats["mean"].alias("avg_amount"),
        sample_std(amount_stats).alias("std_amount"),
    )
