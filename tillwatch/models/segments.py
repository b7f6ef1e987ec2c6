"""User segmentation by payment behavior."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.config import Rules
from tillwatch.functions.moments import moments
from tillwatch.functions.signals import high_amount
from tillwatch.functions.values import flag, is_finite
from tillwatch.sources.scratch import materialize


def build_user_features(transactions: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Compute four features per user from transactions with a finite amount."""
    return (
        transactions.filter(is_finite("amount"))
        .groupBy("user_id")
        .agg(
            F.log(F.count("*")).alias("log_count"),
            F.avg(F.log1p(F.greatest("amount", F.lit(0.0)))).alias("mean_log_amount"),
            F.avg(flag(F.col("device_type") == "WEB")).alias("web_share"),
            F.avg(flag(high_amount(rules))).alias("high_share"),
        )
    )


def with_segments(
    user_features: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add each user's ``segment`` by running k-means on the standardized features."""
    users = materialize(user_features)
    feature_names = [name for name in users.columns if name != "user_id"]
    standardized = [
        (F.col(name) - stats.mean) / (stats.m2 / stats.n) ** 0.5
        for name, stats in zip(
            feature_names, users.agg(*map(moments, feature_names)).first()
        )
        if stats is not None and stats.low < stats.high
    ]
    if not standardized:
        return users.withColumn("segment", F.lit(0))
    features_df = users.withColumn("features", array_to_vector(F.array(*standardized)))
    return (
        KMeans(k=num_segments, seed=seed, tol=0.01, predictionCol="segment")
        .fit(features_df)
        .transform(features_df)
        .drop("features")
    )
