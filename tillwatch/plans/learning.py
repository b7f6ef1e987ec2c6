"""Machine learning jobs over archived transactions: fraud models, rule weights, anomaly scores and user segments."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.config import Rules
from tillwatch.models import anomaly, scorecard, segments
from tillwatch.models.fraud import FraudModel, with_model_features
from tillwatch.operators.scoring import score
from tillwatch.operators.tuning import sweep_score_thresholds, aggregate_signal_outcomes
from tillwatch.schemas import REQUIRED_FIELDS
from tillwatch.sources.scratch import materialize, new_scratch_path
from tillwatch.sources.store import Store
from tillwatch.sources.tables import Tables
from tillwatch.streaming.learning import ModelScoringJob, RetrainingJob

# Default train/holdout split: models train on transactions before this timestamp and score the rest.
TRAINING_CUTOFF = datetime(2025, 3, 24, tzinfo=UTC)


def fraud_model_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a fraud model on labeled transactions before the cutoff, save it and score the holdout set."""
    scores = _score_holdout(Tables(spark, data_dir), cutoff, Store(spark, output))
    return scores.select("transaction_id", "user_id", "model_score")


def fraud_model_thresholds(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Report alert volume, precision and recall for each score threshold on the holdout set."""
    tables = Tables(spark, data_dir)
    return sweep_score_thresholds(
        _score_holdout(tables, cutoff, Store(spark)), tables.labels
    )


def stream_model_scored_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Score streaming alerts with a saved model so they can be ranked by fraud likelihood."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "output")
    model_store = Store(spark, f"{output}/models")
    if not FraudModel.load(model_store).version:
        _train(_build_training_set(tables, cutoff), model_store)
    job = ModelScoringJob(
        spark, model_store.root, *tables.profiles, alerts_from=cutoff, output=output
    )
    job.consume(tables, "txn_events")
    return job.alerts().select("transaction_id", "severity", "model_score")


def stream_model_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: timedelta = timedelta(days=7),
) -> DataFrame:
    """Retrain the model as labels arrive and hot-swap it into the stream; return scores with their model version.

    A new model is trained for every ``period`` of label time. Version and score are null until a model exists.
    """
    tables = Tables(spark, data_dir)
    job = RetrainingJob(
        spark, tables.stream("txn_labels"), *tables.profiles, period, output=output
    )
    return job.consume(tables, "txn_events")


def learned_rule_weights(
    spark: SparkSession, data_dir: str, rules: Rules = Rules()
) -> DataFrame:
    """Fit rule weights to the fraud labels and return them as an interpretable scorecard."""
    tables = Tables(spark, data_dir)
    return scorecard.fit_rule_weights(
        aggregate_signal_outcomes(
            tables.transactions, tables.labels, *tables.profiles, rules
        )
    )


def unsupervised_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each transaction. Labels are joined for evaluation only."""
    tables = Tables(spark, data_dir)
    scores = anomaly.compute_anomaly_scores(
        score(tables.transactions), *tables.profiles
    )
    return scores.join(tables.labels, "transaction_id", "left")


def user_behavior_segments(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Cluster users by payment behavior to provide peer baselines for users with little history."""
    return segments.with_segments(
        segments.build_user_features(Tables(spark, data_dir).transactions), count
    )


def _score_holdout(tables: Tables, cutoff: datetime, model_store: Store) -> DataFrame:
    transactions = materialize(
        _load_model_features(tables).select(*REQUIRED_FIELDS, "inputs")
    )
    training_rows = transactions.filter(F.col("timestamp") < F.lit(cutoff))
    model = FraudModel.load(
        _train(training_rows.join(tables.labels, "transaction_id"), model_store)
    )
    return transactions.filter(F.col("timestamp") >= F.lit(cutoff)).withColumn(
        "model_score", model.score()
    )


def _load_model_features(tables: Tables) -> DataFrame:
    return with_model_features(tables.transactions, *tables.profiles)


def _build_training_set(tables: Tables, cutoff: datetime) -> DataFrame:
    """Return the labeled transactions before the cutoff, with their model features.

    Labels are joined while rows are still partitioned by transaction ID. Non-training rows only contribute to
    per-user batch counts, so their detail columns are set to null. After the join, IDs are only used to salt skewed
    user keys, so a short hash is sufficient.
    """
    details = F.struct(
        "merchant_id", "amount", "country", "city", "device_type", "label"
    )
    is_training_row = F.isnotnull("label") & (F.col("timestamp") < F.lit(cutoff))
    pruned = tables.transactions.join(tables.labels, "transaction_id", "left").select(
        F.hash("transaction_id").alias("transaction_id"),
        "user_id",
        "batch_id",
        F.when(is_training_row, details).alias("details"),
    )
    flattened = materialize(pruned.select("*", "details.*").drop("details"))
    return with_model_features(flattened, *tables.profiles).filter(F.isnotnull("label"))


def _train(examples: DataFrame, model_store: Store) -> Store:
    FraudModel.train(examples).save(model_store)
    model_store.commit()
    return model_store
