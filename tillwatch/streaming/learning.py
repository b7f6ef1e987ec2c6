"""Streaming model inference and periodic retraining."""

from dataclasses import asdict, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.times import time_bucket
from tillwatch.models.fraud import MAX_BATCH_COUNT, FraudModel, with_model_features
from tillwatch.operators import scoring
from tillwatch.operators.skew import lookup, prune_by_keys, prune_with_bloom_filter
from tillwatch.schemas import EVENT_SCHEMA, FRAUD_LABEL
from tillwatch.sources.scratch import cached
from tillwatch.sources.store import Store
from tillwatch.streaming.batches import BatchScoringJob, RescoringScope


class ModelScoringJob(BatchScoringJob):
    """Scores decoded events with the latest model at ``model_path`` and writes ``transactions`` and ``alerts``.

    The model is reloaded for every micro-batch, so a new version takes effect without a restart. Each transaction is
    stored with its model features for later training. Transactions before ``alerts_from`` raise no alerts.
    """

    LAYOUT = {
        "transaction_id": "string",
        "user_id": "string",
        "model_version": "int",
        "model_score": "double",
    }

    def __init__(
        self,
        spark: SparkSession,
        model_path: str | None,
        users: DataFrame,
        merchants: DataFrame,
        alerts_from: datetime | None = None,
        **kwargs,
    ):
        super().__init__(spark, **kwargs)
        self.models = model_path
        self.users = users
        self.merchants = merchants
        self.alerts_from = alerts_from

    @property
    def telling_count(self) -> int:
        return max(super().telling_count, MAX_BATCH_COUNT)

    def judge(self, transactions_df: DataFrame, store: Store) -> Column:
        """Return a struct of ``model_version`` and ``model_score`` for transactions with model features."""
        return _prediction_struct(FraudModel.load(Store(self.spark, self.models)))

    def score(self, scope: RescoringScope) -> None:
        batches_df = scope.whole(scope.fresh)
        users = prune_by_keys(self.users, batches_df, "user_id")
        merchants = prune_by_keys(self.merchants, batches_df, "merchant_id")
        output_cols = [*EVENT_SCHEMA, "fraud_high_amount", "fraud_rapid_txn", "inputs"]
        with cached(
            with_model_features(batches_df, users, merchants, self.rules).select(
                *output_cols
            )
        ) as features_df:
            scored_df = features_df.withColumn(
                "judged", self.judge(features_df, scope.store)
            )
            scope.write("transactions", scored_df.select(*output_cols, "judged.*"))
        written_df = scope.written("transactions")
        if self.alerts_from is not None:
            written_df = written_df.filter(
                F.col("timestamp") >= F.lit(self.alerts_from)
            )
        scope.write("alerts", scoring.raise_alerts(written_df, F.col("model_score")))

    def result(self) -> DataFrame:
        return self.tables().read("transactions", self.LAYOUT)


class RetrainingJob(ModelScoringJob):
    """Consumes the label stream ``labels_df`` alongside the events and retrains its model once per ``period``.

    The first event after a period ends triggers training on all labels available before that boundary. The new model
    scores events received from then on, which prevents label leakage in both backfills and live runs. Events before
    the first model get a null score. A label without a timestamp uses its transaction's arrival time.

    Each micro-batch only appends its labels to ``waiting_verdicts``. The join to transactions is deferred until
    training, which moves matched labels to ``examples`` along with the features used at scoring time.
    """

    def __init__(
        self,
        spark: SparkSession,
        labels_df: DataFrame,
        users: DataFrame,
        merchants: DataFrame,
        period: timedelta = timedelta(days=7),
        **kwargs,
    ):
        super().__init__(spark, None, users, merchants, **kwargs)
        self.verdicts = labels_df
        self._period = period // timedelta(microseconds=1)

    def plan(self, stream_df: DataFrame) -> DataFrame:
        labels_df = self.verdicts.filter(F.col("confirmed_fraud").isin(0, 1)).select(
            F.struct(*FRAUD_LABEL).alias("verdict")
        )
        return super().plan(stream_df).unionByName(labels_df, allowMissingColumns=True)

    def write(self, batch_df: DataFrame, store: Store) -> None:
        with cached(batch_df) as cached_df:
            labels_df = cached_df.filter(F.isnotnull("verdict")).select("verdict.*")
            if labels_df.count():
                store.append("waiting_verdicts", labels_df)
            super().write(cached_df.filter(F.isnull("verdict")).drop("verdict"), store)

    def judge(self, transactions_df: DataFrame, store: Store) -> Column:
        period = time_bucket("received_at", self._period)
        first_period, current_period = transactions_df.agg(
            F.min(period), F.max(period)
        ).first()
        if current_period > store.notes.get("period", current_period - 1):
            if "waiting_verdicts" in store:
                self._retrain(
                    self._match_verdicts(transactions_df, store),
                    first_period,
                    current_period,
                    store,
                )
            store.notes["period"] = current_period

        prediction = F.lit(None).cast("struct<model_version int, model_score double>")
        for start_period, model_params in store.notes.get("models", []):
            new_prediction = _prediction_struct(FraudModel(**model_params))
            prediction = (
                new_prediction
                if start_period <= first_period
                else F.when(period >= start_period, new_prediction).otherwise(
                    prediction
                )
            )
        return prediction

    def _match_verdicts(self, transactions_df: DataFrame, store: Store) -> DataFrame:
        """Join pending labels to features and return all examples with the ``period`` they became available in."""
        features_df = transactions_df.select("transaction_id", "received_at", "inputs")
        if "transactions" in store:
            features_df = features_df.union(
                store.read("transactions").select(*features_df.columns)
            )
        pending_df = store.read("waiting_verdicts")
        features_df = prune_with_bloom_filter(
            features_df, pending_df, "transaction_id"
        ).dropDuplicates(["transaction_id"])
        with cached(
            lookup(pending_df, features_df, ["transaction_id"], list(FRAUD_LABEL))
        ) as joined_df:
            examples_df = joined_df.withColumn(
                "period",
                time_bucket(F.greatest("labeled_at", "received_at"), self._period),
            )
            store.append("examples", examples_df.filter(F.isnotnull("inputs")))
            store.replace(
                waiting_verdicts=joined_df.filter(F.isnull("inputs")).select(
                    *FRAUD_LABEL
                )
            )
        return store.read("examples")

    def _retrain(
        self,
        examples_df: DataFrame,
        first_period: int,
        current_period: int,
        store: Store,
    ) -> None:
        """Train a model for each new period through ``current_period`` if the training set has grown by its start."""
        models = store.notes.setdefault("models", [])
        num_examples = 0
        earliest_period = max(
            first_period, store.notes.get("period", first_period - 1) + 1
        )
        counts_df = examples_df.groupBy(
            F.greatest(F.col("period") + 1, F.lit(earliest_period)).alias("since")
        ).count()
        for start_period, count in sorted(
            counts_df.filter(F.col("since") <= current_period).collect()
        ):
            num_examples += count
            if num_examples > store.notes.get("trained_on", 0):
                training_df = (
                    examples_df.filter(F.col("period") < start_period)
                    .groupBy("transaction_id")
                    .agg(
                        F.max("confirmed_fraud").alias("label"),
                        F.max("inputs").alias("inputs"),
                    )
                )
                models.append(
                    [
                        start_period,
                        asdict(
                            replace(
                                FraudModel.train(training_df), version=len(models) + 1
                            )
                        ),
                    ]
                )
                store.notes["trained_on"] = num_examples


def _prediction_struct(model: FraudModel) -> Column:
    return F.struct(
        F.lit(model.version).alias("model_version"), model.score().alias("model_score")
    )
