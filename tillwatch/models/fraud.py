"""Supervised fraud model: logistic regression on transaction, batch and stored profile features.

All features are available within a micro-batch, so the same model serves both batch and streaming jobs.
"""

import math
from dataclasses import asdict, dataclass, field, replace
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.config import DEFAULT_RISK, Rules
from tillwatch.functions import signals
from tillwatch.functions.values import clamp, finite_or_null, fill_null
from tillwatch.operators.enrich import with_profiles
from tillwatch.operators.scoring import score
from tillwatch.operators.skew import place
from tillwatch.sources.scratch import materialize_with_metrics
from tillwatch.sources.store import Store

# Cap on a user's transaction count per batch when used as a model feature.
MAX_BATCH_COUNT = 32


def with_model_features(
    transactions: DataFrame,
    users: DataFrame,
    merchants: DataFrame,
    rules: Rules = Rules(),
) -> DataFrame:
    """Add the rule flags and ``inputs``, a struct of bounded numeric features with missing values imputed."""

    def clamped_risk(name: str) -> Column:
        return clamp(fill_null(finite_or_null(name), DEFAULT_RISK), 0.0, 1.0)

    log_ratio = F.log(clamp(signals.amount_ratio(), 1 / 32, 32.0))
    features = {
        "log_amount": F.log1p(clamp(finite_or_null("amount"), 0.0, 1e6)),
        "high_amount": F.col("fraud_high_amount"),
        "amount_spike": signals.is_amount_spike(rules),
        "above_usual": F.greatest(log_ratio, F.lit(0.0)),
        "below_usual": F.greatest(-log_ratio, F.lit(0.0)),
        "no_usual_amount": log_ratio.isNull(),
        "away_from_home": signals.is_outside_home_country(),
        "unknown_device": signals.is_unknown_device(),
        "repeated_in_batch": F.col("batch_count") > 1,
        "rapid": F.col("fraud_rapid_txn"),
        "log_batch_count": F.log(clamp(F.col("batch_count"), 1, MAX_BATCH_COUNT)),
        "user_risk": clamped_risk("user_risk"),
        "merchant_risk": clamped_risk("merchant_risk"),
        "risky_merchant": signals.risky_merchant(rules),
    }
    by_user, partitioning = place(transactions, ["user_id"], ["transaction_id"])
    scored = score(by_user, rules, partitioning)
    user_columns = "avg_amount", "home_country", "normal_devices", "user_risk"
    enriched = with_profiles(
        scored, users, merchants, *user_columns, like=transactions, placed=partitioning
    )
    feature_columns = (
        fill_null(value.cast("double"), 0.0).alias(name)
        for name, value in features.items()
    )
    passthrough_columns = [name for name in scored.columns if name in enriched.columns]
    return enriched.select(
        *passthrough_columns, F.struct(*feature_columns).alias("inputs")
    )


@dataclass(frozen=True)
class FraudModel:
    """Model weights keyed by feature name. Version 0 means unsaved; an untrained model scores every row 0.5."""

    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)
    examples: int = 0
    version: int = 0

    @classmethod
    def train(cls, labeled: DataFrame, l2_penalty: float = 0.001) -> Self:
        """Fit on rows with ``inputs`` and ``label``. Unless both classes are present, only the base rate is learned."""
        feature_names = labeled.schema["inputs"].dataType.names
        training_df, counts = materialize_with_metrics(
            labeled.select(
                "label",
                F.array(*(f"inputs.{name}" for name in feature_names)).alias("values"),
            ),
            examples=F.count("*"),
            frauds=F.count_if(F.col("label") == 1),
        )
        example_count = counts["examples"]
        fraud_count = counts["frauds"]
        if not 0 < fraud_count < example_count:
            return cls(
                intercept=math.log(
                    (fraud_count + 1) / (example_count - fraud_count + 1)
                ),
                examples=example_count,
            )
        model = LogisticRegression(regParam=l2_penalty).fit(
            training_df.withColumn("features", array_to_vector("values"))
        )
        return cls(
            model.intercept,
            dict(zip(feature_names, model.coefficients.toArray().tolist())),
            example_count,
        )

    @classmethod
    def load(cls, store: Store) -> Self:
        """Load the latest model from the store, or return an untrained model if there is none."""
        return cls(**store.notes.get("model", {}))

    def save(self, store: Store) -> None:
        """Save this model as the next version. The caller must commit the store."""
        store.notes["model"] = asdict(
            replace(self, version=self.load(store).version + 1)
        )

    def score(self) -> Column:
        """Return the fraud probability as a native column expression over ``inputs``."""
        terms = (
            F.col("inputs")[name] * weight for name, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
