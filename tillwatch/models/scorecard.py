"""Logistic regression scorecard that assigns a weight to each rule."""

import numpy as np
from pyspark.sql import DataFrame

from tillwatch.operators.tuning import SIGNALS
from tillwatch.sources.literals import create_literal_df

_MAX_STEPS = 500
_CONVERGENCE_TOLERANCE = 1e-12


def fit_rule_weights(outcomes: DataFrame, l2_penalty: float = 0.005) -> DataFrame:
    """Fit logistic regression weights for the signals. Weights are null unless both classes are present.

    Minimizes the mean log loss plus ``l2_penalty`` times the sum of the squared signal weights. The signals are
    binary, so the counts from :func:`~tillwatch.operators.tuning.aggregate_signal_outcomes` (at most 16 rows) are
    sufficient statistics, and fitting needs no further scan of the transactions.
    """
    outcome_matrix = np.array(
        outcomes.select(*SIGNALS, "fraud", "genuine").collect(), float
    ).reshape(-1, len(SIGNALS) + 2)
    signals = outcome_matrix[:, :-2]
    fraud_counts = outcome_matrix[:, -2]
    genuine_counts = outcome_matrix[:, -1]
    terms = ("intercept", *SIGNALS)
    weights = (
        _fit_logistic_regression(
            signals, fraud_counts, genuine_counts, l2_penalty
        ).tolist()
        if fraud_counts.any() and genuine_counts.any()
        else [None] * len(terms)
    )
    return create_literal_df(
        outcomes.sparkSession,
        {"term": "string", "weight": "double"},
        zip(terms, weights),
    )


def _fit_logistic_regression(
    signals: np.ndarray,
    fraud_counts: np.ndarray,
    genuine_counts: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Fit the weights with Newton's method, damping large steps to prevent overshooting."""
    design_matrix = np.column_stack([np.ones(len(signals)), signals])
    total_counts = fraud_counts + genuine_counts
    ridge = np.diag([0.0] + [2 * l2_penalty * total_counts.sum()] * signals.shape[1])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_STEPS):
        probabilities = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = (
            design_matrix.T @ (total_counts * probabilities - fraud_counts)
            + ridge @ weights
        )
        hessian = (
            design_matrix.T * (total_counts * probabilities * (1 - probabilities))
        ) @ design_matrix + ridge
        step = np.linalg.solve(hessian, gradient)
        max_logit_change = np.abs(design_matrix @ step).max()
        weights -= step / max(max_logit_change, 1.0)
        if max_logit_change < _CONVERGENCE_TOLERANCE:
            return weights
    raise RuntimeError(f"the rule weights did not settle in {_MAX_STEPS} steps")
