"""Scoring and alert generation for the two live fraud rules: high amount and rapid activity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.config import Rules
from tillwatch.functions.measures import count_measure
from tillwatch.functions.signals import high_amount
from tillwatch.functions.values import flag, fill_null
from tillwatch.operators.enrich import with_display_columns
from tillwatch.operators.skew import Partitioning, lookup, with_group_aggregates
from tillwatch.schemas import ALERT_LOG_SCHEMA


def score(
    transactions: DataFrame,
    rules: Rules = Rules(),
    partitioning: Partitioning | None = None,
) -> DataFrame:
    """Add the rule flags and ``batch_count``, the number of the user's transactions in the same batch.

    The rapid activity rule flags all of those transactions, including the earliest, so the input must contain complete
    batches. Pass ``partitioning`` for input already partitioned by user to avoid another shuffle.
    """
    with_counts = with_group_aggregates(
        transactions,
        ["user_id", "batch_id"],
        ["transaction_id"],
        partitioning,
        batch_count=count_measure(),
    )
    return _with_rule_flags(
        with_counts, F.col("batch_count") > rules.rapid_count, rules
    )


def score_with_batch_totals(
    transactions: DataFrame, batches: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Add the rule flags to transactions drawn from complete ``batches``, which should be cheap to rescan.

    The few rapid activity groups are found by partial aggregation, which avoids sorting or sampling a trigger's rows.
    """
    group_keys = ["user_id", "batch_id"]
    rapid_groups = (
        batches.groupBy(*group_keys)
        .agg((F.count("*") > rules.rapid_count).alias("rapid"))
        .filter("rapid")
    )
    joined = lookup(
        transactions, rapid_groups, group_keys, ["transaction_id"], like=batches
    )
    return _with_rule_flags(joined, fill_null("rapid", False), rules).drop("rapid")


def raise_alerts(scored: DataFrame, model_score: Column | None = None) -> DataFrame:
    """Build one classified alert per flagged transaction, with its batch ID. The model score defaults to 0.

    The alert ID is the message ID, so it is stable across restarts and redeliveries.
    """
    is_high_amount = F.col("fraud_high_amount") == 1
    is_rapid = F.col("fraud_rapid_txn") == 1
    alert_cols = {
        "alert_id": F.col("message_id"),
        "fraud_type": F.concat_ws(
            " + ", F.when(is_high_amount, "HIGH_AMOUNT"), F.when(is_rapid, "RAPID_TXN")
        ),
        "severity": F.when(is_rapid, "HIGH").otherwise("MEDIUM"),
        "created_at": F.col("timestamp"),
        "model_score": F.lit(0.0) if model_score is None else model_score,
    }
    return (
        scored.filter(is_high_amount | is_rapid)
        .withColumns(alert_cols)
        .select(*ALERT_LOG_SCHEMA, "batch_id")
    )


def _with_rule_flags(
    transactions: DataFrame, is_rapid: Column, rules: Rules
) -> DataFrame:
    is_high_amount = high_amount(rules)
    flags = {
        "fraud_high_amount": flag(is_high_amount),
        "fraud_rapid_txn": flag(is_rapid),
        "is_fraud": flag(is_high_amount | is_rapid),
    }
    return with_display_columns(transactions).withColumns(flags)
