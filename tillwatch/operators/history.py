"""Historical payment features per user and per merchant."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwatch.functions.measures import count_measure
from tillwatch.functions.times import utc_day
from tillwatch.functions.values import finite_or_null, fill_null, safe_divide
from tillwatch.operators.dedup import get_top_n_per_key
from tillwatch.operators.sequences import with_lookback, with_running_aggregates
from tillwatch.schemas import PAYMENT_ORDER, REQUIRED_FIELDS
from tillwatch.sources.scratch import materialize


def with_rolling_amounts(transactions: DataFrame, lookback_rows: int = 9) -> DataFrame:
    """Add the count, mean and standard deviation of finite amounts in the user's previous ``lookback_rows`` payments."""

    def build_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        aggregates = {
            "prior_count": F.count,
            "rolling_avg": F.avg,
            "rolling_std": F.stddev_samp,
        }
        frame = window.rowsBetween(-lookback_rows, -1)
        return {
            name: aggregate(F.col("_amount")).over(frame)
            for name, aggregate in aggregates.items()
        }

    amounts = transactions.withColumn("_amount", finite_or_null("amount"))
    return with_lookback(
        amounts, ["user_id"], PAYMENT_ORDER, lookback_rows, build_rolling_stats
    ).drop("_amount")


def with_previous_payments(
    transactions: DataFrame, lookback_rows: int = 5
) -> DataFrame:
    """Add the IDs, merchants and amounts of the user's previous ``lookback_rows`` payments, oldest first."""

    def collect_history(window: WindowSpec) -> dict[str, Column]:
        fields = {
            "previous_ids": "transaction_id",
            "previous_merchants": "merchant_id",
            "previous_amounts": "amount",
        }
        return {
            name: F.collect_list(field).over(window.rowsBetween(-lookback_rows, -1))
            for name, field in fields.items()
        }

    return with_lookback(
        transactions, ["user_id"], PAYMENT_ORDER, lookback_rows, collect_history
    )


def compute_historical_risk(scored: DataFrame) -> DataFrame:
    """Return the user's prior payment count, flagged count and flag rate for each payment."""
    fraud_flags = materialize(scored.select("user_id", *PAYMENT_ORDER, "is_fraud"))
    counts = {
        "prior_count": count_measure(),
        "prior_flagged": count_measure(F.col("is_fraud") == 1),
    }
    return with_running_aggregates(
        fraud_flags, ["user_id"], PAYMENT_ORDER, before=counts
    ).select(
        "transaction_id",
        "user_id",
        "is_fraud",
        *counts,
        safe_divide("prior_flagged", "prior_count").alias("historical_risk")
    )


def get_latest_merchant_payments(transactions: DataFrame, limit: int = 10) -> DataFrame:
    """Return each merchant's payment count and latest ``limit`` payments, newest first."""
    transactions = materialize(transactions.select(*REQUIRED_FIELDS))
    payment = F.struct(*PAYMENT_ORDER, "user_id", "amount")
    latest = (
        get_top_n_per_key(
            transactions, ["merchant_id"], list(map(F.desc, PAYMENT_ORDER)), limit
        )
        .groupBy("merchant_id")
        .agg(F.sort_array(F.collect_list(payment), asc=False).alias("recent"))
    )
    counts = transactions.groupBy("merchant_id").agg(F.count("*").alias("txn_count"))
    return counts.join(latest, "merchant_id").select(
        "merchant_id",
        "txn_count",
        F.get("recent.timestamp", 0).alias("last_transaction"),
        F.col("recent.transaction_id").alias("recent_ids"),
        F.col("recent.user_id").alias("recent_users"),
        F.col("recent.amount").alias("recent_amounts"),
    )


def aggregate_merchant_daily_volume(transactions: DataFrame) -> DataFrame:
    """Return each merchant's daily volume, prior seven-day volume, and surge relative to that week's daily average."""
    amount = finite_or_null("amount")
    daily_totals = transactions.groupBy(
        "merchant_id", utc_day("timestamp").alias("day")
    ).agg(
        F.count("*").alias("txn_count"),
        F.count(amount).alias("amounts"),
        F.sum(amount).alias("total"),
    )
    prior_week = (
        Window.partitionBy("merchant_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-7, -1)
    )
    prior_week_count = fill_null(F.sum("txn_count").over(prior_week), 0)
    return daily_totals.select(
        "merchant_id",
        "day",
        "txn_count",
        safe_divide("total", "amounts").alias("avg_amount"),
        prior_week_count.alias("prior_week_count"),
        safe_divide(
            F.sum("total").over(prior_week), F.sum("amounts").over(prior_week)
        ).alias("prior_week_avg"),
        safe_divide("txn_count", prior_week_count / 7).alias("surge"),
    )
