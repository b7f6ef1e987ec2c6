"""Risk reports for dashboards and investigators."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.config import Rules
from tillwatch.operators import networks, reports
from tillwatch.operators.scoring import score
from tillwatch.sources.tables import Tables


def risk_trend_daily(
    spark: SparkSession, data_dir: str, rules: Rules = Rules()
) -> DataFrame:
    """Compute the daily flag rate and average merchant risk for each merchant category."""
    tables = Tables(spark, data_dir)
    return reports.compute_category_trend(
        score(tables.transactions, rules), tables["merchant_profiles"]
    )


def fraud_by_location(
    spark: SparkSession, data_dir: str, rules: Rules = Rules()
) -> DataFrame:
    """Roll up flagged transaction counts and amounts by city, by country and overall for the dashboard map."""
    return reports.aggregate_location_totals(
        score(Tables(spark, data_dir).transactions, rules)
    )


def user_risk_overview(
    spark: SparkSession, data_dir: str, rules: Rules = Rules()
) -> DataFrame:
    """Return one row per user with stored risk, activity, rule hits, confirmed fraud and past alerts."""
    tables = Tables(spark, data_dir)
    scored = score(tables.transactions, rules)
    return reports.build_user_overview(
        scored, tables.labels, tables["user_profiles"], tables["alert_log"]
    )


def merchant_risk_scorecard(
    spark: SparkSession, data_dir: str, rules: Rules = Rules()
) -> DataFrame:
    """Compare each merchant's observed flag rate with its stored risk score and its category's flag rate."""
    tables = Tables(spark, data_dir)
    return reports.build_merchant_scorecard(
        score(tables.transactions, rules), tables["merchant_profiles"]
    )


def shared_address_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential fraud rings: connected components of accounts linked by shared IP addresses."""
    return networks.find_shared_ip_rings(Tables(spark, data_dir)["txn_events"])


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate stored risk scores over the user-merchant transaction graph until convergence."""
    tables = Tables(spark, data_dir)
    return networks.propagate_risk(tables.transactions, *tables.profiles)
