"""Data quality checks on the incoming feed. They cover every row, including retries and malformed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.config import CURRENCIES, DEVICE_TYPES, PAYMENT_METHODS
from tillwatch.functions.measures import max_measure
from tillwatch.functions.signals import location
from tillwatch.functions.times import SECOND, seconds_between, utc_day
from tillwatch.functions.values import is_finite, fill_null
from tillwatch.operators.sequences import with_running_aggregates
from tillwatch.operators.skew import lookup
from tillwatch.schemas import TRANSACTION_SCHEMA
from tillwatch.sources.scratch import materialize


def find_domain_violations(events: DataFrame, locations: DataFrame) -> DataFrame:
    """Validate currency, device type, payment method and location, returning one row per event and failed check."""
    allowed_locations = locations.select(
        "country", "city", F.lit(True).alias("known_place")
    ).distinct()
    checks = [
        ("currency", F.col("currency"), F.col("currency").isin(*CURRENCIES)),
        ("device_type", F.col("device_type"), F.col("device_type").isin(*DEVICE_TYPES)),
        (
            "payment_method",
            F.col("payment_method"),
            F.col("payment_method").isin(*PAYMENT_METHODS),
        ),
        ("location", location(), F.col("known_place")),
    ]
    check_results = [
        F.struct(
            F.lit(name).alias("check_name"),
            value.alias("found"),
            fill_null(is_valid, False).alias("ok"),
        )
        for name, value, is_valid in checks
    ]
    return (
        lookup(events, allowed_locations, ["country", "city"], ["message_id"])
        .select("message_id", "transaction_id", F.inline(F.array(*check_results)))
        .filter(~F.col("ok"))
        .select("message_id", "check_name", "transaction_id", "found")
    )


def compute_daily_field_quality(events: DataFrame) -> DataFrame:
    """Count null, blank and distinct values per arrival day and field.

    Pre-aggregating by value distributes the work, so neither a high-volume day nor a common value becomes a hot key.
    """

    def build_field_struct(name: str) -> Column:
        # Use one column per data type so that values are compared without casting them to strings.
        column_by_type = {"string": "text", "double": "number", "timestamp": "instant"}
        values = (
            (
                F.col(name)
                if dtype == TRANSACTION_SCHEMA[name]
                else F.lit(None).cast(dtype)
            ).alias(col_name)
            for dtype, col_name in column_by_type.items()
        )
        return F.struct(F.lit(name).alias("field"), *values)

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_missing = F.isnull("text") & F.isnull("number") & F.isnull("instant")
    is_blank = (F.trim("text") == "") | ~is_finite("number")
    return (
        events.select(
            utc_day("received_at").alias("day"),
            F.inline(F.array(*map(build_field_struct, TRANSACTION_SCHEMA))),
        )
        .groupBy("day", "field", "text", "number", "instant")
        .count()
        .groupBy("day", "field")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(is_missing).alias("null_count"),
            count_rows_where(is_blank).alias("blank_count"),
            F.count_if(~is_missing).alias("distinct_count"),
        )
    )


def find_late_events(events: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Return events older than the watermark: the maximum event time of all earlier batches minus the allowed lateness."""
    timestamped = events.filter(F.isnotnull("timestamp"))
    batch_max_times = materialize(
        timestamped.groupBy("batch_id").agg(
            F.max(F.unix_micros("timestamp")).alias("newest")
        )
    )
    watermarks = with_running_aggregates(
        batch_max_times, [], ["batch_id"], before={"seen": max_measure("newest")}
    ).select(
        "batch_id",
        F.timestamp_micros(F.col("seen") - lateness_seconds * SECOND).alias("cutoff"),
    )
    return (
        lookup(
            timestamped, materialize(watermarks), ["batch_id"], ["message_id"], "inner"
        )
        .filter(F.col("timestamp") < F.col("cutoff"))
        .select("message_id", "transaction_id", "batch_id", "timestamp", "cutoff")
        .withColumn("late_sec", seconds_between("timestamp", "cutoff"))
    )
