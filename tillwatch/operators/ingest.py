"""Conversion between topic payloads and typed transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.config import MINIMUM_AMOUNT
from tillwatch.functions.payloads import to_json_line, parse_payload
from tillwatch.functions.times import (
    WIRE_TIME_FORMAT,
    format_wire_time,
    parse_wire_time,
)
from tillwatch.functions.values import finite_or_null, matching_condition_names
from tillwatch.operators.dedup import is_complete
from tillwatch.schemas import REQUIRED_FIELDS, TRANSACTION_SCHEMA


def decode(messages: DataFrame) -> DataFrame:
    """Parse each message's ``value`` into transaction columns. Unparseable fields are null.

    The raw bytes are retained only for messages missing a required field, so that they can be quarantined.
    The fields are expanded with a generator, which keeps Spark from inlining the parser into every downstream filter.
    """
    parsed = messages.select("*", F.inline(F.array(parse_payload(F.col("value")))))
    typed = parsed.withColumn("timestamp", parse_wire_time(F.col("timestamp")))
    return typed.withColumn("value", F.when(~is_complete(), F.col("value")))


def with_bad_fields(events: DataFrame) -> DataFrame:
    """Add ``bad_fields``, which lists a row's missing required fields and is null for complete rows."""
    missing_fields = matching_condition_names(
        {name: F.isnull(name) for name in REQUIRED_FIELDS}
    )
    return events.withColumn("bad_fields", F.when(~is_complete(), missing_fields))


def get_quarantined_rows(events: DataFrame) -> DataFrame:
    """Return the incomplete rows, with their missing required fields in ``bad_fields``."""
    return with_bad_fields(events.filter(~is_complete()))


def repair_quarantined_messages(quarantine: DataFrame) -> DataFrame:
    """Reparse quarantined messages to recover amounts and timestamps written in safe alternative formats.

    An amount may be a quoted plain decimal. A timestamp may omit fractional seconds, use a space for the T, or end in Z.
    """
    raw_fields = F.col("written")
    amount = F.when(
        raw_fields["amount"].rlike(r"\A-?\d+(\.\d+)?\z"),
        raw_fields["amount"].try_cast("double"),
    )
    timestamp = F.regexp_replace(
        raw_fields["timestamp"], r"\A([\d-]{10})[T ]([\d:.]+)Z?\z", "$1T$2"
    )
    timestamp = parse_wire_time(
        F.when(timestamp.contains("."), timestamp).otherwise(
            F.concat(timestamp, F.lit(".0"))
        )
    )
    return (
        quarantine.withColumn(
            "written",
            parse_payload(F.col("value"), dict.fromkeys(REQUIRED_FIELDS, "string")),
        )
        .withColumns({"amount": F.coalesce("amount", amount), "timestamp": timestamp})
        .drop("written")
    )


def encode(events: DataFrame) -> DataFrame:
    """Serialize each row to a topic payload that round-trips through :func:`decode`."""
    return events.select(
        "message_id",
        format_wire_time(F.col("timestamp")).alias("timestamp_text"),
        to_json_line(TRANSACTION_SCHEMA, WIRE_TIME_FORMAT).alias("payload"),
    )


def with_normalized_amount(
    events: DataFrame, min_amount: float = MINIMUM_AMOUNT
) -> DataFrame:
    """Add the amount floored at ``min_amount`` and rounded half-even to cents, along with the adjustment applied."""
    amount = finite_or_null("amount")
    normalized = F.bround(F.when(amount < min_amount, min_amount).otherwise(amount), 2)
    adjustment = (
        F.when(amount.isNull(), "missing")
        .when(amount < min_amount, "floored")
        .when(normalized != amount, "rounded")
        .otherwise("none")
    )
    return events.withColumns(
        {"normalized_amount": normalized, "adjustment": adjustment}
    )
