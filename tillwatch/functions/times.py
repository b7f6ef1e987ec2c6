"""UTC date and time arithmetic on epoch microseconds, so results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.values import floor_div

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Timestamp format of the payment topic: UTC, no zone suffix, and up to six fractional digits.
WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
WIRE_TIME_PATTERN = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}\z"


def time_bucket(timestamp: Column | str, width_micros: int) -> Column:
    """Return the index of the epoch-aligned bucket, ``width_micros`` wide, that contains the timestamp."""
    return floor_div(F.unix_micros(timestamp), width_micros)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / SECOND


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the UTC week."""
    day = utc_day(timestamp)
    return F.date_sub(day, F.weekday(day))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return F.timestamp_micros(time_bucket(timestamp, HOUR) * HOUR)


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour, 0 to 23."""
    return F.pmod(time_bucket(timestamp, HOUR), F.lit(24)).cast("int")


def parse_wire_time(text: Column) -> Column:
    """Parse a timestamp in the topic's format; return null for any other format or an invalid date."""
    return F.when(
        text.rlike(WIRE_TIME_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def format_wire_time(timestamp: Column) -> Column:
    """Format a timestamp for the topic. Uses ``to_csv`` because, unlike ``date_format``, it accepts a time zone."""
    text = F.to_csv(
        F.struct(timestamp), {"timeZone": "UTC", "timestampFormat": WIRE_TIME_FORMAT}
    )
    return F.when(timestamp.isNotNull(), text)
