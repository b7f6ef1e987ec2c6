"""Null-safe arithmetic, flag and array helpers. They behave the same with ANSI mode on or off."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that the value is not NaN or infinite. Spark sorts NaN above infinity, so one comparison covers both."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), column(value))


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the quotient if the divisor is positive, otherwise null."""
    return F.when(column(divisor) > 0, F.try_divide(dividend, divisor))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def fill_null(value: Column | str, default: object) -> Column:
    """Replace null with a literal default."""
    return F.coalesce(value, F.lit(default))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the given order."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def distinct_sorted(value: Column | str) -> Column:
    """Aggregate the distinct non-null values into an array in ascending order."""
    return F.sort_array(F.collect_set(value))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )
