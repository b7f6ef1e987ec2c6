"""Mean and variance summaries that can be merged without rescanning the input rows.

A summary is a struct of the count ``n``, the ``mean``, the sum of squared deviations ``m2``, the minimum ``low`` and
the maximum ``high``. It is null if there are no values. Merging follows Chan, Golub and LeVeque (1979), which
avoids the catastrophic cancellation of the sum-of-squares formula.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tillwatch.functions.values import column, finite_or_null, fill_null


def moments(value: Column | str, frame: WindowSpec | None = None) -> Column:
    """Aggregate a group or window frame into a summary. Values must be finite or null."""
    value = column(value)

    def over(aggregate: Column) -> Column:
        return aggregate if frame is None else aggregate.over(frame)

    # Average the high-order bits and the residual separately: the rounding error of a single sum would exceed
    # the differences between nearly equal values.
    high_bits = F.coalesce(finite_or_null(value.cast("float")), value)
    n = over(F.count(value))
    mean = over(F.avg(high_bits)) + over(F.avg(value - high_bits))
    return _summary_struct(
        n, mean, over(F.var_pop(value)) * n, over(F.min(value)), over(F.max(value))
    )


def merge_moments(left: Column, right: Column) -> Column:
    """Merge two summaries into a summary of their combined values."""
    n = left["n"] + right["n"]
    delta = right["mean"] - left["mean"]
    weight = right["n"] / n
    merged = _summary_struct(
        n,
        left["mean"] + delta * weight,
        left["m2"] + right["m2"] + delta * delta * weight * left["n"],
        F.least(left["low"], right["low"]),
        F.greatest(left["high"], right["high"]),
    )
    return F.coalesce(merged, left, right)


def merge_earlier_moments(part: Column, earlier: WindowSpec) -> Column:
    """Merge partial summaries over ``earlier``, a frame from unbounded preceding to the previous row."""
    n = F.sum(part["n"]).over(earlier)
    mean = F.sum(part["mean"] * part["n"]).over(earlier) / n
    delta = part["mean"] - mean
    m2_increment = part["m2"] + fill_null(
        delta * delta * n * part["n"] / (n + part["n"]), 0.0
    )
    low = F.min(part["low"]).over(earlier)
    high = F.max(part["high"]).over(earlier)
    return _summary_struct(n, mean, F.sum(m2_increment).over(earlier), low, high)


def sample_std(summary: Column | str) -> Column:
    """Return the sample standard deviation: null for fewer than two values, exactly 0 if all are equal."""
    summary = column(summary)
    stddev = F.sqrt(F.try_divide(summary["m2"], summary["n"] - 1))
    return F.when(summary["low"] < summary["high"], stddev).when(summary["n"] > 1, 0.0)


def outlier_threshold(summary: Column, z_score: float) -> Column:
    """Return the value ``z_score`` standard deviations above the mean, or null unless the values vary."""
    mean, low = summary["mean"], summary["low"]
    # If the mean is numerically indistinguishable from the minimum, the standard deviation is only rounding error.
    threshold = F.when(mean > low, mean + z_score * sample_std(summary)).otherwise(low)
    return F.when(low < summary["high"], threshold)


def _summary_struct(
    n: Column, mean: Column, m2: Column, low: Column, high: Column
) -> Column:
    fields = (
        n.alias("n"),
        mean.alias("mean"),
        m2.alias("m2"),
        low.alias("low"),
        high.alias("high"),
    )
    return F.when(n > 0, F.struct(*fields))
