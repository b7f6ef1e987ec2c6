"""Mergeable aggregates. Partial aggregation allows a skewed group to be split across tasks."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tillwatch.functions.moments import merge_earlier_moments, merge_moments, moments


@dataclass(frozen=True)
class Measure:
    """A mergeable aggregate, defined by three functions.

    Attributes:
        of_rows: aggregates input rows over a window frame, or over a group if the frame is ``None``.
        of_pieces: combines partial aggregates, one per row, over a window frame.
        merge: merges two partial aggregates; null represents an empty input.
    """

    of_rows: Callable[[WindowSpec | None], Column]
    of_pieces: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def count_measure(condition: Column | None = None) -> Measure:
    """Build a measure that counts all rows, or only those matching ``condition``."""
    return _simple_measure(
        F.count(F.lit(1) if condition is None else F.when(condition, 1)),
        F.sum,
        _null_safe_add,
    )


def sum_measure(value: Column | str) -> Measure:
    """Build a measure that sums the non-null values."""
    return _simple_measure(F.sum(value), F.sum, _null_safe_add)


def max_measure(value: Column | str) -> Measure:
    """Build a measure for the maximum. On a struct that starts with the sort keys, this selects the last row."""
    return _simple_measure(F.max(value), F.max, F.greatest)


def min_measure(value: Column | str) -> Measure:
    """Build a measure for the minimum. On a struct that starts with the sort keys, this selects the first row."""
    return _simple_measure(F.min(value), F.min, F.least)


def running_moments_measure(value: Column | str) -> Measure:
    """Build a measure for a :mod:`~tillwatch.functions.moments` summary. Only valid for cumulative aggregation."""
    return Measure(
        lambda frame: moments(value, frame), merge_earlier_moments, merge_moments
    )


def _simple_measure(
    aggregate: Column, combine: Callable[[Column], Column], merge: Callable[..., Column]
) -> Measure:
    return Measure(
        lambda frame: aggregate if frame is None else aggregate.over(frame),
        lambda partial_agg, frame: combine(partial_agg).over(frame),
        merge,
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)
