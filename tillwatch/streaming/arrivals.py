"""Telling first arrivals from repeats on a stream, however late the repeats come and in whatever order files land.

The keys seen so far live in Spark's state store, so a trigger costs one lookup per key and never a scan of the
history. ``dropDuplicates`` would keep any one of the copies within a trigger; an aggregation keeps the earliest,
and combines the copies of a hot key before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.sources.store import Store


def deduplicate_stream(
    stream_df: DataFrame,
    keys: Sequence[Column | str],
    order_col: str,
    by_trigger: bool = False,
    /,
    **extra_aggs: Column,
) -> DataFrame:
    """For each key in a trigger, return its first row by ``order_col`` and aggregates over all its rows so far.

    ``is_new`` is true if that row arrived in this trigger, and ``displaces`` if it supersedes a previous first row.
    With ``by_trigger``, trigger time takes precedence over ``order_col``, so no row is ever superseded.
    """
    sort_cols = (
        ["trigger_time", order_col] if by_trigger else [order_col, "trigger_time"]
    )
    first_row = F.min(F.struct(*sort_cols, *stream_df.drop(order_col).columns))
    is_new = first_row["trigger_time"] == F.max("trigger_time")
    aggs = {
        "is_new": is_new,
        "displaces": is_new & (F.min("trigger_time") < F.max("trigger_time")),
        **extra_aggs,
    }
    return (
        stream_df.withColumn("trigger_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(
            first_row.alias("first"), *(expr.alias(name) for name, expr in aggs.items())
        )
        .select(*(f"first.{name}" for name in stream_df.columns), *aggs)
    )


def append_first_arrivals(
    store: Store, name: str, deduped_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Append the new rows from :func:`deduplicate_stream` to a table.

    Returns the appended rows and the stored rows they superseded (``None`` if there are none). Only an out-of-order
    file can supersede a row, in which case the table is rewritten without that row.
    """
    existing_df = store.read(name) if name in store else None
    written_df = store.append(
        name,
        deduped_df.filter("is_new")
        .drop("is_new")
        .withColumnRenamed("displaces", "_displaces"),
    )
    added_df = written_df.drop("_displaces")
    superseded_keys_df = written_df.filter("_displaces").select(*keys)
    if existing_df is None or superseded_keys_df.isEmpty():
        return added_df, None
    store.replace(
        **{
            name: added_df.unionByName(
                existing_df.join(superseded_keys_df, list(keys), "left_anti")
            )
        }
    )
    return added_df, existing_df.join(superseded_keys_df, list(keys), "left_semi")
