"""Ordered per-key window operations that stay parallel under data skew.

A plain window sorts all rows of a key in one task. Here each hot key is split into range buckets at sampled
boundaries, the window runs within each bucket, and the small amount of state needed from other buckets is computed
separately and merged in. Other keys are not split.

In every function, ``order_cols`` must uniquely order the rows of a key, and its last column must have high enough
cardinality to sample by.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillwatch.functions.measures import Measure
from tillwatch.functions.times import SECOND, seconds_between
from tillwatch.functions.values import floor_div, fill_null
from tillwatch.operators.skew import is_hot_key, key_hash, sample_hot_keys
from tillwatch.sources.scratch import materialize

_HOT_KEY_COL = "_hot"
_BUCKET_COL = "_piece"
_BOUNDARY_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    before: Mapping[str, Measure] | None = None,
    after: Mapping[str, Measure] | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add measures over all rows of the same key strictly ``before`` and strictly ``after`` each row.

    If given, ``like`` is sampled instead of ``df``. It should have a similar key distribution and be cheaper to read.
    """
    measures = [(name, measure, F.asc) for name, measure in (before or {}).items()]
    measures += [(name, measure, F.desc) for name, measure in (after or {}).items()]
    bucketed = _range_bucket_hot_keys(df, keys, order_cols, like)
    if bucketed is None:
        return df.withColumns(
            {
                name: m.of_rows(_preceding_rows_window(keys, order_cols, direction))
                for name, m, direction in measures
            }
        )

    in_bucket_aggs = {
        name: m.of_rows(
            _preceding_rows_window([*keys, _BUCKET_COL], order_cols, direction)
        )
        for name, m, direction in measures
    }
    cross_bucket_aggs = [
        m.of_pieces(
            F.col(name), _preceding_rows_window(keys, [_BUCKET_COL], direction)
        ).alias(name)
        for name, m, direction in measures
    ]
    # One row per hot key bucket, so the sample size bounds the size of this table.
    bucket_offsets = (
        bucketed.filter(_HOT_KEY_COL)
        .groupBy(*keys, _BUCKET_COL)
        .agg(*(m.of_rows(None).alias(name) for name, m, _ in measures))
        .select(
            F.struct(*keys, _BUCKET_COL).alias("_into"),
            F.struct(*cross_bucket_aggs).alias("_carried"),
        )
    )
    return (
        bucketed.withColumns(in_bucket_aggs)
        .join(
            F.broadcast(bucket_offsets),
            F.struct(*keys, _BUCKET_COL) == F.col("_into"),
            "left",
        )
        .withColumns(
            {
                name: m.merge(F.col("_carried")[name], F.col(name))
                for name, m, _ in measures
            }
        )
        .drop(_HOT_KEY_COL, _BUCKET_COL, "_into", "_carried")
    )


def with_lookback(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    lookback_rows: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add the window columns returned by ``build_columns``, which may look back at most ``lookback_rows`` rows.

    Each hot key bucket is padded with copies of the rows just before it, and this overlap is dropped afterwards. When
    there are hot keys, the input is materialized to avoid recomputation, so prune unused columns first.
    """
    bucketed = _range_bucket_hot_keys(df, keys, order_cols)
    if bucketed is None:
        return df.withColumns(
            build_columns(Window.partitionBy(*keys).orderBy(*order_cols))
        )

    bucketed = materialize(bucketed)
    bucket_window = Window.partitionBy(*keys, _BUCKET_COL)
    lookahead_window = (
        Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(1, lookback_rows)
    )
    overlap_rows = (
        bucketed.filter(_HOT_KEY_COL)
        .withColumn(
            "_from_end",
            F.row_number().over(bucket_window.orderBy(*map(F.desc, order_cols))),
        )
        .filter(F.col("_from_end") <= lookback_rows)
        .withColumn(
            "_borrowers",
            F.array_remove(
                F.collect_set(_BUCKET_COL).over(lookahead_window), F.col(_BUCKET_COL)
            ),
        )
        .select(
            *df.columns,
            F.explode("_borrowers").alias(_BUCKET_COL),
            F.lit(True).alias("_lent"),
        )
    )
    return (
        bucketed.unionByName(overlap_rows, allowMissingColumns=True)
        .withColumns(build_columns(bucket_window.orderBy(*order_cols)))
        .filter(F.isnull("_lent"))
        .drop(_HOT_KEY_COL, _BUCKET_COL, "_lent")
    )


def with_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    window_seconds: int,
    build_measures: Callable[[Column], dict[str, Measure]],
) -> DataFrame:
    """Add per-key measures over the trailing ``window_seconds`` up to each row's timestamp, both bounds inclusive.

    ``build_measures`` receives a condition and must return measures that aggregate only the matching rows.

    Spark recomputes a sliding range frame for every row, which is quadratic for a hot key. Instead, time is split
    into blocks as long as the window, and every row gets a copy shifted one block later. A row's window is then the
    original rows in its block up to its timestamp plus the shifted copies from that timestamp on. This takes two
    running totals and avoids subtraction, which could lose precision after a very large amount.
    """
    original_role, query_role, shifted_role = range(3)
    role = F.col("_role")
    window_micros = window_seconds * SECOND
    exploded = (
        df.withColumn(
            "_role", F.explode(F.lit([original_role, query_role, shifted_role]))
        )
        .withColumn(
            "_at",
            F.unix_micros(time_col)
            + F.when(role == shifted_role, window_micros).otherwise(0),
        )
        .withColumn("_block", floor_div(F.col("_at"), window_micros))
    )
    original_measures = build_measures(role == original_role)
    shifted_measures = {
        f"_echoed_{name}": measure
        for name, measure in build_measures(role == shifted_role).items()
    }
    totals = with_running_aggregates(
        exploded,
        [*keys, "_block"],
        ["_at", "_role", id_col],
        before=original_measures,
        after=shifted_measures,
    )
    merged = [
        measure.merge(F.col(name), F.col(f"_echoed_{name}")).alias(name)
        for name, measure in original_measures.items()
    ]
    return totals.filter(role == query_role).select(*df.columns, *merged)


def with_session_start(
    time_buckets: DataFrame, key: str, gap_seconds: int
) -> DataFrame:
    """Sessionize each key's time buckets and add ``episode_start``. A gap above ``gap_seconds`` starts a new session.

    ``time_buckets`` has ``first_ts`` and ``last_ts`` per key and interval of ``gap_seconds``. A session boundary cannot
    fall between rows of one interval, so they can be pre-aggregated, and the time range bounds the window's size.
    """
    window = Window.partitionBy(key).orderBy("first_ts")
    is_session_start = fill_null(
        seconds_between(F.lag("last_ts").over(window), "first_ts") > gap_seconds, True
    )
    with_starts = time_buckets.withColumn(
        "episode_start", F.when(is_session_start, F.col("first_ts"))
    )
    return with_starts.withColumn("episode_start", F.max("episode_start").over(window))


def _preceding_rows_window(
    keys: Sequence[str], order_cols: Sequence[str], direction: Callable[[str], Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*map(direction, order_cols))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _range_bucket_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame | None:
    """Flag the rows of hot keys and assign them to ordered range buckets. Return ``None`` if no key is hot.

    The sampled boundaries are serialized as JSON, which preserves any column type exactly. Spark constant-folds them
    into one sorted array, and each row's bucket is found by binary search.
    """
    sort_key = F.struct(key_hash(keys).alias("_key"), *order_cols)
    hot_key_samples = sample_hot_keys(
        df if like is None else like,
        keys,
        order_cols[-1:],
        F.to_json(sort_key, _BOUNDARY_JSON_OPTIONS),
    )
    if not hot_key_samples:
        return None

    json_boundaries = sorted(
        sample for samples in hot_key_samples.values() for sample in samples
    )
    array_type = ArrayType(df.select(sort_key).schema[0].dataType)
    boundaries = F.sort_array(
        F.from_json(
            F.lit(f"[{','.join(json_boundaries)}]"), array_type, _BOUNDARY_JSON_OPTIONS
        )
    )

    def bisect(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, index + step - 1) <= F.col("_position"), index + step
        ).otherwise(index)

    steps = F.lit(
        [2**power for power in reversed(range(len(json_boundaries).bit_length()))]
    )
    return (
        df.withColumn(_HOT_KEY_COL, is_hot_key(keys, hot_key_samples))
        .withColumn("_position", F.when(F.col(_HOT_KEY_COL), sort_key))
        .withColumn(
            _BUCKET_COL,
            F.when(F.isnotnull("_position"), F.aggregate(steps, F.lit(0), bisect)),
        )
        .drop("_position")
    )
