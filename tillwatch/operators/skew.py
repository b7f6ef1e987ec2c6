"""Skew-aware joins and group aggregations that salt hot keys to preserve parallelism.

Hot keys are detected from a small sample when the operator is called, which triggers one lightweight Spark job.
The sample only affects partitioning: every row is processed, and the result does not depend on the sample.
Without hot keys, the operators fall back to a regular join or window.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.measures import Measure
from tillwatch.sources.scratch import cached

# Session config: one in every N rows is a candidate for the sample.
SAMPLE_EVERY_CONF = "spark.tillwatch.skew.sampleEvery"

_SALT_COL = "_salt"
_DEFAULT_SAMPLE_EVERY = 256
_MAX_SAMPLES = 65_536
# With 16 samples per shuffle partition, a key that is sampled 4 times fills about a quarter of a partition.
_SAMPLES_PER_PARTITION = 16
_HOT_KEY_SAMPLE_THRESHOLD = 4
_MAX_BLOOM_FILTER_WORDS = 1 << 20


class Partitioning(NamedTuple):
    """The partition ``keys`` used by :func:`place` and the ``hot`` keys that it salted."""

    keys: Sequence[str]
    hot: dict[int, list]


def place(
    rows: DataFrame, keys: Sequence[str], row_id: Sequence[str]
) -> tuple[DataFrame, Partitioning]:
    """Repartition by ``keys`` so that :func:`with_group_aggregates` and a subsequent :func:`lookup` share one shuffle.

    The grouping keys must include ``keys``, and the lookup must join on ``keys``. Pass the returned partitioning
    to both. If there are hot keys, the rows carry a salt column until the lookup drops it.
    """
    hot_keys = sample_hot_keys(rows, keys, row_id)
    if not hot_keys:
        return rows.repartition(*keys), Partitioning(keys, hot_keys)
    return _add_salt(rows, row_id, _salt_bucket_count(keys, hot_keys)).repartition(
        *keys, _SALT_COL
    ), Partitioning(keys, hot_keys)


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
    placed: Partitioning | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which must have at most one row per key; ``how`` is ``left`` or ``inner``.

    Spark automatically broadcasts a lookup table under the session's broadcast threshold. Otherwise hot keys,
    including null, are salted by ``row_id``, and only their lookup rows are replicated across the salt buckets.

    Sampling the output of a window would compute it in full. In that case, pass the window's input as ``like``.
    """
    if placed:
        hot_keys = placed.hot
    else:
        hot_keys = (
            {}
            if _fits_broadcast(lookup_df)
            else sample_hot_keys(rows if like is None else like, keys, row_id)
        )
    if not hot_keys:
        return rows.join(lookup_df, list(keys), how)
    num_buckets = _salt_bucket_count(keys, hot_keys)
    return _join_salted(
        rows if placed else _add_salt(rows, row_id, num_buckets),
        lookup_df,
        keys,
        num_buckets,
        how,
    )


def lookup_both(
    rows: DataFrame,
    stats_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Left join ``rows`` to both ``stats_df`` and ``lookup_df`` using :func:`lookup`.

    ``stats_df`` must contain every key in ``rows``. If neither table can be broadcast, they are joined to each
    other first, so ``rows`` is sampled and shuffled at most once.
    """
    if _fits_broadcast(stats_df) or _fits_broadcast(lookup_df):
        return lookup(
            lookup(rows, stats_df, keys, row_id, like=like),
            lookup_df,
            keys,
            row_id,
            like=like,
        )
    return lookup(
        rows, stats_df.join(lookup_df, list(keys), "left"), keys, row_id, like=like
    )


@contextmanager
def repeated_lookup(
    rows: DataFrame, keys: Sequence[str], row_id: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield an inner :func:`lookup` function for use in a loop.

    ``rows`` is sampled, shuffled and cached once, so each call only moves the lookup table.
    """
    num_buckets = _salt_bucket_count(keys, sample_hot_keys(rows, keys, row_id))
    salted_df = _add_salt(rows, row_id, num_buckets).repartition(
        _partitions(rows), *keys, _SALT_COL
    )
    with cached(salted_df.sortWithinPartitions(*keys, _SALT_COL)) as cached_df:
        yield lambda lookup_df: _join_salted(
            cached_df, lookup_df, keys, num_buckets, "inner"
        )


def prune_by_keys(lookup_df: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Prune a large ``lookup_df`` to the keys in ``rows`` with a broadcast semi join, avoiding a full shuffle.

    Return it unfiltered if it is small enough to broadcast or if the keys are too large to broadcast.
    """
    if not _fits_broadcast(lookup_df) and _fits_broadcast(keys_df := rows.select(key)):
        return lookup_df.join(keys_df, key, "left_semi")
    return lookup_df


def prune_with_bloom_filter(
    lookup_df: DataFrame, rows: DataFrame, key: str
) -> DataFrame:
    """Prune like :func:`prune_by_keys`, using a Bloom filter when the keys in ``rows`` are too large to broadcast.

    The key must have the same type on both sides. Only the filter, at most 2**20 words, is broadcast. It has no
    false negatives, and the false positive rate stays low up to about ten million keys.
    """
    if _fits_broadcast(rows.select(key)):
        return prune_by_keys(lookup_df, rows, key)
    word_index = F.pmod(F.xxhash64(key), F.lit(_MAX_BLOOM_FILTER_WORDS))
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64(`{key}`), {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    bloom_filter = rows.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return lookup_df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    row_id: Sequence[str],
    placed: Partitioning | None = None,
    /,
    **measures: Measure,
) -> DataFrame:
    """Add a column for each measure, aggregated over the row's entire group.

    Regular groups use a window. Hot groups are salted and get their values from a separate aggregation, which has
    one row per hot key and so can be broadcast. If ``placed`` is given, the existing partitioning is reused, and
    every group within one of its hot keys is treated as hot.
    """
    group_window = Window.partitionBy(*keys)
    partition_keys, hot_keys = placed or (keys, sample_hot_keys(rows, keys, row_id))
    if not hot_keys:
        return rows.withColumns(
            {name: measure.of_rows(group_window) for name, measure in measures.items()}
        )

    tagged_df = rows.withColumn(
        "_hot_key", F.when(is_hot_key(partition_keys, hot_keys), F.struct(*keys))
    )
    is_hot = F.isnotnull("_hot_key")
    agg_struct = F.struct(
        *(measure.of_rows(None).alias(name) for name, measure in measures.items())
    )
    hot_aggs = (
        tagged_df.filter(is_hot).groupBy("_hot_key").agg(agg_struct.alias("_totals"))
    )
    salt = _SALT_COL if placed else F.when(is_hot, F.hash(*row_id))
    salted_window = Window.partitionBy(
        *partition_keys, salt, *(key for key in keys if key not in partition_keys)
    )
    columns = {
        name: F.when(is_hot, F.col("_totals")[name]).otherwise(
            measure.of_rows(salted_window)
        )
        for name, measure in measures.items()
    }
    return (
        tagged_df.join(F.broadcast(hot_aggs), "_hot_key", "left")
        .withColumns(columns)
        .drop("_hot_key", "_totals")
    )


def sample_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    row_id: Sequence[str],
    detail: Column | None = None,
) -> dict[int, list]:
    """Detect hot keys by sampling, and map each one's :func:`key_hash` to the ``detail`` values of its sampled rows.

    Candidates are hashed into a fixed number of buckets and one row is kept per bucket, capping the sample at
    65,536 rows regardless of input size. ``row_id`` should uniquely identify rows within a key; the filter
    on it is pushed down towards the scan, which keeps this job cheap.
    """
    sample_interval = int(
        rows.sparkSession.conf.get(SAMPLE_EVERY_CONF, str(_DEFAULT_SAMPLE_EVERY))
    )
    candidates = rows.filter(
        F.xxhash64(*row_id) <= 2**64 // sample_interval - 2**63 - 1
    )
    record = F.struct(
        key_hash(keys).alias("key"),
        (F.lit(0) if detail is None else detail).alias("detail"),
    )
    record_hash = F.xxhash64(record, *row_id)
    bucket = F.pmod(
        record_hash,
        F.lit(min(_SAMPLES_PER_PARTITION * _partitions(rows), _MAX_SAMPLES)),
    )
    sample = (
        candidates.groupBy(bucket)
        .agg(F.min_by(record, record_hash).alias("point"))
        .select("point.*")
    )

    samples_by_key = defaultdict(list)
    for key, value in sample.collect():
        samples_by_key[key].append(value)
    return {
        key: values
        for key, values in samples_by_key.items()
        if len(values) >= _HOT_KEY_SAMPLE_THRESHOLD
    }


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns. A collision is harmless: at worst, both keys are treated as hot."""
    return F.expr(_key_hash_sql(keys))


def is_hot_key(keys: Sequence[str], hot_keys: Collection[int]) -> Column:
    """Check whether a row's key is one of the hot keys found by :func:`sample_hot_keys`."""
    # A SQL string sends the list to the JVM in one call; ``isin`` would make one call per key.
    return (
        F.expr(f"{_key_hash_sql(keys)} IN ({', '.join(map(str, sorted(hot_keys)))})")
        if hot_keys
        else F.lit(False)
    )


def estimate_size_in_bytes(rows: DataFrame) -> int:
    """Return the Spark optimizer's size estimate, which is the total file size for a stored table."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(['0', *(f'`{key}`' for key in keys)])})"


def _salt_bucket_count(keys: Sequence[str], hot_keys: dict[int, list]) -> Column:
    """Return the number of salt buckets for a row's key: roughly one per sampled row, to keep each bucket small."""
    keys_by_count = defaultdict(list)
    for key, samples in hot_keys.items():
        keys_by_count[2 ** len(samples).bit_length()].append(key)
    counts = (
        F.when(is_hot_key(keys, keys_by_count[count]), count)
        for count in sorted(keys_by_count, reverse=True)
    )
    return F.coalesce(F.when(~is_hot_key(keys, hot_keys), 1), *counts)


def _add_salt(rows: DataFrame, row_id: Sequence[str], num_buckets: Column) -> DataFrame:
    return rows.withColumn(_SALT_COL, F.pmod(F.hash(*row_id), num_buckets))


def _join_salted(
    salted_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    num_buckets: Column,
    how: str,
) -> DataFrame:
    # Cast the join keys, because equal values only hash equally when they have the same type.
    cast_df = lookup_df.withColumns(
        {key: F.col(key).cast(salted_df.schema[key].dataType) for key in keys}
    )
    replicated_df = cast_df.withColumn(
        _SALT_COL, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [*keys, _SALT_COL], how).drop(_SALT_COL)


def _fits_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_in_bytes(df) <= threshold


def _partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
