"""Deterministic stratified sampling of training data, with the same size limit for each ``label``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_LABELS = 512


def held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the fixed 25% holdout set that no model is trained on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def label_counts(df: DataFrame) -> dict:
    """Count rows per non-null label. Raise ``ValueError`` if there are more than ``MAX_LABELS`` labels."""
    counts = dict(
        df.filter(F.isnotnull("label"))
        .groupBy("label")
        .count()
        .limit(MAX_LABELS + 1)
        .collect()
    )
    if len(counts) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} different labels")
    return counts


def sample_per_label(df: DataFrame, key: str, counts: dict, limit: int) -> DataFrame:
    """Sample, by hash, at most ``limit`` distinct values of ``key`` for each label in ``counts``."""
    if not counts:
        return df.select("label", key).limit(0)
    label_count = F.create_map(
        *(F.lit(value) for pair in counts.items() for value in pair)
    )[F.col("label")]
    candidates = (
        df.filter(F.pmod(F.xxhash64(key), label_count) < limit)
        .select("label", key)
        .distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy(F.xxhash64(key))
    )
    return (
        candidates.withColumn("place", row_number)
        .filter(F.col("place") <= limit)
        .drop("place")
    )


def limit_bytes_per_label(sample: DataFrame, limit: int) -> DataFrame:
    """Limit a sample to ``limit`` bytes per label. Texts are kept whole, so the last one may exceed the limit."""
    preceding_rows = (
        Window.partitionBy("label")
        .orderBy(F.xxhash64("text"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_bytes = F.coalesce(
        F.sum(F.octet_length("text")).over(preceding_rows), F.lit(0)
    )
    return (
        sample.withColumn("before", preceding_bytes)
        .filter(F.col("before") < limit)
        .drop("before")
    )
