"""Near-duplicate candidate pruning for large groups of superficially similar documents, such as templated pages.

Within a ``family``, a shingle is *rare* if few documents contain it, and *common* otherwise. Two sets reach Jaccard
similarity t if their intersection is at least t / (1 + t) of their summed sizes. So two near-duplicates either share
a rare shingle, or each has that many common ones. Both can be checked from counts, without pairwise text comparison.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.shingles import shingle_sets
from tillwatch.llm.tasks import annotate, disable_broadcast
from tillwatch.operators.skew import lookup
from tillwatch.sources.scratch import materialize


def filter_candidates(
    docs: DataFrame, width: int, threshold: Fraction, rare_holders: int = 16
) -> tuple[DataFrame, DataFrame]:
    """Filter documents (``family``, ``doc_id``, ``text``) to each family's near-duplicate candidates.

    Returns the rows that may match through common shingles alone, and all remaining candidate pairs. Each pair is
    represented by its two rows, both tagged with the same ``one`` and ``other`` keys. There are no false negatives.
    """

    def meets_threshold(overlap: Column, total_size: Column) -> Column:
        return (
            overlap * (threshold.numerator + threshold.denominator)
            >= total_size * threshold.numerator
        )

    keyed = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    shingled = annotate(
        keyed, "shingles array<long>", partial(_shingle_block, width), F.col("text")
    )
    rare_groups = materialize(_group_rare_shingles(shingled, rare_holders))
    rare_counts = (
        rare_groups.select(F.explode("keys").alias("key"), "count")
        .groupBy("key")
        .agg(F.sum("count").alias("rare"))
    )
    doc_stats = (
        shingled.withColumn("size", F.size("shingles").cast("long"))
        .drop("shingles")
        .join(disable_broadcast(rare_counts), "key", "left")
    )
    doc_stats = materialize(
        doc_stats.withColumn("common", F.col("size") - F.coalesce("rare", F.lit(0)))
    )

    # If two documents match on common shingles alone, the smaller has enough of them to match one of its own size.
    mostly_common = doc_stats.filter(
        meets_threshold(F.col("common"), 2 * F.col("size"))
    )
    min_sizes = mostly_common.groupBy("family").agg(F.min("size").alias("smallest"))
    is_common_candidate = F.isnotnull("smallest") & meets_threshold(
        F.col("common"), F.col("size") + F.col("smallest")
    )
    # However small the other document is, the union is at least as large as this one.
    is_common_candidate &= (
        F.col("common") * threshold.denominator >= F.col("size") * threshold.numerator
    )
    flagged = materialize(
        lookup(doc_stats, min_sizes, ["family"], ["doc_id"]).withColumn(
            "alike", is_common_candidate
        )
    )

    pairs = _count_shared_shingles(rare_groups)
    for side in ("one", "other"):
        side_stats = flagged.select(
            F.col("key").alias(side),
            F.struct("size", "common", "alike").alias(f"of_{side}"),
        )
        pairs = pairs.join(disable_broadcast(side_stats.distinct()), side)
    left, right = F.col("of_one"), F.col("of_other")
    may_match = meets_threshold(
        F.col("shared") + F.least(left["common"], right["common"]),
        left["size"] + right["size"],
    )
    pairs = pairs.filter(may_match & ~(left["alike"] & right["alike"]))
    pair_docs = pairs.select(
        "one", "other", F.explode(F.array("one", "other")).alias("key")
    ).join(disable_broadcast(flagged), "key")
    return flagged.filter("alike").select(*docs.columns), pair_docs.select(
        *docs.columns, "one", "other"
    )


def _shingle_block(width: int, texts: pa.Array) -> list:
    return [[shingles.view(np.int64) for shingles in shingle_sets(texts, width)]]


def _group_rare_shingles(shingled: DataFrame, rare_holders: int) -> DataFrame:
    """Group rare shingles by the exact set of document ``keys`` containing them, with a shingle ``count`` per set.

    Spark also applies the rank limit before the shuffle, so each task shuffles only a few rows per common shingle.
    """
    postings = shingled.select("family", "key", F.explode("shingles").alias("shingle"))
    rank = F.dense_rank().over(Window.partitionBy("family", "shingle").orderBy("key"))
    capped_postings = postings.withColumn("place", rank).filter(
        F.col("place") <= rare_holders + 1
    )
    posting_lists = capped_postings.groupBy("family", "shingle").agg(
        F.sort_array(F.collect_set("key")).alias("keys")
    )
    return posting_lists.filter(F.size("keys") <= rare_holders).groupBy("keys").count()


def _count_shared_shingles(rare_groups: DataFrame) -> DataFrame:
    """Count the ``shared`` rare shingles of each document pair (``one``, ``other``) that has at least one."""
    members = rare_groups.withColumn("one", F.explode("keys"))
    pairs = members.withColumn(
        "other", F.explode(F.filter("keys", lambda key: key > F.col("one")))
    )
    return pairs.groupBy("one", "other").agg(F.sum("count").alias("shared"))
