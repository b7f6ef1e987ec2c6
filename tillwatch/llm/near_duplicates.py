"""Near-duplicate detection: an LSH forest generates candidates, which are verified on their full shingle sets.

1. Documents with identical shingle sets are deduplicated, with the lowest id as the representative.
2. Candidate pairs from the forest are merged transitively into candidate groups (``family``). So are all documents
   in an oversized root bucket, regardless of similarity, so two similar documents share a group even if many others
   separate them in every tree.
3. Exact connected components are computed per group. A large group is split into blocks that each also include its
   most central document. Documents linked to that centre are ``settled``; only the rest are compared across blocks.
4. If the unsettled documents exceed one block, shingle counts are first used to prune those that cannot match.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.crowds import filter_candidates
from tillwatch.llm.linking import connected_components
from tillwatch.llm.lsh_forest import SIGNATURE_SCHEMA, LshForest
from tillwatch.llm.shingles import merge_similar_clusters, shingle_sets
from tillwatch.llm.tasks import (
    annotate,
    arrow_layout,
    eager_shuffle_cleanup,
    disable_broadcast,
    record_batch,
    text_as_utf8,
)
from tillwatch.operators.skew import lookup
from tillwatch.sources.scratch import materialize, materialize_with_metrics

_CLUSTER_SCHEMA = "node long, hub long, settled boolean"
# Blocks are also sized by shingle count, allowing this many shingles per document slot.
_SHINGLES_PER_SLOT = 2048


def find_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    forest: LshForest | None = None,
    block_docs: int = 512,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingles are its distinct n-grams of
    ``width`` words, or a single shingle of all its words if it is shorter. Two documents share an edge if the Jaccard
    similarity of their shingle sets is at least ``threshold``. ``component_id`` is the lowest id in the connected
    component, and that document is marked ``kept``. There are no false positives. With the default forest, the false
    negative rate is about 1 in 10,000 at similarity 0.75 and 1 in 50 million at 0.85; lower thresholds need more trees.

    A null or blank text has no shingles and matches nothing. A row with a null id also matches nothing, gets a null
    component and is kept. Rows that share an id each get an output row, and count as one document with several texts.
    Other columns are ignored, and empty input returns no rows. A task compares about ``2 * block_docs`` documents at
    a time.
    """
    forest = forest or LshForest()
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    signatures = annotate(
        texts,
        f"n_shingles long, digest binary, {SIGNATURE_SCHEMA}",
        partial(_compute_block_signatures, width, forest),
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        signatures = materialize(signatures.drop("text"))
        valid_docs = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        id_ranges = valid_docs.groupBy("digest").agg(
            F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")
        )
        duplicate_digests = id_ranges.filter("hub < last").drop("last")
        duplicates = lookup(
            valid_docs.select("doc_id", "digest"),
            duplicate_digests,
            ["digest"],
            ["doc_id"],
            "inner",
        )
        duplicates = materialize(duplicates.filter("doc_id > hub"))

        unique_docs = materialize(
            valid_docs.join(
                disable_broadcast(duplicates), ["doc_id", "digest"], "left_anti"
            ).drop("digest")
        )
        members = _find_candidate_groups(
            forest.neighbours(unique_docs, threshold), threshold
        )
        members = members.join(
            unique_docs.groupBy("doc_id").agg(F.sum("n_shingles").alias("n_shingles")),
            "doc_id",
        )
        edges = _verify_candidates(
            materialize(members), texts, width, Fraction(str(threshold)), block_docs
        )
        edges = edges.union(duplicates.select("doc_id", "hub"))
        edges, metrics = materialize_with_metrics(
            edges.filter("node > hub"), count=F.count("*")
        )
        components = connected_components(edges, metrics["count"]).toDF("doc_id", "hub")

    clustered = signatures.select("doc_id", "n_shingles").join(
        components, "doc_id", "left"
    )
    return clustered.withColumns(
        {"component_id": F.coalesce("hub", "doc_id"), "kept": F.isnull("hub")}
    ).drop("hub")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps with the given options, preserving all columns."""
    duplicate_ids = disable_broadcast(
        find_near_duplicates(docs, **options).filter("NOT kept").select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _compute_block_signatures(width: int, forest: LshForest, texts: pa.Array) -> list:
    shingles = list(shingle_sets(texts, width))
    return [
        list(map(len, shingles)),
        list(map(xxhash.xxh3_128_digest, shingles)),
        *forest.sign(shingles),
    ]


def _find_candidate_groups(neighbours: DataFrame, threshold: float) -> DataFrame:
    """Return the candidate group (``family``) and ``centrality`` of each document that has LSH neighbours."""
    pairs, metrics = materialize_with_metrics(
        neighbours.repartition("hub").distinct(), count=F.count("*")
    )
    endpoints = pairs.select(
        F.explode(F.array("node", "hub")).alias("doc_id"), "estimate"
    )
    members = endpoints.groupBy("doc_id").agg(
        F.count_if(F.col("estimate") >= threshold).alias("centrality")
    )
    groups = connected_components(pairs, metrics["count"]).toDF("doc_id", "family")
    return members.join(groups, "doc_id", "left").withColumn(
        "family", F.coalesce("family", "doc_id")
    )


def _verify_candidates(
    members: DataFrame,
    texts: DataFrame,
    width: int,
    threshold: Fraction,
    block_docs: int,
) -> DataFrame:
    """Return edges that span the exact connected components of each candidate group."""
    compare = partial(_compare_within_cells, width, threshold)
    centre_id = F.max(F.struct("centrality", "doc_id"))["doc_id"]
    groups = members.groupBy("family").agg(
        _required_blocks(F.lit(True), block_docs).alias("blocks"),
        centre_id.alias("centre"),
    )
    non_blank_texts = texts.filter(F.col("text").rlike(r"\S"))
    candidates = disable_broadcast(
        lookup(members, groups, ["family"], ["doc_id"], "inner")
    ).join(non_blank_texts, "doc_id")
    candidates = materialize(
        candidates.withColumns(
            {"text": text_as_utf8(), "centre": F.col("centre") == F.col("doc_id")}
        )
    )

    block_id = F.explode(
        F.when(F.col("centre"), _all_buckets("blocks")).otherwise(
            F.array(_hash_bucket("blocks"))
        )
    )
    first_pass_cells = candidates.select(
        "*",
        F.col("doc_id").alias("hub"),
        F.lit(True).alias("probe"),
        block_id.alias("block"),
    )
    edges, metrics = materialize_with_metrics(
        compare(first_pass_cells, "block"), open=F.count_if(~F.col("settled"))
    )
    if not metrics["open"]:
        return edges.drop("settled")

    clusters = edges.groupBy(F.col("node").alias("doc_id")).agg(
        F.min("hub").alias("hub"), F.every("settled")
    )
    large_groups = materialize(
        candidates.filter("blocks > 1").join(
            clusters.toDF("doc_id", "hub", "settled"), "doc_id"
        )
    )
    large_groups = _assign_block_counts(large_groups, block_docs)
    if not large_groups.filter("sides > 1").isEmpty():
        remaining, pairs = filter_candidates(
            large_groups.filter("sides > 1"), width, threshold
        )
        edges = edges.union(
            compare(pairs.withColumn("probe", F.lit(True)), "one", "other")
        )
        large_groups = large_groups.filter("sides = 1").unionByName(
            _assign_block_counts(remaining, block_docs)
        )

    targets = large_groups.withColumn(
        "side", F.explode(_all_buckets("sides"))
    ).withColumn("block", _hash_bucket("blocks"))
    probes = large_groups.filter("NOT settled").withColumn(
        "block", F.explode(_all_buckets("blocks"))
    )
    probes = probes.withColumns({"side": _hash_bucket("sides"), "probe": F.lit(True)})
    cross_block_edges = compare(
        targets.withColumn("probe", F.lit(False)).unionByName(probes), "block", "side"
    )
    return edges.union(cross_block_edges).drop("settled").distinct()


def _assign_block_counts(members: DataFrame, block_docs: int) -> DataFrame:
    """Add block counts for all members (``blocks``) and unsettled members (``sides``); drop fully settled groups."""
    total_blocks = _required_blocks(F.lit(True), block_docs)
    unsettled_blocks = _required_blocks(~F.col("settled"), block_docs)
    counts = (
        members.groupBy("family")
        .agg(total_blocks.alias("blocks"), unsettled_blocks.alias("sides"))
        .filter("sides > 0")
    )
    return lookup(
        members.drop("blocks", "sides"), counts, ["family"], ["doc_id"], "inner"
    )


def _required_blocks(condition: Column, block_docs: int) -> Column:
    slots = F.greatest(
        F.count_if(condition),
        F.sum(F.when(condition, F.col("n_shingles"))) / _SHINGLES_PER_SLOT,
    )
    return F.ceil(slots / block_docs).cast("int")


def _hash_bucket(count_col: str) -> Column:
    return F.pmod(F.hash("doc_id"), F.col(count_col))


def _all_buckets(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _compare_within_cells(
    width: int, threshold: Fraction, cells: DataFrame, *keys: str
) -> DataFrame:
    """Compare probes with all documents in each (``family``, ``keys``) cell and return new cluster ids (``hub``)."""
    schema = arrow_layout(_CLUSTER_SCHEMA)

    def compare_cell(cell: pa.Table) -> pa.Table:
        shingles = list(shingle_sets(cell["text"].combine_chunks(), width))
        cluster_ids = merge_similar_clusters(
            shingles,
            cell["hub"].to_numpy(),
            np.flatnonzero(cell["probe"].to_numpy()),
            threshold,
        )
        is_settled = (cell["blocks"].to_numpy() == 1) | np.isin(
            cluster_ids, cluster_ids[cell["centre"].to_numpy()]
        )
        return pa.table(
            record_batch(schema, [cell["doc_id"].to_numpy(), cluster_ids, is_settled])
        )

    projected = cells.select(
        "family", *keys, "doc_id", "text", "hub", "probe", "centre", "blocks"
    )
    return projected.groupBy("family", *keys).applyInArrow(
        compare_cell, _CLUSTER_SCHEMA
    )
