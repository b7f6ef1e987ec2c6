"""Exact top-k inner-product search using the three-phase uniform threshold (TPUT) algorithm.

Based on Cao and Wang, "Efficient Top-K Query Calculation in Distributed Networks" (2004). Vector dimensions are
assigned round-robin to slices, so a score is the sum of one partial score per slice. Each task processes one slice
of a row block and a query block, and emits only the partial scores that can affect the result.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.values import is_finite
from tillwatch.llm.tasks import arrow_layout, eager_shuffle_cleanup, record_batch
from tillwatch.sources.scratch import materialize, materialize_with_metrics

_SCORE_SCHEMA = "query_id long, vec_id long, slice int, score long"
_PAIR_KEY = ["query_id", "vec_id"]
_MAX_SCORE = 2**63 - 2**16
_QUERIES_PER_PRODUCT = 256
# In phase 1, each slice keeps this many candidates per requested result. More candidates give a higher cutoff.
_LIST_FACTOR = 10

# Takes a query's columns, the row ids in ascending order and their partial scores; returns the indices to emit.
CandidateSelector = Callable[[dict, np.ndarray, np.ndarray], np.ndarray]


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize each valid ``embedding`` as floor(scale * x), returning ``vec_id`` and the integer ``vector``.

    Rows are dropped if the id is null, or if the vector is null or has a null or non-finite component. Duplicate ids
    keep the lexicographically smallest vector. Components are clamped to the range of a long.
    """
    valid_embeddings = embeddings.filter(
        F.isnotnull("vec_id") & F.forall("embedding", is_finite)
    )
    quantized = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    vectors = valid_embeddings.select(
        F.col("vec_id").cast("long"), quantized.alias("vector")
    )
    return vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def top_k(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 10,
    slices: int = 2,
    block_rows: int = 4096,
) -> DataFrame:
    """Return the top ``k`` rows by inner product for each query, as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs must be in the format returned by :func:`quantize`; other columns are ignored. A query never matches
    the row with its own id, and matches all others if there are fewer than ``k``. Ties go to the smaller id. Shorter
    vectors are treated as zero-padded. Partial scores are clamped to about ``1 / slices`` of the range of a long. If
    either input is empty, the result is empty.

    1. Each slice returns its top candidates per query. Their k-th highest total score is a safe cutoff.
    2. The cutoff is sent to all tasks. A row that reaches it must score at least ``cutoff / slices`` in some slice,
       so all such partial scores are collected. Rows reported by every slice are used to raise the cutoff.
    3. Missing partial scores are fetched for the rows whose upper bound still reaches the raised cutoff.
    """
    with eager_shuffle_cleanup(rows.sparkSession):
        grid = _BlockGrid(
            queries, _limit_duplicate_vectors(rows, k), slices, block_rows
        )
        slice_candidates = _top_n_per_group(
            grid.scan(grid.queries, partial(_select_top_k, k)),
            _LIST_FACTOR * k,
            "slice",
        )
        initial_top_k = materialize(_top_n_per_group(grid.resolve(slice_candidates), k))

        cutoffs = initial_top_k.filter(F.col("rank") == k).select(
            "query_id", "score", "vec_id"
        )
        cutoffs = cutoffs.toDF("query_id", "cutoff", "cutoff_id")
        partial_scores = grid.scan(
            grid.queries.join(cutoffs, "query_id"),
            partial(_select_by_threshold, slices),
        )
        missing_slices = (slices - F.count("*")).alias("missing")
        partial_sums = materialize(
            partial_scores.groupBy(*_PAIR_KEY).agg(
                F.sum("score").alias("score"), missing_slices
            )
        )
        complete_scores = partial_sums.filter("missing = 0").drop("missing")
        refined_top_k = materialize(
            _top_n_per_group(
                initial_top_k.drop("rank").union(complete_scores).distinct(), k
            )
        )

    raised_cutoffs = refined_top_k.filter(F.col("rank") == k).select(
        "query_id", F.col("score").alias("raised")
    )
    slice_threshold = F.expr(f"(cutoff - pmod(cutoff, {slices})) div {slices}")
    incomplete_scores = partial_sums.filter("missing > 0").join(
        cutoffs.join(raised_cutoffs, "query_id"), "query_id"
    )
    candidates = incomplete_scores.filter(
        F.col("score") + F.col("missing") * slice_threshold >= F.col("raised")
    )
    ranked = _top_n_per_group(
        refined_top_k.drop("rank").union(grid.resolve(candidates)).distinct(), k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


class _BlockGrid:
    """Queries and rows partitioned into bounded-size blocks. Each (query block, row block, slice) is a unit of work."""

    def __init__(
        self, queries: DataFrame, rows: DataFrame, slices: int, block_rows: int
    ):
        self._slices = slices
        num_blocks = F.greatest(F.ceil(F.count("*") / block_rows), F.lit(1))
        queries = queries.select(F.col("vec_id").alias("query_id"), "vector")
        self.queries, query_metrics = materialize_with_metrics(
            queries, blocks=num_blocks
        )
        self._rows, row_metrics = materialize_with_metrics(rows, blocks=num_blocks)
        self._query_blocks = query_metrics["blocks"]
        self._row_blocks = row_metrics["blocks"]

    def scan(self, queries: DataFrame, selector: CandidateSelector) -> DataFrame:
        """Score each query against every row block and return the partial scores chosen by ``selector``."""
        return self._ask(
            queries.withColumn("row_block", _explode_range(self._row_blocks)), selector
        )

    def resolve(self, pairs: DataFrame) -> DataFrame:
        """Compute the total score of each (query, row) pair, using only the block that contains the row."""
        row_block = _hash_bucket("vec_id", self._row_blocks).alias("row_block")
        requests = pairs.groupBy("query_id", row_block).agg(
            F.collect_set("vec_id").alias("wanted")
        )
        partial_scores = self._ask(
            requests.join(self.queries, "query_id"), _select_requested
        )
        return partial_scores.groupBy(*_PAIR_KEY).agg(F.sum("score").alias("score"))

    def _ask(self, queries: DataFrame, selector: CandidateSelector) -> DataFrame:
        def group_by_cell(vectors: DataFrame):
            vector_slice = F.filter(
                "vector", lambda _, index: index % self._slices == F.col("slice")
            )
            sliced = vectors.withColumn(
                "slice", _explode_range(self._slices)
            ).withColumn("vector", vector_slice)
            return sliced.groupBy("query_block", "row_block", "slice")

        def score_cell(cell_queries: pa.Table, rows: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                _score_block(schema, selector, max_score, cell_queries, rows), schema
            )

        schema = arrow_layout(_SCORE_SCHEMA)
        max_score = _MAX_SCORE // self._slices
        queries = queries.withColumn(
            "query_block", _hash_bucket("query_id", self._query_blocks)
        )
        rows = self._rows.withColumn(
            "row_block", _hash_bucket("vec_id", self._row_blocks)
        )
        rows = rows.withColumn("query_block", _explode_range(self._query_blocks))
        return (
            group_by_cell(queries)
            .cogroup(group_by_cell(rows))
            .applyInArrow(score_cell, _SCORE_SCHEMA)
        )


def _hash_bucket(key: str, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int")


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _limit_duplicate_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids for each distinct vector.

    Identical vectors tie for every query, so no others can rank. The extra row allows for the excluded self-match.
    """
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    return (
        rows.select("vec_id", "vector", row_number.alias("copy"))
        .filter(F.col("copy") <= k + 1)
        .drop("copy")
    )


def _top_n_per_group(scores: DataFrame, n: int, *group_cols: str) -> DataFrame:
    rank_window = Window.partitionBy("query_id", *group_cols).orderBy(
        F.desc("score"), "vec_id"
    )
    return scores.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= n
    )


def _select_top_k(
    k: int, query: dict, ids: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Select the top ``k`` rows, plus one to allow for a self-match. Ties go to the smaller id."""
    min_score = np.sort(scores)[-min(k + 1, len(scores))]
    return np.concatenate(
        [np.flatnonzero(scores > min_score), np.flatnonzero(scores == min_score)]
    )[: k + 1]


def _select_by_threshold(
    slices: int, query: dict, ids: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Select rows that reach the per-slice threshold. Ids above ``cutoff_id`` lose ties, so must exceed the cutoff."""
    required_scores = query["cutoff"] + (ids > query["cutoff_id"])
    return np.flatnonzero(scores >= -(-required_scores // slices))


def _select_requested(query: dict, ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
    return np.searchsorted(ids, query["wanted"])


def _score_block(
    schema: pa.Schema,
    selector: CandidateSelector,
    max_score: int,
    queries: pa.Table,
    rows: pa.Table,
) -> Iterator:
    if not len(queries) or not len(rows):
        return
    rows = rows.sort_by("vec_id")
    ids = rows["vec_id"].to_numpy()
    row_matrix = _to_matrix(rows["vector"])
    for batch in queries.to_batches(_QUERIES_PER_PRODUCT):
        scores = _inner_products(_to_matrix(batch["vector"]), row_matrix, max_score)
        selected = [
            selector(query, ids, query_scores)
            for query, query_scores in zip(
                batch.drop_columns("vector").to_pylist(), scores
            )
        ]
        query_indices = np.repeat(
            np.arange(len(batch)), [len(indices) for indices in selected]
        )
        row_indices = np.concatenate(selected)
        columns = [
            batch["query_id"].take(query_indices),
            ids[row_indices],
            batch["slice"].take(query_indices),
            scores[query_indices, row_indices],
        ]
        partial_scores = record_batch(schema, columns)
        yield partial_scores.filter(
            pc.not_equal(partial_scores["query_id"], partial_scores["vec_id"])
        )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _inner_products(left: np.ndarray, right: np.ndarray, max_score: int) -> np.ndarray:
    """Compute exact integer inner products, clamped to +/- ``max_score``. Uses floating point when it is lossless."""
    num_dims = min(left.shape[1], right.shape[1])
    left = left[:, :num_dims]
    right = right[:, :num_dims]
    left_float = left.astype(float)
    right_float = right.astype(float)
    if (
        num_dims
        * np.abs(left_float).max(initial=0)
        * np.abs(right_float).max(initial=0)
        < 2**53
    ):
        return (left_float @ right_float.T).astype(np.int64)
    return (
        (left.astype(object) @ right.astype(object).T)
        .clip(-max_score, max_score)
        .astype(np.int64)
    )
