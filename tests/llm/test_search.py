"""Tests for top-k search against a brute-force reference that scores every pair."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import collect_tuples
from tillwatch.llm import jobs
from tillwatch.llm.search import quantize, top_k


def brute_force_top_k(rows: list[tuple], query_stride: int, k: int) -> list[tuple]:
    quantized_vectors = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    result = []
    for query_id in sorted(
        vec_id for vec_id in quantized_vectors if vec_id % query_stride == 0
    ):
        candidates = (
            (vec_id, vector)
            for vec_id, vector in quantized_vectors.items()
            if vec_id != query_id
        )
        ranked = sorted(
            (-sum(a * b for a, b in zip(quantized_vectors[query_id], vector)), vec_id)
            for vec_id, vector in candidates
        )
        result += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return result


def run_top_k(spark, rows: list[tuple], query_stride: int, **options) -> list[tuple]:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_cols = {name: F.lit(name) for name in ("score", "rank", "query_id", "slice")}
    vectors_df = quantize(
        spark.createDataFrame(table).withColumn("vector", F.lit(1))
    ).withColumns(extra_cols)
    return sorted(
        collect_tuples(
            top_k(
                vectors_df.filter(F.col("vec_id") % query_stride == 0),
                vectors_df,
                **options
            )
        )
    )


@pytest.mark.parametrize("slices", [1, 3])
def test_handles_ties_duplicates_negative_scores_and_edge_case_vectors_across_blocks(
    spark, as_at_scale, slices
):
    rng = np.random.default_rng(slices)
    coarse_vectors = (rng.integers(-2, 3, (150, 7)) / 1024).tolist()
    edge_case_vectors = [
        [0.0] * 7,
        None,
        [None] * 7,
        [math.nan] * 7,
        [],
        [math.inf],
        [3e6],
        [0.5],
        [-5e5 - 0.001] * 7,
        [5e5] * 7,
    ]
    rows = list(
        enumerate(
            [
                *edge_case_vectors,
                *coarse_vectors,
                *[coarse_vectors[0]] * 120,
                *rng.normal(size=(120, 7)).tolist(),
            ],
            start=-8,
        )
    )
    rows += [rows[20], (None, coarse_vectors[1])]
    assert run_top_k(
        spark, rows, 4, k=3, slices=slices, block_rows=60
    ) == brute_force_top_k(rows, 4, 3)


def test_handles_fewer_than_k_rows_and_empty_input(spark):
    rows = [(0, [1.0, -1.0]), (1, [-1.0, 0.5]), (2, [0.0, 0.25])]
    assert run_top_k(spark, rows, 2) == brute_force_top_k(rows, 2, 10)
    assert run_top_k(spark, [], 2) == []


def test_scores_preserve_sign_on_long_overflow(spark):
    actual = run_top_k(
        spark,
        [(0, [1e30, -1e30]), (1, [-1e30, 1e30]), (2, [0.0, 0.0]), (3, [1e300, -1.0])],
        4,
        k=3,
    )
    assert [(row[2], round(row[3] / 2**63)) for row in actual] == [
        (3, 1),
        (2, 0),
        (1, -1),
    ]


def test_job_matches_brute_force_on_sample_data(spark, sample_dir, sample):
    result_df = jobs.nearest_embeddings(spark, sample_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    rows = [(row["vec_id"], row["embedding"]) for row in sample("embeddings")]
    assert sorted(collect_tuples(result_df)) == brute_force_top_k(rows, 100, 10)
