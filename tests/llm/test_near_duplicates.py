"""Test near-duplicate grouping against brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import collect_tuples
from tests.llm.corpus import (
    to_arrow_block,
    documents,
    random_words,
    with_edge_case_rows,
)
from tillwatch.llm import jobs
from tillwatch.llm.crowds import filter_candidates
from tillwatch.llm.linking import connected_components
from tillwatch.llm.lsh_forest import LshForest
from tillwatch.llm.near_duplicates import find_near_duplicates
from tillwatch.llm.shingles import shingle_sets
from tillwatch.llm.tasks import text_as_utf8
from tillwatch.session import overridden


def make_shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    } - {()}


def brute_force_near_duplicates(rows: list[tuple]) -> Counter:
    doc_shingles = [(doc_id, make_shingles(text)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(
        (row for row in doc_shingles if row[0] is not None and row[1]), 2
    ):
        if 100 * len(left & right) >= 75 * len(left | right):
            groups.update(
                dict.fromkeys(merged := groups[left_id] | groups[right_id], merged)
            )
    return Counter(
        (doc_id, len(shingles), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for doc_id, shingles in doc_shingles
    )


def apply_random_edits(words: list[str], seed: int, num_edits: int) -> str:
    positions = set(random.Random(seed).sample(range(len(words)), num_edits))
    return " ".join(
        f"edit{seed % 3}" if position in positions else word
        for position, word in enumerate(words)
    )


def template_pages() -> list[str]:
    """Build 60 pages with Jaccard similarity 0.68, one near duplicate of each of the first five and 20 of the sixth."""
    pages = [
        " ".join(random_words("template", 160) + random_words(seed, 36))
        for seed in range(60)
    ]
    return [
        *pages,
        *(f"{page} twin" for page in pages[:5]),
        *(f"{pages[5]} copy{i}" for i in range(20)),
    ]


def run_candidate_filter(
    spark, rows: list[tuple], **options
) -> tuple[set[int], set[frozenset]]:
    candidates_df = documents(spark, rows, "family").withColumn("text", text_as_utf8())
    similar_df, endpoints_df = filter_candidates(
        candidates_df, 5, Fraction(3, 4), **options
    )
    pairs_df = endpoints_df.groupBy("one", "other").agg(F.collect_set("doc_id"))
    return {doc_id for doc_id, *_ in collect_tuples(similar_df)}, {
        frozenset(pair) for *_, pair in collect_tuples(pairs_df)
    }


def test_handles_edge_case_rows_exact_threshold_and_transitive_matches(spark):
    words = random_words(1, 104)
    chain = random_words(2, 400)
    texts = [
        "A b\tC",
        "a B\n\vc ",
        "É b c",
        "é b c",
        " ".join(words),
        " ".join(words[:79]),
        " ".join(words[26:]),
        *(" ".join(chain[start : start + 100]) for start in range(200, -1, -10)),
    ]
    rows = [*with_edge_case_rows(texts), (4, None)]
    expected = brute_force_near_duplicates(rows)
    assert {(5, 75, 4, False), (6, 74, 6, True), (27, 96, 7, False)} <= set(expected)
    assert (
        Counter(
            collect_tuples(
                find_near_duplicates(documents(spark, rows, "kept", "hub", "digest"))
            )
        )
        == expected
    )


def test_finds_all_duplicates_when_cluster_exceeds_leaf_and_block_size(
    spark, as_at_scale
):
    words = random_words(1, 150)
    texts = [apply_random_edits(words, seed, 1 + seed % 7) for seed in range(150)]
    texts += [f"{text} twin" for text in texts[5::7]] + [texts[0]] * 80
    rows = list(zip(random.Random(1).sample(range(-500, 500), len(texts)), texts))
    expected = brute_force_near_duplicates(rows)
    assert 20 < sum(row[3] for row in expected) < 130
    assert (
        Counter(
            collect_tuples(find_near_duplicates(documents(spark, rows), block_docs=20))
        )
        == expected
    )


def test_groups_duplicates_without_merging_distinct_template_pages(spark, as_at_scale):
    rows = with_edge_case_rows(template_pages())
    assert Counter(
        collect_tuples(find_near_duplicates(documents(spark, rows), block_docs=8))
    ) == brute_force_near_duplicates(rows)


def test_finds_near_duplicates_that_share_only_common_boilerplate(spark):
    boilerplate = random_words("passage", 300)
    dissimilar_texts = [
        " ".join(boilerplate + random_words(seed, 300)) for seed in range(3000)
    ]
    pages = [
        " ".join(boilerplate + random_words(f"page{seed}", 45)) for seed in (50, 51)
    ]
    rows = list(enumerate([*pages, *dissimilar_texts]))
    expected = brute_force_near_duplicates(rows[:100])
    assert [row for row in expected if not row[3]] == [(1, 341, 0, False)]
    results = collect_tuples(find_near_duplicates(documents(spark, rows)))
    assert Counter(row for row in results if row[0] < 100 or not row[3]) == expected


def test_lsh_root_stays_connected_across_tasks_and_batches_regardless_of_sketches(
    spark,
):
    sketch = F.unhex(F.sha2(F.col("id").cast("string"), 384)).alias("sketch")
    lsh_cols = F.array(F.lit(1 << 40)).alias("roots"), F.array(F.hash("id")).alias(
        "paths"
    )
    signatures_df = spark.range(60).select(
        F.col("id").alias("doc_id"), *lsh_cols, sketch
    )
    spark_conf = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with overridden(spark, spark_conf):
        pairs = [
            {node, hub}
            for node, hub, _ in collect_tuples(
                LshForest().neighbours(signatures_df, 0.75)
            )
        ]
    reachable = {0}
    for _ in pairs:
        reachable = reachable.union(*(pair for pair in pairs if pair & reachable))
    assert reachable >= set(range(60))


def test_short_text_does_not_prevent_pruning_partially_similar_candidates(spark):
    passage = random_words("passage", 60)
    texts = [
        " ".join(passage[:6]),
        *(" ".join(passage + random_words(seed, 50)) for seed in range(30)),
    ]
    assert run_candidate_filter(spark, list(enumerate(texts))) == ({0}, set())


def test_candidate_filter_keeps_only_duplicates_among_template_pages(spark):
    similar_ids, pairs = run_candidate_filter(spark, list(enumerate(template_pages())))
    assert similar_ids == {5, *range(65, 85)}
    assert pairs == {frozenset((page, 60 + page)) for page in range(5)}


def test_candidate_filter_has_no_false_negatives_across_text_lengths(spark):
    words = random_words(1, 104)
    texts = [
        apply_random_edits(words[: 60 + seed % 45], seed, seed % 4)
        for seed in range(120)
    ]
    rows = list(
        enumerate(
            [*texts, " ".join(random_words(2, 104)), " ".join(random_words(2, 79))]
        )
    )
    doc_shingles = [(doc_id, make_shingles(text)) for doc_id, text in rows]
    expected_pairs = {
        frozenset((i, j))
        for (i, a), (j, b) in combinations(doc_shingles, 2)
        if 4 * len(a & b) >= 3 * len(a | b)
    }
    similar_ids, pairs = run_candidate_filter(spark, rows + rows[-3:], rare_holders=4)
    assert frozenset((120, 121)) in expected_pairs & pairs and len(similar_ids) < len(
        texts
    )
    assert all(pair <= similar_ids or pair in pairs for pair in expected_pairs)


def test_root_collision_rate_at_threshold_matches_theory():
    texts = [
        " ".join(random_words(seed, 204)[:length])
        for seed in range(500)
        for length in (204, 154)
    ]
    roots = np.array(LshForest().sign(list(shingle_sets(to_arrow_block(texts), 5)))[0])
    collisions = (roots[::2] == roots[1::2]).sum(axis=1)
    assert collisions.min() > 0 and abs(collisions.mean() - 24 * 0.75**4) < 0.4


def test_finds_connected_components_spanning_multiple_tasks(spark):
    nodes = random.Random(1).sample(range(60), 60)
    edges = [{"node": max(pair), "hub": min(pair)} for pair in zip(nodes, nodes[2:])]
    result_df = connected_components(
        make_df(spark, edges, {"node": "bigint", "hub": "bigint"}),
        len(edges),
        links_per_task=20,
    )
    expected = [
        (node, min(chain))
        for chain in (nodes[::2], nodes[1::2])
        for node in chain
        if node != min(chain)
    ]
    assert sorted(collect_tuples(result_df)) == sorted(expected)


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_brute_force_on_sample_data(spark, sample_dir, sample):
    expected = brute_force_near_duplicates(
        [(row["doc_id"], row["text"]) for row in sample("documents")]
    )
    assert (
        Counter(collect_tuples(jobs.near_duplicate_groups(spark, sample_dir)))
        == expected
    )
