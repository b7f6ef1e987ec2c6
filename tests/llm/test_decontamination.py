"""Test benchmark decontamination against a brute-force n-gram search."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_dicts, collect_tuples
from tests.llm.corpus import documents, random_words, with_edge_case_rows
from tillwatch.llm import jobs
from tillwatch.llm.decontamination import find_contamination
from tillwatch.llm.suffix_automaton import SuffixAutomaton


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_matches(
    words: list, items: list[tuple], window: int
) -> tuple[set, set]:
    """Return the positions of the matched words and the ids of the matching benchmark items."""
    items_by_ngram = defaultdict(set)
    for item_id, item_words in items:
        size = min(window, len(item_words))
        for start in range(len(item_words) - size + 1 if size else 0):
            items_by_ngram[tuple(item_words[start : start + size])].add(item_id)
    hit_positions, matched_ids = set(), set()
    for size in {len(ngram) for ngram in items_by_ngram}:
        for start in range(len(words) - size + 1):
            if item_ids := items_by_ngram.get(tuple(words[start : start + size])):
                hit_positions.update(range(start, start + size))
                matched_ids |= item_ids
    return hit_positions, matched_ids


def expected_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = split_words(text)
    hit_positions, matched_ids = brute_force_matches(
        words, [(item_id, split_words(passage)) for item_id, passage in items], 13
    )
    item_ids = sorted(str(item_id) for item_id in matched_ids if item_id is not None)
    return (
        len(words),
        len(hit_positions),
        ",".join(item_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def make_benchmark_df(spark, items):
    return documents(spark, items).toDF("item_id", "text")


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.text("abc", max_size=9), max_size=5),
    st.text("abcd", max_size=25),
    st.integers(1, 5),
)
def test_suffix_automaton_matches_brute_force_search(items, text, window):
    spans, matched_ids, longest_match = SuffixAutomaton(enumerate(items), window).scan(
        text
    )

    hit_positions = {position for span in spans for position in range(*span)}
    assert (hit_positions, matched_ids) == brute_force_matches(
        list(text), list(enumerate(items)), window
    )
    substrings = {
        text[start:end]
        for start in range(len(text))
        for end in range(start, len(text) + 1)
    }
    assert longest_match == max(
        (
            len(substring)
            for substring in substrings
            for item in items
            if substring in item
        ),
        default=0,
    )


@pytest.mark.parametrize(
    "shard_bytes", [1 << 20, 400], ids=["one automaton", "sharded"]
)
def test_handles_edge_case_documents_and_benchmark_items(spark, shard_bytes):
    first = " ".join(random_words(1, 30))
    second = " ".join(random_words(2, 14))
    items = [
        (9, first),
        (10, first),
        (9, first),
        (3, second),
        (4, "É ñ 漢字"),
        (None, "1234"),
        (5, None),
        (6, "?"),
    ]
    rows = with_edge_case_rows(
        [
            f"{first.upper()}; {second}",
            " ".join(random_words(1, 12)),
            second.replace(" ", "_-\n"),
        ]
    )
    docs = documents(spark, rows, "n_hit", "item_id", "hit")

    results = collect_dicts(
        find_contamination(
            docs, make_benchmark_df(spark, items), shard_bytes=shard_bytes
        )
    )
    assert Counter(
        (
            row["doc_id"],
            row["n_words"],
            row["n_hit"],
            ",".join(row["item_ids"]),
            row["contaminated"],
        )
        for row in results
    ) == Counter(
        (doc_id, *expected_contamination(text, items)) for doc_id, text in rows
    )
    assert all(row["clean_text"] == row["text"] for row in results if not row["n_hit"])
    assert {row["hit"] for row in results} == {"hit"}


def test_removes_matched_passages_and_flags_contamination_at_five_percent(spark):
    passage = " ".join(random_words(1, 13))
    rows = [(1, f"É, {passage}." + " x" * 246), (2, f"É, {passage}." + " x" * 247)]
    result_df = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, [(1, passage)])
    ).orderBy("doc_id")
    assert collect_tuples(
        result_df.select("contaminated", "longest_match", "hit_spans", "clean_text")
    ) == [
        (True, 13, [[1, 14]], "É, \n." + " x" * 246),
        (False, 13, [[1, 14]], "É, \n." + " x" * 247),
    ]


def test_handles_empty_inputs(spark):
    assert find_contamination(
        documents(spark, []), make_benchmark_df(spark, [(1, "a")])
    ).isEmpty()
    assert collect_tuples(
        find_contamination(
            documents(spark, [(1, "a")]), make_benchmark_df(spark, [])
        ).select("n_hit")
    ) == [(0,)]


def test_job_matches_brute_force_on_sample_data(spark, sample_dir, sample):
    items = [(row["item_id"], row["text"]) for row in sample("benchmark")]
    expected = []
    for row in sample("documents"):
        n_words, n_hit, item_ids, contaminated = expected_contamination(
            row["text"], items
        )
        digest = hashlib.sha256(item_ids.encode()).hexdigest()
        expected.append(
            (
                row["doc_id"],
                n_words,
                n_hit,
                item_ids.count(",") + bool(item_ids),
                digest,
                contaminated,
            )
        )
    assert any(row[-1] for row in expected)
    assert sorted(
        collect_tuples(jobs.benchmark_contamination(spark, sample_dir))
    ) == sorted(expected)
