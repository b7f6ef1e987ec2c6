"""Tests for repeated substring removal against a brute-force reference that counts every sliding window."""

import hashlib
import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import write_parquet_file
from tests.compare import collect_tuples
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    random_words,
    with_edge_case_rows,
)
from tillwatch.llm import jobs, run_index
from tillwatch.llm.repeats import remove_repeats

text_collections = st.lists(
    st.text("ab\0", max_size=30).map(str.encode), min_size=1, max_size=4
)


def brute_force_remove_repeats(rows: list[tuple], window_size: int) -> list[tuple]:
    """Return (doc_id, byte count, removed byte count, removed span count, remaining bytes) for each row."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[start : start + window_size])
        for text in texts
        for start in range(len(text) - window_size + 1)
    )
    result = []
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window_size + 1):
            if window_counts[hash(text[start : start + window_size])] > 1:
                removed_mask[start : start + window_size] = True
        span_count = int((np.diff(removed_mask.astype(int), prepend=0) == 1).sum())
        result.append(
            (
                doc_id,
                len(text),
                int(removed_mask.sum()),
                span_count,
                np.frombuffer(text, np.uint8)[~removed_mask].tobytes(),
            )
        )
    return result


def brute_force_repeated_words(rows: list[tuple], window_size: int) -> list[tuple]:
    """Return each row's word positions that fall within a repeated window of `window_size` words."""
    words_by_doc = [(text or "").encode().split() for _, text in rows]
    hashes_by_doc = [
        [
            hash(tuple(words[start : start + window_size]))
            for start in range(len(words) - window_size + 1)
        ]
        for words in words_by_doc
    ]
    window_counts = Counter(
        window_hash for hashes in hashes_by_doc for window_hash in hashes
    )
    starts_by_doc = [
        [
            start
            for start, window_hash in enumerate(hashes)
            if window_counts[window_hash] > 1
        ]
        for hashes in hashes_by_doc
    ]
    return [
        tuple(
            sorted(
                {
                    position
                    for start in starts
                    for position in range(start, start + window_size)
                }
            )
        )
        for starts in starts_by_doc
    ]


def assert_finds_repeated_words(
    spark, rows: list[tuple], min_words: int, **options
) -> None:
    result_df = remove_repeats(
        documents(spark, rows, "repeated_word_spans"), min_words=min_words, **options
    )
    actual = Counter(
        (doc_id, count, tuple(position for span in spans for position in range(*span)))
        for doc_id, count, spans in result_df.select(
            "doc_id", "n_repeated_words", "repeated_word_spans"
        ).collect()
    )
    assert actual == Counter(
        (row[0], len(positions), positions)
        for row, positions in zip(rows, brute_force_repeated_words(rows, min_words))
    )


def run_remove_repeats(docs_df, **options) -> Counter:
    result_df = remove_repeats(docs_df, **options)
    return Counter(
        collect_tuples(
            result_df.selectExpr(
                "doc_id", "n_bytes", "n_removed", "size(removed_spans)", "kept_bytes"
            )
        )
    )


@settings(deadline=None)
@given(text_collections)
def test_run_length_bwt_and_matching_statistics_match_brute_force(texts):
    symbols, _ = run_index.concat_texts(texts)
    suffixes = [symbols[start:].tolist() for start in range(len(symbols))]
    suffix_array = sorted(range(len(symbols)), key=suffixes.__getitem__)
    index = run_index.build_index(symbols)

    assert np.repeat(index.heads, index.lengths).tolist() == [
        symbols[start - 1] for start in suffix_array
    ]
    assert run_index.matching_statistics(index, symbols).tolist() == [
        max(
            (
                len(commonprefix([suffix, other]))
                for other in suffixes
                if other is not suffix
            ),
            default=0,
        )
        for suffix in suffixes
    ]


def test_duplicate_texts_barely_increase_index_size():
    text = " ".join(random_words(1, 300)).encode()
    single_copy_index, multi_copy_index = (
        run_index.build_index(run_index.concat_texts([text] * copies)[0])
        for copies in (1, 50)
    )
    assert len(multi_copy_index.heads) < len(single_copy_index.heads) + 100


def test_handles_edge_case_rows_and_min_length_boundary(spark):
    text = " ".join(random_words(1, 900))
    texts = [
        text[:900],
        f"<{text[1000:1400]}>{text[2000:2399]}<",
        f"({text[1000:1400]}){text[2000:2399]}(",
        f"{text[3000:3500]}|é|{text[3000:3500]}",
        "q" * 400,
        "w" * 401,
        text[4000:4200],
        text[4200:4400],
        text[4000:4400],
    ]
    rows = with_edge_case_rows(texts)
    docs_df = documents(spark, rows, "n_bytes", "id", "spans", "data", "start")
    assert run_remove_repeats(docs_df) == Counter(brute_force_remove_repeats(rows, 400))


def test_removes_repeats_when_contexts_exceed_max_index_bytes(spark, as_at_scale):
    rng = random.Random(1)
    contexts = ["".join(rng.choices("abc", k=12)) for _ in range(240)]
    rows = list(
        enumerate(
            f"{prefix}the same old phrase{suffix}"
            for prefix, suffix in zip(contexts, contexts[1:])
        )
    )
    expected = brute_force_remove_repeats(rows, 26)
    assert len({row[2] for row in expected}) > 4
    assert run_remove_repeats(
        documents(spark, rows), min_length=26, max_index_bytes=500
    ) == Counter(expected)


def test_handles_empty_input_and_rejects_undersized_index(spark):
    assert not run_remove_repeats(documents(spark, []))
    with pytest.raises(ValueError, match="two windows"):
        remove_repeats(documents(spark, []), max_index_bytes=500)


def test_finds_repeated_words_in_edge_case_rows(spark):
    words = random_words(1, 400)
    texts = [
        " ".join(words[:60]),
        " ".join(["é", *words[100:151], "é", *words[200:250], "é"]),
        "\r\n".join(["ñ", *words[100:151], "ñ", *words[200:250], "ñ"]),
        " ".join(words[100:151]).upper(),
        "q " * 51,
        "w " * 52,
        " ".join(words[300:330]),
        " ".join(words[330:360]),
        " ".join(words[300:360]),
        " ".join([*random_words(2, 131_050), *words[:60], *random_words(3, 100)]),
    ]
    assert_finds_repeated_words(spark, with_edge_case_rows(texts), 51)


def test_finds_repeated_words_when_contexts_exceed_max_index_bytes(spark, as_at_scale):
    rng = random.Random(1)
    contexts = [" ".join(rng.choices("abc", k=12)) for _ in range(240)]
    phrase = " ".join(random_words(1, 19))
    rows = list(
        enumerate(
            f"{prefix} {phrase} {suffix}"
            for prefix, suffix in zip(contexts, contexts[1:])
        )
    )
    assert len(set(map(len, brute_force_repeated_words(rows, 26)))) > 4
    assert_finds_repeated_words(spark, rows, 26, max_index_bytes=1000)


@pytest.mark.parametrize("min_words", [0, 200])
def test_rejects_invalid_min_words(spark, min_words):
    with pytest.raises(ValueError, match="two windows"):
        remove_repeats(documents(spark, []), max_index_bytes=1000, min_words=min_words)


def test_job_reports_repeats_over_fifty_words_below_removal_threshold(spark, tmp_path):
    long_passage = " ".join(random_words(1, 51))
    short_passage = " ".join(random_words(2, 50))
    texts = [
        f"a {long_passage} b",
        f"c {long_passage} d",
        f"e {short_passage} f",
        f"g {short_passage} h",
        "x" * 401,
    ]
    write_parquet_file(
        tmp_path / "documents.parquet",
        [dict(zip(DOCUMENT_SCHEMA, row)) for row in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )
    result_df = jobs.repeated_passages(spark, str(tmp_path)).select(
        "doc_id", "n_removed", "n_repeated_words", "has_repeat"
    )
    assert sorted(collect_tuples(result_df)) == [
        (0, 0, 51, True),
        (1, 0, 51, True),
        (2, 0, 0, False),
        (3, 0, 0, False),
        (4, 401, 0, True),
    ]


def test_job_matches_brute_force_on_sample_data(spark, sample_dir, sample):
    rows = [(row["doc_id"], row["text"]) for row in sample("documents")]
    expected = [
        (
            *row[:-1],
            hashlib.sha256(row[-1]).hexdigest(),
            len(positions),
            bool(row[2] or positions),
        )
        for row, positions in zip(
            brute_force_remove_repeats(rows, 400), brute_force_repeated_words(rows, 51)
        )
    ]
    assert sorted(collect_tuples(jobs.repeated_passages(spark, sample_dir))) == sorted(
        expected
    )
