"""Test the lattice against brute-force segmentation, and language identification on held-out documents."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import collect_dicts, collect_tuples
from tests.llm.corpus import (
    to_arrow_block,
    documents,
    random_words,
    with_edge_case_rows,
)
from tillwatch.llm import jobs, sampling
from tillwatch.llm.language import identify_languages, train_languages
from tillwatch.llm.lattice import MAX_CHUNK_BYTES, Lattice, PieceTrie, split_into_chunks

TRIE = PieceTrie([b"ab", b"ba", b"aba", b"abbb", b"bb"])
LOG_PROBABILITIES = np.log(
    np.random.default_rng(1).dirichlet(np.ones(len(TRIE.pieces)))
)
SYLLABLES = {"xa": "ba de ki lo", "xb": "ab ed ik ol"}
PIECES = " ".join(SYLLABLES.values()).encode().split()


def segmentations(word: bytes) -> list[list[int]]:
    prefix_matches = [
        (piece_id, word[len(piece) :])
        for piece_id, piece in enumerate(TRIE.pieces)
        if word.startswith(piece)
    ]
    return (
        [
            [piece_id, *tail]
            for piece_id, suffix in prefix_matches
            for tail in segmentations(suffix)
        ]
        if word
        else [[]]
    )


def make_labelled_df(spark, rows):
    return make_df(
        spark,
        ({"lang": lang, "text": text} for lang, text in rows),
        {"lang": "string", "text": "string"},
    )


@settings(deadline=None, max_examples=50)
@given(st.lists(st.text("abé", min_size=1, max_size=7), min_size=1, max_size=4))
def test_lattice_sums_over_all_segmentations(words):
    log_likelihoods = []
    expected_counts = np.zeros(len(TRIE.pieces))
    for count, word in enumerate(words, 1):
        paths = segmentations(word.encode())
        path_probs = np.array([np.exp(LOG_PROBABILITIES[path].sum()) for path in paths])
        log_likelihoods.append(np.log(path_probs.sum()))
        for path, posterior in zip(paths, path_probs / path_probs.sum()):
            np.add.at(expected_counts, path, count * posterior)

    lattice = Lattice(TRIE, to_arrow_block(words))
    assert lattice.log_likelihoods(LOG_PROBABILITIES) == pytest.approx(log_likelihoods)
    assert lattice.expected_counts(
        LOG_PROBABILITIES, np.arange(len(words)) + 1
    ) == pytest.approx(expected_counts)


def test_long_word_likelihood_includes_every_chunk():
    chunk = ("ab" * MAX_CHUNK_BYTES)[:MAX_CHUNK_BYTES]
    chunks, bounds = split_into_chunks(to_arrow_block([chunk, chunk * 40 + "b", "b"]))
    chunk_score, word_score, suffix_score = np.add.reduceat(
        Lattice(TRIE, chunks).log_likelihoods(LOG_PROBABILITIES), bounds[:-1]
    )
    assert bounds.tolist() == [0, 1, 42, 43] and word_score == pytest.approx(
        40 * chunk_score + suffix_score
    )


def test_handles_edge_case_rows_and_languages_with_same_alphabet(spark):
    examples = [
        (lang, " ".join(random_words(seed, 50, syllables)))
        for lang, syllables in SYLLABLES.items()
        for seed in range(5)
    ]
    model = train_languages(
        make_labelled_df(
            spark, [*examples, (None, "text"), ("xa", None), ("xc", "123")]
        ),
        PIECES,
    )
    mostly_xb_text = " ".join(
        random_words("start", 3000, SYLLABLES["xa"])
        + random_words("end", 9000, SYLLABLES["xb"])
    )
    rows = with_edge_case_rows(["Bade, KILO!", mostly_xb_text])
    results = collect_dicts(
        identify_languages(documents(spark, rows, "lang", "lang_pred"), model)
    )

    assert model.languages == ["xa", "xb"] and len(results) == len(rows)
    assert [row["lang_pred"] for row in results if row["doc_id"] in (0, 1, None)] == [
        "xa",
        "xb",
        "xa",
        "xa",
    ]
    for row in results:
        has_letters = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"] != "und") == has_letters
        assert 0.5 <= row["lang_score"] <= 1 if has_letters else row["lang_score"] == 0
    assert identify_languages(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "examples, wanted",
    [([("xb", "ba"), ("xa", "ba")], ("xa", 0.5)), ([], ("und", 0.0))],
)
def test_handles_tied_scores_and_empty_training_data(spark, examples, wanted):
    result_df = identify_languages(
        documents(spark, [(1, "ba")]),
        train_languages(make_labelled_df(spark, examples), PIECES),
    )
    assert collect_tuples(result_df.select("lang_pred", "lang_score")) == [wanted]


def test_unknown_language_has_low_evidence_and_word_penalty_is_capped(spark):
    examples = [
        (lang, " ".join(random_words(seed, 500, syllables)))
        for lang, syllables in SYLLABLES.items()
        for seed in range(5)
    ]
    model = train_languages(
        make_labelled_df(spark, [*examples, ("xb", "qwq " * 50)]), PIECES
    )
    known_text = " ".join(random_words("new", 20, SYLLABLES["xb"]))
    unknown_text = " ".join(random_words("new", 20, "жа ту мо ры"))
    result_df = identify_languages(
        documents(
            spark,
            enumerate([known_text, f"{known_text} {'zy' * 100}", unknown_text, None]),
        ),
        model,
    )
    known_evidence, outlier_evidence, unknown_evidence, null_evidence = (
        row["lang_evidence"] for row in collect_dicts(result_df.orderBy("doc_id"))
    )

    assert known_evidence > 20 and outlier_evidence == pytest.approx(
        known_evidence + np.log(0.1), abs=0.01
    )
    assert (
        unknown_evidence == pytest.approx(20 * np.log(0.1), abs=0.01)
        and null_evidence == 0
    )


def test_sample_size_is_capped_per_label(spark):
    df = spark.range(3000).select(
        (F.col("id") < 20).alias("label"), F.lpad("id", 10, "0").alias("text")
    )
    sampled_df = sampling.sample_per_label(df, "text", sampling.label_counts(df), 100)
    counts = sampling.label_counts(sampled_df)
    assert counts[True] == 20 and 70 <= counts[False] <= 100
    assert sampling.label_counts(sampling.limit_bytes_per_label(sampled_df, 300)) == {
        True: 20,
        False: 30,
    }


def test_job_is_accurate_on_held_out_documents(spark, sample_dir, sample):
    labels = {row["doc_id"]: row["lang"] for row in sample("documents")}
    predictions = [
        row
        for row in collect_dicts(jobs.document_languages(spark, sample_dir))
        if row["held_out"]
    ]
    assert {row["doc_id"] for row in predictions} == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert sum(
        row["lang_pred"] == labels[row["doc_id"]] for row in predictions
    ) >= 0.95 * len(predictions)
