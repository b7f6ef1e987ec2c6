"""Test that packing round-trips the tokenizer's output and that retrieval scores match the BM25 formula."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import collect_dicts, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, to_arrow_block, documents, random_words
from tillwatch.llm import bm25, jobs
from tillwatch.llm.encoding import Encoder
from tillwatch.llm.packing import pack_related
from tillwatch.llm.tasks import sizes_to_bounds
from tillwatch.llm.vocabularies import get_tokenizer_path

SPACES = " \n\t\r\x1c\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}"
CHARACTERS = "aZ9.,!$<|'àñÅ×漢🙂\N{COMBINING ACUTE ACCENT}"
FRAGMENTS = [*SPACES, *CHARACTERS, "'s", "'ll", " the", "\n\n", "  ", "<|endoftext|>"]
TOPICS = [
    "apple pear plum cherry",
    "iron copper zinc nickel",
    "violin piano guitar drum",
    "river lake ocean creek",
]


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(jobs.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module")
def encoder(path):
    return Encoder(path, 0)


def group_contiguous_pieces(
    pieces: list[dict], key_col: str, start_col: str
) -> dict[int, list[dict]]:
    """Group pieces by document or sequence, sorted by ``start_col``, and assert that each group is contiguous."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[start_col]):
        groups[piece[key_col]].append(piece)
    for group in groups.values():
        assert [piece[start_col] for piece in group] == [
            0,
            *accumulate(piece["length"] for piece in group[:-1]),
        ]
    return groups


def count_sequence_lengths(pieces: list[dict]) -> Counter:
    return Counter(
        sum(piece["length"] for piece in group)
        for group in group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    encoded = encoder.encode(to_arrow_block(texts))
    assert [np.frombuffer(ids, encoder.id_type).tolist() for ids in encoded] == list(
        map(ids_of, texts)
    )


def test_encodes_plain_words_without_per_word_tokenizer_calls(path, ids_of):
    # Synthetic words of random letters. Some alphabets are small enough that identical pairs overlap.
    rng = np.random.default_rng(1)
    alphabets = "a", "ab", "etaoinshr", "etaoinshrdluTHEéñßž"
    words = [
        " " + "".join(rng.choice(list(letters), 1 + n % 15))
        for letters in alphabets
        for n in range(1500)
    ]
    texts = [
        "".join(words),
        "",
        "".join(" " + "the" * 10 + "n" * extra for extra in range(4)),
    ]
    encoder = Encoder(path, 0)
    encoder._tokenizer = Mock(wraps=encoder._tokenizer)

    encoded = encoder.encode(to_arrow_block(texts))
    assert [np.frombuffer(ids, encoder.id_type).tolist() for ids in encoded] == list(
        map(ids_of, texts)
    )
    assert len(encoder._tokenizer.mock_calls) == 2


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        Encoder(get_tokenizer_path("word_bpe_49k.json"), 0)


def test_index_scores_match_bm25_formula():
    texts = [[1, 2, 2, 3], [2, 2, 2, 4, 5, 6], [3, 1], [7]]
    doc_freqs = np.array([sum(term in text for text in texts) for term in range(8)])
    ids = np.concatenate(texts).astype(np.uint16)
    bounds = sizes_to_bounds(list(map(len, texts)))
    index = bm25.InvertedIndex(bm25.CorpusStatistics(4, 13 / 4, doc_freqs), ids, bounds)

    def compute_bm25_weight(term: int, text: list[int]) -> float:
        idf = math.log(1 + (4 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
        tf = text.count(term)
        return idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(text) / (13 / 4)))

    assert index.scores(0) == pytest.approx(
        [sum(compute_bm25_weight(term, text) for term in (1, 2, 3)) for text in texts]
    )


@pytest.mark.parametrize("table_documents", [0, 1000])
def test_long_query_scores_include_all_rare_and_frequent_terms(table_documents):
    rng = np.random.default_rng(1)
    texts = [rng.zipf(1.2, 200 + i) % 3000 for i in range(60)] * 2
    ids = np.concatenate(texts).astype(np.uint16)
    bounds = sizes_to_bounds(list(map(len, texts)))
    term_counts = bm25.count_terms(ids, bounds)
    statistics = bm25.CorpusStatistics(
        len(texts), len(ids) / len(texts), np.bincount(term_counts.terms)
    )
    weights = statistics.weights(term_counts, np.diff(bounds))
    index = bm25.InvertedIndex(statistics, ids, bounds, table_documents)

    for query_index, text in enumerate(texts):
        scores = index.scores(query_index)
        assert scores == pytest.approx(
            np.bincount(
                term_counts.documents, weights * np.isin(term_counts.terms, text)
            )
        )
        assert scores[:60].tolist() == scores[60:].tolist()


def test_retrieves_neighbour_through_lowest_weight_terms_of_long_query(spark, path):
    unique_terms = " ".join(map(str, range(100, 160)))
    rows = [
        (0, f" {unique_terms} {TOPICS[0]}"),
        (1, f" {TOPICS[1]}"),
        (2, f" {TOPICS[0]} {TOPICS[2]}"),
    ]
    assert collect_tuples(
        pack_related(documents(spark, rows), path).orderBy("offset").select("doc_id")
    ) == [(0,), (2,), (1,)]


def test_fills_each_sequence_with_related_documents(spark, path):
    rng = np.random.default_rng(1)
    rows = [
        (doc_id, " " + " ".join(rng.choice(TOPICS[doc_id % 4].split(), 7)))
        for doc_id in range(32)
    ]
    sequences = group_contiguous_pieces(
        collect_dicts(pack_related(documents(spark, rows), path, window=32)),
        "sequence_id",
        "offset",
    )
    assert [
        len({piece["doc_id"] % 4 for piece in pieces}) for pieces in sequences.values()
    ] == [1] * 8


def test_edge_case_rows_and_duplicates_round_trip_regardless_of_partitioning(
    spark, path, ids_of
):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *["one text again"] * 60,
                *(" ".join(random_words(n, n)) for n in range(90)),
            ],
            -3,
        )
    )
    docs = documents(spark, rows, "ids", "shard", "start")
    packed_df = pack_related(docs, path, window=64, shard_tokens=8000)
    pieces = collect_dicts(packed_df)

    restored = {
        doc_id: np.frombuffer(b"".join(piece["ids"] for piece in group), "<u4").tolist()
        for doc_id, group in group_contiguous_pieces(pieces, "doc_id", "start").items()
    }
    assert restored == {doc_id: ids_of(text) for doc_id, text in rows}
    shards = {piece["sequence_id"] >> 32 for piece in pieces}
    assert max(count_sequence_lengths(pieces)) == 64 and count_sequence_lengths(
        pieces
    ).total() - count_sequence_lengths(pieces)[64] <= len(shards)
    assert (
        len(
            {
                piece["sequence_id"] >> 32
                for piece in pieces
                if piece["doc_id"] in range(4, 64)
            }
        )
        > 1
    )
    repacked_df = pack_related(docs.repartition(3), path, window=64, shard_tokens=8000)
    assert sorted(collect_tuples(repacked_df)) == sorted(collect_tuples(packed_df))


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, path):
    packed_df = pack_related(documents(spark, [(1, "a"), (1, "a"), (None, "a")]), path)
    pieces = collect_tuples(
        packed_df.select("doc_id", "offset", "length").orderBy("offset")
    )
    assert pieces == [(1, 0, 2), (1, 2, 2), (None, 4, 2)]
    assert pack_related(documents(spark, []), path).isEmpty()


def test_job_packs_all_tokens_in_sample_data(spark, sample_dir, sample, ids_of):
    tokens_by_doc = {
        row["doc_id"]: np.array(ids_of(row["text"]), "<u4")
        for row in sample("documents")
    }
    pieces = collect_dicts(jobs.packed_sequences(spark, sample_dir))

    lengths = {
        doc_id: sum(piece["length"] for piece in group)
        for doc_id, group in group_contiguous_pieces(pieces, "doc_id", "start").items()
    }
    assert lengths == {doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()}
    for piece in pieces:
        assert piece["doc_tokens"] == lengths[piece["doc_id"]]
        assert piece["ids_crc32"] == zlib.crc32(
            tokens_by_doc[piece["doc_id"]][piece["start"] :][: piece["length"]]
        )
    assert count_sequence_lengths(pieces).total() == math.ceil(
        sum(lengths.values()) / 1024
    )
