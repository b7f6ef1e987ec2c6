"""Tests for block processing, word splitting and the word cache."""

import numpy as np
from pyspark.sql import functions as F

from tests.compare import collect_tuples
from tests.llm.corpus import to_arrow_block
from tillwatch.llm.tasks import annotate, block_ranges
from tillwatch.llm.words import LOWER_ALPHANUMERICS, WordCache, split_words


def test_block_ranges_cover_all_texts_without_splitting_any():
    texts = to_arrow_block(["skipped", "ab", "", "cdefgh", "i", "", ""])[1:]
    assert list(block_ranges(texts, 3)) == [(0, 3), (3, 3)]


def test_split_words_respects_text_boundaries():
    words, offsets = split_words(
        to_arrow_block(["skipped", "", "A,b", "c  É1 ", " "])[1:], LOWER_ALPHANUMERICS
    )
    assert words.to_pylist() == [b"a", b"b", b"c", "É1".encode()]
    assert offsets.tolist() == [0, 0, 2, 4, 4]


def test_word_cache_computes_each_word_once_until_full():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return np.array([len(word) for word in words.to_pylist()], int)

    cache = WordCache(compute_lengths, capacity=50)
    actual = [
        cache(to_arrow_block(words)).tolist()
        for words in (["a", "bb", "a"], ["bb", "c" * 60], ["a"])
    ]
    assert actual == [[1, 2, 1], [2, 60], [1]]
    assert cache_misses == [b"a", b"bb", b"c" * 60, b"a"]


def test_annotate_replaces_invalid_utf8_before_calling_python(spark):
    # The corrupted text is synthetic test data.
    docs_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    annotated_df = annotate(
        docs_df,
        "seen string",
        lambda texts: [[text.decode() for text in texts.to_pylist()]],
    )
    assert collect_tuples(annotated_df.select("seen")) == [("a�b",)]
