"""Detect and remove benchmark passages by streaming each document through a suffix automaton of benchmark items."""

import math
import re
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.spans import merge_spans, split_around_spans
from tillwatch.llm.suffix_automaton import SuffixAutomaton
from tillwatch.llm.tasks import annotate, text_as_utf8
from tillwatch.llm.words import LOWER_ALPHANUMERICS
from tillwatch.sources.scratch import materialize

_HITS_SCHEMA = (
    "hit_spans array<array<long>>, item_ids array<string>, longest_match long"
)
_OUTPUT_SCHEMA = f"n_words long, n_hit long, {_HITS_SCHEMA}, clean_text string"
_ROW = "_tillwatch_row"
_EARLIER = "_tillwatch_earlier"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_percent: float = 5,
    shard_bytes: int = 1 << 20,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with the benchmark items (``item_id``, ``text``).

    Words are runs of digits, letters and non-ASCII characters, with A to Z lower-cased. An n-gram is ``window``
    consecutive words of an item, or the whole item if it is shorter. A word inside a matching n-gram is a hit.

    Adds these columns, replacing any with the same name:

    * ``n_words``, ``n_hit``: the number of words and of hits.
    * ``hit_spans``: the maximal runs of hits, as [start, end) word indices.
    * ``item_ids``: the ids of the items with a matching n-gram, as sorted strings.
    * ``longest_match``: the length of the longest word sequence shared with one item, or 0 if below ``window``.
    * ``clean_text``: the text with each span replaced by a newline; unchanged if there are no hits.
    * ``contaminated``: whether there are hits and they make up at least ``max_percent`` of the words.

    Null or empty texts have no words, and such items have no n-grams. Items are deduplicated; an item with a null id
    still matches but is not listed. Duplicate documents each keep their row. An empty benchmark produces no hits.

    Each automaton holds at most ``shard_bytes`` of item text, or one longer item, and uses over a hundred times that
    in memory. A benchmark within that size needs one scan and no shuffle. A larger one is split into shards with
    one scan each, and the hits from earlier shards are joined to the documents before the final scan.
    """
    row_key = F.struct(F.col("doc_id"), F.xxhash64("text").alias("check"))
    *prior_shards, last_shard = _shard_benchmark(benchmark, shard_bytes)
    prior_hits = F.lit(None).cast(f"array<struct<{_HITS_SCHEMA}>>")
    if prior_shards:
        hit = F.struct("hit_spans", "item_ids", "longest_match").alias("hit")
        scans = (
            _scan(docs.select(row_key.alias(_ROW), "text"), shard, window, prior_hits)
            for shard in prior_shards
        )
        hits = reduce(
            DataFrame.union,
            (materialize(scan.filter("n_hit > 0").select(_ROW, hit)) for scan in scans),
        )
        hits_by_row = hits.groupBy(_ROW).agg(F.collect_set("hit").alias(_EARLIER))
        docs, prior_hits = docs.withColumn(_ROW, row_key).join(
            hits_by_row, _ROW, "left"
        ), F.col(_EARLIER)

    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= max_percent * F.col("n_words")
    )
    annotated = _scan(docs, last_shard, window, prior_hits).drop(_ROW, _EARLIER)
    return annotated.withColumns(
        {
            "clean_text": F.coalesce("clean_text", "text"),
            "contaminated": is_contaminated,
        }
    )


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> Iterator[DataFrame]:
    """Deduplicate and hash-partition the items into shards. Only a single-item shard may exceed ``shard_bytes``."""
    items = benchmark.select(
        F.col("item_id").cast("string"), text_as_utf8().alias("text")
    ).distinct()
    total_bytes = F.sum(
        F.octet_length("text") + F.coalesce(F.octet_length("item_id"), F.lit(0))
    )
    num_shards = 1
    while True:
        shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
        shard_sizes = items.groupBy(shard_id).agg(
            total_bytes.alias("size"), F.count("*").alias("items")
        )
        largest_size = (
            shard_sizes.filter("items > 1").agg(F.max("size")).first()[0] or 0
        )
        if largest_size <= shard_bytes:
            return (items.filter(shard_id == index) for index in range(num_shards))
        num_shards = math.ceil(1.1 * num_shards * largest_size / shard_bytes)


def _scan(docs: DataFrame, items: DataFrame, window: int, earlier: Column) -> DataFrame:
    item_words = (
        (item_id, bytes(text).translate(LOWER_ALPHANUMERICS).split())
        for item_id, text in items.collect()
    )
    return annotate(
        docs,
        _OUTPUT_SCHEMA,
        partial(_scan_block, SuffixAutomaton(item_words, window), window),
        text_as_utf8(),
        earlier,
    )


def _scan_block(
    automaton: SuffixAutomaton, window: int, texts: pa.Array, earlier: pa.Array
) -> list[tuple]:
    rows = []
    for text, prior_hits in zip(texts.to_pylist(), earlier.to_pylist()):
        normalized = text.translate(LOWER_ALPHANUMERICS)
        words = normalized.split()
        spans, item_ids, longest = automaton.scan(words)
        for hit in prior_hits or ():
            spans += hit["hit_spans"]
            item_ids.update(hit["item_ids"])
            longest = max(longest, hit["longest_match"])
        spans = merge_spans(spans)
        n_hit = sum(end - start for start, end in spans)
        clean_text = _remove_word_spans(text, normalized, spans) if spans else None
        rows.append(
            (
                len(words),
                n_hit,
                spans,
                sorted(item_ids - {None}),
                longest if longest >= window else 0,
                clean_text,
            )
        )
    return list(zip(*rows))


def _remove_word_spans(
    text: bytes, normalized: bytes, spans: list[tuple[int, int]]
) -> str:
    offsets = [word.span() for word in re.finditer(rb"[^ ]+", normalized)]
    return b"\n".join(
        split_around_spans(
            text, [(offsets[start][0], offsets[end - 1][1]) for start, end in spans]
        )
    ).decode()
