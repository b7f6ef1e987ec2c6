"""Exact substring deduplication: remove long passages repeated anywhere in a corpus, using a sharded run-length index.

A corpus does not fit in one index, and arbitrary sharding would miss repeats across shards, so the corpus is sharded
by content. The *anchor* of a window is its minimizer, the smallest hash of the n-grams inside it; identical windows
have the same anchor. A *piece* is a run of consecutive windows that share an anchor. All pieces with the same anchor
go into one :mod:`~tillwatch.llm.run_index`, whose matching statistics identify the repeated spans.

Window and n-gram lengths are in symbols of ``width`` bytes, which are either a text's bytes or its word hashes.
Pieces and their spans are always measured in bytes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.measures import sum_measure
from tillwatch.llm.run_index import MAX_SYMBOLS, find_long_repeats
from tillwatch.llm.spans import merge_spans, split_around_spans
from tillwatch.llm.tasks import (
    annotate,
    arrow_layout,
    binary_array,
    block_ranges,
    flat_bytes,
    eager_shuffle_cleanup,
    record_batch,
    run_starts,
)
from tillwatch.llm.words import NON_SPACES, split_words
from tillwatch.operators.skew import lookup, with_group_aggregates
from tillwatch.sources.scratch import materialize, materialize_with_metrics

# Texts have a composite key: (id, text hash) for a document, or (anchor, digest) for a piece.
_TEXT_KEY = ["id", "check"]
_CONTENT_KEY = ["anchor", "digest"]
_PIECE_SCHEMA = "id long, check long, copies int, start int, size int, anchor long, digest long, periodic boolean"
_SPANS_SCHEMA = "anchor long, digest long, spans array<array<int>>"
_OUTPUT_SCHEMA = (
    "n_bytes long, n_removed long, removed_spans array<array<long>>, kept_bytes binary"
)
_ID = "_tillwatch_id"
_CHECK = "_tillwatch_check"
_SPANS = "_tillwatch_spans"
_WORD_OUTPUT_SCHEMA = f"{_ID} long, {_CHECK} long, n_repeated_words long, repeated_word_spans array<array<long>>"

_WORD_BYTES = 4
_WINDOWS_PER_PIECE = 2048
_WINDOWS_PER_STEP = 64 * _WINDOWS_PER_PIECE
# Small groups are batched into an index of about this size, so that sorting fits in the CPU cache.
_INDEX_BYTES = 30_000
_HASH_BASE = 0x9E3779B97F4A7C15


def remove_repeats(
    docs: DataFrame,
    min_length: int = 400,
    max_index_bytes: int = 1 << 20,
    min_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also occurs at another position.

    Texts are compared as UTF-8 bytes. Occurrences may be in the same document and may overlap, but never cross a
    document boundary. All occurrences are removed. Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal spans,
    as [start, end) offsets) and ``kept_bytes``, replacing any existing columns with those names. ``kept_bytes`` is
    binary because a span boundary may fall inside a multi-byte character.

    A passage of many short words can be shorter than ``min_length``. If ``min_words`` is set, a second pass applies
    the same rule to runs of that many words, and adds ``n_repeated_words`` and ``repeated_word_spans`` (word offsets)
    without removing anything. Words are split on ASCII whitespace, are case-sensitive and are compared by 32-bit hash.

    A null text is treated as empty. Duplicate rows count as repeats of each other, even if ``doc_id`` is duplicated
    or null, and each gets an output row. Empty input returns no rows.

    No index exceeds ``max_index_bytes``, however often a passage occurs; the limit does not affect the result.
    """
    _validate_index_size(1, min_length, max_index_bytes)
    if min_words is not None:
        _validate_index_size(_WORD_BYTES, min_words, max_index_bytes)
    text_bytes = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    keyed_docs = docs.withColumns(
        {
            _ID: F.coalesce("doc_id", F.lit(0)).cast("long"),
            _CHECK: F.hash("text").cast("long"),
        }
    )
    texts = keyed_docs.select(_ID, _CHECK, F.lit(1), text_bytes).toDF(
        *_TEXT_KEY, "copies", "data"
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        spans = _repeated_spans(
            texts, 1, min_length, max(1, min_length // 4), max_index_bytes
        )
    annotated = keyed_docs.join(spans.toDF(_ID, _CHECK, _SPANS), [_ID, _CHECK], "left")
    if min_words is not None:
        annotated = _with_repeated_words(annotated, texts, min_words, max_index_bytes)
    deduplicated = annotate(
        annotated, _OUTPUT_SCHEMA, _remove_block_spans, text_bytes, F.col(_SPANS)
    ).drop(_ID, _CHECK, _SPANS)
    return deduplicated.withColumn("kept_bytes", F.coalesce("kept_bytes", text_bytes))


def _validate_index_size(width: int, window: int, max_index_bytes: int) -> None:
    if not 2 < 2 * (window * width + 1) <= max_index_bytes <= MAX_SYMBOLS:
        raise ValueError(
            f"max_index_bytes must hold two windows, and be at most {MAX_SYMBOLS}"
        )


def _with_repeated_words(
    keyed_docs: DataFrame, texts: DataFrame, window: int, max_index_bytes: int
) -> DataFrame:
    """Add the count and spans of each document's words that are covered by repeated word windows."""
    with eager_shuffle_cleanup(keyed_docs.sparkSession):
        word_hashes = annotate(texts, "data binary", _hash_words, F.col("data"))
        spans = _repeated_spans(
            materialize(word_hashes),
            _WORD_BYTES,
            window,
            max(1, window // 4),
            max_index_bytes,
        )
    word_repeats = spans.mapInArrow(
        partial(_count_repeated_words, arrow_layout(_WORD_OUTPUT_SCHEMA)),
        _WORD_OUTPUT_SCHEMA,
    )
    defaults = {"n_repeated_words": F.lit(0), "repeated_word_spans": F.array()}
    annotated = keyed_docs.drop(*defaults).join(word_repeats, [_ID, _CHECK], "left")
    return annotated.withColumns(
        {name: F.coalesce(name, default) for name, default in defaults.items()}
    )


def _repeated_spans(
    texts: DataFrame, width: int, window: int, gram: int, max_index_bytes: int
) -> DataFrame:
    """Return the ``spans`` covered by repeated windows for each text with repeats. A text counts ``copies`` times."""
    position_key = [*_TEXT_KEY, "start"]
    pieces = materialize(
        texts.mapInArrow(
            partial(
                _split_into_pieces, arrow_layout(_PIECE_SCHEMA), width, window, gram
            ),
            _PIECE_SCHEMA,
        )
    )
    occurrences = F.sum(F.col("copies") + F.col("periodic").cast("int")).alias(
        "occurrences"
    )
    repeated_anchors = (
        pieces.groupBy("anchor")
        .agg(occurrences)
        .filter("occurrences > 1")
        .select("anchor")
    )
    candidates = materialize(
        lookup(
            pieces.drop("periodic"), repeated_anchors, ["anchor"], position_key, "inner"
        )
    )

    # Cap copies at two: they already match each other in full, so indexing a third adds no information.
    copies = F.least(F.sum("copies"), F.lit(2)).cast("int").alias("copies")
    unique_pieces = candidates.groupBy(*_CONTENT_KEY).agg(
        F.min(F.struct(*position_key, "size")).alias("first"), copies
    )
    unique_pieces = materialize(
        unique_pieces.select(*_CONTENT_KEY, "copies", "first.*")
    )
    sized_pieces = with_group_aggregates(
        unique_pieces,
        ["anchor"],
        ["digest"],
        load=sum_measure((F.col("size") + 1) * F.col("copies")),
    )
    is_oversized = F.col("load") > max_index_bytes if gram < window else F.lit(False)
    piece_data, metrics = materialize_with_metrics(
        _with_piece_data(sized_pieces, texts), crowded=F.count_if(is_oversized)
    )

    piece_spans = (
        piece_data.filter(~is_oversized)
        .select(*_CONTENT_KEY, "copies", "data")
        .repartition("anchor")
        .sortWithinPartitions(*_CONTENT_KEY)
        .mapInArrow(
            partial(_find_piece_repeats, arrow_layout(_SPANS_SCHEMA), width, window),
            _SPANS_SCHEMA,
        )
    )
    if metrics["crowded"]:
        # Re-shard skewed anchors (a phrase in too many different contexts) with longer n-grams, which include more
        # context. In the worst case, recursion ends when the n-gram is the whole window and each anchor has one piece.
        oversized_pieces = (
            piece_data.filter(is_oversized)
            .select(*_CONTENT_KEY, "copies", "data")
            .toDF(*texts.columns)
        )
        longer_gram = window - (window - gram) // 3
        piece_spans = piece_spans.union(
            _repeated_spans(
                oversized_pieces, width, window, longer_gram, max_index_bytes
            )
        )

    absolute_spans = F.transform(
        "spans",
        lambda span: F.array(span[0] + F.col("start"), span[1] + F.col("start")),
    )
    matched_pieces = lookup(
        candidates, materialize(piece_spans), _CONTENT_KEY, position_key, "inner"
    )
    return materialize(
        matched_pieces.groupBy(*_TEXT_KEY).agg(
            F.flatten(F.collect_set(absolute_spans)).alias("spans")
        )
    )


def _with_piece_data(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each piece's bytes as ``data``. Each text is joined once, regardless of how many pieces it has."""

    def slice_pieces(data: Column) -> Column:
        return F.transform(
            "pieces",
            lambda piece: piece.withField(
                "data", data.substr(piece.start + 1, piece.size)
            ),
        )

    pieces_by_text = pieces.groupBy(*_TEXT_KEY).agg(
        F.collect_list(F.struct(*pieces.drop(*_TEXT_KEY).columns)).alias("pieces")
    )
    # Pass the text as a lambda argument so that it is copied out of its row once instead of once per piece.
    return (
        texts.join(pieces_by_text, _TEXT_KEY)
        .select(F.inline(F.transform(F.array("data"), slice_pieces)[0]))
        .drop("start", "size")
    )


def _split_into_pieces(
    layout: pa.Schema,
    width: int,
    window: int,
    gram: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator:
    chunk_length = _WINDOWS_PER_STEP + window - 1
    powers, inverses = _hash_weights(chunk_length)
    for batch in batches:
        for block in (
            batch.slice(*block_range) for block_range in block_ranges(batch["data"])
        ):
            rows = []
            for *key, data in zip(*(column.to_pylist() for column in block.columns)):
                for offset in range(
                    0, len(data) - window * width + 1, _WINDOWS_PER_STEP * width
                ):
                    chunk = data[offset : offset + chunk_length * width]
                    hashes = _rolling_hashes(
                        np.frombuffer(chunk, f"<u{width}"), gram, powers, inverses
                    )
                    for start, end, anchor, is_periodic in _stretches(
                        hashes, window - gram + 1
                    ):
                        piece = chunk[start * width : (end + window - 1) * width]
                        digest = xxhash.xxh3_64_intdigest(piece) - 2**63
                        rows.append(
                            (
                                *key,
                                offset + start * width,
                                len(piece),
                                anchor,
                                digest,
                                is_periodic,
                            )
                        )
            if rows:
                yield record_batch(layout, list(zip(*rows)))


def _hash_weights(count: int) -> list[np.ndarray]:
    """Return the first ``count`` powers of the hash base and their inverses, modulo 2**64."""
    return [
        np.full(count, base, np.uint64).cumprod()
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    ]


def _rolling_hashes(
    symbols: np.ndarray, length: int, powers: np.ndarray, inverses: np.ndarray
) -> np.ndarray:
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers[: len(symbols)], out=prefix_sums[1:])
    return (
        (prefix_sums[length:] - prefix_sums[:-length])
        * inverses[: len(prefix_sums) - length]
    ).view(np.int64)


def _stretches(
    hashes: np.ndarray, grams_per_window: int
) -> Iterator[tuple[int, int, int, bool]]:
    """Return the start, end and anchor of each run of windows sharing an anchor, and whether it can match itself.

    Two windows in a run can be equal only if one occurrence of the anchor leaves the window while another remains.
    """
    anchors, covered = hashes, 1
    while covered < grams_per_window:
        shift = min(covered, grams_per_window - covered)
        anchors = np.minimum(anchors[:-shift], anchors[shift:])
        covered += shift
    is_boundary = np.zeros(len(anchors) + 1, bool)
    is_boundary[run_starts(anchors)] = is_boundary[::_WINDOWS_PER_PIECE] = is_boundary[
        -1
    ] = True
    bounds = np.flatnonzero(is_boundary)
    starts = bounds[:-1]
    is_periodic = np.logical_or.reduceat(
        (hashes[: len(anchors)] == anchors) & ~is_boundary[1:], starts
    )
    return zip(
        starts.tolist(),
        bounds[1:].tolist(),
        anchors[starts].tolist(),
        is_periodic.tolist(),
    )


def _find_piece_repeats(
    layout: pa.Schema, width: int, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    for pieces in filter(
        None,
        (
            _filter_repeat_candidates(piece_batch, width, window)
            for piece_batch in _batch_pieces_by_anchor(batches)
        ),
    ):
        texts = [data for *_, data in pieces] + [
            data for *_, copies, data in pieces if copies > 1
        ]
        rows = [
            (*piece[:2], spans)
            for piece, spans in zip(pieces, find_long_repeats(texts, window, width))
            if spans
        ]
        if rows:
            yield record_batch(layout, list(zip(*rows)))


def _filter_repeat_candidates(
    pieces: list[tuple], width: int, window: int
) -> list[tuple]:
    """Keep pieces that have a duplicate or a repeated window hash. The rest cannot match, so are not indexed."""
    symbols = np.frombuffer(b"".join(data for *_, data in pieces), f"<u{width}")
    hashes = _rolling_hashes(symbols, window, *_hash_weights(len(symbols)))
    piece_indices = np.repeat(
        np.arange(len(pieces)), [len(data) // width for *_, data in pieces]
    )
    start_pieces = piece_indices[: len(hashes)]
    end_pieces = piece_indices[window - 1 :]
    # The low bits of each key store the index of the window's piece.
    piece_mask = (1 << len(pieces).bit_length()) - 1
    keys = np.sort((hashes & ~piece_mask | start_pieces)[start_pieces == end_pieces])
    duplicate_indices = np.flatnonzero(
        (keys[1:] | piece_mask) == (keys[:-1] | piece_mask)
    )
    matched = set(
        (
            keys[np.append(duplicate_indices, duplicate_indices + 1)] & piece_mask
        ).tolist()
    )
    return [
        pieces[i]
        for i, (*_, copies, _) in enumerate(pieces)
        if copies > 1 or i in matched
    ]


def _batch_pieces_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Group sorted pieces into one batch per index, keeping pieces with the same anchor together."""
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    piece_batch, batch_bytes = [], 0
    for _, anchor_rows in groupby(rows, lambda row: row[0]):
        group = [row for row, _ in groupby(anchor_rows)]
        group_bytes = sum(copies * (len(data) + 1) for *_, copies, data in group)
        if piece_batch and batch_bytes + group_bytes > _INDEX_BYTES:
            yield piece_batch
            piece_batch, batch_bytes = [], 0
        piece_batch += group
        batch_bytes += group_bytes
    if piece_batch:
        yield piece_batch


def _hash_words(texts: pa.Array) -> list[pa.Array]:
    words, bounds = split_words(texts, NON_SPACES)
    encoded = words.dictionary_encode()
    unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, unique_words), f"<u{_WORD_BYTES}")
    return [binary_array(hashes[encoded.indices.to_numpy()], bounds * _WORD_BYTES)]


def _count_repeated_words(
    layout: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for *key, byte_spans in zip(*(column.to_pylist() for column in batch.columns)):
            word_spans = [
                (start // _WORD_BYTES, end // _WORD_BYTES)
                for start, end in merge_spans(byte_spans)
            ]
            rows.append(
                (*key, sum(end - start for start, end in word_spans), word_spans)
            )
        if rows:
            yield record_batch(layout, list(zip(*rows)))


def _remove_block_spans(texts: pa.Array, marks: pa.Array) -> list[tuple]:
    rows = []
    for text, raw_spans in zip(texts.to_pylist(), marks.to_pylist()):
        spans = merge_spans(raw_spans or ())
        kept_bytes = b"".join(split_around_spans(text, spans)) if spans else None
        rows.append(
            (len(text), sum(end - start for start, end in spans), spans, kept_bytes)
        )
    return list(zip(*rows))
