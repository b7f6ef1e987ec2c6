"""Pack documents into training sequences so that related documents share a context window.

Based on Staniszewski et al., "Structured Packing in LLM Training Improves Long Context Utilization" (2023).
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.bm25 import InvertedIndex, CorpusStatistics, count_terms
from tillwatch.llm.encoding import Encoder
from tillwatch.llm.tasks import (
    annotate,
    arrow_layout,
    binary_array,
    block_ranges,
    sizes_to_bounds,
    flat_bytes,
    record_batch,
    run_starts,
)
from tillwatch.sources.scratch import materialize_with_metrics

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
# Extra tokens counted per document when sizing shards, to bound the number of tiny documents in a shard.
_DOCUMENT_OVERHEAD = 256


def pack_related(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 1024,
    end_id: int = 0,
    shard_tokens: int = 2 << 20,
) -> DataFrame:
    """Split documents into pieces that fill sequences of ``window`` tokens, and return one row per piece.

    Each document is encoded with a byte-level BPE tokenizer file and terminated with ``end_id``. A piece has
    ``doc_id``, ``start`` and ``length`` within its document's ``doc_tokens`` tokens, ``sequence_id``, ``offset``
    within that sequence, and its token ``ids`` as little-endian 32-bit integers.

    Documents are range-partitioned by their highest-weighted term into shards of about ``shard_tokens``. This
    co-locates related documents, while a heavily skewed term is spread over many shards. Within a shard, the first
    document of a window is its seed. The shard's BM25 index ranks the unused documents against all of the seed's
    distinct terms, and the top matches fill the window. The document that overflows is split and seeds the next
    window, so only a shard's last sequence needs padding. The result is independent of input partitioning.

    A null or empty text encodes to just ``end_id``, and a long text spans as many sequences as it needs. Ties go to
    the smaller ``doc_id``. Every row is packed, including duplicates and rows with a null id. Other columns are
    ignored, and empty input returns no rows.
    """
    encoder = Encoder(tokenizer_path, end_id)
    id_type = encoder.id_type
    vocabulary_size = encoder.vocabulary_size
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    encoded, metrics = materialize_with_metrics(
        annotate(texts, "ids binary", lambda block: [encoder.encode(block)]).drop(
            "text"
        ),
        documents=F.count("*"),
        mean_length=F.avg(F.octet_length("ids") / id_type.itemsize),
    )
    doc_frequencies = _sum_by_term(
        encoded, vocabulary_size, partial(_distinct_document_terms, id_type)
    )
    statistics = CorpusStatistics(
        metrics["documents"], metrics["mean_length"], doc_frequencies
    )
    term_bounds = sizes_to_bounds(
        _sum_by_term(
            encoded, vocabulary_size, partial(_top_shared_terms, id_type, statistics)
        )
    )

    def assign_shards(block: pa.Array, doc_hashes: pa.Array) -> list[np.ndarray]:
        terms, _ = _top_shared_terms(id_type, statistics, block)
        return [
            (
                term_bounds[terms]
                + doc_hashes.to_numpy() % (term_bounds[terms + 1] - term_bounds[terms])
            )
            // shard_tokens
        ]

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
        token_ids, bounds = _unpack_token_ids(id_type, shard["ids"].combine_chunks())
        order = _order_by_similarity(
            InvertedIndex(statistics, token_ids, bounds),
            np.diff(bounds).tolist(),
            window,
        )
        return pa.table(
            record_batch(
                schema, _split_into_sequences(id_type, shard.take(order), window)
            )
        )

    schema = arrow_layout(_PIECE_SCHEMA)
    sharded = annotate(
        encoded, "shard long", assign_shards, F.col("ids"), F.xxhash64("doc_id", "ids")
    )
    return sharded.groupBy("shard").applyInArrow(pack_shard, _PIECE_SCHEMA)


def _sum_by_term(
    encoded: DataFrame, vocabulary_size: int, measure: Callable[[pa.Array], tuple]
) -> np.ndarray:
    """Sum ``measure`` by term over all documents. Each task's output and the result have at most one row per term."""
    schema = arrow_layout("term long, total long")

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(vocabulary_size, np.int64)
        for batch in batches:
            for block_range in block_ranges(batch["ids"]):
                totals += np.bincount(
                    *measure(batch["ids"].slice(*block_range)), vocabulary_size
                ).astype(np.int64)
        yield record_batch(schema, [np.flatnonzero(totals), totals[totals > 0]])

    partial_totals = encoded.select("ids").mapInArrow(
        sum_partition, "term long, total long"
    )
    term_totals = (
        partial_totals.groupBy("term").agg(F.sum("total").alias("total")).toArrow()
    )
    totals = np.zeros(vocabulary_size, np.int64)
    totals[term_totals["term"].to_numpy()] = term_totals["total"].to_numpy()
    return totals


def _distinct_document_terms(
    id_type: np.dtype, block: pa.Array
) -> tuple[np.ndarray, None]:
    return count_terms(*_unpack_token_ids(id_type, block)).terms, None


def _top_shared_terms(
    id_type: np.dtype, statistics: CorpusStatistics, block: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's highest-weighted term shared with another document, and its size including overhead."""
    token_ids, bounds = _unpack_token_ids(id_type, block)
    term_counts = count_terms(token_ids, bounds)
    weights = (
        statistics.weights(term_counts, np.diff(bounds))
        * (statistics.holders > 1)[term_counts.terms]
    )
    top_indices = np.flatnonzero(
        weights
        == np.maximum.reduceat(weights, run_starts(term_counts.documents))[
            term_counts.documents
        ]
    )
    return (
        term_counts.terms[
            top_indices[run_starts(term_counts.documents[top_indices])]
        ].astype(np.int64),
        np.diff(bounds) + _DOCUMENT_OVERHEAD,
    )


def _order_by_similarity(
    index: InvertedIndex, lengths: list[int], window: int
) -> list[int]:
    """Return the order in which to concatenate a shard's documents, chosen greedily by BM25 score."""
    used = np.zeros(len(lengths), bool)
    scores = np.zeros(len(lengths))
    order, window_offset = [], 0
    for _ in lengths:
        best_doc = int(scores.argmax())
        order.append(best_doc)
        used[best_doc] = True
        if window_offset == 0 or window_offset + lengths[best_doc] > window:
            scores = index.scores(best_doc)
        scores[used] = -1
        window_offset = (window_offset + lengths[best_doc]) % window
    return order


def _split_into_sequences(id_type: np.dtype, shard: pa.Table, window: int) -> list:
    """Split ordered documents at sequence boundaries and return the ``_PIECE_SCHEMA`` columns."""
    token_ids, doc_bounds = _unpack_token_ids(id_type, shard["ids"].combine_chunks())
    piece_bounds = np.union1d(doc_bounds, np.arange(0, len(token_ids), window))
    starts = piece_bounds[:-1]
    doc_indices = np.searchsorted(doc_bounds, starts, "right") - 1
    return [
        shard["doc_id"].combine_chunks().take(doc_indices),
        starts - doc_bounds[doc_indices],
        np.diff(piece_bounds),
        np.diff(doc_bounds)[doc_indices],
        (shard["shard"][0].as_py() << 32) + starts // window,
        starts % window,
        binary_array(token_ids.astype("<u4"), 4 * piece_bounds),
    ]


def _unpack_token_ids(
    id_type: np.dtype, block: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = flat_bytes(block)
    return data.view(id_type), bounds // id_type.itemsize
