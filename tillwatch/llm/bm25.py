"""BM25 over token ids (Robertson and Zaragoza, 2009), with corpus-wide statistics and an index per shard."""

from typing import NamedTuple

import numpy as np

from tillwatch.llm.tasks import sizes_to_bounds, run_starts

K1, B = 1.2, 0.75

# Weights are quantized to multiples of this so that sums are exact and identical documents tie in any summation order.
_WEIGHT_STEP = 2.0**-30
# A term is frequent if its document frequency in a shard exceeds the shard's document count divided by this.
_FREQUENT_TERM_DIVISOR = 16


class TermFrequencies(NamedTuple):
    """Parallel arrays of distinct (document, term) pairs and their counts, sorted by document and term."""

    documents: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def count_terms(ids: np.ndarray, offsets: np.ndarray) -> TermFrequencies:
    """Compute per-document term frequencies from flat token ids and document boundary offsets."""
    id_bits = 8 * ids.itemsize
    doc_indices = np.arange(
        len(offsets) - 1, dtype=np.min_scalar_type(len(offsets) << id_bits)
    )
    keys = np.repeat(doc_indices << id_bits, np.diff(offsets))
    keys |= ids
    keys.sort()
    starts = run_starts(keys)
    unique_keys = keys[starts]
    return TermFrequencies(
        (unique_keys >> id_bits).astype(np.int64),
        unique_keys.astype(ids.dtype),
        np.diff(starts, append=len(keys)),
    )


class CorpusStatistics(NamedTuple):
    """Corpus-wide BM25 statistics. ``holders`` is the document frequency of each term."""

    documents: int
    mean_length: float
    holders: np.ndarray

    def weights(self, tf: TermFrequencies, doc_lengths: np.ndarray) -> np.ndarray:
        """Return the BM25 weight of each (document, term) pair."""
        idf = np.log1p((self.documents - self.holders + 0.5) / (self.holders + 0.5))
        length_norm = K1 * (1 - B + B * doc_lengths / self.mean_length)
        return (
            idf[tf.terms]
            * tf.counts
            * (K1 + 1)
            / (tf.counts + length_norm[tf.documents])
        )


class InvertedIndex:
    """Inverted index for one shard, with a posting list per rare term and a dense matrix row per frequent term.

    For up to ``max_precomputed_docs`` documents, one matrix product precomputes the frequent-term scores for all seed
    documents. That needs quadratic memory, so larger shards sum the rows per seed. The scores are the same either way.
    """

    def __init__(
        self,
        statistics: CorpusStatistics,
        ids: np.ndarray,
        offsets: np.ndarray,
        max_precomputed_docs: int = 2560,
    ):
        tf = count_terms(ids, offsets)
        self._size = len(offsets) - 1
        weights = (
            np.ceil(statistics.weights(tf, np.diff(offsets)) / _WEIGHT_STEP)
            * _WEIGHT_STEP
        )
        doc_freqs = np.bincount(tf.terms)
        is_frequent = doc_freqs * _FREQUENT_TERM_DIVISOR > self._size
        is_dense = is_frequent[tf.terms]

        self._rows = np.zeros((is_frequent.sum(), self._size))
        self._rows[
            (np.cumsum(is_frequent) - 1)[tf.terms[is_dense]], tf.documents[is_dense]
        ] = weights[is_dense]
        self._table = (
            np.sign(self._rows).T @ self._rows
            if self._size <= max_precomputed_docs
            else None
        )

        self._terms = tf.terms[~is_dense]
        doc_indices = tf.documents[~is_dense]
        weights = weights[~is_dense]
        self._document_bounds = sizes_to_bounds(
            np.bincount(doc_indices, minlength=self._size)
        )
        term_order = np.argsort(self._terms, kind="stable")
        self._posted_documents = doc_indices[term_order]
        self._posted_weights = weights[term_order]
        self._term_sizes = doc_freqs * ~is_frequent
        self._term_starts = sizes_to_bounds(self._term_sizes)

    def scores(self, seed_index: int) -> np.ndarray:
        """Score every document in the shard, using the seed document's distinct terms as the query."""
        query_terms = self._terms[
            slice(*self._document_bounds[seed_index : seed_index + 2])
        ]
        posting_counts = self._term_sizes[query_terms]
        postings = np.repeat(
            self._term_starts[query_terms] - sizes_to_bounds(posting_counts)[:-1],
            posting_counts,
        )
        postings += np.arange(len(postings))
        rare_term_scores = np.bincount(
            self._posted_documents[postings], self._posted_weights[postings], self._size
        )
        if self._table is None:
            return rare_term_scores + self._rows[self._rows[:, seed_index] > 0].sum(
                axis=0
            )
        return rare_term_scores + self._table[seed_index]
