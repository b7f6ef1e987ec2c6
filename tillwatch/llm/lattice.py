"""Subword segmentation lattices and the forward-backward algorithm (Kudo, "Subword Regularization", 2018)."""

from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa

from tillwatch.llm.tasks import binary_array, sizes_to_bounds, flat_bytes

# Words are chunked at this size to bound the steps and memory per pass. No piece crosses a chunk boundary.
MAX_CHUNK_BYTES = 255


class PieceTrie:
    """A vocabulary trie with vectorised traversal. All single bytes are added to the vocabulary."""

    def __init__(self, pieces: Iterable[bytes]):
        self.pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))} - {b""})
        node_ids = {b"": 0}
        for piece in self.pieces:
            for length in range(1, len(piece) + 1):
                node_ids.setdefault(piece[:length], len(node_ids))
        self._edges = pd.Index(
            [node_ids[prefix[:-1]] << 8 | prefix[-1] for prefix in node_ids if prefix]
        )
        self.piece_at = np.full(len(node_ids), -1)
        self.piece_at[[node_ids[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    def follow(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each node's child for the corresponding byte, or the root (0) if there is none."""
        return self._edges.get_indexer(nodes << 8 | next_bytes) + 1


def split_into_chunks(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-empty words every ``MAX_CHUNK_BYTES`` bytes and return the chunks and each word's chunk bounds."""
    data, bounds = flat_bytes(words)
    chunk_counts = -(-np.diff(bounds) // MAX_CHUNK_BYTES)
    chunk_bounds = sizes_to_bounds(chunk_counts)
    starts = np.repeat(
        bounds[:-1] - MAX_CHUNK_BYTES * chunk_bounds[:-1], chunk_counts
    ) + MAX_CHUNK_BYTES * np.arange(chunk_bounds[-1])
    return binary_array(data, np.append(starts, len(data))), chunk_bounds


class Lattice:
    """A lattice over words of 1 to ``MAX_CHUNK_BYTES`` bytes. Each piece match is an arc between byte boundaries."""

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, bounds = flat_bytes(words)
        positions = np.arange(len(data))
        word_indices = np.repeat(np.arange(len(words)), np.diff(bounds))
        offsets = (positions - bounds[word_indices]).astype(np.uint8)
        remaining_bytes = bounds[word_indices + 1] - positions

        arcs = []
        nodes = np.zeros(len(data), np.int64)
        length = 0
        while len(positions):
            nodes = trie.follow(nodes, data[positions + length])
            length += 1
            piece_ids = trie.piece_at[nodes]
            matched = np.flatnonzero(piece_ids >= 0)
            arcs.append(
                (
                    positions[matched],
                    np.full(len(matched), length, np.uint8),
                    piece_ids[matched],
                )
            )
            active = np.flatnonzero((nodes > 0) & (remaining_bytes[positions] > length))
            positions = positions[active]
            nodes = nodes[active]
        arc_starts, arc_lengths, self._pieces = map(np.concatenate, zip(*arcs))

        # A word of n bytes has n + 1 boundaries, so shift each byte position by its word index.
        self._words = word_indices[arc_starts]
        self._tails = arc_starts + self._words
        self._heads = self._tails + arc_lengths
        self._tail_offsets = offsets[arc_starts]
        self._head_offsets = offsets[arc_starts] + arc_lengths
        self._firsts = bounds[:-1] + np.arange(len(words))
        self._lasts = bounds[1:] + np.arange(len(words))

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's marginal log-likelihood over all segmentations, per column of ``log_probabilities``."""
        return self._forward(log_probabilities)[self._lasts]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting each segmentation by its posterior probability."""
        forward = self._forward(log_probabilities)
        arc_groups = _group_by_offset(self._head_offsets)[::-1]
        backward = self._sweep(
            log_probabilities, self._lasts, self._heads, self._tails, arc_groups
        )
        arc_scores = (
            forward[self._tails]
            + log_probabilities[self._pieces]
            + backward[self._heads]
        )
        arc_posteriors = np.exp(arc_scores - forward[self._lasts][self._words])
        return np.bincount(
            self._pieces,
            arc_posteriors * word_counts[self._words],
            len(log_probabilities),
        )

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        return self._sweep(
            log_probabilities,
            self._firsts,
            self._tails,
            self._heads,
            _group_by_offset(self._tail_offsets),
        )

    def _sweep(
        self, log_probabilities, start_nodes, sources, targets, arc_groups
    ) -> np.ndarray:
        """Log-sum path probabilities from ``start_nodes`` to each boundary. Arcs in a group must not share a target."""
        log_sums = np.full(
            (self._lasts[-1] + 1, *log_probabilities.shape[1:]),
            -np.inf,
            log_probabilities.dtype,
        )
        log_sums[start_nodes] = 0
        for arcs in arc_groups:
            target_nodes = targets[arcs]
            current = log_sums.take(target_nodes, axis=0)
            incoming = log_sums.take(sources[arcs], axis=0) + log_probabilities.take(
                self._pieces[arcs], axis=0
            )
            log_sums[target_nodes] = np.maximum(current, incoming) + np.log1p(
                np.exp(-np.abs(current - incoming))
            )
        return log_sums


def _group_by_offset(offsets: np.ndarray) -> list[np.ndarray]:
    return np.split(
        np.argsort(offsets, kind="stable"), np.cumsum(np.bincount(offsets))[:-1]
    )
