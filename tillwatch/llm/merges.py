"""Vectorised byte-level BPE merges for batches of short words."""

import numpy as np
import pandas as pd

from tillwatch.llm.tasks import sizes_to_bounds

_POSITION_BITS = 5
MAX_WORD_BYTES = 1 << _POSITION_BITS
_NO_MERGE = (1 << (31 - _POSITION_BITS)) - 1


class BpeMerges:
    """Merge rules from a tokenizer file's ``model`` section. ``byte_symbols`` maps bytes to vocabulary code points.

    The merges fully determine a word's token ids only when ``is_plain`` is true.
    """

    def __init__(self, model: dict, byte_symbols: np.ndarray):
        vocab = model["vocab"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model.get("merges", [])
        ]
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in pairs], np.int64
        )
        self._merged = np.array(
            [vocab.get(left + right, -1) for left, right in pairs], np.int32
        )
        self._byte_ids = np.array(
            [vocab.get(chr(symbol), -1) for symbol in byte_symbols], np.int32
        )
        options = map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        )
        self.is_plain = (
            bool(pairs)
            and not any(options)
            and self._pairs.is_unique
            and self._byte_ids.min() >= 0
        )
        if self.is_plain:
            self._byte_ranks = self._ranks(
                self._byte_ids.repeat(256), np.tile(self._byte_ids, 256)
            )

    def apply(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode words of at most ``MAX_WORD_BYTES`` and return the flattened token ids and each word's bounds.

        Words with the same token count form the columns of a matrix. In each iteration, a word merges its leftmost
        lowest-rank pair, or finishes if no merge applies. The matrix then shrinks by one row, and words whose byte
        length equals the new row count are added.
        """
        word_lengths = np.diff(bounds)
        output_ids = np.full(len(data), -1, np.int32)
        token_counts = np.zeros_like(word_lengths)
        max_length = int(word_lengths.max(initial=1))
        word_indices, ids, ranks = (
            word_lengths[:0],
            np.zeros((max_length, 0), np.int32),
            np.zeros((max_length - 1, 0), np.int32),
        )
        for length in range(max_length, 0, -1):
            new_indices = np.flatnonzero(word_lengths == length)
            rows = np.arange(length, dtype=np.int32)[:, None]
            word_bytes = data.take(bounds[new_indices] + rows).astype(np.intp)
            word_indices, ids = np.append(word_indices, new_indices), np.hstack(
                [ids, self._byte_ids.take(word_bytes)]
            )
            ranks = np.hstack(
                [ranks, self._byte_ranks.take(word_bytes[:-1] << 8 | word_bytes[1:])]
            )

            best_merges = (ranks << _POSITION_BITS | rows[:-1]).min(
                axis=0, initial=_NO_MERGE << _POSITION_BITS
            )
            can_merge = best_merges >> _POSITION_BITS != _NO_MERGE
            finished, active = np.flatnonzero(~can_merge), np.flatnonzero(can_merge)
            (
                output_ids[bounds[word_indices[finished]] + rows],
                token_counts[word_indices[finished]],
            ) = (ids.take(finished, axis=1), length)
            word_indices, ids, ranks, best_merges = (
                values.take(active, axis=-1)
                for values in (word_indices, ids, ranks, best_merges)
            )

            merge_positions = best_merges & (MAX_WORD_BYTES - 1)
            ids = np.where(rows[:-1] < merge_positions, ids[:-1], ids[1:])
            ranks = np.where(rows[:-2] < merge_positions, ranks[:-1], ranks[1:])
            merged_indices = merge_positions * len(word_indices) + np.arange(
                len(word_indices)
            )
            ids.put(merged_indices, self._merged.take(best_merges >> _POSITION_BITS))
            changed_pairs = np.append(
                merged_indices[merge_positions > 0] - len(word_indices),
                merged_indices[merge_positions < length - 2],
            )
            ranks.put(
                changed_pairs,
                self._ranks(
                    ids.take(changed_pairs), ids.take(changed_pairs + len(word_indices))
                ),
            )
        return output_ids[output_ids >= 0], sizes_to_bounds(token_counts)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            self._pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
                np.int32
            )
            & _NO_MERGE
        )
