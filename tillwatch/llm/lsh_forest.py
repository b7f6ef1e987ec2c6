"""An LSH forest of MinHash signatures (Bawa, Condie and Ganesan, 2005), with each tree stored as sorted rows.

Each set has a label of eight MinHash values per tree. The first four are hashed into its ``root``, the shallowest
level searched; one byte from each of the rest forms its ``path`` below the root. Sorting by label places each set
next to the sets with which it shares the longest prefix.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.tasks import arrow_layout, flat_bytes, record_batch, run_starts

SIGNATURE_SCHEMA = "roots array<long>, paths array<int>, sketch binary"

_ROOT_DEPTH, _PATH_DEPTH = 4, 4
_NEIGHBOUR_SCHEMA = "node long, hub long, estimate float"
_SHINGLES_PER_STEP = 1024
# A pair at the threshold is underestimated by this many standard errors with a probability of about 1 in 100,000.
_STANDARD_ERRORS = 4.5


class LshForest:
    """A forest of ``n_trees`` prefix trees, searched at the depth where a bucket has at most ``leaf_size`` sets."""

    def __init__(self, n_trees: int = 24, leaf_size: int = 8):
        self._trees, self._leaf_size = n_trees, leaf_size
        rng = np.random.default_rng(0)
        self._permutations = (
            rng.integers(
                1 << 32, size=n_trees * (_ROOT_DEPTH + _PATH_DEPTH), dtype=np.uint32
            )
            | 1
        )
        self._root_mixers = (
            rng.integers(1 << 64, size=(n_trees, _ROOT_DEPTH), dtype=np.uint64) | 1
        )

    def sign(self, shingle_sets: list[np.ndarray]) -> list:
        """Compute the ``SIGNATURE_SCHEMA`` columns: a label per tree, and a sketch of two bits per MinHash value."""
        minhashes = np.full(
            (len(shingle_sets), len(self._permutations)), 2**32 - 1, np.uint32
        )
        for row, shingles in zip(minhashes, shingle_sets):
            for start in range(0, len(shingles), _SHINGLES_PER_STEP):
                chunk = shingles[start : start + _SHINGLES_PER_STEP].astype(np.uint32)
                np.minimum(
                    row, (chunk[:, None] * self._permutations).min(axis=0), out=row
                )
        # Rehash each minimum, since it has leading zeros and its low bits repeat across permutations.
        hash_bytes = (
            (minhashes ^ minhashes >> 13) * self._permutations[::-1] >> 24
        ).astype(np.uint8)
        label_shape = (len(shingle_sets), self._trees, _ROOT_DEPTH + _PATH_DEPTH)
        roots = (
            (minhashes.reshape(label_shape)[:, :, :_ROOT_DEPTH] * self._root_mixers)
            .sum(axis=2)
            .view(np.int64)
        )
        paths = (
            hash_bytes.reshape(label_shape)[:, :, _ROOT_DEPTH:]
            .copy()
            .view(np.int32)[:, :, 0]
        )
        bit_pairs = hash_bytes.reshape(len(shingle_sets), -1, 4) & 3
        sketches = (
            bit_pairs[:, :, 0]
            | bit_pairs[:, :, 1] << 2
            | bit_pairs[:, :, 2] << 4
            | bit_pairs[:, :, 3] << 6
        )
        return [list(roots), list(paths), [sketch.tobytes() for sketch in sketches]]

    def neighbours(self, signatures_df: DataFrame, threshold: float) -> DataFrame:
        """Return candidate pairs (``node`` > ``hub``) that are neighbours in a tree and may reach the threshold.

        ``estimate`` is the similarity estimated from the sketches. The trees are range-partitioned, so a skewed
        bucket is spread across tasks. Each set is paired with fewer than ``leaf_size`` subsequent sets per tree.

        Sketches only rule out sets under a root where all pairs are compared. If a root has more than ``leaf_size``
        sets or may span partitions, all its sets are chained regardless of their estimates. Chains are linked across
        partitions by using the root hash as a synthetic id; a collision with a real id only adds one more candidate.
        """
        match_probability = threshold + (1 - threshold) / 4
        std_error = (
            math.sqrt(
                match_probability * (1 - match_probability) / len(self._permutations)
            )
            * 4
            / 3
        )
        exploded_df = signatures_df.select(
            F.inline(F.arrays_zip("roots", "paths")), "doc_id", "sketch"
        )
        labels_df = exploded_df.toDF("root", "path", "doc_id", "sketch")
        sort_keys = ["root", "path", F.xxhash64("root", "doc_id")]
        search_partition = partial(
            self._search,
            arrow_layout(_NEIGHBOUR_SCHEMA),
            threshold - _STANDARD_ERRORS * std_error,
        )
        return (
            labels_df.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(search_partition, _NEIGHBOUR_SCHEMA)
        )

    def _search(
        self,
        arrow_schema: pa.Schema,
        min_estimate: float,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tail_rows, head_rows = [], []
        for batch in batches:
            rows = pa.concat_batches([*tail_rows, batch])
            if sum(map(len, head_rows)) < self._leaf_size:
                head_rows = [rows[: self._leaf_size]]
            tail_rows = [rows[-self._leaf_size :]]
            roots = rows["root"].to_numpy()
            left, right = self._candidates(
                roots, rows["path"].to_numpy().view(np.uint32)
            )
            ids = rows["doc_id"].to_numpy()
            sketches = flat_bytes(rows["sketch"])[0].reshape(len(rows), -1)
            diff_bits = sketches[left] ^ sketches[right]
            mismatches = np.bitwise_count((diff_bits | diff_bits >> 1) & 0x55).sum(
                axis=1
            )
            estimates = (1 - mismatches / len(self._permutations) * 4 / 3).astype(
                np.float32
            )
            bucket_sizes = np.diff(run_starts(roots), append=len(roots))
            is_chained = np.repeat(bucket_sizes > self._leaf_size, bucket_sizes)[
                left
            ] & (right == left + 1)
            selected = np.flatnonzero(
                (is_chained | (estimates >= min_estimate)) & (ids[left] != ids[right])
            )
            left_ids = ids[left[selected]]
            right_ids = ids[right[selected]]
            yield record_batch(
                arrow_schema,
                [
                    np.maximum(left_ids, right_ids),
                    np.minimum(left_ids, right_ids),
                    estimates[selected],
                ],
            )
        for rows, boundary_index in zip(head_rows + tail_rows, (0, -1)):
            roots = rows["root"].to_numpy()
            root = roots[boundary_index]
            ids = rows["doc_id"].to_numpy()[roots == roots[boundary_index]]
            yield record_batch(
                arrow_schema,
                [
                    np.maximum(ids, root),
                    np.minimum(ids, root),
                    np.zeros(len(ids), np.float32),
                ],
            )

    def _candidates(
        self, roots: np.ndarray, paths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return index pairs into the sorted rows: all pairs within a leaf, and adjacent rows that share a root."""
        diff_bits = paths[1:] ^ paths[:-1]
        prefix_lengths = (roots[1:] == roots[:-1]) * (
            1 + sum(diff_bits < 256**level for level in range(_PATH_DEPTH))
        )
        leaf_depths = np.ones(len(roots), np.int64)
        for level in range(1, _PATH_DEPTH + 2):
            bucket_ids = np.append(0, np.cumsum(prefix_lengths < level))
            leaf_depths += np.bincount(bucket_ids)[bucket_ids] > self._leaf_size

        indices = np.flatnonzero(prefix_lengths)
        left, right = [indices], [indices + 1]
        indices = np.flatnonzero(prefix_lengths >= leaf_depths[:-1])
        prefix_lengths = np.append(prefix_lengths, 0)
        for offset in range(2, self._leaf_size):
            indices = indices[
                prefix_lengths[indices + offset - 1] >= leaf_depths[indices]
            ]
            left.append(indices)
            right.append(indices + offset)
        return np.concatenate(left), np.concatenate(right)
