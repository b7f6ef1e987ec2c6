"""Build word shingle sets as sorted 64-bit hashes and compare them by exact Jaccard similarity."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from tillwatch.llm.tasks import sizes_to_bounds, run_starts
from tillwatch.llm.words import LOWER_NON_SPACES, split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the distinct hashes of each text's ``shingle_size``-word shingles.

    A text with fewer words has a single shingle, and a text with no words has none.
    """
    words, bounds = split_words(texts, LOWER_NON_SPACES)
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    hashes = hashes[encoded.indices.to_numpy()]
    shingle_hashes = _hash_shingles(hashes, shingle_size)
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        if end - start < shingle_size:
            yield _hash_shingles(hashes[start:end], max(1, end - start))
        else:
            sorted_hashes = np.sort(shingle_hashes[start : end - shingle_size + 1])
            yield sorted_hashes[run_starts(sorted_hashes)]


def merge_similar_clusters(
    sets: list[np.ndarray], labels: np.ndarray, probes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Merge clusters of non-empty sets wherever a probe's Jaccard similarity to a set is at least ``threshold``.

    A merged cluster takes the smallest of its labels. Stops early once only one cluster remains.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    bounds = sizes_to_bounds(sizes)
    unique_shingles, codes = np.unique(np.concatenate(sets), return_inverse=True)
    probe_mask = np.zeros(len(unique_shingles), np.int32)
    labels = labels.copy()
    for probe in probes:
        if (labels == labels[0]).all():
            break
        probe_codes = codes[bounds[probe] : bounds[probe + 1]]
        probe_mask[probe_codes] = 1
        overlap = np.add.reduceat(
            probe_mask[codes], bounds[:-1], dtype=np.int32
        ).astype(np.int64)
        probe_mask[probe_codes] = 0
        matched_labels = labels[
            overlap * threshold.denominator
            >= (sizes[probe] + sizes - overlap) * threshold.numerator
        ]
        labels[np.isin(labels, matched_labels)] = matched_labels.min()
    return labels


def _hash_shingles(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    num_shingles = max(0, len(word_hashes) - shingle_size + 1)
    shingle_hashes = np.zeros(num_shingles, np.uint64)
    for offset in range(shingle_size):
        shingle_hashes ^= word_hashes[offset : offset + num_shingles]
        shingle_hashes *= _HASH_MULTIPLIER
        shingle_hashes ^= shingle_hashes >> 32
    return shingle_hashes
