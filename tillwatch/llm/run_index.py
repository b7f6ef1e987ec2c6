"""A run-length encoded Burrows-Wheeler transform (BWT) with suffix array samples at run boundaries (r-index).

Based on Gagie, Navarro and Prezza, "Optimal-Time Text Indexing in BWT-runs Bounded Space" (2018). Repeats produce
long runs, so the index size scales with the amount of distinct content rather than the total text length.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillwatch.llm.tasks import sizes_to_bounds, run_starts

# A 64-bit sort key must fit a position and at least two ranks.
MAX_SYMBOLS = (1 << 21) - 258
_MAX_COMPARISON_WIDTH = 512


class RunIndex(NamedTuple):
    """The symbol, length, and first and last suffix array values of each BWT run."""

    heads: np.ndarray
    lengths: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray


def find_long_repeats(
    texts: Sequence[bytes], min_length: int, width: int = 1
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte spans covered by repeated substrings of ``min_length`` symbols.

    Each symbol is ``width`` bytes wide.
    """
    symbols, bounds = concat_texts(texts, width)
    match_lengths = matching_statistics(build_index(symbols), symbols)
    match_starts = np.flatnonzero(match_lengths >= min_length)
    spans = [[] for _ in texts]
    if len(match_starts):
        gaps = np.flatnonzero(np.diff(match_starts) > min_length)
        starts = match_starts[np.append(0, gaps + 1)]
        ends = match_starts[np.append(gaps, -1)] + min_length
        text_indices = np.searchsorted(bounds, starts, "right") - 1
        for text_index, start, end in zip(
            text_indices,
            (starts - bounds[text_indices]).tolist(),
            (ends - bounds[text_indices]).tolist(),
        ):
            spans[text_index].append((start * width, end * width))
    return spans


def concat_texts(
    texts: Sequence[bytes], width: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated symbols and text bounds. Each text gets a unique sentinel, which no match can cross."""
    bounds = sizes_to_bounds([len(text) // width + 1 for text in texts])
    symbols = np.frombuffer(bytes(width).join(texts) + bytes(width), f"<u{width}")
    alphabet = range(256)
    if width > 1:
        alphabet, symbols = np.unique(symbols, return_inverse=True)
    symbols = symbols.astype(np.min_scalar_type(len(alphabet) + len(texts)))
    symbols[bounds[1:] - 1] = len(alphabet) + np.arange(len(texts))
    return symbols, bounds


def build_index(symbols: np.ndarray) -> RunIndex:
    """Build the run-length encoded BWT, keeping suffix array samples only at run boundaries."""
    suffixes = suffix_array(symbols)
    bwt = symbols[suffixes - 1]
    starts = run_starts(bwt)
    ends = np.append(starts[1:], len(symbols))
    return RunIndex(bwt[starts], ends - starts, suffixes[starts], suffixes[ends - 1])


def matching_statistics(index: RunIndex, symbols: np.ndarray) -> np.ndarray:
    """Return, for each position, the length of the longest substring starting there that also occurs elsewhere.

    The longest match is with an adjacent suffix in sorted order. Adjacent suffixes within a run are preceded by the
    same symbol, so their match just continues the one from the previous position. New matches can therefore start
    only at run boundaries: the samples there are compared, and a running maximum propagates the farthest match end.
    """
    left, right = index.lasts[:-1], index.firsts[1:]
    lcp = _common_prefix_lengths(symbols, left, right)
    positions = np.arange(len(symbols))
    match_ends = positions.copy()
    match_ends[left] = left + lcp
    match_ends[right] = np.maximum(match_ends[right], right + lcp)
    return np.maximum.accumulate(match_ends) - positions


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, packing as many ranks as fit into each sort key."""
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"one index holds at most {MAX_SYMBOLS} symbols")
    position_bits = size.bit_length()
    positions = np.arange(size, dtype=np.uint64)
    ranks = symbols.astype(np.uint64) + 1
    sorted_ranks = np.ones(size, np.uint64)
    prefix_length = 1
    while True:
        rank_bits = int(ranks.max()).bit_length()
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks.copy()
        for offset in range(
            prefix_length, prefix_length * ranks_per_key, prefix_length
        ):
            keys <<= rank_bits
            keys[:-offset] |= ranks[offset:]
        keys <<= position_bits
        keys |= positions
        keys.sort()
        order = (keys & ((1 << position_bits) - 1)).view(np.int64)
        keys >>= position_bits
        sorted_ranks[1:] = keys[1:] != keys[:-1]
        np.cumsum(sorted_ranks, out=sorted_ranks)
        if sorted_ranks[-1] == size:
            return order
        ranks[order] = sorted_ranks
        prefix_length *= ranks_per_key


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each pair of suffixes.

    Most pairs mismatch early; the rest are compared in increasingly wide windows.
    """
    padded = np.pad(symbols, (0, _MAX_COMPARISON_WIDTH))
    lcp = np.zeros(len(left), np.int64)
    pending, matched_length = np.arange(len(left)), 0
    while len(pending):
        if matched_length < 8:
            width, is_match = 1, padded[left] == padded[right]
            lcp[pending] = matched_length
        else:
            width = min(3 * matched_length, _MAX_COMPARISON_WIDTH)
            windows = sliding_window_view(padded, width)
            mismatches = windows[left] != windows[right]
            lcp[pending] = matched_length + mismatches.argmax(axis=1)
            is_match = ~mismatches.any(axis=1)
        active = np.flatnonzero(is_match)
        pending = pending[active]
        left = left[active] + width
        right = right[active] + width
        matched_length += width
    return lcp
