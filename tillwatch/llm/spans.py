"""Utilities for half-open ``[start, end)`` spans within a text."""

from collections.abc import Iterable, Sequence
from typing import AnyStr


def merge_spans(spans: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged = []
    for start, end in sorted(map(tuple, spans)):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def split_around_spans(text: AnyStr, spans: Sequence[tuple[int, int]]) -> list[AnyStr]:
    """Return the segments of ``text`` before, between and after the spans, which must already be merged."""
    starts = [0, *(end for _, end in spans)]
    ends = [*(start for start, _ in spans), len(text)]
    return [text[start:end] for start, end in zip(starts, ends)]
