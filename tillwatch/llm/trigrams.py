"""Prefilter regular-expression searches with a trigram index.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Patterns are parsed with Python's own regex
parser. Trigrams are three UTF-8 bytes with A to Z lowercased, so one index serves both case-sensitive and
case-insensitive rules.
"""

import re
from collections.abc import Iterable
from functools import reduce
from re import _parser as syntax
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillwatch.llm.tasks import flat_bytes

# Alternatives are not enumerated beyond these limits. The query becomes less selective but never misses a match.
_MAX_STRINGS = 64
_MAX_CHAR_CLASS_SIZE = 8


class Query(NamedTuple):
    """A boolean query that requires ``all`` or ``any`` of its parts, each a trigram or a subquery."""

    needs: str
    parts: frozenset

    def trigrams(self) -> set[bytes]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {part} if isinstance(part, bytes) else part.trigrams()
                for part in self.parts
            )
        )


MATCH_ALL = Query("all", frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies, or ``MATCH_ALL`` if the pattern has no required trigram."""
    return _as_query(_analyze_sequence(syntax.parse(pattern, re.ASCII)))


class TrigramIndex:
    """An inverted index from each given trigram to the sorted indices of the texts that contain it."""

    def __init__(self, texts: pa.Array, trigrams: Iterable[bytes]):
        self._everything = np.arange(len(texts))
        trigrams = sorted(trigrams)
        indexed_codes = np.array(
            [int.from_bytes(trigram) for trigram in trigrams], np.int32
        )
        data, bounds = flat_bytes(texts)
        lowercased = np.frombuffer(data.tobytes().lower(), np.uint8).astype(np.int32)
        codes = lowercased[:-2] << 16 | lowercased[1:-1] << 8 | lowercased[2:]
        is_indexed = np.zeros(1 << 24, bool)
        is_indexed[indexed_codes] = True

        positions = np.flatnonzero(is_indexed[codes])
        doc_indices = np.searchsorted(bounds, positions, "right") - 1
        in_bounds = positions + 3 <= bounds[doc_indices + 1]
        postings = np.unique(
            np.searchsorted(indexed_codes, codes[positions[in_bounds]]) << 32
            | doc_indices[in_bounds]
        )
        posting_lists = np.split(
            postings & 0xFFFFFFFF,
            np.searchsorted(postings >> 32, np.arange(1, len(trigrams))),
        )
        self._postings = dict(zip(trigrams, posting_lists))

    def candidates(self, query: Query | bytes) -> np.ndarray:
        """Return the indices of the texts that satisfy the query."""
        if isinstance(query, bytes):
            return self._postings[query]
        posting_lists = sorted(map(self.candidates, query.parts), key=len)
        if query.needs == "any":
            return reduce(np.union1d, posting_lists, self._everything[:0])
        return reduce(
            lambda acc, x: np.intersect1d(acc, x, assume_unique=True),
            posting_lists,
            self._everything,
        )


def _analyze_sequence(nodes: Iterable[tuple]) -> set[bytes] | Query:
    """Return all strings a node sequence can match if there are few enough, otherwise a query for them."""
    required, strings = [], {b""}
    for part in (
        part for opcode, args in nodes for part in _analyze_node(opcode, args)
    ):
        if isinstance(part, Query):
            required += [_as_query(strings), part]
            strings = {b""}
            continue
        if len(strings) * len(part) > _MAX_STRINGS:
            required.append(_as_query(strings))
            suffixes = {string[-2:] for string in strings}
            strings = suffixes if len(suffixes) * len(part) <= _MAX_STRINGS else {b""}
        strings = {string + extension for string in strings for extension in part}
    return (
        _combine_queries("all", [*required, _as_query(strings)])
        if required
        else strings
    )


def _analyze_node(opcode, args) -> list[set[bytes] | Query]:
    """Convert one parsed regex node into a sequence of string sets and queries."""
    match opcode.name:
        case "LITERAL":
            return [{chr(args).encode(errors="surrogatepass").lower()}]
        case "IN" if all(member.name in ("LITERAL", "RANGE") for member, _ in args):
            ranges = [
                (value, value) if member.name == "LITERAL" else value
                for member, value in args
            ]
            if sum(high - low + 1 for low, high in ranges) <= _MAX_CHAR_CLASS_SIZE:
                code_points = (
                    code_point
                    for low, high in ranges
                    for code_point in range(low, high + 1)
                )
                return [
                    {
                        chr(code_point).encode(errors="surrogatepass").lower()
                        for code_point in code_points
                    }
                ]
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return []
        # With re.UNICODE, a case-insensitive letter can also match characters that the index does not case-fold.
        case "SUBPATTERN" if not args[1] & re.UNICODE:
            return [part for child in args[3] for part in _analyze_node(*child)]
        case "BRANCH":
            branches = [_analyze_sequence(branch) for branch in args[1]]
            if (
                all(isinstance(branch, set) for branch in branches)
                and sum(map(len, branches)) <= _MAX_STRINGS
            ):
                return [set().union(*branches)]
            return [_combine_queries("any", map(_as_query, branches))]
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            min_reps, max_reps, body = args
            body_part = _analyze_sequence(body)
            if (min_reps, max_reps) == (0, 1) and isinstance(body_part, set):
                return [body_part | {b""}]
            return (
                [body_part] * min_reps
                if min_reps == max_reps <= 3
                else [*[body_part] * min(min_reps, 3), MATCH_ALL]
            )
    return [MATCH_ALL]


def _as_query(part: set[bytes] | Query) -> Query:
    if isinstance(part, Query):
        return part
    return _combine_queries(
        "any",
        (
            _combine_queries("all", (text[i : i + 3] for i in range(len(text) - 2)))
            for text in part
        ),
    )


def _combine_queries(operator: str, parts: Iterable[Query | bytes]) -> Query:
    parts = frozenset(parts)
    if operator == "any" and MATCH_ALL in parts:
        return MATCH_ALL
    parts -= {MATCH_ALL}
    single_part = next(iter(parts)) if len(parts) == 1 else None
    return single_part if isinstance(single_part, Query) else Query(operator, parts)
