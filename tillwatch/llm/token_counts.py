"""Count WordPiece tokens in linear time without materializing them.

Implements LinMaxMatch from Song et al., "Fast WordPiece Tokenization" (2021), storing only the length of each list
of failure pops.
"""

from collections import deque
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tillwatch.llm.tasks import annotate, reduce_segments
from tillwatch.llm.vocabularies import CONTINUATION_PREFIX
from tillwatch.llm.words import NON_SPACES, WordCache, split_words

WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+|\S")

_WORD_START, _INSIDE_WORD, _STUCK = 0, 1, -1


class LongestMatchAutomaton:
    """A vocabulary trie with failure links, for matching without backtracking.

    When a node has no edge for the next character, greedy matching would emit some tokens and restart on the remaining
    suffix. ``pops`` holds the number of those tokens, and ``failure`` holds the node that the suffix leads to.
    """

    def __init__(self, vocab: Iterable[str]):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocab}
        self._failure, self._pops = [_STUCK] * len(self._edges), [0] * len(self._edges)
        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                self._failure[node], self._pops[node] = (
                    (_INSIDE_WORD, 1)
                    if node in terminal_nodes
                    else self._fall_back(parent, character)
                )
                queue.append(node)

    def count(self, word: str) -> int | None:
        """Return the word's token count under greedy longest matching, or ``None`` if it cannot be tokenized."""
        edges = self._edges
        failure = self._failure
        pops = self._pops
        node, num_tokens = _WORD_START, 0
        for character in word:
            while character not in edges[node]:
                num_tokens += pops[node]
                if (node := failure[node]) == _STUCK:
                    return None
            node = edges[node][character]
        while node > _INSIDE_WORD:
            num_tokens += pops[node]
            node = failure[node]
        return None if node == _STUCK else num_tokens

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _INSIDE_WORD if is_continuation else _WORD_START
        for character in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            node = self._edges[node].setdefault(character, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _fall_back(self, parent: int, character: str) -> tuple[int, int]:
        node = self._failure[parent]
        pops = self._pops[parent]
        while node != _STUCK and character not in self._edges[node]:
            node, pops = self._failure[node], pops + self._pops[node]
        return (_STUCK, 0) if node == _STUCK else (self._edges[node][character], pops)


def count_tokens(docs: DataFrame, vocab: Iterable[str]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` counts for each text, using a WordPiece vocabulary.

    A word is a run of letters, marks and digits, or any other single non-whitespace character. Case is preserved and
    word length is unlimited. A word that cannot be tokenized counts as one unknown token. There is no shuffle.

    Null or empty texts have counts of 0, and identical texts get identical counts. Empty input gives empty output, and
    existing columns with the output names are overwritten.
    """
    count_cache = WordCache(partial(_count_chunks, LongestMatchAutomaton(vocab)))

    def count_block(texts: pa.Array) -> list[np.ndarray]:
        chunks, bounds = split_words(texts, NON_SPACES)
        return list(reduce_segments(np.add, count_cache(chunks), bounds).T)

    return annotate(docs, "n_words long, n_tokens long, n_unknown long", count_block)


def _count_chunks(automaton: LongestMatchAutomaton, chunks: pa.Array) -> np.ndarray:
    """Count the words, tokens and unknown tokens in each whitespace-delimited chunk."""
    counts = []
    for chunk in chunks.cast(pa.large_string()).to_pylist():
        num_words = num_tokens = num_unknown = 0
        for num_pieces in map(automaton.count, WORD.findall(chunk)):
            num_words += 1
            num_tokens += num_pieces or 1
            num_unknown += num_pieces is None
        counts += num_words, num_tokens, num_unknown
    return np.array(counts, np.int32).reshape(-1, 3)
