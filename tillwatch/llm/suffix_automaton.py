"""A word-level generalised suffix automaton (Blumer et al., 1987) that accepts every substring of every item."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple


class Matches(NamedTuple):
    """Scan result: the word spans of matched windows, the IDs of their items, and the longest match length."""

    spans: list[tuple[int, int]]
    items: set
    longest: int


class SuffixAutomaton:
    """Matches the indexed items' windows against a text in a single pass, regardless of the number of items.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. State 0 is the root. Each
    state represents the substrings that share the same end positions; ``depth`` is the length of the longest one, and
    ``link`` is the suffix link to the state of the next shorter suffix.
    """

    def __init__(self, items: Iterable[tuple[object, Sequence[bytes]]], window: int):
        self._window = window
        self._edges: list[dict[bytes, int]] = [{}]
        self._link, self._depth = [-1], [0]
        items = [(item_id, words) for item_id, words in items if words]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self._shortest = min([window, *(len(words) for _, words in items)])
        self._mark_windows(items)

    def scan(self, words: Iterable[bytes]) -> Matches:
        """Scan the words, tracking the longest substring of any item that ends at each position."""
        edges = self._edges
        link = self._link
        depth = self._depth
        min_length = self._shortest
        spans, matched_windows = [], set()
        state = length = max_length = 0
        for end, word in enumerate(words, 1):
            while state and word not in edges[state]:
                state = link[state]
                length = depth[state]
            if state := edges[state].get(word, 0):
                length += 1
                if length > max_length:
                    max_length = length
                if length >= min_length and (
                    suffix_windows := self._windows_ending(state, length)
                ):
                    matched_windows.update(suffix_windows)
                    spans.append((end - suffix_windows[0][1], end))
        return Matches(
            spans,
            set().union(*(self._owners[window] for window in matched_windows)),
            max_length,
        )

    def _windows_ending(self, state: int, match_length: int) -> list[tuple[int, int]]:
        """Return ``(state, length)`` for each window that is a suffix of the match, longest first."""
        windows = (
            [(self._window_state[state], self._window)]
            if match_length >= self._window
            else []
        )
        short_item_state = self._short_item[state]
        while short_item_state:
            if self._depth[short_item_state] <= match_length:
                windows.append((short_item_state, self._depth[short_item_state]))
            short_item_state = self._short_item[self._link[short_item_state]]
        return windows

    def _extend(self, state: int, word: bytes) -> int:
        """Return the state for the longest substring of ``state`` followed by ``word``, creating it if needed."""
        if word in self._edges[state]:
            return self._exact_child(state, word)
        new_state = self._add_state({}, 0, self._depth[state] + 1)
        while state >= 0 and word not in self._edges[state]:
            self._edges[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_child(state, word)
        return new_state

    def _exact_child(self, parent: int, word: bytes) -> int:
        """Return the child exactly one word deeper than ``parent``, cloning a deeper child if needed."""
        child = self._edges[parent][word]
        if self._depth[child] == self._depth[parent] + 1:
            return child
        clone = self._add_state(
            dict(self._edges[child]), self._link[child], self._depth[parent] + 1
        )
        self._link[child] = clone
        while parent >= 0 and self._edges[parent].get(word) == child:
            self._edges[parent][word] = clone
            parent = self._link[parent]
        return clone

    def _add_state(self, edges: dict[bytes, int], link: int, depth: int) -> int:
        self._edges.append(edges)
        self._link.append(link)
        self._depth.append(depth)
        return len(self._edges) - 1

    def _mark_windows(self, items: list[tuple[object, Sequence[bytes]]]) -> None:
        """Map each window to its item IDs, and each state to the nearest windows along its suffix links."""
        states_by_depth = sorted(
            range(1, len(self._edges)), key=self._depth.__getitem__
        )
        self._window_state = [0] * len(self._edges)
        for state in states_by_depth:
            if self._depth[state] >= self._window:
                self._window_state[state] = (
                    self._window_state[self._link[state]] or state
                )

        self._owners = defaultdict(set)
        self._short_item = [0] * len(self._edges)
        for item_id, words in items:
            state = 0
            for length, word in enumerate(words, 1):
                state = self._edges[state][word]
                if length >= self._window:
                    self._owners[self._window_state[state], self._window].add(item_id)
            if len(words) < self._window:
                self._owners[state, len(words)].add(item_id)
                self._short_item[state] = state
        for state in states_by_depth:
            self._short_item[state] = (
                self._short_item[state] or self._short_item[self._link[state]]
            )
