"""Split blocks of texts into words and cache expensive computations per distinct word."""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm.tasks import binary_array, flat_bytes


def _build_translation_table(word_chars: str, lower: bool = True) -> bytes:
    """Build a ``bytes.translate`` table that maps every ASCII character not in ``word_chars`` to a space."""
    table = bytes(
        byte if byte > 127 or chr(byte) in word_chars else ord(" ")
        for byte in range(256)
    )
    return table.lower() if lower else table


_NOT_SPACE = "".join(
    chr(byte) for byte in range(128) if chr(byte) not in string.whitespace
)

# Translation tables that define word characters. Non-ASCII characters always count, and only A to Z are lowercased.
LOWER_LETTERS = _build_translation_table(string.ascii_letters)
LOWER_ALPHANUMERICS = _build_translation_table(string.ascii_letters + string.digits)
LOWER_NON_SPACES = _build_translation_table(_NOT_SPACE)
NON_SPACES = _build_translation_table(_NOT_SPACE, lower=False)


def split_words(
    texts: pa.Array, translation_table: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words in order, and the offsets that delimit each text's words."""
    data, bounds = flat_bytes(texts)
    parts = pc.split_pattern(
        binary_array(data.tobytes().translate(translation_table), bounds), b" "
    )
    word_bytes, offsets = flat_bytes(parts.values)
    non_empty = np.flatnonzero(offsets[:-1] < offsets[1:])
    return binary_array(
        word_bytes, np.append(offsets[non_empty], offsets[-1])
    ), np.searchsorted(non_empty, parts.offsets.to_numpy())


class WordCache:
    """Caches the row that ``compute_fn`` returns for each word, so only uncached words are computed.

    The cache is cleared once its words exceed ``capacity`` bytes.
    """

    def __init__(
        self, compute_fn: Callable[[pa.Array], np.ndarray], capacity: int = 12 << 20
    ):
        self._compute = compute_fn
        self._capacity = capacity
        self._words = self._values = None

    def __call__(self, words: pa.Array) -> np.ndarray:
        values, codes = self.encode(words)
        return values[codes]

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows of all cached words and the row index of each input word."""
        if self._words is None or self._words.nbytes > self._capacity:
            self._words, self._values = words[:0], self._compute(words[:0])
        num_cached = len(self._words)
        # Dictionary codes are assigned in order of first appearance, so cached words keep their codes.
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = encoded.dictionary
        self._values = np.concatenate(
            [self._values, self._compute(self._words[num_cached:])]
        )
        return self._values, encoded.indices.to_numpy()[num_cached:]
