"""Encode texts as token ids with a byte-level BPE tokenizer, tokenizing each distinct word once per block."""

import json
import re
import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillwatch.llm.merges import MAX_WORD_BYTES, BpeMerges
from tillwatch.llm.tasks import binary_array, flat_bytes
from tillwatch.llm.words import WordCache

_LATIN_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
_UNKNOWN, _VISIBLE, _LETTER = range(3)
# The pre-tokenizer always splits before these characters if the previous character's class is at least the given one.
# The four excluded punctuation characters can occur inside a special token.
_SPLITS_AFTER = dict.fromkeys(" \n", _VISIBLE) | dict.fromkeys(
    set(string.punctuation) - set("|/_>"), _LETTER
)


def _byte_symbols() -> np.ndarray:
    """Map each byte to its code point in a byte-level vocabulary. Non-printable bytes and space map to 256 and up."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return np.array(
        [
            256 + remapped.index(byte) if byte in remapped else byte
            for byte in range(256)
        ],
        "<u2",
    )


def _endings() -> np.ndarray:
    """Classify each byte pair as definitely ending a letter, definitely ending non-whitespace, or unknown."""
    char_classes = np.full((256, 256), _VISIBLE, np.uint8)
    char_classes[
        :,
        [
            chr(codepoint).encode()[-1]
            for codepoint in range(0x3001)
            if chr(codepoint).isspace()
        ],
    ] = _UNKNOWN
    for letter in filter(_LATIN_WORD.fullmatch, map(chr, range(0x800))):
        *lead_bytes, last_byte = letter.encode()
        char_classes[lead_bytes or slice(None), last_byte] = _LETTER
    return char_classes


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, followed by ``eos_id``.

    Each text's ids are packed into bytes as ``id_type``: little-endian uint16 if the vocabulary fits, else uint32.
    """

    def __init__(self, path: str, eos_id: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        tokens_supported = all(
            re.fullmatch(r"<[\w|/]+>", token["content"])
            and not token["lstrip"] | token["rstrip"]
            for token in added_tokens
        )
        if (
            config["normalizer"]
            or not is_byte_level
            or pre_tokenizer["add_prefix_space"]
            or not tokens_supported
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.vocabulary_size = 1 + max(
            eos_id,
            *config["model"]["vocab"].values(),
            *(token["id"] for token in added_tokens),
        )
        self.id_type = np.dtype("<u2" if self.vocabulary_size <= 1 << 16 else "<u4")
        self._end = np.array([eos_id], self.id_type).tobytes()
        self._merges = BpeMerges(config["model"], _byte_symbols())
        self._endings = _endings()
        self._splits_after = np.array(
            [_SPLITS_AFTER.get(chr(byte), 0) for byte in range(256)], np.uint8
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text in a block."""
        data, text_offsets = flat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        positions = np.flatnonzero(self._splits_after.take(data[2:])) + 2
        is_boundary[positions] = (
            self._endings[data[positions - 2], data[positions - 1]]
            >= self._splits_after[data[positions]]
        )
        # A single newline between non-whitespace characters is a separate token.
        is_boundary[1:-1] |= (
            is_boundary[:-2]
            & (data[:-1] == ord("\n"))
            & (data[1:] > ord(" "))
            & (data[1:] < 127)
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = flat_bytes(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return [
            packed + self._end
            for packed in binary_array(
                ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
            ).to_pylist()
        ]

    @cached_property
    def _words(self) -> WordCache:
        return WordCache(self._ask_tokenizer)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Apply vectorized BPE to short Latin words, which need no pre-tokenization; use the tokenizer for the rest."""
        is_latin = pc.match_substring_regex(
            words.cast(pa.large_string()), f"^{_LATIN_WORD.pattern}$"
        )
        is_short = np.diff(flat_bytes(words)[1]) <= MAX_WORD_BYTES
        use_fast_path = (
            is_latin.to_numpy(zero_copy_only=False) & is_short & self._merges.is_plain
        )
        ids, id_offsets = self._merges.apply(*flat_bytes(words.filter(use_fast_path)))
        fast_path_ids = binary_array(
            ids.astype(self.id_type), id_offsets * self.id_type.itemsize
        )
        fallback_ids = pa.array(
            self._words(words.filter(~use_fast_path)), pa.large_binary()
        )
        indices = (
            np.where(
                use_fast_path,
                use_fast_path.cumsum(),
                len(fast_path_ids) + (~use_fast_path).cumsum(),
            )
            - 1
        )
        return pa.concat_arrays([fast_path_ids, fallback_ids]).take(indices)

    def _ask_tokenizer(self, words: pa.Array) -> np.ndarray:
        encodings = (
            self._tokenizer.encode(word.decode(), add_special_tokens=False)
            for word in words.to_pylist()
        )
        return np.array(
            [np.array(encoding.ids, self.id_type).tobytes() for encoding in encodings],
            object,
        )
