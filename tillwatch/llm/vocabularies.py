"""Load the vocabularies of public tokenizers. Files are read on the driver, never on executors."""

import base64
import os
from pathlib import Path

import sentencepiece

CONTINUATION_PREFIX = "##"
_WORD_START = "\u2581"


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def load_tiktoken_vocab(path: str) -> list[bytes]:
    """Load the tokens from a tiktoken rank file."""
    return [
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
        if line
    ]


def load_wordpiece_vocab(path: str) -> list[str]:
    """Load a SentencePiece model's non-special pieces in WordPiece format, where ``##`` marks continuation pieces.

    As in any WordPiece vocabulary, each single character may also start a word.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_token_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    pieces = [
        model.id_to_piece(i)
        for i in range(len(model))
        if not any(check(i) for check in special_token_checks)
    ]
    wordpieces = {
        piece[1:] if piece.startswith(_WORD_START) else CONTINUATION_PREFIX + piece
        for piece in pieces
    }
    characters = {piece for piece in pieces if len(piece) == 1}
    return sorted(
        piece for piece in wordpieces | characters if piece and _WORD_START not in piece
    )
