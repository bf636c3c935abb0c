"""Pre-tokenization for SentencePiece models, so that each distinct word is tokenized only once."""

from __future__ import annotations

import re
from functools import cached_property
from pathlib import Path

import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from stayscore.llm.pretokens import PreTokens

# Normalization replaces each space with U+2581, and a word includes its leading spaces.
_SPACE = "▁"
_WORD = re.compile(f"{_SPACE}+[^{_SPACE}]*|[^{_SPACE}]+")
_ANY_WORD = "a"


class SentencePieceTokenizer:
    """Normalizes text and tokenizes its words in separate steps. The model's pieces must not cross word boundaries."""

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_bytes()
        model = SentencePieceProcessor(model_proto=self._definition)
        pieces = model.id_to_piece(list(range(len(model))))
        if _SPACE not in pieces or not all(map(_WORD.fullmatch, pieces)):
            raise ValueError("the model's pieces do not keep words apart")

    def split(self, texts: pa.Array) -> PreTokens:
        """Normalize non-null texts with the model and split them into words."""
        words = [
            _WORD.findall(self._library.normalize(text)) for text in texts.to_pylist()
        ]
        return PreTokens.of(pa.array(words, pa.list_(pa.string())))

    def count_pieces(self, pre_token: str) -> int:
        """Return the number of tokens in a word. A dummy word is prepended so the model does not add a space."""
        prefix = _ANY_WORD if pre_token.startswith(_SPACE) else ""
        return len(self._library.encode(prefix + pre_token)) - len(
            self._library.encode(prefix)
        )

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)
