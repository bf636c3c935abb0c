"""Pre-tokenization for ``tokenizers`` files, so that each distinct pre-token is tokenized only once."""

from __future__ import annotations

import codecs
import json
import re
import string
import struct
from collections.abc import Callable, Mapping
from functools import cached_property, lru_cache, partial
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Larger slices have a higher share of duplicate words.
WORD_SLICE_BYTES = 6 * 2**20
_CACHED_PRE_TOKENS, _MAX_CACHED_CHARS = 2**17, 64

# Config of a tokenizer that lowercases, drops whitespace and splits between letters, digits and punctuation.
_WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_SPLIT},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
# Byte-level vocabularies map non-printable bytes to characters starting at U+0100. Space is kept as a separator.
_INVISIBLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = "".join(
    chr(
        0x100 + _INVISIBLE_BYTES.index(byte)
        if byte in _INVISIBLE_BYTES and byte != 0x20
        else byte
    )
    for byte in range(256)
)


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens: the distinct values, and a list of indices into them for each text."""

    distinct: pa.Array
    by_text: pa.ListArray

    @classmethod
    def of(cls, token_lists: pa.ListArray) -> PreTokens:
        encoded = token_lists.values.dictionary_encode()
        return cls(
            encoded.dictionary,
            pa.ListArray.from_arrays(token_lists.offsets, encoded.indices),
        )


class PieceTokenizer:
    """Pre-tokenizes and tokenizes in separate steps, matching ``tokenizers`` ids without special tokens added."""

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        normalizer = config["normalizer"] or {}
        pre_tokenizer = config["pre_tokenizer"] or {}
        for token in config["added_tokens"]:
            if (
                token["single_word"]
                or token["lstrip"]
                or token["rstrip"]
                or (token["normalized"] and normalizer)
            ):
                raise ValueError(
                    f"the added token {token['content']!r} is not matched literally"
                )
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._splits_words = (
            normalizer.get("normalizers") == _WORD_NORMALIZERS
            and pre_tokenizer.get("pretokenizers") == _WORD_PRE_TOKENIZERS
            and all(re.fullmatch(r"<\|[a-z]+\|>", token) for token in self._added)
        )

    def split(self, texts: pa.Array) -> PreTokens:
        """Pre-tokenize non-null texts. An added token is one pre-token; empty ones may occur and yield no tokens."""
        if not self._splits_words:
            token_lists = [self._split_by_library(text) for text in texts.to_pylist()]
            return PreTokens.of(pa.array(token_lists, pa.list_(pa.string())))
        words = PreTokens.of(pc.ascii_split_whitespace(texts.cast(pa.string())))
        pre_tokens = PreTokens.of(self._split_words(words.distinct))
        by_word = pre_tokens.by_text.take(words.by_text.values)
        by_text = pa.ListArray.from_arrays(
            by_word.offsets.take(words.by_text.offsets), by_word.values
        )
        return PreTokens(pre_tokens.distinct, by_text)

    def count_pieces(self, pre_token: str) -> int:
        """Return the number of tokens a pre-token encodes to."""
        return 1 if pre_token in self._added else len(self._tokenize(pre_token))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode non-null texts to token ids, packed as little-endian unsigned 32-bit integers."""
        distinct, by_text = self.split(texts)
        cached, uncached = self._cached_ids, self._ids
        ids = [
            cached(token) if len(token) <= _MAX_CACHED_CHARS else uncached(token)
            for token in distinct.to_pylist()
        ]
        flat_ids = pa.array(ids, pa.binary()).take(by_text.values)
        return pc.binary_join(pa.ListArray.from_arrays(by_text.offsets, flat_ids), b"")

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _tokenize(self) -> Callable[[str], list]:
        return self._library.model.tokenize

    @cached_property
    def _cached_ids(self) -> Callable[[str], bytes]:
        return lru_cache(_CACHED_PRE_TOKENS)(self._ids)

    @cached_property
    def _added_pattern(self) -> re.Pattern:
        longest_first = sorted(self._added, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    @cached_property
    def _ids(self) -> Callable[[str], bytes]:
        """The pre-token encoder, as a partial rather than a method.

        Caching a bound method would create a reference cycle that keeps the cache and the tokenizer
        in worker memory after the job ends.
        """
        return partial(_packed_ids, self._added, self._tokenize)

    def _split_words(self, words: pa.Array) -> pa.ListArray:
        """Split Latin words with trailing ASCII punctuation in vectorized Arrow; fall back to ``tokenizers``."""
        stems = pc.ascii_rtrim(words, string.punctuation)
        punct = pc.utf8_ltrim(words, _LATIN_LETTERS)
        needs_fallback = pc.not_equal(
            pc.add(pc.binary_length(stems), pc.binary_length(punct)),
            pc.binary_length(words),
        )
        fallback_splits = [
            " ".join(self._split_by_library(word))
            for word in words.filter(needs_fallback).to_pylist()
        ]
        arrow_splits = pc.binary_join_element_wise(
            _as_byte_symbols(pc.utf8_lower(stems)), punct, " "
        )
        delimited = pc.replace_with_mask(
            arrow_splits, needs_fallback, pa.array(fallback_splits, pa.string())
        )
        return pc.ascii_split_whitespace(pc.ascii_trim_whitespace(delimited))

    def _split_by_library(self, text: str) -> list[str]:
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        pre_tokens = []
        for segment in filter(None, self._added_pattern.split(text)):
            if segment in self._added:
                pre_tokens.append(segment)
            else:
                norm_text = (
                    normalizer.normalize_str(segment)
                    if normalizer is not None
                    else segment
                )
                splits = (
                    pre_tokenizer.pre_tokenize_str(norm_text)
                    if pre_tokenizer is not None
                    else [(norm_text, None)]
                )
                pre_tokens += [token for token, _ in splits]
        return pre_tokens


def _packed_ids(
    added: Mapping[str, int], tokenize: Callable[[str], list], pre_token: str
) -> bytes:
    ids = (
        [added[pre_token]]
        if pre_token in added
        else [token.id for token in tokenize(pre_token)]
    )
    return struct.pack(f"<{len(ids)}I", *ids)


def _as_byte_symbols(words: pa.Array) -> pa.Array:
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[0]
    symbols, _ = codecs.charmap_decode(joined.as_buffer(), "strict", _BYTE_SYMBOLS)
    return pc.split_pattern(pa.array([symbols]), " ").values[: len(words)]
