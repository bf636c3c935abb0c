"""Byte-level BPE encoding and decoding as column functions. No text is shuffled."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Mapping
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit

from stayscore.llm.runtime import map_slices, share
from stayscore.llm.transducer import StreamingDecoder, Transducer

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CACHED_PIECES, _MAX_CACHED_CHARS = 2**18, 32
_IDS_PER_FEED = 512
_BASIC_PLANE_END, _UNICODE_END = 0x10000, 0x110000
_CLASS_NAME = r"\\p\{\w+\}|\\s"


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a BPE rank file. Each line holds a base64-encoded token and its rank, which is also its token ID."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class ByteBpe:
    """Byte-level BPE tokenizer. Token IDs are packed into binary values as little-endian unsigned 32-bit integers.

    Each match of the pattern is encoded separately, and there are no special tokens. Null text is encoded
    as an empty string, and null IDs decode to an empty string. The methods are column functions, so other
    columns are preserved. Each worker builds its own transducer, up to a fixed size, and reuses it across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ) -> None:
        self._codec = share(spark, Codec(ranks, pattern))

    def encode(self, text: Column) -> Column:
        """Encode text as token IDs."""
        return self._each(coalesce(text, lit("")), Codec.encode, "binary", pa.binary())

    def decode(self, ids: Column) -> Column:
        """Decode token IDs to text. Invalid UTF-8 is replaced with U+FFFD; an unknown ID raises an error."""
        return self._each(coalesce(ids, lit(b"")), Codec.decode, "string", pa.string())

    def round_trip(self, text: Column) -> Column:
        """Encode and decode text in a single Python UDF, returning a struct of ``ids`` and ``decoded``."""
        arrow_type = pa.struct({"ids": pa.binary(), "decoded": pa.string()})
        return self._each(
            coalesce(text, lit("")),
            Codec.round_trip,
            "struct<ids: binary, decoded: string>",
            arrow_type,
        )

    def _each(
        self, values: Column, func: Callable, result_type: str, arrow_type: pa.DataType
    ) -> Column:
        codec = self._codec

        def apply(batch: pa.Array) -> pa.Array:
            return pa.array(
                [func(codec.value, value) for value in batch.to_pylist()], arrow_type
            )

        return map_slices(values, apply, result_type)


class Codec:
    """Worker-side encoder and decoder that processes one text at a time."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self._ranks = dict(ranks)
        # Classes limited to the Basic Multilingual Plane match by table lookup, several times faster than full ones.
        self._basic, self._full = (
            re.compile(_expand_unicode_classes(pattern, end))
            for end in (_BASIC_PLANE_END, _UNICODE_END)
        )
        if self._full.groups:
            raise ValueError("the split pattern must not capture groups")
        self._recent: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        is_bmp = len(text.encode("utf-16-le")) == 2 * len(text)
        get_cached = self._recent.get
        pieces = (self._basic if is_bmp else self._full).findall(text)
        return b"".join(
            [get_cached(piece) or self._encode_piece(piece) for piece in pieces]
        )

    def decode(self, ids: bytes) -> str:
        token_ids = np.frombuffer(ids, "<u4")
        decoder = StreamingDecoder(self._tokens)
        chunks = (
            token_ids[offset : offset + _IDS_PER_FEED]
            for offset in range(0, len(token_ids), _IDS_PER_FEED)
        )
        parts = [decoder.feed(chunk.tolist()) for chunk in chunks]
        return "".join(parts) + decoder.finish()

    def round_trip(self, text: str) -> tuple[bytes, str]:
        ids = self.encode(text)
        return ids, self.decode(ids)

    @cached_property
    def _transducer(self) -> Transducer:
        return Transducer(self._ranks)

    @cached_property
    def _tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self._ranks.items()}

    def _encode_piece(self, piece: str) -> bytes:
        ids = self._transducer.encode(piece.encode())
        if len(piece) <= _MAX_CACHED_CHARS:
            if len(self._recent) >= _CACHED_PIECES:
                self._recent.clear()
            self._recent[piece] = ids
        return ids


def _expand_unicode_classes(pattern: str, end: int) -> str:
    """Expand the pattern's Unicode classes into explicit ranges of code points below ``end``."""

    def expand_match(match: re.Match) -> str:
        part = (
            r"[^\s]"
            if match[0] == r"\S"
            else f"[{match[0]}]" if re.fullmatch(_CLASS_NAME, match[0]) else match[0]
        )
        return re.sub(
            _CLASS_NAME,
            lambda class_match: _code_point_ranges(class_match[0], end),
            part,
        )

    return re.sub(rf"\[(?:\\.|[^]\\])+]|{_CLASS_NAME}|\\.", expand_match, pattern)


@cache
def _code_point_ranges(class_name: str, end: int) -> str:
    """Return a class's code point ranges using tiktoken's own matcher, as regex engines differ in Unicode version."""
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "class", pat_str=class_name, mergeable_ranks=byte_ranks, special_tokens={}
    )
    all_chars = np.arange(end, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    code_points = np.frombuffer(
        bytes(matcher.encode_ordinary(all_chars)).decode().encode("utf-32-le"), "<u4"
    )
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)
