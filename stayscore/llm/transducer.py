"""Byte-pair encoding as a finite-state transducer, and UTF-8 decoding as a state machine.

A token sequence is the canonical encoding of its bytes if and only if every adjacent token pair is canonical
(Berglund and van der Merwe, 2023). A nondeterministic transducer can therefore encode by guessing token boundaries
and validating adjacent pairs. ``Transducer`` is its subset construction, built lazily as input is read.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from os.path import commonprefix
from typing import NamedTuple

ID_BYTES = 4
_START = 0


class _Stage(NamedTuple):
    """One step in a token's merge sequence: its first and last parts, and the rank of the next merge."""

    first: bytes
    last: bytes
    next_rank: float


class Transducer:
    """Encodes bytes into token ids, emitted as little-endian unsigned 32-bit integers.

    A state consists of the pending input bytes and their candidate encodings. Candidate k holds the ids for all but
    the last k bytes, provided those k bytes are a token prefix. Leading ids shared by all candidates are emitted
    immediately, so lookahead is bounded by the vocabulary, not the input. The cached states and transitions are
    reset after ``max_moves`` transitions have been cached.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_moves: int = 400_000) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks, self._max_moves = ranks, max_moves
        self._ids = {
            token: rank.to_bytes(ID_BYTES, "little") for token, rank in ranks.items()
        }
        self._prefixes = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self._stages: dict[bytes, list[_Stage]] = {}
        # State ids are multiples of 256, so state + byte is a unique transition key.
        self._moves: dict[int, tuple[bytes, int]] = {}
        self._states: dict[int, tuple[bytes, tuple[bytes | None, ...]]] = {}
        self._numbers: dict[bytes, int] = {}
        self._number(b"", (b"",))

    def encode(self, pre_token: bytes) -> bytes:
        """Encode one pre-token. An exact vocabulary match returns its id, even if merges would not produce it."""
        if pre_token in self._ids:
            return self._ids[pre_token]
        output = []
        state = _START
        transitions = self._moves
        for byte in pre_token:
            emitted, state = transitions.get(state + byte) or self._add_move(
                state, byte
            )
            output.append(emitted)
        output.append(self._states[state][1][0])
        return b"".join(output)

    def longest_lookahead(self) -> int:
        """Return the maximum number of pending bytes in any cached state."""
        return max(map(len, self._numbers))

    def _add_move(self, state: int, byte: int) -> tuple[bytes, int]:
        pending, candidates = self._states[state]
        if len(self._moves) >= self._max_moves:
            for cache in (self._moves, self._states, self._numbers):
                cache.clear()
            self._number(b"", (b"",))
            state = self._number(pending, candidates)
        pending += bytes([byte])
        viable = {
            k: ids
            for k, ids in enumerate(candidates, 1)
            if ids is not None and pending[-k:] in self._prefixes
        }
        last_token_len = next(
            k for k, ids in viable.items() if self._may_follow(ids, pending[-k:])
        )
        viable[0] = viable[last_token_len] + self._ids[pending[-last_token_len:]]

        prefix_len = len(commonprefix(list(viable.values()))) // ID_BYTES * ID_BYTES
        emitted = viable[0][:prefix_len]
        for offset in range(0, prefix_len, ID_BYTES):
            pending = pending[
                len(self._stages[emitted[offset : offset + ID_BYTES]][-1].first) :
            ]
        next_candidates = tuple(
            viable[k][prefix_len:] if k in viable else None
            for k in range(max(viable) + 1)
        )
        transition = self._moves[state + byte] = (
            emitted,
            self._number(pending, next_candidates),
        )
        return transition

    def _number(self, pending: bytes, candidates: tuple[bytes | None, ...]) -> int:
        if pending not in self._numbers:
            self._numbers[pending] = state_id = 256 * len(self._numbers)
            self._states[state_id] = (pending, candidates)
        return self._numbers[pending]

    def _may_follow(self, ids: bytes, token: bytes) -> bool:
        """Check that no merge crosses the boundary between the last id and ``token`` when replayed in rank order."""
        if token not in self._ids or not (right := self._compiled(token)):
            return False
        if not ids:
            return True
        left, i, j = self._stages[ids[-ID_BYTES:]], 0, 0
        while True:
            boundary_rank = self._ranks.get(left[i].last + right[j].first, math.inf)
            # On a rank tie, the leftmost pair merges first.
            if (
                boundary_rank < left[i].next_rank
                and boundary_rank <= right[j].next_rank
            ):
                return False
            if left[i].next_rank == right[j].next_rank == math.inf:
                return True
            i, j = (i + 1, j) if left[i].next_rank <= right[j].next_rank else (i, j + 1)

    def _compiled(self, token: bytes) -> list[_Stage]:
        """Return the token's merge sequence, or an empty list if merging its bytes does not produce it."""
        if (token_id := self._ids[token]) not in self._stages:
            parts = [bytes([byte]) for byte in token]
            stages = []
            while True:
                merges = [
                    (self._ranks.get(a + b, math.inf), pos)
                    for pos, (a, b) in enumerate(zip(parts, parts[1:]))
                ]
                rank, pos = min(merges, default=(math.inf, 0))
                stages.append(_Stage(parts[0], parts[-1], rank))
                if rank == math.inf:
                    break
                parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
            self._stages[token_id] = stages if len(parts) == 1 else []
        return self._stages[token_id]


# A UTF-8 decoder state lists the valid ranges for the character's remaining continuation bytes (RFC 3629).
_TAIL = range(0x80, 0xC0)
_AFTER_LEAD = {
    **dict.fromkeys(range(0xC2, 0xE0), (_TAIL,)),
    **dict.fromkeys(range(0xE1, 0xF0), (_TAIL, _TAIL)),
    **dict.fromkeys(range(0xF1, 0xF4), (_TAIL, _TAIL, _TAIL)),
    0xE0: (range(0xA0, 0xC0), _TAIL),
    0xED: (range(0x80, 0xA0), _TAIL),
    0xF0: (range(0x90, 0xC0), _TAIL, _TAIL),
    0xF4: (range(0x80, 0x90), _TAIL, _TAIL),
}


class StreamingDecoder:
    """Decodes token ids incrementally, buffering characters that are split across tokens."""

    def __init__(self, tokens: Mapping[int, bytes]) -> None:
        self._tokens, self._held = tokens, b""

    def feed(self, ids: Iterable[int]) -> str:
        """Decode ``ids`` and return the newly completed characters. Invalid bytes are replaced with U+FFFD."""
        try:
            data = self._held + b"".join(map(self._tokens.__getitem__, ids))
        except KeyError as exc:
            raise ValueError(f"the vocabulary has no id {exc}") from None
        # UTF-8 is self-synchronizing, so the last three bytes determine the decoder state.
        state, char_start = (), 0
        for pos in range(max(0, len(data) - 3), len(data)):
            if state and data[pos] in state[0]:
                state = state[1:]
            else:
                state = _AFTER_LEAD.get(data[pos], ())
                char_start = pos
        complete_len = char_start if state else len(data)
        self._held = data[complete_len:]
        return data[:complete_len].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer at the end of the stream. An incomplete character is replaced with U+FFFD."""
        remaining, self._held = self._held, b""
        return remaining.decode(errors="replace")
