"""Credential detection and redaction, using fixed regexes and formats inferred from labelled examples.

Three regexes detect and label the easily recognizable credentials. One automaton is inferred per kind of
labelled credential, plus a background automaton for the corpus's ordinary long tokens. Any long token that
is far more likely under a credential format than under the background model is also flagged as a secret.
"""

from __future__ import annotations

import heapq
import math
import random
import re
import string
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, coalesce, col, concat_ws, transform
from xxhash import xxh64_intdigest

from stayscore.llm.automata import Automaton
from stayscore.llm.corpus import bounded_sample, text_or_empty
from stayscore.llm.runtime import map_slices, prepare_workers, share, iter_slices
from stayscore.session import materialize

PATTERN_KINDS = ("assign", "access", "hex")
FORMAT_KIND = "format"

_ASSIGN = re.compile(
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII,
)
_MIN_ASSIGNED_CHARS = 6
_INSIDE_TOKENS = {
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}

_ALPHANUMERIC = string.ascii_letters + string.digits
_TOKEN_CHARS = _ALPHANUMERIC + "+/_-"
_MIN_TOKEN_CHARS = 16
_TOKEN_MASK = bytes(
    ord("x" if chr(byte) in _TOKEN_CHARS else " ") for byte in range(256)
)
_MASKED_TOKEN = re.compile(b"x" * _MIN_TOKEN_CHARS + b"+")
# (pattern, alphabet size) for numbers and words: a match is at least as likely as a uniform draw from that alphabet.
_PLAIN_TOKENS = (
    (re.compile(r"[0-9+/-]+"), 10),
    (re.compile(r"[A-Z]?[a-z_/-]+|[A-Z_/-]+"), 26),
)
_ORDINARY = "ordinary"

# Token formats published by their issuers: (prefix, alphabet of the random part, length of the random part).
PUBLISHED_FORMATS = (
    ("AKIA", string.ascii_uppercase + "234567", 16),
    ("ASIA", string.ascii_uppercase + "234567", 16),
    ("AIza", _ALPHANUMERIC + "_-", 35),
    ("ghp_", _ALPHANUMERIC, 36),
    ("glpat-", _ALPHANUMERIC + "_-", 20),
    ("npm_", _ALPHANUMERIC, 36),
    ("sk_live_", _ALPHANUMERIC, 24),
)

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class Span(NamedTuple):
    """A secret's offsets in code points (end exclusive). For an assignment, it covers at least the value."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretFormats:
    """One automaton per kind of credential, plus a background automaton for ordinary tokens."""

    credentials: Mapping[str, Automaton]
    ordinary: Automaton
    min_log_ratio: float

    def is_secret(self, token: str) -> bool:
        """Return whether any format's log-likelihood exceeds the uniform and background ones by ``min_log_ratio``.

        Every format scores the token. Length enters the likelihood as the probability of ending at that position.
        """
        best_score = max(
            (model.log_likelihood(token) for model in self.credentials.values()),
            default=-math.inf,
        )
        cutoff = best_score - self.min_log_ratio
        return cutoff > -len(token) * math.log(
            _alphabet_size(token)
        ) and cutoff > self.ordinary.log_likelihood(token)

    def spans(
        self, texts: pa.Array, with_names: bool = False
    ) -> Iterator[tuple[str, list[Span]]]:
        """Yield each text with its secret spans, ordered by start and then by kind."""
        for text, pattern_spans, candidates in _scan(texts, with_names):
            inferred_spans = [
                span
                for span in candidates
                if self.is_secret(text[span.start : span.end])
            ]
            yield text, sorted(
                pattern_spans + inferred_spans, key=lambda span: span.start
            )


def generate_format_examples(n: int = 200) -> dict[str, list[str]]:
    """Generate ``n`` random strings in each published format. None is a real credential."""
    rng = random.Random(0)
    return {
        prefix: [prefix + "".join(rng.choices(alphabet, k=length)) for _ in range(n)]
        for prefix, alphabet, length in PUBLISHED_FORMATS
    }


def learn_formats(
    docs: DataFrame,
    examples: Mapping[str, Collection[str]] | None = None,
    max_examples: int = 500,
    min_examples: int = 10,
    min_log_ratio: float = 8.0,
) -> SecretFormats:
    """Infer credential formats from the regex matches in all texts, plus additional ``examples`` keyed by kind.

    ``examples`` defaults to the published formats. For each kind found in the texts, and for ordinary tokens, up to
    ``max_examples`` distinct tokens of at least 16 characters are sampled, independently of partitioning. The
    ordinary sample determines only the background automaton's states; transitions are counted over every occurrence
    of an ordinary token. Kinds with fewer than ``min_examples`` are skipped. Null texts are treated as empty.
    """
    prepare_workers(docs.sparkSession)
    sample_fn = partial(_sample_tokens, limit=max_examples)
    texts = docs.select(text_or_empty().alias("text"))
    candidates = materialize(
        texts.mapInArrow(sample_fn, "kind string, token string").distinct()
    )
    labelled = defaultdict(set)
    for kind, n in candidates.groupBy("kind").count().collect():
        sample = bounded_sample(
            candidates.filter(col("kind") == kind), "token", max_examples, n
        )
        labelled[kind] = {row.token for row in sample.collect()}
    unlabelled = labelled.pop(_ORDINARY, ())
    for kind, tokens in (
        generate_format_examples() if examples is None else examples
    ).items():
        labelled[kind].update(tokens)
    credentials = {
        kind: Automaton.inferred(tokens)
        for kind, tokens in labelled.items()
        if len(tokens) >= max(1, min_examples)
    }
    baseline_formats = SecretFormats(credentials, Automaton.inferred([]), min_log_ratio)
    background = Automaton.inferred(
        token for token in unlabelled if _is_ordinary(token, baseline_formats)
    )
    count_fn = partial(
        _count_transitions,
        models=share(docs.sparkSession, (background, baseline_formats)),
    )
    counts = (
        texts.mapInArrow(count_fn, "state long, symbol string, n long")
        .groupBy("state", "symbol")
        .sum("n")
    )
    return SecretFormats(
        credentials, background.recounted(counts.collect()), min_log_ratio
    )


def find_secrets(
    docs: DataFrame, formats: SecretFormats, with_names: bool = False
) -> DataFrame:
    """Add ``secrets``: the spans (``kind``, ``start``, ``end``) in each full text, ordered by start and then by kind.

    An assignment's span covers its value or, if ``with_names`` is set, the full match starting at the name.
    Spans from different patterns may overlap. Spans of kind ``format`` are long tokens not covered by any pattern.
    A null or empty text has no spans. No shuffle is needed. All rows, including duplicates, and all columns are
    preserved, except that an existing ``secrets`` column is overwritten.
    """
    formats_bc = share(docs.sparkSession, formats)

    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [spans for _, spans in formats_bc.value.spans(texts, with_names)],
            _ARROW_SPANS_TYPE,
        )

    return docs.withColumn(
        "secrets", map_slices(text_or_empty(), find_spans, _SPANS_TYPE)
    )


def redact_secrets(
    docs: DataFrame, formats: SecretFormats, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret, or each group of overlapping secrets, with ``mask``. Null texts stay null."""
    formats_bc = share(docs.sparkSession, formats)

    def redact(texts: pa.Array) -> pa.Array:
        findings = formats_bc.value.spans(texts)
        return pa.array(
            [
                _mask_spans(text, spans, mask) if spans else None
                for text, spans in findings
            ],
            pa.string(),
        )

    return docs.withColumn(
        "text", coalesce(map_slices(text_or_empty(), redact, "string"), col("text"))
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def _alphabet_size(token: str) -> int:
    return next(
        (size for pattern, size in _PLAIN_TOKENS if pattern.fullmatch(token)),
        len(_TOKEN_CHARS),
    )


def _is_ordinary(token: str, baseline_formats: SecretFormats) -> bool:
    """Return whether to train the background model on a token. Unlabelled credentials would contaminate it."""
    return _alphabet_size(token) < len(_TOKEN_CHARS) or not baseline_formats.is_secret(
        token
    )


def _scan(
    texts: pa.Array, with_names: bool = False
) -> Iterator[tuple[str, list[Span], list[Span]]]:
    """Yield each text with its pattern matches, grouped by kind, and the long tokens they do not fully cover."""
    assignment_flags = pc.match_substring_regex(texts, _ASSIGN.pattern).to_pylist()
    for text, has_assignment in zip(texts.to_pylist(), assignment_flags):
        matches = _ASSIGN.finditer(text) if has_assignment else []
        assignments = [
            match for match in matches if len(match[2]) >= _MIN_ASSIGNED_CHARS
        ]
        spans = [
            Span("assign", *match.span(0 if with_names else 2)) for match in assignments
        ]
        # Each code point encodes to one byte, so offsets in the mask match offsets in the text.
        mask = text.encode("ascii", "replace").translate(_TOKEN_MASK)
        tokens = [match.span() for match in _MASKED_TOKEN.finditer(mask)]
        for kind, pattern in _INSIDE_TOKENS.items():
            spans += [
                Span(kind, *match.span())
                for token in tokens
                for match in pattern.finditer(text, *token)
            ]
        covered = bytearray(len(text))
        for _, start, end in spans:
            covered[start:end] = b"\1" * (end - start)
        yield text, spans, [
            Span(FORMAT_KIND, start, end)
            for start, end in tokens
            if 0 in covered[start:end]
        ]


def _sample_tokens(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's sample candidates: the ``limit`` tokens with the lowest hashes for each kind."""
    samples: dict[str, set[str]] = defaultdict(set)
    for texts in (
        batch["text"][part] for batch in batches for part in iter_slices(batch["text"])
    ):
        for text, pattern_spans, tokens in _scan(texts):
            for kind, start, end in pattern_spans + tokens:
                if end - start >= _MIN_TOKEN_CHARS:
                    samples[_ORDINARY if kind == FORMAT_KIND else kind].add(
                        text[start:end]
                    )
        for kind, tokens in samples.items():
            samples[kind] = set(heapq.nsmallest(limit, tokens, key=_hash_sort_key))
    for kind, tokens in samples.items():
        yield pa.record_batch({"kind": [kind] * len(tokens), "token": sorted(tokens)})


def _count_transitions(
    batches: Iterator[pa.RecordBatch], models: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Count the background automaton's (state, symbol) transitions over the partition's ordinary tokens."""
    background, baseline_formats = models.value
    counts: Counter[tuple[int, str]] = Counter()
    for texts in (
        batch["text"][part] for batch in batches for part in iter_slices(batch["text"])
    ):
        unlabelled = Counter(
            text[start:end]
            for text, _, tokens in _scan(texts)
            for _, start, end in tokens
        )
        for token, n in unlabelled.items():
            if _is_ordinary(token, baseline_formats):
                for transition in background.transitions(token):
                    counts[transition] += n
    if counts:
        states, symbols = zip(*counts)
        yield pa.record_batch(
            {"state": list(states), "symbol": list(symbols), "n": list(counts.values())}
        )


def _hash_sort_key(token: str) -> int:
    """Return a sort key that matches the ordering of Spark's signed ``xxhash64``."""
    return xxh64_intdigest(token.encode(), 42) ^ 2**63


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
