"""Quality filtering by weak supervision, using only built-in DataFrame functions.

Each rule votes on a document or abstains, and a label model weights the votes. Unlike requiring all
rules to pass, this avoids rejecting a document because of a single failed rule.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    char,
    col,
    element_at,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    size,
    sort_array,
    split,
    substr,
    transform,
    try_divide,
    when,
    xxhash64,
)

from stayscore.functions.structs import let, record
from stayscore.llm.corpus import select_id_and_text, text_hash
from stayscore.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from stayscore.session import materialize

# In JVM regexes, whitespace is the space character and U+0009 to U+000D.
WORD = r"\S+"
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8


class Rule(NamedTuple):
    """Labeling function on a ratio of signals: bad above ``bad_above``, good up to ``good_up_to``, else abstain."""

    name: str
    part: str
    whole: str
    good_up_to: float
    bad_above: float

    def vote(self) -> Column:
        ratio = try_divide(self.part, self.whole)
        return (
            when(ratio > self.bad_above, BAD)
            .when(ratio <= self.good_up_to, GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols", "n_words", 0.02, 0.1),
    Rule("marks", "n_marks", "word_chars", 0.1, 0.2),
    Rule("capitals", "n_capitals", "word_chars", 0.12, 0.4),
    Rule("letterless_words", "n_letterless_words", "n_words", 0.08, 0.2),
    Rule("garbled_words", "n_garbled_words", "n_words", 0.15, 0.35),
    Rule("mark_runs", "n_mark_runs", "n_words", 0.02, 0.1),
    Rule("long_words", "word_chars", "n_words", 9, 12),
    Rule("open_lines", "n_open_lines", "n_lines", 0.4, 0.85),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.1, 0.35),
    Rule("repeated_passages", "n_repeat_words", "n_words", 0.1, 0.3),
    Rule("stutter", "n_stutters", "n_words", 0.06, 0.2),
    Rule("small_vocabulary", "expected_vocabulary", "n_distinct_words", 1.2, 1.5),
)


class Assessment(NamedTuple):
    """Per-document quality results and the label model that produced them."""

    verdicts: DataFrame
    model: LabelModel


def assess_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> Assessment:
    """Return the ``compute_signals`` columns plus ``votes``, ``quality_probability``, ``base_failed`` and ``kept``.

    A text always fails if it has fewer than 20 words or over 30% of its words are in repeated passages. Otherwise
    it is kept if its posterior probability is at least ``min_probability``. The model is fitted on all rows.

    Texts are read once and never shuffled. A null or empty text has no words and fails. Null and duplicate
    ids are passed through, each duplicate row gets its own result row, and other columns are ignored.
    """
    votes_df = materialize(
        compute_signals(docs).withColumn(
            "votes", array(*[rule.vote() for rule in rules])
        )
    )
    model = LabelModel.fitted(votes_df, "votes", len(rules))
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    scored = votes_df.withColumns(
        {
            "quality_probability": model.posterior(col("votes")),
            "base_failed": base_failed,
        }
    )
    passes_filter = ~col("base_failed") & (
        col("quality_probability") >= min_probability
    )
    return Assessment(scored.withColumn("kept", passes_filter), model)


def compute_signals(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the counts used by the rules, each computed over the full text.

    Lines are split on line feeds and counted only if they contain a word. ``n_repeat_words`` counts the words
    covered by duplicate word 8-grams. Most regexes run on the text's much shorter *shape*, in which each
    run of non-uppercase letters is collapsed to a single ``a``.
    """
    parsed = select_id_and_text(docs).select(
        "doc_id",
        text_hash().alias("text_hash"),
        regexp_extract_all("text", lit(WORD), 0).alias("words"),
        F.filter(split("text", "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        regexp_replace("text", r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "a").alias("shape"),
    )
    words = col("words")
    lines = col("lines")
    shape = col("shape")
    n_words = size(words)

    def count_chars_excluding(pattern: str) -> Column:
        return length(regexp_replace(shape, pattern, ""))

    counts = {
        "n_words": n_words,
        "word_chars": length(array_join(words, "")),
        "n_symbols": count_chars_excluding(r"[^#*$%&|<>]+"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_window_words(words),
        "n_lines": size(lines),
        "n_open_lines": size(
            F.filter(lines, lambda line: ~right(line, lit(3)).rlike("[.!?…。！？।؟]"))
        ),
        "n_capitals": count_chars_excluding(r"\P{Lu}+"),
        "n_marks": count_chars_excluding(r"[\s\p{L}\p{N}]+"),
        "n_letterless_words": regexp_count(shape, lit(r"(?<!\S)[^\s\p{L}]++(?!\S)")),
        "n_garbled_words": regexp_count(
            shape, lit(r"(?:[\p{S}#*%&@_\\]|[!?,;:]{2})\S*")
        ),
        "n_mark_runs": regexp_count(shape, lit(r"(\p{Punct})\1\p{Punct}*")),
        "n_stutters": size(
            F.filter(words, lambda word, idx: word == get(words, idx - 1))
        ),
        "n_distinct_words": size(array_distinct(words)),
        # In prose, vocabulary size grows linearly with length at first, then follows a power law (Heaps' law).
        "expected_vocabulary": least(0.7 * n_words, 4 * F.pow(n_words, 2 / 3)),
    }
    return parsed.select(
        "doc_id",
        "text_hash",
        *[count.cast("long").alias(name) for name, count in counts.items()],
    )


def _count_repeated_window_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    N-grams are fingerprinted using one byte per word. Those with matching fingerprints are then compared
    by their words, so the count is exact.
    """
    starts = sequence(lit(1), size(words) - (WINDOW_WORDS - 1))
    word_hashes = array_join(
        transform(words, lambda word: char(F.hash(word).bitwiseAND(127))), ""
    )

    def hash_ngrams(hash_bytes: Column) -> Column:
        return transform(
            starts, lambda start: xxhash64(substr(hash_bytes, start, lit(WINDOW_WORDS)))
        )

    def count(ngram_hashes: Column) -> Column:
        candidates = _starts_with_duplicate_key(
            starts, lambda start: element_at(ngram_hashes, start)
        )
        duplicates = _starts_with_duplicate_key(
            candidates,
            lambda start: array_join(F.slice(words, start, WINDOW_WORDS), " "),
        )
        has_candidates = size(array_distinct(ngram_hashes)) < size(ngram_hashes)
        return when(
            has_candidates, let(sort_array(duplicates), _count_covered_words)
        ).otherwise(0)

    return when(
        size(words) > WINDOW_WORDS,
        let(let(word_hashes.cast("binary"), hash_ngrams), count),
    ).otherwise(0)


def _starts_with_duplicate_key(
    starts: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the start positions whose key occurs more than once."""

    def find_duplicates(entries: Column) -> Column:
        def is_duplicate(entry: Column, idx: Column) -> Column:
            return (entry.key == get(entries, idx - 1).key) | (
                entry.key == get(entries, idx + 1).key
            )

        return F.filter(entries, is_duplicate)["start"]

    return let(
        sort_array(
            transform(starts, lambda start: record(key=key_fn(start), start=start))
        ),
        find_duplicates,
    )


def _count_covered_words(starts: Column) -> Column:
    increments = transform(
        starts,
        lambda start, idx: least(start - get(starts, idx - 1), lit(WINDOW_WORDS)),
    )
    return aggregate(increments, lit(0), lambda acc, n_words: acc + n_words)
