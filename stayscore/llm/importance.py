"""Quality selection by importance resampling on hashed n-grams (Xie et al., 2023).

One bag-of-n-grams model is fitted on the target (the documents labelled good) and another on the whole raw
corpus. A document's importance weight is its likelihood ratio under the two models. Documents are sampled
without replacement in proportion to their weights, by adding Gumbel noise and taking the top k.

Documents are split into folds and scored with out-of-fold counts. This prevents leakage: a labelled document
would otherwise outscore an equivalent unlabelled one simply because it contributed to the target counts.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    floor,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from stayscore.llm.corpus import bounded_sample, select_id_and_text, text_or_empty
from stayscore.llm.runtime import map_slices, prepare_workers, share, iter_slices
from stayscore.llm.splitters import KEY_BITS, Target, find_splitters
from stayscore.session import materialize

# Log weights of longer texts are normalized to this many n-grams so that length does not dominate quality.
EXCERPT_NGRAMS = 256
# Average pseudo-counts per bucket in the target model, distributed according to the raw model.
SMOOTHING = 2
# Regardless of the labels, a document counts as good unless it is 100 times more likely under the raw model.
_MAX_THRESHOLD = -math.log(100)
N_FOLDS = 4
_COUNTS = [f"{model}_{fold}" for model in ("raw", "target") for fold in range(N_FOLDS)]
_KEYS_PER_NAT = 2.0**44

_SPACE, _WORD, _MARK = range(3)
_BYTE_KINDS = np.full(256, _WORD, np.uint8)
_BYTE_KINDS[list(string.whitespace.encode())] = _SPACE
_BYTE_KINDS[list(string.punctuation.encode())] = _MARK
_REPEAT_TOKEN = 1


class Sample(NamedTuple):
    """Resampling result: per-document ``scores`` and an ``is_drawn`` predicate that selects the sampled documents."""

    scores: DataFrame
    is_drawn: Column


def resample(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    seed: int = 0,
    n_buckets: int = 2**14,
    max_labels: int = 200_000,
) -> Sample:
    """Sample ``k`` documents. The scores have ``doc_id``, ``log_weight``, ``gumbel_key`` and ``kept``.

    ``labels`` assigns some ids a ``quality`` of 0 or 1; a sample of at most ``max_labels`` is used. The raw model
    is fitted on all documents. By default, k is the estimated number of good documents: those whose weight is above
    the threshold that best separates the labelled ones. If either class is missing, all documents are selected.

    Texts are never shuffled or sorted, and the noise is a hash of id and seed, so task retries are deterministic.
    A null or empty text has a log weight of 0. Null labels are ignored; conflicting labels resolve to the lower one.
    Null and duplicate ids are passed through. Rows tied at rank k are all included or all excluded, whichever
    brings the sample size closer to k. Extra columns are ignored.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    labelled = select_id_and_text(docs).join(
        broadcast(_sample_labels(labels, max_labels)), "doc_id", "left"
    )
    ratios = share(spark, _log_ratios(labelled, n_buckets))
    log_weight = map_slices(
        text_or_empty(),
        lambda texts: pa.array(_log_weights(texts, ratios.value)),
        "double",
    )
    weighted = materialize(
        labelled.select("doc_id", "quality", log_weight.alias("log_weight"))
    )
    keyed = weighted.withColumn("gumbel_key", col("log_weight") + _gumbel_noise(seed))
    cutoff = _top_k_cutoff(keyed, _estimate_good_count(weighted) if k is None else k)
    scores = keyed.select(
        "doc_id",
        "log_weight",
        "gumbel_key",
        (_descending_sort_key(col("gumbel_key")) < cutoff).alias("kept"),
    )
    return Sample(
        scores, _descending_sort_key(log_weight + _gumbel_noise(seed)) < cutoff
    )


def hashed_ngrams(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram.

    Tokens are runs of punctuation or runs of other non-whitespace characters. A bag of n-grams cannot detect
    repetitive text, so a token that repeats the previous one, or ends a trigram already seen in the same
    text, is replaced with a special repeat token.
    """
    text_idx, tokens = _hashed_tokens(texts)
    has_previous = np.diff(text_idx, prepend=-1) == 0

    def lag(values: np.ndarray) -> np.ndarray:
        return np.roll(values, 1) * has_previous

    trigrams = tokens + _splitmix64(lag(tokens + _splitmix64(lag(tokens))))
    is_repeat = pd.Index(
        trigrams ^ _splitmix64(text_idx.astype(np.uint64))
    ).duplicated() | (tokens == lag(tokens))
    tokens[is_repeat] = _REPEAT_TOKEN
    ngrams = _splitmix64(
        np.concatenate([tokens, (tokens + _splitmix64(lag(tokens)))[has_previous]])
    )
    return np.concatenate([text_idx, text_idx[has_previous]]), (
        ngrams % n_buckets
    ).astype(np.intp)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


# Tabulation hashing: a token's hash is the sum of one fixed random value per (byte, position modulo 16) pair.
_BYTE_HASHES = _splitmix64(
    np.arange(1, 16 * 256 + 1, dtype=np.uint64) * 0x9E3779B97F4A7C15
)


def _hashed_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(b" ".join([*encoded, b""]), np.uint8)
    kinds = _BYTE_KINDS.take(data)
    starts = np.flatnonzero(np.concatenate([[True], kinds[1:] != kinds[:-1]]))
    run_start = np.repeat(starts.astype(np.uint32), np.diff(starts, append=len(data)))
    offsets = np.arange(len(data), dtype=np.uint32) - run_start
    hashes = np.add.reduceat(_BYTE_HASHES.take((offsets & 15) << 8 | data), starts)
    is_token = kinds[starts] != _SPACE
    cumulative_tokens = np.searchsorted(
        starts[is_token], np.cumsum([len(text) + 1 for text in encoded])
    )
    return (
        np.repeat(np.arange(len(encoded)), np.diff(cumulative_tokens, prepend=0)),
        hashes[is_token],
    )


def _sample_labels(labels: DataFrame, max_labels: int) -> DataFrame:
    typed = labels.select(col("doc_id").cast("long"), col("quality").cast("int"))
    valid = typed.where(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    deduplicated = materialize(
        valid.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    )
    return bounded_sample(deduplicated, "doc_id", max_labels)


def _ngram_cells(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's text index and flat index into the bucket-by-fold table. Identical texts share a fold."""
    text_idx, buckets = hashed_ngrams(texts, n_buckets)
    folds = np.bincount(text_idx, buckets, len(texts)).astype(np.intp) % N_FOLDS
    return text_idx, buckets * N_FOLDS + folds[text_idx]


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros((2, n_buckets * N_FOLDS), np.int64)
    for batch in batches:
        is_target = batch["is_target"].to_numpy(zero_copy_only=False)
        for row_slice in iter_slices(batch["text"]):
            text_idx, cells = _ngram_cells(batch["text"][row_slice], n_buckets)
            raw += np.bincount(cells, minlength=len(raw))
            target += np.bincount(
                cells[is_target[row_slice][text_idx]], minlength=len(raw)
            )
    by_fold = np.vstack(
        [counts.reshape(n_buckets, N_FOLDS).T for counts in (raw, target)]
    )
    used_buckets = np.flatnonzero(by_fold.any(axis=0))
    yield pa.record_batch(
        [used_buckets, *[counts[used_buckets] for counts in by_fold]],
        ["bucket", *_COUNTS],
    )


def _log_ratios(labelled: DataFrame, n_buckets: int) -> np.ndarray:
    """Compute log p_target - log p_raw for each bucket and fold from out-of-fold counts."""
    texts = labelled.select("text", col("quality").eqNullSafe(1).alias("is_target"))
    schema = ", ".join(f"{name} long" for name in ("bucket", *_COUNTS))
    totals = (
        texts.mapInArrow(partial(_count_ngrams, n_buckets=n_buckets), schema)
        .groupBy("bucket")
        .sum(*_COUNTS)
    )
    counts = np.zeros((n_buckets, len(_COUNTS)))
    for bucket, *bucket_counts in totals.collect():
        counts[bucket] = bucket_counts
    raw, target = (
        by_fold.sum(axis=1, keepdims=True) - by_fold for by_fold in np.hsplit(counts, 2)
    )
    p_raw = (raw + 1) / (raw.sum(axis=0) + n_buckets)
    pseudo_count = SMOOTHING * n_buckets
    return np.log((target / p_raw + pseudo_count) / (target.sum(axis=0) + pseudo_count))


def _log_weights(texts: pa.Array, log_ratios: np.ndarray) -> np.ndarray:
    text_idx, cells = _ngram_cells(texts, len(log_ratios))
    length_norm = np.maximum(
        1, np.bincount(text_idx, minlength=len(texts)) / EXCERPT_NGRAMS
    )
    return np.bincount(text_idx, log_ratios.take(cells), len(texts)) / length_norm


def _gumbel_noise(seed: int) -> Column:
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), col("doc_id").cast("long")), 12) + 0.5
    ) / 2.0**52
    return -log(-log(uniform))


def _descending_sort_key(key: Column) -> Column:
    """Map keys to integers in reverse order. Length normalization keeps log weights well within the 2^15-nat range."""
    return 2 ** (KEY_BITS - 1) - floor(key * _KEYS_PER_NAT)


def _estimate_good_count(weighted: DataFrame) -> int:
    """Count documents whose log weight is above the midpoint of the gap that best separates the labelled classes."""
    quality = col("quality")
    by_bin = weighted.where(quality.isNotNull()).groupBy(floor("log_weight"))
    histogram = sorted(
        by_bin.agg(count_if(quality == 1), count_if(quality == 0)).collect()
    )
    bins, good_counts, junk_counts = np.array(histogram, np.int64).reshape(-1, 3).T
    error_reduction = np.cumsum(junk_counts - good_counts)[:-1]
    threshold = -math.inf
    if good_counts.any() and error_reduction.max(initial=0) > 0:
        best_split = error_reduction.argmax()
        threshold = min(
            float(bins[best_split] + 1 + bins[best_split + 1]) / 2, _MAX_THRESHOLD
        )
    return weighted.where(col("log_weight") >= threshold).count()


def _top_k_cutoff(keyed: DataFrame, k: int) -> int:
    if k < 0:
        raise ValueError("k must not be negative")
    keys = keyed.select(
        _descending_sort_key(col("gumbel_key")).alias("key"), lit(1).alias("size")
    )
    n_rows = keyed.count()
    return find_splitters(keys, n_rows, n_rows, [Target("rows", min(k, n_rows))])[0].key
