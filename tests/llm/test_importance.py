import numpy as np
import pyarrow as pa
import pytest

from stayscore.llm import importance, jobs
from stayscore.llm.corpus import bounded_sample
from stayscore.session import create_small_df
from tests.llm.awkward import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    generate_low_quality_text,
    generate_prose,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_predicts_held_out_labels(spark, sample_dir):
    docs, labels = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    scores = importance.resample(docs, labels.filter("doc_id % 2 = 0")).scores
    confusion_matrix = collect_multiset(
        scores.join(labels.filter("doc_id % 2 = 1"), "doc_id"), "quality", "kept"
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False]


def test_samples_top_k_gumbel_keys_with_likelihood_ratio_weights(spark):
    rows = [
        (n, generate_low_quality_text(n) if n % 5 == 0 else generate_prose(n, 30 + n))
        for n in range(200)
    ]
    n_buckets = 512
    docs = documents(spark, rows)
    labels = create_small_df(
        spark, [(n, int(n % 5 > 0)) for n in range(80)], LABELS_SCHEMA
    )
    sample = importance.resample(docs, labels, k=37, n_buckets=n_buckets)
    scores = sorted(sample.scores.collect(), key=lambda row: -row.gumbel_key)
    assert [row.kept for row in scores] == [True] * 37 + [False] * 163
    assert {row.doc_id for row in docs.filter(sample.is_drawn).collect()} == {
        row.doc_id for row in scores[:37]
    }

    buckets = [
        importance.hashed_ngrams(pa.array([text]), n_buckets)[1] for _, text in rows
    ]
    folds = [doc_buckets.sum() % importance.N_FOLDS for doc_buckets in buckets]
    pseudocount = importance.SMOOTHING * n_buckets
    for row in scores:
        train_ids = [n for n, fold in enumerate(folds) if fold != folds[row.doc_id]]
        raw_counts = (
            np.bincount(
                np.concatenate([buckets[n] for n in train_ids]), minlength=n_buckets
            )
            + 1
        )
        target_counts = np.bincount(
            np.concatenate([buckets[n] for n in train_ids if n < 80 and n % 5]),
            minlength=n_buckets,
        )
        p_raw = raw_counts / raw_counts.sum()
        p_target = (target_counts + pseudocount * p_raw) / (
            target_counts.sum() + pseudocount
        )
        log_ratios = np.log(p_target / p_raw)[buckets[row.doc_id]]
        assert row.log_weight == pytest.approx(
            log_ratios.mean() * min(len(log_ratios), importance.EXCERPT_NGRAMS)
        )
    noise = [row.gumbel_key - row.log_weight for row in scores]
    assert (np.mean(noise), np.std(noise)) == pytest.approx(
        (np.euler_gamma, np.pi / 6**0.5), abs=0.25
    )


def test_hashed_ngrams_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] * 2
    text_indices, buckets = importance.hashed_ngrams(pa.array(texts), 2**20)
    for i, text in enumerate(texts):
        assert sorted(buckets[text_indices == i]) == sorted(
            importance.hashed_ngrams(pa.array([text]), 2**20)[1]
        )
    assert len(importance.hashed_ngrams(pa.array(["Two words!?"]), 2**20)[1]) == 3 + 2


def test_keeps_all_rows_without_valid_negative_labels(spark, corpus):
    data_dir, rows = corpus
    labels = create_small_df(
        spark, [(100, 1), (100, 1), (3, None), (None, 0), (999, 0)], LABELS_SCHEMA
    )
    labels.write.parquet(f"{data_dir}/labels.parquet")
    scores = jobs.importance_sample(spark, data_dir).collect()
    assert sorted((row.doc_id for row in scores if row.kept), key=str) == sorted(
        (row[0] for row in rows), key=str
    )
    assert all(row.log_weight == 0 for row in scores if row.doc_id in (0, 1, 2))


def test_samples_nothing_with_no_labels_and_zero_k(spark):
    scores = importance.resample(
        documents(spark, EDGE_CASE_ROWS), create_small_df(spark, [], LABELS_SCHEMA), k=0
    ).scores
    assert collect_multiset(scores, "log_weight", "kept") == {
        (0.0, False): len(EDGE_CASE_ROWS)
    }


def test_bounded_sample_is_independent_of_partitioning(spark):
    first, second = (
        collect_multiset(bounded_sample(spark.range(0, 5_000, 1, n), "id", 40), "id")
        for n in (1, 5)
    )
    assert first == second and len(first) == 40
