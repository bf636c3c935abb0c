import random
import re
from collections import Counter

import pytest

from stayscore.llm import jobs, quality_rules
from stayscore.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from stayscore.session import create_small_df
from tests.llm.awkward import (
    collect_multiset,
    documents,
    generate_low_quality_text,
    generate_prose,
)
from tests.support import physical_plan

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_and_base_check_match_reference_on_edge_cases(spark, corpus):
    folder, rows = corpus
    results = jobs.quality_verdicts(spark, folder).collect()
    assert Counter(row[:6] for row in results) == Counter(
        (doc_id, *reference_counts(text or "")) for doc_id, text in rows
    )
    for row in results:
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert row.kept == (not row.base_failed and row.quality_probability >= 0.5)


def test_overlapping_repeats_are_counted_exactly(spark):
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(["a ", "a ", "b ", "a\n"], k=n % 70)))
        for n in range(280)
    ]
    actual = collect_multiset(
        quality_rules.compute_signals(documents(spark, rows)), "doc_id", *COUNT_COLUMNS
    )
    assert actual == Counter((doc_id, *reference_counts(text)) for doc_id, text in rows)


@pytest.mark.parametrize("n_junk", [0, 4, 40, 300])
def test_rejects_junk_and_tolerates_one_failed_rule_at_any_junk_ratio(spark, n_junk):
    headings = [
        (n, "\n".join(line + " more" for line in generate_prose(n).split("\n")))
        for n in range(200, 230)
    ]
    clean = [(n, generate_prose(n)) for n in range(200)] + headings
    docs = documents(
        spark,
        clean
        + [(n, generate_low_quality_text(n)) for n in range(1_000, 1_000 + n_junk)],
    )
    results = {
        row.doc_id: row for row in quality_rules.assess_quality(docs).verdicts.collect()
    }
    assert all(BAD in results[doc_id].votes for doc_id, _ in headings)
    assert {doc_id for doc_id, row in results.items() if row.kept} == {
        doc_id for doc_id, _ in clean
    }


def test_verdicts_match_held_out_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labelled_df = jobs.quality_verdicts(spark, sample_dir).join(labels_df, "doc_id")
    confusion_matrix = collect_multiset(
        labelled_df.filter("n_words >= 20"), "quality", "kept"
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, True] <= 0.02 * confusion_matrix[0, False]
    )


def test_label_model_estimates_accuracies_without_ground_truth(spark):
    rng = random.Random(0)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]

    def simulate_votes(label):
        return [
            (
                ABSTAIN
                if rng.random() < 0.2
                else label if rng.random() < accuracy else -label
            )
            for accuracy in accuracies
        ]

    rows = [(simulate_votes(GOOD if n % 10 < 7 else BAD),) for n in range(5_000)]
    model = LabelModel.fitted(
        create_small_df(spark, rows, "votes array<int>"), "votes", len(accuracies)
    )
    assert model.accuracies() == pytest.approx(accuracies, abs=0.04)
    assert model.good_share == pytest.approx(0.7, abs=0.04)


def test_signals_plan_has_no_shuffle_or_python_udf_and_tokenizes_once(spark, small_dir):
    plan = physical_plan(
        quality_rules.compute_signals(
            spark.read.parquet(f"{small_dir}/documents.parquet")
        )
    )
    assert (
        not re.search("Exchange|Python|Arrow", plan)
        and plan.count("regexp_extract_all(text") == 1
    )
