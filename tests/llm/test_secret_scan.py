"""All credentials in this module are synthetic test data."""

import math
import random
import re
import string
from collections import Counter
from hashlib import sha256

import pytest

from stayscore.llm import jobs, secret_scan, stages
from stayscore.llm.automata import Automaton
from stayscore.session import create_small_df
from tests.llm.awkward import collect_multiset, documents, generate_prose

HEX = "0123456789abcdef"
ALPHANUMERIC = string.ascii_letters + string.digits
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def random_text(seed, alphabet, length):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def pattern_spans(text):
    spans = [
        (kind, *match.span(group))
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_spans_match_reference_regex_search(spark):
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "to\u212aen",
        "Passwd",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "😀é",
    ]
    fragments += ["AKIA", "ABC123XYZ", "0af" * 5]
    fragments += ["token=", "secret = '", "AKIA" + "Q7" * 8]
    rows = [(n, random_text(n, fragments, 25)) for n in range(400)]
    docs = documents(spark, rows)
    findings_df = secret_scan.find_secrets(docs, secret_scan.learn_formats(docs))
    spans = {
        row.doc_id: [tuple(span) for span in row.secrets if span.kind != "format"]
        for row in findings_df.collect()
    }
    assert spans == {doc_id: pattern_spans(text) for doc_id, text in rows}
    assert {kind for doc_spans in spans.values() for kind, *_ in doc_spans} == set(
        PATTERNS
    )
    assert findings_df.columns == [*docs.columns, "secrets"]


def test_edge_case_texts_without_secrets_have_no_credential_findings(spark, corpus):
    folder, rows = corpus
    actual = collect_multiset(
        jobs.secret_findings(spark, folder),
        "doc_id",
        "n_assign",
        "n_access",
        "base_sha256",
        "spans",
    )
    expected = [
        (doc_id, ",".join(":".join(map(str, span)) for span in pattern_spans(text)))
        for doc_id, text in rows
    ]
    assert actual == Counter(
        (doc_id, 0, 0, sha256(spans.encode()).hexdigest(), spans)
        for doc_id, spans in expected
    )


def test_assignment_span_covers_name_through_end_of_value(spark, tmp_path):
    # These credentials are synthetic test data.
    expected = {
        f'😀 Token = "{"0af" * 8}"': "assign:2:35,hex:11:35",
        f"secret=short my_api_key:AKIA{'Q7' * 8}": "assign:16:44,access:24:44",
        "password=12345": "",
    }
    create_small_df(
        spark, enumerate(expected), "doc_id long, text string"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_multiset(
        jobs.secret_findings(spark, tmp_path), "doc_id", "spans", "base_sha256"
    )
    assert actual == Counter(
        (n, spans, sha256(spans.encode()).hexdigest())
        for n, spans in enumerate(expected.values())
    )


def test_learned_format_is_detected_outside_assignments(spark):
    def generate_internal_key(seed):
        return "acme_" + random_text(seed, ALPHANUMERIC, 22)

    labelled = [
        f"{generate_prose(n, 20)} api_key = '{generate_internal_key(n)}' password={random_text(n, HEX, 18)}"
        for n in range(60)
    ]
    secrets = [generate_internal_key(n) for n in range(100, 130)]
    secrets += ["ghp_" + random_text(n, ALPHANUMERIC, 36) for n in range(1, 31)]
    token_specs = [
        (alphabet, size)
        for alphabet in (string.digits, ALPHANUMERIC)
        for size in (18, 27)
    ]
    benign = [random_text(n, *spec) for n in range(200, 210) for spec in token_specs]
    benign += [
        "characteristically",
        "acme/docs/getting-started/v2",
        "internationalisation",
        "INTERNATIONALISATION",
    ]
    docs = documents(
        spark,
        enumerate([*labelled, *[f"é see {token}." for token in secrets + benign]]),
    )
    findings = secret_scan.find_secrets(
        docs, secret_scan.learn_formats(docs, max_examples=100)
    ).collect()
    detected = {
        row.text[span.start : span.end]
        for row in findings
        for span in row.secrets
        if span.kind == "format"
    }
    assert detected == set(secrets)


@pytest.mark.parametrize("length", [160, 1_000])
def test_learned_long_key_is_detected_and_redacted_outside_assignments(spark, length):
    # These keys are synthetic test data.
    keys = ["acme_live_" + random_text(n, ALPHANUMERIC, length - 10) for n in range(80)]
    benign = [random_text(n, ALPHANUMERIC, length) for n in range(200, 210)] + [
        "ha" * length
    ]
    unlabelled = [f"see {token}." for token in keys[59:] + benign]
    docs = documents(
        spark, enumerate(unlabelled + [f"api_key = {key}" for key in keys[:60]])
    )
    findings = secret_scan.find_secrets(docs, secret_scan.learn_formats(docs)).collect()
    detected = {
        row.text[span.start : span.end]
        for row in findings
        for span in row.secrets
        if span.kind == "format"
    }
    assert detected == set(keys[59:])
    redacted = ["see [SECRET]."] * 21 + unlabelled[21:] + ["api_key = [SECRET]"] * 60
    assert collect_multiset(
        stages.redact_secrets(spark, docs, ""), "doc_id", "text"
    ) == Counter(enumerate(redacted))


def test_detects_keys_outside_training_length_range(spark):
    # These keys are synthetic test data.
    examples = {
        "house": [
            "acme_live_" + random_text(n, ALPHANUMERIC, 30 + n % 10) for n in range(200)
        ]
    }
    formats = secret_scan.learn_formats(
        documents(spark, [(1, "nothing here")]), examples
    )
    for length in (28, 41):
        assert formats.is_secret(
            "acme_live_" + random_text(1_000, ALPHANUMERIC, length)
        )
        assert not formats.is_secret(random_text(1_000, ALPHANUMERIC, 10 + length))


def test_frequent_benign_tokens_outside_sample_suppress_false_positives(spark):
    # These passwords and words are synthetic test data.
    examples = {"house": [random_text(n, "abcdef", 18) for n in range(100)]}
    numbers = [random_text(n, string.digits, 18) for n in range(300)]
    words = sorted(
        (random_text(n, "abcdef", 18) for n in range(200, 250)),
        key=secret_scan._hash_sort_key,
    )[-3:]
    baseline_formats = secret_scan.learn_formats(
        documents(spark, enumerate(numbers)), examples, max_examples=20
    )
    assert all(map(baseline_formats.is_secret, words))

    docs = documents(spark, enumerate(numbers + [" ".join(words)] * 1_000))
    single_partition, multi_partition = (
        secret_scan.learn_formats(docs.repartition(n), examples, max_examples=20)
        for n in (1, 5)
    )
    assert not any(map(single_partition.is_secret, words))
    assert single_partition == multi_partition
    assert math.exp(single_partition.ordinary.moves[0]["a"][0]) == pytest.approx(
        3_000 / 3_300 / 6, rel=1e-3
    )


def test_redaction_masks_overlapping_secrets_once_and_keeps_all_rows(spark):
    unredacted = f'é token = "{"0af" * 10}", then AKIA{"Q7" * 8}.'
    rows = [
        (1, unredacted, 0),
        (1, unredacted, 0),
        (2, None, None),
        (None, "", 0),
        (3, "clean", 99),
    ]
    docs = create_small_df(spark, rows, "doc_id long, text string, n_chars long")
    redacted = 'é token = "[SECRET]", then [SECRET].'
    assert collect_multiset(stages.redact_secrets(spark, docs, ""), "*") == Counter(
        [(1, redacted, len(redacted))] * 2 + rows[2:]
    )


def test_state_merging_preserves_prefix_and_collapses_variable_length_suffix_into_loop():
    lengths = [int(random.Random(-n).expovariate(1 / 20)) for n in range(300, 600)]
    automaton = Automaton.inferred(
        "key-" + random_text(n, HEX, length) for n, length in enumerate(lengths)
    )
    assert len(automaton.moves) == 5
    unseen = random_text(1_000, HEX, 20)
    assert automaton.log_likelihood("key-" + unseen) == pytest.approx(
        20 * math.log(20 / 21 / 16) - math.log(21), abs=1
    )
    assert (
        automaton.log_likelihood("yek-" + unseen)
        < automaton.log_likelihood("key-" + unseen) - 20
    )


def test_two_prefixes_share_states_for_fixed_length_suffix():
    automaton = Automaton.inferred(
        ("live_", "test_")[n % 2] + random_text(n, HEX, 20) for n in range(300)
    )
    assert len(automaton.moves) == 1 + 2 * 3 + 1 + 21
    unseen = "test_" + random_text(1_000, HEX, 20)
    assert automaton.log_likelihood(unseen) == pytest.approx(
        -math.log(2 * 16**20), abs=1
    )
    assert automaton.log_likelihood(unseen + "0") < automaton.log_likelihood(unseen) - 8
