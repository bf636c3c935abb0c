from collections import defaultdict
from statistics import fmean

from stayscore.plans import rollout
from stayscore.schema import CATEGORICAL_FEATURES, DERIVED_FEATURES
from tests.brute_force import (
    ReferenceModel,
    derived,
    f1,
    is_finite,
    is_number,
    parse_json_object,
    deduplicate,
    roc_auc,
    round_half_even,
    valid_customers,
)
from tests.support import assert_same_rows, read_stored_rows, table_rows


def band(probability):
    return "High" if probability >= 0.6 else "Medium" if probability >= 0.35 else "Low"


def has_finite_inputs(call):
    return bool(call["inputs"]) and all(map(is_finite, call["inputs"].values()))


def test_replayed_calls_match_reference(spark, odd_dir, tmp_path):
    model = ReferenceModel(odd_dir)
    groups = defaultdict(list)
    changed_ids = set()
    for call in deduplicate(table_rows(odd_dir, "prediction_log"), "request_id"):
        old_prob = call["probability"]
        if (
            call["prediction"] is not None
            and has_finite_inputs(call)
            and is_finite(old_prob)
            and 0 <= old_prob <= 1
        ):
            new_prob = model.probability(derived(call["inputs"]))
            version = call["model_version"]
            label_delta = (new_prob > 0.5) - (call["prediction"] == 1)
            key = (
                "unknown" if version is None else version,
                band(old_prob),
                band(new_prob),
            )
            groups[key].append(
                (old_prob, new_prob, abs(new_prob - old_prob), label_delta)
            )
            changed_ids |= (
                {call["request_id"]}
                if label_delta or band(old_prob) != band(new_prob)
                else set()
            )
    expected = []
    for (version, old_band, new_band), calls in groups.items():
        old_prob, new_prob, shifts, label_deltas = zip(*calls, strict=True)
        expected.append(
            dict(
                old_version=version,
                old_band=old_band,
                new_band=new_band,
                new_version="odd",
                n_calls=len(calls),
            )
            | dict(
                n_to_churn=label_deltas.count(1),
                n_to_retain=label_deltas.count(-1),
                mean_old=fmean(old_prob),
                mean_new=fmean(new_prob),
            )
            | dict(mean_abs_shift=fmean(shifts), max_abs_shift=max(shifts))
        )
    assert_same_rows(rollout.replay_live_calls(spark, odd_dir, tmp_path), expected)
    assert sorted(
        row["request_id"] for row in read_stored_rows(spark, tmp_path, "changed_calls")
    ) == sorted(changed_ids)


def test_segment_risk_report_matches_reference(spark, odd_dir):
    model = ReferenceModel(odd_dir)
    segments = defaultdict(list)
    expected = []
    for row in valid_customers(odd_dir):
        for feature in CATEGORICAL_FEATURES:
            probability = model.probability(row)
            segments[feature, row[feature]].append(
                (row["churn"], probability, probability * row["monthly_charges"])
            )
    for (feature, code), segment_rows in segments.items():
        churn, probability, charges_at_risk = zip(*segment_rows, strict=True)
        bands, f1_score = list(map(band, probability)), f1(churn, probability)
        expected.append(
            dict(
                feature=feature,
                code=code,
                n_customers=len(segment_rows),
                churn_rate=fmean(churn),
            )
            | {
                f"n_{name.lower()}": bands.count(name)
                for name in ("High", "Medium", "Low")
            }
            | dict(
                mean_probability=fmean(probability),
                charges_at_risk=sum(charges_at_risk),
            )
            | dict(f1=f1_score, passes_gate=f1_score >= 0.72)
            | dict(roc_auc=roc_auc(churn, probability))
        )
    assert_same_rows(rollout.segment_risk_report(spark, odd_dir), expected)


def test_empty_input_returns_empty_reports(spark, empty_dir):
    assert rollout.replay_live_calls(spark, empty_dir).isEmpty()
    assert rollout.segment_risk_report(spark, empty_dir).isEmpty()


def test_traces_are_complete_and_written_idempotently(spark, data_dir, tmp_path):
    metadata_by_version = {
        row["model_version"]: parse_json_object(row["metadata"])
        for row in table_rows(data_dir, "model_versions")
    }
    calls = deduplicate(table_rows(data_dir, "prediction_log"), "request_id")
    expected = []
    for call in calls:
        metadata, contributions = (
            metadata_by_version.get(call["model_version"]) or {},
            call["contributions"] or [],
        )
        metrics = [
            float(value) if is_number(value) else None
            for value in map(metadata.get, ("val_f1", "churn_rate"))
        ]
        top_feature = (contributions[0] or {}).get("feature") if contributions else None
        response_fields = {
            "latency_ms": (
                round_half_even(call["latency_s"] * 1000, 2)
                if is_finite(call["latency_s"])
                else None
            ),
            "n_contributions": len(contributions),
            "top_feature": "N/A" if top_feature is None else top_feature,
        }
        expected.append(
            {
                name: call[name]
                for name in ("request_id", "ts", "prediction", "probability")
            }
            | {
                "model_version": call["model_version"] or "",
                "val_f1": metrics[0],
                "churn_rate_baseline": metrics[1],
            }
            | {
                "model_type": (
                    metadata["model_type"]
                    if isinstance(metadata.get("model_type"), str)
                    else ""
                )
            }
            | {
                name: derived(call["inputs"])[name] if has_finite_inputs(call) else None
                for name in DERIVED_FEATURES
            }
            | (
                dict.fromkeys(response_fields)
                if call["prediction"] is None
                else response_fields
            )
        )
    rollout.prediction_traces(spark, data_dir, tmp_path)
    assert_same_rows(rollout.prediction_traces(spark, data_dir, tmp_path), expected)
    span_counts = sorted(
        (row["request_id"], len(row["children"]))
        for row in read_stored_rows(spark, tmp_path, "traces")
    )
    assert span_counts == sorted(
        (call["request_id"], 0 if call["prediction"] is None else 3) for call in calls
    )
