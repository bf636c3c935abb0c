import math
from itertools import product
from random import Random

import numpy as np
import pytest

from stayscore.model.saved import serving_model
from stayscore.model.trees import with_derived
from stayscore.plans import explanations
from stayscore.schema import FEATURES, RAW_FEATURES, RAW_FIELDS
from tests.brute_force import (
    ReferenceModel,
    derived,
    f1,
    is_finite,
    deduplicate,
    format_decimal,
    round_half_even,
    valid_customers,
)
from tests.support import assert_same_rows, collect_rows, table_rows, write_table


@pytest.fixture(scope="module")
def few_dir(sample_dir, tmp_path_factory):
    """Write the full-size sample model and a customer subset small enough for brute-force explanations."""
    folder = write_table(
        tmp_path_factory.mktemp("few"),
        "subscribers",
        table_rows(sample_dir, "subscribers")[:120],
    )
    return write_table(folder, "serving_model", table_rows(sample_dir, "serving_model"))


parametrize_explainable_datasets = pytest.mark.parametrize(
    "data_dir", ["few", "odd", "empty"], indirect=True
)


def to_feature_batch(rows, feature_names):
    return np.array(
        [[row[name] for row in rows] for name in feature_names], dtype=float
    )


def test_batch_derived_features_match_row_wise_results(odd_dir):
    rows = valid_customers(odd_dir)
    assert np.array_equal(
        with_derived(to_feature_batch(rows, RAW_FEATURES)),
        to_feature_batch(rows, FEATURES),
    )


@parametrize_explainable_datasets
def test_leave_one_out_contributions_match_reference(spark, data_dir):
    model = ReferenceModel(data_dir)
    expected = [
        {"customer_id": row["customer_id"], "position": position} | entry
        for row in valid_customers(data_dir)
        for position, entry in enumerate(model.contributions(row), start=1)
    ]
    assert_same_rows(
        explanations.leave_one_out_contributions(spark, data_dir), expected
    )


@parametrize_explainable_datasets
def test_exact_shapley_values_and_summary_match_reference(spark, data_dir):
    model = ReferenceModel(data_dir)
    customers = valid_customers(data_dir)
    shap_rows = [model.shapley(row) for row in customers]
    expected = [
        {
            "customer_id": row["customer_id"],
            "feature": name,
            "feature_value": float(row[name]),
            "shapley": shap_row[name],
        }
        | {"base_value": model.log_odds({}, known=())}
        for row, shap_row in zip(customers, shap_rows, strict=True)
        for name in FEATURES
    ]
    assert_same_rows(explanations.shapley_values(spark, data_dir), expected)

    summary = [
        {
            "feature": name,
            "mean_abs_shapley": round_half_even(np.abs(shapley).mean(), 6),
            "min_shapley": shapley.min(),
            "max_shapley": shapley.max(),
            "direction": (
                np.corrcoef(values, shapley)[0, 1]
                if np.ptp(values) and np.ptp(shapley)
                else None
            ),
        }
        for name, values, shapley in zip(
            FEATURES,
            to_feature_batch(customers, FEATURES),
            to_feature_batch(shap_rows, FEATURES),
            strict=True,
        )
        if customers
    ]
    summary.sort(key=lambda row: (-row["mean_abs_shapley"], row["feature"]))
    ranked = [
        row | {"position": position} for position, row in enumerate(summary, start=1)
    ]
    assert_same_rows(explanations.shapley_summary(spark, data_dir), ranked)


def test_sampled_shapley_approximates_exact_values_and_is_deterministic(
    spark, few_dir, tmp_path
):
    model = ReferenceModel(few_dir)
    trees = serving_model(spark, few_dir).trees
    estimates = collect_rows(explanations.shapley_sampled(spark, few_dir))
    coalitions = np.array(list(product([False, True], repeat=13))).T
    weights = np.array([1 / (13 * math.comb(12, size)) for size in range(13)] + [0])
    signed_weights = np.where(
        coalitions,
        weights[coalitions.sum(axis=0) - 1],
        -weights[coalitions.sum(axis=0)],
    )
    errors = []
    for row in valid_customers(few_dir):
        masked_inputs = np.where(
            coalitions,
            to_feature_batch([row], RAW_FEATURES),
            to_feature_batch([model.means], RAW_FEATURES),
        )
        exact = dict(
            zip(
                RAW_FEATURES,
                signed_weights @ trees.probability(with_derived(masked_inputs)),
                strict=True,
            )
        )
        row_estimates = [
            estimate
            for estimate in estimates
            if estimate["customer_id"] == row["customer_id"]
        ]
        probabilities = model.probability(row), model.probability(derived(model.means))
        assert (
            row_estimates[0]["probability"],
            row_estimates[0]["base_probability"],
        ) == pytest.approx(probabilities)
        assert sum(estimate["shapley"] for estimate in row_estimates) == pytest.approx(
            probabilities[0] - probabilities[1], abs=1e-9
        )
        errors += [
            abs(estimate["shapley"] - exact[estimate["feature"]])
            for estimate in row_estimates
        ]
    assert len(errors) == len(estimates)
    assert np.mean(errors) <= 0.006 and np.quantile(errors, 0.99) <= 0.08

    write_table(tmp_path, "serving_model", [model.record])
    write_table(tmp_path, "subscribers", reversed(table_rows(few_dir, "subscribers")))
    assert_same_rows(explanations.shapley_sampled(spark, tmp_path), estimates)


def test_permutation_importance_approximates_mean_over_full_permutations(
    spark, data_dir
):
    customers = valid_customers(data_dir)
    trees = serving_model(spark, data_dir).trees
    batch = to_feature_batch(customers, FEATURES)
    labels = [row["churn"] for row in customers]
    rows = collect_rows(explanations.shuffled_feature_importance(spark, data_dir))
    assert sorted(row["feature"] for row in rows) == sorted(
        FEATURES if customers else []
    )
    for row in rows:
        permuted, scores = batch.copy(), []
        for seed in range(10):
            Random(seed).shuffle(permuted[FEATURES.index(row["feature"])])
            scores.append(f1(labels, trees.probability(permuted)))
        assert (row["n_rows"], row["baseline_f1"]) == (
            len(customers),
            f1(labels, trees.probability(batch)),
        )
        mean_drop = row["baseline_f1"] - np.mean(scores)
        assert row["f1_drop"] == pytest.approx(
            mean_drop, abs=2.5 / math.sqrt(len(customers))
        )
        assert row["f1_drop"] == 0 or any(
            node.feature == row["feature"] for node in trees.nodes
        )
    assert_same_rows(explanations.shuffled_feature_importance(spark, data_dir), rows)


def test_key_drivers_are_formatted_for_display(spark, data_dir):
    fields = {field.name: field for field in RAW_FIELDS}

    def format_feature_value(name, value):
        labels = dict(enumerate(fields[name].labels)) if name in fields else {}
        if name == "monthly_charges":
            return f"${int(math.copysign(math.floor(abs(value) + 0.5), value)) if abs(value) < 1e15 else format_decimal(value)}"
        return labels.get(value) or format_decimal(value) + {
            "tenure_months": " mo",
            "age": " yrs",
        }.get(name, "")

    expected = []
    for call in deduplicate(table_rows(data_dir, "prediction_log"), "request_id"):
        entries = [
            tuple(entry.values()) for entry in call["contributions"] or [] if entry
        ]
        valid_entries = [
            entry
            for entry in entries
            if entry[0] is not None and all(map(is_finite, entry[1:]))
        ]
        max_abs_contribution = max(
            (abs(contribution) for _, _, contribution in valid_entries), default=0
        )
        expected += [
            {
                "request_id": call["request_id"],
                "position": position,
                "display_name": fields[name].display_name if name in fields else name,
                "value_text": format_feature_value(name, value),
                "direction": "Churn" if contribution > 0 else "Retain",
                "bar_pct": (
                    100 * abs(contribution) / max_abs_contribution
                    if max_abs_contribution
                    else None
                ),
            }
            for position, (name, value, contribution) in enumerate(
                valid_entries[:6], start=1
            )
        ]
    assert_same_rows(explanations.key_drivers(spark, data_dir), expected)
