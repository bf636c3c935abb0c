"""Small test cases with hand-calculated expected results."""

import math

import pytest

from stayscore.operators import drift
from stayscore.plans import dashboard, run_scores, searches, traffic
from stayscore.session import create_small_df
from tests.odd_tables import at
from tests.support import collect_rows, write_table

# Sorted by descending probability, the labels are 1 0 1 1 0 0 1 0; the first four are predicted positive.
SCORES = [
    (1, 0.9),
    (0, 0.8),
    (1, 0.7),
    (1, 0.6),
    (0, 0.4),
    (0, 0.3),
    (1, 0.2),
    (0, 0.1),
]


def select_expected_fields(row, expected):
    return {name: row[name] for name in expected}


def write_metric_samples(folder, series):
    """Write {(metric, label_set): values} as samples for instance 1 at 15-second intervals."""
    samples = [
        {
            "instance_id": 1,
            "metric": metric,
            "label_set": labels,
            "ts": at(15 * n),
            "value": value,
        }
        for (metric, labels), values in series.items()
        for n, value in enumerate(values)
    ]
    return write_table(folder, "metric_samples", samples)


def panel_at(df, seconds):
    return [row for row in collect_rows(df) if row["eval_ts"] == at(seconds)]


@pytest.mark.parametrize(
    "job, expected",
    [
        (
            run_scores.confusion_metrics,
            dict(tp=3, fp=1, fn=1, tn=3, f1=0.75, mcc=8 / 16, kappa=0.25 / 0.5),
        ),
        (
            run_scores.ranking_metrics,
            {"roc_auc": 11 / 16, "average_precision": (1 + 2 / 3 + 3 / 4 + 4 / 7) / 4},
        ),
        (
            run_scores.probability_losses,
            {"log_loss": -math.log(0.9 * 0.2 * 0.7 * 0.6) / 4},
        ),
        (run_scores.best_threshold, {"threshold": 0.6, "best_f1": 0.75}),
    ],
)
def test_classification_metrics_match_hand_calculated_values(
    spark, tmp_path, job, expected
):
    rows = [
        dict(
            run_id=1,
            customer_id=n,
            split="validation",
            churn=churn,
            probability=probability,
        )
        for n, (churn, probability) in enumerate(SCORES)
    ]
    (row,) = collect_rows(job(spark, write_table(tmp_path, "run_scores", rows)))
    assert select_expected_fields(row, expected) == pytest.approx(expected)


def test_drift_distances_and_bins_for_shifted_feature(spark):
    # Ages 20 and 40 (standard deviation 10) each shift up by 5. Gender goes from a 50/50 split to all 0.
    counts = [
        ("age", 20.0, 1, 0),
        ("age", 40.0, 1, 0),
        ("age", 25.0, 0, 1),
        ("age", 45.0, 0, 1),
    ]
    counts += [("gender", 0.0, 1, 2), ("gender", 1.0, 1, 0)]
    counts = create_small_df(
        spark, counts, "feature string, value double, base long, cur long"
    )
    scores = {
        row.feature: row.score for row in drift.two_sample_distances(counts).collect()
    }
    assert (scores["age"], scores["gender"]) == pytest.approx(
        (5 / 10, math.sqrt(0.75 * math.log(4 / 3)))
    )
    bins = sorted(drift.binned_shares(counts).filter("feature = 'age'").collect())
    assert [row.bin_low for row in bins] == [20 + 2.5 * n for n in range(10)]
    assert [row.n_reference for row in bins] == [1, 0, 0, 0, 0, 0, 0, 0, 1, 0]
    assert [row.current_share for row in bins] == [0, 0, 0.5, 0, 0, 0, 0, 0, 0, 0.5]


def test_counter_increase_and_rate_handle_reset(spark, tmp_path):
    folder = write_metric_samples(tmp_path, {("predict_total", ""): [10, 16, 2, 6]})
    (hourly_row,) = dashboard.counter_increase(spark, folder).collect()
    assert (hourly_row.increase, hourly_row.n_resets) == (6 + 2 + 4, 1)
    assert [
        (row["line"], row["per_second"])
        for row in panel_at(dashboard.traffic_rate_panels(spark, folder), 45)
    ] == [("predictions", 12 / 60)]


def test_prediction_ratios_and_alert_levels(spark, tmp_path):
    deltas = {
        "total": 8,
        "errors_total": 2,
        "churn_total": 3,
        "probability_sum": 2,
        "probability_count": 8,
    }
    folder = write_metric_samples(
        tmp_path,
        {(f"predict_{name}", ""): [5, 5 + delta] for name, delta in deltas.items()},
    )
    (row,) = panel_at(dashboard.prediction_ratio_panels(spark, folder), 15)
    expected = {
        "error_pct": 25,
        "failure_pct": 20,
        "churn_pct": 37.5,
        "avg_probability": 0.25,
    }
    assert select_expected_fields(row, expected) == expected and (
        row["error_level"],
        row["churn_level"],
    ) == ("red", "yellow")


def test_quantiles_are_interpolated_within_bucket(spark, tmp_path):
    # Of 100 observations, 40 are <= 0.1 and 96 are <= 0.5; p99 lies above the last finite bucket bound.
    counts = {"0.1": 40, "0.5": 96, "+Inf": 100}
    series = {
        ("predict_latency_seconds_bucket", f'le="{le}"'): [0, n]
        for le, n in counts.items()
    }
    series |= {
        ("http_request_duration_seconds_bucket", f'endpoint="/",le="{le}"'): [0, n]
        for le, n in counts.items()
    }
    folder = write_metric_samples(tmp_path, series)
    expected = {"p50": 0.1 + 0.4 * 10 / 56, "p95": 0.1 + 0.4 * 55 / 56, "p99": 0.5}
    (model_row,) = panel_at(dashboard.model_latency_quantiles(spark, folder), 15)
    (endpoint_row,) = panel_at(dashboard.endpoint_latency_p95(spark, folder), 15)
    assert select_expected_fields(model_row, expected) == pytest.approx(
        expected
    ) and endpoint_row["p95"] == pytest.approx(expected["p95"])


def test_instance_availability_counts_outages(spark, tmp_path):
    (row,) = collect_rows(
        dashboard.instance_availability(
            spark, write_metric_samples(tmp_path, {("up", ""): [1, 0, 0, 1, 0, 1]})
        )
    )
    expected = {
        "n_down": 3,
        "availability": 0.5,
        "n_outages": 2,
        "longest_outage_scrapes": 2,
        "n_restarts": 0,
    }
    assert select_expected_fields(row, expected) == expected


def test_latency_buckets_include_upper_bound_and_ignore_duplicates(spark, tmp_path):
    common = {"instance_id": 1, "method": "GET", "endpoint": "/", "status": 200}
    requests = [
        common | {"request_id": n, "duration_s": s}
        for n, s in [(1, 0.005), (1, 0.005), (2, 0.3), (3, 9.0)]
    ]
    buckets = traffic.http_latency_buckets(
        spark, write_table(tmp_path, "http_requests", requests)
    ).collect()
    assert [
        row.n_at_most for row in sorted(buckets, key=lambda row: float(row.le))
    ] == [1] * 6 + [2] * 3 + [3]


def test_search_selects_first_candidate_on_tie(spark, tmp_path):
    settings = dict(run_id=1, grid="light", max_depth=3, n_estimators=200)
    fits = [
        settings
        | dict(
            candidate=candidate, fold=fold, train_f1=1.0, test_f1=score, fit_seconds=1.0
        )
        for candidate, score in enumerate([0.5, 0.75, 0.75])
        for fold in range(5)
    ]
    (row,) = searches.search_winners(
        spark, write_table(tmp_path, "search_fits", fits)
    ).collect()
    assert (row.best_candidate, row.cv_f1_best) == (1, 0.75)
