import re
from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import pytest

from stayscore.operators.instruments import (
    INPUT_EDGES,
    LATENCY_QUANTILES,
    MODEL_SECONDS_EDGES,
    REQUEST_SECONDS_EDGES,
)
from stayscore.plans import dashboard, traffic
from tests import odd_tables
from tests.brute_force import (
    assert_near_rank,
    is_finite,
    parse_finite_double,
    deduplicate,
)
from tests.support import (
    assert_same_rows,
    collect_rows,
    session_setting,
    read_stored_rows,
    table_rows,
    write_table,
)

LABEL_PAIR_PATTERN = r'[a-zA-Z_]\w*="(?:[^"\\]|\\.)*"'
SAMPLE_LINE_RE = re.compile(
    rf"([a-zA-Z_:][\w:]*)(?:\{{((?:{LABEL_PAIR_PATTERN}(?:,{LABEL_PAIR_PATTERN})*)?)\}})? (.*)",
    re.ASCII,
)


def parse_metric_samples(body):
    samples = {("up", ""): 1.0}
    for line in ["no body"] if body is None else body.split("\n"):
        if line and not line.startswith("#"):
            match = SAMPLE_LINE_RE.fullmatch(line)
            if not match or (
                match[3] not in ("NaN", "+Inf", "-Inf")
                and parse_finite_double(match[3]) is None
            ):
                return {("up", ""): 0.0}
            samples.setdefault((match[1], match[2] or ""), float(match[3]))
    return samples


def get_retained_store_rows(folder):
    rows = [
        {
            "instance_id": page["instance_id"],
            "metric": metric,
            "label_set": labels,
            "ts": page["ts"],
            "value": value,
        }
        | {"source": "page"}
        for page in table_rows(folder, "scrape_pages")
        for (metric, labels), value in parse_metric_samples(page["body"]).items()
    ]
    rows += [row | {"source": "stored"} for row in table_rows(folder, "metric_samples")]
    latest_ts = max((row["ts"] for row in rows), default=None)
    rows_by_key = {
        (row["instance_id"], row["metric"], row["label_set"], row["ts"]): row
        for row in rows
    }
    return [
        row
        for row in rows_by_key.values()
        if latest_ts - row["ts"] <= timedelta(days=30)
    ]


def test_ingested_samples_match_reference(spark, data_dir):
    assert_same_rows(
        dashboard.ingest_scrapes(spark, data_dir), get_retained_store_rows(data_dir)
    )


def test_incremental_ingestion_is_idempotent_and_expires_old_samples(
    spark, odd_dir, tmp_path
):
    pages = odd_tables.scrape_pages()
    early_pages = [page for page in pages if page["ts"] < odd_tables.at(1_000)]
    for i, (samples, batch) in enumerate(
        [(odd_tables.metric_samples(), early_pages), ([], pages), ([], early_pages)]
    ):
        folder = write_table(
            write_table(tmp_path / str(i), "metric_samples", samples),
            "scrape_pages",
            batch,
        )
        store_df = dashboard.ingest_scrapes(
            spark, folder, tmp_path / "out", service="churn"
        )
    assert_same_rows(store_df, get_retained_store_rows(odd_dir))
    assert {
        row["service"]
        for row in read_stored_rows(spark, tmp_path, "out", "metric_samples")
    } == {"churn"}
    invalid_keys = {
        (page["instance_id"], page["ts"])
        for page in pages
        if not parse_metric_samples(page["body"])["up", ""]
    }
    quarantined = read_stored_rows(spark, tmp_path, "out", "bad_pages")
    assert sorted((row["instance_id"], row["ts"]) for row in quarantined) == sorted(
        invalid_keys
    )


def test_deduplicates_samples_with_nulls_or_duplicate_keys(spark, tmp_path):
    base_row = {
        "instance_id": 1,
        "metric": "a",
        "label_set": "",
        "ts": odd_tables.at(0),
        "value": None,
    }
    null_rows = [
        base_row,
        *[
            base_row | {name: None, "value": 2.0}
            for name in ("instance_id", "metric", "label_set")
        ],
    ]
    duplicates = [
        base_row | {"metric": "b", "value": value} for value in (1.0, 5.0, 3.0)
    ]
    folder = write_table(
        tmp_path,
        "metric_samples",
        [*null_rows, *null_rows, *duplicates, base_row | {"ts": None}],
    )
    write_table(
        folder,
        "scrape_pages",
        [{"instance_id": 1, "ts": base_row["ts"], "body": "a 7\nb 7"}],
    )
    stored = [row | {"source": "stored"} for row in [*null_rows, duplicates[-1]]]
    up_sample = base_row | {"metric": "up", "value": 1.0, "source": "page"}
    assert_same_rows(dashboard.ingest_scrapes(spark, folder), [*stored, up_sample])


def test_quarantine_preserves_invalid_pages_even_if_expired_or_keys_are_null(
    spark, tmp_path
):
    now = odd_tables.at(40 * 86_400)
    expired_ts = odd_tables.at(0)
    # The malformed bodies are synthetic test data.
    invalid_pages = [
        {
            "instance_id": 1,
            "ts": now,
            "body": "a 1\n<html>",
            "fault": "unreadable line: <html>",
        },
        {
            "instance_id": 1,
            "ts": expired_ts,
            "body": "a",
            "fault": "unreadable line: a",
        },
        {"instance_id": 1, "ts": None, "body": "b", "fault": "unreadable line: b"},
        {"instance_id": None, "ts": now, "body": None, "fault": "fetch failed"},
    ]
    pages = [*invalid_pages, {"instance_id": 2, "ts": now, "body": ""}] * 2
    folder = write_table(
        write_table(tmp_path / "in", "scrape_pages", pages), "metric_samples", []
    )
    store_df = dashboard.ingest_scrapes(spark, folder, tmp_path / "out")
    up_sample = {"metric": "up", "label_set": "", "ts": now, "source": "page"}
    assert_same_rows(
        store_df,
        [
            up_sample | {"instance_id": instance, "value": float(instance == 2)}
            for instance in (1, None, 2)
        ],
    )
    assert_same_rows(
        read_stored_rows(spark, tmp_path, "out", "bad_pages"), invalid_pages
    )


def test_counter_exposition_round_trips_per_instance(spark, odd_dir, tmp_path):
    expected = defaultdict(lambda: {("up", ""): 1.0})
    for row in collect_rows(traffic.metrics_exposition(spark, odd_dir, tmp_path)):
        expected[f"instance_id={row['instance_id']}"][
            row["metric"], row["label_set"]
        ] = row["value"]
    pages = sorted(tmp_path.glob("counter_pages/*/*/*.txt"))
    assert [
        (page.parent.name, parse_metric_samples(page.read_text())) for page in pages
    ] == sorted(expected.items())


def test_approx_latency_percentiles_are_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for request in deduplicate(table_rows(data_dir, "http_requests"), "request_id"):
        if is_finite(request["duration_s"]):
            groups[request["ts"].date(), request["endpoint"]].append(
                request["duration_s"]
            )
    rows = collect_rows(traffic.latency_percentiles_approx(spark, data_dir))
    assert len(rows) == len(groups)
    for row in rows:
        durations = groups[row["request_date"], row["endpoint"]]
        assert (row["n"], row["max_seconds"]) == (len(durations), max(durations))
        for name, quantile in LATENCY_QUANTILES.items():
            assert_near_rank(row[name], quantile, durations)


def compute_expected_samples(folder):
    """Compute the metric samples a service would expose by replaying its logged requests."""
    samples = defaultdict(float)

    def increment(row, metric, amount, **labels):
        escape_table = str.maketrans({"\\": "\\\\", '"': '\\"', "\n": "\\n"})
        label_set = ",".join(
            f'{name}="{str(text).translate(escape_table)}"'
            for name, text in sorted(labels.items())
        )
        samples[row["instance_id"], metric, label_set] += amount

    def observe(row, metric, value, edges=(), **labels):
        is_valid = is_finite(value)
        increment(row, f"{metric}_count", is_valid, **labels)
        increment(row, f"{metric}_sum", value if is_valid else 0, **labels)
        for edge in [*map(float, edges), "+Inf"] if edges else []:
            increment(
                row,
                f"{metric}_bucket",
                is_valid and value <= float(edge),
                le=edge,
                **labels,
            )

    for request in deduplicate(table_rows(folder, "http_requests"), "request_id"):
        if is_finite(seconds := request["duration_s"]):
            labels = {name: request[name] for name in ("method", "endpoint")}
            observe(
                request,
                "http_request_duration_seconds",
                seconds,
                REQUEST_SECONDS_EDGES,
                **labels,
            )
    for call in deduplicate(table_rows(folder, "prediction_log"), "request_id"):
        response = {} if call["prediction"] is None else call
        inputs = call["inputs"] or {}
        observe(
            call,
            "predict_latency_seconds",
            response.get("latency_s"),
            MODEL_SECONDS_EDGES,
        )
        observe(call, "predict_probability", response.get("probability"))
        for name, edges in INPUT_EDGES.items():
            observe(call, f"feature_{name}", inputs.get(name), edges)
        for name in ("contract_type", "internet_service"):
            if inputs.get(name) is not None:
                increment(call, f"feature_{name}_total", 1, **{name: inputs[name]})
    return samples


def test_histogram_exposition_matches_replayed_requests(spark, data_dir, tmp_path):
    expected = pytest.approx(compute_expected_samples(data_dir))
    rows = traffic.histogram_exposition(spark, data_dir, tmp_path).collect()
    assert {row[:3]: row.value for row in rows} == expected
    parsed_samples = [
        ((int(page.parent.name.removeprefix("instance_id=")), *series), value)
        for page in tmp_path.glob("histogram_pages/*/*/*.txt")
        for series, value in parse_metric_samples(page.read_bytes().decode()).items()
        if series != ("up", "")
    ]
    assert len(parsed_samples) == len(rows) and dict(parsed_samples) == expected
    for page in tmp_path.glob("histogram_pages/*/*/*.txt"):
        edges = re.findall(
            r'^feature_tenure_months_bucket\{le="(.*)"', page.read_text(), re.MULTILINE
        )
        assert edges == sorted(edges, key=float)


def test_metric_page_has_sorted_families_with_headers_and_is_replaced_on_rerun(
    spark, odd_dir, tmp_path
):
    def sort_key(row):
        pairs = re.findall(LABEL_PAIR_PATTERN, row["label_set"], re.DOTALL)
        edges = [float(pair[4:-1]) for pair in pairs if pair.startswith("le=")]
        return (
            row["family"],
            ",".join(pair for pair in pairs if not pair.startswith("le=")),
            row["metric"],
            edges,
        )

    rows = collect_rows(traffic.metric_pages(spark, odd_dir, tmp_path))
    counters = {
        row[:3]: row.value
        for row in traffic.metrics_exposition(spark, odd_dir).collect()
    }
    expected = compute_expected_samples(odd_dir) | counters
    non_gauge_rows = [row for row in rows if row["kind"] != "gauge"]
    actual = {
        (row["instance_id"], row["metric"], row["label_set"]): row["value"]
        for row in non_gauge_rows
    }
    assert actual == pytest.approx(dict.fromkeys(actual, 0) | expected)
    before = {
        row["instance_id"]: row["folder"]
        for row in read_stored_rows(spark, tmp_path, "current_pages")
    }
    for instance, folder in before.items():
        instance_rows = sorted(
            (row for row in rows if row["instance_id"] == instance), key=sort_key
        )
        assert [row["position"] for row in instance_rows] == list(
            range(1, len(instance_rows) + 1)
        )
        (page,) = Path(folder).glob("*.txt")
        text, expected_lines = page.read_bytes().decode(), {}
        for row in instance_rows:
            expected_lines.setdefault(
                row["family"], [f"# TYPE {row['family']} {row['kind']}"]
            ).append(row["line"])
        assert [
            section.split("\n")[1:-1] for section in text.split("# HELP ")[1:]
        ] == list(expected_lines.values())
        assert parse_metric_samples(text) == {("up", ""): 1} | {
            (row["metric"], row["label_set"]): row["value"] for row in instance_rows
        }

    instance, at = min(before), odd_tables.at
    request = {
        "request_id": 1,
        "instance_id": instance,
        "method": "GET",
        "endpoint": "/",
        "status": 200,
    }
    model_info = [
        (instance, "a", 1, 1.0),
        (instance, "b", 1, 1.0),
        (instance, "c", 2, float("nan")),
        (-9, "d", 1, 1.0),
    ]
    samples = [
        dict(
            instance_id=instance_id,
            metric="model_info",
            label_set=f'version="{version}"',
            ts=at(second),
            value=value,
        )
        for instance_id, version, second, value in model_info
    ]
    folder = write_table(
        write_table(tmp_path / "in", "http_requests", [request]), "prediction_log", []
    )
    rerun_rows = traffic.metric_pages(
        spark, write_table(folder, "metric_samples", samples), tmp_path
    ).collect()
    assert {row.line for row in rerun_rows if row.value} == {
        'http_requests_total{endpoint="/",method="GET",status="200"} 1.0',
        'model_info{version="b"} 1.0',
    }
    assert {"predict_probability_sum 0.0", 'feature_age_bucket{le="20.0"} 0.0'} <= {
        row.line for row in rerun_rows
    }
    after = {
        row["instance_id"]: row["folder"]
        for row in read_stored_rows(spark, tmp_path, "current_pages")
    }
    assert after.keys() == before.keys() and [
        key for key in after if after[key] != before[key]
    ] == [instance]


def test_metric_pages_handle_nulls_and_duplicate_ids_without_splitting_across_tasks(
    spark, empty_dir, tmp_path
):
    base_row = {
        "request_id": 1,
        "instance_id": 1,
        "method": "GET",
        "endpoint": "/",
        "status": 200,
        "duration_s": 0.5,
    }
    overrides = [
        {},
        {"duration_s": 0.25},
        {"status": 500},
        {"instance_id": None},
        {"instance_id": 2, "endpoint": None},
    ]
    folder = write_table(
        tmp_path / "in",
        "http_requests",
        [base_row | override for override in overrides] * 2,
    )
    write_table(write_table(folder, "prediction_log", []), "metric_samples", [])
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        rows = sorted(
            traffic.metric_pages(spark, folder, tmp_path).collect(),
            key=lambda row: row.position,
        )
    assert [
        row.line
        for row in rows
        if row.instance_id == 1 and row.value and "_bucket" not in row.metric
    ] == [
        'http_request_duration_seconds_count{endpoint="/",method="GET"} 2.0',
        'http_request_duration_seconds_sum{endpoint="/",method="GET"} 0.75',
        'http_requests_total{endpoint="/",method="GET",status="200"} 1.0',
        'http_requests_total{endpoint="/",method="GET",status="500"} 1.0',
    ]
    for instance in (1, 2, None):
        (page,) = tmp_path.glob(
            f"metric_pages/*/instance_id={instance or '__HIVE_DEFAULT_PARTITION__'}/*.txt"
        )
        lines, instance_rows = page.read_text().splitlines(), [
            row for row in rows if row.instance_id == instance
        ]
        assert [line for line in lines if not line.startswith("#")] == [
            row.line for row in instance_rows
        ]
        assert len(lines) == len(instance_rows) + 2 * len(
            {row.family for row in instance_rows}
        )
    assert traffic.metric_pages(spark, empty_dir).isEmpty()


def test_all_health_statuses_and_status_board_from_stored_samples(spark, tmp_path):
    bodies = [
        None,
        "predict_total 1",
        "model_loaded 0",
        'model_loaded 1\nmodel_info{version="unknown"} 1',
        'model_loaded 1\nmodel_info{f1="N/A",version="V1"} 1\nmodel_info{version="v1"} NaN',
        'model_loaded 1\nmodel_info{version="v1",type="a\\"b",f1="0.75"} 1\nmodel_info{version="u"} 1',
    ]
    pages = [
        {"instance_id": i, "ts": odd_tables.at(300), "body": body}
        for i, body in enumerate(bodies)
    ]
    stale_sample = {
        "instance_id": 1,
        "metric": "model_loaded",
        "label_set": "",
        "ts": odd_tables.at(0),
        "value": 1.0,
    }
    folder = write_table(
        write_table(tmp_path / "in", "scrape_pages", pages * 2),
        "metric_samples",
        [stale_sample],
    )
    write_table(folder, "model_versions", [{"model_version": "v1"}])
    assert [
        row[2:]
        for row in sorted(
            dashboard.instance_health(spark, folder, tmp_path / "out").collect()
        )
    ] == [
        (False, None, None, None, None, "down"),
        (True, None, None, None, None, "unknown"),
        (True, False, None, None, None, "no_model"),
        (True, True, "unknown", None, None, "no_metadata"),
        (True, True, "V1", None, None, "unregistered"),
        (True, True, "v1", 'a"b', 0.75, "ok"),
    ]
    status_rows = sorted(dashboard.status_board(spark, tmp_path / "out").collect())
    assert [row.api_status for row in status_rows] == ["DOWN"] + ["UP"] * 5
