import hashlib
import json
from pathlib import Path

from stayscore.operators.registry import TEST_METRICS
from stayscore.plans import registry, runs
from stayscore.settings import Settings
from stayscore.sources.workspace import CSV_OPTIONS
from tests import odd_tables
from tests.brute_force import is_number, parse_json_object, format_decimal
from tests.support import (
    assert_same_rows,
    collect_rows,
    read_stored_rows,
    table_rows,
    write_table,
)


def get_sorted_model_versions(folder):
    return sorted(
        table_rows(folder, "model_versions"),
        key=lambda row: (row["modified_at"], row["model_version"]),
    )


def get_latest_log_values(log):
    sorted_entries = sorted(
        log, key=lambda entry: (entry["logged_at"], entry["entry_id"])
    )
    return {
        (entry["run_id"], entry["kind"], entry["name"]): entry["value"]
        for entry in sorted_entries
    }


def assert_entries_preserved(stored, original):
    by_id = {entry["entry_id"]: entry for entry in stored}
    assert len(by_id) == len(stored)
    assert all(by_id[entry["entry_id"]] == entry for entry in original)


def test_backfill_appends_missing_entries_idempotently(spark, data_dir, tmp_path):
    log = table_rows(data_dir, "run_log")
    run_metadata = [
        (row["run_id"], parse_json_object(row["metadata"]))
        for row in get_sorted_model_versions(data_dir)
    ]
    candidates = {}
    for run_id, meta in {
        run_id: meta for run_id, meta in run_metadata if None not in (run_id, meta)
    }.items():
        params = (
            meta["best_params"] if isinstance(meta.get("best_params"), dict) else {}
        )
        candidates |= {
            (run_id, "metric", name): meta[name]
            for name in meta
            if name.startswith(("cv_", "val_", "train_"))
        }
        candidates |= {
            (run_id, "param", name[5:]): params[name]
            for name in params
            if name.startswith("clf__")
        }
    logged_keys = {
        (entry["run_id"], entry["kind"], entry["name"])
        for entry in log
        if entry["value"] is not None
    }
    missing = {
        key: float(value)
        for key, value in candidates.items()
        if is_number(value) and key not in logged_keys
    }

    expected = [
        dict(
            zip(("run_id", "kind", "name", "value"), (*key, missing[key]), strict=True)
        )
        for key in missing
    ]
    for _ in range(2):
        assert_same_rows(runs.backfill_run_log(spark, data_dir, tmp_path), expected)
    stored = read_stored_rows(spark, tmp_path, "run_log")
    assert_entries_preserved(stored, log)
    assert len(stored) == len(log) + len(missing)
    assert {
        key: float(value)
        for key, value in get_latest_log_values(stored).items()
        if key in missing
    } == missing


def test_attach_eval_metrics_updates_latest_values_idempotently(
    spark, data_dir, tmp_path
):
    log = table_rows(data_dir, "run_log")
    versions = get_sorted_model_versions(data_dir)
    changes = collect_rows(runs.attach_eval_metrics(spark, data_dir, tmp_path))
    new_run_ids = {
        row["model_version"]: row["target_run_id"]
        for row in changes
        if row["action"] == "new_run"
    }
    assert len(
        set(new_run_ids.values()) - {row["run_id"] for row in log + versions}
    ) == len(new_run_ids)

    before, expected = get_latest_log_values(log), []
    after = dict(before)
    for version in versions:
        name, run_id, report = (
            version["model_version"],
            version["run_id"],
            parse_json_object(version["eval_report"]) or {},
        )
        for metric in TEST_METRICS if report.get("model_version") == name else ():
            if is_number(report.get(metric)):
                key = (
                    new_run_ids[name] if run_id is None else run_id,
                    "metric",
                    metric.replace("test_", "eval_"),
                )
                action = (
                    "new_run"
                    if run_id is None
                    else "updated" if key in before else "added"
                )
                expected.append(
                    {
                        "model_version": name,
                        "name": key[2],
                        "value": float(report[metric]),
                        "training_run_id": run_id,
                    }
                    | {
                        "target_run_id": key[0],
                        "action": action,
                        "previous_value": before.get(key),
                    }
                )
                after |= {
                    key: format_decimal(report[metric]),
                    (key[0], "tag", "evaluation.status"): "completed",
                }
    after |= {
        (run_id, "param", "model_version"): name for name, run_id in new_run_ids.items()
    }
    assert_same_rows(changes, expected)

    stored = read_stored_rows(spark, tmp_path, "run_log")
    assert_entries_preserved(stored, log)
    assert get_latest_log_values(stored) == after
    assert_same_rows(runs.attach_eval_metrics(spark, data_dir, tmp_path), expected)
    assert_same_rows(read_stored_rows(spark, tmp_path, "run_log"), stored)
