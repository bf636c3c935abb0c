"""End-to-end tests from CSV deliveries to a model card, with each job reading the previous job's output tables."""

import json
from stayscore.plans import release
from stayscore.schema import REQUIRED_COLUMNS
from tests import odd_tables
from tests.brute_force import f1, valid_customers
from tests.support import write_table


def write_export_files(folder, customers):
    lines = [",".join(str(row[name]) for name in REQUIRED_COLUMNS) for row in customers]
    contents = [
        ("a.csv", lines[:3]),
        ("a.csv", lines[::2]),
        ("b.csv", lines[1::2]),
        ("b.csv", ["not,a,row"]),
    ]
    files = [
        {
            "file_id": n,
            "path": path,
            "delivered_at": odd_tables.at(n),
            "content": "\n".join([odd_tables.HEADER, *rows]),
        }
        for n, (path, rows) in enumerate(contents)
    ]
    write_table(
        write_table(folder, "model_versions", odd_tables.model_versions()),
        "run_log",
        odd_tables.run_log(),
    )
    return write_table(folder, "export_files", files)


def test_release_is_skipped_when_minority_class_is_too_small(spark, odd_dir, tmp_path):
    customers = [
        row | {"churn": int(n < 6)} for n, row in enumerate(valid_customers(odd_dir))
    ]
    assert release.release_from_deliveries(
        spark, write_export_files(tmp_path, customers)
    ).isEmpty()
