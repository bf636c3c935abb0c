"""Training tests on tables large enough for model fits to share data passes. All customers are synthetic."""

from dataclasses import replace
from threading import Barrier

import numpy as np
import pytest
from pyspark import RDD
from stayscore.plans import exports, release
from stayscore.schema import RAW_FIELDS
from stayscore.sources.stored_table import StoredTable
from tests.brute_force import f1
from tests.support import write_table
from tests.test_release import write_export_files

N_ROWS, N_LEVELS = 14_000, 4 * 3


@pytest.fixture(scope="module")
def customers():
    rng = np.random.default_rng(0)
    columns = {
        field.name: rng.integers(field.low, field.high + 1, N_ROWS)
        for field in RAW_FIELDS
    }
    columns["monthly_charges"] = np.maximum(rng.integers(1, 90, N_ROWS), 20.5)
    log_odds = (
        4
        - columns["tenure_months"] / 20
        - 2 * columns["contract_type"]
        + columns["monthly_charges"] / 40
    )
    columns["churn"] = (rng.logistic(size=N_ROWS) < log_odds).astype(int)
    return [
        {"customer_id": n}
        | {name: values[n].item() for name, values in columns.items()}
        for n in range(N_ROWS)
    ]


@pytest.fixture(scope="module")
def large_dir(customers, tmp_path_factory):
    return write_table(tmp_path_factory.mktemp("large"), "subscribers", customers)


@pytest.fixture
def passes(monkeypatch):
    """Record the number of histograms collected to the driver in each pass over the data."""
    original_collect, counts = RDD.collect, []

    def collect_and_count(rdd):
        results = original_collect(rdd)
        counts.append(len(results))
        return results

    monkeypatch.setattr(RDD, "collect", collect_and_count)
    return counts


def test_release_copies_registry_and_run_log_concurrently_with_load(
    spark, customers, tmp_path, monkeypatch
):
    start_barrier = Barrier(3, timeout=120)

    def with_barrier(step):
        def wrapper(*args):
            start_barrier.wait()
            return step(*args)

        return wrapper

    monkeypatch.setattr(
        exports, "load_deliveries", with_barrier(exports.load_deliveries)
    )
    monkeypatch.setattr(
        StoredTable, "insert_missing", with_barrier(StoredTable.insert_missing)
    )
    assert release.release_from_deliveries(
        spark, write_export_files(tmp_path, customers[:8])
    ).isEmpty()
