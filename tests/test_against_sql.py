"""Check that every job with a reference SQL query matches its results and avoids Cartesian products."""

import importlib
import re

import pytest

from stayscore.catalog import discover_jobs
from stayscore.operators.ordered import ROWS_PER_SLICE_SETTING
from tests.support import assert_same_rows, physical_plan, session_setting, run_sql


def _find_reference_sql(job):
    module = f"{job.__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), job.__name__.upper(), None
    )


JOBS_WITH_SQL = {
    name: (job, _find_reference_sql(job))
    for name, job in discover_jobs().items()
    if _find_reference_sql(job)
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    job, query = JOBS_WITH_SQL[name]
    result = job(spark, data_dir)
    assert_same_rows(result, run_sql(data_dir, query))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result)
    )


@pytest.mark.parametrize(
    "name",
    ["feature_statistics", "ranking_metrics", "run_comparison", "weekly_drift_report"],
)
def test_ordered_jobs_match_reference_sql_without_slicing(spark, sample_dir, name):
    job, query = JOBS_WITH_SQL[name]
    with session_setting(spark, ROWS_PER_SLICE_SETTING, "1000000"):
        assert_same_rows(job(spark, sample_dir), run_sql(sample_dir, query))
