"""Test helpers for writing small tables and comparing results regardless of row order."""

import csv
import math
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from stayscore.schema import FIELDS, RAW_FEATURES, RAW_FIELDS
from stayscore.sources.stored_table import StoredTable

_ID = pa.int64()
_INT = pa.int32()
_REAL = pa.float64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_NODE = pa.struct(
    dict(tree=_INT, node=_INT, feature=_TEXT, threshold=_REAL)
    | dict(left_node=_INT, right_node=_INT, leaf_value=_REAL, cover=_INT)
)
_REQUEST = dict(request_id=_ID, ts=_TIME, arrived_at=_TIME, instance_id=_ID)
_COLUMNS = {
    "subscribers": dict(customer_id=_ID)
    | {field.name: _INT if field.whole else _REAL for field in FIELDS},
    "export_files": dict(file_id=_ID, path=_TEXT, delivered_at=_TIME, content=_TEXT),
    "scoring_requests": dict(scoring_id=_ID, ts=_TIME, body=_TEXT),
    "serving_model": dict(
        model_version=_TEXT,
        base_score=_REAL,
        churn_rate=_REAL,
        feature_means=pa.struct(dict.fromkeys(RAW_FEATURES, _REAL)),
        nodes=pa.list_(_NODE),
    ),
    "http_requests": dict(
        _REQUEST, method=_TEXT, endpoint=_TEXT, status=_INT, duration_s=_REAL
    ),
    "prediction_log": dict(
        _REQUEST,
        model_version=_TEXT,
        inputs=pa.struct(
            {field.name: _INT if field.coded else _REAL for field in RAW_FIELDS}
        ),
        prediction=_INT,
        probability=_REAL,
        latency_s=_REAL,
        contributions=pa.list_(
            pa.struct(dict(feature=_TEXT, value=_REAL, contribution=_REAL))
        ),
        error=_TEXT,
    ),
    "metric_samples": dict(
        instance_id=_ID, metric=_TEXT, label_set=_TEXT, ts=_TIME, value=_REAL
    ),
    "scrape_pages": dict(instance_id=_ID, ts=_TIME, body=_TEXT),
    "model_versions": dict(
        model_version=_TEXT,
        modified_at=_TIME,
        run_id=_ID,
        files=pa.list_(_TEXT),
        metadata=_TEXT,
        eval_report=_TEXT,
    ),
    "run_log": dict(
        entry_id=_ID, run_id=_ID, kind=_TEXT, name=_TEXT, value=_TEXT, logged_at=_TIME
    ),
    "search_fits": dict(
        run_id=_ID,
        grid=_TEXT,
        candidate=_INT,
        fold=_INT,
        learning_rate=_REAL,
        max_depth=_INT,
    )
    | dict(
        min_samples_leaf=_INT,
        n_estimators=_INT,
        subsample=_REAL,
        train_f1=_REAL,
        test_f1=_REAL,
        fit_seconds=_REAL,
    ),
    "run_scores": dict(
        run_id=_ID, customer_id=_ID, split=_TEXT, churn=_INT, probability=_REAL
    ),
}


def write_table(folder, name, rows, part=None):
    """Write dict rows to the named Parquet table, as a part file in its directory if ``part`` is given."""
    path = Path(folder, f"{name}.parquet")
    if part is not None:
        path = path / f"part-{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), pa.schema(_COLUMNS[name])), path)
    return str(folder)


def table_rows(folder, name):
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


def physical_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def read_stored_rows(spark, *path):
    return collect_rows(StoredTable(spark, str(Path(*path))).read())


def read_exported_csv(*path):
    """Return the rows of the latest CSV export under the path."""
    latest_dir = max(Path(*path).iterdir())
    return [
        row
        for part in sorted(latest_dir.glob("*.csv"))
        for row in csv.DictReader(part.read_text().splitlines(True))
    ]


def run_sql(folder, query):
    with duckdb.connect() as connection:
        for table in Path(folder).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table.stem} AS FROM '{table / '*.parquet' if table.is_dir() else table}'"
            )
        result = connection.execute(query)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


@contextmanager
def session_setting(spark, key, value):
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def assert_same_rows(actual, expected):
    """Assert that columns and rows match, ignoring order and floating-point rounding differences."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert _is_close(got, wanted), f"\n   got {got}\nwanted {wanted}"


def _sort_key(row):
    values = [row[name] for name in sorted(row)]
    exact_values = [
        repr(value) for value in values if not isinstance(value, (float, list, dict))
    ]
    return exact_values, [
        value for value in values if isinstance(value, float) and not math.isnan(value)
    ]


def _is_close(got, wanted):
    if isinstance(got, dict) and isinstance(wanted, dict):
        return got.keys() == wanted.keys() and all(
            _is_close(got[name], wanted[name]) for name in got
        )
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted
