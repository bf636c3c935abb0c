"""Input table schemas and readers. Each table is ``<data_dir>/<name>.parquet``, either a file or a directory.

A job's output directory can also be a ``data_dir``: if that path does not exist, the stored table ``<name>`` is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stayscore.schema import FIELDS, RAW_FEATURES, RAW_FIELDS
from stayscore.sources import files
from stayscore.sources.stored_table import StoredTable

_INPUT_FIELDS_DDL = ", ".join(
    f"{field.name}: {'int' if field.coded else 'double'}" for field in RAW_FIELDS
)
_MEAN_FIELDS_DDL = ", ".join(f"{name}: double" for name in RAW_FEATURES)

SCHEMAS = {
    "subscribers": "customer_id bigint, "
    + ", ".join(f"{field.name} {field.dtype}" for field in FIELDS),
    "export_files": "file_id bigint, path string, delivered_at timestamp_ntz, content string",
    "scoring_requests": "scoring_id bigint, ts timestamp_ntz, body string",
    "serving_model": f"""
        model_version string, base_score double, churn_rate double, feature_means struct<{_MEAN_FIELDS_DDL}>,
        nodes array<struct<tree: int, node: int, feature: string, threshold: double,
                           left_node: int, right_node: int, leaf_value: double, cover: int>>""",
    "http_requests": """
        request_id bigint, ts timestamp_ntz, arrived_at timestamp_ntz, instance_id bigint,
        method string, endpoint string, status int, duration_s double""",
    "prediction_log": f"""
        request_id bigint, ts timestamp_ntz, arrived_at timestamp_ntz, instance_id bigint,
        model_version string, inputs struct<{_INPUT_FIELDS_DDL}>, prediction int, probability double, latency_s double,
        contributions array<struct<feature: string, value: double, contribution: double>>, error string""",
    "metric_samples": "instance_id bigint, metric string, label_set string, ts timestamp_ntz, value double",
    "scrape_pages": "instance_id bigint, ts timestamp_ntz, body string",
    "model_versions": """
        model_version string, modified_at timestamp_ntz, run_id bigint, files array<string>,
        metadata string, eval_report string""",
    "run_log": """
        entry_id bigint, run_id bigint, kind string, name string, value string, logged_at timestamp_ntz""",
    "search_fits": """
        run_id bigint, grid string, candidate int, fold int, learning_rate double, max_depth int,
        min_samples_leaf int, n_estimators int, subsample double,
        train_f1 double, test_f1 double, fit_seconds double""",
    "run_scores": "run_id bigint, customer_id bigint, split string, churn int, probability double",
}

# On-disk bytes needed to keep a core busy parsing or explaining, and per core for a scan to be parallel already.
_CPU_BOUND_TASK_BYTES = 64 * 2**10
_SCAN_TASK_BYTES = 32 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read the named table from ``data_dir``; see ``read_with_schema``."""
    path = table_path(data_dir, name)
    if (
        not files.exists(spark, path)
        and (table := StoredTable(spark, path.removesuffix(".parquet"))).exists()
    ):
        return table.read().select(StructType.fromDDL(SCHEMAS[name]).names)
    return read_with_schema(spark, path, name, spread)


def read_with_schema(
    spark: SparkSession, path: str, name: str, spread: bool = False
) -> DataFrame:
    """Read Parquet data with the declared schema of the named table.

    Set ``spread`` for CPU-bound jobs: a table too small for its scan to use every core is
    repartitioned to increase parallelism. Larger tables are not shuffled.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if spread:
        cores = spark.sparkContext.defaultParallelism
        size_bytes = files.total_size(spark, path)
        if 2 * _CPU_BOUND_TASK_BYTES <= size_bytes < cores * _SCAN_TASK_BYTES:
            return df.repartition(min(cores, size_bytes // _CPU_BOUND_TASK_BYTES))
    return df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None
) -> DataFrame:
    """Read the named table as a file stream with its declared schema."""
    path = table_path(data_dir, name)
    if files.is_file(spark, path):
        # The file stream source requires a directory or a glob, so express a single file as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
