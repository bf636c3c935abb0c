"""Corpus table readers and column expressions shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, from_json, lit, xxhash64

from stayscore.sources import files
from stayscore.sources.tables import table_path

# On-disk sizes: the minimum that justifies a task, and the size at which Spark splits a scan automatically.
_MIN_TASK_BYTES = 256 * 2**10
_SCAN_TASK_BYTES = 4 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the named table in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough parallelism for CPU-intensive jobs."""
    return read_with_min_parallelism(spark, table_path(data_dir, "documents"))


def read_with_min_parallelism(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet data, repartitioning tables too small to scan on every core. Larger tables are not shuffled."""
    docs = spark.read.parquet(path)
    cores = spark.sparkContext.defaultParallelism
    total_bytes = files.total_size(spark, path)
    if (
        2 * _MIN_TASK_BYTES <= total_bytes < cores * _SCAN_TASK_BYTES
        and len(docs.inputFiles()) < cores
    ):
        return docs.repartition(min(cores, total_bytes // _MIN_TASK_BYTES))
    return docs


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``, to avoid name collisions with an operator's columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def text_hash() -> Column:
    """Hash the text to distinguish rows with a duplicate or null ``doc_id``."""
    return xxhash64(text_or_empty())


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def long_array(values: Sequence[int]) -> Column:
    """Build a constant array, sent to the JVM as one JSON string instead of element by element."""
    return from_json(lit(f"[{','.join(map(str, values))}]"), "array<bigint>")


def bounded_sample(
    df: DataFrame, key: str, limit: int, n_rows: int | None = None
) -> DataFrame:
    """Sample the ``limit`` rows with the lowest hashes of the unique ``key``, independent of partitioning.

    Rows are prefiltered by hash, so only slightly more than ``limit`` rows reach the final sort.
    """
    n_rows = df.count() if n_rows is None else n_rows
    if n_rows <= limit:
        return df
    hash_fraction = xxhash64(key) / 2.0**64 + 0.5
    return (
        df.filter(hash_fraction < (1.1 * limit + 100) / n_rows)
        .orderBy(hash_fraction, key)
        .limit(limit)
    )
