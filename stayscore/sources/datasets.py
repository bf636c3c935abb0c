"""Parquet and CSV readers for the customer dataset used by training, evaluation and drift jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when, xxhash64

from stayscore.operators.csv_checks import typed_rows, with_header_faults
from stayscore.operators.features import labelled_features
from stayscore.operators.ordered import Ordering
from stayscore.operators.validation import (
    DatasetValidationError,
    invalid_rows,
    require_columns,
)
from stayscore.schema import REQUIRED_COLUMNS
from stayscore.session import alongside, materialize
from stayscore.sources import deliveries, files
from stayscore.sources.stored_table import StoredTable
from stayscore.sources.tables import read_table, table_path
from stayscore.sources.workspace import Workspace


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, a CSV file, a directory of CSV files, or the stored table ``training_rows``.

    Raises on a schema mismatch. Rows with invalid values are not filtered out.
    """
    if str(path).endswith(".csv") or files.glob_exists(spark, f"{path}/*.csv"):
        return _read_csv(spark, path)
    if (table := StoredTable(spark, path)).exists():
        return with_row_ids(table.read()).select("customer_id", *REQUIRED_COLUMNS)
    customers = spark.read.parquet(str(path))
    require_columns(customers.schema)
    return customers


def read_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the subscribers dataset from ``data_dir``, raising on a schema mismatch."""
    return read_dataset(spark, table_path(data_dir, "subscribers"))


def with_row_ids(training_df: DataFrame) -> DataFrame:
    """Return a training table's data rows with a ``customer_id`` that is stable when other files are ingested."""
    return training_df.filter(col("row_no") > 0).withColumn(
        "customer_id", xxhash64("path", "row_no")
    )


def read_valid_features(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Read the ID, features and label of each valid subscriber in ``data_dir``."""
    return labelled_features(read_table(spark, data_dir, "subscribers", spread))


@contextmanager
def admitted(customers: DataFrame, out: Workspace) -> Iterator[DataFrame]:
    """Yield the features of valid customers while concurrently quarantining the rest in ``invalid_customers``."""
    with alongside(
        out.spark,
        lambda: out.table("invalid_customers").replace(invalid_rows(customers)),
    ):
        yield labelled_features(customers)


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files and, since their rows have no ID, assign sequential IDs from 1 in path order.

    Values of the wrong type become null. A row with too many fields gets a null label,
    which makes the row invalid.
    """
    csv_deliveries = deliveries.from_folder(spark, path)
    headers = with_header_faults(csv_deliveries.files)
    if (
        invalid := headers.filter(size("missing_columns") + size("extra_columns") > 0)
        .orderBy("path")
        .first()
    ):
        message = f"missing columns: {invalid.missing_columns}; extra columns: {invalid.extra_columns}"
        raise DatasetValidationError(f"{invalid.path}: {message}")
    row_counts = csv_deliveries.files.select("file_id", "path", "n_rows")
    offsets = Ordering.fitted(row_counts, [], ["path"]).running_sums(
        row_counts, ["n_rows"]
    )
    customer_id = (col("n_rows_upto") - col("n_rows") + col("row_no")).alias(
        "customer_id"
    )
    typed_df = typed_rows(csv_deliveries.lines_of(offsets))
    labelled_df = typed_df.withColumn(
        "churn", when(col("n_cells") <= len(REQUIRED_COLUMNS), col("churn"))
    )
    return materialize(labelled_df.select(customer_id, *REQUIRED_COLUMNS))
