"""Jobs for delivered CSV datasets: file and cell validation, training table loads and change detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    min_by,
    row_number,
    sha2,
    struct,
    zeroifnull,
)

from stayscore.functions.json_text import as_string
from stayscore.operators import csv_checks, registry
from stayscore.operators.features import with_derived
from stayscore.operators.validation import DatasetValidationError
from stayscore.schema import REQUIRED_COLUMNS
from stayscore.session import run_concurrently, materialize
from stayscore.sources.deliveries import Deliveries, from_table
from stayscore.sources.tables import read_table
from stayscore.sources.workspace import Workspace


def validate_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Validate delivered files before they are used for training and return one result per file."""
    delivered = from_table(read_table(spark, data_dir, "export_files"))
    results = validate_deliveries(delivered, Workspace(spark, out_dir), strict)
    return results.select(
        "file_id", "status", "missing_columns", "extra_columns", "n_rows", "n_bad_rows"
    )


def validate_deliveries(
    delivered: Deliveries, out: Workspace, strict: bool = False
) -> DataFrame:
    """Quarantine invalid rows in ``bad_rows`` and write ``verdicts``. With ``strict``, raise if a file is rejected."""
    bad_rows = out.table("bad_rows").replace(
        csv_checks.bad_rows(delivered.lines).select("file_id", "row_no", "line")
    )
    results = out.table("verdicts").replace(
        csv_checks.verdicts(delivered.files, bad_rows)
    )
    if strict and (
        rejected := results.filter(col("status") != "ok")
        .orderBy("path", "file_id")
        .first()
    ):
        raise DatasetValidationError(
            f"{rejected.path} is refused ({rejected.status}); see {out.path('verdicts')}"
        )
    return results


def export_cell_violations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the row, column and rule of each invalid cell to ``cell_violations``, for files with a valid header."""
    lines = from_table(read_table(spark, data_dir, "export_files")).lines
    violations = csv_checks.cell_violations(lines).drop("line", "positions")
    return Workspace(spark, out_dir).table("cell_violations").replace(violations)


def load_training_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the latest valid delivery for each path as typed rows with derived features."""
    return load_deliveries(
        from_table(read_table(spark, data_dir, "export_files")),
        Workspace(spark, out_dir),
    )


def load_deliveries(delivered: Deliveries, out: Workspace) -> DataFrame:
    """Upsert new deliveries into ``training_rows`` and return it. Rejected files are recorded in ``refused_files``.

    Row 0 of each path is a marker for the loaded delivery, even if it has no data rows. The marker and data rows
    are updated together, so loads are idempotent and deliveries can be loaded in any order or in batches.
    """
    table = out.table("training_rows")
    results = materialize(
        csv_checks.verdicts(delivered.files, csv_checks.bad_rows(delivered.lines))
    )
    delivery = struct("delivered_at", "file_id")
    latest = (
        results.filter(col("status") == "ok")
        .groupBy("path")
        .agg(F.max(delivery).alias("delivery"))
    )
    if table.exists():
        loaded = (
            table.read()
            .filter(col("row_no") == 0)
            .select("path", delivery.alias("loaded"))
        )
        is_newer = col("loaded").isNull() | (col("loaded") < col("delivery"))
        latest = latest.join(loaded, "path", "left").filter(is_newer)
    files_to_load = latest.select("path", "delivery.*")
    rows = csv_checks.typed_rows(delivered.lines_of(files_to_load)).select(
        "path", "row_no", "file_id", "delivered_at", *REQUIRED_COLUMNS
    )
    updates = with_derived(rows).unionByName(
        files_to_load.withColumn("row_no", lit(0)), allowMissingColumns=True
    )
    run_concurrently(
        out.spark,
        lambda: out.table("refused_files").upsert(
            results.filter(col("status") != "ok"), ["file_id"]
        ),
        lambda: table.upsert(updates, ["path"]),
    )
    return table.read().filter(col("row_no") > 0).drop("delivered_at")


def stale_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each path's latest delivery changed and whether any saved model was trained on that content."""
    exports = read_table(spark, data_dir, "export_files")
    hashed = exports.withColumn("content", sha2(coalesce("content", lit("")), 256))
    # Spark applies the row_number limit before the shuffle, so even a skewed path shuffles only two rows per task.
    recency_rank = row_number().over(
        Window.partitionBy("path").orderBy(desc("delivered_at"), desc("file_id"))
    )
    latest_two = hashed.withColumn("age", recency_rank).filter(col("age") <= 2)
    latest = latest_two.groupBy("path").agg(
        min_by("file_id", "age").alias("file_id"),
        min_by("content", "age").alias("data_hash"),
        ((count("*") == 1) | (F.min("content") != F.max("content"))).alias("changed"),
    )
    metadata = registry.with_document(
        read_table(spark, data_dir, "model_versions"), "metadata", ["data_hash"]
    )
    version_counts = metadata.groupBy(
        as_string(registry.json_field("data_hash")).alias("data_hash")
    ).count()
    return (
        latest.join(
            exports.groupBy("path").agg(count("*").alias("n_deliveries")), "path"
        )
        .join(version_counts, "data_hash", "left")
        .select(
            "path",
            "file_id",
            "n_deliveries",
            "data_hash",
            "changed",
            zeroifnull("count").alias("n_versions"),
            col("count").isNull().alias("needs_training"),
        )
    )
