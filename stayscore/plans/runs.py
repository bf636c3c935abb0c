"""Run log jobs: compare runs, backfill missing entries and attach evaluation results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    map_entries,
    max_by,
    transform,
    when,
)

from stayscore.functions.json_text import as_number, sorted_members
from stayscore.functions.numeric import (
    any_of,
    null_as_false,
    parse_double,
    format_decimal,
)
from stayscore.functions.structs import explode_records, record
from stayscore.model.grids import SETTING_PREFIX
from stayscore.operators import registry
from stayscore.operators.ordered import with_rank
from stayscore.operators.run_log import (
    COMPLETED,
    ENTRY_KEY,
    EVALUATION_TAG,
    current_value,
    hashed_id,
    latest_entry,
    make_current,
)
from stayscore.session import run_concurrently, materialize
from stayscore.sources.stored_table import StoredTable
from stayscore.sources.tables import read_table
from stayscore.sources.workspace import Workspace

_COMPARED_PARAMS = ("data_hash", "n_estimators", "max_depth")
_COMPARED_METRICS = ("cv_f1", "val_f1", "val_roc_auc", "train_f1", "eval_f1")
_METRIC_PREFIXES = ("cv_", "val_", "train_")


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's current key parameters and metrics, ranked by validation F1 within each data hash."""
    runs = (
        read_table(spark, data_dir, "run_log")
        .groupBy("run_id")
        .agg(
            count("*").alias("n_entries"),
            *[current_value("param", name).alias(name) for name in _COMPARED_PARAMS],
            *[
                parse_double(current_value("metric", name)).alias(name)
                for name in _COMPARED_METRICS
            ],
            null_as_false(current_value("tag", EVALUATION_TAG) == COMPLETED).alias(
                "evaluated"
            ),
        )
    )
    return with_rank(materialize(runs), "data_hash", "val_f1", "rank_on_data").select(
        *runs.columns, "rank_on_data"
    )


def backfill_run_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recover metrics and parameters missing from the log, using the metadata of each run's latest model version.

    Returns the recovered entries and appends those that also have no value in the stored ``run_log`` table.
    """
    log = read_table(spark, data_dir, "run_log")
    versions = read_table(spark, data_dir, "model_versions").filter(
        col("run_id").isNotNull()
    )
    latest_metadata = (
        registry.readable(versions, "metadata", None)
        .groupBy("run_id")
        .agg(max_by(_metadata_entries(), registry.recency()).alias("entries"))
    )
    entries = latest_metadata.select("run_id", inline("entries")).dropna()
    candidate_entries = entries.groupBy(*ENTRY_KEY).agg(F.max("value").alias("value"))
    missing_entries, stored_log = run_concurrently(
        spark,
        lambda: materialize(
            candidate_entries.join(_keys_with_values(log), list(ENTRY_KEY), "anti")
        ),
        lambda: _init_stored_log(log, Workspace(spark, out_dir)),
    )
    entries_to_append = missing_entries.join(
        _keys_with_values(stored_log.read()), list(ENTRY_KEY), "anti"
    )
    make_current(
        stored_log, entries_to_append.withColumn("value", format_decimal(col("value")))
    )
    return missing_entries


def attach_eval_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Attach evaluation metrics to each model's training run, or a new run if it has none, and return the changes.

    The metrics become the current values in the stored ``run_log``. If versions share a run, the latest is stored.
    """
    log = read_table(spark, data_dir, "run_log")
    versions = read_table(spark, data_dir, "model_versions")
    reports = registry.with_document(
        versions, "eval_report", ["model_version", *registry.TEST_METRICS]
    )
    metrics = explode_records(
        record(
            name=registry.logged_name(name), value=as_number(registry.json_field(name))
        )
        for name in registry.TEST_METRICS
    )
    fallback_run_id = hashed_id(lit("evaluation"), "model_version")
    reported_metrics = reports.filter(registry.names_own_folder()).select(
        "model_version",
        metrics,
        col("run_id").alias("training_run_id"),
        coalesce("run_id", fallback_run_id).alias("target_run_id"),
        "modified_at",
    )
    previous_metrics = (
        log.filter(
            (col("kind") == "metric")
            & col("name").isin(*map(registry.logged_name, registry.TEST_METRICS))
        )
        .groupBy(col("run_id").alias("target_run_id"), "name")
        .agg(latest_entry().alias("previous"))
    )
    changes, stored_log = run_concurrently(
        spark,
        lambda: materialize(
            reported_metrics.dropna(subset="value").join(
                previous_metrics, ["target_run_id", "name"], "left"
            )
        ),
        lambda: _init_stored_log(log, Workspace(spark, out_dir)),
    )

    is_new_run = col("training_run_id").isNull()
    entries = explode_records(
        [
            record(kind="metric", name=col("name"), value=format_decimal(col("value"))),
            record(kind="tag", name=EVALUATION_TAG, value=COMPLETED),
            record(
                kind="param",
                name="model_version",
                value=when(is_new_run, col("model_version")),
            ),
        ]
    )
    run_id = col("target_run_id").alias("run_id")
    recency = registry.recency().alias("recency")
    updates = changes.select(run_id, entries, recency).dropna()
    make_current(
        stored_log,
        updates.groupBy(*ENTRY_KEY).agg(max_by("value", "recency").alias("value")),
    )
    return changes.select(
        "model_version",
        "name",
        "value",
        "training_run_id",
        "target_run_id",
        when(is_new_run, "new_run")
        .when(col("previous").isNull(), "added")
        .otherwise("updated")
        .alias("action"),
        when(~is_new_run, col("previous.value")).alias("previous_value"),
    )


def _init_stored_log(log: DataFrame, out: Workspace) -> StoredTable:
    stored_log = out.table("run_log")
    stored_log.insert_missing(log, ["entry_id"])
    return stored_log


def _keys_with_values(log: DataFrame) -> DataFrame:
    return log.filter(col("value").isNotNull()).select(*ENTRY_KEY).distinct()


def _metadata_entries() -> Column:
    """Extract (kind, name, value) entries from a model's metadata. Non-numeric values become null."""

    def build_entry(kind: str, name: Column, value: Column) -> Column:
        return record(kind=kind, name=name, value=as_number(value))

    def is_metric(entry: Column) -> Column:
        return any_of(entry["key"].startswith(prefix) for prefix in _METRIC_PREFIXES)

    metrics = F.filter(map_entries("doc"), is_metric)
    best_params = sorted_members(registry.json_field("best_params"))
    params = F.filter(
        best_params, lambda entry: entry["key"].startswith(SETTING_PREFIX)
    )
    return concat(
        transform(
            metrics, lambda entry: build_entry("metric", entry["key"], entry["value"])
        ),
        coalesce(
            transform(
                params,
                lambda entry: build_entry(
                    "param", registry.setting_name(entry["key"]), entry["value"]
                ),
            ),
            array(),
        ),
    )
