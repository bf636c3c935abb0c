"""Saving, loading, registering and promoting trained models and their serving metadata."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from stayscore.functions.clock import timestamp_literal
from stayscore.model.trees import Node, Trees
from stayscore.operators.registry import METADATA_FILE, MODEL_FILE
from stayscore.settings import DEFAULTS, Settings
from stayscore.sources import files
from stayscore.sources.stored_table import StoredTable
from stayscore.sources.tables import SCHEMAS, read_with_schema, table_path

# Baseline reported for models with no recorded training churn rate.
FALLBACK_CHURN_RATE = 0.33
MODEL_TYPE = "boosted_trees"
POINTER_FILE = "current.json"


class ModelUnavailable(FileNotFoundError):
    """Raised when no complete model exists at the given path."""


class PromotionRefused(RuntimeError):
    """Raised when a model fails the promotion checks."""


@dataclass(frozen=True)
class Model:
    """A tree ensemble with its version, training feature means, training churn rate and run id.

    ``split`` is the seed and holdout fraction of the train/test split, if known.
    """

    version: str
    trees: Trees
    feature_means: Mapping[str, float]
    churn_rate: float | None = None
    run_id: int | None = None
    val_f1: float | None = None
    split: tuple[int, float] | None = None

    @property
    def baseline_churn_rate(self) -> float:
        """The baseline churn rate reported alongside a customer's predicted probability."""
        return FALLBACK_CHURN_RATE if self.churn_rate is None else self.churn_rate


def save_model(
    spark: SparkSession,
    model_dir: str,
    model: Model,
    extra_metadata: Mapping[str, Any] | None = None,
) -> dict[str, Any]:
    """Save the trees, scaling parameters and metadata, and return the metadata.

    The metadata file is written last, so its presence marks the directory as complete.
    """
    record = {
        "base_score": model.trees.base_score,
        "nodes": [node._asdict() for node in model.trees.nodes],
        "scaling": [
            {"feature": name, "moments": list(moments)}
            for name, moments in model.trees.scaling.items()
        ],
    }
    sink = pa.BufferOutputStream()
    pq.write_table(pa.Table.from_pylist([record]), sink)
    files.write_bytes(spark, f"{model_dir}/{MODEL_FILE}", sink.getvalue().to_pybytes())
    metadata = {
        **(extra_metadata or {}),
        "model_version": model.version,
        "feature_means": dict(model.feature_means),
        "churn_rate": model.churn_rate,
        "run_id": model.run_id,
    }
    files.write_json(spark, f"{model_dir}/{METADATA_FILE}", metadata)
    return metadata


def promote(
    spark: SparkSession,
    model_dir: str,
    report: Mapping[str, Any],
    latest_dir: str,
    settings: Settings = DEFAULTS,
) -> str:
    """Publish a model to ``latest_dir`` if the evaluation report matches its version and meets the F1 threshold.

    Both files are copied before the pointer is updated, so readers never see trees and metadata
    from different versions. Returns the release name.
    """
    version = _load_from_folder(spark, model_dir).version
    f1 = report.get("test_f1")
    if report.get("model_version") != version:
        raise PromotionRefused(
            f"the report is about {report.get('model_version')}, not {version}"
        )
    if f1 is None or not f1 >= settings.min_f1:
        raise PromotionRefused(f"test_f1 {f1} does not reach {settings.min_f1}")
    release = f"{version}-{uuid.uuid4().hex[:8]}"
    for name in (MODEL_FILE, METADATA_FILE):
        files.write_bytes(
            spark,
            f"{latest_dir}/{release}/{name}",
            files.read_bytes(spark, f"{model_dir}/{name}"),
        )
    files.write_json(
        spark,
        f"{latest_dir}/{POINTER_FILE}",
        {"release": release, "model_version": version, "test_f1": f1},
    )
    return release


def register_model(registry: StoredTable, metadata: Mapping[str, Any]) -> None:
    """Register a saved model as the latest version in a model_versions table, unless it is already registered."""
    modified_at = timestamp_literal(datetime.now(UTC).replace(tzinfo=None))
    min_modified_at = F.max("modified_at") + expr("INTERVAL 1 MICROSECOND")
    entry = registry.read(or_empty=SCHEMAS["model_versions"]).agg(
        lit(metadata["model_version"]).alias("model_version"),
        greatest(modified_at, min_modified_at).alias("modified_at"),
        lit(metadata["run_id"]).cast("bigint").alias("run_id"),
        lit([MODEL_FILE, METADATA_FILE]).alias("files"),
        lit(json.dumps(metadata, sort_keys=True)).alias("metadata"),
        lit(None).cast("string").alias("eval_report"),
    )
    registry.insert_missing(entry, ["model_version"])


def attach_report(registry: StoredTable, report: Mapping[str, Any]) -> None:
    """Attach an evaluation report to its model version, if that version is registered."""
    if registry.exists():
        entry = registry.read().filter(col("model_version") == report["model_version"])
        registry.upsert(
            entry.withColumn("eval_report", lit(json.dumps(report, sort_keys=True))),
            ["model_version"],
        )


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model from a version directory, a published directory or a single-row serving_model ``.parquet`` table."""
    path = str(path).rstrip("/")
    if not files.exists(spark, path):
        raise ModelUnavailable(f"no model at {path}")
    if POINTER_FILE in files.list_dir(spark, path):
        path += "/" + files.read_json(spark, f"{path}/{POINTER_FILE}")["release"]
    return (
        _load_from_table(spark, path)
        if path.endswith(".parquet")
        else _load_from_folder(spark, path)
    )


def serving_model(spark: SparkSession, data_dir: str) -> Model:
    """Load the model from the serving_model table in ``data_dir``."""
    return load_model(spark, table_path(data_dir, "serving_model"))


def _load_from_table(spark: SparkSession, path: str) -> Model:
    rows = read_with_schema(spark, path, "serving_model").take(2)
    if len(rows) != 1:
        raise ModelUnavailable(f"{path} must hold exactly one model")
    (row,) = rows
    if missing := [
        name
        for name in ("model_version", "base_score", "feature_means", "nodes")
        if row[name] is None
    ]:
        raise ModelUnavailable(f"the model in {path} lacks {', '.join(missing)}")
    trees = Trees([Node(*node) for node in row.nodes], row.base_score)
    return Model(row.model_version, trees, row.feature_means.asDict(), row.churn_rate)


def _load_from_folder(spark: SparkSession, model_dir: str) -> Model:
    if missing := sorted(
        {MODEL_FILE, METADATA_FILE} - set(files.list_dir(spark, model_dir))
    ):
        raise ModelUnavailable(f"{model_dir} lacks {', '.join(missing)}")
    (record,) = pq.read_table(
        pa.BufferReader(files.read_bytes(spark, f"{model_dir}/{MODEL_FILE}"))
    ).to_pylist()
    scaling = {entry["feature"]: entry["moments"] for entry in record["scaling"]}
    trees = Trees(
        [Node(**node) for node in record["nodes"]], record["base_score"], scaling
    )
    metadata = files.read_json(spark, f"{model_dir}/{METADATA_FILE}")
    return Model(
        version=metadata["model_version"],
        trees=trees,
        feature_means=metadata["feature_means"],
        churn_rate=metadata.get("churn_rate"),
        run_id=metadata.get("run_id"),
        val_f1=metadata.get("val_f1"),
        split=(
            (metadata["random_state"], metadata["test_size"])
            if "test_size" in metadata
            else None
        ),
    )
