"""Helpers for reading saved model directories: metadata, evaluation reports, fingerprints and the quality gate."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, struct
from stayscore.functions.numeric import null_as_false, is_whole, format_decimal
from stayscore.operators.frames import with_column_evaluated_once

MODEL_FILE = "model.bin"
METADATA_FILE = "metadata.json"
TEST_METRICS = (
    "test_f1",
    "test_accuracy",
    "test_precision",
    "test_recall",
    "test_roc_auc",
)
FINGERPRINT_MEMBERS = ("data_hash", "random_state", "best_params", "recipe")
_ALGORITHM = "gbm"


def json_field(name: str) -> Column:
    """Extract a field from the ``doc`` column as a JSON value."""
    return col("doc")[name]


def has_file(name: str) -> Column:
    """Check whether the model version's directory contains a file with this exact name."""
    return null_as_false(array_contains("files", name))


def recency() -> Column:
    """Return a sort key that orders models from oldest to newest, breaking ties by version."""
    return struct("modified_at", "model_version")


def logged_name(test_metric: str) -> str:
    """Map an evaluation report metric to its name in the run log."""
    return "eval_" + test_metric.removeprefix("test_")


def compute_model_version(
    data_hash: str, seed: int, params: Mapping[str, float], recipe: str
) -> str:
    """Compute a model's version hash before saving. It matches what ``fingerprint`` derives from the metadata."""
    serialized_params = ", ".join(
        f"'{name}': {Decimal(repr(value)):f}" for name, value in sorted(params.items())
    )
    return hashlib.sha256(
        f"{data_hash}:{seed}:{_ALGORITHM}:{{{serialized_params}}}:{recipe}".encode()
    ).hexdigest()
