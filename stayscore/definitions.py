"""Fingerprints of validation rules and feature definitions, used to avoid reusing artifacts built by different code."""

from __future__ import annotations

import hashlib
import subprocess
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import SparkSession

from stayscore.operators.features import derived_features
from stayscore.operators.validation import is_valid
from stayscore.schema import FEATURES, SCALED_FEATURES

COMMIT_SETTING = "spark.stayscore.commit"


def rules_hash() -> str:
    """Return a hash of the column validation rules."""
    return _digest([is_valid()])


def definitions_hash() -> str:
    """Return a hash of the column validation rules, feature expressions and feature lists."""
    return _digest(
        [rules_hash(), *derived_features().items(), FEATURES, SCALED_FEATURES]
    )


def code_commit(spark: SparkSession) -> str | None:
    """Return the commit set in ``spark.stayscore.commit``, falling back to HEAD of this library's Git checkout."""
    repo_root = Path(__file__).parents[1]
    if (configured_commit := spark.conf.get(COMMIT_SETTING, None)) or not (
        repo_root / ".git"
    ).exists():
        return configured_commit
    try:
        return subprocess.check_output(
            ["git", "rev-parse", "HEAD"], cwd=repo_root, text=True
        ).strip()
    except (OSError, subprocess.CalledProcessError):
        return None


def _digest(parts: Iterable[object]) -> str:
    """Hash the parts' reprs. A Column's repr is its expression, so source comments and formatting have no effect."""
    return hashlib.sha256("\n".join(map(repr, parts)).encode()).hexdigest()[:16]
