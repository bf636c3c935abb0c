"""Stage caching: skip pipeline stages that have already completed with the same inputs."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from stayscore.sources import files
from stayscore.sources.workspace import Workspace


@dataclass(frozen=True)
class StageArtifacts:
    """A stage's results and the workspace-relative paths of the files it wrote.

    ``documents`` are small JSON files that a run with different inputs overwrites. ``outputs`` are run-specific files.
    """

    results: dict[str, Any]
    documents: Sequence[str] = ()
    outputs: Sequence[str] = ()


@dataclass(frozen=True)
class StageOutcome:
    """A stage's name, status ('ran' or 'skipped') and recorded results."""

    stage: str
    action: str
    results: dict[str, Any]


def run_stage(
    out: Workspace,
    name: str,
    inputs: dict[str, Any],
    stage_fn: Callable[[], StageArtifacts],
    restore: Callable[[], object] | None = None,
) -> StageOutcome:
    """Run ``stage_fn`` unless the cache entry ``stages/<name>/<inputs hash>.json`` and its outputs exist.

    A skipped stage leaves the workspace as if it had run: its documents are restored from the cache entry, and
    ``restore`` is called for any other state if the stage has since been started with different inputs.
    """
    spark = out.spark
    inputs_hash = hashlib.sha256(
        json.dumps(inputs, sort_keys=True).encode()
    ).hexdigest()
    cache_path = out.path(f"stages/{name}/{inputs_hash}.json")
    marker_path = out.path(f"stages/{name}/in_effect.json")
    matches_last_run = (
        files.exists(spark, marker_path)
        and files.read_json(spark, marker_path) == inputs_hash
    )
    cache_entry = (
        files.read_json(spark, cache_path) if files.exists(spark, cache_path) else None
    )
    is_cached = cache_entry is not None and all(
        files.exists(spark, out.path(path)) for path in cache_entry["outputs"]
    )
    files.write_json(spark, marker_path, None)
    if is_cached:
        for path, document in cache_entry["documents"].items():
            files.write_json(spark, out.path(path), document)
        if restore and not matches_last_run:
            restore()
    else:
        artifacts = stage_fn()
        cache_entry = {
            "inputs": inputs,
            "results": artifacts.results,
            "documents": {
                path: files.read_json(spark, out.path(path))
                for path in artifacts.documents
            },
            "outputs": artifacts.outputs,
        }
        files.write_json(spark, cache_path, cache_entry)
    files.write_json(spark, marker_path, inputs_hash)
    return StageOutcome(name, "skipped" if is_cached else "ran", cache_entry["results"])
