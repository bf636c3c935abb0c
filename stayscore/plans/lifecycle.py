"""Resumable, idempotent pipeline from input data to a published model."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import asdict
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stayscore.definitions import definitions_hash, rules_hash
from stayscore.model.grids import Candidate
from stayscore.model.saved import POINTER_FILE, PromotionRefused, load_model, promote
from stayscore.operators.profile import content_hash
from stayscore.operators.registry import METADATA_FILE, MODEL_FILE
from stayscore.plans.drift import report_drift
from stayscore.plans.evaluation import evaluate
from stayscore.plans.training import train
from stayscore.session import create_small_df
from stayscore.settings import DEFAULTS, Settings
from stayscore.sources.datasets import admitted, read_subscribers
from stayscore.sources.receipts import StageArtifacts, StageOutcome, run_stage
from stayscore.sources.workspace import Workspace

STAGES = ("validate", "train", "evaluate", "promote", "drift_report")
_UNTUNED_GRID = (Candidate(),)
_ATTEMPTS = "attempt int, stage string, action string, n_rows bigint, test_f1 double, promoted boolean"


def run_stages(
    customers: DataFrame,
    out: Workspace,
    grid: Sequence[Candidate],
    settings: Settings = DEFAULTS,
) -> Iterator[StageOutcome]:
    """Run ``STAGES`` in order, yielding each outcome as its stage completes.

    A stage is skipped if it already completed with the same data, settings, column rules and feature formulas (see
    ``run_stage``). Models are saved to ``models/<version>``, and one that passes the quality gate is published as
    ``models/latest``. Reverting to earlier data restores the corresponding reports and published model.
    """
    spark = out.spark
    models = out.folder("models")
    reports = out.folder("reports")
    data = {
        "data_hash": customers.agg(content_hash()).first()[0],
        "rules": rules_hash(),
    }
    split = data | {
        "definitions": definitions_hash(),
        "seed": settings.seed,
        "holdout_share": settings.holdout_share,
    }
    fit_params = {
        "grid": [asdict(candidate) for candidate in grid],
        "rows_per_partition": settings.rows_per_partition,
    }

    def run_validation() -> StageArtifacts:
        with admitted(customers, reports) as features:
            return StageArtifacts(
                {"n_rows": features.count()}, outputs=["reports/invalid_customers"]
            )

    def run_training() -> StageArtifacts:
        metadata = train(customers, models, reports, grid, settings)
        results = {
            "model_version": metadata["model_version"],
            "n_rows": metadata["train_samples"],
        }
        return StageArtifacts(
            results,
            ["reports/train_report.json"],
            _model_files(metadata["model_version"]),
        )

    def run_evaluation(version: str) -> StageArtifacts:
        result = evaluate(
            load_model(spark, models.path(version)), customers, reports, settings
        ).first()
        results = {
            "model_version": version,
            "n_rows": result.n_test,
            "test_f1": result.test_f1,
        }
        return StageArtifacts(results, ["reports/eval_report.json"])

    def run_promotion(report: dict[str, Any]) -> StageArtifacts:
        try:
            release = promote(
                spark,
                models.path(report["model_version"]),
                report,
                models.path("latest"),
                settings,
            )
        except PromotionRefused:
            return StageArtifacts(report | {"promoted": False})
        return StageArtifacts(
            report | {"promoted": True},
            [f"models/latest/{POINTER_FILE}"],
            _model_files(f"latest/{release}"),
        )

    def run_drift() -> StageArtifacts:
        result = report_drift(customers, reports, settings=settings).first()
        results = {
            "n_rows": result.n_reference + result.n_current,
            "dataset_drift": result.dataset_drift,
        }
        return StageArtifacts(results, ["reports/drift_report.json"])

    yield run_stage(out, "validate", data, run_validation, restore=run_validation)
    yield (trained := run_stage(out, "train", split | fit_params, run_training))
    version = trained.results["model_version"]
    yield (
        evaluated := run_stage(
            out,
            "evaluate",
            split | {"model_version": version},
            lambda: run_evaluation(version),
        )
    )
    report = evaluated.results
    yield run_stage(
        out,
        "promote",
        report | {"min_f1": settings.min_f1},
        lambda: run_promotion(report),
    )
    yield run_stage(out, "drift_report", split, run_drift)


def _model_files(folder: str) -> list[str]:
    return [f"models/{folder}/{name}" for name in (MODEL_FILE, METADATA_FILE)]


def retrain_lifecycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grid: Sequence[Candidate] = _UNTUNED_GRID,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Test recovery by stopping after training, resuming, then rerunning. Return one row per attempt and stage."""
    customers = read_subscribers(spark, data_dir)
    out = Workspace(spark, out_dir)
    rows = []
    for attempt, n_stages in enumerate(
        (STAGES.index("train") + 1, len(STAGES), len(STAGES)), start=1
    ):
        for outcome in islice(run_stages(customers, out, grid, settings), n_stages):
            results = [
                outcome.results.get(name) for name in ("n_rows", "test_f1", "promoted")
            ]
            rows.append((attempt, outcome.stage, outcome.action, *results))
    return create_small_df(spark, rows, _ATTEMPTS)
