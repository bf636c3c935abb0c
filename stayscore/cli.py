"""Run the churn model's jobs from the command line."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from stayscore.catalog import discover_jobs
from stayscore.model.grids import GRIDS, Candidate
from stayscore.model.saved import (
    ModelUnavailable,
    PromotionRefused,
    load_model,
    promote,
)
from stayscore.operators.validation import DatasetValidationError
from stayscore.plans import (
    dashboard,
    drift,
    evaluation,
    exports,
    lifecycle,
    release,
    scoring,
    training,
)
from stayscore.session import build_session
from stayscore.settings import DEFAULTS, Settings
from stayscore.sources import deliveries, files
from stayscore.sources.datasets import read_dataset
from stayscore.sources.tables import read_with_schema, read_table
from stayscore.sources.workspace import Workspace
from stayscore.streaming.runner import TriggerConfig

_GRIDS = GRIDS | {"untuned": (Candidate(),)}
_DATASET = "a Parquet table, a CSV file, a folder of CSV files, or the training_rows that 'load' keeps"
_OPTIONS = {
    "data": dict(required=True, help=f"the customers: {_DATASET}"),
    "current": dict(help=f"newer customers to compare with: {_DATASET}"),
    "files": dict(
        required=True,
        help="a CSV file, a folder of them, or a .parquet table like export_files",
    ),
    "requests": dict(required=True, help="a Parquet table like scoring_requests"),
    "tables": dict(required=True, help="the folder that holds <table>.parquet"),
    "model": dict(
        required=True,
        help="a version folder, a published folder or a .parquet table like serving_model",
    ),
    "models": dict(required=True, help="the folder that receives the version folder"),
    "reports": dict(required=True, help="the folder for reports and the run log"),
    "report": dict(required=True, help="the version's eval_report.json"),
    "latest": dict(required=True, help="the folder to publish to"),
    "out": dict(
        required=True,
        help="the folder for the job's tables and reports; use it again to resume",
    ),
    "grid": dict(
        choices=sorted(_GRIDS),
        default="light",
        help="72, 4 or 1 candidates (default: %(default)s)",
    ),
    "diagnostics": dict(
        action="store_true", help="also make the learning curve and the Shapley summary"
    ),
    "strict": dict(action="store_true", help="fail on any violation"),
    "store": dict(required=True, help="the output folder of an ingest_scrapes run"),
    "seed": dict(type=int, help=f"default: a saved model's own, else {DEFAULTS.seed}"),
    "holdout-share": dict(
        type=float,
        help=f"0.05..0.5 (default: a saved model's own, else {DEFAULTS.holdout_share})",
    ),
    "rows-per-partition": dict(
        type=int,
        help=f"training rows per task (default: {DEFAULTS.rows_per_partition})",
    ),
    "min-f1": dict(
        type=float, default=DEFAULTS.min_f1, help="0..1 (default: %(default)s)"
    ),
    "files-per-batch": dict(
        type=int, help="for streams: the most files to take at once"
    ),
    "interval": dict(
        help="for streams: keep running and look for files this often, such as '15 seconds'"
    ),
}


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate each delivered CSV file and show the results."""
    results = exports.validate_deliveries(
        _read_deliveries(spark, args.files), Workspace(spark, args.out), args.strict
    )
    results.show(truncate=False)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the typed training table from CSV deliveries."""
    table = exports.load_deliveries(
        _read_deliveries(spark, args.files), Workspace(spark, args.out)
    )
    print(f"the training table holds {table.count()} rows")


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tune, evaluate and save a model."""
    models = Workspace(spark, args.models)
    reports = Workspace(spark, args.reports)
    customers = read_dataset(spark, args.data)
    result = training.train(
        customers, models, reports, _GRIDS[args.grid], args.settings, args.diagnostics
    )
    print(
        f"saved {models.path(result['model_version'])} with val_f1 {result['val_f1']}"
    )


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Evaluate a saved model on the holdout set."""
    model = load_model(spark, args.model)
    settings = replace(Settings(*model.split or ()), **args.given)
    result = evaluation.evaluate(
        model, read_dataset(spark, args.data), Workspace(spark, args.reports), settings
    )
    result.show(truncate=False, vertical=True)


def _promote(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a saved model if its evaluation passes the quality gate."""
    promote(
        spark,
        args.model,
        files.read_json(spark, args.report),
        args.latest,
        args.settings,
    )
    print(f"published {args.model} as {args.latest}")


def _drift(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report drift within a dataset or between two datasets."""
    current = read_dataset(spark, args.current) if args.current else None
    drift.report_drift(
        read_dataset(spark, args.data),
        Workspace(spark, args.reports),
        current,
        args.settings,
    ).show()


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score request payloads and explain the predictions."""
    model = load_model(spark, args.model)
    requests = read_with_schema(spark, args.requests, "scoring_requests", spread=True)
    scoring.answer_requests(requests, model, Workspace(spark, args.out)).groupBy(
        "status"
    ).count().show()


def _lifecycle(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate, train, evaluate, promote and report drift, skipping completed stages."""
    customers = read_dataset(spark, args.data)
    workspace = Workspace(spark, args.out)
    for outcome in lifecycle.run_stages(
        customers, workspace, _GRIDS[args.grid], args.settings
    ):
        print(f"{outcome.stage} {outcome.action}: {outcome.results}", flush=True)


def _release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV deliveries, then train, register, evaluate, gate and document a model."""
    release_df = release.release(
        _read_deliveries(spark, args.files),
        Workspace(spark, args.out),
        _GRIDS[args.grid],
        args.settings,
    )
    if not (row := release_df.first()):
        raise DatasetValidationError(
            "the deliveries hold too few customers of one class"
        )
    print(
        f"registered {row.model_version} with test_f1 {row.test_f1}; current is {row.current_version}"
    )


def _health(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show each instance's health from scraped metric samples and the model_versions table."""
    samples = read_table(spark, args.store, "metric_samples")
    versions = read_table(spark, args.tables, "model_versions")
    dashboard.compute_instance_health(samples, versions).orderBy(
        col("health") == "ok", "instance_id"
    ).show(truncate=False)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run any job shown by the 'list' command on a directory of tables."""
    job = discover_jobs()[args.job]
    available_kwargs = {
        "out_dir": args.out,
        "settings": args.settings,
        "strict": args.strict,
        "grid": _GRIDS[args.grid],
        "pace": TriggerConfig(args.files_per_batch, args.interval),
    }
    job_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    Workspace(spark, args.out).table(f"results/{args.job}").replace(
        job(spark, args.tables, **job_kwargs)
    ).show()


def _read_deliveries(spark: SparkSession, path: str) -> deliveries.Deliveries:
    if path.rstrip("/").endswith(".parquet"):
        return deliveries.from_table(read_with_schema(spark, path, "export_files"))
    return deliveries.from_folder(spark, path)


_COMMANDS = {
    "validate": (_validate, "files out strict"),
    "load": (_load, "files out"),
    "train": (
        _train,
        "data models reports grid diagnostics seed holdout-share rows-per-partition",
    ),
    "evaluate": (_evaluate, "model data reports seed holdout-share"),
    "promote": (_promote, "model report latest min-f1"),
    "drift": (_drift, "data reports current seed holdout-share"),
    "score": (_score, "requests model out"),
    "lifecycle": (
        _lifecycle,
        "data out grid seed holdout-share rows-per-partition min-f1",
    ),
    "release": (
        _release,
        "files out grid seed holdout-share rows-per-partition min-f1",
    ),
    "health": (_health, "store tables"),
    "run": (
        _run,
        "tables out grid strict seed holdout-share rows-per-partition min-f1 files-per-batch interval",
    ),
}


def _parse(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="stayscore", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name every job and say what it does.")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    subparsers.choices["run"].add_argument(
        "job", choices=discover_jobs(), metavar="job"
    )
    args = parser.parse_args(argv)
    args.given = {
        name: value
        for name, value in vars(args).items()
        if name in vars(DEFAULTS) and value is not None
    }
    try:
        args.settings = Settings(**args.given)
    except ValueError as error:
        parser.error(str(error))
    return args


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return 0 on success, or 1 if the data or model is rejected or missing."""
    args = _parse(argv)
    if args.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name}: {job.__doc__.splitlines()[0]}")
        return 0
    handler, _ = _COMMANDS[args.command]
    try:
        handler(SparkSession.getActiveSession() or build_session(), args)
    except (DatasetValidationError, ModelUnavailable, PromotionRefused) as error:
        print(f"stayscore: {error}", file=sys.stderr)
        return 1
    return 0
