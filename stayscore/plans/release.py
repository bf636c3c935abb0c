"""Release pipeline from CSV deliveries to a registered, gated model and its model card, chained via stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, lit, when

from stayscore.definitions import definitions_hash
from stayscore.model.grids import GRIDS, Candidate
from stayscore.model.saved import load_model
from stayscore.model.scoring import with_probability
from stayscore.operators.run_log import make_current
from stayscore.operators.splits import holdout_size, with_split
from stayscore.plans import exports, lifecycle, registry
from stayscore.schema import REQUIRED_COLUMNS
from stayscore.session import run_concurrently, create_small_df
from stayscore.settings import DEFAULTS, N_FOLDS, Settings
from stayscore.sources.datasets import with_row_ids
from stayscore.sources.deliveries import Deliveries, from_table
from stayscore.sources.receipts import StageArtifacts, run_stage
from stayscore.sources.tables import read_table
from stayscore.sources.workspace import Workspace

_RELEASE_SCHEMA = """
    path string, row_no bigint, churn int, split string, probability double,
    model_version string, n_versions bigint, run_id bigint, test_f1 double, current_version string"""


def release_from_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grid: Sequence[Candidate] = GRIDS["light"],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train on the delivered files and release the model into stored copies of the registry and run log."""
    out = Workspace(spark, out_dir)

    def copy_table(name: str, key: str) -> None:
        out.folder("reports").table(name).insert_missing(
            read_table(spark, data_dir, name), [key]
        )

    copy_tasks = [
        partial(copy_table, "model_versions", "model_version"),
        partial(copy_table, "run_log", "entry_id"),
    ]
    return release(
        from_table(read_table(spark, data_dir, "export_files")),
        out,
        grid,
        settings,
        while_loading=copy_tasks,
    )


def release(
    delivered: Deliveries,
    out: Workspace,
    grid: Sequence[Candidate],
    settings: Settings = DEFAULTS,
    while_loading: Sequence[Callable[[], object]] = (),
) -> DataFrame:
    """Load, train, register, evaluate, gate and write a model card, skipping stages whose inputs are unchanged.

    The training table is stored under ``data``, separately for each set of column rules and feature formulas.
    Models are saved to ``models``. ``reports`` contains the tables ``model_versions``, ``run_log``, ``promotions``,
    ``latest`` and ``model_cards``. Returns every training table row with its split, the new model's predicted
    probability and the release metadata, or no rows if a class is too small for a holdout and cross-validation.
    The ``while_loading`` callbacks run concurrently with the first stage and finish before the next one starts.
    """
    spark, reports = out.spark, out.folder("reports")
    training_df, *_ = run_concurrently(
        spark, lambda: with_row_ids(_load(delivered, out)), *while_loading
    )
    class_sizes = training_df.agg(
        *[count_if(col("churn") == label) for label in (0, 1)]
    ).first()
    if any(n - holdout_size(n, settings.holdout_share) < N_FOLDS for n in class_sizes):
        return create_small_df(spark, [], _RELEASE_SCHEMA)

    stages = lifecycle.run_stages(
        training_df.select("customer_id", *REQUIRED_COLUMNS), out, grid, settings
    )
    *_, promotion = islice(stages, lifecycle.STAGES.index("promote") + 1)
    model = load_model(spark, out.path(f"models/{promotion.results['model_version']}"))
    source_params = training_df.select(
        lit(model.run_id).alias("run_id"),
        lit("param").alias("kind"),
        concat(lit("source_file."), "path").alias("name"),
        col("file_id").cast("string").alias("value"),
    )
    model_card = registry.model_cards(spark, reports.root).filter(
        col("model_version") == model.version
    )
    decisions, split_df, *_ = run_concurrently(
        spark,
        lambda: registry.promote_model(spark, reports.root, reports.root, settings),
        lambda: with_split(training_df, settings),
        lambda: make_current(reports.table("run_log"), source_params.distinct()),
        lambda: reports.table("model_cards").upsert(model_card, ["model_version"]),
    )
    version_if_current = when(col("is_current"), col("model_version"))
    n_versions, current_version = decisions.agg(
        count("*"), F.max(version_if_current)
    ).first()
    return with_probability(split_df, model.trees).select(
        "path",
        "row_no",
        "churn",
        "split",
        "probability",
        lit(model.version).alias("model_version"),
        lit(n_versions).cast("bigint").alias("n_versions"),
        lit(model.run_id).alias("run_id"),
        lit(promotion.results["test_f1"]).alias("test_f1"),
        lit(current_version).cast("string").alias("current_version"),
    )


def _load(delivered: Deliveries, out: Workspace) -> DataFrame:
    """Return the stored training table, updating it first unless these exact deliveries were already loaded."""
    folder = f"data/{definitions_hash()}"

    def run_load() -> StageArtifacts:
        n_rows = exports.load_deliveries(delivered, out.folder(folder)).count()
        return StageArtifacts({"n_rows": n_rows}, outputs=[f"{folder}/training_rows"])

    run_stage(
        out,
        "load",
        {"deliveries": delivered.content_hash(), "folder": folder},
        run_load,
    )
    return out.folder(folder).table("training_rows").read()
