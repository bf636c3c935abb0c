"""Independent evaluation of a saved model. Promotion depends on the resulting report."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stayscore.model.saved import Model, attach_report, serving_model
from stayscore.model.scoring import with_probability
from stayscore.operators import classification, registry
from stayscore.operators.run_log import COMPLETED, EVALUATION_TAG, log_run, run_id_for
from stayscore.operators.splits import with_split
from stayscore.operators.validation import DatasetValidationError
from stayscore.session import alongside, materialize, create_small_df
from stayscore.settings import DEFAULTS, Settings
from stayscore.sources.datasets import admitted, read_subscribers
from stayscore.sources.workspace import Workspace

logger = logging.getLogger(__name__)


def evaluate_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate the serving model on the stratified customer holdout set."""
    model = serving_model(spark, data_dir)
    customers = read_subscribers(spark, data_dir)
    return evaluate(model, customers, Workspace(spark, out_dir), settings)


def evaluate(
    model: Model,
    customers: DataFrame,
    reports: Workspace,
    settings: Settings | None = None,
) -> DataFrame:
    """Score the model's holdout, write ``eval_report.json`` and return the results as one row.

    A model that knows its split is evaluated on that; ``settings`` that pick another are refused, as they would
    score training rows. The metrics are logged to the model's training run, or to a run of their own if it has
    none, and the report is stored with the version if that is registered in ``model_versions``.
    """
    settings = settings or Settings(*model.split or ())
    if model.split not in (None, (settings.seed, settings.holdout_share)):
        raise DatasetValidationError(
            f"{model.version} was trained with the seed and holdout share {model.split}"
        )
    with admitted(customers, reports) as features:
        holdout = with_split(features, settings).filter(col("split") == "validation")
        scores = materialize(
            with_probability(holdout, model.trees).select("churn", "probability")
        )
    metrics_df = classification.quality(scores, []).select(
        lit(model.version).alias("model_version"),
        (col("n_positive") + col("n_negative")).alias("n_test"),
        *classification.CONFUSION_CELLS,
        *[
            col(name.removeprefix("test_")).alias(name)
            for name in registry.TEST_METRICS
        ],
    )
    (row,) = metrics_df.collect()
    result = create_small_df(reports.spark, [row], metrics_df.schema)
    metrics = {name: row[name] for name in registry.TEST_METRICS}
    with alongside(reports.spark, lambda: _try_log_metrics(model, metrics, reports)):
        class_report = classification.nested_report(result) | {
            "accuracy": row.test_accuracy
        }
        report = {
            "model_version": model.version,
            "classification_report": class_report,
            **metrics,
        }
        reports.write_report("eval_report", report)
        attach_report(reports.table("model_versions"), report)
    return result


def _try_log_metrics(
    model: Model, metrics: Mapping[str, float], reports: Workspace
) -> None:
    """Log metrics best-effort. Promotion needs only the report, so a run log error must not fail the evaluation."""
    try:
        log_run(
            reports.table("run_log"),
            (
                run_id_for("evaluation", model.version)
                if model.run_id is None
                else model.run_id
            ),
            metric={
                registry.logged_name(name): value for name, value in metrics.items()
            },
            param={"model_version": model.version},
            tag={EVALUATION_TAG: COMPLETED},
        )
    except Exception:
        logger.warning(
            "the evaluation of %s could not be logged", model.version, exc_info=True
        )
