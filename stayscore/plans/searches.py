"""Jobs that analyze the per-fold results of past grid searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayscore.model.grids import GRIDS, SETTING_NAMES
from stayscore.operators import searches
from stayscore.session import materialize
from stayscore.sources.tables import read_table
from stayscore.sources.workspace import Workspace


def search_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each candidate's F1 mean, standard deviation and rank within its search, and export them as CSV."""
    candidates = searches.candidate_scores(
        read_table(spark, data_dir, "search_fits")
    ).drop(*SETTING_NAMES)
    return Workspace(spark, out_dir).with_csv_copy(
        "search_results", searches.ranked(materialize(candidates))
    )


def search_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's best candidate and its hyperparameters, with summary statistics across all candidates."""
    return searches.winners(
        searches.candidate_scores(read_table(spark, data_dir, "search_fits"))
    )


def search_missing_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing or failed fits needed to complete each search."""
    missing_fits = searches.unfinished_fits(
        read_table(spark, data_dir, "search_fits"), GRIDS
    )
    param_cols = (
        "n_estimators",
        "max_depth",
        "learning_rate",
        "subsample",
        "min_samples_leaf",
    )
    return missing_fits.select("run_id", "grid", *param_cols, "fold", "reason")
