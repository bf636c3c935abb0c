import json
import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from stayscore.model.saved import (
    ModelUnavailable,
    PromotionRefused,
    load_model,
    promote,
    save_model,
    serving_model,
)
from stayscore.operators.validation import DatasetValidationError, invalid_rows
from stayscore.plans import evaluation, lifecycle
from stayscore.sources.datasets import read_subscribers
from stayscore.sources.tables import read_table
from tests.brute_force import f1, valid_customers
from tests.support import write_table


def get_column_values(rows, column):
    return [row[column] for row in rows]


def test_validation_flags_fractional_category_code_and_rejects_string_column(
    spark, odd_dir, tmp_path
):
    valid_id = valid_customers(odd_dir)[0]["customer_id"]
    customer_df = read_subscribers(spark, odd_dir).filter(
        col("customer_id") == valid_id
    )
    assert invalid_rows(customer_df.withColumn("gender", lit(1.0))).isEmpty()
    (invalid_row,) = invalid_rows(customer_df.withColumn("gender", lit(0.5))).collect()
    assert invalid_row.violations == [("gender", "allowed_values", 0.5)]
    customer_df.withColumn("gender", lit("0")).write.parquet(
        str(tmp_path / "subscribers.parquet")
    )
    with pytest.raises(DatasetValidationError, match="do not hold numbers: .'gender'"):
        read_subscribers(spark, tmp_path)


def test_retrained_model_meets_test_and_cross_validation_f1_thresholds(
    spark, sample_dir, tmp_path
):
    assert (
        lifecycle.retrain_lifecycle(spark, sample_dir, tmp_path)
        .agg(F.min("test_f1"))
        .first()[0]
        >= 0.68
    )
    assert (
        json.loads((tmp_path / "reports" / "train_report.json").read_text())["cv_f1"]
        >= 0.68
    )


def test_evaluation_writes_report_when_run_logging_fails(
    spark, odd_dir, tmp_path, caplog
):
    (tmp_path / "run_log").write_text("a file where the table should be")
    result = evaluation.evaluate_model(spark, odd_dir, tmp_path).first()
    report = json.loads((tmp_path / "eval_report.json").read_text())
    assert list(report) == sorted(report) and report["test_f1"] == result.test_f1
    assert list(report["classification_report"]) == [
        "0",
        "1",
        "accuracy",
        "macro avg",
        "weighted avg",
    ]
    assert report["classification_report"]["1"]["support"] == result.tp + result.fn
    assert "could not be logged" in caplog.text


def test_promotion_requires_complete_artifacts_and_matching_passing_report(
    spark, odd_dir, tmp_path
):
    model = serving_model(spark, odd_dir)
    model_dir = tmp_path / "version"
    latest_dir = tmp_path / "latest"
    save_model(spark, model_dir, model)
    passing_report = {"model_version": "odd", "test_f1": 0.72}
    for override in (
        {"test_f1": 0.7199},
        {"test_f1": math.nan},
        {"test_f1": None},
        {"model_version": "other"},
    ):
        with pytest.raises(PromotionRefused):
            promote(spark, model_dir, passing_report | override, latest_dir)
    assert not latest_dir.exists()
    promote(spark, model_dir, passing_report, latest_dir)
    (model_dir / "metadata.json").unlink()
    with pytest.raises(ModelUnavailable, match="lacks metadata.json"):
        promote(spark, model_dir, passing_report, latest_dir)
    assert load_model(spark, latest_dir) == model
