import json
from collections import Counter
from math import nan

import pytest
from pyspark.sql.functions import col
from stayscore.operators.features import CLIP_BOUNDS, clip
from stayscore.operators.validation import DatasetValidationError
from stayscore.plans import dataset, dataset_sql
from stayscore.schema import FEATURES, SCALED_FEATURES
from stayscore.settings import Settings
from stayscore.sources.tables import read_table
from tests import odd_tables
from tests.brute_force import valid_customers
from tests.support import (
    assert_same_rows,
    read_exported_csv,
    collect_rows,
    run_sql,
    read_stored_rows,
    write_table,
)


def make_customers_df(spark, n_rows):
    churn = (col("id") % 3 == 0).cast("int")
    return spark.range(n_rows).select(
        col("id").alias("customer_id"), churn.alias("churn")
    )


def test_schema_error_lists_missing_and_unexpected_columns(spark, odd_dir, tmp_path):
    invalid_df = read_table(spark, odd_dir, "subscribers").withColumnsRenamed(
        {"partner": "spouse", "age": "years"}
    )
    invalid_df.write.parquet(str(tmp_path / "subscribers.parquet"))
    with pytest.raises(
        DatasetValidationError,
        match=r"missing columns: \['age', 'partner'\].*\['spouse', 'years'\]",
    ):
        dataset.violation_summary(spark, tmp_path)


def test_strict_mode_fails_on_any_violation(spark, odd_dir, tmp_path):
    with pytest.raises(DatasetValidationError, match="age range"):
        dataset.violation_summary(spark, odd_dir, strict=True)
    valid_dir = write_table(tmp_path, "subscribers", valid_customers(odd_dir))
    assert (
        dataset.violation_summary(spark, valid_dir, strict=True).first().dataset_passes
    )


def test_every_customer_is_written_to_features_or_quarantine(spark, odd_dir, tmp_path):
    for _ in range(2):
        dataset.engineer_features(spark, odd_dir, tmp_path)
    quarantined = read_stored_rows(spark, tmp_path, "invalid_customers")
    ids = [
        row["customer_id"]
        for row in read_stored_rows(spark, tmp_path, "features") + quarantined
    ]
    assert sorted(ids) == sorted(row["customer_id"] for row in odd_tables.subscribers())
    assert all(row["violations"] for row in quarantined)


@pytest.mark.parametrize("n_rows", [1, 7])
@pytest.mark.parametrize(
    "name", ["standardize_features", "feature_statistics", "correlation_matrix"]
)
def test_constant_features(spark, odd_dir, tmp_path, name, n_rows):
    rows = [
        row | {"monthly_charges": 0.1, "gender": 1}
        for row in valid_customers(odd_dir)[:n_rows]
    ]
    folder = write_table(tmp_path, "subscribers", rows)
    assert_same_rows(
        getattr(dataset, name)(spark, folder),
        run_sql(folder, getattr(dataset_sql, name.upper())),
    )


def test_profiling_jobs_export_expected_features(spark, odd_dir, tmp_path):
    for job in (
        dataset.standardize_features,
        dataset.feature_statistics,
        dataset.correlation_matrix,
    ):
        job(spark, odd_dir, tmp_path)
    assert set(json.loads((tmp_path / "scaling.json").read_text())) == set(
        SCALED_FEATURES
    )
    assert {
        row["feature"] for row in read_exported_csv(tmp_path, "feature_statistics")
    } == set(FEATURES)
    matrix = read_exported_csv(tmp_path, "correlation_matrix")
    assert tuple(row["feature"] for row in matrix) == tuple(matrix[0])[1:] == FEATURES


def test_clipping_is_idempotent(spark, odd_dir):
    clipped_df = dataset.clip_features(spark, odd_dir)
    assert_same_rows(
        clip(clipped_df, CLIP_BOUNDS),
        [row | {"n_clipped": 0} for row in collect_rows(clipped_df)],
    )


def test_split_respects_seed_and_holdout_share_and_writes_both_sets(
    spark, odd_dir, tmp_path
):
    class_counts = Counter(row["churn"] for row in valid_customers(odd_dir))
    holdout_ids = []
    for seed in (1, 2):
        dataset.stratified_split(
            spark, odd_dir, tmp_path, Settings(seed=seed, holdout_share=0.5)
        )
        holdout = read_stored_rows(spark, tmp_path, "validation")
        assert Counter(row["churn"] for row in holdout) == {
            churn: (n + 1) // 2 for churn, n in class_counts.items()
        }
        assert (
            len(holdout) + len(read_stored_rows(spark, tmp_path, "train"))
            == class_counts.total()
        )
        holdout_ids.append({row["customer_id"] for row in holdout})
    assert holdout_ids[0] != holdout_ids[1]


def test_folds_are_independent_of_row_order_partitioning_and_feature_values(
    spark, odd_dir, tmp_path
):
    rows = [row | {"age": 50} for row in reversed(valid_customers(odd_dir))]
    for part in range(3):
        write_table(tmp_path, "subscribers", rows[part::3], part)
    assert_same_rows(
        dataset.stratified_folds(spark, tmp_path),
        collect_rows(dataset.stratified_folds(spark, odd_dir)),
    )


def test_lineage_recording_is_idempotent(spark, data_dir, tmp_path):
    first, second = (
        dataset.dataset_lineage_record(spark, data_dir, tmp_path).first()
        for _ in range(2)
    )
    valid_rows = sorted(valid_customers(data_dir), key=lambda row: row["customer_id"])
    assert first == second
    assert (first.n_valid, first.feature_names, len(first.data_hash)) == (
        len(valid_rows),
        list(FEATURES),
        64,
    )
    assert first.example_ids == [row["customer_id"] for row in valid_rows[:3]]
    (record,) = read_stored_rows(spark, tmp_path, "datasets")
    assert record["examples"] == valid_rows[:3]
    assert dict(record["column_types"])["monthly_charges"] == "double"


@pytest.mark.parametrize(
    "wrong",
    [
        {"holdout_share": 0.04},
        {"holdout_share": 0.51},
        {"min_f1": 1.1},
        {"min_f1": nan},
    ],
)
def test_settings_reject_out_of_range_values(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Settings(**wrong)
