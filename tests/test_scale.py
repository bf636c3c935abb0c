"""Physical plan tests that check the jobs scale to large and skewed tables."""

import re
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from stayscore.catalog import discover_jobs
from stayscore.operators import frames, scrapes
from stayscore.operators.frames import with_group_totals
from stayscore.plans import dashboard, traffic
from stayscore.sources.tables import read_table
from stayscore.sources.timed_table import TimePartitionedTable
from stayscore.streaming import arrivals
from tests.odd_tables import at
from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_rows,
    session_setting,
    write_table,
)


def get_job_plan_text(spark, data_dir, job_name):
    """Run a job and return the concatenated physical plans of its checkpoints and result."""
    df_class = type(spark.range(0))
    with patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ) as checkpoint_spy:
        result_df = discover_jobs()[job_name](spark, data_dir)
    return "\n".join(
        physical_plan(df)
        for df in [*(call.args[0] for call in checkpoint_spy.call_args_list), result_df]
    )


@pytest.mark.parametrize(
    "name",
    [
        "subscriber_violations",
        "clip_features",
        "standardize_features",
        "stratified_folds",
    ],
)
def test_row_wise_jobs_have_no_shuffles_or_python_udfs(spark, small_dir, name):
    assert not re.search(
        "Exchange|Python|Arrow", get_job_plan_text(spark, small_dir, name)
    )


@pytest.mark.parametrize(
    "name", ["leave_one_out_contributions", "shapley_values", "shapley_sampled"]
)
def test_explanation_jobs_call_model_once_without_shuffle(spark, small_dir, name):
    plan = get_job_plan_text(spark, small_dir, name)
    assert (
        len(re.findall(r"\(\d+\) ArrowEvalPython", plan)) == 1
        and "Exchange" not in plan
    )


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("roc_curve_points", "EqualTo(split,validation)"),
        ("model_latency_quantiles", "EqualTo(metric,predict_latency_seconds_bucket)"),
        ("trace_coverage", "EqualTo(endpoint,/predict)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, small_dir, name, pushed):
    assert pushed in " ".join(
        re.findall("PushedFilters: .*", get_job_plan_text(spark, small_dir, name))
    )


@pytest.mark.parametrize(
    "name, inputs",
    [
        ("input_category_shares", "contract_type:int,internet_service:int"),
        (
            "input_feature_buckets",
            "age:double,tenure_months:double,monthly_charges:double,num_tickets:double",
        ),
    ],
)
def test_unused_nested_columns_are_pruned(spark, small_dir, name, inputs):
    schemas = set(
        re.findall("ReadSchema: (.*)", get_job_plan_text(spark, small_dir, name))
    )
    assert schemas == {
        f"struct<request_id:bigint,instance_id:bigint,inputs:struct<{inputs}>>"
    }


@pytest.mark.parametrize(
    "name", ["http_request_counts", "ranking_metrics", "probability_histogram"]
)
def test_self_join_with_totals_scans_input_once(spark, small_dir, name):
    assert (
        len(
            re.findall(
                r"\(\d+\) Scan parquet", get_job_plan_text(spark, small_dir, name)
            )
        )
        == 1
    )


def test_group_totals_spread_skewed_key_across_partitions(spark):
    df = spark.range(6_000).selectExpr(
        "id", "IF(id % 2 = 0, 0, id % 37) AS grp", "id % 10 AS n"
    )
    totals_df = with_group_totals(
        df, ["grp"], ["id"], total=(F.sum, "n"), first=(F.min, "id")
    )
    group_window = Window.partitionBy("grp")
    expected_df = df.withColumns(
        {
            "total": F.sum("n").over(group_window),
            "first": F.min("id").over(group_window),
        }
    )
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        assert_same_rows(totals_df, collect_rows(expected_df))
        partition_sizes_df = (
            totals_df.withColumn("task", spark_partition_id()).groupBy("task").count()
        )
        assert partition_sizes_df.agg(F.max("count")).first()[0] < 1_200


def parse_hash_shuffles(plan):
    """Return the input columns and partition keys of each hash shuffle in the plan."""
    matches = re.findall(
        r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\((.*), \d+\)",
        plan,
    )
    return [
        [set(re.findall(r"(\w+)#", names)) for names in shuffle] for shuffle in matches
    ]


@pytest.mark.parametrize(
    "name, column", [("prediction_drift", "value"), ("prediction_traces", "request_id")]
)
def test_predictions_are_not_shuffled_by_model_version_alone(
    spark, small_dir, name, column
):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        shuffle_keys = [
            keys
            for columns, keys in parse_hash_shuffles(
                get_job_plan_text(spark, small_dir, name)
            )
            if column in columns
        ]
    assert shuffle_keys and {"model_version"} not in shuffle_keys


def test_samples_are_evenly_repartitioned_before_aggregation(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scrapes, "SAMPLES_PER_TASK", 100)
    samples = [
        {"instance_id": 1, "metric": "up", "label_set": "", "ts": at(n), "value": 1.0}
        for n in range(1_000)
    ]
    pages = [
        {
            "instance_id": 2,
            "ts": at(0),
            "body": "\n".join(f"gauge_{n} 1" for n in range(2_999)),
        }
    ]
    data_dir = write_table(
        write_table(tmp_path, "metric_samples", samples), "scrape_pages", pages
    )
    with patch.object(
        TimePartitionedTable,
        "append",
        autospec=True,
        side_effect=TimePartitionedTable.append,
    ) as append_spy:
        assert discover_jobs()["ingest_scrapes"](spark, data_dir).count() == 4_000
    merged_df = append_spy.call_args.args[1]
    assert (
        re.findall(r"\(\d+\) (Exchange|HashAggregate)", physical_plan(merged_df))[0]
        == "Exchange"
    )
    assert (
        merged_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 150
    )


def capture_job_writes(spark, data_dir, job_name, out_dir):
    """Run a job and return the DataFrames it writes to Parquet, keyed by table name."""
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as parquet_spy:
        discover_jobs()[job_name](spark, data_dir, out_dir)
    calls = [call.args for call in parquet_spy.call_args_list]
    return {
        str(Path(path).parent.relative_to(out_dir)): writer._df
        for writer, path in calls
    }


def test_sample_and_quarantine_writes_do_not_rescan_pages(spark, small_dir, tmp_path):
    writes = capture_job_writes(spark, small_dir, "ingest_scrapes", tmp_path)
    assert writes.keys() == {"metric_samples", "bad_pages"}
    assert not [
        file
        for df in writes.values()
        for file in df.inputFiles()
        if "scrape_pages" in file
    ]


def get_shuffle_and_buffering_operators(df):
    """Return the physical plan's shuffles and operators that buffer rows in memory, in order."""
    return re.findall(r"\(\d+\) (Exchange|Sort|HashAggregate)\b", physical_plan(df))


def test_sample_merge_and_write_share_one_shuffle_and_sort(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scrapes, "SAMPLES_PER_TASK", 100)
    base_sample = {"instance_id": 1, "metric": "up", "label_set": "", "value": 1.0}
    samples = [base_sample | {"ts": at(864 * n)} for n in range(1_000)]
    data_dir = write_table(
        write_table(tmp_path / "in", "metric_samples", samples), "scrape_pages", []
    )
    written_df = capture_job_writes(
        spark, data_dir, "ingest_scrapes", tmp_path / "out"
    )["metric_samples"]
    assert get_shuffle_and_buffering_operators(written_df) == ["Exchange", "Sort"]
    stored_df = TimePartitionedTable(
        spark, tmp_path / "out" / "metric_samples", "ts"
    ).read()
    assert stored_df.columns == [
        "instance_id",
        "metric",
        "label_set",
        "ts",
        "value",
        "source",
        "service",
    ]
    assert len(stored_df.inputFiles()) < written_df.rdd.getNumPartitions() + len(
        {row["ts"].date() for row in samples}
    )


def test_heavily_duplicated_samples_and_pages_are_deduplicated_before_merge(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(dashboard, "SAMPLES_PER_TASK", 100)
    samples = [
        {
            "instance_id": None,
            "metric": "up",
            "label_set": "",
            "ts": at(n),
            "value": -0.0,
        }
        for n in range(50)
    ]
    page = {"instance_id": 2, "ts": at(0), "body": "a 1"}
    data_dir = write_table(tmp_path, "metric_samples", samples + samples[:1] * 500)
    with patch.object(
        dashboard, "merge_samples", side_effect=scrapes.merge_samples
    ) as merge_spy:
        stored_df = dashboard.ingest_scrapes(
            spark, write_table(data_dir, "scrape_pages", [page] * 500)
        )
    assert [df.count() for df in merge_spy.call_args.args[:2]] == [50, 1]
    assert (
        sorted(str(row.value) for row in stored_df.collect())
        == ["-0.0"] * 50 + ["1.0"] * 2
    )


def test_stream_ledger_is_written_in_balanced_partitions_without_extra_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(frames, "REQUESTS_PER_TASK", 100)
    requests = [
        {"request_id": n, "ts": at(864 * n if n % 3 else 0), "duration_s": 0.1}
        for n in range(1_000)
    ]
    data_dir = write_table(tmp_path / "in", "http_requests", requests)
    written_df = capture_job_writes(
        spark, data_dir, "stream_endpoint_p95", tmp_path / "out"
    )["_arrivals/endpoint_p95"]
    assert get_shuffle_and_buffering_operators(written_df) == ["Sort"]
    assert (
        written_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 150
    )
    ledger_df = TimePartitionedTable(
        spark, tmp_path / "out" / "_arrivals" / "endpoint_p95", "ts"
    ).read()
    assert (ledger_df.columns, ledger_df.count()) == (
        ["request_id", "ts", "batch_id"],
        1_000,
    )
    assert len(ledger_df.inputFiles()) < 10 + len(
        {row["ts"].date() for row in requests}
    )


def test_heavily_duplicated_requests_are_deduplicated_before_batch_repartition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(frames, "REQUESTS_PER_TASK", 100)
    requests = [{"request_id": n, "ts": at(n), "duration_s": 0.1} for n in range(50)]
    data_dir = write_table(tmp_path, "http_requests", requests + requests[:1] * 500)
    with patch.object(
        arrivals, "_distinct_by_time", side_effect=arrivals._distinct_by_time
    ) as distinct_spy:
        windows_df = discover_jobs()["stream_endpoint_p95"](spark, data_dir)
    assert (
        distinct_spy.call_args.args[0].count()
        == sum(row.n_requests for row in windows_df.collect())
        == 50
    )


def test_metric_pages_shuffles_samples_once_and_never_rendered_lines(spark, small_dir):
    with patch.object(
        DataFrameWriter, "text", autospec=True, side_effect=DataFrameWriter.text
    ) as text_spy:
        plan = get_job_plan_text(spark, small_dir, "metric_pages")
    (columns,) = {
        frozenset(columns)
        for columns, _ in parse_hash_shuffles(plan)
        if "label_set" in columns
    }
    assert not columns & {"line", "kind", "family"}
    assert get_shuffle_and_buffering_operators(text_spy.call_args.args[0]._df) == [
        "Sort"
    ]


def test_request_counts_shuffles_requests_once_and_splits_only_skewed_series(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(frames, "REQUESTS_PER_TASK", 100)
    requests = [
        {"request_id": n, "instance_id": n % 40 if n % 2 else None}
        for n in range(1_000)
    ]
    data_dir = write_table(tmp_path, "http_requests", requests * 2)
    with patch.object(
        traffic, "once_per_request", side_effect=frames.once_per_request
    ) as dedup_spy:
        counts_df = traffic._request_counts(spark, data_dir)
    assert get_shuffle_and_buffering_operators(counts_df).count("Exchange") == 2
    assert sorted(row.n_requests for row in counts_df.collect()) == [25] * 20 + [500]
    partitioned_df = dedup_spy.call_args.args[0].withColumn(
        "task", spark_partition_id()
    )
    assert partitioned_df.groupBy("task").count().agg(F.max("count")).first()[0] < 150
    assert partitioned_df.select("task", "instance_id").distinct().count() <= 20 + 20
