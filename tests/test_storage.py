from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, lit

from stayscore.session import materialize, get_shared_dir, create_small_df
from stayscore.sources import files, stored_table, workspace
from stayscore.sources.stored_table import StoredTable
from stayscore.sources.workspace import Workspace
from tests.support import physical_plan

KEYS = ["day", "name"]


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_df(
        spark, values, "day int, name string, n int"
    ).coalesce(1)


@pytest.fixture
def table(spark, tmp_path, rows):
    seeded_table = StoredTable(spark, tmp_path / "a table")
    seeded_table.append(rows((1, "a", 1), (1, None, 1)).union(rows((2, "a", 1))))
    seeded_table.append(rows((3, "a", 1)))
    return seeded_table


def read_sorted_rows(table):
    return sorted(
        map(tuple, StoredTable(table.spark, table.root).read().collect()), key=str
    )


def test_upsert_matches_null_keys_and_rewrites_only_affected_files(table, rows):
    files_before = set(table.read().inputFiles())
    table.upsert(rows((1, None, 5), (1, "b", 6)), KEYS)
    assert read_sorted_rows(table) == [
        (1, "a", 1),
        (1, "b", 6),
        (1, None, 5),
        (2, "a", 1),
        (3, "a", 1),
    ]
    assert len(files_before - set(table.read().inputFiles())) == 1
    assert [Path(file).exists() for file in table.superseded_files()] == [True]


def test_batch_id_is_committed_with_rows_and_survives_later_writes(spark, table, rows):
    assert not table.has_batch(0)
    table.upsert(rows((1, "a", 5)), KEYS, batch_id=3)
    table.append(rows((8, "a", 8)))
    reopened = StoredTable(spark, table.root)
    assert (reopened.has_batch(3), reopened.has_batch(4)) == (True, False)


def test_insert_missing_preserves_existing_rows(table, rows):
    table.insert_missing(rows((1, None, 5), (4, "a", 6)), KEYS)
    assert read_sorted_rows(table) == [
        (1, "a", 1),
        (1, None, 1),
        (2, "a", 1),
        (3, "a", 1),
        (4, "a", 6),
    ]


def test_replace_and_delete_keep_rows_where_predicate_is_null(table, rows):
    table.replace(rows((9, "a", 9)), where=col("name") == "a")
    assert read_sorted_rows(table) == [(1, None, 1), (9, "a", 9)]
    table.delete(col("name") == "a")
    assert read_sorted_rows(table) == [(1, None, 1)]
    table.delete(lit(True))
    assert read_sorted_rows(table) == []


def test_failed_commit_leaves_table_unchanged(table, rows, monkeypatch):
    def fail_write(*args, **kwargs):
        raise OSError("lost power")

    rows_before = read_sorted_rows(table)
    monkeypatch.setattr(files, "write_json", fail_write)
    with pytest.raises(OSError, match="lost power"):
        table.upsert(rows((1, "a", 5)), KEYS)
    assert read_sorted_rows(table) == rows_before


def test_existing_read_keeps_snapshot_and_new_read_sees_external_commit(
    spark, table, rows
):
    snapshot_df = table.read()
    StoredTable(spark, table.root).replace(rows((7, "a", 7)))
    assert (snapshot_df.count(), table.read().count()) == (4, 1)


def test_write_json_overwrites_unless_replace_is_false(spark, tmp_path):
    path = str(tmp_path / "report.json")
    files.write_json(spark, path, {"b": 1, "a": 1})
    files.write_json(spark, path, {"b": 2, "a": 2})
    with pytest.raises(Py4JJavaError, match="FileAlreadyExists"):
        files.write_json(spark, path, {}, replace=False)
    assert list(files.read_json(spark, path).items()) == [("a", 2), ("b", 2)]


def test_export_splits_only_long_pages_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "LONG_PAGE", 100)
    lines_df = spark.range(1_000).selectExpr(
        "IF(id < 100, 'short', 'long') AS page", "CAST(id AS STRING) AS line"
    )
    export_dir = Path(
        Workspace(spark, tmp_path).export_pages("pages", lines_df, "page")
    )
    short_files, long_files = (
        list(export_dir.glob(f"page={page}/*.txt")) for page in ("short", "long")
    )
    assert len(short_files) == 1 < len(long_files)
    assert sorted(
        int(line) for f in short_files + long_files for line in f.read_text().split()
    ) == list(range(1_000))


def test_scratch_data_is_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    checkpoints_before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    assert materialize(spark.range(3)).count() == 3
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - checkpoints_before
    assert Workspace(spark).root.startswith(checkpoint_dir)


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    yarn_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(yarn_session)


def make_hourly_df(spark, *hours):
    rows = [(datetime(2025, 3, 1) + timedelta(hours=n), n) for n in hours]
    return create_small_df(spark, rows, "ts timestamp_ntz, n int")


def test_compaction_merges_small_files_and_skips_large_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_FOLDERS", 3)
    table = StoredTable(spark, tmp_path)
    table.append(spark.range(0, 50_000, 1, 1))
    (large_file,) = table.read().inputFiles()
    for i in range(6):
        table.append(spark.range(-i - 1, -i, 1, 1))
    current_files = table.read().inputFiles()
    assert (
        len(current_files) <= 3
        and large_file in current_files
        and table.read().distinct().count() == 50_006
    )


def test_time_partitioned_table_compacts_each_day_separately(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_FOLDERS", 2)
    table = Workspace(spark, tmp_path).timed_table("timed", "ts")
    for hours in ([0, 24], [1], [2], [3], [4]):
        table.append(make_hourly_df(spark, *hours))
    assert len(table.read().inputFiles()) <= 2 + 1
    table.delete(col("n") == 2)
    assert sorted(row.n for row in table.read().collect()) == [0, 1, 3, 4, 24]


def test_input_with_layout_columns_keeps_partitioning_unless_joined(spark, tmp_path):
    table = Workspace(spark, tmp_path).timed_table("timed", "ts")
    for hours, n_files in [(range(24), 3), (range(12, 48), 3 + 1)]:
        table.insert_missing(
            make_hourly_df(spark, *hours)
            .repartitionByRange(3, "ts")
            .withColumns(table.layout()),
            ["ts"],
        )
        assert (table.read().columns, len(table.read().inputFiles())) == (
            ["ts", "n"],
            n_files,
        )
    assert sorted(row.n for row in table.read().collect()) == list(range(48))
    assert sorted(
        row.n for row in table.matching(make_hourly_df(spark, 5, 30), ["ts"]).collect()
    ) == [5, 30]


def test_time_partitioned_table_prunes_partitions_on_lookup_upsert_and_expire(
    spark, tmp_path
):
    table = Workspace(spark, tmp_path).timed_table("timed", "ts")
    table.append(make_hourly_df(spark, *range(24 * 10)))
    files_before = set(table.read().inputFiles())
    matched_df = table.matching(make_hourly_df(spark, 30, 100, 999), ["ts"])
    assert (
        sorted(row.n for row in matched_df.collect()) == [30, 100]
        and len(matched_df.inputFiles()) == 2
    )
    assert "GreaterThanOrEqual(_second" in physical_plan(matched_df)

    table.upsert(make_hourly_df(spark, 200).withColumn("n", lit(-1)), ["ts"])
    assert (
        len(files_before - (files_after_upsert := set(table.read().inputFiles()))) == 1
    )
    table.expire(datetime(2025, 3, 4, 12))
    assert (
        len(set(table.read().inputFiles()) - files_after_upsert) == 1
        and len(table.superseded_files()) == 1 + 4
    )
    assert sorted(row.n for row in table.read().collect()) == [
        -1,
        *range(84, 200),
        *range(201, 240),
    ]
