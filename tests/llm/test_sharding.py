import zlib
from collections import Counter, defaultdict

import pytest

from stayscore.llm import jobs, sharding
from tests.llm.awkward import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
)
from tests.support import physical_plan


def shard_sizes(rows):
    """Return each shard's size in bytes, asserting that its slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard)))
        for shard in shards.values()
    )
    return {
        shard_id: sum(row.size for row in shard) for shard_id, shard in shards.items()
    }


def test_assigns_every_edge_case_row_to_a_shard(spark, corpus):
    folder, rows = corpus
    manifest = jobs.shard_manifest(spark, folder).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = Counter(
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes") for doc_id, data in encoded
    )
    assert Counter(row[:4] for row in manifest) == expected
    assert set(shard_sizes(manifest)) <= set(range(8))


def test_shards_are_balanced_and_only_skewed_duplicate_group_is_split(spark):
    text_expr = "IF(id % 3 = 0, repeat('hot', 40), repeat(string(id DIV 4), 1 + id DIV 4 % 50)) AS text"
    docs = spark.range(0, 9_000, 1, 3).selectExpr("id AS doc_id", text_expr)
    sharded_df = sharding.assign_shards(docs, 8)
    plan = physical_plan(sharded_df)
    assert plan.count(") Exchange") == 1 and "Python" not in plan
    rows = sharded_df.selectExpr("*", "spark_partition_id() AS task").collect()
    for assignments, tolerance in (
        (rows, 0.04),
        (sharding.assign_shards(docs, 8, group_tolerance=0).collect(), 0.003),
    ):
        sizes = shard_sizes(assignments)
        assert [sizes[shard_id] for shard_id in range(8)] == pytest.approx(
            [sum(sizes.values()) / 8] * 8, rel=tolerance
        )
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in rows}
    )
    assert [text for text, n in shards_per_text.items() if n > 1] == ["hot" * 40]
    assert max(Counter(row.task for row in rows).values()) < 9_000 / 5

    reversed_df = sharding.assign_shards(
        spark.range(8_999, -1, -1, 2).selectExpr("id AS doc_id", text_expr), 8
    )
    assert collect_multiset(reversed_df, "doc_id", "shard", "slot") == Counter(
        (row.doc_id, row.shard, row.slot) for row in rows
    )


def test_write_shards_preserves_documents_and_extra_columns(spark, tmp_path):
    sharding.write_shards(documents(spark, EDGE_CASE_ROWS), str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    expected = Counter((*row, "task", "text_hash") for row in EDGE_CASE_ROWS)
    assert (
        collect_multiset(written_df, "doc_id", "text", "task", "text_hash") == expected
    )
    assert set(written_df.columns) == {
        "doc_id",
        "text",
        "shard",
        "slot",
        *COLLIDING_COLUMNS,
    }
