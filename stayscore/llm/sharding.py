"""Sharding balanced by byte size via histogram sort, using only built-in DataFrame functions."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    get,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from stayscore.llm.corpus import (
    long_array,
    text_hash,
    unique_column_name,
    text_or_empty,
)
from stayscore.llm.splitters import KEY_BITS, Boundary, Target, find_splitters
from stayscore.session import materialize, get_shuffle_partitions

_ID_BITS = 20
_MIN_TASK_ROWS = 256
_START = Boundary(0, 0, 0)


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    tolerance: float = 0.001,
    group_tolerance: float = 0.02,
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text plus 1), ``shard`` and ``slot`` (contiguous row index within the shard).

    Documents are ordered by text hash, then by id hash. Splitters are refined until each is within
    ``tolerance`` (a fraction of the shard size) of its target byte offset, or falls in a group of duplicate
    texts. The group stays intact if the resulting error is within ``group_tolerance`` of a shard or half the
    largest document; larger groups are split by id. Additional splitters divide the shards into one range per
    task. Because the row count below each splitter is exact, slots are assigned in a single shuffle, and no
    task holds an entire shard or a skewed group.

    A null text is treated as empty and a null id as a regular id. Rows with the same id and text are all kept,
    in adjacent slots. Small inputs may leave some shards empty. Other columns are passed through, but existing
    ``size``, ``shard`` and ``slot`` columns are overwritten. ``docs`` is read twice and must not change in between.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    size = octet_length(text_or_empty()).cast("long") + 1
    keys = materialize(docs.select(_sort_key().alias("key"), size.alias("size")))
    shard_starts, task_starts = _find_boundaries(
        keys, n_shards, tolerance, group_tolerance
    )
    shard_by_task = [bisect_right(shard_starts, start) - 1 for start in task_starts]
    slot_offsets = [
        start.rows - shard_starts[shard].rows
        for start, shard in zip(task_starts, shard_by_task)
    ]

    key_col, hash_col, task_col = (
        unique_column_name(docs, name) for name in ("sort_key", "text_hash", "task")
    )
    keyed_docs = docs.withColumns(
        {key_col: _sort_key(), hash_col: text_hash(), "size": size}
    )
    assigned_docs = keyed_docs.withColumn(
        task_col, _floor_index([start.key for start in task_starts], col(key_col))
    )
    row_idx = (
        row_number().over(
            Window.partitionBy(task_col).orderBy(key_col, hash_col, "doc_id")
        )
        - 1
    )
    return (
        assigned_docs.repartitionById(len(task_starts), task_col)
        .withColumn("shard", get(long_array(shard_by_task), task_col).cast("int"))
        .withColumn("slot", get(long_array(slot_offsets), task_col) + row_idx)
        .drop(key_col, hash_col, task_col)
    )


def write_shards(
    docs: DataFrame, path: str, n_shards: int, **tolerances: float
) -> None:
    """Write Parquet partitioned by ``shard`` to a new path, with each file sorted by ``slot``."""
    sharded = assign_shards(docs, n_shards, **tolerances)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _sort_key() -> Column:
    text_bits = shiftrightunsigned(text_hash(), 64 - (KEY_BITS - _ID_BITS))
    return shiftleft(text_bits, _ID_BITS) + shiftrightunsigned(
        xxhash64("doc_id"), 64 - _ID_BITS
    )


def _find_boundaries(
    keys: DataFrame, n_shards: int, tolerance: float, group_tolerance: float
) -> tuple[list[Boundary], list[Boundary]]:
    """Return the start boundaries of the shards and of the task ranges. Each range is bounded in rows and bytes."""
    n_rows, total_size, max_doc_size = keys.agg(
        count("*"), F.sum("size"), F.max("size")
    ).first()
    if not n_rows:
        return [_START], [_START]
    n_tasks = min(
        get_shuffle_partitions(keys.sparkSession), math.ceil(n_rows / _MIN_TASK_ROWS)
    )
    byte_tolerances = tolerance * total_size / n_shards, max(
        group_tolerance * total_size / n_shards, max_doc_size / 2
    )
    shard_targets = [
        Target("size", total_size * n / n_shards, *byte_tolerances)
        for n in range(1, n_shards)
    ]
    task_targets = [
        Target(measure, total * n / n_tasks, total / n_tasks / 4)
        for measure, total in (("rows", n_rows), ("size", total_size))
        for n in range(1, n_tasks)
    ]
    splitters = find_splitters(
        keys, n_rows, total_size, shard_targets + task_targets, _ID_BITS
    )
    return sorted([_START, *splitters[: len(shard_targets)]]), sorted(
        {_START, *splitters}
    )


def _floor_index(sorted_values: Sequence[int], value: Column) -> Column:
    """Binary search for the index of the last entry less than or equal to ``value``."""
    entries = long_array(sorted_values)
    steps = long_array(
        [2**bit for bit in reversed(range(len(sorted_values).bit_length()))]
    ).cast("array<int>")

    def advance(idx: Column, step: Column) -> Column:
        return when(get(entries, idx + step) <= value, idx + step).otherwise(idx)

    return aggregate(steps, lit(0), advance)
