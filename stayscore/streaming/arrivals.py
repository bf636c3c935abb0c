"""Deduplication of streaming requests across any number of micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, lit, row_number

from stayscore.operators.frames import (
    prepare_requests_with_count,
    repartition_requests_by_range,
)
from stayscore.session import run_concurrently, materialize
from stayscore.sources.timed_table import TimePartitionedTable
from stayscore.sources.workspace import Workspace
from stayscore.streaming.runner import TriggerConfig, run_stream

# Broadcast batches of up to this many rows (16 MB of IDs), so that the state table is scanned but not shuffled.
MAX_BROADCAST_IDS = 2_000_000


def run_deduplicated_stream(
    requests: DataFrame,
    name: str,
    out: Workspace,
    pace: TriggerConfig,
    batch_fn: Callable[[DataFrame, int], None],
) -> None:
    """Run a stream like ``run_stream``, deduplicating requests within and across micro-batches.

    Seen IDs are stored in the state table ``_arrivals/<name>``, sorted by ``ts``. Duplicates are
    exact and so share a timestamp: each batch is checked only against the time ranges it covers.

    Batches are range-partitioned by time. That single shuffle co-locates duplicates, matches the state
    table's layout, and keeps the rows of a time window together for ``batch_fn``.
    """
    state_table = out.timed_table(f"_arrivals/{name}", "ts")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        df, n_rows = prepare_requests_with_count(batch)
        if state_table.exists():
            df = _drop_seen_requests(df, n_rows, batch_id, state_table)
        deduplicated_df = materialize(_distinct_by_time(df, n_rows))

        def record_seen_ids() -> None:
            if not state_table.has_batch(batch_id):
                entries = deduplicated_df.select(
                    "request_id", "ts", lit(batch_id).cast("bigint").alias("batch_id")
                )
                state_table.append(entries.withColumns(state_table.layout()), batch_id)

        run_concurrently(
            batch.sparkSession,
            lambda: batch_fn(deduplicated_df, batch_id),
            record_seen_ids,
        )

    run_stream(requests, name, out, pace, process_batch)


def _distinct_by_time(batch: DataFrame, n_rows: int) -> DataFrame:
    """Range-partition by time and deduplicate with one sort per task, where ``distinct`` would need two hash maps."""
    window = Window.partitionBy("ts", *batch.drop("ts").columns).orderBy("ts")
    ranked_df = repartition_requests_by_range(batch, n_rows, "ts").withColumn(
        "_copy", row_number().over(window)
    )
    return ranked_df.filter(col("_copy") == 1).drop("_copy")


def _drop_seen_requests(
    batch: DataFrame, n_rows: int, batch_id: int, state_table: TimePartitionedTable
) -> DataFrame:
    """Drop requests already recorded in the state table. A replayed batch ignores its own entries."""
    seen_ids = (
        state_table.around(batch)
        .filter(col("batch_id") < batch_id)
        .select("request_id")
    )
    if n_rows <= MAX_BROADCAST_IDS:
        # The matched IDs are a subset of the batch's IDs, so they also fit within the broadcast limit.
        seen_ids = broadcast(
            seen_ids.join(broadcast(batch.select("request_id")), "request_id", "semi")
        )
    return batch.join(seen_ids, "request_id", "anti")
