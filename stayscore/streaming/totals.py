"""Persisted running totals over a request stream, updated exactly once per micro-batch."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, first, last, when, zip_with
from pyspark.sql.types import ArrayType, DataType, NumericType

from stayscore.functions.structs import alias_columns
from stayscore.session import materialize
from stayscore.sources.stored_table import StoredTable
from stayscore.sources.workspace import Workspace
from stayscore.streaming.arrivals import run_deduplicated_stream
from stayscore.streaming.runner import TriggerConfig


@dataclass(frozen=True)
class RunningTotals:
    """Running totals stored in the table ``name``, grouped by ``labels`` and an optional time ``window``.

    ``aggregates`` are computed per batch and must be mergeable by ``merge_batch``.
    ``derived`` columns are recomputed from them whenever a row changes.
    """

    name: str
    aggregates: Mapping[str, Column]
    labels: Sequence[str] = ()
    window: Column | None = None
    derived: Mapping[str, Column] = field(default_factory=dict)

    def keep_up(
        self, requests: DataFrame, workspace: Workspace, trigger: TriggerConfig
    ) -> DataFrame:
        """Aggregate the deduplicated request stream into the stored table and return its contents."""
        table = (
            workspace.table(self.name)
            if self.window is None
            else workspace.timed_table(self.name, "window_start")
        )
        keys = [*self.labels] if self.window is None else ["window_start", *self.labels]

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            merge_batch(table, self._summarize(batch_df), keys, batch_id, self.derived)

        run_deduplicated_stream(requests, self.name, workspace, trigger, process_batch)
        return table.read(
            or_empty=self._summarize(requests).withColumns(dict(self.derived)).schema
        )

    def _summarize(self, requests: DataFrame) -> DataFrame:
        if self.window is None:
            return requests.groupBy(*self.labels).agg(*alias_columns(self.aggregates))
        grouped = requests.groupBy(
            self.window["start"].alias("window_start"), *self.labels
        )
        return grouped.agg(*alias_columns(self.aggregates))


def merge_batch(
    table: StoredTable,
    increments: DataFrame,
    keys: Sequence[str],
    batch_id: int,
    derived: Mapping[str, Column] | None = None,
) -> None:
    """Merge a batch's totals into the stored totals by key, skipping batches that were already applied."""
    if table.has_batch(batch_id):
        return
    if table.exists():
        increments = materialize(increments)
        combined = increments.union(
            table.matching(increments, keys).select(*increments.columns)
        )
        agg_columns = [
            column for column in increments.schema if column.name not in keys
        ]
        increments = combined.groupBy(*keys).agg(
            *[
                _merge_aggregate(column.name, column.dataType).alias(column.name)
                for column in agg_columns
            ]
        )
    table.upsert(increments.withColumns(dict(derived or {})), keys, batch_id)


def _merge_aggregate(name: str, dtype: DataType) -> Column:
    """Build an aggregate that merges at most two rows: sum numbers, add histograms bucket-wise, keep the latest timestamp."""
    if isinstance(dtype, ArrayType):
        bucket_sums = zip_with(
            first(name), last(name), lambda left, right: left + right
        )
        return when(count("*") == 1, first(name)).otherwise(bucket_sums)
    return F.sum(name) if isinstance(dtype, NumericType) else F.max(name)
