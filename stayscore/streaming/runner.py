"""Helpers for reading a table as a stream and processing its micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stayscore.sources.tables import stream_table
from stayscore.sources.workspace import Workspace


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings. By default the stream processes all available files and stops.

    With an ``interval``, such as '15 seconds', it polls for new files until it is stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
        """Read the named table as a stream using its declared schema."""
        return stream_table(spark, data_dir, table_name, self.files_per_batch)


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    stream_df: DataFrame,
    name: str,
    workspace: Workspace,
    trigger: TriggerConfig,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID, checkpointing to ``_checkpoints/<name>``.

    After a restart the last batch may be replayed with the same rows and batch ID.
    """
    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.option(
            "checkpointLocation", workspace.path(f"_checkpoints/{name}")
        )
        .trigger(**trigger_options)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
