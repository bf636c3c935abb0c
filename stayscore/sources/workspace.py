"""The output directory for a job's tables, exports and reports."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from stayscore.session import new_temp_path, materialize, get_shuffle_partitions
from stayscore.sources import files
from stayscore.sources.stored_table import StoredTable
from stayscore.sources.timed_table import DAY, TimePartitionedTable

# Standard CSV (doubled quotes) with whitespace preserved, so that strings round-trip unchanged.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Pages with more lines than this are split across multiple files.
LONG_PAGE = 5_000_000


class Workspace:
    """A job's output directory. Defaults to a new path under the cluster's shared directory.

    Each export goes to a new directory ``<name>/<time>-<id>``, so earlier exports are never overwritten.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_temp_path(spark)
        self._tables: dict[str, StoredTable] = {}

    def path(self, name: str) -> str:
        """Resolve ``name`` against the workspace root."""
        return f"{self.root}/{name}"

    def folder(self, name: str) -> Workspace:
        """Return a workspace rooted at the named subdirectory."""
        return Workspace(self.spark, self.path(name))

    def table(self, name: str) -> StoredTable:
        """Return the named stored table, which may not exist yet."""
        if name not in self._tables:
            self._tables[name] = StoredTable(self.spark, self.path(name))
        return self._tables[name]

    def timed_table(
        self, name: str, time_col: str, slot_seconds: int = DAY
    ) -> TimePartitionedTable:
        """Return a stored table partitioned by ``time_col``. It can also be read through ``table``."""
        return TimePartitionedTable(self.spark, self.path(name), time_col, slot_seconds)

    def write_report(self, name: str, document: Any) -> None:
        """Write ``<name>.json``, overwriting any existing report with that name."""
        files.write_json(self.spark, self.path(f"{name}.json"), document)

    def export_csv(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as CSV with a header and return the export directory."""
        export_dir = self._export_folder(name)
        df.write.options(**CSV_OPTIONS).csv(export_dir)
        return export_dir

    def with_csv_copy(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize ``df``, export it as CSV and return the materialized DataFrame."""
        df = materialize(df)
        self.export_csv(name, df)
        return df

    def export_json(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as JSON Lines with sorted keys and explicit nulls, and return the export directory."""
        export_dir = self._export_folder(name)
        df.select(*sorted(df.columns)).write.json(export_dir, ignoreNullFields=False)
        return export_dir

    def export_pages(
        self,
        name: str,
        df: DataFrame,
        page_col: str,
        order_by: Sequence[Column | str] = ("line",),
        whole: bool = False,
        gathered: bool = False,
    ) -> str:
        """Write the ``line`` column as text, partitioned by ``page_col`` and sorted by ``order_by``.

        Each page is one file, but pages over ``LONG_PAGE`` lines are split across tasks unless ``whole`` is set.
        Set ``gathered`` to skip the shuffle when each page is already in a single partition.
        """
        export_dir = self._export_folder(name)
        if not gathered:
            long_pages = df.groupBy(page_col).count().filter(col("count") > LONG_PAGE)
            salt = when(
                col(page_col).isin(
                    [] if whole else [row[page_col] for row in long_pages.collect()]
                ),
                col("line"),
            )
            df = df.repartition(get_shuffle_partitions(self.spark), page_col, salt)
        df.sortWithinPartitions(page_col, *order_by).select(
            page_col, "line"
        ).write.partitionBy(page_col).text(export_dir)
        return export_dir

    def _export_folder(self, name: str) -> str:
        return self.path(
            f"{name}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        )
