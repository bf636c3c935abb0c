"""Time-partitioned stored tables, whose update cost scales with the affected partitions rather than table size."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import UTC, datetime
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor
from pyspark.sql.types import StructType

from stayscore.functions.clock import epoch_seconds, timestamp_literal
from stayscore.functions.numeric import null_as_false
from stayscore.sources import files
from stayscore.sources.stored_table import StoredTable, null_safe_join

HOUR, DAY = 3_600, 86_400
# Lookups covering more hours than this push down a single time range instead of one per hour.
_MAX_PUSHED_RANGES = 100


class TimePartitionedTable(StoredTable):
    """A stored table partitioned by day (or another time slot) and sorted on a non-null time column.

    Rows with equal keys must have equal timestamps. Lookups can then prune to the input rows' partitions and
    push their time ranges down to the scan. Upserts rewrite those partitions, and expiry drops whole partitions.
    """

    def __init__(
        self, spark: SparkSession, root: str, time_col: str, slot_seconds: int = DAY
    ) -> None:
        super().__init__(spark, root)
        self._time = time_col
        self._slot_seconds = slot_seconds

    def layout(self) -> dict[str, Column]:
        """Return the partition and sort columns.

        A job whose data is already range-partitioned by time can add these columns before appending,
        which avoids another shuffle on write. The columns are hidden from readers.
        """
        return {
            "slot": floor(self._second() / self._slot_seconds),
            "_second": self._second(),
        }

    def missing(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose keys are not in the table. The anti join invalidates their ``layout``."""
        return super().missing(df.drop(*self.layout()) if self.exists() else df, keys)

    def around(self, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Return the stored rows between the earliest and latest timestamps of ``df`` within each clock hour."""
        epoch_second = self._second()
        hourly_bounds = df.groupBy(floor(epoch_second / HOUR)).agg(
            F.min(epoch_second), F.max(epoch_second)
        )
        ranges = sorted((start, end) for _, start, end in hourly_bounds.collect())
        self._refresh()
        stored = self._scan(
            self._parts_in({start // self._slot_seconds for start, _ in ranges}),
            self._stored_schema(),
        )
        if len(ranges) > _MAX_PUSHED_RANGES:
            ranges = [(ranges[0][0], ranges[-1][1])]
        predicate = " OR ".join(
            f"_second BETWEEN {start}L AND {end}L" for start, end in ranges
        )
        return stored.filter(predicate or "false").drop("_second")

    def on_days_of(self, df: DataFrame) -> DataFrame:
        """Return all stored rows for the days present in ``df``."""
        days = {
            day
            for (day,) in df.select(floor(self._second() / DAY)).distinct().collect()
        }
        self._refresh()
        parts = [
            part
            for part in self._parts
            if _parse_slot(part) * self._slot_seconds // DAY in days
        ]
        return self._scan(parts, self._schema)

    def last_slot(self) -> DataFrame:
        """Read the latest time partition."""
        self._refresh()
        return self._scan(
            self._parts_in(sorted(map(_parse_slot, self._parts))[-1:]), self._schema
        )

    def expire(self, cutoff: datetime) -> None:
        """Delete rows older than ``cutoff`` (UTC). Only the partition containing the cutoff is ever rewritten."""
        if not self.exists():
            return
        cutoff_slot = cutoff.replace(tzinfo=UTC).timestamp() // self._slot_seconds
        is_expired = col(self._time) < timestamp_literal(cutoff)
        boundary_parts = self._parts_in({cutoff_slot})
        if (
            boundary_parts
            and not self._scan(boundary_parts, self._schema)
            .filter(is_expired)
            .isEmpty()
        ):
            boundary_parts = self._write(
                self._scan(boundary_parts, self._schema).filter(~is_expired)
            )
        retained_parts = boundary_parts + [
            part for part in self._parts if _parse_slot(part) > cutoff_slot
        ]
        if set(retained_parts) != set(self._parts):
            self._commit(retained_parts, self._schema)

    def _second(self) -> Column:
        """Return the time in whole epoch seconds, stored because ``timestamp_ntz`` lacks Parquet filter pushdown."""
        return floor(epoch_seconds(col(self._time).cast("timestamp_ntz")))

    def _stored_schema(self) -> StructType:
        return StructType([*self._schema.fields]).add("_second", "long")

    def _parts_in(self, slots: Collection[int]) -> list[str]:
        return [part for part in self._parts if _parse_slot(part) in slots]

    def _parts_beside(
        self, new_parts: list[str], new_df: DataFrame, keys: Sequence[str]
    ) -> list[str]:
        if not (
            affected_parts := self._parts_in({_parse_slot(part) for part in new_parts})
        ):
            return self._parts
        retained_df = null_safe_join(
            self._scan(affected_parts, self._schema), new_df, keys, "anti"
        )
        return [
            part for part in self._parts if part not in affected_parts
        ] + self._write(retained_df)

    def _parts_without(self, where: Column, keys: Sequence[str]) -> list[str]:
        slots = (
            self.read()
            .filter(where)
            .select(floor(self._second() / self._slot_seconds))
            .distinct()
        )
        affected_parts = self._parts_in({slot for (slot,) in slots.collect()})
        retained_df = self._scan(affected_parts, self._schema).filter(
            ~null_as_false(where)
        )
        return [
            part for part in self._parts if part not in affected_parts
        ] + self._write(retained_df)

    def _compacted(self, parts: list[str], schema: StructType) -> list[str]:
        compact = super()._compacted
        return [
            part
            for _, group in groupby(sorted(parts, key=_parse_slot), _parse_slot)
            for part in compact(list(group), schema)
        ]

    def _write(self, df: DataFrame) -> list[str]:
        dir_name = self._new_folder()
        layout = self.layout()
        if not set(layout) <= set(df.columns):
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            df = df.withColumns(layout).hint("rebalance", "slot")
        df.sortWithinPartitions(*layout).write.partitionBy("slot").parquet(
            f"{self.root}/{dir_name}"
        )
        return [
            f"{dir_name}/{name}"
            for name in files.list_dir(self.spark, f"{self.root}/{dir_name}")
        ]

    def _commit(self, parts: list[str], schema: StructType, batch_id: int = -1) -> None:
        layout = self.layout()
        super()._commit(
            parts,
            StructType([field for field in schema if field.name not in layout]),
            batch_id,
        )


def _parse_slot(part: str) -> int:
    return int(part.rpartition("slot=")[2])
