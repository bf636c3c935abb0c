"""Skew-resistant running totals, ranks and exact quantiles for groups of any size.

A window sorts an entire group in one task. This module instead splits the sort order into key ranges
of similar size (slices). Each slice is aggregated independently, and only one summary row per slice is
combined across slices. A group with a third of all rows is therefore spread over a third of the slices.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    col,
    collect_list,
    count,
    desc,
    floor,
    from_json,
    get,
    greatest,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from stayscore.functions.numeric import null_as_false
from stayscore.session import materialize

ROWS_PER_SLICE_SETTING = "spark.stayscore.rowsPerSlice"
_ROWS_PER_SLICE = 50_000
# Below this many slices, propagating sums between them costs more than a plain window.
_MIN_SLICES = 5
_MAX_SLICES = 20_000
_SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class Ordering:
    """A sort order within groups (all columns non-null), with the range boundaries that split it into slices.

    ``cuts`` holds the boundary keys as JSON strings, in ascending order. If it is empty, each group is
    a single slice, which suits groups known to be small.
    """

    groups: Sequence[str]
    order: Sequence[str]
    descending: bool = False
    cuts: Sequence[str] = ()

    @classmethod
    def fitted(
        cls,
        df: DataFrame,
        groups: Sequence[str],
        order: Sequence[str],
        descending: bool = False,
    ) -> Ordering:
        """Build an ordering with balanced slices for ``df``, and thus for any aggregate of it by group and order.

        Boundaries are estimated from a bounded sample. They affect only partitioning, never the results.
        """
        n_rows = df.count()
        rows_per_slice = int(
            df.sparkSession.conf.get(ROWS_PER_SLICE_SETTING, str(_ROWS_PER_SLICE))
        )
        n_slices = min(math.ceil(n_rows / rows_per_slice), _MAX_SLICES)
        if n_slices < _MIN_SLICES:
            return cls(groups, order, descending)
        stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
        sample_df = df.select(*groups, *order).sample(
            min(1.0, n_slices * stride / n_rows), seed=0
        )
        sorted_keys = sort_array(collect_list(struct(*groups, *order)))
        bounds = F.filter(sorted_keys, lambda _, index: index % stride == stride - 1)
        return cls(
            groups,
            order,
            descending,
            sample_df.agg(transform(bounds, lambda key: to_json(key))).first()[0],
        )

    def with_slice(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of boundaries below the row's key, and checkpoint since the result is read twice.

        The binary search is unrolled into one projection per bit, because Spark can compile projections but not a loop.
        """
        if "_slice" in df.columns:
            return df
        df = df.withColumns(
            {"_key": struct(*self.groups, *self.order), "_slice": lit(0)}
        )
        bounds_type = ArrayType(df.schema["_key"].dataType)
        slice_index = col("_slice")
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoints = self.cuts[2**bit - 1 :: 2 ** (bit + 1)]
            bound = get(
                from_json(lit(f"[{','.join(midpoints)}]"), bounds_type), slice_index
            )
            df = df.withColumn(
                "_slice",
                2 * slice_index + null_as_false(bound < col("_key")).cast("int"),
            )
        return materialize(df.drop("_key"))

    def window(self, within: Sequence[str] = ()) -> WindowSpec:
        """Return the ordered per-slice window for the output of ``running_sums``. Tied rows share a slice."""
        slice_cols = ["_slice"] if self.cuts else []
        return Window.partitionBy(*self.groups, *slice_cols, *within).orderBy(
            *map(self._directed, self.order)
        )

    def running_sums(
        self, df: DataFrame, columns: Sequence[str], within: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``<name>_upto``, the running sum through this row and its ties, and the group sum ``<name>_total``.

        ``within`` lists additional columns to partition each group by.
        """
        keys = [*self.groups, *within]
        local_sums = {
            f"{name}_upto": F.sum(name).over(self.window(within)) for name in columns
        }
        if not self.cuts:
            full_window = self.window(within).rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            return df.withColumns(
                local_sums
                | {f"{name}_total": F.sum(name).over(full_window) for name in columns}
            )
        df = self.with_slice(df)
        slice_sums_df = df.groupBy(*keys, "_slice").agg(
            *[F.sum(name).alias(name) for name in columns]
        )
        offsets_df = slice_sums_df.select(
            *keys,
            "_slice",
            *[
                F.sum(name).over(self._earlier_slices(keys)).alias(f"_{name}_before")
                for name in columns
            ],
            *[
                F.sum(name).over(Window.partitionBy(*keys)).alias(f"{name}_total")
                for name in columns
            ],
        )
        joined_df = df.withColumns(local_sums).join(
            offsets_df, [*keys, "_slice"], "left"
        )
        return joined_df.withColumns(
            {
                f"{name}_upto": col(f"{name}_upto") + zeroifnull(f"_{name}_before")
                for name in columns
            }
        ).drop(*[f"_{name}_before" for name in columns])

    def running_max(self, df: DataFrame, name: str) -> DataFrame:
        """Replace a column with its running maximum through this row and its ties."""
        local_max = F.max(name).over(self.window())
        if not self.cuts:
            return df.withColumn(name, local_max)
        df = self.with_slice(df)
        slice_max_df = df.groupBy(*self.groups, "_slice").agg(
            F.max(name).alias("_before")
        )
        preceding_max_df = slice_max_df.withColumn(
            "_before", F.max("_before").over(self._earlier_slices(self.groups))
        )
        joined_df = df.withColumn(name, local_max).join(
            preceding_max_df, [*self.groups, "_slice"], "left"
        )
        return joined_df.withColumn(name, greatest(name, "_before")).drop("_before")

    def _directed(self, name: str) -> Column:
        return desc(name) if self.descending else asc(name)

    def _earlier_slices(self, keys: Sequence[str]) -> WindowSpec:
        slice_window = Window.partitionBy(*keys).orderBy(self._directed("_slice"))
        return slice_window.rowsBetween(Window.unboundedPreceding, -1)


def with_rank(df: DataFrame, group_col: str, value_col: str, name: str) -> DataFrame:
    """Add each row's descending rank within its group, with gaps after ties; null if the group or value is null."""
    is_rankable = col(group_col).isNotNull() & col(value_col).isNotNull()
    rankable_df = df.filter(is_rankable)
    counts_df = rankable_df.groupBy(group_col, value_col).agg(count("*").alias("n"))
    ranks_df = Ordering.fitted(
        rankable_df, [group_col], [value_col], descending=True
    ).running_sums(counts_df, ["n"])
    rank = (col("n_upto") - col("n") + 1).cast("int")
    ranked_df = rankable_df.join(
        ranks_df.select(group_col, value_col, rank.alias(name)), [group_col, value_col]
    )
    return ranked_df.unionByName(df.filter(~is_rankable), allowMissingColumns=True)


def with_position(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add the 1-based row number ``position`` and the row count ``n_rows``. The sort order must have no ties."""
    numbered_df = Ordering.fitted(df, [], order_cols).running_sums(
        df.withColumn("_one", lit(1)), ["_one"]
    )
    return numbered_df.select(
        *df.columns,
        col("_one_upto").alias("position"),
        col("_one_total").alias("n_rows"),
    )


def exact_quantiles(quantiles: Mapping[str, float]) -> list[Column]:
    """Return interpolated quantile aggregates over distinct ``value`` rows with running sums of their count ``n``."""

    def compute_quantile(quantile: float) -> Column:
        position = quantile * (col("n_total") - 1)
        lower = F.min(when(col("n_upto") > floor(position), col("value")))
        upper = F.min(when(col("n_upto") > ceil(position), col("value")))
        return lower + (upper - lower) * F.max(position - floor(position))

    return [
        compute_quantile(quantile).alias(name) for name, quantile in quantiles.items()
    ]
