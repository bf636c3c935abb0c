"""Range partition boundaries computed by iterative histogram refinement, without a sort."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, shiftright

KEY_BITS = 60
# Each pass uses 2^12 histogram bins in total, or 2^4 per unresolved key range, whichever is more.
_PROBE_BITS = 12
_MIN_PROBE_BITS = 4


class Boundary(NamedTuple):
    """A key, with the exact number of rows and bytes below it."""

    key: int
    rows: int
    size: int


class Target(NamedTuple):
    """The desired row or byte count below a splitter, with its tolerance.

    The wider ``group_tolerance`` applies when a closer boundary would split a group.
    """

    measure: Literal["rows", "size"]
    amount: float
    tolerance: float = 0
    group_tolerance: float = 0

    def below(self, boundary: Boundary) -> int:
        return getattr(boundary, self.measure)

    def miss(self, boundary: Boundary) -> float:
        return abs(self.below(boundary) - self.amount)


class _Range(NamedTuple):
    """A histogram bin whose keys differ only in their lowest ``varying_bits`` bits."""

    low: Boundary
    high: Boundary
    varying_bits: int

    def nearest(self, target: Target) -> Boundary:
        return min(self.low, self.high, key=target.miss)

    def settles(self, target: Target, group_bits: int) -> bool:
        error = target.miss(self.nearest(target))
        within_group_tolerance = (
            self.varying_bits <= group_bits and error <= target.group_tolerance
        )
        return (
            error <= target.tolerance
            or within_group_tolerance
            or self.varying_bits == 0
        )


def find_splitters(
    keys: DataFrame,
    n_rows: int,
    n_bytes: int,
    targets: Sequence[Target],
    group_bits: int = 0,
) -> list[Boundary]:
    """Return a boundary within tolerance of each target, or the nearest one if duplicate keys prevent that.

    ``keys`` has a ``key`` column in [0, 2^KEY_BITS) and a ``size`` column; ``n_rows`` and ``n_bytes`` are its
    totals. It is scanned once per pass, so it should be checkpointed. Keys that differ only in their lowest
    ``group_bits`` bits form a group. Each pass computes an exact, global, equal-width histogram of the ranges
    that contain an unresolved target. Only the histogram is collected to the driver.
    """
    ranges = dict.fromkeys(
        targets,
        _Range(Boundary(0, 0, 0), Boundary(2**KEY_BITS, n_rows, n_bytes), KEY_BITS),
    )
    width_bits = KEY_BITS
    while unresolved := [
        target
        for target, key_range in ranges.items()
        if not key_range.settles(target, group_bits)
    ]:
        active_ranges = {ranges[target] for target in unresolved}
        probe_bits = min(
            width_bits,
            max(_MIN_PROBE_BITS, _PROBE_BITS - (len(active_ranges) - 1).bit_length()),
        )
        bins_by_range = _probe(keys, active_ranges, width_bits, probe_bits)
        for target in unresolved:
            bins = bins_by_range[ranges[target]]
            ranges[target] = bins[
                bisect_left(
                    bins,
                    target.amount,
                    key=lambda subrange: target.below(subrange.high),
                )
            ]
        width_bits -= probe_bits
    return [ranges[target].nearest(target) for target in targets]


def _probe(
    keys: DataFrame, ranges: Collection[_Range], width_bits: int, probe_bits: int
) -> dict[_Range, list[_Range]]:
    """Split each range of 2^width_bits keys into 2^probe_bits bins, omitting empty bins."""
    by_prefix = {parent.low.key >> width_bits: parent for parent in ranges}
    bin_bits = width_bits - probe_bits
    histogram = (
        keys.filter(
            f"shiftright(key, {width_bits}) IN ({','.join(f'{prefix}L' for prefix in by_prefix)})"
        )
        .groupBy(shiftright("key", bin_bits))
        .agg(count("*"), F.sum("size"), F.min("key").bitwiseXOR(F.max("key")))
    )
    bins: dict[_Range, list[_Range]] = defaultdict(list)
    for prefix, n_rows, n_bytes, diff_mask in sorted(histogram.collect()):
        parent = by_prefix[prefix >> probe_bits]
        previous = bins[parent][-1].high if bins[parent] else parent.low
        high = Boundary(
            (prefix + 1) << bin_bits, previous.rows + n_rows, previous.size + n_bytes
        )
        bins[parent].append(
            _Range(
                previous._replace(key=prefix << bin_bits), high, diff_mask.bit_length()
            )
        )
    return bins
