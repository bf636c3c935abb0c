"""Exact neighbour counts for each vector within its connected component, without materializing pairs."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from stayscore.functions.numeric import null_as_false
from stayscore.llm.runtime import prepare_workers
from stayscore.llm.vector_shards import unit_vectors
from stayscore.operators.frames import salted_join
from stayscore.session import materialize, get_shuffle_partitions

_ROUNDING_MARGIN = 1e-9
_COUNTS_SCHEMA = "point long, root long, n_near long, n_rows long"


def link_counts(members: DataFrame, min_cosine: float, block_size: int) -> DataFrame:
    """Count each member's directly linked points (``n_near``) and their total copies (``n_rows``).

    ``members`` has the columns ``point``, ``root``, ``vector`` and ``copies``. Core points lie within half the
    threshold angle of their component's centroid. By the triangle inequality they are all linked to each other
    and need no pairwise comparison, so a tight cluster takes linear time. The remaining points are compared with
    the whole component in tiles (pairs of blocks), one tile per task.
    """
    prepare_workers(members.sparkSession)
    flagged = materialize(_with_core(materialize(members), min_cosine))
    in_core = col("in_core")
    component_stats = flagged.groupBy("root").agg(
        count_if(in_core).alias("core_points"),
        F.sum(when(in_core, col("copies"))).alias("core_rows"),
        ceil(count_if(in_core) / block_size).alias("core_blocks"),
        ceil(count_if(~in_core) / block_size).alias("outer_blocks"),
    )
    joined = salted_join(flagged, component_stats, "root", ["point"], "inner")
    core_counts = joined.filter(in_core).select(
        "point", "root", expr("core_points - 1"), expr("core_rows - copies")
    )

    # Core blocks have negative ids and are only paired with non-core blocks.
    point_hash = xxhash64("point")
    core_blocks = col("core_blocks")
    outer_blocks = col("outer_blocks")
    block = when(in_core, -1 - pmod(point_hash, core_blocks)).otherwise(
        pmod(point_hash, outer_blocks)
    )
    paired_blocks = sequence(
        when(in_core, 0).otherwise(-core_blocks), outer_blocks - 1, lit(1)
    )
    replicated = joined.filter(outer_blocks > 0).withColumns(
        {"block": block, "partner": explode(paired_blocks)}
    )
    tiles = replicated.select(
        *members.columns, "block", sort_array(array("block", "partner")).alias("tile")
    )
    by_tile = tiles.repartition(
        get_shuffle_partitions(members.sparkSession), "root", "tile"
    ).groupBy("root", "tile")
    tile_counts = by_tile.applyInArrow(
        lambda tile: _count_tile(tile, min_cosine), _COUNTS_SCHEMA
    )
    totals = [F.sum(name).alias(name) for name in ("n_near", "n_rows")]
    return tile_counts.union(core_counts).groupBy("point", "root").agg(*totals)


def _with_core(members: DataFrame, min_cosine: float) -> DataFrame:
    def dot(left: str, right: str) -> Column:
        return aggregate(
            zip_with(left, right, lambda a, b: a.cast("double") * b),
            lit(0.0),
            lambda acc, x: acc + x,
        )

    elements = members.select("root", posexplode("vector"))
    sums = elements.groupBy("root", "pos").agg(F.sum("col").alias("total"))
    centroids = sums.groupBy("root").agg(
        sort_array(collect_list(struct("pos", "total")))["total"].alias("centre")
    )
    cosine = try_divide(
        dot("vector", "centre"), sqrt(dot("vector", "vector") * dot("centre", "centre"))
    )
    in_core = null_as_false(
        cosine.between(
            math.sqrt((1 + min_cosine) / 2) + _ROUNDING_MARGIN, 1 + _ROUNDING_MARGIN
        )
    )
    with_centroids = salted_join(members, centroids, "root", ["point"], "inner")
    return with_centroids.select(*members.columns, in_core.alias("in_core"))


def _count_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Count each point's links to the tile's other block, or within its own block for a single-block tile."""
    vectors, (low, high), block = (
        unit_vectors(tile["vector"]),
        tile["tile"][0].as_py(),
        tile["block"].to_numpy(),
    )
    left = block == low
    right = block == high
    copies = tile["copies"].to_numpy()
    links = vectors[left] @ vectors[right].T >= min_cosine
    if low == high:
        links = np.triu(links, 1)
    weights = np.stack([np.ones(len(tile)), copies], axis=1)
    counts = np.zeros((len(tile), 2))
    counts[left] += links @ weights[right]
    counts[right] += links.T @ weights[left]
    n_near, n_rows = np.ascontiguousarray(counts.T, np.int64)
    return pa.table(
        {
            "point": tile["point"],
            "root": tile["root"],
            "n_near": n_near,
            "n_rows": n_rows,
        }
    )
