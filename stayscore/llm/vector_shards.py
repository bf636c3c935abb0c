"""Overlapping, size-bounded shards that are likely to co-locate similar vectors."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from stayscore.session import materialize

_MAX_CHILDREN = 256
_SAMPLES_PER_CHILD = 32
_LLOYD_STEPS = 6
_BLOCK_ROWS = 4096
# Noise far below any meaningful distance, so that even vectors with the same direction can be split across shards.
_JITTER = 1e-7


def unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert finite, non-zero vectors of equal dimension to a float64 matrix with L2-normalized rows."""
    values = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = values.flatten().to_numpy().astype(np.float64).reshape(len(values), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def overlapping_shards(points: DataFrame, shard_size: int, overlap: int) -> DataFrame:
    """Assign points to shards, returning one (``shard``, ``point``, ``mix``, ``vector``) row per assignment.

    Each ``space`` starts as a single shard. Shards with more than ``shard_size`` points are split repeatedly until
    none remain. A split fits k-means with up to 256 clusters on a sample of about 32 points per cluster, then
    assigns each point to its ``overlap`` nearest clusters. Points are cogrouped with centroids in blocks, so no
    task holds a large shard and nothing is broadcast. ``mix`` is a hash of the vector that makes sampling and
    ordering deterministic.
    """
    members = points.select(col("space").alias("shard"), "point", "mix", "vector")
    finished = []
    while True:
        oversized = materialize(
            members.groupBy("shard").count().filter(col("count") > shard_size)
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finished, members)
        finished.append(members.join(oversized, "shard", "anti"))
        members = materialize(
            _split_oversized_shards(members, oversized, shard_size, overlap)
        )


def _split_oversized_shards(
    members: DataFrame, oversized: DataFrame, shard_size: int, overlap: int
) -> DataFrame:
    size = col("count")
    row_hash = xxhash64("shard", "mix")
    n_children = least(ceil(2 * overlap * size / shard_size), lit(_MAX_CHILDREN))
    to_split = members.join(oversized, "shard").withColumns(
        {"children": n_children, "blocks": ceil(size / _BLOCK_ROWS)}
    )
    sample = to_split.filter(
        pmod(row_hash, size) < _SAMPLES_PER_CHILD * col("children")
    )
    models = sample.groupBy("shard").applyInArrow(
        _fit_centroids, "parent string, n_blocks long, centroids binary"
    )
    replicas = models.select(
        "parent",
        "centroids",
        explode(sequence(lit(0), col("n_blocks") - 1)).alias("copy"),
    )
    blocks = to_split.select(*members.columns, pmod(row_hash, "blocks").alias("block"))
    cogrouped = blocks.groupBy("shard", "block").cogroup(
        materialize(replicas).groupBy("parent", "copy")
    )
    return cogrouped.applyInArrow(
        lambda block, model: _assign_to_centroids(block, model, overlap), members.schema
    )


def _jittered_unit_vectors(table: pa.Table) -> np.ndarray:
    vectors = unit_vectors(table["vector"])
    return vectors + np.random.default_rng(abs(table["mix"][0].as_py())).normal(
        0, _JITTER, vectors.shape
    )


def _fit_centroids(sample: pa.Table) -> pa.Table:
    """Fit spherical k-means and return the sample mean and centroids. Mean-centring lets tight clusters split too."""
    vectors = _jittered_unit_vectors(sample.sort_by("mix"))
    k = sample["children"][0].as_py()
    mean = vectors.mean(axis=0)
    centred = vectors - mean
    sums = centred[:k]
    for _ in range(_LLOYD_STEPS):
        directions = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        sums = _JITTER**2 * directions
        np.add.at(sums, np.argmax(centred @ directions.T, axis=1), centred)
    centroids = np.vstack([mean, directions]).tobytes()
    return pa.table(
        {
            "parent": sample["shard"][:1],
            "n_blocks": sample["blocks"][:1],
            "centroids": [centroids],
        }
    )


def _assign_to_centroids(block: pa.Table, model: pa.Table, overlap: int) -> pa.Table:
    block = block.drop_columns("block").sort_by("mix")
    if not len(block):
        return block
    vectors = _jittered_unit_vectors(block)
    centroids = np.frombuffer(model["centroids"][0].as_py()).reshape(
        -1, vectors.shape[1]
    )
    nearest = np.argsort((centroids[0] - vectors) @ centroids[1:].T, axis=1)[
        :, :overlap
    ]
    shard_names = pa.array(
        [f"{model['parent'][0].as_py()}/{child}" for child in range(len(centroids) - 1)]
    )
    replicated = block.take(np.repeat(np.arange(len(block)), nearest.shape[1]))
    return replicated.set_column(0, "shard", shard_names.take(nearest.ravel()))
