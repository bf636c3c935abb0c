"""Near-duplicate vector detection using a robust-pruned graph index over overlapping shards."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    flatten,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from stayscore.functions.numeric import null_as_false
from stayscore.llm import vector_graph
from stayscore.llm.components import LINK_SCHEMA, connected_components, spanning_links
from stayscore.llm.runtime import prepare_workers, share
from stayscore.llm.vector_links import link_counts
from stayscore.llm.vector_shards import overlapping_shards, unit_vectors
from stayscore.session import materialize, get_shuffle_partitions

AUDIT_EVERY = 50
# Searches run in single precision, so the similarity threshold is relaxed by this margin.
_ROUNDING_MARGIN = 1e-4
_ATTEMPTS = 3
# Audit sizes: approximate rows per shuffled block, and rows per matrix multiplication.
_AUDIT_BLOCK_ROWS, _AUDIT_STEP_ROWS = 8192, 512
_LISTS = "home string, owner long, neighbours array<long>"


class GraphSettings(NamedTuple):
    """Index settings: maximum points per shard, shards per point at each split, graph degree and beam width."""

    shard_size: int = 1024
    overlap: int = 2
    degree: int = 16
    beam: int = 16

    def widened(self) -> GraphSettings:
        return self._replace(
            overlap=self.overlap + 1, degree=2 * self.degree, beam=2 * self.beam
        )


class VectorGroups(NamedTuple):
    """Grouping result: one row per vector, the recall on the audited vectors, and their number of true links.

    The audit counts identical vectors once. If ``audited_links`` is 0, ``recall`` defaults to 1 and is not meaningful.
    """

    rows: DataFrame
    recall: float
    audited_links: int


def group_similar_vectors(
    vectors: DataFrame,
    min_cosine: float,
    settings: GraphSettings = GraphSettings(),
    min_recall: float = 0.95,
) -> VectorGroups:
    """Group vectors that share a ``label`` and have a cosine similarity of at least ``min_cosine``.

    The result rows have ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    1. Identical vectors are deduplicated into one point, and points are partitioned into overlapping shards.
    2. Each shard builds a pruned graph, and each point's adjacency lists are merged across its shards.
    3. In each of its shards, a point searches the merged graph from the medoid, widening the search as matches
       are found. Candidates are verified in double precision, and the links are merged into connected components.
    4. Direct links are counted exactly within each component, without being materialized; see ``link_counts``.
    5. Vectors whose id is divisible by 50 are compared with all rows of their label. If their recall is below
       ``min_recall``, the search is retried up to twice with a wider index before raising ``RuntimeError``.

    A vector has no links if it is null, empty or zero, contains a null or non-finite value, or has a null label.
    Vectors of different lengths are never linked. Duplicate rows link to each other and are all returned.
    A null id is never chosen as a component's representative and is not kept. Extra columns are ignored.
    """
    if settings.shard_size < 16 * settings.overlap:
        raise ValueError("shard_size must be at least 16 times the overlap")
    prepare_workers(vectors.sparkSession)
    annotated = _with_vector_metadata(vectors)
    vec_id = col("vec_id")
    by_vector = annotated.filter(col("space").isNotNull()).groupBy("space", "vector")
    points = materialize(
        by_vector.agg(
            bool_or(vec_id % AUDIT_EVERY == 0).alias("audited"),
            count("*").alias("copies"),
        ).withColumns(
            {"point": monotonically_increasing_id(), "mix": xxhash64("vector")}
        )
    )
    ground_truth = materialize(_exact_link_counts(points, min_cosine))
    for _ in range(_ATTEMPTS):
        links = materialize(_graph_links(points, min_cosine, settings))
        counts = materialize(
            link_counts(
                _assign_components(links, points), min_cosine, settings.shard_size
            )
        )
        recall, audited_links = _audit_recall(ground_truth, counts)
        if recall >= min_recall:
            return VectorGroups(
                _join_results_to_rows(annotated, points, counts), recall, audited_links
            )
        settings = settings.widened()
    raise RuntimeError(
        f"the index found {recall:.3f} of the audited links ({audited_links}), less than {min_recall}"
    )


def _with_vector_metadata(vectors: DataFrame) -> DataFrame:
    """Add ``space``, the blocking key (label and length) for comparisons. It is null for invalid vectors."""
    vector = col("embedding")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    is_valid = col("label").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    space = when(
        is_valid,
        to_json(array(col("label").cast("string"), size(vector).cast("string"))),
    )
    return vectors.select(
        col("vec_id").cast("long").alias("vec_id"),
        space.alias("space"),
        vector.alias("vector"),
    )


def _graph_links(
    points: DataFrame, min_cosine: float, settings: GraphSettings
) -> DataFrame:
    """Return each shard's linked points as ``node``, a ``parent`` it is connected to, and its ``vector``.

    Vectors are shuffled to their shards once; the build and search stages both reuse that shuffle.
    """
    n_partitions = get_shuffle_partitions(points.sparkSession)
    members = overlapping_shards(points, settings.shard_size, settings.overlap)
    shards = members.repartition(n_partitions, "shard").groupBy("shard")
    adjacency_lists = shards.applyInArrow(
        lambda shard: _build_shard_graph(shard, settings), _LISTS
    )
    merged = adjacency_lists.groupBy("owner").agg(
        array_distinct(flatten(collect_list("neighbours"))).alias("neighbours"),
        collect_list("home").alias("homes"),
    )
    per_shard = merged.select(
        "owner", "neighbours", explode("homes").alias("home")
    ).repartition(n_partitions, "home")
    return shards.cogroup(per_shard.groupBy("home")).applyInArrow(
        lambda shard, adjacency: _search_shard(
            shard, adjacency, min_cosine, settings.beam
        ),
        f"{LINK_SCHEMA}, vector {members.schema['vector'].dataType.simpleString()}",
    )


def _build_shard_graph(shard: pa.Table, settings: GraphSettings) -> pa.Table:
    shard = shard.sort_by("mix")
    graph = vector_graph.build_graph(
        unit_vectors(shard["vector"]).astype(np.float32), settings.degree, settings.beam
    )
    ids = shard["point"].to_numpy()
    offsets = np.arange(0, graph.size + 1, settings.degree, dtype=np.int32)
    neighbours = pa.ListArray.from_arrays(offsets, ids[graph].ravel())
    return pa.table({"home": shard["shard"], "owner": ids, "neighbours": neighbours})


def _search_shard(
    shard: pa.Table, adjacency: pa.Table, min_cosine: float, beam: int
) -> pa.Table:
    shard, indices = shard.sort_by("mix"), np.arange(len(shard))
    neighbours = (
        adjacency["neighbours"]
        .take(pc.index_in(shard["point"], adjacency["owner"]))
        .combine_chunks()
    )
    # Skip neighbours outside this shard; they are traversed in the shards that contain them.
    targets = pc.index_in(neighbours.flatten(), shard["point"]).fill_null(-1).to_numpy()
    sources = pc.list_parent_indices(neighbours).to_numpy()[targets >= 0]
    targets = targets[targets >= 0]
    slots = np.arange(len(sources)) - np.searchsorted(sources, sources)
    graph = np.repeat(indices[:, None], slots.max(initial=0) + 1, axis=1)
    graph[sources, slots] = targets

    vecs = unit_vectors(shard["vector"])
    vecs_f32 = vecs.astype(np.float32)
    cutoff = min_cosine - _ROUNDING_MARGIN
    hits = (
        vector_graph.greedy_search(
            vecs_f32, graph, indices, vector_graph.medoid(vecs_f32), beam, cutoff
        )
        >= cutoff
    )
    candidates = np.flatnonzero(hits.any(axis=0) | hits.any(axis=1))
    verified = hits[np.ix_(candidates, candidates)] & (
        vecs[candidates] @ vecs[candidates].T >= min_cosine
    )
    children, parents = spanning_links(*candidates[np.array(verified.nonzero())])
    nodes, parents = (
        shard.take(np.concatenate([endpoints, np.unique(parents)]))
        for endpoints in (children, parents)
    )
    return pa.table(
        {"node": nodes["point"], "parent": parents["point"], "vector": nodes["vector"]}
    )


def _assign_components(links: DataFrame, points: DataFrame) -> DataFrame:
    with_roots = links.dropDuplicates(["node"]).join(
        connected_components(links), "node", "left"
    )
    members = with_roots.select(
        col("node").alias("point"), coalesce("root", "node").alias("root"), "vector"
    )
    return members.join(points.select("point", "copies"), "point")


def _join_results_to_rows(
    vectors: DataFrame, points: DataFrame, counts: DataFrame
) -> DataFrame:
    """Join per-point results back to the input rows, using a 128-bit hash as the join key instead of the vector."""
    digest = array(
        *[xxhash64(lit(seed), "space", "vector") for seed in range(2)]
    ).alias("digest")
    n_links = (zeroifnull("n_rows") + col("copies") - 1).alias("n_links")
    results = points.select("point", "copies", digest).join(counts, "point", "left")
    linked = results.select(
        "digest", coalesce("root", "point").alias("root"), n_links
    ).filter("n_links > 0")
    joined = materialize(
        vectors.select("vec_id", digest).join(linked, "digest", "left").drop("digest")
    )
    matched = joined.filter(col("root").isNotNull())
    singletons = joined.filter(col("root").isNull())
    component_ids = materialize(
        matched.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    )
    all_rows = matched.join(component_ids, "root").unionByName(
        singletons.withColumn("component_id", col("vec_id"))
    )
    is_kept = null_as_false(col("vec_id") == col("component_id"))
    return all_rows.select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        "component_id",
        is_kept.alias("kept"),
    )


def _audit_recall(ground_truth: DataFrame, counts: DataFrame) -> tuple[float, int]:
    """Return the mean recall per audited point (1 if none has links) and the total number of true links."""
    joined = ground_truth.join(counts.select("point", "n_near"), "point", "left")
    recall, n_links = joined.agg(
        avg(zeroifnull("n_near") / col("n")), F.sum("n")
    ).first()
    return (recall, n_links) if n_links else (1.0, 0)


def _exact_link_counts(points: DataFrame, min_cosine: float) -> DataFrame:
    """Return the link count ``n`` of each audited ``point`` with links, by brute-force search of its space.

    Each block of audited points is paired with each block of all points in a tile, so no task loads a large space.
    """
    block_counts = points.groupBy("space").agg(
        ceil(count_if("audited") / _AUDIT_BLOCK_ROWS).alias("query_blocks"),
        ceil(count("*") / _AUDIT_BLOCK_ROWS).alias("row_blocks"),
    )
    joined = points.join(materialize(block_counts.filter("query_blocks > 0")), "space")
    tile_keys = ["space", "query_block", "row_block"]
    n_partitions = get_shuffle_partitions(points.sparkSession)

    def group_by_tile(df: DataFrame, side: str, other: str) -> GroupedData:
        other_blocks = explode(sequence(lit(0), col(f"{other}_blocks") - 1))
        replicated = df.withColumns(
            {
                f"{side}_block": pmod("mix", f"{side}_blocks"),
                f"{other}_block": other_blocks,
            }
        )
        columns = [col(name).alias(name) for name in (*tile_keys, "point", "vector")]
        return (
            replicated.select(*columns)
            .repartition(n_partitions, *tile_keys)
            .groupBy(*tile_keys)
        )

    tiles = group_by_tile(joined.filter("audited"), "query", "row").cogroup(
        group_by_tile(joined, "row", "query")
    )
    counts = tiles.applyInArrow(
        lambda queries, rows: _audit_tile(queries, rows, min_cosine),
        "point long, n long",
    )
    return counts.groupBy("point").agg(F.sum("n").alias("n"))


def _audit_tile(queries: pa.Table, rows: pa.Table, min_cosine: float) -> pa.Table:
    ids = queries["point"].to_numpy()
    counts = np.zeros(len(queries), np.int64)
    if len(queries):
        query_vecs = unit_vectors(queries["vector"])
        for start in range(0, len(rows), _AUDIT_STEP_ROWS):
            batch = rows.slice(start, _AUDIT_STEP_ROWS)
            is_similar = query_vecs @ unit_vectors(batch["vector"]).T >= min_cosine
            counts += (is_similar & (ids[:, None] != batch["point"].to_numpy())).sum(
                axis=1
            )
    return pa.table({"point": ids[counts > 0], "n": counts[counts > 0]})
