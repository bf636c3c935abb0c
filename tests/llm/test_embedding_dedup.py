import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from stayscore.llm import embedding_dedup, vector_graph
from stayscore.llm.components import LINK_SCHEMA
from stayscore.llm.embedding_dedup import GraphSettings, group_similar_vectors
from stayscore.llm.vector_links import link_counts
from stayscore.llm.vector_shards import overlapping_shards
from stayscore.session import create_small_df
from tests.llm.awkward import collect_multiset, components

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int, point string, space string, vector string"


def table(spark, rows):
    return create_small_df(
        spark, [(*row, "x", "x", "x") for row in rows], VECTORS_SCHEMA
    ).coalesce(2)


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_links_and_components_approximate_brute_force_when_cluster_exceeds_shard_size(
    spark,
):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(700, 24))
    near_duplicates = base_vectors[:250] + rng.normal(size=(250, 24)) * 0.17
    cluster = rng.normal(size=24) + rng.normal(size=(450, 24)) * 0.13
    vectors = np.vstack([base_vectors, near_duplicates, cluster]).astype(np.float32)
    labels = (np.arange(len(vectors)) % 10 == 1).astype(int)
    groups = group_similar_vectors(
        table(spark, zip(range(1_400), vectors.tolist(), labels.tolist())),
        0.98,
        GraphSettings(256),
    )
    rows = sorted(groups.rows.collect())

    unit_vectors = l2_normalize(vectors.astype(float))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    expected = adjacency.sum(axis=1)
    actual = np.array([row.n_links for row in rows])
    expected_components = components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    assert (
        (actual <= expected).all()
        and (actual == expected)[expected > 0].mean() >= 0.98
        and groups.recall >= 0.95
    )
    assert all(
        expected_components[row.component_id] == expected_components[row.vec_id]
        for row in rows
    )
    assert (
        np.mean([row.component_id == expected_components[row.vec_id] for row in rows])
        >= 0.99
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)


def test_link_counts_are_exact_for_component_with_varying_density(spark):
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=16)
        + rng.normal(size=(200, 16)) * np.linspace(0.01, 0.2, 200)[:, None]
    )
    copies = rng.integers(1, 4, 200)
    rows = [(n, 0, vector.tolist(), int(copies[n])) for n, vector in enumerate(vectors)]
    members = create_small_df(
        spark, rows, "point long, root long, vector array<double>, copies long"
    )
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & ~np.eye(
        200, dtype=bool
    )
    expected = [(n, 0, adjacency[n].sum(), adjacency[n] @ copies) for n in range(200)]
    assert sorted(link_counts(members, 0.98, block_size=32).collect()) == expected


def test_groups_edge_case_vectors(spark):
    def unit_vector(degrees):
        return [math.cos(math.radians(degrees)), math.sin(math.radians(degrees))]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        (1, unit_vector(0), 0),
        (2, unit_vector(11), 0),
        (3, unit_vector(22), 0),
        (4, unit_vector(33.6), 0),
        (5, unit_vector(0), 1),
        (6, [1.0, 0.0, 0.0], 0),
    ]
    rows += [
        (7, unit_vector(0), None),
        (8, unit_vector(0), None),
        (9, [0.0, 3e38], 0),
        (9, [0.0, 3e38], 0),
        (None, [-0.0, 1e-44], 0),
    ]
    rows += [(20 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    expected_linked = [(1, 1, 1, True), (2, 2, 1, False), (3, 1, 1, False)]
    expected_linked += [(9, 2, 9, True), (9, 2, 9, True), (None, 2, 9, False)]
    expected_singletons = [(n, 0, n, True) for n in (4, 5, 6, 7, 8, *range(20, 32))]
    assert collect_multiset(
        group_similar_vectors(table(spark, rows), 0.98).rows, "*"
    ) == Counter(expected_linked + expected_singletons)


def test_empty_input_returns_no_groups(spark):
    groups = group_similar_vectors(table(spark, []), 0.98)
    assert (groups.rows.collect(), groups.recall) == ([], 1.0)
    assert groups.audited_links == 0


def test_failed_recall_audit_retries_with_wider_beam_then_raises(spark, monkeypatch):
    beam_widths = []

    def stub_graph_links(points, min_cosine, settings):
        beam_widths.append(settings.beam)
        return create_small_df(spark, [], f"{LINK_SCHEMA}, vector array<float>")

    monkeypatch.setattr(embedding_dedup, "_graph_links", stub_graph_links)
    with pytest.raises(RuntimeError, match="0.000 of the audited links"):
        group_similar_vectors(
            table(spark, [(50, [1.0, 0.0], 0), (51, [1.0, 0.01], 0)]), 0.98
        )
    assert beam_widths == [16, 32, 64]


def test_audit_detects_single_missed_link_among_thousands_of_vectors(
    spark, monkeypatch
):
    vectors = (
        np.random.default_rng(2).normal(size=(4_400, 24)).astype(np.float32).tolist()
    )
    audited_df = table(spark, [(50 * n, vector, 0) for n, vector in enumerate(vectors)])
    # Use the vector that hash-based sampling would select last.
    last_vector = (
        audited_df.orderBy(xxhash64(xxhash64("embedding")).desc()).first().embedding
    )
    empty_links = create_small_df(spark, [], f"{LINK_SCHEMA}, vector array<float>")
    monkeypatch.setattr(embedding_dedup, "_graph_links", lambda *_: empty_links)
    monkeypatch.setattr(embedding_dedup, "_ATTEMPTS", 1)
    with pytest.raises(RuntimeError, match="0.000 of the audited links"):
        group_similar_vectors(
            audited_df.union(table(spark, [(1, [x + 0.01 for x in last_vector], 0)])),
            0.98,
        )


def test_audit_counts_each_true_link_once_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_AUDIT_BLOCK_ROWS", 16)
    monkeypatch.setattr(embedding_dedup, "_AUDIT_STEP_ROWS", 5)
    vectors = np.random.default_rng(3).normal(size=(240, 3)).astype(np.float32)
    ids = 25 * np.arange(240)
    labels = (np.arange(240) % 3 == 0).astype(int)
    groups = group_similar_vectors(
        table(spark, zip(ids.tolist(), vectors.tolist(), labels.tolist())), 0.98
    )
    unit_vectors = l2_normalize(vectors.astype(float))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(240, dtype=bool)
    )
    assert groups.audited_links == adjacency[ids % 50 == 0].sum() > 0


def test_shard_size_is_bounded_for_collinear_vectors(spark):
    vector_expr = "array_prepend(array_repeat(0D, 7), id * 1D) AS vector"
    points = spark.range(1, 101).selectExpr(
        "'all' AS space", "id AS point", "xxhash64(id) AS mix", vector_expr
    )
    members = overlapping_shards(points, shard_size=64, overlap=2)
    assert members.groupBy("shard").count().agg(F.max("count")).first()[0] <= 64
    assert min(collect_multiset(members, "point")[(point,)] for point in (1, 100)) >= 2


def test_graph_search_finds_nearest_neighbours_without_full_scan():
    points = l2_normalize(np.random.default_rng(0).normal(size=(800, 12))).astype(
        np.float32
    )
    graph = vector_graph.build_graph(points, degree=16, beam=16)
    cosines = vector_graph.greedy_search(
        points, graph, np.arange(800), vector_graph.medoid(points), beam=16
    )
    assert graph.shape == (800, 16) and np.isfinite(cosines).mean() < 0.3
    assert (
        np.mean(
            cosines.argmax(axis=1)
            == (points @ points.T - 2 * np.eye(800)).argmax(axis=1)
        )
        >= 0.99
    )
