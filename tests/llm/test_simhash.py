import random
import re
import string
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from stayscore.llm import jobs, simhash
from stayscore.llm.components import LINK_SCHEMA, connected_components
from stayscore.session import create_small_df
from tests.llm.awkward import collect_multiset, components


def reference_fingerprint(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def near_pairs(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def expected_rows(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {value for _, value in doc_fingerprints}
    roots = components(fingerprints, near_pairs(fingerprints, 3))
    min_id_by_root = {}
    for doc_id, value in sorted(row for row in doc_fingerprints if row[0] is not None):
        min_id_by_root.setdefault(roots[value], doc_id)
    return Counter(
        (doc_id, f"{value:016x}", min_id_by_root.get(roots[value]))
        for doc_id, value in doc_fingerprints
    )


def test_edge_case_documents_match_brute_force(spark, corpus):
    folder, rows = corpus
    assert collect_multiset(
        jobs.simhash_components(spark, folder), "*"
    ) == expected_rows(rows)


def test_sample_documents_match_brute_force(spark, small_dir):
    rows = (
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_multiset(
        jobs.simhash_components(spark, small_dir), "*"
    ) == expected_rows(rows)


@pytest.mark.parametrize(
    "radius, tile_size, lane_size", [(3, 16, 10_000), (3, 8, 20), (5, 64, 50)]
)
def test_components_match_brute_force_across_tile_and_lane_sizes(
    spark, radius, tile_size, lane_size
):
    rng = random.Random(radius)
    fingerprints = {0, 7, 2**64 - 1, 2**64 - 8}
    for _ in range(100):
        value = rng.getrandbits(64)
        for _ in range(6):
            value ^= sum(
                1 << bit
                for bit in rng.sample(range(64), rng.randint(radius - 1, radius + 1))
            )
            fingerprints.add(value)
    signed = [value - 2**64 * (value >> 63) for value in fingerprints]
    fingerprints_df = create_small_df(
        spark, [(value,) for value in signed], "fingerprint long"
    )
    edges = simhash.near_duplicate_links(
        fingerprints_df, radius, tile_size, lane_size
    ).collect()
    assert components(signed, edges) == components(signed, near_pairs(signed, radius))


def test_connected_components_handles_long_chains_hubs_and_duplicate_edges(spark):
    chain = random.Random(0).sample(range(1_000), 60)
    edges = [*zip(chain, chain[1:]), *[(5_000, leaf) for leaf in range(2_000, 2_100)]]
    edges += [(7_000, 7_000), (-1, -2), (-2, -1)]
    expected = components({node for edge in edges for node in edge}, edges)
    actual = collect_multiset(
        connected_components(create_small_df(spark, edges, LINK_SCHEMA)), "node", "root"
    )
    assert actual == Counter(
        (node, root) for node, root in expected.items() if node != root
    )
