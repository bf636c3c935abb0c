"""Near-duplicate text detection using SimHash fingerprints (Charikar, 2002) and exact tiled comparison."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from stayscore.llm.components import (
    LINK_SCHEMA,
    connected_components,
    link_table,
    spanning_links,
)
from stayscore.llm.corpus import select_id_and_text, text_hash
from stayscore.llm.runtime import map_slices, prepare_workers
from stayscore.session import materialize, get_shuffle_partitions

SEED = 42
# Comparisons per vectorized chunk, sized to fit in the CPU cache.
_STRIP_CELLS = 2**16


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    tile_size: int = 4096,
    lane_size: int = 2**17,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, 64-bit ``fingerprint``, ``group`` and ``component_id`` for each row.

    Fingerprints are linked if their Hamming distance is at most ``radius``, with no false negatives.
    ``component_id`` is the minimum id in the connected component. ``group`` is its minimum fingerprint, which
    identifies the component even when ids are null or duplicated. Texts are never shuffled, and fingerprints are
    deduplicated before comparison. ``tile_size`` and ``lane_size`` control partitioning (see
    ``near_duplicate_links``) and do not affect the result.

    Null texts and texts without words get fingerprint zero and are linked as usual. All rows are returned,
    including duplicates. Null ids are preserved but skipped when choosing ``component_id``. Other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    simhash = map_slices(
        col("text").cast("binary"),
        partial(_fingerprints, shingle_words=shingle_words),
        "long",
    )
    hashed_docs = materialize(
        select_id_and_text(docs).select(
            "doc_id", text_hash().alias("text_hash"), simhash.alias("fingerprint")
        )
    )
    distinct = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(
        near_duplicate_links(
            distinct.select("fingerprint"), radius, tile_size, lane_size
        )
    )
    joined = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    grouped = materialize(
        joined.select(
            "fingerprint", "first_id", coalesce("root", "fingerprint").alias("group")
        )
    )
    component_ids = materialize(
        grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    )
    labelled_docs = hashed_docs.join(
        grouped.join(component_ids, "group"), "fingerprint"
    )
    return labelled_docs.select(
        "doc_id", "text_hash", "fingerprint", "group", "component_id"
    )


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a UTF-8 text's SimHash: the bitwise majority of its ASCII-lowercased word shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            ]
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), ">u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def near_duplicate_links(
    fingerprints: DataFrame, radius: int, tile_size: int, lane_size: int
) -> DataFrame:
    """Return edges spanning the exact connected components of distinct fingerprints within Hamming ``radius``.

    A tile holds about ``tile_size`` fingerprints with the same popcount. Tile pairs whose popcounts differ by more
    than the radius cannot contain a match and are pruned; the rest are compared using XOR and popcount.

    This is still quadratic, so a table several times larger than ``lane_size`` is first bucketed into lanes of
    about that size. Any two linked fingerprints share a lane, so tiles are only compared within a lane.
    """
    bucketed = fingerprints.select(
        "fingerprint",
        bit_count("fingerprint").alias("ones"),
        explode(
            _lane_keys(col("fingerprint"), radius, fingerprints.count() / lane_size)
        ).alias("lane"),
    )
    tile_counts = materialize(
        bucketed.groupBy("lane", "ones").agg(
            ceil(count("*") / tile_size).alias("n_tiles")
        )
    )
    tiles = materialize(
        bucketed.join(tile_counts, ["lane", "ones"])
        .groupBy("lane", "ones", pmod(xxhash64("fingerprint"), "n_tiles").alias("tile"))
        .agg(collect_list("fingerprint").alias("members"))
    )
    probe_tiles = tiles.select(
        "lane",
        struct("ones", "tile").alias("origin"),
        col("members").alias("visitors"),
        explode(sequence("ones", col("ones") + radius)).alias("ones"),
    )
    tile_pairs = (
        probe_tiles.join(tile_counts, ["lane", "ones"])
        .withColumn("tile", explode(sequence(lit(0), col("n_tiles") - 1)))
        .filter(col("origin") <= struct("ones", "tile"))
        .repartition(
            get_shuffle_partitions(fingerprints.sparkSession), "lane", "ones", "tile"
        )
        .join(tiles, ["lane", "ones", "tile"])
    )
    return tile_pairs.select("visitors", "members").mapInArrow(
        partial(_compare_tiles, radius=radius), LINK_SCHEMA
    )


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        [fingerprint(text, shingle_words) for text in texts.to_pylist()], pa.int64()
    )


def _lane_keys(simhash: Column, radius: int, target_lanes: float) -> Column:
    """Build bucket keys from radius + 1 disjoint bit bands. Linked fingerprints match in at least one band."""
    n_bands = radius + 1
    band_bits = min(math.ceil(math.log2(max(target_lanes, 1))), 64 // n_bands, 32)
    if 2**band_bits <= n_bands:
        return array(lit(0))
    bands = [
        shiftrightunsigned(simhash, i * band_bits).bitwiseAND(2**band_bits - 1)
        for i in range(n_bands)
    ]
    return array(*[band * n_bands + i for i, band in enumerate(bands)])


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = [
            _links_between(a.values.to_numpy(), b.values.to_numpy(), radius)
            for a, b in zip(*batch.columns)
        ]
        if links:
            yield from link_table(*np.hstack(links)).to_batches()


def _links_between(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    links = []
    chunk_size = max(1, _STRIP_CELLS // len(right))
    for start in range(0, len(left), chunk_size):
        chunk = left[start : start + chunk_size]
        matches = np.flatnonzero(
            np.bitwise_count((chunk[:, None] ^ right).view(np.uint64)) <= radius
        )
        links.append((chunk[matches // len(right)], right[matches % len(right)]))
    return spanning_links(*np.hstack(links))
