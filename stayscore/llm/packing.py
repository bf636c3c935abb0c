"""Hierarchical best-fit packing of documents into training sequences (Ding et al., 2024)."""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    crc32,
    explode,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from stayscore.llm.corpus import select_id_and_text
from stayscore.llm.pretokens import PieceTokenizer
from stayscore.llm.runtime import prepare_workers, share, iter_slices
from stayscore.session import materialize

NEARLY_FULL = 0.99
PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")

_ID_BYTES = 4
# Encoding uses over 10x a slice's size in memory, which an idle worker retains unless it is explicitly released.
_SLICE_BYTES = 3 * 2**19
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_ARROW_PIECE = pa.struct(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces of ``capacity`` tokens plus any remainder.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian unsigned 32-bit integers). A null or empty text yields only ``end_id``. Each row is
    chunked independently, even if its ``doc_id`` is null or duplicated. Other columns are ignored.
    """
    tokenizer = share(docs.sparkSession, PieceTokenizer(tokenizer_path))
    eos = end_id.to_bytes(_ID_BYTES, "little")

    def iter_pieces(doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        for piece_idx, start in enumerate(range(0, len(ids) // _ID_BYTES, capacity)):
            piece_ids = ids[start * _ID_BYTES : (start + capacity) * _ID_BYTES]
            yield doc_id, piece_idx, start, len(piece_ids) // _ID_BYTES, piece_ids

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[part]
            for batch in batches
            for part in iter_slices(batch["text"], _SLICE_BYTES)
        ):
            encoded = zip(
                sub_batch["doc_id"].to_pylist(),
                tokenizer.value.encode(sub_batch["text"]).to_pylist(),
            )
            rows = [
                row for doc_id, ids in encoded for row in iter_pieces(doc_id, ids + eos)
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, _ARROW_PIECE))
            pa.default_memory_pool().release_unused()

    return select_id_and_text(docs).mapInArrow(chunk_batches, _PIECE_SCHEMA)


def plan_sequences(
    pieces: DataFrame, capacity: int, node_items: int = 8192, fan_in: int = 16
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset``, replacing ``ids`` with its ``ids_crc32``.

    Pieces are hash-partitioned into nodes of about ``node_items``, which mixes long and short pieces regardless
    of input order. Each node runs best-fit-decreasing and emits its nearly full bins. Underfull bins are promoted,
    as items, to a parent shared by ``fan_in`` nodes, and the process repeats up to the root.

    Best fit leaves at most one bin per node half empty, and only such a bin can be merged into another. Each node
    therefore promotes at most its ``node_items / fan_in`` emptiest bins and emits the rest, so no node is larger
    than a leaf. Every piece, including each duplicate, is placed exactly once, regardless of input partitioning.
    """
    if not 2 <= fan_in <= node_items:
        raise ValueError("fan_in must be between 2 and node_items")
    prepare_workers(pieces.sparkSession)
    metadata = (
        pieces.withColumn("ids_crc32", crc32("ids"))
        .groupBy(*PIECE_COLUMNS)
        .agg(count("*").alias("copies"))
    )
    metadata = materialize(metadata)
    n_nodes = max(
        1, math.ceil((metadata.agg(F.sum("copies")).first()[0] or 0) / node_items)
    )
    items = _explode_copies(metadata, node_items)
    items = items.select(
        *PIECE_COLUMNS,
        pmod(xxhash64(*PIECE_COLUMNS, "copy"), lit(n_nodes)).alias("node"),
    )

    levels: list[DataFrame] = []
    while n_nodes > 1:
        levels.append(
            materialize(_pack_nodes(items, len(levels), capacity, node_items // fan_in))
        )
        underfull_bins = levels[-1].filter(col("moves_up") & (col("offset") == 0))
        items = underfull_bins.selectExpr(
            "bin AS item", "load AS length", f"node DIV {fan_in} AS node"
        )
        n_nodes = math.ceil(n_nodes / fan_in)
    placements = _pack_nodes(items, len(levels), capacity, 0)
    for level_df in reversed(levels):
        placements = _resolve_placements(level_df, placements)
    return placements.select(*PIECE_COLUMNS, col("bin").alias("sequence_id"), "offset")


def join_token_ids(plan: DataFrame, pieces: DataFrame) -> DataFrame:
    """Join the token ``ids`` back onto the planned pieces. This is the only step that shuffles them."""
    join_key = struct(*PIECE_COLUMNS).alias("identity")
    token_ids = (
        pieces.withColumn("ids_crc32", crc32("ids"))
        .select(join_key, "ids")
        .dropDuplicates(["identity"])
    )
    return plan.select("*", join_key).join(token_ids, "identity").drop("identity")


def assemble_sequences(plan: DataFrame, pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and, for attention masks, ``documents`` (offset, length, doc_id)."""

    def collect_by_offset(*columns: str) -> Column:
        return sort_array(collect_list(struct("offset", *columns)))

    ids = aggregate(
        collect_by_offset("ids")["ids"],
        lit(b""),
        lambda acc, piece_ids: concat(acc, piece_ids),
    )
    documents = collect_by_offset("length", "doc_id").alias("documents")
    return (
        join_token_ids(plan, pieces)
        .groupBy("sequence_id")
        .agg(ids.alias("ids"), documents)
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place each item, in order, into the fullest bin that fits it, and return the items' bins and offsets."""
    placements, open_bins, n_bins = [], [], 0
    for length in lengths:
        if not 0 < length <= capacity:
            raise ValueError(
                f"an item of {length} tokens does not fit a sequence of {capacity}"
            )
        if (best_idx := bisect_left(open_bins, (length, 0))) < len(open_bins):
            remaining, bin_id = open_bins.pop(best_idx)
        else:
            remaining = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        placements.append((bin_id, capacity - remaining))
        if remaining > length:
            insort(open_bins, (remaining - length, bin_id))
    bins, offsets = np.array(placements, np.int64).reshape(-1, 2).T
    return bins, offsets


def _explode_copies(metadata: DataFrame, batch_size: int) -> DataFrame:
    """Explode to one row per copy, so duplicates can go to different nodes. Exploding twice keeps arrays small."""
    last = col("copies") - 1
    batches = metadata.withColumn(
        "first", explode(sequence(lit(0), last, lit(batch_size)))
    )
    return batches.withColumn(
        "copy", explode(sequence("first", least(col("first") + batch_size - 1, last)))
    )


def _pack_nodes(
    items: DataFrame, level: int, capacity: int, max_promoted_bins: int
) -> DataFrame:
    """Pack each node, adding ``bin`` (unique across the tree), ``offset``, and the bin's ``load`` and ``moves_up``."""
    sort_keys = [
        ("length", "descending"),
        *[(name, "ascending") for name in items.columns if name != "length"],
    ]

    def pack(node: pa.Table) -> pa.Table:
        node = node.sort_by(sort_keys)
        bins, offsets = best_fit(node["length"].to_pylist(), capacity)
        loads = np.bincount(bins, node["length"].to_numpy()).astype(np.int64)
        least_loaded = np.argsort(loads, kind="stable")[:max_promoted_bins]
        new_columns = {
            "bin": level << 56 | node["node"][0].as_py() << 24 | bins,
            "offset": offsets,
            "load": loads[bins],
            "moves_up": np.isin(
                bins, least_loaded[loads[least_loaded] < NEARLY_FULL * capacity]
            ),
        }
        return pa.table(dict(zip(node.column_names, node.columns)) | new_columns)

    input_ddl = ", ".join(f"{name} {dtype}" for name, dtype in items.dtypes)
    return items.groupBy("node").applyInArrow(
        pack, f"{input_ddl}, bin long, offset long, load long, moves_up boolean"
    )


def _resolve_placements(level_df: DataFrame, parent_df: DataFrame) -> DataFrame:
    """Resolve the final bin and offset of a level's items from the final placements of its promoted bins."""
    bin_map = parent_df.select(
        col("item").alias("bin"), col("bin").alias("home"), col("offset").alias("shift")
    )
    promoted = level_df.filter("moves_up").join(bin_map, "bin")
    promoted = promoted.withColumns(
        {"bin": col("home"), "offset": col("offset") + col("shift")}
    )
    return level_df.filter(~col("moves_up")).unionByName(
        promoted.select(level_df.columns)
    )
