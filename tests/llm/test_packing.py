import math
import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from stayscore.llm import jobs, packing
from stayscore.llm.runtime import tokenizer_file
from stayscore.session import create_small_df
from tests.llm.awkward import documents, generate_prose

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def count_sequences(plan, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in plan:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert (
            list(offsets) == list(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    return len(sequences)


def test_chunks_match_reference_token_ids_and_pack_into_fewest_sequences(
    spark, corpus, word_ids
):
    data_dir, rows = corpus
    expected = Counter()
    for doc_id, text in rows:
        ids = [*word_ids(text), 1]
        for chunk_index, start in enumerate(range(0, len(ids), 4096)):
            chunk = ids[start : start + 4096]
            expected[
                doc_id,
                chunk_index,
                start,
                len(chunk),
                zlib.crc32(pack_token_ids(chunk)),
            ] += 1
    plan = jobs.packing_plan(spark, data_dir).collect()
    assert Counter(row[:5] for row in plan) == expected
    assert count_sequences(plan, 4096) == math.ceil(
        sum(row.length for row in plan) / 4096
    )


def test_tree_merge_reclaims_unused_capacity_from_small_nodes(spark):
    rng = random.Random(0)
    rows = [(n, 0, 0, rng.randint(1, 12), b"") for n in range(400)] + [
        (None, 0, 0, 2, b"")
    ] * 200
    forward_plan, reverse_plan = (
        packing.plan_sequences(
            create_small_df(spark, input_rows, PIECES_SCHEMA),
            1_000,
            node_items=20,
            fan_in=4,
        ).collect()
        for input_rows in (rows, rows[::-1])
    )
    assert Counter(row[:4] for row in forward_plan) == Counter(row[:4] for row in rows)
    assert (
        count_sequences(forward_plan, 1_000)
        <= math.ceil(sum(row[3] for row in rows) / 1_000) + 1
    )
    assert Counter(forward_plan) == Counter(reverse_plan)


def test_assembled_sequences_contain_every_document(spark, word_ids):
    rows = [(n, generate_prose(n, n)) for n in range(20)] + [(3, generate_prose(3, 3))]
    chunks = packing.chunk_documents(
        documents(spark, rows), tokenizer_file(jobs.WORD_TOKENIZER), 100, end_id=1
    )
    sequences = packing.assemble_sequences(
        packing.plan_sequences(chunks, 100), chunks
    ).collect()
    actual = [
        (doc_id, row.ids[4 * offset : 4 * (offset + length)])
        for row in sequences
        for offset, length, doc_id in row.documents
    ]
    assert sorted(actual) == sorted(
        (doc_id, pack_token_ids([*word_ids(text), 1])) for doc_id, text in rows
    )


def test_best_fit_selects_tightest_bin():
    bins, offsets = packing.best_fit([7, 5, 4, 1, 3], capacity=10)
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 1, 1, 0], [0, 0, 5, 9, 7])
    with pytest.raises(ValueError, match="does not fit"):
        packing.best_fit([11], capacity=10)
