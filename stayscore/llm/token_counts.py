"""Token counting without materializing token ids. Each distinct pre-token in the corpus is tokenized once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    log2,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from stayscore.llm.corpus import select_id_and_text
from stayscore.llm.pretokens import WORD_SLICE_BYTES, PieceTokenizer
from stayscore.llm.runtime import map_slices, share, iter_slices
from stayscore.llm.sentence_pieces import SentencePieceTokenizer
from stayscore.session import materialize

_MAX_BROADCAST_TOKEN_BYTES = 64

AnyTokenizer = PieceTokenizer | SentencePieceTokenizer


def count_tokens(
    docs: DataFrame, tokenizer_path: str, max_broadcast: int = 2**18
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, without adding special tokens.

    A path ending in ``.model`` is loaded as a SentencePiece model, and any other as a ``tokenizers`` file.

    Piece counts are computed per distinct pre-token and joined to each document's pre-token frequencies.
    The most frequent pre-tokens (at most ``max_broadcast``, each up to 64 bytes) would be hot keys and dominate
    the shuffle, so they are broadcast and joined map-side. The rest use a shuffle join. This split does not
    affect the result.

    Null texts are treated as empty and have no tokens. Each row is counted independently, even if its id is
    null or duplicated. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    tokenizer_cls = (
        SentencePieceTokenizer if tokenizer_path.endswith(".model") else PieceTokenizer
    )
    tokenizer = share(spark, tokenizer_cls(tokenizer_path))
    vocabulary = materialize(_build_vocabulary(texts, tokenizer))
    frequent = share(spark, _most_frequent(vocabulary, max_broadcast))
    # Row ids are only valid within this checkpoint, where a single task writes all records for a given id.
    frequencies = materialize(
        texts.withColumn("row", monotonically_increasing_id()).mapInArrow(
            partial(_frequencies, tokenizer=tokenizer, frequent=frequent),
            "row long, pre_token string, n long, doc struct<doc_id: long, n_bytes: long>",
        )
    )
    n_tokens = F.sum(col("n") * col("n_pieces"))
    rare_counts = (
        frequencies.join(vocabulary, "pre_token")
        .groupBy("row")
        .agg(n_tokens.alias("rare"))
    )
    totals = frequencies.filter(col("pre_token").isNull()).join(
        rare_counts, "row", "left"
    )
    return totals.select("doc.*", (col("n") + zeroifnull("rare")).alias("n_tokens"))


def _build_vocabulary(
    texts: DataFrame, tokenizer: Broadcast[AnyTokenizer]
) -> DataFrame:
    """Return each distinct ``pre_token`` with its ``n_pieces`` and log-scaled frequency ``tier``."""

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"], WORD_SLICE_BYTES):
                pre_tokens, codes_by_doc = tokenizer.value.split(batch["text"][chunk])
                yield pa.record_batch(
                    {
                        "pre_token": pre_tokens,
                        "n": np.bincount(codes_by_doc.values.to_numpy()),
                    }
                )

    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        return pa.array(
            map(tokenizer.value.count_pieces, pre_tokens.to_pylist()), pa.int32()
        )

    partial_counts = texts.select("text").mapInArrow(
        count_occurrences, "pre_token string, n long"
    )
    vocabulary = partial_counts.groupBy("pre_token").agg(
        floor(8 * log2(F.sum("n"))).alias("tier")
    )
    return vocabulary.withColumn(
        "n_pieces", map_slices(col("pre_token"), count_pieces, "int")
    )


def _most_frequent(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect the short pre-tokens from as many complete top frequency tiers as fit within ``limit`` rows."""
    eligible = vocabulary.filter(
        octet_length("pre_token") <= _MAX_BROADCAST_TOKEN_BYTES
    )
    cutoff_tier = -1
    for tier, n in sorted(eligible.groupBy("tier").count().collect(), reverse=True):
        if (limit := limit - n) < 0:
            cutoff_tier = tier
            break
    return (
        eligible.filter(col("tier") > cutoff_tier)
        .select("pre_token", "n_pieces")
        .toArrow()
        .combine_chunks()
    )


def _frequencies(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Broadcast[AnyTokenizer],
    frequent: Broadcast[pa.Table],
) -> Iterator[pa.RecordBatch]:
    """For each document, yield a token subtotal row for frequent pre-tokens and a frequency row per rare one."""
    column_names = ["row", "pre_token", "n", "doc"]
    for docs in (
        batch[chunk]
        for batch in batches
        for chunk in iter_slices(batch["text"], WORD_SLICE_BYTES)
    ):
        pre_tokens, codes_by_doc = tokenizer.value.split(docs["text"])
        parent_indices = pc.list_parent_indices(codes_by_doc).to_numpy()
        pairs, counts = np.unique(
            parent_indices << 32 | codes_by_doc.values.to_numpy(), return_counts=True
        )
        doc_indices = pairs >> 32
        codes = pairs & (2**32 - 1)
        piece_counts = frequent.value["n_pieces"].take(
            pc.index_in(pre_tokens, frequent.value["pre_token"])
        )
        n_pieces = piece_counts.fill_null(-1).to_numpy()[codes]
        is_rare = n_pieces < 0

        n_tokens = np.bincount(
            doc_indices, counts * np.maximum(n_pieces, 0), len(docs)
        ).astype(np.int64)
        n_bytes = pc.binary_length(docs["text"]).cast(pa.int64())
        metadata = pa.StructArray.from_arrays(
            [docs["doc_id"], n_bytes], ["doc_id", "n_bytes"]
        )
        yield pa.record_batch(
            [docs["row"], pa.nulls(len(docs), pa.string()), n_tokens, metadata],
            column_names,
        )
        rare_rows = docs["row"].take(doc_indices[is_rare])
        null_metadata = pa.nulls(len(rare_rows), metadata.type)
        yield pa.record_batch(
            [
                rare_rows,
                pre_tokens.take(codes[is_rare]),
                counts[is_rare],
                null_metadata,
            ],
            column_names,
        )
