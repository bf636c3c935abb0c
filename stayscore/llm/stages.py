"""Corpus pipeline stages. Each takes (spark, docs, data_dir) and processes all of ``docs``.

Every stage except the last preserves the input columns, regardless of their names. Handling of null texts,
null or duplicate ids and empty tables is defined by each stage's underlying operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from stayscore.llm import (
    importance,
    jobs,
    packing,
    quality_rules,
    removal,
    secret_scan,
    simhash,
)
from stayscore.llm.corpus import read_corpus_table, text_hash, unique_column_name


def select_by_importance(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Select documents by importance resampling, using the ``labels`` table in ``data_dir``."""
    return docs.filter(
        importance.resample(docs, read_corpus_table(spark, data_dir, "labels")).is_drawn
    )


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter by the weighted quality rules. Rows with the same id but different texts are evaluated separately."""
    return removal.remove_rejected(
        docs, quality_rules.assess_quality(docs).verdicts.filter(~col("kept"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep exactly one row per SimHash group, choosing the smallest id (nulls last) and breaking ties by hash."""
    return removal.deduplicate_by_group(
        docs, simhash.simhash_groups(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact secrets in every text, keeping all rows. Recompute ``n_chars``, if present, for changed texts."""
    original_hash_col = unique_column_name(docs, "hash_before")
    redacted = secret_scan.redact_secrets(
        docs.withColumn(original_hash_col, text_hash()), secret_scan.learn_formats(docs)
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(col(original_hash_col) != text_hash(), length).otherwise(
            col("n_chars")
        )
        redacted = redacted.withColumn("n_chars", n_chars)
    return redacted.drop(original_hash_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return every document chunk with its token ``ids`` and its position in a packed training sequence."""
    chunks = jobs.training_pieces(docs)
    return packing.join_token_ids(
        packing.plan_sequences(chunks, jobs.SEQUENCE_TOKENS), chunks
    )
