"""Document removal and deduplication, keyed on ``doc_id`` and ``text_hash``.

The keys are much smaller than the texts, so they are the build side of a hash join, which avoids sorting the texts.
Up to ``max_broadcast`` keys are broadcast; above that, both sides are shuffled. Results are the same either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, min_by, struct, to_json, xxhash64

from stayscore.functions.structs import record
from stayscore.llm.corpus import column, text_hash, unique_column_name
from stayscore.session import materialize

# About 60 MB as a hash table.
MAX_BROADCAST = 500_000
_JOIN_KEYS = ("doc_id", "text_hash")


def remove_rejected(
    docs: DataFrame, rejected: DataFrame, max_broadcast: int = MAX_BROADCAST
) -> DataFrame:
    """Return the documents not in ``rejected``, with all their columns. The id comparison is null-safe."""
    return _join_on_identity(docs, rejected, "anti", max_broadcast)


def deduplicate_by_group(
    docs: DataFrame, groups: DataFrame, max_broadcast: int = MAX_BROADCAST
) -> DataFrame:
    """Keep the document with the smallest id (nulls last) per ``group``. ``groups`` must have a row per document.

    Ties are broken by the lowest text hash, then by the lowest hash of the other columns. Full rows are compared
    only when both id and text tie, with map-side partial aggregation, so this scales to any number of duplicates.
    """
    key_counts = materialize(
        groups.groupBy("group", *_JOIN_KEYS).agg(count("*").alias("n_rows"))
    )
    min_key = min_by(
        struct(*_JOIN_KEYS, "n_rows"), struct(col("doc_id").isNull(), *_JOIN_KEYS)
    )
    canonical_keys = materialize(
        key_counts.groupBy("group").agg(min_key.alias("first")).select("first.*")
    )
    excluded_keys = key_counts.select(*_JOIN_KEYS).subtract(
        canonical_keys.filter("n_rows = 1").select(*_JOIN_KEYS)
    )
    unique_docs = remove_rejected(docs, excluded_keys, max_broadcast)
    dup_keys = canonical_keys.filter("n_rows > 1")
    if dup_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        _drop_exact_duplicates(_join_on_identity(docs, dup_keys, "semi", max_broadcast))
    )


def _join_on_identity(
    docs: DataFrame, keys: DataFrame, how: str, max_broadcast: int
) -> DataFrame:
    """Join on id and text hash. Both input plans are kept simple so that Spark can split skewed partitions."""
    join_key = unique_column_name(docs, "identity")
    distinct_keys = materialize(
        keys.select(struct(*_JOIN_KEYS).alias(join_key)).distinct()
    )
    strategy = "broadcast" if distinct_keys.count() <= max_broadcast else "shuffle_hash"
    keyed_docs = docs.withColumn(
        join_key, record(doc_id=col("doc_id").cast("long"), text_hash=text_hash())
    )
    return keyed_docs.join(distinct_keys.hint(strategy), join_key, how).drop(join_key)


def _drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    non_text_columns = struct(
        *[column(name) for name in docs.columns if name.lower() != "text"]
    )
    canonical_row = min_by(
        struct(*map(column, docs.columns)), xxhash64(to_json(non_text_columns))
    )
    return (
        docs.groupBy(col("doc_id").cast("long"), text_hash())
        .agg(canonical_row.alias("row"))
        .select("row.*")
    )
