"""Jobs that run the operators on the tables in a data directory, with production settings.

Each job returns one row per document, chunk, vector or conversation. Where an operator produces
text or token ids, the job reports their digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from stayscore.llm import (
    byte_bpe,
    chat,
    embedding_dedup,
    importance,
    packing,
    quality_rules,
    secret_scan,
    sharding,
    simhash,
    token_counts,
)
from stayscore.llm.corpus import select_id_and_text, read_corpus_table, read_documents
from stayscore.llm.runtime import tokenizer_file
from stayscore.llm.transducer import ID_BYTES

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
N_SHARDS = 8
TOKEN_LIMIT = 2048
SEQUENCE_TOKENS, END_ID = 4096, 1
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
MIN_COSINE = 0.98


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss-span text parsed back from each transcript.

    SHA-256 digests of separate parts cannot be combined, so each transcript is rendered in a single row.
    """
    transcripts = chat.format_chats(chat.turns_as_events(turns), turns_per_part=None)
    parsed = transcripts.select(
        "conv_id",
        chat.parse_turns(col("formatted")).alias("turns"),
        array_join(
            chat.extract_loss_texts(col("formatted"), col("loss_spans")), ""
        ).alias("loss"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight, targeting those labelled good, and whether it was sampled."""
    return importance.resample(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    ).scores


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets and return counts by kind, a digest of the pattern matches, and all spans."""
    docs = select_id_and_text(read_documents(spark, data_dir))
    findings = secret_scan.find_secrets(
        docs, secret_scan.learn_formats(docs), with_names=True
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    return findings.select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ],
        sha2(
            secret_scan.format_spans(filter_by_kind(*secret_scan.PATTERN_KINDS)), 256
        ).alias("base_sha256"),
        secret_scan.format_spans(col("secrets")).alias("spans"),
        size(filter_by_kind(secret_scan.FORMAT_KIND)).cast("long").alias("n_format"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and the weighted verdict of the quality rules."""
    verdicts = quality_rules.assess_quality(read_documents(spark, data_dir)).verdicts
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return verdicts.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_probability"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards balanced by byte size, with a checksum of its text."""
    docs = select_id_and_text(read_corpus_table(spark, data_dir, "documents"))
    sharded = sharding.assign_shards(
        docs.withColumn("text_crc32", crc32(col("text").cast("binary"))), N_SHARDS
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents and split them into chunks that fit a training sequence."""
    return packing.chunk_documents(
        docs, tokenizer_file(WORD_TOKENIZER, tokenizer_dir), SEQUENCE_TOKENS, END_ID
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign every document chunk a position in a packed sequence of 4096 tokens."""
    return packing.plan_sequences(
        training_pieces(read_documents(spark, data_dir), tokenizer_dir), SEQUENCE_TOKENS
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label, and add the audit's recall and true link count."""
    groups = embedding_dedup.group_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), MIN_COSINE
    )
    audit_cols = {
        "audit_recall": lit(groups.recall),
        "audit_links": lit(groups.audited_links).cast("long"),
    }
    return groups.rows.withColumns(audit_cols)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 2048 tokens."""
    counts = token_counts.count_tokens(
        read_documents(spark, data_dir), tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.simhash_groups(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def byte_bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, and digests of its token ids and decoded text."""
    codec = byte_bpe.ByteBpe(
        spark, byte_bpe.read_ranks(tokenizer_file(BYTE_RANKS, tokenizer_dir))
    )
    round_trips = select_id_and_text(read_documents(spark, data_dir)).select(
        "doc_id", codec.round_trip(col("text")).alias("both")
    )
    return round_trips.select(
        "doc_id",
        (length("both.ids") / ID_BYTES).cast("long").alias("n_tokens"),
        sha2("both.ids", 256).alias("ids_sha256"),
        sha2("both.decoded", 256).alias("decoded_sha256"),
    )
