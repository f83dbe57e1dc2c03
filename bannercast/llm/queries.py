"""Queries that run each corpus operator on a full table, returning digests for large outputs."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bannercast.llm.alignment import align_tokenizers
from bannercast.llm.decontamination import find_contamination
from bannercast.llm.embedding_dedup import find_embedding_duplicates
from bannercast.llm.language import identify_language, train_language_filters
from bannercast.llm.line_dedup import build_line_index, drop_repeated_lines
from bannercast.llm.near_dedup import find_near_duplicates
from bannercast.llm.pieces import round_trip_pieces
from bannercast.llm.pii import replace_personal_data
from bannercast.llm.sharding import assign_shards, write_shards
from bannercast.llm.spelling import group_spellings, extract_words
from bannercast.llm.tables import (
    BYTE_TOKENIZER,
    SENTENCEPIECE_MODEL,
    WORD_TOKENIZER,
    is_held_out,
    read_table,
    resolve_tokenizer_path,
)
from bannercast.llm.token_counts import count_tokens
from bannercast.llm.toxicity import score_toxicity, train_toxicity
from bannercast.llm.warc import read_archive, write_archive
from bannercast.storage.scratch import new_scratch_path

SURROGATE_KEY_ENV_VAR = "BANNERCAST_SURROGATE_KEY"
# This key is public, so surrogates derived from it are vulnerable to dictionary attacks.
_PUBLIC_DEMO_KEY = "bannercast trial"


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece, returning digests of the ids and text."""
    model_path = resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    docs = read_table(spark, data_dir, "documents")
    ids_csv = F.array_join(F.col("piece_ids").cast("array<string>"), ",")
    return round_trip_pieces(docs, model_path).select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model without the held-out third's labels, then score every document."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        F.col("is_toxic").cast("int").alias("predicted"),
    )


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII replaced by surrogates, along with the replaced spans.

    Set ``BANNERCAST_SURROGATE_KEY`` to a secret value for any output that will be shared.
    """
    key = os.environ.get(SURROGATE_KEY_ENV_VAR) or _PUBLIC_DEMO_KEY
    return replace_personal_data(
        read_table(spark, data_dir, "documents"), key.encode()
    ).select(
        "doc_id",
        F.col("safe_text").alias("text"),
        F.size("entities").cast("long").alias("n_entities"),
        "entities",
    )


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings connected by cosine similarity >= 0.95, keeping the first of each group."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings")).groups


def web_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with deduplicated payloads, then read them back through the URL index."""
    pages = read_table(spark, data_dir, "pages")
    path = new_scratch_path(spark)
    write_archive(pages, path)
    return read_archive(pages, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language filters without the held-out third, then predict each document's language."""
    docs = read_table(spark, data_dir, "documents")
    return identify_language(
        docs, train_language_filters(docs.filter(~is_held_out()))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark items and maximum overlap."""
    docs, benchmark_items = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark_items).select(
        "doc_id",
        "contaminated",
        F.size("leaked_items").cast("long").alias("n_items"),
        F.col("leaked_items.item_id").alias("item_ids"),
        F.coalesce(F.array_max("leaked_items.question_overlap"), F.lit(0.0)).alias(
            "max_overlap"
        ),
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines of 40+ characters found in 5+ documents, keeping them in the last one."""
    docs = read_table(spark, data_dir, "documents")
    return drop_repeated_lines(docs, build_line_index(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    context_length: int = 2048,
) -> DataFrame:
    """Count bytes and tokens per document, flagging documents that exceed ``context_length``."""
    docs = read_table(spark, data_dir, "documents")
    docs_with_size = docs.withColumn(
        "n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    )
    return count_tokens(
        docs_with_size, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > context_length).alias("over_limit"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by four-word shingle Jaccard similarity >= 0.8, keeping each group's first."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and report alignment frequencies."""
    paths = (
        resolve_tokenizer_path(name, tokenizer_dir)
        for name in (BYTE_TOKENIZER, SENTENCEPIECE_MODEL)
    )
    alignment = align_tokenizers(
        read_table(spark, data_dir, "documents"),
        *paths,
        keep_of_groups=lambda groups: F.when(
            groups != "", F.sha2(groups, 256)
        ).otherwise(""),
    )
    count_cols = "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"
    return alignment.documents.select(
        "doc_id", *count_cols, F.col("groups").alias("groups_sha256")
    )


def spelling_variants(
    spark: SparkSession, data_dir: str, min_length: int = 7
) -> DataFrame:
    """Map each long word seen at least twice to a much more frequent spelling one edit away."""
    words = extract_words(
        read_table(spark, data_dir, "documents"), min_length=min_length
    )
    return group_spellings(words, min_length)


def document_shards(
    spark: SparkSession, data_dir: str, shards: int = 8, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to shards of similar byte size and return the stored assignments."""
    sharded_docs = assign_shards(read_table(spark, data_dir, "documents"), shards)
    return write_shards(sharded_docs, output_dir or new_scratch_path(spark)).selectExpr(
        "doc_id",
        "size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )
