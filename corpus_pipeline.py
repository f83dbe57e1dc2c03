"""Corpus pipeline: toxicity filtering, deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
All but the last return the ``documents`` columns. Null text stays null and is tokenized as an empty
string, and empty input produces empty output. Stages never truncate text, and they ignore columns
that are not in the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bannercast.llm.decontamination import find_contamination
from bannercast.llm.line_dedup import build_line_index, drop_repeated_lines
from bannercast.llm.near_dedup import keep_one_of_each, find_near_duplicates
from bannercast.llm.pieces import round_trip_pieces
from bannercast.llm.tables import (
    SENTENCEPIECE_MODEL,
    is_held_out,
    read_table,
    resolve_tokenizer_path,
)
from bannercast.llm.toxicity import score_toxicity, train_toxicity
from bannercast.storage.scratch import materialize, scratch_scope

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher.

    The model is trained on the labelled rows of the stored ``documents`` table. Identical texts get
    identical scores, so duplicate rows are either all kept or all dropped.
    """
    labels_df = read_table(spark, data_dir, "labels").filter(~is_held_out())
    model = train_toxicity(read_table(spark, data_dir, "documents"), labels_df)
    return score_toxicity(docs, model).filter("NOT is_toxic").select(DOCUMENT_COLUMNS)


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove long lines shared by five or more documents, except from the one with the largest id.

    Every row is kept, even if its text becomes empty. Rows that share an id count as one document.
    """
    stripped_df = drop_repeated_lines(docs, build_line_index(docs))
    return stripped_df.withColumns(
        {
            "text": F.expr("if(n_dropped > 0, kept_text, text)"),
            "n_chars": F.expr("if(n_dropped > 0, length(kept_text), n_chars)"),
        }
    ).select(DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id.

    Duplicate rows are reduced to one. Rows with no words or no id are never treated as duplicates.
    """
    duplicate_groups = find_near_duplicates(docs, shingle_words=5, threshold=0.8)
    return keep_one_of_each(docs.select(DOCUMENT_COLUMNS), duplicate_groups)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that leak a ``benchmark`` item, including all their duplicate rows."""
    flagged_df = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return flagged_df.filter("NOT contaminated").select(DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as SentencePiece ids and flag if it round-trips."""
    return round_trip_pieces(
        docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    ).selectExpr(
        "doc_id",
        "lang",
        "source",
        "piece_ids",
        "CAST(size(piece_ids) AS long) AS n_tokens",
        "decoded = coalesce(text, '') AS round_trips",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage.

    Outputs are written to the cluster's shared directory, and only the final one is retained.
    """
    docs = read_table(spark, data_dir, "documents")
    *filter_stages, (_, tokenize_stage) = STAGES
    with scratch_scope(spark) as retain:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, data_dir))
        return retain(tokenize_stage(spark, docs, data_dir))
