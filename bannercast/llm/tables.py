"""Helpers for reading corpus tables and locating tokenizer files."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BYTE_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(directory, filename)


def is_held_out() -> Column:
    """Return a predicate for the third of the documents held out from training for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1
