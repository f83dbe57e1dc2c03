"""Texts and tables for the corpus operators. All of them are made up for the tests."""

from pathlib import Path
from random import Random
from string import ascii_lowercase

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import SPARK_TYPES, assert_same_rows, make_df

CORPUS_TABLES = ("documents", "embeddings", "pages", "benchmark", "labels")
# Column names the operators use internally, added to inputs to test for name collisions.
INTERNAL_COLUMN_NAMES = (
    "id key hash _hash group unit count label kind line shard digest original".split()
)


def random_words(seed: int, count: int) -> list[str]:
    """Generate random words, with almost no overlap between different seeds."""
    rng = Random(seed)
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(4, 9))) for _ in range(count)
    ]


def random_text(seed: int, word_count: int) -> str:
    return " ".join(random_words(seed, word_count))


LONG_TEXT = random_text(12_345, 60_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\n\v\f ",
    "a",
    "12345 ... !!!",
    "  two  spaces   and\ttabs\r\nand a NUL \0 too ",
    "ÉCOLE École école İstanbul ΟΔΟΣ straße",
    "한국어 日本語のテキスト 🙂👩‍👩‍👧 ▁marked space em\u0085next �",
    "<s> </s> <unk> <0x41> <|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>",
    "It's they'll WE'RE o'clock ''s",
    "z" * 5000,
    " " * 300,
    LONG_TEXT,
]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text)`` pairs."""
    return make_df(spark, list(rows), "doc_id long, text string").repartition(3)


def edge_case_rows() -> list[tuple]:
    """Return a row per edge-case text, plus a duplicate row, a duplicate ID and a null ID."""
    return [*enumerate(EDGE_CASE_TEXTS), (4, "a"), (4, "another text"), (None, "no id")]


def add_conflicting_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns whose names collide with internal columns and the given output columns."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*INTERNAL_COLUMN_NAMES, *output_cols)}
    )


def assert_extra_columns_survive(result: DataFrame) -> None:
    assert len(set(result.columns)) == len(result.columns)
    assert set(result.select(INTERNAL_COLUMN_NAMES).first()) == {"mine"}


def assert_matches_corpus_sql(result: DataFrame, query: str, data_dir: str) -> None:
    with duckdb.connect() as conn:
        for table in CORPUS_TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        expected = conn.sql(query)
        spark_types = [SPARK_TYPES[str(dtype)] for dtype in expected.types]
        assert result.dtypes == list(zip(expected.columns, spark_types))
        assert_same_rows(result, expected.fetchall())
