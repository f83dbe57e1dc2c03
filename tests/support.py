"""Helpers for writing input tables and comparing results against reference SQL queries."""

import math
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bannercast.sources.schemas import SCHEMAS
from bannercast.sources.sql import CATEGORIES, CHANNEL_SAMPLES

LISTED_SAMPLES = (
    f"FROM ({CHANNEL_SAMPLES}) SEMI JOIN ({CATEGORIES}) USING (platform, game_id)"
)

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def at(iso_timestamp: str, offset_seconds: float = 0) -> datetime:
    return datetime.fromisoformat(iso_timestamp) + timedelta(seconds=offset_seconds)


def _to_arrow(rows, schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows, schema_ddl: str) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so no Python worker is needed."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(_to_arrow(rows, schema), schema)


def list_data_files(root_dir: Path) -> dict[str, int]:
    """Map the relative path of each data file under ``root_dir`` to its modification time."""
    files = Path(root_dir).rglob("part-*")
    return {str(file.relative_to(root_dir)): file.stat().st_mtime_ns for file in files}


def write_rows(path: Path, table: str, rows) -> None:
    """Write tuples as one Parquet file with the table's declared schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow(rows, SCHEMAS[table]), path)


def write_tables(data_dir: Path, **tables) -> str:
    """Write all input tables, leaving unspecified ones empty."""
    for table in SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    conn = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        conn.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return conn


def fetch_rows(data_dir: str, query: str) -> list[tuple]:
    with connect_duckdb(data_dir) as conn:
        return conn.execute(query).fetchall()


def fetch_pandas_df(data_dir: str, query: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as conn:
        return conn.execute(query).df()


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert rows match as multisets, tolerating floating-point error from summation order."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} is not {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of a DuckDB query."""
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(query)
        spark_types = [
            SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types, strict=True))
        assert df.dtypes == expected_dtypes, f"{df.dtypes} is not {expected_dtypes}"
        assert_same_rows(df, expected.fetchall())


def physical_plan(df: DataFrame) -> str:
    """Return the ``explain`` output, which includes the final adaptive plan after an action."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()
