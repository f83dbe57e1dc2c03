"""Declared schemas of the input tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
TIME = TimestampNTZType()

# Placeholder day for rows with no event time.
NULL_DAY = "none"


class SchemaError(ValueError):
    """Raised when a table does not match its declared schema."""


def _schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


SCHEMAS = {
    "creator_info": _schema(creator_id=TEXT, twitch_id=TEXT, afreeca_id=TEXT),
    "campaign_log": _schema(creator_id=TEXT, logged_at=TIME, ad_type=TEXT),
    "click_tracking": _schema(creator_id=TEXT, clicked_at=TIME),
    "twitch_stream": _schema(stream_id=TEXT, streamer_id=TEXT, started_at=TIME),
    "twitch_stream_detail": _schema(
        stream_id=TEXT, viewer=INT, game_id=TEXT, sampled_at=TIME
    ),
    "twitch_game": _schema(game_id=TEXT, game_name=TEXT, game_name_kr=TEXT),
    "afreeca_broad": _schema(broad_id=TEXT, user_id=TEXT, created_at=TIME),
    "afreeca_broad_detail": _schema(
        broad_id=TEXT, view_count=INT, broad_category=TEXT, created_at=TIME
    ),
    "afreeca_category": _schema(category_id=TEXT, category_name_kr=TEXT),
    "follower_response": _schema(
        platform=TEXT, streamer_id=TEXT, fetched_at=TIME, body=TEXT
    ),
    "snapshot_line": _schema(line_id=LONG, file_name=TEXT, line_text=TEXT),
}


def time_column(table: str) -> str | None:
    """Return the name of the table's event-time column, or None if it has none."""
    return next(
        (field.name for field in SCHEMAS[table] if field.dataType == TIME), None
    )


def row_day(table: str) -> Column:
    """Return each row's event date as a string, or ``NULL_DAY`` if it has no event time."""
    day = (
        F.to_date(time_col).cast("string")
        if (time_col := time_column(table))
        else F.lit(None)
    )
    return F.coalesce(day, F.lit(NULL_DAY))


def check_schema(table: str, df: DataFrame, exact: bool = False) -> None:
    """Raise ``SchemaError`` on missing or mistyped columns and, if ``exact``, on extra columns."""
    expected = {field.name: field.dataType.simpleString() for field in SCHEMAS[table]}
    actual = dict(df.dtypes)
    errors = [
        f"{name} should be {dtype} but is {actual.get(name, 'missing')}"
        for name, dtype in expected.items()
        if actual.get(name) != dtype
    ]
    if exact:
        errors += [f"{name} is not declared" for name in actual if name not in expected]
    if errors:
        raise SchemaError(f"table {table}: {'; '.join(errors)}")
