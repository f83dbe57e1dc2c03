"""Read follower responses from the fetcher's append-only JSON Lines log.

    {"platform": "twitch", "streamer_id": "42", "fetched_at": "2024-01-31 09:00", "body": {...}}

``body`` is the platform's response, either as raw JSON or as a quoted string. Unknown keys are
ignored. Spark splits files on line boundaries, so a large file can be read in parallel.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bannercast.functions.json_text import parse_json_object
from bannercast.sources.schemas import SCHEMAS, TIME

RESPONSE_LOG = "follower_response.jsonl"

_FIELD_NAMES = SCHEMAS["follower_response"].names
_BODY_KEY_PATTERN = r',\s*"body"\s*:\s*'
_TRUNCATED_KEY_PATTERN = r',\s*("\w*"?)?\s*\z'
_BLANK_OR_OBJECT_START_PATTERN = r"\A\s*(\{|\z)"
_INVALID_LINE_MESSAGE = (
    "a line is not an object with platform, streamer_id and fetched_at in "
)


def read_response_log(spark: SparkSession, path: str) -> DataFrame:
    """Read ``follower_response`` rows from a file or directory. Files may be compressed.

    An interrupted fetcher leaves a truncated line. Its partial body is kept as the response, so it
    counts as a failed request. Blank lines and lines truncated before the channel and timestamp
    are skipped. Any other line missing these fields fails the read, since a file in the wrong
    format would otherwise leave every channel with no followers.
    """
    line, parsed = F.col("value"), F.col("whole")
    record = (
        F.when(_has_request_key(parsed), parsed)
        .when(
            parsed.isNull() & line.rlike(_BLANK_OR_OBJECT_START_PATTERN),
            _parse_truncated_line(line),
        )
        .otherwise(F.raise_error(F.concat(F.lit(_INVALID_LINE_MESSAGE), "file_path")))
    )
    return (
        spark.read.text(path)
        .select(
            line,
            "_metadata.file_path",
            parse_json_object(line, _FIELD_NAMES).alias("whole"),
        )
        # Avoid a row filter: predicate pushdown would repeat the JSON parsing for each key.
        .select(F.inline(F.filter(F.array(record), _has_request_key)))
        .withColumn("fetched_at", F.col("fetched_at").cast(TIME))
    )


def _has_request_key(record: Column) -> Column:
    has_channel = record["platform"].isNotNull() & record["streamer_id"].isNotNull()
    return has_channel & record["fetched_at"].try_cast(TIME).isNotNull()


def _parse_truncated_line(line: Column) -> Column:
    """Parse the fields preceding ``body`` and use the rest of the line as the body."""
    parts = F.split(line, f"{_BODY_KEY_PATTERN}|{_TRUNCATED_KEY_PATTERN}", 2)
    request = parse_json_object(F.concat(parts[0], F.lit("}")), _FIELD_NAMES)
    return request.withField("body", F.get(parts, 1))
