"""Weekly schema profiling of follower responses, to detect schema drift on each platform."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bannercast.functions.clock import week_start
from bannercast.functions.json_text import (
    ALLOW_DUPLICATE_KEYS_CONF,
    json_type,
    parse_json_strict,
)
from bannercast.operators.combine import union_all
from bannercast.operators.skew import splittable_join, repartition_for_parsing
from bannercast.session import with_settings
from bannercast.sources.tables import Sources
from bannercast.storage.scratch import leaves_only_result, materialize

_WEEK_KEY = ("platform", "week_start")
_FIELD_KEY = (*_WEEK_KEY, "path", "json_type")


@leaves_only_result
def count_fields(responses: DataFrame) -> DataFrame:
    """Compute ``occurrences``, ``responses`` and ``share`` per week, ``path`` and ``json_type``.

    Paths start at ``$`` and append ``.key`` for an object member or ``[]`` for an array element.
    Duplicate keys resolve to the last value. A body that is not a single JSON value yields only
    ``$``, with type 'invalid'.

    Each body is parsed once, unless a warehouse has already parsed it. Each iteration then explodes
    one nesting level of the remaining objects and arrays.
    """
    parsed = parse_json_strict(F.col("body"))
    payload = F.coalesce("answer", parsed) if "answer" in responses.columns else parsed
    with with_settings(responses.sparkSession, ALLOW_DUPLICATE_KEYS_CONF):
        roots = repartition_for_parsing(responses).select(
            "platform",
            week_start("fetched_at").alias("week_start"),
            F.monotonically_increasing_id().alias("response"),
            F.lit("$").alias("path"),
            payload.alias("node"),
        )
        levels = [_materialize_typed_nodes(roots)]
    while not (
        containers := levels[-1].filter("json_type IN ('object', 'array')")
    ).isEmpty():
        levels.append(_materialize_typed_nodes(_children(containers)))

    weekly_totals = (
        levels[0].groupBy(*_WEEK_KEY).agg(F.count("*").alias("all_responses"))
    )
    field_counts = union_all(level.drop("node") for level in levels).groupBy(
        *_FIELD_KEY
    )
    field_counts = field_counts.agg(
        F.count("*").alias("occurrences"),
        F.count_distinct("response").alias("responses"),
    )
    return splittable_join(field_counts, weekly_totals, _WEEK_KEY).selectExpr(
        *_FIELD_KEY, "occurrences", "responses", "responses / all_responses AS share"
    )


def _materialize_typed_nodes(nodes: DataFrame) -> DataFrame:
    """Materialize nodes with their JSON type, keeping values only for objects and arrays."""
    typed = nodes.withColumn(
        "json_type", F.coalesce(json_type(F.col("node")), F.lit("invalid"))
    )
    container_value = F.expr("if(json_type IN ('object', 'array'), node, NULL)")
    return materialize(typed.withColumn("node", container_value))


def _children(containers: DataFrame) -> DataFrame:
    members = containers.sparkSession.tvf.variant_explode(F.col("node").outer())
    return containers.lateralJoin(members).selectExpr(
        *_WEEK_KEY,
        "response",
        "concat(path, coalesce('.' || key, '[]')) AS path",
        "value AS node",
    )


def follower_schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weekly share of stored follower responses containing each field and type."""
    return count_fields(Sources.parquet(spark, data_dir).all_responses())
