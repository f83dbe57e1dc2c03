"""Engagement metrics: creator clicks and channel follower counts."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bannercast.functions.json_text import (
    json_integer,
    json_type,
    parse_json_strict,
    variant_integer,
)
from bannercast.operators.skew import repartition_for_parsing
from bannercast.rules import CHANNEL_KEY
from bannercast.sources.platforms import PLATFORMS


def count_daily_clicks(clicks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``clicks`` per creator and ``click_date``."""
    click_date = F.to_date("clicked_at").alias("click_date")
    return clicks.groupBy(*by, "creator_id", click_date).agg(
        F.count("*").alias("clicks")
    )


def average_daily_clicks(daily_clicks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``ctr``: each creator's mean clicks per day with clicks, rounded up.

    Despite its name, ``ctr`` is not a click-through rate.
    """
    return (
        daily_clicks.groupBy(*by, "creator_id")
        .agg(F.sum("clicks").alias("clicks"), F.count("*").alias("active_days"))
        .withColumn("ctr", F.ceil(F.col("clicks") / F.col("active_days")))
    )


def extract_follower_counts(responses: DataFrame) -> DataFrame:
    """Parse ``followers`` from each response unless already present; null for failed requests."""
    if "followers" in responses.columns:
        return responses
    return responses.withColumn(
        "followers", _extract_count(F.col("body"), json_integer)
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each body once for storage, adding ``followers`` and the variant payload ``answer``.

    Non-object payloads are set to null, because Parquet shreds a variant into columns only if
    every value is an object.
    """
    payload = F.col("answer")
    return responses.withColumn("answer", parse_json_strict(F.col("body"))).withColumns(
        {
            "followers": _extract_count(payload, variant_integer),
            "answer": F.when(json_type(payload) == "object", payload),
        }
    )


def _extract_count(
    payload: Column, extractor: Callable[[Column, Sequence[str]], Column]
) -> Column:
    platform = F.col("platform")
    counts = (
        F.when(platform == spec.name, extractor(payload, spec.follower_path))
        for spec in PLATFORMS
    )
    return F.coalesce(*counts)


def get_latest_requests(responses: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest ``fetched_at`` for each channel."""
    return responses.groupBy(*by, *CHANNEL_KEY).agg(
        F.max("fetched_at").alias("fetched_at")
    )


def get_counts_for_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Extract follower counts from the responses to the given requests.

    The semi join runs first because it is cheaper than parsing every response.
    """
    return extract_follower_counts(
        responses.join(requests, ["fetched_at", *CHANNEL_KEY], "left_semi")
    )


def get_latest_followers(
    follower_counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return each channel's latest ``followers`` and ``fetched_at``; a failure counts as 0."""
    record = F.struct(
        "fetched_at", F.coalesce("followers", F.lit(0)).alias("followers")
    )
    return (
        follower_counts.select(*by, *CHANNEL_KEY, record.alias("answer"))
        .groupBy(*by, *CHANNEL_KEY)
        .agg(F.max("answer").alias("answer"))
        .select(*by, *CHANNEL_KEY, "answer.followers", "answer.fetched_at")
    )


def get_latest_valid_followers(
    responses: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``followers`` from each channel's latest successful response.

    Failures are ranked last and dropped afterwards; filtering first would parse each body twice.
    """
    sort_key = F.struct(F.isnotnull("followers"), "fetched_at", "followers")
    return (
        extract_follower_counts(repartition_for_parsing(responses))
        .groupBy(*by, *CHANNEL_KEY)
        .agg(F.max(sort_key)["followers"].alias("followers"))
        .filter("followers IS NOT NULL")
    )


def with_followers(
    channels: DataFrame, latest_followers: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left join the output of ``get_latest_followers``, defaulting ``followers`` to 0."""
    return channels.join(latest_followers, [*by, *CHANNEL_KEY], "left").withColumn(
        "followers", F.coalesce("followers", F.lit(0))
    )
