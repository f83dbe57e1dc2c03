"""Sample facts (the samples that count towards a profile) and their pre-aggregation.

Samples are aggregated by broadcast, category and hour of day. Every sample-based profile metric
can be derived from these aggregates, so samples are combined map-side and only partial aggregates
are shuffled. A broadcast yields at most 24 rows per category, regardless of its sample count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bannercast.operators.combine import Measures
from bannercast.operators.skew import splittable_join
from bannercast.rules import BROADCAST_KEY, CATEGORY_KEY, CHANNEL_KEY
from bannercast.sources.tables import Sources

FACT_COLUMNS = (
    "platform",
    "game_name_kr",
    "game_name",
    "streamer_id",
    "stream_id",
    "viewer",
    "game_id",
    "start_date",
    "sample_hour",
)
SAMPLE_AGG_KEY = (*BROADCAST_KEY, "game_id", "sample_hour")
SAMPLE_AGG_MEASURES: Measures = {
    "samples": F.sum,
    "viewer_samples": F.sum,
    "viewer_sum": F.sum,
    "peakview": F.max,
}


def filter_categorized_samples(samples: DataFrame) -> DataFrame:
    """Keep samples with a non-null broadcast and category, and add ``sample_hour``."""
    return samples.filter("stream_id IS NOT NULL AND game_id IS NOT NULL").withColumn(
        "sample_hour", F.hour("sampled_at")
    )


def aggregate_samples(
    samples: DataFrame, keys: Sequence[str | Column] = SAMPLE_AGG_KEY
) -> DataFrame:
    """Aggregate samples to ``SAMPLE_AGG_MEASURES``. A null ``viewer`` still counts as airtime."""
    return samples.groupBy(*keys).agg(
        F.count("*").alias("samples"),
        F.count("viewer").alias("viewer_samples"),
        F.coalesce(F.sum("viewer"), F.lit(0)).alias("viewer_sum"),
        F.max("viewer").alias("peakview"),
    )


def samples_if_not_null(dimension: str) -> Column:
    """Return ``samples`` where the ``dimension`` column is non-null, and null otherwise."""
    return F.when(F.isnotnull(dimension), F.col("samples"))


def join_to_broadcasts(
    samples: DataFrame, broadcasts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join raw samples to their broadcast, splitting skewed join keys across tasks."""
    return splittable_join(samples, broadcasts, ["stream_id", "platform"], how)


def filter_to_targets(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Keep rows for target channels, without duplicating them when creators share a channel."""
    return rows.join(targets, list(CHANNEL_KEY), "left_semi")


def in_accepted_categories(rows: DataFrame, sources: Sources) -> DataFrame:
    """Drop rows with unlisted categories, except on platforms that allow them."""
    strict_platforms = [
        platform for platform in sources.platforms if not platform.keeps_unlisted
    ]
    if not strict_platforms:
        return rows
    listed_categories = (
        sources.only(*strict_platforms)
        .categories()
        .select(*CATEGORY_KEY, F.lit(True).alias("listed"))
    )
    allows_unlisted = ~F.col("platform").isin(
        [platform.name for platform in strict_platforms]
    )
    return (
        rows.join(listed_categories, list(CATEGORY_KEY), "left")
        .filter(F.col("listed") | allows_unlisted)
        .drop("listed")
    )


def build_sample_facts(samples: DataFrame, sources: Sources) -> DataFrame:
    """Build one row of ``FACT_COLUMNS`` per accepted sample.

    ``samples`` must already include the broadcast's channel and start time.
    """
    lenient_platforms = [
        platform.name for platform in sources.platforms if platform.keeps_unlisted
    ]
    return (
        filter_categorized_samples(samples)
        .withColumnRenamed("started_at", "start_date")
        .join(
            sources.categories().withColumn("listed", F.lit(True)),
            list(CATEGORY_KEY),
            "left",
        )
        .filter(F.col("listed") | F.col("platform").isin(lenient_platforms))
        .select(*FACT_COLUMNS)
    )
