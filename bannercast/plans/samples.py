"""Filters and aggregations over raw samples, shared by several reports and models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bannercast.operators.combine import combine
from bannercast.rules import BROADCAST_KEY, CATEGORY_KEY, CHANNEL_KEY, SAMPLES_PER_HOUR
from bannercast.sources.tables import Sources


def filter_valid_viewer_counts(samples: DataFrame) -> DataFrame:
    """Keep samples with a valid viewer count; failed measurements are null or negative."""
    return samples.filter("viewer >= 0")


def filter_timestamped(samples: DataFrame) -> DataFrame:
    """Keep samples with a non-null ``stream_id`` and ``sampled_at``."""
    return samples.filter("stream_id IS NOT NULL AND sampled_at IS NOT NULL")


def filter_listed_categories(df: DataFrame, sources: Sources) -> DataFrame:
    """Keep rows whose category exists in the platform's category table."""
    return df.join(sources.categories(), list(CATEGORY_KEY), "left_semi")


def filter_registered_channels(df: DataFrame, sources: Sources) -> DataFrame:
    """Keep rows whose channel is registered by at least one creator."""
    return df.join(sources.accounts(), list(CHANNEL_KEY), "left_semi")


def deduplicate_viewer_readings(
    samples: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on broadcast, ``sampled_at`` and ``by``, keeping the maximum valid ``viewer``."""
    return combine(
        filter_valid_viewer_counts(filter_timestamped(samples)),
        [*BROADCAST_KEY, "sampled_at", *by],
        {"viewer": F.max},
    )


def compute_broadcast_spans(samples: DataFrame) -> DataFrame:
    """Compute ``first_at``, ``last_at`` and the count of timestamped ``samples`` per broadcast."""
    return (
        filter_timestamped(samples)
        .groupBy(*BROADCAST_KEY)
        .agg(
            F.min("sampled_at").alias("first_at"),
            F.max("sampled_at").alias("last_at"),
            F.count("*").alias("samples"),
        )
    )


def compute_broadcast_means(samples: DataFrame, broadcasts: DataFrame) -> DataFrame:
    """Compute ``mean_viewer`` and the count of valid ``samples`` per broadcast.

    Broadcasts without a channel or start time are excluded.
    """
    return (
        filter_valid_viewer_counts(samples)
        .groupBy(*BROADCAST_KEY)
        .agg(F.avg("viewer").alias("mean_viewer"), F.count("*").alias("samples"))
        .join(broadcasts.dropna(), list(BROADCAST_KEY))
    )


def sum_by_channel(
    samples: DataFrame,
    broadcasts: DataFrame,
    keys: Sequence[str] = (),
    **measures: Column
) -> DataFrame:
    """Count ``samples`` and sum each measure by channel and ``keys``, for the given broadcasts.

    Samples are pre-aggregated per broadcast, so only the sums are shuffled for the channel lookup.
    """
    measures = {"samples": F.lit(1), **measures}
    per_broadcast = samples.groupBy(*BROADCAST_KEY, *keys).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    with_channel = per_broadcast.join(
        broadcasts.filter("streamer_id IS NOT NULL"), list(BROADCAST_KEY)
    )
    return combine(with_channel, [*CHANNEL_KEY, *keys], dict.fromkeys(measures, F.sum))


def count_channel_category_samples(
    samples: DataFrame, broadcasts: DataFrame, sources: Sources
) -> DataFrame:
    """Count ``samples`` per channel and listed category, for the given broadcasts.

    Pairs with less than an hour of airtime are excluded.
    """
    counts = sum_by_channel(samples, broadcasts, ["game_id"])
    return filter_listed_categories(
        counts.filter(F.col("samples") >= SAMPLES_PER_HOUR), sources
    )
