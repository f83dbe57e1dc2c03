"""Average and peak audience metrics for broadcasts and channels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bannercast.functions.numeric import round_whole
from bannercast.operators.combine import combine
from bannercast.plans.facts import SAMPLE_AGG_MEASURES, samples_if_not_null
from bannercast.rules import CHANNEL_KEY, DEFAULT_RULES, Rules

# Floating-point sums depend on row order. Rounding off that error first ensures that a mean ending
# in exactly .5 rounds the same way on every run.
_STABLE_DECIMALS = 9


def mean_viewer() -> Column:
    """Return the mean viewer count of aggregated samples, or null if none has a viewer count."""
    return F.try_divide("viewer_sum", "viewer_samples")


def summarize_broadcasts(sample_aggs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate to one row per broadcast and add ``mean_viewer``."""
    broadcasts = combine(
        sample_aggs, [*by, *CHANNEL_KEY, "stream_id"], SAMPLE_AGG_MEASURES
    )
    return broadcasts.withColumn("mean_viewer", mean_viewer())


def audience_aggregates(rules: Rules) -> list[Column]:
    """Return the ``viewer``, ``peakview`` and ``airtime`` aggregates over a channel's broadcasts.

    Broadcasts are weighted equally, so one very long broadcast does not dominate the average.
    ``airtime`` is null if the mean broadcast duration is below the minimum.
    """
    viewer = F.avg(F.when(F.isnotnull("stream_id"), mean_viewer()))
    return round_audience_metrics(
        viewer, F.avg(samples_if_not_null("stream_id")), rules
    )


def round_audience_metrics(
    viewer: Column, mean_samples: Column, rules: Rules
) -> list[Column]:
    """Build the rounded audience metrics from the means over a channel's broadcasts."""
    airtime = F.when(
        mean_samples >= rules.min_mean_samples, mean_samples / rules.samples_per_hour
    )
    return [
        round_whole(F.round(viewer, _STABLE_DECIMALS), "int").alias("viewer"),
        F.max("peakview").alias("peakview"),
        round_whole(airtime, "int").alias("airtime"),
    ]


def summarize_audience(
    sample_aggs: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute audience metrics for channels that meet the minimum mean broadcast duration."""
    channels = (
        summarize_broadcasts(sample_aggs)
        .groupBy(*CHANNEL_KEY)
        .agg(*audience_aggregates(rules))
    )
    return channels.filter("airtime IS NOT NULL")
