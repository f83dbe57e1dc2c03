"""Select the creators who run ads (targets) and compute their share of airtime with ads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bannercast.functions.numeric import round_hundredths, rounded_hours
from bannercast.operators.skew import splittable_join
from bannercast.plans.facts import samples_if_not_null
from bannercast.rules import CHANNEL_KEY, DEFAULT_RULES, Rules


def count_ticks(ticks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``ticks`` per creator."""
    return ticks.groupBy(*by, "creator_id").agg(F.count("*").alias("ticks"))


def filter_by_min_ticks(
    tick_counts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep creators whose tick count exceeds ``rules.min_ticks``."""
    return tick_counts.filter(F.col("ticks") > rules.min_ticks)


def select_targets(
    tick_counts: DataFrame,
    accounts: DataFrame,
    rules: Rules = DEFAULT_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per channel for each creator above the tick threshold.

    The ad log does not record which platform a banner ran on, so each channel gets the full count.
    """
    ad_hours = rounded_hours(F.col("ticks"), rules.ticks_per_hour)
    return (
        filter_by_min_ticks(tick_counts, rules)
        .join(accounts, "creator_id")
        .select(
            *by,
            "platform",
            "creator_id",
            "streamer_id",
            "ticks",
            ad_hours.alias("ad_hours")
        )
    )


def broadcast_hours(rules: Rules) -> Column:
    """Return the ``broadcast_hours`` aggregate, based on sample counts rather than elapsed time."""
    hours = rounded_hours(
        F.sum(samples_if_not_null("stream_id")), rules.samples_per_hour
    )
    return hours.alias("broadcast_hours")


def count_broadcast_hours(
    sample_aggs: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute ``broadcast_hours`` per channel."""
    return sample_aggs.groupBy(*CHANNEL_KEY).agg(broadcast_hours(rules))


def exposure_ratio() -> Column:
    """Return ``ad_hours / broadcast_hours`` to two decimals. Both inputs are already rounded."""
    return round_hundredths(F.try_divide("ad_hours", "broadcast_hours"))


def measure_exposure(
    targets: DataFrame,
    channels: DataFrame,
    rules: Rules = DEFAULT_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join targets to their channel and add ``rip``, the ad hours per broadcast hour.

    Only ratios above ``rules.min_exposure`` are kept, and they are capped at ``rules.max_exposure``.
    ``channels`` must have one row per channel, with ``broadcast_hours``. Any number of creators may
    share a channel, so the join key can be skewed.
    """
    ratio = exposure_ratio()
    return (
        splittable_join(targets, channels, [*by, *CHANNEL_KEY])
        .filter(ratio > rules.min_exposure)
        .withColumn("rip", F.least(ratio, F.lit(float(rules.max_exposure))))
    )
