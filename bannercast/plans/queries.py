"""The stages of the profile plan, exposed as queries over a directory of Parquet tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from bannercast.plans.audience import summarize_audience, summarize_broadcasts
from bannercast.plans.content import (
    summarize_content,
    count_categories,
    rank_categories,
)
from bannercast.plans.engagement import with_followers
from bannercast.plans.run import open_run
from bannercast.plans.schedule import (
    count_samples_by_hour,
    summarize_schedule,
    weigh_hours,
)
from bannercast.plans.targets import (
    count_broadcast_hours,
    filter_by_min_ticks,
    measure_exposure,
)
from bannercast.rules import BROADCAST_KEY, CHANNEL_KEY, DEFAULT_AS_OF, PROFILE_KEY
from bannercast.sources.tables import Sources


def platform_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every channel registered by a creator."""
    return Sources.parquet(spark, data_dir).accounts()


def ad_tick_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return recent tick counts for creators above the threshold, whether registered or not."""
    return filter_by_min_ticks(open_run(spark, data_dir, as_of).tick_counts)


def ad_targets(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return one row per channel for each creator with over an hour of recent banner time.

    ``ticks`` is the creator's tick count after the cutoff, and ``ad_hours`` is that count in hours.
    """
    return open_run(spark, data_dir, as_of).targets


def sample_facts(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return every sample that counts towards a profile, with its channel and category names.

    These are the categorized samples of the targets' recent broadcasts, including duplicates.
    If the category is missing from its lookup table, a Twitch sample is dropped, while an Afreeca
    sample is kept with null category names.
    """
    return open_run(spark, data_dir, as_of).facts


def broadcast_hours(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each target channel's broadcast hours, the denominator of its exposure ratio."""
    return count_broadcast_hours(open_run(spark, data_dir, as_of).tallies)


def ad_exposure(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the share of airtime with a banner, for targets above the exposure threshold.

    ``rip`` is ``ad_hours`` divided by ``broadcast_hours``. It must exceed 0.3 and is capped at 1.
    """
    run = open_run(spark, data_dir, as_of)
    exposure = measure_exposure(run.shared_targets, count_broadcast_hours(run.tallies))
    return exposure.select(
        *PROFILE_KEY, "streamer_id", "ad_hours", "broadcast_hours", "rip"
    )


def broadcast_stats(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the sample count and mean and peak viewers of each recent target broadcast."""
    sample_aggs = open_run(spark, data_dir, as_of).tallies.withColumnRenamed(
        "started_at", "start_date"
    )
    return summarize_broadcasts(sample_aggs, by=["start_date"]).select(
        *BROADCAST_KEY,
        "streamer_id",
        "start_date",
        "samples",
        "mean_viewer",
        "peakview"
    )


def audience_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return mean viewers, peak viewers and mean broadcast duration for each target channel.

    ``viewer`` is the mean of the per-broadcast means, and ``airtime`` is in whole hours. Channels
    whose broadcasts average under an hour are excluded.
    """
    return summarize_audience(open_run(spark, data_dir, as_of).tallies)


def category_share(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the category shares for each content chart, including those grouped as "other"."""
    run = open_run(spark, data_dir, as_of)
    return rank_categories(
        count_categories(run.tallies), run.sources.category_labels()
    ).select(
        *CHANNEL_KEY,
        "game_id",
        "samples",
        "label",
        "share",
        "place",
        "running_share",
        "charted"
    )


def content_mix(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the category chart and top category for each target channel.

    Categories with under an hour of airtime are excluded. The chart lists the rest by descending
    share, stopping at shares below 10% or once the cumulative share exceeds 80%.
    """
    run = open_run(spark, data_dir, as_of)
    return summarize_content(run.tallies, run.sources.category_labels())


def hour_intensity(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the hourly chart's sample counts and intensities, per channel and hour of day."""
    return weigh_hours(count_samples_by_hour(open_run(spark, data_dir, as_of).tallies))


def hourly_profile(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the hourly activity chart for each target channel.

    The chart starts at 06:00, omits hours without samples, and is normalized so the peak hour is 1.
    """
    return summarize_schedule(open_run(spark, data_dir, as_of).tallies).drop(
        "open_hour"
    )


def open_hours(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the dayparts in which each target channel broadcasts most.

    Lists up to two of dawn, morning, afternoon and evening, in Korean, by descending sample count.
    """
    return summarize_schedule(open_run(spark, data_dir, as_of).tallies).drop(
        "time_graph_data"
    )


def daily_clicks(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each creator's recent click counts by calendar day."""
    return open_run(spark, data_dir, as_of).daily_clicks


def click_activity(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each creator's recent click count, active days and mean clicks per active day."""
    return open_run(spark, data_dir, as_of).click_averages


def follower_payload_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored follower count for every channel, whether registered or not."""
    return open_run(spark, data_dir).followers


def follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the follower count of every registered channel, from its latest stored response.

    The count is 0 if there is no response or the latest one failed, even if earlier ones succeeded.
    """
    run = open_run(spark, data_dir)
    return with_followers(
        run.sources.accounts().select(*CHANNEL_KEY).distinct(), run.followers
    )
