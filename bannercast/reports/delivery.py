"""Banner delivery reports, built from temporal joins between the ad log and broadcasts."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bannercast.functions.clock import to_seconds, window_start
from bannercast.operators.combine import combine, union_all
from bannercast.operators.intervals import merge_intervals
from bannercast.operators.skew import fan_out_join, splittable_join
from bannercast.operators.time_joins import as_of_join, count_events_in_intervals
from bannercast.plans.facts import join_to_broadcasts
from bannercast.plans.run import ProfileRun, open_run
from bannercast.plans.samples import (
    compute_broadcast_spans,
    filter_valid_viewer_counts,
    filter_registered_channels,
)
from bannercast.plans.targets import count_ticks
from bannercast.rules import (
    BROADCAST_KEY,
    CHANNEL_KEY,
    DEFAULT_AS_OF,
    PROFILE_KEY,
    SAMPLE_SECONDS,
    TICK_SECONDS,
)
from bannercast.storage.scratch import materialize

# As-of join tolerance: older samples are too stale to show what was on air.
MAX_SAMPLE_AGE = timedelta(minutes=10)


def filter_on_air_samples(samples: DataFrame, run: ProfileRun) -> DataFrame:
    """Keep registered channels' samples recent enough to match an event in the lookback."""
    recent = samples.filter(
        F.col("sampled_at") > run.rules.cutoff(run.as_of) - MAX_SAMPLE_AGE
    )
    return join_to_broadcasts(
        recent, filter_registered_channels(run.sources.broadcasts(), run.sources)
    )


def join_ticks_to_audience(run: ProfileRun, samples: DataFrame) -> DataFrame:
    """As-of join ``ticks`` per creator, channel and timestamp to the channel's latest sample.

    ``on_air`` indicates whether a sample matched, and ``audience`` is its viewer count.
    """
    ticks = count_ticks(run.recent(run.sources.ticks(), "logged_at"), by=["logged_at"])
    channel_ticks = materialize(
        splittable_join(ticks, run.sources.accounts(), ["creator_id"])
    )
    readings = filter_on_air_samples(samples, run).select(
        *CHANNEL_KEY, "sampled_at", "viewer"
    )
    tiebreakers = [F.asc_nulls_first("reading.viewer")]
    matched = as_of_join(
        channel_ticks,
        "logged_at",
        readings,
        "sampled_at",
        CHANNEL_KEY,
        MAX_SAMPLE_AGE,
        tiebreakers,
    )
    return matched.selectExpr(
        *channel_ticks.columns,
        "reading IS NOT NULL AS on_air",
        "reading.viewer AS audience",
    )


def count_deliveries(run: ProfileRun) -> DataFrame:
    """Aggregate ticks, off-air ticks, impressions and spend per platform, creator and day."""
    ticks = F.col("ticks")
    audience = F.col("audience")
    return (
        join_ticks_to_audience(run, filter_valid_viewer_counts(run.sources.samples()))
        .groupBy(*PROFILE_KEY, F.to_date("logged_at").alias("tick_date"))
        .agg(
            F.sum(ticks).alias("ticks"),
            F.sum(F.when(audience.isNull(), ticks).otherwise(0)).alias("off_air_ticks"),
            F.zeroifnull(F.sum(ticks * audience)).alias("impressions"),
        )
        .withColumn("spend", F.col("impressions") * run.rules.unit_price)
    )


def compare_with_estimates(run: ProfileRun) -> DataFrame:
    """Compare each profile's ``expected`` and ``delivered`` impressions per broadcast."""
    impressions = combine(count_deliveries(run), PROFILE_KEY, {"impressions": F.sum})
    expected = F.col("impression")
    delivered = F.col("impressions") / F.col("broadcasts")
    return run.offers.join(impressions, list(PROFILE_KEY)).select(
        *PROFILE_KEY,
        expected.alias("expected"),
        "broadcasts",
        delivered.alias("delivered"),
        F.when(expected > 0, delivered / expected).alias("ratio"),
    )


def get_recent_broadcast_spans(run: ProfileRun) -> DataFrame:
    """Return the channel and first and last sample times of broadcasts started in the lookback."""
    return compute_broadcast_spans(run.samples).join(
        run.broadcasts.drop("started_at"), list(BROADCAST_KEY)
    )


def compute_banner_coverage(run: ProfileRun) -> DataFrame:
    """Compute ticks, clicks and the share of airtime with a banner per creator and broadcast."""
    sources, rules = run.sources, run.rules
    spans = fan_out_join(
        get_recent_broadcast_spans(run), sources.accounts(), CHANNEL_KEY
    ).select(*BROADCAST_KEY, "creator_id", "first_at", "last_at", "samples")
    events = {
        "ticks": (sources.ticks(), "logged_at"),
        "clicks": (sources.clicks(), "clicked_at"),
    }
    covered_samples = F.col("ticks") * (rules.samples_per_hour / rules.ticks_per_hour)
    return count_events_in_intervals(
        spans, "first_at", "last_at", ["creator_id"], events
    ).withColumn("coverage", F.least(covered_samples / F.col("samples"), F.lit(1.0)))


def summarize_unsold_inventory(run: ProfileRun) -> DataFrame:
    """Aggregate creators' live slots, filled slots and unsold audience by weekday and hour."""
    sources = run.sources
    slot_width = timedelta(seconds=TICK_SECONDS)
    per_broadcast = (
        filter_valid_viewer_counts(run.recent(sources.samples(), "sampled_at"))
        .groupBy(*BROADCAST_KEY, window_start("sampled_at", slot_width).alias("slot"))
        .agg(F.max("viewer").alias("audience"))
        .join(
            filter_registered_channels(sources.broadcasts(), sources),
            list(BROADCAST_KEY),
        )
    )
    per_channel = combine(per_broadcast, [*CHANNEL_KEY, "slot"], {"audience": F.sum})
    live_slots = fan_out_join(per_channel, sources.accounts(), CHANNEL_KEY)
    filled_slots = run.recent(sources.ticks(), "logged_at").select(
        "creator_id",
        window_start("logged_at", slot_width).alias("slot"),
        F.lit(True).alias("filled"),
    )
    slots = combine(
        union_all([live_slots, filled_slots]),
        ["creator_id", "slot"],
        {"audience": F.sum, "filled": F.max},
    )
    unfilled_audience = F.when(F.isnull("filled"), F.col("audience")).otherwise(0)
    return (
        slots.filter("audience IS NOT NULL")
        .groupBy(
            (F.weekday("slot") + 1).alias("weekday"),
            F.hour("slot").alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("live_slots"),
            F.count("filled").alias("filled_slots"),
            F.sum(unfilled_audience).alias("unfilled_audience"),
        )
    )


def measure_simulcasts(run: ProfileRun) -> DataFrame:
    """Compute per-platform and overlapping live hours for creators on both platforms."""
    intervals = get_recent_broadcast_spans(run).select(
        *CHANNEL_KEY,
        F.col("first_at").alias("started_at"),
        (F.col("last_at") + timedelta(seconds=SAMPLE_SECONDS)).alias("ended_at"),
        F.lit(1).alias("events"),
    )
    creators = run.sources.table("creator_info").dropna()
    accounts = run.sources.replacing(creator_info=creators).accounts()
    per_platform = materialize(
        merge_intervals(intervals, CHANNEL_KEY).join(accounts, list(CHANNEL_KEY))
    )
    any_platform = merge_intervals(per_platform, ["creator_id"]).withColumn(
        "platform", F.lit("any")
    )

    def sum_airtime(platform: str) -> Column:
        duration = F.when(
            F.col("platform") == platform, F.col("ended_at") - F.col("started_at")
        )
        return F.sum(duration.otherwise(timedelta(0)))

    durations = {
        "twitch_hours": sum_airtime("twitch"),
        "afreeca_hours": sum_airtime("afreeca"),
        "both_hours": sum_airtime("twitch")
        + sum_airtime("afreeca")
        - sum_airtime("any"),
    }
    return (
        union_all([creators.select("creator_id"), per_platform, any_platform])
        .groupBy("creator_id")
        .agg(
            *(
                (to_seconds(duration) / 3600).alias(name)
                for name, duration in durations.items()
            )
        )
    )


def delivered_impressions(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report each creator's daily banner impressions and off-air ticks.

    A tick's audience comes from the channel's latest sample with a valid viewer count, if it is at
    most ten minutes old. The tick counts on each platform where the creator has a channel.
    """
    return count_deliveries(open_run(spark, data_dir, as_of))


def impression_estimate_error(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report how closely each profile's expected impressions match its delivered impressions.

    Both metrics are per broadcast. A ``ratio`` below 1 means that the profile overestimates
    impressions.
    """
    return compare_with_estimates(open_run(spark, data_dir, as_of))


def broadcast_ad_coverage(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report ad exposure by broadcast.

    Returns one row per creator and recent broadcast, with the ticks and clicks between its first
    and last sample. Where broadcasts overlap, an event counts for each.
    """
    return compute_banner_coverage(open_run(spark, data_dir, as_of))


def ad_inventory_heatmap(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report when creators are on air without a banner, by weekday and hour.

    Time is bucketed into ten-minute slots. A creator's slot is live if one of their channels has a
    sample with a valid viewer count in it, and filled if it also has a tick.
    """
    return summarize_unsold_inventory(open_run(spark, data_dir, as_of))


def simulcast_hours(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report hours live on both platforms at once, when a tick counts towards two profiles.

    Returns one row per creator with a channel on both platforms. Overlapping broadcasts on the same
    channel are merged to avoid double counting.
    """
    return measure_simulcasts(open_run(spark, data_dir, as_of))
