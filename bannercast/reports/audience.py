"""Audience size and distribution reports."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bannercast.functions.clock import window_start
from bannercast.functions.labels import daypart_label
from bannercast.functions.windows import partition_by
from bannercast.operators.combine import combine
from bannercast.operators.ranking import top_per_group, with_median
from bannercast.operators.skew import splittable_join
from bannercast.plans.facts import (
    SAMPLE_AGG_MEASURES,
    filter_categorized_samples,
    aggregate_samples,
    join_to_broadcasts,
)
from bannercast.plans.run import ProfileRun, open_run
from bannercast.plans.samples import (
    compute_broadcast_means,
    filter_valid_viewer_counts,
    filter_timestamped,
    deduplicate_viewer_readings,
)
from bannercast.rules import (
    BROADCAST_KEY,
    CHANNEL_KEY,
    DEFAULT_AS_OF,
    SAMPLES_PER_HOUR,
    SAMPLE_SECONDS,
)
from bannercast.sources.tables import Sources

CUBE_DIMENSIONS = ("platform", "game_id", "daypart")
CUBE_GRAINS = {
    "platform_category_daypart": ("platform", "game_id", "daypart"),
    "platform_category": ("platform", "game_id"),
    "platform_daypart": ("platform", "daypart"),
    "platform": ("platform",),
    "daypart": ("daypart",),
    "total": (),
}


def build_audience_cube(run: ProfileRun) -> DataFrame:
    """Aggregate target channels' audience by ``CUBE_GRAINS``; '*' marks a rolled-up dimension."""
    samples = filter_valid_viewer_counts(
        filter_timestamped(filter_categorized_samples(run.sifted(run.samples)))
    )
    daypart = daypart_label(F.col("sample_hour")).alias("daypart")
    sample_aggregates = run.counted(
        aggregate_samples(samples, [*BROADCAST_KEY, "game_id", daypart])
    )
    per_channel = combine(
        sample_aggregates, [*CUBE_DIMENSIONS, "streamer_id"], SAMPLE_AGG_MEASURES
    )

    def grouping_id(dims: tuple[str, ...]) -> int:
        return int("".join("0" if name in dims else "1" for name in CUBE_DIMENSIONS), 2)

    grain = F.coalesce(
        *(
            F.when(F.grouping_id() == grouping_id(dims), name)
            for name, dims in CUBE_GRAINS.items()
        )
    )
    return (
        per_channel.withColumn("channel", F.struct(*CHANNEL_KEY))
        .groupingSets(list(CUBE_GRAINS.values()), *CUBE_DIMENSIONS)
        .agg(
            grain.alias("grain"),
            F.sum("samples").alias("samples"),
            F.count_distinct("channel").alias("channels"),
            (F.sum("viewer_sum") / run.rules.samples_per_hour).alias("viewer_hours"),
            F.max("peakview").alias("peakview"),
        )
        .fillna("*", list(CUBE_DIMENSIONS))
        .select(
            "grain", *CUBE_DIMENSIONS, "samples", "channels", "viewer_hours", "peakview"
        )
    )


def find_daily_peaks(samples: DataFrame) -> DataFrame:
    """Return the sampling slot with the most concurrent viewers per platform and day."""
    slot = window_start("sampled_at", timedelta(seconds=SAMPLE_SECONDS)).alias(
        "peak_at"
    )
    slot_totals = (
        combine(
            filter_valid_viewer_counts(filter_timestamped(samples)),
            [*BROADCAST_KEY, slot],
            {"viewer": F.max},
        )
        .groupBy("platform", F.to_date("peak_at").alias("sample_date"), "peak_at")
        .agg(F.sum("viewer").alias("peak_audience"), F.count("*").alias("broadcasts"))
    )
    order_by = [F.desc("peak_audience"), "peak_at"]
    return top_per_group(slot_totals, ["platform", "sample_date"], order_by, 1).drop(
        "place"
    )


def compare_months(run: ProfileRun) -> DataFrame:
    """Compare each channel's mean viewers and airtime in the lookback with the previous period."""
    cutoff = run.rules.cutoff(run.as_of)
    started_at = F.col("started_at")
    broadcasts = run.sources.broadcasts().filter(started_at > run.rules.cutoff(cutoff))
    periods = {"previous": started_at <= cutoff, "current": started_at > cutoff}
    viewer_aggs = (
        F.avg(F.when(in_period, F.col("mean_viewer"))).alias(f"{name}_viewer")
        for name, in_period in periods.items()
    )
    airtime_aggs = (
        (
            F.sum(F.col("samples") * in_period.cast("int")) / run.rules.samples_per_hour
        ).alias(f"{name}_hours")
        for name, in_period in periods.items()
    )
    return (
        compute_broadcast_means(run.sources.samples_for(broadcasts), broadcasts)
        .groupBy(*CHANNEL_KEY)
        .agg(*viewer_aggs, *airtime_aggs)
        .withColumn("growth", F.try_divide("current_viewer", "previous_viewer"))
    )


def compute_audience_ramp(
    samples: DataFrame, broadcasts: DataFrame, step_minutes: int = 10
) -> DataFrame:
    """Compute the mean audience by elapsed time, normalized by each broadcast's peak."""
    elapsed_bucket = F.expr(
        f"(sampled_at - started_at) DIV INTERVAL {step_minutes:d} MINUTES * {step_minutes:d}"
    )
    per_bucket = aggregate_samples(
        join_to_broadcasts(filter_valid_viewer_counts(samples), broadcasts).filter(
            "sampled_at >= started_at"
        ),
        [*BROADCAST_KEY, elapsed_bucket.alias("elapsed_minutes")],
    )
    window = partition_by(*BROADCAST_KEY)
    return (
        per_bucket.withColumns(
            {
                "length": F.sum("samples").over(window),
                "peak": F.max("peakview").over(window),
            }
        )
        .filter((F.col("length") >= SAMPLES_PER_HOUR) & (F.col("peak") > 0))
        .groupBy("platform", "elapsed_minutes")
        .agg(
            F.count("*").alias("broadcasts"),
            F.avg(F.col("viewer_sum") / F.col("samples") / F.col("peak")).alias(
                "mean_level"
            ),
        )
    )


def find_spike_levels(
    histogram: DataFrame, min_excess: int = 50, mad_multiplier: float = 6
) -> DataFrame:
    """Return the high outliers in a per-broadcast histogram of ``viewer`` and ``count``.

    The broadcast must have at least an hour of samples. A value's excess over the median must be
    greater than ``min_excess``, the median itself, and ``mad_multiplier`` times the median absolute
    deviation (MAD). Histogram size scales with a broadcast's audience, not its duration.
    """
    viewer = F.col("viewer")
    median = F.col("median_viewer")
    window = partition_by(*BROADCAST_KEY)
    excess_threshold = F.greatest(median, F.lit(min_excess))
    broadcast_stats = {
        "length": F.sum("count").over(window),
        "peak": F.max(viewer).over(window),
    }
    return (
        histogram.withColumns(broadcast_stats)
        .filter((F.col("length") >= SAMPLES_PER_HOUR) & (F.col("peak") > min_excess))
        .transform(with_median, BROADCAST_KEY, viewer, "median_viewer")
        .filter(F.col("peak") - median > excess_threshold)
        .transform(
            with_median, BROADCAST_KEY, F.abs(viewer - median), "median_deviation"
        )
        .filter(
            viewer - median
            > F.greatest(excess_threshold, F.col("median_deviation") * mad_multiplier)
        )
    )


def find_spikes(
    samples: DataFrame, min_excess: int = 50, mad_multiplier: float = 6
) -> DataFrame:
    """Return the readings whose viewer count ``find_spike_levels`` flags for their broadcast."""
    histogram = (
        deduplicate_viewer_readings(samples).groupBy(*BROADCAST_KEY, "viewer").count()
    )
    spike_levels = find_spike_levels(histogram, min_excess, mad_multiplier)
    # Any count above a spike is also a spike, so the max per timestamp is the deduplicated reading.
    candidates = filter_timestamped(samples).filter(F.col("viewer") > min_excess)
    matches = splittable_join(
        candidates, spike_levels, ["stream_id", "viewer", "platform"]
    )
    measures = dict.fromkeys(["viewer", "median_viewer", "median_deviation"], F.max)
    return combine(matches, [*BROADCAST_KEY, "sampled_at"], measures)


def audience_cube(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report the sellable audience by platform, category and daypart, with subtotals.

    ``grain`` identifies each row's grouping set. Distinct channel counts are exact at every grain.
    """
    return build_audience_cube(open_run(spark, data_dir, as_of))


def daily_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak concurrent viewers per platform and day.

    Each broadcast contributes its maximum count per 200-second slot. Ties go to the earliest slot.
    """
    return find_daily_peaks(Sources.parquet(spark, data_dir).samples())


def audience_month_over_month(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compare each channel's audience and airtime with the previous month.

    A broadcast belongs to the month in which it started. ``growth`` is the ratio of the current
    audience to the previous one.
    """
    return compare_months(open_run(spark, data_dir, as_of))


def audience_ramp_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report audience ramp-up over a broadcast, to show when a banner reaches the most viewers.

    Returns one row per platform and ten-minute bucket of elapsed time. Broadcasts shorter than an
    hour or with no viewers are excluded.
    """
    sources = Sources.parquet(spark, data_dir)
    return compute_audience_ramp(sources.samples(), sources.broadcasts())


def viewer_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report viewer counts far above a broadcast's median, which inflate peaks and prices."""
    return find_spikes(Sources.parquet(spark, data_dir).samples())
