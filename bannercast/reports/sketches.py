"""Approximate reports based on mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bannercast.functions.clock import week_start
from bannercast.operators.ranking import top_per_group
from bannercast.plans.samples import (
    filter_listed_categories,
    filter_valid_viewer_counts,
    filter_timestamped,
)
from bannercast.rules import BROADCAST_KEY, CATEGORY_KEY
from bannercast.sources.tables import Sources
from bannercast.storage.scratch import new_shared_path
from bannercast.storage.table import VersionedTable

# 2**14 registers or hashes give distinct counts a standard error of about 0.8%.
_SKETCH_BITS = 14


def _channel_hash() -> Column:
    """Hash the channel id, because sketches ignore the empty string, which is a valid id."""
    return F.xxhash64("streamer_id")


def _with_channel(df: DataFrame, sources: Sources) -> DataFrame:
    return df.join(
        sources.broadcasts().filter("streamer_id IS NOT NULL"), list(BROADCAST_KEY)
    )


def estimate_quantiles(
    samples: DataFrame,
    percents: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate viewer percentiles (``p50`` etc.) per category, with exact sample count and peak."""
    fractions = [percent / 100 for percent in percents]
    return (
        filter_valid_viewer_counts(samples)
        .filter("game_id IS NOT NULL")
        .groupBy(*CATEGORY_KEY)
        .agg(
            F.count("*").alias("samples"),
            F.percentile_approx("viewer", fractions, round(1 / rank_error)).alias(
                "quantiles"
            ),
            F.max("viewer").alias("peakview"),
        )
        .select(
            *CATEGORY_KEY,
            "samples",
            *(
                F.col("quantiles")[i].alias(f"p{percent}")
                for i, percent in enumerate(percents)
            ),
            "peakview",
        )
    )


def sketch_daily_channels(sources: Sources) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of active channels for each platform and day."""
    broadcast_days = filter_timestamped(sources.samples()).select(
        *BROADCAST_KEY, F.to_date("sampled_at").alias("sample_date")
    )
    return (
        _with_channel(broadcast_days.distinct(), sources)
        .groupBy("platform", "sample_date")
        .agg(F.hll_sketch_agg(_channel_hash(), _SKETCH_BITS).alias("sketch"))
    )


def estimate_active_channels(
    daily_sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct channels over trailing windows ending on each day that has a sketch."""
    age = F.col("age")
    estimates = (
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < days, F.col("sketch")))
        ).alias(f"channels_{days}d")
        for days in window_days
    )
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy("platform", F.date_add("sample_date", age).alias("sample_date"))
        .agg(*estimates, F.min(age).alias("age"))
        .filter(age == 0)
        .drop("age")
    )


def find_heavy_hitter_creators(
    clicks: DataFrame, min_share: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Find creators with at least ``min_share`` of weekly clicks, using frequent-items sketches.

    Counts are accurate to within ``error`` times the weekly total, so creators just below
    ``min_share`` may also be returned.
    """
    threshold = min_share - error
    # A sketch that tracks n items has a count error below 3.5 / n of the total row count.
    top_k = F.expr(
        f"approx_top_k(creator_id, {int(2 / threshold)}, {int(3.5 / error)})"
    )
    return (
        clicks.groupBy(week_start("clicked_at").alias("week_start"))
        .agg(top_k.alias("top"), F.count("*").alias("week_clicks"))
        .selectExpr(
            "week_start", "inline(top) AS (creator_id, estimated_clicks)", "week_clicks"
        )
        .filter(F.col("estimated_clicks") >= F.col("week_clicks") * threshold)
    )


def estimate_overlap(sources: Sources, top_n: int = 30) -> DataFrame:
    """Estimate channel union and intersection sizes for each pair of a platform's top categories.

    Pairing only the theta sketches of the ``top_n`` categories avoids a channel-level self-join.
    """
    sample_counts = filter_listed_categories(
        sources.samples().groupBy(*BROADCAST_KEY, "game_id").count(), sources
    )
    sketches = (
        _with_channel(sample_counts, sources)
        .groupBy(*CATEGORY_KEY)
        .agg(
            F.sum("count").alias("samples"),
            F.theta_sketch_agg(_channel_hash(), _SKETCH_BITS).alias("sketch"),
        )
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("a.sketch", "b.sketch", _SKETCH_BITS)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("a.sketch", "b.sketch")
    )
    following_categories = F.slice("chosen", F.col("at") + 2, top_n)
    return (
        top_per_group(sketches, ["platform"], [F.desc("samples"), "game_id"], top_n)
        .groupBy("platform")
        .agg(
            F.sort_array(F.collect_list(F.struct("game_id", "sketch"))).alias("chosen")
        )
        .select("*", F.posexplode("chosen").alias("at", "a"))
        .select("platform", "a", F.explode(following_categories).alias("b"))
        .select(
            "platform",
            F.col("a.game_id").alias("game_id_a"),
            F.col("b.game_id").alias("game_id_b"),
            union_size.alias("either_channels"),
            F.least(intersection_size, union_size).alias("both_channels"),
        )
    )


def approx_viewer_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper viewer percentiles per category, for price benchmarking.

    Each estimate is an observed value within 0.1% of the target rank.
    """
    return estimate_quantiles(Sources.parquet(spark, data_dir).samples())


def approx_active_channels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate 1-day, 7-day and 28-day active channels.

    A channel is active on any day on which it has a sample. The standard error is under 1%.
    """
    path = f"{output_dir or new_shared_path(spark, 'sketches')}/daily_channels"
    table = VersionedTable(
        spark, path, "platform string, sample_date date, sketch binary"
    )
    table.replace(sketch_daily_channels(Sources.parquet(spark, data_dir)))
    return estimate_active_channels(table.read())


def approx_heavy_click_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return creators who account for approximately 1% or more of a week's clicks."""
    return find_heavy_hitter_creators(Sources.parquet(spark, data_dir).clicks())


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the combined and shared channel counts for each pair of top categories."""
    return estimate_overlap(Sources.parquet(spark, data_dir))
