"""Category leaderboard, segment and transition reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bannercast.functions.windows import partition_by
from bannercast.operators.ranking import top_per_group
from bannercast.operators.sequences import (
    collapse_runs,
    deduplicate_by_time,
    find_value_changes,
)
from bannercast.plans.run import ProfileRun, open_run
from bannercast.plans.samples import (
    filter_valid_viewer_counts,
    sum_by_channel,
    filter_timestamped,
)
from bannercast.rules import BROADCAST_KEY, CATEGORY_KEY, CHANNEL_KEY, DEFAULT_AS_OF
from bannercast.sources.tables import Sources


def rank_channels(run: ProfileRun, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` channels per listed category by viewer hours in the lookback."""
    sources = run.sources
    samples = filter_valid_viewer_counts(run.samples)
    channel_totals = sum_by_channel(
        samples, run.broadcasts, ["game_id"], watched=F.col("viewer")
    )
    category_totals = channel_totals.groupBy(*CATEGORY_KEY).agg(
        F.sum("watched").alias("total")
    )
    signed_up = (
        sources.accounts().groupBy(*CHANNEL_KEY).agg(F.lit(True).alias("signed_up"))
    )
    return (
        top_per_group(
            channel_totals, CATEGORY_KEY, [F.desc("watched"), "streamer_id"], top_n
        )
        .join(category_totals, list(CATEGORY_KEY))
        .join(sources.category_labels(), list(CATEGORY_KEY))
        .join(signed_up, list(CHANNEL_KEY), "left")
        .select(
            *CATEGORY_KEY,
            "place",
            "streamer_id",
            "label",
            (F.col("watched") / run.rules.samples_per_hour).alias("viewer_hours"),
            F.try_divide("watched", "total").alias("share"),
            F.isnotnull("signed_up").alias("signed_up"),
        )
    )


def build_category_timeline(samples: DataFrame) -> DataFrame:
    """Deduplicate samples by broadcast and time, preferring most viewers, then lowest game id."""
    valid_samples = filter_valid_viewer_counts(filter_timestamped(samples)).filter(
        "game_id IS NOT NULL"
    )
    return deduplicate_by_time(
        valid_samples, BROADCAST_KEY, "sampled_at", [F.desc("viewer"), "game_id"]
    )


def segment_by_category(samples: DataFrame) -> DataFrame:
    """Split each broadcast into contiguous single-category segments, numbered in time order."""
    sample_intervals = build_category_timeline(samples).selectExpr(
        "*", "sampled_at AS first_at", "sampled_at AS last_at", "1 AS samples"
    )
    measures = {"first_at": F.min, "last_at": F.max, "samples": F.sum, "viewer": F.sum}
    return collapse_runs(
        sample_intervals, BROADCAST_KEY, "sampled_at", "game_id", measures
    ).selectExpr(
        *BROADCAST_KEY,
        "CAST(run_no AS INT) AS segment_no",
        "game_id",
        "first_at",
        "last_at",
        "samples",
        "viewer / samples AS mean_viewer",
    )


def count_switches(samples: DataFrame) -> DataFrame:
    """Count ``switches`` per category pair, with the ratio of viewers after to viewers before."""
    timeline = build_category_timeline(samples)
    return (
        find_value_changes(timeline, BROADCAST_KEY, "sampled_at", "game_id", ["viewer"])
        .withColumnsRenamed(
            {"previous_game_id": "from_game_id", "game_id": "to_game_id"}
        )
        .groupBy("platform", "from_game_id", "to_game_id")
        .agg(
            F.count("*").alias("switches"),
            F.try_divide(F.sum("viewer"), F.sum("previous_viewer")).alias(
                "viewer_ratio"
            ),
        )
    )


def with_transition_probability(switches: DataFrame) -> DataFrame:
    """Add each transition's share of all switches from its source category."""
    total_outgoing = F.sum("switches").over(partition_by("platform", "from_game_id"))
    return switches.withColumn("probability", F.col("switches") / total_outgoing)


def category_leaderboard(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report the ten most watched channels per category, flagging those not yet signed up.

    Channels are ranked by the viewer hours of their recent broadcasts, with ties broken by id.
    """
    return rank_channels(open_run(spark, data_dir, as_of))


def category_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each broadcast's single-category segments and their mean viewer counts.

    A sampling gap does not end a segment. Samples without a category, timestamp or viewer count
    are skipped.
    """
    return segment_by_category(Sources.parquet(spark, data_dir).samples())


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often broadcasts switch between categories and how viewer counts change.

    ``probability`` is a transition's share of all switches from its source category. A
    ``viewer_ratio`` below 1 means that the audience dropped.
    """
    switches = count_switches(Sources.parquet(spark, data_dir).samples())
    return with_transition_probability(switches).select(
        "platform",
        "from_game_id",
        "to_game_id",
        "switches",
        "probability",
        "viewer_ratio",
    )
