"""Profile metrics as additive aggregates that are updated incrementally, per broadcast.

Each broadcast stores its sample aggregates. When they change, or the broadcast falls behind the
cutoff, its old contribution to the channel totals is retracted and the new one added. A channel's
state is therefore one row per category and hour plus a few more, regardless of its number of
broadcasts. A creator's state is one row per day.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bannercast.functions.numeric import rounded_hours
from bannercast.functions.windows import rows_before_current, partition_by
from bannercast.operators.combine import Measures, combine, union_all
from bannercast.plans.audience import round_audience_metrics, summarize_broadcasts
from bannercast.plans.engagement import average_daily_clicks
from bannercast.plans.facts import SAMPLE_AGG_KEY, SAMPLE_AGG_MEASURES
from bannercast.plans.profiles import assemble_offers, aggregate_channel_metrics
from bannercast.plans.targets import select_targets
from bannercast.rules import BROADCAST_KEY, CHANNEL_KEY, Rules

# Once its metadata arrives (``is_known``), a broadcast has one extra row with a null category.
BROADCAST_SCHEMA = """platform string, stream_id string, game_id string, sample_hour int,
    samples bigint, viewer_samples bigint, viewer_sum bigint, peakview int,
    is_known boolean, streamer_id string, started_at timestamp_ntz"""
_BROADCAST_METADATA = ("is_known", "streamer_id", "started_at")

# Sum means as decimals so that retracting one leaves no floating-point error.
_DECIMAL_TYPE = "decimal(38,18)"
# A summary belongs either to a channel or to a creator.
OWNER_KEY = (*CHANNEL_KEY, "creator_id")
SUMMARY_SCHEMA = f"""platform string, streamer_id string, creator_id string,
    game_id string, sample_hour int, samples bigint,
    broadcasts bigint, broadcast_samples bigint, means bigint, mean_sum {_DECIMAL_TYPE},
    started_at timestamp_ntz, peakview int,
    response struct<fetched_at: timestamp_ntz, followers: bigint>,
    day date, ticks bigint, clicks bigint"""
_COUNTS = (
    "samples",
    "broadcasts",
    "broadcast_samples",
    "means",
    "mean_sum",
    "ticks",
    "clicks",
)
_MEASURES: Measures = dict.fromkeys(_COUNTS, F.sum) | {
    "peakview": F.max,
    "response": F.max,
}


def merge_broadcasts(rows: DataFrame, cutoff: Column) -> DataFrame:
    """Merge sample aggregates, buffering those without metadata and evicting ineligible ones."""
    # Repartition once so the aggregation, the window and the state packing share one shuffle.
    partitioned_df = rows.repartition(*BROADCAST_KEY)
    merged_df = combine(
        partitioned_df,
        SAMPLE_AGG_KEY,
        {**SAMPLE_AGG_MEASURES, **dict.fromkeys(_BROADCAST_METADATA, F.max)},
    )
    enriched_df = merged_df.withColumns(
        {
            name: F.max(name).over(partition_by(*BROADCAST_KEY))
            for name in _BROADCAST_METADATA
        }
    )
    return enriched_df.filter(
        F.isnull("game_id") | F.isnull("is_known") | may_be_in_window(cutoff)
    )


def may_be_in_window(cutoff: Column) -> Column:
    """Check if a broadcast may still be eligible, by date: at month end the cutoff moves back hours."""
    return F.isnotnull("streamer_id") & (F.to_date("started_at") >= F.to_date(cutoff))


def compute_channel_deltas(
    sample_aggs_df: DataFrame, cutoff: Column, sign: int
) -> DataFrame:
    """Return the broadcasts' contributions to channel summaries, or retractions if ``sign`` is -1."""
    eligible_df = sample_aggs_df.dropna(subset=["game_id", "streamer_id"]).filter(
        F.col("started_at") > cutoff
    )
    signed_samples = (sign * F.sum("samples")).alias("samples")
    dimensions = ["game_id", "sample_hour"]
    by_dimension = eligible_df.groupingSets(
        [[*CHANNEL_KEY, name] for name in dimensions], *CHANNEL_KEY, *dimensions
    )
    broadcasts_df = summarize_broadcasts(eligible_df, by=["started_at"])
    totals_df = broadcasts_df.selectExpr(
        *CHANNEL_KEY,
        f"{sign} AS broadcasts",
        f"{sign} * samples AS broadcast_samples",
        f"if(mean_viewer IS NULL, 0, {sign}) AS means",
        f"CAST({sign} * mean_viewer AS {_DECIMAL_TYPE}) AS mean_sum",
    )
    delta_dfs = [
        by_dimension.agg(signed_samples).dropna("all", subset=dimensions),
        totals_df,
    ]
    # Peaks never decrease, so they need no retraction. They expire when the cutoff passes them.
    peak_dfs = (
        [broadcasts_df.select(*CHANNEL_KEY, "started_at", "peakview")]
        if sign > 0
        else []
    )
    return union_all(delta_dfs + peak_dfs)


def merge_summaries(rows: DataFrame, cutoff: Column) -> DataFrame:
    """Aggregate summary rows and drop those that net to zero.

    A peak is kept only if no later broadcast matches or exceeds it. Peaks are pruned within each
    hour first, to keep the window partition of a busy channel small.
    """
    started_at = F.col("started_at")
    peak = F.col("peakview")
    is_recent_peak = peak.isNotNull() & (started_at > cutoff)
    is_empty = F.greatest(*(F.abs(F.zeroifnull(name)) for name in _COUNTS)) == 0
    merged_df = combine(
        rows, [*OWNER_KEY, "game_id", "sample_hour", "started_at", "day"], _MEASURES
    )
    merged_df = merged_df.filter(~is_empty | F.isnotnull("response") | is_recent_peak)
    for window in (
        partition_by(*OWNER_KEY, F.to_date(started_at), F.hour(started_at)),
        partition_by(*OWNER_KEY),
    ):
        max_later_peak = F.max(peak).over(
            rows_before_current(window.orderBy(started_at.desc()))
        )
        merged_df = merged_df.withColumn("later", max_later_peak).filter(
            "(peakview <= later) IS NOT TRUE"
        )
    return merged_df.drop("later")


def build_profiles(
    summaries_df: DataFrame, accounts_df: DataFrame, labels_df: DataFrame, rules: Rules
) -> DataFrame:
    """Build profiles for the given accounts from their channel and creator summaries."""
    total_samples = F.sum("broadcast_samples")
    mean_viewers = F.try_divide(F.sum("mean_sum").cast("double"), F.sum("means"))
    metrics = [
        rounded_hours(total_samples, rules.samples_per_hour).alias("broadcast_hours"),
        *round_audience_metrics(
            mean_viewers, F.try_divide(total_samples, F.sum("broadcasts")), rules
        ),
        F.zeroifnull(F.max("response")["followers"]).alias("followers"),
    ]
    channel_summaries_df = summaries_df.filter("creator_id IS NULL")
    activity_df = summaries_df.filter("creator_id IS NOT NULL")
    return assemble_offers(
        select_targets(
            combine(activity_df, ["creator_id"], {"ticks": F.sum}), accounts_df, rules
        ),
        aggregate_channel_metrics(channel_summaries_df, labels_df, metrics, rules),
        average_daily_clicks(activity_df.filter("clicks > 0")),
        rules,
    )
