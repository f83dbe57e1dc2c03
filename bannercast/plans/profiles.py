"""Assemble advertising profiles from targets, sample aggregates, clicks and followers.

The scheduled refresh, backfills, snapshot replays and the streaming job differ only in where those
inputs come from.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bannercast.functions.pricing import expected_cost, expected_impressions
from bannercast.operators.combine import merge_aggregates
from bannercast.plans.audience import audience_aggregates
from bannercast.plans.content import content_aggregates, rank_categories
from bannercast.plans.facts import SAMPLE_AGG_MEASURES
from bannercast.plans.schedule import schedule_aggregates, weigh_hours
from bannercast.plans.targets import broadcast_hours, measure_exposure
from bannercast.rules import CHANNEL_KEY, DEFAULT_RULES, Rules

# The columns of a published profile table, in order.
PROFILE_TYPES = {
    "followers": "bigint",
    "ctr": "bigint",
    "airtime": "int",
    "viewer": "int",
    "impression": "bigint",
    "cost": "bigint",
    "content": "string",
    "open_hour": "string",
    "time_graph_data": "string",
    "contents_graph_data": "string",
    "peakview": "int",
    "rip": "double",
    "creator_id": "string",
}
PROFILE_COLUMNS = tuple(PROFILE_TYPES)
PROFILE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in PROFILE_TYPES.items())

_BREAKDOWN_COLUMNS = ("stream_id", "game_id", "sample_hour")


def summarize_channels(
    sample_aggs: DataFrame,
    labels: DataFrame,
    rules: Rules = DEFAULT_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute all sample-based channel metrics in one pass; unavailable metrics are null.

    Grouping sets aggregate each channel by broadcast, by category and by hour at once, and each
    metric is computed from its own grouping set. The windows are also partitioned by ``stream_id``,
    which co-locates a channel's few category and hour rows but keeps its broadcasts distributed.
    """
    group_cols = [*by, *CHANNEL_KEY]
    grouped = sample_aggs.groupingSets(
        [[*group_cols, name] for name in _BREAKDOWN_COLUMNS],
        *group_cols,
        *_BREAKDOWN_COLUMNS,
    )
    metrics = [F.count("stream_id").alias("broadcasts"), broadcast_hours(rules)]
    subtotals = grouped.agg(*merge_aggregates(SAMPLE_AGG_MEASURES))
    metrics = metrics + audience_aggregates(rules)
    return aggregate_channel_metrics(
        subtotals, labels, metrics, rules, by, apart=["stream_id"]
    )


def aggregate_channel_metrics(
    subtotals: DataFrame,
    labels: DataFrame,
    metrics: Sequence[Column],
    rules: Rules = DEFAULT_RULES,
    by: Sequence[str] = (),
    apart: Sequence[str] = (),
) -> DataFrame:
    """Compute each channel's ``metrics``, plus charts of its ``samples`` by category and by hour.

    ``apart`` lists extra window partition columns that are not part of the final grouping.
    """
    return (
        subtotals.transform(rank_categories, labels, rules, [*by, *apart])
        .transform(weigh_hours, [*by, *apart])
        .groupBy(*by, *CHANNEL_KEY)
        .agg(*metrics, *content_aggregates(rules), *schedule_aggregates(rules))
    )


def assemble_offers(
    targets: DataFrame,
    channels: DataFrame,
    click_averages: DataFrame,
    rules: Rules = DEFAULT_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build one priced offer per target with complete metrics, including its channel's columns."""
    complete_channels = channels.dropna(
        subset=["viewer", "airtime", "content", "open_hour"]
    )
    airtime = F.col("airtime")
    viewer = F.col("viewer")
    rip = F.col("rip")
    targets_with_clicks = targets.join(click_averages, [*by, "creator_id"])
    return measure_exposure(
        targets_with_clicks, complete_channels, rules, by
    ).withColumns(
        {
            "impression": expected_impressions(airtime, viewer, rip, rules),
            "cost": expected_cost(viewer, rip, rules),
        }
    )
