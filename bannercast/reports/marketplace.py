"""Advertiser-facing reports on creator profiles: rankings, combined offers, rates and budgets."""

from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bannercast.operators.ranking import is_median_row, running_totals
from bannercast.plans.run import open_run
from bannercast.rules import DEFAULT_AS_OF, DEFAULT_RULES, PROFILE_KEY, Rules
from bannercast.sources.platforms import PLATFORMS
from bannercast.storage.scratch import materialize

RANKED_METRICS = ("viewer", "followers", "ctr", "cost")
_CONTENT_CHART_SCHEMA = "data array<struct<gameName: string, percent: double>>"


def shortlist_profiles(
    profiles: DataFrame, budget_share: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Select profiles by lowest cost per click, up to ``budget_share`` of each platform's cost."""
    priced = materialize(
        profiles.filter("cost > 0").selectExpr(
            *PROFILE_KEY, "cost", "ctr", "cost / ctr AS cost_per_click"
        )
    )
    measures = {"place": F.lit(1), "cost": F.col("cost")}
    running_cost = F.col("running_cost")
    total_cost = F.col("total_cost")
    return (
        running_totals(priced, ["platform"], ["cost_per_click", "creator_id"], measures)
        .filter(
            running_cost * budget_share.denominator
            <= total_cost * budget_share.numerator
        )
        .withColumnRenamed("running_place", "place")
        .select(*PROFILE_KEY, "place", "cost", "ctr", "cost_per_click", "running_cost")
    )


def allocate_budget(
    profiles: DataFrame, budget_share: float = 0.5, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Allocate a share of total capacity in proportion to clicks, capped at each row's capacity.

    Rows reach their cap in order of capacity per click. For each row, assuming that all preceding
    rows are capped gives a candidate rate per click for the remaining budget. Every candidate is a
    lower bound and one is exact, so taking the maximum avoids an iterative search.
    """
    if not 0 < budget_share <= 1:
        raise ValueError("budget_share must be above 0 and at most 1")
    ctr, capacity = F.col("ctr"), F.col("capacity")
    inventory = materialize(
        profiles.filter("impression > 0").select(
            *PROFILE_KEY,
            ctr,
            (F.col("impression") * rules.unit_price).alias("capacity"),
        )
    )
    totals = running_totals(
        inventory,
        [],
        [capacity / ctr, *PROFILE_KEY],
        {"ctr": ctr, "capacity": capacity},
    )
    budget_left = F.col("total_capacity") * budget_share - (
        F.col("running_capacity") - capacity
    )
    clicks_left = F.col("total_ctr") - (F.col("running_ctr") - ctr)
    rate = totals.agg(F.max(budget_left / clicks_left)).scalar()
    return inventory.withColumn("spend", F.least(capacity, rate * ctr))


def rank_profiles(profiles: DataFrame) -> DataFrame:
    """Compute each profile's platform percentiles and the median cost of its same-content peers.

    All five distributions are histograms of distinct values, with running totals computed together.
    """
    distribution_key = ["platform", "figure", "content"]
    entries = [f"'{metric}', '', CAST({metric} AS BIGINT)" for metric in RANKED_METRICS]
    entries.append("'peer_cost', content, cost")
    unpivoted = materialize(
        profiles.selectExpr(
            *PROFILE_KEY,
            f"stack({len(entries)}, {', '.join(entries)}) AS (figure, content, value)",
        )
    )
    count = F.col("count")
    running_count = F.col("running_count")
    total = F.col("total_count")
    histograms = running_totals(
        unpivoted.groupBy(*distribution_key, "value").count(),
        distribution_key,
        ["value"],
        {"count": count},
    )
    peers = (
        histograms.filter(
            (F.col("figure") == "peer_cost")
            & is_median_row(count, running_count, total)
        )
        .groupBy("platform", "content")
        .agg(F.max(total).alias("peers"), F.avg("value").alias("peer_median_cost"))
    )
    percentiles = (
        F.max(F.when(F.col("figure") == metric, running_count / total)).alias(
            f"{metric}_pct"
        )
        for metric in RANKED_METRICS
    )
    return (
        unpivoted.join(histograms, [*distribution_key, "value"])
        .groupBy(*PROFILE_KEY)
        .agg(*percentiles, F.max("content").alias("content"))
        .join(peers, ["platform", "content"])
        .drop("content")
    )


def combine_platforms(profiles: DataFrame) -> DataFrame:
    """Aggregate to one offer per creator, summing reach and cost and counting shared clicks once.

    Labels come from the platform with the most viewers. Ties are broken by ``PLATFORMS`` order.
    """
    names = [platform.name for platform in PLATFORMS]
    platform = F.col("platform")
    viewer = F.col("viewer")
    precedence = F.struct("viewer", -F.array_position(F.lit(names), platform))
    labels = F.struct(platform.alias("main_platform"), "content", "open_hour")
    combined = profiles.groupBy("creator_id").agg(
        *(
            F.max(F.when(platform == name, viewer)).alias(f"{name}_viewer")
            for name in names
        ),
        *(
            F.sum(metric).alias(metric)
            for metric in ("followers", "impression", "cost")
        ),
        F.max("ctr").alias("ctr"),
        F.max_by(labels, precedence).alias("main"),
    )
    return combined.select("*", "main.*").drop("main")


def allocate_to_categories(profiles: DataFrame) -> DataFrame:
    """Allocate each profile's impressions and cost to the named categories in its content chart."""
    chart, percent = F.col("chart"), F.col("percent")
    return (
        profiles.withColumn(
            "chart", F.from_json("contents_graph_data", _CONTENT_CHART_SCHEMA)["data"]
        )
        .select("*", F.inline(F.slice(chart, 1, F.size(chart) - 1)))
        .filter("gameName IS NOT NULL")
        .groupBy(*PROFILE_KEY, "content", F.col("gameName").alias("label"))
        .agg(
            F.sum(percent * F.col("impression")).alias("impressions"),
            F.sum(percent * F.col("cost")).alias("hourly_cost"),
        )
        .groupBy("platform", "label")
        .agg(
            F.count("*").alias("creators"),
            F.count_if(F.col("content") == F.col("label")).alias("main_creators"),
            F.sum("impressions").alias("impressions"),
            F.sum("hourly_cost").alias("hourly_cost"),
        )
    )


def budget_shortlist(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the most cost-effective creators within 20% of each platform's total hourly cost.

    Creators are selected by ascending cost per click until the next one would exceed the budget.
    """
    return shortlist_profiles(open_run(spark, data_dir, as_of).offers)


def budget_allocation(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Allocate a budget of half the total capacity in proportion to clicks.

    Each profile is capped at its ``capacity``, the price of one typical broadcast. Any excess is
    redistributed to the other profiles.
    """
    return allocate_budget(open_run(spark, data_dir, as_of).offers)


def profile_percentiles(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each creator's percentile ranks within the platform and their peers' median cost.

    A percentile is the fraction of profiles with an equal or lower value. Peers have the same
    ``content``.
    """
    return rank_profiles(open_run(spark, data_dir, as_of).profiles)


def cross_platform_profiles(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Combine each creator's platform profiles into a single offer."""
    return combine_platforms(open_run(spark, data_dir, as_of).profiles)


def category_rate_card(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the expected impressions and hourly cost for each category label.

    Each profile is allocated by the shares in its content chart, excluding the "other" bucket and
    unnamed entries.
    """
    return allocate_to_categories(open_run(spark, data_dir, as_of).offers)
