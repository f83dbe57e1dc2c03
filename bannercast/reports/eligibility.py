"""Profile eligibility reports: exclusion reasons and what-if analyses."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bannercast.operators.combine import union_all
from bannercast.operators.skew import splittable_join
from bannercast.plans.run import ProfileRun, open_run
from bannercast.plans.targets import exposure_ratio
from bannercast.rules import CHANNEL_KEY, DEFAULT_AS_OF, PROFILE_KEY

PRICE_METRICS = ("ctr", "rip", "impression", "cost")


def explain_exclusions(run: ProfileRun) -> DataFrame:
    """Return the first rule that each creator's channel fails as ``reason``, or 'published'."""
    exclusion_rules = {
        "few_ticks": F.isnull("ad_hours"),
        "no_samples": F.isnull("broadcast_hours"),
        "low_exposure": exposure_ratio() <= run.rules.min_exposure,
        "no_clicks": F.isnull("ctr"),
        "short_broadcasts": F.isnull("airtime"),
        "no_viewers": F.isnull("viewer"),
        "no_category": F.isnull("contents_graph_data"),
        "unnamed_category": F.isnull("content"),
        "no_hours": F.isnull("time_graph_data"),
    }
    reason = F.coalesce(
        *(F.when(cond, name) for name, cond in exclusion_rules.items()),
        F.lit("published"),
    )
    return (
        run.sources.accounts()
        .join(run.shared_targets.drop("streamer_id"), list(PROFILE_KEY), "left")
        .join(run.click_averages, "creator_id", "left")
        .transform(splittable_join, run.channels, CHANNEL_KEY, "left")
        .select(*PROFILE_KEY, "streamer_id", reason.alias("reason"))
    )


def compare_with_deduplicated(run: ProfileRun) -> DataFrame:
    """Return profiles whose price metrics change when the logs are deduplicated.

    The ``clean_*`` columns hold the metrics after deduplication.
    """
    sources = run.sources
    logs = [
        "campaign_log",
        "click_tracking",
        *(platform.samples.table for platform in sources.platforms),
    ]
    deduped_sources = sources.replacing(
        **{log: sources.table(log).distinct() for log in logs}
    )
    renames = {name: f"clean_{name}" for name in PRICE_METRICS}
    baseline, deduped = (
        scenario.offers.select(*PROFILE_KEY, *PRICE_METRICS)
        for scenario in (run, replace(run, sources=deduped_sources))
    )
    unchanged = " AND ".join(
        f"{name} <=> {clean_name}" for name, clean_name in renames.items()
    )
    return baseline.join(
        deduped.withColumnsRenamed(renames), list(PROFILE_KEY), "full"
    ).filter(f"NOT ({unchanged})")


def sweep_exposure_gate(
    run: ProfileRun, threshold_pcts: Sequence[int] = range(0, 100, 10)
) -> DataFrame:
    """Aggregate profiles, impressions and cost per platform and exposure threshold.

    All results come from a single run at the lowest threshold.
    """
    base_run = replace(
        run, rules=replace(run.rules, min_exposure=min(threshold_pcts) / 100)
    )
    offers = base_run.offers
    platforms = [platform.name for platform in run.sources.platforms]
    # Add a row of null metrics per platform so that platforms with no offers stay in the report.
    placeholders = offers.sparkSession.range(1).select(
        F.explode(F.lit(platforms)).alias("platform")
    )
    is_eligible = exposure_ratio() > F.col("min_percent") / 100
    return (
        union_all([offers, placeholders])
        .withColumn("min_percent", F.explode(F.lit(list(threshold_pcts))))
        .groupBy("platform", "min_percent")
        .agg(
            F.count_if(is_eligible).alias("profiles"),
            F.zeroifnull(F.sum(F.when(is_eligible, F.col("impression")))).alias(
                "impression_sum"
            ),
            F.zeroifnull(F.sum(F.when(is_eligible, F.col("cost")))).alias("cost_sum"),
        )
    )


def profile_exclusion_reasons(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report the profile exclusion reason for every registered channel.

    ``reason`` is the first rule that the channel fails, or 'published' if it passes them all.
    """
    return explain_exclusions(open_run(spark, data_dir, as_of))


def repeated_rows_impact(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report the profiles and prices affected by duplicate log rows.

    Lists the profiles that deduplicating the logs would add, remove or change, with their metrics
    before and after.
    """
    return compare_with_deduplicated(open_run(spark, data_dir, as_of))


def exposure_threshold_sweep(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report each platform's inventory at exposure thresholds from 0% to 90%."""
    return sweep_exposure_gate(open_run(spark, data_dir, as_of))
