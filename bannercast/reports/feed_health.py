"""Data quality reports for feed issues that silently affect profiles."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bannercast.functions.clock import WEEK, to_seconds, moment, window_start
from bannercast.functions.json_text import is_json
from bannercast.functions.windows import partition_by
from bannercast.operators.combine import combine
from bannercast.operators.sequences import summarize_gaps
from bannercast.operators.skew import repartition_for_parsing
from bannercast.plans.engagement import (
    get_counts_for_requests,
    get_latest_requests,
    extract_follower_counts,
)
from bannercast.plans.run import ProfileRun, open_run
from bannercast.plans.samples import compute_broadcast_spans, filter_timestamped
from bannercast.rules import (
    BROADCAST_KEY,
    CATEGORY_KEY,
    CHANNEL_KEY,
    DEFAULT_AS_OF,
    SAMPLES_PER_HOUR,
    SAMPLE_SECONDS,
)
from bannercast.sources.tables import Sources


def find_unlisted_categories(sources: Sources) -> DataFrame:
    """Find sampled category ids missing from the category table, with their usage counts."""
    return (
        sources.samples()
        .filter("game_id IS NOT NULL")
        .groupBy(*CATEGORY_KEY, "stream_id")
        .agg(
            F.count("*").alias("samples"),
            F.min("sampled_at").alias("first_seen"),
            F.max("sampled_at").alias("last_seen"),
        )
        .join(sources.categories(), list(CATEGORY_KEY), "left_anti")
        .join(sources.broadcasts(), list(BROADCAST_KEY), "left")
        .groupBy(*CATEGORY_KEY)
        .agg(
            F.sum("samples").alias("samples"),
            F.count("stream_id").alias("broadcasts"),
            F.count_distinct("streamer_id").alias("channels"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def find_outages(
    samples: DataFrame, max_gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Find platform-wide sampling gaps longer than ``max_gap`` that at least one broadcast spans.

    Such a gap cannot fit inside a slot of width ``max_gap``, so only each slot's first and last
    timestamps are needed. This bounds the rows per day in the window, regardless of data volume.
    """
    slot_key = ["platform", "slot"]
    slots = (
        filter_timestamped(samples)
        .groupBy("platform", window_start("sampled_at", max_gap).alias("slot"))
        .agg(
            F.min("sampled_at").alias("first_at"), F.max("sampled_at").alias("last_at")
        )
    )
    live_count_deltas = (
        compute_broadcast_spans(samples)
        .selectExpr("platform", "stack(2, first_at, 1, last_at, -1) AS (time, change)")
        .groupBy("platform", window_start("time", max_gap).alias("slot"))
        .agg(F.sum("change").alias("change"))
    )
    window = partition_by("platform").orderBy("slot")
    gap = F.col("gap_end") - F.col("gap_start")
    return (
        slots.join(live_count_deltas, slot_key, "left")
        .select(
            "platform",
            F.col("last_at").alias("gap_start"),
            F.lead("first_at").over(window).alias("gap_end"),
            F.sum("change").over(window).alias("broadcasts"),
        )
        .filter((gap > max_gap) & (F.col("broadcasts") > 0))
        .withColumn("gap_seconds", to_seconds(gap))
        .select("platform", "gap_start", "gap_end", "gap_seconds", "broadcasts")
    )


def audit_airtime(
    samples: DataFrame, gap_threshold: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Compare each broadcast's row-count airtime with its elapsed time, and summarize its gaps."""
    sample_counts = (
        samples.filter("stream_id IS NOT NULL").groupBy(*BROADCAST_KEY).count()
    )
    sample_times = (
        filter_timestamped(samples).select(*BROADCAST_KEY, "sampled_at").distinct()
    )
    gaps = summarize_gaps(sample_times, BROADCAST_KEY, "sampled_at", gap_threshold)
    elapsed_seconds = to_seconds(F.col("last_at") - F.col("first_at")) + SAMPLE_SECONDS
    return sample_counts.join(gaps, list(BROADCAST_KEY), "left").select(
        *BROADCAST_KEY,
        F.col("count").alias("samples"),
        F.zeroifnull("distinct_times").alias("distinct_times"),
        (F.col("count") / SAMPLES_PER_HOUR).alias("counted_hours"),
        (elapsed_seconds / 3600).alias("clock_hours"),
        to_seconds(F.col("longest_gap")).alias("longest_gap"),
        F.zeroifnull("long_gaps").alias("long_gaps"),
    )


def count_fetch_outcomes(responses: DataFrame) -> DataFrame:
    """Count follower responses per platform, day and outcome: ok, no_body, not_json or no_count."""
    body = F.col("body")
    outcome = (
        F.when(body.isNull() | (body == ""), "no_body")
        .when(F.col("followers").isNotNull(), "ok")
        .when(is_json(body), "no_count")
        .otherwise("not_json")
    )
    daily_total = F.sum("responses").over(partition_by("platform", "fetch_date"))
    return (
        extract_follower_counts(repartition_for_parsing(responses))
        .withColumns({"fetch_date": F.to_date("fetched_at"), "outcome": outcome})
        .groupBy("platform", "fetch_date", "outcome")
        .agg(
            F.count("*").alias("responses"),
            F.count_distinct("streamer_id").alias("channels"),
        )
        .withColumn("share", F.col("responses") / daily_total)
    )


def list_refetches(run: ProfileRun, max_age: timedelta = WEEK) -> DataFrame:
    """List channels with a profile whose latest follower fetch is missing, failed or stale.

    ``impression`` is summed over the channel's profiles, so that a rate-limited fetcher can
    prioritize the channels with the most impressions.
    """
    responses = run.sources.responses()
    fetched_at = F.col("fetched_at")
    follower_counts = get_counts_for_requests(get_latest_requests(responses), responses)
    reason = (
        F.when(fetched_at.isNull(), "never_asked")
        .when(F.isnull("followers"), "failed")
        .when(fetched_at < moment(run.as_of - max_age), "stale")
    )
    latest_counts = combine(
        follower_counts, CHANNEL_KEY, {"fetched_at": F.max, "followers": F.max}
    )
    return (
        combine(run.offers, CHANNEL_KEY, {"impression": F.sum})
        .join(latest_counts, list(CHANNEL_KEY), "left")
        .select(*CHANNEL_KEY, reason.alias("reason"), fetched_at, "impression")
        .filter("reason IS NOT NULL")
    )


def unlisted_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing categories, which reduce a creator's airtime or exclude their profile.

    Returns one row per platform and category id, with all-time counts of the samples, broadcasts
    and channels that used it.
    """
    return find_unlisted_categories(Sources.parquet(spark, data_dir))


def sampling_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps of over ten minutes in a platform's samples while broadcasts were live.

    ``broadcasts`` counts those with samples on both sides of the gap; each of them lost airtime.
    """
    return find_outages(Sources.parquet(spark, data_dir).samples())


def airtime_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the airtime that profiles derive from row counts against wall-clock time.

    Returns one row per broadcast. ``clock_hours`` runs from its first sample to one sampling
    interval after its last, and ``long_gaps`` counts sampling gaps of over five minutes.
    """
    return audit_airtime(Sources.parquet(spark, data_dir).samples())


def follower_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily follower fetch outcomes; profiles show every failure as zero followers."""
    return count_fetch_outcomes(Sources.parquet(spark, data_dir).responses())


def follower_refetch_list(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List channels whose follower counts should be refetched before profiles are published."""
    return list_refetches(open_run(spark, data_dir, as_of))
