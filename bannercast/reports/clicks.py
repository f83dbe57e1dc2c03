"""Click attribution, burst detection and rolling activity reports."""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bannercast.functions.clock import DAY, moment
from bannercast.operators.combine import union_all
from bannercast.operators.intervals import sessionize
from bannercast.operators.skew import splittable_join
from bannercast.operators.time_joins import as_of_join
from bannercast.plans.engagement import average_daily_clicks
from bannercast.plans.run import ProfileRun, open_run
from bannercast.reports.delivery import MAX_SAMPLE_AGE, filter_on_air_samples
from bannercast.rules import CHANNEL_KEY, DEFAULT_AS_OF, DEFAULT_RULES, Rules
from bannercast.sources.tables import Sources
from bannercast.storage.scratch import materialize


def attribute_clicks(run: ProfileRun) -> DataFrame:
    """Attribute recent clicks to the platform and category their creator had on air, or 'none'.

    Uses the latest sample, breaking ties by highest viewer count, then platform and category id.
    """
    clicks = (
        run.recent(run.sources.clicks(), "clicked_at")
        .groupBy("creator_id", "clicked_at")
        .agg(F.count("*").alias("clicks"))
    )
    channel_clicks = materialize(
        splittable_join(clicks, run.sources.accounts(), ["creator_id"])
    )
    samples = run.sources.samples().filter("game_id IS NOT NULL")
    readings = filter_on_air_samples(samples, run).select(
        *CHANNEL_KEY, "sampled_at", "game_id", "viewer"
    )
    tiebreakers = [F.asc_nulls_first("reading.viewer"), F.desc("reading.game_id")]
    attribution_order = F.struct(
        F.col("clicked_at") - F.col("reading.sampled_at"),
        F.isnull("reading.viewer"),
        -F.col("reading.viewer").cast("long"),
        "platform",
        F.col("reading.game_id").alias("game_id"),
    )
    matched = as_of_join(
        channel_clicks,
        "clicked_at",
        readings,
        "sampled_at",
        CHANNEL_KEY,
        MAX_SAMPLE_AGE,
        tiebreakers,
    )
    # Clicks for creators with no channel never enter the join, so their reading stays null.
    return (
        union_all([matched.filter("reading IS NOT NULL"), clicks])
        .groupBy("creator_id", "clicked_at", "clicks")
        .agg(F.min(F.when(F.isnotnull("reading"), attribution_order)).alias("credit"))
        .groupBy(
            F.coalesce("credit.platform", F.lit("none")).alias("platform"),
            F.coalesce("credit.game_id", F.lit("")).alias("game_id"),
        )
        .agg(
            F.sum("clicks").alias("clicks"),
            F.count_distinct("creator_id").alias("creators"),
        )
    )


def find_bursts(
    clicks: DataFrame, max_gap: timedelta = timedelta(seconds=10), min_clicks: int = 10
) -> DataFrame:
    """Find sessions of at least ``min_clicks``, each with its ``share`` of the creator's clicks."""
    return (
        sessionize(clicks, ["creator_id"], "clicked_at", max_gap)
        .filter(F.col("events") >= min_clicks)
        .join(clicks.groupBy("creator_id").count(), "creator_id")
        .selectExpr(
            "creator_id",
            "started_at",
            "ended_at",
            "events AS clicks",
            "events / count AS share",
        )
    )


def compute_rolling_click_averages(
    clicks: DataFrame, last_as_of: datetime, days: int, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each creator's rolling click average for each of the ``days`` up to ``last_as_of``.

    Every lookback window starts and ends at the time of day of ``last_as_of``, so all windows can
    reuse two pre-aggregated counts per day: clicks up to that boundary and clicks after it.
    """
    as_of_times = [last_as_of - DAY * offset for offset in range(days)]
    clicked_at = F.col("clicked_at")
    as_of = F.col("as_of")
    boundary = F.col("divide")
    time_of_day = last_as_of - datetime.combine(last_as_of, time())
    earliest_cutoff = rules.cutoff(as_of_times[-1])
    partial_day_counts = (
        clicks.filter(
            (clicked_at > earliest_cutoff) & (clicked_at <= moment(last_as_of))
        )
        .withColumn("divide", F.to_date(clicked_at).cast("timestamp_ntz") + time_of_day)
        .groupBy("creator_id", "divide")
        .agg(
            F.count_if(clicked_at <= boundary).alias("early"),
            F.count_if(clicked_at > boundary).alias("late"),
        )
    )
    cutoff = rules.cutoff(as_of)
    early_clicks = F.when(boundary > cutoff, F.col("early")).otherwise(0)
    late_clicks = F.when(boundary < as_of, F.col("late")).otherwise(0)
    daily_clicks = (
        partial_day_counts.withColumn(
            "as_of", F.explode(F.array(*map(moment, as_of_times)))
        )
        .filter(boundary.between(cutoff, as_of))
        .withColumn("clicks", early_clicks + late_clicks)
        .filter("clicks > 0")
    )
    return average_daily_clicks(daily_clicks, by=["as_of"])


def click_attribution(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report the past month's clicks by attributed platform and category.

    Each click is attributed to the latest sample on its creator's channels in the ten minutes up to
    the click, or to the platform 'none' if there is no such sample.
    """
    return attribute_clicks(open_run(spark, data_dir, as_of))


def click_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bursts of ten or more clicks at most ten seconds apart, which inflate click counts."""
    return find_bursts(Sources.parquet(spark, data_dir).clicks())


def rolling_click_activity(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, days: int = 32
) -> DataFrame:
    """Report each creator's trailing-month click average by day.

    Each day's window covers one calendar month ending at the time of day of ``as_of``. Later clicks
    are excluded.
    """
    return compute_rolling_click_averages(
        Sources.parquet(spark, data_dir).clicks(), as_of, days
    )
