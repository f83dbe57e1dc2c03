"""Creator retention and follower growth reports."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bannercast.functions.clock import DAY, WEEK, week_start
from bannercast.functions.windows import partition_by
from bannercast.plans.engagement import get_latest_valid_followers
from bannercast.plans.targets import count_ticks
from bannercast.rules import CHANNEL_KEY, DEFAULT_AS_OF
from bannercast.sources.tables import Sources


def compute_cohort_retention(ticks: DataFrame) -> DataFrame:
    """Compute weekly creator retention, with cohorts defined by the week of the first banner."""
    first_week = F.min("week").over(partition_by("creator_id"))
    weeks_since = (F.datediff("week", "cohort_week") / WEEK.days).cast("int")
    # Every member is active in the cohort's first week, so the max active count is the cohort size.
    cohort_size = F.max("active_creators").over(partition_by("cohort_week"))
    return (
        count_ticks(ticks.withColumn("week", week_start("logged_at")), by=["week"])
        .withColumn("cohort_week", first_week)
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(F.count("*").alias("active_creators"), F.sum("ticks").alias("ticks"))
        .withColumn("cohort_size", cohort_size)
        .select("cohort_week", "weeks_since", "cohort_size", "active_creators", "ticks")
        .withColumn("retention", F.col("active_creators") / F.col("cohort_size"))
    )


def forward_fill_followers(
    responses: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Forward-fill each channel's latest valid follower count by day and add its weekly gain."""
    daily_counts = get_latest_valid_followers(
        responses.withColumn("day", F.to_date("fetched_at")), by=["day"]
    )
    window = partition_by(*CHANNEL_KEY)
    day_before_next_count = F.date_sub(F.lead("day").over(window.orderBy("day")), 1)
    prev_week_followers = F.lag("followers", WEEK.days).over(
        window.orderBy("report_date")
    )
    return (
        daily_counts.withColumns(
            {
                "valid_from": F.greatest("day", F.lit(start_date - WEEK)),
                "valid_to": F.least(day_before_next_count, F.lit(end_date)),
            }
        )
        .filter("valid_from <= valid_to")
        .withColumn("report_date", F.explode(F.sequence("valid_from", "valid_to")))
        .select(
            *CHANNEL_KEY,
            "report_date",
            "followers",
            F.datediff("report_date", "day").alias("age_days"),
            F.try_subtract("followers", prev_week_followers).alias("weekly_gain"),
        )
        .filter(F.col("report_date") >= start_date)
    )


def creator_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many creators keep showing banners in the weeks after their first one.

    Returns one row per cohort and week with at least one tick. Weeks start on Monday, and a creator
    who returns after inactive weeks counts as active again.
    """
    return compute_cohort_retention(Sources.parquet(spark, data_dir).ticks())


def follower_growth(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, days: int = 32
) -> DataFrame:
    """Resample sparse follower responses into a daily series over the ``days`` up to ``as_of``.

    Failed responses are ignored. ``age_days`` is the number of days since the count was fetched.
    """
    responses = Sources.parquet(spark, data_dir).responses()
    return forward_fill_followers(
        responses, as_of.date() - DAY * (days - 1), as_of.date()
    )
