"""Expected daily clicks as a function of ad time and audience size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bannercast.operators.combine import union_all
from bannercast.operators.regression import fit_poisson
from bannercast.plans.samples import (
    filter_valid_viewer_counts,
    sum_by_channel,
    filter_timestamped,
)
from bannercast.rules import CHANNEL_KEY
from bannercast.sources.tables import Sources
from bannercast.storage.scratch import materialize


def aggregate_advertising_days(sources: Sources) -> DataFrame:
    """Aggregate ``ticks``, ``mean_viewer`` and ``clicks`` per creator and day.

    Only days on which the creator was on air with a banner are included.
    """
    samples = filter_valid_viewer_counts(
        filter_timestamped(sources.samples())
    ).withColumn("day", F.to_date("sampled_at"))
    viewer_totals = sum_by_channel(
        samples, sources.broadcasts(), ["day"], watched=F.col("viewer")
    )
    audience = viewer_totals.join(sources.accounts(), list(CHANNEL_KEY))
    activity_date = F.coalesce("day", F.to_date("logged_at"), F.to_date("clicked_at"))
    return (
        union_all([audience, sources.ticks(), sources.clicks()])
        .groupBy("creator_id", activity_date.alias("activity_date"))
        .agg(
            F.count("logged_at").alias("ticks"),
            (F.sum("watched") / F.sum("samples")).alias("mean_viewer"),
            F.count("clicked_at").alias("clicks"),
        )
        .filter("ticks > 0 AND mean_viewer IS NOT NULL")
    )


def fit_expected_clicks(daily_metrics: DataFrame) -> DataFrame:
    """Add ``expected_clicks`` from a single Poisson regression on log ticks and log audience."""
    daily_metrics = materialize(daily_metrics)
    expected_clicks = fit_poisson(
        daily_metrics, "clicks", [F.log("ticks"), F.log1p("mean_viewer")]
    )
    return daily_metrics.withColumn("expected_clicks", expected_clicks)


def daily_click_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and expected daily clicks per creator, for outlier detection."""
    return fit_expected_clicks(
        aggregate_advertising_days(Sources.parquet(spark, data_dir))
    )
