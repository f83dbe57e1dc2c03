"""Audience trends and forecasts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bannercast.functions.clock import DAY, HOUR, WEEK, to_seconds, moment
from bannercast.functions.windows import partition_by
from bannercast.operators.combine import combine, union_all
from bannercast.plans.samples import (
    compute_broadcast_means,
    filter_valid_viewer_counts,
    filter_registered_channels,
    filter_timestamped,
)
from bannercast.rules import BROADCAST_KEY, CHANNEL_KEY, SAMPLES_PER_HOUR
from bannercast.sources.tables import Sources
from bannercast.storage.scratch import materialize, new_shared_path
from bannercast.storage.table import VersionedTable

HOURS_PER_WEEK = WEEK // HOUR


def _start_in_weeks() -> Column:
    """Return ``started_at`` in weeks since a fixed epoch, the time axis for all trends.

    The epoch is arbitrary, but saved models depend on it.
    """
    return (
        to_seconds(F.col("started_at") - moment(datetime(2024, 1, 1)))
        / WEEK.total_seconds()
    )


def fit_trends(broadcast_means: DataFrame, min_broadcasts: int = 5) -> DataFrame:
    """Fit a least-squares log audience trend per channel whose broadcasts span at least a week."""
    log_viewers = F.log1p("mean_viewer")
    return (
        broadcast_means.groupBy(*CHANNEL_KEY)
        .agg(
            F.count("*").alias("broadcasts"),
            F.exp(F.regr_slope(log_viewers, _start_in_weeks())).alias("weekly_factor"),
            F.exp(F.avg(log_viewers)).alias("typical_level"),
            (F.max("started_at") - F.min("started_at")).alias("span"),
        )
        .filter((F.col("broadcasts") >= min_broadcasts) & (F.col("span") >= WEEK))
        .drop("span")
    )


class ViewerModel:
    """Additive model of log audience: channel level + damped trend + weekday effect.

    The model is stored as a table with one row per channel, so it scales with the channel count.
    """

    # Ridge penalty on the slope, in squared weeks. With about a month of daily broadcasts, the
    # slope is shrunk by half.
    damping = 50.0

    def __init__(self, spark: SparkSession, path: str):
        schema = "platform string, streamer_id string, level double, centre double, slope double"
        self.channels = VersionedTable(spark, path, schema)

    def train(self, broadcast_means: DataFrame) -> None:
        """Fit to the ``mean_viewer`` of past broadcasts and save the result as a new version."""
        week, observed = F.col("week"), F.col("observed")
        history = materialize(
            broadcast_means.withColumns(
                {"week": _start_in_weeks(), "observed": F.log1p("mean_viewer")}
            )
        )
        slope = F.regr_sxy(observed, week) / (F.regr_sxx(observed, week) + self.damping)
        channel_params = history.groupBy(*CHANNEL_KEY).agg(
            F.avg(observed).alias("level"),
            F.avg(week).alias("centre"),
            slope.alias("slope"),
        )
        weekday_residuals = (
            history.join(channel_params, list(CHANNEL_KEY))
            .groupBy(F.weekday("started_at"))
            .agg(F.avg(observed - self._channel_line()))
        )
        effects = dict(weekday_residuals.collect())
        (global_mean,) = history.agg(F.zeroifnull(F.avg(observed))).first()
        self.channels.replace(
            channel_params,
            overall=global_mean,
            weekdays=[effects.get(day, 0.0) for day in range(WEEK.days)],
        )

    def predict(self, broadcasts: DataFrame) -> DataFrame:
        """Add ``predicted`` using only the channel and start time.

        Unseen channels fall back to the global mean.
        """
        global_params = self.channels.current().notes
        level = F.coalesce(self._channel_line(), F.lit(global_params["overall"]))
        weekday_effect = F.get(
            F.lit(global_params["weekdays"]), F.weekday("started_at")
        )
        predicted = F.greatest(F.expm1(level + weekday_effect), F.lit(0.0))
        return broadcasts.join(self.channels.read(), list(CHANNEL_KEY), "left").select(
            *broadcasts.columns, predicted.alias("predicted")
        )

    @staticmethod
    def _channel_line() -> Column:
        """Evaluate the channel's trend line, clamping extrapolation to 13 weeks either way."""
        weeks = F.greatest(
            F.least(_start_in_weeks() - F.col("centre"), F.lit(13)), F.lit(-13)
        )
        return F.col("level") + F.col("slope") * weeks


def forecast_week(sources: Sources, start: datetime) -> DataFrame:
    """Return hourly ``actual`` and ``predicted`` viewer hours for the week from ``start``.

    Totals are per platform and cover registered channels only. The prediction averages two
    historical medians: hour-of-week, which is specific but noisy, and hour-of-day. Medians are
    robust to a few very large broadcasts. It uses all samples before ``start`` and none after.
    """
    sampled_at = F.col("sampled_at")
    hour = F.col("hour")
    value = F.col("value")
    hour_offset = F.floor(to_seconds(sampled_at - moment(start)) / HOUR.total_seconds())
    broadcast_totals = combine(
        filter_valid_viewer_counts(sources.samples()).filter(
            sampled_at < moment(start + WEEK)
        ),
        [*BROADCAST_KEY, hour_offset.alias("hour")],
        {"viewer": F.sum},
    ).join(
        filter_registered_channels(sources.broadcasts(), sources), list(BROADCAST_KEY)
    )

    # From here on the grain is one row per platform and hour. Missing hours are zero-filled, except
    # before the platform's first sample and in weeks with no samples, when nothing was recorded.
    hourly_totals = materialize(
        combine(broadcast_totals, ["platform", "hour"], {"viewer": F.sum})
    )
    platform_names = F.explode(
        F.lit([platform.name for platform in sources.platforms])
    ).alias("platform")
    forecast_starts = hourly_totals.sparkSession.range(1).select(
        platform_names, F.col("id").alias("hour")
    )
    time_spine = (
        union_all([hourly_totals, forecast_starts])
        .select("platform", (hour - F.pmod(hour, F.lit(HOURS_PER_WEEK))).alias("hour"))
        .distinct()
        .withColumn("hour", F.explode(F.sequence(hour, hour + HOURS_PER_WEEK - 1)))
    )
    series = combine(
        union_all([hourly_totals, time_spine]), ["platform", "hour"], {"viewer": F.sum}
    )
    recording_started = (
        F.count("viewer").over(partition_by("platform").orderBy(hour)) > 0
    )

    def seasonal_median(period: int) -> Column:
        return F.median("past").over(
            partition_by("platform", F.pmod(hour, F.lit(period)))
        )

    hour_of_day_median = F.zeroifnull(seasonal_median(DAY // HOUR))
    return (
        series.withColumn("value", F.zeroifnull("viewer") / SAMPLES_PER_HOUR)
        .withColumn("past", F.when(recording_started & (hour < 0), value))
        .withColumn(
            "predicted",
            (
                F.coalesce(seasonal_median(HOURS_PER_WEEK), hour_of_day_median)
                + hour_of_day_median
            )
            / 2,
        )
        .filter(hour >= 0)
        .select(
            "platform",
            (moment(start) + F.lit(HOUR) * hour).alias("hour_start"),
            value.alias("actual"),
            "predicted",
        )
    )


def audience_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's weekly growth factor, to identify growing and declining creators.

    A channel needs at least five broadcasts with viewer counts, spanning at least a week. A
    ``weekly_factor`` of 1 means a steady audience.
    """
    sources = Sources.parquet(spark, data_dir)
    return fit_trends(compute_broadcast_means(sources.samples(), sources.broadcasts()))


def broadcast_viewer_forecast(
    spark: SparkSession,
    data_dir: str,
    learn_before: datetime = datetime(2024, 1, 22),
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save a viewer model, then use the saved model to predict all later broadcasts.

    Each row has a broadcast's ``actual`` mean audience and the ``predicted`` value that could have
    been used to price it.
    """
    sources = Sources.parquet(spark, data_dir)
    cutoff = moment(learn_before)
    samples = filter_timestamped(sources.samples())
    broadcasts = sources.broadcasts()
    is_training = F.col("started_at") < cutoff
    model = ViewerModel(
        spark, f"{output_dir or new_shared_path(spark, 'models')}/viewer_model"
    )
    training_samples = samples.filter(F.col("sampled_at") < cutoff)
    model.train(
        compute_broadcast_means(training_samples, broadcasts.filter(is_training))
    )
    return model.predict(
        compute_broadcast_means(samples, broadcasts.filter(~is_training))
    ).selectExpr(*BROADCAST_KEY, "streamer_id", "mean_viewer AS actual", "predicted")


def hourly_audience_forecast(
    spark: SparkSession, data_dir: str, learn_before: datetime = datetime(2024, 1, 25)
) -> DataFrame:
    """Forecast the creators' total hourly audience for the next week, for campaign planning."""
    return forecast_week(Sources.parquet(spark, data_dir), learn_before)
