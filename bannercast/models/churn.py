"""Churn model: the probability that an advertising creator stops showing banners."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bannercast.functions.clock import DAY, WEEK, to_seconds, moment
from bannercast.operators.combine import union_all
from bannercast.sources.tables import Sources
from bannercast.storage.files import Folder
from bannercast.storage.scratch import materialize, new_shared_path

# A creator is active if they had a tick in the previous ACTIVE_DAYS, and churned if they have
# none in the following CHURN_INACTIVITY_DAYS.
ACTIVE_DAYS = 28
CHURN_INACTIVITY_DAYS = 14

_FEATURES = ("silent_days", "active_days", "recent_days", "daily_clicks")


def build_churn_features(sources: Sources, snapshot_dates: Sequence[date]) -> DataFrame:
    """Build features and the ``churned`` label per creator and snapshot date (``on``).

    Only creators who are active at the start of the snapshot date are included.
    """
    events = union_all([sources.ticks(), sources.clicks()])
    event_time = F.coalesce("logged_at", "clicked_at")
    first, last = (
        datetime.combine(day, time())
        for day in (min(snapshot_dates), max(snapshot_dates))
    )
    daily_activity = (
        events.filter(event_time >= moment(first - DAY * ACTIVE_DAYS))
        .filter(event_time < moment(last + DAY * CHURN_INACTIVITY_DAYS))
        .groupBy("creator_id", F.to_date(event_time).alias("day"))
        .agg(
            F.max("logged_at").alias("last_tick"), F.count("clicked_at").alias("clicks")
        )
    )
    day_offset = F.datediff("day", "on")
    past_tick = F.when(day_offset < 0, F.col("last_tick"))
    inactive_seconds = to_seconds(F.col("on").cast("timestamp_ntz") - F.max(past_tick))
    past_clicks = F.sum(F.when(day_offset < 0, F.col("clicks")))
    return (
        daily_activity.withColumn("on", F.explode(F.lit(list(snapshot_dates))))
        .filter(day_offset.between(-ACTIVE_DAYS, CHURN_INACTIVITY_DAYS - 1))
        .groupBy("creator_id", "on")
        .agg(
            (inactive_seconds / DAY.total_seconds()).alias("silent_days"),
            F.count(past_tick).alias("active_days"),
            F.count(F.when(day_offset >= -WEEK.days, past_tick)).alias("recent_days"),
            F.try_divide(past_clicks, F.count(past_tick)).alias("daily_clicks"),
            (F.count("last_tick") == F.count(past_tick)).alias("churned"),
        )
        .filter("active_days > 0")
        .join(sources.table("creator_info"), "creator_id", "left_semi")
    )


def select_training_days(sources: Sources, on: date) -> list[date]:
    """Return the latest date whose label is known by ``on``, plus earlier complete weekly dates.

    A date is complete if the log has ticks in every week of its feature and label windows.
    """
    latest_date = on - DAY * CHURN_INACTIVITY_DAYS
    ticks = sources.ticks().filter(
        F.col("logged_at") < moment(datetime.combine(on, time()))
    )
    week_offset = F.floor(F.datediff("logged_at", F.lit(latest_date)) / WEEK.days)
    logged_weeks = {week for (week,) in ticks.select(week_offset).distinct().collect()}
    offsets = range(-ACTIVE_DAYS // WEEK.days, CHURN_INACTIVITY_DAYS // WEEK.days)
    complete_weeks = {
        week
        for week in logged_weeks
        if all(week + offset in logged_weeks for offset in offsets)
    }
    return [latest_date + WEEK * week for week in sorted(complete_weeks | {0})]


def train_churn_model(training_df: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on labelled creators.

    Two synthetic rows, an inactive churned creator and an active retained one, act as a prior.
    They keep the fit defined when the training data is empty or has only one class.
    """
    prior = training_df.sparkSession.range(1).selectExpr(
        f"""stack(2, {ACTIVE_DAYS}D, 1L, 0L, 0D, true, 0D, {ACTIVE_DAYS}L, {WEEK.days}L, 0D, false)
        AS ({", ".join(_FEATURES)}, churned)"""
    )
    labelled = union_all([training_df, prior]).withColumn(
        "label", F.col("churned").cast("double")
    )
    return LogisticRegression(regParam=0.001, maxIter=50).fit(_with_features(labelled))


def score_churn(model: LogisticRegressionModel, creators: DataFrame) -> DataFrame:
    """Add each creator's churn ``probability``."""
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return model.transform(_with_features(creators)).select(
        *creators.columns, probability
    )


def _with_features(creators: DataFrame) -> DataFrame:
    return creators.withColumn(
        "features", array_to_vector(F.array(*map(F.log1p, _FEATURES)))
    )


def creator_churn_scores(
    spark: SparkSession,
    data_dir: str,
    on: date = date(2024, 1, 18),
    output_dir: str | None = None,
) -> DataFrame:
    """Train on all periods that ended by ``on``, save a new model version, and score creators.

    The ``churned`` label comes from later logs, so it is only final two weeks after ``on``.
    """
    sources = Sources.parquet(spark, data_dir)
    features = materialize(
        build_churn_features(sources, [*select_training_days(sources, on), on])
    )
    model_dir = f"{output_dir or new_shared_path(spark, 'models')}/churn_model"
    latest_version = max(map(int, Folder(spark, model_dir).names()), default=0)
    path = f"{model_dir}/{latest_version + 1}"
    train_churn_model(features.filter(F.col("on") < on)).save(path)
    scores = score_churn(
        LogisticRegressionModel.load(path), features.filter(F.col("on") == on)
    )
    return scores.select("creator_id", "churned", "probability")
