"""Clustering of channels by the hours at which they broadcast."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bannercast.functions.labels import HOURS_PER_DAYPART
from bannercast.plans.run import open_run
from bannercast.plans.samples import sum_by_channel, filter_timestamped
from bannercast.rules import CHANNEL_KEY, DEFAULT_AS_OF, SAMPLES_PER_HOUR
from bannercast.storage.scratch import leaves_only_result, materialize

HOURS = range(24)


def compute_hourly_shares(samples: DataFrame, broadcasts: DataFrame) -> DataFrame:
    """Compute ``shares``, the distribution of each channel's samples by hour of day.

    Channels with less than an hour of airtime are excluded.
    """
    samples_with_hour = filter_timestamped(samples).withColumn(
        "hour", F.hour("sampled_at")
    )
    shares = ", ".join(
        f"sum(if(hour = {hour}, samples, 0)) / sum(samples)" for hour in HOURS
    )
    return (
        sum_by_channel(samples_with_hour, broadcasts, ["hour"])
        .groupBy(*CHANNEL_KEY)
        .agg(F.expr(f"array({shares}) AS shares"), F.sum("samples").alias("samples"))
        .filter(F.col("samples") >= SAMPLES_PER_HOUR)
    )


@leaves_only_result
def cluster_schedules(channels: DataFrame, min_gain: float = 0.001) -> DataFrame:
    """Run k-means on ``shares``, returning ``cluster_no`` and squared ``distance`` to the centroid.

    Clusters are initialized from each channel's busiest daypart, so the result is never worse than
    the fixed dayparts and needs no random seed. MLlib's k-means does not support custom
    initialization. Iteration stops when the relative decrease in inertia (total squared distance)
    is less than ``min_gain``.
    """
    channels = materialize(channels)
    daypart_costs = {
        cluster_no: -sum(
            F.col("shares")[hour]
            for hour in range(start_hour, start_hour + HOURS_PER_DAYPART)
        )
        for cluster_no, start_hour in enumerate(HOURS[::HOURS_PER_DAYPART])
    }
    assignment = _argmin(daypart_costs)
    previous_inertia = float("inf")
    while True:
        clustered = channels.withColumn("cluster_no", assignment)
        centroids, inertia = _compute_centroids(clustered)
        distances = {
            cluster_no: _squared_distance_to(centroid)
            for cluster_no, centroid in centroids.items()
        }
        if inertia <= 0 or inertia >= previous_inertia * (1 - min_gain):
            break
        assignment = _argmin(distances)
        previous_inertia = inertia
    distance_cases = (
        F.when(F.col("cluster_no") == cluster_no, value)
        for cluster_no, value in distances.items()
    )
    distance = F.coalesce(*distance_cases, F.lit(0.0))
    return clustered.select(
        *CHANNEL_KEY, "samples", "cluster_no", distance.alias("distance")
    )


def _compute_centroids(clustered: DataFrame) -> tuple[dict[int, list[float]], float]:
    """Return the centroid of each cluster and the inertia (total squared distance to them)."""
    hourly_means = ", ".join(f"avg(shares[{hour}])" for hour in HOURS)
    cluster_stats = clustered.groupBy("cluster_no").agg(
        F.expr(f"array({hourly_means}) AS centre"),
        F.expr("count(*) AS channels"),
        F.expr(
            "sum(aggregate(shares, 0D, (sum, share) -> sum + share * share)) AS squares"
        ),
    )
    rows = cluster_stats.collect()
    inertia = sum(
        row.squares - row.channels * sum(mean**2 for mean in row.centre) for row in rows
    )
    return {row.cluster_no: row.centre for row in sorted(rows)}, inertia


def _squared_distance_to(centroid: Sequence[float]) -> Column:
    coordinates = ", ".join(f"{mean!r}D" for mean in centroid)
    differences = (
        f"zip_with(shares, array({coordinates}), (share, mean) -> share - mean)"
    )
    return F.expr(f"aggregate({differences}, 0D, (sum, gap) -> sum + gap * gap)")


def _argmin(costs: Mapping[int, Column]) -> Column:
    """Return the key with the lowest cost, breaking ties by the smallest key."""
    candidates = (
        F.struct(cost.alias("cost"), F.lit(key).alias("number"))
        for key, cost in costs.items()
    )
    return F.array_min(F.array(*candidates))["number"]


def schedule_clusters(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Cluster channels into up to four schedules, as an alternative to the fixed dayparts."""
    run = open_run(spark, data_dir, as_of)
    return cluster_schedules(compute_hourly_shares(run.samples, run.broadcasts))
