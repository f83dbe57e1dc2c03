"""Sessionization and merging of time intervals.

An interval is a row with key columns, ``started_at``, ``ended_at`` and a count of ``events``.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bannercast.functions.clock import DAY, MICROSECOND, window_start
from bannercast.functions.windows import rows_before_current, partition_by
from bannercast.operators.combine import Measures, combine

_INTERVAL_MEASURES: Measures = {"started_at": F.min, "ended_at": F.max, "events": F.sum}


def bucket_events(
    events: DataFrame, keys: Sequence[str], time_col: str, max_gap: timedelta
) -> DataFrame:
    """Aggregate events to one interval per time bucket, sized so no gap in it exceeds ``max_gap``."""
    return (
        events.groupBy(
            *keys, window_start(time_col, max_gap + MICROSECOND).alias("_slot")
        )
        .agg(
            F.min(time_col).alias("started_at"),
            F.max(time_col).alias("ended_at"),
            F.count("*").alias("events"),
        )
        .drop("_slot")
    )


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap: timedelta = timedelta(0)
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` apart.

    Intervals are first merged per key and day. Only results near a day boundary, at most two per
    day, go through a second pass, so a hot key is never sorted in a single task.
    """
    start = F.col("started_at")
    end = F.col("ended_at")
    daily = intervals.withColumn(
        "_day",
        F.explode(
            F.sequence(F.unix_date(F.to_date(start)), F.unix_date(F.to_date(end)))
        ),
    )
    day_start = F.date_from_unix_date("_day").cast("timestamp_ntz")
    counted_once = daily.withColumn(
        "events", F.when(start >= day_start, F.col("events"))
    )
    merged = _merge_sorted(counted_once, ["_day", *keys], max_gap)
    near_boundary = (start - max_gap < day_start) | (end + max_gap >= day_start + DAY)
    merged_across_days = _merge_sorted(merged.filter(near_boundary), keys, max_gap)
    return merged.filter(~near_boundary).drop("_day").unionByName(merged_across_days)


def sessionize(
    events: DataFrame, keys: Sequence[str], time_col: str, max_gap: timedelta
) -> DataFrame:
    """Group each key's events into session intervals, splitting at gaps longer than ``max_gap``."""
    return merge_intervals(
        bucket_events(events, keys, time_col, max_gap), keys, max_gap
    )


def _merge_sorted(
    intervals: DataFrame, group_keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    window = partition_by(*group_keys).orderBy("started_at")
    max_prior_end = F.max("ended_at").over(rows_before_current(window))
    numbered = intervals.withColumn(
        "_opens", F.col("started_at") > max_prior_end + max_gap
    ).withColumn("_number", F.count_if("_opens").over(window))
    return combine(numbered, [*group_keys, "_number"], _INTERVAL_MEASURES).drop(
        "_number"
    )
