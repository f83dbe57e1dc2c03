"""Operators on time-ordered rows, grouped by key.

A plain window would sort all rows of a key in one task. To handle skew, these operators partition
each key into time blocks, then merge the results using one or two rows per block. Each task sorts
either a few hours of a key's rows or its block summaries, and the full data is shuffled only once.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bannercast.functions.clock import window_start
from bannercast.functions.windows import partition_by
from bannercast.operators.combine import Measures, combine
from bannercast.storage.scratch import materialize

# Merging costs a few rows per block, so a block must hold dozens of samples for a typical key.
# A heavily skewed key is still split into 180 blocks per month.
BLOCK_DURATION = timedelta(hours=4)


def deduplicate_by_time(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order_by: Sequence[str | Column],
    apart: Sequence[str] = (),
    block_duration: timedelta = BLOCK_DURATION,
) -> DataFrame:
    """Deduplicate on ``keys``, ``time_col`` and ``apart``, keeping the first row by ``order_by``.

    Nulls in ``keys`` and ``apart`` compare equal. The result is partitioned and sorted by block and
    retains ``_block``, so downstream steps on the same blocks avoid a shuffle.
    """
    block_window = partition_by("_block", *keys).orderBy(time_col, *apart, *order_by)
    is_duplicate = F.col(time_col) == F.lag(time_col).over(block_window)
    for name in apart:
        is_duplicate &= F.col(name).eqNullSafe(F.lag(name).over(block_window))
    flagged_df = _in_blocks(df, time_col, block_duration).withColumn(
        "_repeats", is_duplicate
    )
    return flagged_df.filter("_repeats IS NOT TRUE").drop("_repeats")


def _in_blocks(df: DataFrame, time_col: str, block_duration: timedelta) -> DataFrame:
    return (
        df
        if "_block" in df.columns
        else df.withColumn("_block", window_start(time_col, block_duration))
    )


def find_value_changes(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    lag_cols: Sequence[str] = (),
    block_duration: timedelta = BLOCK_DURATION,
) -> DataFrame:
    """Return rows whose ``value_col`` differs from the previous row for the same key.

    The previous row's ``value_col`` and ``lag_cols`` are added as ``previous_<name>``. Timestamps
    must be unique within a key, and values must not be null.
    """
    previous_names = {name: f"previous_{name}" for name in (value_col, *lag_cols)}
    is_block_start = F.isnull(previous_names[value_col])
    has_changed = F.col(value_col) != F.col(previous_names[value_col])
    is_boundary = is_block_start | F.isnull("_next")
    block_window = partition_by("_block", *keys).orderBy(time_col)
    # The first and last rows of a key's blocks share a partition; interior changes stay partitioned by block.
    boundary_window = partition_by("_inside", *keys).orderBy(time_col)
    within_block_lags = {
        previous_name: F.lag(name).over(block_window)
        for name, previous_name in previous_names.items()
    }
    cross_block_lags = {
        previous_name: F.when(
            is_block_start, F.lag(name).over(boundary_window)
        ).otherwise(F.col(previous_name))
        for name, previous_name in previous_names.items()
    }
    return (
        _in_blocks(df, time_col, block_duration)
        .withColumns(
            {**within_block_lags, "_next": F.lead(time_col).over(block_window)}
        )
        .filter(is_boundary | has_changed)
        .withColumn("_inside", F.when(~is_boundary, F.col("_block")))
        .withColumns(cross_block_lags)
        .filter(has_changed)
        .drop("_block", "_next", "_inside")
    )


def summarize_gaps(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_threshold: timedelta,
    block_duration: timedelta = BLOCK_DURATION,
) -> DataFrame:
    """Summarize the gaps between each key's timestamps, which must be unique and non-null.

    Returns ``distinct_times``, ``first_at``, ``last_at``, ``longest_gap`` (an interval) and
    ``long_gaps``, the number of gaps exceeding ``gap_threshold``.
    """

    def merge_intervals(
        intervals_df: DataFrame, group_cols: Sequence[str]
    ) -> DataFrame:
        group_window = partition_by(*group_cols).orderBy("first_at")
        gap = F.col("first_at") - F.lag("last_at").over(group_window)
        return (
            intervals_df.withColumn("_gap", gap)
            .groupBy(*group_cols)
            .agg(
                F.sum("distinct_times").alias("distinct_times"),
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.max(F.greatest("longest_gap", "_gap")).alias("longest_gap"),
                (F.sum("long_gaps") + F.count_if(F.col("_gap") > gap_threshold)).alias(
                    "long_gaps"
                ),
            )
        )

    point_intervals_df = df.select(
        *keys,
        window_start(time_col, block_duration).alias("_block"),
        F.lit(1).alias("distinct_times"),
        F.col(time_col).alias("first_at"),
        F.col(time_col).alias("last_at"),
        F.lit(None).cast("interval day to second").alias("longest_gap"),
        F.lit(0).alias("long_gaps"),
    )
    return merge_intervals(merge_intervals(point_intervals_df, ["_block", *keys]), keys)


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    measures: Measures,
    block_duration: timedelta = BLOCK_DURATION,
) -> DataFrame:
    """Aggregate consecutive rows with the same ``value_col`` into runs, numbered from 1 as ``run_no``.

    Timestamps must be unique within a key, and values must not be null.
    """
    block_keys = ["_block", *keys]
    block_window = partition_by(*block_keys).orderBy(time_col)
    has_changed = F.col(value_col) != F.lag(value_col).over(block_window)
    numbered_df = (
        _in_blocks(df, time_col, block_duration)
        .withColumn("_changed", has_changed)
        .withColumn("_piece", F.count_if("_changed").over(block_window))
    )
    partial_runs_df = materialize(
        combine(numbered_df, [*block_keys, "_piece", value_col], measures)
    )

    key_window = partition_by(*keys).orderBy("_block")
    continues_previous_run = F.col("_opening").eqNullSafe(
        F.lag("_closing").over(key_window)
    )
    run_offsets_df = (
        partial_runs_df.groupBy(*block_keys)
        .agg(
            F.max("_piece").alias("_changes"),
            F.min_by(value_col, "_piece").alias("_opening"),
            F.max_by(value_col, "_piece").alias("_closing"),
        )
        .withColumn(
            "_new_runs", F.col("_changes") + (~continues_previous_run).cast("int")
        )
        .select(
            *block_keys,
            (F.sum("_new_runs").over(key_window) - F.col("_changes")).alias("_first"),
        )
    )
    run_no = (F.col("_first") + F.col("_piece")).alias("run_no")
    return combine(
        partial_runs_df.join(run_offsets_df, block_keys),
        [*keys, run_no, value_col],
        measures,
    )
