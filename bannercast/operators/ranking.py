"""Running totals, medians and top-N rankings for groups that may be too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bannercast.functions.windows import (
    rows_before_current,
    partition_by,
    rows_through_current,
)
from bannercast.storage.scratch import materialize


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based rank in ``place``.

    Spark applies the limit in each task before the shuffle, so a hot key shuffles few rows.
    """
    rank = F.row_number().over(partition_by(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= limit)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add ``running_<name>``, including the current row, and ``total_<name>`` for each amount.

    Rows are range-partitioned about evenly, regardless of group size. Each partition is summed
    independently and offset by the totals of the preceding partitions. Keys must not be null.
    """
    # Range boundaries are sampled, so materialize the rows to keep both reads consistent.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_key = [*keys, "_range"]
    group_window = partition_by(*keys)
    preceding_window = rows_before_current(group_window.orderBy("_range"))
    offsets = (
        partitioned.groupBy(*range_key)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *range_key,
            *(
                F.zeroifnull(F.sum(name).over(preceding_window)).alias(f"_{name}")
                for name in amounts
            ),
            *(
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in amounts
            ),
        )
    )
    running_window = rows_through_current(
        partition_by("_range", *keys).orderBy(*order_by)
    )
    return partitioned.join(offsets, range_key).select(
        *df.columns,
        *(
            (F.col(f"_{name}") + F.sum(amount).over(running_window)).alias(
                f"running_{name}"
            )
            for name, amount in amounts.items()
        ),
        *(f"total_{name}" for name in amounts),
    )


def is_median_row(count: Column, running_count: Column, total_count: Column) -> Column:
    """Flag the rows of a sorted histogram that hold a middle value. Their mean is the exact median."""
    return (2 * running_count >= total_count) & (
        2 * (running_count - count) <= total_count
    )


def with_median(
    histogram: DataFrame, keys: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add each group's exact median of ``value``, weighting each row by its ``count``.

    Each group is sorted in a single task, so this suits low-cardinality values, however often they
    occur. For high-cardinality values, apply ``is_median_row`` to ``running_totals``.
    """
    group_window = partition_by(*keys)
    running_window = rows_through_current(group_window.orderBy(value))
    count = F.col("count")
    is_median = is_median_row(
        count, F.sum(count).over(running_window), F.sum(count).over(group_window)
    )
    return (
        histogram.withColumn("_middle", F.when(is_median, value))
        .withColumn(name, F.avg("_middle").over(group_window))
        .drop("_middle")
    )
