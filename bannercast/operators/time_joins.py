"""As-of and range joins, implemented by sorting the union of both sides instead of pairing rows."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bannercast.functions.clock import MICROSECOND, moment, window_start
from bannercast.functions.windows import (
    rows_before_current,
    partition_by,
    rows_through_current,
)
from bannercast.operators.bloom import might_be_in
from bannercast.operators.combine import union_all
from bannercast.operators.ranking import running_totals
from bannercast.operators.sequences import BLOCK_DURATION
from bannercast.storage.scratch import materialize

# Event count above which a key's block is treated as skewed.
_CROWD = 1000
# Number of slots per tolerance interval when the as-of join splits a skewed block.
_SLOTS_IN_REACH = 10


def assign_overlapping_blocks(
    rows: DataFrame, time: str, block_duration: timedelta, lookback: timedelta
) -> DataFrame:
    """Add each row's ``block`` start, replicating rows within ``lookback`` of the next block into it.

    Each block then contains all rows up to ``lookback`` before any of its own timestamps, and can
    be sorted independently. ``lookback`` must not exceed ``block_duration``.
    """
    start = F.col("block")
    overlaps_next = F.col(time) + lookback >= start + block_duration
    blocks = F.when(overlaps_next, F.array(start, start + block_duration)).otherwise(
        F.array(start)
    )
    return rows.withColumn("block", window_start(time, block_duration)).withColumn(
        "block", F.explode(blocks)
    )


def as_of_join(
    events: DataFrame,
    event_time: str,
    readings: DataFrame,
    reading_time: str,
    keys: Sequence[str],
    tolerance: timedelta,
    tiebreakers: Sequence[Column] = (),
) -> DataFrame:
    """Join each event to its key's latest ``reading``, at most ``tolerance`` before the event.

    ``reading`` is a struct of the non-key columns of ``readings``, or null if there is no match.
    Exact timestamp matches are included. Ties resolve to the last reading in ``tiebreakers`` order,
    whose columns refer to fields of the ``reading`` struct. Keys must not be null.

    Both sides are sorted together within time slots, then the last reading is forward-filled using
    one row per slot. A slot is a multi-hour block or, for skewed blocks, a tenth of the tolerance,
    so even hot keys are spread across tasks. The events are read twice to detect skewed blocks.
    """
    slot_duration = MICROSECOND * max(
        ceil(tolerance / MICROSECOND / _SLOTS_IN_REACH), 1
    )
    block_duration = slot_duration * max(
        BLOCK_DURATION // slot_duration, _SLOTS_IN_REACH
    )
    block_key = ["_block", *keys]
    block_counts = (
        events.withColumn("_block", window_start(event_time, block_duration))
        .groupBy(*block_key)
        .count()
    )
    # A Bloom filter false positive only splits a block more finely than necessary.
    is_skewed = might_be_in(block_counts.filter(F.col("count") > _CROWD), block_key)
    time = F.col("_time")
    latest = F.col("_latest")
    is_event = F.col("_is_event")
    reading_cols = [name for name in readings.columns if name not in keys]
    aliases = {
        name: "_time" if name == reading_time else f"_reading_{name}"
        for name in reading_cols
    }
    reading_struct = F.struct(
        *(F.col(column).alias(name) for name, column in aliases.items())
    )
    tagged_events = events.withColumnRenamed(event_time, "_time").withColumn(
        "_is_event", F.lit(True)
    )
    tagged_readings = readings.withColumnsRenamed(aliases).withColumn(
        "_is_event", F.lit(False)
    )
    slot_window = partition_by("_slot", *keys).orderBy(time, is_event, *tiebreakers)
    last_reading = F.last("reading", ignorenulls=True).over(
        rows_through_current(slot_window)
    )
    slotted = materialize(
        union_all([tagged_events, tagged_readings])
        .withColumn("_block", window_start("_time", block_duration))
        .withColumn("_slot", window_start("_time", slot_duration))
        .withColumn(
            "_slot", F.when(is_skewed, F.col("_slot")).otherwise(F.col("_block"))
        )
        # The struct and the sort keys duplicate data, so build them after the shuffle.
        .repartition(*reversed(keys), "_slot")
        .withColumn("reading", F.when(~is_event, reading_struct))
        .withColumns(
            {
                "_latest": last_reading,
                "_closes": F.lead(time).over(slot_window).isNull(),
            }
        )
        .filter(is_event | F.col("_closes"))
        .select(*tagged_events.columns, "_slot", "_latest", "_closes")
    )

    def null_if_stale(reading: Column, as_of: Column) -> Column:
        return F.when(reading[reading_time] + tolerance >= as_of, reading)

    slot_readings = slotted.filter("_closes").select(*keys, "_slot", latest)
    preceding_window = rows_before_current(
        partition_by("block", *keys).orderBy("_slot")
    )
    prior_readings = (
        assign_overlapping_blocks(
            slot_readings, "_slot", block_duration, block_duration
        )
        .withColumn("_latest", F.last(latest, ignorenulls=True).over(preceding_window))
        .filter("_slot >= block")
        .filter(null_if_stale(latest, F.col("_slot")).isNotNull())
        .drop("block")
    )
    event_rows = slotted.filter("_is_event")
    needs_lookback = latest.isNull() & (time - tolerance < F.col("_slot"))
    filled = (
        event_rows.filter(needs_lookback)
        .drop("_latest")
        .join(prior_readings, ["_slot", *keys], "left")
    )
    joined = (
        event_rows.filter(~needs_lookback)
        .unionByName(filled)
        .withColumn(event_time, time)
    )
    return joined.select(*events.columns, null_if_stale(latest, time).alias("reading"))


def count_events_in_intervals(
    intervals: DataFrame,
    first: str,
    last: str,
    keys: Sequence[str],
    events: Mapping[str, tuple[DataFrame, str]],
) -> DataFrame:
    """For each interval, count the key's events between ``first`` and ``last``, inclusive.

    ``events`` maps each output column name to a DataFrame and its timestamp column. The rows of
    ``intervals`` must be distinct. Each count is the difference between the running counts at the
    two endpoints, so the cost does not depend on how many intervals overlap.
    """
    intervals = materialize(intervals)
    # Read only the events within the overall time range of the intervals.
    bounds = intervals.agg(F.min(first), F.max(last)).first()
    earliest, latest = (moment(bound or datetime.min) for bound in bounds)
    start_sign, event_sign, end_sign = -1, 0, 1
    endpoints = F.array(
        F.struct(F.col(first).alias("_time"), F.lit(start_sign).alias("_sign")),
        F.struct(F.col(last).alias("_time"), F.lit(end_sign).alias("_sign")),
    )
    endpoint_rows = intervals.select(
        *keys, F.struct("*").alias("_interval"), F.inline(endpoints)
    )
    event_counts = [
        df.filter(F.col(time_col).between(earliest, latest))
        .groupBy(*keys, F.col(time_col).alias("_time"))
        .agg(F.count("*").alias(name))
        .withColumn("_sign", F.lit(event_sign))
        for name, (df, time_col) in events.items()
    ]
    amounts = {name: F.zeroifnull(name) for name in events}
    return (
        running_totals(
            union_all([endpoint_rows, *event_counts]), keys, ["_time", "_sign"], amounts
        )
        .filter(F.col("_sign") != event_sign)
        .select("_interval.*", "_sign", *(f"running_{name}" for name in events))
        .groupBy(*intervals.columns)
        .agg(
            *(
                F.sum(F.col("_sign") * F.col(f"running_{name}")).alias(name)
                for name in events
            )
        )
    )
