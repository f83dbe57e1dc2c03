"""Compare the time-bucketed operators with reference loops over each key's sorted rows."""

import random
import re
from datetime import timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from bannercast.functions.clock import HOUR
from bannercast.operators import time_joins
from bannercast.operators.intervals import merge_intervals, sessionize
from bannercast.operators.sequences import (
    collapse_runs,
    summarize_gaps,
    find_value_changes,
)
from bannercast.operators.time_joins import as_of_join, count_events_in_intervals
from tests.support import assert_same_rows, at, make_df

GAP = timedelta(minutes=10)
SCHEMA = "key string, time timestamp_ntz, value int"


def generate_timelines(seed: int) -> dict[str, list[tuple]]:
    """Generate sorted ``(time, value)`` pairs per key, often on hour/day boundaries or GAP apart."""
    rng, timelines = random.Random(seed), {}
    for key, length in [("long", 600), ("short", 40), ("single", 1)]:
        seconds, timelines[key] = 0, []
        for _ in range(length):
            seconds += rng.choice([150, 300, 300, 600, 600, 600, 900, 3600, 86400])
            time = at("2024-03-01", seconds + rng.choice([0, 0, 0, 1e-6, -1e-6]))
            timelines[key].append((time, rng.choice([1, 1, 1, 1, 2, 3])))
    return timelines


TIMELINES = generate_timelines(1)


def timelines_to_df(spark, timelines):
    rows = [(key, *row) for key, timeline in timelines.items() for row in timeline]
    return make_df(spark, rows, SCHEMA).repartition(3)


@pytest.fixture
def rows(spark):
    return timelines_to_df(spark, TIMELINES)


@pytest.fixture(params=[HOUR, HOUR // 7, HOUR // 4096], ids=str)
def block(request):
    return request.param


def reference_merge_intervals(intervals: list[tuple], gap: timedelta) -> list[list]:
    merged = []
    for key, start, end, events in sorted(intervals):
        if merged and merged[-1][0] == key and start <= merged[-1][2] + gap:
            merged[-1][2:] = max(end, merged[-1][2]), merged[-1][3] + events
        else:
            merged.append([key, start, end, events])
    return merged


def test_find_value_changes(rows, block):
    expected = [
        (key, time, value, prev_value, prev_time)
        for key, timeline in TIMELINES.items()
        for (prev_time, prev_value), (time, value) in pairwise(timeline)
        if value != prev_value
    ]
    assert_same_rows(
        find_value_changes(rows, ["key"], "time", "value", ["time"], block), expected
    )


def test_collapse_runs(rows, block):
    expected = [
        (key, run_number, value, len(list(run)))
        for key, timeline in TIMELINES.items()
        for run_number, (value, run) in enumerate(
            groupby(value for _, value in timeline), start=1
        )
    ]
    counts_df = rows.withColumn("rows", F.lit(1))
    runs_df = collapse_runs(counts_df, ["key"], "time", "value", {"rows": F.sum}, block)
    assert_same_rows(runs_df, expected)


def test_summarize_gaps(rows, block):
    expected = []
    for key, timeline in TIMELINES.items():
        times = [time for time, _ in timeline]
        gaps = [later - earlier for earlier, later in pairwise(times)]
        long_gaps = sum(gap > GAP for gap in gaps)
        expected.append(
            (key, len(times), times[0], times[-1], max(gaps, default=None), long_gaps)
        )
    assert_same_rows(summarize_gaps(rows, ["key"], "time", GAP, block), expected)


def test_sessionize_counts_duplicate_events(rows):
    intervals = [
        (key, time, time, 2)
        for key, timeline in TIMELINES.items()
        for time, _ in timeline
    ]
    assert_same_rows(
        sessionize(rows.union(rows), ["key"], "time", GAP),
        reference_merge_intervals(intervals, GAP),
    )


@pytest.mark.parametrize("gap", [timedelta(0), GAP])
def test_merge_intervals_of_any_length(spark, gap):
    rng = random.Random(2)
    durations = [0, 300, 600, 3600] * 30 + [86400, 4 * 86400]
    intervals = [
        (key, time, time + timedelta(seconds=rng.choice(durations)), value)
        for key, timeline in TIMELINES.items()
        for time, value in timeline
    ]
    schema = "key string, started_at timestamp_ntz, ended_at timestamp_ntz, events long"
    result = merge_intervals(make_df(spark, intervals, schema), ["key"], gap)
    assert_same_rows(result, reference_merge_intervals(intervals, gap))


def test_as_of_join_matches_latest_reading_within_tolerance(spark, rows):
    readings = {
        key: timeline + TIMELINES[key][::7]
        for key, timeline in generate_timelines(3).items()
    }
    readings["long"] += [
        (time - GAP, value + 5) for time, value in TIMELINES["long"][::2]
    ]
    expected = [
        (
            key,
            time,
            max(
                (row for row in readings[key] if time - GAP <= row[0] <= time),
                default=(),
            ),
        )
        for key, timeline in TIMELINES.items()
        for time, _ in timeline
    ]
    events_df = rows.select("key", F.col("time").alias("asked_at"))
    tiebreakers = [F.col("reading.value")]
    result = as_of_join(
        events_df,
        "asked_at",
        timelines_to_df(spark, readings),
        "time",
        ["key"],
        GAP,
        tiebreakers,
    )
    assert_same_rows(
        [(*row[:2], tuple(row.reading or ())) for row in result.collect()], expected
    )


def test_as_of_join_shuffles_each_value_once(rows, monkeypatch, capsys):
    original_materialize = time_joins.materialize

    def materialize_spy(bucketed_df):
        bucketed_df.explain("formatted")
        return original_materialize(bucketed_df)

    monkeypatch.setattr(time_joins, "materialize", materialize_spy)
    result = as_of_join(
        rows, "time", rows, "time", ["key"], GAP, [F.col("reading.value")]
    )
    plan = capsys.readouterr().out
    (num_columns,) = re.findall(
        r"Exchange\nInput \[(\d+)].*\nArguments: hashpartitioning", plan
    )
    # Shuffled columns: key, time bucket, timestamp, join side and one value per side.
    assert int(num_columns) == 6
    assert_same_rows(
        result,
        [(key, *row, row) for key, timeline in TIMELINES.items() for row in timeline],
    )


def test_count_events_in_intervals_uses_inclusive_bounds(spark, rows):
    rng = random.Random(4)
    times = [time for time, _ in TIMELINES["long"]]
    keys = [*TIMELINES, "unknown"]
    intervals = {
        (rng.choice(keys), *sorted(rng.choices(times[:30], k=2))) for _ in range(200)
    }
    expected = [
        (
            key,
            start,
            end,
            sum(start <= time <= end for time, _ in TIMELINES.get(key, [])),
        )
        for key, start, end in intervals
    ]
    intervals_df = make_df(
        spark, intervals, "key string, first timestamp_ntz, last timestamp_ntz"
    )
    result = count_events_in_intervals(
        intervals_df, "first", "last", ["key"], {"events": (rows, "time")}
    )
    assert_same_rows(result, expected)
