"""Test correctness and partition balance under skew, with one hot key on a third of the rows."""

import random
import statistics
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from bannercast.models import bundles
from bannercast.operators import time_joins
from bannercast.operators.ranking import running_totals, top_per_group, with_median
from bannercast.operators.skew import (
    fan_out_join,
    splittable_join,
    with_group_aggregates,
)
from bannercast.reports.clicks import click_attribution
from bannercast.session import with_settings
from tests.support import at, make_df, physical_plan, write_tables

ROWS = 30_000
KEYS = [0 if row_id % 3 == 0 else row_id % 997 + 1 for row_id in range(ROWS)]
SIZES = Counter(KEYS)


@pytest.fixture
def rows(spark, as_if_large):
    """Yield a skewed ``id, key`` DataFrame, with Spark configured to treat it as a large table."""
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "40"}
    ):
        ids_df = spark.range(ROWS, numPartitions=8)
        yield ids_df.selectExpr("id", "if(id % 3 = 0, 0, id % 997 + 1) AS key")


def collect_and_assert_balanced(df) -> list:
    """Assert that no partition exceeds ``ROWS / 10`` rows and return the rows sorted by ``id``."""
    rows = df.withColumn("task", F.spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) <= ROWS / 10
    return sorted(rows, key=lambda row: row.id)


@pytest.mark.parametrize("hot_key", ["'0'", "NULL"])
def test_splittable_join_spreads_identical_rows_across_partitions(spark, rows, hot_key):
    key_expr = f"if(id % 3 = 0, {hot_key}, string(id % 997 + 1)) AS key"
    log_df = spark.range(ROWS, numPartitions=64).selectExpr(
        key_expr, "repeat(string(id % 1), 900) AS same"
    )
    lookup_df = spark.range(1000).selectExpr("string(id) AS key", "id AS found")
    joined_df = splittable_join(log_df, lookup_df, ["key"], "left")
    result = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(row.found or 0 for row in result) == SIZES
    assert sum(row.found is None for row in result) == (
        SIZES[0] if hot_key == "NULL" else 0
    )
    assert max(Counter(row.task for row in result).values()) <= ROWS / 5


def test_splittable_join_handles_skew_with_aggregated_input(rows):
    result = collect_and_assert_balanced(
        splittable_join(rows, rows.groupBy("key").count(), ["key"])
    )
    assert [row["count"] for row in result] == [SIZES[key] for key in KEYS]


def test_fan_out_join_salts_many_to_many_key(spark, rows):
    right_df = make_df(
        spark, [(0, "a"), (0, "b"), (None, "c")], "key long, partner string"
    )
    result = collect_and_assert_balanced(
        fan_out_join(rows, right_df, ["key"], salts=200)
    )
    expected = [(row_id, partner) for row_id in range(0, ROWS, 3) for partner in "ab"]
    assert sorted((row.id, row.partner) for row in result) == expected


def test_group_aggregates_are_salted(rows):
    result = collect_and_assert_balanced(
        with_group_aggregates(rows, ["key"], size=F.count("*"))
    )
    assert [row.size for row in result] == [SIZES[key] for key in KEYS]


def test_running_totals_accumulate_across_range_partitions(rows):
    result = running_totals(rows, ["key"], ["id"], {"ids": F.col("id")})
    hot_rows = sorted(
        result.withColumn("task", F.spark_partition_id()).filter("key = 0").collect()
    )
    expected = list(accumulate(range(0, ROWS, 3)))
    assert [row.running_ids for row in hot_rows] == expected
    assert {row.total_ids for row in hot_rows} == {expected[-1]}
    assert len({row.task for row in hot_rows}) >= 5


def test_top_per_group_applies_partial_limit_before_shuffle(rows):
    result = top_per_group(rows, ["key"], [F.desc("id")], 2)
    assert "row_number(), 2, Partial" in physical_plan(result)
    assert sorted(result.filter("key = 0").collect()) == [
        (ROWS - 6, 0, 2),
        (ROWS - 3, 0, 1),
    ]


def test_computes_medians_from_histograms(spark):
    rng = random.Random(1)
    groups = {key: rng.choices(range(6), k=key) for key in range(1, 40)}
    counts = [
        (key, *pair)
        for key, values in groups.items()
        for pair in Counter(values).items()
    ]
    histogram = make_df(spark, counts, "key int, value int, count long")
    medians = with_median(histogram, ["key"], F.col("value"), "median").select(
        "key", "median"
    )
    assert set(medians.collect()) == {
        (key, statistics.median(groups[key])) for key in groups
    }


def test_candidate_pairs_are_balanced_for_channel_with_many_categories(
    spark, rows, monkeypatch
):
    original_combine = bundles.combine
    partition_sizes = Counter()

    def combine_spy(candidates_df, keys, measures):
        if keys == ["platform", "items"]:
            partition_sizes.update(
                candidates_df.select(F.spark_partition_id()).collect()
            )
        return original_combine(candidates_df, keys, measures)

    monkeypatch.setattr(bundles, "combine", combine_spy)
    records = [
        ("twitch", name, str(n))
        for n in range(300)
        for name in ("wide", f"{n}a", f"{n}b")
    ]
    df = make_df(spark, records, "platform string, streamer_id string, game_id string")
    assert bundles.find_bundles(df, max_size=2, min_support=Fraction(0)).collect() == []
    assert (
        partition_sizes.total() == 300 * 299 / 2
        and max(partition_sizes.values()) <= partition_sizes.total() / 10
    )


def test_click_attribution_with_hot_channel_and_unknown_creators(
    spark, rows, tmp_path, monkeypatch
):
    original_materialize = time_joins.materialize
    partition_ids = []

    def materialize_spy(bucketed_df):
        partition_ids.extend(bucketed_df.select(F.spark_partition_id()).collect())
        return original_materialize(bucketed_df)

    monkeypatch.setattr(time_joins, "materialize", materialize_spy)
    timestamps = [at("2024-01-10 20:00", second) for second in range(3600)]
    data_dir = write_tables(
        tmp_path,
        creator_info=[("relay", "relay", None)],
        twitch_stream=[("s", "relay", None)],
        twitch_stream_detail=[("s", 1, "g", time) for time in timestamps[::200]],
        click_tracking=[
            (name, time) for time in timestamps for name in ("relay", f"not {time}")
        ],
    )
    result = sorted(click_attribution(spark, data_dir).collect())
    assert result == [("none", "", 3600, 3600), ("twitch", "g", 3600, 1)]
    assert (
        len(partition_ids) == 3600 and max(Counter(partition_ids).values()) <= 3600 / 6
    )
