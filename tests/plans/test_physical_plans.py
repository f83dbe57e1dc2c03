"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest

from bannercast.plans import queries
from bannercast.plans.history import PointInTimeRuns
from bannercast.plans.run import open_run
from bannercast.reports import (
    audience,
    categories,
    clicks,
    delivery,
    feed_health,
    growth,
)
from bannercast.session import with_settings
from bannercast.sources.tables import Sources
from tests.support import at, physical_plan


@pytest.fixture(autouse=True)
def as_if_large(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with with_settings(spark, settings):
        yield


def find_scans(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if f"/{table}.parquet" in line]


def test_profiles_scan_samples_once_and_push_down_filters(spark, small_dir):
    run = open_run(spark, small_dir)
    plan = physical_plan(run.targets) + physical_plan(run.profiles)
    assert len(find_scans(plan, "campaign_log")) == 1
    assert (
        len(find_scans(plan, "twitch_stream_detail"))
        == len(find_scans(plan, "afreeca_broad_detail"))
        == 1
    )
    for table in ("campaign_log", "click_tracking", "twitch_stream", "afreeca_broad"):
        pushed_filter = r"PushedFilters: .*GreaterThan\(\w+,2024-01-01T12:00\)"
        assert find_scans(plan, table) and all(
            re.search(pushed_filter, scan) for scan in find_scans(plan, table)
        )
    assert all(
        "EqualTo(ad_type,CPM)" in scan for scan in find_scans(plan, "campaign_log")
    )
    assert (
        "GreaterThanOrEqual(stream_id," in find_scans(plan, "twitch_stream_detail")[0]
    )
    assert "GreaterThanOrEqual(broad_id," in find_scans(plan, "afreeca_broad_detail")[0]


def test_backfill_scans_samples_once_for_all_runs(spark, small_dir):
    as_of_times = [at(f"2024-01-{day}") for day in range(10, 30)]
    plan = physical_plan(
        PointInTimeRuns(Sources.parquet(spark, small_dir), as_of_times).profiles
    )
    assert len(find_scans(plan, "twitch_stream_detail")) == 1


def test_unused_columns_are_pruned(spark, small_dir):
    (scan,) = find_scans(
        physical_plan(queries.open_hours(spark, small_dir)), "twitch_stream_detail"
    )
    assert "viewer" not in scan


@pytest.mark.parametrize(
    "query",
    [
        queries.sample_facts,
        audience.audience_cube,
        audience.viewer_spikes,
        categories.category_leaderboard,
        categories.category_transitions,
        clicks.click_attribution,
        clicks.rolling_click_activity,
        delivery.ad_inventory_heatmap,
        delivery.impression_estimate_error,
        feed_health.sampling_outages,
        growth.follower_growth,
    ],
)
def test_plan_avoids_operators_that_scale_poorly(spark, small_dir, query):
    plan = physical_plan(query(spark, small_dir))
    assert not re.search(
        "Python|Cartesian|NestedLoop|SinglePartition|BroadcastExchange", plan
    )
