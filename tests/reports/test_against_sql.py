"""Check that every exact report matches its reference SQL query."""

import pytest

from bannercast.reports import (
    audience,
    categories,
    clicks,
    delivery,
    eligibility,
    feed_health,
    growth,
    marketplace,
    sql,
)
from tests.support import assert_matches_sql

REPORTS = [
    audience.audience_cube,
    audience.audience_month_over_month,
    audience.audience_ramp_curve,
    audience.daily_peak_concurrency,
    audience.viewer_spikes,
    categories.category_leaderboard,
    categories.category_segments,
    categories.category_transitions,
    clicks.click_attribution,
    clicks.click_bursts,
    clicks.rolling_click_activity,
    delivery.ad_inventory_heatmap,
    delivery.broadcast_ad_coverage,
    delivery.delivered_impressions,
    delivery.impression_estimate_error,
    delivery.simulcast_hours,
    eligibility.exposure_threshold_sweep,
    eligibility.profile_exclusion_reasons,
    eligibility.repeated_rows_impact,
    feed_health.airtime_audit,
    feed_health.follower_fetch_health,
    feed_health.follower_refetch_list,
    feed_health.sampling_outages,
    feed_health.unlisted_categories,
    growth.creator_cohort_retention,
    growth.follower_growth,
    marketplace.budget_allocation,
    marketplace.budget_shortlist,
    marketplace.category_rate_card,
    marketplace.cross_platform_profiles,
    marketplace.profile_percentiles,
]


@pytest.mark.parametrize("report", REPORTS)
def test_report_matches_sql(spark, data_dir, report):
    assert_matches_sql(
        report(spark, data_dir), getattr(sql, report.__name__.upper()), data_dir
    )
