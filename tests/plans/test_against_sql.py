"""Compare each stage of the profile plan with its reference SQL query."""

import pytest

from bannercast.plans import queries, sql
from bannercast.plans.run import open_run
from tests.support import assert_matches_sql

STAGES = [
    queries.ad_targets,
    queries.sample_facts,
    queries.ad_exposure,
    queries.broadcast_stats,
    queries.audience_summary,
    queries.content_mix,
    queries.hourly_profile,
    queries.open_hours,
    queries.click_activity,
    queries.follower_counts,
    queries.platform_accounts,
    queries.ad_tick_counts,
    queries.broadcast_hours,
    queries.category_share,
    queries.hour_intensity,
    queries.daily_clicks,
    queries.follower_payload_scan,
]


@pytest.mark.parametrize("stage", STAGES)
def test_stage_matches_reference_sql(spark, data_dir, stage):
    assert_matches_sql(
        stage(spark, data_dir), getattr(sql, stage.__name__.upper()), data_dir
    )


def test_profiles_match_reference_sql(spark, data_dir):
    assert_matches_sql(
        open_run(spark, data_dir).profiles, sql.CREATOR_PROFILES, data_dir
    )
