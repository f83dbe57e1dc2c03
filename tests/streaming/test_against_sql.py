"""Check that each streaming table's final state matches its reference SQL over the full logs.

The "hostile" dataset is unordered, so most of its rows arrive weeks late.
"""

import pytest

from bannercast.streaming import ads, engagement, profiles, rolling, samples, sql
from tests.support import assert_matches_sql

REPLAYS = [
    ads.streaming_ad_sessions,
    ads.streaming_ad_targets,
    engagement.streaming_daily_clicks,
    engagement.streaming_latest_followers,
    engagement.streaming_unbacked_clicks,
    profiles.streaming_creator_profiles,
    rolling.streaming_rolling_profiles,
    samples.streaming_broadcast_board,
    samples.streaming_category_audience,
    samples.streaming_sample_ingest,
    samples.streaming_surge_alerts,
]


@pytest.mark.parametrize("replay", REPLAYS)
def test_final_table_matches_sql(spark, data_dir, replay):
    assert_matches_sql(
        replay(spark, data_dir), getattr(sql, replay.__name__.upper()), data_dir
    )
