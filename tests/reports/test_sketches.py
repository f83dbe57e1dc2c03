"""Check sketch estimates against exact counts, within their error bounds."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from bannercast.reports import sketches
from bannercast.sources.platforms import TWITCH
from bannercast.sources.sql import CHANNEL_SAMPLES, CLICKS, SAMPLES
from bannercast.sources.tables import Sources
from tests.support import LISTED_SAMPLES, fetch_rows


@pytest.fixture(params=["large", "hostile", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    exact = fetch_rows(
        data_dir,
        f"""SELECT platform, game_id, list(viewer) FROM ({SAMPLES})
        WHERE viewer >= 0 AND game_id IS NOT NULL GROUP BY ALL ORDER BY 1, 2""",
    )
    rows = sorted(sketches.approx_viewer_quantiles(spark, data_dir).collect())
    for row, (platform, game_id, viewers) in zip(rows, exact, strict=True):
        viewers, count = np.array(viewers), len(viewers)
        assert (*row[:3], row.peakview) == (platform, game_id, count, viewers.max())
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in viewers
            assert (viewers < estimate).sum() <= (quantile + 0.002) * count + 1
            assert (viewers <= estimate).sum() >= (quantile - 0.002) * count - 1


def test_active_channels_are_within_three_percent(spark, data_dir):
    daily_channels = fetch_rows(
        data_dir,
        f"""SELECT platform, sampled_at::DATE, list(DISTINCT streamer_id) FROM ({CHANNEL_SAMPLES})
        WHERE sampled_at IS NOT NULL GROUP BY ALL ORDER BY 1, 2""",
    )
    rows = sorted(sketches.approx_active_channels(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [day[:2] for day in daily_channels]
    for row in rows:
        for window_days in (1, 7, 28):
            active_channels = {
                channel
                for platform, day, channels in daily_channels
                if platform == row.platform
                and 0 <= (row.sample_date - day).days < window_days
                for channel in channels
            }
            assert row[f"channels_{window_days}d"] == pytest.approx(
                len(active_channels), rel=0.03
            )


def test_finds_all_heavy_hitter_creators(spark, data_dir):
    weekly_clicks = defaultdict(Counter)
    for week, creator, clicks in fetch_rows(
        data_dir,
        f"""SELECT date_trunc('week', clicked_at)::DATE, creator_id, count(*)
        FROM ({CLICKS}) GROUP BY ALL""",
    ):
        weekly_clicks[week][creator] = clicks
    rows = sketches.approx_heavy_click_creators(spark, data_dir).collect()
    for week, creator, estimate, total in rows:
        assert total == weekly_clicks[week].total()
        assert weekly_clicks[week][creator] >= 0.008 * total
        assert abs(estimate - weekly_clicks[week][creator]) <= 0.001 * total
    for week, counts in weekly_clicks.items():
        total = counts.total()
        heavy_hitters = {
            creator for creator, clicks in counts.items() if clicks >= 0.01 * total
        }
        assert heavy_hitters <= {
            row.creator_id for row in rows if row.week_start == week
        }


def test_overlap_error_is_within_three_percent_of_union_size(spark, data_dir):
    top_categories = fetch_rows(
        data_dir,
        f"""SELECT platform, game_id, list(DISTINCT streamer_id) FROM ({LISTED_SAMPLES})
        GROUP BY platform, game_id
        QUALIFY row_number() OVER (PARTITION BY platform ORDER BY count(*) DESC, game_id) <= 30
        ORDER BY 1, 2""",
    )
    pairs = [(a, b) for a, b in combinations(top_categories, 2) if a[0] == b[0]]
    rows = sorted(sketches.approx_category_overlap(spark, data_dir).collect())
    for row, (a, b) in zip(rows, pairs, strict=True):
        union_size = len({*a[2], *b[2]})
        intersection_size = len(set(a[2]) & set(b[2]))
        assert row[:3] == (a[0], a[1], b[1])
        assert row[3:] == pytest.approx(
            (union_size, intersection_size), abs=0.03 * union_size
        )


def test_sketches_stay_accurate_beyond_their_capacity(spark):
    channels = spark.range(300_000).selectExpr(
        "id", "string(id) AS stream_id", "TIMESTAMP_NTZ '2024-01-10 20:00:00' AS time"
    )
    tables = {
        "twitch_stream": channels.selectExpr(
            "stream_id", "stream_id AS streamer_id", "time AS started_at"
        ),
        "twitch_stream_detail": channels.select(
            "*", F.explode(F.lit(["2", "3"])).alias("game_id")
        )
        .filter("id % int(game_id) = 0")
        .selectExpr("stream_id", "1 AS viewer", "game_id", "time AS sampled_at"),
        "twitch_game": spark.range(2, 4).selectExpr(
            "string(id) AS game_id", "'' AS game_name", "'' AS game_name_kr"
        ),
    }
    sources = Sources(tables.get, [TWITCH])
    overlap = sketches.estimate_overlap(sources).first()
    assert overlap[3:] == pytest.approx((200_000, 50_000), abs=6000)
    active_counts = sketches.estimate_active_channels(
        sketches.sketch_daily_channels(sources)
    ).first()
    assert active_counts.channels_28d == pytest.approx(200_000, rel=0.03)

    clicks = channels.selectExpr(
        "if(id % 100 = 0, 'heavy', stream_id) AS creator_id", "time AS clicked_at"
    )
    (heavy_hitter,) = sketches.find_heavy_hitter_creators(clicks).collect()
    assert heavy_hitter.creator_id == "heavy"
    assert heavy_hitter.estimated_clicks == pytest.approx(3000, abs=300)
