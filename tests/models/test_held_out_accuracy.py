"""Test that predictive models beat simple baselines on a temporal holdout, without data leakage."""

import numpy as np
import pytest

from bannercast.models.churn import creator_churn_scores
from bannercast.models.forecasts import (
    broadcast_viewer_forecast,
    hourly_audience_forecast,
)
from bannercast.models.recommendations import category_recommendations
from bannercast.sources.sql import ACCOUNTS, CHANNEL_SAMPLES, TICKS
from tests.hostile_data import generate_adversarial_tables
from tests.support import (
    LISTED_SAMPLES,
    assert_same_rows,
    at,
    fetch_rows,
    fetch_pandas_df,
    write_tables,
)


@pytest.fixture(params=["large", "medium", "hostile", "empty"])
def data_dir(request):
    """Return each dataset's path. Output shape is always checked; accuracy needs enough samples."""
    return request.getfixturevalue(f"{request.param}_dir")


def test_viewer_forecast_beats_channel_mean_baseline(spark, data_dir):
    expected = fetch_rows(
        data_dir,
        f"""WITH means AS (
            SELECT platform, stream_id, streamer_id, started_at < '2024-01-22' AS past,
                   avg(viewer) AS mean
            FROM ({CHANNEL_SAMPLES})
            WHERE viewer >= 0 AND sampled_at IS NOT NULL
              AND (started_at >= '2024-01-22' OR sampled_at < '2024-01-22') GROUP BY ALL)
        SELECT platform, stream_id, streamer_id, mean,
               coalesce(avg(ln(1 + mean)) FILTER (past) OVER (PARTITION BY platform, streamer_id),
                        avg(ln(1 + mean)) FILTER (past) OVER ())
        FROM means QUALIFY NOT past ORDER BY ALL""",
    )
    rows = sorted(broadcast_viewer_forecast(spark, data_dir).collect())
    assert_same_rows([row[:4] for row in rows], [row[:4] for row in expected])
    assert all(0 <= row.predicted < np.inf for row in rows)
    if len(rows) >= 200:
        actual = np.log1p([row.actual for row in rows])
        error = np.abs(np.log1p([row.predicted for row in rows]) - actual).mean()
        assert error < np.abs([row[4] for row in expected] - actual).mean()


def test_hourly_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    hourly_rows = fetch_rows(
        data_dir,
        f"""SELECT platform, date_trunc('hour', sampled_at), sum(viewer) / 18
        FROM ({CHANNEL_SAMPLES}) SEMI JOIN ({ACCOUNTS}) USING (platform, streamer_id)
        WHERE viewer >= 0 GROUP BY ALL""",
    )
    audience = {row[:2]: row[2] for row in hourly_rows}
    channel_counts = dict(
        fetch_rows(
            data_dir, f"SELECT platform, count(*) FROM ({ACCOUNTS}) GROUP BY ALL"
        )
    )
    forecast = sorted(hourly_audience_forecast(spark, data_dir).collect())
    hours = [at("2024-01-25", 3600 * hour) for hour in range(-168, 168)]
    for platform in ("twitch", "afreeca"):
        rows = [row for row in forecast if row.platform == platform]
        prev_week, actual = np.split(
            np.array([audience.get((platform, h), 0.0) for h in hours]), 2
        )
        assert [row.hour_start for row in rows] == hours[168:]
        assert [row.actual for row in rows] == pytest.approx(actual)
        assert all(0 <= row.predicted < np.inf for row in rows)
        if channel_counts.get(platform, 0) >= 100:
            error = np.abs([row.predicted for row in rows] - actual).sum()
            assert error < 0.9 * np.abs(prev_week - actual).sum()


def test_churn_scores_rank_well_and_are_calibrated(spark, data_dir):
    expected = fetch_rows(
        data_dir,
        f"""SELECT creator_id, max(logged_at) < '2024-01-18',
               -epoch(max(logged_at) FILTER (logged_at < '2024-01-18')) AS silence
        FROM ({TICKS}) SEMI JOIN creator_info USING (creator_id)
        WHERE logged_at >= '2023-12-21' AND logged_at < '2024-02-01'
        GROUP BY creator_id HAVING silence IS NOT NULL ORDER BY creator_id""",
    )
    rows = sorted(creator_churn_scores(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [row[:2] for row in expected]
    assert all(0 <= row.probability <= 1 for row in rows)
    churned = np.array([row.churned for row in rows], dtype=bool)
    scores = np.array([row.probability for row in rows])

    def compute_roc_auc(values):
        return (np.sign(values[churned, None] - values[~churned]).mean() + 1) / 2

    if min(churned.sum(), (~churned).sum()) >= 50:
        inactivity = np.array([row[2] for row in expected])
        assert compute_roc_auc(scores) >= compute_roc_auc(inactivity) - 0.01
        assert ((scores - churned) ** 2).mean() < churned.var()


def test_recommendations_beat_popularity_baseline(spark, data_dir):
    interactions = fetch_pandas_df(
        data_dir,
        f"""SELECT platform, streamer_id, game_id, min(sampled_at) < '2024-01-18' AS known
        FROM ({LISTED_SAMPLES}) WHERE sampled_at IS NOT NULL GROUP BY ALL""",
    )
    recommendations = {}
    rows = category_recommendations(spark, data_dir).collect()
    for platform, channel, rank, game in sorted(rows):
        recommendations.setdefault((platform, channel), []).append(game)
        assert rank == len(recommendations[platform, channel])

    num_cases = hits = baseline_hits = 0
    for platform, platform_df in interactions.groupby("platform"):
        channel_counts = platform_df[platform_df.known].game_id.value_counts().to_dict()
        popular_games = sorted(
            channel_counts, key=lambda game: (-channel_counts[game], game)
        )
        for channel, games in platform_df.groupby("streamer_id"):
            known, held_out = set(games[games.known].game_id), set(
                games[~games.known].game_id
            )
            candidates = (
                [game for game in popular_games if game not in known] if known else []
            )
            recommended = recommendations.pop((platform, channel), [])
            assert (
                len(recommended)
                == len(set(recommended) & set(candidates))
                == min(5, len(candidates))
            )
            num_cases += bool(known and held_out)
            hits += bool(held_out.intersection(recommended))
            baseline_hits += bool(held_out.intersection(candidates[:5]))
    assert not recommendations
    if num_cases >= 100:
        assert hits > 1.5 * baseline_hits


@pytest.mark.parametrize(
    "query, split, outcome",
    [
        (broadcast_viewer_forecast, "2024-01-22", "actual"),
        (hourly_audience_forecast, "2024-01-25", "actual"),
        (creator_churn_scores, "2024-01-18", "churned"),
        (category_recommendations, "2024-01-18", "none"),
    ],
)
def test_predictions_have_no_data_leakage(
    spark, hostile_dir, tmp_path, query, split, outcome
):
    def is_held_out(time):
        return time is not None and time >= at(split)

    tables = generate_adversarial_tables()
    for table_name in ("campaign_log", "click_tracking"):
        tables[table_name] = [
            row for row in tables[table_name] if not is_held_out(row[1])
        ]
    for table_name in ("twitch_stream_detail", "afreeca_broad_detail"):
        tables[table_name] = [
            (row[0], row[1] and row[1] * 7, "a", row[3]) if is_held_out(row[3]) else row
            for row in tables[table_name]
        ]
    perturbed_dir = write_tables(tmp_path, **tables)
    perturbed_df = query(spark, perturbed_dir)
    original_df = query(spark, hostile_dir)
    assert_same_rows(perturbed_df.drop(outcome), original_df.drop(outcome))
