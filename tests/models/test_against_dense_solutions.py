"""Compare the iterative and approximate models with dense-matrix reference solutions."""

import numpy as np
import pytest

from bannercast.models.category_graph import category_communities, category_flow_rank
from bannercast.models.expected_clicks import daily_click_model, fit_expected_clicks
from bannercast.models.lift import category_audience_lift
from bannercast.models.lookalikes import approx_lookalike_channels
from bannercast.models.schedules import schedule_clusters
from bannercast.plans.sql import CUTOFF
from bannercast.reports.sql import CATEGORY_TRANSITIONS
from bannercast.sources.sql import ACCOUNTS, CHANNEL_SAMPLES, CLICKS, TICKS
from tests.graphs import greedy_communities, modularity
from tests.support import LISTED_SAMPLES, assert_same_rows, fetch_rows, fetch_pandas_df


def switch_matrices(data_dir):
    """Yield each platform's name, category IDs and transition count matrix."""
    for platform, edges in fetch_pandas_df(data_dir, CATEGORY_TRANSITIONS).groupby(
        "platform"
    ):
        ids = sorted({*edges.from_game_id, *edges.to_game_id})
        matrix = edges.pivot(
            index="from_game_id", columns="to_game_id", values="switches"
        )
        yield platform, ids, matrix.reindex(index=ids, columns=ids).fillna(0).to_numpy()


def test_flow_rank_matches_stationary_distribution(spark, data_dir):
    expected = {}
    for platform, ids, switches in switch_matrices(data_dir):
        n = len(ids)
        transitions = np.where(switches.any(axis=1, keepdims=True), switches, 1)
        transitions = transitions / transitions.sum(axis=1, keepdims=True)
        scores = np.linalg.solve(np.eye(n) - 0.85 * transitions.T, np.full(n, 0.15 / n))
        expected |= {(platform, game_id): score for game_id, score in zip(ids, scores)}
    rows = category_flow_rank(spark, data_dir).collect()
    assert len(rows) == len(expected)
    assert {row[:2]: row.score for row in rows} == pytest.approx(expected, rel=0.001)


def test_community_modularity_is_comparable_to_greedy_baseline(spark, data_dir):
    rows = {row[:2]: row for row in category_communities(spark, data_dir).collect()}
    for platform, ids, switches in switch_matrices(data_dir):
        weights = switches + switches.T
        platform_rows = [rows.pop((platform, game_id)) for game_id in ids]
        labels = [row.community_id for row in platform_rows]
        assert [row.strength for row in platform_rows] == list(weights.sum(axis=1))
        assert all(ids[labels.index(label)] == label for label in labels)
        greedy_modularity = modularity(weights, greedy_communities(weights))
        assert modularity(weights, labels) >= greedy_modularity - 0.03
    assert not rows


def test_lift_matches_regularized_least_squares(spark, data_dir):
    observations = fetch_rows(
        data_dir,
        f"""SELECT platform, streamer_id, game_id, avg(ln(1 + viewer)) FROM ({LISTED_SAMPLES})
        WHERE viewer >= 0 GROUP BY ALL HAVING count(*) >= 18""",
    )
    games = sorted({(platform, game) for platform, _, game, _ in observations})
    channels = sorted({obs[:2] for obs in observations})
    design = np.zeros((len(observations), len(games) + len(channels)))
    for row, (platform, channel, game, _) in zip(design, observations):
        row[games.index((platform, game))] = 1
        row[len(games) + channels.index((platform, channel))] = 1
    augmented = np.vstack([design, np.eye(len(games), design.shape[1])])
    effects = np.linalg.lstsq(
        augmented, [obs[3] for obs in observations] + [0] * len(games)
    )[0]

    rows = sorted(category_audience_lift(spark, data_dir).collect())
    assert [row[:3] for row in rows] == [
        (*game, n) for game, n in zip(games, design.sum(axis=0))
    ]
    assert [row.lift for row in rows] == pytest.approx(
        np.exp(effects[: len(games)]), rel=0.001
    )


@pytest.mark.parametrize("tables", ["large_dir", "hostile_dir", "empty_dir"])
def test_lookalikes_approximate_exact_nearest_neighbours(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts = fetch_pandas_df(
        data_dir,
        f"""SELECT platform, streamer_id, game_id, count(*) AS n FROM ({LISTED_SAMPLES})
        WHERE started_at > {CUTOFF} GROUP BY ALL HAVING n >= 18""",
    )
    rows = approx_lookalike_channels(spark, data_dir).collect()
    assert len({(*row[:2], row.similar_id) for row in rows}) == len(rows)
    rows_by_key = {row[:3]: row for row in rows}
    errors = []
    for platform, platform_counts in counts.groupby("platform"):
        vectors = platform_counts.pivot(
            index="streamer_id", columns="game_id", values="n"
        ).fillna(0)
        vectors = vectors.div(np.linalg.norm(vectors, axis=1), axis=0)
        for channel, similarities in (vectors @ vectors.T).iterrows():
            candidates = similarities[similarities > 0].drop(channel)
            for rank, exact_similarity in enumerate(candidates.nlargest(5), start=1):
                row = rows_by_key.pop((platform, channel, rank))
                assert row.similarity == pytest.approx(candidates[row.similar_id])
                errors.append(exact_similarity - row.similarity)
    assert not rows_by_key
    assert sum(error > 0.02 for error in errors) <= 0.05 * len(errors)


def test_schedule_cluster_inertia_is_at_most_daypart_baseline(spark, data_dir):
    vectors = {
        (platform, channel): np.bincount(hours, minlength=24)
        for platform, channel, hours in fetch_rows(
            data_dir,
            f"""SELECT platform, streamer_id, list(hour(sampled_at)) FROM ({CHANNEL_SAMPLES})
            WHERE started_at > {CUTOFF} AND sampled_at IS NOT NULL
            GROUP BY ALL HAVING count(*) >= 18""",
        )
    }
    rows = schedule_clusters(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, n.sum()) for key, n in vectors.items()
    )
    shares = np.array([vectors[row[:2]] / row.samples for row in rows]).reshape(-1, 24)

    def compute_squared_distances(labels):
        centroids = np.array([shares[labels == label].mean(axis=0) for label in labels])
        return ((shares - centroids.reshape(-1, 24)) ** 2).sum(axis=1)

    squared_distances = compute_squared_distances(
        np.array([row.cluster_no for row in rows])
    )
    assert {row.cluster_no for row in rows} <= {0, 1, 2, 3}
    assert [row.distance for row in rows] == pytest.approx(squared_distances)
    dayparts = shares.reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    assert squared_distances.sum() <= compute_squared_distances(dayparts).sum() + 1e-9


def test_click_model_matches_maximum_likelihood_fit(spark, data_dir):
    daily_stats = fetch_rows(
        data_dir,
        f"""SELECT creator_id, d, ticks, mean, coalesce(clicks, 0)
        FROM (SELECT creator_id, logged_at::DATE AS d, count(*) AS ticks
              FROM ({TICKS}) GROUP BY ALL)
        JOIN (SELECT creator_id, sampled_at::DATE AS d, avg(viewer) AS mean
              FROM ({CHANNEL_SAMPLES}) JOIN ({ACCOUNTS}) USING (platform, streamer_id)
              WHERE viewer >= 0 GROUP BY ALL) USING (creator_id, d)
        LEFT JOIN (SELECT creator_id, clicked_at::DATE AS d, count(*) AS clicks
                   FROM ({CLICKS}) GROUP BY ALL) USING (creator_id, d)""",
    )
    rows = daily_click_model(spark, data_dir).collect()
    assert_same_rows([row[:5] for row in rows], daily_stats)
    if not rows:
        return
    design = np.array(
        [[1, np.log(row.ticks), np.log1p(row.mean_viewer)] for row in rows]
    )
    clicks = np.array([row.clicks for row in rows])
    weights = np.array([np.log(clicks.max()), 0, 0])
    for _ in range(100):
        fitted = np.exp(design @ weights)
        weights += np.linalg.solve(
            design.T * fitted @ design, design.T @ (clicks - fitted)
        )
    assert [row.expected_clicks for row in rows] == pytest.approx(fitted, rel=1e-4)


@pytest.mark.parametrize(
    "days, expected",
    [
        ([(6, 10.0, 4)], [4]),
        ([(6, 10.0, 0), (12, 20.0, 0)], [0, 0]),
        ([(6, 10.0, 2), (6, 10.0, 6)], [4, 4]),
        ([(1, 0.0, 2), (1, 50.0, 6), (1, 50.0, 10)], [2, 8, 8]),
        ([(2, 1.0, 3), (8, 7.0, 10), (8, 7.0, 20)], [3, 15, 15]),
        ([(1, 5.0, 0), (2, 3.0, 0), (3, 9.0, 0), (40, 7.0, 9)], [0, 0, 0, 9]),
    ],
    ids=[
        "one day",
        "no clicks",
        "equal days",
        "equal ticks",
        "collinear",
        "no finite fit",
    ],
)
def test_click_model_handles_degenerate_inputs(spark, days, expected):
    df = spark.createDataFrame(days, "ticks long, mean_viewer double, clicks long")
    fitted = [row.expected_clicks for row in sorted(fit_expected_clicks(df).collect())]
    assert fitted == pytest.approx(expected, rel=1e-3, abs=0.01)
