"""Queries over large logs shuffle each row about once, even with auto-broadcast joins disabled."""

import numpy as np
import pytest

from bannercast.jobs.repair import sample_gap_repair
from bannercast.jobs.warehouse import (
    load_delivery,
    profiles_from_warehouse,
    sample_facts_from_warehouse,
)
from bannercast.models.category_graph import category_flow_rank
from bannercast.models.fraud import ad_fraud_scores
from bannercast.models.recommendations import recommend_categories
from bannercast.reports.categories import category_segments, category_transitions
from bannercast.reports.clicks import click_attribution
from bannercast.reports.delivery import delivered_impressions, impression_estimate_error
from bannercast.session import with_settings
from bannercast.sources.tables import Sources
from bannercast.streaming.samples import streaming_sample_ingest, streaming_surge_alerts
from tests.support import assert_same_rows, at, make_df, write_tables

CHANNELS, LENGTH = 20, 720
SAMPLES = CHANNELS * LENGTH


@pytest.fixture
def shuffled(spark):
    """Yield a function that returns the number of shuffle records the test has written so far."""
    metrics = (
        spark.sparkContext._jsc.sc().env().metricsSystem().getSourcesByName("executor")
    )
    counter = metrics.head().metricRegistry().counter("shuffleRecordsWritten")
    baseline = counter.getCount()
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda: counter.getCount() - baseline


@pytest.fixture(scope="module")
def long_logs(tmp_path_factory):
    """Write 40-hour broadcasts with a viewer surge, a category switch and out-of-order hours."""
    channels = [f"c{i}" for i in range(CHANNELS)]
    start = "2024-01-10"
    steps = sorted(range(LENGTH), key=lambda step: step // 18 % 3)
    samples = [
        (
            channel,
            500 if step == 90 else 50,
            f"g{2 * step // LENGTH}",
            at(start, 200 * step),
        )
        for step in [*steps, 0]
        for channel in channels
    ]
    events = [
        (channel, at(start, 1800 * step)) for step in range(80) for channel in channels
    ]
    return write_tables(
        tmp_path_factory.mktemp("long"),
        creator_info=[(channel, channel, None) for channel in channels],
        twitch_stream=[(channel, channel, at(start)) for channel in channels],
        twitch_stream_detail=samples,
        twitch_game=[(game_id, game_id, game_id) for game_id in ("g0", "g1")],
        campaign_log=[(*event, "CPM") for event in events] * 3,
        click_tracking=events,
    )


def test_recommendations_are_exact_without_shuffling_every_candidate(spark, shuffled):
    rng = np.random.default_rng(0)
    counts = np.zeros((3000, 100), int)
    for channel_counts in counts:
        channel_counts[rng.choice(100, 3, replace=False)] = rng.integers(1, 60, 3)
    rows = [
        ("twitch", str(channel), f"{game:02}", int(counts[channel, game]))
        for channel, game in np.argwhere(counts)
    ]
    counts_df = make_df(
        spark, rows, "platform string, streamer_id string, game_id string, samples long"
    )
    recommendations = recommend_categories(counts_df).collect()

    shares, interests = (
        weights / weights.sum(axis=1, keepdims=True)
        for weights in (counts, counts**0.5)
    )
    cooccurrence = shares.T @ interests
    popularity = (counts > 0).sum(axis=0)
    affinity = shares @ (cooccurrence / (cooccurrence.sum(axis=1, keepdims=True) + 2))
    scores = np.where(
        counts, -1, np.round(affinity + 0.3 * popularity / popularity.sum(), 12)
    )
    top_games = np.argsort(-scores, kind="stable")[:, :5]
    expected = [
        ("twitch", str(channel), rank + 1, f"{game:02}")
        for (channel, rank), game in np.ndenumerate(top_games)
    ]
    assert sorted(recommendations) == sorted(expected)
    assert shuffled() < counts.size / 2


@pytest.mark.parametrize(
    "query, rows, shuffles",
    [
        (streaming_sample_ingest, SAMPLES, 1.6),
        (streaming_surge_alerts, CHANNELS, 1.8),
        (sample_gap_repair, SAMPLES, 1.1),
        (ad_fraud_scores, CHANNELS, 3),
        (click_attribution, 2, 3),
        (category_segments, 2 * CHANNELS, 1.2),
        (impression_estimate_error, CHANNELS, 3),
        (delivered_impressions, 2 * CHANNELS, 3),
        (category_flow_rank, 2, 1.2),
        (profiles_from_warehouse, CHANNELS, 1.7),
        (sample_facts_from_warehouse, SAMPLES + CHANNELS, 1.7),
        (category_transitions, 1, 1.1),
    ],
)
def test_rows_shuffled_per_sample(spark, long_logs, shuffled, query, rows, shuffles):
    assert len(query(spark, long_logs).collect()) == rows
    assert 0 < shuffled() / SAMPLES < shuffles


def test_pending_samples_move_to_date_partition_without_shuffle(
    spark, tmp_path, shuffled
):
    warehouse_dir = f"{tmp_path}/warehouse"
    start = at("2024-01-10")

    def measure_load_shuffle(delivery_id: str, **tables) -> int:
        baseline = shuffled()
        delivery_dir = write_tables(tmp_path / delivery_id, **tables)
        load_delivery(
            spark,
            Sources.parquet(spark, delivery_dir),
            delivery_id,
            warehouse_dir,
            3,
            lane_samples=500,
        )
        return shuffled() - baseline

    samples = [
        (stream_id, viewers, "g1", start)
        for stream_id in ("late", "lost")
        for viewers in range(2000)
    ]
    assert measure_load_shuffle("a", twitch_stream_detail=samples) >= 4000
    assert (
        measure_load_shuffle(
            "b",
            twitch_stream=[("late", "one", start)],
            twitch_stream_detail=samples[:1],
        )
        < 400
    )

    sources = Sources.parquet(spark, warehouse_dir)
    stored_df = sources.warehouse.stored_samples()
    expected = [("late", "b", start.date(), 2001), ("lost", "waiting-a", None, 2000)]
    assert_same_rows(
        stored_df.groupBy("stream_id", "delivery", "start_day").count(), expected
    )
    assert (
        sources.warehouse.samples_of(sources.broadcasts(), sources.broadcasts()).count()
        == 2001
    )
