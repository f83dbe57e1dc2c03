"""Test that models use their full input, without truncating a channel's categories or history."""

from datetime import date
from itertools import combinations

import numpy as np
import pytest

from bannercast.models.bundles import find_bundles
from bannercast.models.churn import select_training_days
from bannercast.models.forecasts import hourly_audience_forecast
from bannercast.models.lookalikes import find_lookalikes
from bannercast.models.recommendations import recommend_categories
from bannercast.sources.tables import Sources
from tests.support import at, make_df, write_tables

COUNTS_SCHEMA = "platform string, streamer_id string, game_id string, samples long"
WEEK = 7 * 86400


def make_counts_df(spark, mixes: dict[str, dict[str, int]]):
    rows = [
        ("twitch", channel, *entry)
        for channel, mix in mixes.items()
        for entry in mix.items()
    ]
    return make_df(spark, rows, COUNTS_SCHEMA)


def test_lookalike_accuracy_with_many_evenly_weighted_categories(spark, shared):
    rng = np.random.default_rng(0)
    rows = []
    exact_similarities = {}
    for num_nonzero, num_categories in [(10, 60), (12, 100), (8, 30)]:
        mixes, platform = (
            np.zeros((600, num_categories), int),
            f"{num_nonzero} of {num_categories}",
        )
        for mix in mixes:
            mix[rng.choice(num_categories, num_nonzero, replace=False)] = rng.integers(
                18, 61, num_nonzero
            )
        rows += [
            (platform, str(n), str(g), int(mixes[n, g])) for n, g in np.argwhere(mixes)
        ]
        unit_vectors = mixes / np.linalg.norm(mixes, axis=1, keepdims=True)
        exact_similarities[platform] = -np.sort(-unit_vectors @ unit_vectors.T)

    lookalikes_df = find_lookalikes(make_df(spark, rows, COUNTS_SCHEMA)).toPandas()
    assert len(lookalikes_df) == 3 * 600 * 5 and len(list(shared.iterdir())) == 1
    for platform, platform_df in lookalikes_df.groupby("platform"):
        expected = exact_similarities[platform][
            platform_df.streamer_id.astype(int), platform_df.place
        ]
        assert np.mean(platform_df.similarity >= expected - 0.02) >= 0.95


@pytest.mark.parametrize(
    "sixth, suggested", [("x", "goes with x"), ("y", "goes with y")]
)
def test_least_frequent_category_affects_recommendations(spark, sixth, suggested):
    mixes = {name: {name: 20, f"goes with {name}": 20} for name in "xy"}
    mixes["asking"] = dict.fromkeys("abcde", 100) | {sixth: 20}
    recommendations_df = recommend_categories(make_counts_df(spark, mixes), places=1)
    assert (
        recommendations_df.where("streamer_id = 'asking'").first().game_id == suggested
    )


def test_channel_with_all_categories_adds_no_itemsets(spark):
    """Guard against a combinatorial explosion: 900 categories have 27 billion 4-item subsets."""
    itemsets = [[f"{n:03}{letter}" for letter in "abcd"] for n in range(225)]
    mixes = {
        f"{items[0]}{suffix}": dict.fromkeys(items, 18)
        for items in itemsets
        for suffix in "12"
    }
    mixes["wide"] = {category: 18 for items in itemsets for category in items}
    actual = (
        find_bundles(make_counts_df(spark, mixes))
        .select("game_ids", "channels")
        .collect()
    )
    subsets = (
        subset
        for items in itemsets
        for size in (2, 3, 4)
        for subset in combinations(items, size)
    )
    assert sorted(actual) == sorted((",".join(subset), 3) for subset in subsets)


def test_hourly_forecast_trains_on_full_history(spark, tmp_path):
    samples = [
        ("s", 180, "g", at("2024-01-25", 3600 * hour - 20 * WEEK))
        for hour in range(168)
    ]
    data_dir = write_tables(
        tmp_path,
        creator_info=[("one", "t", None)],
        twitch_stream=[("s", "t", None)],
        twitch_stream_detail=samples,
    )
    forecast = (
        hourly_audience_forecast(spark, data_dir)
        .groupBy("platform", "predicted")
        .count()
    )
    assert sorted(forecast.collect()) == [("afreeca", 0, 168), ("twitch", 10, 168)]


def test_churn_model_trains_on_every_complete_week(spark, tmp_path):
    log = [("one", at("2024-01-17", -week * WEEK), "CPM") for week in range(-2, 20)]
    sources = Sources.parquet(spark, write_tables(tmp_path, campaign_log=log))
    days = select_training_days(sources, date(2024, 1, 18))
    assert (len(days), days[0], days[-1]) == (15, date(2023, 9, 28), date(2024, 1, 4))
