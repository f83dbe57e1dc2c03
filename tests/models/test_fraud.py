"""Test that injected fraud cases score highest and are attributed to the correct signal."""

import random

import pytest

from bannercast.models.fraud import ad_fraud_scores
from tests.creators import Broadcast, Creator, build_creator_tables
from tests.support import at, write_tables


def make_synthetic_creator(
    audience: int, followers: int, spikes: int = 0, sway: float = 0.2, **overrides
) -> Creator:
    """Build a creator with six broadcasts of varying audience; the first ``spikes`` end in a spike."""
    base_segments = [
        (8, "g1", round(audience * (1 + sway * step))) for step in (-1, 1, 0)
    ]
    broadcasts = [
        Broadcast(
            [*base_segments, (2, "g1", audience + 4000 * (day < spikes))],
            f"2024-01-1{day} 20:00",
        )
        for day in range(6)
    ]
    return Creator(broadcasts, 18, body=f'{{"total": {followers}}}', **overrides)


def test_flags_only_injected_fraud_cases(spark, tmp_path):
    rng = random.Random(1)
    audiences = [rng.randrange(20, 2000) for _ in range(60)]
    legitimate_creators = {
        f"honest{i}": make_synthetic_creator(
            size, size * rng.randrange(20, 80), clicks=[3, 1, 2]
        )
        for i, size in enumerate(audiences)
    }
    tables = build_creator_tables(
        **legitimate_creators,
        unknown_following=Creator(body="<html>"),
        never_measured=Creator(
            [Broadcast([(9, "g1", None), (9, "g1", -1)])], clicks=[9] * 20
        ),
        inflated=make_synthetic_creator(5000, 200),
        raided_once=make_synthetic_creator(100, 4000, spikes=1),
        spiking=make_synthetic_creator(100, 20_000, spikes=6),
        flat=make_synthetic_creator(100, 4000, sway=0.01),
        clicking=make_synthetic_creator(100, 4000),
        off_air=make_synthetic_creator(100, 4000),
    )
    tables["click_tracking"] += [
        ("clicking", at("2024-01-10 21:00", 2 * n)) for n in range(300)
    ]
    tables["campaign_log"] += [
        ("off_air", at("2024-01-12", 600 * n), "CPM") for n in range(200)
    ]

    rows = ad_fraud_scores(spark, write_tables(tmp_path, **tables)).collect()
    assert len(rows) == len(tables["creator_info"])
    assert {row.creator_id: row.main_sign for row in rows if row.fraud_score > 0.5} == {
        "inflated": "bought_viewers",
        "spiking": "bought_viewers",
        "flat": "bought_viewers",
        "clicking": "machine_clicks",
        "off_air": "off_air_billing",
    }


def test_scores_are_non_null_and_bounded(spark, data_dir):
    rows = ad_fraud_scores(spark, data_dir).collect()
    assert len({row.creator_id for row in rows}) == len(rows)
    for row in rows:
        assert None not in row
        signals = (row.bought_viewers, row.machine_clicks, row.off_air_billing)
        assert 0 <= min(signals) and row.fraud_score <= 1
        assert max(*signals, row.fraud_score) == pytest.approx(row.fraud_score)
