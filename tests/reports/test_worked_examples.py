"""Check reports on small synthetic datasets against hand-computed results."""

from datetime import date

from bannercast.reports.clicks import click_attribution
from bannercast.reports.delivery import delivered_impressions
from bannercast.reports.feed_health import follower_refetch_list, sampling_outages
from bannercast.reports.marketplace import allocate_budget
from tests.creators import Creator, build_creator_tables
from tests.support import assert_same_rows, at, make_df, write_tables

EPSILON_SECONDS = 1e-6


def timestamp_at(offset_seconds: float):
    """Return the timestamp `offset_seconds` from 2024-01-11 00:00."""
    return at("2024-01-11", offset_seconds)


CHANNELS = {
    "creator_info": [("both", "t", "a"), ("no channel", None, None)],
    "twitch_stream": [("s1", "t", None), ("s2", "t", timestamp_at(0))],
    "afreeca_broad": [("s1", "a", timestamp_at(0))],
}


def test_click_attribution_tie_breaking(spark, tmp_path):
    twitch_samples = [
        ("s1", 1, "latest", timestamp_at(0)),
        ("s2", 999, "earlier", timestamp_at(-1)),
        ("s2", 999, None, timestamp_at(1)),
        ("s1", None, "unread", timestamp_at(10_000)),
        ("s2", -1, "best watched", timestamp_at(10_000)),
        ("s1", 5, "a", timestamp_at(20_000)),
        ("s1", 5, "9", timestamp_at(30_000)),
        ("s2", 5, "10", timestamp_at(30_000)),
    ]
    click_offsets = [1, 1, 10_000, 20_300, 30_600, 30_600 + EPSILON_SECONDS, -2]
    clicks = [("both", timestamp_at(offset)) for offset in click_offsets]
    clicks += [
        (creator, timestamp_at(1)) for creator in ("no channel", "unknown", None)
    ]
    data_dir = write_tables(
        tmp_path,
        **CHANNELS,
        twitch_stream_detail=twitch_samples,
        afreeca_broad_detail=[("s1", 5, "z", timestamp_at(20_000))],
        click_tracking=clicks,
    )
    assert_same_rows(
        click_attribution(spark, data_dir),
        [
            ("twitch", "latest", 2, 1),
            ("twitch", "best watched", 1, 1),
            ("afreeca", "z", 1, 1),
            ("twitch", "10", 1, 1),
            ("none", "", 4, 3),
        ],
    )


def test_delivered_impressions_time_boundaries(spark, tmp_path):
    samples = [
        ("s1", 10, None, timestamp_at(-300)),
        ("s2", 30, "g", timestamp_at(-300)),
        ("s1", -1, "g", timestamp_at(0)),
    ]
    tick_offsets = [-300 - EPSILON_SECONDS, -300, 300, 300, 300 + EPSILON_SECONDS]
    log_rows = [("both", timestamp_at(offset), "CPM") for offset in tick_offsets]
    log_rows += [
        ("both", timestamp_at(0), "cpm"),
        ("no channel", timestamp_at(0), "CPM"),
    ]
    data_dir = write_tables(
        tmp_path, **CHANNELS, twitch_stream_detail=samples, campaign_log=log_rows
    )
    assert_same_rows(
        delivered_impressions(spark, data_dir),
        [
            ("twitch", "both", date(2024, 1, 10), 2, 1, 30, 60),
            ("twitch", "both", date(2024, 1, 11), 3, 1, 60, 120),
            ("afreeca", "both", date(2024, 1, 10), 2, 2, 0, 0),
            ("afreeca", "both", date(2024, 1, 11), 3, 3, 0, 0),
        ],
    )


def test_outage_requires_broadcast_spanning_the_gap(spark, tmp_path):
    offsets = {
        "long": [-700, -100, 500.5],
        "short": [-400, 600],
        "ended": [-200],
        "later": [9000],
    }
    samples = [
        (stream_id, 1, "g", timestamp_at(offset))
        for stream_id in offsets
        for offset in offsets[stream_id]
    ]
    data_dir = write_tables(
        tmp_path, twitch_stream_detail=[*samples * 2, (None, 1, "g", timestamp_at(0))]
    )
    expected = [("twitch", timestamp_at(-100), timestamp_at(500.5), 600.5, 2)]
    assert sampling_outages(spark, data_dir).collect() == expected


def test_budget_above_creator_capacity_is_redistributed(spark):
    tied_creators = [("twin", 1, 100), ("other twin", 1, 100)]
    rows = [("small", 10, 5), *tied_creators, ("big", 2, 205), ("off", 9, 0)]
    schema = "platform string, creator_id string, ctr long, impression long"
    profiles = make_df(spark, [("twitch", *row) for row in rows], schema)
    # The budget is 410 (half of 820). "small" is capped at 10, leaving 100 per remaining click.
    expected = [("small", 10.0), ("twin", 100.0), ("other twin", 100.0), ("big", 200.0)]
    assert_same_rows(allocate_budget(profiles).select("creator_id", "spend"), expected)


def test_follower_refetch_reasons(spark, tmp_path):
    week_ago = at("2024-01-25 12:00")
    valid_body = '{"total": 5}'
    creator_ids = ["never", "failed", "stale", "just fresh", "retried"]
    tables = build_creator_tables(
        **dict.fromkeys(creator_ids, Creator()), no_profile=Creator(clicks=[])
    )
    tables["follower_response"] = [
        ("twitch", "failed", week_ago, valid_body),
        ("twitch", "failed", at("2024-01-30"), "<html>"),
        ("twitch", "stale", at("2024-01-25 11:59:59"), valid_body),
        ("twitch", "just fresh", week_ago, valid_body),
        *(("twitch", "retried", week_ago, body) for body in (None, valid_body)),
    ]
    assert_same_rows(
        follower_refetch_list(spark, write_tables(tmp_path, **tables)),
        [
            ("twitch", "never", "never_asked", None, 600),
            ("twitch", "failed", "failed", at("2024-01-30"), 600),
            ("twitch", "stale", "stale", at("2024-01-25 11:59:59"), 600),
        ],
    )
