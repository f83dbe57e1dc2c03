"""Check profiles against hand-computed values to catch bugs shared by a plan and its SQL."""

import json

import pytest

from bannercast import ProfileRun, Rules, Sources
from bannercast.plans.run import open_run
from bannercast.reports.eligibility import explain_exclusions
from bannercast.sources.platforms import AFREECA, PLATFORMS
from tests.creators import Broadcast, Creator, write_creators
from tests.support import at


def creator_with_broadcast_lengths(*lengths: int, ticks: int = 120) -> Creator:
    return Creator([Broadcast([(length, "g1", 100)]) for length in lengths], ticks)


def creator_with_category_counts(*counts: int) -> Creator:
    return Creator(
        [Broadcast([(count, game, 100) for count, game in zip(counts, "ABCDEFGHIJK")])]
    )


def creator_with_hourly_samples(samples_by_hour: dict[int, int]) -> Creator:
    return Creator(
        [
            Broadcast([(count, "g1", 100)], f"2024-01-10 {hour:02d}:30", step=0)
            for hour, count in samples_by_hour.items()
        ]
    )


MOSTLY_UNLISTED = [Broadcast([(36, "unlisted", 900), (18, "g1", 30)])]
PARTLY_UNLISTED = [Broadcast([(18, "unlisted", 900), (36, "g1", 30), (50, None, 5000)])]

CREATORS = {
    "complete": Creator(
        [
            Broadcast([(72, "g1", 100), (36, "g2", 160)], "2024-01-10 20:00"),
            Broadcast([(45, "g1", 48), (9, "g3", 54)], "2024-01-12 22:00"),
        ],
        ticks=40,
        clicks=[3, 0, 2],
        body='{"total": 1234}',
    ),
    "six_ticks": Creator(ticks=6),
    "seven_ticks": Creator(ticks=7),
    "ticks_on_cutoff": Creator(ticked_at="2024-01-01 12:00"),
    "ticks_after_run": Creator(ticked_at="2024-02-03 12:00"),
    "started_on_cutoff": Creator([Broadcast(start="2024-01-01 12:00")]),
    "never_on_air": Creator([]),
    "on_gate": creator_with_broadcast_lengths(180, ticks=18),
    "above_gate": creator_with_broadcast_lengths(180, ticks=19),
    "rounded_over_gate": creator_with_broadcast_lengths(69, ticks=7),
    "above_cap": creator_with_broadcast_lengths(18, ticks=12),
    "long_enough": creator_with_broadcast_lengths(2, 34),
    "too_short": creator_with_broadcast_lengths(2, 33),
    "unclicked": Creator(clicks=[]),
    "unmeasured": Creator([Broadcast([(18, "g1", None)])]),
    "half_measured": Creator([Broadcast([(18, "g1", None), (18, "g1", 10)])]),
    "huge": Creator([Broadcast([(36, "g1", 2**31 - 1)])]),
    "strict": Creator(MOSTLY_UNLISTED),
    "led_by_unlisted": Creator(MOSTLY_UNLISTED, platforms=[AFREECA]),
    "lenient": Creator(PARTLY_UNLISTED, platforms=[AFREECA]),
    "on_both": Creator(
        [Broadcast([(72, "g1", 9)])], 12, clicks=[1, 1, 2], platforms=PLATFORMS
    ),
    "scattered": creator_with_category_counts(17, 17),
    "barely_shown": creator_with_category_counts(18, 17),
    "over_coverage": creator_with_category_counts(180, 20),
    "on_coverage": creator_with_category_counts(160, 40),
    "sums_to_coverage": creator_with_category_counts(46, 40, 40, 34, 20, 20),
    "on_floor": creator_with_category_counts(145, 19, 18, 18),
    "rounded_up": creator_with_category_counts(27, 27, 18),
    "all_small": creator_with_category_counts(*[18] * 11),
    "night_owl": creator_with_hourly_samples({5: 23, 6: 40, 23: 5}),
    "noon": creator_with_hourly_samples({12: 18}),
    "tied_dayparts": creator_with_hourly_samples({18: 18, 5: 18}),
}


@pytest.fixture(scope="module")
def examples_dir(tmp_path_factory):
    return write_creators(tmp_path_factory.mktemp("examples"), **CREATORS)


@pytest.fixture(scope="module")
def profiles(spark, examples_dir):
    rows = open_run(spark, examples_dir).profiles.collect()
    return {(row.platform, row.creator_id): row for row in rows}


@pytest.fixture(scope="module")
def reasons(spark, examples_dir):
    rows = explain_exclusions(open_run(spark, examples_dir)).collect()
    return {row.creator_id: row.reason for row in rows}


def parse_chart_entries(chart_json: str) -> list[tuple]:
    return [tuple(entry.values()) for entry in json.loads(chart_json)["data"]]


def test_complete_profile_has_expected_values(profiles):
    assert profiles["twitch", "complete"].asDict() == {
        "platform": "twitch",
        "followers": 1234,
        "ctr": 3,
        "airtime": 4,
        "viewer": 84,
        "impression": 1492,
        "cost": 746,
        "content": "체스",
        "open_hour": "저녁, 새벽",
        "time_graph_data": '{"data":[{"hours":20,"sumtime":0.5},{"hours":21,"sumtime":0.5},'
        '{"hours":22,"sumtime":1.0},{"hours":23,"sumtime":1.0},{"hours":0,"sumtime":1.0},'
        '{"hours":1,"sumtime":0.5}]}',
        "contents_graph_data": '{"data":[{"gameName":"체스","percent":0.76},'
        '{"gameName":"Music","percent":0.24},{"gameName":"기타","percent":0.0}]}',
        "peakview": 160,
        "rip": 0.74,
        "creator_id": "complete",
    }


def test_excludes_only_ineligible_creators(profiles, reasons):
    excluded = {
        "six_ticks": "few_ticks",
        "ticks_on_cutoff": "few_ticks",
        "started_on_cutoff": "no_samples",
        "never_on_air": "no_samples",
        "on_gate": "low_exposure",
        "unclicked": "no_clicks",
        "too_short": "short_broadcasts",
        "unmeasured": "no_viewers",
        "scattered": "no_category",
        "led_by_unlisted": "unnamed_category",
    }
    assert reasons == dict.fromkeys(CREATORS, "published") | excluded
    assert {creator for _, creator in profiles} == CREATORS.keys() - excluded.keys()


@pytest.mark.parametrize(
    "creator, figures",
    {
        "above_gate": {"rip": 0.32},
        "rounded_over_gate": {"rip": 0.31},
        "above_cap": {"rip": 1.0},
        "long_enough": {"airtime": 1, "followers": 0},
        "half_measured": {"airtime": 2, "viewer": 10},
        "huge": {"impression": 12 * (2**31 - 1), "cost": 12 * (2**31 - 1)},
        "strict": {"airtime": 1, "peakview": 30, "content": "체스"},
        "night_owl": {"open_hour": "오전, 새벽"},
        "noon": {"open_hour": "오후"},
        "tied_dayparts": {"open_hour": "새벽, 저녁"},
    }.items(),
)
def test_profile_metrics(profiles, creator, figures):
    assert {name: profiles["twitch", creator][name] for name in figures} == figures


@pytest.mark.parametrize(
    "creator, shares, remainder",
    [
        ("barely_shown", [1.0], 0.0),
        ("over_coverage", [0.9], 0.1),
        ("on_coverage", [0.8, 0.2], 0.0),
        ("sums_to_coverage", [0.23, 0.2, 0.2, 0.17, 0.1], 0.1),
        ("on_floor", [0.72, 0.1], 0.18),
        ("rounded_up", [0.38, 0.38, 0.25], -0.01),
        ("all_small", [], 1.0),
    ],
)
def test_content_charts(profiles, creator, shares, remainder):
    expected = [*zip("ABCDE", shares), ("기타", remainder)]
    assert (
        parse_chart_entries(profiles["twitch", creator].contents_graph_data) == expected
    )
    assert profiles["twitch", creator].content == expected[0][0]


def test_hour_chart_starts_in_the_morning_and_omits_idle_hours(profiles):
    chart_json = profiles["twitch", "night_owl"].time_graph_data
    assert parse_chart_entries(chart_json) == [(6, 1.0), (23, 0.12), (5, 0.57)]


def test_afreeca_includes_unlisted_categories_with_null_name(profiles):
    profile = profiles["afreeca", "lenient"]
    assert (profile.airtime, profile.peakview) == (3, 900)
    assert parse_chart_entries(profile.contents_graph_data) == [
        ("체스", 0.67),
        (None, 0.33),
        ("기타", 0.0),
    ]


def test_ticks_and_clicks_are_fully_attributed_to_both_platforms(profiles):
    for platform in PLATFORMS:
        profile = profiles[platform.name, "on_both"]
        assert (profile.rip, profile.ctr) == (0.5, 2)


def test_custom_rules_override_defaults(spark, examples_dir):
    rules = Rules(
        lookback_months=2,
        max_exposure=0.5,
        min_category_samples=9,
        min_share=5,
        coverage=95,
        other_label="other",
        day_start_hour=0,
        top_dayparts=1,
        unit_price=10,
    )
    run = ProfileRun(Sources.parquet(spark, examples_dir), at("2024-03-01"), rules)
    profile = run.profiles.filter("creator_id = 'complete'").first()
    assert (profile.rip, profile.cost, profile.open_hour) == (0.5, 2520, "저녁")
    assert parse_chart_entries(profile.time_graph_data)[0] == (0, 1.0)
    assert parse_chart_entries(profile.contents_graph_data)[2:] == [
        ("Art", 0.06),
        ("other", 0.0),
    ]
