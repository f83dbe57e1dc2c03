"""Tests that profile merges, label versioning and backfills are idempotent."""

import pytest

from bannercast.jobs.history import LabelHistory, ProfileMirror, profile_backfill
from bannercast.plans.profiles import PROFILE_SCHEMA
from tests.creators import Creator, write_creators
from tests.support import assert_same_rows, at, make_df

MONDAYS = [at(f"2024-01-{day:02d} 12:00") for day in (8, 15, 22, 29)]


@pytest.fixture
def profiles(spark):
    """Return a factory that builds one synthetic profile per creator with the given content."""

    def make_profiles(platform="twitch", **content_by_creator):
        rows = [
            (
                platform,
                0,
                1,
                1,
                10,
                60,
                120,
                content,
                "저녁",
                "{}",
                "{}",
                10,
                1.0,
                creator,
            )
            for creator, content in content_by_creator.items()
        ]
        return make_df(spark, rows, f"platform string, {PROFILE_SCHEMA}")

    return make_profiles


def test_merge_applies_and_logs_changes_once(spark, tmp_path, profiles):
    mirror = ProfileMirror(spark, str(tmp_path))
    mirror.table.replace(
        profiles(a="x", b="x", c="x").union(profiles("afreeca", e="x"))
    )
    incoming_df = profiles(a="x", b="y", d="x")
    expected_changes = [("b", "update"), ("c", "delete"), ("d", "insert")]

    result_df = mirror.merge(incoming_df).select("creator_id", "change_type")
    assert_same_rows(result_df, [("a", "same"), ("e", "same"), *expected_changes])
    assert {row.change_type for row in mirror.merge(incoming_df).collect()} == {"same"}
    assert mirror.table.current().number == 2
    assert_same_rows(mirror.table.read(), incoming_df.union(profiles("afreeca", e="x")))
    assert_same_rows(
        mirror.changes.read().select("creator_id", "change_type"), expected_changes
    )


def test_label_history_closes_versions_on_change_or_gap(spark, tmp_path, profiles):
    history = LabelHistory(spark, str(tmp_path))
    week1, week2, week3, _ = MONDAYS
    history.apply(profiles(steady="x", changing="x", pausing="x"), week1)
    for _ in range(2):
        history.apply(profiles(steady="x", changing="y"), week2)
    history.apply(profiles(steady="x", changing="y", pausing="x"), week3)
    assert_same_rows(
        history.table.read().select(
            "creator_id", "valid_from", "valid_to", "content", "runs"
        ),
        [
            ("steady", week1, None, "x", 3),
            ("changing", week1, week2, "x", 1),
            ("changing", week2, None, "y", 2),
            ("pausing", week1, week2, "x", 1),
            ("pausing", week3, None, "x", 1),
        ],
    )
    with pytest.raises(ValueError, match="older"):
        history.apply(profiles(), at("2024-01-16"))


def test_backfill_rerun_overwrites_only_requested_dates(spark, tmp_path):
    old_data_dir = write_creators(tmp_path / "before", old=Creator())
    new_data_dir = write_creators(tmp_path / "after", new=Creator())
    profile_backfill(spark, old_data_dir, MONDAYS[:3], f"{tmp_path}/out")
    history_df = profile_backfill(spark, new_data_dir, MONDAYS[2:3], f"{tmp_path}/out")
    # The first Monday precedes all activity, so it has no profiles.
    expected = [(MONDAYS[1], "old"), (MONDAYS[2], "new")]
    assert_same_rows(history_df.select("as_of", "creator_id"), expected)

    no_creators_dir = write_creators(tmp_path / "nobody")
    history_df = profile_backfill(
        spark, no_creators_dir, MONDAYS[1:2], f"{tmp_path}/out"
    )
    assert_same_rows(history_df.select("as_of", "creator_id"), expected[1:])
