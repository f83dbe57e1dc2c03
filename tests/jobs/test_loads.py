"""Tests that the archive, rollup and quarantine loads neither lose nor double-count rows."""

import json
from datetime import date

from bannercast.jobs.archive import SampleArchive, sample_archive_load
from bannercast.jobs.repair import sample_gap_repair, get_sample_quarantine
from bannercast.jobs.retention import source_retention_sweep
from bannercast.jobs.rollup import HourlyRollup, profiles_from_rollup
from bannercast.jobs.validation import get_quarantine_table, source_validation
from tests.support import assert_same_rows, at, list_data_files, make_df, write_tables

SUNDAY = at("2024-01-14 23:00")
MONDAY = at("2024-01-15 00:00")


def test_reload_leaves_other_date_partitions_unchanged(spark, tmp_path):
    samples = [("s", 1, "g", SUNDAY), ("s", 2, "g", MONDAY), ("s", 4, "g", None)]
    first_dir = write_tables(tmp_path / "first", twitch_stream_detail=samples)
    second_dir = write_tables(tmp_path / "second", twitch_stream_detail=samples * 2)
    archive_dir = f"{tmp_path}/archive"
    sunday_partition = (
        tmp_path / "archive/samples/platform=twitch/sample_date=2024-01-14"
    )

    sample_archive_load(spark, first_dir, reload=None, output_dir=archive_dir)
    files = list_data_files(sunday_partition)
    summary = sample_archive_load(
        spark, second_dir, reload=MONDAY.date(), output_dir=archive_dir
    )
    assert files and list_data_files(sunday_partition) == files
    expected = [(date(2024, 1, 14), 1, 1), (date(2024, 1, 15), 2, 4)]
    assert_same_rows(summary.select("sample_date", "samples", "viewer_sum"), expected)
    assert SampleArchive(spark, archive_dir).quarantine.read().collect() == [
        ("twitch", *samples[2])
    ]


def test_reload_drops_partition_of_platform_with_no_samples(spark, tmp_path):
    samples = [("s", 1, "g", SUNDAY), ("s", 2, "g", MONDAY)]
    for name, afreeca_samples in [("first", samples), ("second", [])]:
        tables = {
            "twitch_stream_detail": samples,
            "afreeca_broad_detail": afreeca_samples,
        }
        data_dir = write_tables(tmp_path / name, **tables)
        summary = sample_archive_load(
            spark, data_dir, MONDAY.date(), f"{tmp_path}/archive"
        )
    expected = [
        ("twitch", SUNDAY.date()),
        ("twitch", MONDAY.date()),
        ("afreeca", SUNDAY.date()),
    ]
    assert_same_rows(summary.select("platform", "sample_date"), expected)


def test_retention_sweep_is_lossless_and_idempotent(spark, tmp_path):
    old = [("one", at("2024-01-01 12:00"))] * 2
    recent = [("one", MONDAY), ("one", None)]
    data_dir = write_tables(tmp_path / "in", click_tracking=old + recent)
    out = tmp_path / "out"
    for _ in range(2):
        source_retention_sweep(spark, data_dir, output_dir=str(out))
    for subdir, expected in [("kept", recent), ("expired", old)]:
        df = spark.read.parquet(f"{out}/{subdir}/click_tracking.parquet")
        assert_same_rows(df.select("creator_id", "clicked_at"), expected)


def test_retention_sweep_archives_only_new_rows_from_changed_files(spark, tmp_path):
    old = ("one", at("2024-01-01"))
    older = (None, at("2023-06-01"))
    recent = ("one", MONDAY)
    undated = ("s", 1, "g", None)

    def run_sweep(
        clicks: list, samples: list, as_of: str = "2024-02-01 12:00"
    ) -> list[list]:
        tables = {"click_tracking": clicks, "twitch_stream_detail": samples}
        data_dir = write_tables(
            tmp_path / "in", **tables, twitch_stream=[("s", "c", old[1])]
        )
        counts = source_retention_sweep(
            spark, data_dir, at(as_of), f"{tmp_path}/out"
        ).collect()
        assert (
            sum(row.kept_rows + row.expired_rows for row in counts)
            == len(clicks + samples) + 1
        )
        archives = (
            spark.read.parquet(f"{tmp_path}/out/expired/{name}.parquet")
            for name in tables
        )
        return [row for df in archives for row in df.drop("sweep").collect()]

    assert_same_rows(run_sweep([old, old, recent], [undated]), [old, old, undated])
    archived = [old, old, old, older, undated, undated]
    assert_same_rows(run_sweep([recent, older, old, old, old], [undated] * 2), archived)
    # The retained row expires and is archived a month later.
    assert_same_rows(run_sweep([recent], [], "2024-03-01"), [*archived, recent])


def test_gap_repair_interpolates_missing_samples_and_invalid_readings(spark, tmp_path):
    def timestamp(seconds):
        return at("2024-01-14 23:55", seconds)

    readings = [
        (0, None, "a"),
        (200, 10, "b"),
        (200, 10, None),
        (700, -1, "c"),
        (1000.5, 50, "d"),
    ]
    samples = [
        ("s", viewer, game, timestamp(offset)) for offset, viewer, game in readings
    ]
    samples += [("s", None, "e", timestamp(20_000)), ("s", 1, "f", None)]
    data_dir = write_tables(tmp_path / "in", twitch_stream_detail=samples)
    slope = 40 / 800.5
    assert_same_rows(
        sample_gap_repair(spark, data_dir, str(tmp_path)).drop("platform", "stream_id"),
        [
            (timestamp(0), "a", 10.0, "unread"),
            (timestamp(200), "b", 10.0, "read"),
            (timestamp(400), "b", 10 + 200 * slope, "inserted"),
            (timestamp(700), "c", 10 + 500 * slope, "unread"),
            (timestamp(900), "c", 10 + 700 * slope, "inserted"),
            (timestamp(1000.5), "d", 50.0, "read"),
            (timestamp(20_000), "e", 50.0, "unread"),
        ],
    )
    assert get_sample_quarantine(spark, str(tmp_path)).read().count() == 1


def test_gap_repair_writes_plain_parquet_and_overwrites_on_rerun(spark, tmp_path):
    for viewer in (10, 20):
        samples = [("s", viewer, "g", MONDAY)]
        data_dir = write_tables(tmp_path / f"in{viewer}", twitch_stream_detail=samples)
        sample_gap_repair(spark, data_dir, f"{tmp_path}/out")
    stored_df = spark.read.parquet(f"{tmp_path}/out/repaired_samples")
    assert_same_rows(stored_df, [("twitch", "s", MONDAY, "g", 20.0, "read")])


def test_rollup_merge_is_idempotent_across_restarts(spark, tmp_path):
    def merge(delivery_id, *readings):
        rows = [
            ("twitch", "s", viewer, "g", sampled_at) for viewer, sampled_at in readings
        ]
        base_schema = "platform string, stream_id string, viewer int, game_id string"
        samples = make_df(spark, rows, f"{base_schema}, sampled_at timestamp_ntz")
        return HourlyRollup(spark, str(tmp_path)).merge(delivery_id, samples)

    assert merge("first", (5, SUNDAY), (None, MONDAY), (9, None))
    assert merge("late", (7, at("2024-01-14 23:59:59")))
    assert not merge("first", (5, SUNDAY))
    assert_same_rows(
        HourlyRollup(spark, str(tmp_path))
        .table.read()
        .drop("platform", "stream_id", "game_id"),
        [(SUNDAY, 2, 2, 12, 7), (MONDAY, 1, 0, 0, None), (None, 1, 1, 9, 9)],
    )


def test_invalid_rows_are_quarantined_per_failed_check(spark, tmp_path):
    clicks = [("known", MONDAY), *[("stranger", None)] * 3]
    data_dir = write_tables(
        tmp_path / "in", creator_info=[("known", None, None)], click_tracking=clicks
    )
    assert source_validation(spark, data_dir, output_dir=str(tmp_path)).count() == 25
    rows = get_quarantine_table(spark, str(tmp_path)).read().collect()
    assert {row.check_name: row.copies for row in rows} == dict(
        orphan=3, null_time=3, repeat=2
    )
    for row in rows:
        assert row.table_name == "click_tracking"
        assert json.loads(row.row) == {"creator_id": "stranger", "clicked_at": None}
