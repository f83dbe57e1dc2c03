"""Streaming tables are updated by late-arriving rows and recover from mid-batch failures."""

from contextlib import closing
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bannercast.rules import DEFAULT_AS_OF
from bannercast.sources.tables import Sources
from bannercast.storage.table import VersionedTable
from bannercast.streaming.ads import AdSessions, AdTargets
from bannercast.streaming.engagement import (
    DailyClicks,
    LatestFollowers,
    UnmatchedClicks,
)
from bannercast.streaming.job import COARSE_LAYOUT
from bannercast.streaming.profiles import LiveProfiles
from bannercast.streaming.rolling import RollingProfiles
from bannercast.streaming.samples import BroadcastBoard, SampleIngest, SurgeAlerts
from tests.creators import Broadcast, Creator, build_creator_tables, write_creators
from tests.support import at, write_rows, write_tables

DAY = 86400


def timestamp_at(seconds: float):
    """Return a timestamp offset from midnight, so nearby rows can span a partition boundary."""
    return at("2024-01-11", seconds)


def ticks(*offsets, creator="one"):
    return [(creator, timestamp_at(offset), "CPM") for offset in offsets]


def sample(seconds, viewer_count, stream_id="one/0"):
    return (stream_id, viewer_count, "g1", timestamp_at(seconds))


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes landing files, runs a new job instance and returns it."""
    static_dir = write_creators(tmp_path / "static", one=Creator(), two=Creator())

    def run_job(job_class, *args, **feeds):
        for table in job_class.feeds:
            path = tmp_path / "landing" / table / f"{uuid4().hex}.parquet"
            write_rows(path, table, feeds.get(table, []))
        job = job_class(
            spark, Sources.parquet(spark, static_dir), f"{tmp_path}/job", *args
        )
        job.start(f"{tmp_path}/landing").awaitTermination()
        return job

    return run_job


def rows(job, *columns) -> list[tuple]:
    return sorted(job.read().select(*columns).collect())


def test_failure_between_table_writes_does_not_double_count(deliver, monkeypatch):
    original_replace = VersionedTable.replace

    def fail_on_last_table(table, *args, **kwargs):
        if table.path.endswith("/ad_targets"):
            raise OSError("made up for the test")
        original_replace(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(VersionedTable, "replace", fail_on_last_table)
        deliver(AdTargets, campaign_log=ticks(*range(7)))
    assert rows(deliver(AdTargets), "creator_id", "ticks") == [("one", 7)]


def test_target_expires_when_event_time_reaches_cutoff(deliver):
    recent_ticks = ticks(*[31 * DAY - 1] * 7, creator="two")
    job = deliver(AdTargets, campaign_log=ticks(*range(7)) + recent_ticks)
    assert rows(job, "creator_id", "ticks") == [("one", 7), ("two", 7)]
    job = deliver(AdTargets, campaign_log=ticks(31 * DAY, creator="unknown"))
    assert rows(job, "creator_id", "as_of") == [("two", timestamp_at(31 * DAY))]


def test_late_click_rewrites_only_its_date_partition(deliver):
    job = deliver(
        DailyClicks,
        click_tracking=[("one", timestamp_at(0)), ("one", timestamp_at(20 * DAY))],
    )
    before = job.table.current().folders
    job = deliver(DailyClicks, click_tracking=[("one", timestamp_at(5))])
    assert rows(job, "last_at", "clicks") == [
        (timestamp_at(5), 2),
        (timestamp_at(20 * DAY), 1),
    ]
    assert job.table.current().folders["2024-01-31"] == before["2024-01-31"]


def test_late_tick_merges_two_sessions(deliver):
    offsets = range(900, 3 * DAY, 600)
    job = deliver(AdSessions, campaign_log=ticks(-600, *offsets, 9 * DAY))
    assert rows(job, "ticks") == [(1,), (1,), (len(offsets),)]
    before = job.table.current().folders
    job = deliver(AdSessions, campaign_log=ticks(100))
    assert rows(job, "started_at", "ticks") == [
        (timestamp_at(-600), len(offsets) + 2),
        (timestamp_at(9 * DAY), 1),
    ]
    assert (
        job.table.current().folders["2024-01-20_2024-01-20"]
        == before["2024-01-20_2024-01-20"]
    )


def test_late_tick_matches_previously_unmatched_clicks(deliver):
    clicks = [("one", timestamp_at(offset)) for offset in (-601, -600, 600, 601, 601)]
    assert len(rows(deliver(UnmatchedClicks, click_tracking=clicks), "clicked_at")) == 4
    job = deliver(UnmatchedClicks, campaign_log=ticks(0))
    assert rows(job, "clicked_at", "clicks") == [
        (timestamp_at(-601), 1),
        (timestamp_at(601), 2),
    ]


def test_failed_and_stale_responses_do_not_overwrite_follower_count(deliver):
    def make_response(day, body):
        return ("twitch", "one", timestamp_at(day * DAY), body)

    deliver(LatestFollowers, follower_response=[make_response(0, '{"total": 5}')])
    next_batch = [make_response(14, "<html>"), make_response(-14, '{"total": 9}')]
    job = deliver(LatestFollowers, follower_response=next_batch)
    assert rows(job, "followers", "succeeded_at", "attempted_at") == [
        (5, timestamp_at(0), timestamp_at(14 * DAY))
    ]


def test_late_sample_revises_surge_alert(deliver):
    job = deliver(
        SurgeAlerts, twitch_stream_detail=[sample(-300, 50), sample(100, 150)]
    )
    assert rows(job, "sampled_at", "previous_viewer") == [(timestamp_at(100), 50)]
    job = deliver(SurgeAlerts, twitch_stream_detail=[sample(-100, 160)])
    assert rows(job, "sampled_at", "previous_viewer") == [(timestamp_at(-100), 50)]


def test_inactive_broadcast_times_out_and_late_sample_reactivates_it(deliver):
    deliver(BroadcastBoard, twitch_stream_detail=[sample(-300, 10)])
    job = deliver(BroadcastBoard, twitch_stream_detail=[sample(301, 1, "two/0")])
    assert rows(job, "stream_id", "is_live") == [("one/0", False), ("two/0", True)]
    job = deliver(BroadcastBoard, twitch_stream_detail=[sample(1, 20)])
    assert rows(job, "mean_viewer", "is_live") == [(1.0, True), (15.0, True)]


def test_ingest_drops_late_duplicates_and_quarantines_null_stream_ids(deliver):
    deliver(SampleIngest, twitch_stream_detail=[sample(0, None), sample(20 * DAY, 1)])
    late_samples = [
        sample(0, None),
        sample(0, 7),
        sample(0, 7, None),
        sample(0, 7, None),
    ]
    job = deliver(SampleIngest, twitch_stream_detail=late_samples)
    assert rows(job, "sampled_at", "label") == [
        (timestamp_at(day * DAY), "체스") for day in (0, 0, 20)
    ]
    assert job.quarantine.read().select("stream_id", "copies").collect() == [(None, 2)]


def test_reused_job_picks_up_new_broadcasts(spark, tmp_path):
    static_dir = write_creators(tmp_path / "static")
    job = SampleIngest(spark, Sources.parquet(spark, static_dir), f"{tmp_path}/job")
    for name in ("first", "second"):
        broadcasts_path = tmp_path / "static/twitch_stream.parquet"
        write_rows(
            broadcasts_path,
            "twitch_stream",
            [(name, f"{name} channel", timestamp_at(0))],
        )
        for table in job.feeds:
            write_rows(
                tmp_path / f"landing/{table}/{name}.parquet",
                table,
                [sample(0, 1, name)],
            )
        job.start(f"{tmp_path}/landing").awaitTermination()
    channels_df = job.read().filter("platform = 'twitch'").select("streamer_id")
    assert sorted(channels_df.collect()) == [("first channel",), ("second channel",)]


def test_profile_is_added_when_ticks_arrive_and_removed_when_exposure_drops(deliver):
    def update_profiles(**feeds):
        return rows(
            deliver(LiveProfiles, DEFAULT_AS_OF, **feeds), "creator_id", "followers"
        )

    assert update_profiles(
        **build_creator_tables(one=Creator(ticks=0), two=Creator())
    ) == [("two", 0)]
    assert update_profiles(campaign_log=ticks(*range(7))) == [("one", 0), ("two", 0)]
    assert update_profiles(
        twitch_stream_detail=[sample(0, 100)] * 100,
        follower_response=[("twitch", "two", timestamp_at(0), '{"total": 5}')],
    ) == [("two", 5)]
    with pytest.raises(ValueError, match="as of 2024-02-01"):
        deliver(LiveProfiles, at("2024-02-02"))
    # A restart without an explicit as-of timestamp uses the stored one.
    assert rows(deliver(LiveProfiles), "creator_id") == [("two",)]


def test_rolling_profiles_wait_for_broadcasts_and_expire_by_event_time(deliver):
    older_creator = Creator([Broadcast(start="2024-01-05 20:00")])
    feeds = build_creator_tables(one=older_creator, two=Creator())
    broadcasts = feeds.pop("twitch_stream")
    assert rows(deliver(RollingProfiles, **feeds), "creator_id") == []
    job = deliver(RollingProfiles, twitch_stream=broadcasts)
    assert rows(job, "creator_id") == [("one",), ("two",)]
    assert job.tallies.read().filter("is_known IS NULL").isEmpty()

    month_later = at("2024-02-10 19:59:59")
    job = deliver(RollingProfiles, campaign_log=[("unknown", month_later, "CPM")])
    assert rows(job, "creator_id", "as_of") == [("two", month_later)]
    assert job.tallies.read().filter("samples > 0").select("stream_id").collect() == [
        ("two/0",)
    ]
    job = deliver(
        RollingProfiles, campaign_log=[("unknown", at("2024-02-10 20:00"), "CPM")]
    )
    assert rows(job, "creator_id") == []


def test_rolling_profiles_rewind_window_recover_and_purge_expired_data(
    spark, tmp_path, monkeypatch
):
    high_viewership = Broadcast([(18, "g1", 900)], "2024-02-29 20:00")
    baseline = Broadcast(start="2024-03-10")
    tables = build_creator_tables(
        one=Creator([high_viewership, baseline], ticked_at="2024-03-10", clicks=[])
    )
    tables["click_tracking"] = [("one", at("2024-02-29 20:00"))] * 5 + [
        ("one", at("2024-03-10"))
    ]
    sources = Sources.parquet(spark, write_tables(tmp_path / "in", **tables))

    def inject_failure(*args, **kwargs):
        raise OSError("made up for the test")

    def process_tick(batch_id: int, event_time: str) -> list[tuple]:
        batch_dir = write_tables(
            tmp_path / uuid4().hex, campaign_log=[("other", at(event_time), "CPM")]
        )
        job.process(job.events(Sources.parquet(spark, batch_dir)), batch_id)
        return rows(job, "viewer", "peakview", "ctr")

    with closing(
        RollingProfiles(spark, sources, f"{tmp_path}/job", layout=COARSE_LAYOUT)
    ) as job:
        job.process(job.events(sources), 0)
        with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
            patch.setattr(job.table, "replace", inject_failure)
            process_tick(1, "2024-03-29 23:00")
        assert process_tick(1, "2024-03-29 23:00") == [(100, 100, 1)]
        # March 30 minus one month is also February 29, so the window start moves backward.
        assert process_tick(2, "2024-03-30 01:00") == [(500, 900, 3)]
        with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
            patch.setattr(
                job.activity,
                "remove_superseded",
                lambda grace: grace or inject_failure(),
            )
            process_tick(3, "2024-04-01 00:00")
        assert (
            process_tick(3, "2024-04-01 00:00")
            == process_tick(4, "2024-04-01 00:10")
            == [(100, 100, 1)]
        )
    for path in (tmp_path / "job").rglob("*.parquet"):
        records = pq.ParquetFile(path).read().to_pylist()
        for row in (
            row for record in records for row in record.get("rows") or [record]
        ):
            is_expired = "2024, 2, 29" in repr(row)
            assert not (
                is_expired and any(map(row.get, ["samples", "clicks", "peakview"]))
            )
