"""Check that a micro-batch reads and writes only the affected keys or partitions of a table."""

from collections import defaultdict
from contextlib import closing
from datetime import timedelta
from functools import partial
from itertools import product

import pytest

from bannercast.rules import DEFAULT_AS_OF
from bannercast.sources.tables import Sources
from bannercast.storage.table import VersionedTable
from bannercast.streaming.ads import AdSessions
from bannercast.streaming.engagement import LatestFollowers
from bannercast.streaming.job import COARSE_LAYOUT, PartitionLayout
from bannercast.streaming.profiles import LiveProfiles
from bannercast.streaming.rolling import RollingProfiles
from bannercast.streaming.samples import BroadcastBoard, SampleIngest, SurgeAlerts
from tests.creators import Broadcast, Creator, write_creators
from tests.support import at, write_tables

CREATORS = {
    f"c{n}": Creator(
        [Broadcast(start=f"2024-01-1{n % 4} 2{n % 3}:00")],
        ticked_at=f"2024-01-1{n % 4} 20:00",
        body='{"total": 1}',
    )
    for n in range(24)
}
LATE_SAMPLE = {"twitch_stream_detail": [("c1/0", 7, "g1", at("2024-01-11 21:25:01"))]}


@pytest.fixture
def filled(spark, tmp_path, monkeypatch):
    """Return a factory that seeds a job's tables and returns a function to measure batch I/O."""
    static_sources = Sources.parquet(
        spark, write_creators(tmp_path / "static", **CREATORS)
    )
    original_read = VersionedTable.read
    partitions_read = defaultdict(set)

    def spy_read(table, partitions=None):
        names = table.partitions()
        partitions_read[table.path].update(
            n for n in names if partitions is None or n in partitions
        )
        return original_read(table, partitions)

    monkeypatch.setattr(VersionedTable, "read", spy_read)

    def seed_job(job_class, *args):
        job = job_class(
            spark,
            static_sources,
            f"{tmp_path}/job",
            *args,
            layout=PartitionLayout(4, hours=1),
        )
        job.process(job.events(static_sources), 0)
        tables = [table for table, _ in job.steps()]

        def measure_batch_io(**feeds) -> dict[str, tuple[set, set]]:
            batch_id = job.table.current().notes["batch"] + 1
            folders_before = {table.path: table.current().folders for table in tables}
            partitions_read.clear()
            batch_sources = Sources.parquet(
                spark, write_tables(tmp_path / str(batch_id), **feeds)
            )
            job.process(job.events(batch_sources), batch_id)
            costs = {}
            for table in tables:
                old, new = folders_before[table.path], table.current().folders
                partitions_written = {
                    name for name in {*old, *new} if old.get(name) != new.get(name)
                }
                costs[table.path.rpartition("/")[2]] = (
                    partitions_read[table.path],
                    partitions_written,
                )
            return {name: cost for name, cost in costs.items() if any(cost)}

        return measure_batch_io

    return seed_job


def count_appended_rows(job, folders_before: list[str]) -> int:
    folders = job.table.current().folders[""]
    assert folders[:-1] == folders_before
    return job.spark.read.parquet(f"{job.table.path}/{folders[-1]}").count()


@pytest.mark.parametrize(
    "make_job", [partial(LiveProfiles, as_of=DEFAULT_AS_OF), RollingProfiles]
)
def test_profile_batch_cost_is_independent_of_total_channels(spark, tmp_path, make_job):
    def measure_batch_cost(num_channels: int) -> list[int]:
        creators = {f"c{n}": Creator(ticks=7) for n in range(num_channels)}
        # Also scale up the broadcast history of one channel in the batch.
        creators["c0"] = Creator(
            [Broadcast()] * (num_channels // 10), ticks=num_channels
        )
        static_sources = Sources.parquet(
            spark, write_creators(tmp_path / f"in{num_channels}", **creators)
        )
        samples = [(f"c{n}/0", 7, "g1", at("2024-01-10 21:00")) for n in range(500)]
        batch_sources = Sources.parquet(
            spark, write_tables(tmp_path / "new", twitch_stream_detail=samples)
        )
        with closing(
            make_job(
                spark,
                static_sources,
                f"{tmp_path}/{num_channels}",
                layout=COARSE_LAYOUT,
            )
        ) as job:
            job.process(job.events(static_sources), 0)
            folders_before = job.table.current().folders[""]
            job.process(job.events(batch_sources), 1)
            costs = [count_appended_rows(job, folders_before)]
            for state in (job.tallies, job.summaries):
                state.query.processAllAvailable()
                (state_operator,) = state.query.lastProgress.stateOperators
                assert state_operator.numRowsTotal >= num_channels
            for state, direction in product(
                ("tallies", "sums"), ("answers", "results")
            ):
                state_io_df = spark.read.parquet(f"{job.folder}/{state}/{direction}/1")
                costs.append(state_io_df.selectExpr("explode(rows)").count())
            assert job.read().filter("viewer = 95").count() == 499
        return costs

    costs = measure_batch_cost(500)
    assert costs == measure_batch_cost(5000) and max(costs) <= 7 * 500


def test_broadcast_board_touches_only_affected_partitions(filled):
    measure_batch_io = filled(BroadcastBoard)
    live_cost = measure_batch_io(
        twitch_stream_detail=[("c11/0", 7, "g1", at("2024-01-13 23:00"))]
    )
    assert live_cost == {"broadcast_board": ({"live"}, {"live"})}
    partitions_read, partitions_written = measure_batch_io(**LATE_SAMPLE)[
        "broadcast_board"
    ]
    assert (
        partitions_read == partitions_written and len(partitions_read - {"live"}) == 1
    )


def test_ad_sessions_touch_only_affected_partition(filled):
    cost = filled(AdSessions)(campaign_log=[("c1", at("2024-01-11 20:10"), "CPM")])
    assert cost == {"ad_sessions": ({"2024-01-11_2024-01-11"},) * 2}


def test_followers_are_appended_then_compacted_when_log_triples(
    spark, tmp_path, empty_dir
):
    job = LatestFollowers(spark, Sources.parquet(spark, empty_dir), f"{tmp_path}/job")

    def process_responses(batch_id: int, num_channels: int) -> None:
        body = f'{{"total": {batch_id}}}'
        fetched_at = at("2024-01-27", batch_id)
        rows = [("twitch", f"c{n}", fetched_at, body) for n in range(num_channels)]
        data_dir = write_tables(tmp_path / str(batch_id), follower_response=rows)
        job.process(job.events(Sources.parquet(spark, data_dir)), batch_id)

    process_responses(0, 5000)
    folders_before = job.table.current().folders[""]
    process_responses(1, 500)
    assert count_appended_rows(job, folders_before) == 500
    job.grace = timedelta(0)
    for batch_id in (2, 3, 4):
        process_responses(batch_id, 5000)
    assert spark.read.parquet(f"{job.table.path}/data/*").count() == 5000
    assert job.read().groupBy("followers").count().collect() == [(4, 5000)]


def test_sample_ingest_touches_only_affected_partition(filled):
    assert filled(SampleIngest)(**LATE_SAMPLE) == {"samples": ({"2024-01-11_21"},) * 2}


def test_surge_alerts_touch_only_affected_partition(filled):
    assert filled(SurgeAlerts)(**LATE_SAMPLE) == {"readings": ({"2024-01-11_21"},) * 2}
