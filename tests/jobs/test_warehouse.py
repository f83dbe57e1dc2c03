"""Tests that warehouse queries match the raw tables while scanning and shuffling far less data."""

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bannercast.jobs.warehouse import load_delivery, write_buckets
from bannercast.plans import queries, sql
from bannercast.plans.run import open_run
from bannercast.reports.census import follower_schema_census
from bannercast.session import with_settings
from bannercast.sources.platforms import PLATFORMS, TWITCH
from bannercast.sources.schemas import SCHEMAS
from bannercast.sources.tables import Sources
from bannercast.storage.files import Folder
from bannercast.storage.scratch import materialize
from tests.creators import Broadcast, Creator, build_creator_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    list_data_files,
    physical_plan,
    write_tables,
)


@pytest.fixture(scope="module")
def hostile_warehouse(spark, hostile_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warehouse") / "창고 it's 100%")
    load_delivery(
        spark, Sources.parquet(spark, hostile_dir), "all", path, 3, lane_samples=10
    )
    return path


@pytest.fixture
def load(spark, tmp_path):
    """Return a function that loads tables into ``<tmp_path>/warehouse`` as one delivery."""

    def load(delivery_id: str, tables: dict, **settings) -> bool:
        delivery = Sources.parquet(
            spark, write_tables(tmp_path / delivery_id, **tables)
        )
        return load_delivery(
            spark, delivery, delivery_id, f"{tmp_path}/warehouse", **settings
        )

    return load


def operators_above(plan: str, table_name: str) -> list[str]:
    """Return the plan lines on the path from the given table's scan up to the root."""
    lines = plan.splitlines()
    (scan_index,) = (i for i, line in enumerate(lines) if table_name in line)
    operators, depth = [], len(lines[scan_index])
    for line in reversed(lines[: scan_index + 1]):
        if (indent := len(re.match(r"[ :+-]*", line)[0])) < depth:
            operators.append(line)
            depth = indent
    return operators


def test_tables_round_trip_through_warehouse(spark, hostile_dir, hostile_warehouse):
    raw, stored = (
        Sources.parquet(spark, path) for path in (hostile_dir, hostile_warehouse)
    )
    for table in SCHEMAS.keys() - {"snapshot_line"}:
        assert stored.table(table).dtypes == raw.table(table).dtypes
        assert_same_rows(stored.table(table), raw.table(table))


@pytest.mark.parametrize("platforms", [PLATFORMS, [TWITCH]], ids=["both", "one"])
def test_facts_join_does_not_shuffle_samples(
    spark, hostile_dir, hostile_warehouse, as_if_large, platforms
):
    run = open_run(spark, hostile_warehouse)
    run.sources = run.sources.only(*platforms)
    ops = "\n".join(operators_above(physical_plan(run.facts), "bannercast_samples"))
    assert (
        "Bucketed: true" in ops
        and "SortMergeJoin [lane" in ops
        and "Exchange" not in ops
    )
    names = ", ".join(f"'{platform.name}'" for platform in platforms)
    query = f"FROM ({sql.SAMPLE_FACTS}) WHERE platform IN ({names})"
    assert_matches_sql(run.facts, query, hostile_dir)


def test_sample_aggregates_join_targets_without_shuffle(
    spark, hostile_dir, hostile_warehouse, as_if_large
):
    run = open_run(spark, hostile_warehouse)
    ops = "\n".join(operators_above(physical_plan(run.tallies), "bannercast_samples"))
    assert (
        "HashAggregate" in ops
        and "SortMergeJoin [lane" in ops
        and "Exchange" not in ops
    )
    assert_matches_sql(run.profiles, sql.CREATOR_PROFILES, hostile_dir)


def test_follower_counts_prune_payload_columns(spark, hostile_dir, hostile_warehouse):
    counts = queries.follower_counts(spark, hostile_warehouse)
    assert not re.search(
        r"FileScan parquet \[[^]]*(body|answer)|json", physical_plan(counts)
    )
    assert_matches_sql(counts, sql.FOLLOWER_COUNTS, hostile_dir)


def test_follower_responses_are_shredded_into_columns(
    spark, hostile_dir, hostile_warehouse
):
    files = Path(hostile_warehouse).glob("follower_response.parquet/*/*/part-*")
    columns = {
        column.path for file in files for column in pq.read_metadata(file).schema
    }
    assert any(
        re.match(r"answer\..*\.upd\.typed_value\.fan_cnt\.", path) for path in columns
    )
    raw, stored = (
        follower_schema_census(spark, root) for root in (hostile_dir, hostile_warehouse)
    )
    assert_same_rows(stored, raw)


def test_old_day_partitions_are_pruned_regardless_of_sample_ids_and_times(
    spark, load, tmp_path
):
    starts = (
        "2024-01-10 20:00",
        "2023-11-01 20:00",
        "2024-01-01 13:00",
        "2023-12-31 23:50",
    )
    tables = build_creator_tables(
        one=Creator([Broadcast(start=start) for start in starts])
    )
    tables["twitch_stream_detail"] += [
        ("one/0", 7, "g1", None),
        ("one/0", 8, "g1", at("2020-01-01")),
        ("one/1", 9, "g1", at("2024-01-20")),
        ("unknown", 9, "g1", at("2024-01-20")),
    ]
    load("first", tables)
    files = tmp_path.glob("warehouse/samples/*/*/part-*")
    pruned_files = [file for file in files if "start_day=2024" not in str(file)]
    for file in pruned_files:
        file.write_text("destroyed for the test")
    assert len(pruned_files) == 3
    facts = queries.sample_facts(spark, f"{tmp_path}/warehouse").collect()
    assert Counter(fact.viewer for fact in facts) == {100: 36, 7: 1, 8: 1}
    assert (
        queries.broadcast_hours(spark, f"{tmp_path}/warehouse").first().broadcast_hours
        == 2.11
    )


def test_old_week_partitions_of_log_tables_are_pruned(spark, load, tmp_path):
    old = Creator(
        [Broadcast(start="2023-12-31 23:00")], ticked_at="2023-12-31 23:59:59"
    )
    tables = build_creator_tables(one=Creator(ticked_at="2024-01-01 12:00:01"), old=old)
    tables["click_tracking"] += [("one", at("2023-11-01")), ("one", None)]
    load("0131", tables)
    files = tmp_path.glob("warehouse/*.parquet/*/week=*/part-*")
    pruned_files = [file for file in files if "week=2024" not in str(file)]
    for file in pruned_files:
        file.write_text("destroyed for the test")
    assert len(pruned_files) == 4
    profiles = open_run(spark, f"{tmp_path}/warehouse").profiles
    assert profiles.select("creator_id", "ctr").collect() == [("one", 1)]


def test_orphan_samples_are_rewritten_only_when_a_matching_broadcast_arrives(
    spark, load, tmp_path
):
    tables = build_creator_tables(one=Creator())
    orphans = {"twitch_stream_detail": [("never", 1, "g1", None)] * 2}
    early = {
        "twitch_stream_detail": [
            *tables.pop("twitch_stream_detail"),
            ("lost", 1, "g1", None),
        ]
    }
    load("a", orphans, buckets=2)
    before = list_data_files(tmp_path / "warehouse/samples/delivery=waiting-a")
    load("b", early)
    load("c", tables)
    assert (
        before
        and list_data_files(tmp_path / "warehouse/samples/delivery=waiting-a") == before
    )
    stored = Sources.parquet(spark, f"{tmp_path}/warehouse").warehouse.stored_samples()
    expected = [("waiting-a", "never", 2), ("waiting-b", "lost", 1), ("c", "one/0", 18)]
    assert_same_rows(stored.groupBy("delivery", "stream_id").count(), expected)


def test_incremental_load_joins_only_referenced_broadcasts(
    spark, load, tmp_path, monkeypatch
):
    row_counts = []

    def spy_materialize(df):
        row_counts.append(df.count())
        return materialize(df)

    start = at("2024-01-10 20:00")
    load(
        "first",
        {"twitch_stream": [(str(n), "one", start) for n in range(5000)]},
        buckets=2,
    )
    monkeypatch.setattr("bannercast.jobs.warehouse.materialize", spy_materialize)
    samples = [(stream_id, 1, "g1", None) for stream_id in ("7", "8")]
    load(
        "second",
        {"twitch_stream": [("7", "two", None)], "twitch_stream_detail": samples},
    )
    stored = Sources.parquet(spark, f"{tmp_path}/warehouse")
    assert max(row_counts) < 50 and stored.broadcasts().count() == 5000
    assert (
        stored.warehouse.stored_samples().select("start_day").collect()
        == [(start.date(),)] * 2
    )


def test_skewed_stream_is_spread_across_buckets(spark, load, tmp_path):
    tables = build_creator_tables(one=Creator([Broadcast([(6000, "g1", 5)], step=1)]))
    load("first", tables, buckets=8, lane_samples=100)
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        facts = queries.sample_facts(spark, f"{tmp_path}/warehouse")
        partition_sizes = Counter(
            pid for (pid,) in facts.select(F.spark_partition_id()).collect()
        )
    assert partition_sizes.total() == 6000 and max(partition_sizes.values()) < 2000


@pytest.mark.parametrize(
    "hashed, sorts", [(2, False), (1, True)], ids=["few", "too many"]
)
def test_bucket_is_sorted_before_write_only_above_hash_join_threshold(
    spark, load, tmp_path, monkeypatch, as_if_large, hashed, sorts
):
    plans, start = [], at("2024-01-10 20:00")

    def spy_write_buckets(samples, path, buckets):
        plans.append(physical_plan(samples))
        write_buckets(samples, path, buckets)

    monkeypatch.setattr("bannercast.jobs.warehouse.write_buckets", spy_write_buckets)
    monkeypatch.setattr(
        "bannercast.jobs.warehouse._HASHED_PER_BUCKET", hashed, raising=False
    )
    samples = [(stream_id, 1, "g1", start) for stream_id in ("known", "lost", None)] * 2
    tables = {
        "twitch_stream": [("known", "one", start)],
        "twitch_stream_detail": samples,
    }
    load("a", tables, buckets=2)
    (plan,) = plans
    assert ("Sort" in plan) == sorts and plan.count(
        "Exchange hashpartitioning(lane"
    ) == 2
    stored = Sources.parquet(spark, f"{tmp_path}/warehouse").warehouse.stored_samples()
    day = start.date()
    expected = [
        ("a", "known", day, 2),
        ("waiting-a", "lost", None, 2),
        ("a", None, None, 2),
    ]
    assert_same_rows(
        stored.groupBy("delivery", "stream_id", "start_day").count(), expected
    )


def test_out_of_order_deliveries_load_exactly_once_after_crash(
    spark, load, tmp_path, monkeypatch
):
    tables = build_creator_tables(one=Creator(), two=Creator())
    broadcasts = tables["twitch_stream"]
    original_move = Folder.move
    late = {
        name: tables[name] for name in ("creator_info", "twitch_game", "twitch_stream")
    }
    late["twitch_stream_detail"] = [("one/0", 1, "g1", None), (None, 1, "g1", None)]

    def count_facts_by_stream() -> Counter:
        rows = queries.sample_facts(spark, f"{tmp_path}/warehouse").collect()
        return Counter(row.stream_id for row in rows)

    def fail_mid_swap(folder, name, new_name):
        if new_name == "samples/delivery=second":
            raise OSError("made up for the test")
        original_move(folder, name, new_name)

    assert load("first", tables | {"twitch_stream": broadcasts[:1]})
    assert count_facts_by_stream() == {"one/0": 18}
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(Folder, "move", fail_mid_swap)
        load("second", late)
    with pytest.raises(RuntimeError, match="half swapped"):
        count_facts_by_stream()
    assert not load("second", late) and not load("first", tables)
    assert count_facts_by_stream() == {"one/0": 19, "two/0": 18}
    assert Sources.parquet(spark, f"{tmp_path}/warehouse").samples().count() == 38


def test_load_rejects_raw_table_directory_as_target(spark, empty_dir):
    with pytest.raises(ValueError, match="neither empty nor a warehouse"):
        load_delivery(spark, Sources.parquet(spark, empty_dir), "first", empty_dir)
