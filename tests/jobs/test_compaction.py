"""Tests that warehouse compaction reduces the file count and preserves all rows."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bannercast import cli
from bannercast.jobs import compaction
from bannercast.jobs.compaction import compact_warehouse, select_compaction_candidates
from bannercast.jobs.warehouse import load_delivery
from bannercast.plans import queries
from bannercast.sources.schemas import SCHEMAS
from bannercast.sources.tables import Sources
from bannercast.storage.files import Folder
from tests.creators import Creator, build_creator_tables
from tests.support import at, physical_plan, write_tables


def folders(period: str, **sizes: int) -> dict[str, int]:
    return {
        f"delivery={name.replace('_', '-')}/{period}": size
        for name, size in sizes.items()
    }


@pytest.mark.parametrize(
    "sizes, ratio, expected",
    [
        ({}, 4, ""),
        (folders("day=1", a=5) | folders("day=2", b=5), 4, ""),
        (folders("day=1", a=5, b=5, c=40), 4, "a b c"),
        (folders("day=1", a=5, b=5, c=41), 4, "a b"),
        (folders("day=1", a=1, b=10, c=100), 4, ""),
        (folders("day=1", a=1, b=10, c=100), math.inf, "a b c"),
        (folders("day=none", a=5, waiting_a=5, waiting_b=5), 4, "waiting-a waiting-b"),
    ],
)
def test_selects_only_similarly_sized_partitions_in_same_period(sizes, ratio, expected):
    delivery_ids = [
        path.split("/")[0].removeprefix("delivery=")
        for path in select_compaction_candidates(sizes, ratio)
    ]
    assert delivery_ids == expected.split()


def test_rejects_raw_table_directory(spark, empty_dir):
    with pytest.raises(ValueError, match="not a warehouse"):
        compact_warehouse(spark, empty_dir)


def test_interrupted_compaction_preserves_rows_and_bucketing(
    spark, tmp_path, monkeypatch, as_if_large
):
    warehouse_dir = f"{tmp_path}/창고 100%"
    plans = []
    original_move = Folder.move
    original_write_buckets = compaction.write_buckets

    def load_tables(delivery_id: str, tables: dict) -> bool:
        delivery = Sources.parquet(
            spark, write_tables(tmp_path / delivery_id, **tables)
        )
        return load_delivery(
            spark, delivery, delivery_id, warehouse_dir, buckets=3, lane_samples=2
        )

    def collect_warehouse_rows() -> dict[str, Counter]:
        warehouse = Sources.parquet(spark, warehouse_dir)
        tables = {
            name: warehouse.table(name) for name in SCHEMAS.keys() - {"snapshot_line"}
        }
        tables["answers"] = warehouse.all_responses().select(
            "followers", F.to_json("answer")
        )
        return {name: Counter(df.collect()) for name, df in tables.items()}

    def fail_during_swap(folder, source, target):
        if target.startswith("delivery=merged") and "start_day" in target:
            raise OSError("made up for the test")
        original_move(folder, source, target)

    def capture_plan(samples_df, *args):
        plans.append(physical_plan(samples_df))
        original_write_buckets(samples_df, *args)

    # Numerically equal ids must be treated as distinct deliveries.
    for delivery_id in ("01", "1"):
        tables = build_creator_tables(
            one=Creator(body=f'{{"total": {len(delivery_id)}}}')
        )
        tables["twitch_stream_detail"] += [
            ("late", 1, "g1", None),
            (None, 2, "g1", None),
        ]
        tables["click_tracking"].append(("one", None))
        load_tables(delivery_id, tables)
    rows_before = collect_warehouse_rows()

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(Folder, "move", fail_during_swap)
        patch.setattr(compaction, "write_buckets", capture_plan)
        compact_warehouse(spark, warehouse_dir)
    with pytest.raises(RuntimeError, match="half swapped"):
        collect_warehouse_rows()
    assert (
        cli.execute(
            spark,
            cli.parse_args(["compact_warehouse", "--input", warehouse_dir, "--full"]),
        )
        == 0
    )

    assert collect_warehouse_rows() == rows_before
    assert "Bucketed: true" in plans[0] and "Exchange" not in plans[0]
    assert (
        len(list(tmp_path.glob("*/samples/delivery=*/start_day=2024-01-10/part-*")))
        == 3
    )
    assert len(list(tmp_path.glob("*/click_tracking.parquet/delivery=*/week=*"))) == 2

    dimension_tables = {name: tables[name] for name in ("creator_info", "twitch_game")}
    assert not load_tables("01", tables)
    assert load_tables(
        "2", dimension_tables | {"twitch_stream": [("late", "one", at("2024-01-11"))]}
    )
    facts = queries.sample_facts(spark, warehouse_dir).collect()
    assert Counter(fact.stream_id for fact in facts) == {"one/0": 36, "late": 2}
