"""Tests for size-balanced sharding against a sort-based reference."""

from itertools import accumulate, groupby
from random import Random
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bannercast.llm import sharding
from bannercast.llm.queries import document_shards
from bannercast.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    assert_extra_columns_survive,
    edge_case_rows,
    documents,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan


def make_skewed_rows(count: int) -> list[tuple]:
    rng = Random(0)
    return [(n, f"{n} " + "x" * int(rng.paretovariate(1.5) * 20)) for n in range(count)]


def assert_balanced(rows: list, num_shards: int, tolerance: float) -> None:
    """Assert that slots are contiguous and each shard boundary is within tolerance or optimal."""
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    for _, shard_rows in groupby(rows, key=lambda row: row.shard):
        slots = [row.slot for row in shard_rows]
        assert slots == list(range(len(slots)))
    offsets = [0, *accumulate(row["size"] for row in rows)]
    target_bytes = offsets[-1] / num_shards
    for shard in range(1, num_shards):
        boundary = sum(row.shard < shard for row in rows)
        min_error = min(abs(offset - shard * target_bytes) for offset in offsets)
        assert (
            abs(offsets[boundary] - shard * target_bytes)
            <= max(min_error, tolerance * target_bytes) + 1e-6
        )


@pytest.mark.parametrize(
    "shards, tolerance", [(1, 0.001), (7, 0), (8, 0.01), (300, 0.001)]
)
def test_boundaries_are_within_tolerance_or_optimal(spark, shards, tolerance):
    rows = make_skewed_rows(3000)
    result = assign_shards(
        documents(spark, rows), shards, tolerance=tolerance
    ).collect()
    assert_same_rows(
        [row[:3] for row in result], [(n, text, len(text) + 1) for n, text in rows]
    )
    assert_balanced(result, shards, tolerance)


def test_rows_are_ordered_by_key_then_id_across_int64_range(spark):
    ids = [None, -(2**63) + 1, -5, *range(200), 2**62, 2**63 - 1]
    key = F.when(F.col("doc_id") % 2 != 0, 2**63 - 1)
    result = assign_shards(
        documents(spark, [(n, "text") for n in ids]), 5, key=key, tolerance=0
    )
    odd_ids = [n for n in ids[1:] if n % 2]
    ordered_ids = [n for n in ids if n not in odd_ids] + odd_ids
    expected = [(n, *divmod(position, 41)) for position, n in enumerate(ordered_ids)]
    assert_same_rows(result.select("doc_id", "shard", "slot"), expected)


def test_skewed_key_is_split_across_shards_and_tasks_in_few_rounds(spark, monkeypatch):
    histogram_calls = []
    original_histogram = sharding._histogram
    monkeypatch.setattr(
        sharding,
        "_histogram",
        lambda *args: histogram_calls.append(1) or original_histogram(*args),
    )
    rows = [(n, "the same" if n % 3 == 0 else f"{n:08d}") for n in range(30_000)]
    result = assign_shards(documents(spark, rows), 8, part_bytes=9000)
    sharded_rows = result.withColumn("task", F.spark_partition_id()).collect()
    assert_balanced(sharded_rows, 8, 0.001)
    assert len({row.task for row in sharded_rows if row.text == "the same"}) >= 10
    assert len(histogram_calls) <= 5


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    docs = spark.range(1000).selectExpr("id AS doc_id", "repeat('x', id % 50) AS text")
    plan = physical_plan(assign_shards(docs, 8))
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_result_is_independent_of_input_partitioning(spark):
    docs = documents(spark, make_skewed_rows(500))
    assert_same_rows(
        assign_shards(docs.coalesce(1), 4), assign_shards(docs.repartition(11), 4)
    )


def test_assign_shards_handles_edge_cases(spark):
    rows = edge_case_rows()
    result = assign_shards(
        add_conflicting_columns(documents(spark, rows), "size", "slot"), 8
    )
    assert_extra_columns_survive(result.withColumn("shard", F.lit("mine")))
    expected = [(n, text, len((text or "").encode()) + 1) for n, text in rows]
    assert_same_rows(result.select("doc_id", "text", "size"), expected)
    assert_balanced(result.collect(), 8, 0.001)


def test_empty_input_writes_no_rows(spark, tmp_path):
    assert (
        write_shards(assign_shards(documents(spark, []), 8), f"{tmp_path}/s").collect()
        == []
    )


def test_shard_files_are_written_in_slot_order(spark, tmp_path):
    sharded = assign_shards(
        documents(spark, make_skewed_rows(2000)), 2, part_bytes=10_000
    )
    write_shards(sharded, f"{tmp_path}/shards")
    files = sorted(tmp_path.glob("shards/shard=1/part-*"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 3 and slots == list(range(len(slots)))


def test_document_shards(spark, medium_dir):
    result = document_shards(spark, medium_dir).collect()
    input_rows = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    texts = [(row["doc_id"], (row["text"] or "").encode()) for row in input_rows]
    expected = [(n, len(text) + 1, crc32(text), "bytes") for n, text in texts]
    assert_same_rows([row[:4] for row in result], expected)
    assert_balanced(result, 8, 0.001)
