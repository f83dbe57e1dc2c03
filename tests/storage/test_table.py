"""Check that versioned table writes are atomic and affect only the targeted partitions."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from bannercast.operators.combine import combine
from bannercast.storage.table import TableChange, VersionedTable
from tests.support import make_df

SCHEMA = "key int, amount bigint"


@pytest.fixture
def table(spark, tmp_path):
    """Return a table with keys 1, 2 and 11, partitioned into ranges of ten keys."""
    table = VersionedTable(spark, str(tmp_path), SCHEMA, F.floor(F.col("key") / 10))
    assert table.read().collect() == []
    table.replace(make_df(spark, [(1, 5), (2, 5), (11, 5)], SCHEMA), source="first")
    return table


def test_readers_have_snapshot_isolation(spark, table):
    other_handle = VersionedTable(spark, table.path, SCHEMA)
    snapshot_df = other_handle.read()
    table.replace(make_df(spark, [(3, 1)], SCHEMA), batch=7)
    assert sorted(snapshot_df.collect()) == [(1, 5), (2, 5), (11, 5)]
    assert other_handle.read().collect() == [(3, 1)]
    assert other_handle.current().notes == {"source": "first", "batch": 7}


def test_upsert_rewrites_only_affected_partitions(spark, table):
    unaffected_folders = table.current().folders["1"]
    updates_df = make_df(spark, [(2, 1), (25, 1)], SCHEMA)
    table.replace(
        *table.merged_with(
            updates_df, lambda df: combine(df, ["key"], {"amount": F.sum})
        )
    )
    assert sorted(table.read().collect()) == [(1, 5), (2, 6), (11, 5), (25, 1)]
    assert table.current().folders["1"] == unaffected_folders


def test_failed_and_uncommitted_writes_are_not_visible(spark, table):
    failing_df = spark.range(4).selectExpr(
        "int(id) AS key", "10 div (3 - id) AS amount"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, source="second")
    table.stage(make_df(spark, [(1, 99)], SCHEMA))
    assert sorted(table.read().collect()) == [(1, 5), (2, 5), (11, 5)]
    assert table.current().notes == {"source": "first"}


def test_appends_are_compacted(spark, table, monkeypatch):
    monkeypatch.setattr("bannercast.storage.table._MAX_FOLDERS", 2)
    for amount in range(3):
        table.replace(*TableChange.adding(make_df(spark, [(11, amount)], SCHEMA)))
        assert len(table.current().folders["1"]) <= 2
    assert sorted(table.read(["1"]).collect()) == [(11, 0), (11, 1), (11, 2), (11, 5)]


def test_superseded_folders_are_listed_but_not_removed(spark, table):
    (superseded,) = table.current().folders["0"]
    table.replace(make_df(spark, [(1, 6)], SCHEMA), ["0"])
    assert table.unused_folders(kept_versions=2) == []
    assert table.unused_folders(kept_versions=1) == [f"{table.path}/{superseded}"]
    assert Path(table.path, superseded).is_dir()
