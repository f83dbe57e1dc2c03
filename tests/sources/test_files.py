"""Tests for reading Parquet tables and CSV snapshots."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from bannercast.sources.schemas import SchemaError
from bannercast.sources.tables import Sources
from tests.support import at, make_df, write_rows, write_tables

CLICK = ("007", at("2024-01-10 20:00"))


def test_reads_path_with_special_characters(spark, tmp_path):
    data_dir = write_tables(tmp_path / "로그 100%20+", click_tracking=[CLICK])
    assert Sources.parquet(spark, data_dir).clicks().collect() == [CLICK]


def test_missing_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="click_tracking"):
        Sources.parquet(spark, str(tmp_path)).clicks()


@pytest.mark.parametrize(
    "schema, row, problem",
    [
        (
            "creator_id string",
            CLICK[:1],
            "clicked_at should be timestamp_ntz but is missing",
        ),
        (
            "creator_id int, clicked_at timestamp_ntz",
            (7, CLICK[1]),
            "should be string but is int",
        ),
    ],
)
def test_missing_column_or_type_mismatch_raises(spark, tmp_path, schema, row, problem):
    make_df(spark, [row], schema).write.parquet(f"{tmp_path}/click_tracking.parquet")
    with pytest.raises(SchemaError, match=problem):
        Sources.parquet(spark, str(tmp_path)).clicks()


@pytest.mark.parametrize("missing", ["stream_id", "viewer", "sampled_at"])
def test_column_missing_from_one_part_file_raises(spark, tmp_path, missing):
    table = "twitch_stream_detail"
    files = [tmp_path / f"{table}.parquet/part {index}.parquet" for index in range(5)]
    for file in files:
        write_rows(file, table, [("s", None, "\U0010ffff", CLICK[1])])
    assert Sources.parquet(spark, str(tmp_path)).table(table).count() == 5
    pq.write_table(pq.read_table(files[3]).drop_columns(missing), files[3])
    with pytest.raises(SchemaError, match=f"{missing} should be .* but is missing"):
        Sources.parquet(spark, str(tmp_path)).table(table)


def test_extra_columns_raise_only_in_exact_mode(spark, tmp_path):
    df = make_df(
        spark, [(*CLICK, 10)], "creator_id string, clicked_at timestamp_ntz, day int"
    )
    df.write.partitionBy("day").parquet(f"{tmp_path}/click_tracking.parquet")
    assert Sources.parquet(spark, str(tmp_path)).clicks().collect() == [CLICK]
    with pytest.raises(SchemaError, match="day is not declared"):
        Sources.parquet(spark, str(tmp_path), exact=True).clicks()
