"""Check that follower responses give the same results from JSON Lines and Parquet."""

import gzip
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from bannercast.jobs.warehouse import load_delivery
from bannercast.plans import queries, sql
from bannercast.plans.engagement import get_latest_followers, extract_follower_counts
from bannercast.session import with_settings
from bannercast.sources.response_log import RESPONSE_LOG, read_response_log
from bannercast.sources.schemas import SCHEMAS
from bannercast.sources.tables import Sources
from tests.support import assert_matches_sql, assert_same_rows, at, write_tables

# All log lines in this module, including the malformed ones, are synthetic.
TIME = "2024-01-20 09:00:00.000001"


def make_log_line(
    streamer_id: str | int, body: object, platform: str = "twitch", time: str = TIME
) -> str:
    request = {"platform": platform, "streamer_id": streamer_id, "fetched_at": time}
    return json.dumps(request | {"body": body})


@pytest.fixture
def read(spark, tmp_path):
    def write_and_read_log(*lines: str):
        (tmp_path / RESPONSE_LOG).write_text("\n".join(lines))
        return read_response_log(spark, str(tmp_path / RESPONSE_LOG))

    return write_and_read_log


@pytest.fixture(scope="module")
def logged_dir(hostile_dir, tmp_path_factory):
    """Mirror `hostile_dir`, with responses split between plain and gzipped JSON Lines files."""
    data_dir = tmp_path_factory.mktemp("logged")
    for table in SCHEMAS.keys() - {"follower_response"}:
        (data_dir / f"{table}.parquet").symlink_to(
            Path(hostile_dir, f"{table}.parquet")
        )
    rows = pq.read_table(f"{hostile_dir}/follower_response.parquet").to_pylist()
    lines = [json.dumps(row, default=str, ensure_ascii=False).encode() for row in rows]
    (log_dir := data_dir / RESPONSE_LOG).mkdir()
    (log_dir / "plain.jsonl").write_bytes(b"\r\n".join(lines[::2]))
    (log_dir / "packed.jsonl.gz").write_bytes(gzip.compress(b"\n".join(lines[1::2])))
    return str(data_dir)


def test_logged_responses_match_parquet(spark, hostile_dir, logged_dir):
    data_dirs = hostile_dir, logged_dir
    parquet_df, log_df = (
        Sources.parquet(spark, data_dir).all_responses() for data_dir in data_dirs
    )
    assert log_df.dtypes == parquet_df.dtypes
    assert_same_rows(log_df, parquet_df)


def test_queries_and_warehouse_accept_response_log(
    spark, hostile_dir, logged_dir, tmp_path
):
    load_delivery(
        spark, Sources.parquet(spark, logged_dir), "all", str(tmp_path), buckets=1
    )
    for data_dir in (logged_dir, str(tmp_path)):
        assert_matches_sql(
            queries.follower_counts(spark, data_dir), sql.FOLLOWER_COUNTS, hostile_dir
        )


def test_log_is_unioned_with_parquet_table(spark, tmp_path):
    parquet_row = ("twitch", "a", at("2024-01-10"), '{"total":1}')
    write_tables(tmp_path, follower_response=[parquet_row])
    (tmp_path / RESPONSE_LOG).write_text(make_log_line("a", {"total": 2}))
    responses = Sources.parquet(spark, str(tmp_path)).responses()
    assert_same_rows(responses, [parquet_row, ("twitch", "a", at(TIME), '{"total":2}')])


def test_handles_nested_quoted_and_malformed_bodies(read):
    responses = read(
        make_log_line(
            "nested", {"station": {"upd": {"fan_cnt": 7}}, "body": 1}, "afreeca"
        ),
        make_log_line("quoted", '{"total": "8"}'),
        make_log_line(42, {"total": 2**62 + 1}),
        "",
        make_log_line("fraction", {"total": 9.0}),
        make_log_line("html", "<html>502</html>"),
        make_log_line("null", None),
    )
    counts = get_latest_followers(extract_follower_counts(responses)).select(
        "streamer_id", "followers"
    )
    failed = dict.fromkeys(["fraction", "html", "null"], 0)
    assert (
        dict(counts.collect()) == {"nested": 7, "quoted": 8, "42": 2**62 + 1} | failed
    )


@pytest.mark.parametrize("body", [{"total": 12345, "data": []}, '{"total": 12345}'])
def test_truncated_line_never_yields_wrong_count(read, body):
    full_line = make_log_line("a", body)
    responses = extract_follower_counts(
        read(*(full_line[:end] for end in range(len(full_line) - 1)))
    )
    timestamped_line_count = len(full_line.partition(f'{TIME}"')[2]) - 1
    assert_same_rows(
        responses.drop("body"),
        [("twitch", "a", at(TIME), None)] * timestamped_line_count,
    )


@pytest.mark.parametrize(
    "text",
    [
        '{"total": 5}',
        make_log_line("a", {}, time="yesterday"),
        f"[{make_log_line('a', {})}]",
        json.dumps(json.loads(make_log_line("a", {})), indent=2),
        "platform,streamer_id,fetched_at,body",
    ],
    ids=["bare answer", "no time", "array", "indented", "csv"],
)
def test_invalid_format_raises_with_file_name(read, text):
    with pytest.raises(PySparkException, match=f"fetched_at in .*{RESPONSE_LOG}"):
        read(text).count()


def test_empty_log_has_no_responses(read):
    assert read().collect() == []


def test_single_file_is_split_across_partitions(spark, read):
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        responses = read(
            *(
                make_log_line(streamer_id, '{\n"total": 1\n}')
                for streamer_id in range(1000)
            )
        )
        streamer_ids, partition_ids = zip(
            *responses.select("streamer_id", F.spark_partition_id()).collect()
        )
    assert (
        sorted(map(int, streamer_ids)) == list(range(1000))
        and len(set(partition_ids)) > 8
    )
