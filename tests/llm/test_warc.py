"""Tests for WARC archives: lossless round trips, format compliance and index lookups."""

import gzip
import re
from datetime import UTC, datetime
from email.parser import BytesHeaderParser
from random import Random

import pytest
from pyspark.errors import PythonException

from bannercast.llm.capture_index import find_captures, url_key
from bannercast.llm.queries import web_archive_round_trip
from bannercast.llm.shared_files import new_file
from bannercast.llm.sql import WEB_ARCHIVE_ROUND_TRIP
from bannercast.llm.warc import index_archive, read_archive, write_archive
from bannercast.session import with_settings
from tests.llm.support import (
    LONG_TEXT,
    assert_matches_corpus_sql,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, make_df

PAGE_SCHEMA = "page_id long, url string, html string"
POPULAR_URL = "https://popular.example/"
# Synthetic pages, including a payload that mimics a WARC record and a URL with a line break.
PAGES = [
    *((n, f"http://site{n % 7}.example/{n}", f"<p>página {n}</p>") for n in range(60)),
    *((100 + n, POPULAR_URL, "<p>same</p>") for n in range(30)),
    (200, None, None),
    (201, "", ""),
    (
        202,
        "http://odd.example/a b\r\nWARC-Type: fake",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\0",
    ),
    (203, "http://한국.example/길 : x", LONG_TEXT),
    *[(204, "not a url", "twice")] * 2,
    (None, POPULAR_URL, "<p>same</p>"),
    (None, POPULAR_URL, "without an id"),
]


def write_test_archive(spark, archive_dir, pages=PAGES):
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        df = add_conflicting_columns(
            make_df(spark, pages, PAGE_SCHEMA).repartition(2), "payload"
        )
        captured_at = datetime(2024, 2, 1, tzinfo=UTC)
        write_archive(df, str(archive_dir), captured_at=captured_at, lines_per_block=4)
    return archive_dir


def make_urls_df(spark, *urls):
    return make_df(spark, [(url,) for url in urls], "url string")


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    return write_test_archive(spark, tmp_path_factory.mktemp("archives") / "with space")


def test_url_key_canonicalizes_urls(spark):
    expected = {
        "https://www.Example.com/a?y=1&x=2#top": "com,example)/a?x=2&y=1",
        "http://user:pw@blog.example.org:80": "org,example,blog)/",
        "example.org.:8080/A B/": "org,example:8080)/a%20b/",
        None: "about:blank)/",
    }
    assert (
        dict(make_urls_df(spark, *expected).select("url", url_key("url")).collect())
        == expected
    )


def test_payload_round_trip_is_lossless(spark, archive):
    records = read_archive(make_df(spark, PAGES, PAGE_SCHEMA), str(archive)).collect()
    payloads = {
        record.page_id: record.payload for record in records if record.refers_to is None
    }
    actual = [
        (r.page_id, payloads[r.refers_to] if r.payload is None else r.payload)
        for r in records
    ]
    assert_same_rows(
        actual, [(page_id, (html or "").encode()) for page_id, _, html in PAGES]
    )
    assert sum(record.record_type == "revisit" for record in records) == 31


def test_writes_valid_warc_files(archive):
    records = []
    for path in archive.glob("records/*.warc.gz"):
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            raw_headers, _, remaining = remaining.partition(b"\r\n\r\n")
            assert raw_headers.startswith(b"WARC/1.1\r\n")
            records.append(headers := BytesHeaderParser().parsebytes(raw_headers[10:]))
            remaining = remaining[int(headers["Content-Length"]) :]
            assert (
                remaining.startswith(b"\r\n\r\n")
                and headers["WARC-Date"] == "2024-02-01T00:00:00Z"
            )
            remaining = remaining[4:]
    by_type = {
        record_type: [
            record for record in records if record.get_all("WARC-Type") == [record_type]
        ]
        for record_type in ("response", "revisit")
    }
    assert sum(map(len, by_type.values())) == len(PAGES)
    digests = {
        r["WARC-Record-ID"]: r["WARC-Payload-Digest"] for r in by_type["response"]
    }
    assert all(
        digests[r["WARC-Refers-To"]] == r["WARC-Payload-Digest"]
        for r in by_type["revisit"]
    )


def test_lookup_handles_multi_block_and_missing_keys(spark, archive):
    urls_df = make_urls_df(
        spark, "http://WWW.popular.example", POPULAR_URL, "http://a.aa/", "http://z.zz/"
    )
    assert find_captures(urls_df, str(archive / "index")).count() == 32


def test_lookup_reads_only_matching_block_and_record(spark, tmp_path):
    archive = write_test_archive(spark, tmp_path, PAGES[:60])
    urls_df = make_urls_df(spark, "http://site3.example/10")
    (capture,) = find_captures(urls_df, str(archive / "index")).collect()
    required_ranges = {capture.filename: (capture.offset, capture.length)}
    for block_index in archive.glob("index/*.idx"):
        for min_key, max_key, *byte_range in map(
            str.split, block_index.read_text().splitlines()
        ):
            if min_key <= "example,site3)/10" <= max_key:
                required_ranges[f"{block_index.stem}.cdxj.gz"] = tuple(
                    map(int, byte_range)
                )
    # Zero out everything outside the required byte ranges so that any other read fails.
    for path in archive.rglob("*.gz"):
        offset, length = required_ranges.get(path.name, (0, 0))
        data = path.read_bytes()
        path.write_bytes(
            (bytes(offset) + data[offset : offset + length]).ljust(len(data), b"\0")
        )
    assert (
        read_archive(urls_df, str(archive)).first().payload.decode()
        == "<p>página 10</p>"
    )
    with pytest.raises(PythonException, match="gzip"):
        read_archive(
            make_urls_df(spark, "http://site6.example/6"), str(archive)
        ).collect()


def test_ignores_files_from_failed_and_duplicate_task_attempts(spark, tmp_path):
    records_dir = write_test_archive(spark, tmp_path, PAGES[:9]) / "records"
    content = next(records_dir.iterdir()).read_bytes()
    with new_file(records_dir.as_uri(), "doubled.warc.gz") as stream:
        stream.write(content)
    with pytest.raises(OSError, match="made up"), new_file(
        records_dir.as_uri(), "lost"
    ) as stream:
        stream.write(content[:50])
        raise OSError("made up for the test")
    assert not (records_dir / "lost").exists()
    assert read_archive(make_df(spark, PAGES, PAGE_SCHEMA), str(tmp_path)).count() == 9


def test_write_fails_if_archive_exists(spark, archive):
    with pytest.raises(FileExistsError, match=re.escape(str(archive))):
        write_archive(make_df(spark, PAGES, PAGE_SCHEMA), str(archive))


@pytest.mark.parametrize("pages", [PAGES, []], ids=["awkward", "empty"])
def test_web_archive_round_trip(spark, tmp_path, pages):
    make_df(spark, pages, PAGE_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    result = web_archive_round_trip(spark, str(tmp_path))
    assert_matches_corpus_sql(result, WEB_ARCHIVE_ROUND_TRIP, tmp_path)


def make_external_warc_record(
    record_type: str, url: str, block: bytes, content_type: str = "application/http"
) -> bytes:
    """Build a gzipped WARC 1.0 record without digests, as a third-party crawler might write it."""
    headers = (
        f"WARC/1.0\r\nwarc-type:{record_type}\r\nWARC-Target-URI: <{url}>\r\n"
        f"WARC-Date: 2024-02-01T12:00:00.5Z\r\nContent-Type: {content_type}\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return gzip.compress(headers.encode() + block + b"\r\n\r\n")


def test_external_warc_files_are_indexed_and_read_by_prefix_host_and_domain(
    spark, tmp_path
):
    payloads = {
        "http://site.example/docs/a": b"a" * (9 << 20),
        "http://site.example/docs/b": Random(0).randbytes(200_000),
        "http://site.example/": b"",
        "http://site.example:8080/": b"port",
        "http://blog.site.example/": b"subdomain",
        "http://site-two.example/docs/a": b"another site",
    }
    records = [
        make_external_warc_record(
            "response", "dns:site.example", b"192.0.2.1", "text/dns"
        )
    ]
    for url, payload in payloads.items():
        records.append(
            make_external_warc_record("request", url, b"GET / HTTP/1.1\r\n\r\n")
        )
        records.append(
            make_external_warc_record(
                "response", url, b"HTTP/1.1 200 OK\r\nX: \xe9\r\n\r\n" + payload
            )
        )
    (tmp_path / "records").mkdir()
    (tmp_path / "records/one.warc.gz").write_bytes(b"".join(records[:6]))
    (tmp_path / "records/and two.warc.gz").write_bytes(b"".join(records[6:]))
    index_archive(spark, str(tmp_path), lines_per_block=2)

    urls_df = make_df(
        spark, [("site.example/docs",), ("www.site.example/docs/a",)], "url string"
    )
    for match, count in (("exact", 1), ("prefix", 2), ("host", 4), ("domain", 5)):
        actual = (
            read_archive(urls_df, str(tmp_path), match=match)
            .select("url", "payload")
            .collect()
        )
        assert sorted(actual) == sorted(list(payloads.items())[:count])


def test_indexing_fails_on_truncated_file(spark, tmp_path):
    (tmp_path / "records").mkdir()
    # Deliberately truncate the record.
    (tmp_path / "records/cut.warc.gz").write_bytes(
        make_external_warc_record("response", "a.example", b"x")[:-5]
    )
    with pytest.raises(PythonException, match="cut off"):
        index_archive(spark, str(tmp_path))
