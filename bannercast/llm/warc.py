"""Read and write WARC 1.1 web archives (ISO 28500), with a capture index for URL lookups.

An archive folder contains ``records`` and ``index``. ``records`` holds gzipped WARC files in which
each record is a separate gzip member, so it can be read by byte range.
"""

import gzip
import re
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from hashlib import sha1
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bannercast.llm.capture_index import (
    CAPTURE_SCHEMA,
    NULL_URL_PLACEHOLDER,
    find_captures,
    write_capture_index,
)
from bannercast.llm.shared_files import folder_uri, new_file, open_random_access_file
from bannercast.llm.workers import Batches, map_batches, sanitize_text
from bannercast.operators.skew import splittable_join
from bannercast.storage.files import Folder
from bannercast.storage.scratch import materialize, scratch_scope

RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, "
    "payload_bytes long, payload binary"
)

# WARC format literals.
_VERSION = "WARC/1.1"
_END_OF_HEADERS = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_WARCINFO_BODY = b"software: bannercast\r\nformat: WARC File Format 1.1\r\n"

_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f<>]")
_SHA1_PATTERN = re.compile("sha1:([A-Z2-7]{32})")
_GZIP_LEVEL = 4
_BATCH_BYTES = 4 << 20
_READ_BATCH_BYTES = 2 << 20
_HEAD_BYTES = 64 << 10
_CAPTURES_PER_BATCH = 10_000


def write_archive(
    pages: DataFrame,
    path: str,
    html_col: str = "html",
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    lines_per_block: int = 1000,
) -> None:
    """Write an indexed archive to a new folder, one record per row of ``page_id, url`` and HTML.

    The payload is the UTF-8 encoded HTML. Null HTML becomes an empty payload, and a null URL
    becomes ``about:blank``. Identical payloads of at least ``min_revisit_bytes`` are deduplicated:
    the page with the largest id is stored as a ``response``, and the others as ``revisit`` records
    that refer to it. Null ids sort lowest, and duplicate rows produce duplicate records. Other
    columns are not read.
    """
    spark = pages.sparkSession
    if Folder(spark, path).names():
        raise FileExistsError(f"{path} is not empty")
    payload = sanitize_text(html_col).cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha1(payload)).alias("digest"),
    )
    originals = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.count("*").alias("pages"),
            F.max(F.struct("page_id", "url")).alias("original"),
        )
        .where("pages > 1")
        .drop("pages")
    )
    folder = folder_uri(spark, f"{path}/records")
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    with scratch_scope(spark):
        joined = splittable_join(
            hashed_pages, materialize(originals), ["digest"], "left"
        )
        captures = map_batches(
            joined,
            lambda batches: _write_file(batches, folder, capture_time),
            CAPTURE_SCHEMA,
        )
        write_capture_index(materialize(captures), f"{path}/index", lines_per_block)


def index_archive(spark: SparkSession, path: str, lines_per_block: int = 1000) -> None:
    """Index the ``.warc.gz`` files that a crawler wrote to ``records``, for ``read_archive``.

    Each record must be a separate gzip member, as is conventional. Only HTTP responses and revisits
    are indexed. Each file is streamed by a single task; a truncated file fails the job.
    """
    if Folder(spark, path).has("index"):
        raise FileExistsError(f"{path} has an index already")
    folder = folder_uri(spark, f"{path}/records")

    def scan_files(batches: Batches) -> Batches:
        for filename in (
            filename for batch in batches for filename in batch["name"].to_pylist()
        ):
            captures = _scan_captures(folder, filename)
            while chunk := list(islice(captures, _CAPTURES_PER_BATCH)):
                yield _build_capture_batch(chunk)

    files = spark.read.load(f"{path}/records", "binaryFile", pathGlobFilter="*.warc.gz")
    filenames = files.select(F.substring_index("path", "/", -1).alias("name"))
    with scratch_scope(spark):
        captures = materialize(map_batches(filenames, scan_files, CAPTURE_SCHEMA))
        write_capture_index(captures, f"{path}/index", lines_per_block)


def read_archive(
    urls: DataFrame, path: str, url_col: str = "url", match: str = "exact"
) -> DataFrame:
    """Read the records that ``find_captures`` matches to ``urls``, as ``RECORD_SCHEMA`` rows.

    Only the matching byte ranges are read. Size and digest describe the full payload. A revisit has
    a null ``payload``, and ``refers_to`` identifies the page that stores it. A corrupt record fails
    the job.
    """
    folder = folder_uri(urls.sparkSession, f"{path}/records")
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_records(batches: Batches) -> Batches:
        records, batch_bytes = [], 0
        for record in _read_ranges(batches, folder):
            records.append(_parse_record(record))
            if (batch_bytes := batch_bytes + len(record)) >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, schema)
                records, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    # Index rows are tiny but expensive to process, so size partitions by the bytes they reference.
    captures = find_captures(urls, f"{path}/index", url_col, match)
    byte_ranges = materialize(captures.select("filename", "offset", "length"))
    (total_bytes,) = byte_ranges.agg(F.sum("length")).first()
    num_partitions = (total_bytes or 0) // (8 * _READ_BATCH_BYTES) + 1
    offset_bucket = F.floor(F.col("offset") / _READ_BATCH_BYTES)
    partitioned = byte_ranges.repartition(num_partitions, "filename", offset_bucket)
    return map_batches(
        partitioned.sortWithinPartitions("filename", "offset"),
        read_records,
        RECORD_SCHEMA,
    )


def _write_file(batches: Batches, folder: str, capture_time: datetime) -> Batches:
    """Write a partition's pages to one WARC file and yield their capture index entries."""
    if (first_batch := next(batches, None)) is None:
        return
    timestamp = f"{capture_time:%Y%m%d%H%M%S}"
    date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
    filename = f"{timestamp}-{uuid4().hex}.warc.gz"
    info_headers = {
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    with new_file(folder, filename) as stream:
        offset = stream.write(
            _serialize_record(
                "warcinfo", f"<{uuid4().urn}>", date, info_headers, _WARCINFO_BODY
            )
        )
        for batch in chain([first_batch], batches):
            captures = []
            for page in batch.to_pylist():
                digest = f"sha1:{b32encode(page['digest']).decode()}"
                length = stream.write(_build_page_record(page, digest, date))
                captures.append(
                    (
                        page["url"] or NULL_URL_PLACEHOLDER,
                        timestamp,
                        digest,
                        filename,
                        offset,
                        length,
                    )
                )
                offset += length
            yield _build_capture_batch(captures)


def _build_capture_batch(captures: Iterable[tuple]) -> pa.RecordBatch:
    column_names = [column.split()[0] for column in CAPTURE_SCHEMA.split(",")]
    return pa.record_batch(list(map(pa.array, zip(*captures))), column_names)


def _build_page_record(page: dict, digest: str, date: str) -> bytes:
    original = page["original"] or page
    record_id = _record_id(page, digest, date)
    headers = {
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    block = _HTTP_HEADERS % len(page["payload"]) + _END_OF_HEADERS
    if original["page_id"] == page["page_id"]:
        return _serialize_record(
            "response", record_id, date, headers, block + page["payload"]
        )
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, digest, date),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return _serialize_record("revisit", record_id, date, headers, block)


def _serialize_record(
    record_type: str, record_id: str, date: str, extra_headers: dict, block: bytes
) -> bytes:
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        **extra_headers,
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    head = "\r\n".join([_VERSION, *lines, f"Content-Length: {len(block)}"]).encode()
    return gzip.compress(
        head + _END_OF_HEADERS + block + _END_OF_HEADERS, _GZIP_LEVEL, mtime=0
    )


def _record_id(page: dict, digest: str, date: str) -> str:
    """Derive a deterministic id, so a revisit can reference a record written by another task."""
    capture_key = f"{date} {page['page_id']} {digest} {page['url']}"
    return f"<{uuid5(NAMESPACE_URL, capture_key).urn}>"


def _target_uri(page: dict) -> str:
    return _INVALID_URI_CHARS.sub(
        lambda match: quote(match[0]), page["url"] or NULL_URL_PLACEHOLDER
    )


def _scan_captures(folder: str, filename: str) -> Iterator[tuple]:
    with open_random_access_file(folder, filename) as file:
        for offset, length, head in _iter_gzip_members(file):
            _, headers, _ = _split_headers(head)
            record_type, content_type = headers["warc-type"], headers.get(
                "content-type", ""
            )
            if record_type == "revisit" or (
                record_type == "response"
                and content_type.startswith("application/http")
            ):
                url = headers["warc-target-uri"].strip("<>")
                timestamp = re.sub(r"\D", "", headers["warc-date"])[:14]
                yield url, timestamp, headers.get(
                    "warc-payload-digest", ""
                ), filename, offset, length


def _iter_gzip_members(file: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, length and leading decompressed bytes of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or file.read(_HEAD_BYTES):
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        head = b""
        while not decompressor.eof:
            if not (buffer := buffer or file.read(_HEAD_BYTES)):
                raise ValueError(f"the record at byte {offset} is cut off")
            head += decompressor.decompress(buffer, _BATCH_BYTES)[
                : _HEAD_BYTES - len(head)
            ]
            buffer = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
        end = file.tell() - len(buffer)
        yield offset, end - offset, head
        offset = end


def _read_ranges(batches: Batches, folder: str) -> Iterator[bytes]:
    byte_ranges = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for filename, file_ranges in groupby(byte_ranges, itemgetter(0)):
        with open_random_access_file(folder, filename) as file:
            for _, offset, length in file_ranges:
                yield gzip.decompress(file.read_at(length, offset))


def _parse_record(record: bytes) -> dict:
    version, headers, body = _split_headers(record)
    _, http_headers, payload = _split_headers(body[: int(headers["content-length"])])
    is_response = headers["warc-type"] == "response"
    expected_digest = (
        match := _SHA1_PATTERN.fullmatch(headers.get("warc-payload-digest", ""))
    ) and match[1]
    digest = (
        b32encode(sha1(payload).digest()).decode() if is_response else expected_digest
    )
    if not version.startswith("WARC/1.") or expected_digest not in (None, digest):
        raise ValueError(f"the record {headers['warc-record-id']} is damaged")
    return {
        "page_id": _parse_int(headers.get("warc-page-id")),
        "url": headers["warc-target-uri"].strip("<>"),
        "record_type": headers["warc-type"],
        "refers_to": _parse_int(headers.get("warc-refers-to-page-id")),
        "payload_digest": digest,
        "payload_bytes": (
            len(payload)
            if is_response
            else _parse_int(http_headers.get("content-length"))
        ),
        "payload": payload if is_response else None,
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _split_headers(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a message into its start line, headers (keyed by lowercase name) and body."""
    head, _, body = message.partition(_END_OF_HEADERS)
    start_line, *lines = head.decode(errors="replace").split("\r\n")
    fields = (line.partition(":") for line in lines)
    return (
        start_line,
        {name.lower(): value.strip(" \t") for name, _, value in fields},
        body,
    )
