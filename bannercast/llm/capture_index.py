"""A two-level index from URLs to the locations of their captures in web archives.

CDXJ lines, keyed by the URL with its host reversed, are sorted and gzipped in blocks. A sparse
block index stores the first and last key of each block. A lookup binary-searches the block index,
reads only the matching block's byte range, and binary-searches its lines. Each sorted partition
has its own block index file, so no process has to load the entire block index.
"""

import gzip
from bisect import bisect_left
from collections.abc import Sequence
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bannercast.llm.shared_files import folder_uri, new_file, open_random_access_file
from bannercast.llm.workers import Batches, map_batches, sanitize_text

CAPTURE_SCHEMA = "url string, timestamp string, digest string, filename string, offset long, length long"
NULL_URL_PLACEHOLDER = "about:blank"

_PARTS_SCHEMA = "first binary, last binary, name string"
_URL_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#]*)([^?#]*)\??([^#]*)"

# Characters that can follow the host in a matching key, starting a path, port or subdomain.
_HOST_TERMINATORS = {"host": "):", "domain": "):,"}


def url_key(url: str | Column) -> Column:
    """``https://www.Example.com/a?y=1&x=2#top`` becomes ``com,example)/a?x=2&y=1``.

    The pages of a site, and the sites of a domain, thus lie together. Null is ``about:blank``.
    """
    non_null_url = F.coalesce(
        F.nullif(sanitize_text(url), F.lit("")), F.lit(NULL_URL_PLACEHOLDER)
    )
    escaped = F.regexp_replace(F.lower(non_null_url), r"[\x00-\x20]", "%20")
    authority, path, query = (
        F.regexp_extract(escaped, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    host = F.regexp_replace(authority, r"^www\d*\.|\.?(:\d*)?$", "")
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        F.regexp_extract(authority, r":(?!80$|443$)\d+$", 0),
        F.lit(")/"),
        F.substr(path, F.lit(2)),
        F.regexp_replace(
            F.array_join(F.sort_array(F.split(query, "&")), "&"), "^(?!$)", "?"
        ),
    )


def write_capture_index(
    captures: DataFrame, path: str, lines_per_block: int = 1000
) -> None:
    """Write an index of materialized ``CAPTURE_SCHEMA`` rows to a new directory.

    The sort key is the whole line, so one URL's captures can span many blocks and tasks. The
    ``parts`` manifest, which lists the files in the index, is committed last.
    """
    index_uri = folder_uri(captures.sparkSession, path)

    def write_partition(batches: Batches) -> Batches:
        lines = (
            line.encode() for batch in batches for line in batch["line"].to_pylist()
        )
        if not (block := list(islice(lines, lines_per_block))):
            return
        name = f"part-{TaskContext.get().partitionId():05}-{uuid4().hex}"
        block_index = []
        with new_file(index_uri, f"{name}.cdxj.gz") as stream:
            while block:
                offset, length = stream.tell(), stream.write(
                    gzip.compress(b"".join(block), 6)
                )
                block_index.append(
                    (_extract_key(block[0]), _extract_key(block[-1]), offset, length)
                )
                block = list(islice(lines, lines_per_block))
        with new_file(index_uri, f"{name}.idx") as stream:
            stream.write(b"".join(b"%b %b %d %d\n" % entry for entry in block_index))
        first_key = block_index[0][0]
        last_key = block_index[-1][1]
        yield pa.record_batch(
            {"first": [first_key], "last": [last_key], "name": [name]}
        )

    payload = F.to_json(F.struct("url", "digest", "filename", "offset", "length"))
    line = F.concat(F.concat_ws(" ", url_key("url"), "timestamp", payload), F.lit("\n"))
    lines = captures.select(line.alias("line")).repartitionByRange("line")
    parts = map_batches(
        lines.sortWithinPartitions("line"), write_partition, _PARTS_SCHEMA
    )
    parts.write.parquet(f"{path}/parts")


def find_captures(
    urls: DataFrame, path: str, url_col: str = "url", match: str = "exact"
) -> DataFrame:
    """Return each capture that matches any of the URLs once, as a ``CAPTURE_SCHEMA`` row.

    ``match`` is 'exact' for the same key, 'prefix' for keys that start with it, 'host' for the same
    host, or 'domain' to include subdomains. Reads for a large site are spread across tasks.
    """
    spark = urls.sparkSession
    prefixes = _line_prefixes(url_key(url_col), match)
    index_uri = folder_uri(spark, path)
    # Safe to collect: the manifest has only one row per writer task.
    parts = spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/parts").collect()
    sorted_parts = sorted(
        (bytes(first), bytes(last), name) for first, last, name in parts
    )
    parts_bc = spark.sparkContext.broadcast(sorted_parts)

    def find_blocks(batches: Batches) -> Batches:
        get_block_index = lru_cache(2)(lambda name: _read_block_index(index_uri, name))
        for batch in batches:
            blocks = [
                {"name": name, "offset": offset, "length": length, "prefix": prefix}
                for prefix in batch["prefix"].to_pylist()
                for _, _, name in _find_entries_for_prefix(parts_bc.value, prefix)
                for _, _, offset, length in _find_entries_for_prefix(
                    get_block_index(name), prefix
                )
            ]
            yield from pa.Table.from_pylist(blocks).to_batches()

    def find_lines(batches: Batches) -> Batches:
        requests = (
            request for batch in batches for request in zip(*batch.to_pydict().values())
        )
        for location, block_requests in groupby(requests, itemgetter(0, 1, 2)):
            block = _read_block(index_uri, *location)
            indices = {
                i
                for *_, prefix in block_requests
                for i in _find_prefix_range(block, prefix)
            }
            yield pa.record_batch(
                {"line": pa.array([block[i] for i in indices], pa.string())}
            )

    distinct_prefixes = urls.select(
        F.explode(prefixes.cast("array<binary>")).alias("prefix")
    ).distinct()
    blocks = map_batches(
        distinct_prefixes.repartitionByRange("prefix").sortWithinPartitions("prefix"),
        find_blocks,
        "name string, offset long, length long, prefix binary",
    )
    by_block = blocks.repartition("name", "offset").sortWithinPartitions(
        "name", "offset"
    )
    fields = F.split("line", " ", 3)
    capture = F.from_json(fields[2], CAPTURE_SCHEMA).withField("timestamp", fields[1])
    return map_batches(by_block, find_lines, "line string").select(
        F.inline(F.array(capture))
    )


def _line_prefixes(key: Column, match: str) -> Column:
    """Return the line prefixes to search for, given a key and a match type."""
    if match in ("exact", "prefix"):
        return F.array(F.concat(key, F.lit(" " if match == "exact" else "")))
    if match not in _HOST_TERMINATORS:
        raise ValueError("match must be 'exact', 'prefix', 'host' or 'domain'")
    host = F.regexp_extract(key, r"^(.*?)(?::\d+)?\)/", 1)
    return F.array(
        *(F.concat(host, F.lit(terminator)) for terminator in _HOST_TERMINATORS[match])
    )


def _extract_key(line: bytes) -> bytes:
    return line[: line.index(b" ")]


def _find_entries_for_prefix(
    entries: Sequence[tuple], prefix: bytes
) -> Sequence[tuple]:
    """Search sorted ``(first_key, last_key, ...)`` entries for ranges that may match ``prefix``."""
    start = bisect_left(entries, prefix.rstrip(b" "), key=itemgetter(1))
    return entries[
        start : bisect_left(entries, prefix + b"\xff", start, key=itemgetter(0))
    ]


def _read_block_index(index_uri: str, name: str) -> list[tuple[bytes, bytes, int, int]]:
    with open_random_access_file(index_uri, f"{name}.idx") as file:
        entries = map(bytes.split, file.read().splitlines())
    return [
        (first, last, int(offset), int(length))
        for first, last, offset, length in entries
    ]


def _read_block(index_uri: str, name: str, offset: int, length: int) -> list[bytes]:
    with open_random_access_file(index_uri, f"{name}.cdxj.gz") as file:
        return gzip.decompress(file.read_at(length, offset)).splitlines()


def _find_prefix_range(block: list[bytes], prefix: bytes) -> range:
    """Return the indices of the lines that start with ``prefix``.

    The byte 0xFF never occurs in UTF-8, so appending it gives a safe upper bound.
    """
    return range(bisect_left(block, prefix), bisect_left(block, prefix + b"\xff"))
