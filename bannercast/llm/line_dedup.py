"""Deduplicate lines that repeat across documents, such as menus, footers and licenses.

Line hashes are counted once. Those found in more than one document are hash-partitioned into
shards, each stored as a minimal perfect hash with arrays of fingerprints, document counts and
canonical document IDs. Documents probe those arrays, so lines are never joined or shuffled as text.
"""

import pickle
from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from bannercast.llm.arrays import distinct, to_lists
from bannercast.llm.perfect_hash import PerfectHash
from bannercast.llm.text import ASCII_WHITESPACE
from bannercast.llm.workers import (
    Batches,
    to_struct_array,
    map_batches,
    temp_column_name,
    sanitize_text,
    with_computed_fields,
)
from bannercast.operators.skew import splittable_join
from bannercast.storage.scratch import materialize, scratch_scope

_PROBE_SCHEMA = "doc_id long, text_hash long, line int, hash long, fingerprint long"
_RESULT_SCHEMA = "kept_text string, n_lines long, n_dropped long"


@dataclass(frozen=True)
class LineIndex:
    """Materialized index of repeated lines, with one ``shard, arrays`` row per non-empty shard."""

    table: DataFrame
    shards: int
    min_length: int


def build_line_index(
    docs: DataFrame,
    text_col: str = "text",
    min_length: int = 40,
    lines_per_shard: int = 1_000_000,
) -> LineIndex:
    """Index every line that appears in two or more documents, using about 21 bytes per line.

    Lines are compared by a normalized key, with ASCII whitespace trimmed and A-Z lowercased. Keys
    shorter than ``min_length`` code points are skipped. Documents are counted by distinct integer
    ``doc_id``, so duplicate rows count once and rows with a null ID are not counted.
    """
    repeated = (
        _build_probes(docs, text_col, min_length)
        .groupBy("hash", "fingerprint")
        .agg(F.count_distinct("doc_id").alias("docs"), F.max("doc_id").alias("keeper"))
        .filter("docs > 1")
    )
    with scratch_scope(docs.sparkSession) as persist_result:
        lines = materialize(repeated)
        num_shards = max(ceil(lines.count() / lines_per_shard), 1)
        by_shard = lines.withColumn("shard", F.pmod("hash", F.lit(num_shards))).groupBy(
            "shard"
        )
        table = persist_result(
            by_shard.applyInArrow(_build_shard, "shard long, arrays binary")
        )
    return LineIndex(table, num_shards, min_length)


def drop_repeated_lines(
    docs: DataFrame,
    index: LineIndex,
    text_col: str = "text",
    min_docs: int = 5,
    broadcast_bytes: int = 64 << 20,
    probes_per_task: int = 2_000_000,
) -> DataFrame:
    """Add ``kept_text``, ``n_lines`` (before dropping) and ``n_dropped``.

    A line found in at least ``min_docs`` documents is dropped from all but the one with the largest
    ``doc_id``, which retains every occurrence. A null or empty text counts as one empty line.

    An index of up to ``broadcast_bytes`` is broadcast to avoid a shuffle. For a larger index, line
    hashes are shuffled to their shards and the line numbers to drop are joined back.
    """
    if min_docs < 2:
        raise ValueError("min_docs must be at least 2")
    (index_bytes,) = index.table.agg(F.sum(F.length("arrays"))).first()
    if (index_bytes or 0) <= broadcast_bytes:
        return _probe_with_broadcast(docs, index, text_col, min_docs)
    return _probe_with_shuffle(docs, index, text_col, min_docs, probes_per_task)


class _Shard:
    """Line metadata arrays indexed by a perfect hash. Fingerprints reject unindexed lines."""

    def __init__(self, lines: pa.Table):
        hashes = lines["hash"].to_numpy()
        fingerprints = lines["fingerprint"].to_numpy()
        self._hash = PerfectHash(hashes, fingerprints)
        order = np.argsort(self._hash.numbers(hashes, fingerprints))
        self._fingerprints = fingerprints[order]
        self._counts = np.minimum(lines["docs"].to_numpy(), 2**32 - 1).astype(
            np.uint32
        )[order]
        self._keepers = lines["keeper"].to_numpy()[order]

    def drops(self, probes: pa.Table, min_docs: int) -> np.ndarray:
        fingerprints = probes["fingerprint"].to_numpy()
        ids = probes["doc_id"]
        slots = self._hash.numbers(probes["hash"].to_numpy(), fingerprints)
        is_canonical = ids.is_valid().to_numpy() & (
            self._keepers[slots] == ids.fill_null(0).to_numpy()
        )
        is_indexed = self._fingerprints[slots] == fingerprints
        return is_indexed & (self._counts[slots] >= min_docs) & ~is_canonical


def _build_shard(lines: pa.Table) -> pa.Table:
    return pa.table(
        {"shard": lines["shard"][:1], "arrays": [pickle.dumps(_Shard(lines))]}
    )


def _hash_lines(doc_ids: pa.Array, texts: pa.Array, min_length: int) -> pa.Table:
    """Return one row per line whose key meets ``min_length``, with both halves of its hash."""
    rows, line_numbers, digests = [], [], []
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        for line_number, line in enumerate(text.lower().split(b"\n")):
            key = line.strip(ASCII_WHITESPACE)
            if len(key) >= min_length and len(key.decode()) >= min_length:
                rows.append(row)
                line_numbers.append(line_number)
                digests.append(xxh3_128_digest(key))
    halves = np.frombuffer(b"".join(digests), np.int64)
    rows = np.array(rows, np.int64)
    columns = [
        rows,
        doc_ids.take(rows),
        np.array(line_numbers, np.int32),
        halves[::2],
        halves[1::2],
    ]
    return pa.table(columns, ["row", "doc_id", "line", "hash", "fingerprint"])


def _document_columns(text_col: str) -> tuple[Column, Column]:
    return F.col("doc_id").cast("long").alias("doc_id"), sanitize_text(text_col).alias(
        "text"
    )


def _build_probes(docs: DataFrame, text_col: str, min_length: int) -> DataFrame:
    def hash_lines(batches: Batches) -> Batches:
        for batch in batches:
            lines = _hash_lines(batch["doc_id"], batch["text"], min_length)
            text_hashes = batch["text_hash"].take(lines["row"].to_numpy())
            yield from lines.add_column(2, "text_hash", text_hashes).remove_column(
                0
            ).to_batches()

    input_df = docs.select(
        *_document_columns(text_col), F.xxhash64(text_col).alias("text_hash")
    )
    return map_batches(input_df, hash_lines, _PROBE_SCHEMA)


def _probe_with_broadcast(
    docs: DataFrame, index: LineIndex, text_col: str, min_docs: int
) -> DataFrame:
    shards_by_id = {
        shard_id: pickle.loads(payload) for shard_id, payload in index.table.collect()
    }
    broadcast_shards = docs.sparkSession.sparkContext.broadcast(shards_by_id)
    num_shards = index.shards
    min_length = index.min_length

    def get_lines_to_drop(batch: pa.StructArray) -> pa.Array:
        probes = _hash_lines(batch.field("doc_id"), batch.field("text"), min_length)
        shard_ids = probes["hash"].to_numpy() % num_shards
        drop_mask = np.zeros(len(probes), bool)
        for shard_id in broadcast_shards.value.keys() & distinct(shard_ids).tolist():
            in_shard = shard_ids == shard_id
            drop_mask[in_shard] = broadcast_shards.value[shard_id].drops(
                probes.filter(in_shard), min_docs
            )
        rows = probes["row"].to_numpy()[drop_mask]
        line_numbers = probes["line"].to_numpy()[drop_mask]
        return to_lists(line_numbers, np.searchsorted(rows, np.arange(len(batch) + 1)))

    return _remove_lines(
        docs, F.struct(*_document_columns(text_col)), get_lines_to_drop
    )


def _probe_with_shuffle(
    docs: DataFrame,
    index: LineIndex,
    text_col: str,
    min_docs: int,
    probes_per_task: int,
) -> DataFrame:
    """Probe via a shuffle, salting probes and replicating shards by load to spread hot keys."""

    def probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
        drop_mask = np.zeros(len(probes), bool)
        if len(shard):
            drop_mask = pickle.loads(shard["arrays"][0].as_py()).drops(probes, min_docs)
        return probes.select(["doc_id", "text_hash", "line"]).filter(drop_mask)

    with scratch_scope(docs.sparkSession) as persist_result:
        probes = _build_probes(docs, text_col, index.min_length).distinct()
        probes = materialize(
            probes.withColumn("shard", F.pmod("hash", F.lit(index.shards)))
        )
        replica_counts = probes.groupBy("shard").agg(
            F.ceil(F.count("*") / probes_per_task).alias("copies")
        )
        salted_probes = splittable_join(probes, replica_counts, ["shard"]).withColumn(
            "copy", F.pmod(F.xxhash64("doc_id", "text_hash", "line"), "copies")
        )
        shard_replicas = materialize(
            index.table.join(replica_counts, "shard")
        ).selectExpr("shard", "explode(sequence(0, copies - 1)) AS copy", "arrays")
        lines_to_drop = persist_result(
            salted_probes.groupBy("shard", "copy")
            .cogroup(shard_replicas.groupBy("shard", "copy"))
            .applyInArrow(probe_shard, "doc_id long, text_hash long, line int")
            .groupBy(_row_key(F.col("text_hash")).alias("key"))
            .agg(F.collect_list("line").alias("lines"))
        )
    key_col = temp_column_name()
    lines_col = temp_column_name()
    keyed = docs.withColumn(key_col, _row_key(F.xxhash64(text_col)))
    joined = keyed.join(lines_to_drop.toDF(key_col, lines_col), key_col, "left")
    column = F.struct(
        sanitize_text(text_col).alias("text"), F.col(lines_col).alias("lines")
    )
    return _remove_lines(joined, column, lambda batch: batch.field("lines")).drop(
        key_col, lines_col
    )


def _row_key(text_hash: Column) -> Column:
    """Build a join key that uses the text hash to distinguish rows with duplicate or null IDs."""
    return F.concat_ws(" ", F.col("doc_id").cast("long"), text_hash)


def _remove_lines(
    docs: DataFrame,
    column: Column,
    get_lines_to_drop: Callable[[pa.StructArray], pa.Array],
) -> DataFrame:
    def rewrite_batch(batch: pa.StructArray) -> pa.StructArray:
        texts = batch.field("text").to_pylist()
        n_lines = np.array([text.count("\n") + 1 for text in texts], np.int64)
        n_dropped = np.zeros(len(texts), np.int64)
        for row, line_numbers in enumerate(get_lines_to_drop(batch).to_pylist()):
            if to_drop := set(line_numbers or ()):
                lines = enumerate(texts[row].split("\n"))
                texts[row] = "\n".join(
                    line for line_number, line in lines if line_number not in to_drop
                )
                n_dropped[row] = len(to_drop)
        return to_struct_array(
            kept_text=pa.array(texts, pa.string()), n_lines=n_lines, n_dropped=n_dropped
        )

    return with_computed_fields(docs, rewrite_batch, column, _RESULT_SCHEMA)
