"""Grouping and deduplication helpers: content keys, group-aligned batches and union-find."""

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bannercast.llm.arrays import run_start_mask
from bannercast.llm.workers import Batches, map_batches
from bannercast.operators.components import connected_components
from bannercast.storage.scratch import materialize

_LINKS_PER_TASK = 1_000_000
_MAX_BROADCAST_IDS = 1_000_000


def content_key(column: str | Column) -> Column:
    """Return a 128-bit hash to use as a grouping or join key in place of a large value."""
    return F.concat_ws(
        " ", *(F.hex(F.xxhash64(F.lit(seed), column)) for seed in (0, 1))
    )


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Materialize a table of IDs and, if it is small, add a broadcast hint to avoid a shuffle."""
    materialized_ids = materialize(ids)
    return (
        F.broadcast(materialized_ids)
        if materialized_ids.count() <= _MAX_BROADCAST_IDS
        else materialized_ids
    )


def map_work_units(
    df: DataFrame,
    func: Callable[[pa.RecordBatch, np.ndarray], Batches],
    schema: str,
    order: tuple[str, ...] = (),
) -> DataFrame:
    """Call ``func`` with batches of complete work units and their offsets.

    A work unit is all rows with the same ``unit`` value; the caller must bound its size. Unlike a
    grouped UDF, this passes many small units in a single call.
    """

    def process_partition(batches: Batches) -> Batches:
        for batch in _rebatch_by_unit(batches):
            starts = np.flatnonzero(run_start_mask(batch["unit"].to_numpy()))
            yield from func(batch, np.append(starts, len(batch)))

    return map_batches(
        df.repartition("unit").sortWithinPartitions("unit", *order),
        process_partition,
        schema,
    )


def _rebatch_by_unit(batches: Batches) -> Batches:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        units = batch["unit"].to_numpy()
        last_start = int(np.searchsorted(units, units[-1]))
        if last_start or (buffer and buffer[-1]["unit"][-1].as_py() != units[0]):
            yield pa.concat_batches([*buffer, batch[:last_start]])
            buffer = []
        buffer.append(batch[last_start:])
    if buffer:
        yield pa.concat_batches(buffer)


class UnionFind:
    """Disjoint sets over ``range(size)``; ``roots`` maps each element to its set's minimum."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def union(self, left: np.ndarray, right: np.ndarray) -> None:
        while (unmerged := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[unmerged]]
            right = self.roots[right[unmerged]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while (self.roots != (grandparents := self.roots[self.roots])).any():
                self.roots = grandparents

    def has_company(self) -> np.ndarray:
        return np.bincount(self.roots, minlength=len(self.roots))[self.roots] > 1


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for an integer edge list, omitting each component's smallest ID.

    Each task first reduces its edges to star graphs, so few shuffle rounds are needed.
    """
    materialized_edges = materialize(edges.toDF("one", "other"))
    edges_per_task = _LINKS_PER_TASK

    def to_star_graphs(batches: Batches) -> Batches:
        for table in _coalesce_batches(batches, edges_per_task):
            ids, endpoints = np.unique(
                [column.to_numpy() for column in table], return_inverse=True
            )
            union_find = UnionFind(len(ids))
            union_find.union(*endpoints.reshape(2, -1))
            yield pa.record_batch([ids, ids[union_find.roots]], ["one", "other"])

    coalesced_edges = materialized_edges.coalesce(
        max(ceil(materialized_edges.count() / edges_per_task), 1)
    )
    return connected_components(
        map_batches(coalesced_edges, to_star_graphs, "one long, other long")
    )


def _coalesce_batches(batches: Batches, min_rows: int) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
