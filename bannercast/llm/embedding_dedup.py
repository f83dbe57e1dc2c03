"""Detect near-duplicate embeddings by cosine similarity.

Distinct vectors are hash-partitioned into shards of bounded size, each with an HNSW index. Every
vector queries every shard, with the beam width increased until a recall audit against brute force
passes. Candidates are verified in double precision, then grouped into connected components.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bannercast.llm.arrays import distinct, from_lists
from bannercast.llm.groups import UnionFind, content_key, find_connected_components
from bannercast.llm.hnsw import HnswIndex
from bannercast.llm.shared_files import folder_uri, new_file, open_random_access_file
from bannercast.llm.workers import Batches, map_batches, prepare_workers
from bannercast.operators.skew import splittable_join
from bannercast.storage.scratch import materialize, new_scratch_path, scratch_scope

# HNSW search uses single precision, so accept candidates this far below the threshold.
_ROUNDING_TOLERANCE = 1e-4
_INITIAL_BEAM_WIDTH = 16
_MAX_MATRIX_CELLS = 2 << 20
# Minimum vector length assumed when sizing shards, to account for edge and key overhead.
_MIN_VECTOR_LENGTH = 64
_SEARCH_RESULT_SCHEMA = (
    "key string, n_links long, id long, root long, beam int, recall double"
)


@dataclass(frozen=True)
class RecallAudit:
    """Target recall, measured on up to ``queries`` real and ``queries`` synthetic queries."""

    recall: float = 0.99
    queries: int = 400


class EmbeddingDuplicates(NamedTuple):
    """Groups (``vec_id, n_links, component_id, kept``) and per-search audits (``beam, recall``)."""

    groups: DataFrame
    audits: DataFrame


def find_embedding_duplicates(
    vectors: DataFrame,
    embedding: str = "embedding",
    threshold: float = 0.95,
    audit: RecallAudit = RecallAudit(),
    values_per_shard: int = 8_000_000,
    min_shards: int = 4,
) -> EmbeddingDuplicates:
    """Link rows whose cosine similarity meets the threshold, returning one row per input row.

    ``n_links`` counts other directly linked rows, including exact duplicates. ``component_id`` is
    the smallest integer ``vec_id`` in the connected component, and that vector is marked ``kept``;
    rows with the same ID share a component. A row has no links and is kept if its ID is null, or
    its vector is null, empty, all zeros or contains a null or non-finite value. Vectors of
    different lengths are never linked. Other columns are not read.

    Cost scales with the number of vectors times the number of shards, so set ``values_per_shard``
    as high as memory allows: each task holds two shards, at about 12 bytes per value.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must be between 0 and 1")
    is_valid = F.expr(
        "id IS NOT NULL AND exists(vector, x -> x <> 0) "
        "AND forall(vector, x -> abs(x) < double('Infinity'))"
    )
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("id"), F.col(embedding).alias("vector")
    ).withColumn("key", F.when(is_valid, content_key("vector")))

    with scratch_scope(vectors.sparkSession) as persist_result:
        unique_vectors = materialize(
            rows.filter("key IS NOT NULL")
            .groupBy("key")
            .agg(F.min("id"), F.count("*"), F.first("vector"))
            .toDF("key", "id", "copies", "vector")
        )
        shard_dir = folder_uri(
            vectors.sparkSession, new_scratch_path(vectors.sparkSession)
        )
        shards = materialize(
            _build_shards(
                unique_vectors, shard_dir, threshold, values_per_shard, min_shards
            )
        )
        search_results = materialize(_search_shards(shards, shard_dir, audit))

        link_counts = (
            unique_vectors.selectExpr("key", "copies - 1 AS n_links", "id")
            .union(
                search_results.filter("key IS NOT NULL").select("key", "n_links", "id")
            )
            .groupBy("key")
            .agg(F.sum("n_links").alias("n_links"), F.min("id").alias("original"))
        )
        rows_with_counts = materialize(
            splittable_join(rows.drop("vector"), link_counts, ["key"], "left")
        )
        edges = rows_with_counts.select("id", "original").union(
            search_results.select("id", "root")
        )
        components = find_connected_components(edges.filter("id <> original")).toDF(
            "id", "component"
        )
        groups = splittable_join(
            rows_with_counts, components, ["id"], "left"
        ).selectExpr(
            "id AS vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component, id) AS component_id",
            "component IS NULL AS kept",
        )
        audits = search_results.filter("beam IS NOT NULL").select("beam", "recall")
        return EmbeddingDuplicates(persist_result(groups), persist_result(audits))


class Shard:
    """Distinct vectors of the same length and their HNSW index.

    Nodes connected by edges that meet the threshold form a cluster. A beam cannot hold thousands of
    near-duplicates, so a query that matches one of them is verified against the whole cluster.
    """

    def __init__(self, rows: pa.Table, threshold: float):
        rows = rows.sort_by("key")
        self.threshold = threshold
        self.keys = rows["key"].combine_chunks()
        self.ids = rows["id"].to_numpy()
        self.copies = rows["copies"].to_numpy()
        self._values = from_lists(rows["vector"].combine_chunks())[0].reshape(
            len(rows), -1
        )
        values, norms = self.exact(slice(None))
        self._graph = HnswIndex((values / norms[:, None]).astype(np.float32))

        clusters = UnionFind(len(rows))
        for edges in self._graph.edges(threshold - _ROUNDING_TOLERANCE):
            clusters.union(*edges)
        self._clump_of = clusters.roots
        self._by_clump = np.argsort(self._clump_of, kind="stable")
        self._clump_starts = np.searchsorted(
            np.sort(self._clump_of), np.arange(len(rows) + 1)
        )

    def exact(self, nodes: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return float64 vectors and norms. Power-of-two scaling is exact and prevents overflow."""
        values = self._values[nodes].astype(np.float64)
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        return values, np.linalg.norm(values, axis=1)

    def members(self, cluster: int) -> np.ndarray:
        return self._by_clump[
            self._clump_starts[cluster] : self._clump_starts[cluster + 1]
        ]

    def search(
        self, other: "Shard", audit: RecallAudit
    ) -> tuple[set[tuple[int, int]], int, float]:
        """Query ``other`` with every vector; return cluster pairs, beam width and recall."""
        beam_width, recall = other._audited_beam(self._graph.vectors, audit)
        pairs = other._clumps_near(self._graph.vectors, beam_width)
        return (
            {(int(self._clump_of[node]), cluster) for node, cluster in pairs},
            beam_width,
            recall,
        )

    def _audited_beam(
        self, queries: np.ndarray, audit: RecallAudit
    ) -> tuple[int, float]:
        """Double the beam width until recall against brute force meets the target.

        Real queries may have no duplicates, so synthetic queries are generated near this shard's
        vectors, just within the threshold, where duplicates are hardest to find.
        """
        rng = np.random.default_rng(0)
        vectors = self._graph.vectors
        real_queries, targets = (
            array[rng.permutation(len(array))[: audit.queries]]
            for array in (queries, vectors)
        )
        orthogonal = rng.normal(size=targets.shape)
        orthogonal -= (orthogonal * targets).sum(axis=1, keepdims=True) * targets
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), _ROUNDING_TOLERANCE
        )
        synthetic_queries = (
            self.threshold * targets + np.sqrt(1 - self.threshold**2) * orthogonal
        )
        audit_queries = np.vstack([real_queries, synthetic_queries]).astype(np.float32)

        ground_truth = set(self._clumps_near(audit_queries, len(vectors)))
        beam_width = _INITIAL_BEAM_WIDTH
        while True:
            recall = len(
                ground_truth.intersection(self._clumps_near(audit_queries, beam_width))
            ) / len(ground_truth)
            if recall >= audit.recall or beam_width >= len(vectors):
                return beam_width, recall
            beam_width *= 2

    def _clumps_near(
        self, queries: np.ndarray, beam_width: int
    ) -> Iterator[tuple[int, int]]:
        """Yield (query index, cluster) pairs, using brute force if the beam covers the shard."""
        size = len(self.ids)
        min_similarity = self.threshold - _ROUNDING_TOLERANCE
        if beam_width < size:
            hits = self._graph.within(queries, min_similarity, beam_width)
        else:
            hits = self._scan(queries, min_similarity)
        for rows, nodes in hits:
            for pair in distinct(rows * size + self._clump_of[nodes]).tolist():
                yield divmod(pair, size)

    def _scan(
        self, queries: np.ndarray, min_similarity: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        batch_size = ceil(_MAX_MATRIX_CELLS / len(self.ids))
        for start in range(0, len(queries), batch_size):
            similarities = queries[start : start + batch_size] @ self._graph.vectors.T
            rows, nodes = np.nonzero(similarities >= min_similarity)
            yield start + rows, nodes


def _build_shards(
    unique_vectors: DataFrame,
    shard_dir: str,
    threshold: float,
    values_per_shard: int,
    min_shards: int,
) -> DataFrame:
    """Write each shard to a file. Hash partitioning spreads near-duplicates evenly over shards."""

    def write_shard(rows: pa.Table) -> pa.Table:
        filename = uuid4().hex
        with new_file(shard_dir, filename) as stream:
            pickle.dump(Shard(rows, threshold), stream)
        return rows.select(["length", "shard", "shards"])[:1].append_column(
            "file", [[filename]]
        )

    prepare_workers(unique_vectors.sparkSession)
    with_length = unique_vectors.withColumn("length", F.size("vector"))
    required_shards = F.ceil(
        F.sum(F.greatest("length", F.lit(_MIN_VECTOR_LENGTH))) / values_per_shard
    )
    shard_counts = with_length.groupBy("length").agg(
        F.greatest(required_shards, F.lit(min_shards)).alias("shards")
    )
    (max_shards,) = shard_counts.agg(F.max("shards")).first()
    return (
        splittable_join(with_length, shard_counts, ["length"])
        .withColumn("shard", F.pmod(F.xxhash64("key"), "shards").cast("int"))
        .repartitionById(max_shards or 1, "shard")
        .groupBy("shard", "length")
        .applyInArrow(write_shard, "length int, shard int, shards long, file string")
    )


def _search_shards(shards: DataFrame, shard_dir: str, audit: RecallAudit) -> DataFrame:
    """Search every pair of shards with the same vector length, shuffling only their file names."""

    def load_shard(filename: str) -> Shard:
        with open_random_access_file(shard_dir, filename) as stream:
            return pickle.load(stream)

    def search_partition(batches: Batches) -> Batches:
        for batch in batches:
            for left_file, right_file in zip(*batch.to_pydict().values()):
                left = load_shard(left_file)
                yield from _search_shard_pair(
                    left,
                    left if left_file == right_file else load_shard(right_file),
                    audit,
                ).to_batches()

    right_shards = shards.selectExpr(
        "length", "explode(sequence(0, shard)) AS shard", "file AS partner"
    )
    pairs = materialize(
        shards.join(right_shards, ["length", "shard"]).select("file", "partner")
    )
    num_partitions = min(
        max(pairs.count(), 1), 100 * shards.sparkSession.sparkContext.defaultParallelism
    )
    return map_batches(
        pairs.repartition(num_partitions), search_partition, _SEARCH_RESULT_SCHEMA
    )


def _search_shard_pair(left: Shard, right: Shard, audit: RecallAudit) -> pa.Table:
    """Search a pair of shards, returning one row per linked vector and one per audit.

    Each link counts once for each endpoint, regardless of which one found it. Individual links are
    not returned: each vector's row holds its link count and the root of its local component.
    """
    pairs, *metrics = left.search(right, audit)
    if left is right:
        shards, audits = [left], [metrics]
        pairs = {(min(pair), max(pair)) for pair in pairs}
    else:
        reverse_pairs, *reverse_metrics = right.search(left, audit)
        shards, audits = [left, right], [metrics, reverse_metrics]
        pairs |= {pair[::-1] for pair in reverse_pairs}

    ids = np.concatenate([shard.ids for shard in shards])
    right_offset = len(ids) - len(right.ids)
    n_links = np.zeros(len(ids), np.int64)
    union_find = UnionFind(len(ids))
    for left_cluster, right_cluster in pairs:
        is_same_cluster = left is right and left_cluster == right_cluster
        for rows, columns, linked in _verify(
            left, left_cluster, right, right_cluster, is_same_cluster
        ):
            n_links[rows] += linked @ right.copies[columns]
            if not is_same_cluster:
                n_links[right_offset + columns] += left.copies[rows] @ linked
            row_indices, col_indices = np.nonzero(linked)
            union_find.union(rows[row_indices], right_offset + columns[col_indices])

    keys = pa.concat_arrays([shard.keys for shard in shards])
    links = pa.table(
        {"key": keys, "n_links": n_links, "id": ids, "root": ids[union_find.roots]}
    )
    beam_widths, recalls = zip(*audits)
    report = pa.table(
        {"beam": pa.array(beam_widths, pa.int32()), "recall": pa.array(recalls)}
    )
    return pa.concat_tables(
        [links.filter(n_links > 0), report], promote_options="default"
    )


def _verify(
    left: Shard,
    left_cluster: int,
    right: Shard,
    right_cluster: int,
    is_same_cluster: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the adjacency matrix between two clusters in row batches, using exact similarity."""
    members = left.members(left_cluster)
    columns = right.members(right_cluster)
    if is_same_cluster and len(members) == 1:
        return
    targets, target_norms = right.exact(columns)
    batch_size = ceil(_MAX_MATRIX_CELLS / len(columns))
    for start in range(0, len(members), batch_size):
        rows = members[start : start + batch_size]
        values, norms = left.exact(rows)
        linked = values @ targets.T / np.outer(norms, target_norms) >= left.threshold
        yield rows, columns, (
            linked & (rows[:, None] != columns) if is_same_cluster else linked
        )
