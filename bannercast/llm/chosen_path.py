"""Generate set similarity join candidates with Chosen Path trees (Christiani et al., ICDE 2018).

Each set is represented by its MinHash tokens. A tree node samples about ``1 / threshold`` token
positions and routes each set to the child keyed by its token at each position. Two similar sets
share one child on average, while dissimilar sets quickly diverge. Small nodes are compared
exhaustively, large nodes branch again, and independent trees are added to reach the target recall.
A node that fits in one task is fully traversed there; only larger nodes need another shuffle.
"""

from dataclasses import dataclass
from itertools import count
from math import comb
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bannercast.llm.arrays import (
    GOLDEN_RATIO,
    run_start_mask,
    from_strings,
    mix64,
    concat_ranges,
    row_numbers,
    row_sums,
)
from bannercast.llm.groups import UnionFind, map_work_units
from bannercast.llm.workers import Batches, map_batches
from bannercast.operators.combine import union_all
from bannercast.operators.skew import splittable_join
from bannercast.storage.scratch import materialize

NUM_MINHASHES = 256

_PERMUTATIONS = (mix64(np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64)) | 1).astype(
    np.uint32
)[:, None]
_HASH_BATCH_SIZE = 2048
_LEVELS_PER_DESCENT = 3
_SETS_PER_UNIT = 4096
# A node is dense (mostly near-duplicates) if its mean similarity reaches this fraction of the
# similarity threshold.
_DENSE_NODE_THRESHOLD = 0.9
# A node's anchors are the IDs that minimize ``id XOR mask``: the smallest, the largest and a third.
_ANCHOR_MASKS = (0, -1, 0x5555555555555555)


def compute_minhash_signature(hashes: np.ndarray) -> bytes:
    """Return a set's signature with 16 bits per MinHash: all low bytes, then all high bytes.

    The low bytes alone form the set's sketch, which is enough to estimate similarity.
    """
    minhashes = np.full(NUM_MINHASHES, 2**32 - 1, np.uint32)
    hashes = hashes.astype(np.uint32)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        permuted = _PERMUTATIONS * hashes[start : start + _HASH_BATCH_SIZE]
        minhashes = np.minimum(minhashes, permuted.min(axis=1))
    return np.concatenate([minhashes, minhashes >> 8]).astype(np.uint8).tobytes()


@dataclass(frozen=True)
class ForestConfig:
    """Search parameters. ``reach`` is the maximum Hamming distance between matching sketches."""

    threshold: float
    trees: int
    descents: int
    small_node: int
    reach: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, descents: int, max_leaf_size: int
    ) -> Self:
        """Return the config with the fewest trees that achieves ``recall`` at ``threshold``.

        The number of tokens a pair shares is binomial. Conditional on that count, its shared paths
        form a branching process that must survive ``descents`` descents. Recall is higher for pairs
        that are more similar or that reach a common small node earlier.
        """
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
        distances = np.arange(NUM_MINHASHES + 1)
        coefficients = np.array(
            [comb(NUM_MINHASHES, distance) for distance in distances], float
        )
        pmf = (
            coefficients
            * (1 - threshold) ** distances
            * threshold ** (NUM_MINHASHES - distances)
        )
        max_distance = int(np.argmax(1 - np.cumsum(pmf) <= (1 - recall) / 4))

        min_positions, p_extra = divmod(1 / threshold, 1)
        p_survival = (distances <= max_distance).astype(float)
        for _ in range(descents * _LEVELS_PER_DESCENT):
            p_extinction = 1 - (1 - distances / NUM_MINHASHES) * p_survival
            p_survival = 1 - p_extinction**min_positions * (
                1 - p_extra + p_extra * p_extinction
            )
        if pmf[p_survival == 0].sum() >= 1 - recall:
            raise ValueError(
                f"{NUM_MINHASHES} tokens cannot give this recall at this threshold"
            )
        num_trees = next(
            n for n in count(1) if pmf @ (1 - p_survival) ** n <= 1 - recall
        )
        return cls(threshold, num_trees, descents, max_leaf_size, max_distance)

    def descend(
        self, tokens: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route rows of ``tokens`` to their descendant nodes ``_LEVELS_PER_DESCENT`` levels down.

        A node's ID is a hash of its path and fully determines which positions it samples.
        """
        min_positions, p_extra = divmod(1 / self.threshold, 1)
        nodes = nodes.view(np.uint64)
        for _ in range(_LEVELS_PER_DESCENT):
            fanout = int(min_positions) + (nodes / 2.0**64 < p_extra)
            rows = np.repeat(rows, fanout)
            nodes = np.repeat(nodes, fanout)
            hashes = mix64(
                nodes + concat_ranges(1, fanout).view(np.uint64) * GOLDEN_RATIO
            )
            nodes = mix64(
                hashes + tokens[rows, (hashes % NUM_MINHASHES).view(np.int64)]
            )
        return rows, nodes.view(np.int64)


def find_candidate_groups(sets: DataFrame, forest: ForestConfig) -> DataFrame:
    """Map materialized ``id, tokens`` rows to ``group, id`` rows where similar sets share a group.

    Instead of pairs, each node emits clusters of sets with similar sketches, each with one leader.
    Clusters whose leaders have the same leader are merged into a group, so near-duplicates that
    co-occur in many nodes have their texts compared only once.
    """
    keyed_sets = sets.select(F.xxhash64("id", "tokens"), "id", "tokens").toDF(
        "id", "owner", "tokens"
    )
    sketches = keyed_sets.select(
        "id", F.substring("tokens", 1, NUM_MINHASHES).alias("sketch")
    )
    frontier = _descend_from_roots(keyed_sets, forest)
    cluster_dfs = []
    while True:
        units = splittable_join(
            _assign_work_units(frontier, forest.small_node), sketches, ["id"]
        )
        visited = materialize(_process_work_units(units, forest))
        cluster_dfs.append(visited.filter("leader IS NOT NULL").select("leader", "id"))
        if (pending := visited.filter("node IS NOT NULL")).isEmpty():
            break
        frontier = pending.select("node", "id").distinct()
    clusters = union_all(cluster_dfs)
    groups = clusters.groupBy("id").agg(F.min("leader")).toDF("leader", "group")
    members = splittable_join(clusters, groups, ["leader"]).join(keyed_sets, "id")
    return members.selectExpr("group", "owner AS id").distinct()


def _descend_from_roots(sets: DataFrame, forest: ForestConfig) -> DataFrame:
    def descend(batches: Batches) -> Batches:
        roots = mix64(np.arange(1, forest.trees + 1, dtype=np.uint64) * GOLDEN_RATIO)
        for batch in batches:
            byte_planes = from_strings(batch["tokens"])[0].reshape(
                len(batch), 2, NUM_MINHASHES
            )
            tokens = byte_planes[:, 1].astype(np.uint16) << 8 | byte_planes[:, 0]
            rows = np.repeat(np.arange(len(batch)), forest.trees)
            rows, nodes = forest.descend(tokens, rows, np.tile(roots, len(batch)))
            yield pa.record_batch([nodes, batch["id"].take(rows)], ["node", "id"])

    return map_batches(sets.select("id", "tokens"), descend, "node long, id long")


def _assign_work_units(frontier: DataFrame, max_leaf_size: int) -> DataFrame:
    """Assign each node to a work unit, splitting nodes that are too large for one task.

    A split node's anchors are replicated to all its units. Single-set nodes are dropped, and small
    nodes with identical members are deduplicated.
    """
    anchors = (
        F.min(F.col("id").bitwiseXOR(mask)).bitwiseXOR(mask) for mask in _ANCHOR_MASKS
    )
    nodes = (
        frontier.groupBy("node")
        .agg(
            F.count("*").alias("size"),
            F.array(*anchors).alias("anchors"),
            F.bit_xor(F.xxhash64("id")).alias("members"),
        )
        .filter("size > 1")
        .withColumn("parts", F.ceil(F.col("size") / _SETS_PER_UNIT))
        .groupBy(
            "anchors",
            "parts",
            F.expr(f"if(size <= {max_leaf_size:d}, members, node) AS same"),
        )
        .agg(F.min("node").alias("node"))
    )
    parts_expr = (
        "if(is_anchor, sequence(0, parts - 1), array(pmod(xxhash64(id), parts)))"
    )
    return (
        splittable_join(frontier, nodes, ["node"])
        .withColumn("is_anchor", F.array_contains("anchors", F.col("id")))
        .withColumn("part", F.explode(F.expr(parts_expr)))
        .withColumn("unit", F.xxhash64("node", "part"))
        .selectExpr("unit", "node", "id", "is_anchor", "parts > 1 AS is_split")
    )


def _process_work_units(units: DataFrame, forest: ForestConfig) -> DataFrame:
    """Traverse work units, returning ``id`` rows with either ``leader`` or ``node`` set.

    ``leader`` identifies the set's cluster; ``node`` is a split node's descendant to visit next.
    """
    columns = ["id", "leader", "node"]

    def traverse_batch(batch: pa.RecordBatch, offsets: np.ndarray) -> Batches:
        ids = batch["id"].to_numpy()
        is_split = batch["is_split"].to_numpy(False)
        sketches = from_strings(batch["sketch"])[0].reshape(-1, NUM_MINHASHES)
        # Estimate a split node's density and center from its anchors only, so all its parts agree.
        traversal = _ForestTraversal(
            forest, sketches, votes=~is_split | batch["is_anchor"].to_numpy(False)
        )
        rows = np.arange(len(ids))
        nodes = batch["node"].to_numpy()
        while len(rows):
            rows, nodes = traversal.visit(rows, nodes, offsets)
            needs_shuffle = is_split[rows]
            null_leaders = pa.nulls(needs_shuffle.sum(), pa.int64())
            yield pa.record_batch(
                [ids[rows[needs_shuffle]], null_leaders, nodes[needs_shuffle]], columns
            )
            local = np.flatnonzero(~needs_shuffle)[
                np.argsort(nodes[~needs_shuffle], kind="stable")
            ]
            rows, nodes = rows[local], nodes[local]
            offsets = np.append(np.flatnonzero(run_start_mask(nodes)), len(nodes))

        assignments = np.stack([ids, ids[traversal.clusters.roots]])[
            :, traversal.clusters.has_company()
        ]
        assignments = np.unique(assignments, axis=1)
        yield pa.record_batch(
            [*assignments, pa.nulls(assignments.shape[1], pa.int64())], columns
        )

    return map_work_units(
        units, traverse_batch, "id long, leader long, node long", order=("id", "sketch")
    )


class _ForestTraversal:
    """Cluster the sketches in a batch of work units while traversing the trees."""

    def __init__(self, forest: ForestConfig, sketches: np.ndarray, votes: np.ndarray):
        self._forest = forest
        self._sketches = sketches
        self._votes = votes
        self.clusters = UnionFind(len(sketches))

    def visit(
        self, rows: np.ndarray, nodes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare all pairs in small nodes, branch large ones, and return the next rows and nodes.

        A large node branches with all its sets, regardless of depth, unless it is dense with
        near-duplicates. Branching cannot separate those, so sets close to the node's center form
        one cluster and stop descending. Any set within ``reach`` of them is at most that much
        farther from the center, and is added to the cluster too.
        """
        forest = self._forest
        node_indices = row_numbers(offsets)
        votes = self._votes[rows]
        is_large = (np.diff(offsets) > forest.small_node) | (
            row_sums(~votes, offsets) > 0
        )
        is_active = is_large[node_indices]
        radius = round((1 - forest.threshold) * NUM_MINHASHES)
        self._compare_all(rows, np.flatnonzero(~is_active), offsets[node_indices + 1])

        for i in np.flatnonzero(is_large):
            span = slice(offsets[i], offsets[i + 1])
            sketches = self._sketches[rows[span]]
            if (
                _mean_similarity(sketches[votes[span]])
                >= _DENSE_NODE_THRESHOLD * forest.threshold
            ):
                distances = _hamming_distances(
                    sketches, _median_sketch(sketches[votes[span]])
                )
                neighbors = rows[span][distances <= radius + forest.reach]
                self.clusters.union(neighbors, neighbors[:1].repeat(len(neighbors)))
                is_active[span] = distances > radius
        return forest.descend(self._sketches, rows[is_active], nodes[is_active])

    def _compare_all(
        self, rows: np.ndarray, indices: np.ndarray, ends: np.ndarray
    ) -> None:
        """Compare the row at each index with later rows in its node and merge matching clusters.

        Pairs already in the same cluster are skipped.
        """
        gap = 1
        while len(indices := indices[indices + gap < ends[indices]]):
            pairs = np.stack([rows[indices], rows[indices + gap]])
            pairs = pairs[:, np.not_equal(*self.clusters.roots[pairs])]
            self.clusters.union(
                *pairs[
                    :, _hamming_distances(*self._sketches[pairs]) <= self._forest.reach
                ]
            )
            gap += 1


def _mean_similarity(sketches: np.ndarray) -> float:
    """Estimate mean similarity from adjacent sketches, whose hash order is effectively random."""
    return (
        1
        - _hamming_distances(sketches, np.roll(sketches, 1, axis=0)).mean()
        / NUM_MINHASHES
    )


def _median_sketch(sketches: np.ndarray) -> np.ndarray:
    """Return the median token per position, which discards edits unique to one near-duplicate."""
    return np.sort(sketches, axis=0)[len(sketches) // 2]


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left != right).view(np.uint64)).sum(axis=1)
