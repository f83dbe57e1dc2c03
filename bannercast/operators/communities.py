"""Modularity-based community detection for a small batch of weighted graphs.

The algorithm alternates between merging communities into their best neighbour and moving individual
nodes between communities. Each step applies all its moves simultaneously, and is accepted for a
graph only if it does not reduce that graph's modularity.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bannercast.functions.windows import partition_by
from bannercast.storage.scratch import materialize

# Moving all nodes at once would make neighbours oscillate between communities.
_NODE_MOVE_PERCENT = 70


@dataclass
class _CommunityAssignment:
    """An assignment of nodes to communities. Weights are normalized by each graph's total weight.

    Attributes:
        members: The ``community`` of each ``node``.
        ties: The edge ``weight`` from each node to each community (``other``), including its own.
        modularity: The modularity score of each graph.
    """

    members: DataFrame
    ties: DataFrame
    modularity: dict[str, float]

    def with_volumes(self, edges: DataFrame) -> DataFrame:
        """Add the total edge weight of both communities as ``volume`` and ``other_volume``."""
        volumes = self.ties.groupBy("graph", "community").agg(
            F.sum("weight").alias("volume")
        )
        other_volumes = volumes.toDF("graph", "other", "other_volume")
        return edges.join(volumes, ["graph", "community"]).join(
            other_volumes, ["graph", "other"]
        )


def detect_communities(edges: DataFrame, min_gain: float = 0.004) -> DataFrame:
    """Return ``graph, node, community`` for undirected edges ``graph, node, neighbour, weight``.

    Every edge must be listed in both directions. Stops when an iteration (one merge step and one
    move step) improves every graph's modularity by less than ``min_gain``.
    """
    totals = edges.groupBy("graph").agg(F.sum("weight").alias("total"))
    normalized = edges.join(totals, "graph").withColumn(
        "weight", F.col("weight") / F.col("total")
    )
    links = materialize(normalized.drop("total"))
    best = _evaluate_assignment(
        links, links.selectExpr("graph", "node", "node AS community").distinct()
    )
    for iteration in count():
        previous = best.modularity
        best = _select_best_assignment(
            best, _evaluate_assignment(links, _merge_communities(best))
        )
        best = _select_best_assignment(
            best, _evaluate_assignment(links, _move_nodes(best, iteration))
        )
        if all(
            best.modularity[graph] - previous[graph] < min_gain for graph in previous
        ):
            return best.members


def _evaluate_assignment(links: DataFrame, members: DataFrame) -> _CommunityAssignment:
    """Materialize an assignment and compute its modularity."""
    members = materialize(members)
    community_weights = materialize(
        links.join(members, ["graph", "node"])
        .join(members.toDF("graph", "neighbour", "other"), ["graph", "neighbour"])
        .groupBy("graph", "node", "community", "other")
        .agg(F.sum("weight").alias("weight"))
    )
    term = F.expr(
        "sum(if(other = community, weight, 0)) - pow(sum(weight), 2) AS share"
    )
    modularity = (
        community_weights.groupBy("graph", "community")
        .agg(term)
        .groupBy("graph")
        .sum("share")
    )
    return _CommunityAssignment(members, community_weights, dict(modularity.collect()))


def _select_best_assignment(
    old: _CommunityAssignment, new: _CommunityAssignment
) -> _CommunityAssignment:
    """Select the assignment with the higher modularity for each graph."""
    improved = {
        graph: score
        for graph, score in new.modularity.items()
        if score >= old.modularity[graph]
    }
    if len(improved) == len(new.modularity):
        return new
    is_improved = F.col("graph").isin(list(improved))
    return _CommunityAssignment(
        new.members.filter(is_improved).unionByName(old.members.filter(~is_improved)),
        new.ties.filter(is_improved).unionByName(old.ties.filter(~is_improved)),
        old.modularity | improved,
    )


def _max_by_gain(gain: Column, *fields: str) -> Column:
    """Aggregate to the row with the highest gain, breaking ties with a symmetric hash of the edge."""
    tiebreaker = F.xxhash64(
        F.least("community", "other"), F.greatest("community", "other")
    )
    return F.max(F.struct(gain.alias("gain"), tiebreaker.alias("lot"), *fields)).alias(
        "choice"
    )


def _merge_communities(assignment: _CommunityAssignment) -> DataFrame:
    """Merge each community that is not itself a merge target into its best neighbour.

    A target accepts candidates, most strongly connected first, while each still improves modularity.
    """
    gain = F.expr("weight - volume * other_volume")
    community_edges = (
        assignment.ties.filter("community <> other")
        .groupBy("graph", "community", "other")
        .agg(F.sum("weight").alias("weight"))
    )
    best_merges = (
        assignment.with_volumes(community_edges)
        .filter(gain > 0)
        .groupBy("graph", "community")
        .agg(_max_by_gain(gain, "other", "weight", "volume", "other_volume"))
        .select("graph", "community", "choice.*")
    )
    # If two communities select each other, only the smaller one remains a merge candidate.
    pair_window = partition_by(
        "graph", F.least("community", "other"), F.greatest("community", "other")
    )
    pair_rank = F.row_number().over(pair_window.orderBy("volume", "community"))
    candidates = materialize(
        best_merges.withColumn("turn", pair_rank).filter("turn = 1")
    )
    targets = candidates.select("graph", F.col("other").alias("community"))
    target_window = partition_by("graph", "other").orderBy(
        F.expr("volume / weight"), "community"
    )
    accepted = (
        candidates.join(targets, ["graph", "community"], "left_anti")
        .withColumn("ahead", F.sum("volume").over(target_window) - F.col("volume"))
        .filter("gain > volume * ahead")
    )
    return assignment.members.join(accepted, ["graph", "community"], "left").selectExpr(
        "graph", "node", "coalesce(other, community) AS community"
    )


def _move_nodes(assignment: _CommunityAssignment, iteration: int) -> DataFrame:
    """Move a sample of nodes to the neighbouring community with the highest modularity gain."""
    strength = F.sum("weight").over(partition_by("graph", "node"))
    stay_gain = F.expr(
        "sum(if(other = community, weight, 0)) - max(strength * (volume - strength))"
    )
    is_sampled = (
        F.pmod(F.xxhash64("node", F.lit(iteration)), F.lit(100)) < _NODE_MOVE_PERCENT
    )
    target = F.when(is_sampled & F.expr("choice.gain > staying"), F.col("choice.other"))
    return (
        assignment.with_volumes(assignment.ties)
        .withColumn("strength", strength)
        .groupBy("graph", "node", "community")
        .agg(
            _max_by_gain(F.expr("weight - strength * other_volume"), "other"),
            stay_gain.alias("staying"),
        )
        .select("graph", "node", F.coalesce(target, "community").alias("community"))
    )
