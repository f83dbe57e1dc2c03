"""PageRank for a small batch of graphs, with a guaranteed relative error bound."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from bannercast.storage.scratch import materialize

_STEPS_PER_CHECK = 8


def pagerank(
    edges: DataFrame,
    graph_col: str,
    damping: float = 0.85,
    tolerance: float = 0.001,
    max_iterations: int = 1000,
) -> DataFrame:
    """Compute ``<graph_col>, node, score`` from edges ``<graph_col>, source, target, probability``.

    Dangling nodes teleport uniformly within their graph. Scores are then proportional to the
    solution of ``x = 1 + damping * inflow(x)``, which needs no global sum within an iteration. If
    ``x - damping * inflow(x)`` lies between two bounds at all nodes, then so does the ratio of
    ``x`` to that solution; iteration stops when the bounds are within ``tolerance`` of each other.
    """
    nodes = edges.select(
        graph_col, F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    # Zero-weight self-loops keep every node in the result and carry its previous score forward.
    self_loops = nodes.selectExpr(
        graph_col, "node", "node AS target", "0D AS flow", "true AS is_loop"
    )
    transitions = edges.select(
        graph_col, "source", "target", F.col("probability") * damping, F.lit(False)
    )
    links = materialize(self_loops.union(transitions))

    previous = F.col("previous")
    inflow = F.col("score") - 1
    teleport = previous - inflow
    convergence_aggs = [
        (F.max(teleport) <= F.min(teleport) * (1 + tolerance)).alias("converged"),
        F.avg(teleport).alias("mean_jump"),
        F.sum(previous).alias("total"),
    ]
    scores = links.filter("is_loop").select(
        graph_col, "node", F.lit(1 / (1 - damping)).alias("score")
    )
    for _ in range(0, max_iterations, _STEPS_PER_CHECK):
        scores = materialize(_run_power_iterations(scores, links, graph_col))
        graph_stats = scores.groupBy(graph_col).agg(*convergence_aggs).collect()
        if all(row.converged for row in graph_stats):
            normalized_score = previous / _lookup_graph_metric(
                graph_stats, graph_col, "total"
            )
            return scores.select(graph_col, "node", normalized_score.alias("score"))
        # The overall scale converges most slowly, so rescale the scores directly.
        scores = scores.withColumn(
            "score",
            1 + inflow / _lookup_graph_metric(graph_stats, graph_col, "mean_jump"),
        )
    raise RuntimeError(f"no convergence within {max_iterations} steps")


def _run_power_iterations(
    scores: DataFrame, links: DataFrame, graph_col: str
) -> DataFrame:
    """Run a batch of power iterations and return each node's ``score`` and ``previous`` score.

    Scores are already partitioned by node and all iterations reuse one shuffle of the links, so
    with a shuffle hash join each iteration takes a single stage.
    """
    score_aggs = [
        F.expr("1 + sum(flow * score) AS score"),
        F.expr("max(if(is_loop, score, NULL)) AS previous"),
    ]
    for _ in range(_STEPS_PER_CHECK):
        contributions = scores.hint("shuffle_hash").join(links, [graph_col, "node"])
        scores = contributions.groupBy(graph_col, F.col("target").alias("node")).agg(
            *score_aggs
        )
    return scores


def _lookup_graph_metric(
    graph_stats: Sequence[Row], graph_col: str, metric: str
) -> Column:
    """Build an expression that looks up a collected metric for each row's graph."""
    values = (
        F.when(F.col(graph_col) == row[graph_col], row[metric]) for row in graph_stats
    )
    return F.coalesce(*values, F.lit(None))
