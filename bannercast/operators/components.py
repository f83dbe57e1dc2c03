"""Connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bannercast.operators.skew import with_group_aggregates
from bannercast.storage.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, component`` for the nodes of a two-column edge list.

    The component ID is its smallest node, which has no output row of its own. Long chains halve
    with each iteration, and the neighbours of a high-degree node stay distributed across tasks.
    """
    source_col, target_col = links.columns
    edges = materialize(
        links.select(
            F.greatest(source_col, target_col).alias("high"),
            F.least(source_col, target_col).alias("low"),
        )
        .filter("high <> low")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        with_group_aggregates(
            _symmetrize_edges(edges), ["node"], lowest=F.min("neighbour")
        )
        .filter("neighbour > node")
        .selectExpr("neighbour AS high", "least(lowest, node) AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        with_group_aggregates(edges, ["high"], lowest=F.min("low"))
        .selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            F.count_if(F.expr("neighbour < node")).alias("smaller"),
        )
        .filter("smaller > 0 AND degree > 1")
        .isEmpty()
    )
