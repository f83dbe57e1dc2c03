"""PageRank and community detection on the graph of category switches within broadcasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bannercast.operators.communities import detect_communities
from bannercast.operators.pagerank import pagerank
from bannercast.reports.categories import count_switches, with_transition_probability
from bannercast.sources.tables import Sources
from bannercast.storage.scratch import leaves_only_result, materialize


@leaves_only_result
def rank_by_flow(switches: DataFrame) -> DataFrame:
    """Compute each category's PageRank ``score`` within its platform."""
    edges = with_transition_probability(switches).selectExpr(
        "platform", "from_game_id AS source", "to_game_id AS target", "probability"
    )
    return pagerank(materialize(edges), "platform").withColumnRenamed("node", "game_id")


@leaves_only_result
def group_categories(switches: DataFrame) -> DataFrame:
    """Return each category's community and its total of incoming and outgoing switches.

    The community id is the smallest category id in the community.
    """
    undirected_edges_expr = "stack(2, from_game_id, to_game_id, to_game_id, from_game_id) AS (node, neighbour)"
    edges = materialize(
        switches.selectExpr("platform AS graph", undirected_edges_expr, "switches")
        .groupBy("graph", "node", "neighbour")
        .agg(F.sum("switches").alias("weight"))
    )
    members = detect_communities(edges)
    community_ids = members.groupBy("graph", "community").agg(
        F.min("node").alias("community_id")
    )
    strengths = edges.groupBy("graph", "node").agg(F.sum("weight").alias("strength"))
    return (
        members.join(community_ids, ["graph", "community"])
        .join(strengths, ["graph", "node"])
        .selectExpr("graph AS platform", "node AS game_id", "community_id", "strength")
    )


def category_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by how likely broadcasters are to end up in them after repeated switches.

    Scores are computed with PageRank over the switches within broadcasts and sum to 1 per platform.
    """
    return rank_by_flow(count_switches(Sources.parquet(spark, data_dir).samples()))


def category_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find communities of categories that broadcasters often switch between, to sell as packages.

    Communities are optimized for modularity. ``strength`` counts a category's switches in both
    directions.
    """
    return group_categories(count_switches(Sources.parquet(spark, data_dir).samples()))
