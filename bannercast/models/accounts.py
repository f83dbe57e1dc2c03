"""Group creator accounts that are linked by shared channels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bannercast.operators.components import connected_components
from bannercast.operators.skew import with_group_aggregates
from bannercast.rules import CHANNEL_KEY
from bannercast.sources.tables import Sources
from bannercast.storage.scratch import scratch_scope


def group_accounts(sources: Sources) -> DataFrame:
    """Return each creator's connected component, with its creator and channel counts.

    Creators that share a channel are linked to its smallest creator id rather than pairwise.
    """
    accounts = sources.accounts().filter("streamer_id <> ''")
    edges = with_group_aggregates(accounts, CHANNEL_KEY, owner=F.min("creator_id"))
    with scratch_scope(accounts.sparkSession) as keep:
        components = keep(connected_components(edges.select("creator_id", "owner")))
    owned_channel_counts = (
        edges.filter("creator_id = owner").groupBy("creator_id").count()
    )
    members = (
        sources.table("creator_info")
        .join(components.toDF("creator_id", "group_id"), "creator_id", "left")
        .join(owned_channel_counts, "creator_id", "left")
        .selectExpr(
            "creator_id", "coalesce(group_id, creator_id) AS group_id", "count AS owned"
        )
    )
    aggregates = {
        "group_creators": F.count("*"),
        "group_channels": F.zeroifnull(F.sum("owned")),
    }
    return with_group_aggregates(members, ["group_id"], **aggregates).drop("owned")


def linked_creator_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts connected through shared channels, so the same audience is not sold twice.

    Returns one row per creator. The group id is the smallest creator id in the group. Empty channel
    ids are ignored.
    """
    return group_accounts(Sources.parquet(spark, data_dir))
