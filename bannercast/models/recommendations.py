"""Recommendations of categories that a channel is likely to stream next."""

from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bannercast.functions.clock import moment
from bannercast.functions.windows import partition_by
from bannercast.plans.samples import filter_listed_categories, sum_by_channel
from bannercast.rules import CATEGORY_KEY, CHANNEL_KEY
from bannercast.sources.tables import Sources
from bannercast.storage.scratch import leaves_only_result, materialize

# Shrinks an anchor's affinities, as if this many extra channels had streamed only that category.
_SHRINKAGE = 2.0
# Weight of a category's popularity, relative to a total weight of 1 for the anchors.
_POPULARITY_WEIGHT = 0.3
# Sentinel anchor for the model row that holds the weighted popularity of all categories.
_GLOBAL_ANCHOR = -1
_ANCHORS_PER_SHARD = 250_000


@leaves_only_result
def recommend_categories(counts: DataFrame, places: int = 5) -> DataFrame:
    """Recommend the top ``places`` categories that each channel has not streamed yet.

    Uses item-based collaborative filtering over the categories in ``counts`` for the same platform.
    Each category a channel streams is an anchor, weighted by its share of the channel's samples. A
    candidate's score is its weighted affinity to those anchors, plus a small popularity bonus.
    """
    channel_window = partition_by(*CHANNEL_KEY)
    samples = F.col("samples")
    interactions = materialize(
        counts.withColumns(
            {
                "share": samples / F.sum(samples).over(channel_window),
                "interest": F.sqrt(samples)
                / F.sum(F.sqrt(samples)).over(channel_window),
            }
        )
    )
    popularity = materialize(_compute_category_popularity(interactions))
    category_index = popularity.drop("popularity")
    # The self-join fans out these rows, so repartition by channel first and pre-aggregate locally.
    num_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    indexed = interactions.join(category_index, list(CATEGORY_KEY)).repartition(
        num_partitions, *CHANNEL_KEY
    )
    anchors = indexed.selectExpr(*CHANNEL_KEY, "number AS anchor", "share")
    popularity_bonus = F.struct(
        "number", (F.col("popularity") * _POPULARITY_WEIGHT).alias("affinity")
    )
    popularity_rows = popularity.groupBy("platform").agg(
        F.lit(_GLOBAL_ANCHOR).alias("anchor"),
        F.collect_list(popularity_bonus).alias("related"),
    )
    model = materialize(
        _compute_related_categories(anchors, indexed).unionByName(popularity_rows)
    )

    parallelism = counts.sparkSession.sparkContext.defaultParallelism
    num_shards = max(parallelism, interactions.count() // _ANCHORS_PER_SHARD)
    top_categories = _select_top_categories(anchors, model, places, num_shards)
    return top_categories.join(category_index, ["platform", "number"]).select(
        *CHANNEL_KEY, "place", "game_id"
    )


def _select_top_categories(
    anchors: DataFrame, model: DataFrame, places: int, num_shards: int
) -> DataFrame:
    """Return the rank (``place``) and index (``number``) of each channel's top categories.

    Each shard of channels is cogrouped with the model rows for its anchors. All categories are
    scored one channel at a time, so only the top results become rows. The lower index wins ties.
    """

    # Nested so that they are pickled by value and run on executors without this package installed.
    def iter_array_pairs(list_column: pa.ChunkedArray):
        for chunk in list_column.chunks:
            offsets = np.cumsum(chunk.value_lengths().to_numpy())
            fields = chunk.flatten().flatten()
            yield from zip(
                *(np.split(field.to_numpy(), offsets)[:-1] for field in fields)
            )

    def score_shard(channels: pa.Table, model_rows: pa.Table) -> pa.Table:
        related = dict(
            zip(
                model_rows["anchor"].to_pylist(),
                iter_array_pairs(model_rows["related"]),
            )
        )
        category_indices, weights = related[_GLOBAL_ANCHOR]
        popularity_bonus = weights[np.argsort(category_indices)]
        recommendations = []
        for anchor_indices, shares in iter_array_pairs(channels["anchors"]):
            affinity_scores = np.zeros(len(popularity_bonus))
            for anchor, share in zip(anchor_indices.tolist(), shares):
                if anchor in related:
                    related_indices, affinities = related[anchor]
                    affinity_scores[related_indices] += share * affinities
            # Round so that near ties do not depend on floating-point summation order.
            scores = np.round(affinity_scores + popularity_bonus, 12)
            scores[anchor_indices] = -np.inf
            top_indices = []
            while (
                len(top_indices) < places
                and scores[best_index := scores.argmax()] > -np.inf
            ):
                top_indices.append(int(best_index))
                scores[best_index] = -np.inf
            recommendations.append(top_indices)
        return channels.select(CHANNEL_KEY).append_column(
            "best", pa.array(recommendations, pa.list_(pa.int32()))
        )

    shard_key = ["shard", "platform"]
    sharded_anchors = anchors.withColumn(
        "shard", F.pmod(F.xxhash64(*CHANNEL_KEY), F.lit(num_shards))
    )
    channels = sharded_anchors.groupBy("streamer_id", *shard_key).agg(
        F.sort_array(F.collect_list(F.struct("anchor", "share"))).alias("anchors")
    )
    required_anchors = sharded_anchors.select(
        *shard_key, F.explode(F.array("anchor", F.lit(_GLOBAL_ANCHOR)))
    )
    sharded_model = (
        required_anchors.toDF(*shard_key, "anchor")
        .distinct()
        .join(model, ["platform", "anchor"])
    )
    return (
        channels.groupBy(*shard_key)
        .cogroup(sharded_model.groupBy(*shard_key))
        .applyInArrow(
            score_shard, "platform string, streamer_id string, best array<int>"
        )
        .select(*CHANNEL_KEY, F.posexplode("best").alias("place", "number"))
        .withColumn("place", F.col("place") + 1)
    )


def _compute_related_categories(
    anchors: DataFrame, interactions: DataFrame
) -> DataFrame:
    """Compute affinities: the mean interest of each ``anchor``'s channels in every other category.

    ``related`` has at most one entry per listed category, regardless of the number of channels.
    """
    anchor_key = ["platform", "anchor"]
    # A channel's interests sum to 1, so this is the total weight of the anchor's channels.
    anchor_weight = F.sum("together").over(partition_by(*anchor_key))
    affinities = (
        anchors.join(
            interactions.select(*CHANNEL_KEY, "number", "interest"), list(CHANNEL_KEY)
        )
        .groupBy(*anchor_key, "number")
        .agg(F.expr("sum(share * interest) AS together"))
        .withColumn(
            "affinity", F.round(F.col("together") / (anchor_weight + _SHRINKAGE), 12)
        )
        .filter("anchor <> number")
    )
    return affinities.groupBy(*anchor_key).agg(
        F.collect_list(F.struct("number", "affinity")).alias("related")
    )


def _compute_category_popularity(interactions: DataFrame) -> DataFrame:
    """Compute each category's ``popularity`` and zero-based index (``number``), ordered by ID.

    The window runs over one row per category, so its size does not depend on the channel count.
    """
    platform_window = partition_by("platform")
    channel_count = F.col("count")
    category_counts = interactions.groupBy(*CATEGORY_KEY).count()
    return category_counts.select(
        *CATEGORY_KEY,
        (channel_count / F.sum(channel_count).over(platform_window)).alias(
            "popularity"
        ),
        (F.row_number().over(platform_window.orderBy("game_id")) - 1).alias("number"),
    )


def category_recommendations(
    spark: SparkSession, data_dir: str, learn_before: datetime = datetime(2024, 1, 18)
) -> DataFrame:
    """Recommend five new categories per channel, so matching campaigns can be offered in advance.

    Only samples before ``learn_before`` are used, so later samples can serve as a holdout set.
    """
    sources = Sources.parquet(spark, data_dir)
    history = sources.samples().filter(F.col("sampled_at") < moment(learn_before))
    counts = sum_by_channel(history, sources.broadcasts(), ["game_id"])
    return recommend_categories(filter_listed_categories(counts, sources))
