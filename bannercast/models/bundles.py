"""Frequent itemset mining over the categories that channels broadcast."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bannercast.operators.combine import combine, union_all
from bannercast.operators.skew import splittable_join
from bannercast.plans.samples import count_channel_category_samples
from bannercast.rules import CATEGORY_KEY, CHANNEL_KEY
from bannercast.sources.tables import Sources
from bannercast.storage.scratch import leaves_only_result, materialize

_COUNT = {"channels": F.sum}


@leaves_only_result
def find_bundles(
    shown: DataFrame,
    max_size: int = 4,
    min_channels: int = 3,
    min_support: Fraction = Fraction(1, 200),
) -> DataFrame:
    """Find frequent itemsets of two to ``max_size`` categories.

    ``shown`` has one row per channel and category. Itemsets are extended one category at a time.
    Each intermediate row holds an itemset and, in ``rest``, a channel's candidate extensions: the
    categories that formed a frequent itemset with its prefix. Rows are partitioned by content, so a
    channel with many categories is spread across tasks, and identical rows are aggregated.

    MLlib's FP-growth cannot limit itemset size, so a few channels that broadcast every category
    would make it enumerate all subsets.
    """
    shown = materialize(shown.select(*CHANNEL_KEY, "game_id"))
    platform_totals = materialize(
        shown.groupBy("platform").agg(
            F.count_distinct("streamer_id").alias("all_channels")
        )
    )
    channels = F.col("channels")
    all_channels = F.col("all_channels")

    def find_frequent(df: DataFrame, key: str) -> DataFrame:
        counts = combine(df, ["platform", key], _COUNT).join(
            platform_totals, "platform"
        )
        has_min_support = (
            channels * min_support.denominator >= all_channels * min_support.numerator
        )
        return counts.filter((channels >= min_channels) & has_min_support)

    frequent_categories = find_frequent(
        shown.withColumn("channels", F.lit(1)), "game_id"
    )
    frontier = (
        splittable_join(shown, frequent_categories, CATEGORY_KEY, "left_semi")
        .groupBy(*CHANNEL_KEY)
        .agg(F.sort_array(F.collect_list("game_id")).alias("rest"))
        .selectExpr(
            "platform",
            "CAST(array() AS array<string>) AS items",
            "rest",
            "1 AS channels",
        )
    )
    bundles = []
    for prefix_size in range(1, max_size):
        prefixes = frontier.selectExpr(
            "*", "posexplode(rest) AS (place, item)"
        ).selectExpr(
            "platform",
            "array_append(items, item) AS items",
            "slice(rest, place + 2, size(rest)) AS rest",
            "channels",
        )
        prefixes = combine(
            prefixes.filter("size(rest) > 0"), ["platform", "items", "rest"], _COUNT
        )
        candidates = prefixes.withColumn("item", F.explode("rest"))
        candidates = candidates.withColumn(
            "items", F.array_append("items", F.col("item"))
        )
        bundles.append(materialize(find_frequent(candidates, "items")))
        extensions = (
            bundles[-1]
            .groupBy("platform", F.slice("items", 1, prefix_size).alias("items"))
            .agg(F.collect_list(F.get("items", prefix_size)).alias("extensions"))
        )
        frontier = splittable_join(prefixes, extensions, ["platform", "items"])
        frontier = frontier.withColumn("rest", F.array_intersect("rest", "extensions"))
    return union_all(bundles).select(
        "platform",
        F.array_join("items", ",").alias("game_ids"),
        F.size("items").alias("set_size"),
        channels,
        (channels / all_channels).alias("support"),
    )


def category_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of two to four categories with at least three channels and 0.5% support.

    A listed category counts for a channel once the channel has an hour of samples in it.
    """
    sources = Sources.parquet(spark, data_dir)
    return find_bundles(
        count_channel_category_samples(sources.samples(), sources.broadcasts(), sources)
    )
