"""Audience lift per category, controlling for channel size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bannercast.functions.windows import partition_by
from bannercast.operators.linear import conjugate_gradient
from bannercast.plans.samples import (
    filter_listed_categories,
    filter_valid_viewer_counts,
    sum_by_channel,
)
from bannercast.rules import CATEGORY_KEY, CHANNEL_KEY, SAMPLES_PER_HOUR
from bannercast.sources.tables import Sources
from bannercast.storage.scratch import leaves_only_result, materialize


def compute_audience_levels(sources: Sources) -> DataFrame:
    """Compute mean log audience (``level``) per channel and category aired for at least an hour."""
    totals = sum_by_channel(
        filter_valid_viewer_counts(sources.samples()),
        sources.broadcasts(),
        ["game_id"],
        level=F.log1p("viewer"),
    )
    cells = filter_listed_categories(totals, sources).filter(
        F.col("samples") >= SAMPLES_PER_HOUR
    )
    return cells.selectExpr(*CHANNEL_KEY, "game_id", "level / samples AS level")


@leaves_only_result
def fit_lift(
    cells: DataFrame, penalty: float = 1.0, tolerance: float = 5e-4
) -> DataFrame:
    """Fit ``level = channel effect + category effect``, with a ridge penalty on the categories.

    The optimal channel effect is the channel's mean level after subtracting the category effects.
    Substituting it gives one equation per category, where the matrix is a graph Laplacian plus the
    penalty. The error in each effect is therefore at most the largest residual divided by the
    penalty.
    """
    channel_window = partition_by(*CHANNEL_KEY)
    cells = materialize(
        cells.withColumns(
            {
                "level": F.col("level") - F.avg("level").over(channel_window),
                "weight": 1 / F.count("*").over(channel_window),
            }
        )
    )
    equations = cells.groupBy(*CATEGORY_KEY).agg(
        F.count("*").alias("channels"),
        F.sum("level").alias("right_side"),
        (F.sum(1 - F.col("weight")) + penalty).alias("diagonal"),
    )

    def multiply(effects: DataFrame) -> DataFrame:
        value = F.col("value")
        laplacian_terms = (
            cells.join(effects.select(*CATEGORY_KEY, value), list(CATEGORY_KEY))
            .withColumn("pull", value - F.avg(value).over(channel_window))
            .groupBy(*CATEGORY_KEY)
            .agg(F.sum("pull").alias("pull"))
        )
        product = F.col("pull") + value * penalty
        return (
            effects.join(laplacian_terms, list(CATEGORY_KEY))
            .withColumn("product", product)
            .drop("pull")
        )

    solution = conjugate_gradient(equations, multiply, tolerance * penalty)
    return solution.select(*CATEGORY_KEY, "channels", F.exp("solution").alias("lift"))


def category_audience_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the factor by which each category raises or lowers a channel's audience.

    Lift is estimated from channels that stream several categories, and is shrunk towards 1 for
    categories with few such channels.
    """
    return fit_lift(compute_audience_levels(Sources.parquet(spark, data_dir)))
