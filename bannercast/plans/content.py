"""Content mix metrics and chart data for each channel's top categories."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bannercast.functions.labels import chart_json
from bannercast.functions.numeric import round_whole
from bannercast.functions.windows import partition_by, rows_through_current
from bannercast.operators.combine import combine
from bannercast.plans.facts import samples_if_not_null
from bannercast.rules import CHANNEL_KEY, DEFAULT_RULES, Rules


def count_categories(sample_aggs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sum ``samples`` per channel and category, dropping categories below the minimum count."""
    counts = combine(sample_aggs, [*CHANNEL_KEY, "game_id"], {"samples": F.sum})
    return counts.filter(F.col("samples") >= rules.min_category_samples)


def rank_categories(
    counts: DataFrame,
    labels: DataFrame,
    rules: Rules = DEFAULT_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``label``, ``place``, ``share``, ``running_share`` and ``charted`` to category counts.

    Shares are whole percentages, so their sums are exact. The share is null for rows with no
    category or too few samples. All columns of ``labels`` except ``label`` are used as join keys.
    """
    samples = F.when(
        F.col("samples") >= rules.min_category_samples, samples_if_not_null("game_id")
    )
    channel_window = partition_by(*by, *CHANNEL_KEY)
    rank_window = rows_through_current(
        channel_window.orderBy(samples.desc(), "game_id")
    )
    share = F.col("share")
    running_share = F.col("running_share")
    return (
        counts.join(
            labels, [name for name in labels.columns if name != "label"], "left"
        )
        .withColumn(
            "share", round_whole(samples / F.sum(samples).over(channel_window) * 100)
        )
        .withColumns(
            {
                "place": F.row_number().over(rank_window),
                "running_share": F.sum(share).over(rank_window),
            }
        )
        .withColumn(
            "charted",
            (share >= rules.min_share) & (running_share - share <= rules.coverage),
        )
    )


def content_aggregates(rules: Rules) -> list[Column]:
    """Return ``content`` and ``contents_graph_data`` aggregates over a channel's ranked categories.

    The chart always ends with the remainder, which rounding can make zero or slightly negative.
    ``content`` is the label of the first chart entry. Both are null if no category has a share.
    """

    def build_entry(label: Column, share: Column) -> Column:
        return F.struct(label.alias("gameName"), (share / 100).alias("percent"))

    is_charted = F.col("charted")
    # Every charted category meets the minimum share, which bounds the size of the collected list.
    top_categories = F.sort_array(
        F.collect_list(F.when(is_charted, F.struct("place", "label", "share")))
    )
    remainder = 100 - F.sum(F.when(is_charted, F.col("share")).otherwise(0))
    entries = F.concat(
        F.transform(
            top_categories,
            lambda category: build_entry(category["label"], category["share"]),
        ),
        F.array(build_entry(F.lit(rules.other_label), remainder)),
    )
    has_shares = F.count("share") > 0
    return [
        F.when(has_shares, entries[0]["gameName"]).alias("content"),
        F.when(has_shares, chart_json(entries)).alias("contents_graph_data"),
    ]


def summarize_content(
    sample_aggs: DataFrame, labels: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute content metrics for channels with a category that meets the minimum sample count."""
    ranked = rank_categories(count_categories(sample_aggs, rules), labels, rules)
    return ranked.groupBy(*CHANNEL_KEY).agg(*content_aggregates(rules))
