"""Schedule metrics: each channel's activity by hour of day and daypart."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bannercast.functions.labels import DAYPARTS, chart_json, daypart_index
from bannercast.functions.numeric import round_hundredths
from bannercast.functions.windows import partition_by
from bannercast.operators.combine import combine
from bannercast.plans.facts import samples_if_not_null
from bannercast.rules import CHANNEL_KEY, DEFAULT_RULES, Rules


def count_samples_by_hour(sample_aggs: DataFrame) -> DataFrame:
    """Sum ``samples`` per channel and observed hour of day."""
    with_hour = sample_aggs.filter("sample_hour IS NOT NULL")
    return combine(with_hour, [*CHANNEL_KEY, "sample_hour"], {"samples": F.sum})


def weigh_hours(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``intensity``: each hour's sample count, normalized by the channel's peak hour."""
    samples = samples_if_not_null("sample_hour")
    max_samples = F.max(samples).over(partition_by(*by, *CHANNEL_KEY))
    return counts.withColumn("intensity", round_hundredths(samples / max_samples))


def schedule_aggregates(rules: Rules) -> list[Column]:
    """Return the ``time_graph_data`` and ``open_hour`` aggregates over ``weigh_hours`` output.

    Both are null if the channel has no timestamped samples.
    """
    has_hours = F.count("sample_hour") > 0
    return [
        F.when(has_hours, _hour_chart(rules)).alias("time_graph_data"),
        F.when(has_hours, _top_dayparts(rules)).alias("open_hour"),
    ]


def summarize_schedule(
    sample_aggs: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute schedule metrics for channels with at least one timestamped sample."""
    return (
        weigh_hours(count_samples_by_hour(sample_aggs))
        .groupBy(*CHANNEL_KEY)
        .agg(*schedule_aggregates(rules))
    )


def _hour_chart(rules: Rules) -> Column:
    """Collect a channel's observed hours (at most 24) as JSON, ordered from ``day_start_hour``."""
    hour = F.col("sample_hour")
    sort_key = F.pmod(hour - rules.day_start_hour, F.lit(24))
    entry = F.struct(hour.alias("hours"), F.col("intensity").alias("sumtime"))
    sortable_entry = F.when(hour.isNotNull(), F.struct(sort_key, entry.alias("entry")))
    return chart_json(F.sort_array(F.collect_list(sortable_entry))["entry"])


def _top_dayparts(rules: Rules) -> Column:
    """Return the names of a channel's top dayparts by sample count; ties go to the earlier one."""
    daypart = daypart_index(F.col("sample_hour"))
    samples = F.col("samples")
    dayparts = [
        F.struct(
            (-F.sum(F.when(daypart == index, samples))).alias("busiest_first"),
            F.lit(index).alias("number"),
            F.lit(name).alias("name"),
        )
        for index, name in enumerate(DAYPARTS)
    ]
    active_dayparts = F.filter(
        F.array(*dayparts), lambda entry: entry["busiest_first"].isNotNull()
    )
    return F.array_join(
        F.slice(F.sort_array(active_dayparts)["name"], 1, rules.top_dayparts), ", "
    )
