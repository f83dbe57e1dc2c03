"""Helpers for unioning DataFrames and merging partial aggregates."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame

# Column name -> an aggregate function, such as sum, min or max, that can merge partial results.
Measures = Mapping[str, Callable[[str], Column]]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_aggregates(measures: Measures) -> list[Column]:
    """Return an aggregate expression for each measure, aliased to its column name."""
    return [agg_func(name).alias(name) for name, agg_func in measures.items()]


def combine(
    rows: DataFrame, keys: Sequence[str | Column], measures: Measures
) -> DataFrame:
    """Aggregate to one row per key. Aggregating in stages gives the same result as a single pass."""
    return rows.groupBy(*keys).agg(*merge_aggregates(measures))
