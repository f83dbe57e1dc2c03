"""Rounding rules for published metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_hundredths(value: Column) -> Column:
    """Round to two decimals by scaling by 100, rounding half to even and scaling back.

    ``round`` and ``bround`` use the decimal representation of a double instead, and would return
    0.58 for 23 / 40 where this function returns 0.57.
    """
    return F.rint(value * 100) / 100


def round_whole(value: Column, integer_type: str = "long") -> Column:
    """Round to the nearest integer, with ties to even."""
    return F.rint(value).cast(integer_type)


def rounded_hours(row_count: Column, rows_per_hour: int) -> Column:
    """Convert a count of periodic log rows to hours, rounded to two decimals."""
    return round_hundredths(row_count / rows_per_hour)
