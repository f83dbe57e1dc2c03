"""Window specifications."""

from pyspark.sql import Column, Window, WindowSpec


def partition_by(*keys: str | Column) -> WindowSpec:
    """Return a window partitioned by ``keys``, given from lowest to highest cardinality.

    Spark's fast sort prefix comparison uses only the first key, so the keys are reversed to avoid
    leading with a low-cardinality column such as the platform.
    """
    return Window.partitionBy(*reversed(keys))


def rows_through_current(window: WindowSpec) -> WindowSpec:
    """Frame an ordered window from the first row through the current row, excluding later ties."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def rows_before_current(window: WindowSpec) -> WindowSpec:
    """Frame an ordered window from the first row through the previous row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)
