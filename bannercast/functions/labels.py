"""Display labels for categories and dayparts, and JSON serialization for charts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dawn, morning, afternoon and evening: six hours each, starting at midnight.
DAYPARTS = ("새벽", "오전", "오후", "저녁")
HOURS_PER_DAYPART = 24 // len(DAYPARTS)


def daypart_index(hour: Column) -> Column:
    """Return the ``DAYPARTS`` index for an hour of the day."""
    return F.floor(hour / HOURS_PER_DAYPART).cast("int")


def daypart_label(hour: Column) -> Column:
    """Return the daypart label for an hour, or null if the hour is outside 0 to 23."""
    return F.get(F.lit(list(DAYPARTS)), daypart_index(hour))


def category_label(korean_name: Column, default_name: Column) -> Column:
    """Return the Korean name, falling back to the default name if it is null or empty."""
    return F.coalesce(F.nullif(korean_name, F.lit("")), default_name)


def chart_json(entries: Column) -> Column:
    """Serialize an array of structs as ``{"data":[...]}``, keeping null fields."""
    return F.to_json(F.struct(entries.alias("data")), {"ignoreNullFields": "false"})
