"""Wall-clock (``timestamp_ntz``) arithmetic that is independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
# Timestamp resolution: "< d" is equivalent to "<= d - MICROSECOND".
MICROSECOND = timedelta(microseconds=1)


def moment(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. ``F.lit`` would apply the system time zone."""
    if value.tzinfo is not None:
        raise ValueError(f"expected a wall-clock time without a zone, got {value}")
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def subtract_months(time: datetime | Column, months: int) -> Column:
    """Subtract calendar months, keeping the time of day and clamping to the month's last day."""
    timestamp = moment(time) if isinstance(time, datetime) else time
    return timestamp - F.expr(f"INTERVAL {months:d} MONTH")


def window_start(time: str | Column, duration: timedelta) -> Column:
    """Return the start of the tumbling window containing ``time``.

    This uses ``F.window``, so any projection that includes it drops rows with a null timestamp.
    """
    return F.window(time, f"{duration // MICROSECOND} microseconds")["start"]


def week_start(time: str | Column) -> Column:
    """Return the Monday of the week containing ``time``."""
    return F.trunc(F.to_date(time), "week")


def to_seconds(duration: Column) -> Column:
    """Convert an interval to fractional seconds."""
    return duration.cast("decimal(18,6)").cast("double")
