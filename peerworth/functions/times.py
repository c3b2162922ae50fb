"""Arithmetic on timezone-naive UTC timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from peerworth.functions.numeric import ColumnOrName, as_column


def hours_interval(hours: int) -> Column:
    """Return an interval literal for the given number of hours."""
    return expr(f"INTERVAL {hours:d} HOURS")


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")
