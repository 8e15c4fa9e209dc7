"""Arithmetic on UTC timestamps stored without a time zone (`timestamp_ntz`).

`date_trunc`, `unix_timestamp` and `timestampdiff` use the session time zone and give incorrect results
around daylight saving transitions. These expressions are independent of the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earlier than any event, so truncating a duration toward zero always rounds the timestamp down.
_ORIGIN = "0001-01-01"


def utc(text: str) -> Column:
    """Return a `timestamp_ntz` literal."""
    return F.lit(text).cast("timestamp_ntz")


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the time bucket of size `width` that contains `timestamp`."""
    return F.floor(_seconds_since_origin(timestamp) / width.total_seconds())


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, including fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def truncate_to_seconds(timestamp: Column) -> Column:
    """Truncate `timestamp` to whole seconds."""
    return utc(_ORIGIN) + _seconds_since_origin(timestamp).cast("interval second")


def week_start(date: Column) -> Column:
    """Return the Monday on or before `date`."""
    return F.trunc(date, "week")


def _seconds_since_origin(timestamp: Column) -> Column:
    return (timestamp - utc(_ORIGIN)).cast("long")
