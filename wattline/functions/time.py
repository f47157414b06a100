"""Time expressions. Market and vendor times are UTC+03:00 wall clock kept as
timestamp_ntz; weather times are UTC wall clock."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"


def wall_clock(col: Column | str) -> Column:
    """Text such as ``2023-01-02T05:00:00+03:00`` or ``2023-01-02 05:00`` as a
    wall-clock timestamp_ntz; any offset is dropped, not applied. Bad text is NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("timestamp_ntz")


def utc_wall_clock(epoch_seconds: Column | str) -> Column:
    """Epoch seconds as a UTC wall-clock timestamp_ntz, independent of the session zone."""
    c = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    return F.lit(EPOCH).cast("timestamp_ntz") + F.make_dt_interval(secs=c)


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from one wall-clock time to another; no session zone or daylight saving plays a part."""
    passed = end.cast("timestamp_ntz") - start.cast("timestamp_ntz")
    return passed.cast("interval second").cast("decimal(18,6)")


def wall_seconds(col: Column | str) -> Column:
    """Whole seconds of a wall-clock time since 1970, as a long to order and range by."""
    return seconds_between(F.lit(EPOCH), F.col(col) if isinstance(col, str) else col).cast("long")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Fractional hours from ``start`` to ``end`` (negative when reversed)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return seconds_between(s, e).cast("double") / F.lit(3600.0)


def floor_hour(col: Column | str) -> Column:
    """Truncate a timestamp_ntz to its hour, staying timestamp_ntz."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.day(c), F.hour(c), F.lit(0), F.lit(0))


def ceil_hour(col: Column | str) -> Column:
    """The first whole hour at or after a timestamp_ntz."""
    c = F.col(col) if isinstance(col, str) else col
    down = floor_hour(c)
    return F.when(down == c, down).otherwise(down + F.expr("INTERVAL 1 HOUR"))


def day_start(day: Column | str) -> Column:
    """Midnight of a date as timestamp_ntz."""
    c = F.col(day) if isinstance(day, str) else day
    return c.cast("timestamp_ntz")


def lead_days(issued_at: Column | str, valid: Column | str) -> Column:
    """Whole days ahead: floor(hours from issue to valid time / 24)."""
    return F.floor(hours_between(issued_at, valid) / F.lit(24.0)).cast("int")


def month_label(col: Column | str) -> Column:
    """``yyyy-MM`` of a timestamp or date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM")
