"""Date and timestamp arithmetic.

Warehouse timestamps are timezone-naive. Spark's ``timestampdiff``, ``unix_seconds`` and
``date_format`` convert such values using the session time zone, which shifts them around
daylight-saving transitions. The functions here avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    date_format,
    date_sub,
    expr,
    lit,
    month,
    sequence,
    to_date,
    trunc,
    when,
    window,
    year,
)

MICROS_PER_SECOND = 1_000_000
EPOCH = datetime(1970, 1, 1)


def month_stamp(date_col: Column | str) -> Column:
    """Format a date or timestamp as ``yyyyMM``."""
    return date_format(to_date(date_col), "yyyyMM")


def month_start(date_col: Column | str, days_back: int = 0) -> Column:
    """Subtract ``days_back`` days from a date and truncate it to the first of the month."""
    return trunc(date_sub(date_col, days_back), "month")


def to_month_index(year_month: Column | str) -> Column:
    """Convert a ``yyyyMM`` value to a sequential month index."""
    first_day = to_date(year_month, "yyyyMM")
    return year(first_day) * 12 + month(first_day)


def date_range(start: Column, end: Column) -> Column:
    """Return an array of the dates in ``[start, end)``, or an empty array if there are none."""
    return when(start < end, sequence(start, date_sub(end, 1))).otherwise(array())


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Create an interval literal."""
    return expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return whole seconds from ``start`` to ``end``, rounded toward negative infinity."""
    elapsed = end - start
    truncated = elapsed.cast("long")
    return truncated - (elapsed < truncated.cast("interval second")).cast("long")


def epoch_micros(ts_col: Column) -> Column:
    """Convert a timezone-naive timestamp to epoch microseconds without time zone conversion."""
    return (
        (ts_col - timestamp_literal(EPOCH)).cast("decimal(20,6)") * MICROS_PER_SECOND
    ).cast("long")


def floor_timestamp(ts_col: Column | str, duration: timedelta) -> Column:
    """Round a timestamp down to the start of its tumbling window of the given duration."""
    return window(ts_col, f"{duration // timedelta(microseconds=1)} microseconds")[
        "start"
    ]
