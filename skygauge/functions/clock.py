"""Arithmetic on ``timestamp_ntz`` values, independent of the session time zone.

``date_trunc``, ``date_format`` and ``timestampdiff`` are avoided because they convert through the
session time zone and shift timestamps that fall in its daylight-saving (DST) gap.
"""

import math
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from skygauge.functions.columns import ColumnOrName, as_column, div

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def timestamp_literal(value: date | str) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(str(value)).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of seconds from ``start`` to ``end``, truncated toward zero."""
    return (as_column(end) - as_column(start)).cast("long")


def time_bucket(ts: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the time bucket of size ``width`` that contains ``ts``."""
    return div(
        seconds_between(timestamp_literal(date.min), ts), int(width.total_seconds())
    )


def time_buckets_in_range(
    ts: ColumnOrName, width: timedelta, before: timedelta, after: timedelta
) -> Column:
    """Return the indices of all time buckets that may overlap ``[ts - before, ts + after]``."""
    elapsed = seconds_between(timestamp_literal(date.min), ts)
    width_seconds = int(width.total_seconds())
    first_bucket = div(elapsed - math.ceil(before.total_seconds()), width_seconds)
    return F.sequence(
        first_bucket, div(elapsed + math.ceil(after.total_seconds()), width_seconds)
    )


def time_bucket_start(bucket_index: ColumnOrName, width: timedelta) -> Column:
    """Return the start timestamp of a :func:`time_bucket`."""
    return timestamp_literal(date.min) + as_column(bucket_index) * F.lit(width)


def hour_start(ts: ColumnOrName) -> Column:
    """Truncate ``ts`` to the hour."""
    return time_bucket_start(time_bucket(ts, HOUR), HOUR)


def year_and_month(ts: ColumnOrName) -> list[Column]:
    """Extract ``year`` and ``month`` columns from a timestamp or date."""
    return [F.year(ts).alias("year"), F.month(ts).alias("month")]


def year_month_and_day(ts: ColumnOrName) -> list[Column]:
    """Extract ``year``, ``month`` and ``day`` (of month) columns from a timestamp or date."""
    return [*year_and_month(ts), F.dayofmonth(ts).alias("day")]


def year_label(year: ColumnOrName = "year") -> Column:
    """Format a year as ``yyyy``."""
    return F.format_string("%04d", year)


def month_label(year: ColumnOrName = "year", month: ColumnOrName = "month") -> Column:
    """Format a year and month as ``yyyy-MM``."""
    return F.format_string("%04d-%02d", year, month)


def local_time(ts_utc: ColumnOrName, tz: ColumnOrName) -> Column:
    """Convert UTC to DST-aware local time in each row's time zone; null if ``tz`` is null."""
    return F.convert_timezone(F.lit("Z"), as_column(tz), ts_utc)


def utc_offset_minutes(ts_utc: ColumnOrName, tz: ColumnOrName) -> Column:
    """Return the UTC offset of ``tz`` at ``ts_utc`` in minutes, positive when ahead of UTC."""
    return div(seconds_between(ts_utc, local_time(ts_utc, tz)), 60).cast("int")
