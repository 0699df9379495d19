"""Date and time expressions on naive (TIMESTAMP_NTZ) shop-local times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def ntz(value) -> Column:
    """A TIMESTAMP_NTZ literal from a string, date or datetime."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = f"{value.isoformat()} 00:00:00"
    return F.lit(str(value)).cast("timestamp_ntz")


def as_date(value) -> dt.date:
    """Parse ``yyyy-mm-dd`` (or pass a date through)."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def whole_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, floored.

    Elapsed time is counted in microseconds and floored to days, so one
    second short of a full day is still 0; this is not a calendar-day
    difference.
    """
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("bigint")


def in_period(ts: Column, start=None, end=None) -> Column:
    """``start <= ts < end + 1 day``; either bound may be omitted.

    Written as a half-open range on the raw timestamp so that the filter is
    pushed down to the Parquet scan.
    """
    cond = ts.isNotNull()
    if start is not None:
        cond = cond & (ts >= ntz(as_date(start)))
    if end is not None:
        cond = cond & (ts < ntz(as_date(end) + dt.timedelta(days=1)))
    return cond


def month_bounds(today) -> tuple[dt.date, dt.date]:
    """First day of the month containing ``today`` and of the month after."""
    day = as_date(today)
    start = day.replace(day=1)
    nxt = (start.replace(year=start.year + 1, month=1) if start.month == 12
           else start.replace(month=start.month + 1))
    return start, nxt


def parse_date(text: Column) -> Column:
    """``yyyy-m-d`` text to a DATE; NULL for text that is not a valid date."""
    return F.try_to_date(text, "yyyy-M-d")


def long_date(ts: Column) -> Column:
    """'01 May 2025' (day, English month name, year)."""
    return F.date_format(ts, "dd MMMM yyyy")


def short_date(ts: Column) -> Column:
    """'01/05/2025'."""
    return F.date_format(ts, "dd/MM/yyyy")


def clock_time(ts: Column) -> Column:
    """'14:05'."""
    return F.date_format(ts, "HH:mm")


def weekday_name(ts: Column) -> Column:
    """English three-letter weekday: 'Mon', 'Tue', ..."""
    return F.date_format(ts, "EEE")
