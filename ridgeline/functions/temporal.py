"""Calendar expressions over wall-clock (TIMESTAMP_NTZ) columns.

These assume the session zone is UTC (see ``ridgeline.session.use_utc``), so
truncation never shifts a wall-clock value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncate(unit: str, ts) -> Column:
    """``date_trunc`` that keeps the wall-clock type."""
    return F.date_trunc(unit, _col(ts)).cast("timestamp_ntz")


def hour_of(ts) -> Column:
    return truncate("hour", ts)


def weekday_abbr(ts) -> Column:
    """English three-letter weekday name: Mon .. Sun."""
    return F.date_format(_col(ts), "EEE")


def month_abbr(ts) -> Column:
    """English three-letter month name: Jan .. Dec."""
    return F.date_format(_col(ts), "MMM")


def time_of_day(ts) -> Column:
    """Time of day as HH:mm:ss.SSSSSS text."""
    return F.date_format(_col(ts), "HH:mm:ss.SSSSSS")


def whole_seconds_between(start, end) -> Column:
    """Second boundaries crossed from ``start`` to ``end`` (both truncated to the second)."""
    return F.timestamp_diff("SECOND", truncate("second", start), truncate("second", end))


def period_bounds(year: int | None = None, month: str | None = None) -> tuple[dt.datetime, dt.datetime]:
    """Half-open [start, end) bounds of a calendar year or of a month given as YYYY-MM.

    A range on the raw column is pushed down to the Parquet scan, where
    ``year(ts) = k`` would not be.
    """
    if month:
        y, m = (int(p) for p in month.split("-")[:2])
        start = dt.datetime(y, m, 1)
        end = dt.datetime(y + (m == 12), m % 12 + 1, 1)
        return start, end
    y = 2019 if year is None else int(year)
    return dt.datetime(y, 1, 1), dt.datetime(y + 1, 1, 1)


def within(ts, start: dt.datetime, end: dt.datetime) -> Column:
    c = _col(ts)
    return (c >= F.lit(start).cast("timestamp_ntz")) & (c < F.lit(end).cast("timestamp_ntz"))
