"""Sunday-based week numbers (0-53), as MySQL's default ``WEEK()`` and
``strftime('%U')`` count them: the days of a year before its first Sunday
are week 0, the week that starts on the first Sunday is week 1.

``week_upto(col, w)`` is the cutoff predicate. A week number alone does not
name a year, so the predicate keeps early weeks of every year. When the
caller knows which years the data can span, ``years`` adds an equivalent
timestamp-range disjunction that Parquet can use to skip row groups and
that JDBC sources receive as pushed filters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sunday_week(ts: Column | str) -> Column:
    """Week number 0-53 of a timestamp or date, weeks starting on Sunday."""
    day = F.to_date(F.col(ts) if isinstance(ts, str) else ts)
    # dayofweek: Sunday = 1 .. Saturday = 7
    return ((F.dayofyear(day) + F.lit(7) - F.dayofweek(day)) / F.lit(7)).cast("int")


def first_sunday(year: int) -> dt.date:
    jan1 = dt.date(year, 1, 1)
    # Python weekday: Monday = 0 .. Sunday = 6
    return jan1 + dt.timedelta(days=(6 - jan1.weekday()) % 7)


def week_end(year: int, week: int) -> dt.datetime:
    """Exclusive end of Sunday-week ``week`` in ``year``, clamped to the next New Year."""
    end = first_sunday(year) + dt.timedelta(days=7 * week)
    end = min(end, dt.date(year + 1, 1, 1))
    return dt.datetime(end.year, end.month, end.day)


def week_start(year: int, week: int) -> dt.datetime:
    if week == 0:
        return dt.datetime(year, 1, 1)
    start = first_sunday(year) + dt.timedelta(days=7 * (week - 1))
    return dt.datetime(start.year, start.month, start.day)


def _ranges(col: Column, bounds: Iterable[tuple[dt.datetime, dt.datetime]]) -> Column:
    pred = None
    for lo, hi in bounds:
        if lo >= hi:
            continue
        part = (col >= F.lit(lo).cast("timestamp_ntz")) & (col < F.lit(hi).cast("timestamp_ntz"))
        pred = part if pred is None else (pred | part)
    return pred if pred is not None else F.lit(False)


def week_upto(ts: Column | str, week: int, years: Iterable[int] | None = None) -> Column:
    """Rows whose Sunday-week number is at most ``week`` in their own year.

    Null timestamps do not qualify. With ``years`` the predicate is written
    as timestamp ranges only (years outside the list are excluded).
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    if years is None:
        return col.isNotNull() & (sunday_week(col) <= F.lit(week))
    return _ranges(col, [(dt.datetime(y, 1, 1), week_end(y, week)) for y in sorted(set(years))])


def week_equals(ts: Column | str, week: int, years: Iterable[int] | None = None) -> Column:
    """Rows whose Sunday-week number equals ``week`` (any year, or the given years)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    if years is None:
        return col.isNotNull() & (sunday_week(col) == F.lit(week))
    return _ranges(col, [(week_start(y, week), week_end(y, week)) for y in sorted(set(years))])


def near_week(ts: Column | str, week: int, usual: range = range(2000, 2050)) -> Column:
    """True for every row in Sunday-week ``week``, and for those outside the usual years.

    It consists of timestamp ranges only, so that a scan can skip by it whatever years the data has.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    first, end = (F.lit(dt.datetime(year, 1, 1)).cast("timestamp_ntz") for year in (usual.start, usual.stop))
    return week_equals(col, week, usual) | (col < first) | (col >= end)
