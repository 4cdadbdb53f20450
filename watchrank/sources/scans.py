"""Week slices of the raw logs: cumulative (every week up to a cutoff) and
single-week scans. Rows pass through unfiltered otherwise."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from watchrank.functions.weeks import near_week, week_equals, week_upto


def scan_weeks_upto(log: DataFrame, week: int, years: Iterable[int] | None = None) -> DataFrame:
    """All rows whose Sunday-week number is at most ``week`` in their own year."""
    return log.where(week_upto("log_dt", week, years))


def scan_week(log: DataFrame, week: int, years: Iterable[int] | None = None) -> DataFrame:
    """All rows in Sunday-week ``week`` of any year (or of the given years).

    The log's span needn't be known: without ``years`` the week's ranges of all usual years are pushed to the scan as well.
    """
    found = log.where(week_equals("log_dt", week, years))
    return found if years is not None else found.where(near_week("log_dt", week))


WEEK_SQL = "CAST(strftime({col}, '%U') AS INTEGER)"

SCAN_WATCH_WEEKS_UPTO_SQL = (
    "SELECT * FROM watch_log WHERE log_dt IS NOT NULL AND "
    + WEEK_SQL.format(col="log_dt") + " <= {week}"
)

SCAN_CLICK_WEEKS_UPTO_SQL = (
    "SELECT * FROM click_log WHERE log_dt IS NOT NULL AND "
    + WEEK_SQL.format(col="log_dt") + " <= {week}"
)

SCAN_WEEK_SQL = (
    "SELECT * FROM watch_log WHERE log_dt IS NOT NULL AND "
    + WEEK_SQL.format(col="log_dt") + " = {week}"
)
