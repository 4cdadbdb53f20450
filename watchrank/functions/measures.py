"""Per-row measures: watched share of the running time and whole-day ages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def watch_ratio(use_tms: Column | str = "use_tms", disp_rtm_sec: Column | str = "disp_rtm_sec") -> Column:
    """``use_tms / disp_rtm_sec`` as a double; null when either is null or the
    running time is 0. Not clamped: replays exceed 1, clock faults go negative."""
    use, disp = _c(use_tms), _c(disp_rtm_sec)
    return F.when(disp != 0, use.cast("double") / disp.cast("double"))


def age_days(ts: Column | str, anchor: Column | str) -> Column:
    """Whole 24-hour periods from ``ts`` to ``anchor``, rounded down (26 hours is 1).

    Both are wall-clock timestamps without zone; their difference is taken as
    a day-time interval, so the session time zone never shifts the result.
    """
    interval = _c(anchor) - _c(ts)
    seconds = (
        F.extract(F.lit("DAY"), interval).cast("decimal(20,6)") * 86400
        + F.extract(F.lit("HOUR"), interval).cast("decimal(20,6)") * 3600
        + F.extract(F.lit("MINUTE"), interval).cast("decimal(20,6)") * 60
        + F.extract(F.lit("SECOND"), interval).cast("decimal(20,6)")
    )
    return F.floor(seconds / F.lit(86400)).cast("long")
