"""Approximate program audiences and quantile caps for very large tables.

Audiences use HyperLogLog++, whose partial states merge map-side. Caps count the
pairs at each whole number of clicks or viewings, of which there are few.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchrank.operators.features import pair_activity, valid_activity


def approx_item_audience(
    watch_log: DataFrame, click_log: DataFrame, week: int | None = 40, years: Iterable[int] | None = None,
    rsd: float = 0.01,
) -> DataFrame:
    """Estimated distinct subscribers per program (relative standard deviation ``rsd``)."""
    w = valid_activity(watch_log, week, years).select("program_id", "subsr_id")
    c = valid_activity(click_log, week, years).select("program_id", "subsr_id")
    return w.unionByName(c).groupBy("program_id").agg(
        F.approx_count_distinct("subsr_id", rsd).cast("long").alias("audience_est")
    )


def nearest_cap(pairs: DataFrame, column: str, q: float, name: str) -> DataFrame:
    """The value for which the share of pairs at or below it comes nearest to ``q``; the smaller of two."""
    values = pairs.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("double").alias("value")).agg(F.count("*").alias("n"))
    share = F.sum("n").over(Window.orderBy("value")) / F.sum("n").over(Window.partitionBy())
    off = values.select("value", F.round(F.abs(share - q), 12).alias("off"))
    return off.agg(F.min(F.struct("off", "value"))["value"].alias(name))


def approx_quantile_caps(
    watch_log: DataFrame, click_log: DataFrame, week: int | None = 40, years: Iterable[int] | None = None,
    q: float = 0.95,
) -> DataFrame:
    """Caps on per-pair click and watch counts that about a share ``q`` of the pairs keeps."""
    pairs = pair_activity(watch_log, click_log, week, years).select("click_cnt", "watch_cnt")
    clicks, watches = (nearest_cap(pairs, c, q, n).withColumn("k", F.lit(1)) for c, n in (("click_cnt", "click_cap"), ("watch_cnt", "watch_cap")))
    return clicks.join(watches, "k").select("click_cap", "watch_cap")
