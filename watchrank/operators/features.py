"""Per-pair features and ratings built from the watch and click logs.

A pair is ``(subsr_id, program_id)``. Valid activity is a row with
``e_bool = 0`` and both keys present; with a cutoff week ``W`` only rows
whose Sunday-week number is at most ``W`` in their own year count.

Both logs are projected to one narrow shape and unioned, so every per-pair
feature comes out of a single ``groupBy`` (one shuffle, combined map-side)
rather than one aggregate per log joined afterwards. Global anchors (the
latest click, the largest recency, the 95th-percentile caps) are scalar
subqueries over the aggregated pairs; they stay lazy and never pass rows
through the driver.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchrank.config import ensure_checkpoint_dir
from watchrank.functions.measures import age_days, watch_ratio
from watchrank.functions.weeks import sunday_week, week_upto
from watchrank.sources.validate import is_valid, keyed

PAIR = ["subsr_id", "program_id"]


def valid_activity(log: DataFrame, week: int | None = None, years: Iterable[int] | None = None) -> DataFrame:
    """Valid keyed rows of one log, cut at ``week`` when one is given."""
    df = keyed(log.where(is_valid()))
    if week is not None:
        df = df.where(week_upto("log_dt", week, years))
    return df


def activity_rows(
    watch_log: DataFrame,
    click_log: DataFrame,
    week: int | None = None,
    years: Iterable[int] | None = None,
) -> DataFrame:
    """Valid activity of both logs in one narrow shape.

    Columns: subsr_id, program_id, ratio (watch rows), is_watch, is_click,
    named_click (click with a program name), dated_click (click with a
    log_dt), click_dt (log_dt of clicks).
    """
    watches = valid_activity(watch_log, week, years).select(
        *PAIR,
        watch_ratio().alias("ratio"),
        F.lit(1).alias("is_watch"),
        F.lit(0).alias("is_click"),
        F.lit(None).cast("int").alias("named_click"),
        F.lit(None).cast("int").alias("dated_click"),
        F.lit(None).cast("timestamp_ntz").alias("click_dt"),
    )
    clicks = valid_activity(click_log, week, years).select(
        *PAIR,
        F.lit(None).cast("double").alias("ratio"),
        F.lit(0).alias("is_watch"),
        F.lit(1).alias("is_click"),
        F.when(F.col("program_name").isNotNull(), 1).alias("named_click"),
        F.when(F.col("log_dt").isNotNull(), 1).alias("dated_click"),
        F.col("log_dt").alias("click_dt"),
    )
    return watches.unionByName(clicks)


def pair_activity(
    watch_log: DataFrame,
    click_log: DataFrame,
    week: int | None = None,
    years: Iterable[int] | None = None,
) -> DataFrame:
    """Every per-pair statistic in one aggregate over both logs.

    watch_tms_max / watch_cnt are null for pairs without a valid watch row;
    click_cnt (named clicks), dated_clicks and last_click_dt are null for
    pairs without a valid click.
    """
    has_watch = F.max("is_watch") == 1
    has_click = F.max("is_click") == 1
    return activity_rows(watch_log, click_log, week, years).groupBy(*PAIR).agg(
        F.max("ratio").alias("watch_tms_max"),
        F.when(has_watch, F.count("ratio")).alias("watch_cnt"),
        F.when(has_click, F.count("named_click")).alias("click_cnt"),
        F.when(has_click, F.count("dated_click")).alias("dated_clicks"),
        F.max("click_dt").alias("last_click_dt"),
    )


def watch_ratio_rows(watch_log: DataFrame) -> DataFrame:
    """Per valid viewing (copies included), its watched share of the running time."""
    return watch_log.where(is_valid()).select(
        *PAIR, "log_dt", "use_tms", "disp_rtm_sec", watch_ratio().alias("use_tms_ratio")
    )


def sunday_week_days(log: DataFrame) -> DataFrame:
    """One row per calendar day with activity: day, year and Sunday-week number."""
    days = log.where(F.col("log_dt").isNotNull()).select(F.to_date("log_dt").alias("day")).distinct()
    return days.select("day", F.year("day").alias("year"), sunday_week("day").alias("week"))


def click_age_days(click_log: DataFrame, week: int = 40, years: Iterable[int] | None = None) -> DataFrame:
    """Age in whole days of each valid click up to the cutoff, measured back
    from the latest such click (anchored on the data, not on the clock)."""
    clicks = click_log.where(is_valid() & week_upto("log_dt", week, years))
    anchor = clicks.agg(F.max("log_dt")).scalar()
    return clicks.select(*PAIR, "log_dt", age_days("log_dt", anchor).alias("recency"))


def pair_universe(
    watch_log: DataFrame, click_log: DataFrame, week: int | None = 40, years: Iterable[int] | None = None
) -> DataFrame:
    """Every pair with any valid viewing or click (up to the cutoff)."""
    w = valid_activity(watch_log, week, years).select(*PAIR)
    c = valid_activity(click_log, week, years).select(*PAIR)
    return w.unionByName(c).distinct()


def pair_watch_stats(watch_log: DataFrame, week: int | None = 40, years: Iterable[int] | None = None) -> DataFrame:
    """Per pair with a valid viewing: best watched share and how many viewings had one."""
    ratio = watch_ratio()
    return valid_activity(watch_log, week, years).groupBy(*PAIR).agg(
        F.max(ratio).alias("watch_tms_max"), F.count(ratio).alias("watch_cnt")
    )


def pair_click_stats(click_log: DataFrame, week: int | None = 40, years: Iterable[int] | None = None) -> DataFrame:
    """Per pair with a valid click: named clicks and the age of its latest click."""
    clicks = valid_activity(click_log, week, years)
    stats = clicks.groupBy(*PAIR).agg(
        F.count("program_name").alias("click_cnt"), F.max("log_dt").alias("last_click_dt")
    )
    # The latest click of all pairs is the latest click of the rows they are
    # grouped from; a global aggregate of the log needs no pair shuffle.
    anchor = clicks.agg(F.max("log_dt")).scalar()
    return stats.select(*PAIR, "click_cnt", age_days("last_click_dt", anchor).alias("click_recency"))


def _cap(value: Column, cap: Column) -> Column:
    # when/otherwise rather than least(): least(NULL, cap) would return the cap.
    return F.when(value > cap, cap).otherwise(value)


def quantile_caps_of(pairs: DataFrame, q: float = 0.95) -> DataFrame:
    """Exact interpolated ``q``-quantiles of click_cnt and watch_cnt over the
    pairs where each is defined. ``percentile`` keeps a count per distinct
    value, and counts have few distinct values, so this stays small."""
    return pairs.agg(
        F.percentile(F.col("click_cnt").cast("double"), F.lit(q)).alias("click_cap"),
        F.percentile(F.col("watch_cnt").cast("double"), F.lit(q)).alias("watch_cap"),
    )


def quantile_caps(
    watch_log: DataFrame, click_log: DataFrame, week: int | None = 40, years: Iterable[int] | None = None, q: float = 0.95
) -> DataFrame:
    """One row: the 95th percentiles of per-pair click and watch counts."""
    return quantile_caps_of(pair_activity(watch_log, click_log, week, years), q)


def pair_features(
    watch_log: DataFrame, click_log: DataFrame, week: int | None = 40, years: Iterable[int] | None = None, q: float = 0.95
) -> DataFrame:
    """Daily per-pair features: capped click count, inverted click recency
    (larger is more recent), best watched share and capped viewing count.

    The click anchor, both caps and the largest recency are scalars over the
    pair table, so the pair table is checkpointed first: the logs are
    scanned and shuffled once instead of once per scalar."""
    ensure_checkpoint_dir(watch_log.sparkSession)
    pairs = pair_activity(watch_log, click_log, week, years).checkpoint()
    anchor = pairs.agg(F.max("last_click_dt")).scalar()
    pairs = pairs.withColumn("recency", age_days("last_click_dt", anchor))
    caps = quantile_caps_of(pairs, q)
    click_cap = caps.select("click_cap").scalar()
    watch_cap = caps.select("watch_cap").scalar()
    max_recency = pairs.agg(F.max("recency")).scalar()
    return pairs.select(
        *PAIR,
        _cap(F.col("click_cnt").cast("double"), click_cap).alias("click_cnt"),
        (max_recency - F.col("recency")).cast("long").alias("click_recency"),
        "watch_tms_max",
        _cap(F.col("watch_cnt").cast("double"), watch_cap).alias("watch_cnt"),
    )


def pair_features_v2(watch_log: DataFrame, click_log: DataFrame) -> DataFrame:
    """All-history per-pair rating (best watched share) and click count
    (clicks with a log time), without caps or recency."""
    return pair_activity(watch_log, click_log).select(
        *PAIR, F.col("watch_tms_max").alias("use_tms_ratio"), F.col("dated_clicks").alias("click_cnt")
    )


def ratings_of(pairs: DataFrame, rating_col: str = "watch_tms_max") -> DataFrame:
    return pairs.select(
        *PAIR,
        F.col(rating_col).alias("rating"),
        F.when(F.col(rating_col) > 0, F.lit(1)).alias("watched"),
    )


def ratings(
    watch_log: DataFrame, click_log: DataFrame, week: int | None = 40, years: Iterable[int] | None = None
) -> DataFrame:
    """One row per active pair: rating = best watched share (null when none
    is defined), watched = 1 when rating > 0, else null (never 0)."""
    rows = activity_rows(watch_log, click_log, week, years)
    pairs = rows.groupBy(*PAIR).agg(F.max("ratio").alias("watch_tms_max"))
    return ratings_of(pairs)


def weekly_shares(watch_log: DataFrame, click_log: DataFrame, first_week: int, last_week: int) -> DataFrame:
    """Best watched share of each pair and week, from which ``ratings_upto`` makes the ratings of any cutoff.

    All weeks up to ``first_week`` count as that one, so the table holds little more than a row per pair.
    """
    def rows(log: DataFrame, ratio: Column) -> DataFrame:
        week = F.greatest(sunday_week("log_dt"), F.lit(first_week))
        return valid_activity(log, last_week).select(*PAIR, week.alias("week"), ratio.alias("ratio"))

    both = rows(watch_log, watch_ratio()).unionByName(rows(click_log, F.lit(None).cast("double")))
    return both.groupBy(*PAIR, "week").agg(F.max("ratio").alias("watch_tms_max"))


def ratings_upto(shares: DataFrame, week: int) -> DataFrame:
    """The same as ``ratings`` with cutoff ``week``, from the table of ``weekly_shares``."""
    return ratings_of(shares.where(F.col("week") <= week).groupBy(*PAIR).agg(F.max("watch_tms_max").alias("watch_tms_max")))


# --- SQL statements of the same results, for checking the DataFrame plans ---

WEEK = "CAST(strftime(log_dt, '%U') AS INTEGER)"
RATIO = "CASE WHEN disp_rtm_sec <> 0 THEN use_tms::DOUBLE / disp_rtm_sec END"
VALID_WATCH_UPTO = (
    "SELECT * FROM watch_log WHERE e_bool = 0 AND subsr_id IS NOT NULL AND program_id IS NOT NULL "
    "AND log_dt IS NOT NULL AND " + WEEK + " <= {week}"
)
VALID_CLICK_UPTO = VALID_WATCH_UPTO.replace("watch_log", "click_log")
AGE = "CAST(floor((epoch_us({anchor}) - epoch_us({ts})) / 86400000000.0) AS BIGINT)"

WATCH_RATIO_ROWS_SQL = (
    "SELECT subsr_id, program_id, log_dt, use_tms, disp_rtm_sec, " + RATIO
    + " AS use_tms_ratio FROM watch_log WHERE e_bool = 0"
)

SUNDAY_WEEK_SQL = """
SELECT DISTINCT CAST(log_dt AS DATE) AS day, CAST(year(log_dt) AS INTEGER) AS year,
       CAST(strftime(CAST(log_dt AS DATE), '%U') AS INTEGER) AS week
FROM watch_log WHERE log_dt IS NOT NULL
"""

CLICK_AGE_DAYS_SQL = (
    "WITH c AS (SELECT * FROM click_log WHERE e_bool = 0 AND log_dt IS NOT NULL AND " + WEEK + " <= {week}) "
    "SELECT subsr_id, program_id, log_dt, "
    + AGE.format(anchor="(SELECT max(log_dt) FROM c)", ts="log_dt")
    + " AS recency FROM c"
)

PAIR_UNIVERSE_SQL = (
    "SELECT subsr_id, program_id FROM (" + VALID_WATCH_UPTO + ") UNION "
    "SELECT subsr_id, program_id FROM (" + VALID_CLICK_UPTO + ")"
)

PAIR_WATCH_STATS_SQL = (
    "SELECT subsr_id, program_id, max(" + RATIO + ") AS watch_tms_max, count(" + RATIO + ") AS watch_cnt "
    "FROM (" + VALID_WATCH_UPTO + ") GROUP BY subsr_id, program_id"
)

PAIR_CLICK_STATS_SQL = (
    "WITH c AS (" + VALID_CLICK_UPTO + "), m AS (SELECT max(log_dt) AS anchor FROM c) "
    "SELECT subsr_id, program_id, count(program_name) AS click_cnt, "
    + AGE.format(anchor="(SELECT anchor FROM m)", ts="max(log_dt)")
    + " AS click_recency FROM c GROUP BY subsr_id, program_id"
)

QUANTILE_CAPS_SQL = (
    "SELECT (SELECT quantile_cont(click_cnt, 0.95) FROM (" + PAIR_CLICK_STATS_SQL + ")) AS click_cap, "
    "(SELECT quantile_cont(watch_cnt, 0.95) FROM (" + PAIR_WATCH_STATS_SQL + ")) AS watch_cap"
)

PAIR_FEATURES_SQL = (
    "WITH u AS (" + PAIR_UNIVERSE_SQL + "), c AS (" + PAIR_CLICK_STATS_SQL + "), w AS ("
    + PAIR_WATCH_STATS_SQL + "), caps AS (" + QUANTILE_CAPS_SQL + ") "
    "SELECT u.subsr_id, u.program_id, "
    "CASE WHEN c.click_cnt > (SELECT click_cap FROM caps) THEN (SELECT click_cap FROM caps) ELSE c.click_cnt::DOUBLE END AS click_cnt, "
    "(SELECT max(click_recency) FROM c) - c.click_recency AS click_recency, "
    "w.watch_tms_max, "
    "CASE WHEN w.watch_cnt > (SELECT watch_cap FROM caps) THEN (SELECT watch_cap FROM caps) ELSE w.watch_cnt::DOUBLE END AS watch_cnt "
    "FROM u LEFT JOIN c USING (subsr_id, program_id) LEFT JOIN w USING (subsr_id, program_id)"
)

_VALID_WATCH_ALL = "SELECT * FROM watch_log WHERE e_bool = 0 AND subsr_id IS NOT NULL AND program_id IS NOT NULL"
_VALID_CLICK_ALL = _VALID_WATCH_ALL.replace("watch_log", "click_log")

PAIR_FEATURES_V2_SQL = (
    "WITH u AS (SELECT subsr_id, program_id FROM (" + _VALID_WATCH_ALL + ") UNION "
    "SELECT subsr_id, program_id FROM (" + _VALID_CLICK_ALL + ")), "
    "w AS (SELECT subsr_id, program_id, max(" + RATIO + ") AS use_tms_ratio FROM (" + _VALID_WATCH_ALL
    + ") GROUP BY ALL), "
    "c AS (SELECT subsr_id, program_id, count(log_dt) AS click_cnt FROM (" + _VALID_CLICK_ALL + ") GROUP BY ALL) "
    "SELECT u.subsr_id, u.program_id, w.use_tms_ratio, c.click_cnt "
    "FROM u LEFT JOIN w USING (subsr_id, program_id) LEFT JOIN c USING (subsr_id, program_id)"
)

RATINGS_SQL = (
    "WITH u AS (" + PAIR_UNIVERSE_SQL + "), w AS (" + PAIR_WATCH_STATS_SQL + ") "
    "SELECT u.subsr_id, u.program_id, w.watch_tms_max AS rating, "
    "CASE WHEN w.watch_tms_max > 0 THEN 1 END AS watched "
    "FROM u LEFT JOIN w USING (subsr_id, program_id)"
)
