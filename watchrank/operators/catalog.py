"""Program-level statistics and the catalog views the runs publish.

The catalog is a small dimension (fixed size per data set); activity
statistics are aggregated by program first, so the catalog join is
between two tables with one row per program and the optimizer is free to
broadcast whichever side is small at run time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchrank.operators.features import PAIR_UNIVERSE_SQL, activity_rows, pair_universe
from watchrank.schemas import CATALOG_COLUMNS
from watchrank.sources.validate import valid_catalog


def item_click_totals(watch_log: DataFrame, click_log: DataFrame) -> DataFrame:
    """All-history clicks per program with any valid activity; 0 when it was
    only watched. Summed map-side, so one very popular program is no hotspot."""
    rows = activity_rows(watch_log, click_log)
    return rows.groupBy("program_id").agg(
        F.coalesce(F.sum("dated_click"), F.lit(0)).cast("long").alias("click_total")
    )


def item_click_totals_of(pairs: DataFrame) -> DataFrame:
    """The same totals from a table of ``features.pair_features_v2``, without reading the logs."""
    return pairs.groupBy("program_id").agg(F.coalesce(F.sum("click_cnt"), F.lit(0)).cast("long").alias("click_total"))


def item_audience_of(pairs: DataFrame) -> DataFrame:
    """Distinct subscribers per program, from a table of distinct pairs."""
    return pairs.groupBy("program_id").agg(F.count(F.lit(1)).alias("audience"))


def item_audience(
    watch_log: DataFrame, click_log: DataFrame, week: int | None = 40, years: Iterable[int] | None = None
) -> DataFrame:
    """Audience per program: subscribers who watched or clicked it up to the cutoff."""
    return item_audience_of(pair_universe(watch_log, click_log, week, years))


def enrich_catalog_audience(programs: DataFrame, audience: DataFrame) -> DataFrame:
    """Valid catalog with its audience as ``click_cnt`` (null without activity)."""
    return valid_catalog(programs).join(
        audience.select("program_id", F.col("audience").alias("click_cnt")), "program_id", "left"
    ).select(*CATALOG_COLUMNS, "click_cnt")


def patch_genres(catalog: DataFrame, overrides: DataFrame) -> DataFrame:
    """Replace genres by editors' corrections keyed by program_id; overrides for
    programs outside the catalog are ignored."""
    fixes = overrides.select("program_id", F.col("program_genre").alias("_fixed_genre"), F.lit(True).alias("_has_fix"))
    return catalog.join(fixes, "program_id", "left").select(
        *[
            F.when(F.col("_has_fix"), F.col("_fixed_genre")).otherwise(F.col("program_genre")).alias("program_genre")
            if c == "program_genre"
            else F.col(c)
            for c in catalog.columns
        ]
    )


def catalog_build_v2(programs: DataFrame, overrides: DataFrame, totals: DataFrame) -> DataFrame:
    """Valid catalog with all-history click totals (0 when only watched, null
    without activity) and with genre corrections applied."""
    catalog = valid_catalog(programs).join(
        totals.select("program_id", F.col("click_total").cast("double").alias("click_cnt")), "program_id", "left"
    )
    return patch_genres(catalog, overrides).select(*CATALOG_COLUMNS, "click_cnt")


_VALID_ALL = "SELECT subsr_id, program_id{extra} FROM {t} WHERE e_bool = 0 AND subsr_id IS NOT NULL AND program_id IS NOT NULL"

ITEM_CLICK_TOTALS_SQL = (
    "WITH a AS (" + _VALID_ALL.format(extra=", NULL::TIMESTAMP AS ck", t="watch_log") + " UNION ALL "
    + _VALID_ALL.format(extra=", log_dt AS ck", t="click_log") + ") "
    "SELECT program_id, count(ck) AS click_total FROM a GROUP BY program_id"
)

ITEM_AUDIENCE_SQL = "SELECT program_id, count(*) AS audience FROM (" + PAIR_UNIVERSE_SQL + ") GROUP BY program_id"

ENRICH_CATALOG_AUDIENCE_SQL = (
    "SELECT p.program_id, p.program_name, p.ct_cl, p.program_genre, p.release_date, p.age_limit, a.audience AS click_cnt "
    "FROM programs p LEFT JOIN (" + ITEM_AUDIENCE_SQL + ") a USING (program_id) WHERE p.e_bool = 0"
)

PATCH_GENRES_SQL = (
    "SELECT p.program_id, p.program_name, p.ct_cl, "
    "CASE WHEN o.program_id IS NOT NULL THEN o.program_genre ELSE p.program_genre END AS program_genre, "
    "p.release_date, p.age_limit FROM programs p LEFT JOIN genre_overrides o USING (program_id) WHERE p.e_bool = 0"
)

CATALOG_BUILD_V2_SQL = (
    "SELECT g.*, t.click_total::DOUBLE AS click_cnt FROM (" + PATCH_GENRES_SQL + ") g "
    "LEFT JOIN (" + ITEM_CLICK_TOTALS_SQL + ") t USING (program_id)"
)
