"""What viewers do around a program: what else they watch, and whether a
click leads to a viewing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchrank.config import ensure_checkpoint_dir
from watchrank.functions.measures import watch_ratio
from watchrank.sources.validate import is_valid, keyed


def similar_programs(watch_log: DataFrame, n: int = 10) -> DataFrame:
    """For every watched program, the ``n`` others whose audiences overlap most with its own.

    Similarity is the number of shared viewers over the number of viewers of
    either program. A viewer's programs are at most the catalog, so they fit in
    one row, and the pairs made from that row are counted map-side before the
    shuffle: it carries program pairs, not viewers.
    """
    ensure_checkpoint_dir(watch_log.sparkSession)
    watched = keyed(watch_log.where(is_valid() & (watch_ratio() > 0)))
    lists = watched.groupBy("subsr_id").agg(F.sort_array(F.collect_set("program_id")).alias("programs")).select(
        "programs").checkpoint()
    viewers = lists.select(F.explode("programs").alias("program_id")).groupBy("program_id").agg(F.count("*").alias("viewers"))
    later = F.slice("programs", F.col("at") + 2, F.size("programs"))
    shared = lists.select("programs", F.posexplode("programs").alias("at", "a")).select("a", F.explode(later).alias("b")).groupBy(
        "a", "b").agg(F.count("*").alias("shared_viewers"))
    sized = shared.join(viewers.select(F.col("program_id").alias("a"), F.col("viewers").alias("of_a")), "a").join(
        viewers.select(F.col("program_id").alias("b"), F.col("viewers").alias("of_b")), "b").withColumn(
        "similarity", F.col("shared_viewers") / (F.col("of_a") + F.col("of_b") - F.col("shared_viewers")))
    ends = F.explode(F.array(F.struct(F.col("a").alias("program_id"), F.col("b").alias("similar_id")),
                             F.struct(F.col("b").alias("program_id"), F.col("a").alias("similar_id"))))
    both = sized.select(ends.alias("ends"), "shared_viewers", "similarity").select("ends.*", "shared_viewers", "similarity")
    best = Window.partitionBy("program_id").orderBy(F.desc("similarity"), "similar_id")
    return both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(
        "program_id", "rank", "similar_id", "shared_viewers", "similarity")


def _seconds(ts: str) -> Column:
    """Wall-clock seconds since 1970, whatever the session's time zone."""
    return F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long") * 86400 + F.hour(ts) * 3600 + F.minute(
        ts) * 60 + F.second(ts)


def click_conversion(watch_log: DataFrame, click_log: DataFrame, minutes: int = 60) -> DataFrame:
    """Per program: clicks, those followed by a viewing of it within ``minutes``, and their share.

    Time is cut into spans of ``minutes``. A click's viewing lies in its own span
    or the next, so viewings stand in two spans, and the next viewing is looked
    for inside one subscriber's span of one program. However often a box clicks
    on a program in all, one task never holds more than a span of it.
    """
    span = F.floor(_seconds("log_dt") / (minutes * 60))
    key = ["subsr_id", "program_id"]
    clicks = keyed(click_log.where(is_valid() & F.col("log_dt").isNotNull())).select(
        *key, "log_dt", span.alias("span"), F.lit(0).alias("is_viewing"))
    viewings = keyed(watch_log.where(is_valid() & F.col("log_dt").isNotNull())).select(
        *key, "log_dt", F.explode(F.array(span - 1, span)).alias("span"), F.lit(1).alias("is_viewing"))
    # From the latest row back, a viewing before a click of the same moment: the last viewing met is the click's next one.
    back = Window.partitionBy(*key, "span").orderBy(F.desc("log_dt"), F.desc("is_viewing")).rowsBetween(Window.unboundedPreceding, 0)
    following = F.last(F.when(F.col("is_viewing") == 1, F.col("log_dt")), ignorenulls=True).over(back)
    converts = F.col("following") <= F.col("log_dt") + F.make_dt_interval(mins=F.lit(minutes))
    found = clicks.unionByName(viewings).withColumn("following", following).where("is_viewing = 0")
    return found.groupBy("program_id").agg(F.count("*").alias("clicks"), F.count_if(converts).alias("converted")).withColumn(
        "conversion", F.col("converted") / F.col("clicks"))


_VALID = "e_bool = 0 AND subsr_id IS NOT NULL AND program_id IS NOT NULL"

SIMILAR_PROGRAMS_SQL = f"""
WITH v AS (SELECT DISTINCT subsr_id, program_id FROM watch_log
           WHERE {_VALID} AND disp_rtm_sec <> 0 AND use_tms::DOUBLE / disp_rtm_sec > 0),
n AS (SELECT program_id, count(*) AS viewers FROM v GROUP BY program_id),
s AS (SELECT a.program_id, b.program_id AS similar_id, count(*) AS shared_viewers
      FROM v a JOIN v b ON a.subsr_id = b.subsr_id AND a.program_id <> b.program_id GROUP BY ALL),
r AS (SELECT s.*, shared_viewers / (x.viewers + y.viewers - shared_viewers) AS similarity
      FROM s JOIN n x ON x.program_id = s.program_id JOIN n y ON y.program_id = s.similar_id)
SELECT program_id, CAST(row_number() OVER w AS INTEGER) AS "rank", similar_id, shared_viewers, similarity FROM r
WINDOW w AS (PARTITION BY program_id ORDER BY similarity DESC, similar_id) QUALIFY row_number() OVER w <= 10
"""

CLICK_CONVERSION_SQL = f"""
WITH c AS (SELECT *, EXISTS (SELECT 1 FROM watch_log w WHERE w.subsr_id = k.subsr_id AND w.program_id = k.program_id
                             AND w.e_bool = 0 AND w.log_dt >= k.log_dt AND w.log_dt <= k.log_dt + INTERVAL 60 MINUTE) AS hit
           FROM click_log k WHERE {_VALID} AND log_dt IS NOT NULL)
SELECT program_id, count(*) AS clicks, count(*) FILTER (hit) AS converted,
       count(*) FILTER (hit) / count(*) AS conversion FROM c GROUP BY program_id
"""
