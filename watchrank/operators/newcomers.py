"""Lists for subscribers who have watched nothing yet, whom no model can serve."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchrank.functions.measures import watch_ratio
from watchrank.sources.validate import is_valid, keyed


def first_lists(watch_log: DataFrame, subscribers: DataFrame, n: int = 10) -> DataFrame:
    """For each subscriber without a viewing, the ``n`` programs with the most viewers on the same plan.

    All subscribers count if the plan is missing or nobody on it has watched anything.
    Case and white space around a plan's name don't matter. Lists are made once for each plan, so a plan
    with very many subscribers only meets counts that combine before the shuffle.
    """
    name = F.regexp_replace(F.lower("product_cd"), r"^\s+|\s+$", "")
    members = subscribers.select("subsr_id", F.when(name != "", name).alias("plan"))
    watched = keyed(watch_log.where(is_valid() & (watch_ratio() > 0))).select("subsr_id", "program_id").distinct()
    counts = watched.join(members, "subsr_id").groupBy("plan", "program_id").agg(F.count("*").alias("viewers"))
    # The list of all subscribers stands under the empty name, which no plan has.
    everyone = counts.groupBy("program_id").agg(F.sum("viewers").alias("viewers")).select(F.lit("").alias("plan"), "program_id", "viewers")
    best = Window.partitionBy("plan").orderBy(F.desc("viewers"), "program_id")
    lists = counts.where("plan IS NOT NULL").unionByName(everyone).withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= n).groupBy("plan").agg(F.sort_array(F.collect_list(F.struct("rank", "program_id", "viewers"))).alias("list"))
    new = members.join(watched.select("subsr_id"), "subsr_id", "left_anti")
    general = lists.where("plan = ''").select("list").scalar()
    return new.join(lists, "plan", "left").select("subsr_id", F.explode(F.coalesce("list", general)).alias("place")).select(
        "subsr_id", "place.rank", "place.program_id", "place.viewers")


FIRST_LISTS_SQL = r"""
WITH members AS (
    SELECT subsr_id, nullif(regexp_replace(lower(product_cd), '^\s+|\s+$', '', 'g'), '') AS plan FROM subscribers
), watched AS (
    SELECT DISTINCT subsr_id, program_id FROM watch_log
    WHERE e_bool = 0 AND subsr_id IS NOT NULL AND program_id IS NOT NULL AND disp_rtm_sec <> 0 AND use_tms::DOUBLE / disp_rtm_sec > 0
), seen AS (SELECT * FROM watched JOIN members USING (subsr_id)
), newcomers AS (
    SELECT subsr_id, CASE WHEN plan IN (SELECT plan FROM seen WHERE plan IS NOT NULL) THEN plan END AS plan
    FROM members WHERE subsr_id NOT IN (SELECT subsr_id FROM watched)
), counted AS (
    SELECT plan, program_id, count(*) AS viewers FROM seen WHERE plan IS NOT NULL GROUP BY ALL
    UNION ALL SELECT NULL, program_id, count(*) FROM seen GROUP BY program_id
), ranked AS (SELECT *, row_number() OVER (PARTITION BY plan ORDER BY viewers DESC, program_id) AS rank FROM counted)
SELECT subsr_id, rank::INTEGER AS rank, program_id, viewers
FROM newcomers JOIN ranked ON newcomers.plan IS NOT DISTINCT FROM ranked.plan WHERE rank <= 10
"""
