"""Keep the ratings table current by merging batches of newly arrived rows.

Rows are taken in arrival order (``load_dt``), a window of days at a time. Each
batch is reduced to one row per pair (best watched share, if any) and merged
into the table by pair: new pairs are inserted and existing pairs keep the
larger rating. Taking the maximum is idempotent, so merging a row twice changes
nothing. The table lies in parts by a hash of the pair, and a merge writes new
versions of those parts only that the batch touches. A progress record names the
last arrival time merged; a rerun starts with that time, so rows that came in
later, even at the same moment, are merged as well.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchrank.functions.measures import watch_ratio
from watchrank.operators.features import ratings_of
from watchrank.sources.validate import is_valid, keyed

PAIR = ["subsr_id", "program_id"]
PARTS = 64
PROGRESS_SCHEMA = "batch long, upto timestamp_ntz, path string, parts array<int>"


def batch_ratings(watch_rows: DataFrame, click_rows: DataFrame) -> DataFrame:
    """One row per pair with valid activity in the batch: its best watched share."""
    w = keyed(watch_rows.where(is_valid())).select(*PAIR, watch_ratio().alias("r"))
    c = keyed(click_rows.where(is_valid())).select(*PAIR, F.lit(None).cast("double").alias("r"))
    return w.unionByName(c).groupBy(*PAIR).agg(F.max("r").alias("rating"))


def merge_ratings(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into ``current``: insert new pairs, keep the larger rating."""
    if current is None:
        merged = batch
    else:
        merged = current.select(*PAIR, "rating").unionByName(batch).groupBy(*PAIR).agg(
            F.max("rating").alias("rating")
        )
    return ratings_of(merged, "rating")


def read_progress(spark: SparkSession, table_path: str) -> DataFrame | None:
    try:
        return spark.read.schema(PROGRESS_SCHEMA).json(table_path + "/_progress")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def read_current(spark: SparkSession, table_path: str, parts: list[int] | None = None) -> DataFrame | None:
    """The table as last merged, or some of its parts: the newest version of each."""
    progress = read_progress(spark, table_path)
    if progress is None:
        return None
    newest = progress.select(F.explode("parts").alias("part"), "batch", "path").groupBy("part").agg(
        F.max_by("path", "batch").alias("path")).where(F.lit(True) if parts is None else F.col("part").isin(parts)).collect()
    if not newest:
        return None
    return spark.read.parquet(*[f"{r['path']}/part={r['part']}" for r in newest])


def merge_parts(delta: DataFrame, merge: Callable[[DataFrame | None, DataFrame], DataFrame], table_path: str, batch: int,
                upto: dt.datetime | None = None) -> None:
    """Write new versions of those parts of a table keyed by pair that `delta` touches, then the record that names them.

    `merge` makes their rows from the current ones (None: the table is new) and those of `delta`.
    """
    spark = delta.sparkSession
    part = F.pmod(F.xxhash64(*PAIR), F.lit(PARTS)).cast("int")
    touched = sorted(r["part"] for r in delta.select(part.alias("part")).distinct().collect())
    path = f"{table_path}/batch={batch}-{uuid.uuid4().hex[:8]}"
    if touched:
        merge(read_current(spark, table_path, touched), delta).withColumn("part", part).repartition("part").write.mode("error").partitionBy("part").parquet(path)
    spark.createDataFrame([(batch, upto, path, touched)], PROGRESS_SCHEMA).coalesce(1).write.mode("append").json(table_path + "/_progress")


def upsert_ratings(
    watch_log: DataFrame,
    click_log: DataFrame,
    table_path: str,
    window_days: int = 28,
) -> DataFrame | None:
    """Merge all rows that arrived since the last merged arrival time, window by window.

    Returns the ratings table as it stands after the last merge; None if there never was a row.
    """
    spark = watch_log.sparkSession
    arrivals = watch_log.select("load_dt").unionByName(click_log.select("load_dt"))
    progress = read_progress(spark, table_path)
    last = None if progress is None else progress.orderBy(F.desc("batch")).first()
    batch = 0 if last is None else last["batch"] + 1
    start = None if last is None else last["upto"]
    while True:
        waiting = arrivals if start is None else arrivals.where(F.col("load_dt") >= F.lit(start).cast("timestamp_ntz"))
        first = waiting.agg(F.min("load_dt")).first()[0]
        if first is None:
            break
        in_window = (F.col("load_dt") >= F.lit(first).cast("timestamp_ntz")) & (
            F.col("load_dt") < F.lit(first + dt.timedelta(days=window_days)).cast("timestamp_ntz"))
        upto = arrivals.where(in_window).agg(F.max("load_dt")).first()[0]
        merge_parts(batch_ratings(watch_log.where(in_window), click_log.where(in_window)), merge_ratings, table_path, batch, upto)
        batch += 1
        start = first + dt.timedelta(days=window_days)
    return read_current(spark, table_path)


_VALID = "SELECT * FROM {t} WHERE e_bool = 0 AND subsr_id IS NOT NULL AND program_id IS NOT NULL"

# After every batch has been merged the table equals the all-history ratings.
RATINGS_UPSERT_SQL = (
    "WITH u AS (SELECT subsr_id, program_id FROM (" + _VALID.format(t="watch_log") + ") UNION "
    "SELECT subsr_id, program_id FROM (" + _VALID.format(t="click_log") + ")), "
    "w AS (SELECT subsr_id, program_id, max(CASE WHEN disp_rtm_sec <> 0 THEN use_tms::DOUBLE / disp_rtm_sec END) "
    "AS rating FROM (" + _VALID.format(t="watch_log") + ") GROUP BY ALL) "
    "SELECT u.subsr_id, u.program_id, w.rating, CASE WHEN w.rating > 0 THEN 1 END AS watched "
    "FROM u LEFT JOIN w USING (subsr_id, program_id)"
)
