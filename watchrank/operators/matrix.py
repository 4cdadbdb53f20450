"""Rating-matrix bookkeeping: its shape, dense id positions and a wide pivot.

Dense positions need a global order. A single unpartitioned window would
put every id into one task, so ``dense_index`` range-partitions the
distinct ids, numbers them inside each range, and adds the count of all
smaller ranges (a table with one row per range). The ranged ids are
checkpointed first so that the counting pass and the numbering pass see
the same ranges even when a task is retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchrank.config import ensure_checkpoint_dir
from watchrank.operators.features import RATINGS_SQL


def matrix_shape(ratings: DataFrame) -> DataFrame:
    """Distinct subscribers and programs, and the largest id plus one on each axis."""
    return ratings.agg(
        F.count_distinct("subsr_id").alias("n_users"),
        F.count_distinct("program_id").alias("n_items"),
        (F.max("subsr_id") + 1).alias("user_dim"),
        (F.max("program_id") + 1).alias("item_dim"),
    )


def dense_index(ids: DataFrame, column: str, partitions: int | None = None) -> DataFrame:
    """``(column, idx)``: distinct values numbered 0..n-1 in ascending order."""
    spark = ids.sparkSession
    ensure_checkpoint_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        ids.select(column)
        .where(F.col(column).isNotNull())
        .distinct()
        .repartitionByRange(parts, column)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint()
    )
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_range",
        (F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    local = F.row_number().over(Window.partitionBy("_range").orderBy(column)) - 1
    # offsets has one row per range partition, a size fixed by ``parts``.
    return ranged.withColumn("_local", local).join(F.broadcast(offsets), "_range").select(
        column, (F.col("_offset") + F.col("_local")).cast("long").alias("idx")
    )


def id_index(ratings: DataFrame) -> DataFrame:
    """Dense 0-based positions of subscriber ids (side 'user') and program ids (side 'item')."""
    users = dense_index(ratings, "subsr_id").select(F.lit("user").alias("side"), F.col("subsr_id").alias("id"), "idx")
    items = dense_index(ratings, "program_id").select(F.lit("item").alias("side"), F.col("program_id").alias("id"), "idx")
    return users.unionByName(items)


def score_matrix(ratings: DataFrame, rule: str = "positive", value: str = "seen") -> DataFrame:
    """Wide subscriber-by-program table, one column per active program.

    ``value='seen'`` puts 1 where the pair counts as seen under ``rule``
    ('positive': watched and rated; 'rated': any non-null rating) and null
    elsewhere; ``value='rating'`` puts the rating. The program list is the
    distinct active programs, a catalog-sized set, and every one gets a column.
    """
    if value == "seen":
        cell = seen_flag(rule)
    else:
        cell = F.col("rating")
    items = [r[0] for r in ratings.select("program_id").distinct().orderBy("program_id").collect()]
    return (
        ratings.select("subsr_id", "program_id", cell.alias("cell"))
        .groupBy("subsr_id")
        .pivot("program_id", items)
        .agg(F.max("cell"))
    )


def seen_flag(rule: str) -> F.Column:
    if rule == "positive":
        return F.when((F.col("watched") == 1) & F.col("rating").isNotNull(), F.lit(1))
    if rule == "rated":
        return F.when(F.col("rating").isNotNull(), F.lit(1))
    raise ValueError(f"unknown rule {rule!r}; use 'positive' or 'rated'")


MATRIX_SHAPE_SQL = (
    "SELECT count(DISTINCT subsr_id) AS n_users, count(DISTINCT program_id) AS n_items, "
    "max(subsr_id) + 1 AS user_dim, max(program_id) + 1 AS item_dim FROM (" + RATINGS_SQL + ")"
)

ID_INDEX_SQL = (
    "WITH r AS (" + RATINGS_SQL + ") "
    "SELECT 'user' AS side, subsr_id AS id, dense_rank() OVER (ORDER BY subsr_id) - 1 AS idx "
    "FROM (SELECT DISTINCT subsr_id FROM r) UNION ALL "
    "SELECT 'item' AS side, program_id AS id, dense_rank() OVER (ORDER BY program_id) - 1 AS idx "
    "FROM (SELECT DISTINCT program_id FROM r)"
)
