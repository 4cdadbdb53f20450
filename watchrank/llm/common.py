"""What the operators share: reading a table, cutting lineage, and numbering rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from watchrank.config import scratch_dir

#: A word is a run of anything but these six white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
NO_WORD = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` as a table in the shared checkpoint folder: later steps reread it,
    and a lost executor costs no earlier work."""
    folder = scratch_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def dealt(*columns: str, parts: int = 64) -> Column:
    """One of `parts` numbers, by a hash of the columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(parts)).cast("int")


def numbered(df: DataFrame, within: Sequence[str], part: Column, order: Sequence[Column], name: str) -> DataFrame:
    """`df` with column `name`: gapless numbers from 0 inside each group of `within`.

    `part` splits each group; parts follow one another in their order, and
    `order` ranks the rows of a part. So a group with a third of all rows is
    never sorted in one task. `df` is read twice: hand in a written table.
    """
    rows = df.withColumn("_part", part)
    keys = [*within, "_part"]
    before = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*keys).agg(F.count("*").alias("_rows")).select(
        *[F.col(k).alias(f"_at_{k}") for k in keys], F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    ranked = rows.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_at_{k}"))
    return ranked.join(starts, same).withColumn(name, F.col("_start") + F.col("_rank") - 1).select(*df.columns, name)
