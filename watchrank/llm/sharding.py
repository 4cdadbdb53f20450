"""Deals records over weighted shards by rendezvous hashing.

Each shard bids for a record with a hash of the record's key and the shard's
number, scaled by the shard's weight, and the highest bid wins. A shard's bids
don't depend on the other shards: when one is added, it takes the records for
which it bids highest, and no record moves between the old ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchrank.llm.common import dealt, numbered, written


def bid(key: str, shard: int, weight: float) -> Column:
    """A bid whose chance to win is in proportion to the weight: -weight / ln(u), u even in (0, 1)."""
    even = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
    return F.struct((F.lit(-float(weight)) / F.ln(even)).alias("bid"), F.lit(-shard).alias("shard"))


def assign_shards(df: DataFrame, key: str, weights: Sequence[float], name: str = "shard",
                  grown_by: float | None = None, grown_name: str = "grown_shard") -> DataFrame:
    """`df` with each record's shard, numbered from 0 in the order of `weights`.

    With `grown_by`, a further column says where the record goes once a shard of
    that weight is added. Records with equal keys share a shard; null is a key
    like any other. Equal bids go to the lower shard.
    """
    best = F.array_max(F.array(*[bid(key, s, w) for s, w in enumerate(weights)]))
    out = df.withColumn("_best", best)
    columns = [F.col(c) for c in df.columns if c not in (name, grown_name)]
    columns.append((-F.col("_best.shard")).cast("int").alias(name))
    if grown_by is not None:
        new = bid(key, len(weights), grown_by)
        columns.append(F.when(new["bid"] > F.col("_best.bid"), len(weights)).otherwise(-F.col("_best.shard"))
                       .cast("int").alias(grown_name))
    return out.select(*columns)


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Every document's shard among equal ones, its slot there, and its shard if there were one more.

    Slots are gapless from 0 in each shard. The size is the text's UTF-8 bytes
    plus 16 for the record's frame; a null text has none.
    """
    narrow = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
                         F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    placed = written(assign_shards(narrow, "doc_id", [1.0] * shards, grown_by=1.0), "shards")
    order = [F.col("doc_id"), F.col("text_crc32"), F.col("size")]
    return numbered(placed, ["shard"], dealt("doc_id", "text_crc32"), order, "slot").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
