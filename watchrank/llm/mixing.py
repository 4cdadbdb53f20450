"""Mixes sources to target weights by systematic sampling.

Every document expects as many copies as its source's target asks for. The
expectations are summed up along the source, one random offset is added, and a
document is taken once for each whole number that its stretch of the sum
crosses. Documents stand in order of size, so each size gets its share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchrank.llm.common import NO_WORD, numbered, written

#: Size classes for each doubling of the size.
CLASSES = 4


def word_count(text: str = "text") -> Column:
    """How many words a text has; a null or blank text has none."""
    bare = F.regexp_replace(F.col(text), f"^{NO_WORD}", "")
    return F.when(F.coalesce(F.octet_length(bare), F.lit(0)) == 0, 0).otherwise(
        F.size(F.split(bare, NO_WORD)) - F.when(bare.rlike(f"{NO_WORD}$"), 1).otherwise(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Each source's target share of the total size.

    `sizes` has source and source_size. Sources take the weights in their
    order, over and over, null last. No target exceeds `most` times its source:
    what is cut off goes to the others by weight. Like water over steps, the
    level is the highest that any number of full sources leaves to the rest.
    """
    everywhere = Window.partitionBy()
    place = F.row_number().over(everywhere.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights))
    weighed = sizes.withColumn("weight", weight).withColumn("full", F.lit(float(most)) * F.col("source_size"))
    by_need = everywhere.orderBy(F.col("full") / F.col("weight"), F.col("source"))
    above = F.coalesce(F.sum("full").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    thirst = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everywhere) - above) / thirst
    return weighed.withColumn("level", level).select(
        "source", "source_size", F.least("full", F.max("level").over(everywhere) * F.col("weight")).alias("target"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, seed: int = 7) -> DataFrame:
    """How often the mix takes each document: doc_id, source, text_hash, size (words), source_size, target, copies.

    Every row is judged on its own, repeated ones too. A null text has size 0
    and a null source is a source. The seed fixes each source's offset, so
    reruns agree.
    """
    sized = written(docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), word_count().alias("size")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = written(source_targets(totals, weights, most), "targets")
    klass = (F.log2(F.col("size") + 1.0) * CLASSES).cast("int")
    part = klass * 32 + F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(32)).cast("int")
    placed = numbered(sized, ["source"], part, [F.col("size"), F.col("doc_id"), F.col("text_hash")], "_place")
    share = targets.select(F.col("source").alias("_source"), "source_size", "target")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = F.shiftrightunsigned(F.xxhash64("source", F.lit(seed)), 11) / float(1 << 53)
    crossed = F.floor(F.col("_rate") * (F.col("_place") + 1) + offset) - F.floor(F.col("_rate") * F.col("_place") + offset)
    return placed.join(share, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_rate", rate).select(
        "doc_id", "source", "text_hash", "size", "source_size", "target",
        F.least(crossed, F.lit(int(most))).cast("int").alias("copies"))


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and how many words the mix takes of it."""
    return mix(docs).select("doc_id", "size", "source_size", "target",
                            (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the columns of `docs`.

    Rows that share doc_id, source and text are taken equally often.
    """
    copies = written(mix(docs).groupBy(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("text_hash").alias("_text")).agg(
        F.max("copies").alias("_copies")).where("_copies > 0"), "copies")
    same = (docs["doc_id"].eqNullSafe(F.col("_id")) & docs["source"].eqNullSafe(F.col("_source"))
            & (F.xxhash64(docs["text"]) == F.col("_text")))
    return docs.join(copies, same).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)
