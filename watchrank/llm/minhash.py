"""Near-duplicates by the Jaccard similarity of their shingles, found with bottom-k sketches.

One hash function orders all shingles, and a text's sketch is its `SKETCH` smallest.
Inverted lists of these values bring similar texts together. A pair must share so
many that each text need only stand in the lists of its rarest ones. The smallest
values of two sketches together are a sample of both texts' shingles; it tells how
similar they seem, and only those that may be similar enough are compared in full.

A list can be crowded all the same, by a text with thousands of changed copies.
Crowded texts are listed anew by all their shingles, apart for each pair of sizes, which needs
fewer values of each. Where a crowd remains, all are compared with its most ordinary
member first, and then only those that differ in what they are linked with.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchrank.llm.common import written
from watchrank.llm.components import components
from watchrank.llm.passages import words_of

SKETCH = 64
MISSED = 1e-12  # chance that a sketch hides a pair that is just similar enough
CROWD = 32  # texts in a list that are compared pair by pair
HUB = 1000  # pairs of one text that are compared in one task
STEP = 1.05  # between sizes that are listed apart
SLOTS = 1 << 22  # numbers that tell the texts to be read again from most others

_FACTORS = np.random.default_rng(12).integers(1, 2**63, 65, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, ends: np.ndarray, shingle: int) -> Iterator[np.ndarray]:
    """The sorted hashes of the distinct shingles of each text; the texts stand in `data` one after another, up to `ends`."""
    starts, words = words_of(data, ends)
    bounds = np.searchsorted(starts, np.concatenate(([0], ends)))
    count = max(0, len(words) - shingle + 1)
    hashes = sum((words[j:j + count] * _FACTORS[j] for j in range(shingle)), np.zeros(count, np.uint64))
    for first, end in zip(bounds, bounds[1:]):
        if 0 < end - first < shingle:  # the whole text is one shingle
            own = (words[first:end] * _FACTORS[:end - first]).sum(dtype=np.uint64, keepdims=True) + _FACTORS[64:]
        else:
            own = hashes[first:max(first, end - shingle + 1)].copy()
        for shift in (32, 29):
            own ^= own >> np.uint64(shift)
            own *= _FACTORS[63]
        yield np.unique(own.view(np.int64))


def _sets(texts: pa.Array, shingle: int, slice_bytes: int = 1_000_000) -> Iterator[np.ndarray]:
    """The set of each text; a null text has none."""
    held, size = [], 0
    for text in texts.cast(pa.large_binary()):
        held.append(text.as_py() or b"")
        size += len(held[-1])
        if size >= slice_bytes:
            yield from shingle_sets(np.frombuffer(b"".join(held), np.uint8), np.cumsum([len(t) for t in held]), shingle)
            held, size = [], 0
    if held:
        yield from shingle_sets(np.frombuffer(b"".join(held), np.uint8), np.cumsum([len(t) for t in held]), shingle)


def least_overlap(similarity: float) -> int:
    """How many values two full sketches share at least, but for a chance of `MISSED`."""
    chance = 0.0
    for shared in range(SKETCH + 1):
        chance += math.comb(SKETCH, shared) * similarity ** shared * (1 - similarity) ** (SKETCH - shared)
        if chance > MISSED:
            return shared
    return SKETCH


def _fits(similarity: float, a: str = "a.n", b: str = "b.n") -> Column:
    """Whether sets of these sizes can be similar enough."""
    return F.least(a, b) + 1e-6 >= similarity * F.greatest(a, b)


def _pairs(lists: DataFrame, keys: list[str], similarity: float, also: Column | bool = True) -> DataFrame:
    """Each two texts (a, b) that share a list."""
    return lists.alias("a").join(lists.alias("b"), keys).where((F.col("a.text") < F.col("b.text")) & _fits(similarity) & also).select(
        F.col("a.text").alias("a"), F.col("b.text").alias("b")).distinct()


def _beside(pairs: DataFrame, table: DataFrame, side: str, column: str) -> DataFrame:
    """`pairs` with the other table's `column` for one side, as <side>_<column>. A text in very many pairs is dealt over several tasks."""
    hubs = pairs.groupBy(F.col(side).alias("hub")).agg(F.ceil(F.count("*") / HUB).cast("int").alias("parts"))
    values = table.join(hubs, F.col("text") == F.col("hub")).select(
        F.col("text").alias(side), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "parts", F.col(column).alias(f"{side}_{column}"))
    dealt = pairs.join(hubs.withColumnRenamed("hub", side), side).withColumn("part", F.pmod(F.xxhash64("a", "b"), "parts").cast("int"))
    return dealt.drop("parts").join(values.drop("parts"), [side, "part"]).drop("part")


def _likely(pairs: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """The pairs that may be similar enough, by their sketches.

    The upper halves of the values do for that, and pairs are half as large with them. Two values
    of a text may have the same, which the limit for small sets allows for.
    """
    halves = classes.select("text", F.transform("sketch", lambda value: F.shiftright(value, 32).cast("int")).alias("sketch"))
    sketched = _beside(_beside(pairs, halves, "a", "sketch"), halves, "b", "sketch")
    both = F.slice(F.array_sort(F.array_union("a_sketch", "b_sketch")), 1, SKETCH)
    shared = F.size(F.array_intersect(F.array_intersect("a_sketch", "b_sketch"), "both"))
    return written(sketched.withColumn("both", both).where(
        shared >= F.when(F.size("both") < SKETCH, similarity * F.size("both") - 1).otherwise(least_overlap(similarity))).select("a", "b"), "likely-pairs")


def _similar(likely: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs that are similar enough, by all their shingles."""
    whole = _beside(_beside(likely, sets, "a", "shingles"), sets, "b", "shingles")
    common = F.size(F.array_intersect("a_shingles", "b_shingles"))
    return whole.where(common + 1e-6 >= similarity * (F.size("a_shingles") + F.size("b_shingles") - common)).select("a", "b")


def _crowded_links(crowd: DataFrame, similarity: float) -> DataFrame:
    """Links that connect all similar texts of `crowd` (text, n, shingles).

    Texts that meet here are all rather alike, so sketches would rule out hardly any pair.

    Of two similar sets with a and b shingles, at least s * (a + b) / (1 + s) are
    common. So whatever order the shingles have, one of them is among the first
    a - that + 1 and the first b - that + 1. The order is from rare to frequent.
    """
    holders = F.count("*").over(Window.partitionBy("value"))
    own = Window.partitionBy("text")
    ranked = crowd.select("text", "n", F.explode("shingles").alias("value")).withColumn("holders", holders).select(
        "text", "n", "value", (F.row_number().over(own.orderBy("holders", "value"))).alias("place"),
        F.avg(F.log("holders")).over(own).alias("ordinary")).where(F.col("place") <= (1 - similarity) * F.col("n") + 2)
    size = F.floor(F.log("n") / math.log(STEP)).cast("int")
    widest = math.ceil(-math.log(similarity) / math.log(STEP)) + 1
    least = F.greatest(F.pow(F.lit(STEP), F.col("other")) - 1, similarity * F.col("n") - 1)  # shingles of a partner of size `other`
    listed = ranked.withColumn("size", size).withColumn("other", F.explode(F.sequence(F.col("size") - widest, F.col("size") + widest))).where(
        F.col("place") <= F.col("n") - F.ceil(similarity / (1 + similarity) * (least + F.col("n")) - 1e-6) + 1)
    keys = ["value", "low", "high"]
    group = Window.partitionBy(*keys)
    lists = written(listed.select("text", "n", "size", "ordinary", "value", F.least("size", "other").alias("low"), F.greatest("size", "other").alias("high")).withColumn(
        "members", F.count("*").over(group)).withColumn("mixed", F.min("size").over(group) < F.max("size").over(group)).where(
        (F.col("members") > 1) & ((F.col("low") == F.col("high")) | F.col("mixed"))), "crowded-lists")
    facing = (F.col("low") == F.col("high")) | (F.col("a.size") != F.col("b.size"))  # other pairs have lists of their own
    crowded = lists.where(F.col("members") > CROWD)
    centres = crowded.groupBy(*keys).agg(F.max(F.struct("ordinary", "text")).alias("centre")).select(*keys, F.col("centre.text").alias("centre"))
    spokes = crowded.join(centres, keys).where("text <> centre").select(F.least("text", "centre").alias("a"), F.greatest("text", "centre").alias("b")).distinct()
    near = written(_pairs(lists.where(F.col("members") <= CROWD), keys, similarity, facing).union(spokes).distinct(), "first-pairs")
    first = written(_similar(near, crowd, similarity), "first-links")
    groups = written(crowded.join(components(first).withColumnRenamed("node", "text"), "text", "left").withColumn(
        "component", F.coalesce("component", "text")), "crowded-groups")
    centre = centres.join(groups.select("text", "component").distinct(), F.col("centre") == F.col("text")).select(*keys, F.col("component").alias("main"))
    apart = groups.join(centre, keys)
    rest = apart.where("component <> main").alias("a").join(apart.alias("b"), keys).where(
        (F.col("a.component") != F.col("b.component")) & facing & _fits(similarity)).select(
        F.least("a.text", "b.text").alias("a"), F.greatest("a.text", "b.text").alias("b")).distinct()
    return first.union(_similar(written(rest, "last-pairs"), crowd, similarity))


def _to_read_again(hashed: DataFrame, heads: DataFrame) -> DataFrame:
    """The rows with a hash of `heads` and few others, found without moving a text. However many heads there are, at most `SLOTS` numbers are sent out."""
    slots = heads.select(F.pmod("hash", F.lit(SLOTS)).alias("slot")).distinct()
    return hashed.join(F.broadcast(slots), F.pmod("text_hash", F.lit(SLOTS)) == F.col("slot"), "left_semi")


def near_duplicates(docs: DataFrame, shingle: int = 2, similarity: float = 0.8) -> DataFrame:
    """Every row's doc_id, n_shingles, component_id and whether it is kept.

    Two texts are linked if at least `similarity` of all distinct shingles (runs of
    `shingle` words, A-Z as a-z) that one of them has are in both. component_id is the
    smallest doc_id that links lead to. A text with fewer words is one
    shingle; one without words is linked with nothing, not even its like. Kept is the
    row whose doc_id is component_id; rows without doc_id are kept if no row with
    one is in their component, whose component_id is null then.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, smallest = [], [], []
            for own in _sets(batch.column(1), shingle):
                sizes.append(len(own))
                digests.append(xxhash.xxh3_128_digest(own.tobytes()))
                smallest.append(own[:SKETCH])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(smallest, pa.list_(pa.int64()))],
                names=["doc_id", "text_hash", "n", "digest", "sketch"])

    key = docs.schema["doc_id"].dataType.simpleString()
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    found = written(hashed.mapInArrow(sketch, f"doc_id {key}, text_hash long, n long, digest binary, sketch array<long>"), "sketches")
    classes = written(found.where("n > 0").groupBy("digest").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("head"), F.first("n").alias("n"),
        F.first("sketch").alias("sketch")).withColumn("text", F.monotonically_increasing_id()), "distinct-sets")

    # the lists: each text's rarest values, as many as it takes to meet all texts that share enough
    needed = F.when(F.col("n") <= similarity * SKETCH, F.ceil(similarity * F.col("n") - 1e-6)).otherwise(least_overlap(similarity))
    own = Window.partitionBy("text")
    shared = classes.select("text", "n", F.explode("sketch").alias("value")).withColumn(
        "holders", F.count("*").over(Window.partitionBy("value"))).where("holders > 1")
    lists = written(shared.withColumn("alone", F.least("n", F.lit(SKETCH)) - F.count("*").over(own)).withColumn(
        "place", F.col("alone") + F.row_number().over(own.orderBy("holders", "value"))).where(
        F.col("place") <= F.least("n", F.lit(SKETCH)) - needed + 1).select("text", "n", "value").withColumn(
        "members", F.count("*").over(Window.partitionBy("value"))).where("members > 1"), "lists")
    likely = _likely(written(_pairs(lists.where(F.col("members") <= CROWD), ["value"], similarity), "pairs"), classes, similarity)
    crowd = written(lists.where(F.col("members") > CROWD).select("text").distinct(), "crowd")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(list(_sets(batch.column(2), shingle)), pa.list_(pa.int64()))],
                                             names=["text", "n", "shingles"])

    wanted = likely.select(F.col("a").alias("text")).union(likely.select("b")).union(crowd).distinct()
    heads = classes.join(wanted, "text").select(F.col("text").alias("class"), "n", F.col("head.doc_id").alias("id"), F.col("head.text_hash").alias("hash"))
    sets = written(_to_read_again(hashed, heads).join(heads, F.col("doc_id").eqNullSafe(F.col("id")) & F.col("text_hash").eqNullSafe(F.col("hash"))).select(
        "class", "n", "text").mapInArrow(whole, "text long, n long, shingles array<long>"), "whole-sets")  # repeated rows give repeated sets
    crowded = written(sets.join(crowd, "text").dropDuplicates(["text"]), "crowded-sets")
    links = written(_similar(likely, sets, similarity).union(_crowded_links(crowded, similarity)), "similar-texts")

    linked = components(links).withColumnRenamed("node", "text")
    joined = classes.select("text", "digest", F.col("head.doc_id").alias("least")).join(linked, "text", "left").withColumn(
        "component", F.coalesce("component", "text"))
    named = joined.join(joined.groupBy("component").agg(F.min("least").alias("component_id")), "component").select("digest", "component_id")
    return found.drop("sketch").join(named, "digest", "left").withColumn(
        "component_id", F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))).select(
        "doc_id", F.col("n").alias("n_shingles"), "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
