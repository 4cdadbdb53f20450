"""Exact top-k search by inner product with a cover tree over queries and data.

The tree is a row of nets over a bounded sample: each net's centres stand apart by
more than a radius that halves from net to net, and each centre hangs under the
nearest one of the net before. The last net holds every sampled vector; each is a
leaf, and every vector of the table joins its nearest one. The nodes' covering
radii grow to hold all of them.

Queries are searched in groups of neighbouring leaves. A group walks down both trees at
once, from the root pair on. No vector of a data node can score higher with a query
of a query node than the centres' product and the two radii allow; if that is less
than the worst kth score in the query node, the pair and all below it are left out.
Each query has its kth score from the most promising leaf before the walk begins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchrank.llm.common import written

SLACK = 1e-6  # for rounding of distances and products


@dataclass
class Net:
    """One level of the tree: `centres` are numbers of sampled vectors, `parents` places in the net above."""
    centres: np.ndarray
    parents: np.ndarray


def cover_tree(sample: np.ndarray) -> list[Net]:
    """Nets from the root to the leaves; a net contains the one before."""
    centres = [0]
    nets = [Net(np.array([0]), np.array([0]))]
    near = np.linalg.norm(sample - sample[0], axis=1)
    reach = float(near.max())
    while near.max() > 0:
        reach /= 2
        above = len(centres)
        while near.max() > reach:
            centres.append(int(near.argmax()))
            near = np.minimum(near, np.linalg.norm(sample - sample[centres[-1]], axis=1))
        if len(centres) > above:
            parents = [*range(above), *(int(np.linalg.norm(sample[centres[:above]] - sample[c], axis=1).argmin()) for c in centres[above:])]
            nets.append(Net(np.array(centres), np.array(parents)))
    return nets


def radii(nets: list[Net], sample: np.ndarray, of_leaves: np.ndarray) -> list[np.ndarray]:
    """Covering radii of all nodes, from those of the leaves; minus infinity: nothing to cover."""
    found = [of_leaves]
    for above, net in zip(nets[-2::-1], nets[:0:-1]):
        apart = np.linalg.norm(sample[net.centres] - sample[above.centres[net.parents]], axis=1)
        wide = np.full(len(above.centres), -np.inf)
        np.maximum.at(wide, net.parents, apart + found[0])
        found.insert(0, wide)
    return found


def _with_children(nodes: np.ndarray, others: np.ndarray, parents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (node, other) with each node replaced by its children."""
    order, counts = np.argsort(parents, kind="stable"), np.bincount(parents, minlength=nodes.max(initial=0) + 1)
    times = counts[nodes]
    inside = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    return order[np.repeat((np.cumsum(counts) - counts)[nodes], times) + inside], np.repeat(others, times)


def leaves_to_search(nets: list[Net], sample: np.ndarray, data: list[np.ndarray], leaf: np.ndarray, distance: np.ndarray,
                     floor: np.ndarray) -> np.ndarray:
    """Data leaves that may hold one of the best scores of a group of queries.

    `data` has the data nodes' radii; each query has a leaf, its distance from it, and a kth score that is sure.
    """
    wide = np.full(len(nets[-1].centres), -np.inf)
    np.maximum.at(wide, leaf, distance)
    asking = radii(nets, sample, wide)
    worst = [np.full(len(wide), np.inf)]
    np.minimum.at(worst[0], leaf, floor)
    for above, net in zip(nets[-2::-1], nets[:0:-1]):
        least = np.full(len(above.centres), np.inf)
        np.minimum.at(least, net.parents, worst[0])
        worst.insert(0, least)
    q = x = np.zeros(1, np.int64)
    for depth, net in enumerate(nets):
        if depth:
            q, x = _with_children(q, x, net.parents)
            held = asking[depth][q] >= 0
            x, q = _with_children(x[held], q[held], net.parents)
        held = (asking[depth][q] >= 0) & (data[depth][x] >= 0)
        q, x = q[held], x[held]
        own, places = np.unique(q, return_inverse=True)
        centres = sample[net.centres]
        norms = np.linalg.norm(centres, axis=1)
        a, b = asking[depth][q], data[depth][x]
        most = (centres[own] @ centres.T)[places, x] + a * norms[x] + b * norms[q] + a * b
        held = most + SLACK * (1 + np.abs(most)) >= worst[depth][q]
        q, x = q[held], x[held]
    return np.unique(x)


def _stack(column: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones end in zeros."""
    out = np.zeros((len(column), size))
    for row, vector in enumerate(column):
        values = vector.values.to_numpy()
        out[row, :len(values)] = values
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products; doubles hold them as long as no sum can pass 2^53."""
    if len(a) and len(b) and np.abs(a).max() * np.abs(b).max() * a.shape[1] >= 2.0 ** 53:
        return a.astype(np.int64) @ b.astype(np.int64).T
    return (a @ b.T).astype(np.int64)


class Best:
    """The best scores of a group of queries so far; each kth one raises what the next must reach."""

    def __init__(self, ids: np.ndarray, floors: np.ndarray, codes: np.ndarray, k: int):
        self.ids, self.floors, self.codes, self.k = ids, floors.copy(), codes, k
        self.row = self.found = self.score = np.zeros(0, np.int64)

    def compare(self, ids: np.ndarray, codes: np.ndarray) -> None:
        scores = _products(self.codes, codes)
        row, column = np.nonzero((scores >= self.floors[:, None]) & (self.ids[:, None] != ids))
        row, found, score = (np.concatenate(pair) for pair in (
            (self.row, row), (self.found, ids[column]), (self.score, scores[row, column])))
        order = np.lexsort((found, -score, row))
        row, found, score = row[order], found[order], score[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        last = rank == self.k - 1
        self.floors[row[last]] = np.maximum(self.floors[row[last]], score[last])
        self.row, self.found, self.score = row[rank < self.k], found[rank < self.k], score[rank < self.k]

    def rows(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(self.ids[self.row]), pa.array(self.found), pa.array(self.score)],
                                          names=["query_id", "vec_id", "score"])


def _compared(asked: DataFrame, blocks: DataFrame, k: int, size: int, held_groups: int = 16) -> DataFrame:
    """query_id, vec_id and score: the best of each query in every task that meets some of its leaves.

    `asked` has rows of packed queries, each with a `leaf` and `part` of `blocks` to search.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, Best] = {}
        for batch in batches:
            for n in range(batch.num_rows):
                query_ids, floors, queries, ids, codes = (batch.column(i)[n].as_py() for i in range(5))
                if query_ids not in held:
                    if len(held) == held_groups:
                        yield held.pop(next(iter(held))).rows()
                    held[query_ids] = Best(np.frombuffer(query_ids, np.int64), np.frombuffer(floors), np.frombuffer(queries).reshape(-1, size), k)
                held[query_ids].compare(np.frombuffer(ids, np.int64), np.frombuffer(codes).reshape(-1, size))
        for best in held.values():
            yield best.rows()

    return asked.select("leaf", "part", F.col("ids").alias("query_ids"), F.col("floors").alias("query_floors"), F.col("codes").alias("query_codes")).join(
        blocks.select("leaf", "part", "ids", "codes"), ["leaf", "part"]).select(
        "query_ids", "query_floors", "query_codes", "ids", "codes").mapInArrow(work, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, most_leaves: int = 2048, block: int = 4000, group: int = 1000) -> DataFrame:
    """Each query's `k` highest inner products: query_id, rank (from 1), vec_id, score.

    `vectors` has vec_id and codes (an array of whole numbers); every row is
    searched but those with the query's own vec_id. Ties go to the smaller vec_id.
    Repeated rows count once. The tree has as many leaves as the square root of the number of
    vectors, up to `most_leaves`; a leaf with more than `block` vectors is searched in
    parts. Queries go in groups of about `group`. None of these affects the result.
    """
    data = written(vectors.select("vec_id", "codes", F.coalesce(is_query, F.lit(False)).alias("is_query")).distinct(), "vectors")
    spark = vectors.sparkSession
    whole = data.agg(F.count("*").alias("rows"), F.max(F.size("codes")).alias("size")).first()
    if not whole["rows"] or whole["size"] < 1:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    size = whole["size"]
    sampled = data.orderBy(F.xxhash64("vec_id", "codes")).limit(min(most_leaves, isqrt(whole["rows"]) + 1)).select("codes").collect()
    sample = np.zeros((len(sampled), size))
    for row, r in enumerate(sampled):
        sample[row, :len(r["codes"])] = r["codes"]
    nets = cover_tree(sample)
    balls = sample[nets[-1].centres]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _stack(batch.column(1), size)
            products = own @ balls.T
            leaf = ((balls ** 2).sum(1) - 2 * products).argmin(1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(leaf.astype(np.int32)), pa.array(np.linalg.norm(own - balls[leaf], axis=1) + SLACK),
                 pa.array(products.argmax(1).astype(np.int32))], names=["vec_id", "codes", "is_query", "leaf", "distance", "promising"])

    placed = written(data.mapInArrow(assign, "vec_id long, codes array<long>, is_query boolean, leaf int, distance double, promising int"), "placed")
    stats = placed.groupBy("leaf").agg(F.count("*").alias("rows"), F.max("distance").alias("radius"), F.count_if("is_query").alias("queries")).collect()
    count = len(balls)
    wide, parts, asking = np.full(count, -np.inf), np.ones(count, np.int64), np.zeros(count, np.int64)
    for r in stats:
        wide[r["leaf"]], parts[r["leaf"]], asking[r["leaf"]] = r["radius"], -(-r["rows"] // block), r["queries"]
    data_radii = radii(nets, sample, wide)
    # leaves in the tree's order, so that a group's queries are neighbours
    order = np.zeros(1, np.int64)
    for net in nets[1:]:
        order = _with_children(order, order, net.parents)[0]
    before = np.zeros(count, np.int64)
    before[order] = np.cumsum(asking[order]) - asking[order]

    parts_of = spark.createDataFrame([(i, int(p), int(before[i] // group), int(-(-asking[i] // group))) for i, p in enumerate(parts)],
                                     "leaf int, parts int, first_group int, groups int")
    located = placed.join(F.broadcast(parts_of), "leaf")  # a row for each leaf, so `most_leaves` at most
    blocks = written(_blocks(located.withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int")).withColumn("floor", F.lit(0.0)), size), "blocks")

    # a first kth score for each query, from the leaf whose centre scores highest with it
    queries = placed.where("is_query")
    first = _blocks(queries.select("vec_id", "codes", "distance", F.lit(-np.inf).alias("floor"), F.col("promising").alias("leaf"),
                                   F.pmod(F.xxhash64("vec_id"), F.lit(16)).cast("int").alias("part")), size)
    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    tried = _compared(first.drop("part").join(F.broadcast(parts_of), "leaf").select("*", every_part), blocks, k, size)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    floors = tried.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("floor"))

    grouped = located.where("is_query").join(floors, F.col("vec_id") == F.col("query_id"), "left").select(
        "vec_id", "codes", "distance", "leaf", F.coalesce("floor", F.lit(-np.inf)).alias("floor"),
        (F.col("first_group") + F.pmod(F.xxhash64("vec_id"), F.greatest("groups", F.lit(1)))).cast("int").alias("part"))
    asked = _blocks(grouped, size, by_leaf=False)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                row = {name: batch.column(name)[n].as_py() for name in ("leaves", "distances", "floors")}
                found = leaves_to_search(nets, sample, data_radii, np.frombuffer(row["leaves"], np.int64), np.frombuffer(row["distances"]),
                                         np.frombuffer(row["floors"]))
                yield pa.RecordBatch.from_arrays([*(batch.column(name).slice(n, 1) for name in ("ids", "floors", "codes")),
                                                  pa.array([found.astype(np.int32)], pa.list_(pa.int32()))], names=["ids", "floors", "codes", "found"])

    searched = written(asked.mapInArrow(walk, "ids binary, floors binary, codes binary, found array<int>"), "searched").select(
        "ids", "floors", "codes", F.explode("found").alias("leaf")).join(F.broadcast(parts_of), "leaf").select("ids", "floors", "codes", "leaf", every_part)
    return _compared(searched, blocks, k, size).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _blocks(placed: DataFrame, size: int, by_leaf: bool = True) -> DataFrame:
    """Rows of one leaf and part, or of one part of any leaves, as one row of packed numbers."""
    key = F.col("leaf") if by_leaf else F.lit(-1)

    def pack(leaf: int, part: int, pieces: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        names = ["ids", "leaves", "distances", "floors", "codes"]
        return pa.RecordBatch.from_pylist(
            [{"leaf": leaf, "part": part} | {name: np.concatenate(column).tobytes() for name, column in zip(names, zip(*pieces))}],
            schema=pa.schema([("leaf", pa.int32()), ("part", pa.int32()), *((name, pa.binary()) for name in names)]))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, pieces = None, []
        for batch in batches:
            keys, columns = np.stack([batch.column(i).to_numpy() for i in (0, 1)]), [batch.column(i).to_numpy() for i in range(2, 6)]
            columns.append(_stack(batch.column(6), size))
            bounds = [0, *(np.flatnonzero((np.diff(keys) != 0).any(0)) + 1).tolist(), batch.num_rows]
            for a, b in zip(bounds, bounds[1:]):
                if a == b:
                    continue
                if open_key is not None and open_key != tuple(keys[:, a].tolist()):
                    yield pack(*open_key, pieces)
                    pieces = []
                open_key = tuple(keys[:, a].tolist())
                pieces.append(tuple(c[a:b] for c in columns))
        if open_key is not None:
            yield pack(*open_key, pieces)

    return placed.select(key.cast("int").alias("key"), "part", "vec_id", F.col("leaf").cast("long").alias("leaf"), "distance", "floor", "codes").repartition(
        "key", "part").sortWithinPartitions("key", "part").mapInArrow(
        work, "leaf int, part int, ids binary, leaves binary, distances binary, floors binary, codes binary")


def nearest_vectors(embeddings: DataFrame, every: int = 20, k: int = 20, scale: int = 64) -> DataFrame:
    """Top-k search where each `every`th vec_id asks, over vectors in whole steps of 1 / `scale`.

    Vectors that are null or hold a null or a number that isn't finite take no part.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    codes = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = embeddings.where(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), codes.alias("codes"))
    return top_k(usable, F.col("vec_id") % every == 0, k)
