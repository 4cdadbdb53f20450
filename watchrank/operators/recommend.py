"""Candidate generation and top-N ranking of unseen programs.

Scoring every (subscriber, program) pair through a join would shuffle a
users x items table. Instead the program side, a catalog-sized table, is
shipped to the tasks in blocks of bounded size (the block size is checked
in bytes before anything is collected). A task puts a block's programs into
groups of similar ones, whose centres and extents bound every score in them. A
subscriber is only scored against the groups that could still change its list, without
its seen programs, and keeps the best ``n`` with an exact tie
rule (score descending, then program_id ascending). With more programs
than one block holds, each block yields a per-subscriber top-n and a
window over at most ``n * blocks`` rows per subscriber merges them.

Subscriber rows carry their own factors and seen list (both bounded by the
number of programs), so there is one shuffle on ``subsr_id`` to assemble
them and none afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchrank.models.factors import FactorModel
from watchrank.operators.matrix import dense_index

# Bytes of program factors shipped to every task per block.
ITEM_BLOCK_BYTES = 64 << 20
# Bytes of the bounds and scores a task holds at once.
SCORE_BATCH_BYTES = 64 << 20
# Programs in a group, at most.
GROUP_SIZE = 128
# Candidate rows that a task hands over at once (16 bytes each).
CANDIDATE_ROWS = 1 << 20

TOPN_SCHEMA = "subsr_id long, program_id long, rank int, pred_rating double, cand_pos long"
CANDIDATE_SCHEMA = "subsr_id long, program_id long"


def _ship(spark, value):
    """Make ``value`` available to tasks: a broadcast variable where the
    session has a SparkContext, otherwise the closure carries it."""
    try:
        bc = spark.sparkContext.broadcast(value)
        return lambda: bc.value
    except Exception:
        return lambda: value


def _item_table(items: DataFrame, model: FactorModel) -> DataFrame:
    """Distinct program ids with the model's bias and factors (zeros if unknown)."""
    zeros = F.array_repeat(F.lit(0.0), model.rank) if model.rank else F.array().cast("array<double>")
    return (
        items.select(F.col("program_id").alias("id")).where(F.col("id").isNotNull()).distinct()
        .join(model.items, "id", "left")
        .select("id", F.coalesce("bias", F.lit(0.0)).alias("bias"), F.coalesce("factors", zeros).alias("factors"))
    )


def _collect_block(df: DataFrame, rank: int):
    rows = df.orderBy("id").collect()
    ids = np.array([r["id"] for r in rows], dtype=np.int64)
    bias = np.array([r["bias"] for r in rows], dtype=np.float64)
    q = np.array([r["factors"] for r in rows], dtype=np.float64).reshape(len(rows), rank)
    return ids, bias, q


def _blocks(items: DataFrame, rank: int) -> Iterator[tuple[int, tuple]]:
    """Yield ``(offset, (ids, bias, factors))`` blocks of the program table in id order."""
    n = items.count()
    per_item = 8 * (rank + 2)
    rows_per_block = max(1, ITEM_BLOCK_BYTES // per_item)
    if n <= rows_per_block:
        yield 0, _collect_block(items, rank)
        return
    indexed = dense_index(items, "id").join(items, "id").withColumn(
        "_block", (F.col("idx") / F.lit(rows_per_block)).cast("long")
    ).cache()
    for b in range((n + rows_per_block - 1) // rows_per_block):
        yield b * rows_per_block, _collect_block(indexed.where(F.col("_block") == b).drop("idx", "_block"), rank)


def _user_table(users: DataFrame, model: FactorModel | None, seen: DataFrame) -> DataFrame:
    seen_lists = seen.groupBy("subsr_id").agg(F.collect_list("program_id").alias("seen"))
    base = users.select("subsr_id").where(F.col("subsr_id").isNotNull()).distinct()
    if model is not None:
        base = base.join(
            model.users.select(F.col("id").alias("subsr_id"), "bias", "factors"), "subsr_id", "left"
        )
    else:
        base = base.select("subsr_id", F.lit(None).cast("double").alias("bias"),
                           F.lit(None).cast("array<double>").alias("factors"))
    return base.join(seen_lists, "subsr_id", "left")


def _seen_positions(ids: np.ndarray, seen) -> np.ndarray:
    if seen is None or len(seen) == 0 or len(ids) == 0:
        return np.empty(0, dtype=np.int64)
    s = np.asarray(seen, dtype=np.int64)
    pos = np.searchsorted(ids, s)
    ok = pos < len(ids)
    pos, s = pos[ok], s[ok]
    return np.unique(pos[ids[pos] == s])


class ProgramGroups:
    """A block's programs in groups with similar factors and biases, for exact top lists without scoring every program."""

    def __init__(self, bias: np.ndarray, factors: np.ndarray):
        self.bias, self.factors = bias, factors
        values = np.column_stack((factors, bias))
        self.members, centres, extents = [], [], []
        waiting = [np.arange(len(bias))] if len(bias) else []
        while waiting:
            at = waiting.pop()
            own = values[at]
            low, high = own.min(0), own.max(0)
            if len(at) <= GROUP_SIZE:
                self.members.append(at)
                centres.append((low + high) / 2)
                extents.append((high - low) / 2)
                continue
            widest = int(np.argmax(high - low))
            if low[widest] == high[widest]:  # equal programs stay in order of their ids
                waiting += [at[len(at) // 2:], at[:len(at) // 2]]
                continue
            column = own[:, widest]
            middle = np.partition(column, len(at) // 2)[len(at) // 2]
            left = column < middle if low[widest] < middle else column <= middle
            waiting += [at[~left], at[left]]
        self.centres, self.extents = (np.array(x).reshape(-1, values.shape[1]) for x in (centres, extents))
        self.radius = np.array([np.sqrt(((factors[at] - centre[:-1]) ** 2).sum(1).max()) for at, centre in zip(self.members, self.centres)])
        self.first = np.array([at[0] for at in self.members])
        self.equal = ~self.extents.any(1)
        self.group, self.place = np.empty(len(bias), np.int64), np.empty(len(bias), np.int64)
        for g, at in enumerate(self.members):
            self.group[at], self.place[at] = g, np.arange(len(at))

    def bounds(self, users: np.ndarray, constant: np.ndarray, clip) -> np.ndarray:
        """No program of a group (row) has a higher score for a subscriber (column), but for rounding."""
        spread = np.minimum(self.extents[:, :-1] @ np.abs(users).T, self.radius[:, None] * np.sqrt((users ** 2).sum(1)))
        top = self.centres[:, :-1] @ users.T + self.centres[:, -1:] + self.extents[:, -1:] + spread + constant
        return top if clip is None else np.clip(top, clip[0], clip[1])

    def best(self, users: np.ndarray, constant: np.ndarray, row: np.ndarray, seen: np.ndarray, n: int, clip) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of each subscriber's ``n`` best programs, but for those in ``seen`` (of the subscribers in ``row``).

        Where there are fewer, the rest has the score minus infinity.
        """
        found = np.full((len(users), n), len(self.bias)), np.full((len(users), n), -np.inf)
        if not len(users) or not self.members or not n:
            return found
        places, scores = found
        order = np.argsort(self.group[seen], kind="stable")
        row, seen = row[order], seen[order]
        starts = np.searchsorted(self.group[seen], np.arange(len(self.members) + 1))
        line = np.full(len(users), -1)

        def visit(who: np.ndarray, g: int) -> None:
            at = self.members[g]
            own = users[who] @ self.factors[at].T + self.bias[at] + constant[who, None]
            if clip is not None:
                np.clip(own, clip[0], clip[1], out=own)
            line[who] = np.arange(len(who))
            hidden = slice(starts[g], starts[g + 1])
            known = line[row[hidden]] >= 0
            own[line[row[hidden]][known], self.place[seen[hidden]][known]] = -np.inf
            line[who] = -1
            top = np.argsort(-own, axis=1, kind="stable")[:, :n]
            both = np.hstack((places[who], at[top])), np.hstack((scores[who], np.take_along_axis(own, top, 1)))
            kept = np.lexsort((both[0], -both[1]), axis=-1)[:, :n]
            places[who], scores[who] = (np.take_along_axis(x, kept, 1) for x in both)

        bounds = self.bounds(users, constant, clip)
        nearest = bounds.argmax(0)
        for g in np.unique(nearest):
            visit(np.flatnonzero(nearest == g), g)
        slack = 1e-9 * (1 + np.abs(bounds).max(0))
        for g in np.argsort(-(bounds - scores[:, -1]).max(1), kind="stable"):
            least, bound = scores[:, -1], bounds[g]
            open_ = (bound >= least - slack) & (nearest != g)
            # A group that can at most draw level changes nothing if its programs come later.
            level = self.equal[g] | (bound == clip[1] if clip is not None else False)
            open_ &= ~(level & (bound <= least) & (self.first[g] > places[:, -1]))
            if open_.any():
                visit(np.flatnonzero(open_), g)
        return found


def _score_fn(get_block, offset: int, n: int, rank: int, mean: float, clip):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, ibias, q = get_block()
        groups = ProgramGroups(ibias, q)
        step = max(1, SCORE_BATCH_BYTES // (8 * max(GROUP_SIZE, 4 * len(groups.members))))
        for pdf in batches:
            for start in range(0, len(pdf), step):
                part = pdf.iloc[start:start + step]
                yield _rank_chunk(part, ids, groups, offset, n, rank, mean, clip)

    return run


def _rank_chunk(part, ids, groups: ProgramGroups, offset, n, rank, mean, clip) -> pd.DataFrame:
    m = len(part)
    p = np.zeros((m, rank))
    has = part["factors"].notna().to_numpy()
    if rank and has.any():
        p[has] = np.stack(part["factors"][has].to_numpy()).astype(np.float64)
    constant = part["bias"].fillna(0.0).to_numpy(dtype=np.float64) + mean
    lists = [() if seen is None else seen for seen in part["seen"].to_numpy()]
    row = np.repeat(np.arange(m), [len(seen) for seen in lists])
    seen = np.concatenate([np.empty(0, np.int64), *lists]).astype(np.int64)
    # Seen programs of earlier blocks (all lie in the candidate universe).
    below = np.bincount(row[seen < ids[0]], minlength=m) if offset else np.zeros(m, np.int64)
    at = np.searchsorted(ids, seen)
    here = at < len(ids)
    here[here] = ids[at[here]] == seen[here]
    hidden = np.unique(row[here] * len(ids) + at[here])
    places, scores = groups.best(p, constant, hidden // max(1, len(ids)), hidden % max(1, len(ids)), n, clip)
    user, rank_ = np.nonzero(np.isfinite(scores))
    chosen = places[user, rank_]
    # Position among this subscriber's candidates sorted by program_id.
    earlier = np.searchsorted(hidden, user * len(ids) + chosen) - np.searchsorted(hidden, user * len(ids))
    return pd.DataFrame({
        "subsr_id": part["subsr_id"].to_numpy(dtype=np.int64)[user],
        "program_id": ids[chosen],
        "rank": (rank_ + 1).astype(np.int32),
        "pred_rating": scores[user, rank_],
        "cand_pos": (offset + chosen - earlier - below[user]).astype(np.int64),
    })


def recommend_top_n(
    model: FactorModel | None,
    users: DataFrame,
    items: DataFrame,
    seen: DataFrame,
    n: int = 10,
    item_scores: DataFrame | None = None,
) -> DataFrame:
    """Top ``n`` unseen programs per subscriber, ranked by the model's score.

    ``users``: subscribers to rank for (``subsr_id``); ``items``: the
    candidate programs (``program_id``); ``seen``: pairs to exclude. With
    ``model=None``, ``item_scores`` (``program_id, score``) ranks every
    subscriber's candidates by a per-program score (popularity).
    Returns ``subsr_id, program_id, rank, pred_rating, cand_pos`` where
    ``cand_pos`` is the program's 0-based position among the subscriber's
    candidates sorted by program_id.
    """
    spark = users.sparkSession
    if model is None:
        table = items.select(F.col("program_id").alias("id")).distinct().join(
            item_scores.select(F.col("program_id").alias("id"), F.col("score").cast("double").alias("bias")), "id", "left"
        ).select("id", F.coalesce("bias", F.lit(0.0)).alias("bias"), F.array().cast("array<double>").alias("factors"))
        rank, mean, clip = 0, 0.0, None
    else:
        table = _item_table(items, model)
        rank, mean, clip = model.rank, float(model.global_mean), model.clip
    user_rows = _user_table(users, model, seen)
    parts = []
    for offset, block in _blocks(table, rank):
        fn = _score_fn(_ship(spark, block), offset, n, rank, mean, clip)
        parts.append(user_rows.mapInPandas(fn, TOPN_SCHEMA))
    if len(parts) == 1:
        return parts[0]
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    order = Window.partitionBy("subsr_id").orderBy(F.desc("pred_rating"), F.asc("program_id"))
    return merged.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n)


def _candidates_fn(get_block):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, _, _ = get_block()
        step = max(1, CANDIDATE_ROWS // max(1, len(ids)))
        for pdf in batches:
            for start in range(0, len(pdf), step):
                part = pdf.iloc[start:start + step]
                keep = np.ones((len(part), len(ids)), dtype=bool)
                for row, seen in zip(keep, part["seen"].to_numpy()):
                    row[_seen_positions(ids, seen)] = False
                user, item = np.nonzero(keep)
                for a in range(0, len(user), CANDIDATE_ROWS):
                    yield pd.DataFrame({"subsr_id": part["subsr_id"].to_numpy()[user[a:a + CANDIDATE_ROWS]],
                                        "program_id": ids[item[a:a + CANDIDATE_ROWS]]})

    return run


def unseen_candidates(users: DataFrame, items: DataFrame, seen: DataFrame) -> DataFrame:
    """Every (subscriber, program) with the program among ``items`` and the
    pair not in ``seen``. The output is as large as its definition; it is
    generated for a few subscribers at a time against shipped program blocks, so
    a task's memory doesn't grow with the catalog."""
    spark = users.sparkSession
    table = items.select(F.col("program_id").alias("id")).where(F.col("id").isNotNull()).distinct().select(
        "id", F.lit(0.0).alias("bias"), F.array().cast("array<double>").alias("factors")
    )
    user_rows = _user_table(users, None, seen)
    out = None
    for _, block in _blocks(table, 0):
        part = user_rows.mapInPandas(_candidates_fn(_ship(spark, block)), CANDIDATE_SCHEMA)
        out = part if out is None else out.unionByName(part)
    return out


def wide_recommendations(recs: DataFrame, n: int = 10) -> DataFrame:
    """One row per subscriber, ``vod_0 .. vod_{n-1}`` holding the program at rank 1..n."""
    wide = recs.groupBy("subsr_id").pivot("rank", list(range(1, n + 1))).agg(F.first("program_id"))
    return wide.select("subsr_id", *[F.col(str(r)).cast("long").alias(f"vod_{r - 1}") for r in range(1, n + 1)])


def recommendation_documents(recs: DataFrame, subscribers: DataFrame | None = None) -> DataFrame:
    """One JSON document per subscriber: ``{"columns": ["program_id",
    "pred_rating"], "index": [...], "data": [[program_id, pred_rating], ...]}``
    in rank order; ``index`` is each program's position among the
    subscriber's candidates sorted by program_id. With ``subscribers``, those
    without any recommendation get a document with empty lists."""
    lists = recs.groupBy("subsr_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "program_id", "pred_rating", "cand_pos"))).alias("l")
    )
    if subscribers is not None:
        lists = subscribers.select("subsr_id").distinct().join(lists, "subsr_id", "left")
    # Written out piece by piece: ids stay whole numbers beside the scores.
    def listed(item) -> F.Column:
        return F.coalesce(F.array_join(F.transform("l", item), ","), F.lit(""))

    index = listed(lambda x: x["cand_pos"].cast("string"))
    data = listed(lambda x: F.concat(F.lit("["), x["program_id"].cast("string"), F.lit(","), x["pred_rating"].cast("string"), F.lit("]")))
    document = F.concat(F.lit('{"columns":["program_id","pred_rating"],"index":['), index, F.lit('],"data":['), data, F.lit("]}"))
    return lists.select("subsr_id", document.alias("document"))


# --- SQL statements of the same results, for checking the DataFrame plans ---

def _fixture_score_sql(u: str = "subsr_id", i: str = "program_id") -> str:
    terms = [
        f"((({u} * {j + 3} + {j}) % 11 - 5)::DOUBLE / 8) * ((({i} * {j + 5} + {2 * j}) % 13 - 6)::DOUBLE / 8)"
        for j in range(4)
    ]
    return f"(({i} % 7)::DOUBLE / 16 + " + " + ".join(terms) + ")"


FIXTURE_SCORE_SQL = _fixture_score_sql()


def _top_sql(cands: str, n: int = 10) -> str:
    return (
        f"SELECT subsr_id, program_id, CAST(rn AS INTEGER) AS \"rank\", pred_rating FROM ("
        f"SELECT subsr_id, program_id, {FIXTURE_SCORE_SQL} AS pred_rating, row_number() OVER ("
        f"PARTITION BY subsr_id ORDER BY {FIXTURE_SCORE_SQL} DESC, program_id) AS rn FROM {cands}) WHERE rn <= {n}"
    )


def _ctes() -> str:
    from watchrank.operators.split import MASKED_CTE, SPLIT_CTES

    return SPLIT_CTES + MASKED_CTE + (
        ", tu AS (SELECT DISTINCT subsr_id FROM s WHERE is_test)"
        ", it AS (SELECT DISTINCT program_id FROM r)"
        ", seen AS (SELECT subsr_id, program_id FROM m WHERE watched = 1 AND rating IS NOT NULL)"
        ", cand AS (SELECT tu.subsr_id, it.program_id FROM tu, it EXCEPT SELECT subsr_id, program_id FROM seen)"
        ", topn AS (" + _top_sql("cand") + ")"
        ", eau AS (SELECT subsr_id FROM subscribers WHERE subsr_id < (SELECT max(subsr_id) FROM r) "
        "AND subsr_id IN (SELECT subsr_id FROM r))"
        ", pseen AS (SELECT subsr_id, program_id FROM r WHERE watched = 1 AND rating IS NOT NULL)"
        ", pcand AS (SELECT eau.subsr_id, it.program_id FROM eau, it EXCEPT SELECT subsr_id, program_id FROM pseen)"
        ", ptop AS (" + _top_sql("pcand") + ") "
    )


# CTE chain adding: tu test users, it active programs, seen, cand, topn
# (evaluation lists), eau eligible active users, pcand, ptop (population lists).
RANKING_CTES = _ctes()

UNSEEN_CANDIDATES_SQL = RANKING_CTES + "SELECT subsr_id, program_id FROM cand"
SCORE_PAIRS_FIXTURE_SQL = RANKING_CTES + f"SELECT subsr_id, program_id, {FIXTURE_SCORE_SQL} AS pred_rating FROM r"
RECOMMEND_TOP_N_SQL = RANKING_CTES + 'SELECT subsr_id, program_id, "rank", pred_rating FROM topn'
RECOMMEND_POPULATION_SQL = RANKING_CTES + 'SELECT subsr_id, program_id, "rank", pred_rating FROM ptop'
RECOMMEND_FOR_USER_SQL = RANKING_CTES + (
    ", one AS (SELECT min(subsr_id) AS subsr_id FROM r)"
    ", ucand AS (SELECT one.subsr_id, it.program_id FROM one, it EXCEPT SELECT subsr_id, program_id FROM pseen) "
    'SELECT program_id, pred_rating, "rank" FROM (' + _top_sql("ucand") + ")"
)
WIDE_RECOMMENDATIONS_SQL = RANKING_CTES + "SELECT subsr_id, " + ", ".join(
    f'max(CASE WHEN "rank" = {r + 1} THEN program_id END) AS vod_{r}' for r in range(10)
) + " FROM topn GROUP BY subsr_id"
POPULARITY_TOP_N_SQL = RANKING_CTES + (
    ", aud AS (SELECT program_id, count(*)::DOUBLE AS score FROM r GROUP BY program_id)"
    ", wseen AS (SELECT subsr_id, program_id FROM r WHERE watched = 1)"
    ", qcand AS (SELECT eau.subsr_id, it.program_id FROM eau, it EXCEPT SELECT subsr_id, program_id FROM wseen) "
    'SELECT subsr_id, program_id, CAST(rn AS INTEGER) AS "rank", score FROM ('
    "SELECT q.subsr_id, q.program_id, aud.score, row_number() OVER (PARTITION BY q.subsr_id "
    "ORDER BY aud.score DESC, q.program_id) AS rn FROM qcand q JOIN aud USING (program_id)) WHERE rn <= 10"
)
