"""Metrics on worked cases, diversity identities and top-N properties."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from watchrank.models.factors import FactorModel, fixture_model
from watchrank.operators import matrix, metrics, recommend, split
from watchrank.plans.context import RunContext


def lists_df(spark, lists):
    rows = [(u, pid, r + 1) for u, items in lists.items() for r, pid in enumerate(items)]
    return spark.createDataFrame(rows, "subsr_id long, program_id long, rank int")


def targets_df(spark, targets):
    rows = [(u, pid) for u, items in targets.items() for pid in items]
    return spark.createDataFrame(rows, "subsr_id long, program_id long")


def test_metric_cases(spark):
    recs = lists_df(spark, {1: [1, 2, 3, 4], 3: [0, 5]})
    test = targets_df(spark, {1: [1, 3, 9], 3: [0], 4: [7]})
    got = {r["subsr_id"]: r for r in metrics.user_metrics(recs, test, 10).collect()}
    assert got[1]["precision"] == pytest.approx(1 / 2)
    assert got[1]["recall"] == pytest.approx(2 / 3)
    assert got[1]["map_at_k"] == pytest.approx(5 / 9)
    assert got[1]["mar_at_k"] == pytest.approx(1 / 3)
    # Only program 0 held out: the emptiness test sets MAP and MAR to 0.
    assert (got[3]["precision"], got[3]["recall"], got[3]["map_at_k"], got[3]["mar_at_k"]) == (0.5, 1.0, 0.0, 0.0)
    # A subscriber with targets and no list still counts, with zeros.
    assert (got[4]["precision"], got[4]["recall"], got[4]["map_at_k"], got[4]["mar_at_k"]) == (0.0, 0.0, 0.0, 0.0)
    off = {r["subsr_id"]: r for r in metrics.user_metrics(recs, test, 10, zero_id_quirk=False).collect()}
    assert off[3]["map_at_k"] == 1.0 and off[3]["mar_at_k"] == 1.0
    short = {r["subsr_id"]: r for r in metrics.user_metrics(lists_df(spark, {1: [1, 2]}), targets_df(spark, {1: [1, 3, 9]}), 2).collect()}
    assert short[1]["map_at_k"] == pytest.approx(1 / 2)
    assert short[1]["mar_at_k"] == pytest.approx(1 / 6)


def brute_diversity(lists, n=10):
    vecs = {}
    for u, items in lists.items():
        v = np.zeros(n)
        v[: len(items)] = items
        vecs[u] = v
    users = sorted(vecs)
    total = 0.0
    for a, b in itertools.permutations(users, 2):
        na, nb = np.linalg.norm(vecs[a]), np.linalg.norm(vecs[b])
        total += 0.0 if na == 0 or nb == 0 else vecs[a] @ vecs[b] / (na * nb)
    return 1 - total / (len(users) * (len(users) - 1))


def test_diversity_cases(spark):
    div = metrics.list_diversity(lists_df(spark, {1: [3, 4], 2: [4, 3]})).first()[0]
    assert div == pytest.approx(0.04)
    assert metrics.list_diversity(lists_df(spark, {1: [1, 2], 2: [10, 20]})).first()[0] == pytest.approx(0.0, abs=1e-12)
    assert metrics.list_diversity(lists_df(spark, {1: [5]})).first()[0] is None
    rng = np.random.default_rng(3)
    lists = {u: [int(x) for x in rng.integers(0, 50, size=rng.integers(0, 11))] for u in range(25)}
    lists[99] = [0, 0]  # a list of program 0 only is a zero vector
    got = metrics.list_diversity(lists_df(spark, {u: l for u, l in lists.items() if l})).first()[0]
    assert got == pytest.approx(brute_diversity({u: l for u, l in lists.items() if l}), abs=1e-12)


def relational_top_n(model: FactorModel, users, items, seen, n):
    cands = users.crossJoin(items).join(seen, ["subsr_id", "program_id"], "left_anti")
    from watchrank.models.factors import score_pairs

    scored = score_pairs(model, cands)
    order = Window.partitionBy("subsr_id").orderBy(F.desc("pred_rating"), "program_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


@pytest.mark.parametrize("block_bytes", [None, 200])
def test_blocked_top_n_matches_relational(spark, block_bytes, monkeypatch):
    if block_bytes:
        monkeypatch.setattr(recommend, "ITEM_BLOCK_BYTES", block_bytes)
    ctx = RunContext(spark, data_dir("odd"), 40)
    r = ctx.ratings()
    model = fixture_model(r.select("subsr_id"), r.select("program_id"))
    seen = split.seen_items(ctx.masked(), "positive")
    users = ctx.test_users()
    blocked = recommend.recommend_top_n(model, users, ctx.items(), seen, 10)
    got = {(x["subsr_id"], x["rank"]): (x["program_id"], x["pred_rating"], x["cand_pos"]) for x in blocked.collect()}
    want = {(x["subsr_id"], x["rank"]): (x["program_id"], x["pred_rating"])
            for x in relational_top_n(model, users, ctx.items(), seen, 10).collect()}
    assert {k: v[:2] for k, v in got.items()} == want
    # No seen program is listed, and ranks have no gaps.
    seen_pairs = {(x[0], x[1]) for x in seen.collect()}
    per_user = {}
    for (u, rank), (pid, _, _) in got.items():
        assert (u, pid) not in seen_pairs
        per_user.setdefault(u, []).append(rank)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in per_user.values())
    # cand_pos: position among the subscriber's candidates sorted by program_id.
    items = sorted(x[0] for x in ctx.items().collect())
    some = sorted(per_user)[:5]
    for u in some:
        cands = [i for i in items if (u, i) not in seen_pairs]
        for rank in per_user[u]:
            pid, _, pos = got[(u, rank)]
            assert cands[pos] == pid


def test_unseen_candidates_complement(spark):
    ctx = RunContext(spark, data_dir("sf0.001"), 40)
    seen = split.seen_items(ctx.masked(), "positive")
    cands = recommend.unseen_candidates(ctx.test_users(), ctx.items(), seen)
    brute = ctx.test_users().crossJoin(ctx.items()).join(seen, ["subsr_id", "program_id"], "left_anti")
    assert sorted(map(tuple, cands.collect())) == sorted(map(tuple, brute.collect()))


def test_holdout_is_exact_and_partition_free(spark):
    ctx = RunContext(spark, data_dir("odd"), 40)
    r = ctx.ratings()
    h1 = split.fit_holdout(r, 0.25, 0, "positive")
    h2 = split.fit_holdout(r.repartition(3, "program_id"), 0.25, 0, "positive")
    assert h1 == h2
    rows = split.holdout_split(r, h1).collect()
    n = sum(1 for x in rows)
    assert sum(x["is_test"] for x in rows) == math.ceil(0.25 * n) == h1.n_test
    train = split.interactions(split.mask_holdout(r, h1), "positive").select("subsr_id", "program_id")
    test = split.test_pairs(r, h1).select("subsr_id", "program_id")
    assert train.join(test, ["subsr_id", "program_id"]).count() == 0
    assert train.count() + test.count() == n


def test_holdout_refines_boundary_bucket(spark, monkeypatch):
    ctx = RunContext(spark, data_dir("sf0.01"), 40)
    r = ctx.ratings()
    whole = split.fit_holdout(r, 0.25, 0, "positive")
    # A tiny boundary forces several prefix passes; the threshold must not move.
    monkeypatch.setattr(split, "BOUNDARY_ROWS", 3)
    refined = split.fit_holdout(r, 0.25, 0, "positive")
    assert refined == whole
    ordered = (
        r.where(split.eligible("positive"))
        .select(split.pair_digest(0).alias("d"), "subsr_id", "program_id")
        .orderBy("d", "subsr_id", "program_id")
        .collect()
    )
    kth = ordered[whole.n_test - 1]
    assert whole.threshold == (kth["d"], kth["subsr_id"], kth["program_id"])


def test_dense_index(spark):
    ids = spark.createDataFrame([(x,) for x in [5, 3, 3, 2 ** 40, 7, None, 11]], "k long")
    got = {r["k"]: r["idx"] for r in matrix.dense_index(ids, "k", partitions=3).collect()}
    assert got == {3: 0, 5: 1, 7: 2, 11: 3, 2 ** 40: 4}


def test_candidates_come_in_bounded_pieces():
    """However many subscribers a batch has, a task never holds all their candidates at once."""
    ids = np.arange(50_000, dtype=np.int64) * 3
    users = pd.DataFrame({"subsr_id": np.arange(100), "seen": [ids[u:u + 2] for u in range(100)]})
    count = 0
    for part in recommend._candidates_fn(lambda: (ids, None, None))(iter([users])):
        assert len(part) <= recommend.CANDIDATE_ROWS
        count += len(part)
        for user in part["subsr_id"].unique():
            assert not part.loc[part["subsr_id"] == user, "program_id"].isin(ids[user:user + 2]).any()
    assert count == 100 * (len(ids) - 2)


@pytest.mark.parametrize("clip", [None, (0.0, 1.0)])
def test_lists_are_exact_without_scoring_every_program(clip):
    """Scores with many ties, and a tenth of all pairs seen: the lists are those of a full comparison, from a part of the programs."""
    rng = np.random.default_rng(4)
    programs, subscribers = 5000, 60
    factors, bias = rng.integers(-4, 5, (programs, 3)) / 8, rng.integers(0, 40, programs) / 16
    users, constant = rng.integers(-4, 5, (subscribers, 3)) / 8, rng.integers(-40, 1, subscribers) / 16
    row, seen = np.nonzero(rng.random((subscribers, programs)) < 0.1)
    scored = []

    class Counted(list):
        def __getitem__(self, g):
            scored.append(len(super().__getitem__(g)))
            return super().__getitem__(g)

    groups = recommend.ProgramGroups(bias, factors)
    groups.members = Counted(groups.members)
    places, scores = groups.best(users, constant, row, seen, 10, clip)
    every = users @ factors.T + bias + constant[:, None]
    every = every if clip is None else np.clip(every, *clip)
    every[row, seen] = -np.inf
    want = np.argsort(-every, axis=1, kind="stable")[:, :10]
    assert (places == want).all() and (scores == np.take_along_axis(every, want, 1)).all()
    assert clip or sum(scored) < programs / 2


def test_a_subscriber_who_has_seen_nearly_everything_gets_the_rest():
    groups = recommend.ProgramGroups(np.arange(300.0), np.zeros((300, 0)))
    places, scores = groups.best(np.zeros((1, 0)), np.zeros(1), np.zeros(297, int), np.arange(3, 300), 10, None)
    assert places[0, :3].tolist() == [2, 1, 0] and np.isinf(scores[0, 3:]).all()
