"""Vector search on made-up vectors, against all products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from watchrank.llm import search


def clustered(rows: int, clusters: int, size: int = 12, spread: float = 3.0) -> np.ndarray:
    """Whole-numbered vectors around far-apart centres of equal length."""
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((clusters, size))
    centres *= 1000 / np.linalg.norm(centres, axis=1)[:, None]
    return np.round(centres[rng.integers(clusters, size=rows)] + spread * rng.standard_normal((rows, size))).astype(int)


def test_every_node_covers_what_hangs_below_it():
    sample = clustered(90, 8).astype(float)
    nets = search.cover_tree(sample)
    assert len(nets[-1].centres) == len(np.unique(sample, axis=0))
    wide = search.radii(nets, sample, np.zeros(len(nets[-1].centres)))
    node = np.arange(len(nets[-1].centres))
    for depth in range(len(nets) - 1, 0, -1):
        node = nets[depth].parents[node]
        apart = np.linalg.norm(sample[nets[-1].centres] - sample[nets[depth - 1].centres[node]], axis=1)
        assert (apart <= wide[depth - 1][node] + 1e-6).all()


def test_far_leaves_are_left_out():
    vectors = clustered(2000, 20).astype(float)
    sample = vectors[:45]
    nets = search.cover_tree(sample)
    balls = sample[nets[-1].centres]
    far = np.linalg.norm(vectors[:, None] - balls, axis=2)
    leaf, distance = far.argmin(1), far.min(1)
    wide = np.full(len(balls), -np.inf)
    np.maximum.at(wide, leaf, distance)
    own = leaf == leaf[0]  # the queries: all vectors of one leaf
    scores = vectors[own] @ vectors.T
    floor = np.sort(scores, axis=1)[:, -20]
    found = search.leaves_to_search(nets, sample, search.radii(nets, sample, wide), leaf[own], distance[own], floor)
    assert set(leaf[np.nonzero(scores >= floor[:, None])[1]]) <= set(found)
    assert len(found) < len(balls) / 2


@pytest.mark.parametrize("block, group", [(4000, 1000), (30, 7)])
def test_best_scores_against_all_products(spark, block, group):
    vectors = clustered(700, 6)
    vectors[100:400] = vectors[100]  # one crowded leaf, full of ties
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, codes array<long>")
    found = search.top_k(table, F.col("vec_id") % 20 == 0, 5, block=block, group=group).collect()
    expected = set()
    for q in range(0, 700, 20):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        expected |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
