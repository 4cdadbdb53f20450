"""Whitened vectors on small made-up embeddings, odd rows included, against a full eigendecomposition."""

import math

import numpy as np
import pytest

from watchrank.llm.whitening import leading_components, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, n long, component string"


def rows_of(vectors, first=0):
    return [(first + i, None if v is None else [None if c is None else float(c) for c in v], 7, "clash") for i, v in enumerate(vectors)]


def test_whitened_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = list(rng.standard_normal((400, 40)) @ np.diag(np.linspace(2, 0.1, 40)))
    odd = [None, [math.nan] * 40, [1.0] * 39 + [math.inf], [None] + [1.0] * 39, [], [1.0, 2.0]]
    rows = rows_of(vectors + [vectors[0]] * 150 + odd) + [(None, vectors[1].tolist(), 7, "clash")]
    found = whitened_embeddings(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert len(found) == 551 * 16 and found["vec_id"].isna().sum() == 16

    x = np.floor(np.array(vectors, np.float32).astype(float) * 64).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.sum(0)
    centred = (n * distinct - total) / n
    variance, directions = np.linalg.eigh(centred.T @ centred / n)
    variance, directions = variance[::-1], directions[:, ::-1]
    want = (n * x - total) / n @ directions[:, :16] / np.sqrt(variance[:16])
    table = found[found["vec_id"] < 400].sort_values(["vec_id", "component"])
    own = table["whitened"].to_numpy().reshape(400, 16)
    assert np.abs(own * np.sign((own * want).sum(0)) - want).max() < 1e-9
    assert np.allclose(table["explained"][:16], variance[:16] / variance.sum(), rtol=1e-10)
    assert [int(d) for d in table["deviation"][::16]] == ((n * x - total) ** 2).sum(1).tolist()
    assert (found["n"] == n).all() and found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-9


def test_few_directions(spark):
    """Vectors on a plane have two components, equal ones and none have no component."""
    plane = [[a, b, a + b, a - b] for a in range(5) for b in range(4)]
    found = whitened_embeddings(spark.createDataFrame(rows_of(plane), SCHEMA)).toPandas()
    assert sorted(found["component"].unique()) == [1, 2] and abs(found.groupby("component")["explained"].first().sum() - 1) < 1e-12
    for few in ([], [[1.0, 2.0]] * 3, [None]):
        assert whitened_embeddings(spark.createDataFrame(rows_of(few), SCHEMA)).collect() == []


@pytest.mark.parametrize("spread", [np.linspace(3, 1, 300), np.ones(300), np.concatenate(([5, 5, 5], np.zeros(297)))])
def test_components_are_certified(spread):
    """The filter finds the leading part of a large spectrum, equal variances included."""
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((300, 300)))[0]
    matrix = turn * spread @ turn.T
    passes = []
    variance, directions = leading_components(lambda block: passes.append(block.shape[1]) or matrix @ block, 300, 3)
    assert np.allclose(variance, spread[:3], rtol=1e-12) and np.allclose(directions.T @ directions, np.eye(3), atol=1e-12)
    assert np.abs(matrix @ directions - directions * variance).max() < 1e-11
    assert max(passes) < 300
