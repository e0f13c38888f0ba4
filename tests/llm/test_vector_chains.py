"""Linked vectors against a comparison of all pairs; the vectors are made up for the tests."""

import math

import numpy as np
import pandas as pd
import pytest

from tidepool.llm import vector_links


def expected(vectors, threshold=0.93):
    x = np.array([v / np.linalg.norm(v) for v in vectors])
    linked = x @ x.T >= threshold
    np.fill_diagonal(linked, False)
    group = list(range(len(x)))
    changed = True
    while changed:
        changed = False
        for a, b in zip(*np.nonzero(linked), strict=True):
            if group[b] < group[a]:
                group[a], changed = group[b], True
    return {i: (int(linked[i].sum()), group[i]) for i in range(len(x))}


def found(spark, vectors):
    rows = [(i, [float(c) for c in v], "x") for i, v in enumerate(vectors)]
    got = vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string"))
    return {r.vec_id: (r.n_links, r.component_id) for r in got.collect()}


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [0, 3, 1, 2], [2, 0, 3, 1]])
def test_a_chain_is_one_component(spark, order):
    chain = [np.array([math.cos(math.radians(20 * at)), math.sin(math.radians(20 * at))]) for at in order]
    assert found(spark, chain) == expected(chain)


def test_random_chains_equal_all_pairs(spark):
    """More vectors than meet in one cell, each a small turn away from one before it."""
    rng = np.random.default_rng(2)
    vectors = [rng.standard_normal(8) for _ in range(40)]
    while len(vectors) < 320:
        start = vectors[rng.integers(len(vectors))]
        vectors.append(start + rng.standard_normal(8) * np.linalg.norm(start) * 0.11)
    order = rng.permutation(len(vectors))
    vectors = [vectors[i] for i in order]
    assert found(spark, vectors) == expected(vectors)


def test_an_id_may_come_with_several_vectors(spark):
    """Ids 0 to 99 have a second vector, next to that of an id of its own; null and empty vectors link with nothing."""
    rng = np.random.default_rng(4)
    first, second = rng.standard_normal((2, 100, 16))
    rows = [(i, v, "x") for i, v in enumerate(first.tolist())] + [(i, v, "x") for i, v in enumerate(second.tolist())]
    rows += [(100 + i, v, "x") for i, v in enumerate((second * 2 + 0.001).tolist())] * 2
    rows += [(300, None, "x"), (301, [], "x"), (None, [1.0] * 16, "x"), (302, [1.0] * 16, None)]
    got = vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")).collect()
    components = {r.vec_id: r.component_id for r in got}
    assert components == {i: i % 100 for i in range(200)} | {None: None, 300: 300, 301: 301, 302: 302}


def test_small_cells_share_one_table(monkeypatch):
    """Each cell has two near vectors and one apart; one table is made for all cells."""
    vectors = np.array([[1.0, 0.0], [0.96, 0.28], [0.0, 1.0]])
    rows = pd.DataFrame({
        "cell": np.repeat(np.arange(50), 3), "node": np.arange(150), "worst": np.float32(-2), "room": np.int32(1),
        "vector": [v.tobytes() for v in vectors] * 50,
    })
    made, table = [], pd.DataFrame
    monkeypatch.setattr(vector_links.pd, "DataFrame", lambda *a, **b: made.append(1) or table(*a, **b))
    found = vector_links._meet(rows, 0.93)
    assert len(made) == 1
    neighbours, bonds = found[~found["bond"]], found[found["bond"]]
    assert (neighbours["other"] - neighbours["node"]).tolist() == [1, -1, -1] * 50
    assert (bonds["node"].tolist(), bonds["other"].tolist()) == ([*range(1, 150, 3)], [*range(0, 150, 3)])
    assert vector_links._meet(rows[::3], 0.93).empty
