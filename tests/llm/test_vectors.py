"""Near-duplicate vectors and connected components against brute force, on made-up data."""

import numpy as np

from lakeworks.llm.components import connected_components
from lakeworks.llm.embeddings import close_pairs, near_vectors


def test_bounds_keep_every_pair():
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 48))
    x = np.concatenate([base + rng.normal(size=base.shape) * s for s in (0.2, 0.28, 0.35)])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    a, b = close_pairs(x, x, 0.93)
    assert {*zip(a.tolist(), b.tolist())} == {tuple(p) for p in np.argwhere(unit @ unit.T >= 0.93).tolist()}


def test_links_and_components(spark, monkeypatch):
    monkeypatch.setattr("lakeworks.llm.embeddings.TILE", 8)
    step = lambda i: [float(np.cos(i / 4)), float(np.sin(i / 4))]  # neighbours have cosine 0.97, next ones 0.88
    rows = [(10 + i, step(i), 1) for i in range(9)] + [(30, step(0), 1), (31, step(0), 2), (32, step(0), None)]
    rows += [(40, None, 1), (41, [0.0, 0.0], 1), (42, [float("nan"), 1.0], 1), (43, [None, 1.0], 1), (44, [1.0], 1)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in
           near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert got[10] == (2, 10, True) and got[30] == (2, 10, False) and got[11] == (3, 10, False)
    assert got[14] == (2, 10, False) and got[18] == (1, 10, False)
    assert all(got[i] == (0, i, True) for i in (31, 32, 40, 41, 42, 43, 44))


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, 200 + i) for i in range(50)] + [(5, 5), (300, 299), (299, 300)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {i: 100 for i in range(100, 161)} | {7: 7} | {200 + i: 7 for i in range(50)} | {299: 299, 300: 299}
    assert got == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
