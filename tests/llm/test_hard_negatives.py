"""Hard negatives against brute force over all pairs.  All vectors are made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeworks.llm import hard_negatives
from lakeworks.llm.hard_negatives import close_pairs, mine_hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string, codes int"


def mined_by_brute_force(rows, is_anchor, positives=5, negatives=10):
    usable = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows
              if i is not None and label is not None and v is not None
              and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for a, v, label in usable:
        if not is_anchor(a):
            continue
        scored = sorted(((sum(p * q for p, q in zip(v, w)), j, other) for j, w, other in usable if j != a),
                        key=lambda s: (-s[0], s[1]))
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [s for s in scored if s[2] != label and 30 * p <= 100 * s[0] <= 90 * p][:negatives]
            found += [(a, positive, n, s[1], p, s[0]) for n, s in enumerate(fit, 1)]
    return sorted(found)


def clustered(n, width, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, width))
    x = centres[rng.integers(0, 6, n)] + rng.normal(size=(n, width)) * rng.choice([0.1, 1.5, 4], n)[:, None]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return [(i, x[i].tolist(), int(rng.integers(0, 4))) for i in range(n)]


@pytest.mark.parametrize("least", [-1e300, 0.0, 500.0, 20_000.0, 60_000.0])
def test_pruned_join_finds_every_pair_above_the_threshold(least):
    rng = np.random.default_rng(1)
    rows = np.floor(rng.normal(size=(300, 50)) * rng.choice([1, 30, 60], 300)[:, None])
    anchors = np.floor(rng.normal(size=(40, 50)) * 40)
    thresholds = least + rng.integers(0, 50, 40)
    i, j, score = close_pairs(rows, anchors, thresholds)
    exact = rows @ anchors.T
    assert sorted(zip(i, j)) == sorted(zip(*np.nonzero(exact >= thresholds)))
    assert np.array_equal(score, exact[i, j])


def test_equals_brute_force_with_odd_rows_and_several_chunks(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CHUNK", 7)
    rows = clustered(300, 20, 3)
    rows += [(300 + i, rows[10][1], i % 3) for i in range(25)]  # equal vectors of several labels
    rows += [(400, None, 1), (410, [1.0, None] + [0.0] * 18, 1), (420, [float("nan")] * 20, 1), (None, rows[0][1], 1),
             (430, [float("inf")] + [0.0] * 19, 2), (440, rows[3][1], None), (450, [0.0] * 20, 1), (460, [], 2),
             (470, [-x for x in rows[0][1]], 9), (480, [0.5] * 20, 9)]
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(5)
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == mined_by_brute_force(rows, lambda i: i % 10 == 0)


def test_tables_without_rows_or_anchors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, F.lit(True)).count() == 0
    some = spark.createDataFrame([(1, [1.0], 1, "", 1), (1, [1.0], 1, "", 1), (2, [0.5], 2, "", 1)], SCHEMA)
    assert mine_hard_negatives(some, F.lit(False)).count() == 0
    assert mine_hard_negatives(some, F.lit(True)).count() == 0  # nobody has a positive other than itself
