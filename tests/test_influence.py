"""PageRank against the exact solution of its equations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeworks.operators.influence import bucketed_edges, page_rank
from lakeworks.plans import graphs


def exact_ranks(edges, damping):
    names = sorted({v for e in edges for v in e})
    at = {v: i for i, v in enumerate(names)}
    n = len(names)
    passed = np.zeros((n, n))
    for src, dst in set(edges):
        if src != dst:
            passed[at[dst], at[src]] = 1
    out = passed.sum(axis=0)
    passed = np.where(out > 0, passed / np.maximum(out, 1), 1 / n)
    ranks = np.linalg.solve(np.eye(n) - damping * passed, np.full(n, (1 - damping) / n))
    return dict(zip(names, ranks))


CYCLE = [(i, (i + 1) % 6) for i in range(6)]
STAR = [(0, i) for i in range(1, 9)] + [(i, 0) for i in range(1, 9)]  # terms swing to and fro for ever
HUB = [(i, 1) for i in range(2, 300)] + [(1, 2), (2, 3), (3, 3), (400, 400), (5, 6), (5, 6)]


@pytest.mark.parametrize("edges", [CYCLE, STAR, HUB, [(7, 7)], [(1, 2)], STAR + [(20, 21), (21, 20), (22, 20)]])
@pytest.mark.parametrize("damping", [0.85, 0.5])
def test_every_rank_is_within_the_tolerance(spark, edges, damping):
    want = exact_ranks(edges, damping)
    rows = page_rank(spark.createDataFrame(edges, "src bigint, dst bigint"), damping, 0.002).collect()
    assert len(rows) == len(want)
    for r in rows:
        assert abs(r["rank"] - want[r.vertex]) <= 0.00201 * want[r.vertex]


def test_no_edges(spark):
    assert page_rank(spark.createDataFrame([], "src bigint, dst bigint")).count() == 0


def test_follower_graph(spark, sf001):
    edges = [(r.follower_id, r.user_id) for r in graphs.follow_edges(spark, sf001).collect()]
    got = {r.vertex: r["rank"] for r in graphs.follower_pagerank(spark, sf001).collect()}
    want = exact_ranks(edges, 0.85)
    assert got.keys() == want.keys() and all(abs(got[v] - want[v]) <= 0.003 * want[v] for v in want)
    assert abs(sum(got.values()) - 1) < 0.003


def test_edges_stay_in_place_while_terms_are_added(spark):
    edges = spark.range(1000).select(F.col("id").alias("src"), (F.col("id") * 7 % 100).alias("dst"))
    given = spark.range(1000).select(F.col("id").alias("src"), F.rand(1).alias("given"))
    with bucketed_edges(edges) as links:
        plan = links.join(given.hint("merge"), "src")._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1
        assert links.count() == 1000
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("edges_")]
