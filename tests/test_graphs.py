from collections import deque

import pytest
from pyspark.sql import functions as F

from lakeworks.operators import graph
from lakeworks.plans import graphs
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def python_bfs(pairs, source):
    adj = {}
    for u, f in pairs:
        if u != f:
            adj.setdefault(f, set()).add(u)
    dist = {source: 0}
    q = deque([source])
    while q:
        v = q.popleft()
        for w in adj.get(v, ()):
            if w not in dist:
                dist[w] = dist[v] + 1
                q.append(w)
    return dist


@pytest.mark.parametrize("name,sql", [("reverse_edges", graphs.REVERSE_EDGES_SQL),
                                      ("follower_counts", graphs.FOLLOWER_COUNTS_SQL),
                                      ("two_hop_walks", graphs.TWO_HOP_WALKS_SQL)])
def test_matches_reference(spark, sf001, con, name, sql):
    assert_same(getattr(graphs, name)(spark, sf001), con, sql)


def test_bfs_equals_plain_search(spark, sf001):
    pairs = [(r.user_id, r.follower_id) for r in graphs.follow_edges(spark, sf001).collect()]
    want = python_bfs(pairs, 12)
    got = {r.vertex: r.distance for r in graphs.hop_distances_from_source(spark, sf001).collect()}
    assert got == want
    row = graphs.follower_hop_distance(spark, sf001).first()
    assert (row.source, row.target, row.distance) == (12, 34, want.get(34))


def test_cycles_unreachable_and_trivial_targets(spark):
    # A 3-cycle plus an isolated edge; rows are (user_id, follower_id): follower -> user.
    edges = spark.createDataFrame([(2, 1), (3, 2), (1, 3), (1, 3), (5, 5), (9, 8)], "user_id long, follower_id long")
    g = graph.simple_edges(edges, "follower_id", "user_id")
    assert graph.hop_distance(spark, g, 1, 3) == 2
    assert graph.hop_distance(spark, g, 1, 2) == 1
    assert graph.hop_distance(spark, g, 1, 9) is None
    assert graph.hop_distance(spark, g, 7, 7) == 0
    got = {r.vertex: r.distance for r in graph.bfs_distances(spark, g, 1).collect()}
    assert got == {1: 0, 2: 1, 3: 2}
    with pytest.raises(RuntimeError):
        graph.bfs_distances(spark, g, 1, max_hops=1).collect()


def test_reverse_twice_is_identity(spark, sf001):
    e = graphs.follow_edges(spark, sf001)
    twice = graph.swap_endpoints(graph.swap_endpoints(e, "user_id", "follower_id"), "user_id", "follower_id")
    assert sorted(e.collect()) == sorted(twice.collect())


def test_bidirectional_distance_equals_plain_search(spark):
    import random

    rnd = random.Random(5)
    pairs = [(rnd.randrange(40), rnd.randrange(40)) for _ in range(70)]
    edges = spark.createDataFrame(pairs, "user_id long, follower_id long")
    g = graph.simple_edges(edges, "follower_id", "user_id")
    for s, t in [(0, 1), (3, 17), (5, 5), (11, 39), (22, 8), (37, 2)]:
        want = python_bfs(pairs, s).get(t)
        assert graph.hop_distance(spark, g, s, t) == want, (s, t)


def test_long_chain_and_hub(spark):
    """A chain of 40 hops that starts at a vertex with a third of all edges."""
    chain = spark.range(40).select("id", (F.col("id") + 1).alias("next"))
    hub = spark.range(1000, 1020).select(F.lit(0).cast("bigint"), "id")
    g = chain.union(hub).toDF("src", "dst")
    got = {r.vertex: r.distance for r in graph.bfs_distances(spark, g, 0).collect()}
    assert got == {**{i: i for i in range(41)}, **{i: 1 for i in range(1000, 1020)}}
    assert graph.hop_distance(spark, g, 0, 40) == 40


def test_edges_of_a_hub_are_not_shuffled_by_vertex(spark):
    """Edges are stored by both endpoints, so a hub's edges lie in several files."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stored = graph.stored_edges(spark, spark.range(1, 1000).select(F.lit(0).cast("bigint").alias("src"), F.col("id").alias("dst")))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert stored.select(F.input_file_name()).distinct().count() > 1


def test_follow_suggestions(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(graphs.follow_suggestions(spark, folder), duck(folder), graphs.FOLLOW_SUGGESTIONS_SQL)


def test_suggestions_leave_out_neighbours_and_oneself(spark):
    edges = [(1, 2), (1, 3), (2, 4), (3, 4), (2, 5), (3, 1), (2, 3)]
    got = sorted(map(tuple, graphs.suggest(spark.createDataFrame(edges, "src bigint, dst bigint"), 1).collect()))
    assert got == [(1, 1, 4, 2), (2, 1, 1, 1), (3, 1, 2, 1)]


def test_accounts_that_many_follow_cost_each_follower_few_paths(spark):
    """200 accounts follow one that follows 500: a few of its 100,000 paths are enough, also where others share ends."""
    hub = [(0, 1000 + i) for i in range(500)]
    fans = [(i, 0) for i in range(1, 201)]
    more = [(i, 1000 + i % 7) for i in range(1, 201, 2)] + [(i, i + 1) for i in range(1, 200, 3)] + [(5, 1400), (6, 5), (9, 5)]
    more += [(i, 1490 + i % 9) for i in range(2, 201, 5)] + [(2001, 2002), (2002, 0), (2002, 2001), (1003, 7)]
    edges = graph.simple_edges(spark.createDataFrame(hub + fans + more, "a bigint, b bigint"), "a", "b")
    assert graphs.leading_paths(edges, 3).count() < 10_000
    pairs = {tuple(r) for r in edges.collect()}
    follows = {}
    for a, b in pairs:
        follows.setdefault(a, set()).add(b)
    want = set()
    for a, mine in follows.items():
        common = {}
        for end in (end for b in mine for end in follows.get(b, ()) if end != a and end not in mine):
            common[end] = common.get(end, 0) + 1
        best = sorted(common.items(), key=lambda c: (-c[1], c[0]))[:3]
        want |= {(a, rank, end, n) for rank, (end, n) in enumerate(best, 1)}
    got = list(map(tuple, graphs.suggest(edges, 3).collect()))
    assert len(got) == len(want) and set(got) == want
