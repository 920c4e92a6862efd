"""Directed, unweighted graphs given as edge tables, searched with DataFrame joins.

Breadth-first search keeps the driver loop to one Spark job per hop: the new
frontier is joined from the previous one, vertices already reached are removed
with an anti-join, and the frontier is checkpointed to the shared folder, so a
hop survives the loss of an executor.  The distinct edges are stored once, spread
by both endpoints, so the edges of a vertex with very many neighbours lie in many
files; a frontier of a checked size is broadcast to them, and a larger one takes
an ordinary join that adaptive execution splits where it is skewed.  Levels are
merged as the search goes on, so the plan of a hop stays short on long paths.
The loop ends when the frontier is empty (or the searches meet), so cycles and
unreachable targets terminate.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.sizing import BROADCAST_ROWS
from lakeworks.session import job_dir, shared_root

MERGED = 8  # tables of reached vertices that are merged into one


def swap_endpoints(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Every edge with its two endpoints swapped (no symmetrising); applying it twice is the identity."""
    return edges.select(F.col(b).alias(a), F.col(a).alias(b))


def simple_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Distinct directed edges ``src -> dst`` without self-loops, as (src, dst)."""
    return (edges.select(F.col(src).cast("long").alias("src"), F.col(dst).cast("long").alias("dst"))
            .filter(F.col("src") != F.col("dst")).distinct())


def degree_counts(edges: DataFrame) -> DataFrame:
    """Per vertex: distinct in-neighbours (``in_n``) and out-neighbours (``out_n``).

    Each distinct edge is emitted once for each endpoint and summed per vertex:
    one shuffle, with partial sums absorbing a vertex of very high degree.
    """
    roles = F.array(F.struct(F.col("dst").alias("v"), F.lit(1).alias("i"), F.lit(0).alias("o")),
                    F.struct(F.col("src").alias("v"), F.lit(0).alias("i"), F.lit(1).alias("o")))
    return (edges.select(F.explode(roles).alias("r"))
            .groupBy(F.col("r.v").alias("vertex"))
            .agg(F.sum("r.i").cast("long").alias("in_n"), F.sum("r.o").cast("long").alias("out_n")))


def two_hop(edges: DataFrame, sources: Sequence[int]) -> DataFrame:
    """(source, endpoint, walks): endpoints two edges from a source, not stepping back to it;
    ``walks`` is the number of distinct middle vertices.

    ``edges`` are (src, dst) pairs; repeated edges count once and self-loops
    are ignored.  Only the small intermediate results are de-duplicated, so the
    edge table itself is probed by the join (broadcast of the first hop when it
    is small) and never shuffled whole.
    """
    loops_dropped = edges.filter(F.col("src") != F.col("dst"))
    first = (loops_dropped.filter(F.col("src").isin(list(sources)))
             .select(F.col("src").alias("source"), F.col("dst").alias("middle")).distinct())
    second = first.join(loops_dropped.withColumnRenamed("src", "middle"), "middle").select(
        "source", "middle", F.col("dst").alias("endpoint"))
    walks = second.filter(F.col("endpoint") != F.col("source")).distinct()
    return walks.groupBy("source", "endpoint").agg(F.count(F.lit(1)).alias("walks"))


def stored_edges(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """The (src, dst) edges written once to the shared folder, spread by both endpoints."""
    path = job_dir(spark, "bfs_edges")
    edges.select("src", "dst").repartition("src", "dst").write.parquet(path)
    return spark.read.schema("src bigint, dst bigint").parquet(path)


class _Search:
    """Vertices reached from one vertex over ``edges``, each with its distance."""

    def __init__(self, edges: DataFrame, start: int, source: str = "src", target: str = "dst"):
        self.edges = edges.select(F.col(source).alias("_from"), F.col(target).alias("vertex"))
        self.frontier = edges.sparkSession.createDataFrame([(int(start), 0)], "vertex bigint, distance int")
        self.size, self.hops = 1, 0
        self._tables = [(0, self.frontier)]  # (how often merged, vertices with distances)

    def reached(self) -> DataFrame:
        """(vertex, distance) of everything reached so far."""
        return reduce(DataFrame.unionByName, [table for _, table in self._tables])

    def _keep(self, level: DataFrame) -> None:
        """Add a level; whenever MERGED tables of one rank have gathered they become one of the next."""
        self._tables.append((0, level))
        while len(self._tables) >= MERGED and self._tables[-MERGED][0] == self._tables[-1][0]:
            rank, last = self._tables[-1][0], self._tables[-MERGED:]
            whole = reduce(DataFrame.unionByName, [table for _, table in last])
            self._tables[-MERGED:] = [(rank + 1, whole.repartition("vertex").checkpoint(eager=True))]

    def expand(self, other: _Search | None = None) -> int | None:
        """One hop further; the least distance at which ``other`` has seen one of the new vertices.

        Size and meeting point are observed while the level is checkpointed, so a hop is one job.
        """
        self.hops += 1
        step = self.frontier.select(F.col("vertex").alias("_from"))
        step = F.broadcast(step) if self.size <= BROADCAST_ROWS else step
        new = (self.edges.join(step, "_from").select("vertex").distinct()
               .join(self.reached().select("vertex"), "vertex", "left_anti"))
        met = F.lit(None).cast("int")
        if other:
            new = new.join(other.reached().withColumnRenamed("distance", "_met"), "vertex", "left")
            met = F.col("_met")
        stats = Observation(f"bfs_hop_{uuid.uuid4().hex[:12]}")
        self.frontier = (new.observe(stats, F.count(F.lit(1)).alias("n"), F.min(met).alias("met"))
                         .select("vertex", F.lit(self.hops).alias("distance")).checkpoint(eager=True))
        self.size = int(stats.get["n"] or 0)
        if self.size:
            self._keep(self.frontier)
        return stats.get["met"]


def _check_hops(hops: int, max_hops: int | None) -> None:
    if max_hops is not None and hops >= max_hops:
        raise RuntimeError(f"search stopped after {max_hops} hops with a non-empty frontier")


def bfs_distances(spark: SparkSession, edges: DataFrame, source: int,
                  max_hops: int | None = None) -> DataFrame:
    """(vertex, distance) for every vertex reachable from ``source``, source included at 0.

    ``max_hops`` only bounds the work; when it is hit before the frontier empties a
    ``RuntimeError`` is raised rather than leaving vertices out.
    """
    shared_root(spark)
    search = _Search(stored_edges(spark, edges), source)
    while search.size:
        _check_hops(search.hops, max_hops)
        search.expand()
    return search.reached()


def hop_distance(spark: SparkSession, edges: DataFrame, source: int, target: int,
                 max_hops: int | None = None) -> int | None:
    """Least number of edges from ``source`` to ``target``; None when there is no path.

    Bidirectional breadth-first search: levels grow forward from the source and
    backward from the target over the same edge table, always on the side whose
    last level is smaller, so each side only explores about half the depth.  The
    first meeting gives the distance (the smallest sum of the two levels).  A side
    whose frontier empties without a meeting proves there is no path.  ``max_hops``
    bounds the hops of both sides together.
    """
    if source == target:
        return 0
    shared_root(spark)
    stored = stored_edges(spark, edges)
    sides = [_Search(stored, source), _Search(stored, target, "dst", "src")]
    while True:
        _check_hops(sides[0].hops + sides[1].hops, max_hops)
        side, other = sorted(sides, key=lambda s: s.size)
        met = side.expand(other)
        if met is not None:
            return side.hops + int(met)
        if not side.size:
            return None
