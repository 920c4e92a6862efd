"""Follower-graph jobs over ``follow_edges``.

A row (user_id u, follower_id f) is a directed edge from f to u: paths are
followed from a follower to the account it follows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators import graph
from lakeworks.operators.influence import page_rank
from lakeworks.operators.ranking import top_k_per_group
from lakeworks.operators.sizing import small_side
from lakeworks.sources.tables import read_table

BLOCK = 64  # ends of a vertex that are joined as one row

def follow_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "follow_edges").select("user_id", "follower_id")


def follow_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct edges follower -> followed, self-loops dropped, as (src, dst)."""
    return graph.simple_edges(follow_edges(spark, tables_dir), "follower_id", "user_id")


def reverse_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.swap_endpoints(follow_edges(spark, tables_dir), "user_id", "follower_id")


def follower_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: distinct followers and distinct accounts followed."""
    counts = graph.degree_counts(follow_graph(spark, tables_dir))
    return counts.select("vertex", F.col("in_n").alias("followers"), F.col("out_n").alias("following"))


def two_hop_walks(spark: SparkSession, tables_dir: str, sources: Sequence[int] = (12, 34)) -> DataFrame:
    """Accounts two follow hops from each source (not back to it), with the number of middle accounts."""
    edges = follow_edges(spark, tables_dir).select(
        F.col("follower_id").alias("src"), F.col("user_id").alias("dst"))
    return graph.two_hop(edges, sources)


def hop_distances_from_source(spark: SparkSession, tables_dir: str, source: int = 12) -> DataFrame:
    """Breadth-first hop distance from ``source`` to every account it reaches."""
    return graph.bfs_distances(spark, follow_graph(spark, tables_dir), source)


def follower_hop_distance(spark: SparkSession, tables_dir: str, source: int = 12,
                          target: int = 34) -> DataFrame:
    """One row: the least number of follow hops from ``source`` to ``target`` (NULL if none)."""
    distance = graph.hop_distance(spark, follow_graph(spark, tables_dir), source, target)
    return spark.createDataFrame([(source, target, distance)],
                                 "source bigint, target bigint, distance int")


def follower_pagerank(spark: SparkSession, tables_dir: str, damping: float = 0.85) -> DataFrame:
    """Every account's share of influence: high for accounts that influential ones follow."""
    edges = follow_edges(spark, tables_dir).select(F.col("follower_id").alias("src"), F.col("user_id").alias("dst"))
    return page_rank(edges, damping)


def follow_suggestions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every account, the ``k`` others that most of the accounts it follows follow already."""
    return suggest(follow_graph(spark, tables_dir), k).select(
        F.col("src").alias("account_id"), "rank", F.col("dst").alias("suggested_id"), "common")


def suggest(edges: DataFrame, k: int) -> DataFrame:
    """(src, rank, dst, common): vertices two edges away that are no neighbours yet, most paths first.

    ``edges`` are distinct (src, dst) pairs without self-loops.  Paths are counted before the
    neighbours are taken out, so what is joined with the edges is one row per pair.
    """
    stored = graph.stored_edges(edges.sparkSession, edges)
    paths = leading_paths(stored, k).groupBy("src", "dst").agg(F.count("*").alias("common"))
    return top_k_per_group(paths.join(stored, ["src", "dst"], "left_anti"), ["src"],
                           [F.col("common").desc(), F.col("dst").asc()], k, "rank").select("src", "rank", "dst", "common")


def leading_paths(edges: DataFrame, k: int) -> DataFrame:
    """(src, dst) of every path of two edges that can matter to the ``k`` best new ends of its ``src``.

    The widest neighbour of a vertex, the one with most edges of its own, adds one path to an end.
    So ends that it alone leads to have one path each, and only those with the smallest ids can be
    among the best: ``k``, and as many more as may be no new ends or be reached in another way.
    Where it has more edges than that, its other paths are left out, unless another neighbour leads
    to the same end.  An account that very many follow thus costs each follower a few paths, not all.
    """
    onward = edges.select(F.col("src").alias("middle"), F.col("dst").alias("end"))
    widths = onward.groupBy("middle").agg(F.count("*").alias("width"))
    width = F.coalesce("width", F.lit(0))
    wide = (edges.join(widths, edges["dst"] == widths["middle"], "left").groupBy("src")
            .agg(F.max(F.struct(width.alias("width"), F.col("dst").alias("middle"))).alias("widest"),
                 (F.count("*") + F.sum(width) + k + 1).alias("others"))
            .select("src", "widest.*", (F.col("others") - F.col("widest.width")).alias("wanted"))
            .filter("width > wanted").drop("width").checkpoint(eager=True))

    rest = edges.join(wide.select("src", F.col("middle").alias("dst")), ["src", "dst"], "left_anti")
    paths = rest.join(onward, rest["dst"] == onward["middle"]).select("src", F.col("end").alias("dst"))
    met = (rest.join(wide.select("src", F.col("middle").alias("widest")), "src")
           .join(onward, F.col("dst") == F.col("middle")).select("src", F.col("widest").alias("middle"), "end").distinct()
           .join(onward, ["middle", "end"], "left_semi").select("src", F.col("end").alias("dst")))

    most = wide.agg(F.max("wanted")).first()[0] or 0
    firsts = top_k_per_group(onward.join(wide.select("middle").distinct(), "middle", "left_semi"),
                             ["middle"], [F.col("end").asc()], most, "place")
    blocks = firsts.groupBy("middle", F.expr(f"(place - 1) div {BLOCK}").alias("block")).agg(
        F.collect_list(F.struct("place", F.col("end").alias("dst"))).alias("ends"))
    first = (wide.withColumn("block", F.explode(F.expr(f"sequence(0L, (wanted - 1) div {BLOCK})")))
             .join(small_side(blocks), ["middle", "block"]).select("src", "wanted", F.inline("ends"))
             .filter("place <= wanted").select("src", "dst"))
    return paths.union(met.union(first).distinct()).filter("src <> dst")


# Reference SQL (DuckDB).
_EDGES = "e AS (SELECT DISTINCT follower_id AS src, user_id AS dst FROM follow_edges WHERE follower_id <> user_id)"
REVERSE_EDGES_SQL = "SELECT follower_id AS user_id, user_id AS follower_id FROM follow_edges"
FOLLOWER_COUNTS_SQL = "WITH " + _EDGES + """,
roles AS (SELECT dst AS vertex, 1 AS i, 0 AS o FROM e UNION ALL SELECT src, 0, 1 FROM e)
SELECT vertex, CAST(sum(i) AS BIGINT) AS followers, CAST(sum(o) AS BIGINT) AS following FROM roles GROUP BY vertex
"""
TWO_HOP_WALKS_SQL = "WITH " + _EDGES + """
SELECT a.src AS source, b.dst AS endpoint, count(DISTINCT a.dst) AS walks
FROM e a JOIN e b ON a.dst = b.src WHERE a.src IN (12, 34) AND b.dst <> a.src GROUP BY a.src, b.dst
"""
FOLLOW_SUGGESTIONS_SQL = "WITH " + _EDGES + """,
paths AS (SELECT a.src, b.dst, count(*) AS common FROM e a JOIN e b ON a.dst = b.src WHERE a.src <> b.dst GROUP BY a.src, b.dst),
fresh AS (SELECT * FROM paths ANTI JOIN e USING (src, dst))
SELECT src AS account_id, CAST(row_number() OVER (PARTITION BY src ORDER BY common DESC, dst) AS INTEGER) AS rank,
       dst AS suggested_id, common FROM fresh QUALIFY rank <= 10
"""
