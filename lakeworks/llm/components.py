"""Connected components of large graphs, by alternating star contractions.

Every round hangs each vertex's neighbours on the smallest vertex near it, first those
with larger ids, then those with smaller ids, until every component is one star.  Sums
and joins carry the work, so a vertex with very many neighbours is spread over tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.storage import stored


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every vertex that an edge touches.

    Ids are 64-bit integers.  Edges may repeat, run either way or be loops; an empty table
    gives an empty one.
    """
    pairs = stored(edges.select(F.greatest(a, b).alias("v"), F.least(a, b).alias("u")).filter("u < v").distinct())
    last = None
    while True:
        both = pairs.union(pairs.select("u", "v"))  # columns by place: (v, u) and (u, v)
        low = both.groupBy("v").agg(F.min("u").alias("m")).select(
            F.col("v").alias("x"), F.least("v", "m").alias("m"))
        large = (both.select(F.col("v").alias("x"), F.col("u").alias("y")).join(low, "x").filter("y > x")
                 .select(F.col("y").alias("v"), F.col("m").alias("u")).distinct())
        least = large.groupBy("v").agg(F.min("u").alias("m"))
        small = (large.join(least, "v").filter("u != m").select(F.col("u").alias("v"), F.col("m").alias("u"))
                 .union(least.select("v", "m")).distinct())
        pairs = stored(small)
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if now == last:
            break
        last = now
    stars = pairs.select(F.col("v").alias("id"), F.col("u").alias("component"))
    return stars.union(pairs.select("u", "u").distinct())


def smallest_members(classes: DataFrame, edges: DataFrame) -> DataFrame:
    """``key`` and ``component_id``: the smallest ``first`` of all classes that ``edges`` connect.

    ``classes`` has one row per 64-bit ``key`` with the smallest id ``first`` of its members.
    """
    linked = connected_components(edges).select(F.col("id").alias("key"), "component")
    placed = classes.select("key", "first").join(linked, "key", "left")
    least = placed.filter("component is not null").groupBy("component").agg(F.min("first").alias("least"))
    return placed.join(least, "component", "left").select(
        "key", F.when(F.col("component").isNull(), F.col("first")).otherwise(F.col("least")).alias("component_id"))


def forest(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The links (a[i], b[i]) among ``size`` vertices as one link per vertex to the root of its component."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    hung = np.flatnonzero(root != np.arange(size))
    return hung, root[hung]
