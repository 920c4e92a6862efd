"""PageRank with a proven error bound.

A vertex's rank is the sum of terms: term 0 is the share that every vertex gets, and each
further term is what the one before it passes on along the edges.  Once every vertex's
next term lies between ``low`` and ``high`` times its last one, so do all later terms, and
geometric series bound what is still to come.  The loop ends when these bounds are close
enough for every vertex; their middle is added for the terms not computed.  In graphs
where the terms never settle, it goes on until all terms left are too small to matter.

The edges are stored once in buckets by the vertex they start from, so a term moves only what
vertices give and get, not the edges.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lakeworks.operators.sizing import BROADCAST_ROWS
from lakeworks.session import job_dir


@contextmanager
def bucketed_edges(edges: DataFrame) -> Iterator[DataFrame]:
    """The (src, dst) edges stored in the shared folder in buckets by ``src``; joins on it leave them in place.

    Spark knows the buckets of tables in its catalog only, so they are one there until the end of the block.
    """
    spark, name = edges.sparkSession, f"edges_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (edges.select("src", "dst").repartition(buckets, "src").write.format("parquet").bucketBy(buckets, "src")
     .option("path", job_dir(spark, "edges")).saveAsTable(name))
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def _stored(df: DataFrame) -> DataFrame:
    path = job_dir(df.sparkSession, "ranks")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def page_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 0.002) -> DataFrame:
    """(vertex, rank) with every rank within ``tolerance`` of the exact one, as a share of it.

    ``edges`` are (src, dst) pairs, and a vertex passes its rank on to those it points at.
    Repeated edges count once.  An edge from a vertex to itself only makes it a vertex.  The
    rank of vertices that point at nobody is shared out among all.
    """
    with bucketed_edges(edges.distinct()) as links:
        return _ranks(links, damping, tolerance)


def _ranks(links: DataFrame, damping: float, tolerance: float) -> DataFrame:
    ends = links.select(F.explode(F.array(F.struct(F.col("src").alias("vertex"), (F.col("src") != F.col("dst")).cast("long").alias("out")),
                                          F.struct(F.col("dst").alias("vertex"), F.lit(0).cast("long").alias("out")))).alias("e"))
    vertices = _stored(ends.groupBy("e.vertex").agg(F.sum("e.out").alias("out")))
    count, idle = vertices.agg(F.count("*"), F.count_if(F.col("out") == 0)).first()
    if not count:
        return vertices.select("vertex", F.lit(0.0).alias("rank"))
    links = links.filter("src != dst")
    first = (1 - damping) / count
    ranks = vertices.select("vertex", "out", F.lit(first).alias("rank"), F.lit(first).alias("term"))
    unspent, left = first * idle, damping
    while True:
        share = ranks.filter("out > 0").select(F.col("vertex").alias("src"), (F.col("term") / F.col("out")).alias("given"))
        share = F.broadcast(share) if count <= BROADCAST_ROWS else share
        given = links.join(share, "src").select(F.col("dst").alias("vertex"), "given")
        # Sums of what is given and the vertices themselves meet in one shuffle.
        none = [F.lit(None).cast(t).alias(c) for c, t in (("out", "long"), ("rank", "double"), ("term", "double"))]
        met = (given.select("vertex", "given", *none)
               .unionByName(ranks.select("vertex", F.lit(0.0).alias("given"), "out", "rank", "term"))
               .groupBy("vertex").agg(F.sum("given").alias("given"), F.max("out").alias("out"),
                                      F.max("rank").alias("rank"), F.max("term").alias("last")))
        term = F.lit(damping) * (F.col("given") + F.lit(unspent / count))
        ratio = F.when(F.col("last") > 0, F.col("term") / F.col("last")).when(F.col("term") > 0, float("inf"))
        seen = Observation(f"ranks_{uuid.uuid4().hex[:12]}")
        ranks = _stored(
            met.withColumn("term", term).withColumn("rank", F.col("rank") + F.col("term"))
            .observe(seen, F.min(ratio).alias("low"), F.max(ratio).alias("high"), F.min("rank").alias("least"),
                     F.min(F.when(F.col("term") > 0, F.col("rank") / F.col("term"))).alias("settled"),
                     F.sum(F.when(F.col("out") == 0, F.col("term")).otherwise(0.0)).alias("unspent"))
            .select("vertex", "out", "rank", "term"))
        found, left = seen.get, left * damping
        unspent = found["unspent"]
        if found["settled"] is None or left <= tolerance * found["least"]:
            return ranks.select("vertex", "rank")
        if found["high"] < 1:
            least, most = (r / (1 - r) for r in (found["low"], found["high"]))
            if (most - least) / 2 <= tolerance * (found["settled"] + least):
                return ranks.select("vertex", (F.col("rank") + F.col("term") * (least + most) / 2).alias("rank"))
