"""Pack ids into random batches of 1..max_size, repeatably and without a global sort.

A batch closes after k ids with probability k / max_size, so batch sizes follow
P(k) = k/m * prod_{j<k} (1 - j/m).  Ids are spread over hash buckets sized from
the input count, numbered within a bucket by a seeded hash, and matched to
batch positions drawn per bucket from the same seed: the batches depend only on
the seed and the set of ids, not on input order or partitioning, and every id
lands in exactly one batch (the last batch of a bucket may be cut short).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.functions.hashing import unit_hash

BUCKET_ROWS = 1_000_000  # ids numbered together in one window partition


def size_probabilities(max_size: int) -> list[float]:
    """P(batch size = k), k = 1..max_size, when a batch closes after k ids with probability k/max_size."""
    probs, still_open = [], 1.0
    for k in range(1, max_size + 1):
        p_close = k / max_size
        probs.append(still_open * p_close)
        still_open *= 1 - p_close
    return probs


def _size_from_uniform(u, max_size: int):
    expr = F.lit(max_size)
    cumulative = 0.0
    bounds = []
    for k, p in enumerate(size_probabilities(max_size)[:-1], start=1):
        cumulative += p
        bounds.append((k, cumulative))
    for k, edge in reversed(bounds):
        expr = F.when(u < F.lit(edge), F.lit(k)).otherwise(expr)
    return expr


def random_batches(ids: DataFrame, id_col: str, seed: int = 42, max_size: int = 5,
                   bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """One row per batch: ``batch`` = its ids joined by ',' (no spaces)."""
    n = ids.count()
    buckets = max(1, math.ceil(n / bucket_rows))
    keyed = ids.select(F.col(id_col).cast("string").alias("id")).filter(F.col("id").isNotNull())
    keyed = keyed.withColumn("_b", F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(buckets)).cast("int"))
    order = Window.partitionBy("_b").orderBy(F.xxhash64(F.lit(seed + 1), F.col("id")), F.col("id"))
    numbered = keyed.withColumn("_p", F.row_number().over(order))

    sizes = (numbered.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
             .select("_b", "_n", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("_j"))
             .withColumn("_s", _size_from_uniform(unit_hash(seed, F.col("_b"), F.col("_j")), max_size)))
    running = Window.partitionBy("_b").orderBy("_j").rowsBetween(Window.unboundedPreceding, 0)
    spans = (sizes.withColumn("_end", F.sum("_s").over(running))
             .withColumn("_start", F.col("_end") - F.col("_s") + 1)
             .filter(F.col("_start") <= F.col("_n")))
    slots = spans.select("_b", "_j", F.explode(F.sequence(
        F.col("_start").cast("int"), F.least(F.col("_end"), F.col("_n")).cast("int"))).alias("_p"))
    placed = numbered.join(slots, ["_b", "_p"])
    return (placed.groupBy("_b", "_j")
            .agg(F.array_sort(F.collect_list(F.struct("_p", "id"))).alias("_ids"))
            .select(F.array_join(F.transform("_ids", lambda x: x["id"]), ",").alias("batch")))
