"""Repeatable Bernoulli sampling.

``DataFrame.sample`` draws from a per-partition generator, so its output changes
when the input is partitioned differently.  Here copy j of a row value is kept
when a hash of (seed, row values, j) falls below the fraction, so the result
depends only on the multiset of input rows and every copy is kept
independently.

Only repeated values need their copies numbered.  A first pass counts 128-bit
row hashes (a shuffle of 16-byte keys with map-side partial counts) and keeps
the hashes seen twice or more; that set is broadcast when a size check allows.
In the second pass a row of a value seen once is decided locally as copy 1 and
dropped before any shuffle unless kept; only kept single rows and the rows of
repeated values are grouped by content and have their copies enumerated, with
very frequent values split into chunks spread over tasks so one hot value
never lands in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.hashing import unit_hash
from lakeworks.operators.sizing import small_side

CHUNK = 4096  # copies of one row value enumerated together in one task


def _row_hashes(cols: Sequence[str], seed: int):
    return [F.xxhash64(F.lit(2 * seed + 1).cast("long"), *cols).alias("_h1"),
            F.xxhash64(F.lit(2 * seed + 2).cast("long"), *cols).alias("_h2")]


def _sample_repeated(rows: DataFrame, cols: Sequence[str], fraction: float, seed: int) -> DataFrame:
    """Number the copies of each value 1..m after grouping, keep copy j when its hash is below fraction."""
    counted = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    chunks = counted.select(*cols, "_m", F.explode(
        F.sequence(F.lit(0), F.floor((F.col("_m") - 1) / CHUNK).cast("long"))).alias("_chunk"))
    hot = chunks.filter(F.col("_m") > CHUNK).repartition(F.xxhash64(*cols, F.col("_chunk")))
    cold = chunks.filter(F.col("_m") <= CHUNK)
    copies = hot.unionByName(cold).select(*cols, F.explode(F.sequence(
        F.col("_chunk") * CHUNK + 1,
        F.least(F.col("_m"), (F.col("_chunk") + 1) * CHUNK))).alias("_copy"))
    return copies.filter(unit_hash(seed, *cols, "_copy") < F.lit(fraction)).select(*cols)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int = 42,
                     cols: Sequence[str] | None = None) -> DataFrame:
    """Keep every input row independently with probability ``fraction``."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    cols = list(cols or df.columns)
    rows = df.select(*cols)
    repeated = (rows.select(*_row_hashes(cols, seed)).groupBy("_h1", "_h2").count()
                .filter(F.col("count") >= 2).select("_h1", "_h2", F.lit(True).alias("_rep")))
    tagged = rows.select(*cols, *_row_hashes(cols, seed)).join(small_side(repeated), ["_h1", "_h2"], "left")
    # A value seen once is copy 1: it goes on only if copy 1 is kept.  Repeated
    # values go on whole, so their copies can be counted and numbered.
    first_kept = unit_hash(seed, *cols, F.lit(1).cast("long")) < F.lit(fraction)
    candidates = tagged.filter(F.col("_rep").isNotNull() | first_kept).select(*cols)
    return _sample_repeated(candidates, cols, fraction, seed)
