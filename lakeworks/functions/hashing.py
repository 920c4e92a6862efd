"""Deterministic pseudo-random numbers computed from row values.

A value drawn from a hash of the row (and a seed) is the same on every task
attempt and under any input partitioning, which ``rand()`` is not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = 9007199254740992  # 2**53: the doubles in [0, 1) with 53-bit spacing


def _as_col(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def unit_hash(seed: int, *cols) -> Column:
    """A uniform double in [0, 1) derived from ``seed`` and the given columns."""
    h = F.xxhash64(F.lit(seed).cast("long"), *[_as_col(c) for c in cols])
    return F.pmod(h, F.lit(_TWO_53)).cast("double") / F.lit(float(_TWO_53))


def bucket_hash(buckets: int, *cols, seed: int = 0) -> Column:
    """An int bucket in ``0 .. buckets - 1`` from a hash of the given columns."""
    h = F.xxhash64(F.lit(seed).cast("long"), *[_as_col(c) for c in cols])
    return F.pmod(h, F.lit(buckets)).cast("int")
