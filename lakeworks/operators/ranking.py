"""Ordering, limits and per-group top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as a partial top-k per task)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_name: str | None = None) -> DataFrame:
    """At most ``k`` rows per group in ``order``; ties are not extended.

    ``row_number() <= k`` lets Spark keep only the k best rows of each group in
    every task before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k)
    if rank_name:
        return ranked.withColumnRenamed("_rank", rank_name)
    return ranked.drop("_rank")
