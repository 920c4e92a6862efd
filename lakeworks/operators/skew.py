"""Skew diagnosis and repair: partition profiles, salted counts and salted lists.

A salt is taken from a hash of the row's values, so it is the same on a task
retry and under any input partitioning (a random salt is not).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.hashing import bucket_hash


def row_salt(df: DataFrame, salts: int = 10, name: str = "salt") -> DataFrame:
    """Add an int salt in ``0 .. salts - 1`` that depends only on the row's values."""
    return df.withColumn(name, bucket_hash(salts, *df.columns))


def salted_count(df: DataFrame, key: Sequence[str], salts: int = 10) -> DataFrame:
    """Row counts per (key, salt): a dominant key is split over ``salts`` groups."""
    return row_salt(df, salts).groupBy(*key, "salt").agg(F.count(F.lit(1)).alias("n"))


def salted_collect(df: DataFrame, key: Sequence[str], value: str, salts: int = 10,
                   name: str = "values") -> DataFrame:
    """Sorted list of non-NULL ``value`` per key, built in two stages.

    The first stage groups by (key, salt) so the shuffle of a dominant key is
    spread over ``salts`` tasks; the second concatenates at most ``salts`` partial
    lists per key.  The final list of a key is still one value in one task.
    """
    partial = (row_salt(df, salts).groupBy(*key, "salt")
               .agg(F.collect_list(value).alias("_part")))
    return partial.groupBy(*key).agg(
        F.sort_array(F.flatten(F.collect_list("_part"))).alias(name))


def partition_profile(spark: SparkSession, df: DataFrame, partitions: int,
                      by: Sequence[str] | None = None, label: str = "layout") -> DataFrame:
    """Rows per physical partition after ``repartition(partitions, *by)``.

    Empty partitions are listed with 0 so the spread is visible.
    """
    laid = df.repartition(partitions, *by) if by else df.repartition(partitions)
    counts = laid.groupBy(F.spark_partition_id().alias("partition")).agg(
        F.count(F.lit(1)).alias("n"))
    every = spark.range(partitions).select(F.col("id").cast("int").alias("partition"))
    return (every.join(counts, "partition", "left")
            .select(F.lit(label).alias("layout"), "partition",
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))

