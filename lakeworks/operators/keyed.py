"""Keyed tables on files: one row per key, written in key order, changed only by
returning a new DataFrame.

A key is a list of partition columns followed by clustering columns.  Writes
refuse rows with a NULL key column; an insert of an existing key overwrites it
(an upsert).  Parquet tables cannot be updated in place, so every change
(upsert, patch, delete, truncate) produces a new DataFrame that is written to a
table path with an overwrite.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.sizing import small_side
from lakeworks.session import made_here, replace_mode, shared_root
from lakeworks.sources import versions
from lakeworks.sources.tables import FOLDER, read_partition, read_partitioned, spread_key, with_folders

log = logging.getLogger(__name__)


def _key_null(key: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in key:
        cond = cond | F.col(c).isNull()
    return cond


def split_null_keys(df: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(rows whose key columns are all set, refused rows with a NULL key column)."""
    bad = _key_null(key)
    return df.filter(~bad), df.filter(bad)


def latest_per_key(df: DataFrame, key: Sequence[str], seq: str) -> DataFrame:
    """One row per key: the row with the largest ``seq`` (last write wins).

    Rows with a NULL key column are refused.  ``max(struct(seq, ...))`` is a
    plain aggregate, so exact repeats and a hot key collapse in the map-side
    partial aggregation before the shuffle.
    """
    valid, _ = split_null_keys(df, key)
    rest = [c for c in df.columns if c not in key and c != seq]
    best = F.max(F.struct(F.col(seq), *[F.col(c) for c in rest])).alias("_best")
    out = valid.groupBy(*key).agg(best)
    return out.select(*key, *[F.col(f"_best.{c}").alias(c) for c in rest], F.col(f"_best.{seq}").alias(seq)) \
        .select(*df.columns)


def upsert(table: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """``rows`` inserted into ``table``: a row with an existing key replaces it.

    Applying the same rows twice gives the same table.  Rows with a NULL key are
    refused.
    """
    rows, _ = split_null_keys(rows.select(*table.columns), key)
    kept = table.join(rows.select(*key), list(key), "left_anti")
    return kept.unionByName(rows)


def patch(table: DataFrame, updates: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Set ``columns`` of the keyed rows in ``updates``; keys absent from ``table`` become
    new rows whose other columns are NULL.

    A NULL in ``updates`` sets NULL, so this is a full outer join with a matched
    flag rather than a ``coalesce``.
    """
    updates, _ = split_null_keys(updates.select(*key, *columns), key)
    u = updates.select(*key, *[F.col(c).alias(f"_new_{c}") for c in columns],
                       F.lit(True).alias("_patched"))
    joined = table.join(u, list(key), "full_outer")
    out = []
    for c in table.columns:
        if c in key:
            out.append(F.col(c))
        elif c in columns:
            out.append(F.when(F.col("_patched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def key_range(prefix: dict, column: str | None = None, lo=None, hi=None,
              lo_inclusive: bool = False, hi_inclusive: bool = True) -> Column:
    """A condition selecting a key prefix and an optional range on the next clustering column."""
    cond = F.lit(True)
    for c, v in prefix.items():
        cond = cond & (F.col(c) == F.lit(v))
    if column is not None and lo is not None:
        cond = cond & ((F.col(column) >= F.lit(lo)) if lo_inclusive else (F.col(column) > F.lit(lo)))
    if column is not None and hi is not None:
        cond = cond & ((F.col(column) <= F.lit(hi)) if hi_inclusive else (F.col(column) < F.lit(hi)))
    return cond


def delete_where(table: DataFrame, conditions: Sequence[Column]) -> DataFrame:
    """Remove the rows matching any condition (a row, a slice or a whole partition).

    A condition that evaluates to NULL deletes nothing.
    """
    hit = F.lit(False)
    for c in conditions:
        hit = hit | F.coalesce(c, F.lit(False))
    return table.filter(~hit)


def delete_keys(table: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Remove the rows whose key (or key prefix) occurs in ``keys``; for many keys at once."""
    return table.join(keys.select(*key).distinct(), list(key), "left_anti")


INLINE_KEYS = 100  # longer key lists are matched with a semi join instead of a filter


def lookup(table: DataFrame, key: Sequence[str], values: Sequence[tuple]) -> DataFrame:
    """Rows whose ``key`` columns equal one of the value tuples (an ``IN`` lookup).

    Up to :data:`INLINE_KEYS` tuples become an OR of equalities that reaches the
    Parquet scan as a pushed filter; a longer list becomes a key table joined
    with a left semi join (broadcast after a size check).
    """
    if len(values) > INLINE_KEYS:
        schema = ", ".join(f"`{c}` {table.schema[c].dataType.simpleString()}" for c in key)
        keys = table.sparkSession.createDataFrame([tuple(v) for v in values], schema).distinct()
        return table.join(small_side(keys), list(key), "left_semi")
    cond = F.lit(False)
    for v in values:
        term = F.lit(True)
        for c, x in zip(key, v):
            term = term & (F.col(c) == F.lit(x))
        cond = cond | term
    return table.filter(cond)


def key_audit(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key tuples with a NULL column or seen in two or more rows.

    ``n_rows`` counts rows, ``n_distinct`` distinct rows; ``problem`` is
    ``null_key``, ``repeated_row`` (all rows equal) or ``conflicting_rows``.
    NULLs compare equal for grouping.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    per_key = per_row.groupBy(*key).agg(F.sum("_c").cast("long").alias("n_rows"),
                                        F.count(F.lit(1)).alias("n_distinct"))
    null_key = _key_null(key)
    problem = (F.when(null_key, F.lit("null_key"))
               .when(F.col("n_distinct") == 1, F.lit("repeated_row"))
               .otherwise(F.lit("conflicting_rows")))
    return (per_key.filter(null_key | (F.col("n_rows") >= 2))
            .select(*key, "n_rows", "n_distinct", problem.alias("problem")))


def quarantine(df: DataFrame, key: Sequence[str], materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split distinct rows into (clean, set aside with ``reason``).

    A row is set aside when a key column is NULL (``null_key``) or its key tuple
    occurs in more than one distinct row (``conflicting_key``).  With
    ``materialize`` the tagged rows are checkpointed once, so writing both
    parts reads the input once.
    """
    rows = df.distinct()
    # Counted before they are joined, so that the rows of one key need not meet in one task.
    repeated = (rows.filter(~_key_null(key)).groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
                .filter("_n > 1"))
    tagged = rows.join(repeated, list(key), "left").select(*df.columns, "_n").withColumn(
        "reason", F.when(_key_null(key), F.lit("null_key"))
        .when(F.col("_n") > 1, F.lit("conflicting_key")))
    if materialize:
        shared_root(df.sparkSession)
        tagged = tagged.checkpoint(eager=True)
    clean = tagged.filter(F.col("reason").isNull()).drop("_n", "reason")
    aside = tagged.filter(F.col("reason").isNotNull()).drop("_n")
    return clean, aside


def write_keyed(df: DataFrame, path: str, partition_key: Sequence[str],
                clustering: Sequence[Column] = (), folders: bool = False,
                refuse_null_keys: bool = True) -> dict:
    """Write a keyed table: grouped by ``partition_key``, sorted by ``clustering`` within it.

    Rows are range-partitioned over as many tasks as Spark gives a shuffle: each writes a
    contiguous key range, so files hold contiguous keys and Parquet min/max
    statistics let lookups skip the rest.  ``folders=True`` also gives one
    folder per partition-key value (lookups then read only that folder); a row
    hash after the key lets one dominant key value span several tasks and files.
    Folders take time however few rows they get, so they are shared out among at least as many
    tasks as there are cores.  Rewriting the same rows gives the same table.
    Returns ``{"rows": written, "refused": refused for a NULL key}``.
    """
    key_cols = [F.col(c) for c in partition_key]
    clustering_names = [c for c in df.columns if c not in partition_key]
    obs = Observation(f"keyed_write_{uuid.uuid4().hex[:8]}")
    if refuse_null_keys:
        bad = _key_null(partition_key)
        observed = df.observe(obs, F.count(F.lit(1)).alias("seen"),
                              F.sum(F.when(bad, 1).otherwise(0)).alias("refused"))
        rows = observed.filter(~bad)
    else:
        rows = df.observe(obs, F.count(F.lit(1)).alias("seen"), F.lit(0).alias("refused"))
    if folders:
        session = df.sparkSession
        tasks = max(session.sparkContext.defaultParallelism, int(session.conf.get("spark.sql.shuffle.partitions")))
        laid = (rows.repartitionByRange(tasks, *key_cols, spread_key(df.columns))
                .sortWithinPartitions(*key_cols, *clustering))
        with_folders(laid, partition_key).write.mode(replace_mode(path)).partitionBy(
            *[c + FOLDER for c in partition_key]).parquet(path)
    else:
        laid = (rows.repartitionByRange(*key_cols, *clustering)
                .sortWithinPartitions(*key_cols, *clustering))
        laid.write.mode(replace_mode(path)).parquet(path)
    metrics = obs.get
    report = {"rows": int(metrics["seen"]) - int(metrics["refused"] or 0),
              "refused": int(metrics["refused"] or 0)}
    log.info("keyed write to %s: %s (columns %s)", path, report, clustering_names)
    return report


def read_keyed(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a keyed table with its schema (partition folders keep their declared types)."""
    return read_partitioned(spark, path, schema)


def read_keyed_partition(spark: SparkSession, path: str, schema, values: dict) -> DataFrame:
    """Rows of one partition-folder value of a keyed table written with ``folders=True``."""
    return read_partition(spark, path, schema, values)


def truncate_table(spark: SparkSession, table: str) -> DataFrame:
    """Empty a stored table and keep its schema, so later writes append to the same layout.

    A table with versions can be emptied whichever run stored it; a plain table folder only
    by the process that wrote it, because emptying it deletes its files.
    """
    if versions.newest_version(spark, table):
        versions.empty_table(spark, table)
        return versions.read_live(spark, table, versions.stored_schema(spark, table))
    if not made_here(table):
        raise ValueError(f"refusing to empty {table}: it was not written by this run")
    schema = spark.read.parquet(table).schema
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(table)
    return spark.read.schema(schema).parquet(table)
