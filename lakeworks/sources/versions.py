"""Stored tables with versions, whose partitions any run can add to, replace, merge or empty.

Each write puts new files below ``data`` and then publishes a version: a small text file
that names the live folders, one line each.  Readers follow the newest version.  No data
file is ever changed or removed, so a write that fails midway leaves the table as it was,
files of partitions that a write does not touch stay as they are, and older versions can
still be read.

A partition is a value of one column.  NULL and the empty string are partitions of their own.
"""

from __future__ import annotations

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeworks.sources.tables import FOLDER

#: A live folder: its partition value, where it is, and what it holds.
ENTRY = "part string, folder string, files bigint, bytes bigint, rows bigint"
FILE_BYTES = 256 << 20  # merged files are about this large


def _files(spark: SparkSession, path: str):
    """Hadoop's path class and the file system that ``path`` lies in."""
    as_path = spark._jvm.org.apache.hadoop.fs.Path
    return as_path, as_path(path).getFileSystem(spark._jsc.hadoopConfiguration())


def _version_file(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/versions/{version:010d}.json"


def newest_version(spark: SparkSession, path: str) -> int:
    """The number of the newest version, 0 if there is no versioned table at ``path``."""
    as_path, fs = _files(spark, path)
    found = fs.globStatus(as_path(_version_file(path, 0).replace("0" * 10, "*")))
    return max((int(f.getPath().getName().removesuffix(".json")) for f in found or []), default=0)


def live_parts(spark: SparkSession, path: str, version: int | None = None) -> list[Row]:
    """The live folders of a version, by default the newest: one row per load and partition."""
    version = newest_version(spark, path) if version is None else version
    return spark.read.schema(ENTRY).json(_version_file(path, version)).collect() if version else []


def _publish(spark: SparkSession, path: str, entries: Iterable[Row], base: int) -> None:
    """Make ``entries`` the version after ``base``; fails if another run has published it first."""
    as_path, fs = _files(spark, path)
    target, staged = as_path(_version_file(path, base + 1)), as_path(f"{path.rstrip('/')}/staged-{uuid.uuid4().hex}")
    fs.mkdirs(target.getParent())
    out = fs.create(staged, False)
    out.write(bytearray("".join(json.dumps(e.asDict()) + "\n" for e in entries).encode()))
    out.close()
    if fs.exists(target) or not fs.rename(staged, target):
        raise RuntimeError(f"another run changed {path} since version {base}")


def _folder(part: Column) -> Column:
    """A folder name for a partition value: plain values as they are, others in hexadecimal."""
    plain = part.rlike(r"\A[0-9A-Za-z_-]+\z")
    return F.when(plain, F.concat(F.lit("v-"), part)).when(part.isNotNull(), F.concat(F.lit("x-"), F.hex(part))).otherwise("none")


def _write(rows: DataFrame, path: str, by: str) -> list[Row]:
    """Write ``rows`` to new folders, one for each value of ``by``, and describe them."""
    load, folder, spark = f"data/{uuid.uuid4().hex}", by + FOLDER, rows.sparkSession
    rows.withColumn(folder, _folder(F.col(by))).write.partitionBy(folder).parquet(f"{path.rstrip('/')}/{load}")
    written = spark.read.schema(StructType(list(rows.schema.fields)).add(folder, "string")).parquet(f"{path.rstrip('/')}/{load}")
    per_file = written.groupBy(F.col(by).alias("part"), folder, "_metadata.file_path").agg(
        F.max("_metadata.file_size").alias("size"), F.count("*").alias("n"))
    return per_file.groupBy("part", F.concat(F.lit(f"{load}/{folder}="), F.col(folder)).alias("folder")).agg(
        F.count("*").alias("files"), F.sum("size").alias("bytes"), F.sum("n").alias("rows")).collect()


def add_rows(rows: DataFrame, path: str, by: str) -> None:
    """Add ``rows`` to the table at ``path``, which need not exist yet; all other rows stay."""
    spark = rows.sparkSession
    base = newest_version(spark, path)
    added = _write(rows.hint("rebalance", by), path, by)
    _publish(spark, path, live_parts(spark, path, base) + added, base)


def replace_parts(rows: DataFrame, path: str, by: str, parts: Iterable[str | None]) -> None:
    """Let ``rows`` take the place of the partitions ``parts``; a part without rows ends up empty.

    Rows of other partitions are refused, and the files of other partitions are left alone.
    """
    spark, parts = rows.sparkSession, set(parts)
    base = newest_version(spark, path)
    added = _write(rows.hint("rebalance", by), path, by)
    if strange := {e.part for e in added} - parts:
        raise ValueError(f"rows outside the partitions to replace: {sorted(map(str, strange))[:5]}")
    _publish(spark, path, [e for e in live_parts(spark, path, base) if e.part not in parts] + added, base)


def empty_table(spark: SparkSession, path: str) -> None:
    """Publish a version without rows, whichever run stored the table."""
    _publish(spark, path, [], newest_version(spark, path))


def read_live(spark: SparkSession, path: str, schema: StructType | str, parts: Iterable[str | None] | None = None,
              version: int | None = None) -> DataFrame:
    """The table's rows, or only those of ``parts``, whose folders alone are then read."""
    wanted = None if parts is None else set(parts)
    folders = [f"{path.rstrip('/')}/{e.folder}" for e in live_parts(spark, path, version) if wanted is None or e.part in wanted]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def stored_schema(spark: SparkSession, path: str) -> StructType:
    """The columns that the table's files have, also when its newest version has no rows."""
    return spark.read.option("recursiveFileLookup", "true").parquet(f"{path.rstrip('/')}/data").schema


def merge_files(spark: SparkSession, path: str, schema: StructType | str, by: str, file_bytes: int = FILE_BYTES) -> None:
    """Rewrite every partition that lies in more files than its size needs.

    The merged files replace the old ones in one step when all are written.  Partitions that
    already lie in few files are not touched, so merging again changes nothing.
    """
    while True:
        base, held = newest_version(spark, path), defaultdict(list)
        entries = live_parts(spark, path, base)
        for e in entries:
            held[e.part].append(e)
        needed = {part: max(1, math.ceil(sum(e.bytes for e in of) / file_bytes)) for part, of in held.items()}
        split = {part for part, of in held.items() if sum(e.files for e in of) > needed[part]}
        if not split:
            return
        # Rows of a large partition are dealt to as many tasks as it gets files.
        large = [F.when(F.col(by).eqNullSafe(F.lit(part)), n) for part, n in needed.items() if part in split and n > 1]
        tasks = F.coalesce(*large, F.lit(1))
        rows = read_live(spark, path, schema, split, base)
        dealt = rows.repartition(F.col(by), F.pmod(F.xxhash64(F.monotonically_increasing_id()), tasks))
        merged = _write(dealt, path, by)
        _publish(spark, path, [e for e in entries if e.part not in split] + merged, base)
