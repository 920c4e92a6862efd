"""Plain table access and file-format round trips.

Every reader takes an explicit schema where the layout is known, so no job pays
for a schema-inference pass over its input.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeworks.session import replace_mode


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a Parquet table that Spark can read."""
    try:
        spark.read.parquet(path)
    except AnalysisException:
        return False
    return True


def stream_table_path(tables_dir: str, name: str) -> str:
    """A path pattern for reading a table as a file stream.

    A file stream cannot be pointed at a single file; this glob matches the
    table whether it is stored as one Parquet file or as a folder of files.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: StructType | str | None = None) -> DataFrame:
    """Read one Parquet table of a table folder, optionally with an explicit schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def spread_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the session has cores.

    A file written as one row group is read by one task; when the rows need
    real per-row work (parsing, tokenising) a round-robin repartition lets every
    core take part.  A scan with enough splits, as on a large input, is left
    alone and costs no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A raw line table (``line string``), read with an explicit schema and spread over the cores."""
    return spread_scan(read_table(spark, tables_dir, name, "line string"))


_ESCAPES = (("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"))


def write_delimited(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Write result rows as tab-separated text lines.

    Tabs, line breaks and backslashes inside a value are written as ``\\t``, ``\\n``,
    ``\\r`` and ``\\\\``, and NULL as ``\\N``, so every row is one line.
    """
    fields = []
    for c in df.columns:
        text = F.replace(F.col(c).cast("string"), F.lit("\\"), F.lit("\\\\"))
        for raw, escaped in _ESCAPES:
            text = F.replace(text, F.lit(raw), F.lit(escaped))
        fields.append(F.coalesce(text, F.lit("\\N")))
    df.select(F.concat_ws(sep, *fields).alias("value")).write.mode(replace_mode(path)).text(path)


def _unescaped(text: Column) -> Column:
    def plain(part: Column) -> Column:
        for raw, escaped in _ESCAPES:
            part = F.replace(part, F.lit(escaped), F.lit(raw))
        return part

    parts = F.split(text, r"\\\\", -1)  # between doubled backslashes
    return F.when(text != F.lit("\\N"), F.array_join(F.transform(parts, plain), "\\"))


def read_delimited(spark: SparkSession, path: str, schema: StructType | str,
                   sep: str = "\t") -> DataFrame:
    """Read text lines written by :func:`write_delimited` back into typed columns."""
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    parts = F.split(F.col("value"), sep, -1)
    cols = [_unescaped(F.get(parts, i)).try_cast(field.dataType).alias(field.name)
            for i, field in enumerate(struct.fields)]
    return spark.read.text(path).select(*cols)


def format_roundtrip(spark: SparkSession, df: DataFrame, path: str, fmt: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` in file format ``fmt`` and read it back with ``df``'s schema."""
    df.write.mode(replace_mode(path)).format(fmt).save(path)
    return spark.read.schema(df.schema).format(fmt).load(path)


def spread_key(cols: Sequence[str]):
    """A row hash used as a secondary range key so one hot partition value spans many files."""
    return F.xxhash64(*[F.col(c) for c in cols])


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str],
                      dynamic: bool = False, add: bool = False) -> None:
    """Write ``df`` as Parquet with one folder per value of ``partition_cols``.

    Meant for few-valued partition columns (days, countries): a ``rebalance``
    on them sends each folder's rows to one task, so a folder gets few files;
    adaptive execution sizes the tasks from the data and splits a dominant
    value over several tasks (and files), with no sampling pass.  An existing
    folder is replaced only if this run created it.  With ``dynamic=True``
    only the partitions present in ``df`` are replaced; with ``add=True`` files are
    added and nothing is replaced.
    """
    laid_out = with_folders(df.hint("rebalance", *partition_cols), partition_cols)
    writer = laid_out.write.mode("append" if add else replace_mode(path)).partitionBy(*[c + FOLDER for c in partition_cols])
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


FOLDER = "_folder"  # ends the names of columns that only say which folder a row is in


def with_folders(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Add a folder column for each partition column, which itself stays in the files.

    A folder name cannot tell an empty string from NULL; the value in the file can.
    """
    return df.withColumns({c + FOLDER: F.col(c) for c in partition_cols})


def read_partitioned(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a table of partition folders with its own columns only.

    Where a folder has a name, the partition column equals it; saying so lets a filter on
    the column choose folders.  Rows whose value names no folder (NULL, '') are read apart.
    """
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    found = [c for c in spark.read.schema(struct).parquet(path).columns if c.endswith(FOLDER)]
    if not found:
        return spark.read.schema(struct).parquet(path)
    typed = StructType(list(struct.fields))
    for c in found:
        typed = typed.add(c, struct[c.removesuffix(FOLDER)].dataType)
    rows = spark.read.schema(typed).parquet(path)
    named, unnamed = F.lit(True), F.lit(False)
    for c in found:
        named, unnamed = named & (F.col(c) == F.col(c.removesuffix(FOLDER))), unnamed | F.col(c).isNull()
    return rows.filter(named).union(rows.filter(unnamed)).select(*struct.names)


_PLAIN_FOLDER_VALUE = re.compile(r"^[A-Za-z0-9 _.,+@~!$&()<>|-]+$")


def read_partition(spark: SparkSession, path: str, schema, values: dict) -> DataFrame:
    """Rows of one partition-folder value of a table partitioned into folders.

    When every value is plain text the folder is read directly (with the table
    as ``basePath``, so the partition columns are still filled in), which lists
    only that folder instead of every folder of the table; otherwise, or when
    the folder does not exist, the whole table is read with a partition filter,
    which Spark prunes to the matching folders.
    """
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    cond, typed = F.lit(True), StructType(list(struct.fields))
    for c, v in values.items():
        cond = cond & F.col(c).eqNullSafe(F.lit(v)) & F.col(c + FOLDER).eqNullSafe(F.lit(v or None))
        typed = typed.add(c + FOLDER, "string")
    reader = spark.read.schema(typed)
    if all(isinstance(v, str) and _PLAIN_FOLDER_VALUE.match(v) for v in values.values()):
        folder = "/".join(f"{c}{FOLDER}={v}" for c, v in values.items())
        try:
            direct = reader.option("basePath", path).parquet(f"{path.rstrip('/')}/{folder}")
            return direct.filter(cond).select(*struct.names)
        except AnalysisException:
            pass
    return spark.read.schema(typed).parquet(path).filter(cond).select(*struct.names)
