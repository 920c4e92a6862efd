"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from lakeworks.session import job_dir


def stored(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    The result no longer depends on the plan that made it, so a lost executor costs
    a re-read instead of a re-run.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function like :func:`stored` whose tables are deleted at the end of the block.

    What the block is to leave behind must be stored within it.  Spark removes the shuffle files of
    finished steps when the driver's JVM collects garbage, which a roomy heap puts off for long, so
    that is asked for after each table.
    """
    made = []

    def keep(df: DataFrame) -> DataFrame:
        path = job_dir(df.sparkSession, "scratch")
        made.append((df.sparkSession, path))
        df.write.parquet(path)
        df.sparkSession._jvm.System.gc()
        return df.sparkSession.read.schema(df.schema).parquet(path)

    yield keep
    for spark, path in made:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        spark._jvm.System.gc()
