"""Running per-day hit counts over log lines read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeworks.session import job_dir
from lakeworks.sources.tables import stream_table_path
from lakeworks.sources.weblog import parse_log_lines
from lakeworks.streaming.sinks import complete_to_table, read_complete, run_to_end


def daily_counts(logs: DataFrame) -> DataFrame:
    """Rows with an ip per date (a NULL date is its own group); stream or batch."""
    return logs.groupBy("date").agg(F.count("ip").alias("visit_n"))


def line_stream(spark: SparkSession, folder: str, glob: str | None = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Line files read as a stream: the ``glob`` files of ``folder``, or with
    ``glob=None`` a path pattern such as a table's stream path."""
    reader = spark.readStream.schema("line string")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def start_daily_counts(spark: SparkSession, folder: str, out: str, glob: str | None = "*.parquet",
                       trigger: str = "available_now",
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the counting stream over ``folder``; complete counts go below ``out/table``.

    ``trigger`` is ``"once"``, ``"available_now"`` or an interval; an interval
    query keeps running until stopped.
    """
    stream = daily_counts(parse_log_lines(line_stream(spark, folder, glob, max_files_per_trigger)))
    return complete_to_table(stream, f"{out}/table", f"{out}/checkpoint", trigger)


def read_daily_counts(spark: SparkSession, out: str) -> DataFrame:
    """The counts of the latest completed trigger."""
    return read_complete(spark, f"{out}/table", "date string, visit_n bigint")


def run_daily_counts(spark: SparkSession, folder: str, out: str, glob: str | None = "*.parquet",
                     trigger: str = "available_now", max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the counting stream over ``folder`` into ``out`` and return the counts.

    The checkpoint under ``out`` holds the running counts, so a stopped run
    resumes with no line lost or counted twice, however the input is cut into
    micro-batches.
    """
    if trigger not in ("once", "available_now"):
        raise ValueError("use start_daily_counts for interval triggers")
    run_to_end(start_daily_counts(spark, folder, out, glob, trigger, max_files_per_trigger))
    return read_daily_counts(spark, out)


def weblog_stream_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day hit counts of the whole log, computed by a stream over the line table."""
    return run_daily_counts(spark, stream_table_path(tables_dir, "weblog_lines"),
                            job_dir(spark, "weblog_daily_counts"), glob=None)
