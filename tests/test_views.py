import pytest
from pyspark.sql import functions as F
from lakeworks.session import job_dir
from lakeworks.streaming import weblog as sweblog
from lakeworks.plans import weblogs
from tests.oracle import duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def _close(got, want, tol=0.10):
    assert [g[:-1] for g in got] == [w[:-1] for w in want]
    for g, w in zip(got, want):
        assert abs(g[-1] - w[-1]) <= tol * w[-1]


def _stage_lines(spark, sf001, parts):
    path = job_dir(spark, "staged_lines")
    lines = spark.read.parquet(f"{sf001}/weblog_lines.parquet")
    lines.repartition(parts).write.parquet(path)
    return path


def test_daily_counts_survive_restart_and_batching(spark, sf001):
    staged = _stage_lines(spark, sf001, 5)
    out = job_dir(spark, "daily")
    # First run stops after two files; the second resumes from the checkpoint.
    sweblog.run_daily_counts(spark, staged, out, trigger="once", max_files_per_trigger=2)
    resumed = sweblog.run_daily_counts(spark, staged, out, max_files_per_trigger=2)
    batch = sweblog.daily_counts(weblogs.parsed_logs(spark, sf001))
    assert sorted(resumed.collect(), key=str) == sorted(batch.collect(), key=str)


def _stage_part(spark, records, folder, parts, i):
    records.filter(F.pmod(F.col("offset"), F.lit(parts)) == i).coalesce(1).write.parquet(f"{folder}/part={i}")
