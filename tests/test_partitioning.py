"""Results do not depend on how the input files are split or ordered."""

import pytest

from lakeworks.plans import airfields, cars, members, tags, weblogs
from lakeworks.session import job_dir

TABLES = ["weblog_lines", "post_lines", "article_lines", "stop_words", "airfields", "car_writes", "films",
          "follow_edges", "view_records", "member_profiles"]


@pytest.fixture(scope="module")
def reshuffled(spark, odd):
    folder = job_dir(spark, "reshuffled_tables")
    for name in TABLES:
        df = spark.read.parquet(f"{odd}/{name}.parquet")
        df.repartition(5).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_broadcast_needs_few_rows_and_few_bytes(spark):
    from lakeworks.operators.sizing import small_side

    rows = spark.range(100).selectExpr("id", "repeat('x', 1000) AS wide")
    hinted = lambda df: "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()
    assert hinted(small_side(rows))
    assert not hinted(small_side(rows, max_rows=99))
    assert not hinted(small_side(rows, max_bytes=50_000))
