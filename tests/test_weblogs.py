import pytest
from pyspark.sql import functions as F

from lakeworks.plans import weblogs
from lakeworks.session import job_dir
from lakeworks.sources import weblog
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_partitioned_load_matches_reference(spark, sf001, con):
    assert_same(weblogs.weblog_partitioned_load(spark, sf001), con, weblogs.PARSED_LOG_ROWS_SQL)


def test_busiest_days(spark, sf001, con):
    assert_same(weblogs.busiest_days(spark, sf001), con, weblogs.BUSIEST_DAYS_SQL)


def test_day_slice(spark, sf001, con):
    assert_same(weblogs.weblog_day_slice(spark, sf001), con, weblogs.BUSIEST_DAY_ROWS_SQL)


def test_status_by_day(spark, sf001, con):
    assert_same(weblogs.weblog_status_by_day(spark, sf001), con, weblogs.STATUS_BY_DAY_SQL)


def test_top_requests(spark, sf001, con):
    assert_same(weblogs.weblog_top_requests(spark, sf001), con, weblogs.TOP_REQUESTS_SQL)


def test_trailing_size_mean(spark, sf001, con):
    assert_same(weblogs.weblog_trailing_size_mean(spark, sf001), con, weblogs.TRAILING_SIZE_MEAN_SQL)


def test_distinct_lines(spark, sf001, con):
    assert_same(weblogs.weblog_distinct_lines(spark, sf001), con, weblogs.DISTINCT_LINES_SQL)


def test_browser_by_sex_from_tsv_register(spark, sf001, con):
    users_dir = job_dir(spark, "test_users")
    weblog.write_tsv_table(spark.read.parquet(f"{sf001}/web_users.parquet"), users_dir)
    table = weblogs.load_log_table(spark, sf001)
    assert_same(weblogs.browser_by_sex(spark, table, users_dir), con, weblogs.BROWSER_BY_SEX_SQL)


def test_parse_edge_lines(spark):
    # Made-up log lines: a good one, one tab too few, an empty size, an oversized status.
    lines = ["1.2.3.4\t\t\t20260302000050\t/a\t12\t200\tMozilla/5.0 (X11)",
             "1.2.3.4\t20260302000050\t/a\t12\t200\tX",
             "1.2.3.4\t\t\t20260302000050\t/a\t\t200\tX",
             "1.2.3.4\t\t\t20260302000050\t/a\t1\t99999999999\tX y",
             "", "# comment"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    rows = weblog.parse_log_lines(df).collect()
    assert rows[0].asDict() == {"ip": "1.2.3.4", "request": "/a", "page_size": 12, "http_status": 200,
                                "user_agent": "Mozilla/5.0", "date": "20260302"}
    assert all(v is None for v in rows[1].asDict().values())
    assert rows[2].page_size is None and rows[2].http_status == 200
    assert rows[3].http_status is None and rows[3].user_agent == "X"
    assert all(v is None for r in rows[4:] for v in r.asDict().values())


def test_dynamic_overwrite_keeps_other_days(spark):
    path = job_dir(spark, "test_dynamic")
    first = ["1.1.1.1\t\t\t20260301000000\t/a\t1\t200\tX", "1.1.1.1\t\t\t20260302000000\t/b\t1\t200\tX"]
    second = ["2.2.2.2\t\t\t20260302000000\t/c\t1\t404\tY", "junk"]
    for batch in (first, second):
        df = spark.createDataFrame([(x,) for x in batch], "line string")
        weblog.write_log_table(weblog.parse_log_lines(df), path)
    back = weblog.read_log_table(spark, path)
    got = sorted(((r.date, r.request) for r in back.collect()), key=str)
    assert got == sorted([("20260301", "/a"), ("20260302", "/c"), (None, None)], key=str)
    assert dict(back.dtypes)["date"] == "string"
    one = weblog.read_log_table(spark, path, day="20260301")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [(date_folder#" in plan and "<=> 20260301)]" in plan


def test_sample_is_repeatable_and_partition_free(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/weblog_lines.parquet")
    a = weblogs.bernoulli_sample(lines.repartition(3), 0.05, 7)
    b = weblogs.bernoulli_sample(lines.repartition(11), 0.05, 7)
    ra, rb = sorted(r.line for r in a.collect()), sorted(r.line for r in b.collect())
    assert ra == rb
    n = lines.count()
    assert abs(len(ra) - n * 0.05) <= 4 * (n * 0.05 * 0.95) ** 0.5


def test_sample_splits_hot_values(spark):
    df = spark.range(20000).select(F.lit("same").alias("line"))
    got = weblogs.bernoulli_sample(df, 0.5, 1).count()
    assert abs(got - 10000) <= 4 * (20000 * 0.25) ** 0.5


def test_partition_profile_shows_repair(spark, sf001):
    rows = weblogs.partition_profile(spark, sf001).collect()
    by = {}
    for r in rows:
        by.setdefault(r.layout, []).append(r.n)
    assert sum(by["by_ip"]) == sum(by["by_ip_and_salt"])
    assert max(by["by_ip_and_salt"]) < max(by["by_ip"])


def test_sample_equals_full_enumeration(spark, odd):
    from lakeworks.operators.sampling import _sample_repeated

    lines = spark.read.parquet(f"{odd}/weblog_lines.parquet")
    fast = sorted(r.line for r in weblogs.bernoulli_sample(lines, 0.3, 11).collect())
    brute = sorted(r.line for r in _sample_repeated(lines, ["line"], 0.3, 11).collect())
    assert fast == brute and len(fast) > 0


def test_weekly_retention(spark, sf001, con, odd):
    assert_same(weblogs.visitor_weekly_retention(spark, sf001), con, weblogs.RETENTION_SQL)
    assert_same(weblogs.visitor_weekly_retention(spark, odd), duck(odd), weblogs.RETENTION_SQL)


def test_retention_weeks_begin_on_monday(spark):
    day = 86400  # day 4 was Monday, 5 January 1970
    hits = [("a", 4 * day - 1), ("a", 4 * day), ("a", 4 * day + 5), ("b", 0), ("b", 18 * day), ("c", -4 * day)]
    got = sorted((str(r.cohort_week), r.weeks_after, r.visitors, r.share)
                 for r in weblogs.retention(spark.createDataFrame(hits, "ip string, _epoch bigint")).collect())
    assert got == [("1969-12-22", 0, 1, 1.0), ("1969-12-29", 0, 2, 1.0), ("1969-12-29", 1, 1, 0.5), ("1969-12-29", 3, 1, 0.5)]
