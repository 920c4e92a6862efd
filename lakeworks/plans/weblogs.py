"""Web-log jobs over ``weblog_lines`` and ``web_users``.

The log table is loaded the way a regex-declared external table is loaded into a
day-partitioned table with a dynamic-partition overwrite; the reporting jobs
(busiest days, hits by browser and sex, errors per day, top requests, a trailing
per-visitor mean, samples and de-duplication) run on the parsed rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.operators.ranking import top_k
from lakeworks.operators.sampling import bernoulli_sample
from lakeworks.operators.skew import partition_profile as _profile
from lakeworks.operators.skew import row_salt
from lakeworks.operators.windows import sessions, trailing_mean
from lakeworks.session import job_dir
from lakeworks.sources import versions, weblog
from lakeworks.sources.tables import read_lines


def parsed_logs(spark: SparkSession, tables_dir: str, keep_raw_date: bool = False) -> DataFrame:
    return weblog.parse_log_lines(read_lines(spark, tables_dir, "weblog_lines"),
                                  keep_raw_date=keep_raw_date)


def load_log_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> str:
    """Parse every log line and load the day-partitioned log table; return its path."""
    path = path or job_dir(spark, "weblog_table")
    weblog.write_log_table(parsed_logs(spark, tables_dir), path)
    return path


def weblog_partitioned_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the day-partitioned log table and read all of it back."""
    return weblog.read_log_table(spark, load_log_table(spark, tables_dir))


def busiest_days_of(logs: DataFrame, k: int = 10) -> DataFrame:
    """The k dates with the most rows that carry an ip (empty ip counts)."""
    counts = logs.groupBy("date").agg(F.count("ip").alias("visit_n"))
    return top_k(counts, [F.col("visit_n").desc(), F.col("date").asc_nulls_last()], k)


def busiest_days(spark: SparkSession, tables_dir: str, k: int = 10, table: str | None = None) -> DataFrame:
    """Top days by hits, counted from the partitioned log table, by default one loaded for this call."""
    table = table or load_log_table(spark, tables_dir)
    return busiest_days_of(weblog.read_log_table(spark, table), k)


def weblog_day_slice(spark: SparkSession, tables_dir: str, day: str | None = None,
                     table: str | None = None) -> DataFrame:
    """All parsed rows of one day, read from that day's partition only.

    The default day is the busiest one, and the default table one loaded for this call.
    """
    table = table or load_log_table(spark, tables_dir)
    if day is None:
        logs = weblog.read_log_table(spark, table)
        busiest = busiest_days_of(logs, 1).first()
        if busiest is None or busiest["date"] is None:
            return logs.filter(F.col("date").isNull())
        day = busiest["date"]
    return weblog.read_log_table(spark, table, day=day)


def weblog_days_reload(spark: SparkSession, tables_dir: str, days: Sequence[str | None] | None = None,
                       table: str | None = None) -> DataFrame:
    """Replace ``days`` of a stored log table by a corrected delivery, and return the whole table.

    The delivery is the raw lines of those days, each distinct line once; all other days stay
    as they are, file by file.  By default the days are the seven latest, and the table
    one into which all lines have been loaded for this call.
    """
    lines = read_lines(spark, tables_dir, "weblog_lines")
    if table is None:
        table = job_dir(spark, "weblog_versions")
        versions.add_rows(weblog.parse_log_lines(lines), table, "date")
    if days is None:
        days = sorted({e.part for e in versions.live_parts(spark, table) if e.part is not None}, reverse=True)[:7]
    of_days = F.coalesce(F.col("date").isin([d for d in days if d is not None]), F.lit(None in days))
    delivered = weblog.parse_log_lines(lines, keep_line=True).filter(of_days).dropDuplicates(["line"])
    versions.replace_parts(delivered.drop("line"), table, "date", days)
    return versions.read_live(spark, table, weblog.LOG_SCHEMA)


def weblog_table_compact(spark: SparkSession, table: str) -> DataFrame:
    """Merge the small files of a stored log table; per day, its rows and its files before and after."""
    before = versions.live_parts(spark, table)
    versions.merge_files(spark, table, weblog.LOG_SCHEMA, "date")
    held = {}
    for at, entries in enumerate((before, versions.live_parts(spark, table))):
        for e in entries:
            day = held.setdefault(e.part, [0, 0, 0])
            day[at] += e.files
            day[2] += e.rows * at
    return spark.createDataFrame([(day, n, old, new) for day, (old, new, n) in held.items()],
                                 "date string, n_rows bigint, files_before bigint, files_after bigint")


def browser_by_sex_of(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Log hits per browser, split into hits of male visitors and all other hits.

    Hits are counted per ip before the join (partial aggregation collapses a hot
    crawler ip), then joined to every visitor row with that ip: a repeated ip in
    the register multiplies its hits, as a row-level join would.
    """
    hits = logs.filter(F.col("ip").isNotNull()).groupBy("ip").agg(F.count(F.lit(1)).alias("hits"))
    joined = hits.join(users.select("ip", "browser", "sex"), "ip")
    male = F.col("sex") == F.lit("male")
    return (joined.groupBy("browser").agg(
        F.sum(F.when(male, F.col("hits")).otherwise(F.lit(0))).cast("long").alias("male_hits"),
        F.sum(F.when(male, F.lit(0)).otherwise(F.col("hits"))).cast("long").alias("other_hits"))
        .orderBy(F.col("browser").asc_nulls_first()))


def browser_by_sex(spark: SparkSession, log_table: str, users_location: str) -> DataFrame:
    """Hits by browser and sex from the log table and the tab-separated visitor register."""
    users = weblog.register_tsv_table(spark, "web_users", weblog.USERS_SCHEMA, users_location)
    return browser_by_sex_of(weblog.read_log_table(spark, log_table), users)


def weblog_status_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, rows with an HTTP status of 400 or more and all other rows."""
    error = F.col("http_status") >= F.lit(400)
    return parsed_logs(spark, tables_dir).groupBy("date").agg(
        F.sum(F.when(error, 1).otherwise(0)).cast("long").alias("error_n"),
        F.sum(F.when(error, 0).otherwise(1)).cast("long").alias("other_n"))


def weblog_top_requests(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most requested URLs, ties by URL in code-point order."""
    counts = (parsed_logs(spark, tables_dir).filter(F.col("request").isNotNull())
              .groupBy("request").agg(F.count(F.lit(1)).alias("hits")))
    return top_k(counts, [F.col("hits").desc(), F.col("request").asc()], k)


def timed_hits(logs: DataFrame) -> DataFrame:
    """Rows with an ip and a raw date that is a valid UTC time, with that time as ``_epoch``."""
    hit_time = F.try_to_timestamp(F.concat(F.col("raw_date"), F.lit("+0000")), F.lit("yyyyMMddHHmmssZ"))
    return (logs.filter(F.col("ip").isNotNull() & F.col("raw_date").rlike("^[0-9]{14}$"))
            .select("ip", "page_size", F.unix_seconds(hit_time).alias("_epoch"))
            .filter(F.col("_epoch").isNotNull()))


def weblog_hits_per_visitor_session(spark: SparkSession, tables_dir: str, gap: int = 1800) -> DataFrame:
    """Each ip's visits, split where it is silent for ``gap`` seconds or more, with hits and duration."""
    hits = timed_hits(parsed_logs(spark, tables_dir, keep_raw_date=True))
    return sessions(hits, "ip", "_epoch", gap).select(
        "ip", F.timestamp_seconds("start").alias("session_start"), F.timestamp_seconds("end").alias("session_end"),
        "hits", (F.col("end") - F.col("start")).alias("duration_seconds"))


def retention(hits: DataFrame) -> DataFrame:
    """Visitors by the week of their first hit and the weeks until a later one, with their share.

    ``hits`` has ``ip`` and ``_epoch`` in seconds.  Weeks begin on Monday, UTC.  However many hits a
    visitor has, only their distinct weeks are moved.
    """
    week = F.floor((F.floor(F.col("_epoch") / 86400) + 3) / 7).cast("int")  # 1970 began on a Thursday
    visitors = hits.groupBy("ip").agg(F.collect_set(week).alias("weeks"))
    seen = (visitors.select(F.array_min("weeks").alias("first"), F.explode("weeks").alias("week"))
            .groupBy("first", (F.col("week") - F.col("first")).alias("weeks_after")).agg(F.count("*").alias("visitors")))
    whole = F.max("visitors").over(Window.partitionBy("first"))
    return seen.select(F.date_add(F.lit("1969-12-29").cast("date"), F.col("first") * 7).alias("cohort_week"),
                       "weeks_after", "visitors", (F.col("visitors") / whole).alias("share"))


def visitor_weekly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the visitors first seen in a week, how many come back in each later week."""
    return retention(timed_hits(parsed_logs(spark, tables_dir, keep_raw_date=True)))


def weblog_trailing_size_mean(spark: SparkSession, tables_dir: str, hours: int = 3) -> DataFrame:
    """Each hit with its visitor's mean page size over the trailing ``hours`` (inclusive)."""
    logs = parsed_logs(spark, tables_dir, keep_raw_date=True)
    # Only (ip, second, size) travel; hit_time is rebuilt from the second after the
    # join, so both uses of the rows share one shuffle.
    kept = timed_hits(logs)
    out = trailing_mean(kept, "ip", "_epoch", "page_size", hours * 3600, "mean_size_3h")
    return out.select("ip", F.timestamp_seconds("_epoch").alias("hit_time"), "page_size", "mean_size_3h")


def weblog_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                  seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of the raw lines."""
    return bernoulli_sample(read_lines(spark, tables_dir, "weblog_lines"), fraction, seed)


def weblog_distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw log lines with exact repeats removed."""
    return read_lines(spark, tables_dir, "weblog_lines").distinct()


def partition_profile(spark: SparkSession, tables_dir: str, partitions: int = 10,
                      salts: int = 10) -> DataFrame:
    """Rows per partition when log rows are hashed by ip, and when a salt is added.

    One crawler ip sends a large share of all lines, so hashing by ip alone
    leaves one partition far larger than the rest; adding a row-hash salt to the
    partitioning key evens the partitions out.
    """
    logs = parsed_logs(spark, tables_dir).select("ip", "date", "request")
    by_ip = _profile(spark, logs, partitions, ["ip"], "by_ip")
    salted = _profile(spark, row_salt(logs, salts), partitions, ["ip", "salt"], "by_ip_and_salt")
    return by_ip.unionByName(salted)


# Reference SQL (DuckDB) for the jobs above, over views named like the tables.
LOG_PATTERN_SQL = weblog.LOG_PATTERN
PARSED_LOGS_SQL = f"""
parsed AS (
  SELECT
    CASE WHEN ok THEN regexp_extract(line, '{LOG_PATTERN_SQL}', 1) END AS ip,
    CASE WHEN ok THEN regexp_extract(line, '{LOG_PATTERN_SQL}', 3) END AS request,
    CASE WHEN ok THEN TRY_CAST(NULLIF(regexp_extract(line, '{LOG_PATTERN_SQL}', 4), '') AS INTEGER) END AS page_size,
    CASE WHEN ok THEN TRY_CAST(NULLIF(regexp_extract(line, '{LOG_PATTERN_SQL}', 5), '') AS INTEGER) END AS http_status,
    CASE WHEN ok THEN regexp_extract(line, '{LOG_PATTERN_SQL}', 6) END AS user_agent,
    CASE WHEN ok THEN substring(regexp_extract(line, '{LOG_PATTERN_SQL}', 2), 1, 8) END AS date,
    CASE WHEN ok THEN regexp_extract(line, '{LOG_PATTERN_SQL}', 2) END AS raw_date,
    line
  FROM (SELECT line, regexp_matches(line, '{LOG_PATTERN_SQL}') AS ok FROM weblog_lines)
)"""

PARSED_LOG_ROWS_SQL = f"""
WITH {PARSED_LOGS_SQL}
SELECT ip, request, page_size, http_status, user_agent, date FROM parsed
"""

BUSIEST_DAYS_SQL = f"""
WITH {PARSED_LOGS_SQL}
SELECT date, count(ip) AS visit_n FROM parsed
GROUP BY date ORDER BY visit_n DESC, date ASC NULLS LAST LIMIT 10
"""

BUSIEST_DAY_ROWS_SQL = f"""
WITH {PARSED_LOGS_SQL},
top AS (SELECT date FROM parsed GROUP BY date ORDER BY count(ip) DESC, date ASC NULLS LAST LIMIT 1)
SELECT ip, request, page_size, http_status, user_agent, date FROM parsed
WHERE date = (SELECT date FROM top)
"""

BROWSER_BY_SEX_SQL = f"""
WITH {PARSED_LOGS_SQL}
SELECT u.browser,
       CAST(sum(CASE WHEN u.sex = 'male' THEN 1 ELSE 0 END) AS BIGINT) AS male_hits,
       CAST(sum(CASE WHEN u.sex = 'male' THEN 0 ELSE 1 END) AS BIGINT) AS other_hits
FROM parsed p JOIN web_users u ON p.ip = u.ip
GROUP BY u.browser ORDER BY u.browser NULLS FIRST
"""

STATUS_BY_DAY_SQL = f"""
WITH {PARSED_LOGS_SQL}
SELECT date,
       CAST(sum(CASE WHEN http_status >= 400 THEN 1 ELSE 0 END) AS BIGINT) AS error_n,
       CAST(sum(CASE WHEN http_status >= 400 THEN 0 ELSE 1 END) AS BIGINT) AS other_n
FROM parsed GROUP BY date
"""

TOP_REQUESTS_SQL = f"""
WITH {PARSED_LOGS_SQL}
SELECT request, count(*) AS hits FROM parsed WHERE request IS NOT NULL
GROUP BY request ORDER BY hits DESC, request ASC LIMIT 10
"""

TRAILING_SIZE_MEAN_SQL = f"""
WITH {PARSED_LOGS_SQL},
kept AS (
  SELECT ip, try_strptime(raw_date, '%Y%m%d%H%M%S') AS hit_time, page_size FROM parsed
  WHERE ip IS NOT NULL AND regexp_full_match(raw_date, '[0-9]{{14}}')
)
SELECT ip, hit_time, page_size,
       avg(page_size) OVER (PARTITION BY ip ORDER BY hit_time
                            RANGE BETWEEN INTERVAL 3 HOUR PRECEDING AND CURRENT ROW) AS mean_size_3h
FROM kept WHERE hit_time IS NOT NULL
"""

DISTINCT_LINES_SQL = "SELECT DISTINCT line FROM weblog_lines"

DAILY_COUNTS_SQL = f"""
WITH {PARSED_LOGS_SQL}
SELECT date, count(ip) AS visit_n FROM parsed GROUP BY date
"""

VISITOR_SESSIONS_SQL = "WITH " + PARSED_LOGS_SQL + """,
hits AS (SELECT ip, try_strptime(raw_date, '%Y%m%d%H%M%S') AS t FROM parsed
         WHERE ip IS NOT NULL AND regexp_full_match(raw_date, '[0-9]{14}')),
marked AS (SELECT ip, t, CASE WHEN t - lag(t) OVER w < INTERVAL 1800 SECOND THEN 0 ELSE 1 END AS opens
           FROM hits WHERE t IS NOT NULL WINDOW w AS (PARTITION BY ip ORDER BY t)),
numbered AS (SELECT ip, t, sum(opens) OVER (PARTITION BY ip ORDER BY t ROWS UNBOUNDED PRECEDING) AS run FROM marked)
SELECT ip, min(t) AS session_start, max(t) AS session_end, count(*) AS hits,
       CAST(epoch(max(t)) - epoch(min(t)) AS BIGINT) AS duration_seconds
FROM numbered GROUP BY ip, run
"""

DAYS_RELOAD_SQL = f"""
WITH {PARSED_LOGS_SQL},
latest AS (SELECT DISTINCT date FROM parsed WHERE date IS NOT NULL ORDER BY date DESC LIMIT 7)
SELECT ip, request, page_size, http_status, user_agent, date
FROM (SELECT *, row_number() OVER (PARTITION BY line) AS copy FROM parsed)
WHERE copy = 1 OR date IS NULL OR date NOT IN (SELECT date FROM latest)
"""

RETENTION_SQL = f"""
WITH {PARSED_LOGS_SQL},
hits AS (SELECT DISTINCT ip, CAST(date_trunc('week', try_strptime(raw_date, '%Y%m%d%H%M%S')) AS DATE) AS week FROM parsed
         WHERE ip IS NOT NULL AND regexp_full_match(raw_date, '[0-9]{{14}}')),
firsts AS (SELECT ip, week, min(week) OVER (PARTITION BY ip) AS cohort_week FROM hits WHERE week IS NOT NULL)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_after, count(*) AS visitors,
       count(*) / max(count(*)) OVER (PARTITION BY cohort_week) AS share
FROM firsts GROUP BY cohort_week, week
"""
