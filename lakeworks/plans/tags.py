"""Tag statistics over the XML post dump: typed posts, (year, tag) counts and the
top tags of chosen years."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.medians import exact_medians
from lakeworks.operators.ranking import top_k_per_group
from lakeworks.session import job_dir, shared_root
from lakeworks.sources.posts import parse_post_lines
from lakeworks.sources.tables import read_delimited, read_lines, write_delimited

TAG_COUNT_SCHEMA = "year string, tag string, count bigint"
RULE_SCHEMA = "given array<string>, suggested string, together bigint, confidence double, lift double"


def post_xml_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed post rows; malformed lines are skipped."""
    return parse_post_lines(read_lines(spark, tables_dir, "post_lines"))


def tag_year_counts_of(posts: DataFrame) -> DataFrame:
    """Occurrences of every (year, tag); year is the first 4 characters of the creation date."""
    return (posts.filter(F.col("tags").isNotNull())
            .select(F.substring("creation_date", 1, 4).alias("year"), F.explode("tags").alias("tag"))
            .groupBy("year", "tag").agg(F.count(F.lit(1)).alias("count")))


def tagged_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed posts of the lines that can carry tags.

    An attribute name cannot be written with entity references, so a line
    without the literal text ``Tags`` has no tags; those lines (answers, about
    half of a dump) skip the XML parse.
    """
    lines = read_lines(spark, tables_dir, "post_lines")
    return parse_post_lines(lines.filter(F.col("line").contains("Tags")))


def tag_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_year_counts_of(tagged_posts(spark, tables_dir))


def top_tags_of(posts: DataFrame, years: Sequence[str | int] = (2010, 2016), k: int = 10) -> DataFrame:
    """The k most frequent tags of each listed year, ties by tag in code-point order."""
    year_list = [str(y) for y in years]
    counts = tag_year_counts_of(
        posts.filter(F.substring("creation_date", 1, 4).isin(year_list)))
    ranked = top_k_per_group(counts, ["year"], [F.col("count").desc(), F.col("tag").asc()], k)
    return ranked.select("year", "tag", "count")


def top_tags_by_year(spark: SparkSession, tables_dir: str, years: Sequence[str | int] = (2010, 2016),
                     k: int = 10, out_dir: str | None = None) -> DataFrame:
    """Top tags per year, written as ``year TAB tag TAB count`` lines and read back."""
    out_dir = out_dir or job_dir(spark, "top_tags_by_year")
    result = top_tags_of(tagged_posts(spark, tables_dir), years, k)
    write_delimited(result.orderBy("year", F.col("count").desc(), "tag").coalesce(1), out_dir)
    return read_delimited(spark, out_dir, TAG_COUNT_SCHEMA)


_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
HOUR = 3_600_000_000  # microseconds


def response_times(posts: DataFrame) -> DataFrame:
    """Per tag and year: questions, how many were answered, and the median hours to the first answer.

    Repeated posts count once, and so does a tag repeated within a question.  Posts without a valid
    time and answers dated before their question are ignored.
    """
    shared_root(posts.sparkSession)
    time = F.unix_micros(F.when(F.col("creation_date").rlike(_TIME), F.concat("creation_date", F.lit("Z")).try_cast("timestamp")))
    timed = posts.distinct().withColumn("at", time).filter(F.col("at").isNotNull()).checkpoint()
    asked = timed.filter("post_type = 1")
    answers = timed.filter("post_type = 2").select(F.col("parent_id").alias("post_id"), F.col("at").alias("answer_at")).distinct()
    # Questions with one id and time share their first answer.
    first = (asked.select("post_id", "at").distinct().join(answers, "post_id").filter(F.col("answer_at") >= F.col("at"))
             .groupBy("post_id", "at").agg(F.min("answer_at").alias("answer_at")))
    tagged = (asked.join(first, ["post_id", "at"], "left")
              .select(F.substring("creation_date", 1, 4).alias("year"), F.explode(F.array_distinct("tags")).alias("tag"),
                      (F.col("answer_at") - F.col("at")).alias("wait")).checkpoint())
    counts = tagged.groupBy("year", "tag").agg(F.count("*").alias("questions"), F.count("wait").alias("answered"))
    medians = exact_medians(tagged, ["year", "tag"], "wait", [24 * HOUR, HOUR // 60, 10_000])
    return counts.join(medians, ["year", "tag"], "left").select(
        "year", "tag", "questions", "answered", (F.col("median") / HOUR).alias("median_hours"))


def tag_response_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many questions of each tag and year get an answer, and how soon."""
    return response_times(post_xml_parse(spark, tables_dir))


def suggestion_rules(posts: DataFrame, min_support: float = 0.001, min_confidence: float = 0.2) -> DataFrame:
    """Rules from tags that a question carries to one more tag that such questions often carry too.

    Sets of tags count from a share of ``min_support`` of all questions on, and from two questions.
    Repeated posts and repeated tags count once.  ``lift`` says how much oftener the suggested tag
    stands beside the given ones than in all questions.
    """
    shared_root(posts.sparkSession)
    asked = (posts.filter((F.col("post_type") == 1) & (F.size("tags") > 0)).distinct()
             .select(F.array_distinct("tags").alias("items")).checkpoint())
    total = asked.count()
    least = max(2, math.ceil(min_support * total - 1e-9))
    if total < least:
        return posts.sparkSession.createDataFrame([], RULE_SCHEMA)
    # The search takes a share, and half a question less keeps rounding from raising it.
    sets = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total).fit(asked).freqItemsets
    sets = sets.select(F.array_sort("items").alias("items"), F.col("freq").alias("n")).checkpoint()
    whole = sets.filter(F.size("items") > 1).select(F.col("n").alias("together"), "items", F.explode("items").alias("suggested"))
    rules = whole.select("together", "suggested", F.array_remove("items", F.col("suggested")).alias("given"))
    of_given = sets.select(F.col("items").alias("given"), F.col("n").alias("n_given"))
    of_suggested = sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("suggested"), F.col("n").alias("n_suggested"))
    confidence = F.col("together") / F.col("n_given")
    return (rules.join(of_given, "given").join(of_suggested, "suggested").filter(confidence >= min_confidence)
            .select("given", "suggested", "together", confidence.alias("confidence"),
                    (confidence / (F.col("n_suggested") / total)).alias("lift")))


def tag_suggestion_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which further tag to suggest to someone who has given some."""
    return suggestion_rules(tagged_posts(spark, tables_dir))


# Reference SQL (DuckDB).  Every line of the dump either closes its row element
# or is cut short, and attribute values use only the four entities decoded here.
_DECODE = ("replace(replace(replace(replace({x}, '&lt;', '<'), '&gt;', '>'), '&quot;', '\"'), "
           "'&amp;', '&')")
POSTS_SQL = """
rows AS (
  SELECT trim(line, ' ') AS l FROM post_lines
  WHERE regexp_matches(trim(line, ' '), '^<row[ \\t\\r\\n][^<>]*/>')
),
attrs AS (
  SELECT
    regexp_extract(l, '\\sId="([^"]*)"', 1) AS id_raw,
    regexp_extract(l, '\\sPostTypeId="([^"]*)"', 1) AS type_raw,
    CASE WHEN regexp_matches(l, '\\sCreationDate="') THEN regexp_extract(l, '\\sCreationDate="([^"]*)"', 1) END AS creation_date,
    regexp_extract(l, '\\sScore="([^"]*)"', 1) AS score_raw,
    CASE WHEN regexp_matches(l, '\\sTitle="') THEN """ + _DECODE.format(x="regexp_extract(l, '\\sTitle=\"([^\"]*)\"', 1)") + """ END AS title,
    CASE WHEN regexp_matches(l, '\\sTags="') THEN """ + _DECODE.format(x="regexp_extract(l, '\\sTags=\"([^\"]*)\"', 1)") + """ END AS tags_raw,
    regexp_extract(l, '\\sParentId="([^"]*)"', 1) AS parent_raw
  FROM rows
),
posts AS (
  SELECT TRY_CAST(NULLIF(id_raw, '') AS BIGINT) AS post_id,
         TRY_CAST(NULLIF(type_raw, '') AS INTEGER) AS post_type,
         creation_date,
         TRY_CAST(NULLIF(score_raw, '') AS INTEGER) AS score,
         title,
         CASE WHEN tags_raw IS NOT NULL THEN list_filter(
           string_split(substring(tags_raw, 2, greatest(length(tags_raw) - 2, 0)), '><'),
           lambda t: t <> '') END AS tags,
         TRY_CAST(NULLIF(parent_raw, '') AS BIGINT) AS parent_id
  FROM attrs
)"""

POST_ROWS_SQL = "WITH " + POSTS_SQL + "\nSELECT * FROM posts"

TAG_YEAR_COUNTS_SQL = "WITH " + POSTS_SQL + """,
tagged AS (SELECT substring(creation_date, 1, 4) AS year, unnest(tags) AS tag FROM posts WHERE tags IS NOT NULL)
SELECT year, tag, count(*) AS count FROM tagged GROUP BY year, tag
"""

TOP_TAGS_BY_YEAR_SQL = "WITH " + POSTS_SQL + """,
tagged AS (SELECT substring(creation_date, 1, 4) AS year, unnest(tags) AS tag FROM posts WHERE tags IS NOT NULL),
counted AS (SELECT year, tag, count(*) AS count FROM tagged WHERE year IN ('2010', '2016') GROUP BY year, tag),
ranked AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY count DESC, tag ASC) AS rn FROM counted)
SELECT year, tag, count FROM ranked WHERE rn <= 10
"""

TAG_RESPONSE_TIMES_SQL = "WITH " + POSTS_SQL + """,
timed AS (SELECT *, epoch_us(TRY_CAST(creation_date AS TIMESTAMP)) AS t FROM (SELECT DISTINCT * FROM posts)
          WHERE regexp_full_match(creation_date, '\\d{4}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\d(\\.\\d+)?')),
asked AS (SELECT row_number() OVER () AS n, * FROM timed WHERE post_type = 1 AND t IS NOT NULL),
waits AS (SELECT q.n, min(a.t) - any_value(q.t) AS wait FROM asked q JOIN timed a
          ON a.post_type = 2 AND a.parent_id = q.post_id AND a.t >= q.t GROUP BY q.n),
tagged AS (SELECT DISTINCT q.n, substring(creation_date, 1, 4) AS year, unnest(tags) AS tag, wait
           FROM asked q LEFT JOIN waits w ON w.n = q.n)
SELECT year, tag, count(*) AS questions, count(wait) AS answered, median(wait) / 3600000000 AS median_hours
FROM tagged GROUP BY year, tag
"""

# All subsets of each question's tags; a subset is a number whose binary digits pick the tags.
TAG_RULES_SQL = "WITH " + POSTS_SQL + """,
asked AS (SELECT list_sort(list_distinct(tags)) AS tags FROM (SELECT DISTINCT * FROM posts) WHERE post_type = 1 AND len(tags) > 0),
total AS (SELECT count(*) AS total FROM asked),
picks AS (SELECT tags, unnest(range(1, CAST(pow(2, len(tags)) AS BIGINT))) AS pick FROM asked),
sets AS (SELECT [x for x, i in tags if (pick >> (i - 1)) % 2 = 1] AS items, count(*) AS n FROM picks GROUP BY ALL),
rules AS (SELECT items, n AS together, unnest(items) AS suggested FROM sets, total
          WHERE len(items) > 1 AND n >= 2 AND n >= 0.001 * total)
SELECT g.items AS given, suggested, together, together / g.n AS confidence, together / g.n / (s.n / total) AS lift
FROM rules r JOIN sets g ON g.items = list_filter(r.items, lambda x: x <> suggested) JOIN sets s ON s.items = [suggested], total
WHERE together / g.n >= 0.2
"""
