"""Film catalogue jobs over ``films`` and ``film_ratings``.

Raw titles are cleaned into (movieid, title, year, genre set) and stored as
query-shaped keyed tables: by title, by genre (one folder per genre, sorted by
year descending), and by genre with mean ratings.  Rating summaries, top films
per genre and ordered exports run on the same rows.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators import keyed
from lakeworks.operators.ranking import top_k_per_group
from lakeworks.operators.ratings import fit_ratings
from lakeworks.session import job_dir, replace_mode, shared_root
from lakeworks.sources.tables import read_table

log = logging.getLogger(__name__)

CLEAN_SCHEMA = "movieid bigint, title string, year int, genres array<string>"
BY_GENRE_SCHEMA = "year int, movieid bigint, title string, genre string"
BY_GENRE_RATING_SCHEMA = "year int, movieid bigint, rating double, title string, genre string"
NO_GENRES = "(no genres listed)"
_YEAR_SUFFIX = r"\(([0-9]{4})\)\z"


def clean_title(title: Column) -> Column:
    """Apply the title clean-up steps in order (see :func:`clean_films`)."""
    t = F.regexp_replace(title, "\u00a0", "")
    t = F.regexp_replace(t, r"\([^0-9]+\)\z", "")   # longest digit-free "(...)" suffix
    t = F.regexp_replace(t, '"+', '"')
    t = F.regexp_replace(t, r"\)+", ")")
    t = F.regexp_replace(t, '^"', "")
    t = F.regexp_replace(t, '"\\z', "")
    return F.rtrim(t)


def clean_films(films: DataFrame) -> DataFrame:
    """(movieid, title, year, genres) for films with a ``(yyyy)`` year and a genre list.

    Title steps: delete every U+00A0; delete the longest digit-free ``(...)``
    suffix; collapse runs of ``"`` and of ``)``; delete one leading and one
    trailing ``"``; remove trailing spaces.  The title must then end in
    ``(dddd)``, which gives the year; the title is the text before it, trimmed,
    and must not be empty.  Genres are the distinct pipe-separated parts, sorted.
    """
    t = clean_title(F.col("title"))
    staged = films.select(F.col("movieId").alias("movieid"), t.alias("_t"), "genres")
    kept = staged.filter(F.col("_t").rlike(_YEAR_SUFFIX)
                         & F.col("genres").isNotNull() & (F.col("genres") != F.lit(NO_GENRES)))
    out = kept.select(
        "movieid",
        F.trim(F.regexp_replace("_t", _YEAR_SUFFIX, "")).alias("title"),
        F.regexp_extract("_t", _YEAR_SUFFIX, 1).try_cast("int").alias("year"),
        F.array_sort(F.array_distinct(F.split("genres", r"\|", -1))).alias("genres"))
    return out.filter(F.col("title") != F.lit(""))


def films(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "films")


def ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "film_ratings")


def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_films(films(spark, tables_dir))


def movies_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the catalogue, store it keyed by (title; year, movieid), log the count, read it back."""
    path = job_dir(spark, "movies")
    report = keyed.write_keyed(cleaned(spark, tables_dir), path, ["title"],
                               [F.col("year"), F.col("movieid")])
    log.info("stored films: %d", report["rows"])
    return keyed.read_keyed(spark, path, CLEAN_SCHEMA)


def by_genre(clean: DataFrame) -> DataFrame:
    return clean.select(F.explode("genres").alias("genre"), "year", "movieid", "title")


def store_by_genre(spark: SparkSession, tables_dir: str) -> str:
    """Per-genre table: one folder per genre, sorted by year descending, then movieid."""
    path = job_dir(spark, "movies_by_genre")
    keyed.write_keyed(by_genre(cleaned(spark, tables_dir)), path, ["genre"],
                      [F.col("year").desc(), F.col("movieid")], folders=True)
    return path


def movies_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = store_by_genre(spark, tables_dir)
    return keyed.read_keyed(spark, path, BY_GENRE_SCHEMA).select("genre", "year", "movieid", "title")


def genre_year_count(spark: SparkSession, tables_dir: str, genre: str = "Horror",
                     lo: int = 1980, hi: int = 1990, table: str | None = None) -> DataFrame:
    """Films of one genre in [lo, hi], counted from that genre's folder of the per-genre table."""
    rows = keyed.read_keyed_partition(spark, table or store_by_genre(spark, tables_dir), BY_GENRE_SCHEMA, {"genre": genre})
    return (rows.filter(F.col("year").between(lo, hi))
            .agg(F.count(F.lit(1)).alias("n")))


def movies_genre_contains(spark: SparkSession, tables_dir: str, genre: str = "Horror",
                          lo: int = 1980, hi: int = 1990) -> DataFrame:
    """The same count asked of the unexploded films by set membership."""
    return (cleaned(spark, tables_dir)
            .filter(F.array_contains("genres", genre) & F.col("year").between(lo, hi))
            .agg(F.count(F.lit(1)).alias("n")))


def film_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(movieId, n_ratings, mean_rating) over all rating rows, repeats included."""
    return ratings(spark, tables_dir).groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))


def genre_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(genre, year, movieid, rating, title, n_ratings) for rated films, one row per genre."""
    stats = film_stats(spark, tables_dir).withColumnRenamed("movieId", "movieid")
    rated = cleaned(spark, tables_dir).join(stats, "movieid")
    return rated.select(F.explode("genres").alias("genre"), "year", "movieid",
                        F.col("mean_rating").alias("rating"), "title", "n_ratings")


def movies_by_genre_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store rated films per genre sorted by year, rating descending, movieid; read back."""
    path = job_dir(spark, "movies_by_genre_rating")
    keyed.write_keyed(genre_ratings(spark, tables_dir).drop("n_ratings"), path, ["genre"],
                      [F.col("year"), F.col("rating").desc(), F.col("movieid")], folders=True)
    return (keyed.read_keyed(spark, path, BY_GENRE_RATING_SCHEMA)
            .select("genre", "year", "movieid", "rating", "title"))


def genre_rating_summary(spark: SparkSession, tables_dir: str, genre: str = "Sci-Fi",
                         lo: int = 2000, hi: int = 2099) -> DataFrame:
    """Min, plain mean and max of film mean ratings for one genre and year range."""
    rows = genre_ratings(spark, tables_dir).filter(
        (F.col("genre") == F.lit(genre)) & F.col("year").between(lo, hi))
    return rows.agg(F.min("rating").alias("min_rating"), F.avg("rating").alias("avg_rating"),
                    F.max("rating").alias("max_rating"))


def top_films_per_genre(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k best-rated films of each genre; ties by rating count, then movieid."""
    ranked = top_k_per_group(genre_ratings(spark, tables_dir), ["genre"],
                             [F.col("rating").desc(), F.col("n_ratings").desc(), F.col("movieid").asc()],
                             k, rank_name="rank")
    return ranked.select("genre", F.col("rank").cast("int").alias("rank"), "movieid", "title", "rating",
                         "n_ratings")


def film_mean_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return film_stats(spark, tables_dir)


def rating_min_avg_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings(spark, tables_dir).agg(F.min("rating").alias("min_rating"),
                                          F.avg("rating").alias("avg_rating"),
                                          F.max("rating").alias("max_rating"))


def film_high_rating_counts(spark: SparkSession, tables_dir: str, threshold: float = 4.0) -> DataFrame:
    """Every catalogue film with its number of ratings >= threshold (0 when none).

    Ratings are counted per film before the join, so a heavily rated film costs
    one row on the join's build side.
    """
    high = (ratings(spark, tables_dir).filter(F.col("rating") >= F.lit(threshold))
            .groupBy("movieId").agg(F.count(F.lit(1)).alias("high_n")))
    return (films(spark, tables_dir).join(high, "movieId", "left")
            .select("movieId", "title", F.coalesce("high_n", F.lit(0)).alias("high_n")))


def rating_order() -> list[Column]:
    return [F.col("movieId").asc(), F.col("rating").desc(), F.col("userId").asc(), F.col("timestamp").asc()]


def ratings_sorted(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """All rating rows in (movieId, rating desc, userId, timestamp) order.

    The global sort range-partitions the rows, so the part files written, taken
    in name order, hold the rows in order.  The rows are sorted once: the checkpoint that
    the files are written from is also what is returned.
    """
    shared_root(spark)
    path = path or job_dir(spark, "ratings_sorted")
    rows = ratings(spark, tables_dir).select("movieId", "rating", "userId", "timestamp")
    ordered = rows.orderBy(*rating_order()).checkpoint()
    ordered.write.mode(replace_mode(path)).parquet(path)
    return ordered


FILM_SCHEMA = "movieId bigint, title string, genres string"


def films_csv_roundtrip(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The film catalogue written as CSV with a header line and read back with its types declared."""
    path = path or job_dir(spark, "films_csv")
    exact = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    rows = read_table(spark, tables_dir, "films").select("movieId", "title", "genres")
    rows.write.mode(replace_mode(path)).options(**exact).csv(path)
    empty = "\0empty\0"  # stands for a quoted empty field while reading, which would else turn NULL
    back = spark.read.schema(FILM_SCHEMA).options(**exact, multiLine="true", emptyValue=empty).csv(path)
    return back.replace(empty, "", ["title", "genres"])


def latest_user_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's current rating of each film: latest timestamp, then highest rating."""
    best = F.max(F.struct("timestamp", "rating")).alias("_b")
    return (ratings(spark, tables_dir).groupBy("userId", "movieId").agg(best)
            .select("userId", "movieId", F.col("_b.rating").alias("rating"),
                    F.col("_b.timestamp").alias("timestamp")))


def as_pairs(rows: DataFrame) -> DataFrame:
    return rows.withColumnsRenamed({"userId": "user", "movieId": "item"})


def film_rating_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's last rating next to what a model expects that has not seen it.

    Users with a single rating keep it for training.  The error is logged beside that of
    always predicting the mean, which tells whether the model has learnt anything.
    """
    shared_root(spark)
    current = latest_user_ratings(spark, tables_dir)
    last = current.groupBy("userId").agg(F.max(F.struct("timestamp", "movieId")).alias("_last"), F.count("*").alias("_n"))
    held = F.when(F.col("_n") > 1, F.col("_last.movieId") == F.col("movieId")).otherwise(False)
    rows = as_pairs(current.join(last, "userId").withColumn("held", held).select("userId", "movieId", "rating", "held")).checkpoint()
    model = fit_ratings(rows.filter("NOT held"))
    found = model.predict(rows.filter("held").drop("held")).select(
        F.col("user").alias("userId"), F.col("item").alias("movieId"), "rating", "prediction").checkpoint()
    error = prediction_error(found, model.mean)
    log.info("held-out ratings: error %s, that of the mean %s", error["model"], error["mean"])
    return found


def prediction_error(predictions: DataFrame, mean: float) -> dict:
    """Root mean square errors of ``prediction`` and of always predicting ``mean``; NULL without rows."""
    rmse = lambda guess: F.sqrt(F.avg(F.pow(F.col("rating") - guess, 2)))
    return predictions.agg(rmse(F.col("prediction")).alias("model"), rmse(F.lit(mean)).alias("mean")).first().asDict()


def film_recommendations(spark: SparkSession, tables_dir: str, users: Sequence[int] | None = None, k: int = 10) -> DataFrame:
    """The ``k`` films that each of ``users`` would rate highest among those they have not rated.

    By default the users are the ten who have rated most films.
    """
    rated = as_pairs(latest_user_ratings(spark, tables_dir))
    if users is None:
        users = [r.user for r in rated.groupBy("user").count().orderBy(F.desc("count"), "user").limit(10).collect()]
    catalogue = films(spark, tables_dir).select(F.col("movieId").alias("item"), "title")
    best = fit_ratings(rated).recommend(users, catalogue, rated, k)
    return best.join(catalogue, "item").select(
        F.col("user").alias("userId"), "rank", F.col("item").alias("movieId"), "title", "prediction")


# Reference SQL (DuckDB).
CLEAN_SQL = r"""
clean0 AS (
  SELECT movieId AS movieid, genres,
    rtrim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
      regexp_replace(replace(title, chr(160), ''), '\([^0-9]+\)$', ''),
      '"+', '"', 'g'), '\)+', ')', 'g'), '^"', ''), '"$', ''), ' ') AS t
  FROM films
),
clean AS (
  SELECT movieid, trim(regexp_replace(t, '\([0-9]{4}\)$', ''), ' ') AS title,
         CAST(regexp_extract(t, '\(([0-9]{4})\)$', 1) AS INTEGER) AS year,
         list_sort(list_distinct(string_split(genres, '|'))) AS genres
  FROM clean0
  WHERE regexp_matches(t, '\([0-9]{4}\)$') AND genres IS NOT NULL AND genres <> '(no genres listed)'
    AND trim(regexp_replace(t, '\([0-9]{4}\)$', ''), ' ') <> ''
)"""
MOVIES_CLEAN_SQL = "WITH " + CLEAN_SQL + "\nSELECT * FROM clean"
MOVIES_BY_GENRE_SQL = "WITH " + CLEAN_SQL + """
SELECT genre, year, movieid, title FROM (SELECT unnest(genres) AS genre, year, movieid, title FROM clean)
"""
GENRE_YEAR_COUNT_SQL = "WITH " + CLEAN_SQL + """
SELECT count(*) AS n FROM clean WHERE list_contains(genres, 'Horror') AND year BETWEEN 1980 AND 1990
"""
_RATED_SQL = "WITH " + CLEAN_SQL + """,
stats AS (SELECT movieId, count(*) AS n_ratings, avg(rating) AS rating FROM film_ratings GROUP BY movieId),
rated AS (SELECT unnest(c.genres) AS genre, c.year, c.movieid, s.rating, c.title, s.n_ratings
          FROM clean c JOIN stats s ON c.movieid = s.movieId)
"""
MOVIES_BY_GENRE_RATING_SQL = _RATED_SQL + "SELECT genre, year, movieid, rating, title FROM rated"
GENRE_RATING_SUMMARY_SQL = _RATED_SQL + """
SELECT min(rating) AS min_rating, avg(rating) AS avg_rating, max(rating) AS max_rating FROM rated
WHERE genre = 'Sci-Fi' AND year BETWEEN 2000 AND 2099
"""
TOP_FILMS_SQL = _RATED_SQL + """
SELECT genre, rank, movieid, title, rating, n_ratings FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY genre ORDER BY rating DESC, n_ratings DESC, movieid) AS INTEGER) AS rank
  FROM rated) WHERE rank <= 10
"""
FILM_MEAN_RATING_SQL = "SELECT movieId, count(*) AS n_ratings, avg(rating) AS mean_rating FROM film_ratings GROUP BY movieId"
RATING_MIN_AVG_MAX_SQL = "SELECT min(rating) AS min_rating, avg(rating) AS avg_rating, max(rating) AS max_rating FROM film_ratings"
HIGH_RATING_COUNTS_SQL = """
SELECT f.movieId, f.title, count(r.movieId) AS high_n FROM films f
LEFT JOIN film_ratings r ON r.movieId = f.movieId AND r.rating >= 4.0 GROUP BY f.movieId, f.title
"""
RATINGS_SORTED_SQL = """
SELECT movieId, rating, userId, timestamp FROM film_ratings ORDER BY movieId, rating DESC, userId, timestamp
"""
LATEST_USER_RATINGS_SQL = """
SELECT userId, movieId, arg_max(rating, (timestamp, rating)) AS rating, max(timestamp) AS timestamp
FROM film_ratings GROUP BY userId, movieId
"""

FILMS_SQL = "SELECT movieId, title, genres FROM films"
