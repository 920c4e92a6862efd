import pytest

from lakeworks.plans import movies
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


CASES = [
    ("movies_clean", movies.MOVIES_CLEAN_SQL),
    ("movies_by_genre", movies.MOVIES_BY_GENRE_SQL),
    ("genre_year_count", movies.GENRE_YEAR_COUNT_SQL),
    ("movies_genre_contains", movies.GENRE_YEAR_COUNT_SQL),
    ("movies_by_genre_rating", movies.MOVIES_BY_GENRE_RATING_SQL),
    ("genre_rating_summary", movies.GENRE_RATING_SUMMARY_SQL),
    ("top_films_per_genre", movies.TOP_FILMS_SQL),
    ("film_mean_rating", movies.FILM_MEAN_RATING_SQL),
    ("rating_min_avg_max", movies.RATING_MIN_AVG_MAX_SQL),
    ("film_high_rating_counts", movies.HIGH_RATING_COUNTS_SQL),
    ("ratings_sorted", movies.RATINGS_SORTED_SQL),
    ("latest_user_ratings", movies.LATEST_USER_RATINGS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, sf001, con, name, sql):
    assert_same(getattr(movies, name)(spark, sf001), con, sql)


@pytest.mark.parametrize("name,sql", CASES[:2] + CASES[4:5], ids=["clean", "by_genre", "by_genre_rating"])
def test_odd_rows(spark, odd, name, sql):
    assert_same(getattr(movies, name)(spark, odd), duck(odd), sql)


def test_title_rules(spark):
    # Made-up catalogue rows exercising each clean-up step.
    rows = [(1, 'Foo\u00a0Bar (1999) (TV)', "Drama|Comedy|Drama"),
            (10, 'Plain Title (2000)', "X"),
            (2, '""Quoted"" (2001))', "Drama"),
            (3, "(2005)", "Drama"),
            (4, "No Year", "Drama"),
            (5, "Range (2007-2009)", "Drama"),
            (6, "Spaced (2010)  ", "(no genres listed)"),
            (7, "Tail (2011) ", None),
            (8, "Two (a)(b) (2012)", "B|A"),
            (9, "Keep (x) (2013) (TV) ", "A")]
    df = spark.createDataFrame(rows, "movieId long, title string, genres string")
    got = {r.movieid: (r.title, r.year, r.genres) for r in movies.clean_films(df).collect()}
    assert got == {1: ("FooBar", 1999, ["Comedy", "Drama"]),
                   2: ('Quoted"', 2001, ["Drama"]),
                   8: ("Two (a)(b)", 2012, ["A", "B"]),
                   10: ("Plain Title", 2000, ["X"])}


def test_ratings_export_keeps_order(spark, sf001):
    df = movies.ratings_sorted(spark, sf001)
    got = [tuple(r) for r in df.collect()]
    assert got == sorted(got, key=lambda r: (r[0], -r[1], r[2], r[3]))


def test_genre_lookup_reads_one_folder(spark, sf001):
    from lakeworks.operators import keyed
    rows = keyed.read_keyed(spark, movies.store_by_genre(spark, sf001), movies.BY_GENRE_SCHEMA)
    plan = rows.filter("genre = 'Horror'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(genre" in plan


def test_ratings_are_sorted_once(spark, sf001):
    assert "Exchange" not in movies.ratings_sorted(spark, sf001)._jdf.queryExecution().executedPlan().toString()
