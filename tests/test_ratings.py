"""The rating model: it learns tastes that exist, and stays near the mean where there are none."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeworks.operators.ratings import fit_ratings, numbered
from lakeworks.plans import movies

SCHEMA = "user bigint, item bigint, rating double"
BIG = 5_000_000_000  # ids beyond 32 bits


def made_up_ratings(seed=3, users=120, items=80, share=0.4):
    """Users who like one half of the items and dislike the other."""
    rng = np.random.default_rng(seed)
    side, kind = rng.choice([-1, 1], users), rng.choice([-1, 1], items)
    pairs = [(u, i) for u in range(users) for i in range(items) if rng.random() < share]
    rows = [(BIG + u, i, float(np.clip(3 + 1.5 * side[u] * kind[i] + rng.normal(0, 0.3), 0.5, 5))) for u, i in pairs]
    return rows, side, kind


def test_learns_tastes_and_recommends_by_them(spark):
    rows, side, kind = made_up_ratings()
    table = spark.createDataFrame(rows, SCHEMA)
    apart = F.pmod(F.hash("user", "item"), F.lit(5)) == 0
    model = fit_ratings(table.filter(~apart))
    error = model.predict(table.filter(apart)).agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)))).first()[0]
    assert error < 0.8  # the mean alone is off by 1.5
    items = spark.createDataFrame([(i,) for i in [*range(80), 999]], "item bigint")
    best = model.recommend([BIG, BIG + 1, 12345], items, table, 10).collect()
    rated = {(u, i) for u, i, _ in rows}
    for user in (BIG, BIG + 1, 12345):
        mine = sorted((r for r in best if r.user == user), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 11))
        assert [r.prediction for r in mine] == sorted((r.prediction for r in mine), reverse=True)
        assert not any((user, r.item) in rated for r in mine)
    liked = [side[r.user - BIG] * kind[r.item] for r in best if r.user >= BIG and r.item < 80]
    assert np.mean(liked) > 0.8


def test_unknown_users_and_items_have_predictions(spark):
    pairs = spark.createDataFrame([(1, 77, "x"), (88, 1, "y"), (88, 77, "z"), (1, None, "v")], "user bigint, item bigint, note string")
    for rows in ([], [(1, 1, 5.0)], made_up_ratings(users=9, items=9)[0]):
        found = fit_ratings(spark.createDataFrame(rows, SCHEMA)).predict(pairs).collect()
        assert len(found) == 4 and all(0.5 <= r.prediction <= 5 for r in found)


def test_numbers_have_no_gaps(spark):
    keys = spark.range(0, 5000, 7).select((F.col("id") * BIG).alias("key"))
    assert sorted(r.n for r in numbered(keys, "key", "n").collect()) == list(range(715))


def test_held_out_film_ratings(spark, sf001):
    found = movies.film_rating_predictions(spark, sf001)
    last = {}
    for r in movies.latest_user_ratings(spark, sf001).collect():
        last.setdefault(r.userId, []).append((r.timestamp, r.movieId, r.rating))
    want = sorted((u, *max(rows)[1:]) for u, rows in last.items() if len(rows) > 1)
    assert sorted((r.userId, r.movieId, r.rating) for r in found.collect()) == want
    error = movies.prediction_error(found, 3.66)
    assert error["model"] <= 1.05 * error["mean"]


def test_recommended_films_are_unrated(spark, sf001):
    best = movies.film_recommendations(spark, sf001, users=[3, 4, -1])
    assert best.groupBy("userId").count().filter("count = 10").count() == 3
    assert best.join(movies.latest_user_ratings(spark, sf001), ["userId", "movieId"]).count() == 0
