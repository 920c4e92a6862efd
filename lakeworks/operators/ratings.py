"""A model of users' tastes: what rating a user would give an item.

A rating is the overall mean, plus how far the item and the user usually lie from it, plus
the product of a vector of the user's and one of the item's that alternating least squares
fits to what is left.  Users or items without training ratings lack their own parts,
so every pair has a prediction.  Every tenth rating is not fitted but tells how far the
parts can be trusted: where tastes are mere chance, predictions stay near the mean.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.operators.ranking import top_k_per_group
from lakeworks.session import shared_root

LOWEST, HIGHEST = 0.5, 5.0
DAMPING = 5  # ratings at the mean that every user and item is given on top of its own
BUCKETS = 256
USERS_AT_ONCE = 100


def numbered(keys: DataFrame, key: str, name: str) -> DataFrame:
    """Distinct ``keys`` with numbers from 0 on that have no gaps, without sorting them all in one task."""
    bucket = F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")
    counts = dict(keys.groupBy(bucket).count().collect())
    starts = [0, *accumulate(counts.get(b, 0) for b in range(BUCKETS - 1))]
    nth = F.row_number().over(Window.partitionBy("_bucket").orderBy(key)) - 1
    start = F.element_at(F.array(*map(F.lit, starts)), F.col("_bucket") + 1)
    return keys.withColumn("_bucket", bucket).withColumn(name, (start + nth).cast("int")).drop("_bucket")


def _product(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x * y).cast("double")), F.lit(0.0), lambda s, x: s + x)


@dataclass
class RatingModel:
    """``users`` (user, user_shift, user_taste) and ``items`` (item, item_shift, item_taste) around ``mean``."""

    mean: float
    users: DataFrame
    items: DataFrame
    trust: float = 1.0  # the share of a pair's distance from the mean that is predicted

    def rating(self) -> Column:
        """The expected rating in a row with the columns of a user and an item, any of which may be NULL."""
        taste = _product(F.col("user_taste"), F.col("item_taste"))
        apart = sum((F.coalesce(part, F.lit(0.0)) for part in (F.col("item_shift"), taste)), F.coalesce("user_shift", F.lit(0.0)))
        return F.least(F.greatest(F.lit(self.mean) + F.lit(self.trust) * apart, F.lit(LOWEST)), F.lit(HIGHEST))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` (user, item, ...) with their ``prediction``, which is never NULL."""
        return (pairs.join(self.users, "user", "left").join(self.items, "item", "left")
                .select(*[pairs[c] for c in pairs.columns if c not in ("user", "item")], "user", "item",
                        self.rating().alias("prediction")))

    def recommend(self, users: Sequence[int], items: DataFrame, rated: DataFrame, k: int) -> DataFrame:
        """(user, rank, item, prediction): the ``k`` best of ``items`` for each user, leaving out pairs in ``rated``.

        Ties go by item.  Users are held against all items in blocks of a fixed number.
        """
        spark, users = items.sparkSession, sorted(set(users))
        parts = [spark.createDataFrame([], "user bigint, rank int, item bigint, prediction double")]
        known = items.select("item").distinct().join(self.items, "item", "left")
        for start in range(0, len(users), USERS_AT_ONCE):
            block = users[start:start + USERS_AT_ONCE]
            tastes = {r.user: r for r in self.users.filter(F.col("user").isin(block)).collect()}
            asked = F.array(*[F.struct(
                F.lit(u).cast("bigint").alias("user"), F.lit(tastes[u].user_shift if u in tastes else None).cast("double").alias("user_shift"),
                F.lit(tastes[u].user_taste if u in tastes else None).cast("array<float>").alias("user_taste")) for u in block])
            scored = (known.select("item", "item_shift", "item_taste", F.inline(asked))
                      .select("user", "item", self.rating().alias("prediction"))
                      .join(rated.filter(F.col("user").isin(block)).select("user", "item"), ["user", "item"], "left_anti"))
            parts.append(top_k_per_group(scored, ["user"], [F.col("prediction").desc(), F.col("item").asc()], k, "rank")
                         .select("user", "rank", "item", "prediction"))
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out


def fit_ratings(ratings: DataFrame, rank: int = 8, regularisation: float = 0.2, rounds: int = 8) -> RatingModel:
    """Learn from ``ratings`` (user, item, rating), which may be empty."""
    spark = ratings.sparkSession
    shared_root(spark)
    tested = F.pmod(F.xxhash64("user", "item"), F.lit(10)) == 0
    ratings = ratings.select("user", "item", "rating", tested.alias("tested")).checkpoint()
    learnt = ratings.filter("NOT tested").drop("tested")
    mean = learnt.agg(F.avg("rating")).first()[0]
    if mean is None:
        none = [spark.createDataFrame([], f"{w} bigint, {w}_shift double, {w}_taste array<float>") for w in ("user", "item")]
        return RatingModel(ratings.agg(F.avg("rating")).first()[0] or (LOWEST + HIGHEST) / 2, *none)
    model = RatingModel(mean, *_fit_parts(learnt, mean, rank, regularisation, rounds))
    apart = F.col("prediction") - mean
    slope = model.predict(ratings.filter("tested")).agg(
        F.try_divide(F.sum(apart * (F.col("rating") - mean)), F.sum(apart * apart))).first()[0]
    model.trust = min(1.0, max(0.0, slope)) if slope is not None else 1.0
    return model


def _fit_parts(ratings: DataFrame, mean: float, rank: int, regularisation: float, rounds: int) -> tuple[DataFrame, DataFrame]:
    """The user and the item table of a model around ``mean``."""
    shift = lambda rest: F.sum(rest) / (F.count("*") + DAMPING)
    items = numbered(ratings.groupBy("item").agg(shift(F.col("rating") - mean).alias("item_shift")), "item", "i").checkpoint()
    rest = ratings.join(items, "item").withColumn("rating", F.col("rating") - mean - F.col("item_shift"))
    users = numbered(rest.groupBy("user").agg(shift(F.col("rating")).alias("user_shift")), "user", "u").checkpoint()
    rest = rest.join(users, "user").select("u", "i", (F.col("rating") - F.col("user_shift")).cast("float").alias("rating"))
    als = ALS(userCol="u", itemCol="i", ratingCol="rating", rank=rank, regParam=regularisation, maxIter=rounds, seed=7)
    fitted = als.fit(rest.checkpoint())
    taste = lambda found, number, name: found.select(F.col("id").alias(number), F.col("features").alias(name))
    return (users.join(taste(fitted.userFactors, "u", "user_taste"), "u", "left").drop("u").checkpoint(),
            items.join(taste(fitted.itemFactors, "i", "item_taste"), "i", "left").drop("i").checkpoint())
