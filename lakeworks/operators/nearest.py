"""Exact nearest neighbours on the globe by a widening search of cells.

Points lie on a sphere in space that is cut into cubes.  All points within a cube's width of
a place are in its own cube or the 26 around it, so an equi-join on cubes finds them.  Places
whose neighbours are not all certain by then search again in wider cubes; the first
width is taken from the data, so that no cube is crowded.  Points at one place are
searched once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.geo import EARTH_RADIUS, great_circle, on_sphere
from lakeworks.operators.ranking import top_k_per_group
from lakeworks.session import shared_root

WIDTHS = [2.0 / 4 ** n for n in range(11)]  # of cubes, from the whole sphere down to some ten metres
CROWDED = 256  # places in a cube


def _cube(width: float) -> list[Column]:
    return [F.floor(F.col(c) / width) for c in ("x", "y", "z")]


def _first_width(places: DataFrame) -> int:
    """The widest cubes of which none is crowded, as a position in WIDTHS."""
    cubes = F.array(*[F.struct(F.lit(n).alias("n"), *[c.alias(a) for c, a in zip(_cube(w), "abc")])
                      for n, w in enumerate(WIDTHS)])
    fullest = (places.select(F.explode(cubes).alias("c")).groupBy("c").count()
               .groupBy("c.n").agg(F.max("count").alias("most")))
    fits = fullest.filter(F.col("most") <= CROWDED).agg(F.min("n")).first()[0]
    return len(WIDTHS) - 1 if fits is None else fits


def nearest(points: DataFrame, key: Sequence[str], k: int, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """(key, rank, near, distance_m): the ``k`` nearest other points of every point.

    ``key`` columns tell points apart, and ``near`` is a struct of the neighbour's.  Distances are in
    whole metres, and equal ones go by key.  Points without coordinates take no part.
    """
    shared_root(points.sparkSession)
    points = points.select(*key, F.col(lon).alias("lon"), F.col(lat).alias("lat")).dropna(subset=["lon", "lat"]).checkpoint()
    # Only the first k + 1 points of a place can be anyone's neighbours there.
    first = top_k_per_group(points, ["lon", "lat"], [F.col(c).asc() for c in key], k + 1)
    places = (first.groupBy("lon", "lat").agg(F.collect_list(F.struct(*key)).alias("here"))
              .withColumns(dict(zip("xyz", on_sphere(F.col("lon"), F.col("lat"))))).checkpoint(eager=True))
    around = F.array(*[F.struct(*[F.lit(d).alias(a) for d, a in zip((x, y, z), "abc")])
                       for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)])
    found, asking = [], places.select("lon", "lat", "x", "y", "z")
    for width in WIDTHS[_first_width(places)::-1]:
        cells = places.select(F.col("lon").alias("_lon"), F.col("lat").alias("_lat"), "here",
                              *[c.alias(a) for c, a in zip(_cube(width), "abc")])
        seen = (asking.select("*", F.explode(around).alias("_d"))
                .select("lon", "lat", "x", "y", "z", *[(c + F.col(f"_d.{a}")).alias(a) for c, a in zip(_cube(width), "abc")])
                .join(cells, ["a", "b", "c"])
                .withColumn("distance_m", F.round(great_circle(F.col("lon"), F.col("lat"), F.col("_lon"), F.col("_lat"))).cast("long"))
                .select("lon", "lat", "x", "y", "z", "distance_m", F.explode("here").alias("near")))
        best = (top_k_per_group(seen, ["lon", "lat"], [F.col("distance_m").asc(), F.col("near").asc()], k + 1)
                .groupBy("lon", "lat", "x", "y", "z")
                .agg(F.sort_array(F.collect_list(F.struct("distance_m", "near"))).alias("best")).checkpoint(eager=True))
        # All points up to this distance have been seen; one metre makes up for rounding.
        reach = 2 * EARTH_RADIUS * math.asin(min(1.0, width / 2)) - 1
        sure = F.lit(width == WIDTHS[0]) | ((F.size("best") > k) & (F.element_at("best", -1)["distance_m"] <= reach))
        found.append(best.filter(sure).select("lon", "lat", "best"))
        asking = best.filter(~sure).drop("best")
        if asking.isEmpty():
            break
    itself = F.struct(*key)
    others = F.slice(F.filter("best", lambda b: b["near"] != itself), 1, k)
    return (points.join(reduce(DataFrame.unionByName, found), ["lon", "lat"])
            .select(*key, F.posexplode(others).alias("n", "b"))
            .select(*key, (F.col("n") + 1).alias("rank"), "b.near", "b.distance_m"))
