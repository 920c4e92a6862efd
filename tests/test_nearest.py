"""Nearest neighbours on the globe against comparing all points."""

import math
import os
import random

import pytest

from lakeworks.operators import nearest as search
from lakeworks.operators.nearest import nearest
from lakeworks.plans import airfields
from tests.conftest import data_root
from tests.oracle import assert_same, duck


def by_brute_force(points, k):
    def metres(a, b):
        (ax, ay), (bx, by) = (map(math.radians, p[1:]) for p in (a, b))
        h = math.sin((by - ay) / 2) ** 2 + math.cos(ay) * math.cos(by) * math.sin((bx - ax) / 2) ** 2
        return round(2 * 6_371_000 * math.asin(min(1, math.sqrt(h))))

    return sorted((a[0], rank, b, d) for a in points
                  for rank, (d, b) in enumerate(sorted((metres(a, b), b[0]) for b in points if b[0] != a[0])[:k], 1))


def place(rng):
    return rng.choice([
        (rng.uniform(-180, 180), rng.choice([90.0, -90.0, 89.999, -89.99])),  # the poles, under any longitude
        (rng.choice([180.0, -180.0, 179.999, -179.99]), rng.uniform(-80, 80)),
        (rng.gauss(10, 0.001), rng.gauss(50, 0.001)),  # a crowd
        (10.0, 50.0),  # one place shared by many
        (rng.uniform(-180, 180), math.degrees(math.asin(rng.uniform(-1, 1))))])


@pytest.mark.parametrize("n, k, crowded", [(400, 3, 16), (150, 5, 256), (3, 3, 256), (1, 3, 256)])
def test_equals_brute_force_at_poles_and_meridian(spark, monkeypatch, n, k, crowded):
    monkeypatch.setattr(search, "CROWDED", crowded)
    rng = random.Random(n)
    points = [(f"p{i:03}", *place(rng)) for i in range(n)]
    table = spark.createDataFrame(points + [("nowhere", None, 1.0)], "id string, longitude double, latitude double")
    got = sorted((r.id, r["rank"], r.near.id, r.distance_m) for r in nearest(table, ["id"], k).collect())
    assert got == by_brute_force(points, k)


def test_join_is_by_cell(spark):
    table = spark.createDataFrame([("a", 1.0, 1.0), ("b", 2.0, 2.0)], "id string, longitude double, latitude double")
    plan = nearest(table, ["id"], 1)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_nearest_airfields(spark, folder):
    tables = os.path.join(data_root(), folder)
    assert_same(airfields.nearest_airfields(spark, tables), duck(tables), airfields.NEAREST_SQL)
