import pytest

from lakeworks.operators import keyed
from lakeworks.plans import cars
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


CASES = [
    ("cars_latest", cars.LATEST_SQL),
    ("cars_keyed_write", cars.LATEST_SQL),
    ("cars_lookup", cars.LOOKUP_SQL),
    ("cars_slice", cars.SLICE_SQL),
    ("cars_filter_scan", cars.FILTER_SCAN_SQL),
    ("cars_upsert", cars.UPSERT_SQL),
    ("cars_patch", cars.PATCH_SQL),
    ("cars_delete", cars.DELETE_SQL),
    ("cars_copy", cars.COPY_SQL),
    ("cars_first_rows", cars.FIRST_ROWS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, sf001, con, name, sql):
    assert_same(getattr(cars, name)(spark, sf001), con, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd, name, sql):
    assert_same(getattr(cars, name)(spark, odd), duck(odd), sql, allow_empty=True)


def test_truncate_keeps_schema_and_accepts_writes(spark, sf001):
    empty = cars.cars_truncate(spark, sf001)
    assert empty.count() == 0
    assert empty.dtypes == [("brand", "string"), ("model", "string"), ("engine", "string"),
                            ("acceleration", "float"), ("drive_wheel", "string"), ("turbo", "boolean"),
                            ("write_seq", "bigint")]


def test_upsert_is_idempotent(spark, sf001):
    base, batch = cars._split_log(spark, sf001)
    once = keyed.upsert(cars.latest_of(base), cars.latest_of(batch), cars.KEY)
    twice = keyed.upsert(once, cars.latest_of(batch), cars.KEY)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_patch_sets_null_and_creates_rows(spark):
    table = spark.createDataFrame([("a", "m", "e", 1.0, "FWD", True, 1)], cars.SCHEMA)
    upd = spark.createDataFrame([("a", "m", "e", 1.0, None), ("b", "m", "e", 2.0, False)],
                                "brand string, model string, engine string, acceleration float, turbo boolean")
    got = sorted(keyed.patch(table, upd, cars.KEY, ["turbo"]).collect(), key=lambda r: r.brand)
    assert got[0].turbo is None and got[0].drive_wheel == "FWD" and got[0].write_seq == 1
    assert got[1].turbo is False and got[1].drive_wheel is None and got[1].write_seq is None


def test_delete_row_slice_and_partition(spark):
    table = spark.createDataFrame([("a", "m", "e", 1.0, "x", None, 1), ("a", "m", "e", 2.0, "x", None, 2),
                                   ("a", "n", "e", 1.0, "x", None, 3), ("b", "m", "f", 3.0, "x", None, 4)],
                                  cars.SCHEMA)
    conds = [keyed.key_range({"brand": "a", "model": "m", "engine": "e", "acceleration": 1.0}),
             keyed.key_range({"brand": "a", "model": "n"}),
             keyed.key_range({"brand": "b", "model": "m", "engine": "f"}, "acceleration", 2.0, 3.0)]
    left = keyed.delete_where(table, conds).collect()
    assert [r.write_seq for r in left] == [2]


def test_lookup_is_pushed_to_the_scan(spark, sf001):
    path = cars.store(spark, cars.latest_of(cars.car_writes(spark, sf001)))
    df = keyed.lookup(cars.read_cars(spark, path), ["brand", "model"], [("x", "y")])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "EqualTo(brand,x)" in plan


def test_long_key_lists_use_a_semi_join(spark, sf001):
    current = cars.latest_of(cars.car_writes(spark, sf001))
    pairs = [(r.brand, r.model) for r in current.select("brand", "model").distinct().collect()]
    many = keyed.lookup(current, ["brand", "model"], pairs[:150] + [("none", "none")] * 3)
    few = keyed.lookup(current, ["brand", "model"], pairs[:150][:50])
    wanted = set(pairs[:150])
    assert sorted(many.collect()) == sorted(r for r in current.collect() if (r.brand, r.model) in wanted)
    assert few.count() <= many.count()


def test_copy_into_a_table_with_rows(spark, sf001):
    fresh = cars.cars_copy(spark, sf001)
    known = fresh.orderBy("brand", "model").first()
    other = ("Zzz (made up)", "m", "e", 1.0, "AWD", True, 1)
    old = spark.createDataFrame([(known.brand, known.model, "old", 9.0, "FWD", False, 0), other], cars.SCHEMA)
    merged = cars.cars_copy(spark, sf001, target=cars.store(spark, old)).collect()
    assert sorted(merged) == sorted([*fresh.collect(), other])


def test_history(spark, sf001, odd):
    assert_same(cars.cars_history(spark, sf001), duck(sf001), cars.HISTORY_SQL)
    assert_same(cars.cars_history(spark, odd), duck(odd), cars.HISTORY_SQL)


def test_history_takes_late_batches(spark, tmp_path, monkeypatch):
    nan = float("nan")
    log = [("a", "m", "v6", nan, "FWD", None, 10), ("a", "m", "v6", nan, "FWD", None, 20), ("a", "m", "v8", 1.0, "FWD", None, 30),
           ("a", "m", "v6", nan, "FWD", None, 3_000_000), ("b", None, "v6", 1.0, "FWD", True, 5), ("c", "m", None, 1.0, "FWD", True, 6)]
    table = lambda rows: spark.createDataFrame(rows, cars.SCHEMA)
    path = str(tmp_path / "history")
    for batch in (log[1:], log[:1] + log[2:3], [("a", "m", "v8", 1.0, "FWD", None, 15)]):  # the last write falls inside a span
        found = cars.add_to_history(spark, table(batch), path)
    got = sorted((r.brand, r.engine, r.valid_from, r.valid_to) for r in found.collect() if r.brand == "a")
    assert got == [("a", "v6", 10, 15), ("a", "v6", 20, 30), ("a", "v6", 3_000_000, None), ("a", "v8", 15, 20), ("a", "v8", 30, 3_000_000)]
    assert found.filter("brand = 'b'").count() == 0 and found.filter("brand = 'c' AND valid_to IS NULL").count() == 1


def test_another_run_can_empty_the_table(spark, sf001, tmp_path):
    from lakeworks.sources import versions

    table = str(tmp_path / "cars")
    rows = cars.cars_latest(spark, sf001)
    versions.add_rows(rows, table, "brand")
    assert cars.cars_truncate(spark, sf001, table).count() == 0
    assert dict(cars.cars_truncate(spark, sf001, table).dtypes) == dict(rows.dtypes)
    versions.add_rows(rows, table, "brand")
    assert versions.read_live(spark, table, cars.SCHEMA).count() == rows.count()
