import pytest
from pyspark.sql import functions as F

from lakeworks.operators import keyed
from lakeworks.plans import airfields as af
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


CASES = [
    ("airfield_country_totals", af.COUNTRY_TOTALS_SQL),
    ("region_ident_lists", af.REGION_IDENT_LISTS_SQL),
    ("salted_ident_lists", af.COUNTRY_IDENT_LISTS_SQL),
    ("airfields_partitioned_write", af.PARTITIONED_WRITE_SQL),
    ("airfields_format_roundtrip", af.FORMAT_ROUNDTRIP_SQL),
    ("airfield_key_audit", af.KEY_AUDIT_SQL),
    ("clean_records", af.CLEAN_RECORDS_SQL),
    ("airports_prepare", af.AIRPORTS_PREPARE_SQL),
    ("airfields_in_region", af.IN_REGION_SQL),
    ("airfields_high_elevation", af.HIGH_ELEVATION_SQL),
    ("airfields_name_prefix", af.NAME_PREFIX_SQL),
    ("country_region_counts", af.COUNTRY_REGION_COUNTS_SQL),
    ("airfields_by_country_type", af.BY_COUNTRY_TYPE_SQL),
    ("country_type_grid", af.COUNTRY_TYPE_GRID_SQL),
    ("airfields_cube", af.CUBE_SQL),
    ("airfields_rollup", af.ROLLUP_SQL),
    ("points_within_box", af.POINTS_WITHIN_BOX_SQL),
    ("nearby_airfield_pairs", af.NEARBY_PAIRS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, sf001, con, name, sql):
    assert_same(getattr(af, name)(spark, sf001), con, sql, allow_empty=name == "nearby_airfield_pairs")


def test_nearby_pairs_at_larger_scale(spark):
    from tests.conftest import data_root
    sf01 = f"{data_root()}/sf0.1"
    assert_same(af.nearby_airfield_pairs(spark, sf01), duck(sf01), af.NEARBY_PAIRS_SQL)


@pytest.mark.parametrize("name,sql", CASES[:4] + CASES[5:8], ids=[c[0] for c in CASES[:4] + CASES[5:8]])
def test_odd_rows(spark, odd, name, sql):
    assert_same(getattr(af, name)(spark, odd), duck(odd), sql)


def test_salted_counts_sum_to_country_counts(spark, sf001):
    salted = af.salted_country_counts(spark, sf001)
    sums = {r.iso_country: r.n for r in salted.groupBy("iso_country").agg(F.sum("n").alias("n")).collect()}
    plain = {r.iso_country: r["count"] for r in af.airfields(spark, sf001).groupBy("iso_country").count().collect()}
    assert sums == plain
    again = af.salted_count(af.airfields(spark, sf001).repartition(7), ["iso_country"])
    assert sorted(salted.collect()) == sorted(again.collect())


def test_region_folder_is_the_only_one_read(spark, sf001):
    table = af.store_prepared(spark, sf001)
    df = af.read_prepared(spark, table).filter("iso_country = 'RU' AND iso_region = 'RU-MOW'")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(iso_country" in plan


def test_quarantine_reasons(spark):
    df = spark.createDataFrame([("a", "x", 1), ("a", "x", 1), ("a", "y", 2), ("a", "y", 5), ("b", None, 3),
                                ("c", "z", 4)], "k1 string, k2 string, v int")
    clean, aside = keyed.quarantine(df, ["k1", "k2"])
    assert sorted((r.k1, r.reason) for r in aside.collect()) == [
        ("a", "conflicting_key"), ("a", "conflicting_key"), ("b", "null_key")]
    assert sorted((r.k1, r.k2) for r in clean.collect()) == [("a", "x"), ("c", "z")]


def test_direct_folder_read_equals_filtered_read(spark, sf001):
    table = af.store_prepared(spark, sf001)
    direct = keyed.read_keyed_partition(spark, table, af.PREPARED_SCHEMA, {"iso_country": "US", "iso_region": "US-14"})
    filtered = af.read_prepared(spark, table).filter("iso_country = 'US' AND iso_region = 'US-14'")
    assert sorted(direct.collect()) == sorted(filtered.collect()) and direct.count() > 0
    odd = keyed.read_keyed_partition(spark, table, af.PREPARED_SCHEMA, {"iso_country": "US", "iso_region": "US/14"})
    absent = keyed.read_keyed_partition(spark, table, af.PREPARED_SCHEMA, {"iso_country": "US", "iso_region": "XX-0"})
    assert odd.count() == 0 and absent.count() == 0


def test_several_tasks_write_the_region_folders(spark, sf001):
    rows = af.read_prepared(spark, af.store_prepared(spark, sf001))
    tasks = rows.select(F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)).distinct().count()
    assert tasks > 1
