"""Physical-plan checks: pruning and pushdown reach the scan, top-k plans stay
partial, and no Python runs outside the user-function job."""

import re

import pytest

from lakeworks.operators import keyed
from lakeworks.plans import airfields, cars, movies, tags, weblogs
from lakeworks.session import job_dir


def plan_of(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_filter_reaches_the_write_log_scan(spark, sf001):
    plan = plan_of(cars.cars_lookup(spark, sf001, partitions=[("Gaeplu", "LOU-81")]))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(brand)" in scan and "EqualTo(brand,Ga" in scan


def test_only_needed_columns_are_read(spark, sf001):
    plan = plan_of(movies.rating_min_avg_max(spark, sf001))
    assert "ReadSchema: struct<rating:double>" in plan


def test_day_slice_reads_one_partition(spark, sf001):
    plan = plan_of(weblogs.weblog_day_slice(spark, sf001, day="20260302"))
    assert re.search(r"PartitionFilters: \[\(date_folder#\d+ <=> 20260302\)\]", plan)


def test_region_lookup_prunes_both_folder_levels(spark, sf001):
    plan = plan_of(airfields.airfields_in_region(spark, sf001, "US", "US-14"))
    assert re.search(r"PartitionFilters: \[\(iso_country_folder#\d+ <=> US\), \(iso_region_folder#\d+ <=> US-14\)\]", plan)


def test_top_k_plans(spark, sf001):
    assert "TakeOrderedAndProject" in plan_of(weblogs.weblog_top_requests(spark, sf001))
    assert "WindowGroupLimit" in plan_of(tags.top_tags_of(tags.post_xml_parse(spark, sf001)))


def test_foreign_paths_are_never_replaced(spark, sf001, tmp_path):
    target = str(tmp_path / "cars")
    rows = cars.latest_of(cars.car_writes(spark, sf001))
    keyed.write_keyed(rows, target, cars.PARTITION_KEY)
    with pytest.raises(Exception):
        keyed.write_keyed(rows, target, cars.PARTITION_KEY)
    with pytest.raises(ValueError):
        keyed.truncate_table(spark, target)
    own = job_dir(spark, "own_cars")
    keyed.write_keyed(rows, own, cars.PARTITION_KEY)
    keyed.write_keyed(rows, own, cars.PARTITION_KEY)
    assert keyed.truncate_table(spark, own).count() == 0


def test_no_pair_enumeration_or_hot_key_window(spark, sf001):
    totals = plan_of(airfields.airfield_country_totals(spark, sf001))
    assert "Window" not in totals
    for df in [airfields.country_type_grid(spark, sf001), airfields.points_within_box(spark, sf001),
               airfields.nearby_airfield_pairs(spark, sf001)]:
        plan = plan_of(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
