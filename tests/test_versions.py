"""Versioned tables: replacing, merging and emptying what another run stored."""

import os

import pytest
from pyspark.sql import functions as F

from lakeworks.plans import weblogs
from lakeworks.sources import versions, weblog
from tests.oracle import assert_same, duck

SCHEMA = "day string, n int"


def rows(spark, *pairs):
    return spark.createDataFrame(list(pairs), SCHEMA)


def held(spark, path, **kw):
    return sorted(map(tuple, versions.read_live(spark, path, SCHEMA, **kw).collect()), key=str)


def files_of(path):
    return {os.path.join(top, f): os.stat(os.path.join(top, f)).st_mtime_ns
            for top, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_replacing_one_part_leaves_all_other_files_alone(spark, tmp_path):
    path = str(tmp_path / "a table")  # not a folder that the library made
    versions.add_rows(rows(spark, ("1", 1), ("2", 2), ("", 3), (None, 4), ("a/b=%", 5), ("none", 6)), path, "day")
    before = files_of(path)
    versions.replace_parts(rows(spark, ("", 30), ("", 31)), path, "day", ["", "2"])
    assert held(spark, path) == sorted([("1", 1), ("", 30), ("", 31), (None, 4), ("a/b=%", 5), ("none", 6)], key=str)
    assert held(spark, path, parts=[None]) == [(None, 4)]
    assert held(spark, path, parts=["a/b=%", "absent"]) == [("a/b=%", 5)]
    assert held(spark, path, version=1) == sorted(
        [("1", 1), ("2", 2), ("", 3), (None, 4), ("a/b=%", 5), ("none", 6)], key=str)
    assert before.items() <= files_of(path).items()


def test_rows_of_other_parts_and_late_writers_are_refused(spark, tmp_path):
    path = str(tmp_path / "t")
    versions.add_rows(rows(spark, ("1", 1)), path, "day")
    with pytest.raises(ValueError):
        versions.replace_parts(rows(spark, ("2", 2)), path, "day", ["1"])
    with pytest.raises(RuntimeError):
        versions._publish(spark, path, [], 0)  # as a run would that began before version 1
    assert held(spark, path) == [("1", 1)]


def test_merging_keeps_rows_and_settles(spark, tmp_path):
    path = str(tmp_path / "t")
    for load in range(5):
        versions.add_rows(spark.range(200).select(F.lit("big").alias("day"), F.col("id").cast("int").alias("n"))
                          .union(rows(spark, (None, load))).repartition(3), path, "day")
    versions.add_rows(rows(spark, ("once", 1)), path, "day")
    before, alone = held(spark, path), [e for e in versions.live_parts(spark, path) if e.part == "once"]
    size = sum(e.bytes for e in versions.live_parts(spark, path) if e.part == "big")
    versions.merge_files(spark, path, SCHEMA, "day", file_bytes=size // 2)
    files = {e.part: e.files for e in versions.live_parts(spark, path)}
    assert held(spark, path) == before and files[None] == files["once"] == 1 and files["big"] <= 3
    assert alone == [e for e in versions.live_parts(spark, path) if e.part == "once"]
    settled = versions.newest_version(spark, path)
    versions.merge_files(spark, path, SCHEMA, "day", file_bytes=size // 2)
    assert versions.newest_version(spark, path) == settled


def test_a_merge_that_fails_midway_loses_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t")
    for n in (1, 2):
        versions.add_rows(rows(spark, ("1", n)), path, "day")

    def fail(*_):
        raise OSError("disk full")

    monkeypatch.setattr(versions, "_publish", fail)
    with pytest.raises(OSError):
        versions.merge_files(spark, path, SCHEMA, "day")
    assert held(spark, path) == [("1", 1), ("1", 2)]


def test_emptied_table_can_be_filled_again(spark, tmp_path):
    path = str(tmp_path / "t")
    versions.add_rows(rows(spark, ("1", 1)), path, "day")
    versions.empty_table(spark, path)
    assert held(spark, path) == []
    versions.add_rows(rows(spark, ("3", 3)), path, "day")
    assert held(spark, path) == [("3", 3)]


def test_reloaded_days(spark, sf001, odd, tmp_path):
    for folder in (sf001, odd):
        assert_same(weblogs.weblog_days_reload(spark, folder), duck(folder), weblogs.DAYS_RELOAD_SQL)
    table = str(tmp_path / "logs")
    lines = ["1.1.1.1\t\t\t20260301000000\t/a\t1\t200\tX", "junk", "1.1.1.1\t\t\t\t/b\t1\t200\tX"]  # made up
    stored = weblog.parse_log_lines(spark.createDataFrame([(x,) for x in lines * 2], "line string"))
    versions.add_rows(stored, table, "date")
    days = [None, "", "20260305"]
    once = weblogs.weblog_days_reload(spark, odd, days, table).collect()
    assert sum(r.date == "20260301" for r in once) == 2 and "junk" not in {r.request for r in once}
    again = weblogs.weblog_days_reload(spark, odd, days, table).collect()
    assert sorted(once, key=str) == sorted(again, key=str)


def test_compacted_log_table(spark, tmp_path):
    table = str(tmp_path / "logs")
    for n in range(3):
        lines = [f"1.1.1.{n}\t\t\t20260301000000\t/a\t1\t200\tX", "junk", "1.1.1.1\t\t\t\t/b\t1\t200\tX"]  # made up
        versions.add_rows(weblog.parse_log_lines(spark.createDataFrame([(x,) for x in lines], "line string")), table, "date")
    report = sorted(map(tuple, weblogs.weblog_table_compact(spark, table).collect()), key=str)
    assert report == sorted([("20260301", 3, 3, 1), (None, 3, 3, 1), ("", 3, 3, 1)], key=str)
    again = weblogs.weblog_table_compact(spark, table).collect()
    assert all(r.files_before == r.files_after == 1 and r.n_rows == 3 for r in again)
