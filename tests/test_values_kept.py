"""Values that writers and readers could change: blanks, tabs, quotes, empty strings, NULL.

All rows are made up for these tests.
"""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeworks.operators import keyed
from lakeworks.plans import airfields, cars, movies, tags, weblogs
from lakeworks.session import job_dir
from lakeworks.sources import posts, tables, weblog

NASTY = ["", " x ", "a\tb", "a\\tb", "\\N", "\\", 'say "hi", ok', '"', "line\nbreak", "cr\r\nlf", "\r", "1,5", " é", None]


def folder(spark, **found):
    """A folder of small tables, one for each keyword."""
    path = job_dir(spark, "made_tables")
    for name, df in found.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return path


def test_delimited_text_keeps_every_value(spark):
    path = job_dir(spark, "text")
    rows = [(i, v) for i, v in enumerate(NASTY)]
    tables.write_delimited(spark.createDataFrame(rows, "i int, v string"), path)
    assert sorted(map(tuple, tables.read_delimited(spark, path, "i int, v string").collect())) == rows


def test_csv_keeps_every_value(spark):
    rows = [(i, v, w) for i, (v, w) in enumerate(zip(NASTY, NASTY[::-1]))]
    path = folder(spark, films=spark.createDataFrame(rows, movies.FILM_SCHEMA))
    assert sorted(map(tuple, movies.films_csv_roundtrip(spark, path).collect())) == rows


def test_partition_columns_keep_empty_strings_apart_from_null(spark):
    rows = [("", 1), (None, 2), ("RU", 3), ("007", 4)]
    df = spark.createDataFrame(rows, "c string, n int")
    path, keyed_path = job_dir(spark, "parts"), job_dir(spark, "keyed")
    tables.write_partitioned(df, path, ["c"])
    keyed.write_keyed(df, keyed_path, ["c"], folders=True, refuse_null_keys=False)
    for p in (path, keyed_path):
        assert {tuple(r) for r in tables.read_partitioned(spark, p, df.schema).collect()} == set(rows)
        for c, n in rows:
            assert [tuple(r) for r in tables.read_partition(spark, p, df.schema, {"c": c}).collect()] == [(c, n)]


def test_outer_blanks_stay(spark):
    path = job_dir(spark, "register")
    weblog.write_tsv_table(spark.createDataFrame([(" 1 ", "male ", "")], "ip string, sex string, b string"), path)
    assert tuple(weblog.register_tsv_table(spark, "r", "ip string, sex string, b string", path).first()) == (" 1 ", "male ", "")
    lines = spark.createDataFrame([('<row Id="1" PostTypeId="1" CreationDate="2010-01-01" Title=" t " Tags="&lt;a&#9;b&gt;"/>',)], "line string")
    assert posts.parse_post_lines(lines).first()["title"] == " t "
    found = tags.top_tags_by_year(spark, folder(spark, post_lines=lines)).collect()
    assert [(r["year"], r["tag"].replace("\t", " "), r["count"]) for r in found] == [("2010", "a b", 1)]


def test_grid_of_many_types(spark):
    rows = [(None if i == 0 else f"c{i % 3}", None if i == 1 else f"t{i}") for i in range(10_050)]
    df = spark.createDataFrame(rows, "iso_country string, type string").select(
        *[F.col(f.name) if f.name in ("iso_country", "type") else F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(airfields.SCHEMA)])
    grid = airfields.country_type_grid(spark, folder(spark, airfields=df))
    assert tuple(grid.agg(F.count("*"), F.sum("n")).first()) == (4 * 10_050, 10_050)


def test_few_or_no_rows(spark):
    one = spark.createDataFrame([(1, "b", "m", "e", "AWD", True, 2.0)], 
                                "write_seq long, brand string, model string, engine string, drive_wheel string, turbo boolean, acceleration float")
    assert cars.cars_delete(spark, folder(spark, car_writes=one)).count() == 0
    assert cars.cars_slice(spark, folder(spark, car_writes=one.limit(0))).count() == 0
    none = spark.createDataFrame([], "line string")
    assert weblogs.weblog_day_slice(spark, folder(spark, weblog_lines=none)).count() == 0


def test_days_can_be_added_to_a_table_of_an_earlier_run(spark, tmp_path):
    path = str(tmp_path / "log")
    day = lambda d: spark.createDataFrame([("ip", "/x", 1, 200, "ua", d)], "ip string, request string, page_size int, http_status int, user_agent string, date string")
    for d in ("20260301", "20260302"):
        weblog.write_log_table(day(d), path)
    assert [tuple(r) for r in weblogs.busiest_days(spark, "", table=path).collect()] == [("20260301", 1), ("20260302", 1)]
    assert weblogs.weblog_day_slice(spark, "", "20260302", path).count() == 1
    with pytest.raises(ValueError, match="20260301"):
        weblog.write_log_table(day("20260301"), path)
