"""Types and profiles of CSV files that come without a schema.  The files are made up."""

from lakeworks.sources.delivery import CSV_OPTIONS, csv_delivery_profile, read_delivery


def test_types_and_counts(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "id,size,on,code,big,none,note.1\n"
        '1,2.5,true,2d,9223372036854775807,,"a, ""b""\nc"\n'
        '-2,NaN,FALSE, 2,9223372036854775808,"",x\n'
        "+3,1e3,,7,1,,x\n")
    got = {r.column_name: tuple(r)[1:] for r in csv_delivery_profile(spark, str(tmp_path)).collect()}
    assert got == {"id": ("bigint", 3, 3), "size": ("double", 3, 3), "on": ("boolean", 2, 2), "code": ("string", 3, 3),
                   "big": ("double", 3, 3), "none": ("string", 0, 0), "note.1": ("string", 3, 2)}
    rows = read_delivery(spark, str(tmp_path))
    assert [t for _, t in rows.dtypes] == ["bigint", "double", "boolean", "string", "double", "string", "string"]
    assert sorted((r.id, r.on) for r in rows.collect()) == [(-2, False), (1, True), (3, None)]


def test_written_values_come_back(spark, tmp_path):
    rows = [("a\r\nb", 1, 2.5), (' "q" ', None, None), ("\\", 3, float("inf"))]
    table = spark.createDataFrame(rows, "s string, n bigint, d double")
    table.write.options(**CSV_OPTIONS).csv(str(tmp_path / "t"))
    back = read_delivery(spark, str(tmp_path / "t"))
    assert back.dtypes == table.dtypes and sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
