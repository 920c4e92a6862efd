from lakeworks.session import job_dir, made_here, replace_mode, shared_root
from lakeworks.sources.tables import format_roundtrip


def test_job_folders_are_fresh_and_owned(spark):
    a, b = job_dir(spark, "x"), job_dir(spark, "x")
    assert a != b and a.startswith(shared_root(spark).rstrip("/"))
    assert made_here(a) and made_here(a + "/table") and not made_here(a + "-other")
    assert replace_mode(a + "/t") == "overwrite"
    assert replace_mode("/some/where/else") == "errorifexists"


def test_foreign_folder_is_not_overwritten(spark, tmp_path):
    df = spark.range(3)
    target = str(tmp_path / "t")
    format_roundtrip(spark, df, target, "json")
    try:
        format_roundtrip(spark, spark.range(5), target, "json")
        raised = False
    except Exception:
        raised = True
    assert raised and spark.read.json(target).count() == 3
    own = job_dir(spark, "t")
    format_roundtrip(spark, df, own, "json")
    assert format_roundtrip(spark, spark.range(5), own, "json").count() == 5
