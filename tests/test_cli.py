from lakeworks.__main__ import STAGED_JOBS, main
from lakeworks.jobs import JOBS
from lakeworks.session import job_dir
from lakeworks.sources import weblog


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "busiest_days" in names and "parsed_logs" not in names and names == sorted({**JOBS, **STAGED_JOBS})


def test_runs_a_job_into_a_new_folder(spark, sf001, tmp_path):
    out = str(tmp_path / "word_counts")
    assert main(["word_counts", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_runs_the_browser_job_with_a_register(spark, sf001):
    users = job_dir(spark, "cli_users")
    weblog.write_tsv_table(spark.read.parquet(f"{sf001}/web_users.parquet"), users)
    out = job_dir(spark, "cli_out")
    assert main(["browser_by_sex", sf001, "--users", users, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
