"""The command line: listing jobs and running one into a new Parquet folder."""

import os

from barflow.__main__ import main


def test_list(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "summary_table" in names and "daily_refresh" in names and len(names) >= 60


def test_run_writes_parquet(spark, small_dir, scratch):
    out = os.path.join(scratch, "latest")
    assert main(["run", "latest_prices", "--data", small_dir, "--out", out]) == 0
    from barflow import jobs

    assert sorted(spark.read.parquet(out).collect()) == sorted(jobs.latest_prices(spark, small_dir).collect())
