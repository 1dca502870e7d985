"""The command-line runner finds the jobs and writes a job's result."""

import os

from eddy.__main__ import jobs, main
from eddy.session import new_work_path


def test_runner_writes_parquet(spark, small_dir):
    out = new_work_path(spark, "cli")
    assert main(["run", "tally_totals", small_dir, out]) == 0
    assert os.path.isdir(out.removeprefix("file:"))
    assert spark.read.parquet(out).count() == spark.read.parquet(out).select("tally_key").distinct().count()
