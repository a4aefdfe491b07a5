"""The command-line runner lists every job and writes a job's result."""

from __future__ import annotations

import os
import tempfile

from reelscope.__main__ import available_jobs, main


def test_every_job_is_available():
    names = available_jobs()
    assert "top_rated_all_time" in names and "streaming_daily_counts" in names
    assert len(names) >= 90


def test_runs_a_job_and_writes_csv(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="reelscope-cli-"), "top")
    assert main(["top_rated_by_year", sf0001, "--out", out, "--format", "csv", "--param", "year=2001", "--param", "k=5"]) == 0
    back = spark.read.option("header", True).csv(out)
    rows = back.collect()
    assert len(rows) == 5 and {r.year for r in rows} == {"2001"}
