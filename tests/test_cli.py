"""The command line runs a job over a folder of tables and writes its result."""

from __future__ import annotations

from sidefx.__main__ import main


def test_run_writes_the_result(spark, small_dir, scratch):
    out = f"{scratch}/top"
    assert main(["run", "top_indications", "--tables", small_dir, "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert rows and {r.rank for r in rows} == set(range(1, len(rows) + 1))
    assert main(["run", "no_such_job", "--tables", small_dir, "--out", f"{scratch}/x"]) == 2
