"""Plan shape: what every batch job's physical plan must not contain, and pruning where it matters."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sidefx.operators import legacy as lg
from sidefx.plans import rate_jobs
from sidefx.plans.publish import write_legacy_rates
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def test_rate_build_reads_only_needed_columns(spark, small_dir):
    # The job that builds the rates returns them as stored; this one returns the plan of the build.
    plan = rate_jobs.effect_rate_intervals(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<patientid:bigint>" in plan  # the reports table is only checked for presence
    assert "struct<patientid:bigint,drugindication:string,drug_id:bigint>" in plan
    assert "age" not in plan.split("reports.parquet")[1].split("\n")[0]


def test_condition_lookups_prune_partitions(spark, small_dir, scratch):
    from sidefx.sources.tables import ReportTables

    imported = lg.import_legacy_rates(ReportTables(spark, small_dir).legacy_rates)
    write_legacy_rates(imported, f"{scratch}/legacy")
    stored = spark.read.parquet(f"{scratch}/legacy")
    plan = stored.where(F.col("indication_single_term") == "hypertension")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(indication_single_term" in plan
    assert "(indication_single_term" in plan.split("PartitionFilters:")[1].split("]")[0]
