"""Rows are dealt to more tasks as tables grow, with the same results."""

from __future__ import annotations

import re

import pytest

from sidefx.operators import ingest, totals
from sidefx.plans import report_jobs, signal_jobs, stream_jobs
from sidefx.sources import tables

from tests.conftest import canonical_rows


@pytest.mark.parametrize("job", ["drug_event_counts", "interaction_signals"])
def test_reports_are_dealt_to_tasks_by_their_number(spark, small_dir, monkeypatch, job):
    run = getattr(signal_jobs, job)
    whole = canonical_rows(run(spark, small_dir).collect())
    reports = tables.ReportTables(spark, small_dir).reports.count()
    monkeypatch.setattr(tables, "REPORTS_A_TASK", reports // 7)
    dealt = run(spark, small_dir)
    plan = dealt._jdf.queryExecution().executedPlan().toString()
    assert f", {-(-reports // (reports // 7))}), REPARTITION_BY_NUM" in plan
    assert whole and canonical_rows(dealt.collect()) == whole


@pytest.mark.parametrize("job", ["information_component", "prr_signals", "reporting_surges", "ror_signals", "class_effects", "ebgm_signals", "first_signal_quarter", "signal_case_listing", "polypharmacy_profile", "probable_duplicate_reports"])
def test_repeats_are_removed_within_a_tasks_own_reports(spark, small_dir, monkeypatch, job):
    monkeypatch.setattr(tables, "REPORTS_A_TASK", 300)
    # With nothing stored on the way, one plan shows the whole job.
    monkeypatch.setattr(signal_jobs, "cut_lineage", lambda df: df)
    run = getattr(signal_jobs, job, None) or getattr(report_jobs, job)
    plan = run(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan
    assert not re.search(r"hashpartitioning\(patientid#\d+L, (drug_short_name|side_effect)#", plan)


def test_a_task_joins_a_hundred_thousand_reports_at_most(spark, small_dir):
    t = tables.ReportTables(spark, small_dir)
    t.reports = spark.range(1_000_001).toDF("patientid")
    assert t.report_tasks == 11


def test_landed_records_are_dealt_to_tasks_by_their_number(spark, small_dir, monkeypatch):
    t = tables.ReportTables(spark, small_dir)
    records = ingest.distinct_records(t.raw_reports)
    whole = [canonical_rows(rows.collect()) for rows in (records.select("patientid"), *totals.record_drugs_and_effects(records, t.drug_names))]
    alerts = stream_jobs.streaming_signal_alerts(spark, small_dir).collect()
    monkeypatch.setattr(ingest, "RECORDS_A_TASK", t.raw_reports.count() // 7)
    tasks = ingest.record_tasks(t.raw_reports)
    records = ingest.distinct_records(t.raw_reports)
    dealt = [records.select("patientid"), *totals.record_drugs_and_effects(records, t.drug_names, tasks)]
    for rows in dealt:
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert f", {tasks}), REPARTITION_BY_NUM" in plan
        # No task looks for copies among all records of the files it reads.
        assert not re.search(r"hashpartitioning\(([^)]*source_url|patientid#\d+L, [a-z])", plan)
    assert tasks > 1 and all(whole) and [canonical_rows(rows.collect()) for rows in dealt] == whole
    assert alerts and canonical_rows(stream_jobs.streaming_signal_alerts(spark, small_dir).collect()) == canonical_rows(alerts)
