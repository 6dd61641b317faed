"""Signals by case: worked out by hand, and unchanged by what has landed before. All cases are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sidefx.operators import totals as tt
from sidefx.plans import signal_jobs as sj

from tests.conftest import canonical_rows


def _records(spark, rows):
    """Versions (patientid, safetyreportid, day, drugs, effects)."""
    df = spark.createDataFrame([(p, i, day and dt.date(2014, 1, day), d, e) for p, i, day, d, e in rows], "patientid long, safetyreportid string, receivedate date, drugs array<string>, effects array<string>")
    return tt.CaseRecords.of(df, df.select("patientid", F.explode("drugs").alias("drug_short_name")), df.select("patientid", F.explode("effects").alias("side_effect")))


# RASH with X on three cases, once with Y, and twelve others: PRR 13, chi-square 6.7.
STORED = [(i, f"c{i}", 5, ["X"], ["RASH"]) for i in range(3)] + [(10, "d", 5, ["Y"], ["RASH"])] + [(20 + i, None, None, ["Y"], ["NAUSEA"]) for i in range(12)]


def _changes(spark, landed):
    stored = _records(spark, STORED)
    before = stored.named_by(stored.newest())
    rows = tt.signal_changes(tt.count_totals(*before, case="case"), tt.replaced_totals(stored, _records(spark, landed), before)).collect()
    return {tuple(r)[:4] + (r.a_after,): (r.prr_before, r.prr_after) for r in rows}


def test_a_new_version_takes_the_old_counts_back(spark):
    assert _changes(spark, [(100, "e", 1, ["Y"], ["NAUSEA"])]) == {("X", "RASH", "kept", 3, 3): (13.0, 14.0)}
    # A later version without the effect: two cases are left.
    assert _changes(spark, [(100, "c0", 6, ["X"], ["NAUSEA"])]) == {("X", "RASH", "lapsed", 3, 2): (13.0, (2 / 3) / (1 / 13))}
    # An older version changes nothing; one of the same day is added to the stored one.
    assert _changes(spark, [(100, "c0", 4, ["X"], ["NAUSEA"])]) == {("X", "RASH", "kept", 3, 3): (13.0, 13.0)}
    assert _changes(spark, [(100, "c0", 5, ["X"], ["NAUSEA"]), (101, "c0", None, ["Y"], ["RASH"])]) == {("X", "RASH", "kept", 3, 3): (13.0, 13.0)}


def test_landing_twice_changes_nothing(spark):
    new = [(100 + i, f"n{i}", 9, ["Z"], ["FEVER"]) for i in range(4)] + [(110, "c1", 9, ["Y"], ["FEVER"])]
    once = _changes(spark, new)
    assert ("Z", "FEVER", "new", 0, 4) in once
    assert _changes(spark, new + [(200 + i, *rest) for i, *rest in new]) == once


def _joins(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("Join ")


def test_one_join_gives_all_counts(spark):
    drugs = spark.createDataFrame([(1, "X"), (1, "Y"), (2, "X"), (3, "Z")], "patientid long, drug_short_name string")
    effects = spark.createDataFrame([(1, "RASH"), (1, "FEVER"), (2, "RASH"), (4, "NAUSEA")], "patientid long, side_effect string")
    totals = tt.count_totals(drugs, effects)
    assert {tuple(r) for r in totals.collect()} == {
        ("pair", "X", "RASH", 2), ("pair", "X", "FEVER", 1), ("pair", "Y", "RASH", 1), ("pair", "Y", "FEVER", 1),
        ("drug", "X", None, 2), ("drug", "Y", None, 1), ("effect", None, "RASH", 2), ("effect", None, "FEVER", 1), ("total", None, None, 2),
    }
    assert _joins(totals) == 1


def test_revisions_join_reports_with_what_they_name_only(spark):
    reports = spark.createDataFrame([(1, "c", dt.date(2014, 1, 1), 0), (2, "c", dt.date(2014, 1, 2), 1)], "patientid long, safetyreportid string, receivedate date, death int")
    drugs = spark.createDataFrame([(1, "X"), (2, "Y")], "patientid long, drug_short_name string")
    effects = spark.createDataFrame([(1, "RASH"), (2, "RASH")], "patientid long, side_effect string")
    changes = tt.case_revisions([(tt.CaseRecords.of(reports, drugs, effects), reports)])
    assert [tuple(r) for r in changes.collect()] == [("c", dt.date(2014, 1, 2), dt.date(2014, 1, 1), ["Y"], ["X"], [], [], True)]
    # One with the drugs, one with the effects, and one each to put their lists together.
    assert _joins(changes) == 4


def test_a_pair_has_as_many_reports_as_it_counts(spark, data_dir):
    for folder in (f"{data_dir}/sf0.001", f"{data_dir}/odd"):
        listed = sj.signal_case_listing(spark, folder)
        per_pair = listed.groupBy("drug_short_name", "side_effect").agg(F.countDistinct("patientid").alias("a"), F.count("*").alias("rows")).where("a = rows").drop("rows")
        signals = sj.prr_signals(spark, folder).where("signal").select("drug_short_name", "side_effect", "a")
        assert signals.count() > 0
        assert canonical_rows(per_pair.collect()) == canonical_rows(signals.collect())
        assert listed.where(F.array_contains("other_drugs", F.col("drug_short_name"))).count() == 0
