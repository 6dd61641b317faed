"""Old rate tables under hand-made slugs, curators' rulings on names, and old rates against new ones.

All names, slugs and counts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sidefx.operators import legacy as lg
from sidefx.operators.names import canonical_drug_names, drug_name_map, settled_drug_names
from sidefx.sources import schemas as sc

from tests.conftest import canonical_rows


def _rates(spark, rows):
    return spark.createDataFrame([(*r, None) for r in rows], sc.LEGACY_RATES)


def _named(spark, decisions):
    drugs = spark.createDataFrame([(i, n, None, None, None, None) for i, n in [(1, "Alpha 10 MG"), (2, "Alpa"), (3, "BETA/ALPHA"), (4, None), (5, "gamma")]], sc.DRUGS)
    names = spark.createDataFrame([(10, "ALPHA"), (20, "BETA-X"), (30, "BETA")], sc.DRUG_NAMES)
    rows = [(i, d, s, dt.datetime(2014, 1, day)) for i, d, s, day in decisions]
    return drugs, names, spark.createDataFrame(rows, sc.NAME_DECISIONS)


def test_the_latest_valid_ruling_holds(spark):
    drugs, names, decisions = _named(spark, [
        (1, 2, 20, 1), (2, 2, 10, 2),  # the later one
        (3, 3, 10, 5), (4, 3, None, 5),  # at the same time: the larger id, no drug
        (5, 1, 99, 9),  # names no known drug
        (6, None, 10, 9), (7, 77, 10, 9),  # no product of the table
        (8, 5, None, 1), (9, 4, 20, 1),
    ])
    got = {r.drug_id: tuple(r)[1:] for r in settled_drug_names(drugs, names, decisions).collect()}
    assert got == {
        1: ("ALPHA", "ALPHA", "rule", False),
        2: ("ALPHA", None, "curated", True),
        3: (None, "BETA", "curated", True),
        4: ("BETA X", None, "curated", True),
        5: (None, None, "curated", False),
    }
    assert {r.drug_id: r.drug_short_name for r in drug_name_map(drugs, names, decisions).collect()} == {1: "ALPHA", 2: "ALPHA", 4: "BETA X"}


def test_without_rulings_the_rule_decides(spark, odd_dir):
    from sidefx.sources.tables import ReportTables

    t = ReportTables(spark, odd_dir)
    settled = settled_drug_names(t.drugs, t.drug_names, t.name_decisions.limit(0))
    assert settled.where("differs or source <> 'rule'").count() == 0
    columns = ["drug_id", "drug_short_name"]
    assert canonical_rows(settled.select(columns).collect()) == canonical_rows(canonical_drug_names(t.drugs, t.drug_names).select(columns).collect())


def test_each_side_of_a_reconciled_rate(spark):
    legacy = lg.import_legacy_rates(_rates(spark, [("a", "X", "RASH", 1, 4), ("a", "X", None, 1, 4), ("a", "Y", "RASH", 1, None), ("b", "X", "RASH", 1, 2)]))
    built = spark.createDataFrame(
        [("A", "a", "X", "RASH", 1, 2), ("A!", "a", "X", "RASH", 3, 4), ("A", "a", "X", None, 1, 2), ("A", "a", "Y", "RASH", 1, 2)],
        "indication string, indication_single_term string, drug_short_name string, side_effect string, side_effect_count long, patient_count long",
    )
    got = lg.reconcile_rates(legacy, built).select(F.struct("indication_single_term", "indication", "drug_short_name", "side_effect", "status", "legacy_proportion", "built_proportion", "difference").alias("r"))
    assert {tuple(r.r) for r in got.collect()} == {
        ("a", "A", "X", "RASH", "both", 0.25, 0.5, 0.25),
        ("a", "A!", "X", "RASH", "both", 0.25, 0.75, 0.5),
        ("a", None, "X", None, "legacy_only", 0.25, None, None),
        ("a", "A", "X", None, "built_only", None, 0.5, None),
        ("a", "A", "Y", "RASH", "both", None, 0.5, None),
        ("b", None, "X", "RASH", "legacy_only", 0.5, None, None),
    }
