"""The rate build on a seven-report hand-built database.

Drug ids 1 and 2 are spellings of ALPHA, 3 is BETA, 4 GAMMA, 5 DELTA and 6 has
no canonical name. Report 7 is an orphan: it has drug rows but no report row.
"""

from __future__ import annotations

import pytest

from sidefx.config import RateConfig
from sidefx.operators import rates as rt
from sidefx.sources import schemas as sc

DRUGS = [(1, "Alpha 10 mg"), (2, "ALPHA."), (3, "beta tablet"), (4, "GAMMA"), (5, "Delta®"), (6, "Zeta")]
NAMES = [(1, "ALPHA"), (2, "BETA"), (3, "GAMMA"), (4, "DELTA")]
MENTIONS = {
    1: [(1, "ANXIETY"), (2, "ANXIETY")],
    2: [(1, "ANXIETY"), (3, "PAIN")],
    3: [(1, "ANXIETY"), (3, "ANXIETY"), (4, None), (5, "UNKNOWN")],
    4: [(1, "PAIN"), (2, " pain"), (3, "ANXIETY"), (4, "UNKNOWN")],
    5: [(1, "ANXIETY")],
    6: [(6, "ANXIETY")],
    7: [(3, "ANXIETY")],
}
EFFECTS = {1: [1, 1], 2: [1, 2], 3: [3], 4: [2], 6: [1], 7: [1]}
EFFECT_NAMES = [(1, "NAUSEA"), (2, "Dizziness "), (3, "HEADACHE")]


@pytest.fixture()
def inputs(spark):
    reports = spark.createDataFrame(
        [(p, f"R{p}") + (None,) * 11 for p in range(1, 7)], sc.REPORTS
    )
    pd_rows = [(p, d, None, None) for p, ms in MENTIONS.items() for d, _ in ms]
    ind_rows = [(p, label, d) for p, ms in MENTIONS.items() for d, label in ms]
    pse_rows = [(p, e) for p, es in EFFECTS.items() for e in es]
    drugs = spark.createDataFrame([(i, m, None, None, None, None) for i, m in DRUGS], sc.DRUGS)
    return rt.RateInputs(
        reports=reports,
        patient_drugs=spark.createDataFrame(pd_rows, sc.PATIENT_DRUGS),
        indications=spark.createDataFrame(ind_rows, sc.INDICATIONS),
        patient_side_effects=spark.createDataFrame(pse_rows, sc.PATIENT_SIDE_EFFECTS),
        side_effects=spark.createDataFrame(EFFECT_NAMES, sc.SIDE_EFFECTS),
        drugs=drugs,
        drug_names=spark.createDataFrame(NAMES, sc.DRUG_NAMES),
    )


def test_every_stage(inputs):
    build = rt.build_rates(inputs, RateConfig(support_above=2))
    assert {(r.indication, r.mention_count, r.rank) for r in build.top.collect()} == {("ANXIETY", 9, 1), ("PAIN", 3, 2)}
    assert {(r.indication, r.drug_short_name, r.drug_count) for r in build.drug_counts.collect()} == {
        ("ANXIETY", "ALPHA", 5),
        ("ANXIETY", "BETA", 3),
        ("PAIN", "ALPHA", 2),
        ("PAIN", "BETA", 1),
    }
    assert {(r.indication, r.drug_short_name) for r in build.supported.collect()} == {("ANXIETY", "ALPHA"), ("ANXIETY", "BETA")}
    counts = {r.patientid: r.drug_count for r in build.report_drugs.select("patientid", "drug_count").distinct().collect()}
    assert counts == {1: 1, 2: 2, 3: 4, 4: 3, 5: 1}
    assert {r.patientid for r in build.cohort.collect()} == {1, 2, 4, 5}
    rates = {(r.drug_short_name, r.side_effect): (r.side_effect_count, r.patient_count) for r in build.rates.collect()}
    assert rates == {("ALPHA", "NAUSEA"): (2, 3), ("ALPHA", "DIZZINESS"): (1, 3), ("BETA", "DIZZINESS"): (1, 1)}
    assert {r.indication_single_term for r in build.rates.collect()} == {"anxiety"}


def test_drug_denominator(inputs):
    build = rt.build_rates(inputs, RateConfig(support_above=2, denominator="drug"))
    rates = {(r.drug_short_name, r.side_effect): (r.side_effect_count, r.patient_count) for r in build.rates.collect()}
    assert rates == {("ALPHA", "NAUSEA"): (2, 4), ("ALPHA", "DIZZINESS"): (1, 4), ("BETA", "DIZZINESS"): (1, 2)}


def test_minimum_rate_bound_is_inclusive(inputs):
    build = rt.build_rates(inputs, RateConfig(support_above=2, min_prob=1 / 3))
    kept = {(r.drug_short_name, r.side_effect) for r in build.rates.collect()}
    assert ("ALPHA", "DIZZINESS") in kept
    build = rt.build_rates(inputs, RateConfig(support_above=2, min_prob=0.34))
    kept = {(r.drug_short_name, r.side_effect) for r in build.rates.collect()}
    assert kept == {("ALPHA", "NAUSEA"), ("BETA", "DIZZINESS")}


def test_repeated_effect_rows_change_nothing(inputs, spark):
    doubled = inputs.patient_side_effects.unionByName(inputs.patient_side_effects)
    again = rt.RateInputs(**{**inputs.__dict__, "patient_side_effects": doubled})
    a = sorted(rt.build_rates(inputs, RateConfig(support_above=2)).rates.collect())
    b = sorted(rt.build_rates(again, RateConfig(support_above=2)).rates.collect())
    assert a == b


def test_ineffectiveness_keeps_drugs_never_reported_ineffective(inputs):
    build = rt.build_rates(inputs, RateConfig(support_above=2))
    got = {(r.drug_short_name, r.rank, r.ineffective_count) for r in rt.ineffectiveness_ranking(build.patient_counts, build.effect_counts).collect()}
    assert got == {("ALPHA", 1, 0), ("BETA", 2, 0)}


def test_stop_names_and_create_tables(spark, inputs, scratch):
    from sidefx.operators.names import canonical_drug_names
    from sidefx.sources.storage import create_tables

    names = {r.drug_id: r.drug_short_name for r in canonical_drug_names(inputs.drugs, inputs.drug_names, stop_names=("beta",)).collect()}
    assert names[3] is None and names[1] == "ALPHA"
    assert sorted(create_tables(spark, scratch)) == sorted(
        ["reports", "side_effects", "patient_side_effects", "drugs", "patient_drugs", "indications", "ingest_ledger"]
    )
    assert create_tables(spark, scratch) == []
    assert spark.read.parquet(f"{scratch}/reports.parquet").columns[0] == "patientid"


def test_rate_intervals_contain_the_rate(inputs):
    build = rt.build_rates(inputs, RateConfig(support_above=2))
    rows = rt.effect_rate_intervals(build.rates).collect()
    assert rows
    for r in rows:
        assert 0 <= r.rate_lower <= r.side_effect_prob <= r.rate_upper <= 1
    one = [r for r in rows if r.patient_count == 1][0]
    # With one report the interval is wide.
    assert one.rate_upper - one.rate_lower > 0.5
