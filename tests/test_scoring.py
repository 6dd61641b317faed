"""Ranking drugs for requests, on a small hand-built rate table.

Drug A reproduces the published worked example: avoiding NAUSEA first and
DIZZINESS second with rates 0.5 and 0.2 scores 1 x 0.5 + 1/2 x 0.2 = 0.6.
"""

from __future__ import annotations

import json

import pytest

from sidefx.operators import legacy as lg
from sidefx.operators import rates as rt

RATE_ROWS = [
    ("A", "NAUSEA", 50, 100),
    ("A", "DIZZINESS", 20, 100),
    ("A", "DRUG INEFFECTIVE", 30, 100),
    ("B", "NAUSEA", 20, 200),
    ("B", "DIZZINESS", 120, 200),
    ("C", "NAUSEA", 40, 100),
    ("D", "HEADACHE", 10, 100),
    ("E", "DIZZINESS", 1, 3),
]


@pytest.fixture()
def rates(spark):
    rows = [("anxiety", d, e, c, n, c / n) for d, e, c, n in RATE_ROWS]
    legacy = spark.createDataFrame(
        rows,
        "indication_single_term string, drug_short_name string, side_effect string, "
        "side_effect_count bigint, patient_count bigint, side_effect_prob double",
    )
    return lg.import_legacy_rates(legacy)


def _rankings(df):
    out = {}
    for r in df.orderBy("request_id", "rank").collect():
        out.setdefault(r.request_id, []).append((r.drug_short_name, round(r.score, 9)))
    return out


def test_effect_choices_and_default_rankings_on_built_rates(spark):
    rows = [("ANXIETY", "anxiety", d, e, c, n, c / n) for d, e, c, n in RATE_ROWS]
    built = spark.createDataFrame(
        rows,
        "indication string, indication_single_term string, drug_short_name string, side_effect string, "
        "side_effect_count bigint, patient_count bigint, side_effect_prob double",
    )
    choices = rt.effect_choices(built)
    got = [(r.rank, r.side_effect, r.drug_rows, round(r.total_prob, 9)) for r in choices.orderBy("rank").collect()]
    assert got == [(1, "DIZZINESS", 3, 1.133333333), (2, "NAUSEA", 3, 1.0), (3, "HEADACHE", 1, 0.1)]
    ranking = rt.default_rankings(built, choices).orderBy("rank").collect()
    # DIZZINESS weighs 1, NAUSEA 1/2, HEADACHE 1/3.
    assert [r.drug_short_name for r in ranking] == ["D", "C", "E", "A", "B"]
    assert round(ranking[0].score, 9) == round(0.1 / 3, 9)


def test_single_drug_rates_and_profiles(spark, rates):
    got = lg.single_drug_rates(rates, "anxiety", "a", ["DIZZINESS", "NAUSEA", "nausea", "RASH"]).collect()
    assert [(r.position, r.side_effect, r.effect_proportion) for r in got] == [(1, "NAUSEA", 0.5), (2, "DIZZINESS", 0.2)]
    with pytest.raises(ValueError):
        lg.single_drug_rates(rates, "anxiety", "A", [])
    prof = lg.drug_profiles(rates, "anxiety", ["B", "a", "b", "Z"], k=2).orderBy("drug_position", "rank").collect()
    assert [(r.drug_position, r.drug_short_name, r.rank, r.side_effect) for r in prof] == [
        (1, "B", 1, "DIZZINESS"),
        (1, "B", 2, "NAUSEA"),
        (2, "A", 1, "NAUSEA"),
        (2, "A", 2, "DRUG INEFFECTIVE"),
    ]


def test_import_keeps_largest_counts_and_rounds_half_up(spark):
    legacy = spark.createDataFrame(
        [
            ("pain", "alpha ", "Nausea", 57, 800, 0.07),
            ("pain", "ALPHA", "NAUSEA", 10, 100, 0.1),
            ("pain", "BETA", "RASH", 5, 0, None),
            ("pain", "BETA", "RASH", 5, None, None),
            ("pain", "GAMMA", "RASH", 12, 10, 1.2),
        ],
        "indication_single_term string, drug_short_name string, side_effect string, "
        "side_effect_count bigint, patient_count bigint, side_effect_prob double",
    )
    got = {(r.drug_short_name, r.side_effect): r for r in lg.import_legacy_rates(legacy).collect()}
    assert got[("ALPHA", "NAUSEA")].effect_proportion == 0.0713
    assert got[("ALPHA", "NAUSEA")].side_effect_prob == 0.07
    assert got[("BETA", "RASH")].patient_count == 0 and got[("BETA", "RASH")].effect_proportion is None
    assert got[("GAMMA", "RASH")].effect_proportion == 1.2
    assert len(got) == 3
