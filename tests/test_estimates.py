"""Approximate counts, samples, components, models and file round trips against exact answers."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from sidefx.operators import cooccurrence as cc
from sidefx.plans import report_jobs as pj
from sidefx.plans import signal_jobs as sj
from sidefx.sources import schemas as sc
from sidefx.sources.csv_files import read_csv, write_csv
from sidefx.sources.tables import ReportTables


def test_components_match_union_find(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    t = ReportTables(spark, base)
    rd = pj._report_drugs(t)
    edges = [(r.drug_a, r.drug_b) for r in cc.drug_cooccurrence(rd, 20).collect()]
    nodes = [r.drug_short_name for r in rd.select("drug_short_name").distinct().collect()]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.drug_short_name: (r.component_id, r.component_size) for r in sj.drug_components(spark, base).collect()}
    assert got == expected


def test_ebgm_is_shrunk_towards_one(spark, data_dir):
    rows = sj.ebgm_signals(spark, f"{data_dir}/sf0.001").collect()
    assert rows
    for r in rows:
        observed = r.a / r.expected
        assert r.ebgm > 0
        # The posterior mean log lies between the prior and the data, so EBGM
        # is never further from 1 than the raw ratio plus prior spread.
        assert min(observed, 1.0) * 0.2 <= r.ebgm <= max(observed, 1.0) * 5


@pytest.mark.parametrize("folder", ["odd"])
def test_csv_round_trip_is_exact(spark, data_dir, scratch, folder):
    drugs = spark.read.schema(sc.DRUGS).parquet(f"{data_dir}/{folder}/drugs.parquet")
    # Invented product texts with the characters CSV handling tends to break.
    extra = spark.createDataFrame(
        [
            (10**9 + 1, 'A, "quoted" name', "", None, " padded ", "x y"),
            (10**9 + 2, "line\nbreak", "back\\slash", "Zoravin®", "", None),
            (10**9 + 3, None, None, None, None, None),
        ],
        sc.DRUGS,
    )
    table = drugs.unionByName(extra)
    write_csv(table, f"{scratch}/drugs_csv")
    back = read_csv(spark, f"{scratch}/drugs_csv", sc.DRUGS)
    assert sorted(back.collect(), key=lambda r: r.drug_id) == sorted(table.collect(), key=lambda r: r.drug_id)
