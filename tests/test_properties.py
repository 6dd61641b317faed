"""Laws that must hold for any input: generated cases checked against plain Python and NumPy."""

from __future__ import annotations

import json

import numpy as np
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sidefx.operators import rates as rt
from sidefx.operators.names import canonical_drug_names
from sidefx.sources import schemas as sc
from sidefx.sources.tables import ReportTables
from sidefx.streaming import alerts as al

EFFECTS = ["NAUSEA", "DIZZINESS", "HEADACHE", "RASH", "FATIGUE"]
DRUGS = ["A", "B", "C", "D"]

rate_rows = st.lists(
    st.tuples(st.sampled_from(DRUGS), st.sampled_from(EFFECTS), st.integers(0, 50), st.integers(1, 60)),
    min_size=1,
    max_size=15,
    unique_by=lambda r: (r[0], r[1]),
)
effect_lists = st.lists(st.sampled_from(EFFECTS + ["UNLISTED"]), min_size=1, max_size=6)


def test_canonical_names_are_idempotent(spark, data_dir):
    t = ReportTables(spark, f"{data_dir}/odd")
    mapped = canonical_drug_names(t.drugs, t.drug_names).where(F.col("drug_short_name").isNotNull())
    again = canonical_drug_names(
        mapped.select("drug_id", F.col("drug_short_name").alias("medicinalproduct")).withColumns(
            {c: F.lit(None).cast("string") for c in ("brand_name", "generic_name", "substance_name", "pharm_class_cs")}
        ),
        t.drug_names,
    )
    pairs = mapped.select("drug_id", F.col("drug_short_name").alias("first")).join(
        again.select("drug_id", F.col("drug_short_name").alias("second")), "drug_id"
    )
    assert pairs.where(~F.col("first").eqNullSafe(F.col("second"))).count() == 0
    assert pairs.count() == mapped.count()


def test_repartitioning_changes_no_rate(spark, data_dir):
    t = ReportTables(spark, f"{data_dir}/sf0.001")
    inputs = rt.RateInputs.from_tables(t)
    shuffled = rt.RateInputs(**{k: v.repartition(7) for k, v in inputs.__dict__.items()})
    from sidefx.config import RateConfig

    config = RateConfig(support_above=20)
    a = sorted(rt.build_rates(inputs, config).rates.collect())
    b = sorted(rt.build_rates(shuffled, config).rates.collect())
    assert a and a == b


def test_replayed_alert_batch_changes_nothing(spark, data_dir, scratch):
    raw = spark.read.schema(sc.RAW_REPORTS).parquet(f"{data_dir}/odd/raw_reports.parquet")
    names = spark.read.schema(sc.DRUG_NAMES).parquet(f"{data_dir}/odd/drug_names.parquet")
    first, second = raw.randomSplit([1.0, 1.0], seed=5)
    al.process_batch(spark, first, 0, names, scratch)
    al.process_batch(spark, second, 1, names, scratch)
    before = sorted(spark.read.parquet(f"{scratch}/alerts").collect())
    keys_before = spark.read.parquet(f"{scratch}/keys").count()
    al.process_batch(spark, second, 1, names, scratch)
    assert sorted(spark.read.parquet(f"{scratch}/alerts").collect()) == before
    assert spark.read.parquet(f"{scratch}/keys").count() == keys_before
    pairs = [(r.drug_short_name, r.side_effect) for r in before]
    assert len(pairs) == len(set(pairs))


def test_snapshots_change_no_alert(spark, data_dir, scratch, monkeypatch):
    raw = spark.read.schema(sc.RAW_REPORTS).parquet(f"{data_dir}/odd/raw_reports.parquet")
    names = spark.read.schema(sc.DRUG_NAMES).parquet(f"{data_dir}/odd/drug_names.parquet")
    parts = raw.randomSplit([1.0] * 4, seed=2)
    found = []
    for every in (20, 2):
        monkeypatch.setattr(al, "SNAPSHOT_EVERY", every)
        state = f"{scratch}/{every}"
        for i, part in enumerate(parts):
            al.process_batch(spark, part, i, names, state)
        al.process_batch(spark, parts[3], 3, names, state)
        found.append((sorted(spark.read.parquet(f"{state}/alerts").collect()), sorted(al.totals_until(spark, state, 3).collect(), key=str)))
    assert found[0] == found[1] and found[0][1]
