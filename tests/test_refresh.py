"""The scheduled refresh: load pending fetches, rebuild, publish; a second run loads nothing."""

from __future__ import annotations

import os

from sidefx.config import DEFAULT_RATES
from sidefx.operators import rates as rt
from sidefx.plans.refresh import refresh
from sidefx.sources import schemas as sc
from sidefx.sources.layered import LayeredTables

from tests.conftest import canonical_rows


def test_refresh_publishes_rankings_of_stored_and_new_rows(spark, odd_dir, scratch):
    raw = spark.read.schema(sc.RAW_REPORTS).parquet(f"{odd_dir}/raw_reports.parquet")
    ledger = f"{scratch}/ledger.parquet"
    spark.read.schema(sc.INGEST_LEDGER).parquet(f"{odd_dir}/ingest_ledger.parquet").write.parquet(ledger)
    new_rows, out = f"{scratch}/new", f"{scratch}/published"
    got = refresh(spark, odd_dir, raw, ledger, new_rows, out)

    tables = LayeredTables(spark, [odd_dir, new_rows])
    rates = rt.build_rates(rt.RateInputs.from_tables(tables), DEFAULT_RATES).rates
    expected = rt.default_rankings(rates, rt.effect_choices(rates))
    cols = ["indication", "rank", "drug_short_name", "score"]
    assert canonical_rows(got.select(*cols).collect()) == canonical_rows(expected.select(*cols).collect())
    loaded = spark.read.parquet(f"{new_rows}/reports.parquet").count()
    assert loaded > 0

    refresh(spark, odd_dir, raw, ledger, new_rows, out)
    assert spark.read.parquet(f"{new_rows}/reports.parquet").count() == loaded
    runs = [d for d in os.listdir(out) if d.startswith("run-")]
    assert len(runs) == 2
    for run in runs:
        for part in ("build/effect_rates", "effect_choices", "default_rankings", "rate_documents", "names/drug_name_map_csv"):
            assert os.path.isdir(f"{out}/{run}/{part}")
