"""The scheduled refresh: load new files, rebuild rates, lists and rankings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sidefx.config import DEFAULT_SERVE
from sidefx.operators import ingest as ig
from sidefx.operators import ledger as ld
from sidefx.operators import rates as rt
from sidefx.plans.loading import load_records
from sidefx.operators.names import canonical_drug_names
from sidefx.plans.publish import build_stored_rates, write_drug_name_map, write_rate_documents, write_table
from sidefx.session import new_work_dir
from sidefx.sources.layered import LayeredTables
from sidefx.sources.storage import compact_table, read_or_empty
from sidefx.sources.schemas import INGEST_LEDGER
from sidefx.sources.tables import ReportTables


def refresh(spark: SparkSession, stored_dir: str, raw: DataFrame, ledger_path: str, new_rows_dir: str, out_dir: str) -> DataFrame:
    """One scheduled run.

    1. Load landed records from fetches the ledger does not mark entered into
       `new_rows_dir`, and mark them.
    2. Rebuild the canonical name map and the rates over the stored and new rows together.
    3. Write the name map (table and CSV), the rate build, effect lists,
       default rankings and JSON documents.

    Each run publishes into a new folder `run-<id>` under `out_dir`; nothing
    published before is touched. Returns the refreshed default rankings.
    """
    ledger = read_or_empty(spark, ledger_path, INGEST_LEDGER)
    pending = ld.pending_batches(ig.distinct_records(raw), ledger).select("source_url")
    load_records(spark, raw.join(pending, "source_url", "left_semi"), new_rows_dir, ledger_path, stored_dir=stored_dir)
    compact_table(spark, ledger_path, INGEST_LEDGER)
    tables = LayeredTables(spark, [stored_dir, new_rows_dir])
    d = f"{out_dir.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    write_drug_name_map(canonical_drug_names(tables.drugs, tables.drug_names), f"{d}/names")
    rates = build_stored_rates(rt.RateInputs.from_tables(tables), f"{d}/build").rates
    choices = rt.effect_choices(rates, DEFAULT_SERVE.effect_choices)
    write_table(choices, f"{d}/effect_choices")
    rankings = rt.default_rankings(rates, spark.read.parquet(f"{d}/effect_choices"))
    write_table(rankings, f"{d}/default_rankings", partition_by=["indication"])
    write_rate_documents(rates, f"{d}/rate_documents")
    return spark.read.parquet(f"{d}/default_rankings")


def nightly_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the refresh over a table folder, writing into a fresh work folder."""
    t = ReportTables(spark, base_dir)
    work = new_work_dir(spark, "refresh")
    ledger_path = f"{work}/ingest_ledger.parquet"
    t.ingest_ledger.write.parquet(ledger_path)
    return refresh(spark, base_dir, t.raw_reports, ledger_path, f"{work}/new_rows", f"{work}/published").select(
        "indication", "rank", "drug_short_name", "score"
    )
