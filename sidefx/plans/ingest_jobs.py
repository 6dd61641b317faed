"""Jobs over landed raw records: typed rows, dimensions, checks, the ledger and loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sidefx.operators import ingest as ig
from sidefx.operators import ledger as ld
from sidefx.operators import registry as rg
from sidefx.plans.loading import load_records, merge_versions
from sidefx.plans.publish import write_table
from sidefx.session import cut_lineage, new_work_dir
from sidefx.sources.storage import replace_table
from sidefx.sources.tables import ReportTables


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return ig.distinct_records(ReportTables(spark, base_dir).raw_reports)


def flatten_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed report row per distinct landed record."""
    return ig.flatten_reports(_records(spark, base_dir))


def explode_drugs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every drug entry of every distinct landed record, with parsed dates."""
    return ig.explode_drugs(_records(spark, base_dir))


def explode_indications(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stated reason of every drug entry of every distinct landed record."""
    return ig.explode_indications(_records(spark, base_dir))


def explode_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reaction of every distinct landed record."""
    return ig.explode_effects(_records(spark, base_dir))


def build_drug_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raw products seen in landed records, with stable keys."""
    return ig.build_drug_dimension(ReportTables(spark, base_dir).raw_reports)


def build_effect_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct reaction terms seen in landed records, with stable keys."""
    return ig.build_effect_dimension(ReportTables(spark, base_dir).raw_reports)


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landing day, late and undated records."""
    return ig.late_arrivals(_records(spark, base_dir))


def validate_raw_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed rows with problems, written to a quarantine table and read back; acceptable rows are loaded."""
    t = ReportTables(spark, base_dir)
    work = new_work_dir(spark, "validated")
    path = f"{work}/quarantined_records.parquet"
    ig.validate_raw_records(t.raw_reports).write.parquet(path)
    load_records(spark, t.raw_reports, f"{work}/database", f"{work}/ingest_ledger.parquet", skip_problems=True, stored_dir=base_dir)
    return spark.read.parquet(path)


def pending_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed fetches not yet marked entered in the ledger."""
    t = ReportTables(spark, base_dir)
    return ld.pending_batches(ig.distinct_records(t.raw_reports), t.ingest_ledger)


def mark_entered_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fetch ledger after merging landed fetches, stored in place of a working copy."""
    t = ReportTables(spark, base_dir)
    path = f"{new_work_dir(spark, 'ledger')}/ingest_ledger.parquet"
    t.ingest_ledger.write.parquet(path)
    ledger = spark.read.schema(t.ingest_ledger.schema).parquet(path)
    return replace_table(ld.mark_entered_batches(ledger, t.raw_reports.select("source_url")), path)


def current_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored and landed reports merged to the latest version per safetyreportid.

    Stored reports fill a table of current versions, into which landed records are then merged in place.
    """
    t = ReportTables(spark, base_dir)
    path = f"{new_work_dir(spark, 'current')}/current_reports"
    merge_versions(ld.stored_versions(t.reports), path)
    return merge_versions(ld.landed_versions(ig.flatten_reports(ig.distinct_records(t.raw_reports), "landed_at")), path)


def assign_stored_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The id of every landed product and reaction term; those without a stored one are added to tables of new rows."""
    t = ReportTables(spark, base_dir)
    work = new_work_dir(spark, "new-labels")
    products = cut_lineage(rg.product_ids(t.raw_reports, t.drugs))
    terms = cut_lineage(rg.term_ids(t.raw_reports, t.side_effects))
    write_table(rg.new_products(products), f"{work}/drugs.parquet")
    write_table(rg.new_terms(terms), f"{work}/side_effects.parquet")
    return rg.assigned_labels(products, terms)


def ingest_report_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load landed records into fresh report tables and a copy of the ledger."""
    t = ReportTables(spark, base_dir)
    work = new_work_dir(spark, "ingest")
    ledger_path = f"{work}/ingest_ledger.parquet"
    t.ingest_ledger.write.parquet(ledger_path)
    return load_records(spark, t.raw_reports, f"{work}/database", ledger_path, stored_dir=base_dir)
