"""Writing the rate build and the tables served to the web application."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sidefx.config import DEFAULT_RATES, RateConfig
from sidefx.operators import rates as rt
from sidefx.sources.csv_files import read_csv, write_csv
from sidefx.sources.schemas import DRUGS


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Store a result; `mode` 'errorifexists' fails and 'ignore' skips when it exists."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store a result as a new table and read it back."""
    write_table(df, path, partition_by=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def build_stored_rates(inputs: rt.RateInputs, out_dir: str, config: RateConfig = DEFAULT_RATES, drug_map: DataFrame | None = None) -> rt.RateBuild:
    """Build the rates stage by stage: each is stored as a table and read back for the next ones.

    The rate table is partitioned by indication. A failed run can be looked into
    at the last stage it has stored.
    """
    d = out_dir.rstrip("/")

    def keep(stage: DataFrame, name: str) -> DataFrame:
        if name == "effect_rates":
            # Few files per indication; those of a large one are split.
            return stored(stage.hint("rebalance", F.col("indication")), f"{d}/{name}", ["indication"])
        return stored(stage, f"{d}/{name}")

    return rt.build_rates(inputs, config, drug_map, keep)


def write_report_drugs(report_drugs: DataFrame, out_dir: str, mode: str = "errorifexists") -> None:
    """Store the drugs of every report, in the order of the reports, and how many each has."""
    pairs = report_drugs.repartitionByRange("patientid").sortWithinPartitions("patientid")
    write_table(pairs.select("patientid", "drug_short_name"), f"{out_dir}/report_drug_pairs", mode)
    write_table(report_drugs.select("patientid", "drug_count").distinct(), f"{out_dir}/report_drug_counts", mode)


def write_rate_documents(rates: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one JSON document per indication, in a folder per indication slug."""
    docs = rt.rate_documents(rates).repartition("indication_single_term")
    docs.select("indication_single_term", "document").write.mode(mode).partitionBy("indication_single_term").text(path)


def read_rate_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents back: indication, indication_single_term, document."""
    docs = spark.read.text(path).withColumnRenamed("value", "document")
    return docs.select(
        F.get_json_object("document", "$.indication").alias("indication"), "indication_single_term", "document"
    )


def csv_roundtrip(spark: SparkSession, drugs: DataFrame, path: str) -> DataFrame:
    """Export the raw drug table to CSV with a header and read it back with its schema."""
    write_csv(drugs, path)
    return read_csv(spark, path, DRUGS)


def write_drug_name_map(canonical: DataFrame, out_dir: str, mode: str = "errorifexists") -> DataFrame:
    """Store the drug_id -> canonical name map as a table and as CSV with a header.

    Returns the map read back from the CSV files, which equals the table.
    """
    from sidefx.sources.csv_files import read_csv as _read, write_csv as _write

    d = out_dir.rstrip("/")
    write_table(canonical, f"{d}/drug_name_map", mode)
    _write(canonical, f"{d}/drug_name_map_csv", mode)
    return _read(canonical.sparkSession, f"{d}/drug_name_map_csv", "drug_id BIGINT, medicinalproduct STRING, drug_short_name STRING")


def write_legacy_rates(imported: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store imported legacy rates partitioned by condition slug, one task per slug."""
    write_table(imported.repartition("indication_single_term"), path, mode, ["indication_single_term"])
