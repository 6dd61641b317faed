"""Readers for a folder of stored tables.

A table `name` lives at `<base>/<name>.parquet`, which may be one file or a
folder of part files. Every read uses the declared schema.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sidefx.sources.schemas import TABLE_SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def stream_path(base: str, name: str) -> str:
    """The table's path for a file stream.

    A stream takes a plain path for a folder and fails on a single file; as a
    pattern that only this name matches, the path may be either.
    """
    return f"{base.rstrip('/')}/{name}.parque[t]"


def declared_columns(name: str) -> list[str]:
    return [part.strip().split(" ")[0] for part in _top_level_fields(TABLE_SCHEMAS[name])]


def _top_level_fields(ddl: str) -> list[str]:
    out, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            out.append(ddl[start:i])
            start = i + 1
    return out


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema.

    Tables written by loading are partitioned by landing day; the partition
    column is storage layout and is left out here.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base, name)).select(*declared_columns(name))


#: Reports whose drugs and effects one task joins, more or less.
REPORTS_A_TASK = 100_000


class ReportTables:
    """Lazy handles on the tables of one report database folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @cached_property
    def reports(self) -> DataFrame:
        return self.table("reports")

    @cached_property
    def report_tasks(self) -> int:
        """Into how many tasks to deal rows by report, so that a task's share doesn't grow with the table."""
        return -(-self.reports.count() // REPORTS_A_TASK)

    @cached_property
    def patient_drugs(self) -> DataFrame:
        return self.table("patient_drugs")

    @cached_property
    def indications(self) -> DataFrame:
        return self.table("indications")

    @cached_property
    def patient_side_effects(self) -> DataFrame:
        return self.table("patient_side_effects")

    @cached_property
    def side_effects(self) -> DataFrame:
        return self.table("side_effects")

    @cached_property
    def drugs(self) -> DataFrame:
        return self.table("drugs")

    @cached_property
    def drug_names(self) -> DataFrame:
        return self.table("drug_names")

    @cached_property
    def ingest_ledger(self) -> DataFrame:
        return self.table("ingest_ledger")

    @cached_property
    def raw_reports(self) -> DataFrame:
        return self.table("raw_reports")

    @cached_property
    def effect_requests(self) -> DataFrame:
        return self.table("effect_requests")

    @cached_property
    def legacy_rates(self) -> DataFrame:
        return self.table("legacy_rates")

    @cached_property
    def archived_rates(self) -> DataFrame:
        return self.table("archived_rates")

    @cached_property
    def condition_slugs(self) -> DataFrame:
        return self.table("condition_slugs")

    @cached_property
    def name_decisions(self) -> DataFrame:
        return self.table("name_decisions")
