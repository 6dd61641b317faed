"""Streaming jobs run once over the landed files of a table folder, then read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sidefx.operators import legacy as lg
from sidefx.session import new_work_dir
from sidefx.sources.tables import ReportTables, stream_path
from sidefx.streaming import counts as sc
from sidefx.streaming import ingest as si
from sidefx.streaming import serving as sv


def ingest_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the landed raw report files into fresh report tables; return the reports loaded."""
    t = ReportTables(spark, base_dir)
    work = new_work_dir(spark, "stream-ingest")
    ledger_path = f"{work}/ingest_ledger.parquet"
    t.ingest_ledger.write.parquet(ledger_path)
    si.ingest_incremental(
        spark, stream_path(base_dir, "raw_reports"), f"{work}/database", ledger_path, f"{work}/checkpoint", stored_dir=base_dir
    )
    return ReportTables(spark, f"{work}/database").reports


def stream_effect_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running weekly effect counts over all landed records."""
    work = new_work_dir(spark, "stream-counts")
    out = f"{work}/weekly_effect_counts.parquet"
    sc.stream_effect_counts(spark, stream_path(base_dir, "raw_reports"), out, f"{work}/checkpoint")
    return sc.latest_counts(spark, out)


def watermarked_weekly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly effect counts closed after a lateness allowance."""
    work = new_work_dir(spark, "stream-weekly")
    out = f"{work}/closed_weeks.parquet"
    sc.watermarked_weekly_counts(spark, stream_path(base_dir, "raw_reports"), out, f"{work}/checkpoint")
    return spark.read.schema("week DATE, side_effect STRING, records BIGINT, mentions BIGINT").parquet(out)


def stream_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recommendation answers written as requests stream in."""
    t = ReportTables(spark, base_dir)
    work = new_work_dir(spark, "stream-serve")
    answers = f"{work}/answers.parquet"
    sv.stream_recommendations(
        spark,
        stream_path(base_dir, "effect_requests"),
        lg.import_legacy_rates(t.legacy_rates),
        answers,
        f"{work}/quarantine.parquet",
        f"{work}/checkpoint",
    )
    return spark.read.schema(sv.ANSWERS).parquet(answers).select("request_id", "ranking_json", "best_four_json")


def streaming_signal_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """PRR alerts raised the first time each pair signals while landed records stream in."""
    from sidefx.streaming import alerts as al

    t = ReportTables(spark, base_dir)
    work = new_work_dir(spark, "stream-alerts")
    al.streaming_signal_alerts(
        spark, stream_path(base_dir, "raw_reports"), t.drug_names, f"{work}/state", f"{work}/checkpoint"
    )
    return spark.read.schema(al._ALERTS).parquet(f"{work}/state/alerts")
