"""Continuous loading of landed report files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sidefx.plans.loading import load_records
from sidefx.sources.landed import stream_landed, stream_report_json


def ingest_incremental(
    spark: SparkSession,
    landed_dir: str,
    database_dir: str,
    ledger_path: str,
    checkpoint_dir: str,
    glob: str | None = None,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
    stored_dir: str | None = None,
) -> None:
    """Load every landed file not seen before, then stop.

    `file_format` is 'parquet' for landed record files or 'json' for (gzipped)
    files of the source API, whose path and modification time stand for the
    fetch and the landing time.

    The file source records which files each micro-batch read in the
    checkpoint, so a restart resumes after the last committed batch. Each batch
    is loaded with `load_records`, which appends by record key: if a batch is
    replayed after a failure, nothing is loaded twice. Products and terms keep the
    ids they have in the tables of `stored_dir`, if given.
    """
    if file_format == "json":
        stream = stream_report_json(spark, landed_dir, files_per_batch)
    else:
        stream = stream_landed(spark, landed_dir, glob, files_per_batch)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        load_records(batch.sparkSession, batch, database_dir, ledger_path, stored_dir=stored_dir)

    query = (
        stream.writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
