"""Readers for landed source files, in batch and as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sidefx.sources.schemas import RAW_RECORD, RAW_REPORTS


def _landed_from_files(df: DataFrame) -> DataFrame:
    """Records of API files as landed rows: the file is the fetch, its
    modification time the landing time."""
    return df.select(
        F.inline("results"),
        F.col("_metadata.file_path").alias("source_url"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def read_report_json(spark: SparkSession, path: str) -> DataFrame:
    """Read gzipped or plain JSON files of the source API as landed records.

    Each file holds one object with a `results` array of report records. A
    gzip file is not splittable, so parallelism comes from the number of files.
    """
    wrapper = f"results ARRAY<STRUCT<{_as_struct_fields(RAW_RECORD)}>>"
    return _landed_from_files(spark.read.schema(wrapper).option("multiLine", "true").json(path))


def stream_report_json(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Read new JSON files of the source API as a stream of landed records."""
    wrapper = f"results ARRAY<STRUCT<{_as_struct_fields(RAW_RECORD)}>>"
    reader = spark.readStream.schema(wrapper).option("multiLine", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _landed_from_files(reader.json(path))


def read_landed(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Read landed record files (Parquet, one record per row) in batch."""
    reader = spark.read.schema(RAW_REPORTS)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def stream_landed(spark: SparkSession, path: str, glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Read landed record files as a stream; each new file is read once."""
    reader = spark.readStream.schema(RAW_REPORTS)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _as_struct_fields(ddl: str) -> str:
    """Turn top-level 'name TYPE' column definitions into 'name: TYPE' struct fields."""
    out, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            name, _, kind = ddl[start:i].strip().partition(" ")
            out.append(f"{name}: {kind.strip()}")
            start = i + 1
    return ", ".join(out)
