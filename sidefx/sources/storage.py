"""Small helpers for stored Parquet tables: existence checks, appends and replacement."""

from __future__ import annotations

import time

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def _located(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """The file system that holds `path`, and the path as it takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, hpath = _located(spark, path)
    return bool(fs.exists(hpath))


def _rename(spark: SparkSession, path: str, to: str) -> None:
    fs, hpath = _located(spark, path)
    if not fs.rename(hpath, _located(spark, to)[1]):
        raise OSError(f"could not rename {path} to {to}")


def _last_replaced(spark: SparkSession, path: str) -> str | None:
    """The version that `replace_table` put aside last."""
    fs, hpath = _located(spark, path.rstrip("/"))
    if not fs.exists(hpath.getParent()):
        return None
    names = [f.getPath().getName() for f in fs.listStatus(hpath.getParent())]
    old = [n for n in names if n.startswith(f"{hpath.getName()}.replaced-")]
    return f"{hpath.getParent()}/{max(old)}" if old else None


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The stored table at `path`, or an empty frame of `schema` if there is none yet.

    If a replacement was stopped just before the new version took the table's
    name, this is the version before it.
    """
    found = path if path_exists(spark, path) else _last_replaced(spark, path)
    if found:
        return spark.read.schema(schema).parquet(found)
    return spark.createDataFrame([], schema)


def append_new(df: DataFrame, path: str, key: str, schema: str) -> None:
    """Append the rows of `df` whose `key` the stored table does not hold yet.

    Appending by key makes a rerun, or a run after a stop, add nothing twice.
    """
    spark = df.sparkSession
    existing = read_or_empty(spark, path, schema).select(key).distinct()
    df.join(existing, key, "left_anti").write.mode("append").parquet(path)


def append_new_by_day(
    df: DataFrame, path: str, schema: str, day: str = "landed_day", key: str = "patientid", days: DataFrame | None = None
) -> None:
    """Append the rows of `df` whose (day, key) the stored table does not hold yet.

    The table is partitioned by `day`. Equal landed records share their landing
    day, so only the partitions of the days in `df` can hold them: the stored
    keys are first semi-joined with those days, which lets dynamic partition
    pruning skip every other day, then the new rows are found by an anti join.
    `days` may give the days of `df`, or more, where they are known already.
    """
    spark = df.sparkSession
    stored = read_or_empty(spark, path, f"{schema}, {day} DATE").select(day, key)
    recent = stored.join(df.select(day).distinct() if days is None else days, day, "left_semi")
    df.join(recent, [day, key], "left_anti").write.mode("append").partitionBy(day).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, *by: str) -> None:
    """Write `df` in place of the partitions that it has rows for; all others stay as they are."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def file_count(spark: SparkSession, path: str) -> int:
    """How many data files a table has; 0 if there is none."""
    fs, hpath = _located(spark, path)
    if not fs.exists(hpath):
        return 0
    return int(fs.getContentSummary(hpath).getFileCount())


def compact_table(spark: SparkSession, path: str, schema: str, most_files: int = 200) -> bool:
    """Rewrite a table that many small appends have split into more than `most_files` files.

    All rows stay. Meant for scheduled runs while nothing else writes the table;
    returns whether it was rewritten.
    """
    if file_count(spark, path) <= most_files:
        return False
    replace_table(read_or_empty(spark, path, schema).hint("rebalance"), path)
    return True


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at `path` with `df`, even when `df` reads that table.

    For tables a job updates in place, such as the fetch ledger. The new version
    is written beside the table and takes its name once it is whole. The old one
    stays as `<path>.replaced-<time>`, so a stop at any moment loses nothing;
    removing old versions is left to the owner of the folder.
    """
    spark, path, now = df.sparkSession, path.rstrip("/"), f"{time.time_ns():020d}"
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(f"{path}.new-{now}")
    if path_exists(spark, path):
        _rename(spark, path, f"{path}.replaced-{now}")
    _rename(spark, f"{path}.new-{now}", path)
    return spark.read.parquet(path)


BASE_TABLES = ("reports", "side_effects", "patient_side_effects", "drugs", "patient_drugs", "indications", "ingest_ledger")


def create_tables(spark: SparkSession, database_dir: str, tables: tuple[str, ...] = BASE_TABLES) -> list[str]:
    """Create each typed base table as an empty Parquet table unless it exists.

    Returns the names of the tables created.
    """
    from sidefx.sources.schemas import TABLE_SCHEMAS

    created = []
    for name in tables:
        path = f"{database_dir.rstrip('/')}/{name}.parquet"
        if not path_exists(spark, path):
            spark.createDataFrame([], TABLE_SCHEMAS[name]).write.parquet(path)
            created.append(name)
    return created
