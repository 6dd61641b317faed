"""Numbering rows without funnelling all of them through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sidefx.session import cut_lineage

# New ids are spread over this many hash buckets, so giving them needs no single ordered task.
_ID_BUCKETS = 1024
#: Ids from here on are hashes of content; numbering stays below them.
_HIGHEST = 1 << 62


def highest_id(df: DataFrame, id: str) -> Column:
    """The largest number in use as an id, as a scalar subquery; 0 for an empty table."""
    return df.where(F.col(id) < _HIGHEST).agg(F.coalesce(F.max(id), F.lit(0).cast("long"))).scalar()


def new_ids(keys: list[str], above: Column, where: Column | None = None) -> Column:
    """An id above `above` for each row with its own `keys`, counting only rows that fulfil `where`.

    An id follows from the bucket of the keys and their rank within it, so ids
    never clash, and the same rows get the same ids again.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_ID_BUCKETS).cast("long"))
    by = [bucket] if where is None else [bucket, where]
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*keys))
    return (above + 1 + (rank - 1).cast("long") * _ID_BUCKETS + bucket).cast("long")


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number rows 1..N by `order`, which must be a total order (unique keys).

    A window without PARTITION BY would sort everything in one task. Instead the
    rows are range-partitioned by the sort, numbered within each range, and each
    range is shifted by the row counts of the ranges before it. The bounds of the
    ranges come from a sample, and a second evaluation may draw others, so the
    numbered rows are materialised before they are counted. The table of offsets
    has one row per partition, so it is broadcast safely.
    """
    ordered = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    within = Window.partitionBy("_part").orderBy(*order)
    numbered = cut_lineage(ordered.withColumn("_pos", F.row_number().over(within)))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_pos")).cast("int"))
        .drop("_part", "_pos", "_offset")
    )
