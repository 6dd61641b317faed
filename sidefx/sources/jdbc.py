"""Parallel reads from a relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read `table` in `num_partitions` ranges of the numeric `column`.

    The bounds only set the stride of the ranges; they never filter. The first
    range also takes rows whose column is NULL or below the lower bound and the
    last range rows at or above the upper bound, so every row is read exactly
    once whatever the bounds.
    """
    return spark.read.jdbc(
        url=url,
        table=table,
        column=column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )
