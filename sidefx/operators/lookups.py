"""Lookups over the raw mention tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sidefx.operators.cohort import labelled_mentions


def top_drugs(indications: DataFrame, drug_map: DataFrame, indication: str, n: int = 10) -> DataFrame:
    """The n most mentioned canonical drugs for one indication, with no support or cohort cut.

    Columns: rank, drug_short_name, mention_count. Rows are combined per
    drug_id before the name join.
    """
    label = (indication or "").strip(" ").upper()
    per_id = (
        labelled_mentions(indications)
        .where((F.col("indication") == label) & F.col("drug_id").isNotNull())
        .groupBy("drug_id")
        .agg(F.count(F.lit(1)).alias("m"))
    )
    counts = per_id.join(drug_map, "drug_id").groupBy("drug_short_name").agg(F.sum("m").alias("mention_count"))
    order = [F.col("mention_count").desc(), F.col("drug_short_name").asc()]
    top = counts.orderBy(*order).limit(n)
    # At most n rows reach this window.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "drug_short_name", "mention_count")
