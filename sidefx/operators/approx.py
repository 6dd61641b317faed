"""Cheap one-pass estimates with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidefx.operators.effects import effect_labels

# HyperLogLog sketch size: 2^14 buckets give about 0.8% relative standard error.
HLL_LG_K = 14


def approx_distinct_reports(report_drug_rows: DataFrame) -> DataFrame:
    """Estimated distinct reports per canonical drug, from mergeable HLL sketches.

    `report_drug_rows` are (patientid, drug_short_name) rows, repeats allowed:
    no exact distinct is needed. Small counts are exact because the sketch keeps
    distinct items as a list until it fills. Sketches combine map-side, so a
    drug on a third of all rows costs one sketch per task.
    """
    sketches = report_drug_rows.groupBy("drug_short_name").agg(
        F.hll_sketch_agg("patientid", HLL_LG_K).alias("sketch")
    )
    return sketches.select(
        "drug_short_name", F.round(F.hll_sketch_estimate("sketch")).cast("long").alias("reports_estimate")
    )


def approx_age_quantiles(report_drugs: DataFrame, reports: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of age per canonical drug within a rank error of 1/accuracy.

    Each quantile is a value present in the data (Greenwald-Khanna summaries,
    merged across tasks).
    """
    ages = reports.where((F.col("age") >= 0) & (F.col("age") <= 120)).select("patientid", "age")
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    return (
        report_drugs.join(ages, "patientid")
        .groupBy("drug_short_name")
        .agg(F.count(F.lit(1)).alias("ages"), q.alias("q"))
        .select("drug_short_name", "ages", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))
    )


def approx_top_effects(patient_side_effects: DataFrame, side_effects: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Effects making up at least `min_share` of all reaction rows, with their counts.

    Rows are counted per side_effect_id in one scan with map-side combining;
    only the id vocabulary reaches the label join, and the counts are exact, so
    they meet any error bound. The share is taken over rows with a label.
    """
    per_id = (
        patient_side_effects.where(F.col("side_effect_id").isNotNull())
        .groupBy("side_effect_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_label = per_id.join(effect_labels(side_effects), "side_effect_id").groupBy("side_effect").agg(
        F.sum("n").alias("count_estimate")
    )
    # All labelled reaction rows, as a scalar subquery.
    total = per_label.agg(F.sum("count_estimate")).scalar()
    return per_label.where(F.col("count_estimate") >= F.lit(min_share) * total).select(
        "side_effect", F.col("count_estimate").cast("long").alias("count_estimate")
    )
