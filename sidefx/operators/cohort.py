"""Top indications, commonly used drugs and the report cohort.

These three cuts decide which (indication, drug) pairs get effect rates:
only the most frequently stated known indications, only drugs mentioned often
enough for that indication, and only reports naming one to three canonical
drugs, so that an effect can plausibly be tied to a drug.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sidefx.config import UNKNOWN_MARK
from sidefx.functions.text import norm, slug
from sidefx.operators.effects import by_report


def labelled_mentions(indications: DataFrame) -> DataFrame:
    """indications rows with the normalised label as `indication`."""
    return indications.select("patientid", norm("drugindication").alias("indication"), "drug_id")


def known_label(c: F.Column) -> F.Column:
    return c.isNotNull() & ~c.contains(UNKNOWN_MARK)


def top_indications(indications: DataFrame, n: int = 39) -> DataFrame:
    """The n most stated known indications: indication, indication_single_term, mention_count, rank.

    Counts rows, repeats and orphan reports included. Ties go to the label that
    sorts first. The aggregate combines map-side, so a hot label costs nothing
    extra; only n rows reach the final ordering.
    """
    counts = (
        labelled_mentions(indications)
        .where(known_label(F.col("indication")))
        .groupBy("indication")
        .agg(F.count(F.lit(1)).alias("mention_count"))
    )
    order = [F.col("mention_count").desc(), F.col("indication").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        "indication",
        slug("indication").alias("indication_single_term"),
        "mention_count",
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
    )


def indication_catalog(top: DataFrame) -> DataFrame:
    """The chosen indications and their slugs, in alphabetical order of label."""
    return top.select("indication", "indication_single_term").orderBy("indication")


def drug_mention_counts(indications: DataFrame, drug_map: DataFrame, top: DataFrame) -> DataFrame:
    """Mentions per (top indication, canonical drug), before any support cut.

    Rows are first combined per (indication, drug_id), which shrinks the table
    to the size of the vocabulary before the join with the name map, so a drug
    id holding a large share of rows is never shuffled row by row.
    """
    per_id = (
        labelled_mentions(indications)
        .where(F.col("drug_id").isNotNull())
        # top holds at most n rows, so broadcasting it is bounded.
        .join(F.broadcast(top.select("indication")), "indication", "left_semi")
        .groupBy("indication", "drug_id")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )
    return (
        per_id.join(drug_map, "drug_id")
        .groupBy("indication", "drug_short_name")
        .agg(F.sum("mentions").alias("drug_count"))
    )


def supported_drugs(counts: DataFrame, support_above: int = 300) -> DataFrame:
    """Pairs mentioned strictly more than `support_above` times: 300 is out, 301 in."""
    return counts.where(F.col("drug_count") > support_above)


def report_drug_pairs(patient_drugs: DataFrame, drug_map: DataFrame, reports: DataFrame, tasks: int = 1) -> DataFrame:
    """Distinct (patientid, drug_short_name) for reports present in `reports`.

    More than one of `tasks` deals the rows to so many tasks by report. That comes
    before repeats are removed, so a task keeps the names of its own reports only,
    and the semi join and later per-report windows and joins reuse the partitioning.
    """
    pairs = (
        patient_drugs.where(F.col("drug_id").isNotNull())
        .select("patientid", "drug_id")
        .join(drug_map, "drug_id")
        .select("patientid", "drug_short_name")
    )
    return by_report(pairs, tasks).distinct().join(reports.select("patientid"), "patientid", "left_semi")


def with_drug_counts(pairs: DataFrame) -> DataFrame:
    """Adds drug_count, the distinct canonical drugs of each report."""
    per_report = Window.partitionBy("patientid")
    return pairs.withColumn("drug_count", F.count(F.lit(1)).over(per_report).cast("int"))


def select_cohort(pairs_with_counts: DataFrame, drugs_below: int = 4) -> DataFrame:
    """Pairs of reports naming fewer than `drugs_below` canonical drugs."""
    return pairs_with_counts.where(F.col("drug_count") < drugs_below).select("patientid", "drug_short_name", "drug_count")
