"""Drugs named together on reports: co-occurrence, interaction signals and components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidefx.functions.graphs import connected_components
from sidefx.operators.signals import universe
from sidefx.session import cut_lineage


def drug_pairs_on_reports(report_drugs: DataFrame, candidates: DataFrame | None = None) -> DataFrame:
    """(patientid, drug_a, drug_b) for two different drugs on one report, drug_a < drug_b.

    A report of k drugs yields k(k-1)/2 rows; the exact pair counts need every
    one of them. With `candidates` (drug_short_name), only those drugs pair,
    which prunes drugs that cannot reach a support threshold.
    """
    rd = report_drugs
    if candidates is not None:
        rd = rd.join(candidates, "drug_short_name", "left_semi")
    a = rd.select("patientid", F.col("drug_short_name").alias("drug_a"))
    b = rd.select("patientid", F.col("drug_short_name").alias("drug_b"))
    return a.join(b, "patientid").where(F.col("drug_a") < F.col("drug_b"))


def drug_cooccurrence(report_drugs: DataFrame, min_reports: int = 5) -> DataFrame:
    """Pairs of drugs named together on at least `min_reports` reports: reports and lift."""
    n_x = report_drugs.groupBy("drug_short_name").agg(F.count(F.lit(1)).alias("n_x"))
    # A pair can reach min_reports only if both drugs do.
    frequent = n_x.where(F.col("n_x") >= min_reports).select("drug_short_name")
    pairs = (
        drug_pairs_on_reports(report_drugs, frequent)
        .groupBy("drug_a", "drug_b")
        .agg(F.count(F.lit(1)).alias("reports"))
        .where(F.col("reports") >= min_reports)
    )
    # Reports naming at least one canonical drug, as a scalar subquery.
    n = report_drugs.select("patientid").distinct().agg(F.count(F.lit(1))).scalar()
    na = n_x.select(F.col("drug_short_name").alias("drug_a"), F.col("n_x").alias("n_a"))
    nb = n_x.select(F.col("drug_short_name").alias("drug_b"), F.col("n_x").alias("n_b"))
    return (
        pairs.join(na, "drug_a")
        .join(nb, "drug_b")
        .select(
            "drug_a",
            "drug_b",
            "reports",
            (n.cast("double") * F.col("reports") / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
        )
    )


def interaction_signals(
    report_drugs: DataFrame,
    report_effects: DataFrame,
    pairs: DataFrame,
    min_a: int = 3,
    factor: float = 2.0,
    in_universe: bool = False,
) -> DataFrame:
    """Effects reported far more often with two drugs together than with either alone.

    `pairs` are co-occurring drug pairs (drug_a, drug_b). Counts use the reports
    that name at least one drug and one effect. Pairs are looked up in `pairs`
    once they are counted: that leaves the rows of a report together until then,
    and a pair that is not among them has few reports.
    """
    drugs, effects = (report_drugs, report_effects) if in_universe else universe(report_drugs, report_effects)
    pair_keys = pairs.select("drug_a", "drug_b")
    on_report = drug_pairs_on_reports(drugs)
    n_ab = on_report.groupBy("drug_a", "drug_b").agg(F.count(F.lit(1)).alias("n_ab")).join(pair_keys, ["drug_a", "drug_b"], "left_semi")
    a_ab = (
        on_report.join(effects, "patientid")
        .groupBy("drug_a", "drug_b", "side_effect")
        .agg(F.count(F.lit(1)).alias("a_ab"))
        .where(F.col("a_ab") >= min_a)
    )
    n_x = drugs.groupBy("drug_short_name").agg(F.count(F.lit(1)).alias("n_x"))
    a_x = drugs.join(effects, "patientid").groupBy("drug_short_name", "side_effect").agg(F.count(F.lit(1)).alias("a_x"))

    def alone(side: str) -> DataFrame:
        return n_x.join(a_x, "drug_short_name").select(
            F.col("drug_short_name").alias(side), "side_effect", F.col("n_x").alias(f"n_{side}"), F.col("a_x").alias(f"e_{side}")
        )

    t = a_ab.join(n_ab, ["drug_a", "drug_b"]).join(alone("drug_a"), ["drug_a", "side_effect"]).join(
        alone("drug_b"), ["drug_b", "side_effect"]
    )

    def rate_without(side: str) -> F.Column:
        reports = F.col(f"n_{side}") - F.col("n_ab")
        return F.when(reports > 0, (F.col(f"e_{side}") - F.col("a_ab")) / reports).otherwise(F.lit(0.0))

    rate_ab = F.col("a_ab") / F.col("n_ab")
    return t.select(
        "drug_a",
        "drug_b",
        "side_effect",
        "a_ab",
        rate_ab.alias("rate_ab"),
        rate_without("drug_a").alias("rate_a"),
        rate_without("drug_b").alias("rate_b"),
        (rate_ab > factor * F.greatest(rate_without("drug_a"), rate_without("drug_b"))).alias("signal"),
    )


def drug_components(report_drugs: DataFrame, min_reports: int = 20) -> DataFrame:
    """Canonical drugs grouped by frequent co-prescription: component_id (smallest name) and size."""
    nodes = report_drugs.select(F.col("drug_short_name").alias("node")).distinct()
    edges = drug_cooccurrence(report_drugs, min_reports).select(F.col("drug_a").alias("src"), F.col("drug_b").alias("dst"))
    found = connected_components(edges)
    labels = cut_lineage(nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("drug_short_name"), F.col("label").alias("component_id"), "component_size"
    )
