"""Sets of side effects reported together, and rules between them.

Sets are mined level by level (Apriori). A report's candidate sets of size
k+1 extend its frequent sets of size k by one larger effect of the same
report, so only frequent prefixes are ever extended. Every count is an
ordinary aggregate that combines map-side, so an effect on a large share of
reports never gathers its reports in one task. Frequent effects number at
most 1 / min_share, which bounds the broadcast lists of frequent sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _total(report_effects: DataFrame) -> F.Column:
    """The number of reports with at least one effect, as a scalar subquery."""
    return report_effects.select("patientid").distinct().agg(F.count(F.lit(1))).scalar()


def frequent_effect_sets(report_effects: DataFrame, min_share: float = 0.01, max_size: int = 3) -> DataFrame:
    """Effect sets of 1..max_size effects on at least `min_share` of reports.

    `report_effects` are distinct (patientid, side_effect) rows. Columns:
    effects (sorted), size, support, share.
    """
    total = _total(report_effects)
    enough = F.col("support") >= F.lit(min_share) * total

    singles = (
        report_effects.groupBy("side_effect")
        .agg(F.count(F.lit(1)).alias("support"))
        .where(enough)
        .select(F.array("side_effect").alias("effects"), "support")
    )
    frequent_items = singles.select(F.col("effects")[0].alias("side_effect"))
    # Only reports' frequent effects can be part of a frequent set.
    items = report_effects.join(F.broadcast(frequent_items), "side_effect").select("patientid", "side_effect")

    levels = [singles]
    current = items.select("patientid", F.array("side_effect").alias("effects"))
    for _ in range(2, max_size + 1):
        frequent_prev = F.broadcast(levels[-1].select("effects"))
        grown = (
            current.join(frequent_prev, "effects", "left_semi")
            .join(items, "patientid")
            .where(F.col("side_effect") > F.element_at("effects", -1))
            .select("patientid", F.concat("effects", F.array("side_effect")).alias("effects"))
        )
        counted = grown.groupBy("effects").agg(F.count(F.lit(1)).alias("support")).where(enough)
        levels.append(counted.select("effects", "support"))
        current = grown
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out.select(
        "effects",
        F.size("effects").cast("int").alias("size"),
        F.col("support").cast("long").alias("support"),
        (F.col("support") / total).alias("share"),
    )


def effect_association_rules(sets: DataFrame, min_confidence: float = 0.3) -> DataFrame:
    """Rules S minus y => y from frequent sets S of size 2 or 3.

    Columns: antecedent (sorted), consequent, support (of S), confidence, lift.
    Every subset of a frequent set is frequent, so the antecedent and the
    consequent are found by joining the sets with themselves on exact arrays.
    """
    big = sets.where(F.col("size").isin(2, 3)).select("effects", "support")
    splits = big.select("effects", "support", F.explode("effects").alias("consequent")).withColumn(
        "antecedent", F.array_remove("effects", F.col("consequent"))
    )
    ante = sets.select(F.col("effects").alias("antecedent"), F.col("support").alias("ante_support"))
    single = sets.where(F.col("size") == 1).select(F.col("effects")[0].alias("consequent"), F.col("share").alias("cons_share"))
    rules = (
        splits.join(ante, "antecedent")
        .join(single, "consequent")
        .withColumn("confidence", F.col("support") / F.col("ante_support"))
        .where(F.col("confidence") >= min_confidence)
    )
    return rules.select(
        "antecedent", "consequent", "support", "confidence", (F.col("confidence") / F.col("cons_share")).alias("lift")
    )
