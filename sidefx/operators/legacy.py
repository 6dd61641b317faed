"""Rates exported from older per-indication tables, and the lookups over them.

The export holds one table per condition, keyed by a slug of its label. Some
keys appear twice with different counts, some names are lower case and a few
counts exceed their denominators; the import keeps one row per key and
recomputes the rounded rate from the counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sidefx.functions.numbers import ratio_half_up, rounded
from sidefx.functions.text import norm, slug


def import_legacy_rates(legacy: DataFrame) -> DataFrame:
    """One row per (indication_single_term, drug, effect), names normalised.

    Of rows sharing a key the one with the largest patient_count, then the
    largest side_effect_count, wins (NULL lowest). effect_proportion is
    side_effect_count / patient_count rounded half up to 4 places, NULL when
    there are no patients.
    """
    return _one_per_key(legacy, "indication_single_term")


def _one_per_key(rates: DataFrame, condition: str) -> DataFrame:
    """Rates with normalised names, of which the largest counts of each (`condition`, drug, effect) are kept."""
    keyed = rates.select(
        condition,
        norm("drug_short_name").alias("drug_short_name"),
        norm("side_effect").alias("side_effect"),
        F.struct("patient_count", "side_effect_count", "side_effect_prob").alias("v"),
    )
    kept = keyed.groupBy(condition, "drug_short_name", "side_effect").agg(F.max("v").alias("v"))
    return kept.select(
        condition,
        "drug_short_name",
        "side_effect",
        F.col("v.side_effect_count").alias("side_effect_count"),
        F.col("v.patient_count").alias("patient_count"),
        F.col("v.side_effect_prob").alias("side_effect_prob"),
        ratio_half_up("v.side_effect_count", "v.patient_count").alias("effect_proportion"),
    )


def condition_aliases(condition_slugs: DataFrame) -> DataFrame:
    """Every slug that a condition's rates may stand under: indication, indication_single_term.

    Old tables were named by hand, so their slugs are listed; newer ones follow
    the slug rule. A condition can have several slugs, and a slug several conditions.
    """
    listed = condition_slugs.select(norm("indication").alias("indication"), "indication_single_term").where(F.col("indication").isNotNull())
    by_rule = listed.select("indication", slug("indication").alias("indication_single_term"))
    return listed.where(F.col("indication_single_term").isNotNull()).unionByName(by_rule).distinct()


def rates_by_condition(aliases: DataFrame, *exports: DataFrame) -> DataFrame:
    """The exported rates of every condition, whatever slug they stand under.

    One row per (indication, drug, effect), chosen and rounded as in
    `import_legacy_rates`. Rates are reduced to one row per key under their slug
    first, so only those are repeated for the conditions that share a slug.
    """
    rates = reduce(DataFrame.unionByName, exports)
    kept = _one_per_key(rates, "indication_single_term").drop("effect_proportion")
    return _one_per_key(kept.join(aliases, "indication_single_term"), "indication").drop("side_effect_prob")


def reconcile_rates(legacy: DataFrame, built: DataFrame) -> DataFrame:
    """Imported legacy rates beside freshly built ones, with the side or sides that have a row.

    Rows match on slug, drug and effect, and a NULL matches nothing. Every row of
    either side appears; a legacy row appears once for each built row it matches.
    status is 'both', 'legacy_only' or 'built_only', and difference is built minus legacy.
    """
    keys = ["indication_single_term", "drug_short_name", "side_effect"]
    old = legacy.select(*keys, F.col("effect_proportion").alias("legacy_proportion"), F.lit(True).alias("_old"))
    new = built.select(*keys, "indication", ratio_half_up("side_effect_count", "patient_count").alias("built_proportion"), F.lit(True).alias("_new"))
    status = F.when(F.col("_old") & F.col("_new"), "both").when(F.col("_old"), "legacy_only").otherwise("built_only")
    return old.join(new, keys, "full").select(
        "indication_single_term",
        "indication",
        "drug_short_name",
        "side_effect",
        status.alias("status"),
        "legacy_proportion",
        "built_proportion",
        (F.col("built_proportion") - F.col("legacy_proportion")).alias("difference"),
    )


def _normed_list(values: list[str]) -> list[str]:
    out = []
    for v in values:
        if v is None:
            continue
        s = v.strip(" ").upper()
        if s:
            out.append(s)
    return out


def _positions(spark: SparkSession, values: list[str], name: str) -> DataFrame:
    """A parameter list as rows (position from 1, value), repeats kept."""
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], f"position INT, {name} STRING")


def effect_rates_for(rates: DataFrame, indication_single_term: str, effects: list[str]) -> DataFrame:
    """Rates of the chosen effects for every drug of one condition.

    Columns: side_effect, drug_short_name, effect_proportion. An empty effect
    list is an error.
    """
    if not effects:
        raise ValueError("effects must not be empty")
    wanted = sorted(set(_normed_list(effects)))
    return rates.where(
        (F.col("indication_single_term") == indication_single_term) & F.col("side_effect").isin(wanted)
    ).select("side_effect", "drug_short_name", "effect_proportion")


def single_drug_rates(rates: DataFrame, indication_single_term: str, drug: str, effects: list[str]) -> DataFrame:
    """Rates of the chosen effects for one drug and condition, highest first.

    Columns: position, drug_short_name, side_effect, effect_proportion. An
    empty effect list is an error; unknown names simply give no rows.
    """
    if not effects:
        raise ValueError("effects must not be empty")
    wanted = sorted(set(_normed_list(effects)))
    drug_name = (drug or "").strip(" ").upper()
    rows = rates.where(
        (F.col("indication_single_term") == indication_single_term)
        & (F.col("drug_short_name") == drug_name)
        & F.col("side_effect").isin(wanted)
    )
    # At most len(effects) rows reach this window.
    order = Window.orderBy(F.col("effect_proportion").desc_nulls_last(), F.col("side_effect").asc())
    return rows.select(
        F.row_number().over(order).alias("position"), "drug_short_name", "side_effect", "effect_proportion"
    )


def drug_profiles(rates: DataFrame, indication_single_term: str, drugs: list[str], k: int = 5) -> DataFrame:
    """Each listed drug's k most frequently reported effects for one condition.

    Columns: drug_position (first position in the list), drug_short_name, rank,
    side_effect, effect_proportion.
    """
    firsts: dict[str, int] = {}
    for i, d in enumerate(_normed_list(drugs)):
        firsts.setdefault(d, i + 1)
    spark = rates.sparkSession
    listed = spark.createDataFrame(list(firsts.items()) or [], "drug_short_name STRING, drug_position INT")
    rows = rates.where(F.col("indication_single_term") == indication_single_term).join(
        F.broadcast(listed), "drug_short_name"
    )
    order = Window.partitionBy("drug_short_name").orderBy(F.col("effect_proportion").desc_nulls_last(), F.col("side_effect"))
    return (
        rows.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("drug_position", "drug_short_name", "rank", "side_effect", "effect_proportion")
    )


def compare_indications(rates: DataFrame, drug: str) -> DataFrame:
    """How one drug's effect rates differ across the conditions it is taken for.

    Columns: side_effect, indication_single_term, effect_proportion, slugs (the
    conditions where the drug has the effect), spread (rate minus the drug's
    mean rate for the effect over those conditions).
    """
    name = (drug or "").strip(" ").upper()
    rows = rates.where(F.col("drug_short_name") == name)
    per_effect = Window.partitionBy("side_effect")
    return rows.select(
        "side_effect",
        "indication_single_term",
        "effect_proportion",
        F.count(F.lit(1)).over(per_effect).alias("slugs"),
        (F.col("effect_proportion") - F.avg("effect_proportion").over(per_effect)).alias("spread"),
    )


def drug_similarity(rates: DataFrame, k: int = 5) -> DataFrame:
    """For each condition and drug, the k drugs with the most similar effect profile.

    A drug's profile is its vector of effect proportions over the condition's
    effects; similarity is the cosine. Dot products come from a join on
    (condition, effect), so only drugs sharing an effect meet, and each
    (condition, effect) group is bounded by the drugs of one condition.
    """
    v = rates.select(
        "indication_single_term", "drug_short_name", "side_effect", F.coalesce("effect_proportion", F.lit(0.0)).alias("v")
    ).where(F.col("v") != 0)
    norms = v.groupBy("indication_single_term", "drug_short_name").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("nv"))
    a = v.select("indication_single_term", "side_effect", F.col("drug_short_name").alias("d1"), F.col("v").alias("v1"))
    b = v.select("indication_single_term", "side_effect", F.col("drug_short_name").alias("d2"), F.col("v").alias("v2"))
    dots = (
        a.join(b, ["indication_single_term", "side_effect"])
        .where(F.col("d1") != F.col("d2"))
        .groupBy("indication_single_term", "d1", "d2")
        .agg(F.sum(F.col("v1") * F.col("v2")).alias("dot"))
    )
    n1 = norms.select("indication_single_term", F.col("drug_short_name").alias("d1"), F.col("nv").alias("n1"))
    n2 = norms.select("indication_single_term", F.col("drug_short_name").alias("d2"), F.col("nv").alias("n2"))
    sims = (
        dots.join(n1, ["indication_single_term", "d1"])
        .join(n2, ["indication_single_term", "d2"])
        .withColumn("similarity", F.col("dot") / (F.col("n1") * F.col("n2")))
        .where(F.col("similarity") > 0)
    )
    order = Window.partitionBy("indication_single_term", "d1").orderBy(rounded("similarity").desc(), F.col("d2").asc())
    return (
        sims.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(
            "indication_single_term",
            F.col("d1").alias("drug_short_name"),
            "rank",
            F.col("d2").alias("neighbour"),
            "similarity",
        )
    )
