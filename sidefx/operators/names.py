"""Canonical drug names from raw product spellings.

A raw product text such as 'Zoravin 10 MG tablets' is reduced to the shortest
leading one-, two- or three-word phrase of its cleaned form that is itself a
known canonical name. Whole words are compared on purpose: similar spellings
can be different drugs, and a misspelling maps to nothing rather than to a
wrong drug.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sidefx.functions.text import clean_words

MAX_WORDS = 3
#: Typing errors between a spelling and a name that is suggested for it.
MOST_EDITS = 2


def leading_phrases(text: F.Column, max_words: int = MAX_WORDS) -> F.Column:
    """Array of the first 1..max_words words of cleaned `text`, shortest first."""
    words = F.split(clean_words(text), " ")
    n = F.least(F.size(words), F.lit(max_words))
    return F.transform(F.sequence(F.lit(1), n), lambda k: F.array_join(F.slice(words, 1, k), " "))


def canonical_drug_names(
    drugs: DataFrame, drug_names: DataFrame, max_words: int = MAX_WORDS, stop_names: tuple[str, ...] = ()
) -> DataFrame:
    """One row per drugs row: drug_id, medicinalproduct, drug_short_name (or NULL).

    `stop_names` are canonical names never to match, such as a salt word that
    is also listed as a name.

    The candidates of a drug are at most `max_words` rows, so the explode is
    linear in the drug table. Only the word count of the shortest match is
    aggregated (an integer, so the aggregate stays hash-based); the phrase is
    rebuilt from the product text afterwards.
    """
    names = (
        drug_names.select(clean_words("drug_short_name").alias("phrase"))
        .where(F.col("phrase") != "")
        .distinct()
    )
    if stop_names:
        names = names.where(~F.col("phrase").isin(*[" ".join(n.upper().split()) for n in stop_names]))
    candidates = drugs.where(F.col("medicinalproduct").isNotNull()).select(
        "drug_id", F.posexplode(leading_phrases(F.col("medicinalproduct"), max_words)).alias("words", "phrase")
    )
    shortest = candidates.join(names, "phrase").groupBy("drug_id").agg(F.min("words").alias("words"))
    phrases = leading_phrases(F.col("medicinalproduct"), max_words)
    return (
        drugs.select("drug_id", "medicinalproduct")
        .join(shortest, "drug_id", "left")
        .select(
            "drug_id",
            "medicinalproduct",
            F.when(F.col("words").isNotNull(), F.element_at(phrases, F.col("words") + 1)).alias("drug_short_name"),
        )
    )


def standing_decisions(decisions: DataFrame, drug_names: DataFrame) -> DataFrame:
    """The curators' ruling that holds for each product: drug_id, drug_short_name (NULL: no drug).

    A ruling that names an unknown drug is void. Of the others the latest holds,
    and of those made at the same time the one with the largest decision_id.
    """
    names = drug_names.select("drug_short_id", clean_words("drug_short_name").alias("drug_short_name"), F.lit(True).alias("_known"))
    valid = decisions.where(F.col("drug_id").isNotNull()).join(names, "drug_short_id", "left").where(F.col("drug_short_id").isNull() | F.col("_known"))
    # The name is wrapped, because max_by would return no row for a NULL name.
    latest = F.max_by(F.struct("drug_short_name"), F.struct("decided_at", "decision_id"))
    return valid.groupBy("drug_id").agg(latest.alias("w")).select("drug_id", F.col("w.drug_short_name").alias("drug_short_name"))


def settled_drug_names(drugs: DataFrame, drug_names: DataFrame, decisions: DataFrame) -> DataFrame:
    """Every product's short name: the curators' ruling where there is one, else the naming rule.

    Columns: drug_id, drug_short_name, rule_name, source ('curated' or 'rule')
    and differs, whether the two names are not the same.
    """
    ruled = standing_decisions(decisions, drug_names).select("drug_id", F.col("drug_short_name").alias("_chosen"), F.lit(True).alias("_ruled"))
    rule = canonical_drug_names(drugs, drug_names).select("drug_id", F.col("drug_short_name").alias("rule_name"))
    name = F.when(F.col("_ruled"), F.col("_chosen")).otherwise(F.col("rule_name"))
    return rule.join(ruled, "drug_id", "left").select(
        "drug_id",
        name.alias("drug_short_name"),
        "rule_name",
        F.when(F.col("_ruled"), "curated").otherwise("rule").alias("source"),
        (~name.eqNullSafe(F.col("rule_name"))).alias("differs"),
    )


def drug_name_map(drugs: DataFrame, drug_names: DataFrame, decisions: DataFrame | None = None) -> DataFrame:
    """drug_id -> canonical name, for drugs that have one; `decisions` overrule the naming rule."""
    names = canonical_drug_names(drugs, drug_names) if decisions is None else settled_drug_names(drugs, drug_names, decisions)
    return (
        names
        .where(F.col("drug_short_name").isNotNull())
        .select("drug_id", "drug_short_name")
    )


def _segments(length: Column) -> tuple[Column, Column]:
    """How many edits a name of `length` characters allows, and into how many segments it is cut: one more."""
    edits = F.least(F.floor(length / 4).cast("int"), F.lit(MOST_EDITS))
    return edits, edits + 1


def suggest_drug_names(drugs: DataFrame, drug_names: DataFrame) -> DataFrame:
    """Canonical names that are a few typing errors away from a product without one: spelling, rank, drug_short_name, distance.

    The leading one, two or three words of a spelling are compared. Up to two
    edits are allowed, and at most one for every four characters of the name.
    A name is cut into one segment more than edits are allowed, so one segment is
    unharmed and stands at most that many places from its own: only names that
    share such a segment with the spelling are compared in full.
    """
    spelt = (
        canonical_drug_names(drugs, drug_names)
        .where("drug_short_name is null")
        .select(clean_words("medicinalproduct").alias("spelling"))
        .where("spelling <> ''")
        .distinct()
    )
    names = drug_names.select(clean_words("drug_short_name").alias("name")).where("length(name) >= 4").distinct()
    edits, parts = _segments(F.length("name"))
    cut = names.select("name", F.length("name").alias("size"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), parts.alias("parts"))
    start = F.floor(F.col("part") * F.col("size") / F.col("parts")).cast("int")
    end = F.floor((F.col("part") + 1) * F.col("size") / F.col("parts")).cast("int")
    keyed = cut.select("name", "size", "part", F.substring("name", start + 1, end - start).alias("segment"))

    phrases = spelt.select("spelling", F.explode(leading_phrases(F.col("spelling"))).alias("phrase"))
    near = F.sequence(F.greatest(F.length("phrase") - MOST_EDITS, F.lit(4)), F.length("phrase") + MOST_EDITS)
    sized = phrases.where(F.length("phrase") >= 3).select("spelling", "phrase", F.explode(near).alias("size"))
    _, parts = _segments(F.col("size"))
    cut = sized.select("*", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), parts.alias("parts"))
    moved = cut.select("*", F.explode(F.sequence(F.lit(-MOST_EDITS), F.lit(MOST_EDITS))).alias("shift"))
    probes = moved.where(start + F.col("shift") >= 0).select("spelling", "phrase", "size", "part", F.substring("phrase", start + F.col("shift") + 1, end - start).alias("segment"))
    pairs = probes.distinct().join(keyed, ["size", "part", "segment"]).select("spelling", "phrase", "name").distinct()
    distance = F.levenshtein("phrase", "name")
    close = pairs.withColumn("distance", distance).where(F.col("distance") <= _segments(F.length("name"))[0])
    best = close.groupBy("spelling", "name").agg(F.min("distance").alias("distance"))
    order = Window.partitionBy("spelling").orderBy("distance", "name")
    return best.select("spelling", F.row_number().over(order).alias("rank"), F.col("name").alias("drug_short_name"), "distance")
