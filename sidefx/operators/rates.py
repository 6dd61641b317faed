"""Effect rates per indication and drug, and the lists built from them.

A rate is the share of cohort reports naming a drug for an indication that
also name a side effect. It is a share of submitted reports, not the chance
that a patient taking the drug gets the effect.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sidefx.config import DEFAULT_RATES, EXCLUDED_EFFECTS, INEFFECTIVE_EFFECT, RateConfig
from sidefx.functions.numbers import ratio_half_up, rounded
from sidefx.operators import cohort as co
from sidefx.operators.effects import report_effects
from sidefx.operators.names import drug_name_map


@dataclass
class RateInputs:
    """The base tables the rate build reads."""

    reports: DataFrame
    patient_drugs: DataFrame
    indications: DataFrame
    patient_side_effects: DataFrame
    side_effects: DataFrame
    drugs: DataFrame
    drug_names: DataFrame

    @classmethod
    def from_tables(cls, t) -> "RateInputs":
        return cls(
            t.reports, t.patient_drugs, t.indications, t.patient_side_effects, t.side_effects, t.drugs, t.drug_names
        )


@dataclass
class RateBuild:
    """Every stage of one rate build, as lazy DataFrames."""

    drug_map: DataFrame
    top: DataFrame
    drug_counts: DataFrame
    supported: DataFrame
    report_drugs: DataFrame
    cohort: DataFrame
    exposures: DataFrame
    effects: DataFrame
    patient_counts: DataFrame
    effect_counts: DataFrame
    rates: DataFrame


def exposures_of(
    indications: DataFrame, drug_map: DataFrame, top: DataFrame, supported: DataFrame, cohort: DataFrame
) -> DataFrame:
    """Distinct (patientid, indication, drug_short_name) of cohort reports and supported pairs."""
    cohort_ids = cohort.select("patientid").distinct()
    return (
        co.labelled_mentions(indications)
        .where(F.col("drug_id").isNotNull())
        # top holds at most n rows, and supported at most n rows per canonical
        # name, a dictionary that does not grow with the reports: both are
        # broadcast, so the mentions are filtered without a shuffle.
        .join(F.broadcast(top.select("indication")), "indication", "left_semi")
        .join(drug_map, "drug_id")
        .join(F.broadcast(supported.select("indication", "drug_short_name")), ["indication", "drug_short_name"], "left_semi")
        .select("patientid", "indication", "drug_short_name")
        # Distinct first, combining map-side; the semi join then partitions the
        # distinct rows by patientid for the join with the effects.
        .distinct()
        .join(cohort_ids, "patientid", "left_semi")
    )


def exposed_effect_counts(exposures: DataFrame, effects: DataFrame) -> DataFrame:
    """side_effect_count per (indication, drug, effect): exposed reports naming the effect.

    The join is on patientid, which no report repeats, so it does not skew;
    popular drugs and effects meet only in the aggregate, which combines
    map-side before its shuffle.
    """
    return (
        exposures.join(effects, "patientid")
        .groupBy("indication", "drug_short_name", "side_effect")
        .agg(F.count(F.lit(1)).alias("side_effect_count"))
    )


def exposed_patient_counts(exposures: DataFrame, cohort: DataFrame | None = None, denominator: str = "indication") -> DataFrame:
    """patient_count per (indication, drug).

    'indication': exposed reports within the indication, so rates stay in [0, 1].
    'drug': every cohort report naming the drug, whatever the indication.
    """
    per_pair = exposures.groupBy("indication", "drug_short_name").agg(F.count(F.lit(1)).alias("patient_count"))
    if denominator == "indication":
        return per_pair
    if denominator != "drug" or cohort is None:
        raise ValueError("denominator must be 'indication' or 'drug' (with the cohort)")
    per_drug = cohort.groupBy("drug_short_name").agg(F.countDistinct("patientid").alias("patient_count"))
    return per_pair.select("indication", "drug_short_name").join(per_drug, "drug_short_name")


def rates_of(exposures: DataFrame, effects: DataFrame, top: DataFrame, patient_counts: DataFrame, min_prob: float) -> tuple[DataFrame, DataFrame]:
    """(effect_counts, rates): reports naming each effect, and their shares from `min_prob` up."""
    effect_counts = exposed_effect_counts(exposures, effects)
    rates = (
        effect_counts.join(patient_counts, ["indication", "drug_short_name"])
        .withColumn("side_effect_prob", F.col("side_effect_count") / F.col("patient_count"))
        .where(F.col("side_effect_prob") >= min_prob)
        .join(F.broadcast(top.select("indication", "indication_single_term")), "indication")
        .select(
            "indication",
            "indication_single_term",
            "drug_short_name",
            "side_effect",
            "side_effect_count",
            "patient_count",
            "side_effect_prob",
        )
    )
    return effect_counts, rates


def build_rates(
    inputs: RateInputs,
    config: RateConfig = DEFAULT_RATES,
    drug_map: DataFrame | None = None,
    keep: Callable[[DataFrame, str], DataFrame] = lambda stage, name: stage,
) -> RateBuild:
    """All stages of the rate build, from base tables to the pruned rate table.

    `drug_map` (drug_id, drug_short_name) may be given when already built. `keep`
    may store a stage under its name and return it as read back, so that the
    stages after it start from there.
    """
    if drug_map is None:
        drug_map = drug_name_map(inputs.drugs, inputs.drug_names)
    top = keep(co.top_indications(inputs.indications, config.top_n), "top_indications")
    drug_counts = keep(co.drug_mention_counts(inputs.indications, drug_map, top), "drugs_by_indication")
    supported = keep(co.supported_drugs(drug_counts, config.support_above), "supported_drugs")
    report_drugs = keep(co.with_drug_counts(co.report_drug_pairs(inputs.patient_drugs, drug_map, inputs.reports)), "report_drug_pairs")
    cohort = keep(co.select_cohort(report_drugs, config.drugs_below), "cohort")
    exposures = keep(exposures_of(inputs.indications, drug_map, top, supported, cohort), "exposures")
    effects = report_effects(inputs.patient_side_effects, inputs.side_effects)
    patient_counts = exposed_patient_counts(exposures, cohort, config.denominator)
    effect_counts, rates = rates_of(exposures, effects, top, patient_counts, config.min_prob)
    return RateBuild(
        drug_map, top, drug_counts, supported, report_drugs, cohort, exposures, effects, patient_counts, effect_counts, keep(rates, "effect_rates")
    )


def ranking_backtest(build: RateBuild, reports: DataFrame, until: str, min_prob: float = DEFAULT_RATES.min_prob) -> DataFrame:
    """Per indication, how well the ranking of drugs on reports received before `until` holds for later ones.

    Both periods score drugs by the effect list of the early one. Drugs scored in
    both are ranked in each; rank_correlation is Spearman's, 1 for equal rankings,
    and late_rank is where the early favourite ends up.
    """
    dated = build.exposures.join(reports.select("patientid", "receivedate"), "patientid").where("receivedate is not null")

    def rates(exposures: DataFrame) -> DataFrame:
        return rates_of(exposures.drop("receivedate"), build.effects, build.top, exposed_patient_counts(exposures), min_prob)[1]

    early = rates(dated.where(F.col("receivedate") < until))
    choices = effect_choices(early)
    old = default_rankings(early, choices).select("indication", "drug_short_name", F.col("score").alias("_early"))
    new = default_rankings(rates(dated.where(F.col("receivedate") >= until)), choices).select("indication", "drug_short_name", F.col("score").alias("_late"))

    def rank(score: str) -> Column:
        return F.row_number().over(Window.partitionBy("indication").orderBy(rounded(score), "drug_short_name"))

    both = old.join(new, ["indication", "drug_short_name"]).withColumns({"_e": rank("_early"), "_l": rank("_late")})
    n = F.col("drugs")
    return (
        both.groupBy("indication")
        .agg(
            F.count(F.lit(1)).alias("drugs"),
            F.sum(F.pow(F.col("_e") - F.col("_l"), 2)).alias("_s"),
            F.min_by("drug_short_name", "_e").alias("early_best"),
            F.min_by("_l", "_e").alias("late_rank"),
        )
        .where(n >= 2)
        .select("indication", "drugs", (1 - 6 * F.col("_s") / (n * (n * n - 1))).alias("rank_correlation"), "early_best", "late_rank")
    )


def effect_choices(rates: DataFrame, n: int = 15, excluded: tuple[str, ...] = EXCLUDED_EFFECTS) -> DataFrame:
    """Per indication, the n effects with the largest summed rate, for users to rank.

    Columns: indication, rank, side_effect, drug_rows, total_prob.
    """
    totals = (
        rates.where(~F.col("side_effect").isin(*excluded))
        .groupBy("indication", "side_effect")
        .agg(F.count(F.lit(1)).alias("drug_rows"), F.sum("side_effect_prob").alias("total_prob"))
    )
    order = Window.partitionBy("indication").orderBy(rounded("total_prob").desc(), F.col("side_effect").asc())
    return (
        totals.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select("indication", "rank", "side_effect", "drug_rows", "total_prob")
    )


def default_rankings(rates: DataFrame, choices: DataFrame) -> DataFrame:
    """Per indication, drugs ranked by their weighted rate over the default effect list.

    An effect of choice rank r weighs 1/r; a drug's score sums its rounded rates
    times those weights. Lowest score first. Columns: indication, rank,
    drug_short_name, score.
    """
    scored = (
        rates.join(choices.select("indication", "side_effect", F.col("rank").alias("r")), ["indication", "side_effect"])
        .withColumn("part", ratio_half_up("side_effect_count", "patient_count") / F.col("r"))
        .groupBy("indication", "drug_short_name")
        .agg(F.sum("part").alias("score"))
    )
    order = Window.partitionBy("indication").orderBy(rounded("score").asc(), F.col("drug_short_name").asc())
    return scored.select("indication", F.row_number().over(order).alias("rank"), "drug_short_name", "score")


def ineffectiveness_ranking(patient_counts: DataFrame, effect_counts: DataFrame) -> DataFrame:
    """Per indication, drugs ordered from the smallest share of DRUG INEFFECTIVE reports.

    Uses counts before the 2% cut, so drugs that were never reported
    ineffective are kept, with a count of 0, and lead.
    """
    ineffective = effect_counts.where(F.col("side_effect") == INEFFECTIVE_EFFECT).select(
        "indication", "drug_short_name", F.col("side_effect_count").alias("ineffective_count")
    )
    shares = (
        patient_counts.join(ineffective, ["indication", "drug_short_name"], "left")
        .withColumn("ineffective_count", F.coalesce("ineffective_count", F.lit(0)).cast("long"))
        .withColumn("ineffective_share", F.col("ineffective_count") / F.col("patient_count"))
    )
    order = Window.partitionBy("indication").orderBy(rounded("ineffective_share").asc(), F.col("drug_short_name").asc())
    return shares.select(
        "indication",
        F.row_number().over(order).alias("rank"),
        "drug_short_name",
        "ineffective_count",
        "patient_count",
        "ineffective_share",
    )


def cohort_summary(inputs: RateInputs, build: RateBuild) -> DataFrame:
    """Per top indication, what each cut leaves: mentions, drugs, supported pairs,
    exposed reports, rate rows before and after the minimum-rate cut."""
    mentions = (
        co.labelled_mentions(inputs.indications)
        .join(F.broadcast(build.top.select("indication")), "indication", "left_semi")
        .join(build.drug_map, "drug_id")
        .groupBy("indication")
        .agg(F.count(F.lit(1)).alias("mentions"), F.countDistinct("drug_short_name").alias("drugs"))
    )
    supported = build.supported.groupBy("indication").agg(F.count(F.lit(1)).alias("supported_drugs"))
    exposed = build.exposures.groupBy("indication").agg(F.countDistinct("patientid").alias("exposed_reports"))
    before = build.effect_counts.groupBy("indication").agg(F.count(F.lit(1)).alias("rate_rows_before_cut"))
    after = build.rates.groupBy("indication").agg(F.count(F.lit(1)).alias("rate_rows"))
    out = build.top.select("indication")
    for part in (mentions, supported, exposed, before, after):
        out = out.join(part, "indication", "left")
    cols = ["mentions", "drugs", "supported_drugs", "exposed_reports", "rate_rows_before_cut", "rate_rows"]
    return out.select("indication", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def rates_by_year(inputs: RateInputs, build: RateBuild) -> DataFrame:
    """Rates per receipt year, indication, drug and effect, without the 2% cut.

    The indications, supported pairs and cohort are those chosen over all years.
    """
    years = inputs.reports.where(F.col("receivedate").isNotNull()).select(
        "patientid", F.year("receivedate").alias("year")
    )
    dated = build.exposures.join(years, "patientid")
    patients = dated.groupBy("year", "indication", "drug_short_name").agg(F.count(F.lit(1)).alias("patient_count"))
    counts = (
        dated.join(build.effects, "patientid")
        .groupBy("year", "indication", "drug_short_name", "side_effect")
        .agg(F.count(F.lit(1)).alias("side_effect_count"))
    )
    return counts.join(patients, ["year", "indication", "drug_short_name"]).select(
        "year",
        "indication",
        "drug_short_name",
        "side_effect",
        "side_effect_count",
        "patient_count",
        (F.col("side_effect_count") / F.col("patient_count")).alias("side_effect_prob"),
    )


def rate_documents(rates: DataFrame) -> DataFrame:
    """One JSON document per indication with its drugs and their effect rates.

    Drugs are sorted by name, effects by rate descending, then name. A document
    is as large as its indication's rate table, which the support cut bounds.
    """
    per_drug = rates.groupBy("indication", "indication_single_term", "drug_short_name", "patient_count").agg(
        F.array_sort(
            F.collect_list(F.struct((-F.col("side_effect_prob")).alias("k"), "side_effect", "side_effect_count", "side_effect_prob"))
        ).alias("effects")
    )
    per_drug = per_drug.select(
        "indication",
        "indication_single_term",
        F.struct(
            F.col("drug_short_name").alias("drug"),
            F.col("patient_count").alias("patients"),
            F.transform(
                "effects",
                lambda e: F.struct(
                    e["side_effect"].alias("effect"), e["side_effect_count"].alias("count"), e["side_effect_prob"].alias("rate")
                ),
            ).alias("effects"),
        ).alias("drug"),
    )
    docs = per_drug.groupBy("indication", "indication_single_term").agg(F.array_sort(F.collect_list("drug")).alias("drugs"))
    return docs.select(
        "indication",
        "indication_single_term",
        F.to_json(F.struct(F.col("indication"), F.col("drugs"))).alias("document"),
    )


def effect_rate_intervals(rates: DataFrame, z: float = 1.96) -> DataFrame:
    """Wilson score interval around each effect rate.

    A rate of 0.1 from 10 reports and from 10,000 reports reads the same; the
    interval shows how much each could move. Columns: indication,
    drug_short_name, side_effect, side_effect_count, patient_count,
    side_effect_prob, rate_lower, rate_upper.
    """
    n = F.col("patient_count").cast("double")
    p = F.col("side_effect_count") / n
    z2 = z * z
    centre = (p + F.lit(z2) / (2 * n)) / (1 + F.lit(z2) / n)
    half = F.lit(z) * F.sqrt(p * (1 - p) / n + F.lit(z2) / (4 * n * n)) / (1 + F.lit(z2) / n)
    return rates.select(
        "indication",
        "drug_short_name",
        "side_effect",
        "side_effect_count",
        "patient_count",
        "side_effect_prob",
        (centre - half).alias("rate_lower"),
        (centre + half).alias("rate_upper"),
    )
