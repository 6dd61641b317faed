"""Jobs of the rate build: canonical names, cuts, rates and the lists built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sidefx.config import DEFAULT_RATES, DEFAULT_SERVE
from sidefx.operators import cohort as co
from sidefx.operators import rates as rt
from sidefx.operators.names import canonical_drug_names as _canonical, drug_name_map, settled_drug_names, suggest_drug_names as _suggest
from sidefx.plans import common
from sidefx.plans.publish import csv_roundtrip as _roundtrip
from sidefx.plans.publish import (
    build_stored_rates,
    read_rate_documents,
    stored,
    write_drug_name_map,
    write_rate_documents,
    write_report_drugs,
)
from sidefx.session import cut_lineage, new_work_dir
from sidefx.sources.tables import ReportTables


def _build(spark: SparkSession, base_dir: str) -> tuple[rt.RateInputs, rt.RateBuild]:
    t = ReportTables(spark, base_dir)
    inputs = rt.RateInputs.from_tables(t)
    return inputs, rt.build_rates(inputs, DEFAULT_RATES, common.drug_map(t))


def canonical_drug_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw product spelling with its canonical short name, or NULL.

    The map is stored as a table and exported as CSV, from which it is read back.
    """
    t = ReportTables(spark, base_dir)
    return write_drug_name_map(cut_lineage(_canonical(t.drugs, t.drug_names)), new_work_dir(spark, "drug-names"))


def apply_name_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product's short name by curators' rulings first and the naming rule second, stored as a table."""
    t = ReportTables(spark, base_dir)
    return stored(settled_drug_names(t.drugs, t.drug_names, t.name_decisions), f"{new_work_dir(spark, 'settled-names')}/drug_name_map")


def suggest_drug_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical names that products without one may be misspellings of."""
    t = ReportTables(spark, base_dir)
    return _suggest(t.drugs, t.drug_names)


def top_indications(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 39 most stated known indications with their slugs, stored as a table."""
    t = ReportTables(spark, base_dir)
    return stored(co.top_indications(t.indications, DEFAULT_RATES.top_n), f"{new_work_dir(spark, 'indications')}/top_indications")


def supported_drugs(spark: SparkSession, base_dir: str) -> DataFrame:
    """(top indication, canonical drug) pairs mentioned more than 300 times; all counts are stored beside them."""
    t = ReportTables(spark, base_dir)
    work = new_work_dir(spark, "supported-drugs")
    top = co.top_indications(t.indications, DEFAULT_RATES.top_n)
    counts = co.drug_mention_counts(t.indications, drug_name_map(t.drugs, t.drug_names), top)
    counts = stored(counts, f"{work}/drugs_by_indication")
    return stored(co.supported_drugs(counts, DEFAULT_RATES.support_above), f"{work}/supported_drugs")


def select_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report and drug pairs of reports naming one to three canonical drugs, stored beside all pairs and counts."""
    t = ReportTables(spark, base_dir)
    drug_map = drug_name_map(t.drugs, t.drug_names)
    pairs = co.with_drug_counts(co.report_drug_pairs(t.patient_drugs, drug_map, t.reports))
    work = new_work_dir(spark, "cohort")
    pairs = cut_lineage(pairs)
    write_report_drugs(pairs, work)
    return stored(co.select_cohort(pairs, DEFAULT_RATES.drugs_below), f"{work}/cohort")


def build_effect_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shares of cohort reports naming each effect, per top indication and common drug.

    The rates are stored by indication, with every intermediate table beside them.
    """
    t = ReportTables(spark, base_dir)
    return build_stored_rates(rt.RateInputs.from_tables(t), new_work_dir(spark, "rates"), drug_map=common.drug_map(t)).rates


def ranking_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether drug rankings built on reports before 2012 hold for later ones."""
    inputs, build = _build(spark, base_dir)
    build.exposures, build.effects = cut_lineage(build.exposures), cut_lineage(build.effects)
    return rt.ranking_backtest(build, inputs.reports, "2012-01-01")


def effect_choices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per top indication, the fifteen effects users may rank."""
    return rt.effect_choices(_build(spark, base_dir)[1].rates, DEFAULT_SERVE.effect_choices)


def default_rankings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per top indication, the drug ranking for its default effect list, stored by indication."""
    rates = cut_lineage(_build(spark, base_dir)[1].rates)
    ranked = rt.default_rankings(rates, rt.effect_choices(rates, DEFAULT_SERVE.effect_choices))
    return stored(ranked.repartition("indication"), f"{new_work_dir(spark, 'rankings')}/default_rankings", ["indication"])


def ineffectiveness_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per top indication, common drugs from the least to the most often reported ineffective."""
    build = _build(spark, base_dir)[1]
    return rt.ineffectiveness_ranking(build.patient_counts, build.effect_counts)


def cohort_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per top indication, what each cut of the rate build leaves."""
    inputs, build = _build(spark, base_dir)
    return rt.cohort_summary(inputs, build)


def rates_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Effect rates split by year of receipt, without the minimum-rate cut."""
    inputs, build = _build(spark, base_dir)
    return rt.rates_by_year(inputs, build)


def export_rates_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rate table published as one JSON document per indication, written and read back."""
    path = f"{new_work_dir(spark, 'rate-documents')}/documents"
    write_rate_documents(_build(spark, base_dir)[1].rates, path)
    return read_rate_documents(spark, path)


def csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw drug table exported to CSV with a header and read back."""
    t = ReportTables(spark, base_dir)
    return _roundtrip(spark, t.drugs, f"{new_work_dir(spark, 'csv')}/drugs_csv")


def nightly_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load new landed files, rebuild rates and lists, and refresh default rankings."""
    from sidefx.plans.refresh import nightly_refresh as _refresh

    return _refresh(spark, base_dir)


def indication_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The top indications and their slugs, alphabetically, for the condition chooser."""
    t = ReportTables(spark, base_dir)
    return co.indication_catalog(co.top_indications(t.indications, DEFAULT_RATES.top_n))


def effect_rate_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each built effect rate with its Wilson 95% interval."""
    return rt.effect_rate_intervals(_build(spark, base_dir)[1].rates)
