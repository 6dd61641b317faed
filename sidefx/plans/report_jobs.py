"""Jobs that describe and check the stored report database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sidefx.operators import insights as ins
from sidefx.operators import quality as qa
from sidefx.operators.names import canonical_drug_names, drug_name_map
from sidefx.plans import common
from sidefx.sources.tables import ReportTables


def _report_drugs(t: ReportTables) -> DataFrame:
    return common.report_drugs(t)


def _report_effects(t: ReportTables) -> DataFrame:
    return common.report_effects(t)


def reports_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports per reporting country, for the contribution map."""
    return ins.reports_by_country(ReportTables(spark, base_dir).reports)


def use_duration(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each canonical drug was taken."""
    t = ReportTables(spark, base_dir)
    return ins.use_duration(t.patient_drugs, drug_name_map(t.drugs, t.drug_names))


def seriousness_by_drug(spark: SparkSession, base_dir: str) -> DataFrame:
    """Serious, hospitalised and fatal reports per canonical drug."""
    t = ReportTables(spark, base_dir)
    return ins.seriousness_by_drug(_report_drugs(t), t.reports)


def monthly_report_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly reports per canonical drug, with serious and fatal counts."""
    t = ReportTables(spark, base_dir)
    return ins.monthly_report_counts(_report_drugs(t), t.reports)


def top_effects_per_drug(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten effects most often reported with each canonical drug."""
    t = ReportTables(spark, base_dir)
    return ins.top_effects_per_drug(_report_drugs(t), _report_effects(t))


def demographic_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Effect shares per drug by sex and age band, with subtotals."""
    t = ReportTables(spark, base_dir)
    return ins.demographic_rates(_report_drugs(t), _report_effects(t), t.reports)


def polypharmacy_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports by the number of canonical drugs they name."""
    t = ReportTables(spark, base_dir)
    return ins.polypharmacy_profile(t.reports, _report_drugs(t))


def country_effect_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Effect shares per country against all countries."""
    t = ReportTables(spark, base_dir)
    return ins.country_effect_mix(t.reports, _report_effects(t))


def sample_reports_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """A reproducible one-in-a-hundred sample of reports from every country."""
    return ins.sample_reports_by_country(ReportTables(spark, base_dir).reports)


def orphan_bridge_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bridge rows without a report, with NULL or unknown ids, or repeated."""
    t = ReportTables(spark, base_dir)
    return qa.orphan_bridge_rows(t.reports, t.patient_drugs, t.indications, t.patient_side_effects, t.drugs, t.side_effects)


def effect_label_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Side effect ids whose labels differ only in case or spacing."""
    return qa.effect_label_variants(ReportTables(spark, base_dir).side_effects)


def drug_name_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product spellings that map to no canonical drug, for curators."""
    t = ReportTables(spark, base_dir)
    return qa.drug_name_coverage(t.patient_drugs, canonical_drug_names(t.drugs, t.drug_names))


def duplicate_report_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored safety report ids with several versions, and the current one."""
    return qa.duplicate_report_versions(ReportTables(spark, base_dir).reports)


def probable_duplicate_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports with different ids that describe the same case."""
    t = ReportTables(spark, base_dir)
    return qa.probable_duplicate_reports(t.reports, _report_drugs(t), _report_effects(t))


def impute_indications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing or unknown indications filled from the drug's usual indication."""
    t = ReportTables(spark, base_dir)
    return qa.impute_indications(t.indications, drug_name_map(t.drugs, t.drug_names))
