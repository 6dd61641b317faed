"""Jobs that screen drug and side effect pairs for disproportionate reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sidefx.functions.text import norm
from sidefx.operators import cooccurrence as cc
from sidefx.operators import ingest as ig
from sidefx.operators import signals as sg
from sidefx.operators import totals as tt
from sidefx.operators.effects import by_report
from sidefx.plans import common
from sidefx.session import cut_lineage
from sidefx.sources.tables import ReportTables


def _universe(t: ReportTables) -> tuple[DataFrame, DataFrame]:
    """Report drugs and effects of reports naming both, each materialised once.

    Every screen reads these sets several times (pair counts, per-drug and
    per-effect counts, the universe size); writing them once to the checkpoint
    folder is cheaper than deriving them again in each branch. Stored rows have
    lost their order by report, so they are dealt again for the joins to come.
    """
    drugs, effects = sg.universe(common.report_drugs(t), common.report_effects(t))
    return by_report(cut_lineage(drugs), t.report_tasks), by_report(cut_lineage(effects), t.report_tasks)


def _counts(spark: SparkSession, base_dir: str) -> DataFrame:
    drugs, effects = _universe(ReportTables(spark, base_dir))
    return sg.drug_event_counts(drugs, effects, in_universe=True)


def drug_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2x2 report counts of every drug and effect reported together."""
    return _counts(spark, base_dir)


def prr_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Proportional reporting ratio screen."""
    return sg.prr_signals(_counts(spark, base_dir))


def signal_case_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reports behind every pair that signals by proportional reporting ratio."""
    t = ReportTables(spark, base_dir)
    drugs, effects = _universe(t)
    signals = sg.prr_signals(sg.drug_event_counts(drugs, effects, in_universe=True))
    return sg.signal_cases(signals, drugs, effects, t.reports)


def _landed(t: ReportTables) -> tuple[tt.CaseRecords, DataFrame]:
    """Landed records by case, and their typed reports."""
    tasks = ig.record_tasks(t.raw_reports)
    records = cut_lineage(ig.distinct_records(t.raw_reports, tasks))
    reports = ig.flatten_reports(records)
    return tt.CaseRecords.of(reports, *tt.record_drugs_and_effects(records, t.drug_names, tasks)), reports


def case_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each new version of a stored or landed case changed."""
    t = ReportTables(spark, base_dir)
    stored = tt.CaseRecords.of(t.reports, common.report_drugs(t), common.report_effects(t))
    return tt.case_revisions([(stored, t.reports), _landed(t)])


def reporting_surges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months in which a drug and effect pair was reported far more often than in the year before."""
    t = ReportTables(spark, base_dir)
    return sg.reporting_surges(*_universe(t), t.reports)


def class_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Side effects shared by drug classes, by the signals of their drugs."""
    t = ReportTables(spark, base_dir)
    drugs, effects = _universe(t)
    signals = sg.prr_signals(sg.drug_event_counts(drugs, effects, in_universe=True))
    named = t.drugs.select("drug_id", norm("pharm_class_cs").alias("pharm_class")).where("pharm_class is not null").join(common.drug_map(t), "drug_id")
    classes = named.select("pharm_class", "drug_short_name").distinct().join(drugs.select("drug_short_name").distinct(), "drug_short_name", "left_semi")
    return sg.class_effects(signals, cut_lineage(classes))


def signal_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signals that appear, stay or lapse once landed records join the stored reports."""
    t = ReportTables(spark, base_dir)
    stored = tt.CaseRecords.of(t.reports, common.report_drugs(t), common.report_effects(t))
    landed, _ = _landed(t)
    touched = landed.versions.select("case", F.lit(True).alias("touched")).distinct()
    before = stored.named_by(stored.newest().join(touched, "case", "left"), t.report_tasks)
    totals = cut_lineage(tt.count_totals(*[rows.drop("touched") for rows in before], case="case"))
    return tt.signal_changes(totals, cut_lineage(tt.replaced_totals(stored, landed, tuple(rows.where("touched") for rows in before))))


def ror_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reporting odds ratio screen."""
    return sg.ror_signals(_counts(spark, base_dir))


def information_component(spark: SparkSession, base_dir: str) -> DataFrame:
    """Information component screen."""
    return sg.information_component(_counts(spark, base_dir))


def ebgm_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Empirical Bayes geometric mean screen under a prior fitted to all pairs.

    The prior is fitted on the driver from a binned summary of the counts,
    whose size does not grow with the number of pairs.
    """
    counts = _counts(spark, base_dir)
    cells = [(float(r["a"]), float(r["e"]), int(r["w"])) for r in sg.ebgm_summary(counts).collect()]
    prior = sg.fit_gamma_mixture(cells)
    return sg.ebgm_signals(counts, prior)


def first_signal_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first quarter by whose end each pair met the PRR criteria."""
    t = ReportTables(spark, base_dir)
    drugs, effects = _universe(t)
    return sg.first_signal_quarter(drugs, effects, t.reports, in_universe=True)


def drug_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of drugs often named on the same report, with lift."""
    return cc.drug_cooccurrence(common.report_drugs(ReportTables(spark, base_dir)), 5)


def interaction_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Effects reported far more often with two drugs together than with either alone."""
    t = ReportTables(spark, base_dir)
    rd = cut_lineage(common.report_drugs(t))
    drugs, effects = sg.universe(rd, common.report_effects(t))
    drugs, effects = by_report(cut_lineage(drugs), t.report_tasks), by_report(cut_lineage(effects), t.report_tasks)
    return cc.interaction_signals(drugs, effects, cc.drug_cooccurrence(rd, 5), in_universe=True)


def drug_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical drugs grouped by frequent co-prescription."""
    return cc.drug_components(cut_lineage(common.report_drugs(ReportTables(spark, base_dir))), 20)
