"""Intermediates shared by the jobs of one folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sidefx.operators import cohort as co
from sidefx.operators.effects import report_effects as _report_effects
from sidefx.operators.names import drug_name_map
from sidefx.session import cut_lineage
from sidefx.sources.tables import ReportTables


def drug_map(t: ReportTables) -> DataFrame:
    """drug_id -> canonical name, materialised once in the checkpoint folder.

    The map is as large as the drug dictionary, not the reports, while its
    derivation (regular expressions, an explode, two aggregates) would
    otherwise be repeated in every branch of a job that names drugs.
    """
    return cut_lineage(drug_name_map(t.drugs, t.drug_names))


def report_drugs(t: ReportTables, names: DataFrame | None = None) -> DataFrame:
    """Distinct (patientid, drug_short_name) of stored reports."""
    return co.report_drug_pairs(t.patient_drugs, names if names is not None else drug_map(t), t.reports, t.report_tasks)


def report_effects(t: ReportTables) -> DataFrame:
    """Distinct (patientid, side_effect) of stored reports."""
    return _report_effects(t.patient_side_effects, t.side_effects, t.reports, t.report_tasks)
