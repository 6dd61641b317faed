"""Which side effects and drugs each report names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidefx.functions.text import norm


def by_report(rows: DataFrame, tasks: int, report: str = "patientid") -> DataFrame:
    """`rows` dealt to `tasks` tasks by their `report`; left as they are if that is one task.

    A join by report then needs no other shuffle, and the rows that a task sorts
    for it are as many as `tasks` allows, whatever the session's settings.
    """
    return rows.repartition(tasks, report) if tasks > 1 else rows


def effect_labels(side_effects: DataFrame) -> DataFrame:
    """side_effect_id -> normalised label, for ids with a non-empty label."""
    return (
        side_effects.select("side_effect_id", norm("side_effect").alias("side_effect"))
        .where(F.col("side_effect").isNotNull() & F.col("side_effect_id").isNotNull())
    )


def report_effects(patient_side_effects: DataFrame, side_effects: DataFrame, reports: DataFrame | None = None, tasks: int = 1) -> DataFrame:
    """Distinct (patientid, side_effect); NULL and unknown ids and empty labels drop out.

    Effects repeated on a report, or spelled by two ids with the same
    normalised label, count once. With `reports`, only its patientids count.
    More than one of `tasks` deals the rows to so many tasks by report.
    """
    # Dealt before repeats are removed, so that this holds a task's own reports only.
    rows = (
        patient_side_effects.where(F.col("side_effect_id").isNotNull())
        .select("patientid", "side_effect_id")
        .join(effect_labels(side_effects), "side_effect_id")
        .select("patientid", "side_effect")
    )
    rows = by_report(rows, tasks).distinct()
    if reports is not None:
        rows = rows.join(reports.select("patientid"), "patientid", "left_semi")
    return rows
