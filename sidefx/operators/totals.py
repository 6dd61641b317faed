"""Counts of drugs, side effects and pairs that can be added up and taken back.

Screening needs four kinds of counts: cases per pair, per drug, per effect, and
all cases that name both a drug and an effect. Kept as rows of one table, the
counts of new cases are added to those of old ones, and a case that changes takes
its old counts back before the new ones are added. So a change costs no more than
the cases it touches.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sidefx.functions.text import norm
from sidefx.operators.effects import by_report
from sidefx.operators.ingest import drug_key
from sidefx.operators.names import canonical_drug_names
from sidefx.operators.signals import prr_columns
from sidefx.session import cut_lineage

TOTALS = ["kind", "drug_short_name", "side_effect"]
#: Stands for the receive date of undated records, which are the oldest.
UNDATED = "0001-01-01"


def record_drugs_and_effects(records: DataFrame, drug_names: DataFrame, tasks: int = 1) -> tuple[DataFrame, DataFrame]:
    """Distinct (patientid, drug_short_name) and (patientid, side_effect) of keyed landed records.

    More than one of `tasks` deals the rows to so many tasks by record.
    """
    elements = records.select("patientid", F.explode(F.col("patient")["drug"]).alias("d")).select(
        "patientid", drug_key(F.col("d")).alias("drug_id"), F.col("d")["medicinalproduct"].alias("medicinalproduct")
    )
    products = elements.select("drug_id", "medicinalproduct").distinct()
    names = canonical_drug_names(products, drug_names).where(F.col("drug_short_name").isNotNull())
    drugs = elements.join(names.select("drug_id", "drug_short_name"), "drug_id").select("patientid", "drug_short_name")
    terms = F.transform(F.col("patient")["reaction"], lambda r: norm(r["reactionmeddrapt"]))
    effects = records.select("patientid", F.explode(terms).alias("side_effect")).where(F.col("side_effect").isNotNull())
    return by_report(drugs, tasks).distinct(), by_report(effects, tasks).distinct()


def count_totals(drugs: DataFrame, effects: DataFrame, case: str = "patientid") -> DataFrame:
    """(kind, drug_short_name, side_effect, n): cases per 'pair', per 'drug', per 'effect' and in 'total'.

    Only cases naming both a drug and an effect count. The inputs hold each
    (case, drug) and each (case, effect) once. One drug and one effect of a case are
    marked: among its pairs, those with the marked effect name each drug once, those
    with the marked drug each effect, and one pair has both marks. So one join gives
    all four counts.
    """
    of_case = Window.partitionBy(case)
    d = drugs.withColumn("_d", F.col("drug_short_name") == F.min("drug_short_name").over(of_case))
    e = effects.withColumn("_e", F.col("side_effect") == F.min("side_effect").over(of_case))
    marked = {"pair": F.lit(True), "drug": F.col("_e"), "effect": F.col("_d"), "total": F.col("_d") & F.col("_e")}
    pairs = d.join(e, case).groupBy("drug_short_name", "side_effect").agg(*[F.count_if(mark).alias(kind) for kind, mark in marked.items()])
    none = F.lit(None).cast("string")
    names = {"pair": ("drug_short_name", "side_effect"), "drug": ("drug_short_name", none), "effect": (none, "side_effect"), "total": (none, none)}
    counts = [F.struct(F.lit(kind).alias("kind"), *[(F.col(x) if isinstance(x, str) else x).alias(c) for x, c in zip(names[kind], TOTALS[1:], strict=True)], F.col(kind).alias("n")) for kind in marked]
    return pairs.select(F.inline(F.array(*counts))).where("n > 0").groupBy(*TOTALS).agg(F.sum("n").alias("n"))


def tables_from_totals(totals: DataFrame) -> DataFrame:
    """The 2x2 table (a, b, c, d, n) of every pair still named together, from added-up totals."""
    pairs = totals.where("kind = 'pair' and n > 0").select("drug_short_name", "side_effect", F.col("n").alias("a"))
    per_drug = totals.where("kind = 'drug'").select("drug_short_name", F.col("n").alias("n_x"))
    per_effect = totals.where("kind = 'effect'").select("side_effect", F.col("n").alias("n_e"))
    # The number of all cases, as a scalar subquery.
    n = totals.where("kind = 'total'").agg(F.sum("n")).scalar()
    return pairs.join(per_drug, "drug_short_name").join(per_effect, "side_effect").select(
        "drug_short_name",
        "side_effect",
        "a",
        (F.col("n_x") - F.col("a")).alias("b"),
        (F.col("n_e") - F.col("a")).alias("c"),
        (n - F.col("n_x") - F.col("n_e") + F.col("a")).alias("d"),
        n.alias("n"),
    )


def received_on() -> Column:
    """The receive date of a report, or the oldest of all if it has none."""
    return F.coalesce("receivedate", F.lit(UNDATED).cast("date"))


@dataclass
class CaseRecords:
    """Versions of cases: (patientid, case, received), and the drugs and effects that each patientid names."""

    versions: DataFrame
    drugs: DataFrame
    effects: DataFrame

    @classmethod
    def of(cls, reports: DataFrame, drugs: DataFrame, effects: DataFrame) -> CaseRecords:
        """A case is a safetyreportid; a report without one is a case of its own. A missing date is the oldest."""
        case = F.coalesce(F.concat(F.lit("id "), "safetyreportid"), F.concat(F.lit("report "), F.col("patientid").cast("string")))
        return cls(reports.select("patientid", case.alias("case"), received_on().alias("received")), drugs, effects)

    def newest(self) -> DataFrame:
        """(case, received) of each case's latest version."""
        return self.versions.groupBy("case").agg(F.max("received").alias("received"))

    def named_by(self, latest: DataFrame, tasks: int = 1) -> tuple[DataFrame, DataFrame]:
        """The distinct drugs and effects that each case names in its `latest` versions (case, received).

        Further columns of `latest` are kept. More than one of `tasks` deals the rows
        to so many tasks by case, so that counting them needs no other shuffle. What
        reports name is stored before that, since it is read more than once.
        """
        case = [c for c in latest.columns if c != "received"]
        current = cut_lineage(self.versions.join(latest, ["case", "received"]).select("patientid", *case))
        drugs = cut_lineage(self.drugs.join(current, "patientid").select(*case, "drug_short_name"))
        effects = cut_lineage(self.effects.join(current, "patientid").select(*case, "side_effect"))
        return by_report(drugs, tasks, "case").distinct(), by_report(effects, tasks, "case").distinct()


def case_revisions(sides: list[tuple[CaseRecords, DataFrame]]) -> DataFrame:
    """What each later version of a case adds and withdraws.

    `sides` are records, each with its reports (patientid, safetyreportid,
    receivedate, death). All records of a case with the same date form one version; versions
    are compared with the one before, the undated one being the first. Reports
    without a safetyreportid have no versions.
    """
    version = ["safetyreportid", "received"]

    def named(records: CaseRecords, reports: DataFrame) -> tuple[DataFrame, ...]:
        dated = reports.where("safetyreportid is not null").select("patientid", "safetyreportid", received_on().alias("received"), "death")
        rows = dated.select("patientid", *version)
        return dated.select(*version, "death"), rows.join(records.drugs, "patientid").drop("patientid"), rows.join(records.effects, "patientid").drop("patientid")

    versions, drugs, effects = (reduce(DataFrame.unionByName, parts) for parts in zip(*[named(*s) for s in sides], strict=True))
    # Names are a vocabulary, so a version's lists are bounded however many records it has.
    listed = (
        versions.groupBy(*version).agg(F.coalesce(F.max(F.col("death") == 1), F.lit(False)).alias("death"))
        .join(drugs.groupBy(*version).agg(F.array_sort(F.collect_set("drug_short_name")).alias("drugs")), version, "left")
        .join(effects.groupBy(*version).agg(F.array_sort(F.collect_set("side_effect")).alias("effects")), version, "left")
    )
    none = F.array().cast("array<string>")
    now = F.struct("received", F.coalesce("drugs", none).alias("drugs"), F.coalesce("effects", none).alias("effects"), "death")
    steps = listed.select("safetyreportid", now.alias("now")).withColumn("old", F.lag("now").over(Window.partitionBy("safetyreportid").orderBy("now.received")))
    changes = [
        F.array_except(f"{a}.{names}", f"{b}.{names}").alias(f"{change}_{names}") for names in ("drugs", "effects") for change, a, b in (("added", "now", "old"), ("removed", "old", "now"))
    ]
    return steps.where("old is not null").select(
        "safetyreportid",
        F.col("now.received").alias("receivedate"),
        F.nullif(F.col("old.received"), F.lit(UNDATED).cast("date")).alias("previous_receivedate"),
        *changes,
        (F.col("now.death") & ~F.col("old.death")).alias("death_added"),
    )


def replaced_totals(stored: CaseRecords, landed: CaseRecords, before: tuple[DataFrame, DataFrame]) -> DataFrame:
    """What landing changes in the totals: the cases it touches lose their old counts and get new ones.

    `before` are the drugs and effects of all stored cases; those of cases that did
    not land may be left out. Columns: those of `count_totals`, with n below 0 where
    counts are taken back. Records that landed before change nothing, since a case
    counts once however often it lands.
    """
    touched = landed.versions.select("case").distinct()
    old = [cut_lineage(rows.select("case", name).join(touched, "case", "left_semi")) for rows, name in zip(before, TOTALS[1:], strict=True)]
    was = stored.newest().join(touched, "case", "left_semi").select("case", F.col("received").alias("was"))
    latest = cut_lineage(landed.newest().join(was, "case", "left"))
    # Where the stored version is still among the latest, what it names stays.
    kept = latest.where("was >= received").select("case")
    newer = landed.named_by(latest.where("was is null or was <= received").select("case", "received"))
    new = [a.join(kept, "case", "left_semi").unionByName(b).distinct() for a, b in zip(old, newer, strict=True)]
    taken = count_totals(*old, case="case").withColumn("n", -F.col("n"))
    return taken.unionByName(count_totals(*new, case="case")).groupBy(*TOTALS).agg(F.sum("n").alias("n"))


def signal_changes(before: DataFrame, changes: DataFrame) -> DataFrame:
    """Pairs that signal by the PRR rule before or after `changes` are added to the totals `before`.

    status is 'new' (after only), 'kept' or 'lapsed'; a and prr of both sides are
    given, a being 0 where a pair isn't named together.
    """
    after = before.unionByName(changes).groupBy(*TOTALS).agg(F.sum("n").alias("n"))
    pair = ["drug_short_name", "side_effect"]

    def screened(totals: DataFrame, side: str) -> DataFrame:
        prr, _, signal = prr_columns()
        return tables_from_totals(totals).select(*pair, F.col("a").alias(f"a_{side}"), prr.alias(f"prr_{side}"), signal.alias(f"_{side}"))

    status = F.when(F.col("_before") & F.col("_after"), "kept").when(F.col("_after"), "new").otherwise("lapsed")
    both = screened(before, "before").join(screened(after, "after"), pair, "full").fillna(False, ["_before", "_after"]).fillna(0, ["a_before", "a_after"])
    return both.where(F.col("_before") | F.col("_after")).select(*pair, status.alias("status"), "a_before", "prr_before", "a_after", "prr_after")
