"""From landed source records to the typed report tables.

Landed rows may repeat exactly (a fetch landed twice) or revise a report
(same safetyreportid, new content). A record's key is a hash of its whole
content, so equal rows share a key and collapse, while revisions stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sidefx.functions.dates import parse_yyyymmdd, utc_date
from sidefx.functions.numbers import to_double, to_int
from sidefx.functions.text import norm
from sidefx.operators.effects import by_report

#: Landed records that one task compares, more or less.
RECORDS_A_TASK = 100_000

_RAW_COLUMNS = (
    "safetyreportid",
    "receivedate",
    "serious",
    "seriousnesshospitalization",
    "seriousnessdeath",
    "seriousnessother",
    "primarysource",
    "patient",
    "source_url",
)
_JSON_KEEP_NULLS = {"ignoreNullFields": "false"}


def record_key(raw_columns: tuple[str, ...] = _RAW_COLUMNS) -> Column:
    """A 64-bit key of the full record content, equal for equal rows.

    The content is rendered as JSON with NULLs kept (hashing the columns
    directly would skip NULLs and let (NULL, 'a') meet ('a', NULL)); the landing
    time enters as epoch microseconds so the key does not depend on the session
    time zone.
    """
    content = F.struct(*[F.col(c) for c in raw_columns], F.unix_micros("landed_at").alias("landed_at"))
    return F.xxhash64(F.to_json(content, _JSON_KEEP_NULLS))


def record_tasks(raw: DataFrame) -> int:
    """Into how many tasks to deal landed records, so that a task's share doesn't grow with what landed."""
    return -(-raw.count() // RECORDS_A_TASK)


def distinct_records(raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """Raw rows keyed by content, each distinct row once, as `patientid`.

    Rows equal in every column are collapsed by a hash aggregate on the row
    itself. They are dealt to `tasks` tasks by key before that, as many as
    `record_tasks` says if not given: a task that reads a large file would
    otherwise hold all its records to look for copies.
    """
    return by_report(raw.withColumn("patientid", record_key()), record_tasks(raw) if tasks is None else tasks).distinct()


def flatten_reports(records: DataFrame, *also: str) -> DataFrame:
    """One typed report row per keyed record, with the record's columns `also`."""
    p = F.col("patient")
    return records.select(
        "patientid",
        "safetyreportid",
        to_double(p["patientonsetage"]).alias("age"),
        to_double(p["patientweight"]).alias("weight"),
        to_int(p["patientsex"]).alias("sex"),
        norm(F.col("primarysource")["reportercountry"]).alias("country"),
        parse_yyyymmdd("receivedate").alias("receivedate"),
        to_int("seriousnesshospitalization").alias("hospitalization"),
        to_int("seriousnessdeath").alias("death"),
        to_int("serious").alias("seriousness"),
        to_int("seriousnessother").alias("seriousnessother"),
        F.coalesce(F.size(p["drug"]), F.lit(0)).cast("int").alias("n_drugs"),
        F.coalesce(F.size(p["reaction"]), F.lit(0)).cast("int").alias("n_side_effects"),
        *also,
    )


def _drug_elements(records: DataFrame, *also: str) -> DataFrame:
    return records.select("patientid", *also, F.posexplode(F.col("patient")["drug"]).alias("pos", "d"))


def _first(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(1))


def drug_key(d: Column) -> Column:
    """Surrogate key of a raw product: a hash of its text and first openfda codes."""
    fda = d["openfda"]
    parts = F.array(
        d["medicinalproduct"],
        _first(fda["brand_name"]),
        _first(fda["generic_name"]),
        _first(fda["substance_name"]),
        _first(fda["pharm_class_cs"]),
    )
    return F.xxhash64(F.to_json(parts))


def explode_drugs(records: DataFrame) -> DataFrame:
    """One row per drug entry: patientid, drug_position, medicinalproduct and parsed dates."""
    return _drug_elements(records).select(
        "patientid",
        (F.col("pos") + 1).cast("int").alias("drug_position"),
        F.col("d")["medicinalproduct"].alias("medicinalproduct"),
        parse_yyyymmdd(F.col("d")["drugstartdate"]).alias("drugstartdate"),
        parse_yyyymmdd(F.col("d")["drugenddate"]).alias("drugenddate"),
    )


def explode_indications(records: DataFrame) -> DataFrame:
    """One row per drug entry with its normalised reason, which may be NULL."""
    return _drug_elements(records).select(
        "patientid",
        (F.col("pos") + 1).cast("int").alias("drug_position"),
        F.col("d")["medicinalproduct"].alias("medicinalproduct"),
        norm(F.col("d")["drugindication"]).alias("drugindication"),
    )


def explode_effects(records: DataFrame, *also: str) -> DataFrame:
    """One row per reaction entry with its normalised term, which may be NULL, and the record's columns `also`."""
    terms = F.transform(F.col("patient")["reaction"], lambda r: r["reactionmeddrapt"])
    return records.select("patientid", *also, F.explode(terms).alias("term")).select(
        "patientid", norm("term").alias("side_effect"), *also
    )


def build_drug_dimension(raw: DataFrame) -> DataFrame:
    """Distinct raw products with a content-hash key.

    A product is its text plus the first element of each openfda list; NULL
    counts as a value.
    """
    d = F.col("d")
    fda = d["openfda"]
    elements = raw.select(F.explode(F.col("patient")["drug"]).alias("d"))
    products = elements.select(
        d["medicinalproduct"].alias("medicinalproduct"),
        _first(fda["brand_name"]).alias("brand_name"),
        _first(fda["generic_name"]).alias("generic_name"),
        _first(fda["substance_name"]).alias("substance_name"),
        _first(fda["pharm_class_cs"]).alias("pharm_class_cs"),
    ).distinct()
    key = F.xxhash64(F.to_json(F.array("medicinalproduct", "brand_name", "generic_name", "substance_name", "pharm_class_cs")))
    return products.select(key.alias("drug_id"), *products.columns)


def effect_key(term: Column) -> Column:
    return F.xxhash64(term)


def build_effect_dimension(raw: DataFrame) -> DataFrame:
    """Distinct normalised reaction terms with a hash key."""
    terms = raw.select(
        F.explode(F.transform(F.col("patient")["reaction"], lambda r: r["reactionmeddrapt"])).alias("term")
    ).select(norm("term").alias("side_effect"))
    return (
        terms.where(F.col("side_effect").isNotNull())
        .distinct()
        .select(effect_key(F.col("side_effect")).alias("side_effect_id"), "side_effect")
    )


def bridge_drugs(records: DataFrame, *also: str) -> DataFrame:
    """patient_drugs rows of keyed records, pointing at drug dimension keys."""
    return _drug_elements(records, *also).select(
        "patientid",
        drug_key(F.col("d")).alias("drug_id"),
        parse_yyyymmdd(F.col("d")["drugstartdate"]).alias("drugstartdate"),
        parse_yyyymmdd(F.col("d")["drugenddate"]).alias("drugenddate"),
        *also,
    )


def bridge_indications(records: DataFrame, *also: str) -> DataFrame:
    """indications rows of keyed records."""
    return _drug_elements(records, *also).select(
        "patientid", norm(F.col("d")["drugindication"]).alias("drugindication"), drug_key(F.col("d")).alias("drug_id"), *also
    )


def bridge_effects(records: DataFrame, *also: str) -> DataFrame:
    """patient_side_effects rows of keyed records; blank terms are dropped."""
    terms = explode_effects(records, *also).where(F.col("side_effect").isNotNull())
    return terms.select("patientid", effect_key(F.col("side_effect")).alias("side_effect_id"), *also)


def record_sizes(records: DataFrame) -> DataFrame:
    """Per source_url: distinct records, drug and reaction elements."""
    p = F.col("patient")
    return records.groupBy("source_url").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.coalesce(F.size(p["drug"]), F.lit(0))).cast("long").alias("drug_rows"),
        F.sum(F.coalesce(F.size(p["reaction"]), F.lit(0))).cast("long").alias("reaction_rows"),
    )


def late_arrivals(records: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per UTC landing day: records, undated ones, late ones and the largest delay in days."""
    rows = records.select(
        utc_date("landed_at").alias("landing_day"), parse_yyyymmdd("receivedate").alias("received")
    ).withColumn("delay", F.datediff("landing_day", "received"))
    return rows.groupBy("landing_day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("received").isNull(), 1)).alias("undated"),
        F.count(F.when(F.col("delay") > late_after_days, 1)).alias("late"),
        F.max("delay").cast("int").alias("max_delay_days"),
    )


# Problems that still let a record load; the others send it to quarantine.
SOFT_PROBLEMS = ("bad_age", "bad_sex", "bad_drug_date")


def record_problems(raw: DataFrame) -> DataFrame:
    """Every raw row with `problems`, the sorted list of what is wrong with it."""
    p = F.col("patient")
    age = p["patientonsetage"]
    sex = p["patientsex"]
    drugs = p["drug"]

    def bad_date(c: Column) -> Column:
        return c.isNotNull() & parse_yyyymmdd(c).isNull()

    checks = [
        ("bad_receivedate", parse_yyyymmdd("receivedate").isNull()),
        ("bad_age", p.isNotNull() & age.isNotNull() & to_double(age).isNull()),
        ("bad_sex", p.isNotNull() & sex.isNotNull() & ~F.coalesce(to_int(sex).isin(0, 1, 2), F.lit(False))),
        ("no_patient", p.isNull()),
        ("no_drugs", p.isNotNull() & (F.coalesce(F.size(drugs), F.lit(0)) == 0)),
        ("no_reactions", p.isNotNull() & (F.coalesce(F.size(p["reaction"]), F.lit(0)) == 0)),
        (
            "bad_drug_date",
            F.coalesce(
                F.exists(drugs, lambda d: bad_date(d["drugstartdate"]) | bad_date(d["drugenddate"])), F.lit(False)
            ),
        ),
    ]
    found = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return raw.withColumn("problems", F.array_sort(F.filter(found, lambda x: x.isNotNull())))


def validate_raw_records(raw: DataFrame) -> DataFrame:
    """Rows with at least one problem: safetyreportid, source_url, landed_at, problems."""
    return (
        record_problems(raw)
        .where(F.size("problems") > 0)
        .select("safetyreportid", "source_url", "landed_at", "problems")
    )


def loadable(raw: DataFrame) -> DataFrame:
    """Raw rows whose problems, if any, still let them load."""
    checked = record_problems(raw)
    hard = F.filter("problems", lambda x: ~x.isin(*SOFT_PROBLEMS))
    return checked.where(F.size(hard) == 0).drop("problems")
