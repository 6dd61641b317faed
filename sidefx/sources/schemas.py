"""Declared schemas of the stored and landed tables.

Reading with a declared schema skips inference, keeps types stable across
files and lets the Parquet reader prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

REPORTS = (
    "patientid BIGINT, safetyreportid STRING, age DOUBLE, weight DOUBLE, sex INT, country STRING, "
    "receivedate DATE, hospitalization INT, death INT, seriousness INT, seriousnessother INT, "
    "n_drugs INT, n_side_effects INT"
)
PATIENT_DRUGS = "patientid BIGINT, drug_id BIGINT, drugstartdate DATE, drugenddate DATE"
INDICATIONS = "patientid BIGINT, drugindication STRING, drug_id BIGINT"
PATIENT_SIDE_EFFECTS = "patientid BIGINT, side_effect_id BIGINT"
SIDE_EFFECTS = "side_effect_id BIGINT, side_effect STRING"
DRUGS = (
    "drug_id BIGINT, medicinalproduct STRING, brand_name STRING, generic_name STRING, "
    "substance_name STRING, pharm_class_cs STRING"
)
DRUG_NAMES = "drug_short_id BIGINT, drug_short_name STRING"
INGEST_LEDGER = "queryid BIGINT, queryurl STRING, results_entered INT"
EFFECT_REQUESTS = "request_id BIGINT, received_at TIMESTAMP, route STRING, indication_param STRING, body STRING"
LEGACY_RATES = (
    "indication_single_term STRING, drug_short_name STRING, side_effect STRING, "
    "side_effect_count BIGINT, patient_count BIGINT, side_effect_prob DOUBLE"
)
CONDITION_SLUGS = "slug_id BIGINT, indication STRING, indication_single_term STRING"
NAME_DECISIONS = "decision_id BIGINT, drug_id BIGINT, drug_short_id BIGINT, decided_at TIMESTAMP"

# One source record. Every leaf is a string, as the source API sends it.
RAW_RECORD = (
    "safetyreportid STRING, receivedate STRING, serious STRING, seriousnesshospitalization STRING, "
    "seriousnessdeath STRING, seriousnessother STRING, "
    "primarysource STRUCT<reportercountry: STRING>, "
    "patient STRUCT<patientonsetage: STRING, patientweight: STRING, patientsex: STRING, "
    "reaction: ARRAY<STRUCT<reactionmeddrapt: STRING>>, "
    "drug: ARRAY<STRUCT<medicinalproduct: STRING, drugindication: STRING, drugstartdate: STRING, "
    "drugenddate: STRING, openfda: STRUCT<brand_name: ARRAY<STRING>, generic_name: ARRAY<STRING>, "
    "substance_name: ARRAY<STRING>, pharm_class_cs: ARRAY<STRING>>>>>"
)
# A landed record: the source record plus the fetch it came from and when it landed.
RAW_REPORTS = RAW_RECORD + ", source_url STRING, landed_at TIMESTAMP"

TABLE_SCHEMAS: dict[str, str] = {
    "reports": REPORTS,
    "patient_drugs": PATIENT_DRUGS,
    "indications": INDICATIONS,
    "patient_side_effects": PATIENT_SIDE_EFFECTS,
    "side_effects": SIDE_EFFECTS,
    "drugs": DRUGS,
    "drug_names": DRUG_NAMES,
    "ingest_ledger": INGEST_LEDGER,
    "raw_reports": RAW_REPORTS,
    "effect_requests": EFFECT_REQUESTS,
    "legacy_rates": LEGACY_RATES,
    "archived_rates": LEGACY_RATES,
    "condition_slugs": CONDITION_SLUGS,
    "name_decisions": NAME_DECISIONS,
}


def raw_report_schema() -> StructType:
    """The landed record schema as a StructType (needs an active session)."""
    return StructType.fromDDL(RAW_REPORTS)
