"""Reference SQL (DuckDB dialect) for the jobs over landed raw records.

Record keys are open values, so the SQL for keyed outputs leaves the key out;
tests compare those outputs without it.
"""

# yyyymmdd text to a date, NULL unless eight digits forming a real day.
_DATE = r"CASE WHEN regexp_full_match({x}, '[0-9]{{8}}') THEN TRY_STRPTIME({x}, '%Y%m%d')::DATE END"
_NUM = r"CASE WHEN regexp_full_match({x}, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST({x} AS DOUBLE) END"
_INT = r"CASE WHEN regexp_full_match({x}, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST({x} AS INTEGER) END"
_NORM = "NULLIF(UPPER(TRIM({x})), '')"

_FLAT_COLUMNS = (
    "safetyreportid, "
    + _NUM.format(x="patient.patientonsetage") + " AS age, "
    + _NUM.format(x="patient.patientweight") + " AS weight, "
    + _INT.format(x="patient.patientsex") + " AS sex, "
    + _NORM.format(x="primarysource.reportercountry") + " AS country, "
    + _DATE.format(x="receivedate") + " AS receivedate, "
    + _INT.format(x="seriousnesshospitalization") + " AS hospitalization, "
    + _INT.format(x="seriousnessdeath") + " AS death, "
    + _INT.format(x="serious") + " AS seriousness, "
    + _INT.format(x="seriousnessother") + " AS seriousnessother, "
    + "CAST(COALESCE(LEN(patient.drug), 0) AS INTEGER) AS n_drugs, "
    + "CAST(COALESCE(LEN(patient.reaction), 0) AS INTEGER) AS n_side_effects"
)

FLATTEN_REPORTS_SQL = "WITH r AS (SELECT DISTINCT * FROM raw_reports)\nSELECT " + _FLAT_COLUMNS + " FROM r"

_DRUG_ROWS = r"""
WITH r AS (SELECT DISTINCT * FROM raw_reports),
d AS (SELECT safetyreportid, UNNEST(patient.drug) AS d, UNNEST(GENERATE_SERIES(1, LEN(patient.drug))) AS drug_position
      FROM r WHERE LEN(patient.drug) > 0)"""

EXPLODE_DRUGS_SQL = _DRUG_ROWS + "\nSELECT CAST(drug_position AS INTEGER) AS drug_position, d.medicinalproduct AS medicinalproduct, " + (
    _DATE.format(x="d.drugstartdate") + " AS drugstartdate, " + _DATE.format(x="d.drugenddate") + " AS drugenddate FROM d"
)

EXPLODE_INDICATIONS_SQL = _DRUG_ROWS + (
    "\nSELECT CAST(drug_position AS INTEGER) AS drug_position, d.medicinalproduct AS medicinalproduct, "
    + _NORM.format(x="d.drugindication") + " AS drugindication FROM d"
)

EXPLODE_EFFECTS_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM raw_reports),
e AS (SELECT UNNEST(patient.reaction) AS e FROM r WHERE LEN(patient.reaction) > 0)
SELECT """ + _NORM.format(x="e.reactionmeddrapt") + " AS side_effect FROM e"

BUILD_DRUG_DIMENSION_SQL = r"""
WITH d AS (SELECT UNNEST(patient.drug) AS d FROM raw_reports WHERE LEN(patient.drug) > 0)
SELECT DISTINCT d.medicinalproduct AS medicinalproduct, d.openfda.brand_name[1] AS brand_name,
       d.openfda.generic_name[1] AS generic_name, d.openfda.substance_name[1] AS substance_name,
       d.openfda.pharm_class_cs[1] AS pharm_class_cs
FROM d"""

BUILD_EFFECT_DIMENSION_SQL = r"""
WITH e AS (SELECT UNNEST(patient.reaction) AS e FROM raw_reports WHERE LEN(patient.reaction) > 0)
SELECT DISTINCT """ + _NORM.format(x="e.reactionmeddrapt") + " AS side_effect FROM e WHERE " + _NORM.format(x="e.reactionmeddrapt") + " IS NOT NULL"

LATE_ARRIVALS_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM raw_reports),
d AS (SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landing_day, """ + _DATE.format(x="receivedate") + r""" AS received FROM r)
SELECT landing_day, COUNT(*) AS records, COUNT(*) FILTER (WHERE received IS NULL) AS undated,
       COUNT(*) FILTER (WHERE landing_day - received > 30) AS late, CAST(MAX(landing_day - received) AS INTEGER) AS max_delay_days
FROM d GROUP BY 1"""

VALIDATE_RAW_RECORDS_SQL = r"""
WITH checks AS (
  SELECT safetyreportid, source_url, timezone('UTC', landed_at) AS landed_at, LIST_SORT(LIST_FILTER([
    CASE WHEN """ + _DATE.format(x="receivedate") + r""" IS NULL THEN 'bad_receivedate' END,
    CASE WHEN patient IS NOT NULL AND patient.patientonsetage IS NOT NULL AND """ + _NUM.format(x="patient.patientonsetage") + r""" IS NULL THEN 'bad_age' END,
    CASE WHEN patient IS NOT NULL AND patient.patientsex IS NOT NULL AND NOT COALESCE(""" + _INT.format(x="patient.patientsex") + r""" IN (0, 1, 2), FALSE) THEN 'bad_sex' END,
    CASE WHEN patient IS NULL THEN 'no_patient' END,
    CASE WHEN patient IS NOT NULL AND COALESCE(LEN(patient.drug), 0) = 0 THEN 'no_drugs' END,
    CASE WHEN patient IS NOT NULL AND COALESCE(LEN(patient.reaction), 0) = 0 THEN 'no_reactions' END,
    CASE WHEN COALESCE(LIST_BOOL_OR(LIST_TRANSFORM(patient.drug, lambda d:
           (d.drugstartdate IS NOT NULL AND """ + _DATE.format(x="d.drugstartdate") + r""" IS NULL)
        OR (d.drugenddate IS NOT NULL AND """ + _DATE.format(x="d.drugenddate") + r""" IS NULL))), FALSE) THEN 'bad_drug_date' END
  ], lambda x: x IS NOT NULL)) AS problems
  FROM raw_reports)
SELECT * FROM checks WHERE LEN(problems) > 0"""

PENDING_BATCHES_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM raw_reports),
per AS (SELECT source_url, COUNT(*) AS records, timezone('UTC', MIN(landed_at)) AS first_landed_at,
               timezone('UTC', MAX(landed_at)) AS last_landed_at FROM r GROUP BY 1),
st AS (SELECT queryurl AS source_url, BOOL_OR(COALESCE(results_entered = 1, FALSE)) AS entered FROM ingest_ledger GROUP BY 1)
SELECT per.*, st.source_url IS NOT NULL AS in_ledger FROM per LEFT JOIN st USING (source_url) WHERE NOT COALESCE(st.entered, FALSE)"""

CURRENT_REPORTS_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM raw_reports),
raw_rows AS (
  SELECT safetyreportid, """ + _DATE.format(x="receivedate") + " AS receivedate, " + _NUM.format(x="patient.patientonsetage") + " AS age, " + (
    _INT.format(x="patient.patientsex") + " AS sex, " + _NORM.format(x="primarysource.reportercountry") + " AS country, "
    + _INT.format(x="serious") + " AS seriousness, " + _INT.format(x="seriousnessdeath") + " AS death, "
) + r"""CAST(COALESCE(LEN(patient.drug), 0) AS INTEGER) AS n_drugs, CAST(COALESCE(LEN(patient.reaction), 0) AS INTEGER) AS n_side_effects,
         'raw' AS origin, 1 AS o, landed_at, CAST(NULL AS BIGINT) AS patientid FROM r),
stored AS (
  SELECT safetyreportid, receivedate, age, sex, NULLIF(UPPER(TRIM(country)), '') AS country, seriousness, death, n_drugs, n_side_effects,
         'stored' AS origin, 0 AS o, CAST(NULL AS TIMESTAMPTZ) AS landed_at, patientid FROM reports),
c AS (SELECT * FROM raw_rows UNION ALL SELECT * FROM stored)
SELECT safetyreportid, origin, COUNT(*) OVER (PARTITION BY safetyreportid) AS versions, receivedate, age, sex, country, seriousness, death,
       n_drugs, n_side_effects
FROM c
QUALIFY ROW_NUMBER() OVER (PARTITION BY safetyreportid ORDER BY receivedate IS NOT NULL DESC, receivedate DESC, o DESC,
                           landed_at DESC NULLS LAST, patientid DESC NULLS LAST,
                           age DESC NULLS LAST, sex DESC NULLS LAST, country DESC NULLS LAST, seriousness DESC NULLS LAST,
                           death DESC NULLS LAST, n_drugs DESC, n_side_effects DESC) = 1"""

INGEST_REPORT_FILES_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM raw_reports)
SELECT source_url, COUNT(*) AS records,
       CAST(SUM(COALESCE(LEN(patient.drug), 0)) AS BIGINT) AS drug_rows,
       CAST(SUM(COALESCE(LEN(patient.reaction), 0)) AS BIGINT) AS reaction_rows,
       CAST(1 AS INTEGER) AS results_entered
FROM r GROUP BY source_url"""

CSV_ROUNDTRIP_SQL = r"""
SELECT drug_id, medicinalproduct, brand_name, generic_name, substance_name, pharm_class_cs FROM drugs"""

# New ids are open values, so they are left out.
STORED_IDS_SQL = r"""
WITH d AS (SELECT UNNEST(patient.drug) AS d FROM raw_reports WHERE LEN(patient.drug) > 0),
p AS (SELECT DISTINCT d.medicinalproduct AS label, d.openfda.brand_name[1] AS brand_name, d.openfda.generic_name[1] AS generic_name,
             d.openfda.substance_name[1] AS substance_name, d.openfda.pharm_class_cs[1] AS pharm_class_cs FROM d),
e AS (SELECT UNNEST(patient.reaction) AS e FROM raw_reports WHERE LEN(patient.reaction) > 0),
terms AS (SELECT DISTINCT """ + _NORM.format(x="e.reactionmeddrapt") + r""" AS label FROM e WHERE """ + _NORM.format(x="e.reactionmeddrapt") + r""" IS NOT NULL)
SELECT 'drug' AS kind, p.*, (
  SELECT MIN(drug_id) FROM drugs s WHERE s.medicinalproduct IS NOT DISTINCT FROM p.label AND s.brand_name IS NOT DISTINCT FROM p.brand_name
    AND s.generic_name IS NOT DISTINCT FROM p.generic_name AND s.substance_name IS NOT DISTINCT FROM p.substance_name
    AND s.pharm_class_cs IS NOT DISTINCT FROM p.pharm_class_cs) AS stored_id
FROM p
UNION ALL
SELECT 'effect', label, NULL, NULL, NULL, NULL, (SELECT MIN(side_effect_id) FROM side_effects s WHERE """ + _NORM.format(x="s.side_effect") + r""" = label)
FROM terms"""
