"""Reference SQL (DuckDB dialect) for the descriptive and data quality jobs, used to test them."""

from sidefx.operators.rates_sql import _CTE_DRUG_MAP, _with

# Distinct (report, canonical drug) and (report, effect) of reports present in `reports`.
_CTE_REPORT_DRUGS = r"""
report_drugs AS (
  SELECT DISTINCT pd.patientid, m.drug_short_name
  FROM patient_drugs pd JOIN drug_map m ON pd.drug_id = m.drug_id
  WHERE pd.patientid IN (SELECT patientid FROM reports))"""

_CTE_REPORT_EFFECTS = r"""
report_effects AS (
  SELECT DISTINCT pse.patientid, NULLIF(UPPER(TRIM(se.side_effect)), '') AS side_effect
  FROM patient_side_effects pse JOIN side_effects se ON pse.side_effect_id = se.side_effect_id
  WHERE NULLIF(UPPER(TRIM(se.side_effect)), '') IS NOT NULL
    AND pse.patientid IN (SELECT patientid FROM reports))"""

REPORTS_BY_COUNTRY_SQL = r"""
SELECT NULLIF(UPPER(TRIM(country)), '') AS country, COUNT(*) AS reports,
       COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM reports GROUP BY 1"""

USE_DURATION_SQL = _with(_CTE_DRUG_MAP) + r"""
SELECT m.drug_short_name, COUNT(*) AS spans,
       AVG(pd.drugenddate - pd.drugstartdate) AS mean_days,
       MEDIAN(pd.drugenddate - pd.drugstartdate)::DOUBLE AS median_days,
       MAX(pd.drugenddate - pd.drugstartdate)::INTEGER AS max_days
FROM patient_drugs pd JOIN drug_map m ON pd.drug_id = m.drug_id
WHERE pd.drugstartdate IS NOT NULL AND pd.drugenddate IS NOT NULL AND pd.drugenddate >= pd.drugstartdate
GROUP BY 1"""

SERIOUSNESS_BY_DRUG_SQL = _with(_CTE_DRUG_MAP, _CTE_REPORT_DRUGS) + r"""
SELECT d.drug_short_name, COUNT(*) AS reports,
       COUNT(*) FILTER (WHERE r.seriousness = 1) AS serious,
       COUNT(*) FILTER (WHERE r.hospitalization = 1) AS hospitalized,
       COUNT(*) FILTER (WHERE r.death = 1) AS died,
       COUNT(*) FILTER (WHERE r.death = 1) / COUNT(*) AS death_share
FROM report_drugs d JOIN reports r USING (patientid) GROUP BY 1"""

MONTHLY_REPORT_COUNTS_SQL = _with(_CTE_DRUG_MAP, _CTE_REPORT_DRUGS) + r"""
, monthly AS (
  SELECT d.drug_short_name, DATE_TRUNC('month', r.receivedate)::DATE AS month, COUNT(*) AS reports,
         COUNT(*) FILTER (WHERE r.seriousness = 1) AS serious, COUNT(*) FILTER (WHERE r.death = 1) AS deaths
  FROM report_drugs d JOIN reports r USING (patientid) WHERE r.receivedate IS NOT NULL GROUP BY 1, 2)
SELECT *, SUM(reports) OVER (PARTITION BY drug_short_name ORDER BY month)::BIGINT AS cumulative_reports FROM monthly"""

TOP_EFFECTS_PER_DRUG_SQL = _with(_CTE_DRUG_MAP, _CTE_REPORT_DRUGS, _CTE_REPORT_EFFECTS) + r"""
, pairs AS (
  SELECT d.drug_short_name, e.side_effect, COUNT(*) AS reports
  FROM report_drugs d JOIN report_effects e USING (patientid) GROUP BY 1, 2),
per_drug AS (SELECT drug_short_name, COUNT(*) AS n FROM report_drugs GROUP BY 1)
SELECT p.drug_short_name,
       CAST(ROW_NUMBER() OVER (PARTITION BY p.drug_short_name ORDER BY p.reports DESC, p.side_effect) AS INTEGER) AS rank,
       p.side_effect, p.reports, p.reports / n.n AS share
FROM pairs p JOIN per_drug n USING (drug_short_name) QUALIFY rank <= 10"""

DEMOGRAPHIC_RATES_SQL = _with(_CTE_DRUG_MAP, _CTE_REPORT_DRUGS, _CTE_REPORT_EFFECTS) + r"""
, people AS (
  SELECT patientid, sex, CASE WHEN age >= 0 AND age < 120 THEN CAST(FLOOR(age / 10) * 10 AS INTEGER) END AS age_band
  FROM reports),
exposed AS (SELECT d.drug_short_name, p.* FROM report_drugs d JOIN people p USING (patientid)),
den AS (
  SELECT drug_short_name, sex, age_band, 2 AS level, COUNT(*) AS reports FROM exposed GROUP BY 1, 2, 3
  UNION ALL SELECT drug_short_name, sex, NULL, 1, COUNT(*) FROM exposed GROUP BY 1, 2
  UNION ALL SELECT drug_short_name, NULL, NULL, 0, COUNT(*) FROM exposed GROUP BY 1),
withe AS (SELECT x.*, e.side_effect FROM exposed x JOIN report_effects e USING (patientid)),
num AS (
  SELECT drug_short_name, sex, age_band, 2 AS level, side_effect, COUNT(*) AS with_effect FROM withe GROUP BY 1, 2, 3, 5
  UNION ALL SELECT drug_short_name, sex, NULL, 1, side_effect, COUNT(*) FROM withe GROUP BY 1, 2, 5
  UNION ALL SELECT drug_short_name, NULL, NULL, 0, side_effect, COUNT(*) FROM withe GROUP BY 1, 5)
SELECT n.drug_short_name, n.level, n.sex, n.age_band, n.side_effect, d.reports, n.with_effect, n.with_effect / d.reports AS rate
FROM num n JOIN den d ON n.drug_short_name = d.drug_short_name AND n.level = d.level
  AND n.sex IS NOT DISTINCT FROM d.sex AND n.age_band IS NOT DISTINCT FROM d.age_band"""

POLYPHARMACY_PROFILE_SQL = _with(_CTE_DRUG_MAP, _CTE_REPORT_DRUGS) + r"""
, per_report AS (
  SELECT r.patientid, CAST(COUNT(d.drug_short_name) AS INTEGER) AS drug_count
  FROM reports r LEFT JOIN report_drugs d USING (patientid) GROUP BY 1)
SELECT drug_count, COUNT(*) AS reports, COUNT(*) / SUM(COUNT(*)) OVER () AS share,
       drug_count BETWEEN 1 AND 3 AS in_cohort
FROM per_report GROUP BY 1"""

COUNTRY_EFFECT_MIX_SQL = _with(_CTE_REPORT_EFFECTS) + r"""
, rows AS (SELECT NULLIF(UPPER(TRIM(r.country)), '') AS country, e.patientid, e.side_effect
           FROM report_effects e JOIN reports r USING (patientid)),
pair AS (SELECT country, side_effect, COUNT(*) AS reports FROM rows GROUP BY 1, 2),
ctry AS (SELECT country, COUNT(DISTINCT patientid) AS country_reports FROM rows GROUP BY 1),
eff AS (SELECT side_effect, COUNT(*) AS effect_reports FROM rows GROUP BY 1),
total AS (SELECT COUNT(DISTINCT patientid) AS all_reports FROM rows)
SELECT p.country, p.side_effect, p.reports, c.country_reports, p.reports / c.country_reports AS share,
       (p.reports / c.country_reports) / (e.effect_reports / t.all_reports) AS ratio
FROM pair p JOIN ctry c ON p.country IS NOT DISTINCT FROM c.country JOIN eff e USING (side_effect), total t"""

ORPHAN_BRIDGE_ROWS_SQL = r"""
SELECT 'patient_drugs' AS table_name, 'no_report' AS problem, COUNT(*) FILTER (WHERE patientid NOT IN (SELECT patientid FROM reports)) AS rows FROM patient_drugs
UNION ALL SELECT 'patient_drugs', 'null_id', COUNT(*) FILTER (WHERE drug_id IS NULL) FROM patient_drugs
UNION ALL SELECT 'patient_drugs', 'unknown_id', COUNT(*) FILTER (WHERE drug_id IS NOT NULL AND drug_id NOT IN (SELECT drug_id FROM drugs)) FROM patient_drugs
UNION ALL SELECT 'patient_drugs', 'repeated_row', (SELECT COUNT(*) FROM patient_drugs) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM patient_drugs))
UNION ALL SELECT 'indications', 'no_report', COUNT(*) FILTER (WHERE patientid NOT IN (SELECT patientid FROM reports)) FROM indications
UNION ALL SELECT 'indications', 'null_id', COUNT(*) FILTER (WHERE drug_id IS NULL) FROM indications
UNION ALL SELECT 'indications', 'unknown_id', COUNT(*) FILTER (WHERE drug_id IS NOT NULL AND drug_id NOT IN (SELECT drug_id FROM drugs)) FROM indications
UNION ALL SELECT 'indications', 'repeated_row', (SELECT COUNT(*) FROM indications) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM indications))
UNION ALL SELECT 'patient_side_effects', 'no_report', COUNT(*) FILTER (WHERE patientid NOT IN (SELECT patientid FROM reports)) FROM patient_side_effects
UNION ALL SELECT 'patient_side_effects', 'null_id', COUNT(*) FILTER (WHERE side_effect_id IS NULL) FROM patient_side_effects
UNION ALL SELECT 'patient_side_effects', 'unknown_id', COUNT(*) FILTER (WHERE side_effect_id IS NOT NULL AND side_effect_id NOT IN (SELECT side_effect_id FROM side_effects)) FROM patient_side_effects
UNION ALL SELECT 'patient_side_effects', 'repeated_row', (SELECT COUNT(*) FROM patient_side_effects) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM patient_side_effects))"""

EFFECT_LABEL_VARIANTS_SQL = r"""
WITH c AS (SELECT side_effect_id, side_effect, TRIM(REGEXP_REPLACE(UPPER(side_effect), '\s+', ' ', 'g')) AS clean_label FROM side_effects)
SELECT side_effect_id, side_effect, clean_label,
       MIN(side_effect_id) OVER (PARTITION BY clean_label) AS canonical_id,
       CAST(COUNT(*) OVER (PARTITION BY clean_label) AS INTEGER) AS variants
FROM c WHERE clean_label IS NOT NULL AND clean_label <> ''"""

DRUG_NAME_COVERAGE_SQL = _with(_CTE_DRUG_MAP) + r"""
, unmapped AS (
  SELECT drug_id, COALESCE(TRIM(REGEXP_REPLACE(UPPER(medicinalproduct), '[^\p{L}\p{N}]+', ' ', 'g')), '') AS spelling
  FROM canonical WHERE drug_short_name IS NULL),
mentions AS (SELECT drug_id, COUNT(*) AS m FROM patient_drugs WHERE drug_id IS NOT NULL GROUP BY 1),
groups AS (SELECT spelling, COUNT(*) AS drug_ids, COALESCE(SUM(m), 0)::BIGINT AS mentions
           FROM unmapped LEFT JOIN mentions USING (drug_id) GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY mentions DESC, spelling) AS INTEGER) AS rank, spelling, drug_ids, mentions FROM groups"""

DUPLICATE_REPORT_VERSIONS_SQL = r"""
SELECT safetyreportid, COUNT(*) AS versions, MIN(receivedate) AS first_receivedate, MAX(receivedate) AS last_receivedate,
       ARG_MAX(patientid, (receivedate IS NOT NULL, receivedate, patientid)) AS current_patientid
FROM reports GROUP BY 1 HAVING COUNT(*) > 1"""

IMPUTE_INDICATIONS_SQL = _with(_CTE_DRUG_MAP) + r"""
, labelled AS (SELECT patientid, drug_id, NULLIF(UPPER(TRIM(drugindication)), '') AS label FROM indications),
known AS (SELECT * FROM labelled WHERE label IS NOT NULL AND label NOT LIKE '%UNKNOWN%'),
per_name AS (SELECT m.drug_short_name, k.label, COUNT(*) AS n FROM known k JOIN drug_map m USING (drug_id) GROUP BY 1, 2),
usual AS (SELECT drug_short_name, label AS imputed_indication FROM per_name
          QUALIFY ROW_NUMBER() OVER (PARTITION BY drug_short_name ORDER BY n DESC, label) = 1)
SELECT l.patientid, l.drug_id, m.drug_short_name, u.imputed_indication
FROM labelled l JOIN drug_map m USING (drug_id) LEFT JOIN usual u USING (drug_short_name)
WHERE l.label IS NULL OR l.label LIKE '%UNKNOWN%'"""

PROBABLE_DUPLICATE_REPORTS_SQL = _with(_CTE_DRUG_MAP, _CTE_REPORT_DRUGS, _CTE_REPORT_EFFECTS) + r"""
, ds AS (SELECT patientid, LIST_SORT(LIST(drug_short_name)) AS drugs FROM report_drugs GROUP BY 1),
es AS (SELECT patientid, LIST_SORT(LIST(side_effect)) AS effects FROM report_effects GROUP BY 1),
fp AS (
  SELECT r.patientid, r.safetyreportid, r.age, r.sex, NULLIF(UPPER(TRIM(r.country)), '') AS country, r.receivedate, ds.drugs, es.effects
  FROM reports r JOIN ds USING (patientid) JOIN es USING (patientid)
  WHERE r.age IS NOT NULL AND r.sex IS NOT NULL AND NULLIF(UPPER(TRIM(r.country)), '') IS NOT NULL AND r.receivedate IS NOT NULL),
g AS (
  SELECT age, sex, country, receivedate, drugs, effects, MIN(patientid) AS group_id, CAST(COUNT(*) AS INTEGER) AS group_size
  FROM fp GROUP BY ALL HAVING COUNT(DISTINCT safetyreportid) >= 2)
SELECT fp.patientid, g.group_id, g.group_size FROM fp JOIN g USING (age, sex, country, receivedate, drugs, effects)"""

TOP_DRUGS_SQL = _with(_CTE_DRUG_MAP) + r"""
, counts AS (
  SELECT m.drug_short_name, COUNT(*) AS mention_count FROM indications i JOIN drug_map m USING (drug_id)
  WHERE NULLIF(UPPER(TRIM(i.drugindication)), '') = 'HYPERTENSION' GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY mention_count DESC, drug_short_name) AS INTEGER) AS rank, drug_short_name, mention_count
FROM counts QUALIFY rank <= 10"""
