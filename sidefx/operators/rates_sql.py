"""Reference SQL (DuckDB dialect) for the rate build, used to test the Spark jobs.

Each constant is one query over views named after the stored tables. Shared
steps are written once as CTE text and composed, so every query states the
whole rule it checks.
"""

# norm(x): outer spaces trimmed, upper case, empty as NULL.
# clean(x): upper case, runs of non-alphanumerics as one space, trimmed.
_CTE_DRUG_MAP = r"""
names AS (
  SELECT DISTINCT TRIM(REGEXP_REPLACE(UPPER(drug_short_name), '[^\p{L}\p{N}]+', ' ', 'g')) AS phrase
  FROM drug_names),
words AS (
  SELECT drug_id, STRING_SPLIT(TRIM(REGEXP_REPLACE(UPPER(medicinalproduct), '[^\p{L}\p{N}]+', ' ', 'g')), ' ') AS w
  FROM drugs WHERE medicinalproduct IS NOT NULL),
cands AS (
  SELECT drug_id, k, ARRAY_TO_STRING(w[1:k], ' ') AS phrase
  FROM words, RANGE(1, 4) t(k) WHERE k <= LEN(w)),
canonical AS (
  SELECT d.drug_id, d.medicinalproduct, m.drug_short_name
  FROM drugs d LEFT JOIN (
    SELECT drug_id, ARG_MIN(c.phrase, k) AS drug_short_name
    FROM cands c JOIN names n ON c.phrase = n.phrase AND n.phrase <> ''
    GROUP BY drug_id) m ON d.drug_id = m.drug_id),
drug_map AS (SELECT drug_id, drug_short_name FROM canonical WHERE drug_short_name IS NOT NULL)"""

_CTE_TOP = r"""
labelled AS (
  SELECT patientid, NULLIF(UPPER(TRIM(drugindication)), '') AS indication, drug_id FROM indications),
label_counts AS (
  SELECT indication, COUNT(*) AS mention_count FROM labelled
  WHERE indication IS NOT NULL AND indication NOT LIKE '%UNKNOWN%' GROUP BY indication),
top AS (
  SELECT indication,
         REGEXP_REPLACE(REGEXP_REPLACE(LOWER(indication), '[^\p{L}\p{N}]+', '_', 'g'), '^_+|_+$', '', 'g') AS indication_single_term,
         mention_count,
         CAST(ROW_NUMBER() OVER (ORDER BY mention_count DESC, indication) AS INTEGER) AS rank
  FROM label_counts QUALIFY rank <= 39)"""

_CTE_SUPPORTED = r"""
drug_counts AS (
  SELECT l.indication, m.drug_short_name, COUNT(*) AS drug_count
  FROM labelled l JOIN drug_map m ON l.drug_id = m.drug_id
  WHERE l.indication IN (SELECT indication FROM top)
  GROUP BY 1, 2),
supported AS (SELECT * FROM drug_counts WHERE drug_count > 300)"""

_CTE_COHORT = r"""
pairs AS (
  SELECT DISTINCT pd.patientid, m.drug_short_name
  FROM patient_drugs pd JOIN drug_map m ON pd.drug_id = m.drug_id
  WHERE pd.patientid IN (SELECT patientid FROM reports)),
pair_counts AS (
  SELECT patientid, drug_short_name, CAST(COUNT(*) OVER (PARTITION BY patientid) AS INTEGER) AS drug_count FROM pairs),
cohort AS (SELECT * FROM pair_counts WHERE drug_count < 4)"""

_CTE_RATES = r"""
exposures AS (
  SELECT DISTINCT l.patientid, l.indication, m.drug_short_name
  FROM labelled l JOIN drug_map m ON l.drug_id = m.drug_id
  WHERE (l.indication, m.drug_short_name) IN (SELECT (indication, drug_short_name) FROM supported)
    AND l.patientid IN (SELECT patientid FROM cohort)),
effects AS (
  SELECT DISTINCT pse.patientid, NULLIF(UPPER(TRIM(se.side_effect)), '') AS side_effect
  FROM patient_side_effects pse JOIN side_effects se ON pse.side_effect_id = se.side_effect_id
  WHERE NULLIF(UPPER(TRIM(se.side_effect)), '') IS NOT NULL),
patient_counts AS (
  SELECT indication, drug_short_name, COUNT(*) AS patient_count FROM exposures GROUP BY 1, 2),
effect_counts AS (
  SELECT x.indication, x.drug_short_name, e.side_effect, COUNT(*) AS side_effect_count
  FROM exposures x JOIN effects e ON x.patientid = e.patientid GROUP BY 1, 2, 3),
rates AS (
  SELECT c.indication, t.indication_single_term, c.drug_short_name, c.side_effect, c.side_effect_count,
         p.patient_count, c.side_effect_count / p.patient_count AS side_effect_prob
  FROM effect_counts c JOIN patient_counts p USING (indication, drug_short_name)
  JOIN top t USING (indication)
  WHERE c.side_effect_count / p.patient_count >= 0.02)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


CANONICAL_DRUG_NAMES_SQL = _with(_CTE_DRUG_MAP) + "\nSELECT drug_id, medicinalproduct, drug_short_name FROM canonical"

TOP_INDICATIONS_SQL = _with(_CTE_TOP) + "\nSELECT indication, indication_single_term, mention_count, rank FROM top"

SUPPORTED_DRUGS_SQL = _with(_CTE_DRUG_MAP, _CTE_TOP, _CTE_SUPPORTED) + "\nSELECT * FROM supported"

SELECT_COHORT_SQL = _with(_CTE_DRUG_MAP, _CTE_COHORT) + "\nSELECT patientid, drug_short_name, drug_count FROM cohort"

EFFECT_RATES_SQL = (
    _with(_CTE_DRUG_MAP, _CTE_TOP, _CTE_SUPPORTED, _CTE_COHORT, _CTE_RATES)
    + "\nSELECT indication, indication_single_term, drug_short_name, side_effect, side_effect_count, patient_count, side_effect_prob FROM rates"
)

EFFECT_CHOICES_SQL = _with(_CTE_DRUG_MAP, _CTE_TOP, _CTE_SUPPORTED, _CTE_COHORT, _CTE_RATES) + r"""
, totals AS (
  SELECT indication, side_effect, COUNT(*) AS drug_rows, SUM(side_effect_prob) AS total_prob FROM rates
  WHERE side_effect NOT IN ('DRUG INEFFECTIVE', 'COMPLETED SUICIDE', 'DRUG INTERACTION', 'DEPRESSION')
  GROUP BY 1, 2)
SELECT indication, CAST(ROW_NUMBER() OVER (PARTITION BY indication ORDER BY ROUND(total_prob, 9) DESC, side_effect) AS INTEGER) AS rank,
       side_effect, drug_rows, total_prob
FROM totals QUALIFY rank <= 15"""

# round half up to 4 places of c / n, in integers: floor((20000 c + n) / 2n) / 10000.
DEFAULT_RANKINGS_SQL = _with(_CTE_DRUG_MAP, _CTE_TOP, _CTE_SUPPORTED, _CTE_COHORT, _CTE_RATES) + r"""
, totals AS (
  SELECT indication, side_effect, SUM(side_effect_prob) AS total_prob FROM rates
  WHERE side_effect NOT IN ('DRUG INEFFECTIVE', 'COMPLETED SUICIDE', 'DRUG INTERACTION', 'DEPRESSION')
  GROUP BY 1, 2),
choices AS (
  SELECT indication, side_effect, ROW_NUMBER() OVER (PARTITION BY indication ORDER BY ROUND(total_prob, 9) DESC, side_effect) AS r
  FROM totals QUALIFY r <= 15),
scores AS (
  SELECT r.indication, r.drug_short_name,
         SUM(((20000 * r.side_effect_count + r.patient_count) // (2 * r.patient_count)) / 10000.0 / c.r) AS score
  FROM rates r JOIN choices c USING (indication, side_effect) GROUP BY 1, 2)
SELECT indication, CAST(ROW_NUMBER() OVER (PARTITION BY indication ORDER BY ROUND(score, 9), drug_short_name) AS INTEGER) AS rank,
       drug_short_name, score FROM scores"""

INEFFECTIVENESS_RANKING_SQL = _with(_CTE_DRUG_MAP, _CTE_TOP, _CTE_SUPPORTED, _CTE_COHORT, _CTE_RATES) + r"""
, shares AS (
  SELECT p.indication, p.drug_short_name, COALESCE(c.side_effect_count, 0) AS ineffective_count, p.patient_count,
         COALESCE(c.side_effect_count, 0) / p.patient_count AS ineffective_share
  FROM patient_counts p LEFT JOIN effect_counts c
    ON c.indication = p.indication AND c.drug_short_name = p.drug_short_name AND c.side_effect = 'DRUG INEFFECTIVE')
SELECT indication, CAST(ROW_NUMBER() OVER (PARTITION BY indication ORDER BY ROUND(ineffective_share, 9), drug_short_name) AS INTEGER) AS rank,
       drug_short_name, ineffective_count, patient_count, ineffective_share FROM shares"""

COHORT_SUMMARY_SQL = _with(_CTE_DRUG_MAP, _CTE_TOP, _CTE_SUPPORTED, _CTE_COHORT, _CTE_RATES) + r"""
SELECT t.indication,
  (SELECT COUNT(*) FROM labelled l JOIN drug_map m USING (drug_id) WHERE l.indication = t.indication) AS mentions,
  (SELECT COUNT(DISTINCT m.drug_short_name) FROM labelled l JOIN drug_map m USING (drug_id) WHERE l.indication = t.indication) AS drugs,
  (SELECT COUNT(*) FROM supported s WHERE s.indication = t.indication) AS supported_drugs,
  (SELECT COUNT(DISTINCT patientid) FROM exposures x WHERE x.indication = t.indication) AS exposed_reports,
  (SELECT COUNT(*) FROM effect_counts c WHERE c.indication = t.indication) AS rate_rows_before_cut,
  (SELECT COUNT(*) FROM rates r WHERE r.indication = t.indication) AS rate_rows
FROM top t"""

RATES_BY_YEAR_SQL = _with(_CTE_DRUG_MAP, _CTE_TOP, _CTE_SUPPORTED, _CTE_COHORT, _CTE_RATES) + r"""
, dated AS (
  SELECT x.*, CAST(YEAR(r.receivedate) AS INTEGER) AS year FROM exposures x JOIN reports r USING (patientid)
  WHERE r.receivedate IS NOT NULL),
pc AS (SELECT year, indication, drug_short_name, COUNT(*) AS patient_count FROM dated GROUP BY 1, 2, 3),
ec AS (SELECT d.year, d.indication, d.drug_short_name, e.side_effect, COUNT(*) AS side_effect_count
       FROM dated d JOIN effects e USING (patientid) GROUP BY 1, 2, 3, 4)
SELECT year, indication, drug_short_name, side_effect, side_effect_count, patient_count,
       side_effect_count / patient_count AS side_effect_prob
FROM ec JOIN pc USING (year, indication, drug_short_name)"""

INDICATION_CATALOG_SQL = _with(_CTE_TOP) + "\nSELECT indication, indication_single_term FROM top"

EFFECT_RATE_INTERVALS_SQL = (
    _with(_CTE_DRUG_MAP, _CTE_TOP, _CTE_SUPPORTED, _CTE_COHORT, _CTE_RATES)
    + r"""
, w AS (SELECT *, side_effect_count / patient_count AS p, 1.96 * 1.96 AS z2 FROM rates)
SELECT indication, drug_short_name, side_effect, side_effect_count, patient_count, side_effect_prob,
       (p + z2 / (2 * patient_count)) / (1 + z2 / patient_count)
         - 1.96 * SQRT(p * (1 - p) / patient_count + z2 / (4 * patient_count * patient_count)) / (1 + z2 / patient_count) AS rate_lower,
       (p + z2 / (2 * patient_count)) / (1 + z2 / patient_count)
         + 1.96 * SQRT(p * (1 - p) / patient_count + z2 / (4 * patient_count * patient_count)) / (1 + z2 / patient_count) AS rate_upper
FROM w"""
)

SETTLED_DRUG_NAMES_SQL = _with(_CTE_DRUG_MAP) + r"""
, ruled AS (
  SELECT d.drug_id, TRIM(REGEXP_REPLACE(UPPER(n.drug_short_name), '[^\p{L}\p{N}]+', ' ', 'g')) AS chosen
  FROM name_decisions d LEFT JOIN drug_names n USING (drug_short_id)
  WHERE d.drug_id IS NOT NULL AND (d.drug_short_id IS NULL OR n.drug_short_id IS NOT NULL)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY d.drug_id ORDER BY decided_at DESC, decision_id DESC) = 1),
settled AS (
  SELECT c.drug_id, CASE WHEN r.drug_id IS NULL THEN c.drug_short_name ELSE r.chosen END AS drug_short_name, c.drug_short_name AS rule_name,
         CASE WHEN r.drug_id IS NULL THEN 'rule' ELSE 'curated' END AS source
  FROM canonical c LEFT JOIN ruled r USING (drug_id))
SELECT *, drug_short_name IS DISTINCT FROM rule_name AS differs FROM settled"""

# Compares every spelling with every name.
SUGGESTED_DRUG_NAMES_SQL = _with(_CTE_DRUG_MAP) + r"""
, spelt AS (
  SELECT DISTINCT TRIM(REGEXP_REPLACE(UPPER(medicinalproduct), '[^\p{L}\p{N}]+', ' ', 'g')) AS spelling FROM canonical WHERE drug_short_name IS NULL),
phrases AS (
  SELECT spelling, ARRAY_TO_STRING(STRING_SPLIT(spelling, ' ')[1:k], ' ') AS phrase FROM spelt, RANGE(1, 4) t(k) WHERE spelling <> ''),
close AS (
  SELECT spelling, n.phrase AS drug_short_name, MIN(LEVENSHTEIN(p.phrase, n.phrase)) AS distance FROM phrases p, names n WHERE n.phrase <> '' GROUP BY 1, 2)
SELECT spelling, CAST(ROW_NUMBER() OVER (PARTITION BY spelling ORDER BY distance, drug_short_name) AS INTEGER) AS rank, drug_short_name,
       CAST(distance AS INTEGER) AS distance
FROM close WHERE distance <= 2 AND 4 * distance <= LENGTH(drug_short_name)"""

RANKING_BACKTEST_SQL = _with(_CTE_DRUG_MAP, _CTE_TOP, _CTE_SUPPORTED, _CTE_COHORT, _CTE_RATES) + r"""
, dated AS (SELECT x.*, r.receivedate < DATE '2012-01-01' AS early FROM exposures x JOIN reports r USING (patientid) WHERE r.receivedate IS NOT NULL),
pc AS (SELECT early, indication, drug_short_name, COUNT(*) AS n FROM dated GROUP BY 1, 2, 3),
ec AS (SELECT early, indication, drug_short_name, side_effect, COUNT(*) AS c FROM dated JOIN effects USING (patientid) GROUP BY 1, 2, 3, 4),
cut AS (SELECT * FROM ec JOIN pc USING (early, indication, drug_short_name) WHERE c / n >= 0.02),
totals AS (
  SELECT indication, side_effect, SUM(c / n) AS total FROM cut
  WHERE early AND side_effect NOT IN ('DRUG INEFFECTIVE', 'COMPLETED SUICIDE', 'DRUG INTERACTION', 'DEPRESSION') GROUP BY 1, 2),
choices AS (
  SELECT indication, side_effect, ROW_NUMBER() OVER (PARTITION BY indication ORDER BY ROUND(total, 9) DESC, side_effect) AS r FROM totals QUALIFY r <= 15),
scores AS (
  SELECT early, indication, drug_short_name, ROUND(SUM(((20000 * c + n) // (2 * n)) / 10000.0 / r), 9) AS score
  FROM cut JOIN choices USING (indication, side_effect) GROUP BY 1, 2, 3),
both_ranks AS (
  SELECT indication, drug_short_name, ROW_NUMBER() OVER (PARTITION BY indication ORDER BY a.score, drug_short_name) AS e,
         ROW_NUMBER() OVER (PARTITION BY indication ORDER BY b.score, drug_short_name) AS l
  FROM (SELECT * FROM scores WHERE early) a JOIN (SELECT * FROM scores WHERE NOT early) b USING (indication, drug_short_name))
SELECT indication, COUNT(*) AS drugs, 1 - 6 * SUM((e - l) * (e - l)) / (COUNT(*) * (COUNT(*) * COUNT(*) - 1)) AS rank_correlation,
       ARG_MIN(drug_short_name, e) AS early_best, CAST(ARG_MIN(l, e) AS INTEGER) AS late_rank
FROM both_ranks GROUP BY 1 HAVING COUNT(*) >= 2"""
