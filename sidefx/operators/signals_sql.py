"""Reference SQL (DuckDB dialect) for the signal screens and effect sets, used to test them."""

from sidefx.operators.rates_sql import _CTE_DRUG_MAP, _with
from sidefx.operators.report_sql import _CTE_REPORT_DRUGS, _CTE_REPORT_EFFECTS

# The universe: reports with at least one canonical drug and one effect.
_CTE_COUNTS = r"""
uni AS (SELECT patientid FROM report_drugs INTERSECT SELECT patientid FROM report_effects),
ud AS (SELECT * FROM report_drugs WHERE patientid IN (SELECT patientid FROM uni)),
ue AS (SELECT * FROM report_effects WHERE patientid IN (SELECT patientid FROM uni)),
pa AS (SELECT d.drug_short_name, e.side_effect, COUNT(*) AS a FROM ud d JOIN ue e USING (patientid) GROUP BY 1, 2),
nx AS (SELECT drug_short_name, COUNT(*) AS n_x FROM ud GROUP BY 1),
ne AS (SELECT side_effect, COUNT(*) AS n_e FROM ue GROUP BY 1),
nn AS (SELECT COUNT(*) AS n FROM uni),
counts AS (
  SELECT pa.drug_short_name, pa.side_effect, pa.a, nx.n_x - pa.a AS b, ne.n_e - pa.a AS c,
         nn.n - nx.n_x - ne.n_e + pa.a AS d, nn.n
  FROM pa JOIN nx USING (drug_short_name) JOIN ne USING (side_effect), nn)"""

_BASE = _with(_CTE_DRUG_MAP, _CTE_REPORT_DRUGS, _CTE_REPORT_EFFECTS, _CTE_COUNTS)

DRUG_EVENT_COUNTS_SQL = _BASE + "\nSELECT drug_short_name, side_effect, a, b, c, d, n FROM counts"

PRR_SIGNALS_SQL = _BASE + r"""
, s AS (
  SELECT drug_short_name, side_effect, a,
         CASE WHEN c > 0 THEN (a / (a + b)) / (c / (c + d)) END AS prr,
         CASE WHEN (a + b) * (c + d) * (a + c) * (b + d) > 0
              THEN n * POWER(ABS(a::DOUBLE * d - b::DOUBLE * c) - n / 2, 2) / ((a + b)::DOUBLE * (c + d) * (a + c) * (b + d)) END AS chi2
  FROM counts WHERE a >= 3)
SELECT *, COALESCE(prr >= 2 AND chi2 >= 4, FALSE) AS signal FROM s"""

ROR_SIGNALS_SQL = _BASE + r"""
, s AS (
  SELECT drug_short_name, side_effect, a, (a::DOUBLE * d) / (b::DOUBLE * c) AS ror,
         SQRT(1 / a + 1 / b + 1 / c + 1 / d) AS se
  FROM counts WHERE a >= 3 AND b > 0 AND c > 0 AND d > 0)
SELECT drug_short_name, side_effect, a, ror, EXP(LN(ror) - 1.96 * se) AS ror_lower, EXP(LN(ror) + 1.96 * se) AS ror_upper,
       EXP(LN(ror) - 1.96 * se) > 1 AS signal FROM s"""

INFORMATION_COMPONENT_SQL = _BASE + r"""
, s AS (
  SELECT drug_short_name, side_effect, a, (a + b)::DOUBLE * (a + c) / n AS expected FROM counts WHERE a >= 1),
t AS (SELECT *, LOG2((a + 0.5) / (expected + 0.5)) AS ic FROM s)
SELECT *, ic - 3.3 * POWER(a + 0.5, -0.5) - 2 * POWER(a + 0.5, -1.5) AS ic025,
       ic - 3.3 * POWER(a + 0.5, -0.5) - 2 * POWER(a + 0.5, -1.5) > 0 AS signal FROM t"""

_CTE_COOC = r"""
nrep AS (SELECT COUNT(DISTINCT patientid) AS n FROM report_drugs),
ndrug AS (SELECT drug_short_name, COUNT(*) AS n_x FROM report_drugs GROUP BY 1),
cooc AS (
  SELECT x.drug_short_name AS drug_a, y.drug_short_name AS drug_b, COUNT(*) AS reports
  FROM report_drugs x JOIN report_drugs y ON x.patientid = y.patientid AND x.drug_short_name < y.drug_short_name
  GROUP BY 1, 2 HAVING COUNT(*) >= 5)"""

DRUG_COOCCURRENCE_SQL = _with(_CTE_DRUG_MAP, _CTE_REPORT_DRUGS, _CTE_COOC) + r"""
SELECT c.drug_a, c.drug_b, c.reports, nrep.n * c.reports / (a.n_x * b.n_x) AS lift
FROM cooc c JOIN ndrug a ON a.drug_short_name = c.drug_a JOIN ndrug b ON b.drug_short_name = c.drug_b, nrep"""

INTERACTION_SIGNALS_SQL = _with(_CTE_DRUG_MAP, _CTE_REPORT_DRUGS, _CTE_REPORT_EFFECTS, _CTE_COUNTS, _CTE_COOC) + r"""
, both_r AS (
  SELECT c.drug_a, c.drug_b, x.patientid FROM cooc c
  JOIN ud x ON x.drug_short_name = c.drug_a JOIN ud y ON y.patientid = x.patientid AND y.drug_short_name = c.drug_b),
nab AS (SELECT drug_a, drug_b, COUNT(*) AS n_ab FROM both_r GROUP BY 1, 2),
aab AS (SELECT b.drug_a, b.drug_b, e.side_effect, COUNT(*) AS a_ab FROM both_r b JOIN ue e USING (patientid) GROUP BY 1, 2, 3),
t AS (
  SELECT q.drug_a, q.drug_b, q.side_effect, q.a_ab, q.a_ab / n.n_ab AS rate_ab,
         CASE WHEN xa.n_x - n.n_ab > 0 THEN (pa1.a - q.a_ab) / (xa.n_x - n.n_ab) ELSE 0.0 END AS rate_a,
         CASE WHEN xb.n_x - n.n_ab > 0 THEN (pa2.a - q.a_ab) / (xb.n_x - n.n_ab) ELSE 0.0 END AS rate_b
  FROM aab q JOIN nab n USING (drug_a, drug_b)
  JOIN nx xa ON xa.drug_short_name = q.drug_a JOIN nx xb ON xb.drug_short_name = q.drug_b
  JOIN pa pa1 ON pa1.drug_short_name = q.drug_a AND pa1.side_effect = q.side_effect
  JOIN pa pa2 ON pa2.drug_short_name = q.drug_b AND pa2.side_effect = q.side_effect
  WHERE q.a_ab >= 3)
SELECT *, rate_ab > 2 * GREATEST(rate_a, rate_b) AS signal FROM t"""

# Brute force: recompute the 2x2 table from scratch at the end of every quarter.
FIRST_SIGNAL_QUARTER_SQL = _with(_CTE_DRUG_MAP, _CTE_REPORT_DRUGS, _CTE_REPORT_EFFECTS) + r"""
, quarters AS (SELECT DISTINCT DATE_TRUNC('quarter', receivedate)::DATE AS q FROM reports WHERE receivedate IS NOT NULL),
dated AS (SELECT patientid, receivedate FROM reports WHERE receivedate IS NOT NULL),
uni AS (SELECT patientid FROM report_drugs INTERSECT SELECT patientid FROM report_effects),
qr AS (SELECT q.q, u.patientid FROM quarters q JOIN dated r ON r.receivedate < q.q + INTERVAL 3 MONTH
       JOIN uni u ON u.patientid = r.patientid),
pa AS (SELECT qr.q, d.drug_short_name, e.side_effect, COUNT(*) AS a
       FROM qr JOIN report_drugs d USING (patientid) JOIN report_effects e USING (patientid) GROUP BY 1, 2, 3),
nx AS (SELECT qr.q, d.drug_short_name, COUNT(*) AS n_x FROM qr JOIN report_drugs d USING (patientid) GROUP BY 1, 2),
ne AS (SELECT qr.q, e.side_effect, COUNT(*) AS n_e FROM qr JOIN report_effects e USING (patientid) GROUP BY 1, 2),
nn AS (SELECT q, COUNT(*) AS n FROM qr GROUP BY 1),
t AS (
  SELECT pa.q, pa.drug_short_name, pa.side_effect, pa.a, nx.n_x - pa.a AS b, ne.n_e - pa.a AS c,
         nn.n - nx.n_x - ne.n_e + pa.a AS d, nn.n
  FROM pa JOIN nx USING (q, drug_short_name) JOIN ne USING (q, side_effect) JOIN nn USING (q)),
s AS (
  SELECT *, CASE WHEN c > 0 THEN (a / (a + b)) / (c / (c + d)) END AS prr,
         CASE WHEN (a + b) * (c + d) * (a + c) * (b + d) > 0
              THEN n * POWER(ABS(a::DOUBLE * d - b::DOUBLE * c) - n / 2, 2) / ((a + b)::DOUBLE * (c + d) * (a + c) * (b + d)) END AS chi2
  FROM t WHERE a >= 3)
SELECT drug_short_name, side_effect, MIN(q) AS first_quarter, ARG_MIN(a, q) AS a
FROM s WHERE prr >= 2 AND chi2 >= 4 GROUP BY 1, 2"""

APPROX_TOP_EFFECTS_SQL = r"""
WITH rows AS (
  SELECT NULLIF(UPPER(TRIM(se.side_effect)), '') AS side_effect
  FROM patient_side_effects p JOIN side_effects se ON p.side_effect_id = se.side_effect_id
  WHERE NULLIF(UPPER(TRIM(se.side_effect)), '') IS NOT NULL),
c AS (SELECT side_effect, COUNT(*) AS n FROM rows GROUP BY 1)
SELECT side_effect, n AS count_estimate FROM c WHERE n >= 0.01 * (SELECT COUNT(*) FROM rows)"""

# Brute force over all sets of one to three effects.
_CTE_SETS = _with(_CTE_REPORT_EFFECTS) + r"""
, t AS (SELECT COUNT(DISTINCT patientid) AS t FROM report_effects),
s1 AS (SELECT [side_effect] AS effects, COUNT(*) AS support FROM report_effects GROUP BY side_effect),
f1 AS (SELECT * FROM s1 WHERE support >= 0.01 * (SELECT t FROM t)),
e1 AS (SELECT e.* FROM report_effects e WHERE [e.side_effect] IN (SELECT effects FROM f1)),
s2 AS (SELECT [x.side_effect, y.side_effect] AS effects, COUNT(*) AS support
       FROM e1 x JOIN e1 y ON x.patientid = y.patientid AND x.side_effect < y.side_effect GROUP BY 1),
f2 AS (SELECT * FROM s2 WHERE support >= 0.01 * (SELECT t FROM t)),
s3 AS (SELECT [x.side_effect, y.side_effect, z.side_effect] AS effects, COUNT(*) AS support
       FROM e1 x JOIN e1 y ON x.patientid = y.patientid AND x.side_effect < y.side_effect
       JOIN e1 z ON z.patientid = x.patientid AND y.side_effect < z.side_effect GROUP BY 1),
f3 AS (SELECT * FROM s3 WHERE support >= 0.01 * (SELECT t FROM t)),
sets AS (SELECT effects, CAST(LEN(effects) AS INTEGER) AS size, support, support / (SELECT t FROM t) AS share
         FROM (SELECT * FROM f1 UNION ALL SELECT * FROM f2 UNION ALL SELECT * FROM f3))"""

FREQUENT_EFFECT_SETS_SQL = _CTE_SETS + "\nSELECT effects, size, support, share FROM sets"

EFFECT_ASSOCIATION_RULES_SQL = _CTE_SETS + r"""
, splits AS (SELECT s.effects, s.support, UNNEST(s.effects) AS consequent FROM sets s WHERE s.size IN (2, 3)),
r AS (
  SELECT LIST_FILTER(p.effects, lambda x: x <> p.consequent) AS antecedent, p.consequent, p.support,
         p.support / a.support AS confidence, c.share AS cons_share
  FROM splits p JOIN sets a ON a.effects = LIST_FILTER(p.effects, lambda x: x <> p.consequent)
  JOIN sets c ON c.effects = [p.consequent])
SELECT antecedent, consequent, support, confidence, confidence / cons_share AS lift FROM r WHERE confidence >= 0.3"""

SIGNAL_CASES_SQL = _BASE + r"""
, s AS (
  SELECT drug_short_name, side_effect FROM (
    SELECT *, (a / (a + b)) / (c / (c + d)) AS prr,
           n * POWER(ABS(a::DOUBLE * d - b::DOUBLE * c) - n / 2, 2) / ((a + b)::DOUBLE * (c + d) * (a + c) * (b + d)) AS chi2
    FROM counts WHERE a >= 3 AND c > 0) WHERE prr >= 2 AND chi2 >= 4),
lists AS (SELECT patientid, LIST(drug_short_name ORDER BY drug_short_name) AS drugs FROM ud GROUP BY 1)
SELECT s.drug_short_name, s.side_effect, patientid, r.safetyreportid, r.receivedate, r.age, r.sex, r.country, r.seriousness, r.death,
       LIST_FILTER(l.drugs, lambda x: x <> s.drug_short_name) AS other_drugs
FROM s JOIN ud USING (drug_short_name) JOIN ue USING (patientid, side_effect) JOIN lists l USING (patientid) JOIN reports r USING (patientid)"""

# Stored and landed records by case, with the drugs and effects that each names.
_CTE_RECORDS = r"""
raw AS (SELECT *, ROW_NUMBER() OVER () AS rid FROM (SELECT DISTINCT * FROM raw_reports)),
records AS (
  SELECT 's' || patientid AS rid, COALESCE('i' || safetyreportid, 'p' || patientid) AS case_id, receivedate AS received, TRUE AS stored, safetyreportid, death FROM reports
  UNION ALL
  SELECT 'r' || rid, 'i' || safetyreportid, CASE WHEN regexp_full_match(receivedate, '[0-9]{8}') THEN TRY_STRPTIME(receivedate, '%Y%m%d')::DATE END, FALSE,
         safetyreportid, TRY_CAST(seriousnessdeath AS INTEGER) FROM raw),
raw_drugs AS (
  SELECT rid, STRING_SPLIT(TRIM(REGEXP_REPLACE(UPPER(d.medicinalproduct), '[^\p{L}\p{N}]+', ' ', 'g')), ' ') AS w
  FROM (SELECT rid, UNNEST(patient.drug) AS d FROM raw) WHERE d.medicinalproduct IS NOT NULL),
drug_rows AS (
  SELECT 's' || patientid AS rid, drug_short_name FROM report_drugs
  UNION ALL
  SELECT 'r' || rid, COALESCE(a.phrase, b.phrase, c.phrase) FROM raw_drugs
  LEFT JOIN names a ON a.phrase = w[1] LEFT JOIN names b ON b.phrase = w[1] || ' ' || w[2]
  LEFT JOIN names c ON c.phrase = w[1] || ' ' || w[2] || ' ' || w[3]),
effect_rows AS (
  SELECT 's' || patientid AS rid, side_effect FROM report_effects
  UNION ALL
  SELECT 'r' || rid, NULLIF(UPPER(TRIM(e.reactionmeddrapt)), '') FROM (SELECT rid, UNNEST(patient.reaction) AS e FROM raw))"""

# Each case by its latest versions only, among stored reports and among all records.
SIGNAL_CHANGES_SQL = _with(_CTE_DRUG_MAP, _CTE_REPORT_DRUGS, _CTE_REPORT_EFFECTS, _CTE_RECORDS) + r"""
, sides AS (SELECT 'before' AS side UNION ALL SELECT 'after'),
latest AS (
  SELECT side, rid, case_id FROM sides, records WHERE side = 'after' OR stored
  QUALIFY RANK() OVER (PARTITION BY side, case_id ORDER BY received DESC NULLS LAST) = 1),
cd AS (SELECT DISTINCT side, case_id, drug_short_name FROM latest JOIN drug_rows USING (rid) WHERE drug_short_name <> ''),
ce AS (SELECT DISTINCT side, case_id, side_effect FROM latest JOIN effect_rows USING (rid) WHERE side_effect IS NOT NULL),
uni AS (SELECT side, case_id FROM cd INTERSECT SELECT side, case_id FROM ce),
ud AS (SELECT cd.* FROM cd JOIN uni USING (side, case_id)),
ue AS (SELECT ce.* FROM ce JOIN uni USING (side, case_id)),
t AS (
  SELECT side, drug_short_name, side_effect, a, n_x - a AS b, n_e - a AS c, n - n_x - n_e + a AS d, n
  FROM (SELECT side, drug_short_name, side_effect, COUNT(*) AS a FROM ud JOIN ue USING (side, case_id) GROUP BY 1, 2, 3)
  JOIN (SELECT side, drug_short_name, COUNT(*) AS n_x FROM ud GROUP BY 1, 2) USING (side, drug_short_name)
  JOIN (SELECT side, side_effect, COUNT(*) AS n_e FROM ue GROUP BY 1, 2) USING (side, side_effect)
  JOIN (SELECT side, COUNT(*) AS n FROM uni GROUP BY 1) USING (side)),
s AS (
  SELECT *, a >= 3 AND prr >= 2 AND n * POWER(ABS(a::DOUBLE * d - b::DOUBLE * c) - n / 2, 2) / ((a + b)::DOUBLE * (c + d) * (a + c) * (b + d)) >= 4 AS signal
  FROM (SELECT *, CASE WHEN c > 0 THEN (a / (a + b)) / (c / (c + d)) END AS prr FROM t)),
x AS (SELECT * FROM s WHERE side = 'before'),
y AS (SELECT * FROM s WHERE side = 'after')
SELECT COALESCE(x.drug_short_name, y.drug_short_name) AS drug_short_name, COALESCE(x.side_effect, y.side_effect) AS side_effect,
       CASE WHEN x.signal AND y.signal THEN 'kept' WHEN y.signal THEN 'new' ELSE 'lapsed' END AS status,
       COALESCE(x.a, 0) AS a_before, x.prr AS prr_before, COALESCE(y.a, 0) AS a_after, y.prr AS prr_after
FROM x FULL JOIN y ON x.drug_short_name = y.drug_short_name AND x.side_effect = y.side_effect
WHERE COALESCE(x.signal, FALSE) OR COALESCE(y.signal, FALSE)"""

_ADDED = "LIST_SORT(LIST_FILTER({a}, lambda x: NOT LIST_CONTAINS({b}, x)))"

CASE_REVISIONS_SQL = _with(_CTE_DRUG_MAP, _CTE_REPORT_DRUGS, _CTE_REPORT_EFFECTS, _CTE_RECORDS) + r"""
, v AS (
  SELECT r.safetyreportid, r.received, COALESCE(BOOL_OR(r.death = 1), FALSE) AS death,
         COALESCE(LIST(DISTINCT d.drug_short_name) FILTER (WHERE d.drug_short_name <> ''), []) AS drugs,
         COALESCE(LIST(DISTINCT e.side_effect) FILTER (WHERE e.side_effect IS NOT NULL), []) AS effects
  FROM records r LEFT JOIN drug_rows d USING (rid) LEFT JOIN effect_rows e USING (rid)
  WHERE r.safetyreportid IS NOT NULL GROUP BY 1, 2),
s AS (
  SELECT *, LAG(drugs) OVER w AS old_drugs, LAG(effects) OVER w AS old_effects, LAG(death) OVER w AS old_death, LAG(received) OVER w AS previous_receivedate
  FROM v WINDOW w AS (PARTITION BY safetyreportid ORDER BY received NULLS FIRST))
SELECT safetyreportid, received AS receivedate, previous_receivedate,
       """ + _ADDED.format(a="drugs", b="old_drugs") + " AS added_drugs, " + _ADDED.format(a="old_drugs", b="drugs") + r""" AS removed_drugs,
       """ + _ADDED.format(a="effects", b="old_effects") + " AS added_effects, " + _ADDED.format(a="old_effects", b="effects") + r""" AS removed_effects,
       death AND NOT old_death AS death_added
FROM s WHERE old_drugs IS NOT NULL"""

REPORTING_SURGES_SQL = _BASE + r"""
, dated AS (SELECT patientid, DATE_TRUNC('month', receivedate)::DATE AS month FROM reports JOIN uni USING (patientid) WHERE receivedate IS NOT NULL),
m AS (SELECT drug_short_name, side_effect, month, COUNT(*) AS reports FROM ud JOIN ue USING (patientid) JOIN dated USING (patientid) GROUP BY 1, 2, 3),
e AS (
  SELECT a.*, (SELECT COALESCE(SUM(b.reports), 0) FROM m b WHERE b.drug_short_name = a.drug_short_name AND b.side_effect = a.side_effect
               AND b.month < a.month AND b.month >= a.month - INTERVAL 12 MONTH) / 12 AS expected FROM m a WHERE a.reports >= 5)
SELECT drug_short_name, side_effect, month, reports, expected, CASE WHEN expected > 0 THEN reports / expected END AS ratio
FROM e WHERE reports > expected + 3 * SQRT(expected) AND month >= (SELECT MIN(month) FROM dated) + INTERVAL 12 MONTH"""

CLASS_EFFECTS_SQL = PRR_SIGNALS_SQL.replace("\nSELECT *, COALESCE(", "\n, sig AS (SELECT *, COALESCE(") + r""")
, classes AS (
  SELECT DISTINCT UPPER(TRIM(d.pharm_class_cs)) AS pharm_class, m.drug_short_name
  FROM drugs d JOIN drug_map m USING (drug_id) WHERE TRIM(d.pharm_class_cs) <> '' AND m.drug_short_name IN (SELECT drug_short_name FROM ud)),
n AS (SELECT pharm_class, COUNT(*) AS drugs FROM classes GROUP BY 1),
f AS (
  SELECT pharm_class, side_effect, LIST(drug_short_name ORDER BY drug_short_name) AS signal_drugs
  FROM sig JOIN classes USING (drug_short_name) WHERE signal GROUP BY 1, 2)
SELECT pharm_class, side_effect, drugs, signal_drugs, LEN(signal_drugs) / drugs AS share,
       LEN(signal_drugs) >= 2 AND 2 * LEN(signal_drugs) >= drugs AS class_effect
FROM f JOIN n USING (pharm_class)"""
