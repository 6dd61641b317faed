"""Reference SQL (DuckDB dialect) for the legacy-rate lookups and the web request jobs."""

from sidefx.operators.rates_sql import _CTE_DRUG_MAP, _CTE_COHORT, _CTE_RATES, _CTE_SUPPORTED, _CTE_TOP, _with

_SLUG = r"REGEXP_REPLACE(REGEXP_REPLACE(LOWER({x}), '[^\p{{L}}\p{{N}}]+', '_', 'g'), '^_+|_+$', '', 'g')"

# One row per (slug, drug, effect): the largest patient_count, then side_effect_count, wins.
_CTE_LEGACY = r"""
legacy_keyed AS (
  SELECT indication_single_term, NULLIF(UPPER(TRIM(drug_short_name)), '') AS drug_short_name,
         NULLIF(UPPER(TRIM(side_effect)), '') AS side_effect, side_effect_count, patient_count, side_effect_prob
  FROM legacy_rates),
imported AS (
  SELECT *, CASE WHEN patient_count <> 0 THEN ((20000 * side_effect_count + patient_count) // (2 * patient_count)) / 10000.0 END
            AS effect_proportion
  FROM legacy_keyed
  QUALIFY ROW_NUMBER() OVER (PARTITION BY indication_single_term, drug_short_name, side_effect
                             ORDER BY patient_count DESC NULLS LAST, side_effect_count DESC NULLS LAST,
                                      side_effect_prob DESC NULLS LAST) = 1)"""

# Requests: URL-decoded, normalised indication; normalised lists; the first problem found.
_CTE_PARSED = r"""
raw_req AS (
  SELECT request_id, route, received_at,
         NULLIF(UPPER(TRIM(url_decode(REPLACE(indication_param, '+', ' ')))), '') AS indication,
         route IN ('recommendation', 'comparison') AS needs,
         COALESCE(json_valid(body), FALSE) AS is_json,
         CASE WHEN json_valid(body) THEN body END AS jbody
  FROM effect_requests),
typed_req AS (SELECT *, COALESCE(json_type(jbody) = 'OBJECT', FALSE) AS is_obj, CASE WHEN json_type(jbody) = 'OBJECT' THEN jbody END AS body
              FROM raw_req),
lists AS (
  SELECT *,
    CASE WHEN needs AND is_obj THEN
      CASE route WHEN 'recommendation' THEN
             CASE WHEN json_type(json_extract(body, '$.list')) = 'ARRAY' THEN json_extract_string(body, '$.list[*]') END
           ELSE CASE WHEN json_type(json_extract(body, '$.rankedSideEffects')) = 'ARRAY'
                     THEN json_extract_string(body, '$.rankedSideEffects[*]') END END END AS e_raw,
    CASE WHEN route = 'comparison' AND is_obj AND json_type(json_extract(body, '$.drugList')) = 'ARRAY'
         THEN json_extract_string(body, '$.drugList[*]') END AS d_raw
  FROM typed_req),
parsed AS (
  SELECT request_id, route, received_at, indication,
         LIST_FILTER(LIST_TRANSFORM(e_raw, lambda x: NULLIF(UPPER(TRIM(x)), '')), lambda x: x IS NOT NULL) AS effects,
         LIST_FILTER(LIST_TRANSFORM(d_raw, lambda x: NULLIF(UPPER(TRIM(x)), '')), lambda x: x IS NOT NULL) AS drugs,
         CASE WHEN indication IS NULL THEN 'no_indication'
              WHEN needs AND NOT is_obj THEN 'bad_json'
              WHEN needs AND (e_raw IS NULL OR (route = 'comparison' AND d_raw IS NULL)) THEN 'missing_list'
              WHEN needs AND (LEN(LIST_FILTER(e_raw, lambda x: NULLIF(UPPER(TRIM(x)), '') IS NOT NULL)) = 0
                              OR (route = 'comparison' AND LEN(LIST_FILTER(d_raw, lambda x: NULLIF(UPPER(TRIM(x)), '') IS NOT NULL)) = 0))
                   THEN 'empty_list' END AS error
  FROM lists),
valid_req AS (
  SELECT *, """ + _SLUG.format(x="indication") + r""" AS slug FROM parsed WHERE error IS NULL)"""

_CTE_RANKS = r"""
rec AS (SELECT * FROM valid_req WHERE route = 'recommendation'),
listed AS (SELECT request_id, indication, slug, UNNEST(effects) AS side_effect, UNNEST(GENERATE_SERIES(1, LEN(effects))) AS pos FROM rec),
ranks AS (SELECT request_id, indication, slug, side_effect, MAX(pos) AS r FROM listed GROUP BY ALL)"""

IMPORT_LEGACY_RATES_SQL = _with(_CTE_LEGACY) + r"""
SELECT indication_single_term, drug_short_name, side_effect, side_effect_count, patient_count, side_effect_prob, effect_proportion
FROM imported"""

PARSE_REQUESTS_SQL = _with(_CTE_PARSED) + r"""
SELECT request_id, route, timezone('UTC', received_at) AS received_at, indication,
       CASE WHEN route IN ('recommendation', 'comparison') THEN effects END AS effects,
       CASE WHEN route = 'comparison' THEN drugs END AS drugs,
       error IS NULL AS valid, error
FROM parsed"""

RECOMMEND_DRUGS_SQL = _with(_CTE_LEGACY, _CTE_PARSED, _CTE_RANKS) + r"""
, scores AS (
  SELECT k.request_id, k.indication, i.drug_short_name, SUM(i.effect_proportion / k.r) AS score
  FROM ranks k JOIN imported i ON i.indication_single_term = k.slug AND i.side_effect = k.side_effect
  WHERE i.effect_proportion IS NOT NULL GROUP BY 1, 2, 3)
SELECT request_id, indication, CAST(ROW_NUMBER() OVER (PARTITION BY request_id ORDER BY ROUND(score, 9), drug_short_name) AS INTEGER) AS rank,
       drug_short_name, score FROM scores"""

SERVE_RECOMMENDATIONS_SQL = RECOMMEND_DRUGS_SQL.replace(
    "\nSELECT request_id, indication, CAST(ROW_NUMBER()", "\n, ranked AS (SELECT request_id, indication, CAST(ROW_NUMBER()"
) + r""")
, name_lists AS (SELECT request_id, LIST(drug_short_name ORDER BY rank) AS names FROM ranked GROUP BY 1)
SELECT r.request_id, COALESCE(to_json(l.names)::VARCHAR, '[]') AS ranking_json,
       COALESCE(to_json(l.names[1:4])::VARCHAR, '[]') AS best_four_json
FROM rec r LEFT JOIN name_lists l USING (request_id)"""

_CTE_COMPARE = r"""
cmp AS (SELECT * FROM valid_req WHERE route = 'comparison'),
eff AS (SELECT request_id, slug, UNNEST(effects) AS side_effect, UNNEST(GENERATE_SERIES(1, LEN(effects))) AS epos FROM cmp),
drg AS (SELECT request_id, UNNEST(drugs) AS drug_short_name, UNNEST(GENERATE_SERIES(1, LEN(drugs))) AS dpos FROM cmp),
cells AS (
  SELECT e.request_id, e.epos, e.side_effect, d.dpos, d.drug_short_name, i.effect_proportion, i.side_effect IS NOT NULL AS has_row
  FROM eff e JOIN drg d USING (request_id)
  LEFT JOIN imported i ON i.indication_single_term = e.slug AND i.drug_short_name = d.drug_short_name AND i.side_effect = e.side_effect),
present AS (
  SELECT request_id, epos, ROW_NUMBER() OVER (PARTITION BY request_id ORDER BY epos) AS effect_position
  FROM cells GROUP BY 1, 2 HAVING BOOL_OR(has_row)),
table_rows AS (
  SELECT c.request_id, CAST(p.effect_position AS INTEGER) AS effect_position, c.side_effect, CAST(c.dpos AS INTEGER) AS drug_position,
         c.drug_short_name, CAST(ROUND_EVEN(COALESCE(c.effect_proportion, 0.0) * 100 * 10, 0) / 10 AS VARCHAR) AS percent
  FROM cells c JOIN present p USING (request_id, epos))"""

COMPARE_DRUGS_SQL = _with(_CTE_LEGACY, _CTE_PARSED, _CTE_COMPARE) + r"""
SELECT request_id, effect_position, side_effect, drug_position, drug_short_name, percent FROM table_rows"""

SERVE_COMPARISONS_SQL = _with(_CTE_LEGACY, _CTE_PARSED, _CTE_COMPARE) + r"""
, rowz AS (
  SELECT request_id, effect_position, LIST_CONCAT([side_effect], LIST(percent ORDER BY drug_position)) AS row
  FROM table_rows GROUP BY request_id, effect_position, side_effect),
body AS (SELECT request_id, LIST(row ORDER BY effect_position) AS rows FROM rowz GROUP BY 1)
SELECT c.request_id,
       to_json(LIST_CONCAT([LIST_CONCAT(['SIDE EFFECT'], c.drugs)], COALESCE(b.rows, [])))::VARCHAR AS response_json
FROM cmp c LEFT JOIN body b USING (request_id)"""

_CTE_EFFECT_LISTS = r"""
totals AS (
  SELECT indication_single_term, side_effect, SUM(side_effect_prob) AS total FROM imported
  WHERE side_effect NOT IN ('DRUG INEFFECTIVE', 'COMPLETED SUICIDE', 'DRUG INTERACTION', 'DEPRESSION')
    AND side_effect_prob IS NOT NULL GROUP BY 1, 2),
top15 AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY indication_single_term ORDER BY ROUND(total, 9) DESC, side_effect) AS rank
  FROM totals QUALIFY rank <= 15),
effect_lists AS (SELECT indication_single_term, to_json(LIST(side_effect ORDER BY rank))::VARCHAR AS effects_json FROM top15 GROUP BY 1)"""

SERVE_EFFECT_LISTS_SQL = _with(_CTE_LEGACY, _CTE_PARSED, _CTE_EFFECT_LISTS) + r"""
SELECT v.request_id, COALESCE(l.effects_json, '[]') AS effects_json
FROM valid_req v LEFT JOIN effect_lists l ON l.indication_single_term = v.slug WHERE v.route = 'effect_list'"""

REQUEST_USAGE_SQL = _with(_CTE_LEGACY, _CTE_PARSED) + r"""
, slugs AS (SELECT DISTINCT indication_single_term FROM imported)
SELECT CAST(timezone('UTC', p.received_at) AS DATE) AS day, p.route, COUNT(*) AS requests,
       COUNT(*) FILTER (WHERE p.error IS NULL) AS valid,
       COUNT(DISTINCT p.indication) FILTER (WHERE p.error IS NULL) AS indications,
       COUNT(*) FILTER (WHERE p.error IS NULL AND s.indication_single_term IS NULL) AS unknown
FROM parsed p LEFT JOIN slugs s ON s.indication_single_term = """ + _SLUG.format(x="p.indication") + r"""
GROUP BY 1, 2"""

TOP_REQUESTED_EFFECTS_SQL = _with(_CTE_LEGACY, _CTE_PARSED, _CTE_RANKS) + r"""
, per AS (SELECT request_id, side_effect, MAX(pos) AS r, MIN(pos) AS first_pos FROM listed GROUP BY 1, 2),
totals AS (SELECT side_effect, COUNT(*) AS requests, COUNT(*) FILTER (WHERE first_pos = 1) AS first_choice, SUM(1.0 / r) AS weight
           FROM per GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY ROUND(weight, 9) DESC, side_effect) AS INTEGER) AS rank, side_effect, requests, first_choice, weight
FROM totals"""

RECOMMEND_FROM_BUILT_RATES_SQL = _with(_CTE_DRUG_MAP, _CTE_TOP, _CTE_SUPPORTED, _CTE_COHORT, _CTE_RATES, _CTE_LEGACY, _CTE_PARSED, _CTE_RANKS) + r"""
, scores AS (
  SELECT k.request_id, k.indication, t.drug_short_name,
         SUM(((20000 * t.side_effect_count + t.patient_count) // (2 * t.patient_count)) / 10000.0 / k.r) AS score
  FROM ranks k JOIN rates t ON t.indication = k.indication AND t.side_effect = k.side_effect GROUP BY 1, 2, 3)
SELECT request_id, indication, CAST(ROW_NUMBER() OVER (PARTITION BY request_id ORDER BY ROUND(score, 9), drug_short_name) AS INTEGER) AS rank,
       drug_short_name, score FROM scores"""

SINGLE_DRUG_RATES_SQL = _with(_CTE_LEGACY) + r"""
, rows AS (
  SELECT drug_short_name, side_effect, effect_proportion FROM imported
  WHERE indication_single_term = 'hypertension' AND drug_short_name = 'MERVICETRAN'
    AND side_effect IN ('NAUSEA', 'DIZZINESS', 'HEADACHE', 'DRUG INEFFECTIVE', 'FATIGUE'))
SELECT CAST(ROW_NUMBER() OVER (ORDER BY effect_proportion DESC NULLS LAST, side_effect) AS INTEGER) AS position,
       drug_short_name, side_effect, effect_proportion FROM rows"""

DRUG_PROFILES_SQL = _with(_CTE_LEGACY) + r"""
, listed AS (SELECT * FROM (VALUES ('MERVICETRAN', 1), ('BROPEPHENTEX', 2), ('SOLIVEXOR', 3)) v(drug_short_name, drug_position))
SELECT CAST(l.drug_position AS INTEGER) AS drug_position, i.drug_short_name,
       CAST(ROW_NUMBER() OVER (PARTITION BY i.drug_short_name ORDER BY i.effect_proportion DESC NULLS LAST, i.side_effect) AS INTEGER) AS rank,
       i.side_effect, i.effect_proportion
FROM imported i JOIN listed l USING (drug_short_name)
WHERE i.indication_single_term = 'hypertension' QUALIFY rank <= 5"""

COMPARE_INDICATIONS_SQL = _with(_CTE_LEGACY) + r"""
SELECT side_effect, indication_single_term, effect_proportion,
       COUNT(*) OVER (PARTITION BY side_effect) AS slugs,
       effect_proportion - AVG(effect_proportion) OVER (PARTITION BY side_effect) AS spread
FROM imported WHERE drug_short_name = 'MERVICETRAN'"""

DRUG_SIMILARITY_SQL = _with(_CTE_LEGACY) + r"""
, v AS (SELECT indication_single_term, drug_short_name, side_effect, COALESCE(effect_proportion, 0) AS v FROM imported
        WHERE COALESCE(effect_proportion, 0) <> 0),
nv AS (SELECT indication_single_term, drug_short_name, SQRT(SUM(v * v)) AS nv FROM v GROUP BY 1, 2),
dots AS (SELECT a.indication_single_term, a.drug_short_name AS d1, b.drug_short_name AS d2, SUM(a.v * b.v) AS dot
         FROM v a JOIN v b ON a.indication_single_term = b.indication_single_term AND a.side_effect = b.side_effect
          AND a.drug_short_name <> b.drug_short_name GROUP BY 1, 2, 3),
sims AS (SELECT d.indication_single_term, d.d1, d.d2, d.dot / (n1.nv * n2.nv) AS similarity FROM dots d
         JOIN nv n1 ON n1.indication_single_term = d.indication_single_term AND n1.drug_short_name = d.d1
         JOIN nv n2 ON n2.indication_single_term = d.indication_single_term AND n2.drug_short_name = d.d2)
SELECT indication_single_term, d1 AS drug_short_name,
       CAST(ROW_NUMBER() OVER (PARTITION BY indication_single_term, d1 ORDER BY ROUND(similarity, 9) DESC, d2) AS INTEGER) AS rank,
       d2 AS neighbour, similarity
FROM sims WHERE similarity > 0 QUALIFY rank <= 5"""

RECOMMEND_ALL_DRUGS_SQL = _with(_CTE_LEGACY, _CTE_PARSED, _CTE_RANKS) + r"""
, every AS (
  SELECT DISTINCT k.request_id, k.indication, k.slug, i.drug_short_name FROM ranks k JOIN imported i ON i.indication_single_term = k.slug),
scores AS (
  SELECT e.request_id, e.indication, e.drug_short_name, COALESCE(SUM(i.effect_proportion / k.r), 0) AS score,
         CAST(COUNT(i.effect_proportion) AS INTEGER) AS reported_effects
  FROM every e JOIN ranks k USING (request_id)
  LEFT JOIN imported i ON i.indication_single_term = e.slug AND i.drug_short_name = e.drug_short_name AND i.side_effect = k.side_effect
  GROUP BY 1, 2, 3)
SELECT request_id, indication, CAST(ROW_NUMBER() OVER (PARTITION BY request_id ORDER BY ROUND(score, 9), drug_short_name) AS INTEGER) AS rank,
       drug_short_name, score, reported_effects FROM scores"""

RATES_BY_CONDITION_SQL = r"""
WITH listed AS (
  SELECT NULLIF(UPPER(TRIM(indication)), '') AS indication, indication_single_term AS slug FROM condition_slugs),
aliases AS (
  SELECT indication, slug FROM listed WHERE indication IS NOT NULL AND slug IS NOT NULL
  UNION SELECT indication, """ + _SLUG.format(x="indication") + r""" FROM listed WHERE indication IS NOT NULL),
rates AS (SELECT * FROM legacy_rates UNION ALL SELECT * FROM archived_rates)
SELECT a.indication, NULLIF(UPPER(TRIM(drug_short_name)), '') AS drug_short_name, NULLIF(UPPER(TRIM(side_effect)), '') AS side_effect,
       side_effect_count, patient_count,
       CASE WHEN patient_count <> 0 THEN ((20000 * side_effect_count + patient_count) // (2 * patient_count)) / 10000.0 END AS effect_proportion
FROM rates r JOIN aliases a ON a.slug = r.indication_single_term
QUALIFY ROW_NUMBER() OVER (PARTITION BY a.indication, NULLIF(UPPER(TRIM(drug_short_name)), ''), NULLIF(UPPER(TRIM(side_effect)), '')
                           ORDER BY patient_count DESC NULLS LAST, side_effect_count DESC NULLS LAST) = 1"""

RECONCILE_RATES_SQL = _with(_CTE_DRUG_MAP, _CTE_TOP, _CTE_SUPPORTED, _CTE_COHORT, _CTE_RATES, _CTE_LEGACY) + r"""
, built AS (SELECT *, ((20000 * side_effect_count + patient_count) // (2 * patient_count)) / 10000.0 AS built_proportion, TRUE AS b FROM rates),
old AS (SELECT *, TRUE AS o FROM imported)
SELECT COALESCE(b.indication_single_term, o.indication_single_term) AS indication_single_term, b.indication,
       COALESCE(b.drug_short_name, o.drug_short_name) AS drug_short_name, COALESCE(b.side_effect, o.side_effect) AS side_effect,
       CASE WHEN b AND o THEN 'both' WHEN o THEN 'legacy_only' ELSE 'built_only' END AS status,
       o.effect_proportion AS legacy_proportion, built_proportion, built_proportion - o.effect_proportion AS difference
FROM built b FULL JOIN old o ON b.indication_single_term = o.indication_single_term
 AND b.drug_short_name = o.drug_short_name AND b.side_effect = o.side_effect"""
