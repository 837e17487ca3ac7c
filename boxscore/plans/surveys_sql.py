"""Expected-result SQL (DuckDB dialect) for the survey-grain jobs."""

from __future__ import annotations

from boxscore.plans.answers_sql import (
    FISCAL_YEAR, INSTRUMENT_CTE, SURVEY_AGES_SQL, SURVEY_UNITS_CTE, TOP_BOX_EXPR,
)

SURVEY_HEADERS_SQL = f"""WITH {INSTRUMENT_CTE}, {SURVEY_UNITS_CTE},
ages AS ({SURVEY_AGES_SQL}),
excluded AS (
  SELECT DISTINCT r.survey_id FROM responses r JOIN questions q USING (question_key)
  WHERE q.variable_name = 'ADJSAMP' AND lower(rtrim(r.value)) = 'not included'
),
h AS (
  SELECT survey_id,
         list(DISTINCT received_date) FILTER (received_date IS NOT NULL) AS rd,
         list(DISTINCT discharge_date) FILTER (discharge_date IS NOT NULL) AS dd,
         list(DISTINCT account_key) FILTER (account_key IS NOT NULL) AS ak,
         list(DISTINCT patient_key) FILTER (patient_key IS NOT NULL) AS pk,
         list(DISTINCT physician_key) FILTER (physician_key IS NOT NULL) AS yk,
         list(DISTINCT department_key) FILTER (department_key IS NOT NULL) AS dk,
         count(DISTINCT question_key) FILTER (value IS NOT NULL) AS questions_answered,
         min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
  FROM ia GROUP BY survey_id
)
SELECT h.survey_id,
       CASE WHEN len(rd) = 1 THEN rd[1] END AS received_date,
       CASE WHEN len(dd) = 1 THEN dd[1] END AS discharge_date,
       CASE WHEN len(ak) = 1 THEN ak[1] END AS account_key,
       CASE WHEN len(pk) = 1 THEN pk[1] END AS patient_key,
       CASE WHEN len(yk) = 1 THEN yk[1] END AS physician_key,
       CASE WHEN len(dk) = 1 THEN dk[1] END AS department_key,
       coalesce(greatest(len(rd), len(dd), len(ak), len(pk), len(yk), len(dk)) > 1, false)
         AS conflicting,
       (SELECT string_agg(DISTINCT unit, ',' ORDER BY unit) FROM su
        WHERE su.survey_id = h.survey_id) AS units,
       ages.reported_age, ages.pediatric, h.survey_id IN (SELECT survey_id FROM excluded) AS adjusted_out,
       questions_answered, first_loaded_at, last_loaded_at
FROM h JOIN ages ON ages.survey_id = h.survey_id"""

RATING_DRIVERS_SQL = f"""WITH {INSTRUMENT_CTE},
m AS (
  SELECT survey_id, {FISCAL_YEAR.format(d='received_date')} AS fiscal_year, question_key,
         max({TOP_BOX_EXPR}) AS mark
  FROM ia WHERE value IS NOT NULL AND question_key <> 4
  GROUP BY 1, 2, 3 HAVING min({TOP_BOX_EXPR}) = max({TOP_BOX_EXPR})
)
SELECT q.fiscal_year, q.question_key, count(*) AS n, CAST(sum(q.mark) AS BIGINT) AS n_top,
       avg(r.mark) FILTER (q.mark = 1) AS rating_if_top,
       avg(r.mark) FILTER (q.mark = 0) AS rating_if_not,
       CASE WHEN min(q.mark) < max(q.mark) AND min(r.mark) < max(r.mark)
            THEN round(corr(q.mark, r.mark), 6) END AS correlation
FROM m q JOIN m r ON r.survey_id = q.survey_id AND r.fiscal_year = q.fiscal_year
WHERE r.question_key = 17 AND q.question_key <> 17
GROUP BY q.fiscal_year, q.question_key"""
