"""Expected-result SQL (DuckDB dialect) for comparisons of departments and for answers over time."""

from __future__ import annotations

from boxscore.plans.answers_sql import INSTRUMENT_CTE, TOP_BOX_EXPR
from boxscore.plans.scores_sql import REPORTABLE, REPORTABLE_CTE, SCORE
from boxscore.plans.surveys_sql import SURVEY_HEADERS_SQL

SCORECARD_ROLLUP_SQL = f"""WITH {REPORTABLE_CTE},
numbered AS (SELECT *, row_number() OVER () AS answer FROM da),
rows AS (
  SELECT a.answer, a.survey_id, gl.fiscal_year, CAST(month(a.received_date) AS INTEGER) AS month, gd.goal_domain,
         gl.goal_service_line, gl.department_id, gl.unit, CAST(a.value IS NOT NULL AS INTEGER) AS answered,
         {TOP_BOX_EXPR.replace('question_key', 'a.question_key').replace('value', 'a.value')} AS top_box
  FROM numbered a
  JOIN gl ON gl.survey_id = a.survey_id AND gl.department_key = a.department_key
         AND gl.fiscal_year = year(a.received_date + INTERVAL 6 MONTH)
  JOIN gd ON gd.question_key = a.question_key
  WHERE {REPORTABLE}
),
levels AS (
  SELECT DISTINCT 'organisation' AS level, NULL AS goal_service_line, CAST(NULL AS BIGINT) AS department_id,
         NULL AS unit, answer, survey_id, fiscal_year, month, goal_domain, answered, top_box FROM rows
  UNION ALL SELECT DISTINCT 'service line', goal_service_line, NULL, NULL, answer, survey_id, fiscal_year, month,
         goal_domain, answered, top_box FROM rows
  UNION ALL SELECT DISTINCT 'department', goal_service_line, department_id, NULL, answer, survey_id, fiscal_year, month,
         goal_domain, answered, top_box FROM rows
  UNION ALL SELECT DISTINCT 'unit', goal_service_line, department_id, unit, answer, survey_id, fiscal_year, month,
         goal_domain, answered, top_box FROM rows
),
periods AS (
  SELECT *, false AS whole_year, month AS period FROM levels
  UNION ALL SELECT *, true, NULL FROM levels
),
g AS (
  SELECT level, goal_service_line, department_id, unit, fiscal_year, whole_year, period AS month, goal_domain,
         sum(top_box) AS t, sum(answered) AS a, count(DISTINCT survey_id) AS n
  FROM periods GROUP BY ALL
)
SELECT level, goal_service_line, department_id, unit, fiscal_year, whole_year, month, goal_domain,
       CAST(t AS BIGINT) AS top_box, CAST(a AS BIGINT) AS answered, {SCORE.format(t='t', a='a')} AS score, n
FROM g"""

ANSWER_HISTORY_SQL = f"""WITH {INSTRUMENT_CTE},
loads AS (SELECT survey_id, question_key, loaded_at, max(value) AS value FROM ia GROUP BY ALL),
marked AS (
  SELECT *, row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w AS new
  FROM loads WINDOW w AS (PARTITION BY survey_id, question_key ORDER BY loaded_at)
)
SELECT survey_id, question_key, CAST(row_number() OVER w AS INTEGER) AS version, value, loaded_at AS valid_from,
       lead(loaded_at) OVER w AS valid_to
FROM marked WHERE new WINDOW w AS (PARTITION BY survey_id, question_key ORDER BY loaded_at)"""

RETURN_VISITS_SQL = f"""WITH headers AS ({SURVEY_HEADERS_SQL}),
stays AS (
  SELECT * FROM headers WHERE discharge_date IS NOT NULL
    AND department_key IN (SELECT department_key FROM departments)
    AND patient_key IN (SELECT patient_key FROM patients)
),
marks AS (
  SELECT survey_id, max(top) AS mark
  FROM (SELECT survey_id, {TOP_BOX_EXPR} AS top FROM responses
        WHERE question_key = 17 AND lower(rtrim(service_code)) = 'in' AND value IS NOT NULL)
  GROUP BY survey_id HAVING min(top) = max(top)
),
judged AS (
  SELECT s.*, m.mark, EXISTS (SELECT 1 FROM stays r WHERE r.patient_key = s.patient_key
    AND r.discharge_date > s.discharge_date AND r.discharge_date <= s.discharge_date + 30) AS returned
  FROM stays s LEFT JOIN marks m ON m.survey_id = s.survey_id
)
SELECT CAST(year(discharge_date + INTERVAL 6 MONTH) AS INTEGER) AS fiscal_year, department_key, count(*) AS stays,
       count(*) FILTER (returned) AS returned, avg(mark) FILTER (returned) AS rating_if_returned,
       avg(mark) FILTER (NOT returned) AS rating_if_not
FROM judged GROUP BY 1, 2"""
