"""Expected-result SQL (DuckDB dialect) for the jobs that follow scores over time."""

from __future__ import annotations

from boxscore.plans.answers_sql import ANSWERED_EXPR, FISCAL_YEAR, GOAL_DOMAINS_CTE, GOAL_LINES_CTE, TOP_BOX_EXPR
from boxscore.plans.scores_sql import REPORTABLE, REPORTABLE_CTE, SCORE

# First run over a folder, after the last month's cut-off.
MONTHLY_SCORE_RELEASE_SQL = f"""WITH {GOAL_LINES_CTE}, {GOAL_DOMAINS_CTE},
da AS (
  SELECT survey_id, question_key, service_code, value, received_date, discharge_date, account_key,
         patient_key, physician_key, department_key, {ANSWERED_EXPR} AS answered,
         {TOP_BOX_EXPR} AS top_box,
         min(loaded_at) AS first_loaded_at
  FROM ia GROUP BY ALL
),
dt AS (
  SELECT *, first_loaded_at < last_day(received_date) + INTERVAL 30 DAY AS in_time FROM da
),
g AS (
  SELECT gl.fiscal_year, CAST(month(dt.received_date) AS INTEGER) AS month, gl.department_id,
         gd.goal_domain,
         CAST(coalesce(sum(top_box) FILTER (in_time), 0) AS BIGINT) AS published_top_box,
         CAST(coalesce(sum(answered) FILTER (in_time), 0) AS BIGINT) AS published_answered,
         CAST(sum(top_box) AS BIGINT) AS top_box, CAST(sum(answered) AS BIGINT) AS answered
  FROM dt
  JOIN gl ON gl.survey_id = dt.survey_id AND gl.department_key = dt.department_key
         AND gl.fiscal_year = {FISCAL_YEAR.format(d='dt.received_date')}
  JOIN gd ON gd.question_key = dt.question_key
  WHERE {REPORTABLE}
  GROUP BY 1, 2, 3, 4
),
s AS (
  SELECT *, {SCORE.format(t='published_top_box', a='published_answered')} AS published_score,
         {SCORE.format(t='top_box', a='answered')} AS score
  FROM g
)
SELECT fiscal_year, month, department_id, goal_domain, published_top_box, published_answered,
       published_score, top_box, answered, score, score - published_score AS score_change
FROM s"""

SCORE_ALERTS_SQL = f"""WITH {REPORTABLE_CTE},
g AS (
  SELECT year, month, department_id, goal_domain, CAST(sum(top_box) AS HUGEINT) AS t,
         CAST(sum(answered) AS HUGEINT) AS n
  FROM ra GROUP BY year, month, department_id, goal_domain HAVING sum(answered) > 0
),
b AS (
  SELECT g.year, g.month, g.department_id, g.goal_domain, g.t, g.n,
         CAST(coalesce(sum(p.t), 0) AS HUGEINT) AS bt, CAST(coalesce(sum(p.n), 0) AS HUGEINT) AS bn
  FROM g LEFT JOIN g p
    ON p.department_id IS NOT DISTINCT FROM g.department_id AND p.goal_domain = g.goal_domain
   AND 12 * (g.year - p.year) + g.month - p.month BETWEEN 1 AND 12
  GROUP BY g.year, g.month, g.department_id, g.goal_domain, g.t, g.n
)
SELECT year, month, department_id, goal_domain, CAST(t AS BIGINT) AS top_box,
       CAST(n AS BIGINT) AS answered, {SCORE.format(t='t', a='n')} AS score,
       CAST(bt AS BIGINT) AS baseline_top_box, CAST(bn AS BIGINT) AS baseline_answered,
       CASE WHEN bn = 0 OR n * bt < 5 * bn OR n * (bn - bt) < 5 * bn THEN NULL
            WHEN (t * bn - bt * n) * (t * bn - bt * n) <= 9 * n * bt * (bn - bt) THEN 'none'
            WHEN t * bn > bt * n THEN 'above' ELSE 'below' END AS signal
FROM b"""
