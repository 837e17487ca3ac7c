"""Expected-result SQL (DuckDB dialect) for the score and volume jobs, with their default parameters."""

from __future__ import annotations

from boxscore.config import EVENT_TYPE
from boxscore.plans.answers_sql import (
    ANSWERED_EXPR, CROSSWALK_CTE, FISCAL_YEAR, GOAL_DOMAINS_CTE, GOAL_LINES_CTE, INSTRUMENT_CTE,
    SURVEY_UNITS_CTE,
    TOP_BOX_EXPR, _WE, _WS,
)
from boxscore.plans.defaults import AS_OF
from boxscore.plans.goals_sql import (
    GOAL_LEAF_KEY, GOALS_CTE, IS_LEAF, IS_LINE, LEAF_KEY, UNIT_RESOLUTION_ROWS, _resolution_ctes,
)

FY = FISCAL_YEAR.format(d="received_date")
REPORTABLE = ("gd.goal_domain IS NOT NULL "
              "AND lower(rtrim(gd.goal_domain)) <> 'additional questions about your care'")
RANGE = f"received_date BETWEEN DATE '2018-07-01' AND DATE '{AS_OF.isoformat()}' - 1"

# De-duplicated answers combined with attribution and domain rows, with flags.
REPORTABLE_CTE = f"""{GOAL_LINES_CTE}, {GOAL_DOMAINS_CTE},
da AS (
  SELECT survey_id, question_key, service_code, value, received_date, discharge_date,
         account_key, patient_key, physician_key, department_key
  FROM ia GROUP BY ALL
),
ra AS (
  SELECT da.survey_id, da.question_key, da.value, da.received_date, gl.fiscal_year,
         CAST(year(da.received_date) AS INTEGER) AS year,
         CAST(month(da.received_date) AS INTEGER) AS month,
         gl.unit, gl.survey_service_line, gl.department_id, gl.department_name,
         gl.goal_service_line, gd.domain, gd.goal_domain, gd.question_text,
         {ANSWERED_EXPR.replace('value', 'da.value')} AS answered,
         {TOP_BOX_EXPR.replace('question_key', 'da.question_key').replace('value', 'da.value')}
           AS top_box
  FROM da
  JOIN gl ON gl.survey_id = da.survey_id AND gl.fiscal_year = {FISCAL_YEAR.format(d='da.received_date')}
         AND gl.department_key = da.department_key
  JOIN gd ON gd.question_key = da.question_key
  WHERE {REPORTABLE}
)"""

THOUSANDTHS = "CASE WHEN {a} > 0 THEN (2000 * {t} + {a}) // (2 * {a}) END"
SCORE = "CAST(" + THOUSANDTHS + " / 1000.0 AS DECIMAL(10,3))"

MONTHLY_TOP_BOX_TOTALS_SQL = f"""WITH {REPORTABLE_CTE}
SELECT fiscal_year, year, month, goal_service_line, department_id, goal_domain,
       CAST(sum(top_box) AS BIGINT) AS top_box, CAST(sum(answered) AS BIGINT) AS answered,
       CAST(count(DISTINCT survey_id) AS BIGINT) AS n
FROM ra WHERE fiscal_year >= 2019
GROUP BY fiscal_year, year, month, goal_service_line, department_id, goal_domain"""

POOLED_SCORES_SQL = f"""WITH {REPORTABLE_CTE},
g AS (SELECT fiscal_year, month, department_id, goal_domain, sum(top_box) AS t,
             sum(answered) AS a, count(*) AS n
      FROM ra WHERE fiscal_year IN (2019, 2020)
      GROUP BY fiscal_year, month, department_id, goal_domain)
SELECT fiscal_year, month, department_id, goal_domain, CAST(t AS BIGINT) AS top_box,
       CAST(a AS BIGINT) AS answered, {SCORE.format(t='t', a='a')} AS score,
       CAST(n AS BIGINT) AS n
FROM g"""

QUESTION_AVERAGED_SCORES_SQL = f"""WITH {REPORTABLE_CTE},
pq AS (SELECT fiscal_year, month, department_id, goal_domain, question_key,
              {THOUSANDTHS.format(t='sum(top_box)', a='sum(answered)')} AS th,
              count(DISTINCT survey_id) AS qn
       FROM ra WHERE fiscal_year IN (2019, 2020)
       GROUP BY fiscal_year, month, department_id, goal_domain, question_key)
SELECT fiscal_year, month, department_id, goal_domain,
       CAST(CASE WHEN count(th) > 0 THEN ((1000 * sum(th)) // count(th)) / 1000000.0 END
            AS DECIMAL(10,6)) AS averaged_score,
       CAST(max(qn) AS BIGINT) AS averaged_n
FROM pq GROUP BY fiscal_year, month, department_id, goal_domain"""

SELECTION_FILTER_SQL = f"""SELECT * FROM ({MONTHLY_TOP_BOX_TOTALS_SQL}) m
WHERE lower(rtrim(goal_service_line)) IN ('medical subspecialties', 'neurosciences')
  AND department_id IN (10100011, 10100130, 10100613, 10101651)"""

SELECTION_LIST_SQL = f"""WITH {GOAL_LINES_CTE}
SELECT goal_service_line,
       string_agg(CAST(department_id AS VARCHAR), ',' ORDER BY department_id) AS departments,
       CAST(count(*) AS BIGINT) AS n_departments
FROM (SELECT DISTINCT goal_service_line, department_id FROM gl WHERE department_id IS NOT NULL)
GROUP BY goal_service_line"""

# Answers combined with their goal key (text department id, goal unit).
KEYED_CTE = f"""{_resolution_ctes('>= 2018')},
res AS ({UNIT_RESOLUTION_ROWS}),
ka AS (
  SELECT ia.survey_id, ia.question_key, ia.value, ia.received_date, gl.fiscal_year, gl.unit,
         coalesce(cw.cw_unit, 'Unknown') AS goal_unit, gl.survey_service_line,
         gl.goal_service_line,
         coalesce(CAST(gl.department_id AS VARCHAR), 'Unknown') AS department_id,
         gd.domain, gd.goal_domain
  FROM ia
  JOIN gl ON gl.survey_id = ia.survey_id AND gl.fiscal_year = {FISCAL_YEAR.format(d='ia.received_date')}
         AND gl.department_key = ia.department_key
  JOIN gd ON gd.question_key = ia.question_key
  LEFT JOIN cw ON cw.cw_year = gl.fiscal_year AND cw.cw_dept = gl.department_id
)"""

KEY_MATCH = """res.fiscal_year = ka.fiscal_year AND res.unit = ka.unit AND res.goal_unit = ka.goal_unit
  AND res.survey_service_line = ka.survey_service_line
  AND res.goal_service_line = ka.goal_service_line AND res.department_id = ka.department_id
  AND res.goal_domain IS NOT DISTINCT FROM ka.goal_domain"""

KD_TOP = TOP_BOX_EXPR.replace("question_key", "kd.question_key").replace("value", "kd.value")
KD_ANSWERED = ANSWERED_EXPR.replace("value", "kd.value")

SCORE_VS_GOAL_SQL = f"""WITH {KEYED_CTE},
x AS (
  SELECT DISTINCT survey_id, question_key, service_code, value, received_date, discharge_date,
         account_key, patient_key, physician_key, department_key
  FROM ia WHERE {FY} IN (2018, 2019, 2020)
),
kd AS (
  SELECT x.survey_id, x.question_key, x.value, x.received_date, gl.fiscal_year, gl.unit,
         coalesce(cw.cw_unit, 'Unknown') AS goal_unit, gl.survey_service_line,
         gl.goal_service_line,
         coalesce(CAST(gl.department_id AS VARCHAR), 'Unknown') AS department_id,
         gd.goal_domain
  FROM x
  JOIN gl ON gl.survey_id = x.survey_id AND gl.fiscal_year = {FISCAL_YEAR.format(d='x.received_date')}
         AND gl.department_key = x.department_key
  JOIN gd ON gd.question_key = x.question_key
  LEFT JOIN cw ON cw.cw_year = gl.fiscal_year AND cw.cw_dept = gl.department_id
  WHERE {REPORTABLE}
)
SELECT kd.fiscal_year, CAST(month(kd.received_date) AS INTEGER) AS month, kd.goal_unit,
       kd.department_id, kd.goal_service_line, kd.goal_domain, res.goal,
       CAST(sum({KD_TOP}) AS BIGINT) AS top_box,
       CAST(sum({KD_ANSWERED}) AS BIGINT) AS answered,
       {SCORE.format(t=f"sum({KD_TOP})", a=f"sum({KD_ANSWERED})")} AS score,
       CAST(count(*) AS BIGINT) AS n
FROM kd JOIN res ON {KEY_MATCH.replace('ka.', 'kd.')}
WHERE NOT (kd.fiscal_year = 2020 AND kd.department_id = 'Unknown')
GROUP BY kd.fiscal_year, month, kd.goal_unit, kd.department_id, kd.goal_service_line,
         kd.goal_domain, res.goal"""

RESPONSE_DRILLDOWN_SQL = f"""WITH {GOAL_DOMAINS_CTE}, {SURVEY_UNITS_CTE},
ia AS (SELECT * FROM responses
       WHERE lower(rtrim(service_code)) = 'in'
         AND question_key IN (SELECT question_key FROM gd)),
da AS (SELECT survey_id, question_key, service_code, value, received_date, discharge_date,
              account_key, patient_key, physician_key, department_key
       FROM ia WHERE {FY} = 2020 GROUP BY ALL)
SELECT da.survey_id, da.question_key, da.value, da.received_date, su.unit, q.domain,
       d.department_name,
       {ANSWERED_EXPR.replace('value', 'da.value')} AS answered,
       {TOP_BOX_EXPR.replace('question_key', 'da.question_key').replace('value', 'da.value')}
         AS top_box
FROM da
JOIN (SELECT DISTINCT question_key, domain FROM gd
      WHERE lower(rtrim(domain)) = 'communication') q ON q.question_key = da.question_key
JOIN departments d ON d.department_key = da.department_key
                  AND lower(rtrim(d.department_name)) = 'cedar 9 med surg'
JOIN su ON su.survey_id = da.survey_id"""

REPORTING_DIMENSION_SQL = f"""WITH {GOAL_LINES_CTE}, {GOAL_DOMAINS_CTE}
SELECT DISTINCT gl.fiscal_year, CAST(month(ia.received_date) AS INTEGER) AS month,
       gl.goal_service_line, gl.department_id, gl.department_name, gd.goal_domain,
       gd.question_text
FROM ia
JOIN gl ON gl.survey_id = ia.survey_id AND gl.fiscal_year = {FISCAL_YEAR.format(d='ia.received_date')}
       AND gl.department_key = ia.department_key
JOIN gd ON gd.question_key = ia.question_key
WHERE ia.{RANGE} AND {REPORTABLE}
  AND lower(rtrim(gl.goal_service_line)) IN ('medical subspecialties', 'neurosciences')"""

DEPARTMENT_PICKLIST_SQL = f"""WITH {GOAL_LINES_CTE}
SELECT DISTINCT gl.department_id, gl.department_name, gl.goal_service_line AS service_line
FROM ia
JOIN gl ON gl.survey_id = ia.survey_id AND gl.fiscal_year = {FISCAL_YEAR.format(d='ia.received_date')}
       AND gl.department_key = ia.department_key
WHERE ia.{RANGE} AND gl.fiscal_year >= 2019 AND ia.question_key <> 4"""

# -- volumes and audits -------------------------------------------------------

FM = "CAST(((month(received_date) + 5) % 12) + 1 AS INTEGER)"

DEPARTMENT_VOLUME_SQL = f"""WITH {GOAL_LINES_CTE}
SELECT gl.fiscal_year, CAST(month(ia.received_date) AS INTEGER) AS month,
       gl.survey_service_line, gl.unit, gl.department_id, gl.department_name,
       CAST(count(DISTINCT ia.survey_id) AS BIGINT) AS n
FROM ia
JOIN gl ON gl.survey_id = ia.survey_id AND gl.fiscal_year = {FISCAL_YEAR.format(d='ia.received_date')}
       AND gl.department_key = ia.department_key
WHERE ia.{RANGE}
GROUP BY ALL"""

WINDOW_YEAR = (f"ia.received_date BETWEEN DATE '{_WS}' AND DATE '{_WE}' "
               f"AND {FISCAL_YEAR.format(d='ia.received_date')} = 2019")

SERVICE_LINE_VOLUME_SQL = f"""WITH {GOAL_LINES_CTE}
SELECT gl.fiscal_year, 'Q' || quarter(ia.received_date) AS quarter_name,
       monthname(ia.received_date) AS month_name, gl.goal_service_line,
       CAST(count(DISTINCT ia.survey_id) AS BIGINT) AS n
FROM ia
JOIN gl ON gl.survey_id = ia.survey_id AND gl.fiscal_year = {FISCAL_YEAR.format(d='ia.received_date')}
       AND gl.department_key = ia.department_key
WHERE {WINDOW_YEAR}
GROUP BY ALL"""

VOLUME_CROSSTAB_SQL = f"""WITH {GOAL_LINES_CTE}
SELECT gl.goal_service_line,
       CAST(count(DISTINCT CASE WHEN month(ia.received_date) = 7 THEN ia.survey_id END) AS BIGINT) AS fm_1,
       CAST(count(DISTINCT CASE WHEN month(ia.received_date) = 8 THEN ia.survey_id END) AS BIGINT) AS fm_2,
       CAST(count(DISTINCT CASE WHEN month(ia.received_date) = 9 THEN ia.survey_id END) AS BIGINT) AS fm_3
FROM ia
JOIN gl ON gl.survey_id = ia.survey_id AND gl.fiscal_year = {FISCAL_YEAR.format(d='ia.received_date')}
       AND gl.department_key = ia.department_key
WHERE {WINDOW_YEAR}
GROUP BY gl.goal_service_line"""

LATE_ANSWER_AUDIT_SQL = f"""WITH {INSTRUMENT_CTE},
l AS (SELECT *, CAST(floor(date_diff('second', CAST(received_date AS TIMESTAMP), loaded_at)
                           / 86400.0) AS INTEGER) AS lag FROM ia)
SELECT {FY} AS fiscal_year, {FM} AS fiscal_month,
       CAST(sum(CASE WHEN lag > 30 THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
       CAST(count(DISTINCT CASE WHEN lag > 30 THEN survey_id END) AS BIGINT) AS late_surveys,
       CAST(count(*) AS BIGINT) AS all_rows, max(lag) AS max_lag_days
FROM l GROUP BY 1, 2"""

DUPLICATE_ANSWER_AUDIT_SQL = f"""WITH {INSTRUMENT_CTE}
SELECT survey_id, question_key, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS BIGINT)
         AS n_values,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM (SELECT survey_id, question_key, value, loaded_at FROM ia
      UNION ALL SELECT survey_id, question_key, value, loaded_at FROM responses WHERE question_key = 96)
GROUP BY survey_id, question_key HAVING count(*) > 1"""

SURVEY_COUNT_RECONCILIATION_SQL = f"""WITH {INSTRUMENT_CTE},
{SURVEY_UNITS_CTE},
m AS (SELECT DISTINCT survey_id, {FY} AS fiscal_year, {FM} AS fiscal_month FROM ia),
f AS (SELECT survey_id,
             max(CASE WHEN account_key = -1 THEN 1 ELSE 0 END) AS no_account,
             max(CASE WHEN department_key NOT IN (SELECT department_key FROM departments)
                      THEN 1 ELSE 0 END) AS unknown_department
      FROM ia GROUP BY survey_id),
u AS (SELECT DISTINCT survey_id FROM responses WHERE question_key = 96 AND value IS NOT NULL),
two AS (SELECT survey_id FROM su GROUP BY survey_id HAVING count(*) >= 2)
SELECT m.fiscal_year, m.fiscal_month, CAST(count(*) AS BIGINT) AS surveys,
       CAST(sum(CASE WHEN u.survey_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS no_unit,
       CAST(sum(CASE WHEN two.survey_id IS NULL THEN 0 ELSE 1 END) AS BIGINT) AS two_units,
       CAST(sum(f.no_account) AS BIGINT) AS no_account,
       CAST(sum(f.unknown_department) AS BIGINT) AS unknown_department
FROM m JOIN f ON f.survey_id = m.survey_id
LEFT JOIN u ON u.survey_id = m.survey_id
LEFT JOIN two ON two.survey_id = m.survey_id
GROUP BY m.fiscal_year, m.fiscal_month"""

RECEIVED_DATE_COVERAGE_SQL = f"""WITH {INSTRUMENT_CTE}
SELECT DISTINCT received_date FROM ia
WHERE received_date BETWEEN DATE '{_WS}' AND DATE '{_WE}'
  AND question_key IN (SELECT question_key FROM questions)"""

IN_EFFECT = "ka.received_date BETWEEN DATE '2019-07-01' AND DATE '2020-06-30'"
DISPLAY_UNIT = "CASE WHEN lower(rtrim(ka.unit)) = 'shrtstay' THEN 'SSU' ELSE ka.unit END"

UNIT_GOALS_IN_EFFECT_SQL = f"""WITH {KEYED_CTE}
SELECT DISTINCT ka.goal_service_line AS service_line, ka.department_id, {DISPLAY_UNIT} AS unit,
       ka.domain, ka.goal_domain, res.goal
FROM ka JOIN res ON {KEY_MATCH}
WHERE {IN_EFFECT} AND res.goal IS NOT NULL AND ka.domain IS NOT NULL"""

SERVICE_LINE_GOALS_IN_EFFECT_SQL = f"""WITH {_resolution_ctes('>= 2018')},
ka AS (
  SELECT ia.received_date, gl.fiscal_year, gl.unit, gl.goal_service_line, a.domain,
         CASE ia.question_key WHEN 7 THEN 'Quietness' WHEN 6 THEN 'Cleanliness'
              ELSE a.domain END AS goal_domain
  FROM ia
  JOIN gl ON gl.survey_id = ia.survey_id AND gl.fiscal_year = {FISCAL_YEAR.format(d='ia.received_date')}
         AND gl.department_key = ia.department_key
  JOIN (SELECT DISTINCT q.question_key, a.domain, a.question_text FROM questions q
        LEFT JOIN (SELECT DISTINCT question_key, domain, question_text FROM question_attrs) a
          ON a.question_key = q.question_key) a ON a.question_key = ia.question_key
)
SELECT DISTINCT ka.goal_service_line AS service_line, {DISPLAY_UNIT} AS unit, ka.domain,
       ka.goal_domain, line.goal
FROM ka JOIN line ON line.y = ka.fiscal_year AND line.lk = lower(rtrim(ka.goal_service_line))
                 AND line.dk = lower(rtrim(ka.goal_domain))
WHERE {IN_EFFECT} AND line.goal IS NOT NULL AND ka.domain IS NOT NULL"""

RESPONSES_MISSING_GOALS_SQL = f"""WITH {KEYED_CTE}
SELECT ka.survey_id, ka.question_key, ka.fiscal_year, ka.goal_unit, ka.department_id,
       ka.goal_service_line, ka.goal_domain
FROM ka JOIN res ON {KEY_MATCH}
WHERE ka.received_date BETWEEN DATE '{_WS}' AND DATE '{_WE}'
  AND ka.fiscal_year BETWEEN 2018 AND 2020 AND ka.question_key <> 4
  AND res.goal_level = 'none' AND ka.goal_domain IS NOT NULL
  AND lower(rtrim(ka.goal_domain)) <> 'additional questions about your care'"""

# -- ingest and the final results of the streaming jobs ------------------------

INGEST_RESPONSES_SQL = f"""
SELECT r.*, {FY} AS fiscal_year FROM responses r
WHERE survey_id IS NOT NULL AND question_key IS NOT NULL AND received_date IS NOT NULL
  AND question_key IN (SELECT question_key FROM questions)
  AND received_date BETWEEN DATE '2017-07-01' AND DATE '2022-06-30'"""

RESPONSE_STREAM_SCORING_SQL = f"""WITH {INSTRUMENT_CTE},
d AS (SELECT DISTINCT survey_id, question_key, service_code, value, received_date,
             discharge_date, account_key, patient_key, physician_key, department_key FROM ia)
SELECT survey_id, question_key, service_code, value, received_date, department_key,
       {ANSWERED_EXPR} AS answered, {TOP_BOX_EXPR} AS top_box
FROM d"""

STREAMING_DAILY_VOLUME_SQL = f"""WITH {INSTRUMENT_CTE},
d AS (SELECT DISTINCT survey_id, question_key, service_code, value, received_date,
             discharge_date, account_key, patient_key, physician_key, department_key FROM ia)
SELECT received_date, CAST(count(DISTINCT survey_id) AS BIGINT) AS n_surveys,
       CAST(count(*) AS BIGINT) AS n_answers
FROM d GROUP BY received_date"""

GOAL_ATTAINMENT_SQL = f"""SELECT fiscal_year, month, goal_unit, department_id, goal_service_line,
       goal_domain, goal, score, n, CAST(score - goal AS DECIMAL(5,3)) AS gap,
       score >= goal AS met
FROM ({SCORE_VS_GOAL_SQL}) s
WHERE score IS NOT NULL AND goal IS NOT NULL"""

# -- scored answers and the score comparison ------------------------------------

_BAND = """CASE
    WHEN da.question_key = 17 THEN CASE
      WHEN lower(rtrim(da.value)) IN ('0-worst possible', '1', '2') THEN 'Very Poor'
      WHEN lower(rtrim(da.value)) IN ('3', '4') THEN 'Poor'
      WHEN lower(rtrim(da.value)) IN ('5', '6') THEN 'Average'
      WHEN lower(rtrim(da.value)) IN ('7', '8') THEN 'Good'
      WHEN lower(rtrim(da.value)) IN ('9', '10-best possible') THEN 'Very Good'
      ELSE NULL END
    WHEN da.question_key = 4 THEN da.value
    WHEN lower(rtrim(da.value)) = '1' THEN 'Very Poor'
    WHEN lower(rtrim(da.value)) = '2' THEN 'Poor'
    WHEN lower(rtrim(da.value)) = '3' THEN 'Average'
    WHEN lower(rtrim(da.value)) = '4' THEN 'Good'
    WHEN lower(rtrim(da.value)) = '5' THEN 'Very Good'
    ELSE da.value END"""

SCORED_CTES = f"""{GOAL_LINES_CTE}, {CROSSWALK_CTE},
gdv AS (
  SELECT DISTINCT q.question_key, q.variable_name, a.domain,
         CASE q.question_key WHEN 7 THEN 'Quietness' WHEN 6 THEN 'Cleanliness'
              WHEN 2412 THEN 'Pain Management' WHEN 2414 THEN 'Pain Management'
              ELSE a.domain END AS goal_domain,
         a.question_text
  FROM questions q
  LEFT JOIN (SELECT DISTINCT question_key, domain, question_text FROM question_attrs) a
    ON a.question_key = q.question_key
  WHERE q.question_key IN (SELECT DISTINCT question_key FROM ia)
),
ages AS (
  SELECT survey_id, max(value) AS reported_age FROM responses
  WHERE question_key = 4 AND account_key > 0 AND value IS NOT NULL GROUP BY survey_id
),
da AS (
  SELECT DISTINCT survey_id, question_key, service_code, value, received_date, discharge_date,
         account_key, patient_key, physician_key, department_key FROM ia
)"""

SCORED_RESPONSES_SQL = f"""WITH {SCORED_CTES}
SELECT da.survey_id, da.account_key, da.received_date, da.discharge_date, gl.fiscal_year,
       ph.physician_name, ph.physician_department, ph.physician_division,
       gl.survey_service_line, gl.unit, coalesce(cw.cw_unit, 'Unknown') AS goal_unit,
       gl.department_id, gl.department_name, gl.goal_service_line, da.value,
       {ANSWERED_EXPR.replace('value', 'da.value')} AS answered, gdv.domain, gdv.goal_domain,
       {_BAND} AS response_band,
       {TOP_BOX_EXPR.replace('question_key', 'da.question_key').replace('value', 'da.value')}
         AS top_box,
       gdv.variable_name, da.question_key, gdv.question_text, ac.record_number,
       ph.provider_number, p.last_name || ', ' || p.first_name AS patient_name, p.birth_date,
       CAST(floor((DATE '{AS_OF.isoformat()}' - p.birth_date) / 365.25) AS INTEGER) AS age,
       CAST(floor((da.received_date - p.birth_date) / 365.25) AS INTEGER) AS age_at_receipt,
       ag.reported_age,
       CASE WHEN lower(rtrim(p.sex)) = 'f' THEN 'Female'
            WHEN lower(rtrim(p.sex)) = 'm' THEN 'Male' ELSE 'Not Specified' END AS sex,
       CASE WHEN TRY_CAST(trim(ag.reported_age) AS INTEGER) < 18 THEN 1 ELSE 0 END AS pediatric
FROM da
JOIN gl ON gl.survey_id = da.survey_id
       AND gl.fiscal_year = {FISCAL_YEAR.format(d='da.received_date')}
       AND gl.department_key = da.department_key
LEFT JOIN cw ON cw.cw_year = gl.fiscal_year AND cw.cw_dept = gl.department_id
JOIN gdv ON gdv.question_key = da.question_key
LEFT JOIN ages ag ON ag.survey_id = da.survey_id
LEFT JOIN accounts ac ON ac.account_key = da.account_key
LEFT JOIN patients p ON p.patient_key = da.patient_key
LEFT JOIN physicians ph ON ph.physician_key = da.physician_key"""

SCORE_COMPARISON_SQL = f"""WITH {GOAL_LINES_CTE.replace("coalesce(u.unit, 'Other')", "coalesce(u.unit, 'Unknown')")},
{GOAL_DOMAINS_CTE}, {CROSSWALK_CTE},
da AS (
  SELECT DISTINCT survey_id, question_key, service_code, value, received_date, discharge_date,
         account_key, patient_key, physician_key, department_key FROM ia
  WHERE {FY} IN (2019, 2020)
),
ra AS (
  SELECT da.survey_id, da.question_key, gl.fiscal_year,
         CAST(month(da.received_date) AS INTEGER) AS month,
         monthname(da.received_date) AS month_name, gl.unit AS survey_unit,
         gl.survey_service_line, gl.department_id AS survey_department_id,
         gl.department_name AS survey_department_name, gd.goal_domain,
         coalesce(cw.cw_unit, 'Unknown') AS goal_unit, gl.goal_service_line, gl.department_id,
         gl.department_name,
         {ANSWERED_EXPR.replace('value', 'da.value')} AS answered,
         {TOP_BOX_EXPR.replace('question_key', 'da.question_key').replace('value', 'da.value')}
           AS top_box
  FROM da
  JOIN gl ON gl.survey_id = da.survey_id
         AND gl.fiscal_year = {FISCAL_YEAR.format(d='da.received_date')}
         AND gl.department_key = da.department_key
  LEFT JOIN cw ON cw.cw_year = gl.fiscal_year AND cw.cw_dept = gl.department_id
  JOIN gd ON gd.question_key = da.question_key
  WHERE {REPORTABLE}
),
pq AS (
  SELECT fiscal_year, month, month_name, survey_unit, survey_service_line,
         survey_department_id, survey_department_name, goal_domain, goal_unit,
         goal_service_line, department_id, department_name, question_key,
         sum(top_box) AS t, sum(answered) AS a, count(*) AS r,
         count(DISTINCT survey_id) AS qn,
         {THOUSANDTHS.format(t='sum(top_box)', a='sum(answered)')} AS th
  FROM ra GROUP BY ALL
)
SELECT fiscal_year, month, month_name, survey_unit, survey_service_line, survey_department_id,
       survey_department_name, goal_domain, goal_unit, goal_service_line, department_id,
       department_name, CAST(sum(t) AS BIGINT) AS top_box, CAST(sum(a) AS BIGINT) AS answered,
       {SCORE.format(t='sum(t)', a='sum(a)')} AS score, CAST(sum(r) AS BIGINT) AS n,
       CAST(CASE WHEN count(th) > 0 THEN ((1000 * sum(th)) // count(th)) / 1000000.0 END
            AS DECIMAL(10,6)) AS averaged_score,
       CAST(max(qn) AS BIGINT) AS averaged_n
FROM pq
GROUP BY fiscal_year, month, month_name, survey_unit, survey_service_line, survey_department_id,
         survey_department_name, goal_domain, goal_unit, goal_service_line, department_id,
         department_name"""

# -- the unit dashboard feed ------------------------------------------------------

_DISPLAY_UNIT = "CASE WHEN lower(rtrim(sc.unit)) = 'shrtstay' THEN 'SSU' ELSE sc.unit END"

# Member goals of the unit feed: leaf goal if any leaf row exists, else the line's.
_UNIT_MEMBER = f"""res AS (
  SELECT kh.*, leaf.goal FROM kh JOIN leaf ON leaf.y = kh.fiscal_year
    AND leaf.lk = {LEAF_KEY.format(t='kh')} AND leaf.dk = lower(rtrim(kh.goal_domain))
  WHERE kh.hit
  UNION ALL
  SELECT kh.*, line.goal FROM kh LEFT JOIN line ON line.y = kh.fiscal_year
    AND line.lk = lower(rtrim(kh.goal_service_line)) AND line.dk = lower(rtrim(kh.goal_domain))
  WHERE NOT kh.hit
),"""

# Member goals of the service-line feed: the line's goals, no fallback.
_LINE_MEMBER = """res AS (
  SELECT kk.*, line.goal FROM kk LEFT JOIN line ON line.y = kk.fiscal_year
    AND line.lk = lower(rtrim(kk.goal_service_line)) AND line.dk = lower(rtrim(kk.goal_domain))
),"""


def _feed_sql(level: str, line_column: str) -> str:
    """Expected rows of a dashboard feed: ``level`` 'unit' or 'service line'."""
    ctes = SCORED_CTES if level == "unit" else SCORED_CTES.replace(
        "              WHEN 2412 THEN 'Pain Management' WHEN 2414 THEN 'Pain Management'\n", "")
    member = _UNIT_MEMBER if level == "unit" else _LINE_MEMBER
    total_unit = "'All Units'" if level == "unit" else _DISPLAY_UNIT
    total_line = line_column if level == "unit" else "'All Service Lines'"
    return f"""WITH {ctes},
sc AS (
  SELECT da.survey_id, da.account_key, da.received_date, da.discharge_date, gl.fiscal_year,
         ph.physician_name, ph.physician_department, ph.physician_division,
         gl.survey_service_line, gl.unit, coalesce(cw.cw_unit, 'Unknown') AS goal_unit,
         gl.department_id, gl.goal_service_line, da.value,
         {ANSWERED_EXPR.replace('value', 'da.value')} AS answered, gdv.domain, gdv.goal_domain,
         {_BAND} AS response_band,
         {TOP_BOX_EXPR.replace('question_key', 'da.question_key').replace('value', 'da.value')}
           AS top_box,
         gdv.variable_name, da.question_key, gdv.question_text, ac.record_number,
         ph.provider_number, p.last_name || ', ' || p.first_name AS patient_name, p.birth_date,
         CAST(floor((DATE '{AS_OF.isoformat()}' - p.birth_date) / 365.25) AS INTEGER) AS age,
         CAST(floor((da.received_date - p.birth_date) / 365.25) AS INTEGER) AS age_at_receipt,
         ag.reported_age,
         CASE WHEN lower(rtrim(p.sex)) = 'f' THEN 'Female'
              WHEN lower(rtrim(p.sex)) = 'm' THEN 'Male' ELSE 'Not Specified' END AS sex,
         CASE WHEN TRY_CAST(trim(ag.reported_age) AS INTEGER) < 18 THEN 1 ELSE 0 END AS pediatric
  FROM da
  JOIN gl ON gl.survey_id = da.survey_id
         AND gl.fiscal_year = {FISCAL_YEAR.format(d='da.received_date')}
         AND gl.department_key = da.department_key
  LEFT JOIN cw ON cw.cw_year = gl.fiscal_year AND cw.cw_dept = gl.department_id
  JOIN gdv ON gdv.question_key = da.question_key
  LEFT JOIN ages ag ON ag.survey_id = da.survey_id
  LEFT JOIN accounts ac ON ac.account_key = da.account_key
  LEFT JOIN patients p ON p.patient_key = da.patient_key
  LEFT JOIN physicians ph ON ph.physician_key = da.physician_key
  WHERE da.received_date BETWEEN DATE '{_WS}' AND DATE '{_WE}'
),
kk AS (
  SELECT DISTINCT sc.fiscal_year, sc.unit, sc.goal_unit, sc.survey_service_line,
         sc.goal_service_line, coalesce(CAST(sc.department_id AS VARCHAR), 'Unknown')
           AS department_id, sc.goal_domain
  FROM sc WHERE sc.fiscal_year BETWEEN 2018 AND 2020
),
{GOALS_CTE},
leaf AS (SELECT DISTINCT fiscal_year AS y, {GOAL_LEAF_KEY} AS lk, lower(rtrim(domain)) AS dk, goal
         FROM goals WHERE fiscal_year BETWEEN 2018 AND 2020 AND {IS_LEAF}),
line AS (SELECT DISTINCT fiscal_year AS y, lower(rtrim(service_line)) AS lk,
                lower(rtrim(domain)) AS dk, goal
         FROM goals WHERE fiscal_year BETWEEN 2018 AND 2020 AND {IS_LINE}),
ov AS (SELECT DISTINCT fiscal_year AS y, lower(rtrim(domain)) AS dk, goal FROM goals
       WHERE fiscal_year BETWEEN 2018 AND 2020
         AND lower(rtrim(service_line)) = 'all service lines' AND {IS_LINE}),
kh AS (SELECT kk.*, EXISTS (SELECT 1 FROM leaf WHERE leaf.y = kk.fiscal_year
                              AND leaf.lk = {LEAF_KEY.format(t='kk')}
                              AND leaf.dk = lower(rtrim(kk.goal_domain))) AS hit FROM kk),
{member}
detail AS (
  SELECT sc.*, {_DISPLAY_UNIT} AS feed_unit, sc.{line_column} AS feed_line, res.goal
  FROM sc JOIN res ON res.fiscal_year = sc.fiscal_year AND res.unit = sc.unit
    AND res.goal_unit = sc.goal_unit AND res.survey_service_line = sc.survey_service_line
    AND res.goal_service_line = sc.goal_service_line
    AND res.department_id = coalesce(CAST(sc.department_id AS VARCHAR), 'Unknown')
    AND res.goal_domain IS NOT DISTINCT FROM sc.goal_domain
),
total AS (
  SELECT sc.*, {total_unit} AS feed_unit, {total_line} AS feed_line, ov.goal
  FROM sc LEFT JOIN ov ON ov.y = sc.fiscal_year AND ov.dk = lower(rtrim(sc.goal_domain))
),
answers AS (SELECT * FROM detail UNION ALL SELECT * FROM total),
wdays AS (SELECT CAST(unnest(generate_series(DATE '{_WS}', DATE '{_WE}', INTERVAL 1 DAY)) AS DATE) AS d),
cdays AS (SELECT CAST(unnest(generate_series(DATE '2017-07-01', DATE '2022-06-30', INTERVAL 1 DAY)) AS DATE) AS d),
holders AS (
  SELECT d AS event_date, CAST(NULL AS DATE) AS event_discharge_date FROM wdays
  WHERE d NOT IN (SELECT received_date FROM sc WHERE fiscal_year BETWEEN 2018 AND 2020)
  UNION ALL
  SELECT d, NULL FROM wdays WHERE d NOT IN (SELECT received_date FROM sc)
  UNION ALL
  SELECT NULL, d FROM cdays
  WHERE d NOT IN (SELECT discharge_date FROM sc WHERE discharge_date IS NOT NULL)
)
SELECT '{EVENT_TYPE}' AS event_type, survey_id, account_key,
       strftime(received_date, '%b %-d') AS period_label, received_date AS event_date,
       CASE WHEN discharge_date BETWEEN DATE '2017-07-01' AND DATE '2022-06-30'
            THEN discharge_date END AS event_discharge_date,
       fiscal_year, question_key, variable_name, question_text, domain, goal_domain,
       received_date, discharge_date, record_number, patient_name, sex, birth_date, age,
       age_at_receipt, reported_age, pediatric, provider_number, physician_name,
       physician_department, physician_division, CAST(goal AS DECIMAL(4,3)) AS goal,
       feed_unit AS unit, feed_line AS service_line, value, response_band, top_box,
       answered, 'Q' || quarter(received_date) AS quarter_name,
       monthname(received_date) AS month_name
FROM answers
UNION ALL
SELECT '{EVENT_TYPE}', NULL, NULL, strftime(event_date, '%b %-d'), event_date,
       event_discharge_date, {FISCAL_YEAR.format(d='event_date')}, NULL, NULL, NULL, NULL,
       NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, 0, NULL, NULL, NULL, NULL,
       NULL, NULL, NULL, NULL, NULL, NULL, NULL, 'Q' || quarter(event_date),
       monthname(event_date)
FROM holders"""



UNIT_FEED_SQL = _feed_sql("unit", "goal_service_line")
SERVICE_LINE_FEED_SQL = _feed_sql("service line", "goal_service_line")

# -- the response summary ------------------------------------------------------------

def _summary_sql(start: str, end: str, years: str, keep: str, with_year: bool) -> str:
    """Expected rows of a summary: both halves over [start, end], goal years ``years``."""
    year_col = "CAST(year(received_date) AS INTEGER) AS year," if with_year else ""
    group = "GROUP BY ALL" if with_year else (
        "GROUP BY fiscal_year, year(received_date), month(received_date), "
        "monthname(received_date), goal_service_line, department_id, department_name, unit, "
        "goal_domain, question_text, goal_unit, goal")
    return f"""WITH {SCORED_CTES},
sa AS (
  SELECT da.survey_id, da.received_date, gl.fiscal_year, gl.unit,
         coalesce(cw.cw_unit, 'Unknown') AS goal_unit, gl.survey_service_line,
         gl.goal_service_line, gl.department_id, gl.department_name, gdv.goal_domain,
         gdv.question_text,
         {ANSWERED_EXPR.replace('value', 'da.value')} AS answered,
         {TOP_BOX_EXPR.replace('question_key', 'da.question_key').replace('value', 'da.value')}
           AS top_box
  FROM da
  JOIN gl ON gl.survey_id = da.survey_id
         AND gl.fiscal_year = {FISCAL_YEAR.format(d='da.received_date')}
         AND gl.department_key = da.department_key
  LEFT JOIN cw ON cw.cw_year = gl.fiscal_year AND cw.cw_dept = gl.department_id
  JOIN gdv ON gdv.question_key = da.question_key
  WHERE da.received_date BETWEEN DATE '{start}' AND DATE '{end}'
    AND gdv.goal_domain IS NOT NULL
    AND lower(rtrim(gdv.goal_domain)) <> 'additional questions about your care'
),
kk AS (
  SELECT DISTINCT fiscal_year, unit, goal_unit, survey_service_line, goal_service_line,
         coalesce(CAST(department_id AS VARCHAR), 'Unknown') AS department_id, goal_domain
  FROM sa WHERE fiscal_year {years}
),
{GOALS_CTE},
leaf AS (SELECT DISTINCT fiscal_year AS y, {GOAL_LEAF_KEY} AS lk, lower(rtrim(domain)) AS dk, goal
         FROM goals WHERE fiscal_year {years} AND {IS_LEAF}),
line AS (SELECT DISTINCT fiscal_year AS y, lower(rtrim(service_line)) AS lk,
                lower(rtrim(domain)) AS dk, goal
         FROM goals WHERE fiscal_year {years} AND {IS_LINE}),
ov AS (SELECT DISTINCT fiscal_year AS y, lower(rtrim(domain)) AS dk, goal FROM goals
       WHERE fiscal_year {years} AND lower(rtrim(service_line)) = 'all service lines'
         AND {IS_LINE}),
kh AS (SELECT kk.*, EXISTS (SELECT 1 FROM leaf WHERE leaf.y = kk.fiscal_year
                              AND leaf.lk = {LEAF_KEY.format(t='kk')}
                              AND leaf.dk = lower(rtrim(kk.goal_domain))) AS hit FROM kk),
res AS (
  SELECT kh.*, leaf.goal FROM kh JOIN leaf ON leaf.y = kh.fiscal_year
    AND leaf.lk = {LEAF_KEY.format(t='kh')} AND leaf.dk = lower(rtrim(kh.goal_domain))
  WHERE kh.hit
  UNION ALL
  SELECT kh.*, line.goal FROM kh LEFT JOIN line ON line.y = kh.fiscal_year
    AND line.lk = lower(rtrim(kh.goal_service_line)) AND line.dk = lower(rtrim(kh.goal_domain))
  WHERE NOT kh.hit
),
halves AS (
  SELECT sa.survey_id, sa.received_date, sa.fiscal_year, sa.goal_service_line,
         sa.department_id, sa.department_name,
         CASE WHEN lower(rtrim(sa.unit)) = 'shrtstay' THEN 'SSU' ELSE sa.unit END AS unit,
         sa.goal_domain, sa.question_text,
         CASE WHEN sa.fiscal_year <= 2019 THEN sa.goal_unit END AS goal_unit,
         sa.top_box, sa.answered, res.goal
  FROM sa JOIN res ON res.fiscal_year = sa.fiscal_year AND res.unit = sa.unit
    AND res.goal_unit = sa.goal_unit AND res.survey_service_line = sa.survey_service_line
    AND res.goal_service_line = sa.goal_service_line
    AND res.department_id = coalesce(CAST(sa.department_id AS VARCHAR), 'Unknown')
    AND res.goal_domain IS NOT DISTINCT FROM sa.goal_domain
  UNION ALL
  SELECT sa.survey_id, sa.received_date, sa.fiscal_year, sa.goal_service_line,
         sa.department_id, sa.department_name, 'All Units', sa.goal_domain, sa.question_text,
         NULL, sa.top_box, sa.answered, ov.goal
  FROM sa LEFT JOIN ov ON ov.y = sa.fiscal_year AND ov.dk = lower(rtrim(sa.goal_domain))
)
SELECT '{EVENT_TYPE}' AS event_type, fiscal_year,
       {year_col} CAST(month(received_date) AS INTEGER) AS month,
       monthname(received_date) AS month_name, goal_service_line AS service_line, department_id,
       department_name, unit, goal_domain, question_text, goal_unit,
       CAST(sum(top_box) AS BIGINT) AS top_box, CAST(sum(answered) AS BIGINT) AS answered,
       CAST(count(DISTINCT survey_id) AS BIGINT) AS n, CAST(goal AS DECIMAL(4,3)) AS goal
FROM halves WHERE fiscal_year {keep}
{group}"""


RESPONSE_SUMMARY_SQL = _summary_sql("2018-07-01", "2019-12-31", ">= 2018", ">= 2019", True)
QUESTION_SUMMARY_SQL = _summary_sql(_WS, _WE, "BETWEEN 2018 AND 2020", "BETWEEN 2019 AND 2020",
                                    False)

# The candidate feed, by default, uses the freshly normalised goals: the unit feed's rows.
CANDIDATE_GOAL_FEED_SQL = UNIT_FEED_SQL

# The survey-attributed feed reports each answer's survey service line.
SURVEY_ATTRIBUTED_FEED_SQL = _feed_sql("unit", "survey_service_line")

TOTAL_MEMBER_COPY_SQL = UNIT_FEED_SQL.split(f"\nSELECT '{EVENT_TYPE}' AS event_type, survey_id,")[0] + """
SELECT survey_id, question_key, fiscal_year, received_date, received_date AS event_date,
       feed_unit AS unit, feed_line AS service_line, goal_domain, value, top_box, answered,
       CAST(goal AS DECIMAL(4,3)) AS goal
FROM answers WHERE fiscal_year BETWEEN 2018 AND 2020"""
