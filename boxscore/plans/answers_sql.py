"""Expected-result SQL (DuckDB dialect) for the answer-level jobs, with their default parameters.

Each constant states what one job in ``answers.py`` returns, written
independently of the DataFrame code, over views named after the input
tables.  The tests run both and compare the rows.
"""

from __future__ import annotations

from boxscore.plans.defaults import AS_OF

# The 50 instrument question keys (49 scored, plus 4 = age).
INSTRUMENT_KEYS = (
    "1, 2, 4, 5, 6, 7, 11, 14, 16, 17, 18, 24, 27, 28, 29, 30, 32, 33, 34, 37, 38, 84, 85, 86, "
    "87, 88, 89, 90, 92, 93, 99, 101, 105, 106, 108, 110, 112, 113, 126, 127, 130, 136, 288, "
    "482, 519, 521, 526, 1238, 2412, 2414"
)

INSTRUMENT_CTE = f"""
ia AS (
  SELECT * FROM responses
  WHERE lower(rtrim(service_code)) = 'in' AND question_key IN ({INSTRUMENT_KEYS})
)"""

TOP_BOX_EXPR = """CASE
  WHEN question_key IN (1, 2, 37, 38, 84, 85, 86, 87, 88, 89, 90, 92, 93, 105, 106, 113, 126,
                        127, 130, 136, 288, 482, 519, 521, 526, 1238)
       AND lower(rtrim(value)) = '5' THEN 1
  WHEN question_key = 17 AND lower(rtrim(value)) IN ('9', '10-best possible') THEN 1
  WHEN question_key IN (5, 6, 7, 11, 24, 27, 32, 33, 34, 99, 101, 108, 110, 112, 2412, 2414)
       AND lower(rtrim(value)) = 'always' THEN 1
  WHEN question_key = 18 AND lower(rtrim(value)) = 'definitely yes' THEN 1
  WHEN question_key IN (28, 29, 30) AND lower(rtrim(value)) = 'strongly agree' THEN 1
  WHEN question_key IN (14, 16) AND lower(rtrim(value)) = 'yes' THEN 1
  ELSE 0 END"""

ANSWERED_EXPR = "CASE WHEN value IS NULL THEN 0 ELSE 1 END"

FISCAL_YEAR = "CAST(year({d} + INTERVAL 6 MONTH) AS INTEGER)"

GOAL_DOMAINS_CTE = f"""
gd AS (
  SELECT DISTINCT q.question_key, a.domain,
         CASE q.question_key WHEN 7 THEN 'Quietness' WHEN 6 THEN 'Cleanliness'
              WHEN 2412 THEN 'Pain Management' WHEN 2414 THEN 'Pain Management'
              ELSE a.domain END AS goal_domain,
         a.question_text
  FROM questions q
  LEFT JOIN (SELECT DISTINCT question_key, domain, question_text FROM question_attrs) a
    ON a.question_key = q.question_key
  WHERE q.question_key IN ({INSTRUMENT_KEYS})
)"""

SURVEY_UNITS_CTE = """
unit_answers AS (
  SELECT DISTINCT survey_id,
         CASE WHEN lower(rtrim(value)) IN ('admt (closed)', 'er', 'admt', 'msic', 'msicu')
                THEN 'Other'
              WHEN lower(rtrim(value)) = 'nnicu' THEN 'NNIC'
              ELSE rtrim(value) END AS unit
  FROM responses WHERE question_key = 96 AND value IS NOT NULL
),
su AS (
  SELECT s.survey_id, coalesce(u.unit, 'Other') AS unit
  FROM (SELECT DISTINCT survey_id FROM responses) s
  LEFT JOIN unit_answers u ON u.survey_id = s.survey_id
)"""

SURVEY_LINES_CTE = SURVEY_UNITS_CTE + """,
unit_map AS (
  SELECT DISTINCT lower(rtrim(unit)) AS k, service_line FROM unit_service_lines
),
sl AS (
  SELECT DISTINCT su.survey_id, su.unit,
         CASE WHEN lower(rtrim(su.unit)) = 'obs' THEN 'Womens and Childrens'
              ELSE coalesce(m.service_line, 'Other') END AS survey_service_line
  FROM su LEFT JOIN unit_map m ON m.k = lower(rtrim(su.unit))
)"""

GOAL_LINES_CTE = INSTRUMENT_CTE + "," + SURVEY_LINES_CTE + f""",
answer_keys AS (
  SELECT DISTINCT survey_id, {FISCAL_YEAR.format(d='received_date')} AS fiscal_year,
         department_key
  FROM ia
),
gl AS (
  SELECT DISTINCT k.survey_id, k.fiscal_year, k.department_key, sl.unit,
         sl.survey_service_line, d.department_id, d.department_name,
         CASE WHEN l.service_line IS NULL THEN 'Unknown'
              WHEN lower(rtrim(l.service_line)) = 'unknown'
                   OR (lower(rtrim(l.service_line)) = 'transplant' AND k.fiscal_year = 2018)
                THEN sl.survey_service_line
              ELSE l.service_line END AS goal_service_line
  FROM answer_keys k
  JOIN sl ON sl.survey_id = k.survey_id
  LEFT JOIN departments d ON d.department_key = k.department_key
  LEFT JOIN (SELECT DISTINCT department_id, service_line FROM locations) l
    ON l.department_id = d.department_id
)"""

CROSSWALK_CTE = """
cw AS (
  SELECT DISTINCT fiscal_year AS cw_year,
         TRY_CAST(trim(department_id) AS BIGINT) AS cw_dept,
         coalesce(goal_unit, 'Unknown') AS cw_unit
  FROM unit_crosswalk
  WHERE TRY_CAST(trim(department_id) AS BIGINT) IS NOT NULL
)"""

RESPONSE_COLS = ("survey_id, question_key, service_code, value, received_date, discharge_date, "
                 "account_key, patient_key, physician_key, department_key, loaded_at")


def _window(as_of) -> tuple[str, str]:
    from boxscore.functions.dates import trailing_window
    s, e = trailing_window(as_of)
    return s.isoformat(), e.isoformat()


_WS, _WE = _window(AS_OF)

INSTRUMENT_ANSWERS_SQL = f"WITH {INSTRUMENT_CTE} SELECT {RESPONSE_COLS} FROM ia"

TOP_BOX_FLAGS_SQL = f"""WITH {INSTRUMENT_CTE}
SELECT survey_id, question_key, value, {ANSWERED_EXPR} AS answered, {TOP_BOX_EXPR} AS top_box
FROM ia"""

RESPONSE_BANDS_SQL = f"""WITH {INSTRUMENT_CTE}
SELECT survey_id, question_key, value,
  CASE
    WHEN question_key = 17 THEN CASE
      WHEN lower(rtrim(value)) IN ('0-worst possible', '1', '2') THEN 'Very Poor'
      WHEN lower(rtrim(value)) IN ('3', '4') THEN 'Poor'
      WHEN lower(rtrim(value)) IN ('5', '6') THEN 'Average'
      WHEN lower(rtrim(value)) IN ('7', '8') THEN 'Good'
      WHEN lower(rtrim(value)) IN ('9', '10-best possible') THEN 'Very Good'
      ELSE NULL END
    WHEN question_key = 4 THEN value
    WHEN lower(rtrim(value)) = '1' THEN 'Very Poor'
    WHEN lower(rtrim(value)) = '2' THEN 'Poor'
    WHEN lower(rtrim(value)) = '3' THEN 'Average'
    WHEN lower(rtrim(value)) = '4' THEN 'Good'
    WHEN lower(rtrim(value)) = '5' THEN 'Very Good'
    ELSE value END AS response_band
FROM ia"""

GOAL_DOMAINS_SQL = f"WITH {GOAL_DOMAINS_CTE} SELECT question_key, domain, goal_domain, question_text FROM gd"

SURVEY_UNITS_SQL = f"WITH {SURVEY_UNITS_CTE} SELECT survey_id, unit FROM su"

SURVEY_AGES_SQL = """WITH ages AS (
  SELECT survey_id, max(value) AS reported_age
  FROM responses WHERE question_key = 4 AND account_key > 0 AND value IS NOT NULL
  GROUP BY survey_id
)
SELECT s.survey_id, a.reported_age,
       CASE WHEN TRY_CAST(trim(a.reported_age) AS INTEGER) < 18 THEN 1 ELSE 0 END AS pediatric
FROM (SELECT DISTINCT survey_id FROM responses) s
LEFT JOIN ages a ON a.survey_id = s.survey_id"""

SURVEY_SERVICE_LINES_SQL = f"WITH {SURVEY_LINES_CTE} SELECT survey_id, unit, survey_service_line FROM sl"

GOAL_SERVICE_LINES_SQL = f"""WITH {GOAL_LINES_CTE}
SELECT DISTINCT survey_id, fiscal_year, unit, survey_service_line, department_id,
       goal_service_line
FROM gl"""

DEPARTMENT_GOAL_UNITS_SQL = f"""WITH {INSTRUMENT_CTE}, {CROSSWALK_CTE}
SELECT DISTINCT k.fiscal_year, k.department_key, d.department_id,
       coalesce(cw.cw_unit, 'Unknown') AS goal_unit
FROM (SELECT DISTINCT {FISCAL_YEAR.format(d='received_date')} AS fiscal_year, department_key
      FROM ia) k
LEFT JOIN departments d ON d.department_key = k.department_key
LEFT JOIN cw ON cw.cw_year = k.fiscal_year AND cw.cw_dept = d.department_id"""

DISTINCT_ANSWERS_SQL = f"""WITH {INSTRUMENT_CTE}
SELECT survey_id, question_key, service_code, value, received_date, discharge_date,
       account_key, patient_key, physician_key, department_key,
       min(loaded_at) AS first_loaded_at
FROM ia
GROUP BY ALL"""

PATIENT_DETAILS_SQL = f"""WITH {INSTRUMENT_CTE}
SELECT ia.survey_id, ia.question_key, a.record_number,
       p.last_name || ', ' || p.first_name AS patient_name, p.birth_date,
       CASE WHEN lower(rtrim(p.sex)) = 'f' THEN 'Female'
            WHEN lower(rtrim(p.sex)) = 'm' THEN 'Male'
            ELSE 'Not Specified' END AS sex,
       CAST(floor((DATE '{AS_OF.isoformat()}' - p.birth_date) / 365.25) AS INTEGER) AS age,
       CAST(floor((ia.received_date - p.birth_date) / 365.25) AS INTEGER) AS age_at_receipt
FROM ia
LEFT JOIN accounts a ON a.account_key = ia.account_key
LEFT JOIN patients p ON p.patient_key = ia.patient_key"""

TRAILING_WINDOW_ANSWERS_SQL = f"""WITH {INSTRUMENT_CTE}
SELECT {RESPONSE_COLS} FROM ia
WHERE received_date BETWEEN DATE '{_WS}' AND DATE '{_WE}'"""

DATE_RANGE_ANSWERS_SQL = f"""WITH {INSTRUMENT_CTE}
SELECT {RESPONSE_COLS} FROM ia
WHERE received_date BETWEEN DATE '2018-07-01' AND DATE '{AS_OF.isoformat()}' - 1
  AND {FISCAL_YEAR.format(d='received_date')} >= 2019"""

REPORTABLE_DOMAIN_ANSWERS_SQL = f"""WITH {INSTRUMENT_CTE}, {GOAL_DOMAINS_CTE}
SELECT ia.survey_id, ia.question_key, ia.value, ia.received_date, gd.goal_domain
FROM ia JOIN gd ON gd.question_key = ia.question_key
WHERE gd.goal_domain IS NOT NULL
  AND lower(rtrim(gd.goal_domain)) <> 'additional questions about your care'"""

FISCAL_CALENDAR_SQL = """WITH bounds AS (
  SELECT least(coalesce(min(received_date), DATE '2017-07-01'), DATE '2017-07-01') AS lo,
         greatest(coalesce(max(received_date), DATE '2022-06-30'), DATE '2022-06-30') AS hi
  FROM responses
),
days AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds
)
SELECT day, CAST(year(day + INTERVAL 6 MONTH) AS INTEGER) AS fiscal_year,
       CAST(((month(day) + 5) % 12) + 1 AS INTEGER) AS fiscal_month,
       CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
       monthname(day) AS month_name, 'Q' || quarter(day) AS quarter_name
FROM days"""

RECEIVED_DAY_PADDING_SQL = f"""WITH {INSTRUMENT_CTE},
w AS (SELECT * FROM ia WHERE received_date BETWEEN DATE '{_WS}' AND DATE '{_WE}'),
days AS (
  SELECT CAST(unnest(generate_series(DATE '{_WS}', DATE '{_WE}', INTERVAL 1 DAY)) AS DATE) AS d
)
SELECT received_date AS event_date, survey_id, question_key, value FROM w
UNION ALL
SELECT d, NULL, NULL, NULL FROM days WHERE d NOT IN (SELECT received_date FROM w)"""

DISCHARGE_DAY_PADDING_SQL = f"""WITH {INSTRUMENT_CTE},
w AS (SELECT * FROM ia WHERE received_date BETWEEN DATE '{_WS}' AND DATE '{_WE}'),
days AS (
  SELECT CAST(unnest(generate_series(DATE '2017-07-01', DATE '2022-06-30', INTERVAL 1 DAY))
              AS DATE) AS d
)
SELECT CASE WHEN discharge_date BETWEEN DATE '2017-07-01' AND DATE '2022-06-30'
            THEN discharge_date END AS event_date, survey_id, question_key, value
FROM w
UNION ALL
SELECT d, NULL, NULL, NULL FROM days
WHERE d NOT IN (SELECT discharge_date FROM w WHERE discharge_date IS NOT NULL)"""

EXCLUDE_ADJUSTED_SURVEYS_SQL = f"""WITH {INSTRUMENT_CTE},
excluded AS (
  SELECT DISTINCT r.survey_id FROM responses r
  JOIN questions q ON q.question_key = r.question_key
  WHERE q.variable_name = 'ADJSAMP' AND lower(rtrim(r.value)) = 'not included'
)
SELECT {RESPONSE_COLS} FROM ia
WHERE survey_id NOT IN (SELECT survey_id FROM excluded)"""

ATTACH_HOSPITAL_AREA_SQL = f"""WITH {INSTRUMENT_CTE}, {GOAL_DOMAINS_CTE}
SELECT ia.survey_id, ia.question_key, d.department_id, l.area_id, l.area_name
FROM ia
LEFT JOIN departments d ON d.department_key = ia.department_key
LEFT JOIN locations l ON l.department_id = d.department_id
WHERE ia.question_key IN (SELECT question_key FROM gd WHERE goal_domain IS NOT NULL)"""

QUESTION_GOAL_DOMAIN_LISTING_SQL = f"""WITH {INSTRUMENT_CTE}, {GOAL_DOMAINS_CTE}
SELECT gd.question_key, gd.domain, gd.goal_domain, gd.question_text,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n_answers
FROM gd LEFT JOIN (SELECT question_key, count(*) AS n FROM ia GROUP BY 1) c
  ON c.question_key = gd.question_key"""
