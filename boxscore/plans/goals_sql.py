"""Expected-result SQL (DuckDB dialect) for the goal jobs, with their default parameters.

Written independently of the DataFrame code in ``goals.py``; the tests
run both over the same tables and compare rows.
"""

from __future__ import annotations

from boxscore.plans.answers_sql import (
    CROSSWALK_CTE, FISCAL_YEAR, GOAL_DOMAINS_CTE, GOAL_LINES_CTE, INSTRUMENT_KEYS,
)

# The default load time 2020-01-15 06:29:45 rounded to the minute.
LOAD_STAMP = "TIMESTAMP '2020-01-15 06:30:00'"
# The reload's load time 2020-02-01 07:00:20 rounded to the minute.
RELOAD_STAMP = "TIMESTAMP '2020-02-01 07:00:00'"

SHEET_LINE = ("CASE WHEN service_line = 'Women''s (and Children''s)' THEN 'Womens and Childrens' "
              "ELSE service_line END")
SHEET_DOMAIN = ("CASE WHEN domain = 'Communication About Pain' THEN 'Pain Management' "
                "ELSE domain END")


def _legacy(year: int, stamp: str) -> str:
    return f"""
SELECT 'IN' AS service_code, CAST({year} AS INTEGER) AS fiscal_year, service_line, unit,
       CAST(NULL AS VARCHAR) AS department_id, CAST(NULL AS VARCHAR) AS department_name,
       domain, goal, {stamp} AS loaded_at
FROM (SELECT DISTINCT service_line, unit, domain, goal FROM legacy_goals
      WHERE service_code = 'IN' AND fiscal_year = {year}
        AND domain IS NOT NULL AND goal IS NOT NULL)"""


def _unit_era(year: int, stamp: str) -> str:
    return f"""
SELECT 'IN' AS service_code, CAST(fiscal_year AS INTEGER) AS fiscal_year, service_line, unit,
       CAST(NULL AS VARCHAR) AS department_id, CAST(NULL AS VARCHAR) AS department_name,
       domain, goal, {stamp} AS loaded_at
FROM (
  WITH s AS (
    SELECT fiscal_year, {SHEET_LINE} AS service_line, unit, {SHEET_DOMAIN} AS domain, goal
    FROM goal_sheet
    WHERE programme = 'Inpatient' AND fiscal_year = {year}
      AND domain IS NOT NULL AND domain <> 'Pain Management'
  )
  SELECT * FROM (SELECT DISTINCT * FROM s WHERE unit IS NOT NULL
                   AND unit NOT IN ('All Units', 'All Service Lines') AND goal IS NOT NULL)
  UNION ALL
  SELECT * FROM (SELECT DISTINCT * FROM s WHERE unit = 'All Units')
  UNION ALL
  SELECT * FROM (SELECT DISTINCT fiscal_year, 'All Service Lines', 'All Units', domain, goal
                 FROM s WHERE unit = 'All Service Lines')
)"""


def _department_era(year_test: str, stamp: str) -> str:
    return f"""
SELECT 'IN' AS service_code, CAST(fiscal_year AS INTEGER) AS fiscal_year, service_line, unit,
       department_id, department_name, domain, goal, {stamp} AS loaded_at
FROM (
  WITH s AS (
    SELECT fiscal_year, coalesce({SHEET_LINE}, 'All Service Lines') AS service_line, unit,
           coalesce(department_id, 'All Units') AS department_id, department_name,
           {SHEET_DOMAIN} AS domain, goal
    FROM goal_sheet
    WHERE programme = 'Inpatient' AND fiscal_year {year_test} AND domain IS NOT NULL
  )
  SELECT * FROM (SELECT DISTINCT * FROM s WHERE department_id <> 'All Units' AND goal IS NOT NULL)
  UNION ALL
  SELECT * FROM (SELECT DISTINCT * FROM s WHERE department_id = 'All Units'
                   AND service_line <> 'All Service Lines')
  UNION ALL
  SELECT * FROM (SELECT DISTINCT * FROM s WHERE service_line = 'All Service Lines')
)"""


GOALS_BODY = (_legacy(2018, LOAD_STAMP) + "\nUNION ALL\n" + _unit_era(2019, LOAD_STAMP)
              + "\nUNION ALL\n" + _department_era(">= 2020", LOAD_STAMP))

GOALS_CTE = f"goals AS ({GOALS_BODY})"

GOAL_LOAD_LEGACY_SQL = _legacy(2018, LOAD_STAMP)
GOAL_LOAD_UNIT_ERA_SQL = _unit_era(2019, LOAD_STAMP)
GOAL_LOAD_DEPARTMENT_ERA_SQL = _department_era("= 2020", LOAD_STAMP)
GOAL_TABLE_REBUILD_SQL = GOALS_BODY
GOAL_YEAR_RELOAD_SQL = (f"WITH {GOALS_CTE} SELECT * FROM goals WHERE fiscal_year <> 2020 "
                        "UNION ALL " + _department_era("= 2020", RELOAD_STAMP))

GOAL_CONFLICTS_SQL = f"""WITH {GOALS_CTE}
SELECT fiscal_year, service_line, unit, department_id, domain,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT goal) + max(CASE WHEN goal IS NULL THEN 1 ELSE 0 END) AS BIGINT)
         AS n_goals,
       min(goal) AS min_goal, max(goal) AS max_goal
FROM goals
GROUP BY fiscal_year, service_line, unit, department_id, domain
HAVING count(DISTINCT goal) + max(CASE WHEN goal IS NULL THEN 1 ELSE 0 END) > 1"""

COMPARE_GOAL_DOMAINS_SQL = f"""WITH {GOALS_CTE},
l AS (SELECT domain, row_number() OVER (ORDER BY domain) AS pos
      FROM (SELECT DISTINCT domain FROM goal_sheet
            WHERE programme = 'Inpatient' AND fiscal_year = 2020 AND domain IS NOT NULL)),
r AS (SELECT domain, row_number() OVER (ORDER BY domain) AS pos
      FROM (SELECT DISTINCT domain FROM goals WHERE fiscal_year = 2020 AND domain IS NOT NULL))
SELECT CAST(l.pos AS INTEGER) AS position, l.domain AS sheet_domain, r.domain AS loaded_domain
FROM l LEFT JOIN r ON r.pos = l.pos"""

OVERALL_GOAL_LISTING_SQL = f"""
SELECT fiscal_year, service_line, coalesce({SHEET_LINE}, 'All Service Lines') AS goal_service_line,
       department_id, department_name, unit, domain, {SHEET_DOMAIN} AS goal_domain, goal
FROM goal_sheet
WHERE programme = 'Inpatient' AND fiscal_year = 2020 AND domain IS NOT NULL
  AND coalesce({SHEET_LINE}, 'All Service Lines') = 'All Service Lines'"""

COMPARE_VOCABULARIES_SQL = f"""WITH ia AS (
  SELECT * FROM responses
  WHERE lower(rtrim(service_code)) = 'in' AND question_key IN ({INSTRUMENT_KEYS})
), {GOAL_DOMAINS_CTE},
a AS (SELECT DISTINCT goal_domain AS v FROM gd
      WHERE question_key IN (SELECT question_key FROM ia) AND goal_domain IS NOT NULL),
s AS (SELECT DISTINCT domain AS v FROM goal_sheet
      WHERE programme = 'Inpatient' AND domain IS NOT NULL)
SELECT coalesce(a.v, s.v) AS value, a.v IS NOT NULL AS in_answers, s.v IS NOT NULL AS in_sheet
FROM a FULL JOIN s ON a.v = s.v"""

MAP_GOAL_UNITS_SQL = """
SELECT g.fiscal_year, g.service_line, g.unit, g.domain, g.goal,
       trim(c.department_id) AS department_id, trim(c.department_name) AS department_name,
       trim(c.department_name) || ' [' || trim(c.department_id) || ']' AS department_label
FROM goal_sheet g
LEFT JOIN (SELECT * FROM unit_crosswalk WHERE fiscal_year = 2019) c
  ON lower(trim(c.goal_unit)) = lower(trim(g.unit))
WHERE g.programme = 'Inpatient' AND g.fiscal_year = 2019 AND g.unit IS NOT NULL
  AND g.unit NOT IN ('All Units', 'All Service Lines')"""

KEYS_CTE = f"""{GOAL_LINES_CTE}, {GOAL_DOMAINS_CTE}, {CROSSWALK_CTE},
keys AS (
  SELECT DISTINCT gl.fiscal_year, gl.unit, coalesce(cw.cw_unit, 'Unknown') AS goal_unit,
         gl.survey_service_line, gl.goal_service_line,
         coalesce(CAST(gl.department_id AS VARCHAR), 'Unknown') AS department_id, gd.goal_domain
  FROM ia
  JOIN gd ON gd.question_key = ia.question_key
  JOIN gl ON gl.survey_id = ia.survey_id
         AND gl.fiscal_year = {FISCAL_YEAR.format(d='ia.received_date')}
         AND gl.department_key = ia.department_key
  LEFT JOIN cw ON cw.cw_year = gl.fiscal_year AND cw.cw_dept = gl.department_id
)"""

GOAL_KEY_OBSERVATIONS_SQL = f"WITH {KEYS_CTE} SELECT * FROM keys"

LEAF_KEY = ("CASE WHEN {t}.fiscal_year <= 2019 THEN lower(rtrim({t}.goal_unit)) "
            "ELSE lower(rtrim({t}.department_id)) END")
IS_LEAF = ("CASE WHEN fiscal_year <= 2019 THEN unit IS NOT NULL AND lower(rtrim(unit)) <> 'all units' "
           "ELSE department_id IS NOT NULL AND lower(rtrim(department_id)) <> 'all units' END")
IS_LINE = ("CASE WHEN fiscal_year <= 2019 THEN lower(rtrim(unit)) = 'all units' "
           "ELSE lower(rtrim(department_id)) = 'all units' END")
GOAL_LEAF_KEY = ("CASE WHEN fiscal_year <= 2019 THEN lower(rtrim(unit)) "
                 "ELSE lower(rtrim(department_id)) END")


def _resolution_ctes(year_test: str) -> str:
    return f"""{KEYS_CTE}, {GOALS_CTE},
leaf AS (SELECT DISTINCT fiscal_year AS y, {GOAL_LEAF_KEY} AS lk, lower(rtrim(domain)) AS dk,
                unit AS g_unit, department_id AS g_dept, department_name AS g_name,
                service_line AS g_line, domain AS g_domain, goal
         FROM goals WHERE fiscal_year {year_test} AND {IS_LEAF}),
line AS (SELECT DISTINCT fiscal_year AS y, lower(rtrim(service_line)) AS lk,
                lower(rtrim(domain)) AS dk, unit AS g_unit, department_id AS g_dept,
                department_name AS g_name, service_line AS g_line, domain AS g_domain, goal
         FROM goals WHERE fiscal_year {year_test} AND {IS_LINE}),
k AS (SELECT keys.*, EXISTS (SELECT 1 FROM leaf WHERE leaf.y = keys.fiscal_year
                               AND leaf.lk = {LEAF_KEY.format(t='keys')}
                               AND leaf.dk = lower(rtrim(keys.goal_domain))) AS hit
      FROM keys WHERE fiscal_year {year_test})"""


UNIT_RESOLUTION_ROWS = f"""
SELECT DISTINCT k.fiscal_year, k.unit, k.goal_unit, k.survey_service_line, k.goal_service_line,
       k.department_id, k.goal_domain, leaf.goal, 'unit' AS goal_level
FROM k JOIN leaf ON leaf.y = k.fiscal_year AND leaf.lk = {LEAF_KEY.format(t='k')}
               AND leaf.dk = lower(rtrim(k.goal_domain))
WHERE k.hit
UNION ALL
SELECT DISTINCT k.fiscal_year, k.unit, k.goal_unit, k.survey_service_line, k.goal_service_line,
       k.department_id, k.goal_domain, line.goal, 'service line'
FROM k JOIN line ON line.y = k.fiscal_year AND line.lk = lower(rtrim(k.goal_service_line))
               AND line.dk = lower(rtrim(k.goal_domain))
WHERE NOT k.hit
UNION ALL
SELECT k.fiscal_year, k.unit, k.goal_unit, k.survey_service_line, k.goal_service_line,
       k.department_id, k.goal_domain, NULL, 'none'
FROM k
WHERE NOT k.hit AND NOT EXISTS (
  SELECT 1 FROM line WHERE line.y = k.fiscal_year AND line.lk = lower(rtrim(k.goal_service_line))
                     AND line.dk = lower(rtrim(k.goal_domain)))"""

UNIT_GOAL_RESOLUTION_SQL = f"WITH {_resolution_ctes('>= 2018')} {UNIT_RESOLUTION_ROWS}"

SERVICE_LINE_GOAL_RESOLUTION_SQL = f"""WITH {_resolution_ctes('>= 2018')},
lk AS (SELECT DISTINCT fiscal_year, goal_service_line, goal_domain FROM k)
SELECT DISTINCT lk.fiscal_year, lk.goal_service_line, lk.goal_domain, line.goal
FROM lk LEFT JOIN line ON line.y = lk.fiscal_year
                      AND line.lk = lower(rtrim(lk.goal_service_line))
                      AND line.dk = lower(rtrim(lk.goal_domain))"""

OVERALL_GOAL_RESOLUTION_SQL = f"""WITH {KEYS_CTE}, {GOALS_CTE},
ov AS (SELECT DISTINCT fiscal_year AS y, lower(rtrim(domain)) AS dk, goal FROM goals
       WHERE lower(rtrim(service_line)) = 'all service lines' AND {IS_LINE}),
ok AS (SELECT DISTINCT fiscal_year, goal_domain FROM keys)
SELECT DISTINCT ok.fiscal_year, ok.goal_domain, ov.goal
FROM ok LEFT JOIN ov ON ov.y = ok.fiscal_year AND ov.dk = lower(rtrim(ok.goal_domain))"""

GOAL_MAPPING_AUDIT_SQL = f"""WITH {_resolution_ctes('BETWEEN 2018 AND 2020')},
names AS (SELECT CAST(department_id AS VARCHAR) AS department_id, department_name
          FROM departments),
rows AS (
  SELECT k.*, leaf.g_unit, leaf.g_dept, leaf.g_name, leaf.goal
  FROM k JOIN leaf ON leaf.y = k.fiscal_year AND leaf.lk = {LEAF_KEY.format(t='k')}
                  AND leaf.dk = lower(rtrim(k.goal_domain))
  WHERE k.hit
  UNION ALL
  SELECT k.*, line.g_unit, line.g_dept,
         CASE WHEN k.fiscal_year > 2019 THEN 'All Units' ELSE line.g_name END, line.goal
  FROM k JOIN line ON line.y = k.fiscal_year AND line.lk = lower(rtrim(k.goal_service_line))
                  AND line.dk = lower(rtrim(k.goal_domain))
  WHERE NOT k.hit
)
SELECT rows.fiscal_year, rows.unit, rows.department_id, names.department_name,
       rows.survey_service_line, rows.g_unit AS matched_unit,
       rows.g_dept AS matched_department_id, rows.g_name AS matched_department_name,
       rows.goal_service_line, rows.goal_domain, rows.goal
FROM rows LEFT JOIN names ON names.department_id = rows.department_id
WHERE rows.goal IS NOT NULL"""

GOAL_LEVEL_STACK_SQL = f"""WITH {_resolution_ctes('>= 2018')},
res AS ({UNIT_RESOLUTION_ROWS}),
ov AS (SELECT DISTINCT fiscal_year AS y, lower(rtrim(domain)) AS dk, goal FROM goals
       WHERE fiscal_year >= 2018
         AND lower(rtrim(service_line)) = 'all service lines' AND {IS_LINE}),
stack AS (
  SELECT CASE WHEN goal_level = 'unit' THEN 'unit' ELSE 'unit fallback' END AS level,
         fiscal_year, CASE WHEN fiscal_year <= 2019 THEN goal_unit END AS goal_unit,
         CASE WHEN fiscal_year > 2019 THEN department_id END AS department_id,
         CASE WHEN goal_level = 'service line' THEN goal_service_line END AS goal_service_line,
         goal_domain, goal
  FROM res WHERE goal_level <> 'none'
  UNION ALL
  SELECT 'service line', kl.fiscal_year, NULL, NULL, kl.goal_service_line, kl.goal_domain,
         line.goal
  FROM (SELECT DISTINCT fiscal_year, goal_service_line, goal_domain FROM k) kl
  JOIN line ON line.y = kl.fiscal_year AND line.lk = lower(rtrim(kl.goal_service_line))
           AND line.dk = lower(rtrim(kl.goal_domain))
  UNION ALL
  SELECT 'overall', ko.fiscal_year, NULL, NULL, NULL, ko.goal_domain, ov.goal
  FROM (SELECT DISTINCT fiscal_year, goal_domain FROM k) ko
  JOIN ov ON ov.y = ko.fiscal_year AND ov.dk = lower(rtrim(ko.goal_domain))
)
SELECT DISTINCT level, fiscal_year, goal_unit, department_id, goal_service_line, goal_domain,
       goal
FROM stack"""
