"""Goal jobs: loads, table rebuilds and reloads, resolution, audits and vocabulary checks.

Goal tables are small and fixed in size (a few thousand rows a year), so
every goal lookup is broadcast after a row-count check; the answers are
never shuffled to receive a goal.  Observed goal keys are distinct
combinations over the answers, computed per survey and per domain so the
answer table is scanned once and reduced before any join.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxscore.config import (
    ALL_SERVICE_LINES, ALL_UNITS, FEED_ERAS, INPATIENT, OPEN_ERAS, SHEET_DOMAIN_RENAMES,
    SHEET_PROGRAMME, SHEET_SERVICE_LINE_RENAMES, UNKNOWN, GoalEras,
)
from boxscore.functions.dates import fiscal_year
from boxscore.functions.text import translate
from boxscore.operators import attribution as attr
from boxscore.operators import goals as G
from boxscore.operators.metrics import number_distinct_values
from boxscore.plans.answers import answers_of, question_domains, tables_of
from boxscore.plans.defaults import LOAD_TIME
from boxscore.sources.sinks import (
    has_goals, replace_goal_table, replace_goal_years, table_path,
)
from boxscore.sources.tables import SurveyTables, broadcast_if_within

GOAL_KEY_COLUMNS = ("fiscal_year", "unit", "goal_unit", "survey_service_line",
                    "goal_service_line", "department_id", "goal_domain")

# Upper bound on the rows of any goals DataFrame built from the goal inputs:
# every goal row comes from one sheet or legacy row (a department row can be
# emitted twice), so twice their total bounds it.
# A goals table that was given instead is counted itself.
def goal_row_bound(tables: SurveyTables) -> int:
    if tables.has_own_goals:
        return tables.row_count("goals")
    return 2 * (tables.row_count("goal_sheet") + tables.row_count("legacy_goals"))


def goals_of(tables: SurveyTables, load_time: datetime = LOAD_TIME) -> DataFrame:
    """The whole goals table as the rebuild defines it, built in memory."""
    return G.build_goals(tables.legacy_goals, tables.goal_sheet, load_time)


def _load_year(spark: SparkSession, root: str, rows: DataFrame, year: int,
               path: str | None) -> DataFrame:
    """Replace ``year`` in the goals table with ``rows`` and return the year as written."""
    t = tables_of(spark, root)
    path = path or table_path(spark, root, "goals")
    ensure_goal_table(t, path)
    return replace_goal_years(rows, path, [year]).filter(F.col("fiscal_year") == year)


def goal_load_legacy(spark: SparkSession, root: str, year: int = 2018,
                     load_time: datetime = LOAD_TIME, path: str | None = None) -> DataFrame:
    """One year of inpatient goals migrated from the legacy goal table, replacing that year."""
    rows = G.migrate_legacy_goals(tables_of(spark, root).legacy_goals, load_time, year)
    return _load_year(spark, root, rows, year, path)


def goal_load_unit_era(spark: SparkSession, root: str, year: int = 2019,
                       load_time: datetime = LOAD_TIME, path: str | None = None) -> DataFrame:
    """The unit-keyed goal sheet year as unit, line and overall rows, replacing that year."""
    rows = G.load_unit_goals(tables_of(spark, root).goal_sheet, load_time, year)
    return _load_year(spark, root, rows, year, path)


def goal_load_department_era(spark: SparkSession, root: str, year: int = 2020,
                             load_time: datetime = LOAD_TIME, path: str | None = None) -> DataFrame:
    """A department-keyed goal sheet year as department, line and overall rows, replacing it."""
    rows = G.load_department_goals(tables_of(spark, root).goal_sheet, load_time, year)
    return _load_year(spark, root, rows, year, path)


def ensure_goal_table(tables: SurveyTables, path: str) -> None:
    """Build the goals table at ``path`` when none exists yet."""
    if not has_goals(tables.spark, path):
        rebuild_goal_table(tables, path)


def rebuild_goal_table(tables: SurveyTables, path: str,
                       load_time: datetime = LOAD_TIME) -> DataFrame:
    """Discard the goals table at ``path`` and write every year's load, by fiscal year."""
    return replace_goal_table(goals_of(tables, load_time), path)


def goal_table_rebuild(spark: SparkSession, root: str,
                       load_time: datetime = LOAD_TIME, path: str | None = None) -> DataFrame:
    """Rebuild the whole goals table (legacy 2018, unit era 2019, department era 2020 on)."""
    t = tables_of(spark, root)
    return rebuild_goal_table(t, path or table_path(spark, root, "goals"), load_time)


def reload_goal_year(tables: SurveyTables, path: str, year: int,
                     load_time: datetime = LOAD_TIME) -> DataFrame:
    """Replace one fiscal year of the goals table at ``path`` with that year's load."""
    rows = G.load_goal_year(tables.legacy_goals, tables.goal_sheet, year, load_time)
    return replace_goal_years(rows, path, [year])


def goal_year_reload(spark: SparkSession, root: str, year: int = 2020,
                     load_time: datetime = datetime(2020, 2, 1, 7, 0, 20),
                     path: str | None = None) -> DataFrame:
    """Re-run one year's load into the goals table, replacing only that year.

    The table is rebuilt first when it does not exist yet.
    """
    t = tables_of(spark, root)
    path = path or table_path(spark, root, "goals")
    ensure_goal_table(t, path)
    return reload_goal_year(t, path, year, load_time)


def goal_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Goal keys with more than one distinct goal value (NULL counting as one)."""
    return G.goal_conflicts(goals_of(tables_of(spark, root)))


def _sheet_domains(tables: SurveyTables, year: int) -> DataFrame:
    return tables.goal_sheet.filter((F.col("programme") == SHEET_PROGRAMME)
                                    & (F.col("fiscal_year") == year))


def compare_goal_domains(spark: SparkSession, root: str, year: int = 2020) -> DataFrame:
    """Sheet domains beside loaded goal domains, paired by sorted position."""
    t = tables_of(spark, root)
    left = number_distinct_values(_sheet_domains(t, year), "domain", "position") \
        .withColumnRenamed("domain", "sheet_domain")
    goals = goals_of(t).filter(F.col("fiscal_year") == year)
    right = number_distinct_values(goals, "domain", "position") \
        .withColumnRenamed("domain", "loaded_domain")
    return left.join(right, "position", "left").select("position", "sheet_domain",
                                                       "loaded_domain")


def overall_goal_listing(spark: SparkSession, root: str, year: int = 2020) -> DataFrame:
    """The year's organisation-wide sheet rows with raw and translated labels."""
    t = tables_of(spark, root)
    rows = _sheet_domains(t, year).filter(F.col("domain").isNotNull())
    line = F.coalesce(translate("service_line", SHEET_SERVICE_LINE_RENAMES),
                      F.lit(ALL_SERVICE_LINES))
    return rows.select(
        "fiscal_year", "service_line", line.alias("goal_service_line"), "department_id",
        "department_name", "unit", "domain",
        translate("domain", SHEET_DOMAIN_RENAMES).alias("goal_domain"), "goal",
    ).filter(F.col("goal_service_line") == ALL_SERVICE_LINES)


def compare_vocabularies(spark: SparkSession, root: str, vocabulary: str = "domain") -> DataFrame:
    """Distinct labels of one vocabulary on the answer side and the sheet side, with flags."""
    t = tables_of(spark, root)
    answers = answers_of(t)
    if vocabulary == "domain":
        used = answers.select("question_key").distinct().join(
            question_domains(t), "question_key").select(F.col("goal_domain").alias("value"))
    elif vocabulary == "service_line":
        used = attr.survey_attribution(t, attr.answer_keys(answers)).select(
            F.col("goal_service_line").alias("value"))
    elif vocabulary == "department_id":
        used = answers.select("department_key").distinct().join(
            t.small("departments"), "department_key").select(
            F.col("department_id").cast("string").alias("value"))
    else:
        raise ValueError(f"unknown vocabulary {vocabulary!r}")
    sheet = t.goal_sheet.filter(F.col("programme") == SHEET_PROGRAMME).select(
        F.col(vocabulary).alias("value"))
    left = used.filter(F.col("value").isNotNull()).distinct().withColumn("in_answers", F.lit(True))
    right = sheet.filter(F.col("value").isNotNull()).distinct().withColumn("in_sheet", F.lit(True))
    out = left.join(right, "value", "full")
    return out.select("value", F.coalesce("in_answers", F.lit(False)).alias("in_answers"),
                      F.coalesce("in_sheet", F.lit(False)).alias("in_sheet"))


def map_goal_units(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """FY2019 goal-sheet unit rows beside the departments the crosswalk gives that unit."""
    t = tables_of(spark, root)
    return G.map_goal_units(t.goal_sheet, t.small("unit_crosswalk"), year)


# -- observed keys and resolution -------------------------------------------


def observed_goal_keys(tables: SurveyTables, answers: DataFrame | None = None,
                       instrument=None) -> DataFrame:
    """Distinct goal keys over the answers.

    The answers meet only the broadcast question lookup, then are reduced
    to distinct (survey, year, department, goal domain) - one row per
    survey and domain - before they meet the survey-level attribution, so
    no shuffle join runs at answer grain.
    """
    a = answers_of(tables) if answers is None else answers
    domains = question_domains(tables, instrument or INPATIENT).select("question_key",
                                                                       "goal_domain")
    survey_domains = (a.select("survey_id", fiscal_year("received_date").alias("fiscal_year"),
                               "department_key", "question_key")
                      .join(domains, "question_key", "inner")
                      .select("survey_id", "fiscal_year", "department_key", "goal_domain")
                      .distinct())
    keys = attr.answer_keys(a)
    attribution = attr.with_goal_units(attr.survey_attribution(tables, keys), tables)
    out = survey_domains.join(attribution, list(attr.ATTRIBUTION_KEYS), "inner")
    return out.select(
        "fiscal_year", "unit", "goal_unit", "survey_service_line", "goal_service_line",
        F.coalesce(F.col("department_id").cast("string"), F.lit(UNKNOWN)).alias("department_id"),
        "goal_domain",
    ).distinct()


def goal_key_observations(spark: SparkSession, root: str) -> DataFrame:
    """The distinct goal keys observed in the instrument answers."""
    return observed_goal_keys(tables_of(spark, root))


def _goals_small(tables: SurveyTables, goals: DataFrame | None) -> tuple[DataFrame, bool]:
    g = goals if goals is not None else goals_of(tables)
    return g, goal_row_bound(tables) <= 1_000_000


def resolve_unit_level(tables: SurveyTables, keys: DataFrame, goals: DataFrame | None = None,
                       eras: GoalEras = OPEN_ERAS) -> DataFrame:
    g, small = _goals_small(tables, goals)
    return G.resolve_unit_goals(keys, g, eras, broadcast_goals=small)


def unit_goal_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Each observed key's unit-level goal, else its service line's goal, with the level used."""
    t = tables_of(spark, root)
    keys = observed_goal_keys(t).filter(F.col("fiscal_year") >= 2018)
    out = resolve_unit_level(t, keys)
    return out.select(*GOAL_KEY_COLUMNS, "goal", "goal_level")


def service_line_goal_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Each observed (year, goal service line, goal domain) with its service-line goal(s)."""
    t = tables_of(spark, root)
    keys = observed_goal_keys(t).filter(F.col("fiscal_year") >= 2018) \
        .select("fiscal_year", "goal_service_line", "goal_domain").distinct()
    g, small = _goals_small(t, None)
    out = G.resolve_service_line_goals(keys, g, OPEN_ERAS, broadcast_goals=small)
    return out.select("fiscal_year", "goal_service_line", "goal_domain", "goal")


def overall_goal_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Each observed (year, goal domain) with its organisation-wide goal(s)."""
    t = tables_of(spark, root)
    keys = observed_goal_keys(t).select("fiscal_year", "goal_domain").distinct()
    g, small = _goals_small(t, None)
    out = G.resolve_overall_goals(keys, g, GoalEras(first_year=None, last_year=None),
                                  broadcast_goals=small)
    return out.select("fiscal_year", "goal_domain", "goal")


def goal_level_stack(spark: SparkSession, root: str) -> DataFrame:
    """Leaf, fallback, service-line and overall goals of both eras stacked by level."""
    t = tables_of(spark, root)
    keys = observed_goal_keys(t).filter(OPEN_ERAS.covers(F.col("fiscal_year")))
    g, small = _goals_small(t, None)
    return G.stack_goal_levels(keys, g, OPEN_ERAS, broadcast_goals=small)


def goal_mapping_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each observed key of FY2018-2020 beside the goal row(s) it received."""
    t = tables_of(spark, root)
    keys = observed_goal_keys(t).filter(FEED_ERAS.covers(F.col("fiscal_year")))
    g, small = _goals_small(t, None)
    rows = G.resolve_unit_goal_rows(keys, g, FEED_ERAS, broadcast_goals=small) \
        .filter(F.col("matched_goal").isNotNull())
    dept_era_line = (F.col("goal_level") == "service line") & \
        (F.col("fiscal_year") > FEED_ERAS.last_unit_year)
    names = broadcast_if_within(
        t.departments.select(F.col("department_id").cast("string").alias("department_id"),
                             F.col("department_name")),
        t.row_count("departments"))
    return rows.join(names, "department_id", "left").select(
        "fiscal_year", "unit", "department_id", "department_name", "survey_service_line",
        F.col("matched_unit"), F.col("matched_department_id"),
        F.when(dept_era_line, F.lit(ALL_UNITS)).otherwise(F.col("matched_department_name"))
        .alias("matched_department_name"),
        "goal_service_line", "goal_domain", F.col("matched_goal").alias("goal"))
