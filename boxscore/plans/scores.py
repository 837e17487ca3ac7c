"""Monthly scores, selections, drill-downs and pick lists.

Scores are computed from de-duplicated answers combined with every
attribution row of their survey (a survey with two units counts twice)
and every domain row of their question.  All aggregations run as a
partial and a final aggregate; exact distinct survey counts use Spark's
two-level distinct aggregation, which first shuffles on (group, survey)
and so spreads a hot department over many tasks.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxscore.config import INPATIENT, OPEN_ERAS, OTHER, UNKNOWN
from boxscore.functions.dates import fiscal_year, to_date, trailing_window
from boxscore.functions.text import label_eq
from boxscore.operators import goals as G
from boxscore.operators.attribution import ATTRIBUTION_KEYS
from boxscore.operators.enrich import dedupe_answers, distinct_by_survey, survey_profile
from boxscore.operators.filters import (
    filter_date_range, filter_fiscal_years, filter_reportable_domains,
)
from boxscore.operators.metrics import pooled_score, question_averaged_score, sum_top_box
from boxscore.operators.selection import (
    collect_selection, explode_selection, filter_by_selection,
)
from boxscore.plans.answers import (
    answers_of, attributed_answers, attribution_of, question_domains, scored_flags, tables_of,
)
from boxscore.plans.defaults import AS_OF
from boxscore.plans.goals import goal_row_bound, goals_of
from boxscore.sources.tables import SurveyTables

# Default selections: two goal service lines and three departments.
DEFAULT_SERVICE_LINES = "Medical Subspecialties, Neurosciences,,"
DEFAULT_DEPARTMENTS = "10100011, 10100130,10100613, n/a, 10101651"

MONTHLY_KEYS = ("fiscal_year", "year", "month", "goal_service_line", "department_id",
                "goal_domain")
SCORE_KEYS = ("fiscal_year", "month", "department_id", "goal_domain")


def reportable_answers(tables: SurveyTables, answers: DataFrame | None = None) -> DataFrame:
    """De-duplicated instrument answers with attribution, domains and flags, reportable only."""
    a = answers_of(tables) if answers is None else answers
    out = filter_reportable_domains(attributed_answers(
        tables, distinct_by_survey(a, tables.survey_tasks()), keys_from=a))
    return scored_flags(out).withColumn("year", F.year("received_date")) \
                            .withColumn("month", F.month("received_date"))


def monthly_top_box_totals(spark: SparkSession, root: str, min_fiscal_year: int = 2019) -> DataFrame:
    """Top-box and answered sums and distinct surveys per month, line, department and domain."""
    t = tables_of(spark, root)
    a = filter_fiscal_years(answers_of(t), since=min_fiscal_year)
    return sum_top_box(reportable_answers(t, a), MONTHLY_KEYS)


def _score_answers(tables: SurveyTables) -> DataFrame:
    a = filter_fiscal_years(answers_of(tables), since=2019, until=2020)
    return reportable_answers(tables, a)


def pooled_scores(spark: SparkSession, root: str) -> DataFrame:
    """Pooled monthly top-box score per department and goal domain, FY2019-2020."""
    return pooled_score(_score_answers(tables_of(spark, root)), SCORE_KEYS)


def question_averaged_scores(spark: SparkSession, root: str) -> DataFrame:
    """Question-averaged monthly score per department and goal domain, FY2019-2020."""
    return question_averaged_score(_score_answers(tables_of(spark, root)), SCORE_KEYS)


def selection_filter(spark: SparkSession, root: str,
                     service_lines: str | None = DEFAULT_SERVICE_LINES,
                     departments: str | None = DEFAULT_DEPARTMENTS) -> DataFrame:
    """Monthly totals kept when their line and department are in the selection lists."""
    totals = monthly_top_box_totals(spark, root)
    lines = explode_selection(spark, service_lines)
    depts = explode_selection(spark, departments, "long")
    return filter_by_selection(totals, lines, depts)


def selection_list(spark: SparkSession, root: str) -> DataFrame:
    """Each goal service line's departments as one sorted comma-separated list."""
    pairs = attribution_of(tables_of(spark, root)).select("goal_service_line", "department_id")
    out = collect_selection(pairs, "goal_service_line", "department_id")
    return out.select("goal_service_line", F.col("items").alias("departments"),
                      F.col("n").cast("long").alias("n_departments"))


def score_vs_goal(spark: SparkSession, root: str, as_of: date = AS_OF) -> DataFrame:
    """Monthly pooled domain scores with the unit-level goal, FY2018-2020 years in the window."""
    t = tables_of(spark, root)
    start, end = trailing_window(to_date(as_of))
    years = [y for y in (2018, 2019, 2020)
             if date(y - 1, 7, 1) <= end and date(y, 6, 30) >= start]
    a = filter_fiscal_years(answers_of(t), years=years)
    keyed = filter_reportable_domains(
        attributed_answers(t, distinct_by_survey(a, t.survey_tasks()), goal_units=True, keys_from=a))
    keyed = keyed.withColumn("department_id", F.coalesce(
        F.col("department_id").cast("string"), F.lit(UNKNOWN)))
    keyed = keyed.filter(~((F.col("fiscal_year") == 2020) & (F.col("department_id") == UNKNOWN)))
    resolved = G.resolve_unit_goals(keyed, goals_of(t), OPEN_ERAS,
                                    broadcast_goals=goal_row_bound(t) <= 1_000_000)
    resolved = scored_flags(resolved).withColumn("month", F.month("received_date"))
    keys = ("fiscal_year", "month", "goal_unit", "department_id", "goal_service_line",
            "goal_domain", "goal")
    out = pooled_score(resolved, keys)
    return out.select(*keys, "top_box", "answered", "score", "n")


def response_drilldown(spark: SparkSession, root: str, domain: str = "Communication",
                       department_name: str = "CEDAR 9 MED SURG", year: int = 2020) -> DataFrame:
    """The de-duplicated answer rows behind one summary cell (raw domain, department, year)."""
    t = tables_of(spark, root)
    q = question_domains(t).filter(label_eq("domain", domain)) \
                           .select("question_key", "domain").distinct()
    depts = t.small("departments").filter(label_eq("department_name", department_name)) \
                                  .select("department_key", "department_name")
    # Question and department are part of an answer's identity, so the cell's answers are
    # picked before their copies are removed.
    a = (filter_fiscal_years(answers_of(t), years=[year]).join(q, "question_key", "left_semi")
         .join(depts, "department_key", "left_semi"))
    out = dedupe_answers(a).join(q, "question_key").join(depts, "department_key")
    units = survey_profile(t.responses, attribute_rows_only=True).select(
        "survey_id", F.explode("units").alias("unit"))
    out = out.join(units, "survey_id", "left").withColumn(
        "unit", F.coalesce(F.col("unit"), F.lit(OTHER)))
    out = scored_flags(out)
    return out.select("survey_id", "question_key", "value", "received_date", "unit", "domain",
                      "department_name", "answered", "top_box")


def reporting_dimension(spark: SparkSession, root: str, start: date | None = None,
                        end: date | None = None, as_of: date = AS_OF,
                        service_lines: str | None = DEFAULT_SERVICE_LINES) -> DataFrame:
    """Month, line, department, domain and question combinations for chosen lines."""
    t = tables_of(spark, root)
    a = filter_date_range(answers_of(t), start, end, as_of)
    # The attribution meets one row per survey and month that holds the questions answered.
    surveys = a.groupBy("survey_id", fiscal_year("received_date").alias("fiscal_year"),
                        F.month("received_date").alias("month"), "department_key") \
               .agg(F.collect_set("question_key").alias("_questions"))
    out = surveys.join(attribution_of(t, a), list(ATTRIBUTION_KEYS))
    lines = explode_selection(spark, service_lines).select(
        F.lower(F.rtrim("item")).alias("_line")).distinct()
    out = out.join(F.broadcast(lines), F.lower(F.rtrim("goal_service_line")) == F.col("_line"),
                   "left_semi")
    keys = ("fiscal_year", "month", "goal_service_line", "department_id", "department_name")
    out = out.select(*keys, F.explode("_questions").alias("question_key")).distinct()
    return filter_reportable_domains(out.join(question_domains(t), "question_key")).select(
        *keys, "goal_domain", "question_text").distinct()


def department_picklist(spark: SparkSession, root: str, start: date | None = None,
                        end: date | None = None, as_of: date = AS_OF) -> DataFrame:
    """Departments and goal service lines with non-age answers in a range, FY2019 onward."""
    t = tables_of(spark, root)
    a = filter_date_range(answers_of(t), start, end, as_of, min_fiscal_year=2019) \
        .filter(F.col("question_key") != INPATIENT.age_question)
    out = attribution_of(t, a.dropna(subset=["survey_id", "department_key"]))
    return out.select("department_id", "department_name",
                      F.col("goal_service_line").alias("service_line")).distinct()


def goal_attainment(spark: SparkSession, root: str, as_of: date = AS_OF) -> DataFrame:
    """Monthly pooled score against its unit-level goal: the gap and whether it was met.

    Rows of ``score_vs_goal`` that have both a score and a goal; ``gap`` is
    score minus goal and ``met`` is true when the score reaches the goal.
    """
    scored = score_vs_goal(spark, root, as_of)
    return scored.filter(F.col("score").isNotNull() & F.col("goal").isNotNull()).select(
        "fiscal_year", "month", "goal_unit", "department_id", "goal_service_line", "goal_domain",
        "goal", "score", "n", (F.col("score") - F.col("goal")).cast("decimal(5,3)").alias("gap"),
        (F.col("score") >= F.col("goal")).alias("met"))
