"""Survey volumes, coverage and data-quality audits.

Distinct survey counts are exact unless the job says otherwise; the
approximate volume uses HyperLogLog++ sketches merged across tasks, so
its memory per group is fixed whatever the group's size.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxscore.config import INPATIENT, INPATIENT_SERVICE_LINE, OPEN_ERAS, UNIT_QUESTION, UNKNOWN
from boxscore.functions.dates import fiscal_month, fiscal_year, month_name, quarter_name
from boxscore.functions.dates import to_date
from boxscore.functions.text import label_eq
from boxscore.operators import attribution as attr
from boxscore.operators import goals as G
from boxscore.operators.enrich import survey_profile
from boxscore.operators.filters import (
    filter_date_range, filter_fiscal_years, filter_reportable_domains, filter_trailing_months,
)
from boxscore.operators.metrics import count_surveys, pivot_fiscal_months
from boxscore.plans.answers import (
    answers_of, attributed_answers, attribution_of, question_domains, tables_of,
)
from boxscore.plans.defaults import AS_OF, IN_EFFECT_END, IN_EFFECT_START
from boxscore.plans.goals import goal_row_bound, goals_of
from boxscore.sources.tables import broadcast_if_within

# Relative standard deviation of the approximate counts: 2% gives a 5%
# bound on the relative error with about 95% confidence.
APPROX_RSD = 0.02


def approx_department_volume(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct surveys per department and fiscal month (HyperLogLog++)."""
    a = answers_of(tables_of(spark, root))
    return a.groupBy(
        "department_key", fiscal_year("received_date").alias("fiscal_year"),
        fiscal_month("received_date").alias("fiscal_month"),
    ).agg(F.approx_count_distinct("survey_id", APPROX_RSD).cast("double").alias("approx_surveys"))


def department_volume(spark: SparkSession, root: str, start: date | None = None,
                      end: date | None = None, as_of: date = AS_OF,
                      department_ids: list[int] | None = None) -> DataFrame:
    """Distinct surveys per fiscal year, month, survey line, unit and department."""
    t = tables_of(spark, root)
    a = filter_date_range(answers_of(t), start, end, as_of)
    days = a.select("survey_id", "received_date", "department_key").distinct()
    out = attributed_answers(t, days, domains=False)
    if department_ids is not None:
        out = out.filter(F.col("department_id").isin(list(department_ids)))
    out = out.withColumn("month", F.month("received_date"))
    return count_surveys(out, ("fiscal_year", "month", "survey_service_line", "unit",
                               "department_id", "department_name"))


def _window_year(spark: SparkSession, root: str, as_of: date, year: int) -> DataFrame:
    t = tables_of(spark, root)
    a = filter_fiscal_years(filter_trailing_months(answers_of(t), as_of), years=[year])
    days = a.select("survey_id", "received_date", "department_key").distinct()
    return attributed_answers(t, days, domains=False)


def service_line_volume(spark: SparkSession, root: str, as_of: date = AS_OF,
                        year: int = 2019) -> DataFrame:
    """Distinct surveys per quarter, month and goal service line in one window year."""
    out = _window_year(spark, root, as_of, year).select(
        "survey_id", "fiscal_year", quarter_name("received_date").alias("quarter_name"),
        month_name("received_date").alias("month_name"), "goal_service_line")
    return count_surveys(out, ("fiscal_year", "quarter_name", "month_name", "goal_service_line"))


def volume_crosstab(spark: SparkSession, root: str, as_of: date = AS_OF,
                    year: int = 2019) -> DataFrame:
    """Distinct surveys per goal service line in fiscal months 1-3 of one window year."""
    out = _window_year(spark, root, as_of, year).withColumn(
        "fiscal_month", fiscal_month("received_date"))
    return pivot_fiscal_months(out, "goal_service_line", (1, 2, 3))


def lag_days(loaded_at: str = "loaded_at", received: str = "received_date"):
    """Whole days (floor) from midnight of the received date to the load time."""
    seconds = F.expr(f"timestampdiff(SECOND, CAST({received} AS TIMESTAMP_NTZ), {loaded_at})")
    return F.floor(seconds / F.lit(86400)).cast("int")


def late_answer_audit(spark: SparkSession, root: str, lag_days_limit: int = 30) -> DataFrame:
    """Late-loaded instrument answers per received fiscal month."""
    a = answers_of(tables_of(spark, root)).withColumn("_lag", lag_days())
    late = F.col("_lag") > lag_days_limit
    return a.groupBy(fiscal_year("received_date").alias("fiscal_year"),
                     fiscal_month("received_date").alias("fiscal_month")).agg(
        F.sum(late.cast("long")).alias("late_rows"),
        F.count_distinct(F.when(late, F.col("survey_id"))).alias("late_surveys"),
        F.count(F.lit(1)).alias("all_rows"),
        F.max("_lag").alias("max_lag_days"),
    )


def duplicate_answer_audit(spark: SparkSession, root: str) -> DataFrame:
    """Survey-question pairs delivered more than once, with their distinct values.

    Besides the instrument's answers these are all unit answers, whatever
    their service code, as survey units come from any of them.
    """
    rows = tables_of(spark, root).responses
    of_instrument = F.col("question_key").isin(list(INPATIENT.questions)) & label_eq(
        "service_code", INPATIENT.service_code)
    a = rows.filter((F.col("question_key") == UNIT_QUESTION) | of_instrument)
    g = a.groupBy("survey_id", "question_key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count_distinct("value") + F.max(F.col("value").isNull().cast("long"))).alias("n_values"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return g.filter(F.col("n_rows") > 1).select(
        "survey_id", "question_key", "n_rows", F.col("n_values").cast("long").alias("n_values"),
        "first_loaded_at", "last_loaded_at")


def survey_count_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Returned surveys per fiscal month with the gaps that affect attribution."""
    t = tables_of(spark, root)
    a = answers_of(t)
    depts = broadcast_if_within(t.departments.select("department_key",
                                                     F.lit(True).alias("_known")),
                                t.row_count("departments"))
    flags = (a.join(depts, "department_key", "left")
             .groupBy("survey_id").agg(
                 F.max((F.col("account_key") == -1).cast("int")).alias("_no_account"),
                 F.max(F.col("_known").isNull().cast("int")).alias("_unknown_department")))
    unit_answers = (t.responses.filter((F.col("question_key") == UNIT_QUESTION)
                                       & F.col("value").isNotNull())
                    .select("survey_id").distinct().withColumn("_has_unit", F.lit(1)))
    profile = survey_profile(t.responses, attribute_rows_only=True).select(
        "survey_id", (F.size("units") >= 2).cast("int").alias("_two_units"))
    months = a.select("survey_id", fiscal_year("received_date").alias("fiscal_year"),
                      fiscal_month("received_date").alias("fiscal_month")).distinct()
    out = (months.join(flags, "survey_id", "left")
           .join(unit_answers, "survey_id", "left")
           .join(profile, "survey_id", "left"))
    return out.groupBy("fiscal_year", "fiscal_month").agg(
        F.count(F.lit(1)).alias("surveys"),
        F.sum(F.when(F.col("_has_unit").isNull(), 1).otherwise(0)).cast("long").alias("no_unit"),
        F.sum(F.coalesce("_two_units", F.lit(0))).cast("long").alias("two_units"),
        F.sum("_no_account").cast("long").alias("no_account"),
        F.sum("_unknown_department").cast("long").alias("unknown_department"),
    )


def received_date_coverage(spark: SparkSession, root: str, as_of: date = AS_OF) -> DataFrame:
    """Distinct received dates of instrument answers in the dashboard window."""
    t = tables_of(spark, root)
    a = filter_trailing_months(answers_of(t), as_of)
    a = a.join(t.small("questions").select("question_key"), "question_key", "left_semi")
    return a.select("received_date").distinct()


# -- goals attached to answers ------------------------------------------------


def _keyed_answers(spark: SparkSession, root: str, answers: DataFrame):
    t = tables_of(spark, root)
    out = attributed_answers(t, answers, goal_units=True, domains=False)
    # A question with several short texts still has one goal domain.
    domains = question_domains(t).select(
        "question_key", "domain", "goal_domain").distinct()
    out = out.join(domains, "question_key")
    out = out.withColumn("department_id", F.coalesce(F.col("department_id").cast("string"),
                                                     F.lit(UNKNOWN)))
    return t, out


def _goal_keys(tables: SurveyTables, answers: DataFrame, instrument=INPATIENT) -> DataFrame:
    """Distinct units, departments, lines and domains of the answers.

    The answers are reduced to one row per survey and domain before they
    meet the attribution.
    """
    domains = question_domains(tables, instrument).select(
        "question_key", "domain", "goal_domain").distinct()
    surveys = answers.select(
        "survey_id", fiscal_year("received_date").alias("fiscal_year"), "department_key",
        "question_key").join(domains, "question_key").drop("question_key").distinct()
    attribution = attr.with_goal_units(attribution_of(tables, answers), tables)
    return surveys.join(attribution, list(attr.ATTRIBUTION_KEYS)).select(
        "fiscal_year", "unit", "goal_unit", "goal_service_line", "domain", "goal_domain",
        F.coalesce(F.col("department_id").cast("string"), F.lit(UNKNOWN)).alias("department_id"),
    ).distinct()


def _display_unit(column: str = "unit"):
    return F.when(label_eq(column, "SHRTSTAY"), F.lit("SSU")).otherwise(F.col(column))


def unit_goals_in_effect(spark: SparkSession, root: str, start: date = IN_EFFECT_START,
                         end: date = IN_EFFECT_END) -> DataFrame:
    """Unit-level goals attached to answers in a window, per line, department and unit."""
    t = tables_of(spark, root)
    a = answers_of(t).filter(F.col("received_date").between(F.lit(to_date(start)),
                                                            F.lit(to_date(end))))
    resolved = G.resolve_unit_goals(_goal_keys(t, a), goals_of(t), OPEN_ERAS,
                                    broadcast_goals=goal_row_bound(t) <= 1_000_000)
    return resolved.filter(F.col("goal").isNotNull() & F.col("domain").isNotNull()).select(
        F.col("goal_service_line").alias("service_line"), "department_id",
        _display_unit().alias("unit"), "domain", "goal_domain", "goal").distinct()


def service_line_goals_in_effect(spark: SparkSession, root: str, start: date = IN_EFFECT_START,
                                 end: date = IN_EFFECT_END) -> DataFrame:
    """Service-line goals attached to answers in a window, per line and unit.

    Goal domains take the service-line overrides (no pain override).
    """
    t = tables_of(spark, root)
    a = answers_of(t).filter(F.col("received_date").between(F.lit(to_date(start)),
                                                            F.lit(to_date(end))))
    resolved = G.resolve_service_line_goals(_goal_keys(t, a, INPATIENT_SERVICE_LINE), goals_of(t), OPEN_ERAS,
                                            broadcast_goals=goal_row_bound(t) <= 1_000_000)
    return resolved.filter(F.col("goal").isNotNull() & F.col("domain").isNotNull()).select(
        F.col("goal_service_line").alias("service_line"), _display_unit().alias("unit"),
        "domain", "goal_domain", "goal").distinct()


def responses_missing_goals(spark: SparkSession, root: str, as_of: date = AS_OF) -> DataFrame:
    """Reportable window answers of FY2018-2020 that received no unit or line goal."""
    t0 = tables_of(spark, root)
    a = filter_fiscal_years(filter_trailing_months(answers_of(t0), as_of), since=2018,
                            until=2020)
    a = a.filter(F.col("question_key") != 4)
    t, keyed = _keyed_answers(spark, root, a)
    keyed = filter_reportable_domains(keyed)
    resolved = G.resolve_unit_goals(keyed, goals_of(t), OPEN_ERAS,
                                    broadcast_goals=goal_row_bound(t) <= 1_000_000)
    return resolved.filter(F.col("goal_level") == "none").select(
        "survey_id", "question_key", "fiscal_year", "goal_unit", "department_id",
        "goal_service_line", "goal_domain")
