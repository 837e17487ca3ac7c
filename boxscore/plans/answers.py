"""Answer-level jobs: the instrument's answers, their flags, bands, domains,
survey attributes, date windows and padding.

Each job reads the tables below ``root`` and returns a lazy DataFrame.
Filters on stored columns reach the Parquet scan; every lookup table is
a fixed-size dimension joined as a checked broadcast.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxscore.config import CALENDAR_FIRST_DAY, CALENDAR_LAST_DAY, INPATIENT
from boxscore.functions.dates import fiscal_year, to_date, trailing_window
from boxscore.functions.scoring import answered, response_band, top_box
from boxscore.operators import attribution as attr
from boxscore.operators.calendar import calendar_days, fiscal_calendar as build_calendar
from boxscore.operators.calendar import pad_discharge_dates, pad_received_dates
from boxscore.operators.enrich import (
    attach_hospital_area as join_hospital_area, attach_people, dedupe_answers, question_lookup,
    survey_people, survey_profile,
)
from boxscore.operators.filters import (
    exclude_adjusted_surveys as drop_adjusted_surveys, filter_date_range, filter_instrument,
    filter_reportable_domains, filter_trailing_months,
)
from boxscore.plans.defaults import AS_OF
from boxscore.sources.tables import SurveyTables, broadcast_if_within

RESPONSE_COLUMNS = (
    "survey_id", "question_key", "service_code", "value", "received_date", "discharge_date",
    "account_key", "patient_key", "physician_key", "department_key", "loaded_at",
)


def tables_of(spark: SparkSession, root: str) -> SurveyTables:
    # Joins on more keys than the survey reuse the answers' grouping by survey.
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    return SurveyTables(spark, root)


def answers_of(tables: SurveyTables) -> DataFrame:
    """The inpatient instrument's answers, repeats kept."""
    return filter_instrument(tables.responses, INPATIENT)


def question_domains(tables: SurveyTables, instrument=INPATIENT) -> DataFrame:
    """Instrument questions with domain, goal domain and text (a checked broadcast)."""
    return broadcast_if_within(question_lookup(tables.questions, tables.question_attrs, instrument),
                               tables.row_count("question_attrs") + tables.row_count("questions"))


def instrument_answers(spark: SparkSession, root: str) -> DataFrame:
    """Answers with service code IN and one of the 50 instrument questions."""
    return answers_of(tables_of(spark, root)).select(*RESPONSE_COLUMNS)


def top_box_flags(spark: SparkSession, root: str) -> DataFrame:
    """Each instrument answer marked answered (not NULL) and top box (best label)."""
    a = answers_of(tables_of(spark, root))
    return a.select("survey_id", "question_key", "value",
                    answered().alias("answered"), top_box(INPATIENT).alias("top_box"))


def response_bands(spark: SparkSession, root: str) -> DataFrame:
    """Each instrument answer with its five-step band."""
    a = answers_of(tables_of(spark, root))
    return a.select("survey_id", "question_key", "value",
                    response_band(INPATIENT).alias("response_band"))


def goal_domains(spark: SparkSession, root: str) -> DataFrame:
    """Each instrument question's domain(s), goal domain and short text."""
    t = tables_of(spark, root)
    return question_lookup(t.questions, t.question_attrs, INPATIENT).select(
        "question_key", "domain", "goal_domain", "question_text")


def survey_units(spark: SparkSession, root: str) -> DataFrame:
    """Each survey's distinct normalised unit(s); 'Other' when it reported none."""
    prof = survey_profile(tables_of(spark, root).responses)
    return prof.select("survey_id", F.explode("units").alias("unit"))


def survey_ages(spark: SparkSession, root: str) -> DataFrame:
    """Each survey's reported age (greatest text) and pediatric flag."""
    prof = survey_profile(tables_of(spark, root).responses)
    return prof.select("survey_id", "reported_age", "pediatric")


def survey_service_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each (survey, unit) with its survey service line(s)."""
    from boxscore.operators.enrich import attach_survey_service_line, unit_line_lookup
    t = tables_of(spark, root)
    units = survey_units(spark, root)
    lookup = broadcast_if_within(unit_line_lookup(t.unit_service_lines),
                                 t.row_count("unit_service_lines"))
    return attach_survey_service_line(units, lookup).select(
        "survey_id", "unit", "survey_service_line").distinct()


def attribution_of(tables: SurveyTables, answers: DataFrame | None = None) -> DataFrame:
    """Survey-level attribution of the instrument answers (see ``operators.attribution``)."""
    a = answers_of(tables) if answers is None else answers
    return attr.survey_attribution(tables, attr.answer_keys(a))


def goal_service_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each survey, year, unit and department with the service line used for goals."""
    t = tables_of(spark, root)
    return attribution_of(t).select(
        "survey_id", "fiscal_year", "unit", "survey_service_line", "department_id",
        "goal_service_line").distinct()


def department_goal_units(spark: SparkSession, root: str) -> DataFrame:
    """Each year's department with its unit name on that year's goal sheet."""
    t = tables_of(spark, root)
    keys = answers_of(t).select(fiscal_year("received_date").alias("fiscal_year"),
                                "department_key").distinct()
    depts = t.small("departments").select("department_key", "department_id")
    out = attr.with_goal_units(keys.join(depts, "department_key", "left"), t)
    return out.select("fiscal_year", "department_key", "department_id", "goal_unit").distinct()


def distinct_answers(spark: SparkSession, root: str) -> DataFrame:
    """Instrument answers without exact repeats, with the first load time."""
    t = tables_of(spark, root)
    return dedupe_answers(answers_of(t), t.survey_tasks())


def patient_details(spark: SparkSession, root: str, as_of: date = AS_OF) -> DataFrame:
    """Each instrument answer with record number, display name, decoded sex and ages.

    Person details are looked up once per (survey, account, patient,
    physician) and joined back, so the growing person tables never meet
    the answers.  The answers keep their repeats, so the join back is a
    plain shuffle join whose oversized partitions AQE can split.
    """
    t = tables_of(spark, root)
    a = answers_of(t)
    people = survey_people(a, t.accounts, t.patients)
    out = attach_people(a, people, to_date(as_of))
    return out.select("survey_id", "question_key", "record_number", "patient_name",
                      "birth_date", "sex", "age", "age_at_receipt")


def trailing_window_answers(spark: SparkSession, root: str, as_of: date = AS_OF) -> DataFrame:
    """Instrument answers received in the 25 whole months ending with as_of's month."""
    return filter_trailing_months(answers_of(tables_of(spark, root)), as_of).select(
        *RESPONSE_COLUMNS)


def date_range_answers(spark: SparkSession, root: str, start: date | None = None,
                       end: date | None = None, as_of: date = AS_OF,
                       min_fiscal_year: int | None = 2019) -> DataFrame:
    """Instrument answers in an inclusive range (defaults: 2018-07-01 to the day before as_of)."""
    return filter_date_range(answers_of(tables_of(spark, root)), start, end, as_of,
                             min_fiscal_year).select(*RESPONSE_COLUMNS)


def reportable_domain_answers(spark: SparkSession, root: str) -> DataFrame:
    """Instrument answers whose goal domain is reported on the scorecards."""
    t = tables_of(spark, root)
    out = answers_of(t).join(question_domains(t).select("question_key", "goal_domain"),
                             "question_key", "inner")
    return filter_reportable_domains(out).select(
        "survey_id", "question_key", "value", "received_date", "goal_domain")


def fiscal_calendar(spark: SparkSession, root: str, first_day: date = CALENDAR_FIRST_DAY,
                    last_day: date = CALENDAR_LAST_DAY) -> DataFrame:
    """Day calendar with fiscal attributes, widened to every received date."""
    return build_calendar(spark, tables_of(spark, root).responses, to_date(first_day),
                          to_date(last_day))


def received_day_padding(spark: SparkSession, root: str, start: date | None = None,
                         end: date | None = None) -> DataFrame:
    """Window answers by received day plus one placeholder per empty window day.

    The window defaults to the trailing window of the default dashboard date.
    """
    dflt = trailing_window(AS_OF)
    s, e = to_date(start or dflt[0]), to_date(end or dflt[1])
    cal = calendar_days(spark, s, e)
    out = pad_received_dates(answers_of(tables_of(spark, root)), cal, s, e)
    return out.select("event_date", "survey_id", "question_key", "value")


def discharge_day_padding(spark: SparkSession, root: str, as_of: date = AS_OF,
                          first_day: date = CALENDAR_FIRST_DAY,
                          last_day: date = CALENDAR_LAST_DAY) -> DataFrame:
    """Window answers on their discharge day plus a placeholder per undischarged calendar day."""
    cal = calendar_days(spark, to_date(first_day), to_date(last_day))
    window = filter_trailing_months(answers_of(tables_of(spark, root)), as_of)
    out = pad_discharge_dates(window, cal,
                              calendar_rows=(to_date(last_day) - to_date(first_day)).days + 1)
    return out.select(F.col("event_discharge_date").alias("event_date"), "survey_id",
                      "question_key", "value")


def exclude_adjusted_surveys(spark: SparkSession, root: str) -> DataFrame:
    """Instrument answers of surveys not marked 'NOT INCLUDED' in the adjusted sample."""
    t = tables_of(spark, root)
    return drop_adjusted_surveys(t.responses, t.small("questions"), answers_of(t)).select(
        *RESPONSE_COLUMNS)


def attach_hospital_area(spark: SparkSession, root: str) -> DataFrame:
    """Instrument answers with a goal domain, with their department's hospital area(s)."""
    t = tables_of(spark, root)
    dom = question_domains(t).filter(F.col("goal_domain").isNotNull()) \
                             .select("question_key").distinct()
    a = answers_of(t).join(dom, "question_key", "left_semi")
    a = a.join(t.small("departments").select("department_key", "department_id"),
               "department_key", "left")
    out = join_hospital_area(a, t.small("locations"))
    return out.select("survey_id", "question_key", "department_id", "area_id", "area_name")


def question_goal_domain_listing(spark: SparkSession, root: str) -> DataFrame:
    """Each instrument question's domains with the number of answers it received."""
    t = tables_of(spark, root)
    counts = answers_of(t).groupBy("question_key").agg(F.count(F.lit(1)).alias("n_answers"))
    q = goal_domains(spark, root)
    return q.join(counts, "question_key", "left").select(
        "question_key", "domain", "goal_domain", "question_text",
        F.coalesce("n_answers", F.lit(0)).cast("long").alias("n_answers"))


def attributed_answers(tables: SurveyTables, answers: DataFrame, *, goal_units: bool = False,
                       instrument=INPATIENT, domains: bool = True,
                       keys_from: DataFrame | None = None) -> DataFrame:
    """Answers combined with every attribution row of their survey and with their domains.

    Adds fiscal_year, unit, survey_service_line, department_id,
    department_name, goal_service_line (and goal_unit when asked), plus
    domain, goal_domain and question_text from the question lookup
    (questions absent from ``questions`` drop out).  The attribution is
    computed per survey and joined on survey keys; the question lookup is
    a broadcast.  ``keys_from`` are the same answers before their copies
    were removed; a narrow scan of them finds the survey keys.
    """
    attribution = attr.survey_attribution(
        tables, attr.answer_keys(answers if keys_from is None else keys_from))
    if goal_units:
        attribution = attr.with_goal_units(attribution, tables)
    out = attr.attribute_answers(answers, tables.beside_answers(attribution))
    if domains:
        out = out.join(question_domains(tables, instrument).drop("variable_name"),
                       "question_key", "inner")
    return out


def scored_flags(df: DataFrame, instrument=INPATIENT) -> DataFrame:
    """Add answered and top_box."""
    return df.withColumn("answered", answered()).withColumn("top_box", top_box(instrument))
