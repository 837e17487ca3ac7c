"""Answer enrichment: survey units and ages, service lines, departments,
goal units, question domains and patient details.

Per-survey attributes (unit, age) are answers to survey-attribute
questions.  They are folded into one per-survey profile by a single
aggregation with map-side partial combine, so the hot path joins the
answers to one survey-keyed table instead of self-joining the fact twice.
Fixed-size lookups are joined as broadcast hash joins by the callers
(``SurveyTables.small``), which never shuffles the answers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxscore.config import (
    AGE_QUESTION, INPATIENT, NO_KEY, OBSERVATION_UNIT, OTHER, UNIT_ALIASES_TO_OTHER,
    UNIT_QUESTION, UNIT_RENAMES, UNKNOWN, WOMENS_AND_CHILDRENS, Instrument,
)
from boxscore.functions.people import age_in_years, decode_sex, display_name, pediatric_flag
from boxscore.functions.scoring import goal_domain
from boxscore.functions.text import fold, label_eq, label_in, label_key
from boxscore.operators.skew import salted_left_join

RAW_COLUMNS = (
    "survey_id", "question_key", "service_code", "value", "received_date", "discharge_date",
    "account_key", "patient_key", "physician_key", "department_key",
)


def dedupe_answers(answers: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per distinct answer (all columns but ``loaded_at``).

    Re-sent copies collapse; two different values for one question both
    stay.  ``first_loaded_at`` keeps the earliest delivery.  Grouping
    treats NULLs as equal, like ``DISTINCT``.  With ``tasks`` the answers
    are shared among that many tasks first, so that none holds all
    different answers of a large file.
    """
    if tasks is not None:
        answers = answers.repartition(tasks, "survey_id", "question_key")
    return answers.groupBy(*RAW_COLUMNS).agg(F.min("loaded_at").alias("first_loaded_at"))


def distinct_by_survey(answers: DataFrame, tasks: int) -> DataFrame:
    """The distinct answers of each survey without their load time, partitioned by survey.

    One shuffle into ``tasks`` parts groups the answers by survey, and the
    copies are removed after it: removing them before would hold all
    different answers of a large file in one task.
    Answers without a survey can't be attributed and are left out.
    """
    return (answers.filter("survey_id is not null").select(*RAW_COLUMNS)
            .repartition(tasks, "survey_id").distinct())


def normalize_unit(value: Column) -> Column:
    """Survey unit code with aliases folded; other text kept as written (right-trimmed)."""
    v = F.rtrim(value)
    out = F.when(label_in(v, UNIT_ALIASES_TO_OTHER), F.lit(OTHER))
    for src, dst in UNIT_RENAMES:
        out = out.when(label_eq(v, src), F.lit(dst))
    return out.otherwise(v)


def survey_profile(responses: DataFrame, unit_question: int = UNIT_QUESTION,
                   age_question: int = AGE_QUESTION, attribute_rows_only: bool = False,
                   missing_unit: str = OTHER) -> DataFrame:
    """One row per survey: its distinct normalised units and its reported age.

    ``units`` holds each distinct normalised unit answer (any service
    code, NULLs ignored), or just ``missing_unit`` when there is none; its
    size is bounded by the unit vocabulary, not by the data.
    ``reported_age`` is the greatest age text in character order over
    answers with a real account (so '9' beats '85').  A single
    aggregation with partial combine does both, reading only four narrow
    columns.  With ``attribute_rows_only`` only unit and age answers are
    read (pushed to the scan), so surveys without either are absent and
    callers default them.
    """
    rows = responses
    if attribute_rows_only:
        rows = rows.filter(F.col("question_key").isin(unit_question, age_question))
    unit = F.when((F.col("question_key") == unit_question) & F.col("value").isNotNull(),
                  normalize_unit(F.col("value")))
    age = F.when((F.col("question_key") == age_question) & (F.col("account_key") > 0),
                 F.col("value"))
    prof = (rows
            .select("survey_id", unit.alias("_unit"), age.alias("_age"))
            .groupBy("survey_id")
            .agg(F.collect_set("_unit").alias("_units"), F.max("_age").alias("reported_age")))
    return prof.select(
        "survey_id",
        F.when(F.size("_units") == 0, F.array(F.lit(missing_unit)))
        .otherwise(F.array_sort("_units")).alias("units"),
        "reported_age",
        pediatric_flag("reported_age").alias("pediatric"),
    )


def unit_line_lookup(unit_service_lines: DataFrame) -> DataFrame:
    """Unit key -> survey service line, one row per distinct (key, line).

    The observation unit always maps to the women's and children's line;
    a NULL mapped line reads 'Other'.
    """
    key = label_key("unit")
    line = (F.when(key == F.lit(fold(OBSERVATION_UNIT)), F.lit(WOMENS_AND_CHILDRENS))
            .otherwise(F.coalesce(F.col("service_line"), F.lit(OTHER))))
    return unit_service_lines.select(key.alias("_unit_key"), line.alias("_mapped_line")).distinct()


def attach_survey_service_line(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``survey_service_line`` from the unit; unmapped units read 'Other'.

    A unit mapped to two lines gives two rows.
    """
    key = label_key("unit")
    out = df.join(lookup, key == F.col("_unit_key"), "left")
    line = (F.when(key == F.lit(fold(OBSERVATION_UNIT)), F.lit(WOMENS_AND_CHILDRENS))
            .otherwise(F.coalesce(F.col("_mapped_line"), F.lit(OTHER))))
    return out.withColumn("survey_service_line", line).drop("_unit_key", "_mapped_line")


def goal_service_line(survey_line: Column, location_line: Column, year: Column) -> Column:
    """Service line used for goals.

    The department's line, except that 'Unknown', and 'Transplant' in
    FY2018, defer to the survey's line; a NULL line is 'Unknown'.
    """
    loc = label_key(location_line)
    return (F.when(location_line.isNull(), F.lit(UNKNOWN))
            .when((loc == F.lit("unknown")) | ((loc == F.lit("transplant")) & (year == 2018)),
                  survey_line)
            .otherwise(location_line))


def attach_goal_service_line(df: DataFrame, locations: DataFrame,
                             year_col: str = "fiscal_year") -> DataFrame:
    """Add ``goal_service_line`` from the department's location rows.

    A department listed twice gives two rows; no department or no
    location row gives 'Unknown'.
    """
    loc = locations.select(F.col("department_id").alias("_loc_dept"),
                           F.col("service_line").alias("_loc_line"))
    out = df.join(loc, F.col("department_id") == F.col("_loc_dept"), "left")
    return out.withColumn(
        "goal_service_line",
        goal_service_line(F.col("survey_service_line"), F.col("_loc_line"), F.col(year_col)),
    ).drop("_loc_dept", "_loc_line")


def crosswalk_lookup(unit_crosswalk: DataFrame) -> DataFrame:
    """(fiscal year, numeric department id) -> goal-sheet unit.

    The crosswalk stores ids as text; surrounding spaces are removed and
    text that is not an integer never matches.  A NULL unit reads
    'Unknown'.  Identical rows collapse.
    """
    return (unit_crosswalk
            .select(F.col("fiscal_year").alias("_cw_year"),
                    F.trim("department_id").try_cast("long").alias("_cw_dept"),
                    F.coalesce("goal_unit", F.lit(UNKNOWN)).alias("_cw_unit"))
            .filter(F.col("_cw_dept").isNotNull())
            .distinct())


def attach_goal_unit(df: DataFrame, lookup: DataFrame, year_col: str = "fiscal_year") -> DataFrame:
    """Add ``goal_unit``: the year's goal-sheet unit of the department, else 'Unknown'."""
    out = df.join(lookup, (F.col(year_col) == F.col("_cw_year"))
                  & (F.col("department_id") == F.col("_cw_dept")), "left")
    return out.withColumn("goal_unit", F.coalesce(F.col("_cw_unit"), F.lit(UNKNOWN))) \
              .drop("_cw_year", "_cw_dept", "_cw_unit")


def question_lookup(questions: DataFrame, question_attrs: DataFrame,
                    instrument: Instrument = INPATIENT) -> DataFrame:
    """Instrument questions with variable name, domain, goal domain and short text.

    Only keys present in ``questions`` appear; a key without attributes
    has one row with NULL domain and text.  Repeated attribute rows
    collapse.
    """
    q = questions.filter(F.col("question_key").isin(list(instrument.questions))) \
                 .select("question_key", "variable_name")
    attrs = question_attrs.select("question_key", "domain", "question_text").distinct()
    out = q.join(attrs, "question_key", "left")
    return out.select(
        "question_key", "variable_name", "domain",
        goal_domain(instrument).alias("goal_domain"), "question_text",
    ).distinct()


def attach_hospital_area(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add area id and name by department id; duplicated departments double rows."""
    loc = locations.select(F.col("department_id").alias("_area_dept"), "area_id", "area_name")
    return df.join(loc, F.col("department_id") == F.col("_area_dept"), "left").drop("_area_dept")


PHYSICIAN_COLUMNS = ("physician_name", "physician_department", "physician_division",
                     "provider_number")
PERSON_KEYS = ("survey_id", "account_key", "patient_key", "physician_key")


def survey_people(answers: DataFrame, accounts: DataFrame, patients: DataFrame,
                  physicians: DataFrame | None = None) -> DataFrame:
    """Patient and physician details per distinct (survey, account, patient, physician).

    The person tables grow with the data, so they are joined to this
    survey-grain table (one row per survey, a small fraction of the
    answers) rather than to every answer.  The "no account" and "no
    physician" sentinel keys can cover many surveys, so those two joins
    are salted on them.
    """
    keys = answers.select(*PERSON_KEYS).distinct()
    acc = accounts.select("account_key", "record_number")
    pat = patients.select("patient_key", "last_name", "first_name", "birth_date", "sex")
    out = salted_left_join(keys, acc, "account_key", [NO_KEY], "survey_id")
    out = out.join(pat, "patient_key", "left")
    if physicians is not None:
        phy = physicians.select("physician_key", *PHYSICIAN_COLUMNS)
        out = salted_left_join(out, phy, "physician_key", [NO_KEY], "survey_id")
    return out.select(
        *PERSON_KEYS, "record_number",
        display_name("last_name", "first_name").alias("patient_name"), "birth_date",
        decode_sex("sex").alias("sex"), *(PHYSICIAN_COLUMNS if physicians is not None else ()))


def attach_people(answers: DataFrame, people: DataFrame, as_of) -> DataFrame:
    """Join survey-grain person details back and add the two ages."""
    out = answers.join(people, list(PERSON_KEYS), "left")
    return (out.withColumn("age", age_in_years("birth_date", F.lit(as_of)))
               .withColumn("age_at_receipt", age_in_years("birth_date", F.col("received_date"))))
