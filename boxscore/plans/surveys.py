"""Jobs at the grain of one survey: the survey table, and what goes with a top rating.

Deliveries hold answers only.  Both jobs fold a survey's answers into one row
with a single aggregation.  The sets it collects hold question keys and unit
codes, so their size is bounded by the questionnaire, however often a survey
was sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxscore.config import (
    ADJUSTED_SAMPLE_VARIABLE, INPATIENT, NOT_INCLUDED, OTHER, UNIT_QUESTION,
)
from boxscore.functions.dates import fiscal_year
from boxscore.functions.people import pediatric_flag
from boxscore.functions.scoring import top_box
from boxscore.functions.text import label_eq
from boxscore.operators.enrich import normalize_unit
from boxscore.plans.answers import answers_of, tables_of
from boxscore.sources.sinks import table_path, write_version
from boxscore.sources.tables import SurveyTables

# What the answers of a survey should agree on.
HEADER_FIELDS = ("received_date", "discharge_date", "account_key", "patient_key", "physician_key",
                 "department_key")


def build_survey_headers(tables: SurveyTables) -> DataFrame:
    """One row per survey that answered the inpatient instrument.

    A header field is NULL when the survey's answers carry several values
    of it; ``conflicting`` then is true.  ``adjusted_out`` marks surveys
    that the vendor left out of the adjusted sample.
    """
    question, value = F.col("question_key"), F.col("value")
    ours = question.isin(list(INPATIENT.questions)) & label_eq("service_code", INPATIENT.service_code)
    flags = tables.small("questions").filter(F.col("variable_name") == ADJUSTED_SAMPLE_VARIABLE) \
                                     .select("question_key", F.lit(True).alias("_flag"))
    rows = tables.responses.join(flags, "question_key", "left").withColumn("_ours", ours)

    def of_ours(column: str):
        return F.when(F.col("_ours"), F.col(column))

    surveys = rows.groupBy("survey_id").agg(
        F.max("_ours").alias("_any"),
        *[F.min(of_ours(c)).alias(f"_least_{c}") for c in HEADER_FIELDS],
        *[F.max(of_ours(c)).alias(f"_greatest_{c}") for c in HEADER_FIELDS],
        F.collect_set(F.when((question == UNIT_QUESTION) & value.isNotNull(), normalize_unit(value)))
        .alias("_units"),
        F.max(F.when((question == INPATIENT.age_question) & (F.col("account_key") > 0), value))
        .alias("reported_age"),
        F.max(F.coalesce(F.col("_flag") & label_eq("value", NOT_INCLUDED), F.lit(False)))
        .alias("adjusted_out"),
        F.collect_set(F.when(F.col("_ours") & value.isNotNull(), question)).alias("_answered"),
        F.min(of_ours("loaded_at")).alias("first_loaded_at"),
        F.max(of_ours("loaded_at")).alias("last_loaded_at"),
    ).filter("_any")
    differs = [F.coalesce(F.col(f"_least_{c}") != F.col(f"_greatest_{c}"), F.lit(False))
               for c in HEADER_FIELDS]
    return surveys.select(
        "survey_id",
        *[F.when(~d, F.col(f"_least_{c}")).alias(c) for c, d in zip(HEADER_FIELDS, differs)],
        F.array_contains(F.array(*differs), True).alias("conflicting"),
        F.when(F.size("_units") == 0, F.array(F.lit(OTHER))).otherwise(F.array_sort("_units"))
        .alias("units"),
        "reported_age", pediatric_flag("reported_age").alias("pediatric"), "adjusted_out",
        F.size("_answered").cast("long").alias("questions_answered"),
        "first_loaded_at", "last_loaded_at")


def survey_headers(spark: SparkSession, root: str) -> DataFrame:
    """Store the survey table and return it.

    Each run rebuilds it from all deliveries as a new version, so late or
    re-sent answers to old surveys are always taken in.
    """
    headers = build_survey_headers(tables_of(spark, root))
    path = write_version(headers, table_path(spark, root, "survey_headers"))
    return spark.read.schema(headers.schema).parquet(path)


def rating_drivers(spark: SparkSession, root: str) -> DataFrame:
    """How top answers to each question go together with a top overall rating, per fiscal year.

    A survey counts for a question when it answered both that question and
    the overall rating, each without contradicting itself.  The shares say
    how many of the surveys with and without a top answer gave a top rating.
    """
    rating = INPATIENT.zero_to_ten_question
    marks = (answers_of(tables_of(spark, root))
             .filter(F.col("value").isNotNull() & (F.col("question_key") != INPATIENT.age_question))
             .select("survey_id", fiscal_year("received_date").alias("fiscal_year"), "question_key",
                     (top_box(INPATIENT) == 1).alias("_top")))
    surveys = marks.groupBy("survey_id", "fiscal_year").agg(
        F.collect_set(F.when(F.col("_top"), F.col("question_key"))).alias("_tops"),
        F.collect_set(F.when(~F.col("_top"), F.col("question_key"))).alias("_others"))
    # A question in both sets contradicts itself.
    surveys = surveys.select("fiscal_year", F.array_except("_tops", "_others").alias("_tops"),
                             F.array_except("_others", "_tops").alias("_others"))
    surveys = surveys.withColumn("_rated_top", F.array_contains("_tops", rating).cast("long")) \
                     .filter((F.col("_rated_top") == 1) | F.array_contains("_others", rating))

    def marked(questions: str, mark: int):
        return F.transform(questions, lambda q: F.struct(
            q.alias("question_key"), F.lit(mark).cast("long").alias("_mark")))

    pairs = surveys.select("fiscal_year", "_rated_top", F.inline(
        F.concat(marked("_tops", 1), marked("_others", 0)))).filter(F.col("question_key") != rating)
    totals = pairs.groupBy("fiscal_year", "question_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_mark").alias("n_top"),
        F.sum("_rated_top").alias("_rated"), F.sum(F.col("_mark") * F.col("_rated_top")).alias("_both"))
    n, top, rated, both = (F.col(c).cast("double") for c in ("n", "n_top", "_rated", "_both"))
    spread = top * (n - top) * rated * (n - rated)
    return totals.select(
        "fiscal_year", "question_key", "n", "n_top",
        F.when(top > 0, both / top).alias("rating_if_top"),
        F.when(n > top, (rated - both) / (n - top)).alias("rating_if_not"),
        F.when(spread > 0, F.round((n * both - top * rated) / F.sqrt(spread), 6)).alias("correlation"))
