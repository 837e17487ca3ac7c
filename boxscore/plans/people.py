"""Jobs about persons: repeated registrations, return visits and how many patients were heard."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxscore.config import INPATIENT
from boxscore.functions.dates import fiscal_year
from boxscore.functions.scoring import top_box
from boxscore.operators.components import connected_components
from boxscore.plans.answers import answers_of, tables_of
from boxscore.plans.surveys import build_survey_headers
from boxscore.sources.sinks import complete_versions, table_path, write_version
from boxscore.sources.tables import D, L, S, _schema, scan_table, table_location

REGISTRATIONS = _schema(("registration_key", L), ("registered_on", D), ("last_name", S), ("first_name", S),
                        ("birth_date", D), ("phone", S))
UNKNOWN_BIRTH_DATE = "1900-01-01"
SKETCH_BITS = 14   # 2 ** 14 registers: a standard error of 0.8 %


@F.pandas_udf(S)
def bare_name(names: pd.Series) -> pd.Series:
    """Only the letters of a name, in lower case and without their accents; None if nothing is left."""
    return names.map(lambda name: None if name is None else "".join(
        c for c in unicodedata.normalize("NFD", name.lower()) if c.isalpha()) or None)


def _shortened(name: str) -> Column:
    """The name and every form of it that lacks one letter.

    Names that differ by one inserted, deleted or replaced letter share one of these.
    """
    length = F.length(name)
    return F.array_distinct(F.concat(F.array(name), F.transform(
        F.sequence(F.lit(1), length), lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, length)))))


def _matches(people: DataFrame) -> DataFrame:
    """Links between people who share ``fact`` and whose names are at most one edit apart.

    Every entry has dozens of shortened forms, so only a hash of each is
    exchanged.  The names are compared once per pair that shares one.
    """
    keys = people.select("fact", "first", "node", F.explode(_shortened("last")).alias("_last")) \
                 .select("fact", "_last", "node", F.explode(_shortened("first")).alias("_first")) \
                 .select(F.xxhash64("fact", "_last", "_first").alias("key"), "node")
    # Merged, as Spark takes the size of the entries for that of their forms and would broadcast them.
    pairs = keys.withColumnRenamed("node", "a").hint("merge").join(keys.withColumnRenamed("node", "b"), "key") \
                .filter("a < b").select("a", "b").distinct()
    one = people.select(F.col("node").alias("a"), "fact", F.col("last").alias("_last"), F.col("first").alias("_first"))
    other = people.select(F.col("node").alias("b"), "fact", "last", "first")
    return pairs.join(one.hint("merge"), "a").join(other.hint("merge"), ["b", "fact"]) \
                .filter((F.levenshtein("last", "_last") <= 1) & (F.levenshtein("first", "_first") <= 1)) \
                .select("a", "b").distinct()


def link_registrations(registrations: DataFrame) -> DataFrame:
    """registration_key, person_key and n_registrations of every row.

    Registrations match when both names are at most one edit apart and they
    share the birth date or the telephone number; chains of matches make one
    person.  Equal entries are joined first.  The others are compared only
    with those that share a shortened form of both names, so a telephone
    number that thousands share causes no comparison of all with all.
    """
    born = F.when(F.col("birth_date") != F.lit(UNKNOWN_BIRTH_DATE).cast("date"), F.concat(F.lit("born "), F.col("birth_date").cast("string")))
    digits = F.regexp_replace("phone", "[^0-9]", "")
    rows = registrations.select(
        "registration_key", bare_name("last_name").alias("last"), bare_name("first_name").alias("first"),
        F.array_compact(F.array(born, F.when(digits != "", F.concat(F.lit("phone "), digits)))).alias("facts"))
    facts = rows.filter("last is not null and first is not null").select(
        "registration_key", "last", "first", F.explode("facts").alias("fact"))
    # The smallest registration stands for all that are written alike.
    alike = facts.groupBy("fact", "last", "first").agg(F.min("registration_key").alias("node"))
    same = facts.join(alike.hint("merge"), ["fact", "last", "first"]).select(F.col("registration_key").alias("a"), F.col("node").alias("b"))
    persons = connected_components(same.filter("a <> b").unionByName(_matches(alike)))
    linked = rows.select("registration_key").join(persons.hint("merge"), F.col("registration_key") == F.col("node"), "left").select(
        "registration_key", F.coalesce("component", "registration_key").alias("person_key"))
    sizes = linked.groupBy("person_key").agg(F.count("*").alias("n_registrations"))
    return linked.join(sizes, "person_key").select("registration_key", "person_key", "n_registrations")


def patient_links(spark: SparkSession, root: str) -> DataFrame:
    """The person that each registration belongs to."""
    return link_registrations(scan_table(
        spark, table_location(spark, root, "registrations"), REGISTRATIONS, "registrations"))


def return_visits(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Stays per department and fiscal year, those followed by a return, and how both were rated.

    A return is another stay of the same patient whose discharge is 1 to
    ``days`` days later.  Only the patient's next discharge day matters, so
    no stay is compared with all others.
    """
    t = tables_of(spark, root)
    top = top_box(INPATIENT)
    # A survey that contradicts itself on the overall rating has no mark.
    marks = (answers_of(t).filter((F.col("question_key") == INPATIENT.zero_to_ten_question) & F.col("value").isNotNull())
             .groupBy("survey_id").agg(F.min(top).alias("_least"), F.max(top).alias("mark"))
             .filter("_least = mark").drop("_least"))
    stays = (build_survey_headers(t).filter("discharge_date is not null")
             .join(t.small("departments").select("department_key"), "department_key", "left_semi")
             .join(t.patients.select("patient_key"), "patient_key", "left_semi")
             .select("survey_id", "patient_key", "department_key", "discharge_date"))
    later = (Window.partitionBy("patient_key").orderBy(F.datediff("discharge_date", F.lit("1970-01-01").cast("date")))
             .rangeBetween(1, days))
    returned = F.count("survey_id").over(later) > 0
    stays = stays.withColumn("_returned", returned).join(marks, "survey_id", "left")
    return stays.groupBy(fiscal_year("discharge_date").alias("fiscal_year"), "department_key").agg(
        F.count("*").alias("stays"), F.count_if("_returned").alias("returned"),
        F.avg(F.when(F.col("_returned"), F.col("mark"))).alias("rating_if_returned"),
        F.avg(F.when(~F.col("_returned"), F.col("mark"))).alias("rating_if_not"))


def sketch_patients(answers: DataFrame) -> DataFrame:
    """One sketch of the different patients for each department and month of ``answers``."""
    return answers.groupBy("department_key", F.trunc("received_date", "month").alias("month")).agg(
        F.hll_sketch_agg("patient_key", F.lit(SKETCH_BITS)).alias("sketch"))


def add_sketches(answers: DataFrame, folder: str) -> None:
    """Add a delivery to the stored sketches; its answers are all that is read.

    Adding the same answers again changes no estimate.
    """
    write_version(sketch_patients(answers), folder)


def patients_in_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Different patients of each department from one month through another, from stored sketches alone."""
    months = (spark.read.parquet(*complete_versions(spark, folder)).groupBy("department_key", "month")
              .agg(F.hll_union_agg("sketch").alias("sketch")))
    first = months.select("department_key", F.col("month").alias("first_month"))
    so_far = (Window.partitionBy("department_key", "first_month").orderBy("month")
              .rowsBetween(Window.unboundedPreceding, 0))
    return (months.join(first, "department_key").filter("month >= first_month").select(
        "department_key", "first_month", F.col("month").alias("last_month"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).cast("double").alias("patients")))


def survey_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of different patients for every department and range of months."""
    folder = table_path(spark, root, "patient_sketches")
    add_sketches(answers_of(tables_of(spark, root)), folder)
    return patients_in_ranges(spark, folder)
