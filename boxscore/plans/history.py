"""What each answer said over time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxscore.plans.answers import answers_of, tables_of
from boxscore.sources.sinks import table_path, write_version

ANSWER = ("survey_id", "question_key")


def build_history(answers: DataFrame) -> DataFrame:
    """One row for each period in which the known value of an answer stayed the same.

    The latest load counts; of several values loaded at the same time the
    greatest text does, and a missing value only if there is no other.
    valid_to is NULL for what is known now.
    """
    loads = answers.groupBy(*ANSWER, "loaded_at").agg(F.max("value").alias("value"))
    in_order = Window.partitionBy(*ANSWER).orderBy("loaded_at")
    changes = loads.withColumn("_new", (F.row_number().over(in_order) == 1)
                               | ~F.col("value").eqNullSafe(F.lag("value").over(in_order))).filter("_new")
    return changes.select(
        *ANSWER, F.row_number().over(in_order).alias("version"), "value", F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(in_order).alias("valid_to"))


def with_delivery(history: DataFrame, delivery: DataFrame, answers: DataFrame) -> DataFrame:
    """``history`` after ``delivery``, where ``answers`` are all answers, the delivered ones included.

    Only the answers that the delivery touches are built anew, so it may
    also hold rows that were loaded before others.
    """
    touched = delivery.select(*ANSWER).distinct()
    return history.join(touched, list(ANSWER), "left_anti").unionByName(
        build_history(answers.join(touched, list(ANSWER), "left_semi")))


def known_at(history: DataFrame, moment: datetime) -> DataFrame:
    """Every answer as it was known at ``moment``."""
    at = F.lit(moment).cast("timestamp_ntz")
    return history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))) \
                  .select(*ANSWER, "value")


def answer_history(spark: SparkSession, root: str) -> DataFrame:
    """Store the history of all instrument answers and return it."""
    history = build_history(answers_of(tables_of(spark, root)))
    return spark.read.schema(history.schema).parquet(
        write_version(history, table_path(spark, root, "answer_history")))
