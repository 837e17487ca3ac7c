"""Ingest delivered answer files: validate, quarantine bad rows, stage good ones.

Every file is checked before anything is written: one whose columns or
types differ fails the ingest.  Each row is classified once with built-in
expressions (the question keys are a broadcast of the fixed question
table); valid rows are written partitioned by fiscal year and rejected
rows, with their reason, to a quarantine table.  Each write is a new
version of its table, so a re-run replaces the earlier output for every
reader instead of appending to it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxscore.config import CALENDAR_FIRST_DAY, CALENDAR_LAST_DAY
from boxscore.functions.dates import fiscal_year, to_date
from boxscore.plans.answers import RESPONSE_COLUMNS, tables_of
from boxscore.sources.sinks import table_path, write_partitioned, write_version
from boxscore.sources.tables import SCHEMAS, SurveyTables, check_every_file


def classify_responses(tables: SurveyTables, first_day: date = CALENDAR_FIRST_DAY,
                       last_day: date = CALENDAR_LAST_DAY) -> DataFrame:
    """Every responses row with ``fiscal_year`` and ``reject_reason`` (NULL when valid)."""
    known = tables.small("questions").select("question_key", F.lit(True).alias("_known"))
    rows = tables.responses.join(known, "question_key", "left")
    reason = (F.when(F.col("survey_id").isNull(), F.lit("missing survey_id"))
              .when(F.col("question_key").isNull(), F.lit("missing question_key"))
              .when(F.col("received_date").isNull(), F.lit("missing received_date"))
              .when(F.col("_known").isNull(), F.lit("unknown question_key"))
              .when(~F.col("received_date").between(F.lit(to_date(first_day)),
                                                    F.lit(to_date(last_day))),
                    F.lit("received_date outside calendar")))
    return rows.select(*RESPONSE_COLUMNS, fiscal_year("received_date").alias("fiscal_year"),
                       reason.alias("reject_reason"))


def ingest(tables: SurveyTables, valid_path: str, quarantine_path: str,
           first_day: date = CALENDAR_FIRST_DAY, last_day: date = CALENDAR_LAST_DAY) -> DataFrame:
    """Write valid rows by fiscal year and rejected rows with reasons; return the valid table."""
    rows = classify_responses(tables, first_day, last_day)
    write_version(rows.filter(F.col("reject_reason").isNotNull()), quarantine_path)
    valid = rows.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    written = write_partitioned(valid, valid_path)
    return tables.spark.read.schema(valid.schema).parquet(written).select(
        *RESPONSE_COLUMNS, "fiscal_year")


def ingest_responses(spark: SparkSession, root: str, first_day: date = CALENDAR_FIRST_DAY,
                     last_day: date = CALENDAR_LAST_DAY) -> DataFrame:
    """Validate and stage the delivered answers; rejected rows go to a quarantine table."""
    t = tables_of(spark, root)
    check_every_file(t.responses, SCHEMAS["responses"], "responses")
    return ingest(t, table_path(spark, root, "ingest/valid"),
                  table_path(spark, root, "ingest/quarantine"), first_day, last_day)
