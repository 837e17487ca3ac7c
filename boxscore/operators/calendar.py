"""Day calendar and calendar padding of dashboard feeds.

The calendar is generated with ``sequence``/``explode`` - one row per
day, a few thousand rows for decades - and its extent is widened to every
received date so that each answer finds its day.  Padding adds
placeholder rows for days without answers by anti-joining the calendar
with the distinct answer days, so the answers themselves are never
shuffled by date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxscore.config import CALENDAR_FIRST_DAY, CALENDAR_LAST_DAY
from boxscore.functions.dates import fiscal_month, fiscal_year, month_name, quarter_name
from boxscore.sources.tables import broadcast_if_within

CALENDAR_COLUMNS = ("day", "fiscal_year", "fiscal_month", "year", "month", "month_name",
                    "quarter_name")


def calendar_days(spark: SparkSession, first_day: date, last_day: date) -> DataFrame:
    """Every day in [first_day, last_day] with fiscal and calendar attributes."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day), F.expr("INTERVAL 1 DAY")))
        .alias("day"))
    return add_fiscal_attributes(days, "day")


def add_fiscal_attributes(df: DataFrame, column: str = "day") -> DataFrame:
    """Fiscal year and month, calendar year and month, month and quarter names."""
    d = F.col(column)
    return df.select(
        "*",
        fiscal_year(d).alias("fiscal_year"),
        fiscal_month(d).alias("fiscal_month"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        quarter_name(d).alias("quarter_name"),
    )


def fiscal_calendar(spark: SparkSession, responses: DataFrame | None = None,
                    first_day: date = CALENDAR_FIRST_DAY,
                    last_day: date = CALENDAR_LAST_DAY) -> DataFrame:
    """Day calendar covering [first_day, last_day] widened to every received date.

    The widening reads only the min and max of ``received_date`` (a
    global aggregate of two values; Parquet statistics make it cheap).
    """
    if responses is None:
        return calendar_days(spark, first_day, last_day)
    bounds = responses.agg(F.min("received_date").alias("lo"), F.max("received_date").alias("hi"))
    days = bounds.select(F.explode(F.sequence(
        F.least(F.coalesce("lo", F.lit(first_day)), F.lit(first_day)),
        F.greatest(F.coalesce("hi", F.lit(last_day)), F.lit(last_day)),
        F.expr("INTERVAL 1 DAY"))).alias("day"))
    return add_fiscal_attributes(days, "day")


def day_count(first_day: date, last_day: date) -> int:
    return (last_day - first_day).days + 1


def pad_received_dates(answers: DataFrame, calendar: DataFrame, start: date, end: date,
                       date_col: str = "received_date", calendar_rows: int | None = None) -> DataFrame:
    """Window answers with ``event_date``, plus a placeholder per window day without one.

    Placeholders carry ``event_date`` and NULL answer columns.  The
    distinct answer days are at most the window's days, so that set is
    broadcast to the anti join.
    """
    window_days = calendar.filter(F.col("day").between(F.lit(start), F.lit(end))) \
                          .select(F.col("day").alias("event_date"))
    in_window = answers.filter(F.col(date_col).between(F.lit(start), F.lit(end))) \
                       .withColumn("event_date", F.col(date_col))
    bound = calendar_rows if calendar_rows is not None else day_count(start, end)
    seen = broadcast_if_within(in_window.select("event_date").distinct(), bound)
    empty = window_days.join(seen, "event_date", "left_anti")
    return in_window.unionByName(empty, allowMissingColumns=True)


def pad_discharge_dates(answers: DataFrame, calendar: DataFrame,
                        date_col: str = "discharge_date", calendar_rows: int = 100_000) -> DataFrame:
    """Answers placed on their discharge day, plus a placeholder per calendar day without one.

    ``event_discharge_date`` is the discharge date when it lies in the
    calendar, else NULL.  Every calendar day equal to no answer's
    discharge date adds a placeholder (NULL answer columns) whose
    ``event_discharge_date`` is that day - the number of placeholders
    depends on the calendar's extent.  Planned as a broadcast semi join
    plus an anti join on the distinct discharge days (a set no larger
    than the calendar), instead of a full outer join that would shuffle
    the answers by date.
    """
    days = calendar.select(F.col("day").alias("_cal_day"))
    small_days = broadcast_if_within(days, calendar_rows)
    placed = answers.join(small_days, F.col(date_col) == F.col("_cal_day"), "left") \
                    .withColumnRenamed("_cal_day", "event_discharge_date")
    seen = broadcast_if_within(
        answers.select(F.col(date_col).alias("event_discharge_date"))
        .filter(F.col("event_discharge_date").isNotNull()).distinct(), calendar_rows)
    empty = days.select(F.col("_cal_day").alias("event_discharge_date")) \
                .join(seen, "event_discharge_date", "left_anti")
    return placed.unionByName(empty, allowMissingColumns=True)
