"""Department scores over time: the monthly release, and alerts on unusual months."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from boxscore.functions.scoring import score_decimal
from boxscore.operators.enrich import RAW_COLUMNS
from boxscore.operators.filters import filter_reportable_domains
from boxscore.operators.metrics import pooled_score
from boxscore.plans.answers import answers_of, attributed_answers, scored_flags, tables_of
from boxscore.plans.scores import SCORE_KEYS, reportable_answers
from boxscore.sources.sinks import complete_versions, table_path, write_version
from boxscore.sources.tables import SurveyTables

MONTH = ("fiscal_year", "month")
RELEASE_SCHEMA = ("fiscal_year int, month int, department_id long, goal_domain string, "
                  "published_top_box long, published_answered long, released_on date, release string")


def distinct_with_flag(answers: DataFrame, flag: Column, name: str, tasks: int) -> DataFrame:
    """The distinct answers, partitioned by survey, with a flag that any copy of them can set."""
    return (answers.select(*RAW_COLUMNS, flag.alias(name)).repartition(tasks, "survey_id")
            .groupBy(*RAW_COLUMNS).agg(F.max(name).alias(name)))


def monthly_figures(tables: SurveyTables, lag_days: int) -> DataFrame:
    """Top-box and answered sums per month, department and domain: all, and those loaded in time.

    An answer is in time when its first copy was loaded before the month's
    cut-off, ``lag_days`` days after the month's last day.
    """
    a = answers_of(tables)
    cut_off = F.date_add(F.last_day("received_date"), lag_days).cast("timestamp_ntz")
    rows = distinct_with_flag(a, (F.col("loaded_at") < cut_off).cast("int"), "_in_time", tables.survey_tasks())
    rows = scored_flags(filter_reportable_domains(attributed_answers(tables, rows, keys_from=a)))
    return rows.groupBy("fiscal_year", F.month("received_date").alias("month"), "department_id",
                        "goal_domain").agg(
        F.sum(F.col("top_box") * F.col("_in_time")).alias("published_top_box"),
        F.sum(F.col("answered") * F.col("_in_time")).alias("published_answered"),
        F.sum("top_box").alias("top_box"), F.sum("answered").alias("answered"),
        F.date_add(F.max(F.last_day("received_date")), lag_days).alias("_cut_off"))


def _released(spark: SparkSession, folder: str) -> DataFrame:
    """The stored releases; of a month released twice at the same time, one release counts."""
    paths = complete_versions(spark, folder)
    if not paths:
        return spark.createDataFrame([], RELEASE_SCHEMA)
    rows = spark.read.schema(RELEASE_SCHEMA).parquet(*paths)
    first = rows.groupBy(*MONTH).agg(F.min(F.struct("released_on", "release")).alias("_first"))
    return (rows.join(first, list(MONTH))
            .filter(F.struct("released_on", "release") == F.col("_first")).drop("_first"))


def monthly_score_release(spark: SparkSession, root: str, lag_days: int = 30,
                          today: date | None = None) -> DataFrame:
    """Published and current score of each month, department and domain.

    A month is released by the first run on or after its cut-off.  The
    figures of that release are stored and never change, whatever is
    delivered later; a row that appears only later was published as
    nothing.  Before the cut-off the published figures are provisional.
    ``today`` defaults to the current date.
    """
    t = tables_of(spark, root)
    today = today or date.today()
    # Written first: the figures are few, and both the release and the comparison need them.
    figures = monthly_figures(t, lag_days)
    figures = spark.read.schema(figures.schema).parquet(
        write_version(figures, table_path(spark, root, f"monthly_figures_{lag_days}")))
    folder = table_path(spark, root, f"monthly_release_{lag_days}")
    months = _released(spark, folder).select(*MONTH).distinct()
    due = figures.filter(F.col("_cut_off") <= F.lit(today)).join(months, list(MONTH), "left_anti")
    if not due.isEmpty():
        write_version(due.select(
            *SCORE_KEYS, "published_top_box", "published_answered",
            F.lit(today).alias("released_on"), F.lit(uuid.uuid4().hex).alias("release")), folder)
    released = _released(spark, folder)
    # Keys can be NULL, so both sides are stacked and grouped instead of joined.
    sums = ("published_top_box", "published_answered", "top_box", "answered")
    provisional = figures.join(released.select(*MONTH).distinct().withColumn("_released", F.lit(True)),
                               list(MONTH), "left")
    now = provisional.select(*SCORE_KEYS, *[
        F.when(F.col("_released"), 0).otherwise(F.col(c)).alias(c) for c in sums[:2]], *sums[2:])
    then = released.select(*SCORE_KEYS, *sums[:2], *[F.lit(0).cast("long").alias(c) for c in sums[2:]])
    out = now.unionByName(then).groupBy(*SCORE_KEYS).agg(*[F.sum(c).alias(c) for c in sums])
    out = out.withColumn("published_score", score_decimal("published_top_box", "published_answered")) \
             .withColumn("score", score_decimal("top_box", "answered"))
    return out.select(*SCORE_KEYS, *sums[:2], "published_score", *sums[2:], "score",
                      (F.col("score") - F.col("published_score")).cast("decimal(10,3)")
                      .alias("score_change"))


def score_alerts(spark: SparkSession, root: str, min_expected: int = 5) -> DataFrame:
    """Each month's score beside the department's previous twelve months, with a signal.

    The signal is 'above' or 'below' when the share of top answers is more
    than three standard deviations from the share of those twelve months,
    else 'none'.  It is NULL where fewer than ``min_expected`` top or other
    answers were to be expected, too few to judge.
    """
    keys = ("year", "month", "department_id", "goal_domain")
    scores = pooled_score(reportable_answers(tables_of(spark, root)), keys).filter("answered > 0")
    before = (Window.partitionBy("department_id", "goal_domain")
              .orderBy(F.col("year") * 12 + F.col("month")).rangeBetween(-12, -1))
    scores = scores.select(*keys, "top_box", "answered", "score", *[
        F.coalesce(F.sum(c).over(before), F.lit(0)).cast("long").alias(f"baseline_{c}")
        for c in ("top_box", "answered")])
    # Multiplied out, so that whole numbers are compared: t of n now, b_t of b_n before.
    t, n, b_t, b_n = (F.col(c).cast("decimal(19,0)") for c in (
        "top_box", "answered", "baseline_top_box", "baseline_answered"))
    gap = t * b_n - b_t * n
    too_few = (n * b_t < min_expected * b_n) | (n * (b_n - b_t) < min_expected * b_n)
    unusual = gap * gap > 9 * n * b_t * (b_n - b_t)
    return scores.withColumn("signal", F.when((b_n == 0) | too_few, None)
                             .when(unusual & (gap > 0), "above").when(unusual, "below")
                             .otherwise("none"))
