"""Fair comparisons of departments: true totals, patient mix, chance and lasting changes."""

from __future__ import annotations

from datetime import date
from fractions import Fraction
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxscore.config import INPATIENT
from boxscore.functions.dates import fiscal_year
from boxscore.functions.people import age_in_years, decode_sex
from boxscore.functions.scoring import score_decimal
from boxscore.operators.attribution import ATTRIBUTION_KEYS
from boxscore.operators.enrich import distinct_by_survey
from boxscore.operators.filters import filter_reportable_domains
from boxscore.plans.answers import answers_of, attribution_of, question_domains, scored_flags, tables_of
from boxscore.plans.scores import reportable_answers
from boxscore.plans.surveys import build_survey_headers
from boxscore.sources.tables import SurveyTables

REDRAWS = 4000      # of the surveys of a group; the bounds' ranks then vary by a quarter percent
GROUP = ("department_id", "goal_domain")
INTERVALS = "fiscal_year int, department_id long, goal_domain string, n long, score double, low double, high double"
RUNS = ("department_id long, goal_domain string, first_month date, last_month date, top_box long, answered long, "
        "level double, change double")
# Columns that tell the groups of each level apart.
LEVELS = {"organisation": (), "service line": ("goal_service_line",), "department": ("goal_service_line", "department_id"),
          "unit": ("goal_service_line", "department_id", "unit")}


def survey_sums(tables: SurveyTables, answers: DataFrame, *keys: str | Column) -> DataFrame:
    """Top-box and answered totals of each survey and goal domain, each distinct answer counted once."""
    domains = filter_reportable_domains(question_domains(tables)).select("question_key", "goal_domain").distinct()
    return scored_flags(distinct_by_survey(answers, tables.survey_tasks()).join(domains, "question_key")).groupBy(
        "survey_id", "goal_domain", *keys).agg(F.sum("top_box").alias("top_box"), F.sum("answered").alias("answered"))


def scorecard_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the organisation, service lines, departments and units, per month and per fiscal year.

    An answer counts once in each group it belongs to.  A survey of two
    units counts for both of them, but only once for their department.
    """
    t = tables_of(spark, root)
    a = answers_of(t)
    sums = survey_sums(t, a, fiscal_year("received_date").alias("fiscal_year"), "department_key",
                       F.month("received_date").alias("month"))
    columns = LEVELS["unit"]
    levels = F.array(*[F.struct(F.lit(level).alias("level"), *[
        (F.col(c) if c in used else F.lit(None).cast("long" if c == "department_id" else "string")).alias(c) for c in columns])
        for level, used in LEVELS.items()])
    groups = attribution_of(t, a).select(*ATTRIBUTION_KEYS, F.inline(levels)).distinct()
    periods = F.array(F.struct(F.lit(False).alias("whole_year"), F.col("month")),
                      F.struct(F.lit(True).alias("whole_year"), F.lit(None).cast("int").alias("month")))
    rows = sums.join(t.beside_answers(groups), list(ATTRIBUTION_KEYS)).select("*", F.inline(periods).alias("whole_year", "period"))
    keys = ("level", *columns, "fiscal_year", "whole_year", "period", "goal_domain")
    totals = rows.groupBy(*keys).agg(F.sum("top_box").alias("top_box"), F.sum("answered").alias("answered"),
                                     F.count_distinct("survey_id").alias("n"))
    return totals.withColumn("score", score_decimal("top_box", "answered")).select(
        *keys[:-2], F.col("period").alias("month"), "goal_domain", "top_box", "answered", "score", "n")


def adjust_for_patients(surveys: DataFrame) -> DataFrame:
    """Mean scores of departments, as they are and adjusted for their patients' age and sex.

    ``surveys`` has fiscal_year, goal_domain, department_key, score, age and
    female (0 or 1).  For each year and domain, least squares fit a constant
    for every department and one effect each of age and sex.  One pass sums
    squares and products per department.  Within departments the constants
    drop out, which leaves two equations.
    """
    fit = Window.partitionBy("fiscal_year", "goal_domain")
    terms = {"x": "age", "z": "female", "y": "score"}
    products = ("xx", "zz", "xz", "xy", "zy")
    value = {k: F.col(c).cast("double") for k, c in terms.items()}
    rows = surveys.groupBy("fiscal_year", "goal_domain", "department_key").agg(
        F.count("*").alias("n"), *[F.sum(value[k]).alias(k) for k in terms],
        *[F.sum(value[p[0]] * value[p[1]]).alias(p) for p in products])
    rows = rows.withColumns({f"w{p}": F.sum(F.col(p) - F.col(p[0]) * F.col(p[1]) / F.col("n")).over(fit) for p in products})
    determinant = F.col("wxx") * F.col("wzz") - F.col("wxz") * F.col("wxz")
    # Rounding leaves a trace where age and sex can't be told apart or don't vary.
    solvable = (F.col("wxx") > 1e-6) & (F.col("wzz") > 1e-6) & (determinant > 1e-9 * F.col("wxx") * F.col("wzz"))
    age = F.when(solvable, (F.col("wxy") * F.col("wzz") - F.col("wzy") * F.col("wxz")) / determinant)
    female = F.when(solvable, (F.col("wzy") * F.col("wxx") - F.col("wxy") * F.col("wxz")) / determinant)
    differs = {k: F.col(k) / F.col("n") - F.sum(k).over(fit) / F.sum("n").over(fit) for k in "xz"}
    rows = rows.withColumns({"age": age, "female": female, "raw_score": F.col("y") / F.col("n"),
                             "dx": differs["x"], "dz": differs["z"]})
    adjusted = F.col("raw_score") - F.col("age") * F.col("dx") - F.col("female") * F.col("dz")
    return rows.select(
        "fiscal_year", "goal_domain", "department_key", "n", "raw_score", F.round(adjusted, 9).alias("adjusted_score"),
        F.round("age", 9).alias("age_effect"), F.round("female", 9).alias("female_effect"))


def adjusted_scores(spark: SparkSession, root: str) -> DataFrame:
    """Yearly domain scores of departments, adjusted for the age and sex of their patients."""
    t = tables_of(spark, root)
    sums = survey_sums(t, answers_of(t).filter(F.col("question_key") != INPATIENT.age_question)).filter("answered > 0")
    people = t.patients.select("patient_key", "birth_date", decode_sex("sex").alias("_sex")).filter(
        "birth_date is not null and _sex in ('Female', 'Male')")
    headers = (build_survey_headers(t).filter("received_date is not null")
               .join(t.small("departments").select("department_key"), "department_key", "left_semi")
               .join(people, "patient_key")
               .select("survey_id", "department_key", fiscal_year("received_date").alias("fiscal_year"),
                       age_in_years("birth_date", F.col("received_date")).alias("age"),
                       (F.col("_sex") == "Female").cast("int").alias("female")))
    return adjust_for_patients(sums.join(headers, "survey_id").withColumn(
        "score", F.col("top_box") / F.col("answered")))


def redraw(kinds: list[tuple[int, int, int]], seed: int) -> tuple[float, float]:
    """Bounds of the middle 95 % of the score when surveys are drawn anew.

    ``kinds`` has (top_box, answered, number of surveys).  Each survey counts
    a Poisson number of times, so all surveys of a kind together do as well.
    """
    top, answered, surveys = np.array(sorted(kinds)).T
    drawn = np.random.default_rng(seed).poisson(surveys, (REDRAWS, len(surveys)))
    total = drawn @ answered
    scores = np.sort((drawn @ top)[total > 0] / total[total > 0])
    if not len(scores):
        scores = np.array([top.sum() / answered.sum()])
    cut = int(0.025 * len(scores))
    return float(scores[cut]), float(scores[-1 - cut])


def score_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Yearly domain score of each department with a 95 % range.

    The surveys of a group are first counted by their totals, so a group of
    any size is a short table when it is drawn anew.  The draws follow from
    the group's own figures: the same answers give the same bounds.
    """
    keys = ("fiscal_year", *GROUP)
    surveys = reportable_answers(tables_of(spark, root)).groupBy(*keys, "survey_id").agg(
        F.sum("top_box").alias("top_box"), F.sum("answered").alias("answered")).filter("answered > 0")
    kinds = surveys.groupBy(*keys, "top_box", "answered").agg(F.count("*").alias("surveys"))

    def bounds(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = [tuple(map(int, row)) for row in rows[["top_box", "answered", "surveys"]].itertuples(index=False)]
        low, high = redraw(found, crc32(repr((key[0], key[2], sorted(found))).encode()))
        top, answered = (sum(row[i] * row[2] for row in found) for i in (0, 1))
        department = None if pd.isna(key[1]) else int(key[1])
        return pd.DataFrame([(int(key[0]), department, key[2], sum(row[2] for row in found), top / answered, low, high)],
                            columns=[c.split()[0] for c in INTERVALS.split(", ")]).astype({"department_id": "Int64"})

    return kinds.groupBy(*keys).applyInPandas(bounds, INTERVALS)


def best_runs(months: list[tuple[int, int]], penalty: Fraction) -> list[int]:
    """Where the cheapest cut of ``months`` (top_box, answered) into runs begins a run.

    The squares around a run's level add up to a constant minus T * T / N of
    its totals.  Exact fractions decide ties: fewest runs, then the longest
    first run, and so on.
    """
    n = len(months)
    best: list[tuple] = [()] * n + [(Fraction(0), 0, n)]
    for i in range(n - 1, -1, -1):
        top = answered = 0
        options = []
        for j in range(i + 1, n + 1):
            top, answered = top + months[j - 1][0], answered + months[j - 1][1]
            options.append((best[j][0] + Fraction(top * top, answered) - penalty, best[j][1] - 1, j))
        best[i] = max(options)
    starts, i = [], 0
    while i < n:
        starts.append(i)
        i = best[i][2]
    return starts


def score_shifts(spark: SparkSession, root: str, penalty: float = 3) -> DataFrame:
    """Runs of months in which a department's domain score kept one level, with the change between them."""
    months = reportable_answers(tables_of(spark, root)).groupBy(
        *GROUP, F.trunc("received_date", "month").alias("month")).agg(
        F.sum("top_box").alias("top_box"), F.sum("answered").alias("answered")).filter("answered > 0")
    cost = Fraction(str(penalty))

    def runs(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("month")
        series = [(int(t), int(n)) for t, n in zip(rows["top_box"], rows["answered"])]
        days: list[date] = list(rows["month"])
        starts = best_runs(series, cost)
        found, before = [], None
        for start, end in zip(starts, [*starts[1:], len(series)]):
            top, answered = (sum(month[i] for month in series[start:end]) for i in (0, 1))
            level = top / answered
            found.append((None if pd.isna(key[0]) else int(key[0]), key[1], days[start], days[end - 1], top, answered,
                          level, None if before is None else level - before))
            before = level
        return pd.DataFrame(found, columns=[c.split()[0] for c in RUNS.split(", ")]).astype(
            {"department_id": "Int64", "change": "Float64"})

    return months.groupBy(*GROUP).applyInPandas(runs, RUNS)
