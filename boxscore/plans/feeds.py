"""Scored answers, dashboard feeds and the summaries built on them.

``build_scored`` is the enriched answer table behind every answer
report.  Its plan groups the answers by survey once, in as many parts as
their number needs, and removes re-sent copies there: the
per-survey attribution, ages and person details all key on
``survey_id`` and reuse that partitioning, every fixed-size lookup is a
broadcast, and the growing person tables meet a survey-grain table
instead of the answers.

A feed is the union of two halves over one date window:

* the detail half - answers of the goal years with their member's goal
  (unit-level with fallback, or service-line level), plus one placeholder
  for each window day without a detail answer;
* the total half - every window answer relabelled 'All Units' (or 'All
  Service Lines') with the organisation-wide goal, a placeholder per
  window day without any answer, and a placeholder for each calendar day
  that no window answer was discharged on.

Placeholders are planned as anti joins of a day list against the
distinct answer days - sets bounded by the calendar - so the answers are
never shuffled by date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxscore.config import (
    ALL_SERVICE_LINES, ALL_UNITS, CALENDAR_FIRST_DAY, CALENDAR_LAST_DAY, EVENT_TYPE, FEED_ERAS,
    INPATIENT, INPATIENT_SERVICE_LINE, OPEN_ERAS, OTHER, UNKNOWN, GoalEras, Instrument,
)
from boxscore.functions.dates import (
    fiscal_year, month_name, period_label, quarter_name, to_date, trailing_window,
)
from boxscore.functions.scoring import answered, response_band, top_box
from boxscore.functions.text import label_eq
from boxscore.operators import attribution as attr
from boxscore.operators import goals as G
from boxscore.operators.calendar import calendar_days
from boxscore.operators.enrich import attach_people, distinct_by_survey, survey_people, survey_profile
from boxscore.operators.filters import filter_fiscal_years, filter_reportable_domains
from boxscore.operators.metrics import combined_scores, order_report
from boxscore.operators.selection import explode_selection, filter_by_selection
from boxscore.plans.answers import answers_of, question_domains, tables_of
from boxscore.plans.defaults import AS_OF, LOAD_TIME, SUMMARY_END, SUMMARY_START
from boxscore.plans.goals import goal_row_bound, goals_of
from boxscore.sources.sinks import table_path, write_partitioned
from boxscore.sources.tables import SurveyTables, broadcast_if_within

SCORED_COLUMNS = (
    "survey_id", "account_key", "received_date", "discharge_date", "fiscal_year",
    "physician_name", "physician_department", "physician_division", "survey_service_line",
    "unit", "goal_unit", "department_id", "department_name", "goal_service_line", "value",
    "answered", "domain", "goal_domain", "response_band", "top_box", "variable_name",
    "question_key", "question_text", "record_number", "provider_number", "patient_name",
    "birth_date", "age", "age_at_receipt", "reported_age", "sex", "pediatric",
)

FEED_COLUMNS = (
    "event_type", "survey_id", "account_key", "period_label", "event_date",
    "event_discharge_date", "fiscal_year", "question_key", "variable_name", "question_text",
    "domain", "goal_domain", "received_date", "discharge_date", "record_number", "patient_name",
    "sex", "birth_date", "age", "age_at_receipt", "reported_age", "pediatric", "provider_number",
    "physician_name", "physician_department", "physician_division", "goal", "unit",
    "service_line", "value", "response_band", "top_box", "answered", "quarter_name",
    "month_name",
)

PERSON_COLUMNS = (
    "account_key", "record_number", "patient_name", "sex", "birth_date", "age",
    "age_at_receipt", "provider_number", "physician_name", "physician_department",
    "physician_division",
)


# -- scored answers ------------------------------------------------------------


def build_scored(tables: SurveyTables, instrument: Instrument = INPATIENT, as_of: date = AS_OF,
                 start: date | None = None, end: date | None = None, people: bool = True,
                 missing_unit: str = OTHER, answers: DataFrame | None = None) -> DataFrame:
    """The enriched, scored and de-duplicated instrument answers.

    ``start``/``end`` restrict received dates before anything else runs
    (the filter reaches the Parquet scan).  Without ``people`` the
    patient and physician columns are left out, and so are their joins.
    """
    a = answers_of(tables) if answers is None else answers
    if start is not None:
        a = a.filter(F.col("received_date") >= F.lit(to_date(start)))
    if end is not None:
        a = a.filter(F.col("received_date") <= F.lit(to_date(end)))
    # Every survey-keyed join below reuses this grouping by survey.
    d = distinct_by_survey(a, tables.survey_tasks())
    # The survey-grain key tables (attribution keys, person keys) are the
    # same before and after copies are removed, so they come from narrow
    # scans of ``a`` with their own map-side distinct.  Deriving them from
    # ``d`` would repeat its full-width scan and its shuffle once
    # per key table: each consumer infers different not-null filters below
    # the de-duplication, so the three copies never share an exchange.
    profile = survey_profile(tables.responses, attribute_rows_only=True, missing_unit=missing_unit)
    attribution = attr.with_goal_units(
        attr.survey_attribution(tables, attr.answer_keys(a), profile, missing_unit), tables)
    out = attr.attribute_answers(d, tables.beside_answers(attribution))
    out = out.join(question_domains(tables, instrument), "question_key", "inner")
    out = out.join(profile.select("survey_id", "reported_age", "pediatric"), "survey_id", "left")
    out = out.select(
        "*", answered().alias("answered"), top_box(instrument).alias("top_box"),
        response_band(instrument).alias("response_band"),
    ).withColumn("pediatric", F.coalesce(F.col("pediatric"), F.lit(0)))
    if people:
        # Survey-grain, so it is this side that moves to the answers'
        # survey_id partitioning, not the answers to its key columns.
        persons = survey_people(a, tables.accounts, tables.patients,
                                tables.physicians).repartition("survey_id")
        out = attach_people(out, tables.beside_answers(persons), to_date(as_of))
        return out.select(*SCORED_COLUMNS)
    return out.select(*[c for c in SCORED_COLUMNS if c not in PERSON_COLUMNS],
                      "account_key", "patient_key", "physician_key")


def scored_responses(spark: SparkSession, root: str, as_of: date = AS_OF,
                     path: str | None = None) -> DataFrame:
    """Stage every scored instrument answer, partitioned by fiscal year, and return it."""
    t = tables_of(spark, root)
    scored = build_scored(t, INPATIENT, as_of)
    written = write_partitioned(scored, path or table_path(spark, root, "scored_responses"))
    return spark.read.schema(scored.schema).parquet(written).select(*SCORED_COLUMNS)


# -- feeds ---------------------------------------------------------------------


def _goals_hint(tables: SurveyTables) -> bool:
    return goal_row_bound(tables) <= 1_000_000


def _display_unit(c: Column) -> Column:
    return F.when(label_eq(c, "SHRTSTAY"), F.lit("SSU")).otherwise(c)


def _placeholders(days: DataFrame, columns: list[str]) -> DataFrame:
    """Rows carrying only their day(s); every other feed column NULL, pediatric 0."""
    have = set(days.columns)
    out = days
    for c in columns:
        if c not in have:
            out = out.withColumn(c, F.lit(None))
    return out


def _finish(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Order, type and complete the feed columns of answer and placeholder rows."""
    ev = F.col("event_date")
    typed = {
        "event_type": F.lit(EVENT_TYPE),
        "period_label": period_label(ev), "quarter_name": quarter_name(ev),
        "month_name": month_name(ev),
        "fiscal_year": F.coalesce(F.col("fiscal_year"), fiscal_year(ev)),
        "pediatric": F.coalesce(F.col("pediatric"), F.lit(0)),
    }
    return df.select(*[typed[c].alias(c) if c in typed else F.col(c) for c in columns])


def build_feed(spark: SparkSession, tables: SurveyTables, scored: DataFrame, goals: DataFrame,
               start: date, end: date, level: str = "unit", eras: GoalEras = OPEN_ERAS,
               line_column: str = "goal_service_line", padding: bool = True,
               first_day: date = CALENDAR_FIRST_DAY, last_day: date = CALENDAR_LAST_DAY,
               columns: tuple[str, ...] = FEED_COLUMNS,
               answer_days: DataFrame | None = None) -> DataFrame:
    """A dashboard feed over [start, end]: the detail half and the total half.

    ``level`` 'unit' attaches unit-level goals with service-line
    fallback and relabels the copy's unit 'All Units'; 'service line'
    attaches service-line goals and relabels the copy's line 'All
    Service Lines', keeping its unit.  ``line_column`` picks which line
    the feed reports (the goal line, or the survey line for the earlier
    survey-attributed form).

    The window is read once: each answer is exploded into its detail row
    and its total row; a year without goals has a NULL goal; and each goal join applies only
    to its own half, so a detail row fans out only over conflicting
    member goals and a total row only over conflicting overall goals.
    """
    hint = _goals_hint(tables)
    first_day = min(first_day, start)
    last_day = max(last_day, end)
    win = scored.filter(F.col("received_date").between(F.lit(start), F.lit(end)))
    halves = win.withColumn("_detail", F.explode(F.array(F.lit(True), F.lit(False))))
    is_detail = F.col("_detail")
    if level == "unit":
        halves = G.resolve_unit_goals(halves, goals, eras, broadcast_goals=hint,
                                      only=is_detail).drop("goal_level")
    else:
        halves = G.resolve_service_line_goals(halves, goals, eras, broadcast_goals=hint,
                                              only=is_detail)
    halves = G.resolve_overall_goals(halves.withColumnRenamed("goal", "_member_goal"), goals,
                                     eras, broadcast_goals=hint, goal_col="_overall_goal",
                                     only=~is_detail)
    member_unit = _display_unit(F.col("unit"))
    total_unit = F.lit(ALL_UNITS) if level == "unit" else member_unit
    total_line = F.col(line_column) if level == "unit" else F.lit(ALL_SERVICE_LINES)
    in_calendar = F.col("discharge_date").between(F.lit(first_day), F.lit(last_day))
    answers = halves.select(
        *[c for c in halves.columns if c not in ("unit", "service_line", "goal", "_detail",
                                                 "_member_goal", "_overall_goal")],
        F.col("received_date").alias("event_date"),
        F.when(in_calendar, F.col("discharge_date")).alias("event_discharge_date"),
        F.when(is_detail, F.col(line_column)).otherwise(total_line).alias("service_line"),
        F.when(is_detail, member_unit).otherwise(total_unit).alias("unit"),
        F.when(is_detail, F.col("_member_goal")).otherwise(F.col("_overall_goal"))
        .cast("decimal(4,3)").alias("goal"),
    )
    parts = [answers]
    if padding:
        # Days of both kinds are compared at once, so that the answers' days are read in one scan.
        # A day without answers has one placeholder for the detail half and one for the total half.
        received, discharged = F.lit("received"), F.lit("discharged")
        wanted = calendar_days(spark, start, end).select("day", received.alias("kind"), F.lit(2).alias("copies"))
        wanted = wanted.unionByName(calendar_days(spark, first_day, last_day).select(
            "day", discharged.alias("kind"), F.lit(1).alias("copies")))
        seen = (win if answer_days is None else answer_days).select("received_date", "discharge_date")
        seen = seen.select(F.explode(F.array(
            F.struct(F.col("received_date").alias("day"), received.alias("kind")),
            F.struct(F.col("discharge_date").alias("day"), discharged.alias("kind")))).alias("_seen")).select("_seen.*")
        seen = seen.filter(F.col("day").between(F.lit(first_day), F.lit(last_day))).distinct()
        unseen = wanted.join(broadcast_if_within(seen, 2 * ((last_day - first_day).days + 1)),
                             ["day", "kind"], "left_anti")
        days = unseen.select("day", "kind", F.explode(F.sequence(F.lit(1), "copies"))).select(
            F.when(F.col("kind") == received, F.col("day")).alias("event_date"),
            F.when(F.col("kind") == discharged, F.col("day")).alias("event_discharge_date"))
        parts.append(_placeholders(days, list(columns)))
    out = parts[0].select(*[c for c in columns if c in parts[0].columns])
    for p in parts[1:]:
        out = out.unionByName(p.select(*[c for c in columns if c in p.columns]),
                              allowMissingColumns=True)
    return _finish(out, columns)


def _feed(spark: SparkSession, root: str, as_of: date, level: str, goals: DataFrame | None = None,
          line_column: str = "goal_service_line") -> DataFrame:
    return feed_of(tables_of(spark, root), as_of, level, goals, line_column)


def feed_of(t: SurveyTables, as_of: date, level: str = "unit", goals: DataFrame | None = None,
            line_column: str = "goal_service_line", all_responses: DataFrame | None = None) -> DataFrame:
    """A feed over the answers in ``t``.

    If those are only some surveys, ``all_responses`` are the answers that
    decide which days need a placeholder.
    """
    spark = t.spark
    if goals is not None:
        t = t.with_goals(goals)
    start, end = trailing_window(to_date(as_of))
    instrument = INPATIENT if level == "unit" else INPATIENT_SERVICE_LINE
    g = goals if goals is not None else goals_of(t)
    # The days with answers come from a narrow scan, so the scored answers are computed once.
    responses = t if all_responses is None else t.with_responses(all_responses)
    in_window = answers_of(responses).filter(F.col("received_date").between(F.lit(start), F.lit(end)))
    days = in_window.join(question_domains(t, instrument).select("question_key"), "question_key",
                          "left_semi")
    return build_feed(spark, t, build_scored(t, instrument, as_of, start, end), g, start, end,
                      level, OPEN_ERAS, line_column, answer_days=days)


def unit_feed(spark: SparkSession, root: str, as_of: date = AS_OF) -> DataFrame:
    """The unit dashboard feed for the trailing window of ``as_of``."""
    return _feed(spark, root, as_of, "unit")


def service_line_feed(spark: SparkSession, root: str, as_of: date = AS_OF) -> DataFrame:
    """The service-line dashboard feed for the trailing window of ``as_of``."""
    return _feed(spark, root, as_of, "service line")


def candidate_goal_feed(spark: SparkSession, root: str, as_of: date = AS_OF,
                        level: str = "unit", candidate_goals: str | None = None) -> DataFrame:
    """A feed computed against a candidate goals table, to preview a goal load.

    ``candidate_goals`` is the path of a goals table; by default the
    candidate is the freshly normalised load of every goal year, as a
    rebuild would write it.
    """
    from boxscore.sources.sinks import read_goals
    t = tables_of(spark, root)
    goals = read_goals(spark, candidate_goals) if candidate_goals else goals_of(t, LOAD_TIME)
    return _feed(spark, root, as_of, level, goals)


def survey_attributed_feed(spark: SparkSession, root: str, as_of: date = AS_OF,
                           level: str = "unit") -> DataFrame:
    """The earlier feed form: each answer's survey service line instead of its goal line."""
    return _feed(spark, root, as_of, level, line_column="survey_service_line")


TOTAL_COPY_COLUMNS = (
    "survey_id", "question_key", "fiscal_year", "received_date", "event_date", "unit",
    "service_line", "goal_domain", "value", "top_box", "answered", "goal",
)


def total_member_copy(spark: SparkSession, root: str, as_of: date = AS_OF,
                      level: str = "unit") -> DataFrame:
    """Window detail rows with member goals plus their 'All ...' copies with overall goals."""
    t = tables_of(spark, root)
    start, end = trailing_window(to_date(as_of))
    instrument = INPATIENT if level == "unit" else INPATIENT_SERVICE_LINE
    scored = build_scored(t, instrument, as_of, start, end, people=False)
    return build_feed(spark, t, scored, goals_of(t), start, end, level, OPEN_ERAS,
                      padding=False, columns=TOTAL_COPY_COLUMNS)


# -- summaries -------------------------------------------------------------------

SUMMARY_KEYS = (
    "event_type", "fiscal_year", "year", "month", "month_name", "service_line",
    "department_id", "department_name", "unit", "goal_domain", "question_text", "goal_unit",
    "goal",
)


def summary_halves(spark: SparkSession, tables: SurveyTables, start: date, end: date,
                   eras: GoalEras) -> DataFrame:
    """Both feed halves without padding or person columns, for aggregation.

    Goal unit is kept on detail rows of unit-era years only; the total
    rows keep their line and department but no goal unit.
    """
    scored = build_scored(tables, INPATIENT, AS_OF, start, end, people=False)
    scored = filter_reportable_domains(scored)
    columns = ("survey_id", "fiscal_year", "received_date", "event_date", "service_line",
               "department_id", "department_name", "unit", "goal_domain", "question_text",
               "goal_unit", "top_box", "answered", "goal")
    halves = build_feed(spark, tables, scored, goals_of(tables), start, end,
                        "unit", eras, padding=False, columns=columns)
    unit_era = F.col("fiscal_year") <= eras.last_unit_year
    return halves.withColumn(
        "goal_unit", F.when(unit_era & (F.col("unit") != ALL_UNITS), F.col("goal_unit")))


def _summarise(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    g = df.withColumn("event_type", F.lit(EVENT_TYPE)) \
          .withColumn("year", F.year("received_date")) \
          .withColumn("month", F.month("received_date")) \
          .withColumn("month_name", month_name("received_date")) \
          .groupBy(*keys).agg(
              F.sum("top_box").cast("long").alias("top_box"),
              F.sum("answered").cast("long").alias("answered"),
              F.count_distinct("survey_id").alias("n"))
    ordered = [k for k in keys if k != "goal"] + ["top_box", "answered", "n", "goal"]
    return order_report(g.select(*ordered), [k for k in keys if k != "goal"])


def response_summary(spark: SparkSession, root: str, start: date = SUMMARY_START,
                     end: date = SUMMARY_END, service_lines: str | None = None,
                     departments: str | None = None) -> DataFrame:
    """Monthly top-box, answered and survey counts with goals, FY2019 on, with 'All Units' rows.

    ``service_lines`` and ``departments`` are comma-separated selections;
    when given, rows outside them are dropped before aggregation.
    """
    t = tables_of(spark, root)
    halves = summary_halves(spark, t, to_date(start), to_date(end), OPEN_ERAS)
    halves = filter_fiscal_years(halves, since=2019)
    halves = filter_by_selection(
        halves, None if service_lines is None else explode_selection(spark, service_lines),
        None if departments is None else explode_selection(spark, departments, "long"),
        line_col="service_line")
    return _summarise(halves, SUMMARY_KEYS)


def question_summary(spark: SparkSession, root: str, as_of: date = AS_OF) -> DataFrame:
    """Per-question monthly counts with goals for FY2019-2020 inside the trailing window."""
    t = tables_of(spark, root)
    start, end = trailing_window(to_date(as_of))
    halves = filter_fiscal_years(summary_halves(spark, t, start, end, FEED_ERAS),
                                 since=2019, until=2020)
    keys = tuple(k for k in SUMMARY_KEYS if k != "year")
    g = halves.withColumn("event_type", F.lit(EVENT_TYPE)) \
              .withColumn("month", F.month("received_date")) \
              .withColumn("month_name", month_name("received_date")) \
              .groupBy(*keys, F.year("received_date").alias("_year")).agg(
                  F.sum("top_box").cast("long").alias("top_box"),
                  F.sum("answered").cast("long").alias("answered"),
                  F.count_distinct("survey_id").alias("n"))
    ordered = [k for k in keys if k != "goal"] + ["top_box", "answered", "n", "goal"]
    return order_report(g.select(*ordered), [k for k in keys if k != "goal"])


COMPARISON_KEYS = (
    "fiscal_year", "month", "month_name", "survey_unit", "survey_service_line",
    "survey_department_id", "survey_department_name", "goal_domain", "goal_unit",
    "goal_service_line", "department_id", "department_name",
)


def score_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Pooled and question-averaged monthly domain scores side by side, FY2019-2020.

    A survey without a unit answer reads 'Unknown' here.  Both scores come
    from one stacked aggregation over per-question partial sums.
    """
    t = tables_of(spark, root)
    a = filter_fiscal_years(answers_of(t), since=2019, until=2020)
    scored = build_scored(t, INPATIENT, AS_OF, answers=a, people=False, missing_unit=UNKNOWN)
    scored = filter_reportable_domains(scored)
    keyed = scored.select(
        "*", F.month("received_date").alias("month"),
        month_name("received_date").alias("month_name"),
        F.col("unit").alias("survey_unit"),
        F.col("department_id").alias("survey_department_id"),
        F.col("department_name").alias("survey_department_name"))
    return combined_scores(keyed, COMPARISON_KEYS)
