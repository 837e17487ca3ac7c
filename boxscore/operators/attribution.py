"""Survey-level attribution: unit, survey and goal service lines, department, goal unit.

Everything the scorecards attribute to an answer depends only on its
survey, its fiscal year and its department.  The attribution is therefore
computed once per distinct (survey_id, fiscal_year, department_key) - about
one row per survey, a small fraction of the answers - and joined back to
the answers on those keys.  Both sides are partitioned by ``survey_id``,
so the join needs no shuffle of the answers beyond the one that groups
them by survey; every lookup inside is a broadcast of a fixed-size table.

The attribution table is distinct, so an answer is combined with every
distinct attribution row of its survey exactly once: a survey with two
units, or a unit or department mapped to two lines, multiplies its
answers, and identical mappings do not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxscore.config import OTHER
from boxscore.functions.dates import fiscal_year
from boxscore.operators.enrich import (
    attach_goal_service_line, attach_goal_unit, attach_survey_service_line, crosswalk_lookup,
    survey_profile, unit_line_lookup,
)
from boxscore.sources.tables import SurveyTables, broadcast_if_within

ATTRIBUTION_KEYS = ("survey_id", "fiscal_year", "department_key")
ATTRIBUTION_COLUMNS = (
    "survey_id", "fiscal_year", "department_key", "unit", "survey_service_line",
    "department_id", "department_name", "goal_service_line",
)


def answer_keys(answers: DataFrame) -> DataFrame:
    """Distinct (survey_id, fiscal_year, department_key) of the answers."""
    return answers.select(
        "survey_id", fiscal_year("received_date").alias("fiscal_year"), "department_key",
    ).distinct()


def survey_attribution(tables: SurveyTables, keys: DataFrame,
                       profile: DataFrame | None = None, missing_unit: str = OTHER) -> DataFrame:
    """Attribute each (survey_id, fiscal_year, department_key).

    A survey without a unit answer gets ``missing_unit`` ('Other' in the
    feeds and summaries).

    One row per distinct (keys, unit, survey_service_line, department_id,
    department_name, goal_service_line): the survey's units, each unit's
    survey line(s), the department from ``departments`` (NULL when the
    key is unknown) and the goal line from each of its location rows.
    """
    if profile is None:
        profile = survey_profile(tables.responses, attribute_rows_only=True,
                                 missing_unit=missing_unit)
    units = profile.select("survey_id", F.explode("units").alias("unit"))
    out = keys.join(units, "survey_id", "left").withColumn(
        "unit", F.coalesce(F.col("unit"), F.lit(missing_unit)))
    lines = broadcast_if_within(unit_line_lookup(tables.unit_service_lines),
                                tables.row_count("unit_service_lines"))
    out = attach_survey_service_line(out, lines)
    depts = tables.small("departments").select("department_key", "department_id",
                                               "department_name")
    out = out.join(depts, "department_key", "left")
    locations = broadcast_if_within(
        tables.locations.select("department_id", "service_line").distinct(),
        tables.row_count("locations"))
    out = attach_goal_service_line(out, locations)
    return out.select(*ATTRIBUTION_COLUMNS).distinct()


def with_goal_units(attribution: DataFrame, tables: SurveyTables) -> DataFrame:
    """Add ``goal_unit``: the department's unit on that year's goal sheet ('Unknown' if none).

    Several crosswalk rows for one department and year give several rows.
    """
    lookup = broadcast_if_within(crosswalk_lookup(tables.unit_crosswalk),
                                 tables.row_count("unit_crosswalk"))
    return attach_goal_unit(attribution, lookup)


def attribute_answers(answers: DataFrame, attribution: DataFrame) -> DataFrame:
    """Combine each answer with every attribution row of its survey, year and department."""
    with_year = answers.withColumn("fiscal_year", fiscal_year("received_date"))
    extra = [c for c in attribution.columns if c not in ATTRIBUTION_KEYS]
    return with_year.join(attribution.select(*ATTRIBUTION_KEYS, *extra),
                          list(ATTRIBUTION_KEYS), "inner")
