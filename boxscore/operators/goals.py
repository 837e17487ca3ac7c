"""Goal loads and goal resolution.

Goal loads normalise the yearly goal sheets (and the legacy goal table)
into the nine-column ``goals`` schema.  Resolution reshapes the goals
once into three small lookups - leaf (unit or department), service line
and overall - whose leaf key depends on the goal era of the fiscal year.
Each lookup is a projection of the goals table, so the goals table's row
count bounds it and it can be broadcast after one size check; answers
are never shuffled to receive a goal.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxscore.config import (
    ALL_SERVICE_LINES, ALL_UNITS, FEED_ERAS, SERVICE_CODE, SHEET_DOMAIN_RENAMES,
    SHEET_PROGRAMME, SHEET_SERVICE_LINE_RENAMES, GoalEras,
)
from boxscore.functions.text import fold, label_key, translate

GOAL_COLUMNS = (
    "service_code", "fiscal_year", "service_line", "unit", "department_id",
    "department_name", "domain", "goal", "loaded_at",
)

# -- goal loads ------------------------------------------------------------


def minute_stamp(loaded_at) -> Column:
    """A load time rounded to the nearest minute, as a timestamp without zone."""
    if isinstance(loaded_at, datetime):
        loaded_at = loaded_at.isoformat(sep=" ")
    t = F.lit(str(loaded_at)).cast("timestamp_ntz")
    return F.date_trunc("minute", t + F.expr("INTERVAL 30 SECONDS")).cast("timestamp_ntz")


def _conform(df: DataFrame, loaded_at) -> DataFrame:
    """Order and type the goals columns; department columns may be absent."""
    cols = {
        "service_code": F.lit(SERVICE_CODE),
        "fiscal_year": F.col("fiscal_year").cast("int"),
        "service_line": F.col("service_line"),
        "unit": F.col("unit") if "unit" in df.columns else F.lit(None).cast("string"),
        "department_id": (F.col("department_id") if "department_id" in df.columns
                          else F.lit(None).cast("string")),
        "department_name": (F.col("department_name") if "department_name" in df.columns
                            else F.lit(None).cast("string")),
        "domain": F.col("domain"),
        "goal": F.col("goal").cast("decimal(4,3)"),
        "loaded_at": minute_stamp(loaded_at),
    }
    return df.select(*[cols[c].alias(c) for c in GOAL_COLUMNS])


def migrate_legacy_goals(legacy: DataFrame, loaded_at, year: int = 2018) -> DataFrame:
    """One fiscal year of inpatient goals from the legacy seven-column table.

    Rows need a domain and a goal; labels are copied as written, sentinels
    included, and repeated rows collapse.
    """
    rows = (legacy
            .filter((F.col("service_code") == SERVICE_CODE) & (F.col("fiscal_year") == year)
                    & F.col("domain").isNotNull() & F.col("goal").isNotNull())
            .select("fiscal_year", "service_line", "unit", "domain", "goal")
            .distinct())
    return _conform(rows, loaded_at)


def _sheet_rows(sheet: DataFrame, year_filter: Column) -> DataFrame:
    return sheet.filter((F.col("programme") == SHEET_PROGRAMME) & year_filter
                        & F.col("domain").isNotNull())


def load_unit_goals(sheet: DataFrame, loaded_at, year: int = 2019) -> DataFrame:
    """Normalise a unit-keyed goal sheet year into unit, line and overall rows.

    Stray 'Pain Management' rows are dropped before 'Communication About
    Pain' is renamed to it.  Unit rows need a goal; the line rows (unit
    'All Units') and the overall rows (unit 'All Service Lines', rewritten
    to unit 'All Units' in line 'All Service Lines') keep NULL goals.
    Each branch is de-duplicated on its own.
    """
    rows = (_sheet_rows(sheet, F.col("fiscal_year") == year)
            .filter(F.col("domain") != F.lit("Pain Management"))
            .select("fiscal_year",
                    translate("service_line", SHEET_SERVICE_LINE_RENAMES).alias("service_line"),
                    "unit",
                    translate("domain", SHEET_DOMAIN_RENAMES).alias("domain"),
                    "goal"))
    unit_rows = rows.filter(F.col("unit").isNotNull()
                            & ~F.col("unit").isin(ALL_UNITS, ALL_SERVICE_LINES)
                            & F.col("goal").isNotNull()).distinct()
    line_rows = rows.filter(F.col("unit") == ALL_UNITS).distinct()
    overall_rows = (rows.filter(F.col("unit") == ALL_SERVICE_LINES)
                    .select("fiscal_year", F.lit(ALL_SERVICE_LINES).alias("service_line"),
                            F.lit(ALL_UNITS).alias("unit"), "domain", "goal")
                    .distinct())
    return _conform(unit_rows.unionByName(line_rows).unionByName(overall_rows), loaded_at)


def load_department_goals(sheet: DataFrame, loaded_at, year: int | None = 2020,
                          since: int | None = None) -> DataFrame:
    """Normalise department-keyed goal sheet year(s) into department, line and overall rows.

    A NULL line means 'All Service Lines' and a NULL department 'All
    Units'.  Department rows need a goal; line rows (department 'All
    Units' in a named line) and every 'All Service Lines' row keep NULL
    goals.  A department row without a line lands in two branches and is
    kept twice.  ``since`` loads every year from it on at once, which
    equals the union of the single-year loads.
    """
    year_filter = (F.col("fiscal_year") >= since) if since is not None else (
        F.col("fiscal_year") == year)
    rows = (_sheet_rows(sheet, year_filter)
            .select("fiscal_year",
                    F.coalesce(translate("service_line", SHEET_SERVICE_LINE_RENAMES),
                               F.lit(ALL_SERVICE_LINES)).alias("service_line"),
                    "unit",
                    F.coalesce("department_id", F.lit(ALL_UNITS)).alias("department_id"),
                    "department_name",
                    translate("domain", SHEET_DOMAIN_RENAMES).alias("domain"),
                    "goal"))
    dept_rows = rows.filter((F.col("department_id") != ALL_UNITS)
                            & F.col("goal").isNotNull()).distinct()
    line_rows = rows.filter((F.col("department_id") == ALL_UNITS)
                            & (F.col("service_line") != ALL_SERVICE_LINES)).distinct()
    overall_rows = rows.filter(F.col("service_line") == ALL_SERVICE_LINES).distinct()
    return _conform(dept_rows.unionByName(line_rows).unionByName(overall_rows), loaded_at)


def load_goal_year(legacy: DataFrame, sheet: DataFrame, year: int, loaded_at,
                   eras: GoalEras = FEED_ERAS) -> DataFrame:
    """The load of one fiscal year, chosen by its era."""
    if year < 2019:
        return migrate_legacy_goals(legacy, loaded_at, year)
    if year <= eras.last_unit_year:
        return load_unit_goals(sheet, loaded_at, year)
    return load_department_goals(sheet, loaded_at, year)


def build_goals(legacy: DataFrame, sheet: DataFrame, loaded_at,
                eras: GoalEras = FEED_ERAS) -> DataFrame:
    """The whole goals table: legacy FY2018, unit-era FY2019, department era from FY2020."""
    return (migrate_legacy_goals(legacy, loaded_at, 2018)
            .unionByName(load_unit_goals(sheet, loaded_at, 2019))
            .unionByName(load_department_goals(sheet, loaded_at, None,
                                               since=eras.last_unit_year + 1)))


# -- goal lookups ----------------------------------------------------------


def _in_eras(eras: GoalEras) -> Column:
    cond = eras.covers(F.col("fiscal_year"))
    return F.lit(True) if cond is None else cond


def _unit_era(eras: GoalEras) -> Column:
    return F.col("fiscal_year") <= eras.last_unit_year


def _all_units(c: str) -> Column:
    return label_key(c) == F.lit(fold(ALL_UNITS))


def leaf_goal_rows(goals: DataFrame, eras: GoalEras = FEED_ERAS) -> DataFrame:
    """Leaf goal rows keyed by the era's leaf key: unit, or department id."""
    unit_era = _unit_era(eras)
    leaf = F.when(unit_era, label_key("unit")).otherwise(label_key("department_id"))
    is_leaf = F.when(unit_era, F.col("unit").isNotNull() & ~_all_units("unit")) \
               .otherwise(F.col("department_id").isNotNull() & ~_all_units("department_id"))
    return (goals.filter(_in_eras(eras) & is_leaf)
            .select(F.col("fiscal_year").alias("_g_year"), leaf.alias("_g_key"),
                    label_key("domain").alias("_g_domain"), "unit", "department_id",
                    "department_name", "service_line", "domain", "goal"))


def line_goal_rows(goals: DataFrame, eras: GoalEras = FEED_ERAS) -> DataFrame:
    """Service-line goal rows: the line sentinel in the era's leaf column."""
    is_line = F.when(_unit_era(eras), _all_units("unit")).otherwise(_all_units("department_id"))
    return (goals.filter(_in_eras(eras) & is_line)
            .select(F.col("fiscal_year").alias("_g_year"),
                    label_key("service_line").alias("_g_key"),
                    label_key("domain").alias("_g_domain"), "unit", "department_id",
                    "department_name", "service_line", "domain", "goal"))


def overall_goal_rows(goals: DataFrame, eras: GoalEras = FEED_ERAS) -> DataFrame:
    """Organisation-wide rows: line 'All Service Lines' at the era's sentinel."""
    return (line_goal_rows(goals, eras)
            .filter(F.col("_g_key") == F.lit(fold(ALL_SERVICE_LINES)))
            .drop("_g_key"))


def _distinct_goals(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return rows.select(*keys, "goal").distinct()


def _restricted(cond: Column, only: Column | None) -> Column:
    return cond if only is None else cond & only


def resolve_unit_goals(df: DataFrame, goals: DataFrame, eras: GoalEras = FEED_ERAS,
                       broadcast_goals: bool = True, year: str = "fiscal_year",
                       goal_unit: str = "goal_unit", department_id: str = "department_id",
                       line: str = "goal_service_line", domain: str = "goal_domain",
                       only: Column | None = None) -> DataFrame:
    """Give each row its unit-level goal, falling back to its service line's goal.

    The leaf key is the goal unit up to the last unit-era year and the
    department id after it.  If any leaf row exists its distinct goals
    apply - a NULL goal stays NULL and blocks the fallback - with
    ``goal_level`` 'unit'; else the service line's distinct goals with
    'service line'; else NULL with 'none'.  Conflicting goals give one
    row each.  Labels match ignoring case and trailing spaces.  Rows for
    which ``only`` is false receive no goal (level 'none') and are not
    multiplied.
    """
    hint = F.broadcast if broadcast_goals else (lambda d: d)
    leaf = _distinct_goals(leaf_goal_rows(goals, eras), ("_g_year", "_g_key", "_g_domain")) \
        .select(F.col("_g_year").alias("_l_year"), F.col("_g_key").alias("_l_key"),
                F.col("_g_domain").alias("_l_domain"), F.col("goal").alias("_l_goal"),
                F.lit(True).alias("_l_hit"))
    lines = _distinct_goals(line_goal_rows(goals, eras), ("_g_year", "_g_key", "_g_domain")) \
        .select(F.col("_g_year").alias("_s_year"), F.col("_g_key").alias("_s_key"),
                F.col("_g_domain").alias("_s_domain"), F.col("goal").alias("_s_goal"),
                F.lit(True).alias("_s_hit"))
    leaf_key = F.when(F.col(year) <= eras.last_unit_year, label_key(goal_unit)) \
                .otherwise(label_key(department_id))
    out = df.join(hint(leaf), _restricted(
        (F.col(year) == F.col("_l_year")) & (leaf_key == F.col("_l_key"))
        & (label_key(domain) == F.col("_l_domain")), only), "left")
    out = out.join(hint(lines), _restricted(
        (F.col(year) == F.col("_s_year")) & (label_key(line) == F.col("_s_key"))
        & (label_key(domain) == F.col("_s_domain")) & F.col("_l_hit").isNull(), only), "left")
    return (out
            .withColumn("goal", F.when(F.col("_l_hit"), F.col("_l_goal")).otherwise(F.col("_s_goal")))
            .withColumn("goal_level", F.when(F.col("_l_hit"), F.lit("unit"))
                        .when(F.col("_s_hit"), F.lit("service line")).otherwise(F.lit("none")))
            .drop("_l_year", "_l_key", "_l_domain", "_l_goal", "_l_hit",
                  "_s_year", "_s_key", "_s_domain", "_s_goal", "_s_hit"))


def resolve_service_line_goals(df: DataFrame, goals: DataFrame, eras: GoalEras = FEED_ERAS,
                               broadcast_goals: bool = True, year: str = "fiscal_year",
                               line: str = "goal_service_line",
                               domain: str = "goal_domain", goal_col: str = "goal",
                               only: Column | None = None) -> DataFrame:
    """Give each row its service line's distinct goals, without fallback.

    Rows for which ``only`` is false receive no goal and are not multiplied.
    """
    hint = F.broadcast if broadcast_goals else (lambda d: d)
    lines = _distinct_goals(line_goal_rows(goals, eras), ("_g_year", "_g_key", "_g_domain")) \
        .withColumnRenamed("goal", "_sl_goal")
    out = df.join(hint(lines), _restricted(
        (F.col(year) == F.col("_g_year")) & (label_key(line) == F.col("_g_key"))
        & (label_key(domain) == F.col("_g_domain")), only), "left")
    return out.withColumn(goal_col, F.col("_sl_goal")).drop("_g_year", "_g_key", "_g_domain",
                                                            "_sl_goal")


def resolve_overall_goals(df: DataFrame, goals: DataFrame, eras: GoalEras = FEED_ERAS,
                          broadcast_goals: bool = True, year: str = "fiscal_year",
                          domain: str = "goal_domain", goal_col: str = "goal",
                          only: Column | None = None) -> DataFrame:
    """Give each row the organisation-wide goal(s) of its year and goal domain.

    Rows for which ``only`` is false receive no goal and are not multiplied.
    """
    hint = F.broadcast if broadcast_goals else (lambda d: d)
    overall = _distinct_goals(overall_goal_rows(goals, eras), ("_g_year", "_g_domain")) \
        .withColumnRenamed("goal", "_o_goal")
    out = df.join(hint(overall), _restricted(
        (F.col(year) == F.col("_g_year")) & (label_key(domain) == F.col("_g_domain")), only),
        "left")
    return out.withColumn(goal_col, F.col("_o_goal")).drop("_g_year", "_g_domain", "_o_goal")


def resolve_unit_goal_rows(keys: DataFrame, goals: DataFrame, eras: GoalEras = FEED_ERAS,
                           broadcast_goals: bool = True) -> DataFrame:
    """Like :func:`resolve_unit_goals` but keeps the provenance of each goal row.

    For the mapping audit: each key beside the unit, department, line,
    domain and goal of the goals rows it received (leaf rows if any
    exist, else line rows), one row per distinct goal row.  Output
    columns are the key columns plus ``matched_*`` and ``goal_level``.
    """
    hint = F.broadcast if broadcast_goals else (lambda d: d)
    prov = ("unit", "department_id", "department_name", "service_line", "domain", "goal")
    leaf = leaf_goal_rows(goals, eras).select(
        F.col("_g_year").alias("_l_year"), F.col("_g_key").alias("_l_key"),
        F.col("_g_domain").alias("_l_domain"), *[F.col(c).alias("matched_" + c) for c in prov]
    ).distinct()
    leaf_keys = leaf.select("_l_year", "_l_key", "_l_domain").distinct() \
        .withColumn("_l_hit", F.lit(True))
    lines = line_goal_rows(goals, eras).select(
        F.col("_g_year").alias("_s_year"), F.col("_g_key").alias("_s_key"),
        F.col("_g_domain").alias("_s_domain"), *[F.col(c).alias("matched_" + c) for c in prov]
    ).distinct()
    leaf_key = F.when(F.col("fiscal_year") <= eras.last_unit_year, label_key("goal_unit")) \
                .otherwise(label_key("department_id"))
    base = keys.join(hint(leaf_keys), (F.col("fiscal_year") == F.col("_l_year"))
                     & (leaf_key == F.col("_l_key"))
                     & (label_key("goal_domain") == F.col("_l_domain")), "left") \
               .drop("_l_year", "_l_key", "_l_domain")
    via_leaf = base.filter(F.col("_l_hit")).join(
        hint(leaf), (F.col("fiscal_year") == F.col("_l_year")) & (leaf_key == F.col("_l_key"))
        & (label_key("goal_domain") == F.col("_l_domain")), "inner")
    via_line = base.filter(F.col("_l_hit").isNull()).join(
        hint(lines), (F.col("fiscal_year") == F.col("_s_year"))
        & (label_key("goal_service_line") == F.col("_s_key"))
        & (label_key("goal_domain") == F.col("_s_domain")), "inner")
    pick = [F.col("matched_" + c) for c in prov]
    return (via_leaf.select(*keys.columns, *pick, F.lit("unit").alias("goal_level"))
            .unionByName(via_line.select(*keys.columns, *pick,
                                         F.lit("service line").alias("goal_level"))))


def stack_goal_levels(keys: DataFrame, goals: DataFrame, eras: GoalEras = FEED_ERAS,
                      broadcast_goals: bool = True) -> DataFrame:
    """One table of leaf, fallback, service-line and overall goals by level.

    Each observed key appears once per level that gives it a goal row:
    'unit' (leaf rows), 'unit fallback' (its line's rows when no leaf row
    exists), 'service line' (its line's rows), and 'overall' (the
    organisation-wide rows of its year and domain).  Keys that a level
    does not use are NULL: unit-era rows carry no department id and
    department-era rows no goal unit; line and overall rows carry no
    leaf key; overall rows carry no line.
    """
    hint = F.broadcast if broadcast_goals else (lambda d: d)
    unit_era = F.col("fiscal_year") <= eras.last_unit_year
    resolved = resolve_unit_goals(keys, goals, eras, broadcast_goals)
    leaf = resolved.filter(F.col("goal_level") != "none").select(
        "fiscal_year",
        F.when(unit_era, F.col("goal_unit")).alias("goal_unit"),
        F.when(~unit_era, F.col("department_id")).alias("department_id"),
        F.when(F.col("goal_level") == "service line", F.col("goal_service_line"))
        .alias("goal_service_line"),
        "goal_domain", "goal",
        F.when(F.col("goal_level") == "unit", F.lit("unit")).otherwise(F.lit("unit fallback"))
        .alias("level"),
    )
    line_keys = keys.select("fiscal_year", "goal_service_line", "goal_domain").distinct()
    lines = _distinct_goals(line_goal_rows(goals, eras), ("_g_year", "_g_key", "_g_domain"))
    line = line_keys.join(hint(lines), (F.col("fiscal_year") == F.col("_g_year"))
                          & (label_key("goal_service_line") == F.col("_g_key"))
                          & (label_key("goal_domain") == F.col("_g_domain")), "inner") \
        .select("fiscal_year", "goal_service_line", "goal_domain", "goal",
                F.lit("service line").alias("level"))
    overall_keys = keys.select("fiscal_year", "goal_domain").distinct()
    overall = _distinct_goals(overall_goal_rows(goals, eras), ("_g_year", "_g_domain"))
    over = overall_keys.join(hint(overall), (F.col("fiscal_year") == F.col("_g_year"))
                             & (label_key("goal_domain") == F.col("_g_domain")), "inner") \
        .select("fiscal_year", "goal_domain", "goal", F.lit("overall").alias("level"))
    cols = ["level", "fiscal_year", "goal_unit", "department_id", "goal_service_line",
            "goal_domain", "goal"]
    return (leaf.unionByName(line, allowMissingColumns=True)
            .unionByName(over, allowMissingColumns=True)
            .select(*cols).distinct())


def goal_conflicts(goals: DataFrame) -> DataFrame:
    """Goal keys carrying more than one distinct goal value (NULL counts as one)."""
    keys = ("fiscal_year", "service_line", "unit", "department_id", "domain")
    grouped = goals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count_distinct("goal") + F.max(F.col("goal").isNull().cast("int"))).alias("n_goals"),
        F.min("goal").alias("min_goal"),
        F.max("goal").alias("max_goal"),
    )
    return grouped.filter(F.col("n_goals") > 1).select(
        *keys, "n_rows", F.col("n_goals").cast("long").alias("n_goals"), "min_goal", "max_goal")


def map_goal_units(sheet: DataFrame, unit_crosswalk: DataFrame, year: int = 2019) -> DataFrame:
    """Goal-sheet unit rows of a year beside the crosswalk departments of that unit.

    Units match ignoring case and surrounding spaces; a row with no match
    appears once with NULL department fields.  ``department_label`` reads
    'name [id]'.
    """
    rows = sheet.filter((F.col("programme") == SHEET_PROGRAMME) & (F.col("fiscal_year") == year)
                        & F.col("unit").isNotNull()
                        & ~F.col("unit").isin(ALL_UNITS, ALL_SERVICE_LINES))
    cw = unit_crosswalk.filter(F.col("fiscal_year") == year).select(
        F.lower(F.trim("goal_unit")).alias("_cw_unit"),
        F.trim("department_id").alias("_cw_id"),
        F.trim("department_name").alias("_cw_name"))
    out = rows.join(cw, F.lower(F.trim("unit")) == F.col("_cw_unit"), "left")
    return out.select(
        "fiscal_year", "service_line", "unit", "domain", "goal",
        F.col("_cw_id").alias("department_id"), F.col("_cw_name").alias("department_name"),
        F.concat(F.col("_cw_name"), F.lit(" ["), F.col("_cw_id"), F.lit("]"))
        .alias("department_label"))
