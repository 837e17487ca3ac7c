"""Nightly dashboard refresh: goals, staged answers and both feeds, restartable.

A run is known by its dashboard date and the state of its input files, so
new answers or goals make a new run.  Each step writes a new version of its
table and then a small marker that records this version.  A restarted run
skips the steps that have a marker and redoes the others.  Later steps read
exactly the versions that earlier steps of the run wrote, also when another
run has written since.  That cuts the lineage too: a lost executor re-reads
a finished table instead of recomputing the whole chain.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from boxscore.config import INPATIENT, INPATIENT_SERVICE_LINE
from boxscore.functions.dates import to_date, trailing_window
from boxscore.functions.scoring import goal_domain
from boxscore.plans.answers import tables_of
from boxscore.plans.defaults import AS_OF
from boxscore.plans.feeds import SCORED_COLUMNS, build_feed, build_scored
from boxscore.plans.goals import goals_of
from boxscore.sources.sinks import table_path, write_partitioned, write_version
from boxscore.sources.tables import (
    SCHEMAS, SurveyTables, filesystem, path_exists, table_location,
)

INPUTS = tuple(name for name in SCHEMAS if name != "goals")
MANIFEST_SCHEMA = T.StructType([
    T.StructField("step", T.StringType()), T.StructField("path", T.StringType()),
    T.StructField("run_id", T.StringType()), T.StructField("rows", T.LongType()),
])


def _run_id(tables: SurveyTables, as_of: date) -> str:
    """The dashboard date with a digest of the input files' names, sizes and times of change."""
    files = []
    for name in INPUTS:
        fs, path = filesystem(tables.spark, table_location(tables.spark, tables.root, name))
        if not fs.exists(path):
            continue
        found = fs.listFiles(path, True)
        while found.hasNext():
            f = found.next()
            files.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return f"{as_of.isoformat()}-{hashlib.sha1(repr(sorted(files)).encode()).hexdigest()[:12]}"


def _written(spark: SparkSession, marker: str) -> str | None:
    """The version that a finished attempt at the step wrote, or None."""
    fs, jpath = filesystem(spark, marker)
    attempts = [str(s.getPath()) for s in fs.listStatus(jpath)] if fs.exists(jpath) else []
    for attempt in sorted(attempts):
        if path_exists(spark, posixpath.join(attempt, "_SUCCESS")):
            return spark.read.schema("version string").json(attempt).first()[0]
    return None


def refresh(spark: SparkSession, root: str, base: str, as_of: date = AS_OF,
            load_time: datetime | None = None, goals_path: str | None = None) -> DataFrame:
    """Run (or resume) the refresh for ``as_of`` below ``base``; return its manifest.

    ``load_time`` stamps the goals and defaults to now.  ``goals_path`` is
    the goals table to rebuild, by default one below ``base``.
    """
    as_of = to_date(as_of)
    t = tables_of(spark, root)
    run_id = _run_id(t, as_of)
    start, end = trailing_window(as_of)
    versions: dict[str, str] = {}

    def step(name: str, write: Callable[[str], str], path: str | None = None) -> str:
        marker = f"{base}/finished/{run_id}/{name}"
        versions[name] = _written(spark, marker)
        if versions[name] is None:
            versions[name] = write(path or f"{base}/{name}")
            spark.createDataFrame([(versions[name],)], "version string").coalesce(1).write.json(
                f"{marker}/{uuid.uuid4().hex}")
        return versions[name]

    goals = spark.read.schema(SCHEMAS["goals"]).parquet(step("goals", lambda p: write_partitioned(
        goals_of(t, load_time or datetime.now()), p), goals_path))
    answers = build_scored(t, INPATIENT, as_of)
    scored = spark.read.schema(answers.schema).parquet(
        step("scored", lambda p: write_partitioned(answers, p))).select(*SCORED_COLUMNS)
    # The service-line feed applies its own goal-domain overrides; the goal
    # domain is a function of the question and its domain.
    by_line = scored.withColumn("goal_domain", goal_domain(
        INPATIENT_SERVICE_LINE, "question_key", "domain"))
    for name, rows, level in (("unit_feed", scored, "unit"),
                              ("service_line_feed", by_line, "service line")):
        step(name, lambda p: write_version(
            build_feed(spark, t, rows, goals, start, end, level), p))
    tables = {"goals": goals, "scored": scored}
    return spark.createDataFrame([
        (name, path, run_id, (tables[name] if name in tables else spark.read.parquet(path)).count())
        for name, path in versions.items()], MANIFEST_SCHEMA)


def nightly_dashboard_refresh(spark: SparkSession, root: str, as_of: date = AS_OF) -> DataFrame:
    """Rebuild goals, stage scored answers and write both feeds; resumable after a stop."""
    return refresh(spark, root, table_path(spark, root, "nightly"), as_of)
