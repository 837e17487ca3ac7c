"""Sinks: versioned tables in the shared folder.

A table is a folder of numbered versions (``v000001-...``, ``v000002-...``).
Every write creates the next version and never touches an existing one;
readers use the newest complete version (the one with Spark's
``_SUCCESS`` marker).  So a replacement, a re-run or a one-year reload is
a new version, a stopped write leaves only an incomplete folder that
readers ignore, and nothing written earlier is ever deleted.  A version of
the goals table can also hold one fiscal year only (``v000003-fy2020-...``);
it replaces that year of the whole version before it.

Every table lives below the shared folder the cluster names in
``spark.checkpoint.dir``, so a lost executor or a restarted driver finds
finished output where it left it.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxscore.session import work_path
from boxscore.sources.tables import SCHEMAS, check_schema, filesystem, path_exists

_VERSION = re.compile(r"^v(\d{6})-(?:fy(\d{4})-)?[0-9a-f]{32}$")


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """The folder of table ``name`` built from the inputs below ``root``."""
    slug = re.sub(r"[^A-Za-z0-9._-]+", "_", root.strip("/")) or "root"
    slug += "-" + hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, "tables", slug, name)


def _versions(spark: SparkSession, folder: str) -> list[str]:
    """Names of the table's versions, oldest first."""
    fs, jpath = filesystem(spark, folder)
    if not fs.exists(jpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(jpath)]
    return sorted(name for name in names if _VERSION.match(name))


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest complete version of the whole table at ``folder``, or None."""
    for name in reversed(_versions(spark, folder)):
        if not _VERSION.match(name)[2] and _complete(spark, posixpath.join(folder, name)):
            return posixpath.join(folder, name)
    return None


def complete_versions(spark: SparkSession, folder: str) -> list[str]:
    """Paths of all complete versions of the table at ``folder``, oldest first."""
    paths = [posixpath.join(folder, name) for name in _versions(spark, folder)]
    return [path for path in paths if _complete(spark, path)]


def _complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, posixpath.join(path, "_SUCCESS"))


def write_version(df: DataFrame, folder: str, partition_by: str | None = None,
                  year: int | None = None) -> str:
    """Write ``df`` as the next version of the table at ``folder``; return its path.

    With ``year`` the version holds that fiscal year only.

    A partitioned write brings the rows of a partition value together
    first, so that it gets few files of a good size.  Spark splits the
    values that are too large for one task.
    """
    versions = _versions(df.sparkSession, folder)
    number = int(versions[-1][1:7]) + 1 if versions else 1
    # Writers that take the same number at the same time still write to folders of their own.
    path = posixpath.join(folder, f"v{number:06d}-{f'fy{year}-' if year else ''}{uuid.uuid4().hex}")
    if partition_by:
        df = df.hint("rebalance", partition_by)
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return path


def read_latest(spark: SparkSession, folder: str, schema=None) -> DataFrame:
    """The newest complete version of the table at ``folder``."""
    path = latest_version(spark, folder)
    if path is None:
        raise FileNotFoundError(f"no complete version of the table at {folder}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def write_partitioned(df: DataFrame, folder: str, column: str = "fiscal_year") -> str:
    """Write ``df`` as a new version of ``folder``, one sub-folder per value of ``column``."""
    return write_version(df, folder, column)


def read_goals(spark: SparkSession, folder: str) -> DataFrame:
    """The current goals table at ``folder``, checked against the goals schema.

    That is the newest whole version, with each year that was reloaded
    since then taken from its newest reload.
    """
    goals = read_latest(spark, folder, SCHEMAS["goals"])
    whole = posixpath.basename(latest_version(spark, folder))
    reloaded = {}
    for name in _versions(spark, folder):
        number, year = _VERSION.match(name).groups()
        if year and number > _VERSION.match(whole)[1] and _complete(spark, posixpath.join(folder, name)):
            reloaded[int(year)] = posixpath.join(folder, name)
    if reloaded:
        goals = goals.filter(~F.col("fiscal_year").isin(list(reloaded))).unionByName(
            spark.read.schema(SCHEMAS["goals"]).parquet(*reloaded.values()))
    return check_schema(goals, SCHEMAS["goals"], "goals")


def has_goals(spark: SparkSession, folder: str) -> bool:
    return latest_version(spark, folder) is not None


def replace_goal_table(goals: DataFrame, folder: str) -> DataFrame:
    """Make ``goals`` the whole goals table (a new version, partitioned by fiscal year)."""
    path = write_partitioned(goals, folder)
    # The partition column comes last in what Spark reads.
    return goals.sparkSession.read.schema(SCHEMAS["goals"]).parquet(path).select(*SCHEMAS["goals"].names)


def replace_goal_years(goals_of_years: DataFrame, folder: str, years: Iterable[int]) -> DataFrame:
    """Replace the rows of ``years`` with ``goals_of_years``; other years keep their rows.

    Each year is written as a version of its own, so reloads of different
    years at the same time both last, and a stopped reload leaves the old
    year current.
    """
    for year in years:
        write_version(goals_of_years.filter(F.col("fiscal_year") == year), folder, year=year)
    return read_goals(goals_of_years.sparkSession, folder)
