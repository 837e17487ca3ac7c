"""Bring the stored unit feed up to date by what new deliveries change.

Everything that the feed says of an answer depends on its own survey.  So only
the surveys that a delivery touches are computed, once without and once with
it, and the difference is applied to the stored feed.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxscore.functions.dates import to_date
from boxscore.plans.answers import tables_of
from boxscore.plans.defaults import AS_OF
from boxscore.plans.feeds import FEED_COLUMNS, feed_of
from boxscore.sources.sinks import latest_version, table_path, write_version
from boxscore.sources.tables import SurveyTables

STATE = "feed string, loaded_before timestamp_ntz"


def _midnight(day: date) -> datetime:
    return datetime.combine(day, time())


def _loaded(tables: SurveyTables, before: datetime) -> DataFrame:
    return tables.responses.filter(F.col("loaded_at") < F.lit(before).cast("timestamp_ntz"))


def changes_between(tables: SurveyTables, as_of: date, since: datetime, until: datetime) -> DataFrame:
    """Feed rows that loads from ``since`` until before ``until`` add (copies > 0) or remove (< 0)."""
    touched = _loaded(tables, until).filter(F.col("loaded_at") >= F.lit(since).cast("timestamp_ntz")) \
                                    .select("survey_id").distinct()

    def feed(before: datetime) -> DataFrame:
        loaded = _loaded(tables, before)
        some = tables.with_responses(loaded.join(touched, "survey_id", "left_semi"))
        return feed_of(some, as_of, all_responses=loaded)

    rows = feed(until).withColumn("copies", F.lit(1)).unionByName(feed(since).withColumn("copies", F.lit(-1)))
    return rows.groupBy(*FEED_COLUMNS).agg(F.sum("copies").alias("copies")).filter("copies <> 0")


def feed_changes(spark: SparkSession, root: str, as_of: date = AS_OF, since: date | None = None) -> DataFrame:
    """What the loads from ``since`` (by default seven days before) through ``as_of`` change in the unit feed."""
    as_of = to_date(as_of)
    since = to_date(since) if since else as_of - timedelta(days=7)
    return changes_between(tables_of(spark, root), as_of, _midnight(since), _midnight(as_of + timedelta(days=1)))


def apply_changes(feed: DataFrame, changes: DataFrame) -> DataFrame:
    """``feed`` with ``changes``; rows of surveys without a change are only passed on."""
    surveys = changes.select("survey_id").filter("survey_id is not null").distinct()
    # Placeholder rows have no survey; there is at most one for each day and half.
    affected = feed.join(surveys, "survey_id", "left_semi").unionByName(feed.filter("survey_id is null"))
    counted = affected.withColumn("copies", F.lit(1).cast("long")).unionByName(changes) \
                      .groupBy(*FEED_COLUMNS).agg(F.sum("copies").alias("copies")).filter("copies > 0")
    return (feed.filter("survey_id is not null").join(surveys, "survey_id", "left_anti").select(*FEED_COLUMNS)
            .unionByName(counted.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
                         .select(*FEED_COLUMNS)))


def update_feed(spark: SparkSession, root: str, until: datetime, as_of: date = AS_OF) -> DataFrame:
    """Bring the stored feed of ``as_of`` up to all loads before ``until``, and return it.

    The first run builds the whole feed.  A run counts once its last step
    has recorded which version holds which loads, so a run repeated after a
    stop starts from the recorded version and applies nothing twice.
    """
    tables, as_of = tables_of(spark, root), to_date(as_of)
    folder = table_path(spark, root, f"updated_feed/{as_of.isoformat()}")
    last = latest_version(spark, f"{folder}/state")
    if last is None:
        feed = feed_of(tables.with_responses(_loaded(tables, until)), as_of)
    else:
        path, since = spark.read.schema(STATE).parquet(last).first()
        feed = spark.read.parquet(path)
        if since >= until:
            return feed
        feed = apply_changes(feed, changes_between(tables, as_of, since, until))
    written = write_version(feed, f"{folder}/feed")
    write_version(spark.createDataFrame([(written, until)], STATE).coalesce(1), f"{folder}/state")
    return spark.read.parquet(written)
