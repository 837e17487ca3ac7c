"""Properties every dashboard feed keeps, checked on the small and the dirty tables."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from boxscore.config import CALENDAR_FIRST_DAY, CALENDAR_LAST_DAY
from boxscore.functions.dates import trailing_window
from boxscore.plans import feeds
from boxscore.plans.defaults import AS_OF

WINDOW = trailing_window(AS_OF)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def unit_feed_rows(request, spark, data_dir):
    root = f"{data_dir}/{request.param}"
    feed = feeds.unit_feed(spark, root).cache()
    yield root, feed
    feed.unpersist()  # later plans would include it


def test_feed_has_35_columns_and_every_window_day(spark, unit_feed_rows):
    _, feed = unit_feed_rows
    assert len(feed.columns) == 35
    days = {r.event_date for r in feed.select("event_date").distinct().collect()
            if r.event_date is not None}
    start, end = WINDOW
    n = (end - start).days + 1
    assert {start + timedelta(days=i) for i in range(n)} <= days
    assert all(start <= d <= end for d in days)


def test_total_copy_mirrors_every_answer(spark, unit_feed_rows):
    root, feed = unit_feed_rows
    from boxscore.config import INPATIENT
    from boxscore.plans.answers import tables_of
    scored = feeds.build_scored(tables_of(spark, root), INPATIENT, AS_OF, *WINDOW, people=False)
    copies = feed.filter(F.col("unit") == "All Units")
    assert copies.count() >= scored.count()
    assert copies.select("survey_id").distinct().count() == \
        scored.select("survey_id").distinct().count()


def test_scores_and_placeholders_are_well_formed(spark, unit_feed_rows):
    _, feed = unit_feed_rows
    assert feed.filter(F.col("top_box") > F.col("answered")).count() == 0
    holders = feed.filter(F.col("survey_id").isNull())
    assert holders.filter((F.col("pediatric") != 0) | F.col("event_type").isNull()).count() == 0
    assert holders.filter(F.col("unit").isNotNull() | F.col("goal").isNotNull()).count() == 0
    answers = feed.filter(F.col("survey_id").isNotNull())
    discharged = {r.event_discharge_date for r in
                  answers.select("event_discharge_date").distinct().collect()}
    undischarged = holders.filter(F.col("event_date").isNull())
    n_days = (CALENDAR_LAST_DAY - CALENDAR_FIRST_DAY).days + 1
    assert undischarged.count() == n_days - len(discharged - {None})


def test_partitioning_does_not_change_results(spark, data_dir):
    from boxscore.plans import scores
    root = f"{data_dir}/odd"
    before = sorted(map(tuple, scores.monthly_top_box_totals(spark, root).collect()), key=str)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, scores.monthly_top_box_totals(spark, root).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after
