"""Survey table, rating drivers, monthly release and score alerts.

All input rows written here are made up for the tests.
"""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from boxscore.plans import surveys as SV
from boxscore.plans import surveys_sql as SVS
from boxscore.plans import trends as TR
from boxscore.plans import trends_sql as TRS
from boxscore.sources.tables import SCHEMAS
from tests.builders import answer, instrument_questions, write_tables
from tests.oracle import assert_same

CASES = [
    ("rating_drivers", SV.rating_drivers, SVS.RATING_DRIVERS_SQL),
    ("score_alerts", TR.score_alerts, TRS.SCORE_ALERTS_SQL),
    ("monthly_score_release", TR.monthly_score_release, TRS.MONTHLY_SCORE_RELEASE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, data_dir, folder, name, job, sql):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), root, sql, name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_survey_headers_match_expected_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    headers = SV.survey_headers(spark, root)
    assert_same(headers.withColumn("units", F.array_join("units", ",")), root,
                SVS.SURVEY_HEADERS_SQL, "survey_headers")


def _deliver(spark, root, rows):
    spark.createDataFrame(rows, SCHEMAS["responses"]).write.mode("append").parquet(
        f"{root}/responses.parquet")


def test_survey_headers_take_in_later_deliveries(spark):
    root = write_tables(spark, questions=instrument_questions(), responses=[
        answer(1, 1, "5"), answer(1, 1, "5"), answer(1, 96, "B1"), answer(2, 96, "B1")])
    [row] = SV.survey_headers(spark, root).collect()
    assert (row.survey_id, row.units, row.conflicting, row.questions_answered) == (1, ["B1"], False, 1)
    later = datetime(2020, 1, 1)
    _deliver(spark, root, [answer(1, 1, "5", loaded_at=later)])
    [copy] = SV.survey_headers(spark, root).collect()
    assert copy.last_loaded_at == later
    assert copy.asDict() | {"last_loaded_at": row.last_loaded_at} == row.asDict()
    _deliver(spark, root, [answer(1, 5, None, account_key=-1)])
    [row] = SV.survey_headers(spark, root).collect()
    assert (row.account_key, row.conflicting, row.questions_answered) == (None, True, 1)


def test_published_scores_never_change(spark):
    root = write_tables(
        spark, questions=instrument_questions(), question_attrs=[(1, "Nurses", "Courtesy")],
        departments=[(1, 10, "A")], responses=[answer(1, 1, "5", received=date(2019, 7, 4))])

    def run(today):
        return [tuple(r)[4:] for r in TR.monthly_score_release(spark, root, today=today).collect()]

    assert [r[:2] for r in run(date(2019, 8, 1))] == [(1, 1)]
    # In time for the cut-off on 30 August, and so still part of the release.
    _deliver(spark, root, [answer(2, 1, "1", loaded_at=datetime(2019, 8, 29, 23))])
    assert [r[:2] for r in run(date(2019, 8, 30))] == [(1, 2)]
    _deliver(spark, root, [answer(3, 1, "5", loaded_at=datetime(2019, 8, 30)),
                           answer(2, 1, "1", loaded_at=datetime(2019, 9, 9)),
                           # Says that it was loaded in time, but was delivered after the release.
                           answer(4, 1, "5", loaded_at=datetime(2019, 8, 1))])
    [row] = run(date(2019, 9, 10))
    assert tuple(map(str, row)) == ("1", "2", "0.500", "3", "4", "0.750", "0.250")
