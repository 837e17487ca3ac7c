"""Jobs that write: streaming restarts, ingest, goal-year reloads and the nightly refresh.

All input rows are made up for the tests.
"""

import tempfile
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from boxscore.plans import goals as GP
from boxscore.plans import ingest as I
from boxscore.plans import refresh as R
from boxscore.plans.answers import tables_of
from boxscore.sources.sinks import read_goals, read_latest
from boxscore.sources.tables import SCHEMAS, SchemaMismatch
from boxscore.streaming import scoring as S
from tests.builders import answer, instrument_questions, write_tables

IDENTITY = list(S.ANSWER_IDENTITY)


def _load_file(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS["responses"]).coalesce(1).write.parquet(f"{folder}/{name}")


def _brute_force(spark, folder):
    rows = spark.read.schema(SCHEMAS["responses"]).parquet(f"{folder}/*")
    inst = rows.filter(F.lower(F.rtrim("service_code")) == "in").filter(
        F.col("question_key").isin(1, 4, 5, 17))
    return inst.select(*IDENTITY).distinct()


def test_stream_scoring_survives_restart_and_late_copies(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    loads, sink, ck = f"{base}/loads", f"{base}/scored", f"{base}/checkpoint"
    src = f"{loads}/*"
    first = [answer(1, 1, "5"), answer(1, 17, "9"), answer(2, 5, "Always"),
             answer(2, 5, "Always")]
    _load_file(spark, loads, "load1", first)
    out1 = S.score_stream(spark, src, sink, ck)
    assert out1.count() == 3
    late = [answer(1, 1, "5", loaded_at=datetime(2020, 3, 1)),
            answer(2, 5, "Never"),
            answer(3, 4, "70", received=date(2018, 1, 2), loaded_at=datetime(2020, 3, 1)),
            answer(4, 96, "U1"), answer(5, 1, "5", service_code="PD")]
    _load_file(spark, loads, "load2", late)
    out2 = S.score_stream(spark, src, sink, ck)
    got = out2.select("survey_id", "question_key", "value", "received_date").collect()
    want = _brute_force(spark, loads).select("survey_id", "question_key", "value",
                                           "received_date").collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)
    assert out2.count() == 5
    assert S.score_stream(spark, src, sink, ck).count() == 5


def test_streaming_daily_volume_updates_earlier_days(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    loads, out, ck = f"{base}/loads", f"{base}/counts", f"{base}/checkpoint"
    src = f"{loads}/*"
    _load_file(spark, loads, "load1", [answer(1, 1, "5"), answer(1, 5, "Always"),
                                      answer(2, 1, "4")])
    first = {r.received_date: (r.n_surveys, r.n_answers)
             for r in S.daily_volume_stream(spark, src, out, ck).collect()}
    assert first == {date(2019, 7, 4): (2, 3)}
    _load_file(spark, loads, "load2", [answer(1, 1, "5"), answer(3, 1, "5"),
                                      answer(4, 17, "9", received=date(2018, 1, 2))])
    second = {r.received_date: (r.n_surveys, r.n_answers)
              for r in S.daily_volume_stream(spark, src, out, ck).collect()}
    assert second == {date(2019, 7, 4): (3, 4), date(2018, 1, 2): (1, 1)}


def test_streams_count_no_state_rows_unless_asked_to(spark):
    key = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
    before = spark.conf.get(key, None)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _load_file(spark, f"{base}/loads", "load1", [answer(1, 1, "5")])
    try:
        for chosen, used in ((None, "false"), ("true", "true")):
            spark.conf.unset(key) if chosen is None else spark.conf.set(key, chosen)
            S.daily_volume_stream(spark, f"{base}/loads/*", f"{base}/{used}/counts", f"{base}/{used}/checkpoint")
            assert spark.conf.get(key, None) == used
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def test_ingest_splits_every_row_once(spark):
    rows = [answer(1, 1, "5"), answer(None, 1, "5"), answer(2, 12345, "5"),
            answer(3, 1, "5", received=date(2030, 1, 1)), answer(4, 1, "5", received=None),
            answer(1, 1, "5")]
    root = write_tables(spark, responses=rows, questions=instrument_questions())
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = tables_of(spark, root)
    valid = I.ingest(t, f"{base}/valid", f"{base}/quarantine")
    assert valid.count() == 2 and "fiscal_year" in valid.columns
    rejected = read_latest(spark, f"{base}/quarantine")
    reasons = sorted(r.reject_reason for r in rejected.collect())
    assert reasons == ["missing received_date", "missing survey_id",
                       "received_date outside calendar", "unknown question_key"]
    again = I.ingest(t, f"{base}/valid", f"{base}/quarantine")
    assert again.count() == 2 and read_latest(spark, f"{base}/quarantine").count() == 4


def _goal_inputs(spark):
    legacy = [("IN", 2018, "L", "U", "Dom", Decimal("0.5"), datetime(2017, 1, 1))]
    sheet = [("Inpatient", 2019, "L", "V", None, None, "Dom", Decimal("0.6")),
             ("Inpatient", 2020, "L", None, "1", "D1", "Dom", Decimal("0.7")),
             ("Inpatient", 2021, None, None, None, None, "Dom", Decimal("0.8"))]
    return write_tables(spark, legacy_goals=legacy, goal_sheet=sheet)


def test_goal_year_reload_replaces_only_its_year(spark):
    root = _goal_inputs(spark)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/goals"
    first = datetime(2020, 1, 1, 6, 0, 0)
    built = GP.goal_table_rebuild(spark, root, load_time=first, path=path)
    assert sorted(r.fiscal_year for r in built.collect()) == [2018, 2019, 2020, 2021]
    later = datetime(2020, 2, 1, 7, 0, 20)
    once = sorted(map(tuple, GP.goal_year_reload(spark, root, 2020, later, path).collect()), key=str)
    twice = sorted(map(tuple, GP.goal_year_reload(spark, root, 2020, later, path).collect()), key=str)
    assert once == twice
    stamps = {r.fiscal_year: r.loaded_at for r in read_goals(spark, path).collect()}
    assert stamps[2020] == datetime(2020, 2, 1, 7, 0)
    assert stamps[2018] == stamps[2019] == stamps[2021] == datetime(2020, 1, 1, 6, 0)


def test_refresh_service_line_feed_equals_the_standalone_feed(spark, data_dir):
    from boxscore.plans import feeds
    from boxscore.sources.sinks import read_latest
    root = f"{data_dir}/sf0.001"
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    R.refresh(spark, root, base, date(2020, 1, 15)).collect()
    staged = read_latest(spark, f"{base}/service_line_feed")
    direct = feeds.service_line_feed(spark, root, date(2020, 1, 15))
    assert staged.exceptAll(direct.select(*staged.columns)).count() == 0
    assert direct.select(*staged.columns).exceptAll(staged).count() == 0


def test_reloads_of_different_years_at_once_both_last(spark):
    root = _goal_inputs(spark)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/goals"
    GP.goal_table_rebuild(spark, root, load_time=datetime(2020, 1, 1), path=path)
    with ThreadPoolExecutor() as pool:
        list(pool.map(lambda year: GP.goal_year_reload(
            spark, root, year, datetime(2020, 2, 1), path).collect(), (2019, 2020)))
    stamps = {r.fiscal_year: r.loaded_at.month for r in read_goals(spark, path).collect()}
    assert stamps == {2018: 1, 2019: 2, 2020: 2, 2021: 1}
    GP.goal_table_rebuild(spark, root, load_time=datetime(2020, 3, 1), path=path)
    assert {r.loaded_at.month for r in read_goals(spark, path).collect()} == {3}


def test_ingest_refuses_a_table_with_one_mismatched_file(spark):
    root = write_tables(spark, responses=[answer(1, 1, "5")], questions=instrument_questions())
    I.ingest_responses(spark, root)
    spark.createDataFrame([answer(2, 1, "5")], SCHEMAS["responses"]).drop("value").write.mode(
        "append").parquet(tables_of(spark, root).responses.inputFiles()[0].rsplit("/", 1)[0])
    with pytest.raises(SchemaMismatch, match="missing column value"):
        I.ingest_responses(spark, root)


def test_refresh_sees_new_inputs_and_reads_what_its_own_steps_wrote(spark, monkeypatch):
    rows = [answer(1, 1, "5", received=date(2019, 12, 2))]
    root = write_tables(spark, responses=rows, questions=instrument_questions(),
                        departments=[(1, 101, "Dept 1")])
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def stop(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as stopped:
        stopped.setattr(R, "build_feed", stop)
        with pytest.raises(InterruptedError):
            R.refresh(spark, root, base)
    # Another run writes the same tables before the stopped one goes on.
    other = {r.step: r for r in R.refresh(spark, root, base, date(2020, 2, 15)).collect()}
    resumed = {r.step: r for r in R.refresh(spark, root, base).collect()}
    assert resumed["scored"].path < other["scored"].path
    assert resumed["unit_feed"].path > other["unit_feed"].path
    responses = tables_of(spark, root).responses.inputFiles()[0].rsplit("/", 1)[0]
    spark.createDataFrame([answer(2, 1, "4", received=date(2019, 12, 3))],
                          SCHEMAS["responses"]).write.mode("append").parquet(responses)
    again = {r.step: r for r in R.refresh(spark, root, base).collect()}
    assert (resumed["scored"].rows, again["scored"].rows) == (1, 2)


def test_nightly_refresh_resumes_to_the_same_tables(spark):
    rows = [answer(1, 1, "5", received=date(2019, 12, 2)), answer(1, 96, "U1"),
            answer(2, 17, "9", received=date(2019, 12, 3))]
    root = write_tables(spark, responses=rows, questions=instrument_questions(),
                        departments=[(1, 101, "Dept 1")])
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = sorted(map(tuple, R.refresh(spark, root, base, date(2020, 1, 15)).collect()))
    second = sorted(map(tuple, R.refresh(spark, root, base, date(2020, 1, 15)).collect()))
    assert first == second
    counts = {r[0]: r[3] for r in first}
    assert counts["scored"] == 2
    assert counts["unit_feed"] > 4


def test_versioned_tables_never_overwrite_and_skip_incomplete_versions(spark):
    import os

    from boxscore.sources.sinks import latest_version, write_version
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    first = write_version(spark.createDataFrame([(1,)], "x int"), folder)
    second = write_version(spark.createDataFrame([(2,), (3,)], "x int"), folder)
    assert first != second and latest_version(spark, folder) == second
    assert spark.read.parquet(first).count() == 1
    # A folder left by a stopped write has no _SUCCESS marker and is never read.
    os.makedirs(folder + "/v000003-" + "0" * 32)
    assert latest_version(spark, folder) == second
    assert read_latest(spark, folder).count() == 2
    third = write_version(spark.createDataFrame([(4,)], "x int"), folder)
    assert "/v000004-" in third and read_latest(spark, folder).count() == 1
