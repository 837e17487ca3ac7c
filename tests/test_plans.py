"""Plan checks: no Python evaluation, no Cartesian or nested-loop joins, filters reach the scan."""

import re

import pytest

from boxscore.plans import answers, comparisons, feeds, goals, refresh, scores, trends, volumes
from boxscore.sources import tables

HEAVY = [
    ("scored", lambda s, r: feeds.build_scored(answers.tables_of(s, r))),
    ("monthly_top_box_totals", scores.monthly_top_box_totals),
    ("score_comparison", feeds.score_comparison),
    ("goal_key_observations", goals.goal_key_observations),
    ("score_vs_goal", scores.score_vs_goal),
    ("survey_count_reconciliation", volumes.survey_count_reconciliation),
    ("patient_details", answers.patient_details),
    ("department_volume", volumes.department_volume),
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", HEAVY, ids=[h[0] for h in HEAVY])
def test_no_python_or_cartesian_operators(spark, data_dir, name, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_instrument_filter_and_columns_reach_the_scan(spark, data_dir):
    df = scores.monthly_top_box_totals(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "responses" in line]
    assert scans
    main = [s for s in scans if "value" in s]
    assert main and all(re.search(r"PushedFilters: \[[^\]]*question_key", s) for s in main)
    # The scan reads only the columns the job needs: never the load time.
    assert not any("loaded_at" in s.split("Batched")[0] for s in scans)


def test_feed_reads_the_full_answer_rows_once(spark, data_dir):
    plan = _plan(feeds.unit_feed(spark, f"{data_dir}/sf0.001"))
    scans = {line.split("Batched")[0] for line in plan.split("\n")
             if "FileScan parquet" in line and "responses" in line}
    assert sum("value" in s and "discharge_date" in s for s in scans) == 1


def test_scored_answers_are_read_and_deduplicated_once(spark, data_dir):
    """Only one full-width read of the answers; the survey key tables read narrow columns.

    Checked with broadcasts and runtime re-planning off, the shape a large
    run gets: one shuffle by survey removes the copies, and no later join
    moves the answers again.
    """
    saved = {k: spark.conf.get(k) for k in
             ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(feeds.build_scored(answers.tables_of(spark, f"{data_dir}/sf0.001")))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    scans = [line.split("Batched")[0] for line in plan.split("\n")
             if "FileScan parquet" in line and "responses" in line]
    # Only the full answer rows carry the discharge date.
    assert sum("discharge_date" in s for s in scans) == 1
    # The one exchange on these keys makes the narrow key table distinct: the join to the
    # attribution has more keys than the survey, yet moves no answers.
    keys = r"Exchange hashpartitioning\(survey_id#\d+L, fiscal_year#\d+, department_key"
    assert len(re.findall(keys, plan)) == 1
    # Only the survey-grain person table is moved to meet the answers.
    assert plan.count("REPARTITION_BY_COL") == 1


# Each groups the answers by survey, in tasks whose size must not follow the size of the table.
BY_SURVEY = [
    ("scorecard_rollup", comparisons.scorecard_rollup),
    ("monthly_figures", lambda s, r: trends.monthly_figures(answers.tables_of(s, r), 30)),
    ("scored", lambda s, r: feeds.build_scored(answers.tables_of(s, r))),
    ("distinct_answers", answers.distinct_answers),
    ("survey_attributed_feed", feeds.survey_attributed_feed),
    ("candidate_goal_feed", feeds.candidate_goal_feed),
    ("unit_feed", feeds.unit_feed),
    ("question_summary", feeds.question_summary),
]


def _answer_tasks(plan: str) -> set[str]:
    return set(re.findall(r"hashpartitioning\(survey_id#\d+L?(?:, question_key#\d+L?)?, (\d+)\), REPARTITION_BY_NUM", plan))


@pytest.mark.parametrize("name,job", BY_SURVEY, ids=[j[0] for j in BY_SURVEY])
def test_more_answers_make_more_tasks(spark, data_dir, monkeypatch, name, job):
    root = f"{data_dir}/sf0.001"
    stored = answers.tables_of(spark, root).row_count("responses")
    monkeypatch.setattr(tables, "ANSWERS_PER_TASK", 100)
    assert _answer_tasks(_plan(job(spark, root))) == {str(-(-stored // 100))}


def test_nightly_refresh_stages_answers_in_tasks_of_their_number(spark, data_dir, monkeypatch, tmp_path):
    plans, write = [], refresh.write_partitioned
    monkeypatch.setattr(refresh, "write_partitioned", lambda df, path: plans.append(_plan(df)) or write(df, path))
    monkeypatch.setattr(tables, "ANSWERS_PER_TASK", 2000)
    root = f"{data_dir}/sf0.001"
    refresh.refresh(spark, root, str(tmp_path))
    stored = answers.tables_of(spark, root).row_count("responses")
    assert _answer_tasks(plans[-1]) == {str(max(8, -(-stored // 2000)))}
