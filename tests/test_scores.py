import pytest
from pyspark.sql import functions as F

from boxscore.plans import scores as SC
from boxscore.plans import scores_sql as S
from boxscore.plans import feeds as FD
from boxscore.plans import ingest as I
from boxscore.plans import volumes as V
from boxscore.streaming import scoring as ST
from tests.oracle import assert_same

CASES = [
    ("monthly_top_box_totals", SC.monthly_top_box_totals, S.MONTHLY_TOP_BOX_TOTALS_SQL),
    ("pooled_scores", SC.pooled_scores, S.POOLED_SCORES_SQL),
    ("question_averaged_scores", SC.question_averaged_scores, S.QUESTION_AVERAGED_SCORES_SQL),
    ("selection_filter", SC.selection_filter, S.SELECTION_FILTER_SQL),
    ("selection_list", SC.selection_list, S.SELECTION_LIST_SQL),
    ("score_vs_goal", SC.score_vs_goal, S.SCORE_VS_GOAL_SQL),
    ("goal_attainment", SC.goal_attainment, S.GOAL_ATTAINMENT_SQL),
    ("scored_responses", FD.scored_responses, S.SCORED_RESPONSES_SQL),
    ("score_comparison", FD.score_comparison, S.SCORE_COMPARISON_SQL),
    ("unit_feed", FD.unit_feed, S.UNIT_FEED_SQL),
    ("response_summary", FD.response_summary, S.RESPONSE_SUMMARY_SQL),
    ("candidate_goal_feed", FD.candidate_goal_feed, S.CANDIDATE_GOAL_FEED_SQL),
    ("service_line_feed", FD.service_line_feed, S.SERVICE_LINE_FEED_SQL),
    ("question_summary", FD.question_summary, S.QUESTION_SUMMARY_SQL),
    ("total_member_copy", FD.total_member_copy, S.TOTAL_MEMBER_COPY_SQL),
    ("survey_attributed_feed", FD.survey_attributed_feed, S.SURVEY_ATTRIBUTED_FEED_SQL),
    ("response_drilldown", SC.response_drilldown, S.RESPONSE_DRILLDOWN_SQL),
    ("reporting_dimension", SC.reporting_dimension, S.REPORTING_DIMENSION_SQL),
    ("department_picklist", SC.department_picklist, S.DEPARTMENT_PICKLIST_SQL),
    ("department_volume", V.department_volume, S.DEPARTMENT_VOLUME_SQL),
    ("service_line_volume", V.service_line_volume, S.SERVICE_LINE_VOLUME_SQL),
    ("volume_crosstab", V.volume_crosstab, S.VOLUME_CROSSTAB_SQL),
    ("late_answer_audit", V.late_answer_audit, S.LATE_ANSWER_AUDIT_SQL),
    ("duplicate_answer_audit", V.duplicate_answer_audit, S.DUPLICATE_ANSWER_AUDIT_SQL),
    ("survey_count_reconciliation", V.survey_count_reconciliation,
     S.SURVEY_COUNT_RECONCILIATION_SQL),
    ("received_date_coverage", V.received_date_coverage, S.RECEIVED_DATE_COVERAGE_SQL),
    ("unit_goals_in_effect", V.unit_goals_in_effect, S.UNIT_GOALS_IN_EFFECT_SQL),
    ("service_line_goals_in_effect", V.service_line_goals_in_effect,
     S.SERVICE_LINE_GOALS_IN_EFFECT_SQL),
    ("responses_missing_goals", V.responses_missing_goals, S.RESPONSES_MISSING_GOALS_SQL),
    ("ingest_responses", I.ingest_responses, S.INGEST_RESPONSES_SQL),
    ("response_stream_scoring", ST.response_stream_scoring, S.RESPONSE_STREAM_SCORING_SQL),
    ("streaming_daily_volume", ST.streaming_daily_volume, S.STREAMING_DAILY_VOLUME_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, data_dir, folder, name, job, sql):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), root, sql, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_volume_within_five_percent(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    approx = V.approx_department_volume(spark, root)
    from boxscore.functions.dates import fiscal_month, fiscal_year
    from boxscore.plans.answers import answers_of, tables_of
    exact = answers_of(tables_of(spark, root)).groupBy(
        "department_key", fiscal_year("received_date").alias("fiscal_year"),
        fiscal_month("received_date").alias("fiscal_month"),
    ).agg(F.count_distinct("survey_id").alias("exact"))
    joined = exact.join(approx, ["department_key", "fiscal_year", "fiscal_month"], "full")
    rows = joined.collect()
    assert rows and all(r["exact"] is not None and r["approx_surveys"] is not None for r in rows)
    worst = max(abs(r["approx_surveys"] - r["exact"]) / r["exact"] for r in rows)
    assert worst <= 0.05
