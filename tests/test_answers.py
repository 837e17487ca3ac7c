import pytest

from boxscore.plans import answers as A
from boxscore.plans import answers_sql as S
from tests.oracle import assert_same

CASES = [
    ("instrument_answers", A.instrument_answers, S.INSTRUMENT_ANSWERS_SQL),
    ("top_box_flags", A.top_box_flags, S.TOP_BOX_FLAGS_SQL),
    ("response_bands", A.response_bands, S.RESPONSE_BANDS_SQL),
    ("goal_domains", A.goal_domains, S.GOAL_DOMAINS_SQL),
    ("survey_units", A.survey_units, S.SURVEY_UNITS_SQL),
    ("survey_ages", A.survey_ages, S.SURVEY_AGES_SQL),
    ("survey_service_lines", A.survey_service_lines, S.SURVEY_SERVICE_LINES_SQL),
    ("goal_service_lines", A.goal_service_lines, S.GOAL_SERVICE_LINES_SQL),
    ("department_goal_units", A.department_goal_units, S.DEPARTMENT_GOAL_UNITS_SQL),
    ("distinct_answers", A.distinct_answers, S.DISTINCT_ANSWERS_SQL),
    ("patient_details", A.patient_details, S.PATIENT_DETAILS_SQL),
    ("trailing_window_answers", A.trailing_window_answers, S.TRAILING_WINDOW_ANSWERS_SQL),
    ("date_range_answers", A.date_range_answers, S.DATE_RANGE_ANSWERS_SQL),
    ("reportable_domain_answers", A.reportable_domain_answers, S.REPORTABLE_DOMAIN_ANSWERS_SQL),
    ("fiscal_calendar", A.fiscal_calendar, S.FISCAL_CALENDAR_SQL),
    ("received_day_padding", A.received_day_padding, S.RECEIVED_DAY_PADDING_SQL),
    ("discharge_day_padding", A.discharge_day_padding, S.DISCHARGE_DAY_PADDING_SQL),
    ("exclude_adjusted_surveys", A.exclude_adjusted_surveys, S.EXCLUDE_ADJUSTED_SURVEYS_SQL),
    ("attach_hospital_area", A.attach_hospital_area, S.ATTACH_HOSPITAL_AREA_SQL),
    ("question_goal_domain_listing", A.question_goal_domain_listing,
     S.QUESTION_GOAL_DOMAIN_LISTING_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, data_dir, folder, name, job, sql):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), root, sql, name)
