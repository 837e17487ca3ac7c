"""Hand-worked cases for scoring, attribution, goals, scores, padding and goal loads.

All input rows are made up for the tests.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from boxscore.config import FEED_ERAS
from boxscore.operators import goals as G
from boxscore.operators.metrics import pooled_score, question_averaged_score
from boxscore.plans import answers as A
from boxscore.plans import feeds
from boxscore.plans import goals as GP
from boxscore.plans.answers import tables_of
from boxscore.plans.feeds import SCORED_COLUMNS, build_feed
from boxscore.sources import sinks
from boxscore.sources.tables import SCHEMAS
from tests.builders import answer, instrument_questions, write_tables

D = Decimal


def test_scoring_labels(spark):
    rows = [answer(1, 1, "5"), answer(1, 1, None), answer(2, 17, "9"), answer(2, 17, "5"),
            answer(2, 17, "10"), answer(3, 5, "always"), answer(3, 5, "5"), answer(3, 14, ""),
            answer(4, 4, "5"), answer(5, 17, "10-BEST POSSIBLE  "),
            answer(6, 1, "5", service_code="in "), answer(7, 1, "5", service_code="PD")]
    root = write_tables(spark, responses=rows)
    flags = A.top_box_flags(spark, root).collect()
    bands = A.response_bands(spark, root).collect()
    got = sorted(((r.survey_id, r.question_key, r.value, r.answered, r.top_box) for r in flags),
                 key=str)
    assert len(flags) == 11
    expected = {
        (1, 1, "5"): (1, 1, "Very Good"), (1, 1, None): (0, 0, None),
        (2, 17, "9"): (1, 1, "Very Good"), (2, 17, "5"): (1, 0, "Average"),
        (2, 17, "10"): (1, 0, None), (3, 5, "always"): (1, 1, "always"),
        (3, 5, "5"): (1, 0, "Very Good"), (3, 14, ""): (1, 0, ""), (4, 4, "5"): (1, 0, "5"),
        (5, 17, "10-BEST POSSIBLE  "): (1, 1, "Very Good"), (6, 1, "5"): (1, 1, "Very Good"),
    }
    band_of = {(r.survey_id, r.question_key, r.value): r.response_band for r in bands}
    for s, q, v, ans, top in got:
        assert (ans, top, band_of[(s, q, v)]) == expected[(s, q, v)], (s, q, v)


def test_units_ages_and_lines(spark):
    rows = [
        # survey 1: no unit answer
        answer(1, 1, "5"),
        # survey 2: two aliases that both mean Other
        answer(2, 1, "5"), answer(2, 96, "ER"), answer(2, 96, "ADMT "),
        # survey 3: two real units double every answer
        answer(3, 1, "5"), answer(3, 96, "U1"), answer(3, 96, "U2"),
        # survey 4: observation unit with a department whose line is Unknown
        answer(4, 1, "5", department_key=4), answer(4, 96, "OBS"),
        # survey 5: department whose location line is NULL
        answer(5, 1, "5", department_key=5), answer(5, 96, "U1"),
        # surveys 6 and 7: Transplant department in FY2018 and FY2019
        answer(6, 1, "5", received=date(2018, 3, 1), department_key=6), answer(6, 96, "U1"),
        answer(7, 1, "5", received=date(2019, 3, 1), department_key=6), answer(7, 96, "U1"),
        # ages: '9' beats '85'; an age on account -1 does not count
        answer(8, 4, "9"), answer(8, 4, "85"), answer(9, 4, "12", account_key=-1),
        answer(10, 4, " 17 "), answer(11, 4, "NA"),
    ]
    root = write_tables(
        spark, responses=rows, questions=instrument_questions(),
        unit_service_lines=[("U1", "Line One"), ("U2", "Line Two"), ("obs", "Line Three")],
        departments=[(1, 101, "Dept 1"), (4, 104, "Dept 4"), (5, 105, "Dept 5"),
                     (6, 106, "Dept 6")],
        locations=[(101, "Line One", 1, "A"), (104, "Unknown", 1, "A"), (105, None, 1, "A"),
                   (106, "Transplant", 1, "A")],
    )
    units = {(r.survey_id, r.unit) for r in A.survey_units(spark, root).collect()}
    assert (1, "Other") in units and (2, "Other") in units
    assert len([u for s, u in units if s == 2]) == 1
    assert {u for s, u in units if s == 3} == {"U1", "U2"}
    ages = {r.survey_id: (r.reported_age, r.pediatric) for r in A.survey_ages(spark, root).collect()}
    assert ages[8] == ("9", 1) and ages[9] == (None, 0) and ages[10] == (" 17 ", 1)
    assert ages[11] == ("NA", 0)
    lines = {(r.survey_id, r.unit): (r.survey_service_line, r.goal_service_line)
             for r in A.goal_service_lines(spark, root).collect()}
    assert lines[(1, "Other")] == ("Other", "Line One")
    assert lines[(4, "OBS")] == ("Womens and Childrens", "Womens and Childrens")
    assert lines[(5, "U1")] == ("Line One", "Unknown")
    assert lines[(6, "U1")] == ("Line One", "Line One")
    assert lines[(7, "U1")] == ("Line One", "Transplant")
    scored_three = [r for r in A.goal_service_lines(spark, root).collect() if r.survey_id == 3]
    assert len(scored_three) == 2


def test_patient_fields(spark):
    rows = [answer(1, 1, "5", received=date(2019, 3, 1), account_key=7, patient_key=7),
            answer(2, 1, "5", account_key=-1, patient_key=8)]
    root = write_tables(
        spark, responses=rows, accounts=[(7, 7007)],
        patients=[(7, "Doe", "Jane", date(2001, 3, 1), "f"), (8, "Roe", None, None, None)])
    got = {r.survey_id: r for r in A.patient_details(spark, root, as_of=date(2019, 3, 1)).collect()}
    assert got[1].age_at_receipt == 17 and got[1].sex == "Female"
    assert got[1].record_number == 7007 and got[1].patient_name == "Doe, Jane"
    assert got[2].patient_name is None and got[2].record_number is None
    assert got[2].sex == "Not Specified" and got[2].age is None


def _goals(spark):
    stamp = datetime(2020, 1, 1)
    rows = [
        ("IN", 2019, "L", "A", None, None, "Dom", D("0.800"), stamp),
        ("IN", 2019, "L", "B", None, None, "Dom", None, stamp),
        ("IN", 2019, "L", "All Units", None, None, "Dom", D("0.700"), stamp),
        ("IN", 2019, "All Service Lines", "All Units", None, None, "Dom", D("0.600"), stamp),
        ("IN", 2020, "L", None, "1", "Dept 1", "Dom", D("0.810"), stamp),
        ("IN", 2020, "L", None, "All Units", None, "Dom", D("0.710"), stamp),
        ("IN", 2020, "All Service Lines", None, "All Units", None, "Dom", D("0.610"), stamp),
    ]
    return spark.createDataFrame(rows, SCHEMAS["goals"])


def test_goal_fallback_branches(spark):
    keys = spark.createDataFrame(
        [(2019, "A", "1", "L", "Dom"), (2019, "B", "2", "L", "Dom"), (2019, "C", "3", "L", "Dom"),
         (2019, "C", "3", "M", "Dom"), (2020, "Unknown", "1", "M", "Dom"),
         (2020, "Unknown", "3", "L", "dom ")],
        "fiscal_year int, goal_unit string, department_id string, goal_service_line string, "
        "goal_domain string")
    goals = _goals(spark)
    key = ["fiscal_year", "goal_unit", "department_id", "goal_service_line"]
    unit = {tuple(r[k] for k in key): (r.goal, r.goal_level)
            for r in G.resolve_unit_goals(keys, goals, FEED_ERAS).collect()}
    line = {tuple(r[k] for k in key): r.goal
            for r in G.resolve_service_line_goals(keys, goals, FEED_ERAS).collect()}
    overall = {tuple(r[k] for k in key): r.goal
               for r in G.resolve_overall_goals(keys, goals, FEED_ERAS).collect()}
    expected = {
        (2019, "A", "1", "L"): ((D("0.800"), "unit"), D("0.700"), D("0.600")),
        (2019, "B", "2", "L"): ((None, "unit"), D("0.700"), D("0.600")),
        (2019, "C", "3", "L"): ((D("0.700"), "service line"), D("0.700"), D("0.600")),
        (2019, "C", "3", "M"): ((None, "none"), None, D("0.600")),
        (2020, "Unknown", "1", "M"): ((D("0.810"), "unit"), None, D("0.610")),
        (2020, "Unknown", "3", "L"): ((D("0.710"), "service line"), D("0.710"), D("0.610")),
    }
    for k, (u, s, o) in expected.items():
        assert unit[k] == u and line[k] == s and overall[k] == o, k


def test_pooled_and_question_averaged_scores(spark):
    rows = [(1, 28, 1, 1), (2, 28, 0, 1), (3, 28, 0, 1), (1, 29, 1, 1), (2, 29, 0, 0)]
    df = spark.createDataFrame(rows, "survey_id long, question_key int, top_box int, answered int") \
        .withColumn("g", F.lit(1))
    pooled = pooled_score(df, ["g"]).collect()[0]
    assert (pooled.top_box, pooled.answered, pooled.score, pooled.n) == (2, 4, D("0.500"), 5)
    averaged = question_averaged_score(df, ["g"]).collect()[0]
    assert (averaged.averaged_score, averaged.averaged_n) == (D("0.666500"), 3)
    cases = spark.createDataFrame(
        [(1, 1, 1, 1)] + [(2, i, 0, 1) for i in range(15)] + [(3, 0, 0, 0)]
        + [(4, i, 1, 1) for i in range(1000)],
        "g int, survey_id long, top_box int, answered int")
    got = {r.g: r.score for r in pooled_score(cases, ["g"]).collect()}
    assert got == {1: D("1.000"), 2: D("0.000"), 3: None, 4: D("1.000")}
    one_of_16 = spark.createDataFrame([(1, i, int(i == 0), 1) for i in range(16)],
                                      "g int, survey_id long, top_box int, answered int")
    assert pooled_score(one_of_16, ["g"]).collect()[0].score == D("0.063")


def _scored_rows(spark, received, discharge, fiscal_year):
    base = {c: None for c in SCORED_COLUMNS}
    rows = []
    for q in (28, 29):
        r = dict(base, survey_id=1, question_key=q, received_date=received,
                 discharge_date=discharge, fiscal_year=fiscal_year, unit="U1",
                 goal_service_line="L", goal_domain="Dom", goal_unit="A", department_id=1,
                 value="Agree", answered=1, top_box=0, pediatric=0)
        rows.append(tuple(r[c] for c in SCORED_COLUMNS))
    types = {"survey_id": "bigint", "question_key": "int", "received_date": "date",
             "discharge_date": "date", "fiscal_year": "int", "department_id": "bigint",
             "answered": "int", "top_box": "int", "pediatric": "int", "account_key": "bigint",
             "record_number": "bigint", "birth_date": "date", "age": "int",
             "age_at_receipt": "int"}
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in SCORED_COLUMNS)
    return spark.createDataFrame(rows, schema)


def test_feed_padding_counts(spark):
    root = write_tables(spark)
    t = tables_of(spark, root)
    goals = _goals(spark)
    scored = _scored_rows(spark, date(2019, 7, 4), date(2019, 7, 1), 2020)
    feed = build_feed(spark, t, scored, goals, date(2019, 7, 3), date(2019, 7, 5), "unit",
                      first_day=date(2019, 7, 1), last_day=date(2019, 7, 5))
    assert feed.count() == 12
    assert feed.filter(F.col("unit") == "All Units").count() == 2
    assert feed.filter(F.col("survey_id").isNull() & F.col("event_date").isNull()).count() == 4
    later = _scored_rows(spark, date(2020, 7, 4), date(2020, 7, 1), 2021)
    feed = build_feed(spark, t, later, goals, date(2020, 7, 3), date(2020, 7, 5), "unit",
                      first_day=date(2020, 7, 1), last_day=date(2020, 7, 5))
    assert feed.count() == 12
    assert feed.filter(F.col("unit") == "All Units").count() == 2
    assert feed.filter(F.col("goal").isNotNull()).count() == 0


def test_later_years_have_detail_rows_with_goals(spark, data_dir):
    """A dashboard date in 2021 shows the units and goals of its own fiscal years."""
    feed = feeds.unit_feed(spark, f"{data_dir}/sf0.001", as_of=date(2021, 12, 15))
    rows = feed.filter("survey_id is not null").groupBy("fiscal_year").agg(
        F.sum((F.col("unit") != "All Units").cast("int")).alias("detail"),
        F.sum((F.col("unit") == "All Units").cast("int")).alias("total"),
        F.count(F.when(F.col("unit") != "All Units", F.col("goal"))).alias("goals")).collect()
    years = {r.fiscal_year: r for r in rows}
    assert {2021, 2022} <= set(years)
    assert all(r.detail > 0 and r.total > 0 and r.goals > 0 for r in rows), rows


def test_summary_applies_only_the_selections_given(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    every = feeds.response_summary(spark, root).filter("department_id is not null")
    one = every.first().department_id
    chosen = feeds.response_summary(spark, root, departments=str(one))
    assert chosen.count() == every.filter(F.col("department_id") == one).count() > 0
    assert feeds.response_summary(spark, root, departments="").count() == 0


def test_writers_at_the_same_time_keep_their_own_rows(spark):
    folder = sinks.table_path(spark, "/data/a/b", "t")
    assert folder != sinks.table_path(spark, "/data/a_b", "t")
    with ThreadPoolExecutor(3) as pool:
        paths = list(pool.map(lambda _: sinks.write_version(spark.range(1000), folder), range(3)))
    assert len(set(paths)) == 3
    assert all(spark.read.parquet(p).count() == 1000 for p in paths)


def test_goal_load_branches(spark):
    rows = [
        ("ED", 2019, "L", "U", None, None, "Dom", D("0.5")),
        ("Inpatient", 2019, "L", "U", None, None, None, D("0.5")),
        ("Inpatient", 2019, "L", "U", None, None, "Pain Management", D("0.5")),
        ("Inpatient", 2019, "L", "U", None, None, "Communication About Pain", D("0.6")),
        ("Inpatient", 2019, "L", "V", None, None, "Dom", None),
        ("Inpatient", 2019, "L", "All Units", None, None, "Dom", None),
        ("Inpatient", 2019, None, "W", None, None, "Dom", D("0.7")),
        ("Inpatient", 2020, "L", None, "9", "D9", "Pain Management", D("0.5")),
        ("Inpatient", 2020, "L", None, "8", "D8", "Dom", None),
        ("Inpatient", 2020, "L", None, None, None, "Dom", None),
        ("Inpatient", 2020, None, None, "7", "D7", "Dom", D("0.7")),
        ("Inpatient", 2020, "Women's (and Children's)", None, None, None,
         "Communication About Pain", D("0.8")),
    ]
    sheet = spark.createDataFrame(rows, SCHEMAS["goal_sheet"])
    stamp = datetime(2020, 1, 1, 0, 0, 29)
    e2 = G.load_unit_goals(sheet, stamp, 2019).collect()
    assert sorted((r.unit, r.domain, r.service_line) for r in e2) == sorted([
        ("U", "Pain Management", "L"), ("All Units", "Dom", "L"), ("W", "Dom", None)])
    assert all(r.loaded_at == datetime(2020, 1, 1, 0, 0) for r in e2)
    e3 = G.load_department_goals(sheet, stamp, 2020).collect()
    got = sorted((r.department_id, r.domain, r.service_line) for r in e3)
    assert got == sorted([
        ("9", "Pain Management", "L"), ("All Units", "Dom", "L"),
        ("7", "Dom", "All Service Lines"), ("7", "Dom", "All Service Lines"),
        ("All Units", "Pain Management", "Womens and Childrens")])


def test_domains_paired_by_position(spark):
    sheet_rows = [("Inpatient", 2020, "L", None, "1", "D1", d, D("0.5")) for d in ("A", "C")]
    sheet_rows.append(("Inpatient", 2020, "L", None, "2", "D2", "B", None))
    root = write_tables(spark, goal_sheet=sheet_rows)
    got = sorted(tuple(r) for r in GP.compare_goal_domains(spark, root, 2020).collect())
    assert got == [(1, "A", "A"), (2, "B", "C"), (3, "C", None)]


def test_salted_join_equals_plain_join(spark):
    from boxscore.operators.skew import salted_left_join
    left = spark.createDataFrame([(i, -1 if i % 3 else i % 7) for i in range(200)] + [(999, None)],
                                 "survey_id long, account_key long")
    right = spark.createDataFrame([(k, k * 10) for k in range(-1, 5)],
                                  "account_key long, record_number long")
    plain = sorted(map(tuple, left.join(right, "account_key", "left")
                       .select("survey_id", "account_key", "record_number").collect()), key=str)
    salted = sorted(map(tuple, salted_left_join(left, right, "account_key", [-1], "survey_id", 8)
                        .select("survey_id", "account_key", "record_number").collect()), key=str)
    assert plain == salted
