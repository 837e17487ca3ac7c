"""Comparisons of departments, persons and answers over time, against SQL and plain versions.

All input rows written here are made up for the tests.
"""

import random
import unicodedata
from collections import defaultdict
from datetime import date, datetime
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from boxscore.plans import comparisons as C
from boxscore.plans import comparisons_sql as S
from boxscore.plans import feed_updates, feeds, history, people
from boxscore.plans.answers import answers_of, tables_of
from boxscore.sources.sinks import table_path
from boxscore.sources.tables import SCHEMAS
from tests.builders import answer, instrument_questions, write_tables
from tests.oracle import assert_same, normalize

CASES = [
    ("scorecard_rollup", C.scorecard_rollup, S.SCORECARD_ROLLUP_SQL),
    ("answer_history", history.answer_history, S.ANSWER_HISTORY_SQL),
    ("return_visits", people.return_visits, S.RETURN_VISITS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, data_dir, folder, name, job, sql):
    assert_same(job(spark, f"{data_dir}/{folder}"), f"{data_dir}/{folder}", sql, name)


def test_adjustment_equals_a_plain_solver(spark):
    rng = random.Random(7)
    rows = [(year, "Nurses", d, rng.random(), rng.randrange(20, 90), rng.randrange(2))
            for year in (2019, 2020) for d in range(6) for _ in range(rng.randrange(1, 30))]
    rows += [(2021, "Nurses", d, rng.random(), 50, d % 2) for d in (1, 1, 2)]  # nothing varies within a department
    found = {tuple(r)[:3]: r for r in C.adjust_for_patients(spark.createDataFrame(
        rows, "fiscal_year int, goal_domain string, department_key long, score double, age int, female int")).collect()}
    for year in (2019, 2020):
        some = [r for r in rows if r[0] == year]
        design = np.array([[*(float(r[2] == d) for d in range(6)), r[4], r[5]] for r in some])
        *_, age, female = np.linalg.lstsq(design, np.array([r[3] for r in some]), rcond=None)[0]
        mean = np.mean(design[:, 6:], axis=0)
        for d in range(6):
            own = [r for r in some if r[2] == d]
            raw = np.mean([r[3] for r in own])
            expected = raw - np.dot([age, female], np.mean([r[4:] for r in own], axis=0) - mean)
            r = found[year, "Nurses", d]
            assert (r.n, r.raw_score, r.adjusted_score, r.age_effect, r.female_effect) == pytest.approx(
                (len(own), raw, expected, age, female), abs=1e-8)
        by_year = [r for key, r in found.items() if key[0] == year]
        assert sum(r.n * r.raw_score for r in by_year) == pytest.approx(sum(r.n * r.adjusted_score for r in by_year))
    assert found[2021, "Nurses", 1].adjusted_score is None and found[2021, "Nurses", 1].raw_score > 0


def test_adjusted_scores_run_on_all_tables(spark, data_dir):
    rows = C.adjusted_scores(spark, f"{data_dir}/sf0.01").collect()
    assert rows and all(0 <= r.raw_score <= 1 for r in rows) and any(r.adjusted_score is not None for r in rows)


def test_bounds_cover_what_redraws_give():
    kinds = [(0, 3, 10), (2, 3, 25), (3, 3, 30), (1, 2, 4)]
    low, high = C.redraw(kinds, 1)
    rng = np.random.default_rng(99)
    surveys = np.array([(t, n) for t, n, k in kinds for _ in range(k)])
    drawn = rng.poisson(1, (20_000, len(surveys))) @ surveys
    scores = drawn[:, 0] / drawn[:, 1]
    assert np.mean(scores < low) <= 0.04 and np.mean(scores <= low) >= 0.01
    assert np.mean(scores > high) <= 0.04 and np.mean(scores >= high) >= 0.01
    assert C.redraw([(1, 3, 1)], 5) == (1 / 3, 1 / 3) and C.redraw(kinds[::-1], 1) == (low, high)


def plain_cut(months, penalty):
    n, best = len(months), None
    for k in range(n):
        for cut in combinations(range(1, n), k):
            edges = [0, *cut, n]
            cost = Fraction(penalty) * (k + 1)
            for a, b in zip(edges, edges[1:]):
                level = Fraction(sum(t for t, _ in months[a:b]), sum(m for _, m in months[a:b]))
                cost += sum(m * (Fraction(t, m) - level) ** 2 for t, m in months[a:b])
            order = (cost, k, [-e for e in edges[1:]])
            best = min(best or (order, edges), (order, edges))
    return best[1][:-1]


def test_runs_are_the_cheapest_of_all_cuts():
    rng = random.Random(3)
    for _ in range(60):
        months = [(rng.randrange(n + 1), n) for n in (rng.randrange(1, 12) for _ in range(rng.randrange(1, 9)))]
        for penalty in ("0", "0.5", "3"):
            assert C.best_runs(months, Fraction(penalty)) == plain_cut(months, penalty)


def test_every_month_lies_in_one_run_and_scores_in_their_range(spark, data_dir):
    root = f"{data_dir}/odd"
    runs = C.score_shifts(spark, root).collect()
    series = defaultdict(list)
    for r in runs:
        series[r.department_id, r.goal_domain].append((r.first_month, r.last_month, r.change))
    for found in series.values():
        found.sort()
        assert found[0][2] is None and all(a[1] < b[0] and b[2] is not None for a, b in zip(found, found[1:]))
    rows = C.score_intervals(spark, root).collect()
    assert rows and all(0 <= r.low <= r.high <= 1 for r in rows)
    assert all(r.low == r.score == r.high for r in rows if r.n == 1)
    assert sorted(map(tuple, C.score_intervals(spark, root).collect()), key=str) == sorted(map(tuple, rows), key=str)


def plain_persons(rows):
    def bare(name):
        return "".join(c for c in unicodedata.normalize("NFD", (name or "").lower()) if c.isalpha())

    def near(a, b):
        if abs(len(a) - len(b)) > 1:
            return False
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) <= 1
        a, b = sorted((a, b), key=len)
        return any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    items = [(r[0], bare(r[2]), bare(r[3]), None if r[4] == date(1900, 1, 1) else r[4],
              "".join(c for c in r[5] or "" if c in "0123456789")) for r in rows]
    person = {r[0]: r[0] for r in rows}
    for a, b in combinations(items, 2):
        if (a[1] and b[1] and a[2] and b[2] and near(a[1], b[1]) and near(a[2], b[2])
                and ((a[3] and a[3] == b[3]) or (a[4] and a[4] == b[4]))):
            low, high = sorted((person[a[0]], person[b[0]]))
            if low != high:
                person = {k: low if v == high else v for k, v in person.items()}
    return person


def test_persons_equal_a_comparison_of_all_with_all(spark, data_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/odd/registrations.parquet").collect()][:300]
    day, top = date(1980, 5, 5), 9_900_000_000
    rows += [(top + i, day, *r) for i, r in enumerate([
        ("Muñoz", "Ana", day, None), ("MUNOZ ", "An", None, "+1 555"), ("Munos", "Ana", day, "1-555"), ("O'Neil", "Bo", day, ""),
        ("Oneill", "Bo", day, None), ("X", "Y", date(1900, 1, 1), None), ("X", "Y", date(1900, 1, 1), None),
        ("--", "Bo", day, None), (None, "Bo", day, None)])]
    found = people.link_registrations(spark.createDataFrame(rows, people.REGISTRATIONS)).collect()
    expected = plain_persons(rows)
    assert {r.registration_key: r.person_key for r in found} == expected and len(found) == len(rows)
    assert all(r.n_registrations == list(expected.values()).count(r.person_key) for r in found)
    assert expected[top + 1] == top + 0 if expected[top] == top else True


def test_shortened_names_are_never_broadcast(spark):
    entries = spark.range(2).select(F.col("id").alias("node"), F.lit("phone 5").alias("fact"), F.lit("muñoz").alias("last"),
                                    F.concat(F.lit("an"), F.col("id").cast("string")).alias("first"))
    links = people._matches(entries)
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in links.collect()] == [(0, 1)]


def test_patients_in_ranges_from_stored_sketches(spark, data_dir):
    a = answers_of(tables_of(spark, f"{data_dir}/sf0.01")).filter("department_key < 40").cache()
    folder = table_path(spark, data_dir, "sketch-test")
    people.add_sketches(a.filter("survey_id % 2 = 0"), folder)
    people.add_sketches(a, folder)  # half of it again
    exact, months = defaultdict(set), defaultdict(set)
    for r in a.select("department_key", F.trunc("received_date", "month").alias("m"), "patient_key").distinct().collect():
        exact[r.department_key, r.m].add(r.patient_key)
        months[r.department_key].add(r.m)
    rows = people.patients_in_ranges(spark, folder).collect()
    assert len(rows) == sum(len(m) * (len(m) + 1) // 2 for m in months.values())
    for r in rows:
        n = len(set().union(*[exact[r.department_key, m] for m in months[r.department_key] if r.first_month <= m <= r.last_month]))
        assert abs(r.patients - n) <= 0.05 * n
    a.unpersist()


def test_history_takes_in_a_delivery_loaded_out_of_order(spark):
    def at(day):
        return datetime(2020, 1, day)
    old = [answer(1, 1, "5", loaded_at=at(1)), answer(1, 1, "5", loaded_at=at(5)), answer(2, 1, None, loaded_at=at(2))]
    new = [answer(1, 1, "4", loaded_at=at(3)), answer(2, 1, "1", loaded_at=at(2))]
    before, delivery, both = (spark.createDataFrame(rows, SCHEMAS["responses"]) for rows in (old, new, old + new))
    updated = history.with_delivery(history.build_history(before), delivery, both)
    assert normalize(map(tuple, updated.collect())) == normalize(map(tuple, history.build_history(both).collect()))
    assert sorted((r.survey_id, r.value) for r in history.known_at(updated, at(4)).collect()) == [(1, "4"), (2, "1")]
    assert [r.version for r in updated.filter("survey_id = 1").orderBy("valid_from").collect()] == [1, 2, 3]


def test_changes_turn_the_old_feed_into_the_new_one(spark):
    loads = [datetime(2020, 1, d) for d in (2, 9, 12)]
    day = date(2019, 12, 3)
    rows = [answer(1, 1, "5", day, loaded_at=loads[0]), answer(1, 5, "Always", day, loaded_at=loads[0]), answer(2, 1, "1", day, loaded_at=loads[0]),
            answer(2, 1, "1", day, loaded_at=loads[1]), answer(3, 1, "4", date(2019, 12, 5), loaded_at=loads[1]),
            answer(1, 96, "NNICU", day, loaded_at=loads[2])]
    root = write_tables(spark, questions=instrument_questions(), question_attrs=[(1, "Nurses", "Courtesy"), (5, "Nurses", "Care")],
                        departments=[(1, 10, "A")], responses=rows)
    t = tables_of(spark, root)

    def rebuilt(before):
        return normalize(map(tuple, feeds.feed_of(t.with_responses(t.responses.filter(F.col("loaded_at") < F.lit(before))), date(2020, 1, 15)).collect()))

    changes = feed_updates.feed_changes(spark, root).collect()
    new, old = rebuilt(datetime(2020, 1, 16)), rebuilt(datetime(2020, 1, 8))
    difference = {row: new[row] - old[row] for row in new.keys() | old.keys() if new[row] != old[row]}
    assert {next(iter(normalize([tuple(r)[:-1]]))): r.copies for r in changes} == difference
    assert {r.survey_id for r in changes} == {None, 1, 3}  # survey 2 was only sent again
    for until in (datetime(2020, 1, 8), datetime(2020, 1, 10), datetime(2020, 1, 16), datetime(2020, 1, 16)):
        assert normalize(map(tuple, feed_updates.update_feed(spark, root, until).collect())) == rebuilt(until)
    assert feed_updates.feed_changes(spark, root, date(2020, 1, 15), date(2020, 1, 14)).count() == 0
