"""Compare a job's rows with its expected-result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb

TABLES = (
    "responses", "questions", "question_attrs", "accounts", "patients", "physicians",
    "departments", "locations", "unit_service_lines", "unit_crosswalk", "goal_sheet",
    "legacy_goals",
)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, (date, datetime)):
        return v
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df, root: str, sql: str, name: str = "") -> None:
    cols, expected = duckdb_rows(root, sql)
    got_rows = [tuple(r) for r in df.collect()]
    assert list(df.columns) == cols, f"{name}: columns {df.columns} != {cols}"
    got, want = normalize(got_rows), normalize(expected)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"{name}: {sum(got.values())} rows vs {sum(want.values())} expected; "
            f"unexpected {extra}; missing {missing}")
