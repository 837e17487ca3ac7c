"""Fiscal-calendar arithmetic and the dashboard's date windows.

A fiscal year runs July to June and is named for the year it ends, so it
is the calendar year of the date six months later; fiscal month 1 is July.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fiscal_year(d: Column | str) -> Column:
    return F.year(F.add_months(_c(d), 6))


def fiscal_month(d: Column | str) -> Column:
    return F.pmod(F.month(_c(d)) - 7, F.lit(12)) + 1


def quarter_name(d: Column | str) -> Column:
    """Calendar quarter as 'Q1' to 'Q4'."""
    return F.concat(F.lit("Q"), F.quarter(_c(d)).cast("string"))


def month_name(d: Column | str) -> Column:
    return F.date_format(_c(d), "MMMM")


def period_label(d: Column | str) -> Column:
    """Short label like 'Jul 4' used on the dashboard axis."""
    return F.date_format(_c(d), "MMM d")


def add_months_py(d: date, months: int) -> date:
    m = d.month - 1 + months
    y = d.year + m // 12
    m = m % 12 + 1
    return date(y, m, 1)


def trailing_window(as_of: date, months: int = 24) -> tuple[date, date]:
    """First day of the month ``months`` back through the end of as_of's month."""
    start = add_months_py(date(as_of.year, as_of.month, 1), -months)
    end = add_months_py(date(as_of.year, as_of.month, 1), 1) - timedelta(days=1)
    return start, end


def default_range(start: date | None, end: date | None, as_of: date,
                  default_start: date) -> tuple[date, date]:
    """Each bound defaults on its own: start to ``default_start``, end to the day before as_of."""
    return (start or default_start, end or (as_of - timedelta(days=1)))


def to_date(d) -> date:
    if isinstance(d, date):
        return d
    return date.fromisoformat(str(d))
