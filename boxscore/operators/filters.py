"""Row filters: instrument, date windows, fiscal years, reportable domains.

Each is a plain ``filter`` over built-in expressions so Catalyst pushes
the comparisons into the Parquet scan (``PushedFilters``) wherever the
column is stored as is.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxscore.config import (
    ADJUSTED_SAMPLE_VARIABLE, DEFAULT_RANGE_START, INPATIENT, NOT_INCLUDED,
    TRAILING_MONTHS, UNREPORTED_DOMAIN, Instrument,
)
from boxscore.functions.dates import default_range, to_date, trailing_window
from boxscore.functions.text import label_eq, label_key


def filter_instrument(responses: DataFrame, instrument: Instrument = INPATIENT) -> DataFrame:
    """Answers of the instrument: its service code and its listed questions.

    The question list is pushed to the scan as an ``IN`` filter; the
    service-code test folds case and trailing spaces, so it runs after
    the scan.
    """
    return responses.filter(
        F.col("question_key").isin(list(instrument.questions))
        & label_eq("service_code", instrument.service_code)
    )


def filter_trailing_months(df: DataFrame, as_of, months: int = TRAILING_MONTHS,
                           column: str = "received_date") -> DataFrame:
    """Rows dated from the first of the month ``months`` back to the end of as_of's month."""
    start, end = trailing_window(to_date(as_of), months)
    return df.filter(F.col(column).between(F.lit(start), F.lit(end)))


def filter_date_range(df: DataFrame, start=None, end=None, as_of=None,
                      min_fiscal_year: int | None = None,
                      column: str = "received_date",
                      default_start: date = DEFAULT_RANGE_START) -> DataFrame:
    """Inclusive date range; a NULL start is ``default_start``, a NULL end the day before as_of."""
    if as_of is None and end is None:
        raise ValueError("as_of is needed when end is not given")
    s, e = default_range(to_date(start) if start else None, to_date(end) if end else None,
                         to_date(as_of) if as_of else None, default_start)
    out = df.filter(F.col(column).between(F.lit(s), F.lit(e)))
    if min_fiscal_year is not None:
        out = filter_fiscal_years(out, since=min_fiscal_year, column=column)
    return out


def filter_fiscal_years(df: DataFrame, years: Iterable[int] | None = None,
                        since: int | None = None, until: int | None = None,
                        column: str = "received_date") -> DataFrame:
    """Keep a set of fiscal years or an open/closed range of them.

    The range is rewritten into a date range on ``column`` so the scan
    can prune row groups by date.
    """
    out = df
    if years is not None:
        wanted = [F.col(column).between(F.lit(date(y - 1, 7, 1)), F.lit(date(y, 6, 30))) for y in years]
        out = out.filter(reduce(or_, wanted, F.lit(False)))
    if since is not None:
        out = out.filter(F.col(column) >= F.lit(date(since - 1, 7, 1)))
    if until is not None:
        out = out.filter(F.col(column) <= F.lit(date(until, 6, 30)))
    return out


def filter_reportable_domains(df: DataFrame, column: str = "goal_domain",
                              excluded: Iterable[str] = (UNREPORTED_DOMAIN,)) -> DataFrame:
    """Drop NULL goal domains and the domains kept off the scorecards."""
    excluded_keys = [e.rstrip(" ").lower() for e in excluded]
    return df.filter(F.col(column).isNotNull() & ~label_key(column).isin(excluded_keys))


def exclude_adjusted_surveys(responses: DataFrame, questions: DataFrame,
                             answers: DataFrame | None = None) -> DataFrame:
    """Drop whole surveys the vendor marked as not in the adjusted sample.

    ``answers`` (default: ``responses``) are filtered with a left anti
    join against the marked survey ids, which equals ``NOT IN`` because
    survey ids are never NULL.
    """
    flag_questions = questions.filter(F.col("variable_name") == ADJUSTED_SAMPLE_VARIABLE) \
                              .select("question_key")
    marked = (responses.filter(label_eq("value", NOT_INCLUDED))
              .join(flag_questions, "question_key", "left_semi")
              .select("survey_id").distinct())
    base = responses if answers is None else answers
    return base.join(marked, "survey_id", "left_anti")
