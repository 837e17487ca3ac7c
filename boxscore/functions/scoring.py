"""Scoring expressions: top box, answered, response band, goal domain, scores.

All are built-in Spark expressions, so they stay inside whole-stage
codegen; no answer row ever enters a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from boxscore.config import DEFAULT_BANDS, ZERO_TO_TEN_BANDS, Instrument
from boxscore.functions.text import fold, label_key


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def answered(value: Column | str = "value") -> Column:
    """1 when the answer is not NULL; empty and off-scale text count."""
    return _c(value).isNotNull().cast("int")


def top_box(instrument: Instrument, question: Column | str = "question_key",
            value: Column | str = "value") -> Column:
    """1 when the answer is its question's top label (ignoring case and trailing spaces)."""
    q, v = _c(question), label_key(value)
    out = None
    for scale in instrument.scales:
        if not scale.top_labels:
            continue
        cond = q.isin(list(scale.questions)) & v.isin([fold(t) for t in scale.top_labels])
        out = F.when(cond, F.lit(1)) if out is None else out.when(cond, F.lit(1))
    return out.otherwise(F.lit(0)) if out is not None else F.lit(0)


def response_band(instrument: Instrument, question: Column | str = "question_key",
                  value: Column | str = "value") -> Column:
    """Five-step band from 'Very Poor' to 'Very Good'.

    The 0-10 question maps pairs of points to a band and anything else to
    NULL; the age question passes through; every other question maps
    '1'-'5' and passes any other text through as written.
    """
    q, raw, v = _c(question), _c(value), label_key(value)
    zero_to_ten = None
    for labels, band in ZERO_TO_TEN_BANDS:
        cond = v.isin([fold(t) for t in labels])
        zero_to_ten = (F.when(cond, F.lit(band)) if zero_to_ten is None
                       else zero_to_ten.when(cond, F.lit(band)))
    default = None
    for label, band in DEFAULT_BANDS:
        cond = v == F.lit(fold(label))
        default = F.when(cond, F.lit(band)) if default is None else default.when(cond, F.lit(band))
    return (F.when(q == instrument.zero_to_ten_question, zero_to_ten.otherwise(F.lit(None)))
            .when(q == instrument.age_question, raw)
            .otherwise(default.otherwise(raw)))


def goal_domain(instrument: Instrument, question: Column | str = "question_key",
                domain: Column | str = "domain") -> Column:
    """The question's domain after per-question goal overrides."""
    q = _c(question)
    out = None
    for key, name in instrument.goal_domain_overrides:
        out = F.when(q == key, F.lit(name)) if out is None else out.when(q == key, F.lit(name))
    return _c(domain) if out is None else out.otherwise(_c(domain))


def int_div(x: Column, y: Column) -> Column:
    """Exact floor division of non-negative longs.

    The double quotient is within one of the answer; a one-step
    correction makes it exact for any operands below 2**62.
    """
    q = F.floor(x / y).cast("long")
    return (F.when((q + 1) * y <= x, q + 1)
            .when(q * y > x, q - 1)
            .otherwise(q))


def score_thousandths(top: Column | str, answered_total: Column | str) -> Column:
    """top/answered rounded half up, in thousandths; NULL when nothing was answered.

    Integer arithmetic, so no group size overflows it:
    (2000 * top + answered) div (2 * answered).
    """
    t, a = _c(top).cast("long"), _c(answered_total).cast("long")
    return F.when(a > 0, int_div(t * 2000 + a, a * 2))


def score_decimal(top: Column | str, answered_total: Column | str) -> Column:
    """Pooled score as decimal(10,3)."""
    return (score_thousandths(top, answered_total).cast("decimal(20,0)") / F.lit(1000)).cast(
        "decimal(10,3)")


def averaged_millionths(sum_thousandths: Column | str, n_scores: Column | str) -> Column:
    """Truncated mean of rounded thousandths, in millionths: (1000 * sum) div count."""
    s, n = _c(sum_thousandths).cast("long"), _c(n_scores).cast("long")
    return F.when(n > 0, int_div(s * 1000, n))


def averaged_decimal(sum_thousandths: Column | str, n_scores: Column | str) -> Column:
    return (averaged_millionths(sum_thousandths, n_scores).cast("decimal(20,0)")
            / F.lit(1000000)).cast("decimal(10,6)")
