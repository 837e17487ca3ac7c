"""Label comparison the way the source system compares text.

The survey warehouse compares strings ignoring case and trailing spaces.
Predicates and join keys use :func:`label_key`; grouping keeps labels as
written, so case variants that no alias folds stay apart.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_key(c: Column | str) -> Column:
    """Comparison key of a label: lower case, trailing spaces removed."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.rtrim(col))


def fold(text: str) -> str:
    """Python-side twin of :func:`label_key` for literal labels."""
    return text.rstrip(" ").lower()


def label_eq(c: Column | str, text: str) -> Column:
    return label_key(c) == F.lit(fold(text))


def label_in(c: Column | str, texts: Iterable[str]) -> Column:
    return label_key(c).isin([fold(t) for t in texts])


def translate(c: Column | str, mapping: Iterable[tuple[str, str]], *, fold_case: bool = False) -> Column:
    """Replace mapped labels and keep others as written (NULL stays NULL).

    Exact matching by default; ``fold_case`` compares ignoring case and
    trailing spaces.
    """
    col = F.col(c) if isinstance(c, str) else c
    out = None
    for src, dst in mapping:
        cond = label_eq(col, src) if fold_case else (col == F.lit(src))
        out = F.when(cond, F.lit(dst)) if out is None else out.when(cond, F.lit(dst))
    return col if out is None else out.otherwise(col)
