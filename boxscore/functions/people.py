"""Patient and survey-respondent columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from boxscore.functions.text import label_eq


def display_name(last: Column | str, first: Column | str) -> Column:
    """'Last, First' as stored; NULL when either part is NULL (string +)."""
    return F.concat(F.col(last) if isinstance(last, str) else last, F.lit(", "),
                    F.col(first) if isinstance(first, str) else first)


def decode_sex(c: Column | str) -> Column:
    return (F.when(label_eq(c, "F"), F.lit("Female"))
            .when(label_eq(c, "M"), F.lit("Male"))
            .otherwise(F.lit("Not Specified")))


def age_in_years(born: Column | str, on: Column) -> Column:
    """Whole years as floor(days / 365.25), the source system's formula."""
    b = F.col(born) if isinstance(born, str) else born
    return F.floor(F.datediff(on, b) / F.lit(365.25)).cast("int")


def pediatric_flag(reported_age: Column | str) -> Column:
    """1 when the self-reported age, trimmed, is an integer below 18; else 0."""
    a = F.col(reported_age) if isinstance(reported_age, str) else reported_age
    n = F.trim(a).try_cast("int")
    return F.when(n < 18, F.lit(1)).otherwise(F.lit(0))
