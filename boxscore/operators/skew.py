"""Joins that stay balanced when one key holds a large share of the rows.

The answer tables use sentinel keys such as -1 for "no account" and
"no physician"; any of them can cover a large share of the surveys.  A
plain shuffle join sends every row of such a key to one task.  The salted
join spreads the rows of the listed hot keys over ``salts`` buckets (by a
hash of a well-spread column) and replicates the matching lookup rows -
at most a few per hot key - once per bucket, so the hot key is joined by
``salts`` tasks while every other key joins as usual.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 64


def salted_left_join(left: DataFrame, right: DataFrame, key: str, hot_values: Sequence,
                     spread_by: str, salts: int = SALTS) -> DataFrame:
    """``left`` LEFT JOIN ``right`` USING (``key``), balanced for the ``hot_values`` of ``key``.

    ``spread_by`` is a column of ``left`` with many distinct values (a
    survey id) that decides each hot row's bucket.  The result equals the
    plain left join.
    """
    hot = F.col(key).isin(list(hot_values))
    salted_left = left.withColumn(
        "_salt", F.when(hot, F.pmod(F.xxhash64(spread_by), F.lit(salts)).cast("int"))
        .otherwise(F.lit(0)))
    buckets = F.when(hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_right = right.withColumn("_salt", F.explode(buckets))
    return salted_left.join(salted_right, [key, "_salt"], "left").drop("_salt")
