"""Selection lists: comma-separated report parameters as typed rows, and back.

A summary takes its service-line and department choices as delimited
strings.  ``explode_selection`` turns one into a small typed table and
``filter_by_selection`` keeps rows found in both with semi joins; an
empty selection keeps nothing.  ``collect_selection`` builds such a list
from data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxscore.functions.text import label_key


def explode_selection(spark: SparkSession, selection: str | None, type_: str = "string",
                      sep: str = ",", name: str = "item") -> DataFrame:
    """Split, trim and drop empty items; typed items that do not parse are dropped."""
    df = spark.createDataFrame([(selection,)], T.StructType([T.StructField("s", T.StringType())]))
    items = df.select(F.explode(F.split(F.coalesce("s", F.lit("")), sep, -1)).alias("_raw")) \
              .select(F.trim("_raw").alias("_raw")).filter(F.col("_raw") != "")
    typed = F.col("_raw") if type_ == "string" else F.col("_raw").try_cast(type_)
    return items.select(typed.alias(name)).filter(F.col(name).isNotNull()).distinct()


def filter_by_selection(df: DataFrame, service_lines: DataFrame | None,
                        departments: DataFrame | None,
                        line_col: str = "goal_service_line",
                        department_col: str = "department_id") -> DataFrame:
    """Keep rows whose line (ignoring case and trailing spaces) and department are selected.

    A selection of None keeps every row; an empty one keeps none.  The
    selections are parameter lists, so both semi joins broadcast them.
    """
    if service_lines is not None:
        lines = service_lines.select(label_key("item").alias("_line")).distinct()
        df = df.join(F.broadcast(lines), label_key(line_col) == F.col("_line"), "left_semi")
    if departments is not None:
        depts = departments.select(F.col("item").alias("_dept")).distinct()
        df = df.join(F.broadcast(depts), F.col(department_col) == F.col("_dept"), "left_semi")
    return df


def collect_selection(df: DataFrame, key: str, column: str, sep: str = ",") -> DataFrame:
    """Join each group's distinct values into one sorted delimited string.

    Values are deduplicated before they are collected, so each group's
    list holds distinct members only (departments of one service line).
    """
    pairs = df.select(key, column).filter(F.col(column).isNotNull()).distinct()
    g = pairs.groupBy(key).agg(F.array_sort(F.collect_list(column)).alias("_vals"),
                               F.count(F.lit(1)).alias("n"))
    return g.select(key, F.array_join(F.transform("_vals", lambda v: v.cast("string")), sep)
                    .alias("items"), "n")
