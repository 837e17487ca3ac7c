"""Aggregations and report shaping: top-box sums, scores, survey counts,
fiscal-month crosstabs, ordinal numbering and sorts.

Every aggregation runs as a partial (map-side) and a final aggregate, so a
hot department or month is combined before the shuffle.  Exact distinct
survey counts go through Spark's two-level distinct aggregation, whose
first shuffle is on (group, survey_id) and so spreads a hot group over
many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxscore.functions.scoring import (
    averaged_decimal, score_decimal, score_thousandths,
)


def sum_top_box(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Top-box total, answered total and distinct surveys per group."""
    return df.groupBy(*keys).agg(
        F.sum("top_box").cast("long").alias("top_box"),
        F.sum("answered").cast("long").alias("answered"),
        F.count_distinct("survey_id").alias("n"),
    )


def pooled_score(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Top-box answers over answered answers, rounded half up to thousandths.

    ``n`` counts answer rows, NULL answers included.  NULL when nothing
    was answered; exact at any group size.
    """
    g = df.groupBy(*keys).agg(
        F.sum("top_box").cast("long").alias("top_box"),
        F.sum("answered").cast("long").alias("answered"),
        F.count(F.lit(1)).alias("n"),
    )
    return g.select(*keys, "top_box", "answered",
                    score_decimal("top_box", "answered").alias("score"), "n")


def question_averaged_score(df: DataFrame, keys: Sequence[str],
                            question: str = "question_key") -> DataFrame:
    """Unweighted mean of rounded per-question scores.

    Per question: the pooled score in thousandths and the distinct
    surveys answering it.  Per group: the truncated mean of the non-NULL
    question scores in millionths, and the largest per-question survey
    count.  Two stacked aggregations; the first is keyed by question and
    so never funnels a whole group into one task.
    """
    per_q = df.groupBy(*keys, question).agg(
        F.sum("top_box").alias("_t"), F.sum("answered").alias("_a"),
        F.count_distinct("survey_id").alias("_qn"))
    per_q = per_q.withColumn("_milli", score_thousandths("_t", "_a"))
    g = per_q.groupBy(*keys).agg(
        F.sum("_milli").alias("_sum"), F.count("_milli").alias("_cnt"),
        F.max("_qn").alias("averaged_n"))
    return g.select(*keys, averaged_decimal("_sum", "_cnt").alias("averaged_score"),
                    F.col("averaged_n").cast("long").alias("averaged_n"))


def combined_scores(df: DataFrame, keys: Sequence[str], question: str = "question_key") -> DataFrame:
    """Pooled and question-averaged scores side by side in one stacked aggregation.

    The per-question partial sums feed both scores, so no join is needed
    to put them together.
    """
    per_q = df.groupBy(*keys, question).agg(
        F.sum("top_box").cast("long").alias("_t"), F.sum("answered").cast("long").alias("_a"),
        F.count(F.lit(1)).alias("_rows"), F.count_distinct("survey_id").alias("_qn"))
    per_q = per_q.withColumn("_milli", score_thousandths("_t", "_a"))
    g = per_q.groupBy(*keys).agg(
        F.sum("_t").alias("top_box"), F.sum("_a").alias("answered"),
        F.sum("_rows").alias("n"),
        F.sum("_milli").alias("_sum"), F.count("_milli").alias("_cnt"),
        F.max("_qn").alias("averaged_n"))
    return g.select(
        *keys, F.col("top_box").cast("long").alias("top_box"),
        F.col("answered").cast("long").alias("answered"),
        score_decimal("top_box", "answered").alias("score"),
        F.col("n").cast("long").alias("n"),
        averaged_decimal("_sum", "_cnt").alias("averaged_score"),
        F.col("averaged_n").cast("long").alias("averaged_n"))


def count_surveys(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Distinct surveys per group."""
    return df.groupBy(*keys).agg(F.count_distinct("survey_id").alias(name))


def pivot_fiscal_months(df: DataFrame, key: str, months: Iterable[int] = (1, 2, 3),
                        month_col: str = "fiscal_month", prefix: str = "fm_") -> DataFrame:
    """One distinct-survey count per listed fiscal month, 0 where absent.

    Conditional distinct counts: one aggregation, no pivot job to
    discover the month values, and never NULL.
    """
    aggs = [F.count_distinct(F.when(F.col(month_col) == m, F.col("survey_id"))).alias(f"{prefix}{m}")
            for m in months]
    return df.groupBy(key).agg(*aggs)


def number_distinct_values(df: DataFrame, column: str, name: str = "position") -> DataFrame:
    """Number the sorted distinct non-NULL values of ``column`` from 1.

    The input is a vocabulary (a few dozen labels), so the single ordered
    window partition holds a bounded set of rows.
    """
    values = df.select(column).filter(F.col(column).isNotNull()).distinct()
    w = Window.orderBy(F.col(column).asc())
    return values.select(F.row_number().over(w).alias(name), column)


def order_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending multi-key sort with NULLs first (a range-partitioned global sort)."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])
