"""Token totals for every context limit, from one histogram of encoded lengths.

The documents are encoded once and counted by length.  Sums over all longer
lengths then answer, for any limit, how many documents exceed it, how many
tokens remain when texts are truncated, and where the quantiles lie.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxscore.llm.common import read_table, saved, small_batches

VOCABULARY = "byte_bpe_50k.tiktoken"
# How the vocabulary divides a text into pieces before encoding them.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CHUNK = 1 << 18        # characters encoded at a time
SPAN = 4096            # lengths summed in one group


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def chunks(text: str, size: int = CHUNK):
    """Pieces of about ``size`` characters, cut before a single space between words.

    No piece of the vocabulary's pattern crosses such a place, so the
    pieces' token counts add up to the text's.
    """
    start = 0
    while len(text) - start > size:
        cut = text.find(" ", start + size)
        while cut > 0 and (text[cut - 1].isspace() or text[cut + 1:cut + 2].isspace()):
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def length_histogram(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``n_tokens`` and ``docs``, the documents of that length.

    ``vocabulary`` is a rank file that the driver can read.  Null and empty
    texts have length 0; repeated rows count each.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    small_batches(docs.sparkSession)

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import tiktoken
        encoder = tiktoken.Encoding("lengths", pat_str=PIECES, mergeable_ranks=ranks.value,
                                    special_tokens={})
        for texts in batches:
            yield pd.Series([sum(len(encoder.encode_to_numpy(c, disallowed_special=()))
                                 for c in chunks(t or "")) for t in texts], dtype="int64")

    return docs.select(n_tokens(text).alias("n_tokens")).groupBy("n_tokens").agg(
        F.count("*").alias("docs"))


def limit_totals(histogram: DataFrame) -> DataFrame:
    """Totals at every length that occurs, taken as the context limit.

    - docs_at_least, tokens_at_least: documents this long or longer, and their tokens
    - truncated_tokens: all tokens that remain when texts are cut to this length
    - quantile: share of documents of at most this length

    Between two lengths a < limit < b, the limit cuts the documents from b
    on, so truncated_tokens grows by b's docs_at_least per token (see
    ``at_limit``).  Lengths are summed in groups, then over the groups, so
    that no task sorts all lengths.
    """
    rows = histogram.select("n_tokens", "docs", (F.col("n_tokens") * F.col("docs")).alias("tokens"),
                            F.floor(F.col("n_tokens") / SPAN).alias("span"))
    spans = rows.groupBy("span").agg(F.sum("docs").alias("d"), F.sum("tokens").alias("t"))
    longer = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    above = spans.select("span", F.coalesce(F.sum("d").over(longer), F.lit(0)).alias("docs_above"),
                         F.coalesce(F.sum("t").over(longer), F.lit(0)).alias("tokens_above"))
    totals = spans.agg(F.sum("d").alias("all_docs"), F.sum("t").alias("all_tokens"))
    inside = (Window.partitionBy("span").orderBy(F.desc("n_tokens"))
              .rowsBetween(Window.unboundedPreceding, 0))
    return (rows.join(above, "span").join(F.broadcast(totals))
            .withColumn("docs_at_least", F.col("docs_above") + F.sum("docs").over(inside))
            .withColumn("tokens_at_least", F.col("tokens_above") + F.sum("tokens").over(inside))
            .select("n_tokens", "docs", "docs_at_least", "tokens_at_least",
                    (F.col("all_tokens") - F.col("tokens_at_least")
                     + F.col("n_tokens") * F.col("docs_at_least")).alias("truncated_tokens"),
                    ((F.col("all_docs") - F.col("docs_at_least") + F.col("docs"))
                     / F.col("all_docs")).alias("quantile")))


def at_limit(totals: DataFrame, limit: int) -> int:
    """Tokens that remain when every text is cut to ``limit`` tokens."""
    row = totals.filter(F.col("n_tokens") >= limit).orderBy("n_tokens").first()
    if row is None:
        row = totals.orderBy(F.desc("n_tokens")).first()
        return row["truncated_tokens"] if row else 0
    return row["truncated_tokens"] - (row["n_tokens"] - limit) * row["docs_at_least"]


def at_quantile(totals: DataFrame, share: float) -> int | None:
    """The smallest length that at least ``share`` of the documents don't exceed."""
    return totals.filter(F.col("quantile") >= share - 1e-12).agg(F.min("n_tokens")).first()[0]


def token_limit_report(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Totals for every context limit over all documents.

    ``vocabulary`` defaults to the byte-level vocabulary in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return limit_totals(saved(length_histogram(read_table(spark, root, "documents"), path), "lengths"))
