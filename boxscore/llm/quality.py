"""Quality rules that clean a text line by line before judging the document.

Each line is tested on its own: too much punctuation, a row of navigation
links, or a standard notice.  Failing lines are removed.  A document that
loses too much of its text this way was mostly such lines and is rejected.
Everything here is a column expression; no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxscore.llm.common import read_table

GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MARKS = r"[#*$%&<>!?{}=_~^]"
LINK_GAPS = r"[\x20\x09][|»›>·•][\x20\x09]"
# Phrases of notices that sites repeat on every page.
NOTICES = (
    "all rights reserved", "privacy policy", "terms of (use|service)", "cookie (policy|settings)",
    "accept (all )?cookies", "enable javascript", "click here", "sign up for our newsletter",
    "skip to (main )?content", "licensed under the", "released under the",
)
MAX_MARKS = 0.1        # punctuation marks per character of a line
NOTICE_WORDS = 15      # words of a line for each notice phrase in it; a longer line is more than a notice
MIN_LINK_GAPS = 3      # separators that make a line a row of links
MAX_LOST = 0.3         # share of a document's characters that may be removed
MIN_WORDS = 50
MAX_REPEATED = 50      # percent of words in repeated windows
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            "clean_text", "lost_share", "kept")


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def line_fails(line: Column) -> Column:
    """True for a line that is mostly punctuation, links or standard notices."""
    notice = "(?i)" + "|".join(NOTICES)
    return ((F.regexp_count(line, F.lit(MARKS)) > MAX_MARKS * F.length(line))
            | (F.regexp_count(line, F.lit(LINK_GAPS)) >= MIN_LINK_GAPS)
            | (line.rlike(notice)
               & (F.size(words_of(line)) <= NOTICE_WORDS * F.regexp_count(line, F.lit(notice)))))


def _windows(words: Column, n: Column) -> Column:
    """The hash and the position of every 3-word window, sorted."""
    windows = F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")))
    return F.when(n >= 3, F.sort_array(windows)).otherwise(F.array().cast("array<struct<hash:bigint,at:int>>"))


def _repeated_starts(windows: Column) -> Column:
    """Sorted start positions of the windows whose hash occurs more than once."""
    repeated = F.filter(windows, lambda w, i: F.coalesce(
        (w["hash"] == F.get(windows, i - 1)["hash"]), F.lit(False)) | F.coalesce(
        (w["hash"] == F.get(windows, i + 1)["hash"]), F.lit(False)))
    return F.sort_array(F.transform(repeated, lambda w: w["at"]))


def _covered(starts: Column) -> Column:
    """Words inside the 3-word windows that begin at ``starts``."""
    last = F.size(starts) - 1
    widths = F.transform(starts, lambda s, i: F.when(
        i == last, F.lit(3)).otherwise(F.least(F.lit(3), F.get(starts, i + 1) - s)))
    return F.aggregate(widths, F.lit(0).cast("long"), lambda total, width: total + width)


def _measured(docs: DataFrame, text: str) -> DataFrame:
    """``input``, a struct of the row's own columns, and MEASURES."""
    # Own columns are packed, so that none of them can clash with those computed here.
    out = (docs.select(F.struct("*").alias("input"), F.coalesce(F.col(text), F.lit("")).alias("text"))
           .withColumn("words", words_of(F.col("text")))
           .withColumn("lines", F.split("text", "\n"))
           .withColumn("n_words", F.size("words").cast("long"))
           .withColumn("windows", _windows(F.col("words"), F.size("words")))
           .withColumn("starts", _repeated_starts(F.col("windows")))
           .withColumn("full_lines", F.filter("lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
           .withColumn("clean_text", F.array_join(
               F.filter("lines", lambda line: ~line_fails(line)), "\n")))
    length = F.length("text")
    measures = {
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long"),
        "n_repeat_words": _covered(F.col("starts")),
        "lost_share": F.when(length == 0, 0.0).otherwise(1 - F.length("clean_text") / length),
    }
    # A generator keeps Spark from moving a later filter on a measure below the steps above,
    # where it would compute them again for each word.
    out = out.select("input", "n_words", "clean_text", F.inline(F.array(F.struct(*[
        value.alias(name) for name, value in measures.items()]))))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")))
    return (out.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= MAX_LOST)))


def clean_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the text's measures, its cleaned text and the verdict.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, clean_text, lost_share and kept; input columns of these
    names are replaced, all others kept.  A null text counts as empty: it
    has no words, so it fails the base rules, and its clean_text is empty.
    Every row is returned, repeated rows included.
    """
    return _measured(docs, text).select(
        *[F.col("input")[c].alias(c) for c in docs.columns if c.lower() not in MEASURES], *MEASURES)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    return clean_lines(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "lost_share")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with failing lines removed from their text."""
    return _measured(docs, "text").filter("kept").select(*[
        F.col("clean_text").alias(c) if c == "text"
        else F.length("clean_text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars"
        else F.col("input")[c].alias(c) for c in docs.columns])
