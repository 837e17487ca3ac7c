"""Find leaked credentials and remove false alarms.

Broad patterns find every long run of characters that could be a key, and
whatever is assigned to a name such as password, however short.  A random forest trained on labelled findings then decides, from the candidate's
length, its character transitions, how much of it dictionary words cover, the
path of the document and the neighbouring words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxscore.llm.common import saved, small_batches

# 16 or more characters of a key's alphabet, with a digit among them; '=' only as padding at the end.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.-])(?=[A-Za-z+/_.-]*[0-9])[A-Za-z0-9+/_.-]{16,}"
                       r"(?:={1,2}(?![A-Za-z0-9+/_=.\"'-]))?")
# A value after the name of a credential: all between quotes, or up to a space or separator.
ASSIGNED = re.compile(r"(?i)(?:passw(?:or)?d|passphrase|pwd|secret|token|credential|(?:api|access|private)[_-]?key)"
                      r"[\w-]{0,40}[\"']?[ \t]*(?:=>|:=|[=:])[ \t]*"
                      r"(?:\"([^\"\n]+)\"|'([^'\n]+)'|[\"']?([^\s\"'`,;&<>(){}\[\]]+))")
NEIGHBOUR_CHARS = 40
NEIGHBOUR_BINS = 32
MAX_TRAINING_ROWS = 20_000
DICTIONARY_WORDS = 20_000
TREES, DEPTH = 40, 8
FINDING = "doc_id long, path string, start long, value string, before string, after string"
TEST_PATH = re.compile(r"(?i)test|example|sample|mock|fixture|doc")


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of every candidate in order; none overlap."""
    assigned = [m.span(m.lastindex) for m in ASSIGNED.finditer(text)]
    spans, end = [], 0
    # Of candidates that begin at the same place, the assigned value comes first.
    for start, _, stop in sorted([(a, 0, b) for a, b in assigned]
                                 + [(m.start(), 1, m.end()) for m in CANDIDATE.finditer(text)]):
        if start >= end:
            spans.append((start, stop))
            end = stop
    return spans


def find_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Every candidate in every text: doc_id, path, start, value and the text on both sides.

    ``path`` names the column that tells where a document comes from.  Null
    and empty texts have no candidates; a repeated row's are repeated.
    """
    small_batches(docs.sparkSession)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in FINDING.split(", ")]
        for batch in batches:
            yield pd.DataFrame([
                (doc_id, path, start, text[start:end], text[max(0, start - NEIGHBOUR_CHARS):start],
                 text[end:end + NEIGHBOUR_CHARS])
                for doc_id, path, text in zip(batch["doc_id"], batch["path"], batch["text"])
                if text for start, end in candidate_spans(text)], columns=columns, dtype=object)

    source = F.lit(None) if path is None else F.col(path)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       source.cast("string").alias("path"), "text").mapInPandas(scan, FINDING)


def character_kind(c: str) -> str:
    return "d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s"


def covered_share(value: str, dictionary: frozenset[str]) -> float:
    """Share of the value's characters inside dictionary words, taking the longest word first."""
    value, at, covered = value.lower(), 0, 0
    while at < len(value):
        n = next((n for n in range(min(12, len(value) - at), 2, -1) if value[at:at + n] in dictionary), 0)
        covered, at = covered + n, at + max(n, 1)
    return covered / max(1, len(value))


def features(value: str, before: str | None, after: str | None, path: str | None,
             dictionary: frozenset[str]) -> list[float]:
    """What the forest sees of a candidate."""
    kinds = [character_kind(c) for c in value]
    n = len(value)
    changes = [f"{a}{b}" for a, b in zip(kinds, kinds[1:])]
    runs = [len(list(run)) for _, run in groupby(value)]
    words = re.findall(r"\w+", (before or "").lower())[-3:] + re.findall(r"\w+", (after or "").lower())[:2]
    near = np.zeros(NEIGHBOUR_BINS)
    for word in words:
        near[crc32(word.encode()) % NEIGHBOUR_BINS] = 1
    path = path or ""
    return [float(n), *(kinds.count(k) / n for k in "duls"),
            *(changes.count(a + b) / n for a in "duls" for b in "duls"),
            len(set(value)) / min(n, 64), max(runs) / n, covered_share(value, dictionary),
            float(path.count("/")), float(bool(TEST_PATH.search(path))), float(value.count("/")),
            float((before or "").rstrip().endswith(("=", ":", '"', "'"))), *near]


def with_features(findings: DataFrame, dictionary: frozenset[str]) -> DataFrame:
    shared = findings.sparkSession.sparkContext.broadcast(dictionary)

    @F.pandas_udf("array<double>")
    def computed(value: pd.Series, before: pd.Series, after: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([features(*row, shared.value) for row in zip(value, before, after, path)])

    return findings.withColumn("features", array_to_vector(computed("value", "before", "after", "path")))


def common_words(texts: DataFrame, size: int = DICTIONARY_WORDS) -> frozenset[str]:
    """Up to ``size`` of the most frequent words of letters in ``texts``."""
    words = texts.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}"), 0)).alias("w"))
    return frozenset(words.groupBy("w").count().orderBy(F.desc("count"), "w").limit(size)
                     .toPandas()["w"])


def train_filter(labelled: DataFrame, dictionary: frozenset[str]) -> PipelineModel:
    """A forest from findings with ``is_secret``; at most MAX_TRAINING_ROWS of them, by hash order."""
    sample = (labelled.filter("value <> '' and is_secret is not null")
              .orderBy(F.xxhash64("value", "before"), "value").limit(MAX_TRAINING_ROWS))
    rows = with_features(sample, dictionary).select("features", F.col("is_secret").cast("double").alias("label"))
    return Pipeline(stages=[RandomForestClassifier(
        numTrees=TREES, maxDepth=DEPTH, seed=1, probabilityCol="chance")]).fit(saved(rows, "labelled-findings"))


def scan_secrets(docs: DataFrame, labelled: DataFrame, dictionary: frozenset[str],
                 path: str | None = None) -> DataFrame:
    """Every candidate of ``docs`` with its probability of being a secret and the verdict.

    ``labelled`` has value, before, after, path and is_secret.  The value
    itself isn't returned, only its SHA-256, length and place.
    """
    model = train_filter(labelled, dictionary)
    found = model.transform(with_features(find_candidates(docs, path), dictionary))
    chance = F.coalesce(F.get(vector_to_array("chance"), F.lit(1)), F.lit(0.0))
    return found.select("doc_id", "path", "start", F.length("value").cast("long").alias("length"),
                        F.sha2("value", 256).alias("value_sha256"), chance.alias("probability"),
                        (chance >= 0.5).alias("is_secret"))
