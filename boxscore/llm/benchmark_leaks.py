"""Find test items of a benchmark inside training documents.

The test items form a small inverted index with BM25 weights.  Every passage
of every document is a query against it.  Block-max WAND adds up the largest
weights that the passage's words have in a block of items, and scores only the
blocks where this bound reaches the threshold.  What is retrieved counts as a leak
only if both the item's question and its answer are in the passage.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxscore.llm.common import read_table, small_batches, word_blocks

K1, B = 1.2, 0.75
THRESHOLD = 0.6          # of the score that the item itself would get
OVERLAP = 0.5            # of the question's and of the answer's word triples
N_BLOCKS = 64            # blocks that a posting list is divided into
INDEX_BYTES = 8 << 20    # text in one index; more test items take several indexes
PUNCTUATION = b"!\"'(),.:;?[]{}*#$%&|<>=_~"

LEAK = pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()),
                  ("answer_overlap", pa.float64())])
LEAK_TYPE = "array<struct<item_id:long,score:double,question_overlap:double,answer_overlap:double>>"


def normalised(text: str) -> bytes:
    return text.lower().encode().translate(None, PUNCTUATION)


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """The words of an item, its answer being the last sentence.

    The last quarter of the words stands for the answer if that sentence
    has fewer than three words or is the whole item.
    """
    sentences = [s for s in re.split(r"(?<=[.?!])\s+", text.strip()) if s]
    words, last = normalised(text).split(), normalised(sentences[-1]).split() if sentences else []
    n = len(last) if 3 <= len(last) < len(words) else -(-len(words) // 4)
    return words[:len(words) - n], words[len(words) - n:]


def triples(words: list[bytes]) -> set[tuple[bytes, ...]]:
    n = min(3, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()


def overlap(part: list[bytes], passage: list[bytes]) -> float:
    """Share of the part's word triples that the passage has; 1 for an empty part."""
    wanted = triples(part)
    if len(part) < 3:
        return sum(w in passage for w in part) / len(part) if part else 1.0
    return len(wanted & triples(passage)) / len(wanted)


@dataclass
class ItemIndex:
    """Posting lists over the test items, with the largest weight of each block.

    An item's weights are divided by their sum, so an item scores 1
    against a passage that contains all its words.
    """
    items: list[tuple[int | None, list[bytes], list[bytes]]]
    terms: dict[bytes, int]
    postings: list[tuple[np.ndarray, np.ndarray]]
    block_max: np.ndarray
    block: int
    longest: int

    @classmethod
    def build(cls, rows: list[tuple[int | None, str | None]]) -> ItemIndex:
        items = [(i, *question_and_answer(text)) for i, text in rows if text and normalised(text).split()]
        counts = [Counter(q + a) for _, q, a in items]
        lengths = [c.total() for c in counts]
        mean = sum(lengths) / max(1, len(items))
        found_in = Counter(w for c in counts for w in c)
        postings = defaultdict(list)
        for i, (count, length) in enumerate(zip(counts, lengths)):
            weights = {w: np.log(1 + (len(items) - found_in[w] + .5) / (found_in[w] + .5))
                       * n * (K1 + 1) / (n + K1 * (1 - B + B * length / mean))
                       for w, n in count.items()}
            own = sum(weights.values())
            for w, weight in weights.items():
                postings[w].append((i, float(weight / own)))
        block = max(1, -(-len(items) // N_BLOCKS))
        block_max = np.zeros((len(postings), N_BLOCKS), np.float32)
        for t, entries in enumerate(postings.values()):
            for i, weight in entries:
                block_max[t, i // block] = max(block_max[t, i // block], weight)
        lists = [(np.array([i for i, _ in p]), np.array([w for _, w in p])) for p in postings.values()]
        return cls(items, {w: t for t, w in enumerate(postings)}, lists, block_max, block,
                   max(lengths, default=1))

    def retrieve(self, terms: np.ndarray) -> list[tuple[int, float]]:
        """Items that reach THRESHOLD against a passage with these distinct terms, with their score."""
        hits = []
        for block in np.flatnonzero(self.block_max[terms].sum(axis=0) >= THRESHOLD - 1e-3):
            first = block * self.block
            scores = np.zeros(self.block)
            for t in terms:
                items, weights = self.postings[t]
                lo, hi = np.searchsorted(items, (first, first + self.block))
                scores[items[lo:hi] - first] += weights[lo:hi]
            hits += [(int(first + i), float(scores[i])) for i in np.flatnonzero(scores >= THRESHOLD)]
        return hits

    def leaks(self, text: str | None) -> list[dict]:
        """The items found in a text, each with its best passage."""
        best: dict[int, dict] = {}
        step, n_terms = self.longest, len(self.postings)
        for words in word_blocks(normalised(text or ""), 2 * step):
            ids = np.fromiter(map(self.terms.get, words, repeat(-1)), np.int64, len(words))
            places = np.flatnonzero(ids >= 0)
            if not len(places):
                continue
            # Distinct terms of each step.  A passage is two steps long and begins at each
            # step, so any item lies whole in one.
            pairs = np.sort(places // step * n_terms + ids[places])
            steps, terms = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], n_terms)
            starts = np.flatnonzero(np.diff(steps, prepend=-1))
            bounds = np.zeros((steps[-1] + 2, N_BLOCKS), np.float32)
            bounds[steps[starts]] = np.add.reduceat(self.block_max[terms], starts)
            bounds[:-1] += bounds[1:]
            for k in np.flatnonzero(bounds.max(axis=1) >= THRESHOLD - 1e-3):
                passage = words[k * step:(k + 2) * step]
                lo, hi = np.searchsorted(steps, (k, k + 2))
                for i, score in self.retrieve(np.unique(terms[lo:hi])):
                    item_id, question, answer = self.items[i]
                    q, a = overlap(question, passage), overlap(answer, passage)
                    if q >= OVERLAP and a >= OVERLAP and score > best.get(i, {"score": 0})["score"]:
                        best[i] = {"item_id": item_id, "score": score, "question_overlap": q,
                                   "answer_overlap": a}
        return list(best.values())


def _search(index: Broadcast) -> Callable[[Column], Column]:
    @F.arrow_udf(LEAK_TYPE)
    def search(texts: pa.Array) -> pa.Array:
        return pa.array([index.value.leaks(t) for t in texts.to_pylist()], pa.list_(LEAK))
    return search


def leaks_in(text: Column, benchmark: DataFrame) -> Column:
    """An array of the benchmark's items found in ``text``.

    The items are taken in parts of about INDEX_BYTES of text, so that each
    index sent to the executors has a bounded size.  A null or empty text
    has no leaks, and a null or empty item is never found.  Repeated items
    are each reported.
    """
    spark = benchmark.sparkSession
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = 1 + size // INDEX_BYTES
    part = F.pmod(F.xxhash64("text"), F.lit(n_parts))
    small_batches(spark)
    found = []
    for p in range(n_parts):
        rows = [(r[0], r[1]) for r in benchmark.filter(part == p).select(
            F.col("item_id").cast("long"), "text").collect()]
        found.append(_search(spark.sparkContext.broadcast(ItemIndex.build(rows)))(text))
    return F.concat(*found) if len(found) > 1 else found[0]


def leak_report(spark: SparkSession, root: str) -> DataFrame:
    """Each document that contains a benchmark item, with the item and how well it matches."""
    found = leaks_in(F.col("text"), read_table(spark, root, "benchmark"))
    return read_table(spark, root, "documents").select("doc_id", F.inline(found))


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item."""
    return docs.filter(F.size(leaks_in(F.col("text"), benchmark)) == 0)
