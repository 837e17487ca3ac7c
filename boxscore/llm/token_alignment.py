"""Align the tokens of two tokenizers, and measure how firmly ids belong together.

Both tokenizers cover a text's bytes, so tokens belong to one group up to each
place where a token of both ends.  Most groups are one token against one.  Over
such a stretch both sides' token lengths are equal at a constant shift, so slices
of doubling length are compared until they differ, and the last one is halved to
find the place.  The irregular group there is resolved token by token, which gives
the shift of the next stretch.

Tokens that share bytes are linked.  How many documents of the corpus link two
ids tells the usual counterpart of an id from a chance one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxscore.llm.byte_bpe import ByteVocabulary, byte_vocabulary
from boxscore.llm.common import read_table, saved, small_batches
from boxscore.llm.pieces import PieceEncoder, batches
from boxscore.sources.tables import broadcast_if_within

FIRST, SECOND = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
WORDS = r" *[^ ]+| +"            # no token of the second tokenizer has a space behind another character
SPACE = "▁"                 # a space in the second tokenizer's pieces
TOGETHER = 1 << 18               # characters aligned together; more would only take memory
MAX_BROADCAST_PAIRS = 4_000_000  # linked id pairs, about 200 MB; more are joined by a shuffle
ALIGNMENT = ("n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, "
             "times array<int>")


def align(a: np.ndarray | list[int], b: np.ndarray | list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Group the tokens that end at offsets ``a`` and ``b``; both end at the same place.

    Returns the last token of each group on both sides.
    """
    # Behind a shared end, equal lengths mean equal ends.  As characters, lengths are compared many at a time.
    x, y = (np.diff(ends, prepend=0).astype("<u4").tobytes().decode("utf-32-le", "surrogatepass") for ends in (a, b))
    i, j, n = 0, 0, len(x)
    a_inner, b_inner = [], []  # tokens that end where none of the other side does
    while True:
        width = 1
        while x[i:i + width] == y[j:j + width] and i < n:
            i, j, width = i + width, j + width, 2 * width
        while width > 1:
            width //= 2
            if x[i:i + width] == y[j:j + width]:
                i, j = i + width, j + width
        if i >= n:
            break
        ahead = ord(x[i]) - ord(y[j])
        while ahead:
            if ahead < 0:
                a_inner.append(i)
                i += 1
                ahead += ord(x[i])
            else:
                b_inner.append(j)
                j += 1
                ahead -= ord(y[j])
        i, j = i + 1, j + 1
    return np.delete(np.arange(n), a_inner), np.delete(np.arange(len(y)), b_inner)


def group_numbers(last: np.ndarray | list[int], n: int) -> np.ndarray:
    """The group of each of ``n`` tokens, given the last one of every group."""
    ends = np.zeros(n, np.int64)
    ends[last] = 1
    return np.cumsum(ends) - ends


def links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens that share bytes: one for each stretch between neighbouring ends."""
    size = max(a[-1:], default=0) + 1
    ends_a, ends_b = np.zeros(size, bool), np.zeros(size, bool)
    ends_a[a] = ends_b[b] = True
    ends = np.flatnonzero(ends_a | ends_b)
    return tuple(np.cumsum(here) - here for here in (ends_a[ends], ends_b[ends]))


def lists(stops: np.ndarray, values: pa.Array) -> pa.ListArray:
    """``values`` as consecutive lists, each of which ends before one of ``stops``."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, stops), pa.int32()), values)


class Aligner:
    """Both tokenizers, with the bytes of their tokens."""

    def __init__(self, first: ByteVocabulary, second: bytes) -> None:
        import sentencepiece
        b = sentencepiece.SentencePieceProcessor(model_proto=second)
        # The second tokenizer puts a space before what it is given, but not before nothing.
        space = [b.piece_to_id(SPACE)]
        self.a = first.encoder()
        self.b = PieceEncoder(lambda words: [ids or space for ids in b.encode(
            [word[1:] for word in words], num_threads=1)], WORDS, undivided=True)
        b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                   else b.id_to_piece(i).replace(SPACE, " ").encode() for i in range(b.get_piece_size())]
        self.b_bytes = pa.array(b_bytes, pa.binary())
        self.a_lengths, self.b_lengths = (np.array(list(map(len, t))) for t in (first.tokens, b_bytes))
        # Each id with what may follow it: a token of its group, the other side, the next group or nothing.
        self.names = pa.array([f"{i}{after}" for i in range(max(len(first.tokens), len(b_bytes)))
                               for after in (",", "|", ";", "")])

    def __call__(self, texts: list[str]) -> Iterator[pa.StructArray]:
        """ALIGNMENT for each text, in several arrays; nothing but zeros for a text whose tokens change its bytes."""
        full = [" " + text if text else "" for text in texts]
        a_ids, b_ids, start = self.a(full), self.b(full), 0
        for some in batches(full, TOGETHER):
            end = start + len(some)
            yield self._aligned(some, a_ids[start:end], b_ids[start:end])
            start = end

    def _aligned(self, texts: list[str], a_ids: list[np.ndarray], b_ids: list[np.ndarray]) -> pa.StructArray:
        """The texts are aligned as one: both sides end where a text does, so no group crosses that place."""
        # The first tokenizer knows every byte, so it changes none.
        spelled = pc.binary_join(lists(np.cumsum(list(map(len, b_ids))),
                                       self.b_bytes.take(pa.array(np.concatenate(b_ids)))), b"")
        changed = pc.not_equal(spelled, pa.array(texts, pa.string()).cast(pa.binary()))
        for i in np.flatnonzero(changed.to_numpy(zero_copy_only=False)):
            a_ids[i] = b_ids[i] = np.zeros(0, np.int32)
        a_stops, b_stops = (np.cumsum(list(map(len, ids))) for ids in (a_ids, b_ids))
        a, b = (np.concatenate(ids).astype(np.int64) for ids in (a_ids, b_ids))
        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        a_last, b_last = align(a_ends, b_ends)
        groups = self._groups(a, b, a_last, b_last, a_stops, b_stops)
        at_a, at_b = links(a_ends, b_ends)
        link_stops = np.searchsorted(at_a, a_stops)
        pairs, times = distinct(a[at_a] * len(self.b_bytes) + b[at_b], link_stops)
        counts = [np.diff(stops, prepend=0) for stops in (a_stops, b_stops, np.searchsorted(a_last, a_stops), link_stops)]
        return pa.StructArray.from_arrays([*map(pa.array, counts), groups, pairs, times],
                                          [c.split()[0] for c in ALIGNMENT.split(", ")])

    def _groups(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray,
                a_stops: np.ndarray, b_stops: np.ndarray) -> pa.Array:
        """The groups of each text, written out."""
        a_names, b_names = 4 * a, 4 * b
        a_names[a_last] += 1
        b_names[b_last] += 2
        b_names[np.unique(b_stops[b_stops > 0]) - 1] += 1
        # A group's first side comes before its second, and behind both sides of the groups before.
        names = np.empty(len(a) + len(b), np.int64)
        names[np.arange(len(a)) + np.append(0, b_last + 1)[group_numbers(a_last, len(a))]] = a_names
        names[np.arange(len(b)) + a_last[group_numbers(b_last, len(b))] + 1] = b_names
        return pc.binary_join(lists(a_stops + b_stops, self.names.take(pa.array(names))), "")


def distinct(values: np.ndarray, stops: np.ndarray) -> tuple[pa.ListArray, pa.ListArray]:
    """The distinct values of each list that ends before one of ``stops``, and how often each occurs; sorts ``values``."""
    for some in np.split(values, stops):
        some.sort()
    new = np.diff(values, prepend=-1) != 0
    new[stops[stops < len(values)]] = True
    first = np.flatnonzero(new)
    ends = np.searchsorted(first, stops)
    return lists(ends, pa.array(values[first])), lists(ends, pa.array(np.diff(first, append=len(values)), pa.int32()))


def with_alignment(docs: DataFrame, first: str, second: str, text: str = "text") -> DataFrame:
    """``docs`` with ``alignment``, a struct of ALIGNMENT.

    ``first`` and ``second`` are the paths of a byte-level rank file and of
    a sentencepiece model on the driver.  ``groups`` lists the
    ids as ``a1,a2|b1;a3|b2``.  ``pairs`` holds the distinct linked ids as
    a * (size of the second vocabulary) + b, and ``times`` how often each is
    linked.  Every row is kept.  A null or empty text, and one whose bytes a
    tokenizer doesn't keep, has zeros and empty values.
    """
    with open(second, "rb") as model:
        files = docs.sparkSession.sparkContext.broadcast((byte_vocabulary(first), model.read()))
    small_batches(docs.sparkSession)

    @F.arrow_udf(ALIGNMENT)
    def aligned(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = Aligner(*files.value)
        for texts in columns:
            yield pa.concat_arrays([
                rows for some in batches(text or "" for text in texts.to_pylist()) for rows in aligner(some)])

    return docs.withColumn("alignment", aligned(text))


def pair_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """Each linked pair, the number of rows that link it, and whether its first id has no pair of more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_docs"))
    highest = F.max("n_docs").over(Window.partitionBy(F.floor(F.col("pair") / b_size)))
    return counts.withColumn("is_best", F.col("n_docs") == highest)


def link_strength(aligned: DataFrame, b_size: int) -> DataFrame:
    """row, n_best and count_sum; ``aligned`` has row, pairs and times.

    n_best counts the links to an id's most frequent counterparts in the
    corpus, ties included; count_sum adds up the number of documents that
    share each link.
    """
    counts = saved(pair_counts(aligned, b_size), "pair-counts")
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    return (links.join(broadcast_if_within(counts, counts.count(), MAX_BROADCAST_PAIRS), "pair")
            .groupBy("row").agg(F.sum(F.when(F.col("is_best"), F.col("times"))).alias("n_best"),
                                F.sum(F.col("times") * F.col("n_docs")).alias("count_sum")))


def alignment_report(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Groups, links and their strength for every document.

    ``folder`` holds both tokenizers and defaults to the one that the
    environment variable TOKENIZER_DIR names.
    """
    import sentencepiece
    first, second = (os.path.join(folder or os.environ["TOKENIZER_DIR"], name) for name in (FIRST, SECOND))
    b_size = sentencepiece.SentencePieceProcessor(model_file=second).get_piece_size()
    docs = with_alignment(read_table(spark, root, "documents").select("doc_id", "text"), first, second)
    found = F.col("alignment")
    aligned = saved(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", *[found[c].alias(c) for c in (
            "n_a", "n_b", "n_groups", "n_links", "pairs", "times")],
        F.when(found["n_a"] > 0, F.sha2(found["groups"], 256)).otherwise("").alias("groups_sha256")), "aligned")
    return aligned.join(link_strength(aligned, b_size), "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")], "groups_sha256")
