"""Score documents by how much more they resemble a target than the whole corpus.

Two bigram models, one of the target's documents and one of all others, share
all words and the same smoothing.  A document's score is the mean, over its
words, of the loss under the target's model minus the loss under the background
model: the lower, the more the document resembles the target.

Pairs of two frequent words are looked up in a table that every executor has.
All other pairs are dealt out by their rare word, so that its counts come
together in one place, and what they add to a document's loss is summed.  A
rare word with more entries than one place should hold is counted beforehand;
its entries are then dealt out by pair, and those of its commonest pairs anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxscore.llm.common import read_table, saved, small_batches, word_blocks
from boxscore.sources.tables import broadcast_if_within

VOCABULARY = 2048      # the words counted as frequent, and one place for all others
RARE = 1 << 47         # codes from here on are hashes of rare words, of 47 bits
FIRST, END, NEXT = -1, -2, -10  # beside a rare word: no word before it, none after it, a frequent word after it
PART_ENTRIES = 1 << 19  # entries of rare words handled together
UNIT = 2.0 ** -24       # sums are kept as whole numbers of it, so that their order doesn't matter
MOST_SHARED = 1_000_000  # words, and pairs, that may be counted beforehand and shared with every executor
BLOCK = 1 << 20        # words of a text counted at a time
PRIOR = 20.0           # weight of a word's own frequency against that after a given word
GAP = r"[\x20\x09-\x0D]+"


def word_counts(docs: DataFrame) -> DataFrame:
    words = docs.select(F.explode(F.split("text", GAP)).alias("word")).filter("word <> ''")
    return words.groupBy("word").count()


def shared_vocabulary(docs: DataFrame, size: int = VOCABULARY) -> tuple[dict[bytes, int], int]:
    """The ``size - 1`` most frequent words of all documents, numbered from 1, and the count of the last."""
    top = word_counts(docs).orderBy(F.desc("count"), "word").limit(size - 1).toPandas()
    return {word.encode(): i for i, word in enumerate(top["word"], 1)}, int(top["count"].min()) if len(top) else 0


def word_ids(text: str | None, vocabulary: dict[bytes, int]) -> bytes:
    """The text's words as their numbers in the vocabulary, two bytes each."""
    return b"".join(np.fromiter(map(vocabulary.get, words, repeat(0)), "<u2", len(words)).tobytes()
                    for words in word_blocks((text or "").encode()))


def bigrams(ids: bytes, size: int) -> Iterator[np.ndarray]:
    """Each word of a text with the one before it, as one number; the text begins after place 0."""
    words = np.frombuffer(ids, "<u2")
    for start in range(0, len(words), BLOCK):
        block = words[start:start + BLOCK].astype(np.int64)
        before = np.concatenate((words[start - 1:start] if start else [0], block[:-1]))
        yield before.astype(np.int64) * size + block


def count_bigrams(docs: DataFrame, vocabulary: dict[bytes, int], size: int = VOCABULARY) -> DataFrame:
    """``is_target``, ``pair`` and ``n`` over all documents; ``docs`` has text and is_target."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    small_batches(docs.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((2, size * size), np.int32)
        for batch in batches:
            for text, is_target in zip(batch["text"], batch["is_target"]):
                for pairs in bigrams(word_ids(text, shared.value), size):
                    np.add.at(totals[int(is_target)], pairs, 1)
        for is_target in (0, 1):
            pairs = np.flatnonzero(totals[is_target])
            for start in range(0, len(pairs), 100_000):
                some = pairs[start:start + 100_000]
                yield pd.DataFrame({"is_target": bool(is_target), "pair": some,
                                    "n": totals[is_target][some].astype(np.int64)})

    return (docs.select("text", "is_target").mapInPandas(count, "is_target boolean, pair long, n long")
            .groupBy("is_target", "pair").agg(F.sum("n").alias("n")))


@dataclass
class Frequent:
    """What the two models, background and target, know of the frequent words."""
    vocabulary: dict[bytes, int]
    words: np.ndarray     # how often each model has any word
    scale: np.ndarray     # matches the models in total counts
    chance: np.ndarray    # of each frequent word in each model
    pairs: np.ndarray     # loss difference of each pair of frequent words
    context: np.ndarray   # the part of it that depends on the word before only


def word_chance(counts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Chance of words (columns) in each model: half its own frequency, half that in all documents."""
    overall = counts.sum(axis=0) / max(words.sum(), 1)
    own = np.array([c / n if n else overall for c, n in zip(counts, words)])
    return (own + overall) / 2


def difference(background: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Target loss minus background loss of chances, or of factors of them."""
    return np.log(background) - np.log(target)


def frequent_words(counts: DataFrame, vocabulary: dict[bytes, int], size: int) -> Frequent:
    """The models' table of frequent words; at most 2 * size ** 2 rows reach the driver."""
    rows = counts.select("is_target", F.col("pair").cast("int").alias("pair"), "n").toArrow()
    tables = np.zeros((2, size * size), np.float32)
    words, single, context = np.zeros(2), np.zeros((2, size)), np.zeros((2, size))
    for batch in rows.to_batches():
        is_target, pair, n = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
        is_target = is_target.astype(int)
        tables[is_target, pair] = n
        np.add.at(words, is_target, n)
        np.add.at(single, (is_target, pair % size), n)
        np.add.at(context, (is_target, pair // size), n)
    del rows
    scale = np.array([words[1] / words[0] if words.all() else 1.0, 1.0])
    chance = word_chance(single, words)
    chance[:, single.sum(axis=0) == 0] = 1.0  # places without a word
    before = -difference(*(scale[:, None] * context + PRIOR))
    for table, factor, own in zip(tables.reshape(2, size, size), scale, chance):
        table *= np.float32(factor)
        table += (PRIOR * own).astype(np.float32)
        np.log(table, out=table)
    tables[0] -= tables[1]
    pairs = tables[0].reshape(size, size) + before.astype(np.float32)[:, None]
    return Frequent(vocabulary, words, scale, chance, pairs, before)


def rare_codes(words: list[bytes]) -> np.ndarray:
    hashed = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    return (hashed >> np.uint64(17)).astype(np.int64) | RARE


def word_codes(text: str | None, vocabulary: dict[bytes, int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of a text: each word's code and that of the word before it."""
    last = FIRST
    for words in word_blocks((text or "").encode()):
        if words:
            codes = np.fromiter(map(vocabulary.get, words, repeat(0)), np.int64, len(words))
            rare = np.flatnonzero(codes == 0)
            if len(rare):
                codes[rare] = rare_codes([words[i] for i in rare])
            yield codes, np.concatenate(([last], codes[:-1]))
            last = codes[-1]


def frequent_part(text: str | None, models: Frequent) -> tuple[int, float]:
    """Number of words, and the loss difference as far as frequent words alone tell it."""
    n, total = 0, 0.0
    for codes, before in word_codes(text, models.vocabulary):
        known, known_before = codes < RARE, (before > 0) & (before < RARE)
        both, first = known & known_before, known & (before == FIRST)
        n += len(codes)
        total += (models.pairs[before[both], codes[both]].sum(dtype=np.float64)
                  + difference(*models.chance[:, codes[first]]).sum()
                  + models.context[before[known_before & ~known]].sum())
    return n, float(total)


def rare_entries(text: str | None, vocabulary: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """The rare words of a text, each with what stands beside it."""
    words, beside, last = [], [], FIRST
    for codes, before in word_codes(text, vocabulary):
        rare, followed = codes >= RARE, (before >= RARE) & (codes < RARE)
        words += codes[rare], before[followed]
        beside += before[rare], NEXT - codes[followed]
        last = codes[-1]
    if last >= RARE:
        words.append(np.array([last]))
        beside.append(np.array([END]))
    return (np.concatenate(words), np.concatenate(beside)) if words else (np.zeros(0, np.int64),) * 2


def pair_keys(words: np.ndarray, beside: np.ndarray) -> np.ndarray:
    """One number for each pair of a word and what stands beside it."""
    mixed = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ beside.astype(np.uint64)
    return (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def places(values: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``values`` are in the sorted array ``among``, and where there."""
    if not len(among):
        return np.zeros(len(values), bool), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    found = among[at] == values
    return found, at[found]


@dataclass
class Heavy:
    """Counts in each model of the rare words, and of their pairs, that have too many entries for one part."""
    words: np.ndarray     # codes, ascending
    single: np.ndarray    # how often each word occurs
    ends: np.ndarray      # how often it ends a text
    pairs: np.ndarray     # keys of pairs, ascending
    together: np.ndarray  # how often each pair occurs


NO_HEAVY = Heavy(np.zeros(0, np.int64), np.zeros((2, 0)), np.zeros((2, 0)), np.zeros(0, np.uint64), np.zeros((2, 0)))


def heavy_words(texts: DataFrame, vocabulary: dict[bytes, int], limit: int) -> Heavy:
    """Count the words outside ``vocabulary`` that occur over ``limit`` times; ``texts`` has text and is_target."""
    found = word_counts(texts).filter(F.col("count") > limit).select("word").toPandas()["word"]
    found = [word for word in map(str.encode, found) if word not in vocabulary]
    if not found:
        return NO_HEAVY
    codes = np.unique(rare_codes(found))
    shared = texts.sparkSession.sparkContext.broadcast((vocabulary, codes))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, codes = shared.value
        for batch in batches:
            for text, is_target in zip(batch["text"], batch["is_target"]):
                words, beside = rare_entries(text, vocabulary)
                heavy, _ = places(words, codes)
                if heavy.any():
                    yield (pd.DataFrame({"word": words[heavy], "beside": beside[heavy]})
                           .value_counts().rename("n").reset_index().assign(is_target=is_target))

    pairs = saved(texts.select("text", "is_target")
                  .mapInPandas(count, "word long, beside long, n long, is_target boolean")
                  .groupBy("word", "beside").agg(*[F.sum(F.when(F.col("is_target") == k, F.col("n")).otherwise(0))
                                                   .alias(f"n{int(k)}") for k in (False, True)]), "heavy-pairs")
    totals = pairs.groupBy("word").agg(*[F.sum(F.when(rows, F.col(n)).otherwise(0)).alias(f"{name}{n}")
                                         for name, rows in (("single", F.col("beside") >= FIRST),
                                                            ("ends", F.col("beside") == END))
                                         for n in ("n0", "n1")]).toPandas().sort_values("word")
    common = pairs.filter(F.col("n0") + F.col("n1") > limit).toPandas()
    keys = pair_keys(common["word"].to_numpy(), common["beside"].to_numpy())
    order = np.argsort(keys)
    together = np.where(common["beside"] == FIRST, 0, common[["n0", "n1"]].to_numpy(float).T)
    return Heavy(totals["word"].to_numpy(), totals[["singlen0", "singlen1"]].to_numpy(float).T,
                 totals[["endsn0", "endsn1"]].to_numpy(float).T, keys[order], together[:, order])


def parts_of(words: np.ndarray, beside: np.ndarray, rows: np.ndarray, parts: int, heavy: Heavy) -> np.ndarray:
    """The part that scores each entry: by word, of heavy words by pair, of heavy pairs by document."""
    part = words % parts
    spread, _ = places(words, heavy.words)
    if spread.any():
        keys = pair_keys(words[spread], beside[spread])
        common, _ = places(keys, heavy.pairs)
        keys[common] = pair_keys(rows[spread][common], beside[spread][common])
        part[spread] = (keys % np.uint64(parts)).astype(np.int64)
    return part


def rare_part(words: np.ndarray, beside: np.ndarray, is_target: np.ndarray, models: Frequent,
              heavy: Heavy = NO_HEAVY) -> np.ndarray:
    """What each entry adds to its document's loss difference.

    All entries of each word are given, but for the words and pairs that ``heavy`` has counts of.
    """
    order = np.lexsort((beside, words))
    words, beside, is_target = words[order], beside[order], is_target[order]
    new_word = np.concatenate(([True], words[1:] != words[:-1]))
    new_pair = new_word | np.concatenate(([True], beside[1:] != beside[:-1]))
    word, pair = np.cumsum(new_word) - 1, np.cumsum(new_pair) - 1
    occurs, ends, follows = beside >= FIRST, beside == END, beside <= NEXT

    def count(groups: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.array([np.bincount(groups, rows & (is_target == k), groups[-1] + 1) for k in (0, 1)])

    single, ended, together = count(word, occurs), count(word, ends), count(pair, beside != FIRST)
    known, at = places(words[new_word], heavy.words)
    single[:, known], ended[:, known] = heavy.single[:, at], heavy.ends[:, at]
    known, at = places(pair_keys(words[new_pair], beside[new_pair]), heavy.pairs)
    together[:, known] = heavy.together[:, at]
    context = -difference(*(models.scale[:, None] * (single - ended) + PRIOR))
    chance = word_chance(single, models.words)[:, word]
    chance[:, follows] = models.chance[:, NEXT - beside[follows]]
    # Nothing is known before a text's first word, so its own frequency counts alone.
    added = np.where(ends, 0.0, difference(*(models.scale[:, None] * together[:, pair] + PRIOR * chance)))
    # A word is the one before another wherever it occurs, but for the end of a text.
    added += context[word] * (occurs.astype(float) - ends)
    out = np.empty(len(order))
    out[order] = added
    return out


def packed(*columns: np.ndarray) -> bytes:
    """Columns of 64-bit numbers, compressed: first all their lowest bytes, then the next ones, as most are alike."""
    planes = np.concatenate([np.ascontiguousarray(x).view(np.uint8).reshape(-1, 8).T for x in columns])
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpacked(raw: bytes, rows: int, columns: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(raw, 8 * rows * columns, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(columns, 8, rows).transpose(0, 2, 1)).view(np.int64)[..., 0]


def sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, with the sum of its values, which are whole numbers."""
    keys, place = np.unique(keys, return_inverse=True)
    return keys, np.bincount(place, values, len(keys)).astype(np.int64)


def rare_scores(marked: DataFrame, models: Frequent, heavy: Heavy = NO_HEAVY) -> DataFrame:
    """``row`` and ``rare``, the part of the loss difference that rare words add; ``marked`` has row, text, is_target."""
    shared = marked.sparkSession.sparkContext.broadcast((models, heavy))
    parts = int(models.words.sum()) // PART_ENTRIES + 1
    # A task scores several parts in turn if there are more.
    tasks = min(parts, int(marked.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        models, heavy = shared.value

        def packs(found: list) -> pd.DataFrame:
            """The entries of one chunk of documents, named by the first of its rows."""
            words, beside, rows = (np.concatenate(x) for x in zip(*found))
            part = parts_of(words, beside, rows, parts, heavy)
            order = np.lexsort((beside, words, part))
            cuts = np.flatnonzero(np.diff(part[order])) + 1
            # Sorted words are told by their steps.
            return pd.DataFrame([(int(p[0]), int(rows[0]), len(p), packed(np.diff(w, prepend=0), b, r))
                                 for p, w, b, r in zip(*[np.split(x[order], cuts) for x in (part, words, beside, rows)])
                                 if len(p)], columns=["part", "chunk", "n", "entries"])

        found, n = [], 0
        for batch in batches:
            for row, text, is_target in zip(batch["row"], batch["text"], batch["is_target"]):
                words, beside = rare_entries(text, models.vocabulary)
                found.append((words, beside, np.full(len(words), 2 * row + is_target, np.int64)))
                n += len(words)
                if n > PART_ENTRIES:
                    yield packs(found)
                    found, n = [], 0
        if n:
            yield packs(found)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The packs of a part follow each other; each part is scored when all of them are there."""
        packs = (pack for batch in batches for pack in zip(*[batch[c] for c in ("part", "chunk", "n", "entries")]))
        for _, part in groupby(packs, itemgetter(0)):
            found = [(chunk, unpacked(entries, n, 3)) for _, chunk, n, entries in part]
            words = np.concatenate([np.cumsum(pack[0]) for _, pack in found])
            beside, rows = (np.concatenate([pack[i] for _, pack in found]) for i in (1, 2))
            added = np.rint(rare_part(words, beside, rows & 1, *shared.value) / UNIT)
            scored = []
            for (chunk, pack), values in zip(found, np.split(added, np.cumsum([pack.shape[1] for _, pack in found])[:-1])):
                row, total = sums(pack[2] >> 1, values)
                scored.append((chunk, len(row), packed(row, total)))
            yield pd.DataFrame(scored, columns=["chunk", "n", "sums"])

    def add(chunk: pd.DataFrame) -> pd.DataFrame:
        """One row for each document of a chunk, from the sums of all parts."""
        row, total = np.concatenate([unpacked(*pack, 2) for pack in zip(chunk["sums"], chunk["n"])], axis=1)
        row, total = sums(row, total)
        return pd.DataFrame({"row": row, "rare": total * UNIT})

    return (marked.select("row", "text", "is_target")
            .mapInPandas(deal, "part int, chunk long, n int, entries binary")
            .repartitionById(tasks, F.col("part") % tasks).sortWithinPartitions("part")
            .mapInPandas(score, "chunk long, n int, sums binary")
            .groupBy("chunk").applyInPandas(add, "row long, rare double"))


def domain_scores(docs: DataFrame, target: DataFrame, size: int = VOCABULARY) -> DataFrame:
    """``docs`` with n_words and loss_difference, scored against the documents whose doc_id is in ``target``.

    Every row and every word is counted and scored.  A null or empty text
    has no words and a null score.  An id repeated in ``target`` counts
    once.  Input columns named n_words or loss_difference are replaced.  ``size`` changes how the work is divided, not the scores.
    """
    vocabulary, least = shared_vocabulary(docs, size)
    ids = saved(target.select("doc_id").filter("doc_id is not null").distinct()
                .withColumn("_is_target", F.lit(True)), "target-ids")
    # Few ids go to every executor, so that the texts stay where they are.
    ids = broadcast_if_within(ids, ids.count())
    # Written once, so that each row keeps its number.
    # Own columns are packed, so that none of them can clash with those computed here.
    rows = docs.select(F.struct("*").alias("input"), "doc_id")
    marked = saved(rows.join(ids, "doc_id", "left").select(
        "input", F.coalesce("_is_target", F.lit(False)).alias("is_target"),
        F.monotonically_increasing_id().alias("row")), "marked", "zstd")
    texts = marked.select("row", F.col("input.text").alias("text"), "is_target")
    models = frequent_words(count_bigrams(texts, vocabulary, size), vocabulary, size)
    # At most MOST_SHARED words, and pairs, can occur more often than this.
    limit = max(PART_ENTRIES, int(models.words.sum()) // MOST_SHARED)
    heavy = heavy_words(texts, vocabulary, limit) if least > limit else NO_HEAVY
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("n_words long, total double")
    def totals(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([frequent_part(text, shared.value) for text in texts], columns=["n_words", "total"])

    scored = marked.withColumn("score", totals("input.text")).join(rare_scores(texts, models, heavy), "row", "left")
    added = ("n_words", "loss_difference")
    return scored.select(
        *[F.col("input")[c].alias(c) for c in docs.columns if c.lower() not in added],
        F.col("score.n_words").alias("n_words"), F.when(
            F.col("score.n_words") > 0, (F.col("score.total") + F.coalesce("rare", F.lit(0.0)))
            / F.col("score.n_words")).alias("loss_difference"))


def domain_score_report(spark: SparkSession, root: str) -> DataFrame:
    """Score of every document, with the documents labelled good and not toxic as the target."""
    good = read_table(spark, root, "labels").filter("quality = 1 and coalesce(toxic, 0) = 0")
    return domain_scores(read_table(spark, root, "documents").select("doc_id", "text"), good).select(
        "doc_id", "n_words", "loss_difference")
