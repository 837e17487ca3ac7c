"""Near duplicates by SimHash fingerprints that differ in a few bits.

Fingerprints that differ in at most ``radius`` bits share at least two of
``radius + 2`` bit groups unchanged, so only fingerprints that agree on two
groups are compared.  The comparison is bit-sliced: bit j of all candidates
lies in one plane of machine words, and the number of differing bits of 64
candidates at a time is kept in carry-save counters.  A block is abandoned as
soon as all its distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxscore.llm.common import read_table, saved, small_batches, word_blocks
from boxscore.operators.components import connected_components

BITS = 64
SHINGLE_WORDS = 4
RADIUS = 4
BLOCK = 256            # fingerprints compared at a time
TILE = 2048            # rows of a larger bucket are compared tile by tile
GROUP_ROWS = 50_000    # rows given to one call in Python


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash over the hashes of all word shingles, as a signed 64-bit number.

    A-Z are lower-cased.  A text with fewer words than a shingle is one
    shingle; without any word the fingerprint is zero.
    """
    import xxhash

    ones, total = np.zeros(BITS, np.int64), 0
    for words in word_blocks((text or "").encode().lower(), shingle_words - 1):
        if not words:
            continue
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        k = min(shingle_words, len(words))
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(
            starts[:len(words) - k + 1].tolist(), ends[k - 1:].tolist())], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` (long) and ``fp`` (long) of every row."""
    small_batches(docs.sparkSession)

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), simhash("text").alias("fp"))


def close_pairs(a: np.ndarray, b: np.ndarray, radius: int,
                skip: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Indexes (i, j) where a[i] and b[j], unsigned, differ in at most ``radius`` bits.

    ``skip``, a boolean matrix, marks pairs that are not wanted.
    """
    lanes = -(-len(b) // 64) * 64
    def packed(rows: np.ndarray) -> np.ndarray:
        full = np.ones((rows.shape[0], lanes), np.uint8)
        full[:, :rows.shape[1]] = rows
        return np.packbits(full, axis=1, bitorder="little").view("<u8")
    planes = packed(np.unpackbits(b.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                                  bitorder="little").T)
    over = packed(np.zeros((len(a), len(b)), np.uint8) if skip is None else skip)
    # The counters start so high that the carry out of the last one means "beyond the radius".
    n_counters = (radius + 1).bit_length()
    first = 2 ** n_counters - (radius + 1)
    counters = [np.full_like(over, -(first >> k & 1) & (2 ** 64 - 1)) for k in range(n_counters)]
    for j in range(BITS):
        sign = np.uint64(0) - (a >> np.uint64(j) & np.uint64(1))
        carry = planes[j][None, :] ^ sign[:, None]
        for k in range(n_counters):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        over |= carry
        if j % 8 == 7 and (over == 2 ** 64 - 1).all():
            return np.empty(0, np.int64), np.empty(0, np.int64)
    bits = np.unpackbits(over.view(np.uint8), axis=1, bitorder="little")[:, :len(b)]
    return np.nonzero(bits == 0)


def _spanning(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest index that each of n nodes reaches over the links (i, j)."""
    label = np.arange(n)
    while True:
        before = label.copy()
        np.minimum.at(label, i, before[j])
        np.minimum.at(label, j, before[i])
        label = label[label]
        if (label == before).all():
            return label


def _links(fp: np.ndarray, node: np.ndarray, radius: int) -> Iterator[pd.DataFrame]:
    """Links that join what is close among the rows, at most one per row and pair of blocks."""
    for x in range(0, len(fp), BLOCK):
        for y in range(x, len(fp), BLOCK):
            a, b = fp[x:x + BLOCK], fp[y:y + BLOCK]
            own = np.tri(len(a), len(b), dtype=bool) if x == y else None
            i, j = close_pairs(a, b, radius, own)
            if len(i):
                at = np.concatenate((np.arange(x, x + len(a)), np.arange(y, y + len(b))))
                label = _spanning(len(at), i, j + len(a))
                linked = node[at] != node[at[label]]
                yield pd.DataFrame({"a": node[at][linked], "b": node[at[label]][linked]})


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) between the nodes of close fingerprints, enough to connect all of them.

    ``prints`` has one row per fingerprint: fp and node, both long.
    """
    spark = prints.sparkSession
    edges = np.linspace(0, BITS, radius + 3).astype(int)
    groups = [(1 << int(hi)) - (1 << int(lo)) for lo, hi in zip(edges, edges[1:])]
    masks = [(x | y) - (1 << 64 if (x | y) >> 63 else 0) for x, y in combinations(groups, 2)]
    keys = prints.select("fp", "node", F.explode(F.array(*[
        F.xxhash64(F.lit(t), F.col("fp").bitwiseAND(F.lit(mask).cast("long")))
        for t, mask in enumerate(masks)])).alias("bucket"))
    sizes = keys.groupBy("bucket").count().filter("count > 1")
    # A large bucket is cut into tiles; every pair of its tiles meets in one group.
    tiles = F.ceil(F.col("count") / TILE).cast("int")
    mine, other = F.pmod(F.xxhash64("fp", F.lit(1)), tiles).cast("int"), F.col("other")
    meeting = (keys.join(sizes, "bucket")
               .withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
               .withColumn("bucket", F.when(F.col("count") <= TILE, F.col("bucket")).otherwise(
                   F.xxhash64("bucket", F.least(mine, other), F.greatest(mine, other)))))
    n_groups = max(1, prints.count() * len(masks) // GROUP_ROWS)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("bucket", kind="stable")
        fp, node = rows["fp"].to_numpy().view("u8"), rows["node"].to_numpy()
        cuts = np.flatnonzero(np.diff(rows["bucket"].to_numpy())) + 1
        bounds = [*cuts.tolist(), len(rows)]
        found, start = [], 0
        # Small buckets share a block: close rows of different buckets are links as well.
        for end, following in zip(bounds, [*bounds[1:], None]):
            if following is None or following - start > BLOCK:
                found += _links(fp[start:end], node[start:end], radius)
                start = end
        return pd.concat(found) if found else pd.DataFrame({"a": [], "b": []}, dtype="int64")

    return (meeting.select("fp", "node", "bucket",
                           F.pmod(F.xxhash64("bucket", F.lit(2)), F.lit(n_groups)).alias("g"))
            .groupBy("g").applyInPandas(compare, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    radius: int = RADIUS) -> DataFrame:
    """Fingerprint and component of every document.

    Returns doc_id, fp (long) and component_id: the smallest doc_id that
    can be reached over links of at most ``radius`` differing bits.  Null
    and empty texts have fingerprint zero and link like any other.  Rows
    that repeat a doc_id are all returned.  A row without a doc_id links
    to nothing and has a null component_id.
    """
    prints = saved(with_fingerprints(docs, shingle_words), "fingerprints")
    nodes = saved(prints.filter("doc_id is not null").groupBy("fp")
                  .agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    groups = connected_components(near_links(nodes, radius))
    members = (nodes.join(groups, "node", "left")
               .select("fp", F.coalesce("component", "node").alias("component_id")))
    return prints.join(members, "fp", "left").select(
        "doc_id", "fp", F.when(F.col("doc_id").isNotNull(), F.col("component_id"))
        .alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         radius: int = RADIUS) -> DataFrame:
    """One document of each component: the one with the smallest doc_id.

    Rows without a doc_id stay.  Of rows that repeat the kept doc_id one stays.
    """
    found = saved(near_duplicates(docs, shingle_words, radius), "components")
    copies = found.filter("component_id < doc_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    repeated = found.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1")
    if repeated.isEmpty():
        return kept
    return (kept.filter("doc_id is not null").dropDuplicates(["doc_id"])
            .unionByName(kept.filter("doc_id is null")))


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint, as 16 hexadecimal digits, and component of every document."""
    return near_duplicates(read_table(spark, root, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
