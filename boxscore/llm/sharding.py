"""Equal-sized shards by histogram sort.

Documents are ordered by a key made of the text's hash and the document's
hash.  The shard boundaries are found first: all partitions count the bytes
and rows below candidate boundaries, and only intervals that still hold a
boundary are divided further, until each boundary is within the tolerance.
Then the documents move once, straight to their place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxscore.llm.common import read_table, saved, small_batches

SHARDS = 40
ROW_BYTES = 16                 # stored beside each text
TOLERANCE = 0.005              # of a shard's bytes, by which a boundary may miss
GROUP_TOLERANCE = 0.02         # the same, to keep equal texts in one shard
PART_BYTES = 64 << 20          # a shard larger than this is sorted in several tasks
MAX_PARTS = 16_000
KEY_BITS, TEXT_BITS = 63, 32   # the text's hash lies above the lowest TEXT_BITS bits
STEPS = (51, 41, 32, 21, 10, 0)


def shard_key(text: Column, doc_id: Column) -> Column:
    """A non-negative long that puts equal texts next to each other."""
    high = F.shiftleft(F.xxhash64(text).bitwiseAND(F.lit((1 << 31) - 1)), TEXT_BITS)
    return high.bitwiseOR(F.xxhash64(doc_id, text).bitwiseAND(F.lit((1 << TEXT_BITS) - 1)))


def find_splitters(keys: DataFrame, parts: int, tolerance: float, group_tolerance: float,
                   steps: tuple[int, ...] = STEPS) -> pd.DataFrame:
    """The first ``key`` of parts 1 to ``parts - 1``, with the rows and bytes below it.

    ``keys`` has key and size.  Boundaries lie within ``tolerance`` bytes of
    equal division, or as near as single rows allow.  ``steps`` are the low
    bits left out of the histogram in each pass, down to 0.  The driver
    receives a histogram of the open intervals only.
    """
    found: dict[int, tuple[int, int, int]] = {}
    # Interval (as the key's leading bits) -> rows and bytes below it, and its open boundaries.
    intervals = {0: (0, 0, list(range(1, parts)))}
    shift, total = KEY_BITS, None
    for finer in steps:
        if not any(wanted for *_, wanted in intervals.values()):
            break
        counts = (keys.filter(F.shiftright("key", shift).isin(list(intervals)))
                  .groupBy(F.shiftright("key", finer).alias("bin"))
                  .agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))
                  .toPandas().sort_values("bin"))
        total = int(counts["bytes"].sum()) if total is None else total
        parent = counts["bin"].to_numpy() >> (shift - finer)
        following = {}
        for interval, (rows, size, wanted) in intervals.items():
            inside = counts[parent == interval]
            bins = inside["bin"].to_numpy()
            n_rows = rows + np.concatenate(([0], inside["rows"].cumsum()))
            n_bytes = size + np.concatenate(([0], inside["bytes"].cumsum()))
            for i in wanted:
                target = total * i / parts
                k = min(max(int(np.searchsorted(n_bytes, target, "right")) - 1, 0), len(bins) - 1)
                upper = int(n_bytes[k + 1] - target < target - n_bytes[k])
                miss = abs(n_bytes[k + upper] - target)
                allowed = group_tolerance if finer == TEXT_BITS else tolerance
                if miss <= allowed or finer == 0 or n_rows[k + 1] - n_rows[k] == 1:
                    found[i] = (int(bins[k]) + upper << finer, int(n_rows[k + upper]),
                                int(n_bytes[k + upper]))
                else:
                    following.setdefault(int(bins[k]), (int(n_rows[k]), int(n_bytes[k]), []))[2].append(i)
        intervals, shift = following, finer
    return pd.DataFrame([found[i] for i in sorted(found)], columns=["key", "rows", "bytes"])


def shard(docs: DataFrame, shards: int = SHARDS, text: str = "text",
          doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` (0 to shards - 1) and ``slot``, gapless from 0 in each shard.

    A row's size is its text's UTF-8 bytes (null: none) plus ROW_BYTES, and
    the shards' sizes are as equal as the largest rows allow.  Equal texts
    are neighbours; a group of them is divided only if it is large for a
    shard.  Every row is kept, with null or repeated ids as well.  Input
    columns named shard or slot are replaced.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES
    key = shard_key(F.col(text), F.col(doc_id))
    keys = saved(docs.select(key.alias("key"), size.alias("size")), "shard-keys")
    total = keys.agg(F.sum("size")).first()[0]
    if total is None:
        return docs.withColumn("shard", F.lit(0)).withColumn("slot", F.lit(0).cast("long"))
    per_shard = total / shards
    split = max(1, min(MAX_PARTS // shards, max(4, -int(-per_shard // PART_BYTES))))
    cuts = find_splitters(keys, shards * split, TOLERANCE * per_shard, GROUP_TOLERANCE * per_shard)
    first_keys = cuts["key"].to_numpy()
    rows_below = np.concatenate(([0], cuts["rows"].to_numpy()))
    offsets = rows_below - np.repeat(rows_below[::split], split)
    small_batches(spark)

    @F.pandas_udf("int")
    def part_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(first_keys, keys, "right"))

    @F.pandas_udf("long")
    def offset_of(parts: pd.Series) -> pd.Series:
        return pd.Series(offsets[parts])

    # Own columns are packed, so that none of them can clash with those computed here.
    order = Window.partitionBy("part").orderBy("key", F.col("input")[doc_id])
    return (docs.select(F.struct("*").alias("input"), key.alias("key")).withColumn("part", part_of("key"))
            .withColumn("row", F.row_number().over(order) - 1)
            .select(*[F.col("input")[c].alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")],
                    F.floor(F.col("part") / split).cast("int").alias("shard"),
                    (offset_of("part") + F.col("row")).alias("slot")))


def shard_report(spark: SparkSession, root: str) -> DataFrame:
    """Shard, slot, size and checksum of every document."""
    placed = shard(read_table(spark, root, "documents"))
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id", (F.octet_length(text).cast("long") + ROW_BYTES).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
