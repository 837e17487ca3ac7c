"""From raw documents to training shards.

Each stage takes the documents that the stage before it kept.  Between stages
they are written to the shared folder, so a lost executor or a later failure
never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxscore.llm import benchmark_leaks, mixing, quality, sharding, simhash
from boxscore.llm.common import read_table, saved


def clean(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove lines of marks, links and notices, and documents that were mostly such lines."""
    return quality.keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return benchmark_leaks.drop_leaked(docs, read_table(spark, root, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Use each document as often as the target weights of the domains ask for."""
    return mixing.mix(docs, read_table(spark, root, "labels"))


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the documents in shards of equal size; adds shard and slot."""
    return sharding.shard(docs)


STAGES = [
    ("quality rules", clean),
    ("near duplicates", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
