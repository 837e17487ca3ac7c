"""Connected components of a table of links."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxscore.session import work_path


def _written(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared folder, so that a lost executor doesn't repeat earlier rounds."""
    path = work_path(df.sparkSession, "links", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Each row's v beside the smallest neighbour m of its u."""
    # Written first: Spark can divide the rows of a much linked node only between two exchanges.
    smallest = _written(pairs.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")))
    # Merged, as a small file can hold millions of nodes, too many for a broadcast.
    return pairs.join(smallest.hint("merge"), "u")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for every linked node.

    ``links`` has two long columns.  Alternates two steps until nothing
    changes: every node passes its smallest neighbour to its larger
    neighbours, then to its smaller ones.  The links turn into stars around
    the smallest nodes in about log(n) rounds.  Each round is written to the
    shared folder.  Only counts reach the driver.
    """
    a, b = links.columns
    edges = _written(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                     .filter("u <> v").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_to_smallest(both).filter("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u <> v").distinct())
        small = _to_smallest(large)
        edges = _written(small.select(F.col("v").alias("x"), "m")
                         .unionByName(small.select(F.col("u").alias("x"), "m"))
                         .filter("x <> m").select(F.col("x").alias("u"), F.col("m").alias("v")).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
