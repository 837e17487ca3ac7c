"""A hash tree over a dataset, with a witness that proves each row's place in it.

Rows are leaves.  While a tree has several nodes, each run of ``FANOUT``
neighbours becomes one node, the hash of theirs.  A row's witness holds its
siblings on the way up, so anyone who has the root can check a single row.

Leaves are appended in order to a subtree that is open at its right end.  Each
gets the siblings to its left at once, and every subtree completed later adds
itself to the witnesses of its left siblings.  Blocks of leaves are built by
separate tasks this way.  Their roots are then appended to the tree above in
the same way, and so on until each tree has one root.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxscore.llm.common import saved

FANOUT = 3
BLOCK_LEVELS = 6       # a task's block is a subtree of FANOUT ** BLOCK_LEVELS leaves
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODE = "tree string, pos long, size long, digest string"
STEPS = "left array<string>, right array<string>, block long, block_root string"


def row_digest(*fields: str | Column) -> Column:
    """SHA-256 of a row: each field as '-' if null, else its UTF-8 length, ':' and its text."""
    def part(field: str | Column) -> Column:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(part, fields)), 256)


class OpenTree:
    """A tree of ``levels`` levels that grows at its right end.

    The digests to the left and right of a leaf's ancestors, one pair for
    each level, are in the list that came with the leaf.  They are complete
    once the root is known.
    """

    def __init__(self, levels: int) -> None:
        self.levels, self.root = levels, None
        self.runs: list[list[tuple]] = [[] for _ in range(levels)]

    def append(self, digest: str, witness: list, level: int = 0) -> None:
        self._add(digest, [witness], level)

    def _add(self, digest: str, witnesses: list[list], level: int) -> None:
        if level == self.levels:
            self.root = digest
            return
        run = self.runs[level]
        for _, _, beside in run:
            beside[1] += digest
        # All leaves below the new node share what lies beside it.
        beside = ["".join(before for before, _, _ in run), ""]
        for witness in witnesses:
            witness.append(beside)
        run.append((digest, witnesses, beside))
        if len(run) == FANOUT:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        joined = sha256("".join(digest for digest, _, _ in run).encode()).hexdigest()
        self._add(joined, [witness for _, witnesses, _ in run for witness in witnesses], level + 1)

    def finish(self) -> str:
        """Close the runs that are still open, however short, and return the root."""
        for level in range(self.levels):
            if self.runs[level]:
                self._close(level)
        return self.root


def levels_for(size: int, most: int) -> int:
    """Levels above ``size`` leaves until one node remains, but no more than ``most``."""
    levels, covered = 0, 1
    while covered < size and levels < most:
        levels, covered = levels + 1, covered * FANOUT
    return levels


def _build_blocks(batches: Iterator[pa.RecordBatch], block_levels: int) -> Iterator[pa.RecordBatch]:
    """Nodes, ordered by tree and position, with what lies beside them in their block, and its root."""
    def finished(key, tree, rows) -> pa.RecordBatch:
        root = tree.finish()
        trees, positions, sizes, digests, witnesses = zip(*rows)
        arrays = [pa.array(trees, pa.string()), pa.array(positions, pa.int64()), pa.array(sizes, pa.int64()),
                  pa.array(digests, pa.string()),
                  *[pa.array([[beside[k] for beside in w] for w in witnesses], pa.list_(pa.string())) for k in (0, 1)],
                  pa.array([key[1]] * len(rows), pa.int64()), pa.array([root] * len(rows), pa.string())]
        return pa.RecordBatch.from_arrays(arrays, ["tree", "pos", "size", "digest", "left", "right", "block", "block_root"])

    block, key, rows = FANOUT ** block_levels, None, []
    for batch in batches:
        for name, pos, size, digest in zip(*(column.to_pylist() for column in batch.columns)):
            if key != (name, pos // block):
                if rows:
                    yield finished(key, tree, rows)
                key, tree, rows = (name, pos // block), OpenTree(levels_for(size, block_levels)), []
            witness: list = []
            tree.append(digest, witness)
            rows.append((name, pos, size, digest, witness))
    if rows:
        yield finished(key, tree, rows)


def build_trees(nodes: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """tree, pos, left, right and root of every node; ``nodes`` has the columns of NODE.

    ``pos`` counts from 0 in each tree and ``size`` is the tree's number of
    nodes.  No task holds more than a block of a tree.
    """
    block = FANOUT ** block_levels
    built = saved(
        nodes.select("tree", "pos", "size", "digest")
        .repartition("tree", F.floor(F.col("pos") / block))
        .sortWithinPartitions("tree", "pos")
        .mapInArrow(partial(_build_blocks, block_levels=block_levels), f"{NODE}, {STEPS}"), "tree-blocks")
    largest = built.agg(F.max("size")).first()[0]
    if largest is None or largest <= block:
        return built.select("tree", "pos", "left", "right", F.col("block_root").alias("root"))
    blocks = built.filter(F.col("pos") % block == 0).select(
        "tree", F.col("block").alias("pos"), F.ceil(F.col("size") / block).cast("long").alias("size"),
        F.col("block_root").alias("digest"))
    above = build_trees(blocks, block_levels).toDF("tree", "block", "_left", "_right", "root")
    return built.join(above, ["tree", "block"]).select(
        "tree", "pos", F.concat("left", "_left").alias("left"), F.concat("right", "_right").alias("right"), "root")


def with_positions(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """``rows`` with pos, gapless from 0 in each ``tree``, and size, the tree's number of rows.

    Rows are sorted once across all tasks, and only counts are compared
    between them, so a tree may be much larger than a task.
    """
    placed = saved(rows.repartitionByRange(tree, *order, "_tie").sortWithinPartitions(tree, *order, "_tie")
                   .withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}),
                   "sorted-leaves")
    parts = placed.groupBy(tree, "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy(tree)
    parts = parts.select(tree, "_part", "_first", F.sum("_n").over(whole).alias("size"),
                         (F.sum("_n").over(whole.orderBy("_part")) - F.col("_n")).alias("_before"))
    return (placed.join(parts, [tree, "_part"])
            .withColumn("pos", F.col("_row") - F.col("_first") + F.col("_before"))
            .drop("_part", "_row", "_first", "_before", "_tie"))


def build_manifest(rows: DataFrame, digest: Column, group: str = "source", order: str = "doc_id",
                   keep: dict[str, Column] | None = None, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """One row for each of ``rows``: ``group``, ``order``, leaf, left, right, subroot and root.

    Each group's leaves, ordered by ``order``, form a tree, and the groups'
    roots, ordered by group with null first, form the tree above.  left and
    right hold the digests beside the leaf's ancestors from its own level up
    to the root.  Null values of ``order`` come first; rows that repeat a
    value are ordered by their leaf.  ``keep`` are further columns computed
    from ``rows``.  An empty table has an empty manifest.
    """
    kept = keep or {}
    leaves = saved(rows.select(
        F.col(group).alias("_group"), F.col(order).alias("_order"), digest.alias("leaf"),
        *[value.alias(f"_kept_{name}") for name, value in kept.items()],
        # Null sorts before any text, and is a group like others.
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.monotonically_increasing_id().alias("_tie")), "leaves")
    leaves = saved(with_positions(leaves, "tree", "_order", "leaf"), "leaves")
    trees = saved(build_trees(leaves.withColumnRenamed("leaf", "digest"), block_levels), "trees")
    subroots = trees.filter("pos = 0").select(
        F.lit("").alias("_all"), F.col("tree").alias("_tree"), F.col("root").alias("digest"), F.lit(0).alias("_tie"))
    subroots = saved(with_positions(subroots, "_all", "_tree").withColumnRenamed("_all", "tree"), "subroots")
    above = build_trees(subroots, block_levels).join(subroots.select("pos", "_tree"), "pos").select(
        F.col("_tree").alias("tree"), F.col("left").alias("_left"), F.col("right").alias("_right"),
        F.col("root").alias("_root"))
    return leaves.join(trees, ["tree", "pos"]).join(above, "tree").select(
        F.col("_group").alias(group), F.col("_order").alias(order), "leaf",
        F.concat("left", "_left").alias("left"), F.concat("right", "_right").alias("right"),
        F.col("root").alias("subroot"), F.col("_root").alias("root"),
        *[F.col(f"_kept_{name}").alias(name) for name in kept])


def fold(leaf: str) -> Column:
    """The root that a leaf leads to with the witness in left and right."""
    return F.aggregate(F.arrays_zip("left", "right"), F.col(leaf), lambda below, beside: F.sha2(
        F.concat(beside["left"], below, beside["right"]), 256))


def check_copies(docs: DataFrame, received: str = "received_text", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Check copies of documents, with the text in ``received``, against the manifest of ``docs``.

    Returns doc_id, leaf, subroot, root, proof_sha256 (a digest of the
    witness), folded_root (what the copy and the witness lead to) and
    verified, for every row of ``docs``.
    """
    copy = row_digest(*[received if field == "text" else field for field in FIELDS])
    manifest = build_manifest(docs, row_digest(*FIELDS), keep={"copy": copy}, block_levels=block_levels)
    beside = F.array_join(F.zip_with("left", "right", lambda before, after: F.concat(before, after)), "")
    return manifest.select("doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"),
                           fold("copy").alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
