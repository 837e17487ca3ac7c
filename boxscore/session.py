"""Session settings the jobs are tuned for, and the shared work folder.

Jobs that write (staged answers, goal tables, feeds, streaming state)
place their output below the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor sees it and a lost executor
never takes written data with it.
"""

from __future__ import annotations

import posixpath
import re
import tempfile

from pyspark.sql import SparkSession

# Settings the plans assume: AQE re-plans joins and coalesces partitions
# at runtime and splits skewed join partitions; a join may reuse the
# survey_id partitioning of its inputs instead of reshuffling them on
# every join key.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.session.timeZone": "UTC",
}


# Target size of one shuffle partition: large enough to keep task overhead
# low, small enough to sort and aggregate in an executor's memory share.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Shuffle partitions for a job reading ``input_bytes`` of answers.

    The answers are shuffled once at full width (by survey), so the
    partition count follows their size; AQE then coalesces partitions
    that turn out small.  100 TB of answers gives about 370,000.
    """
    return max(8, -(-int(input_bytes) // int(target_bytes)))


def size_shuffles(spark: SparkSession, input_bytes: int) -> int:
    """Set ``spark.sql.shuffle.partitions`` (and AQE's advisory size) for ``input_bytes``."""
    n = shuffle_partitions_for(input_bytes)
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(TARGET_PARTITION_BYTES))
    return n


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured and re.match(r"local(\[|$)", spark.sparkContext.master):
        # One machine runs everything, so a folder of its own is shared by all tasks.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return configured


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``work_path(spark, "goals")``."""
    return posixpath.join(shared_dir(spark), "boxscore", *parts)
