"""What several of the document operators share."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from boxscore.session import work_path

_GAP = re.compile(rb"[\x20\x09-\x0D]")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own below the shared folder, for one run of one job."""
    return work_path(spark, "llm", f"{name}-{uuid.uuid4().hex}")


def saved(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to the shared folder and return the written table.

    This cuts the lineage: a task whose executor is lost reads the files
    again instead of running the earlier steps again.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession, rows: int = 512) -> None:
    """Hand texts to Python in small batches, so that long texts fit in a worker's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def word_blocks(raw: bytes, overlap: int = 0, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text in blocks of about ``size`` bytes.

    Words are separated by the ASCII white space characters.  Each block
    but the first starts with the last ``overlap`` words before it, so
    that every run of ``overlap + 1`` words lies in exactly one block.
    """
    if len(raw) <= size:
        yield raw.split()
        return
    words: list[bytes] = []
    start, new = 0, 0
    while start < len(raw):
        gap = _GAP.search(raw, min(start + size, len(raw)))
        end = gap.start() if gap else len(raw)
        found = raw[start:end].split()
        words, new = words + found, new + len(found)
        if new and len(words) > overlap:
            yield words
            words, new = words[len(words) - overlap:], 0
        start = end + 1
    if new:
        yield words
