"""Write web pages as WARC archives and read them back.

The records are sorted by page and divided at fixed boundaries, so a run over
the same pages makes the same files.  Each task writes its records, each
compressed on its own, and starts a new file when the current one is large
enough.  A file is written under a temporary name, renamed when complete, and
counts only once the manifest lists it; a task that runs twice does no harm.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxscore.llm.common import new_folder, read_table, saved, small_batches
from boxscore.llm.sharding import find_splitters

FILE_BYTES = 1 << 30          # compressed size at which a new file begins
MIN_PARTS = 64                # sorted divisions of a small input; each task writes whole divisions
PART_BYTES = 4 << 30
MIN_REVISIT_BYTES = 0         # smaller payloads are always written out
CAPTURED = "2020-01-01T00:00:00Z"
PAGE_URN = "urn:x-page:"

MANIFEST = "file string, records long, bytes long, sha1 string"
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
          "payload_digest string, payload binary")


def open_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or URI, and the folder's path in it."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str,
                refers_to: int | None, captured: str) -> bytes:
    """One WARC record with headers made anew: a response, or a revisit without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{PAGE_URN}{'' if page_id is None else page_id}>", f"WARC-Date: {captured}",
        f"WARC-Payload-Digest: sha1:{digest}", f"Content-Length: {len(block)}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}"]
    if url is not None:
        headers.append(f"WARC-Target-URI: {quote(url, safe='%/:?#[]@!$&()*+,;=-._~')}")
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <{PAGE_URN}{refers_to}>",
                    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class ArchiveFile:
    """One archive on its way to its final name."""

    def __init__(self, folder: str, name: str) -> None:
        self.fs, root = open_filesystem(folder)
        self.final = posixpath.join(root, name)
        self.temporary = posixpath.join(root, f".{name}.{uuid.uuid4().hex}")
        self.out = self.fs.open_output_stream(self.temporary, compression=None)
        self.name, self.records, self.bytes, self.sha1 = name, 0, 0, hashlib.sha1()

    def add(self, record: bytes) -> None:
        member = zlib.compress(record, wbits=31)  # a gzip member without a time stamp
        self.out.write(member)
        self.sha1.update(member)
        self.records, self.bytes = self.records + 1, self.bytes + len(member)

    def commit(self) -> tuple[str, int, int, str]:
        self.out.close()
        self.fs.move(self.temporary, self.final)
        return self.name, self.records, self.bytes, self.sha1.hexdigest()


def _first_pages(pages: DataFrame, min_bytes: int) -> DataFrame:
    """The smallest page_id of each payload that several pages have."""
    return saved(pages.filter(F.col("size") >= min_bytes).groupBy("digest", "size")
                 .agg(F.min("page_id").alias("first_page"), F.count("*").alias("n"))
                 .filter("n > 1").drop("n"), "repeated-payloads")


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES,
                   min_revisit_bytes: int = MIN_REVISIT_BYTES, captured: str = CAPTURED) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) below ``folder``.

    Returns the manifest: one row per file.  Of records with equal payloads
    the one with the smallest page_id is a response and the others revisit
    it.  A null html is an empty payload, a null url is left out, and a row
    without a page_id is a response unless another page has its payload.
    Rows that repeat the smallest page_id are each a response.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        html.alias("payload"))
    sized = rows.withColumns({"size": F.octet_length("payload").cast("long"), "digest": F.sha1("payload")})
    # The page's position among all ids, without the sign, is its sorting key.
    keys = saved(sized.select(F.coalesce(F.greatest("page_id", F.lit(0)), F.lit(0)).cast("long").alias("key"),
                              "size", "page_id", "digest"), "page-keys")
    top, total = keys.agg(F.max("key"), F.sum("size")).first()
    bits = (top or 0).bit_length()
    n_parts = max(MIN_PARTS, -(-(total or 0) // PART_BYTES))
    cuts = find_splitters(keys.withColumn("size", F.col("size") + 1), n_parts, (total or 0) / n_parts / 20, 0,
                          (*range(bits - 12, 0, -12), 0)) if top else pd.DataFrame({"key": []})
    bounds = cuts["key"].to_numpy(np.int64)

    @F.pandas_udf("int")
    def part_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.fillna(0).clip(lower=0), "right"))

    filesystem, path = open_filesystem(folder)
    filesystem.create_dir(path)
    small_batches(spark)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, part, number, done = None, None, 0, []
        for batch in batches:
            for row in batch.itertuples(index=False):
                if current and (row.part != part or current.bytes >= file_bytes):
                    done.append(current.commit())
                    current = None
                if current is None:
                    number = number + 1 if row.part == part else 0
                    part = row.part
                    current = ArchiveFile(folder, f"pages-{part:06d}-{number:04d}.warc.gz")
                page_id = None if pd.isna(row.page_id) else int(row.page_id)
                refers_to = None if pd.isna(row.refers_to) else int(row.refers_to)
                digest = base64.b32encode(bytes.fromhex(row.digest)).decode()
                current.add(make_record(page_id, row.url, row.payload, digest, refers_to, captured))
        if current:
            done.append(current.commit())
        yield pd.DataFrame(done, columns=["file", "records", "bytes", "sha1"])

    repeated = _first_pages(keys, min_revisit_bytes)
    # Strings keep large ids exact where a column has nulls.
    written = (sized.join(repeated, ["digest", "size"], "left").withColumn("part", part_of("page_id"))
               .withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first_page")),
                                               F.col("first_page")).cast("string"))
               .withColumn("_order", F.col("page_id")).withColumn("page_id", F.col("page_id").cast("string"))
               .repartition(n_parts, "part").sortWithinPartitions("part", "_order", "digest", "url")
               .select("page_id", "url", "payload", "digest", "refers_to", "part")
               .mapInPandas(write, MANIFEST))
    return saved(written, "archive-manifest")


def parse_archive(stream) -> Iterator[tuple]:
    """The records of a compressed archive, in the order of RECORD.

    Fails if a payload doesn't match its digest.
    """
    def headers(lines) -> dict[str, str]:
        found = {}
        for line in iter(lines.readline, b"\r\n"):
            name, _, value = line.decode().partition(":")
            found[name.lower()] = value.strip()
            if not line:
                raise EOFError("the archive ends within a record")
        return found

    def page(urn: str | None) -> int | None:
        number = (urn or "").strip("<>").removeprefix(PAGE_URN)
        return int(number) if number else None

    with gzip.GzipFile(fileobj=stream) as lines:
        while lines.readline():
            warc = headers(lines)
            left = int(warc["content-length"])
            before = lines.tell()
            lines.readline()
            http = headers(lines)
            payload = lines.read(left - (lines.tell() - before))
            lines.read(4)
            digest = warc["warc-payload-digest"].removeprefix("sha1:")
            kind = warc["warc-type"]
            if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError(f"payload of {warc['warc-record-id']} doesn't match its digest")
            yield (page(warc["warc-record-id"]), warc.get("warc-target-uri"), kind,
                   page(warc.get("warc-refers-to")), int(http["content-length"]), digest,
                   payload if kind == "response" else None)


def read_archives(manifest: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records of the files that ``manifest`` lists, with the columns of RECORD.

    payload_bytes is the full payload's size, also for a revisit, whose
    payload is null.  With ``payloads`` off, all payloads are null.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORD.split(", ")]
        for batch in batches:
            for name in batch["file"]:
                filesystem, path = open_filesystem(folder)
                with filesystem.open_input_stream(posixpath.join(path, name), compression=None) as stream:
                    rows, held = [], 0
                    for record in parse_archive(stream):
                        rows.append(record if payloads else (*record[:-1], None))
                        held += len(record[-1] or b"") * payloads
                        if len(rows) == 5000 or held > 16 << 20:
                            yield pd.DataFrame(rows, columns=columns, dtype=object)
                            rows, held = [], 0
                    if rows:
                        yield pd.DataFrame(rows, columns=columns, dtype=object)

    # A given count keeps Spark from joining the few short names into one task.
    return manifest.select("file").repartition(max(1, manifest.count()), "file").mapInPandas(read, RECORD)


def archive_report(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as archives, read them back and list the records."""
    folder = new_folder(spark, "archives")
    manifest = write_archives(read_table(spark, root, "pages"), folder)
    return read_archives(manifest, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
