"""Streaming jobs over answer load files, as they arrive.

Both jobs read the load files as a file stream in arrival order, keep
only the instrument's answers and drop re-sent copies with streaming
deduplication on the answer's identity (every column but the load
time).  There is no watermark: a copy can arrive months later and must
still be recognised, so the deduplication state keeps every answer
identity; the RocksDB state store holds it on disk rather than on the
JVM heap.  Checkpoints live in the shared folder, so a restarted query
resumes from its last committed batch and neither loses nor repeats rows.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxscore.config import INPATIENT
from boxscore.functions.scoring import answered, top_box
from boxscore.operators.filters import filter_instrument
from boxscore.sources.sinks import (
    filesystem, latest_version, path_exists, table_path, write_version,
)
from boxscore.sources.tables import SCHEMAS

ANSWER_IDENTITY = (
    "survey_id", "question_key", "service_code", "value", "received_date", "discharge_date",
    "account_key", "patient_key", "physician_key", "department_key",
)

# Counting the rows of the state looks up each answer a second time, only for a metric.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def load_file_source(spark: SparkSession, root: str, name: str = "responses") -> str:
    """The stream source for a table: its folder of load files, or its single file as a glob."""
    folder = posixpath.join(root, name)
    if path_exists(spark, folder):
        return folder
    return posixpath.join(root, f"{name[:-1]}[{name[-1]}].parquet")


def _use_rocksdb(spark: SparkSession) -> None:
    for key, value in STATE_STORE_CONF.items():
        if not spark.conf.get(key, None):
            spark.conf.set(key, value)


def answer_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Instrument answers from the load files, copies included.

    ``source`` is a folder of Parquet load files or a glob over load
    folders (``loads/*``); files appearing later are picked up by the
    next run or trigger.  A batch takes ``files_per_batch`` files, by
    default four for each core of the cluster.
    """
    files = files_per_batch or 4 * spark.sparkContext.defaultParallelism
    stream = (spark.readStream.schema(SCHEMAS["responses"])
              .option("maxFilesPerTrigger", files).parquet(source))
    return filter_instrument(stream, INPATIENT)


def score_stream(spark: SparkSession, source: str, sink: str, checkpoint: str) -> DataFrame:
    """Run the scoring stream over every file present now and return the sink table."""
    _use_rocksdb(spark)
    answers = answer_stream(spark, source).dropDuplicates(list(ANSWER_IDENTITY))
    scored = answers.select(
        "survey_id", "question_key", "service_code", "value", "received_date", "department_key",
        answered().alias("answered"), top_box(INPATIENT).alias("top_box"))
    query = (scored.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink))
    query.awaitTermination()
    return _read_or_empty(spark, sink, scored.schema)


def run_folder(spark: SparkSession, base: str, outputs: tuple[str, ...]) -> str:
    """The folder holding a stream's checkpoint and outputs below ``base``.

    The newest run folder is reused unless its checkpoint exists while one
    of its outputs does not (output lost or written by an older layout):
    resuming that checkpoint would skip every file already seen and leave
    the output empty, so a fresh run folder starts over instead.  Old run
    folders are left as they are.
    """
    fs, jpath = filesystem(spark, base)
    runs = sorted(int(st.getPath().getName()[3:]) for st in fs.listStatus(jpath)
                  if st.getPath().getName().startswith("run")
                  and st.getPath().getName()[3:].isdigit()) if fs.exists(jpath) else []
    if runs:
        folder = f"{base}/run{runs[-1]:04d}"
        if not path_exists(spark, f"{folder}/checkpoint") or all(
                path_exists(spark, f"{folder}/{o}") for o in outputs):
            return folder
    return f"{base}/run{(runs[-1] if runs else 0) + 1:04d}"


def response_stream_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Score the instrument answers of every load file, each distinct answer once."""
    folder = run_folder(spark, table_path(spark, root, "stream_scoring"),
                        ("scored/_spark_metadata",))
    return score_stream(spark, load_file_source(spark, root), folder + "/scored",
                        folder + "/checkpoint")


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, or an empty one when nothing has been written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _latest_or_empty(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The newest complete version at ``folder``, or an empty table before the first batch."""
    path = latest_version(spark, folder)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _new_version(folder: str):
    """foreachBatch writer: each batch's complete result becomes the table's next version."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, folder)
    return write


def daily_volume_stream(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Keep per-day answer and survey counts current as load files arrive.

    Two streaming aggregations, one counting distinct answers and one
    distinct (day, survey) pairs, which is all its state keeps.  Each emits its
    complete per-day table every batch - one row per received day, a
    small table - as the next version of its output table, so late rows
    update their day, readers see the newest complete result, and a
    replayed batch writes the same result again.
    """
    _use_rocksdb(spark)
    answers = answer_stream(spark, source)
    n_answers = answers.dropDuplicates(list(ANSWER_IDENTITY)).groupBy("received_date").agg(F.count(F.lit(1)).alias("n_answers"))
    surveys = answers.select("received_date", "survey_id").dropDuplicates()
    n_surveys = surveys.groupBy("received_date").agg(F.count(F.lit(1)).alias("n_surveys"))
    queries = []
    for name, agg in (("answers", n_answers), ("surveys", n_surveys)):
        queries.append(agg.writeStream.outputMode("complete")
                       .foreachBatch(_new_version(f"{out}/{name}"))
                       .option("checkpointLocation", f"{checkpoint}/{name}")
                       .trigger(availableNow=True).start())
    for q in queries:
        q.awaitTermination()
    a = _latest_or_empty(spark, f"{out}/answers", "received_date date, n_answers bigint")
    s = _latest_or_empty(spark, f"{out}/surveys", "received_date date, n_surveys bigint")
    return s.join(a, "received_date", "full").select(
        "received_date", F.coalesce("n_surveys", F.lit(0)).cast("long").alias("n_surveys"),
        F.coalesce("n_answers", F.lit(0)).cast("long").alias("n_answers"))


def streaming_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Running distinct-survey and distinct-answer counts per received day."""
    folder = run_folder(spark, table_path(spark, root, "daily_volume_stream"),
                        ("counts/answers", "counts/surveys"))
    return daily_volume_stream(spark, load_file_source(spark, root), folder + "/counts",
                               folder + "/checkpoint")
