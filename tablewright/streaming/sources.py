"""Streaming sources and the per-batch sink convention shared by the streaming jobs.

Per-batch outputs are written to ``<path>/stream=<id>/batch_id=<n>`` with overwrite, so a
micro-batch that Spark replays after a failure replaces its earlier output instead of adding to it.
The id stands for the stream's checkpoint, so several streams can fill one output;
together with the query checkpoint this gives exactly-once results at the folder level.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import epoch_micros


def stream_files(
    spark: SparkSession,
    folder: str,
    schema: str,
    pattern: str | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the rows of files arriving in ``folder`` (optionally only names
    matching ``pattern``), read with a declared schema."""
    reader = spark.readStream.format(fmt).schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def stream_lines(spark: SparkSession, fmt: str = "socket", **options) -> DataFrame:
    """Unbounded text lines (``value``) from a socket (``host``, ``port``) or text files
    (``path``)."""
    reader = spark.readStream.format(fmt)
    path = options.pop("path", None)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path) if path else reader.load()


def event_time(col: str) -> Column:
    """A TIMESTAMP_NTZ column as a TIMESTAMP instant (read as UTC) for watermarks, which
    need the instant type; independent of the session time zone, so no DST jumps."""
    return F.timestamp_micros(epoch_micros(F.col(col)))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in any storage that Spark reads."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(at).isDirectory()


def stream_id(checkpoint: str) -> str:
    """A short name for the stream that keeps its progress in ``checkpoint``."""
    return "s" + hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:12]


def batch_folder(path: str, checkpoint: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/stream={stream_id(checkpoint)}/batch_id={batch_id}"


def write_batch(df: DataFrame, path: str, checkpoint: str, batch_id: int) -> None:
    """Writes one micro-batch's output so that a replay of the same batch replaces it."""
    df.write.mode("overwrite").parquet(batch_folder(path, checkpoint, batch_id))


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All per-batch outputs under ``path`` with their ``stream`` and ``batch_id`` (empty when the stream
    had no batch yet)."""
    full = f"{schema}, stream STRING, batch_id BIGINT"
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], full)


def run_to_end(writer, checkpoint: str) -> None:
    """Starts a streaming write that processes everything available, then stops.

    Progress is kept in ``checkpoint``; starting again with the same checkpoint resumes
    after the last committed batch. Fails if a watermark dropped rows, so none are lost unnoticed.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    dropped: dict[int, int] = {}
    ended = False
    while not ended:  # only the last hundred reports are kept, so they are gathered on the way
        ended = query.awaitTermination(1)
        for report in query.recentProgress:
            lost = sum(op["numRowsDroppedByWatermark"] for op in report["stateOperators"])
            dropped[report["batchId"]] = max(lost, dropped.get(report["batchId"], 0))
    if any(dropped.values()):
        raise RuntimeError(f"{sum(dropped.values())} rows came later than the watermark allows; use a longer delay")
