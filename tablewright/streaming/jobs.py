"""Structured Streaming jobs: per-batch and running word counts, per-batch SQL, event
de-duplication, hourly counts with late updates, late-event routing, and streaming
merges into versioned tables.

Each job takes a streaming DataFrame plus output and checkpoint folders, runs until the
available input is processed (``availableNow``), and returns the final result read back
from its sink. Rerunning with the same checkpoint resumes from saved progress.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import hour_start, micros_between
from tablewright.functions.strings import token_count, tokens
from tablewright.operators.changes import scd2_apply, upsert
from tablewright.streaming.sources import batch_folder, event_time, read_batches, run_to_end, stream_id, write_batch
from tablewright.tables.snapshots import batch_committed, read_latest, write_snapshot

ARRIVAL_BATCH = "5 seconds"


def arrival_batch(col: str = "arrived_at") -> F.Column:
    """Start of the fixed five-second arrival batch of a timestamp (floored since the epoch)."""
    return F.window(F.col(col), ARRIVAL_BATCH).start.cast("timestamp_ntz")


def fan_out(
    stream: DataFrame, sinks: Sequence[tuple[str, Callable[[DataFrame], DataFrame]]], checkpoint: str
) -> None:
    """Delivers one stream to any number of outputs, reading its source once.

    Each sink is an output folder and a function from a micro-batch to the rows that go there. A
    replayed batch replaces its rows in every folder."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for out, rows in sinks:
                write_batch(rows(batch), out, checkpoint, batch_id)
        finally:
            batch.unpersist()

    run_to_end(stream.writeStream.foreachBatch(handle), checkpoint)


def word_counts_by_arrival(batch: DataFrame) -> DataFrame:
    """Word counts per five-second arrival batch of the given lines."""
    words = batch.select(arrival_batch().alias("batch_start"), F.explode(tokens(F.col("value"))).alias("word"))
    return words.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("n"))


def read_word_counts(spark: SparkSession, out: str) -> DataFrame:
    """Counts of all batches under ``out``, added up where an arrival batch came in several parts."""
    parts = read_batches(spark, out, "batch_start TIMESTAMP_NTZ, word STRING, n BIGINT")
    return parts.groupBy("batch_start", "word").agg(F.sum("n").alias("n"))


def batch_word_counts(lines: DataFrame, out: str, raw_out: str, checkpoint: str) -> DataFrame:
    """Word counts per five-second arrival batch; nothing carries across batches.

    Each micro-batch writes its raw lines to ``raw_out`` and its partial counts per
    (batch_start, word) to ``out``, both replaced on replay. A five-second batch split
    over two micro-batches is added up when the result is read.
    """
    fan_out(lines, [(raw_out, lambda batch: batch), (out, word_counts_by_arrival)], checkpoint)
    return read_word_counts(lines.sparkSession, out)


BATCH_LINE_STATS_SQL = """
SELECT batch_start, count(*) AS n_lines, CAST(sum(n_tokens) AS BIGINT) AS n_tokens,
       count_if(rtrim(value) = '') AS n_empty
FROM batch_lines GROUP BY batch_start
"""


def batch_sql(stream: DataFrame, view: str, sql: str, out: str, checkpoint: str, prepare=None) -> DataFrame:
    """Runs ``sql`` over each micro-batch, visible to it as the temporary view ``view``,
    and writes each batch's result to ``out`` (replaced on replay). ``prepare`` may add
    columns to the batch before it is named. Returns all batch results with their
    ``batch_id``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        named = prepare(batch) if prepare is not None else batch
        named.createOrReplaceTempView(view)
        write_batch(batch.sparkSession.sql(sql), out, checkpoint, batch_id)

    run_to_end(stream.writeStream.foreachBatch(handle), checkpoint)
    try:
        return stream.sparkSession.read.parquet(out)
    except AnalysisException:
        return stream.sparkSession.createDataFrame([], "batch_id BIGINT")


def with_line_facts(batch: DataFrame) -> DataFrame:
    """Lines with their arrival batch and number of tokens, as the line statistics read them."""
    return batch.select("value", arrival_batch().alias("batch_start"), token_count(F.col("value")).alias("n_tokens"))


def line_stats_by_arrival(batch: DataFrame) -> DataFrame:
    """Lines, tokens and empty or all-space lines per five-second arrival batch of the given lines."""
    with_line_facts(batch).createOrReplaceTempView("batch_lines")
    return batch.sparkSession.sql(BATCH_LINE_STATS_SQL)


def sum_line_stats(parts: DataFrame) -> DataFrame:
    """Statistics of all batches, added up where an arrival batch came in several parts."""
    return parts.groupBy("batch_start").agg(*[F.sum(c).alias(c) for c in ("n_lines", "n_tokens", "n_empty")])


def batch_line_stats(lines: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Per five-second arrival batch: lines, tokens and empty or all-space lines, computed
    by a SQL query over a view of each micro-batch."""
    return sum_line_stats(batch_sql(lines, "batch_lines", BATCH_LINE_STATS_SQL, out, checkpoint, with_line_facts))


def latest_per_key(parts: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """For update-mode outputs: each key's counts from the newest batch that emitted it, added up
    over the streams that fill the output."""
    newest = parts.groupBy("stream", *keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return newest.groupBy(*keys).agg(*[F.sum(f"_v.{v}").alias(v) for v in values])


def running_word_totals(lines: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Word counts that run across all batches (state kept in the checkpoint); each batch
    writes the totals it changed, and the result is each word's newest total."""
    counts = lines.select(F.explode(tokens(F.col("value"))).alias("word")).groupBy("word").count()

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("word", F.col("count").alias("n")), out, checkpoint, batch_id)

    run_to_end(counts.writeStream.outputMode("update").foreachBatch(handle), checkpoint)
    parts = read_batches(lines.sparkSession, out, "word STRING, n BIGINT")
    return latest_per_key(parts, ["word"], ["n"])


def hourly_show_counts(views: DataFrame, out: str, checkpoint: str, dedupe_delay: str | None = None) -> DataFrame:
    """Distinct views per (viewing hour, show), updating earlier hours when late events
    arrive. Re-deliveries (same view_id) are dropped as in :func:`dedupe_stream`; the per-hour
    counts keep no watermark, so arbitrarily late views still count."""
    unique = first_deliveries(views, dedupe_delay)
    counts = (
        unique.withColumn("hour", hour_start(F.col("viewed_at")))
        .groupBy("hour", "show")
        .agg(F.count(F.lit(1)).alias("n_views"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, checkpoint, batch_id)

    run_to_end(counts.writeStream.outputMode("update").foreachBatch(handle), checkpoint)
    parts = read_batches(views.sparkSession, out, "hour TIMESTAMP_NTZ, show STRING, n_views BIGINT")
    return latest_per_key(parts, ["hour", "show"], ["n_views"])


def first_deliveries(views: DataFrame, delay: str | None) -> DataFrame:
    """Each view_id once. Without a ``delay`` all ids seen stay in the state store, so files may come
    in any order; with one, ids are forgotten that long after their logging time."""
    if delay is None:
        return views.dropDuplicates(["view_id"])
    timed = views.withColumn("_logged", event_time("logged_at")).withWatermark("_logged", delay)
    return timed.dropDuplicatesWithinWatermark(["view_id"]).drop("_logged")


def dedupe_stream(views: DataFrame, out: str, checkpoint: str, delay: str | None = None) -> DataFrame:
    """Passes each view_id once into an append-only Parquet table (see :func:`first_deliveries`).

    A ``delay`` bounds the state but must cover how far the input is out of order: the run fails if
    rows come later."""
    unique = first_deliveries(views, delay)
    run_to_end(unique.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint)
    return views.sparkSession.read.schema(views.schema).parquet(out)


def quarantine_late(
    views: DataFrame, out: str, checkpoint: str, max_delay_seconds: int = 86400
) -> tuple[DataFrame, DataFrame]:
    """Routes events logged more than ``max_delay_seconds`` after viewing to quarantine and
    all others (repeats included) to the main output. Returns (main, quarantine).

    Each micro-batch is written once, partitioned by ``route``: ``route=main`` and
    ``route=quarantine`` are the two tables, so every input row lands in exactly one of
    them and a replayed batch replaces both.
    """
    late = F.coalesce(
        micros_between(F.col("viewed_at"), F.col("logged_at")) > max_delay_seconds * 1_000_000, F.lit(False)
    )
    routed = views.withColumn("route", F.when(late, F.lit("quarantine")).otherwise(F.lit("main")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("route").parquet(batch_folder(out, checkpoint, batch_id))

    run_to_end(routed.writeStream.foreachBatch(handle), checkpoint)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in views.schema.fields) + ", route STRING"
    table = read_batches(views.sparkSession, out, schema)
    cols = views.columns
    return (
        table.where(F.col("route") == "main").select(*cols),
        table.where(F.col("route") == "quarantine").select(*cols),
    )


def upsert_stream(
    changes: DataFrame, table_root: str, keys: list[str], order_col: str, checkpoint: str, schema: str
) -> DataFrame:
    """Merges each micro-batch of changes into the versioned table at ``table_root``.

    The newest change per key (by ``order_col``) wins, also over changes of later batches. Every
    merge writes a new version tagged with the stream and batch; a replayed batch whose version already exists
    is skipped, so replays leave the table unchanged.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = f"{stream_id(checkpoint)}-{batch_id}"
        if batch_committed(batch.sparkSession, table_root, tag):
            return
        others = [c for c in batch.columns if c not in keys]
        last = batch.groupBy(*keys).agg(
            F.max_by(F.struct(*others), F.col(order_col)).alias("_last")
        ).select(*keys, *[F.col(f"_last.{c}").alias(c) for c in others])
        target = read_latest(batch.sparkSession, table_root, schema)
        stored = target.select(*keys, F.col(order_col).alias("_stored"))
        newer = F.col("_stored").isNull() | (F.col(order_col) >= F.col("_stored"))
        last = last.join(stored, keys, "left").where(newer)
        merged = upsert(target, last.select(*target.columns), keys)
        write_snapshot(merged, table_root, mode="overwrite", batch_id=tag)

    run_to_end(changes.writeStream.foreachBatch(handle), checkpoint)
    return read_latest(changes.sparkSession, table_root, schema)


def scd2_stream(
    updates: DataFrame, table_root: str, rejected_out: str, checkpoint: str, schema: str
) -> DataFrame:
    """Applies each micro-batch of address updates to the versioned type 2 history at
    ``table_root`` (see ``operators.changes.scd2_apply``), writing a new version per batch
    and the batch's rejected updates beside it. A replayed batch is skipped."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = f"{stream_id(checkpoint)}-{batch_id}"
        if batch_committed(batch.sparkSession, table_root, tag):
            return
        history = read_latest(batch.sparkSession, table_root, schema)
        updated, rejected = scd2_apply(history, batch)
        write_batch(rejected, rejected_out, checkpoint, batch_id)
        write_snapshot(updated, table_root, mode="overwrite", batch_id=tag)

    run_to_end(updates.writeStream.foreachBatch(handle), checkpoint)
    return read_latest(updates.sparkSession, table_root, schema)
