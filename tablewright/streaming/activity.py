"""Streaming jobs over user activity: follow-ups within a time limit, and sessions closed by a timer.

Both keep state only as long as more input could change a result. ``delay`` says how far behind the
newest event an event may arrive; a run fails if one comes later (see ``sources.run_to_end``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tablewright.functions.dates import epoch_micros, from_epoch_micros
from tablewright.streaming.sources import event_time, read_batches, run_to_end, write_batch


def follow_ups(
    first: DataFrame, later: DataFrame, by: str, first_at: str, later_at: str, seconds: int,
    out: str, checkpoint: str, delay: str = "1 hour",
) -> DataFrame:
    """Pairs of a row of ``first`` and a row of ``later`` with the same ``by``, the second at most
    ``seconds`` after the first and not at the same time; each distinct pair once.

    The two streams share no column but ``by`` and may run ahead of each other. A row of ``first``
    waits in state until its time limit has passed for both streams, a row of ``later`` until no
    earlier row can come. Rows with a NULL key or time pair with nothing. Pairs are appended to ``out``.
    """
    opened = first.dropna(subset=[by, first_at]).withColumn("_first", event_time(first_at)).withWatermark("_first", delay)
    closed = later.dropna(subset=[by, later_at]).withColumnRenamed(by, "_by")
    closed = closed.withColumn("_later", event_time(later_at)).withWatermark("_later", delay)
    in_time = (F.col("_later") > F.col("_first")) & (
        F.col("_later") <= F.col("_first") + F.expr(f"INTERVAL {int(seconds)} SECONDS")
    )
    pairs = opened.join(closed, (F.col(by) == F.col("_by")) & in_time).drop("_by", "_first", "_later")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.distinct(), out, checkpoint, batch_id)

    run_to_end(pairs.writeStream.outputMode("append").foreachBatch(handle), checkpoint)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pairs.schema)
    return read_batches(first.sparkSession, out, schema).select(*pairs.columns).distinct()


Session = tuple[int, int, np.ndarray]


def runs(at: np.ndarray, ids: np.ndarray, gap: int) -> list[Session]:
    """Splits events into sessions of first time, last time and distinct ids, in order of time."""
    order = np.argsort(at, kind="stable")
    at, ids = at[order], ids[order]
    cuts = np.flatnonzero(np.diff(at) > gap) + 1
    return [(int(t[0]), int(t[-1]), np.unique(i)) for t, i in zip(np.split(at, cuts), np.split(ids, cuts)) if len(t)]


def join_up(parts: list[Session], gap: int) -> list[Session]:
    """Joins sessions that overlap or lie at most ``gap`` apart."""
    out: list[Session] = []
    for start, end, ids in sorted(parts, key=lambda part: part[:2]):
        if out and start - out[-1][1] <= gap:
            start, end, ids = out[-1][0], max(out[-1][1], end), np.union1d(out.pop()[2], ids)
        out.append((start, end, ids))
    return out


def keyed_sessions(
    events: DataFrame, by: str, event: str, at: str, out: str, checkpoint: str, gap_seconds: int = 1800, delay: str = "1 hour"
) -> None:
    """Writes each session of a ``by`` value to ``out`` once no event can prolong it any more.

    A session is a longest run of events with at most ``gap_seconds`` between neighbours. A timer per
    key ends it when event time has moved that far past its last event; its state is then dropped.
    State holds the open sessions only, with the distinct ``event`` ids that their count needs.
    Rows with a NULL key, time or id are left out. See :func:`open_sessions` for those still under way.
    """
    gap = gap_seconds * 1_000_000
    key_type = events.schema[by].dataType.simpleString()
    schema = f"`{by}` {key_type}, started BIGINT, ended BIGINT, n_events BIGINT"

    def advance(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        parts = [(start, end, np.array(ids)) for start, end, ids in zip(*state.get)] if state.exists else []
        if not state.hasTimedOut:
            for frame in frames:
                parts += runs(frame["at"].to_numpy(), frame["event"].to_numpy(), gap)
        now = state.getCurrentWatermarkMs() * 1_000
        found = join_up(parts, gap)
        waiting = [session for session in found if session[1] + gap > now]
        if waiting:
            starts, ends, ids = zip(*waiting)
            state.update((list(starts), list(ends), [one.tolist() for one in ids]))
            state.setTimeoutTimestamp((min(ends) + gap) // 1_000 + 1)
        elif state.exists:
            state.remove()
        done = [(*key, start, end, len(ids)) for start, end, ids in found if end + gap <= now]
        yield pd.DataFrame(done, columns=[by, "started", "ended", "n_events"])

    timed = (
        events.dropna(subset=[by, at, event])
        .select(by, F.col(event).alias("event"), epoch_micros(F.col(at)).alias("at"), event_time(at).alias("_at"))
        .withWatermark("_at", delay)
    )
    sessions = timed.groupBy(by).applyInPandasWithState(
        advance, schema, "started array<bigint>, ended array<bigint>, ids array<array<bigint>>", "append",
        GroupStateTimeout.EventTimeTimeout,
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, checkpoint, batch_id)

    run_to_end(sessions.writeStream.outputMode("append").foreachBatch(handle), checkpoint)


def open_sessions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The sessions that the stream of this checkpoint has not ended yet, read from its stored state.

    They stay in the state, so the stream can go on and write them when they end."""
    held = spark.read.format("statestore").load(checkpoint).select("key.*", "value.groupState.*")
    by = held.columns[0]
    each = held.select(by, F.explode(F.arrays_zip("started", "ended", "ids")).alias("s"))
    return each.select(by, "s.started", "s.ended", F.size("s.ids").cast("long").alias("n_events"))


def all_sessions(spark: SparkSession, out: str, checkpoint: str, by: str, key_type: str = "BIGINT") -> DataFrame:
    """Ended and open sessions as ``by``, ``started_at``, ``ended_at`` and ``n_events``."""
    ended = read_batches(spark, out, f"`{by}` {key_type}, started BIGINT, ended BIGINT, n_events BIGINT")
    both = ended.select(by, "started", "ended", "n_events").union(open_sessions(spark, checkpoint))
    return both.select(
        by,
        from_epoch_micros(F.col("started")).alias("started_at"),
        from_epoch_micros(F.col("ended")).alias("ended_at"),
        "n_events",
    )
