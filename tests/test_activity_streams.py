"""Sign-up follow-ups and user sessions over several batches, with restarts; events are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tablewright.session import fresh_path
from tablewright.streaming.activity import all_sessions, follow_ups, keyed_sessions, open_sessions
from tablewright.streaming.sources import read_batches, stream_files

SCHEMA = "user_id long, event_id long, ts timestamp_ntz, event_type string"
T0 = dt.datetime(2024, 3, 31, 1, 0)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


class Feed:
    """A folder that event files arrive in, read one file per batch."""

    def __init__(self, spark):
        self.spark, self.folder, self.n = spark, fresh_path(spark, "feed"), 0
        os.makedirs(self.folder)

    def deliver(self, *rows):
        part = fresh_path(self.spark, "part")
        self.spark.createDataFrame(list(rows), SCHEMA).coalesce(1).write.parquet(part)
        name = next(f for f in os.listdir(part) if f.endswith(".parquet"))
        self.n += 1
        target = os.path.join(self.folder, f"{self.n}.parquet")
        with open(os.path.join(part, name), "rb") as src, open(target, "wb") as dst:
            dst.write(src.read())
        os.utime(target, (1_700_000_000 + self.n,) * 2)

    def stream(self):
        return stream_files(self.spark, self.folder, SCHEMA, max_files_per_trigger=1)


def pairs(feed: Feed, base: str) -> list[tuple]:
    events = feed.stream()
    first = events.where("event_type = 'signup'").select("user_id", F.col("event_id").alias("s"), F.col("ts").alias("s_at"))
    later = events.where("event_type = 'purchase'").select("user_id", F.col("event_id").alias("p"), F.col("ts").alias("p_at"))
    out = follow_ups(first, later, "user_id", "s_at", "p_at", 3600, f"{base}/out", f"{base}/ck", "10 minutes")
    return sorted((r["user_id"], r["s"], r["p"]) for r in out.collect())


def test_follow_ups_across_batches_and_restarts(spark):
    feed, base = Feed(spark), fresh_path(spark, "follow-ups")
    feed.deliver((1, 1, at(0), "signup"), (2, 2, at(0), "signup"), (1, 3, at(0), "purchase"), (None, 4, at(0), "signup"))
    feed.deliver((1, 5, at(60), "purchase"), (2, 6, at(60.1), "purchase"), (1, 7, None, "purchase"), (1, 8, at(55), "signup"))
    assert pairs(feed, base) == [(1, 1, 5), (1, 8, 5)]
    feed.deliver((1, 5, at(60), "purchase"), (1, 9, at(70), "purchase"))  # the first was delivered before
    assert pairs(feed, base) == [(1, 1, 5), (1, 8, 5), (1, 8, 9)]
    feed.deliver((3, 10, at(900), "signup"), (3, 11, at(900), "purchase"))
    feed.deliver((3, 12, at(901), "signup"), (3, 13, at(901), "purchase"))
    assert pairs(feed, base) == [(1, 1, 5), (1, 8, 5), (1, 8, 9), (3, 10, 13)]
    waiting = spark.read.format("statestore").option("joinSide", "left").load(f"{base}/ck")
    assert {r[0] for r in waiting.select("value.s").collect()} == {10, 12}
    feed.deliver((1, 14, at(5), "purchase"))
    with pytest.raises(Exception, match="later than the watermark"):
        pairs(feed, base)


def test_sessions_end_once_and_resume_after_a_restart(spark):
    feed, base = Feed(spark), fresh_path(spark, "sessions")

    def run():
        keyed_sessions(feed.stream(), "user_id", "event_id", "ts", f"{base}/out", f"{base}/ck", 1800, "45 minutes")
        every = all_sessions(spark, f"{base}/out", f"{base}/ck", "user_id").collect()
        ended = read_batches(spark, f"{base}/out", "user_id long, started long, ended long, n_events long").count()
        return sorted((r["user_id"], r["started_at"], r["ended_at"], r["n_events"]) for r in every), ended

    feed.deliver((1, 1, at(0), "a"), (1, 2, at(30), "a"), (1, 2, at(30), "a"), (2, 3, at(5), "a"), (None, 4, at(5), "a"), (2, 9, None, "a"))
    assert run() == ([(1, at(0), at(30), 2), (2, at(5), at(5), 1)], 0)
    feed.deliver((1, 5, at(60), "a"), (2, 6, at(35.1), "a"))
    feed.deliver((1, 7, at(45), "a"), (2, 8, at(20), "a"))  # late, but in time to join two sessions
    assert run() == ([(1, at(0), at(60), 4), (2, at(5), at(35.1), 3)], 0)
    feed.deliver((2, 10, at(500), "a"))
    done = [(1, at(0), at(60), 4), (2, at(5), at(35.1), 3)]
    assert run() == ([*done, (2, at(500), at(500), 1)], 2)
    assert [r["n_events"] for r in open_sessions(spark, f"{base}/ck").collect()] == [1]
    assert run() == ([*done, (2, at(500), at(500), 1)], 2)
    feed.deliver((2, 11, at(520), "a"))
    assert run() == ([*done, (2, at(500), at(520), 2)], 2)
