"""Streaming jobs over several small files, one micro-batch per file (lines invented for
the tests), checking per-batch isolation, running totals and restarts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tablewright.plans import streams
from tablewright.session import fresh_path
from tablewright.streaming import jobs
from tablewright.streaming.sources import stream_files
from tablewright.tables.snapshots import write_snapshot

LINES_SCHEMA = "value string, arrived_at timestamp_ntz"


def _add_file(spark, folder: str, rows, stamp: int) -> None:
    part = fresh_path(spark, "part")
    spark.createDataFrame(rows, LINES_SCHEMA).coalesce(1).write.parquet(part)
    name = next(f for f in os.listdir(part) if f.endswith(".parquet"))
    target = os.path.join(folder, f"lines-{stamp}.parquet")
    with open(os.path.join(part, name), "rb") as src, open(target, "wb") as dst:
        dst.write(src.read())
    os.utime(target, (stamp, stamp))


def _lines(spark, folder):
    return stream_files(spark, folder, LINES_SCHEMA, pattern="*.parquet", max_files_per_trigger=1)


def test_counts_restart_per_batch_and_run_across_batches(spark):
    folder = fresh_path(spark, "lines-in")
    os.makedirs(folder)
    t0 = dt.datetime(2024, 1, 1, 0, 0, 1)
    _add_file(spark, folder, [("a b a", t0)], 1_700_000_000)
    _add_file(spark, folder, [("a c", t0 + dt.timedelta(seconds=10))], 1_700_000_100)
    base = fresh_path(spark, "stream-out")

    per_batch = jobs.batch_word_counts(_lines(spark, folder), f"{base}/c", f"{base}/raw", f"{base}/ck1")
    got = {(r["batch_start"].second, r["word"]): r["n"] for r in per_batch.collect()}
    assert got == {(0, "a"): 2, (0, "b"): 1, (10, "a"): 1, (10, "c"): 1}
    assert spark.read.parquet(f"{base}/raw").count() == 2

    running = jobs.running_word_totals(_lines(spark, folder), f"{base}/t", f"{base}/ck2")
    assert {r["word"]: r["n"] for r in running.collect()} == {"a": 3, "b": 1, "c": 1}

    again = jobs.running_word_totals(_lines(spark, folder), f"{base}/t", f"{base}/ck2")
    assert {r["word"]: r["n"] for r in again.collect()} == {"a": 3, "b": 1, "c": 1}

    _add_file(spark, folder, [("c", t0 + dt.timedelta(seconds=20))], 1_700_000_200)
    resumed = jobs.running_word_totals(_lines(spark, folder), f"{base}/t", f"{base}/ck2")
    assert {r["word"]: r["n"] for r in resumed.collect()} == {"a": 3, "b": 1, "c": 2}


def test_batch_line_stats_by_sql(spark):
    folder = fresh_path(spark, "stats-in")
    os.makedirs(folder)
    t0 = dt.datetime(2024, 1, 1, 0, 0, 0)
    _add_file(spark, folder, [("x y", t0), ("", t0), ("   ", t0), ("\t", t0)], 1_700_000_000)
    base = fresh_path(spark, "stats-out")
    out = jobs.batch_line_stats(_lines(spark, folder), f"{base}/s", f"{base}/ck")
    row = out.collect()[0]
    assert (row["n_lines"], row["n_tokens"], row["n_empty"]) == (4, 4, 2)


def test_dedupe_and_quarantine(spark):
    folder = fresh_path(spark, "views-in")
    os.makedirs(folder)
    schema = "view_id bigint, viewed_at timestamp_ntz, logged_at timestamp_ntz"
    t = dt.datetime(2024, 3, 1)
    rows = [(1, t, t), (1, t, t), (2, t, t + dt.timedelta(days=2)), (3, t, t + dt.timedelta(seconds=86400))]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/b1")
    base = fresh_path(spark, "views-out")
    views = stream_files(spark, f"{folder}/b1", schema)
    unique = jobs.dedupe_stream(views, f"{base}/d", f"{base}/ck1")
    assert sorted(r["view_id"] for r in unique.collect()) == [1, 2, 3]
    main, late = jobs.quarantine_late(stream_files(spark, f"{folder}/b1", schema), f"{base}/r", f"{base}/ck2")
    assert sorted(r["view_id"] for r in main.collect()) == [1, 1, 3]
    assert [r["view_id"] for r in late.collect()] == [2]
    assert main.where(F.col("view_id") == 2).count() == 0


def test_text_line_stream_counts_words_per_batch(spark):
    from tablewright.operators.aggregates import word_count
    from tablewright.streaming.sources import run_to_end, stream_lines

    folder = fresh_path(spark, "text-in")
    spark.createDataFrame([("a b a",), ("",), ("b",)], "value string").coalesce(1).write.text(folder)
    lines = stream_lines(spark, "text", path=folder)
    base = fresh_path(spark, "text-out")
    seen = {}

    def handle(batch, batch_id):
        for row in word_count(batch).collect():
            seen[row["word"]] = row["n"]

    run_to_end(lines.writeStream.foreachBatch(handle), f"{base}/ck")
    assert seen == {"a": 2, "b": 2, "": 1}


def test_standalone_top_shows_job(spark, tiny_dir):
    from tablewright.plans import views

    out = fresh_path(spark, "top-shows-out")
    views.main(["--input", f"{tiny_dir}/show_views.parquet", "--output", out])
    written = spark.read.parquet(out)
    expected = views.top_shows_per_country(spark, tiny_dir)
    assert written.count() == expected.count() > 0


def test_empty_stream_gives_empty_results(spark):
    folder = fresh_path(spark, "empty-in")
    os.makedirs(folder)
    base = fresh_path(spark, "empty-out")
    counts = jobs.batch_word_counts(_lines(spark, folder), f"{base}/c", f"{base}/raw", f"{base}/ck")
    assert counts.count() == 0


def _add_rows(spark, folder: str, rows, schema: str, stamp: int) -> None:
    """One more file in ``folder``, which a stream with one file per batch reads as the next batch."""
    os.makedirs(folder, exist_ok=True)
    part = fresh_path(spark, "part")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(part)
    name = next(f for f in os.listdir(part) if f.endswith(".parquet"))
    target = os.path.join(folder, f"rows-{stamp}.parquet")
    os.replace(os.path.join(part, name), target)
    os.utime(target, (1_700_000_000 + stamp, 1_700_000_000 + stamp))


def test_views_out_of_time_order_are_all_kept(spark):
    folder = fresh_path(spark, "views-unordered")
    schema = "view_id bigint, show string, viewed_at timestamp_ntz, logged_at timestamp_ntz"
    for stamp, day in enumerate([20, 3, 28, 3, 11]):
        at = dt.datetime(2024, 1, day)
        _add_rows(spark, folder, [(day, "Tide", at, at)], schema, stamp)
    views = stream_files(spark, folder, schema, max_files_per_trigger=1)
    base = fresh_path(spark, "views-unordered-out")
    assert sorted(r["view_id"] for r in jobs.dedupe_stream(views, f"{base}/v", f"{base}/ck1").collect()) == [3, 11, 20, 28]
    assert sorted(r["n_views"] for r in jobs.hourly_show_counts(views, f"{base}/h", f"{base}/ck2").collect()) == [1, 1, 1, 1]


def test_upserts_keep_the_newest_change_over_batches_and_streams(spark):
    schema = "emp_id bigint, salary int, updated_at timestamp_ntz"
    base = fresh_path(spark, "upserts")
    write_snapshot(spark.createDataFrame([(1, 10, None), (2, 20, None)], schema), f"{base}/table")
    at = lambda day: dt.datetime(2024, 1, day)
    for stamp, row in enumerate([(1, 11, at(5)), (1, 12, at(9)), (1, 13, at(7)), (3, 30, at(1))]):
        _add_rows(spark, f"{base}/one", [row], schema, stamp)
    _add_rows(spark, f"{base}/two", [(2, 21, at(2))], schema, 0)

    def run(name):
        changes = stream_files(spark, f"{base}/{name}", schema, max_files_per_trigger=1)
        out = jobs.upsert_stream(changes, f"{base}/table", ["emp_id"], "updated_at", f"{base}/ck-{name}", schema)
        return {r["emp_id"]: r["salary"] for r in out.collect()}

    assert run("one") == {1: 12, 2: 20, 3: 30}
    assert run("two") == {1: 12, 2: 21, 3: 30}
    assert run("one") == {1: 12, 2: 21, 3: 30}


def test_tables_stored_as_folders_are_streamed_whole(spark, tiny_dir):
    folder = fresh_path(spark, "tables")
    for name in ("socket_lines", "show_views"):
        spark.read.parquet(f"{tiny_dir}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for job in (streams.stream_running_word_totals, streams.stream_dedupe_views):
        assert job(spark, folder).count() == job(spark, tiny_dir).count() > 0
