"""Streaming jobs bound to the standard tables: each reads a table's file as a stream
source and writes its sinks and checkpoint under a fresh folder of the working area."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.strings import token_count
from tablewright.plans.events import SESSION_GAP_SECONDS
from tablewright.plans.tables import SCHEMAS, load, table_path
from tablewright.session import fresh_path
from tablewright.streaming import activity, jobs
from tablewright.streaming.sources import is_folder, read_batches, stream_files
from tablewright.tables.snapshots import write_snapshot


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 200) -> DataFrame:
    """The table ``name`` of ``data_dir`` as a file stream with its declared schema.

    A table is a folder of files or one file. A stream cannot start at a file, so that one is picked
    by its name from the folder around it.
    """
    path = table_path(data_dir, name)
    if is_folder(spark, path):
        return stream_files(spark, path, SCHEMAS[name], max_files_per_trigger=max_files_per_trigger)
    return stream_files(spark, data_dir, SCHEMAS[name], f"{name}.parquet", max_files_per_trigger=max_files_per_trigger)


def socket_word_count_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per five-second arrival batch over the received lines, as a stream."""
    base = fresh_path(spark, "word-batches")
    lines = stream_table(spark, data_dir, "socket_lines")
    return jobs.batch_word_counts(lines, f"{base}/counts", f"{base}/raw", f"{base}/checkpoint")


SOCKET_WORD_COUNT_BATCHES_SQL = """
WITH t AS (
  SELECT to_timestamp(floor(epoch_us(arrived_at) / 5000000) * 5)::TIMESTAMP AS batch_start,
    unnest(CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM socket_lines
)
SELECT batch_start, word, count(*) AS n FROM t GROUP BY 1, 2
"""


def stream_batch_line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per five-second arrival batch: line, token and empty-line totals, by SQL per batch."""
    base = fresh_path(spark, "line-stats")
    lines = stream_table(spark, data_dir, "socket_lines")
    return jobs.batch_line_stats(lines, f"{base}/stats", f"{base}/checkpoint")


STREAM_BATCH_LINE_STATS_SQL = """
SELECT to_timestamp(floor(epoch_us(arrived_at) / 5000000) * 5)::TIMESTAMP AS batch_start,
  count(*) AS n_lines,
  CAST(sum(CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN 0
           ELSE len(string_split(rtrim(value, ' '), ' ')) END) AS BIGINT) AS n_tokens,
  count(*) FILTER (WHERE rtrim(value, ' ') = '') AS n_empty
FROM socket_lines GROUP BY 1
"""


def stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stream of received lines delivered to three outputs: the lines, their word counts and their
    line statistics. Per output: rows and tokens, read back from it."""
    base = fresh_path(spark, "fan-out")
    sinks = [
        (f"{base}/lines", lambda batch: batch),
        (f"{base}/word_counts", jobs.word_counts_by_arrival),
        (f"{base}/line_stats", jobs.line_stats_by_arrival),
    ]
    jobs.fan_out(stream_table(spark, data_dir, "socket_lines"), sinks, f"{base}/checkpoint")
    stats_schema = "batch_start TIMESTAMP_NTZ, n_lines BIGINT, n_tokens BIGINT, n_empty BIGINT"
    stored = {
        "lines": read_batches(spark, f"{base}/lines", SCHEMAS["socket_lines"]).select(token_count(F.col("value")).alias("n")),
        "word_counts": jobs.read_word_counts(spark, f"{base}/word_counts").select("n"),
        "line_stats": jobs.sum_line_stats(read_batches(spark, f"{base}/line_stats", stats_schema)).select(
            F.col("n_tokens").alias("n")
        ),
    }
    reports = [
        rows.agg(F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_tokens"))
        .select(F.lit(name).alias("sink"), "n_rows", "n_tokens")
        for name, rows in stored.items()
    ]
    return reduce(DataFrame.unionByName, reports)


STREAM_FAN_OUT_SQL = (
    "WITH w AS (" + SOCKET_WORD_COUNT_BATCHES_SQL + "), s AS (" + STREAM_BATCH_LINE_STATS_SQL + """)
SELECT 'lines' AS sink, (SELECT count(*) FROM socket_lines) AS n_rows, CAST(sum(n) AS BIGINT) AS n_tokens FROM w
UNION ALL SELECT 'word_counts', count(*), CAST(sum(n) AS BIGINT) FROM w
UNION ALL SELECT 'line_stats', count(*), CAST(sum(n_tokens) AS BIGINT) FROM s
"""
)


def stream_running_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word totals running across all batches of the received lines."""
    base = fresh_path(spark, "word-totals")
    lines = stream_table(spark, data_dir, "socket_lines")
    return jobs.running_word_totals(lines, f"{base}/totals", f"{base}/checkpoint")


def stream_hourly_show_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct views per viewing hour and show, updated as late events arrive."""
    base = fresh_path(spark, "hourly-shows")
    views = stream_table(spark, data_dir, "show_views")
    return jobs.hourly_show_counts(views, f"{base}/counts", f"{base}/checkpoint")


STREAM_HOURLY_SHOW_COUNTS_SQL = """
SELECT date_trunc('hour', viewed_at) AS hour, "show", count(DISTINCT view_id) AS n_views
FROM show_views GROUP BY 1, 2
"""


def stream_dedupe_views(spark: SparkSession, data_dir: str, delay: str = "1 day") -> DataFrame:
    """Each view id passed through once, appended to an output table.

    Views come in order of logging, so an id is remembered for ``delay`` after its logging time only."""
    base = fresh_path(spark, "views-dedupe")
    views = stream_table(spark, data_dir, "show_views")
    return jobs.dedupe_stream(views, f"{base}/views", f"{base}/checkpoint", delay)


STREAM_DEDUPE_VIEWS_SQL = "SELECT DISTINCT * FROM show_views"


def late_view_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """View events that pass validation (logged within a day of viewing)."""
    base = fresh_path(spark, "views-validated")
    views = stream_table(spark, data_dir, "show_views")
    main, _quarantine = jobs.quarantine_late(views, f"{base}/routed", f"{base}/checkpoint")
    return main


LATE_VIEW_QUARANTINE_SQL = """
SELECT * FROM show_views WHERE epoch_us(logged_at) - epoch_us(viewed_at) <= 86400000000
"""


STAFF_TARGET_SCHEMA = "emp_id BIGINT, emp_name STRING, salary INT, updated_at TIMESTAMP_NTZ"


def stream_staff_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employee table after merging the stream of employee changes batch by batch."""
    base = fresh_path(spark, "staff-upsert")
    root = f"{base}/table"
    target = load(spark, data_dir, "staff").select(
        "emp_id", "emp_name", "salary", F.lit(None).cast("timestamp_ntz").alias("updated_at")
    )
    write_snapshot(target, root)
    changes = stream_table(spark, data_dir, "staff_updates").select("emp_id", "emp_name", "salary", "updated_at")
    return jobs.upsert_stream(changes, root, ["emp_id"], "updated_at", f"{base}/checkpoint", STAFF_TARGET_SCHEMA)


STREAM_STAFF_UPSERT_SQL = """
SELECT s.emp_id,
  CASE WHEN u.emp_id IS NULL THEN s.emp_name ELSE u.emp_name END AS emp_name,
  CASE WHEN u.emp_id IS NULL THEN s.salary ELSE u.salary END AS salary,
  u.updated_at
FROM staff s LEFT JOIN staff_updates u ON u.emp_id = s.emp_id
UNION ALL
SELECT emp_id, emp_name, salary, updated_at FROM staff_updates u
WHERE NOT EXISTS (SELECT 1 FROM staff s WHERE s.emp_id = u.emp_id)
"""


def stream_scd2_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type 2 address history maintained from a stream of address updates."""
    base = fresh_path(spark, "address-stream")
    root = f"{base}/history"
    write_snapshot(load(spark, data_dir, "address_history"), root)
    updates = stream_table(spark, data_dir, "address_updates")
    return jobs.scd2_stream(updates, root, f"{base}/rejected", f"{base}/checkpoint", SCHEMAS["address_history"])


FOLLOW_UP_SECONDS = 3600


def stream_signup_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-ups with each purchase that the same user made within the hour after, as a join of two streams."""
    base = fresh_path(spark, "signup-purchases")
    signups = stream_table(spark, data_dir, "events").where("event_type = 'signup'")
    purchases = stream_table(spark, data_dir, "events").where("event_type = 'purchase'")
    return activity.follow_ups(
        signups.select("user_id", F.col("event_id").alias("signup_id"), F.col("ts").alias("signup_at")),
        purchases.select("user_id", F.col("event_id").alias("purchase_id"), F.col("ts").alias("purchase_at")),
        "user_id", "signup_at", "purchase_at", FOLLOW_UP_SECONDS, f"{base}/pairs", f"{base}/checkpoint",
    ).select("user_id", "signup_id", "purchase_id", "signup_at", "purchase_at")


STREAM_SIGNUP_PURCHASES_SQL = """
SELECT DISTINCT s.user_id, s.event_id AS signup_id, p.event_id AS purchase_id, s.ts AS signup_at, p.ts AS purchase_at
FROM events s JOIN events p ON p.user_id = s.user_id AND p.ts > s.ts AND p.ts <= s.ts + INTERVAL 1 HOUR
WHERE s.event_type = 'signup' AND p.event_type = 'purchase'
"""


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's sessions, written as they end after half an hour without an event, and those still open."""
    base = fresh_path(spark, "user-sessions")
    events = stream_table(spark, data_dir, "events")
    activity.keyed_sessions(
        events, "user_id", "event_id", "ts", f"{base}/ended", f"{base}/checkpoint", SESSION_GAP_SECONDS
    )
    return activity.all_sessions(spark, f"{base}/ended", f"{base}/checkpoint", "user_id")
