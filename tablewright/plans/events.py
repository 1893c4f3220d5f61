"""Jobs over the ``events`` table: earlier events, simultaneous activity and free-form properties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.documents import parse_objects, top_level_fields
from tablewright.operators.timelines import as_of_join, interval_join
from tablewright.operators.windows import sessions
from tablewright.plans.tables import load
from tablewright.session import fresh_path

SESSION_GAP_SECONDS = 1800


def latest_other_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event with the same user's latest earlier event of another type.

    Of events at the same time the one with the highest id counts, then the last type. An event
    without user, time or type has no prior event and is never one.
    """
    events = load(spark, data_dir, "events").select("event_id", "user_id", "ts", "event_type")
    with_prior = as_of_join(events, "user_id", "ts", ties=["event_id"], unlike="event_type")
    return with_prior.select(
        *events.columns,
        F.col("prior.event_id").alias("prior_id"),
        F.col("prior.ts").alias("prior_ts"),
        F.col("prior.event_type").alias("prior_type"),
    )


LATEST_OTHER_EVENT_SQL = """
SELECT e.event_id, e.user_id, e.ts, e.event_type,
       p.event_id AS prior_id, p.ts AS prior_ts, p.event_type AS prior_type
FROM events e LEFT JOIN LATERAL (
  SELECT event_id, ts, event_type FROM events o
  WHERE o.user_id = e.user_id AND o.ts < e.ts AND o.event_type <> e.event_type
  ORDER BY o.ts DESC, o.event_id DESC, o.event_type DESC LIMIT 1
) p ON TRUE
"""


def events_in_other_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event with the sessions of other users that were under way at its time.

    A session is a run of one user's events with at most 30 minutes between neighbours.
    """
    events = load(spark, data_dir, "events").select("event_id", "user_id", "ts").dropna().distinct()
    active = sessions(events, "user_id", "ts", SESSION_GAP_SECONDS).select(
        F.col("user_id").alias("other_user"),
        F.col("session_start").alias("started_at"),
        F.col("session_end").alias("ended_at"),
    )
    return interval_join(events, active, "ts", "started_at", "ended_at").where("user_id <> other_user")


USER_SESSIONS_SQL = """
WITH g AS (
  SELECT user_id, event_id, ts, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS last_ts
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), s AS (
  SELECT *, sum(CASE WHEN last_ts IS NULL OR ts - last_ts > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
    OVER (PARTITION BY user_id ORDER BY ts) AS session_no FROM g
)
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, count(DISTINCT event_id) AS n_events
FROM s GROUP BY user_id, session_no
"""

EVENTS_IN_OTHER_SESSIONS_SQL = (
    "WITH active AS (" + USER_SESSIONS_SQL + """),
e AS (SELECT DISTINCT event_id, user_id, ts FROM events
      WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL)
SELECT e.event_id, e.user_id, e.ts, a.user_id AS other_user, a.started_at, a.ended_at
FROM e JOIN active a ON e.ts BETWEEN a.started_at AND a.ended_at AND a.user_id <> e.user_id
"""
)


def parse_event_props(spark: SparkSession, data_dir: str, quarantine: str) -> DataFrame:
    """The typed top-level fields of all events' properties; documents that are not exactly one JSON
    object are written unchanged, with their event, to ``quarantine``."""
    events = load(spark, data_dir, "events").select("event_id", "props").where("props is not null")
    parsed = parse_objects(events, "props")
    parsed.where("document is null").select("event_id", "props").write.parquet(quarantine)
    return top_level_fields(parsed, "event_id")


def event_props_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per event and top-level field of its properties, with bad documents kept aside."""
    return parse_event_props(spark, data_dir, fresh_path(spark, "bad-props"))


EVENT_PROPS_FIELDS_SQL = """
WITH f AS (
  SELECT event_id, unnest(json_keys(props)) AS field, props FROM events WHERE json_type(props) = 'OBJECT'
), v AS (
  SELECT event_id, field, json_extract(props, '$."' || field || '"') AS value FROM f
), t AS (SELECT *, json_type(value) AS type FROM v)
SELECT event_id, field,
  CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(type)
       ELSE 'number' END AS kind,
  CASE WHEN type = 'VARCHAR' THEN value ->> '$' END AS text,
  CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(value AS DOUBLE) END AS number,
  CASE WHEN type = 'BOOLEAN' THEN CAST(value AS BOOLEAN) END AS flag,
  CASE WHEN type IN ('ARRAY', 'OBJECT') THEN CAST(value AS VARCHAR) END AS nested
FROM t
"""
