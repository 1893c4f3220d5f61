"""Versioned tables as immutable Parquet snapshots, readable by version number.

Layout under a table root:

* ``<root>/v000000-<attempt>``, ``<root>/v000001-<attempt>``, ... - one full copy of the
  table per version, each written once by a Spark job into a folder of its own attempt
  and never modified.
* ``<root>/commits/version=<N>`` - a one-row record written after version N's data is
  complete (commit time, data folder, optional batch id). Readers only see committed
  versions, so a job that dies mid-write leaves nothing visible, and a retry writes a
  new attempt folder instead of tripping over the abandoned one.

This is a single-writer convention for plain Parquet folders; it does not coordinate
concurrent writers and it rewrites the whole table per version. Replacing the content
never overwrites the only copy: the new version is a new folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.tables.layout import write_by_value

COMMIT_SCHEMA = "committed_at TIMESTAMP, batch_id STRING, location STRING, version INT"

_WRITTEN: set[str] = set()


def written_this_run() -> frozenset[str]:
    """Version folders written by this process; upkeep deletes nothing else."""
    return frozenset(_WRITTEN)


def _attempt_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v{version:06d}-{uuid.uuid4().hex[:8]}"


def version_path(spark: SparkSession, root: str, version: int) -> str:
    """Data folder of a committed version."""
    row = history(spark, root).where(F.col("version") == version).select("location").first()
    if row is None:
        raise ValueError(f"no committed version {version} at {root}")
    return row["location"]


def _commits_path(root: str) -> str:
    return f"{root.rstrip('/')}/commits"


def history(spark: SparkSession, root: str) -> DataFrame:
    """(committed_at, batch_id, location, version) of every committed version (empty if none)."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(_commits_path(root))
    except AnalysisException:
        return spark.createDataFrame([], COMMIT_SCHEMA)


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Number of the newest committed version, or None for a table that does not exist."""
    row = history(spark, root).agg(F.max("version").alias("v")).first()
    return None if row is None or row["v"] is None else int(row["v"])


def batch_committed(spark: SparkSession, root: str, batch_id: str) -> bool:
    """Whether a version tagged with ``batch_id`` exists (used to make replays no-ops)."""
    return history(spark, root).where(F.col("batch_id") == batch_id).limit(1).count() > 0


def write_snapshot(
    df: DataFrame,
    root: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
    num_files: int | None = None,
    batch_id: str | None = None,
) -> int:
    """Writes ``df`` as the next version of the table at ``root`` and returns its number.

    ``mode="errorifexists"`` refuses to write when the table already has a version;
    ``"overwrite"`` adds a new version that replaces the content while older versions
    stay readable. ``num_files`` fixes the number of write tasks (files per partition
    value are at most that); ``partition_by`` lays the version out by those columns.
    """
    spark = df.sparkSession
    current = latest_version(spark, root)
    if current is not None and mode in ("error", "errorifexists"):
        raise FileExistsError(f"table at {root} already exists (version {current})")
    version = 0 if current is None else current + 1
    out = df.repartition(num_files) if num_files else df
    location = _attempt_path(root, version)
    if partition_by:
        write_by_value(out, location, partition_by)
    else:
        out.write.mode("errorifexists").parquet(location)
    _WRITTEN.add(location)
    commit = spark.range(1).select(
        F.current_timestamp().alias("committed_at"),
        F.lit(batch_id).cast("string").alias("batch_id"),
        F.lit(location).alias("location"),
    )
    commit.coalesce(1).write.mode("errorifexists").parquet(f"{_commits_path(root)}/version={version}")
    return version


def read_version(spark: SparkSession, root: str, version: int, schema=None) -> DataFrame:
    """The table as of ``version`` (counted from 0); fails for an uncommitted version."""
    location = version_path(spark, root, version)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(location)


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """The current content of the table."""
    version = latest_version(spark, root)
    if version is None:
        raise ValueError(f"no table at {root}")
    return read_version(spark, root, version, schema)


def append_widening(df: DataFrame, root: str, schema=None) -> int:
    """Appends ``df``, which may have further columns, as a new version and returns its number.

    Rows stored before read NULL in the new columns; the version before keeps its own columns."""
    stored = read_latest(df.sparkSession, root, schema)
    return write_snapshot(stored.unionByName(df, allowMissingColumns=True), root, mode="overwrite")
