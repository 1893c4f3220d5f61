"""Table upkeep: compaction into fewer files and expiry (vacuum) of old versions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.session import cut_lineage, fresh_path
from tablewright.tables.layout import GIBIBYTE, file_inventory
from tablewright.tables.snapshots import (
    history,
    read_latest,
    write_snapshot,
    written_this_run,
)


def compact(
    spark: SparkSession,
    root: str,
    num_files: int | None = 1,
    partition_by: Sequence[str] = (),
    schema=None,
) -> int:
    """Rewrites the latest version as a new version with the same rows in fewer files.

    Without ``partition_by`` the rows go to exactly ``num_files`` files. With it, rows are
    hash-partitioned by those columns so each value is written by one task: one file per
    partition value. The previous version stays readable until expired.
    """
    current = read_latest(spark, root, schema)
    if partition_by:
        return write_snapshot(current.repartition(*partition_by), root, mode="overwrite", partition_by=partition_by)
    return write_snapshot(current, root, mode="overwrite", num_files=num_files)


def compact_to_size(spark: SparkSession, root: str, col: str, schema, target_bytes: int = GIBIBYTE) -> int:
    """Rewrites the latest version, partitioned by ``col``, with as many files per value as its size
    asks for: max(1, floor(bytes / ``target_bytes``)), each with an equal share of the rows.

    A row's place among the rows of its value is known from its file and its position there, so the
    rows are shuffled once, each file's rows to a task of their own. The list of old files, with one row
    for each, goes to every task; only counts per file and per value are ranked."""
    current = read_latest(spark, root, schema)
    located = current.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = current.groupBy(col, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_bytes")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    value = Window.partitionBy(col)
    earlier = value.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = cut_lineage(files.select(
        col, "_file",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_n").over(value).alias("_rows"),
        F.greatest(F.lit(1), F.floor(F.sum("_bytes").over(value) / target_bytes)).cast("long").alias("_files"),
    ), "file-shares")
    values = files.select(col, "_files").distinct()
    preceding = Window.orderBy(col).rowsBetween(Window.unboundedPreceding, -1)
    first = values.select(F.col(col).alias("_value"), F.coalesce(F.sum("_files").over(preceding), F.lit(0)).alias("_first"))
    shares = files.join(first, F.col(col).eqNullSafe(F.col("_value"))).drop(col, "_value")
    total = values.agg(F.coalesce(F.sum("_files"), F.lit(1))).first()[0]
    place = F.call_function("div", (F.col("_before") + F.col("_row")) * F.col("_files"), F.col("_rows"))
    target = (F.col("_first") + place).cast("int").alias("_target")
    placed = located.join(F.broadcast(shares), "_file").select(*current.columns, target).repartitionById(total, "_target")
    return write_snapshot(placed.select(*current.columns), root, mode="overwrite", partition_by=[col])


def expired_versions(spark: SparkSession, root: str, retain_hours: float, as_of: dt.datetime) -> DataFrame:
    """(version) of versions superseded at least ``retain_hours`` before ``as_of``.

    Version v is expired when version v + 1 exists and committed at or before
    ``as_of - retain_hours``; the latest version never is.
    """
    commits = history(spark, root).select("version", "committed_at")
    cutoff = F.lit(as_of - dt.timedelta(hours=retain_hours)).cast("timestamp")
    successor = commits.select((F.col("version") - 1).alias("version"), F.col("committed_at").alias("next_at"))
    return commits.join(successor, "version", "inner").where(F.col("next_at") <= cutoff).select("version")


def expire_snapshots(
    spark: SparkSession,
    root: str,
    retain_hours: float,
    as_of: dt.datetime,
    dry_run: bool = True,
) -> DataFrame:
    """Lists (version, path) of the data files of expired versions; deletes them when
    ``dry_run`` is False. Only whole version folders that this process wrote itself are
    removed (anything else makes the call fail before deleting); the latest version and
    all others stay readable. The list of deleted files is written to the working folder
    before anything is deleted and is returned from there; only the (few) expired
    version folders reach the driver."""
    expired = expired_versions(spark, root, retain_hours, as_of).join(
        history(spark, root).select("version", "location"), "version"
    )
    raw = F.regexp_extract("path", r"/(v[0-9]{6}-[0-9a-f]+)/", 1)
    files = file_inventory(spark, root).select(raw.alias("folder"), "path").where(F.col("folder") != "")
    folders = expired.select(
        "version", F.regexp_extract("location", r"(v[0-9]{6}-[0-9a-f]+)$", 1).alias("folder")
    )
    listed = files.join(folders, "folder", "inner").select("version", "path")
    if dry_run:
        return listed
    doomed = [row["location"] for row in expired.select("location").collect()]
    foreign = [p for p in doomed if p not in written_this_run()]
    if foreign:
        raise PermissionError(f"refusing to delete versions not written by this run: {foreign}")
    report_path = fresh_path(spark, "expired-files")
    listed.write.mode("errorifexists").parquet(report_path)
    for path in doomed:
        _delete_tree(spark, path)
    return spark.read.schema("version int, path string").parquet(report_path)


def _delete_tree(spark: SparkSession, path: str) -> None:
    """Removes one folder through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)
