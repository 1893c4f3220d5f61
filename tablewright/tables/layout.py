"""Partitioned Parquet layouts, file inventories and compaction sizing.

How rows are spread over write tasks decides the files per partition value:

* by the partition columns - one task, so one file, per value (a hot value makes one big
  task and file);
* round-robin over n tasks - even tasks, up to n files per value;
* by the partition columns plus a stable salt of b buckets - a hot value is spread over
  up to b tasks and files, and the same row always lands in the same bucket, so a retried
  task or a rerun writes the same grouping.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.session import cut_lineage

GIBIBYTE = 1 << 30
OPEN_FILES = 128
ROW_GROUP_BYTES = 8 << 20
NULL_PARTITION_DIR = "__HIVE_DEFAULT_PARTITION__"


def write_by_value(df: DataFrame, path: str, cols: Sequence[str], mode: str = "errorifexists") -> str:
    """Writes each task's rows to one file per value of ``cols``, without sorting them by value first.

    Sorting would hold all rows of a task in memory, and a hot value or a fixed number of tasks makes
    these grow with the table. Instead a task keeps a file open for each of its values; only if there
    are more than ``OPEN_FILES`` does it sort the rows that remain. Small row groups bound what the
    open files buffer."""
    conf, key = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(key, None)
    conf.set(key, str(OPEN_FILES))
    try:
        df.write.mode(mode).option("parquet.block.size", ROW_GROUP_BYTES).partitionBy(*cols).parquet(path)
    finally:
        if before is None:
            conf.unset(key)
        else:
            conf.set(key, before)
    return path


def write_partitioned(df: DataFrame, path: str, cols: Sequence[str], mode: str = "errorifexists") -> str:
    """One data file per partition value: rows are hash-partitioned by ``cols`` first."""
    return write_by_value(df.repartition(*cols), path, cols, mode)


def write_round_robin(df: DataFrame, path: str, cols: Sequence[str], n: int = 5, mode: str = "errorifexists") -> str:
    """Rows spread evenly over ``n`` tasks regardless of content; up to ``n`` files per value."""
    return write_by_value(df.repartition(n), path, cols, mode)


def stable_salt(df: DataFrame, buckets: int):
    """Bucket in [0, buckets) from a hash of all of the row's own values."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets))


def write_salted(
    df: DataFrame, path: str, cols: Sequence[str], max_files: int = 100, mode: str = "errorifexists"
) -> str:
    """Each partition value spread over at most ``max_files`` files by a stable salt."""
    salted = df.withColumn("__salt", stable_salt(df, max_files))
    return write_by_value(salted.repartition(*cols, "__salt").drop("__salt"), path, cols, mode)


def _unescape_partition_value(raw):
    """Partition folder text back to the value Spark wrote (percent escapes; NULL marker)."""
    decoded = F.url_decode(F.regexp_replace(raw, r"\+", "%2B"))
    return F.when(raw == NULL_PARTITION_DIR, F.lit(None).cast("string")).otherwise(decoded)


def file_inventory(spark: SparkSession, path: str, partition_cols: Sequence[str] = ()) -> DataFrame:
    """One row per data file under ``path``: full path, size in bytes and partition values
    read from the folder names (NULL for the NULL partition). Marker and metadata files
    are skipped; file contents are not read."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))
    )
    cols = [F.col("path")]
    for c in partition_cols:
        raw = F.regexp_extract(F.col("path"), rf"/{c}=([^/]*)/", 1)
        cols.append(_unescape_partition_value(raw).alias(c))
    return files.select(*cols, "size_bytes", "modified_at")


def files_per_partition(spark: SparkSession, path: str, col: str, schema) -> DataFrame:
    """Per value of partition column ``col``: data files and rows, read back from ``path``.

    Rows are counted from the table read with the declared ``schema`` (so values keep
    their text form), files from the inventory; NULL is a value of its own.
    """
    rows = spark.read.schema(schema).parquet(path).groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))
    files = file_inventory(spark, path, [col]).groupBy(col).agg(F.count(F.lit(1)).alias("n_files"))
    return files.join(rows, files[col].eqNullSafe(rows[col]), "full_outer").select(
        F.coalesce(files[col], rows[col]).alias(col),
        F.coalesce(F.col("n_files"), F.lit(0)).cast("long").alias("n_files"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
    )


def target_file_count(files: DataFrame, target_bytes: int = GIBIBYTE) -> DataFrame:
    """(total_bytes, target_files): max(1, floor(total bytes / target)) over an inventory."""
    total = F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long")
    return files.agg(total.alias("total_bytes")).select(
        "total_bytes",
        F.greatest(F.lit(1).cast("long"), F.call_function("div", F.col("total_bytes"), F.lit(target_bytes).cast("long"))).alias("target_files"),
    )


def _partition_keys(spark: SparkSession, path: str) -> list[list[str]]:
    """Distinct lists of partition column names found in the data file paths of a table,
    looking only below the table's own folder."""
    anchor = re.escape(path.rstrip("/").split("/")[-1])
    below = F.regexp_extract(F.col("path"), rf"/{anchor}/(.*)$", 1)
    files = file_inventory(spark, path).select(
        F.regexp_extract_all(F.concat(F.lit("/"), below), F.lit(r"/([^/=]+)=[^/]*"), F.lit(1)).alias("keys")
    )
    return [list(r["keys"]) for r in files.distinct().limit(10).collect()]


def append_evolving(df: DataFrame, path: str, partition_by: list[str]) -> DataFrame:
    """Appends ``df`` (which may add columns) to the partitioned table at ``path`` and reads
    the table back with the widened schema; old rows read NULL in new columns.

    The append must use the table's partition layout: Parquet readers silently drop files
    written outside it, so a mismatch is refused before anything is written.
    """
    spark = df.sparkSession
    layouts = _partition_keys(spark, path)
    if any(keys != list(partition_by) for keys in layouts):
        raise ValueError(f"table at {path} is partitioned by {layouts}, not {list(partition_by)}")
    existing = spark.read.option("mergeSchema", "true").parquet(path)
    # Partition values are stored as text in folder names; their type is the one that df gives them.
    typed = existing.withColumns({c: F.col(c).cast(df.schema[c].dataType) for c in partition_by})
    merged = typed.unionByName(df, allowMissingColumns=True).schema
    df.write.mode("append").partitionBy(*partition_by).parquet(path)
    return spark.read.schema(merged).option("mergeSchema", "true").parquet(path)


def add_missing(delivery: DataFrame, path: str, partition: str, schema: str) -> DataFrame:
    """Adds each distinct delivered row that the table at ``path`` does not hold yet; returns those rows.

    Only the partitions that the delivery touches are read and extended; all other files stay as they
    are. The same delivery again, also after a write that broke off, adds only what is still missing.
    Which partitions a delivery touches is listed by Spark's driver."""
    spark = delivery.sparkSession
    touched = [row[0] for row in delivery.select(partition).distinct().collect()]
    named = F.col(partition).isin([value for value in touched if value is not None])
    stored = spark.read.schema(schema).parquet(path).where(named | F.col(partition).isNull() if None in touched else named)
    missing = cut_lineage(delivery.subtract(stored.select(*delivery.columns)), "missing-rows")
    missing.hint("rebalance", F.col(partition)).write.mode("append").partitionBy(partition).parquet(path)
    return missing
