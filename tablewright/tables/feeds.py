"""Row changes between the versions of a table, stored as a table, and totals kept up to date from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.tables.snapshots import batch_committed, history, read_latest, read_version, write_snapshot


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each distinct row whose number of copies differs, with ``change``: how many more ``after`` has."""
    both = before.withColumn("change", F.lit(-1)).unionByName(after.withColumn("change", F.lit(1)))
    return both.groupBy(*before.columns).agg(F.sum("change").alias("change")).where("change <> 0")


def store_changes(spark: SparkSession, root: str, feed: str, schema: str) -> None:
    """Brings the change table at ``feed`` up to the last version of the table at ``root``.

    Each version is stored once, as the changes since the one before; the first as all its rows.
    """
    versions = sorted(r["version"] for r in history(spark, root).select("version").collect())
    nothing = spark.createDataFrame([], schema)
    for before, version in zip([None, *versions], versions):
        if not batch_committed(spark, feed, f"version-{version}"):
            old = nothing if before is None else read_version(spark, root, before, schema)
            changes = row_changes(old, read_version(spark, root, version, schema))
            write_snapshot(changes, feed, mode="overwrite", batch_id=f"version-{version}")


def update_totals(spark: SparkSession, feed: str, totals: str, by: str, value: str, schema: str) -> DataFrame:
    """Row counts and sums per ``by`` for every version, kept at ``totals`` from stored changes only.

    Returns ``version``, ``by``, ``n_rows``, ``n_known`` (rows with a ``value``) and ``total`` (their
    sum, NULL if there are none). The totals of a version are those of the one before plus its
    changes; a set of changes that was applied before, also in an earlier run, is not applied again.
    A group without rows is absent.
    """
    key_type = spark.createDataFrame([], schema).schema[by].dataType.simpleString()
    stored = f"`{by}` {key_type}, n_rows BIGINT, n_known BIGINT, total BIGINT"
    sets = sorted(history(spark, feed).select("version", "batch_id").collect())
    for number, name in sets:
        if batch_committed(spark, totals, name):
            continue
        copies = F.col("change")
        known = F.when(F.col(value).isNotNull(), copies).otherwise(0)
        now = (
            read_version(spark, feed, number, f"{schema}, change BIGINT")
            .groupBy(by)
            .agg(
                F.sum(copies).alias("n_rows"),
                F.sum(known).alias("n_known"),
                F.sum(F.coalesce(F.col(value).cast("long") * copies, F.lit(0))).alias("total"),
            )
        )
        if number:
            last = read_latest(spark, totals, stored)
            now = last.union(now).groupBy(by).agg(*[F.sum(c).alias(c) for c in ("n_rows", "n_known", "total")])
        write_snapshot(now.where("n_rows > 0"), totals, mode="overwrite", batch_id=name)
    parts = [
        read_version(spark, totals, number, stored).select(
            F.lit(int(name.rpartition("-")[2])).alias("version"),
            by,
            "n_rows",
            "n_known",
            F.when(F.col("n_known") > 0, F.col("total")).alias("total"),
        )
        for number, name in sets
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out
