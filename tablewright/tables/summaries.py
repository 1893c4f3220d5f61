"""Daily distinct-count summaries, stored as a table and combined for any period of days."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.tables.snapshots import batch_committed, latest_version, read_latest, write_snapshot

#: A summary has at most 2**13 one-byte registers; its estimates have a standard error of about 1 %.
REGISTER_BITS = 13
SCHEMA = "day DATE, seen BINARY"


def add_delivery(rows: DataFrame, root: str, delivery: str, day: str, member: str) -> None:
    """Adds the distinct ``member`` values of each ``day`` of ``rows`` to the summaries at ``root``.

    Only the new rows are read; their summaries are merged with the stored ones, one row per day,
    into a new version. A ``delivery`` that was added before changes nothing. NULL members are left
    out, but their day is known; rows without a day are left out.
    """
    spark = rows.sparkSession
    if batch_committed(spark, root, delivery):
        return
    new = (
        rows.where(F.col(day).isNotNull())
        .groupBy(F.col(day).alias("day"))
        .agg(F.hll_sketch_agg(member, F.lit(REGISTER_BITS)).alias("seen"))
    )
    if latest_version(spark, root) is not None:
        both = read_latest(spark, root, SCHEMA).union(new)
        new = both.groupBy("day").agg(F.hll_union_agg("seen").alias("seen"))
    write_snapshot(new, root, mode="overwrite", batch_id=delivery)


def rolling_distinct(spark: SparkSession, root: str, periods: Mapping[str, int]) -> DataFrame:
    """For every stored day the estimated distinct members of the last so many days, that day included.

    ``periods`` names a column for each number of days. Only summaries are read: one row per day.
    """
    stored = read_latest(spark, root, SCHEMA)
    longest = max(periods.values())
    ahead = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(longest - 1)), lambda n: F.date_add("day", n)))
    lent = stored.select("seen", ahead.alias("age", "day"))
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < days, F.col("seen")))).cast("double").alias(name)
        for name, days in periods.items()
    ]
    return lent.join(stored.select("day"), "day").groupBy("day").agg(*estimates)
