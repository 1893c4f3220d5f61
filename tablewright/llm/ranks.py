"""Numbering rows within groups without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, group: str, key: str, into: str, buckets: int = 64) -> DataFrame:
    """Add ``into``: gapless numbers from 0 within each ``group``, in no particular order.

    Each group is dealt into ``buckets`` by a hash of ``key``; rows are ordered inside a bucket
    only, and a running total of the bucket sizes gives every bucket its first number, so a group
    with a third of all rows is spread over many tasks.
    """
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(group, "_bucket")
        .agg(F.count("*").alias("_n"))
        .withColumn("_first", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .drop("_n")
    )
    inside = Window.partitionBy(group, "_bucket").orderBy(key)
    return (
        dealt.withColumn("_row", F.row_number().over(inside) - 1)
        .join(starts, [group, "_bucket"])
        .withColumn(into, (F.col("_first") + F.col("_row")).cast("long"))
        .drop("_bucket", "_first", "_row")
    )
