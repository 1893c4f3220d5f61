"""Sorting, n-th value per group and top-k per group.

Top-k queries aggregate first and rank the (small) aggregated rows, and they filter
directly on the rank so Spark can apply its per-task group limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, *cols) -> DataFrame:
    """Global sort (range-partitioned, then sorted within each partition)."""
    return df.orderBy(*cols)


def _nth_ranked(df: DataFrame, by: Sequence[str], col: str, n: int, order, out: str) -> DataFrame:
    """Rows whose rank (gaps after ties) of ``col`` within ``by`` is exactly ``n``.

    Rows are counted per (group, value) with partial aggregation; ranks come from running
    counts over that small table of distinct values, and the rows holding the value of
    rank ``n`` are picked with a join on a (group, value) struct, so NULLs match NULLs.
    No group is sorted row by row, however many rows or ties it has.
    """
    key = F.struct(*[F.col(b).alias(f"k{i}") for i, b in enumerate(by)], F.col(col).alias("v"))
    counts = df.groupBy(key.alias("__key")).agg(F.count(F.lit(1)).alias("__cnt"))
    part = F.struct(*[F.col(f"__key.k{i}") for i in range(len(by))])
    w = Window.partitionBy(part).orderBy(order(F.col("__key.v"))).rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.select("__key", (F.coalesce(F.sum("__cnt").over(w), F.lit(0)) + 1).alias("__rank"))
    chosen = ranked.where(F.col("__rank") == n).select("__key")
    return df.withColumn("__key", key).join(chosen, "__key").drop("__key").withColumn(out, F.lit(n))


def nth_lowest(df: DataFrame, by: Sequence[str], col: str, n: int = 2, out: str = "rank") -> DataFrame:
    """Rows whose ascending rank of ``col`` within ``by`` is exactly ``n`` (gaps after ties,
    NULLs first). A tie across rank ``n`` leaves nothing."""
    return _nth_ranked(df, by, col, n, lambda c: c.asc_nulls_first(), out)


def nth_highest(df: DataFrame, by: Sequence[str], col: str, n: int = 2, out: str = "rank") -> DataFrame:
    """Rows whose descending rank of ``col`` within ``by`` is exactly ``n`` (NULLs last)."""
    return _nth_ranked(df, by, col, n, lambda c: c.desc_nulls_last(), out)


def dense_top_k(
    counts: DataFrame, by: Sequence[str], metric: str, k: int, out: str = "rank"
) -> DataFrame:
    """Rows of ``counts`` whose dense rank of ``metric`` (highest first) within ``by`` is at
    most ``k``; every tie is kept."""
    w = Window.partitionBy(*by).orderBy(F.col(metric).desc())
    return counts.withColumn(out, F.dense_rank().over(w)).where(F.col(out) <= k)


def top_k_by_count(
    df: DataFrame,
    by: Sequence[str],
    item: str,
    counted: str,
    k: int = 2,
    carry: Sequence[str] = (),
    count_out: str = "n",
    rank_out: str = "rank",
) -> DataFrame:
    """Most frequent items per group, with their count and dense rank; ties all kept.

    The count is the number of non-NULL ``counted`` values per (by, item); ``carry``
    columns never split that count but each distinct carried value gets its own output
    row. One scan: rows are counted per (by, item, carry) with map-side partial counts,
    the pair total is summed over the carried values, and the top-k filter applies to
    that small aggregated table. NULL keys form their own groups.
    """
    keys = [*by, item]
    finest = df.groupBy(*keys, *carry).agg(F.count(counted).alias("_n"))
    if carry:
        pair_total = F.sum("_n").over(Window.partitionBy(*keys))
        counted_rows = finest.select(*keys, *carry, pair_total.alias(count_out))
    else:
        counted_rows = finest.withColumnRenamed("_n", count_out)
    return dense_top_k(counted_rows, by, count_out, k, rank_out).select(
        *carry, *keys, count_out, rank_out
    )


def top_k_distinct(
    df: DataFrame,
    by: Sequence[str],
    item: str,
    counted: str,
    k: int,
    count_out: str = "n",
    rank_out: str = "rank",
) -> DataFrame:
    """Top-k items per group by the number of distinct non-NULL ``counted`` values.

    ``count_distinct`` is planned as a (group, item, value) aggregation that Spark
    pre-aggregates on each task, then counted per (group, item); repeated rows cannot
    raise a count. Items with a zero count drop.
    """
    pairs = (
        df.where(F.col(counted).isNotNull())
        .groupBy(*by, item)
        .agg(F.count_distinct(counted).alias(count_out))
    )
    return dense_top_k(pairs, by, count_out, k, rank_out)
