"""Window functions over a partition key, keeping every row.

Results that depend on the order of tied rows (row number, ntile, lag, lead) need a unique tie-breaker.
:func:`window_report` computes many of them at once so that rows are shuffled and sorted
once per distinct window shape.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.dates import epoch_micros, seconds_between


def _cols(items) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def _whole(by: Sequence[str]):
    return Window.partitionBy(*by)


def _ordered(by: Sequence[str], order):
    return Window.partitionBy(*by).orderBy(*_cols(order))


def window_report(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    tie_breaker: str | Sequence[str],
    ntile_buckets: int = 2,
    lag_offset: int = 1,
    lead_offset: int = 2,
) -> DataFrame:
    """All partition statistics and rankings of ``value`` within ``by`` in one pass.

    Adds max/min/avg/sum/count of non-NULL values over the whole partition; rank,
    dense_rank, percent_rank and cume_dist by ``value`` ascending (NULLs first); and
    row_number, ntile, lag and lead by (``value``, ``tie_breaker``). All windows share
    the partition key, so the rows are shuffled once.
    """
    v = F.col(value)
    whole = _whole(by)
    by_value = _ordered(by, [v.asc_nulls_first()])
    ties = [tie_breaker] if isinstance(tie_breaker, str) else list(tie_breaker)
    by_value_tie = _ordered(by, [v.asc_nulls_first(), *[F.col(t).asc_nulls_first() for t in ties]])
    return df.select(
        "*",
        F.max(v).over(whole).alias(f"max_{value}"),
        F.min(v).over(whole).alias(f"min_{value}"),
        F.avg(v).over(whole).alias(f"avg_{value}"),
        F.sum(v.cast("long")).over(whole).alias(f"sum_{value}"),
        F.count(v).over(whole).alias(f"n_{value}"),
        F.rank().over(by_value).alias("rank"),
        F.dense_rank().over(by_value).alias("dense_rank"),
        F.row_number().over(by_value_tie).alias("row_number"),
        F.ntile(ntile_buckets).over(by_value_tie).alias("ntile"),
        F.percent_rank().over(by_value).alias("percent_rank"),
        F.cume_dist().over(by_value).alias("cume_dist"),
        F.lag(v, lag_offset).over(by_value_tie).alias(f"lag_{value}"),
        F.lead(v, lead_offset).over(by_value_tie).alias(f"lead_{value}"),
    )


def window_report_by_groups(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    tie_breaker: str | Sequence[str],
    ntile_buckets: int = 2,
) -> DataFrame:
    """The columns of :func:`window_report` (lag 1 and lead 2) without sorting whole
    partitions.

    A partition key with few values (a department name) or one holding a large share of
    the rows would make one task sort all of its rows. Here the rows are shuffled once by
    (key, value) and only rows with an equal (key, value) are ordered against each other,
    by the tie-breaker; the same shuffle yields a count per (key, value), over which the
    small per-key running counts, ranks, neighbouring values and partition statistics are
    computed. Row number, ntile, lag and lead then follow arithmetically from the
    position within the tie group and the counts of the neighbouring groups. The
    (key, value) pair is one struct column, so NULLs group and join like other values.
    """
    ties = [tie_breaker] if isinstance(tie_breaker, str) else list(tie_breaker)
    v = F.col(value)
    keys = list(by)
    group_key = F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)], v.alias("v"))
    part_key = F.struct(*[F.col(f"__g.k{i}") for i in range(len(keys))])
    base = df.withColumn("__g", group_key)
    in_group = Window.partitionBy("__g").orderBy(*[F.col(t).asc_nulls_first() for t in ties])
    rows = base.withColumn("__pos", F.row_number().over(in_group))
    counts = rows.groupBy("__g").agg(F.count(F.lit(1)).alias("__cnt")).withColumn("__p", part_key)
    gv = F.col("__g.v")
    order = Window.partitionBy("__p").orderBy(gv.asc_nulls_first())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    groups = counts.select(
        "__g",
        "__p",
        "__cnt",
        F.coalesce(F.sum("__cnt").over(earlier), F.lit(0)).alias("__before"),
        F.row_number().over(order).alias("__dense"),
        F.lag(gv, 1).over(order).alias("__prev_v"),
        F.lead(gv, 1).over(order).alias("__next_v"),
        F.lead("__cnt", 1).over(order).alias("__next_cnt"),
        F.lead(gv, 2).over(order).alias("__next2_v"),
    )
    known = F.when(gv.isNotNull(), F.col("__cnt"))
    whole = counts.groupBy("__p").agg(
        F.max(gv).alias(f"max_{value}"),
        F.min(gv).alias(f"min_{value}"),
        (F.sum(gv.cast("double") * F.col("__cnt")) / F.sum(known)).alias(f"avg_{value}"),
        F.sum(gv.cast("long") * F.col("__cnt")).alias(f"sum_{value}"),
        F.coalesce(F.sum(known), F.lit(0)).alias(f"n_{value}"),
        F.sum("__cnt").alias("__rows"),
    )
    groups = groups.join(whole, "__p").drop("__p")
    joined = rows.join(groups, "__g")
    n = F.col("__rows")
    rank = F.col("__before") + 1
    row_number = F.col("__before") + F.col("__pos")
    base = F.call_function("div", n, F.lit(ntile_buckets))
    rem = n % ntile_buckets
    big = rem * (base + 1)
    ntile = F.when(
        row_number <= big, F.call_function("div", row_number - 1, base + 1) + 1
    ).otherwise(rem + F.call_function("div", row_number - 1 - big, base) + 1)
    lag1 = F.when(F.col("__pos") > 1, v).otherwise(F.col("__prev_v"))
    ahead = F.col("__pos") + 2 - F.col("__cnt")
    lead2 = (
        F.when(ahead <= 0, v)
        .when(ahead <= F.col("__next_cnt"), F.col("__next_v"))
        .otherwise(F.col("__next2_v"))
    )
    return joined.select(
        *df.columns,
        f"max_{value}", f"min_{value}", f"avg_{value}", f"sum_{value}", F.col(f"n_{value}").cast("long").alias(f"n_{value}"),
        rank.cast("int").alias("rank"),
        F.col("__dense").cast("int").alias("dense_rank"),
        row_number.cast("int").alias("row_number"),
        ntile.cast("int").alias("ntile"),
        F.when(n > 1, (rank - 1) / (n - 1)).otherwise(F.lit(0.0)).alias("percent_rank"),
        ((F.col("__before") + F.col("__cnt")) / n).alias("cume_dist"),
        lag1.alias(f"lag_{value}"),
        lead2.alias(f"lead_{value}"),
    )


def previous_in_order(
    df: DataFrame,
    key: str,
    time_col: str,
    tie_breaker: str,
    out: str,
    bucket_seconds: int = 86400,
) -> DataFrame:
    """Adds ``out``: the ``time_col`` of the row just before this one among rows with the
    same ``key``, ordered by (``time_col``, ``tie_breaker``); NULL for the first row.

    Instead of sorting every row of a key in one task, rows are ordered only within
    (key, time bucket) groups, where a bucket is a fixed number of seconds since the
    epoch of a timestamp without time zone (so bucket order follows time order under any
    session time zone); the first
    row of a bucket takes the latest time of the key's previous non-empty bucket, found
    from a small per-(key, bucket) aggregate. The (key, bucket) pair is one struct
    column, so NULL keys group and join like any other value and the per-bucket
    aggregate reuses the window's partitioning. Rows with a NULL time sort first.
    """
    micros = epoch_micros(F.col(time_col))
    span = F.lit(bucket_seconds * 1_000_000)
    slot = F.call_function("div", micros - F.pmod(micros, span), span)
    group = F.struct(F.col(key).alias("k"), slot.alias("s"))
    with_group = df.withColumn("__g", group)
    within = Window.partitionBy("__g").orderBy(
        F.col(time_col).asc_nulls_first(), F.col(tie_breaker).asc_nulls_first()
    )
    ranked = with_group.select(
        "*",
        F.lag(time_col).over(within).alias("__prev_in_slot"),
        F.row_number().over(within).alias("__pos"),
    )
    by_slot = Window.partitionBy(F.col("__g.k")).orderBy(F.col("__g.s").asc_nulls_first())
    slots = (
        ranked.groupBy("__g")
        .agg(F.max(time_col).alias("__last"))
        .select("__g", F.lag("__last").over(by_slot).alias("__prev_slot_last"))
    )
    joined = ranked.join(slots, "__g")
    prev = F.when(F.col("__pos") > 1, F.col("__prev_in_slot")).otherwise(F.col("__prev_slot_last"))
    return joined.select(*df.columns, prev.alias(out))


def sessions(
    df: DataFrame,
    key: str,
    time_col: str,
    gap_seconds: float,
    bucket_seconds: int = 86400,
    partitions: int | None = None,
) -> DataFrame:
    """Splits each key's rows, in ``time_col`` order, into sessions wherever the time since
    the previous row exceeds ``gap_seconds``; returns one row per session: key,
    ``session_start``, ``session_end`` and ``n_rows``. Rows without a time form one
    session of their own per key.

    Like :func:`previous_in_order`, no key is sorted whole: rows are joined to sessions
    within (key, time bucket) groups, and only those partial sessions, at most one per gap
    length and bucket, are put in order per key to join up the ones that cross a bucket.
    ``partitions`` fixes the number of shuffle partitions; Spark chooses it when omitted.
    """
    micros = epoch_micros(F.col(time_col))
    span = F.lit(bucket_seconds * 1_000_000)
    slotted = df.select(
        F.col(key), F.col(time_col).alias("__at"), F.call_function("div", micros - F.pmod(micros, span), span).alias("__slot")
    )
    if partitions:
        slotted = slotted.repartition(partitions, key, "__slot")

    def begins(last: Column, now: Column) -> Column:
        return last.isNull() | (seconds_between(last, now) > gap_seconds)

    within = Window.partitionBy(key, "__slot").orderBy(F.col("__at").asc_nulls_first())
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    partial = (
        slotted.withColumn("__last", F.lag("__at").over(within))
        .withColumn("__part", F.max(F.when(begins(F.col("__last"), F.col("__at")), F.col("__at"))).over(so_far))
        .groupBy(key, "__slot", "__part")
        .agg(F.max("__at").alias("__end"), F.count(F.lit(1)).alias("__n"))
    )
    if partitions:
        partial = partial.repartition(partitions, key)
    across = Window.partitionBy(key).orderBy(F.col("__part").asc_nulls_first())
    earlier = across.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        partial.withColumn("__last", F.lag("__end").over(across))
        .withColumn("session_start", F.max(F.when(begins(F.col("__last"), F.col("__part")), F.col("__part"))).over(earlier))
        .groupBy(key, "session_start")
        .agg(F.max("__end").alias("session_end"), F.sum("__n").alias("n_rows"))
    )
