"""Joins along time: the latest earlier row, and the spans around a point in time.

Both cut time into slots of a fixed length and do their work per key and slot, so the rows of
one very active key are spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.dates import epoch_micros, time_slot


def _latest_two(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``now``: the latest of the values ``r`` at an earlier ``at`` under the same ``keys``, and the
    latest one whose ``kind`` is not that one's. Any kind asked for differs from one of the two.

    In the order of the values, what came before the current run of one kind is carried along the run.
    """
    in_order = Window.partitionBy(*keys).orderBy("at", "r")
    last = F.last("r", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    run_begins = F.col("last.kind") != F.col("r.kind")
    before_run = F.last(F.when(run_begins, F.col("last")), ignorenulls=True)
    earlier = Window.partitionBy(*keys).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("last", last)
        .withColumn("other", before_run.over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("now", F.max(F.when(F.col("r").isNotNull(), F.struct("r", "other"))).over(earlier))
        .drop("last", "other")
    )


def as_of_join(
    left: DataFrame,
    by: str,
    at: str,
    right: DataFrame | None = None,
    ties: Sequence[str] = (),
    unlike: str | None = None,
    out: str = "prior",
    slot_seconds: int = 3600,
) -> DataFrame:
    """Adds ``out`` to every row of ``left``: the latest row of ``right`` at an earlier time, as a struct.

    Both tables have the key ``by`` and the timestamp ``at``; without ``right``, the rows of ``left``
    are matched with each other. Equal times are not earlier. Of several latest rows the one with
    the greatest ``ties`` counts. With ``unlike``, only rows with another value in that column are
    asked. Rows with a NULL in any of these columns have no match and are none; a missing match is NULL.

    Each key is put in order within time slots only. A slot starts from what the key's earlier slots
    leave behind: one row for each value of ``unlike`` and slot, added up before the shuffle.
    """
    needed = [by, at, *([unlike] if unlike else [])]
    known = lambda: F.expr(" and ".join(f"`{c}` is not null" for c in needed))
    kind = F.col(unlike) if unlike else F.lit(None).cast("string")
    slot = time_slot(F.col(at), slot_seconds)
    place = [F.col(by).alias("k"), slot.alias("slot"), epoch_micros(F.col(at)).alias("at")]

    def value(table: DataFrame):
        return F.struct(epoch_micros(F.col(at)).alias("at"), *[F.col(c).alias(f"t{i}") for i, c in enumerate(ties)],
                        kind.alias("kind"), F.struct(*table.columns).alias("row")).alias("r")

    asks = F.struct(*left.columns).alias("l")
    if right is None:
        right = left
        rows = left.where(known()).select(*place, kind.alias("mine"), asks, value(left))
    else:
        asking = left.where(known()).select(*place, kind.alias("mine"), asks)
        rows = asking.unionByName(right.where(known()).select(*place, value(right)), allowMissingColumns=True)

    within = _latest_two(rows, ["k", "slot"]).where("l is not null")
    left_behind = (
        right.where(known())
        .select(F.col(by).alias("k"), slot.alias("slot"), value(right))
        .groupBy("k", "slot", "r.kind")
        .agg(F.max("r").alias("r"))
        .select("k", F.col("slot").alias("at"), "r", F.lit(False).alias("start"))
    )
    starts = left.where(known()).select(F.col(by).alias("k"), slot.alias("at")).distinct()
    starts = starts.select("k", "at", F.lit(None).cast(left_behind.schema["r"].dataType).alias("r"), F.lit(True).alias("start"))
    carried = _latest_two(left_behind.union(starts), ["k"]).where("start")
    carried = carried.select("k", F.col("at").alias("slot"), F.col("now").alias("before"))

    choices = [F.col(c) for c in ("now.r", "now.other", "before.r", "before.other")]
    if unlike:
        choices = [F.when(c["kind"] != F.col("mine"), c["row"]) for c in choices]
    else:
        choices = [c["row"] for c in choices]
    matched = within.join(carried, ["k", "slot"], "left").select("l.*", F.coalesce(*choices).alias(out))
    unknown = left.where(~known()).select("*", F.lit(None).cast(matched.schema[out].dataType).alias(out))
    return matched.unionByName(unknown)


def interval_join(
    points: DataFrame, spans: DataFrame, at: str, start: str, end: str, slot_seconds: int = 3600
) -> DataFrame:
    """Every pair of a row of ``points`` and a row of ``spans`` with ``start <= at <= end``.

    A span is listed under each time slot it touches and a point under its own, so the rows meet by
    an equal slot; the times are compared afterwards. The tables share no column name. Rows with a
    NULL time have no pair.
    """
    listed = spans.withColumn(
        "__slot", F.explode(F.sequence(time_slot(F.col(start), slot_seconds), time_slot(F.col(end), slot_seconds)))
    )
    slotted = points.withColumn("__slot", time_slot(F.col(at), slot_seconds))
    return slotted.join(listed, "__slot").where(F.col(at).between(F.col(start), F.col(end))).drop("__slot")
