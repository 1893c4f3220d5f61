"""Reads and checks over type 2 history tables (validity from start up to, not including, end)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.partitions import partition_count
from tablewright.session import cut_lineage


def as_of(
    history: DataFrame, when, effective: str = "effective_date", end: str = "end_date"
) -> DataFrame:
    """Rows valid on date ``when``: started (or unknown start) on or before it, and not ended
    on or before it."""
    day = F.lit(str(when)).cast("date")
    starts = F.col(effective).isNull() | (F.col(effective) <= day)
    ends = F.col(end).isNull() | (F.col(end) > day)
    return history.where(starts & ends)


def history_checks(
    history: DataFrame,
    key: str = "customer_id",
    current: str = "current",
    effective: str = "effective_date",
    end: str = "end_date",
) -> DataFrame:
    """Per key: rows, current rows, rows whose flag disagrees with an open end, and the
    number of overlapping row pairs; only keys that break a rule (current rows != 1,
    disagreeing rows, or overlaps) are returned.

    Overlapping pairs are counted without listing pairs. Of the S non-empty periods of a
    key, every pair overlaps except those where one ends on or before the other starts,
    so n_overlaps = S(S-1)/2 - #{(i, j): end_i <= start_j}. The second term comes from
    start and end counts per (key, date), pre-aggregated, and a running count of ends
    over a key's distinct dates; a key with very many rows still has only as many
    distinct dates as the calendar allows.
    """
    flags = history.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col(current), 1)).alias("n_current"),
        F.count(
            F.when(
                (F.col(current) & F.col(end).isNotNull()) | (~F.col(current) & F.col(end).isNull()), 1
            )
        ).alias("bad_current"),
    )
    non_empty = history.where(
        F.col(effective).isNull() | F.col(end).isNull() | (F.col(end) > F.col(effective))
    )
    starts = non_empty.select(key, F.col(effective).alias("at"), F.lit(1).alias("n_start"), F.lit(0).alias("n_end"))
    ends = non_empty.where(F.col(end).isNotNull()).select(
        key, F.col(end).alias("at"), F.lit(0).alias("n_start"), F.lit(1).alias("n_end")
    )
    per_date = starts.unionByName(ends).groupBy(key, "at").agg(
        F.sum("n_start").alias("n_start"), F.sum("n_end").alias("n_end")
    )
    upto = Window.partitionBy(key).orderBy(F.col("at").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    per_date = per_date.withColumn("ends_upto", F.sum("n_end").over(upto))
    overlaps = per_date.groupBy(key).agg(
        F.sum("n_start").cast("long").alias("_s"),
        F.sum(F.col("n_start") * F.col("ends_upto")).cast("long").alias("_disjoint"),
    ).select(
        key,
        (F.call_function("div", F.col("_s") * (F.col("_s") - 1), F.lit(2)) - F.col("_disjoint")).alias("n_overlaps"),
    )
    out = flags.join(overlaps, key, "left").select(
        key, "n_rows", "n_current", "bad_current",
        F.coalesce(F.col("n_overlaps"), F.lit(0)).cast("long").alias("n_overlaps"),
    )
    return out.where((F.col("n_current") != 1) | (F.col("bad_current") > 0) | (F.col("n_overlaps") > 0))


def repair_history(history: DataFrame) -> DataFrame:
    """A consistent type 2 address history: one current row and no overlaps per customer.

    Customers that :func:`history_checks` does not report, and that have no row ending before it
    starts, keep all rows. For the others, one row per effective date stays (the current one, then the
    one that ends last, then the first address); each ends where the next begins, or earlier if it
    said so itself, and the last one is current. Addresses and effective dates never change.
    """
    backwards = history.where(F.col("end_date") < F.col("effective_date")).select("customer_id")
    faulty = history_checks(history).select("customer_id").unionByName(backwards).distinct()
    preference = F.struct(
        ~F.coalesce("current", F.lit(False)),
        F.col("end_date").isNotNull(),
        -F.unix_date("end_date"),
        F.col("address").isNull(),
        F.col("address").alias("address"),
        F.col("end_date").alias("end_date"),
    )
    kept = (
        history.join(faulty, "customer_id", "left_semi")
        .groupBy("customer_id", "effective_date")
        .agg(F.min(preference).alias("_row"))
        .select("customer_id", "_row.address", "effective_date", "_row.end_date")
    )
    by_date = Window.partitionBy("customer_id").orderBy(F.col("effective_date").asc_nulls_first())
    start, end, following = F.col("effective_date"), F.col("end_date"), F.col("_next")
    ends_itself = (start.isNull() | (end > start)) & (end < following)
    mended = kept.withColumn("_next", F.lead("effective_date").over(by_date)).select(
        "customer_id", "address", following.isNull().alias("current"), "effective_date",
        F.when(ends_itself, end).otherwise(following).alias("end_date"),
    )
    return history.join(faulty, "customer_id", "left_anti").select(*mended.columns).unionByName(mended)


def backfill_late(history: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Places address updates dated before a customer's current address into the type 2 history.

    The row valid on the update's date ends there (or goes, if it began that day), and the new address
    holds until the next one known. Nothing changes if the address was already valid then. ``updates``
    holds one row per customer. Customers with several current rows or overlapping periods stay as
    they are. Returns (new history, late updates skipped for such customers).

    The late updates are stored once checked, so that the checks and the placing, which group and sort
    the history by customer several times, do not share the memory of one task.
    """
    history = history.repartition(partition_count(history), "customer_id")
    since = history.where(F.col("current")).groupBy("customer_id").agg(F.max("effective_date").alias("_since"))
    late = updates.join(since, "customer_id").where(F.col("effective_date") < F.col("_since")).drop("_since")
    faulty = history_checks(history).where((F.col("n_current") > 1) | (F.col("n_overlaps") > 0)).select("customer_id")
    checked = late.join(faulty.withColumn("_faulty", F.lit(True)), "customer_id", "left")
    checked = cut_lineage(checked, "late-updates")
    skipped = checked.where("_faulty").drop("_faulty")
    placed = checked.where(F.col("_faulty").isNull()).select(
        "customer_id", F.struct(F.col("address"), F.col("effective_date").alias("day")).alias("_late")
    )
    start, end, day = F.col("effective_date"), F.col("end_date"), F.col("_late.day")
    valid = F.coalesce((start.isNull() | (start <= day)) & (end.isNull() | (end > day)), F.lit(False))
    same = F.col("address").eqNullSafe(F.col("_late.address"))
    rows = history.join(placed, "customer_id", "left").withColumns(
        {"_same": valid & same & day.isNotNull(), "_cut": valid & ~same & day.isNotNull()}
    )
    remaining = rows.where(~(F.col("_cut") & start.eqNullSafe(day))).select(
        "customer_id", "address", "current", "effective_date", F.when(F.col("_cut"), day).otherwise(end).alias("end_date")
    )
    added = (
        rows.where(day.isNotNull())
        .groupBy("customer_id", "_late")
        .agg(F.bool_or("_same").alias("_known"), F.min(F.when(start > day, start)).alias("end_date"))
        .where(~F.col("_known"))
        .select("customer_id", "_late.address", F.lit(False).alias("current"), day.alias("effective_date"), "end_date")
    )
    return remaining.unionByName(added), skipped
