"""Jobs over the type 2 customer address history and its update batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.changes import changed_rows, merge_rows, scd2_apply
from tablewright.operators.history import as_of, backfill_late, history_checks, repair_history
from tablewright.plans.tables import SCHEMAS, load
from tablewright.session import fresh_path
from tablewright.sources.files import save_table
from tablewright.tables.snapshots import read_latest, write_snapshot

AS_OF_DATE = "2021-06-30"


def address_as_of_date(spark: SparkSession, data_dir: str, when: str = AS_OF_DATE) -> DataFrame:
    """Each customer's history rows valid on ``when``."""
    history = load(spark, data_dir, "address_history")
    return as_of(history, when).select("customer_id", "address", "effective_date", "end_date")


ADDRESS_AS_OF_DATE_SQL = """
SELECT customer_id, address, effective_date, end_date FROM address_history
WHERE (effective_date IS NULL OR effective_date <= DATE '2021-06-30')
  AND (end_date IS NULL OR end_date > DATE '2021-06-30')
"""


def address_history_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose history breaks a rule, with the counts that show how."""
    return history_checks(load(spark, data_dir, "address_history"))


ADDRESS_HISTORY_CHECKS_SQL = """
WITH h AS (SELECT *, row_number() OVER () AS rid FROM address_history),
f AS (
  SELECT customer_id, count(*) AS n_rows, count(*) FILTER (WHERE current) AS n_current,
    count(*) FILTER (WHERE (current AND end_date IS NOT NULL) OR (NOT current AND end_date IS NULL)) AS bad_current
  FROM h GROUP BY 1
), ne AS (
  SELECT * FROM h WHERE effective_date IS NULL OR end_date IS NULL OR end_date > effective_date
), o AS (
  SELECT a.customer_id, count(*) AS n_overlaps FROM ne a JOIN ne b
    ON a.customer_id = b.customer_id AND a.rid < b.rid
   AND (a.effective_date IS NULL OR b.end_date IS NULL OR a.effective_date < b.end_date)
   AND (b.effective_date IS NULL OR a.end_date IS NULL OR b.effective_date < a.end_date)
  GROUP BY 1
)
SELECT f.customer_id, f.n_rows, f.n_current, f.bad_current, coalesce(o.n_overlaps, 0) AS n_overlaps
FROM f LEFT JOIN o USING (customer_id)
WHERE f.n_current <> 1 OR f.bad_current > 0 OR coalesce(o.n_overlaps, 0) > 0
"""


def changed_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates whose address differs (null-safely, exactly) from the customer's current one."""
    history = load(spark, data_dir, "address_history")
    updates = load(spark, data_dir, "address_updates")
    current = history.where(F.col("current"))
    return changed_rows(current, updates, ["customer_id"], "address", "old_address", "new_address").select(
        "customer_id", "old_address", "new_address", "effective_date"
    )


CHANGED_ADDRESSES_SQL = """
SELECT u.customer_id, h.address AS old_address, u.address AS new_address, u.effective_date
FROM address_updates u JOIN address_history h ON h.customer_id = u.customer_id AND h.current
WHERE h.address IS DISTINCT FROM u.address
"""


def apply_address_updates(
    spark: SparkSession, data_dir: str, root: str
) -> tuple[DataFrame, DataFrame]:
    """Stores the history as version 0 at ``root``, applies the update batch as type 2
    changes, stores the result as version 1 and the rejected updates beside it.

    Returns (new history, rejected updates with their reason), both read back.
    """
    write_snapshot(load(spark, data_dir, "address_history"), root)
    history = read_latest(spark, root, SCHEMAS["address_history"])
    updated, rejected = scd2_apply(history, load(spark, data_dir, "address_updates"))
    write_snapshot(updated, root, mode="overwrite")
    rejected_path = f"{root}/rejected"
    rejected.write.mode("errorifexists").parquet(rejected_path)
    return (
        read_latest(spark, root, SCHEMAS["address_history"]),
        spark.read.parquet(rejected_path),
    )


def scd2_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The address history after applying the update batch as type 2 changes."""
    history, _rejected = apply_address_updates(spark, data_dir, fresh_path(spark, "address-history"))
    return history


SCD2_ADDRESS_HISTORY_SQL = """
WITH cur AS (SELECT * FROM address_history WHERE current),
d AS (
  SELECT u.customer_id, u.address, u.effective_date,
    bool_or(c.customer_id IS NOT NULL AND c.address IS NOT DISTINCT FROM u.address) AS eq,
    bool_or(c.effective_date IS NOT NULL AND u.effective_date < c.effective_date) AS later
  FROM address_updates u LEFT JOIN cur c ON c.customer_id = u.customer_id
  GROUP BY 1, 2, 3
), acc AS (SELECT * FROM d WHERE NOT coalesce(eq, false) AND NOT coalesce(later, false))
SELECT h.customer_id, h.address,
  CASE WHEN h.current AND a.customer_id IS NOT NULL THEN false ELSE h.current END AS current,
  h.effective_date,
  CASE WHEN h.current AND a.customer_id IS NOT NULL THEN a.effective_date ELSE h.end_date END AS end_date
FROM address_history h LEFT JOIN acc a ON a.customer_id = h.customer_id AND h.current
UNION ALL
SELECT customer_id, address, true, effective_date, CAST(NULL AS DATE) FROM acc
"""


def current_address_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's single current address after the type 2 update."""
    history = scd2_address_history(spark, data_dir)
    per_customer = history.where(F.col("current")).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.first("address").alias("address"),
        F.first("effective_date").alias("effective_date"),
    )
    return per_customer.where(F.col("_n") == 1).select("customer_id", "address", "effective_date")


CURRENT_ADDRESS_SNAPSHOT_SQL = (
    "WITH s AS (" + SCD2_ADDRESS_HISTORY_SQL + """)
SELECT customer_id, first(address) AS address, first(effective_date) AS effective_date
FROM s WHERE current GROUP BY customer_id HAVING count(*) = 1
"""
)


def merge_address_updates(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Type 1 merge: changed current addresses are overwritten in place (address and
    effective date), unknown customers are inserted as current rows, the rest stays.
    Fails if several updates match one current row."""
    return merge_rows(
        history,
        updates,
        ["customer_id"],
        matchable=F.col("current"),
        update_if=lambda t, s: ~t("address").eqNullSafe(s("address")),
        update={
            "address": lambda t, s: s("address"),
            "effective_date": lambda t, s: s("effective_date"),
        },
        insert={
            "customer_id": lambda s: s("customer_id"),
            "address": lambda s: s("address"),
            "current": lambda s: F.lit(True),
            "effective_date": lambda s: s("effective_date"),
        },
        unique_source="matched",
    )


def address_type1_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The address table after a type 1 merge of the update batch, stored as a new version."""
    root = fresh_path(spark, "address-type1")
    write_snapshot(load(spark, data_dir, "address_history"), root)
    history = read_latest(spark, root, SCHEMAS["address_history"])
    merged = merge_address_updates(history, load(spark, data_dir, "address_updates"))
    write_snapshot(merged, root, mode="overwrite")
    return read_latest(spark, root, SCHEMAS["address_history"])


ADDRESS_TYPE1_MERGE_SQL = """
SELECT h.customer_id,
  CASE WHEN h.current AND u.customer_id IS NOT NULL AND h.address IS DISTINCT FROM u.address THEN u.address ELSE h.address END AS address,
  h.current,
  CASE WHEN h.current AND u.customer_id IS NOT NULL AND h.address IS DISTINCT FROM u.address THEN u.effective_date ELSE h.effective_date END AS effective_date,
  h.end_date
FROM address_history h LEFT JOIN address_updates u ON u.customer_id = h.customer_id AND h.current
UNION ALL
SELECT u.customer_id, u.address, true, u.effective_date, CAST(NULL AS DATE)
FROM address_updates u
WHERE NOT EXISTS (SELECT 1 FROM address_history h WHERE h.customer_id = u.customer_id AND h.current)
"""


def catalog_table_roundtrip(spark: SparkSession, data_dir: str, name: str = "address_history_copy") -> DataFrame:
    """The address history saved as a catalog table (replacing one of that name) and read
    back by name."""
    path = fresh_path(spark, f"catalog-{name}")
    return save_table(load(spark, data_dir, "address_history"), name, mode="overwrite", path=path)


CATALOG_TABLE_ROUNDTRIP_SQL = "SELECT * FROM address_history"


def address_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unchecked address records stored as version 0 and, with every customer's history made
    consistent, as version 1; returns version 1."""
    root = fresh_path(spark, "address-repair")
    write_snapshot(load(spark, data_dir, "address_records"), root)
    stored = read_latest(spark, root, SCHEMAS["address_records"])
    write_snapshot(repair_history(stored), root, mode="overwrite")
    return read_latest(spark, root, SCHEMAS["address_records"])


ADDRESS_HISTORY_REPAIR_SQL = (
    "WITH checks AS (" + ADDRESS_HISTORY_CHECKS_SQL.replace("address_history", "address_records") + """),
faulty AS (
  SELECT customer_id FROM checks UNION SELECT customer_id FROM address_records WHERE end_date < effective_date
), kept AS (
  SELECT * FROM address_records WHERE customer_id IN (FROM faulty)
  QUALIFY row_number() OVER (PARTITION BY customer_id, effective_date
    ORDER BY current DESC, end_date DESC NULLS FIRST, address ASC NULLS LAST) = 1
), following AS (
  SELECT *, lead(effective_date) OVER (PARTITION BY customer_id ORDER BY effective_date ASC NULLS FIRST) AS next_date
  FROM kept
)
SELECT * FROM address_records WHERE customer_id NOT IN (FROM faulty)
UNION ALL
SELECT customer_id, address, next_date IS NULL, effective_date,
  CASE WHEN end_date < next_date AND (effective_date IS NULL OR end_date > effective_date) THEN end_date ELSE next_date END
FROM following
"""
)


def late_address_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The address history with late updates placed where they belong, as a new table version. Late
    updates skipped for a faulty history are stored beside the table."""
    base = fresh_path(spark, "address-backfill")
    root = f"{base}/history"
    write_snapshot(load(spark, data_dir, "address_history"), root)
    stored = read_latest(spark, root, SCHEMAS["address_history"])
    filled, skipped = backfill_late(stored, load(spark, data_dir, "address_updates"))
    skipped.write.parquet(f"{base}/skipped")
    write_snapshot(filled, root, mode="overwrite")
    return read_latest(spark, root, SCHEMAS["address_history"])


LATE_ADDRESS_BACKFILL_SQL = (
    "WITH checks AS (" + ADDRESS_HISTORY_CHECKS_SQL + """),
late AS (
  SELECT u.customer_id, u.address, u.effective_date AS day FROM address_updates u
  WHERE EXISTS (SELECT 1 FROM address_history h
                WHERE h.customer_id = u.customer_id AND h.current AND u.effective_date < h.effective_date)
    AND u.customer_id NOT IN (SELECT customer_id FROM checks WHERE n_current > 1 OR n_overlaps > 0)
), valid AS (
  SELECT h.*, l.day, h.address IS NOT DISTINCT FROM l.address AS same
  FROM address_history h JOIN late l ON h.customer_id = l.customer_id
   AND (h.effective_date IS NULL OR h.effective_date <= l.day) AND (h.end_date IS NULL OR h.end_date > l.day)
)
SELECT h.customer_id, h.address, h.current, h.effective_date, coalesce(v.day, h.end_date) AS end_date
FROM address_history h LEFT JOIN valid v ON NOT v.same AND v.customer_id = h.customer_id
  AND v.effective_date IS NOT DISTINCT FROM h.effective_date AND v.end_date IS NOT DISTINCT FROM h.end_date
WHERE v.day IS NULL OR h.effective_date IS DISTINCT FROM v.day
UNION ALL
SELECT l.customer_id, l.address, false, l.day,
  (SELECT min(h.effective_date) FROM address_history h WHERE h.customer_id = l.customer_id AND h.effective_date > l.day)
FROM late l WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.customer_id = l.customer_id AND v.same)
"""
)
