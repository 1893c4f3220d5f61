"""Table upkeep jobs: versioned writes, deletes, schema-widening appends, partition
layouts, compaction, file inventories, sizing, vacuum and copies.

Every job writes under the session's working folder (``spark.checkpoint.dir``) into a
fresh path and reports what it reads back from storage, never what it meant to write.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.rules import COUNTRY_CONTINENTS, map_values
from tablewright.operators.changes import delete_where, update_where, upsert
from tablewright.operators.filters import filter_partition_prefix
from tablewright.plans.tables import SCHEMAS, load, table_path
from tablewright.session import fresh_path
from tablewright.sources.files import copy_tables as copy_parquet_tables
from tablewright.sources.files import read_csv
from tablewright.tables.feeds import store_changes, update_totals
from tablewright.tables.layout import (
    GIBIBYTE,
    add_missing,
    append_evolving,
    file_inventory,
    files_per_partition,
    write_partitioned,
    write_round_robin,
    write_salted,
)
from tablewright.tables.layout import target_file_count as size_to_file_count
from tablewright.tables.snapshots import (
    append_widening,
    latest_version,
    read_latest,
    read_version,
    version_path,
    write_snapshot,
)
from tablewright.tables.upkeep import compact, compact_to_size, expire_snapshots

VIEW_COLUMNS = ["view_id", "service_provider", "country", "show", "viewer", "viewed_at", "logged_at"]
STAFF_VERSION_SCHEMA = "emp_id BIGINT, emp_name STRING, salary INT, dep_id STRING, dep_name STRING"
RAISED_DEPARTMENT = "D103"
SALARY_RAISE = 100000


def write_staff_versions(spark: SparkSession, data_dir: str, root: str) -> str:
    """Versions 0-2 of the employee-department table at ``root``: the join, a salary raise
    in one department, then an upsert of the employee update batch."""
    staff = load(spark, data_dir, "staff").select("emp_id", "emp_name", "salary")
    depts = load(spark, data_dir, "dept_assignments").select("emp_id", "dep_id", "dep_name")
    write_snapshot(staff.join(depts, "emp_id").select("emp_id", "emp_name", "salary", "dep_id", "dep_name"), root)
    v0 = read_latest(spark, root, STAFF_VERSION_SCHEMA)
    raised = update_where(
        v0, F.col("dep_id") == RAISED_DEPARTMENT, {"salary": F.col("salary") + F.lit(SALARY_RAISE)}
    )
    write_snapshot(raised, root, mode="overwrite")
    v1 = read_latest(spark, root, STAFF_VERSION_SCHEMA)
    updates = load(spark, data_dir, "staff_updates").select("emp_id", "emp_name", "salary", "dep_id", "dep_name")
    write_snapshot(upsert(v1, updates, ["emp_id"]), root, mode="overwrite")
    return root


def staff_table_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest (third) version of the employee-department table."""
    root = write_staff_versions(spark, data_dir, fresh_path(spark, "staff-versions"))
    return read_latest(spark, root, STAFF_VERSION_SCHEMA)


STAFF_TABLE_VERSIONS_SQL = """
WITH v0 AS (
  SELECT s.emp_id, s.emp_name, s.salary, d.dep_id, d.dep_name FROM staff s JOIN dept_assignments d ON s.emp_id = d.emp_id
), v1 AS (
  SELECT emp_id, emp_name, CASE WHEN dep_id = 'D103' THEN salary + 100000 ELSE salary END AS salary, dep_id, dep_name FROM v0
)
SELECT v1.emp_id,
  CASE WHEN u.emp_id IS NULL THEN v1.emp_name ELSE u.emp_name END AS emp_name,
  CASE WHEN u.emp_id IS NULL THEN v1.salary ELSE u.salary END AS salary,
  CASE WHEN u.emp_id IS NULL THEN v1.dep_id ELSE u.dep_id END AS dep_id,
  CASE WHEN u.emp_id IS NULL THEN v1.dep_name ELSE u.dep_name END AS dep_name
FROM v1 LEFT JOIN staff_updates u ON u.emp_id = v1.emp_id
UNION ALL
SELECT emp_id, emp_name, salary, dep_id, dep_name FROM staff_updates u
WHERE NOT EXISTS (SELECT 1 FROM v1 WHERE v1.emp_id = u.emp_id)
"""


def version_diff(spark: SparkSession, root: str, old: int, new: int | None = None, schema=None) -> DataFrame:
    """Rows removed and added between two versions of a table, as multisets: ``change``
    is "removed" for rows of ``old`` missing from ``new`` (the latest when omitted) and
    "added" for the reverse; a changed row appears once each way."""
    before = read_version(spark, root, old, schema)
    after = read_latest(spark, root, schema) if new is None else read_version(spark, root, new, schema)
    removed = before.exceptAll(after).select(F.lit("removed").alias("change"), "*")
    added = after.exceptAll(before).select(F.lit("added").alias("change"), "*")
    return removed.unionByName(added)


def staff_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the salary raise and the update batch changed in the employee-department table:
    the rows removed and added between version 0 and the latest version."""
    root = write_staff_versions(spark, data_dir, fresh_path(spark, "staff-versions"))
    return version_diff(spark, root, 0, schema=STAFF_VERSION_SCHEMA)


STAFF_VERSION_DIFF_SQL = (
    "WITH v0 AS (SELECT s.emp_id, s.emp_name, s.salary, d.dep_id, d.dep_name FROM staff s "
    "JOIN dept_assignments d ON s.emp_id = d.emp_id), v2 AS (" + STAFF_TABLE_VERSIONS_SQL + """)
SELECT 'removed' AS change, * FROM (SELECT * FROM v0 EXCEPT ALL SELECT * FROM v2)
UNION ALL
SELECT 'added' AS change, * FROM (SELECT * FROM v2 EXCEPT ALL SELECT * FROM v0)
"""
)


def delete_country_rows(spark: SparkSession, data_dir: str, country: str = "Russia") -> DataFrame:
    """The staff table stored as version 0, then version 1 without rows of ``country``
    (NULL countries stay); returns version 1."""
    root = fresh_path(spark, "staff-delete")
    write_snapshot(load(spark, data_dir, "staff"), root)
    before = read_version(spark, root, 0, SCHEMAS["staff"])
    write_snapshot(delete_where(before, F.col("country") == country), root, mode="overwrite")
    return read_latest(spark, root, SCHEMAS["staff"])


DELETE_COUNTRY_ROWS_SQL = "SELECT * FROM staff WHERE country IS DISTINCT FROM 'Russia'"


def continent_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff stored partitioned by country, then every row appended again with its continent."""
    path = fresh_path(spark, "staff-by-country")
    cols = ["emp_id", "emp_name", "salary", "email", "country"]
    staff = load(spark, data_dir, "staff").select(*cols)
    write_partitioned(staff, path, ["country"])
    stored = spark.read.schema(staff.schema).parquet(path)
    tagged = stored.withColumn("continent", map_values(F.col("country"), COUNTRY_CONTINENTS))
    out = append_evolving(tagged, path, ["country"])
    return out.select(*cols, "continent")


CONTINENT_APPEND_SQL = """
SELECT emp_id, emp_name, salary, email, country, CAST(NULL AS VARCHAR) AS continent FROM staff
UNION ALL
SELECT emp_id, emp_name, salary, email, country,
  CASE WHEN country IN ('Russia', 'UK') THEN 'Europe' WHEN country IN ('India', 'China') THEN 'Asia'
       WHEN country IN ('Brazil', 'Argentina') THEN 'South America'
       WHEN country IN ('Canada', 'USA') THEN 'North America' END
FROM staff
"""


WIDENED_CONTINENTS = {"Russia": "Europe", "China": "Asia", "Argentina": "South America"}


def widen_versioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff stored as version 0, then every row appended again with a new continent column as
    version 1. Returns the rows of both versions, each read by its number."""
    root = fresh_path(spark, "staff-widened")
    write_snapshot(load(spark, data_dir, "staff").select("emp_id", "emp_name", "salary", "email", "country"), root)
    tagged = read_version(spark, root, 0).withColumn("continent", map_values(F.col("country"), WIDENED_CONTINENTS))
    append_widening(tagged, root)
    old, new = (read_version(spark, root, v).select(F.lit(v).alias("version"), "*") for v in (0, 1))
    return old.unionByName(new, allowMissingColumns=True)


WIDEN_VERSIONED_TABLE_SQL = """
WITH v0 AS (SELECT emp_id, emp_name, salary, email, country, NULL::VARCHAR AS continent FROM staff)
SELECT 0 AS version, * FROM v0
UNION ALL SELECT 1, * FROM v0
UNION ALL SELECT 1, * REPLACE (CASE country WHEN 'Russia' THEN 'Europe' WHEN 'China' THEN 'Asia'
                               WHEN 'Argentina' THEN 'South America' END AS continent) FROM v0
"""


def views_partitioned_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The view table written with one file per country; per country: files and rows."""
    path = write_partitioned(load(spark, data_dir, "show_views"), fresh_path(spark, "views-by-country"), ["country"])
    return files_per_partition(spark, path, "country", SCHEMAS["show_views"])


VIEWS_PER_COUNTRY_SQL = """
SELECT country, 1::BIGINT AS n_files, count(*) AS n_rows FROM show_views GROUP BY country
"""


def views_round_robin_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The view table written from five even tasks; per country: files and rows."""
    path = write_round_robin(load(spark, data_dir, "show_views"), fresh_path(spark, "views-round-robin"), ["country"], 5)
    return files_per_partition(spark, path, "country", SCHEMAS["show_views"])


def views_salted_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The view table written with each country over at most 100 stably salted files."""
    path = write_salted(load(spark, data_dir, "show_views"), fresh_path(spark, "views-salted"), ["country"], 100)
    return files_per_partition(spark, path, "country", SCHEMAS["show_views"])


def compact_partitioned_table(spark: SparkSession, root: str, col: str, schema: str) -> DataFrame:
    """Compacts the latest version of a table partitioned by ``col`` into one file per
    value as a new version; per value: files before, files after and rows."""
    before = latest_version(spark, root)
    after = compact(spark, root, partition_by=[col], schema=schema)
    n_before = (
        file_inventory(spark, version_path(spark, root, before), [col])
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n_files_before"))
    )
    n_after = files_per_partition(spark, version_path(spark, root, after), col, schema).select(
        col, F.col("n_files").alias("n_files_after"), "n_rows"
    )
    return n_before.join(n_after, n_before[col].eqNullSafe(n_after[col]), "full_outer").select(
        F.coalesce(n_before[col], n_after[col]).alias(col), "n_files_before", "n_files_after", "n_rows"
    )


def compact_table_to_size(
    spark: SparkSession, root: str, col: str, schema: str, target_bytes: int = GIBIBYTE
) -> DataFrame:
    """Compacts the latest version of a table partitioned by ``col`` into files of about
    ``target_bytes`` as a new version; per value: bytes and files before, files after and rows."""
    before = latest_version(spark, root)
    after = compact_to_size(spark, root, col, schema, target_bytes)
    old = file_inventory(spark, version_path(spark, root, before), [col]).groupBy(F.col(col).alias("_value")).agg(
        F.sum("size_bytes").alias("bytes_before"), F.count(F.lit(1)).alias("n_files_before")
    )
    new = files_per_partition(spark, version_path(spark, root, after), col, schema)
    return old.join(new, F.col("_value").eqNullSafe(F.col(col))).select(
        col, "bytes_before", "n_files_before", F.col("n_files").alias("n_files_after"), "n_rows"
    )


def refresh_days(spark: SparkSession, path: str, delivery: DataFrame) -> DataFrame:
    """Adds a delivery of view events to the table at ``path``, stored by day of viewing; only the
    delivered days are touched. Per day in the table: its rows and those that this delivery added."""
    schema = SCHEMAS["show_views"] + ", day DATE"
    added = add_missing(delivery.withColumn("day", F.to_date("viewed_at")), path, "day", schema)
    stored = spark.read.schema(schema).parquet(path).groupBy("day").agg(F.count(F.lit(1)).alias("n_views"))
    return stored.join(added.groupBy("day").agg(F.count(F.lit(1)).alias("n_added")), "day", "left").select(
        "day", "n_views", F.coalesce("n_added", F.lit(0)).cast("long").alias("n_added")
    )


DAILY_VIEWS_REFRESH_SQL = """
WITH old AS (SELECT DISTINCT * FROM show_views WHERE logged_at < TIMESTAMP '2024-12-01'),
new AS (SELECT DISTINCT * FROM show_views WHERE logged_at >= TIMESTAMP '2024-12-01' EXCEPT SELECT * FROM old),
t AS (SELECT viewed_at::DATE AS day, 0 AS added FROM old UNION ALL SELECT viewed_at::DATE, 1 FROM new)
SELECT day, count(*) AS n_views, CAST(sum(added) AS BIGINT) AS n_added FROM t GROUP BY day
"""


def prefix_scan(spark: SparkSession, path: str, country: str, prefix: str) -> DataFrame:
    """Rows of one country partition whose show starts with ``prefix`` (case-sensitive).

    Reading with the declared schema keeps partition values as text; the country test
    prunes partitions and the prefix test is pushed into the Parquet reader.
    """
    views = spark.read.schema(SCHEMAS["show_views"]).parquet(path)
    return filter_partition_prefix(views, "country", country, "show", prefix).select(*VIEW_COLUMNS)


CSV_INGEST_AND_COMPACT_SQL = """
SELECT 0 AS version, CAST(5 AS BIGINT) AS n_files, count(*) AS n_rows FROM staff
UNION ALL SELECT 1, CAST(1 AS BIGINT), count(*) FROM staff
"""


COUNTRY_PREFIX_SCAN_SQL = """SELECT * FROM show_views WHERE country = 'IND' AND starts_with("show", 'The ')"""


def ingest_and_compact(spark: SparkSession, csv_path: str, root: str, num_files: int = 5) -> DataFrame:
    """Reads a UTF-8 CSV export (header, all columns as text), writes it as a new version
    of ``num_files`` files replacing the table's content, then compacts it into a new
    single-file version. Per version: files and rows, read back from storage."""
    raw = read_csv(spark, csv_path)
    first = write_snapshot(raw, root, mode="overwrite", num_files=num_files)
    second = compact(spark, root, num_files=1)
    reports = []
    for version in (first, second):
        path = version_path(spark, root, version)
        n_files = file_inventory(spark, path).agg(F.count(F.lit(1)).alias("n_files"))
        n_rows = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows"))
        reports.append(
            n_files.unionByName(n_rows, allowMissingColumns=True)
            .agg(F.max("n_files").alias("n_files"), F.max("n_rows").alias("n_rows"))
            .select(F.lit(version).cast("int").alias("version"), "n_files", "n_rows")
        )
    return reports[0].unionByName(reports[1])


def views_file_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Live data files of a country-partitioned table: path, country and size."""
    return file_inventory(spark, path, ["country"]).select("path", "country", "size_bytes")


def target_file_count(files: DataFrame) -> DataFrame:
    """How many one-gibibyte files an inventory's total size calls for (at least one)."""
    return size_to_file_count(files)


def expire_staff_versions(
    spark: SparkSession, root: str, retain_hours: float = 0.0, as_of: dt.datetime | None = None, dry_run: bool = True
) -> DataFrame:
    """Vacuum report for a versioned table: data files of expired versions."""
    return expire_snapshots(spark, root, retain_hours, as_of or dt.datetime.now(), dry_run)


def copy_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies staff, dept_assignments and address_history, each to its own new folder."""
    names = ["staff", "dept_assignments", "address_history"]
    base = fresh_path(spark, "copies")
    return copy_parquet_tables(
        spark,
        {n: table_path(data_dir, n) for n in names},
        {n: f"{base}/{n}" for n in names},
    )


COPY_TABLES_SQL = """
SELECT 'staff' AS table_name, count(*) AS n_source, count(*) AS n_copy FROM staff
UNION ALL SELECT 'dept_assignments', count(*), count(*) FROM dept_assignments
UNION ALL SELECT 'address_history', count(*), count(*) FROM address_history
"""


def dept_totals_from_changes(spark: SparkSession, root: str) -> DataFrame:
    """Head count and salary total per department for every version of the employee-department table
    at ``root``, kept up to date from the stored row changes between versions."""
    base = fresh_path(spark, "dept-totals")
    store_changes(spark, root, f"{base}/changes", STAFF_VERSION_SCHEMA)
    totals = update_totals(spark, f"{base}/changes", f"{base}/totals", "dep_id", "salary", STAFF_VERSION_SCHEMA)
    return totals.withColumnsRenamed({"n_known": "n_sal", "total": "sum_sal"})


DEPT_TOTALS_FROM_CHANGES_SQL = (
    "WITH v0 AS (SELECT s.emp_id, s.emp_name, s.salary, d.dep_id, d.dep_name FROM staff s "
    "JOIN dept_assignments d ON s.emp_id = d.emp_id), v2 AS (" + STAFF_TABLE_VERSIONS_SQL + """),
every AS (
  SELECT 0 AS version, dep_id, salary FROM v0
  UNION ALL SELECT 1, dep_id, CASE WHEN dep_id = 'D103' THEN salary + 100000 ELSE salary END FROM v0
  UNION ALL SELECT 2, dep_id, salary FROM v2
)
SELECT version, dep_id, count(*) AS n_rows, count(salary) AS n_sal, CAST(sum(salary) AS BIGINT) AS sum_sal
FROM every GROUP BY version, dep_id
"""
)
