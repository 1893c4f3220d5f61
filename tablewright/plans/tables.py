"""Declared schemas of the standard tables and a loader for ``<data_dir>/<name>.parquet``.

Reading with a declared schema skips schema discovery, fixes column types (timestamps
without time zone, 64-bit ids) and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "show_views": (
        "view_id BIGINT, service_provider STRING, country STRING, show STRING, viewer STRING, "
        "viewed_at TIMESTAMP_NTZ, logged_at TIMESTAMP_NTZ"
    ),
    "socket_lines": "value STRING, arrived_at TIMESTAMP_NTZ",
    "staff": (
        "emp_id BIGINT, emp_code STRING, emp_name STRING, salary INT, supervisor_id BIGINT, "
        "rate DOUBLE, age INT, sport_interests STRING, start_date STRING, email STRING, country STRING"
    ),
    "dept_assignments": "dep_id STRING, dep_name STRING, emp_id BIGINT",
    "staff_updates": (
        "emp_id BIGINT, emp_name STRING, salary INT, dep_id STRING, dep_name STRING, "
        "updated_at TIMESTAMP_NTZ"
    ),
    "address_history": (
        "customer_id BIGINT, address STRING, current BOOLEAN, effective_date DATE, end_date DATE"
    ),
    "address_updates": "customer_id BIGINT, address STRING, effective_date DATE",
    "address_records": (
        "customer_id BIGINT, address STRING, current BOOLEAN, effective_date DATE, end_date DATE"
    ),
    "inventory": "make STRING, model STRING, retail_value DOUBLE, stock BIGINT",
    "score_maps": "id BIGINT, score_map MAP<STRING, DOUBLE>",
    "metric_counts": "metric_id STRING, center_id STRING, count INT",
    "query_log": "query_id STRING, type STRING, query STRING",
    "student_lines": "value STRING",
    "events": (
        "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING"
    ),
    "lineitem": (
        "l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, l_quantity DOUBLE, "
        "l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE, l_returnflag STRING, l_linestatus STRING, "
        "l_shipdate TIMESTAMP_NTZ"
    ),
    "orders": (
        "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
        "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING"
    ),
    "customer": "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, c_mktsegment STRING",
    "nation": "n_nationkey INT, n_name STRING, n_regionkey INT",
    "region": "r_regionkey INT, r_name STRING",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` from ``data_dir``, read with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
