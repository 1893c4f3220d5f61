"""Jobs over order lines and the customers, nations and regions behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.aggregates import totals_by_levels
from tablewright.plans.tables import load


def revenue_by_region_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order line revenue by region, nation and market segment, with subtotals and a grand total.

    Lines are added up per order, then per customer and per nation and segment before the next join,
    so each join meets fewer rows, and the subtotals come from the few rows that are left. A line whose
    order, customer, nation or region is unknown counts under NULL.
    """
    revenue = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    items = load(spark, data_dir, "lineitem").groupBy("l_orderkey")
    orders = load(spark, data_dir, "orders").select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey")
    customers = load(spark, data_dir, "customer").select(
        F.col("c_custkey").alias("o_custkey"), "c_nationkey", F.col("c_mktsegment").alias("segment")
    )
    nations = load(spark, data_dir, "nation").select(
        F.col("n_nationkey").alias("c_nationkey"), F.col("n_name").alias("nation"), "n_regionkey"
    )
    regions = load(spark, data_dir, "region").select(
        F.col("r_regionkey").alias("n_regionkey"), F.col("r_name").alias("region")
    )
    sums = [F.sum("n_items").alias("n_items"), F.sum("revenue").alias("revenue")]
    per_order = items.agg(F.count(F.lit(1)).alias("n_items"), F.sum(revenue).alias("revenue"))
    per_customer = per_order.join(orders, "l_orderkey", "left").groupBy("o_custkey").agg(*sums)
    per_nation = per_customer.join(customers, "o_custkey", "left").groupBy("c_nationkey", "segment").agg(*sums)
    located = per_nation.join(nations, "c_nationkey", "left").join(regions, "n_regionkey", "left")
    levels = [["region", "nation", "segment"], ["region", "nation"], ["region", "segment"], ["region"], ["segment"], []]
    flags = {"region": "all_regions", "nation": "all_nations", "segment": "all_segments"}
    return totals_by_levels(located, levels, flags, sums)


REVENUE_BY_REGION_LEVELS_SQL = """
SELECT r_name AS region, n_name AS nation, c_mktsegment AS segment,
       grouping(r_name) = 1 AS all_regions, grouping(n_name) = 1 AS all_nations, grouping(c_mktsegment) = 1 AS all_segments,
       count(*) AS n_items, sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM lineitem LEFT JOIN orders ON o_orderkey = l_orderkey LEFT JOIN customer ON c_custkey = o_custkey
  LEFT JOIN nation ON n_nationkey = c_nationkey LEFT JOIN region ON r_regionkey = n_regionkey
GROUP BY GROUPING SETS ((r_name, n_name, c_mktsegment), (r_name, n_name), (r_name, c_mktsegment), (r_name), (c_mktsegment), ())
"""
