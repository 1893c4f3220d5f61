"""Jobs over metric counts, inventory records and score maps."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.aggregates import register_sum_product, sum_product
from tablewright.operators.aggregates import combine_maps, pivot_sum
from tablewright.operators.joins import ratio_metrics as pair_ratios
from tablewright.plans.tables import SCHEMAS, load
from tablewright.sources.files import read_json_lines

METRIC_SUFFIXES = ["n", "d", "t"]


def metric_pivot_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per centre, the 64-bit count total for each metric suffix letter (n, d, t)."""
    counts = load(spark, data_dir, "metric_counts").select(
        "center_id", F.substring("metric_id", -1, 1).alias("suffix"), "count"
    )
    return pivot_sum(counts, ["center_id"], "suffix", "count", METRIC_SUFFIXES)


METRIC_PIVOT_SUM_SQL = """
SELECT center_id,
  CAST(sum(count) FILTER (WHERE right(metric_id, 1) = 'n') AS BIGINT) AS n,
  CAST(sum(count) FILTER (WHERE right(metric_id, 1) = 'd') AS BIGINT) AS d,
  CAST(sum(count) FILTER (WHERE right(metric_id, 1) = 't') AS BIGINT) AS t
FROM metric_counts GROUP BY center_id
"""


def ratio_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metric rows (count as double) followed by one ratio row per numerator and
    denominator pair of equal stem and centre."""
    counts = load(spark, data_dir, "metric_counts")
    originals = counts.select("metric_id", "center_id", F.col("count").cast("double").alias("count"))
    ratios = pair_ratios(counts, "metric_id", ["center_id"], "count")
    return originals.unionByName(ratios.select("metric_id", "center_id", "count"))


RATIO_METRICS_SQL = """
WITH num AS (SELECT left(metric_id, length(metric_id) - 1) AS stem, center_id, count FROM metric_counts WHERE metric_id LIKE '%n'),
den AS (SELECT left(metric_id, length(metric_id) - 1) AS stem, center_id, count FROM metric_counts WHERE metric_id LIKE '%d')
SELECT metric_id, center_id, CAST(count AS DOUBLE) AS count FROM metric_counts
UNION ALL
SELECT num.stem, num.center_id, CAST(num.count AS DOUBLE) / nullif(den.count, 0)
FROM num JOIN den ON num.stem = den.stem AND num.center_id = den.center_id
"""


def inventory_value(inventory: DataFrame) -> DataFrame:
    """Per exact make (NULL is one group): sum of retail value x stock, 0.0 when none."""
    return inventory.groupBy("make").agg(
        sum_product(F.col("retail_value"), F.col("stock")).alias("total_value")
    )


def inventory_value_by_make(spark: SparkSession, json_path: str) -> DataFrame:
    """Total stock value per make from inventory records stored as JSON lines.

    Registers the sum-product aggregate as ``SUMPRODUCT`` for SQL users of the same
    session; the job itself uses the native aggregate, which combines partial sums on
    each task before the shuffle.
    """
    register_sum_product(spark)
    inventory = read_json_lines(spark, json_path, SCHEMAS["inventory"])
    return inventory_value(inventory)


INVENTORY_VALUE_BY_MAKE_SQL = """
SELECT make, coalesce(sum(retail_value * stock), 0.0) AS total_value FROM inventory GROUP BY make
"""


def normalized_make_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock value per normalised make (trimmed, lower case) over distinct records, with
    each make's share of the grand total."""
    inventory = load(spark, data_dir, "inventory").distinct()
    keyed = inventory.select(
        F.lower(F.trim(F.col("make"))).alias("make_key"), "retail_value", "stock"
    ).where(F.col("make_key").isNotNull())
    per_make = keyed.groupBy("make_key").agg(
        F.count(F.lit(1)).alias("n_records"),
        sum_product(F.col("retail_value"), F.col("stock")).alias("total_value"),
    )
    # A global aggregate has exactly one row, which is what makes broadcasting it safe.
    grand = per_make.agg(F.sum("total_value").alias("_grand")).withColumn("_one", F.lit(1))
    return (
        per_make.withColumn("_one", F.lit(1))
        .join(F.broadcast(grand), "_one")
        .select(
            "make_key", "n_records", "total_value",
            F.when(F.col("_grand") != 0, F.col("total_value") / F.col("_grand")).alias("share"),
        )
    )


NORMALIZED_MAKE_VALUE_SQL = """
WITH d AS (SELECT DISTINCT * FROM inventory),
m AS (
  SELECT lower(trim(make)) AS make_key, count(*) AS n_records,
         coalesce(sum(retail_value * stock), 0.0) AS total_value
  FROM d WHERE make IS NOT NULL GROUP BY 1
)
SELECT make_key, n_records, total_value, total_value / nullif(sum(total_value) OVER (), 0) AS share FROM m
"""


def merge_score_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """One merged score map per group id, summing equal player keys across the group."""
    maps = load(spark, data_dir, "score_maps")
    return combine_maps(maps, ["id"], "score_map", "sum", "merged")


MERGE_SCORE_MAPS_SQL = """
WITH e AS (
  SELECT id, unnest(map_keys(score_map)) AS k, unnest(map_values(score_map)) AS v FROM score_maps
), s AS (
  SELECT id, k, sum(v) AS v FROM e WHERE v IS NOT NULL GROUP BY 1, 2
), ids AS (SELECT DISTINCT id FROM score_maps)
SELECT ids.id, coalesce(map_from_entries(list(struct_pack(k := s.k, v := s.v)) FILTER (WHERE s.k IS NOT NULL)), MAP {}) AS merged
FROM ids LEFT JOIN s ON s.id = ids.id GROUP BY ids.id
"""


def merge_maps_by_function(
    spark: SparkSession, data_dir: str, combine: Callable[[Column, Column], Column] = lambda a, b: a * b
) -> DataFrame:
    """One merged score map per group id, joining the values of equal keys with ``combine``
    (their product unless the caller gives another function)."""
    return combine_maps(load(spark, data_dir, "score_maps"), ["id"], "score_map", combine, "merged")


MERGE_MAPS_BY_PRODUCT_SQL = MERGE_SCORE_MAPS_SQL.replace("sum(v)", "product(v)")
