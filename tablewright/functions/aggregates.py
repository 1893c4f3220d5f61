"""Aggregate Column helpers: sum-product and truncated integer mean.

Both are built from native aggregates, so Spark computes them partially on each task
before the shuffle and the shuffle carries one small row per group and task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def sum_product(price: Column, qty: Column) -> Column:
    """Sum of price x quantity as double, rows with a NULL skipped, 0.0 over no rows."""
    term = price.cast("double") * qty.cast("long").cast("double")
    return F.coalesce(F.sum(term), F.lit(0.0))


def int_mean(col: Column) -> Column:
    """64-bit sum of non-NULL values divided by their number, truncated toward zero."""
    total = F.sum(col.cast("long"))
    n = F.count(col)
    return F.when(n > 0, F.call_function("div", total, n))


def _sum_product_pandas(price: pd.Series, qty: pd.Series) -> float:
    valid = price.notna() & qty.notna()
    return float((price[valid].astype("float64") * qty[valid].astype("float64")).sum())


def register_sum_product(spark: SparkSession, name: str = "SUMPRODUCT"):
    """Registers the sum-product aggregate under ``name`` for SQL ``GROUP BY`` queries.

    SQL functions cannot wrap an aggregate, so the SQL spelling is a grouped-aggregate
    pandas UDF. It has no partial aggregation: every row of a group reaches one Python
    worker. DataFrame code should use :func:`sum_product`, which does.
    """
    udf = F.pandas_udf(_sum_product_pandas, "double")
    spark.udf.register(name, udf)
    return udf
