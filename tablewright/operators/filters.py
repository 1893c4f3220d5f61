"""Row filters. Each keeps the DataFrame's columns and only drops rows.

All are native predicates, so Spark pushes the simple ones into the Parquet scan and
prunes partitions when a partition column is tested.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.rules import row_sum
from tablewright.functions.strings import contains_any


def filter_keywords(
    df: DataFrame, col: str, any_of: Sequence[str], text_col: str, not_prefix: str
) -> DataFrame:
    """Rows whose ``col`` contains any keyword and whose ``text_col`` does not start with
    ``not_prefix``; case-sensitive, and a NULL in either column drops the row."""
    keep = contains_any(F.col(col), any_of) & ~F.col(text_col).startswith(not_prefix)
    return df.where(keep)


def filter_suffix(df: DataFrame, col: str, suffix: str) -> DataFrame:
    """Rows whose ``col`` ends with ``suffix``."""
    return df.where(F.col(col).endswith(suffix))


def filter_partition_prefix(
    df: DataFrame, part_col: str, value: str, col: str, prefix: str
) -> DataFrame:
    """Equality on a partition column and a prefix test on a data column.

    On a partitioned Parquet table this reads one partition folder and hands the prefix
    test to the Parquet reader as ``StringStartsWith``.
    """
    return df.where((F.col(part_col) == value) & F.col(col).startswith(prefix))


def filter_not_equal(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` differs from ``value``; NULLs are dropped too (unlike a delete)."""
    return df.where(F.col(col) != F.lit(value))


def filter_row_sum(df: DataFrame, cols: Sequence[str], at_least: int) -> DataFrame:
    """Rows whose columns add up to at least ``at_least``; a NULL column drops the row."""
    return df.where(row_sum([F.col(c) for c in cols]) >= at_least)
