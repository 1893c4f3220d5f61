"""How many shuffle partitions a job needs for its number of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_PARTITION = 200_000


def partition_count(rows: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> int:
    """Partitions for work that takes much memory per row: as many as the session shuffles into, and
    more once a partition would hold over ``rows_per_partition`` rows. Counts ``rows``, which is cheap
    for a stored table.

    Spark merges partitions by their compressed size, and sorts and groupings need some 20 times as
    much. It leaves partitions as they are if their number is given."""
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, -(-rows.count() // rows_per_partition))
