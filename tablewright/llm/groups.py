"""Comparing the rows of groups of any size with each other."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meetings(rows: DataFrame, group: str, spread: str, block: int) -> DataFrame:
    """Add ``meet``, a long under which the rows of each ``group`` come together; single rows are left out.

    A group of more than ``block`` rows is dealt into parts by a hash of ``spread``, and each pair
    of parts meets by itself, so every two rows meet somewhere and no meeting grows with its group.
    """
    shared = rows.groupBy(group).agg(F.count("*").alias("_n")).where("_n > 1")
    parts = F.ceil(F.col("_n") / block)
    zero = F.lit(0).cast("long")
    other = F.explode(F.when(parts == 1, F.array(zero)).otherwise(F.sequence(zero, parts - 1)))
    return (
        rows.join(shared, group)
        .withColumn("_mine", F.pmod(F.xxhash64(spread), parts))
        .withColumn("_other", other)
        .withColumn("meet", F.xxhash64(group, F.least("_mine", "_other"), F.greatest("_mine", "_other")))
        .drop("_n", "_mine", "_other")
    )


def connecting_pairs(
    group: np.ndarray, close: Callable[[np.ndarray, np.ndarray], np.ndarray], small: int = 8
) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of close pairs that connect, within each run of equal ``group``, all that close pairs connect.

    ``close(i, j)`` tells for two arrays of row numbers which pairs are close. Small groups are
    compared pair by pair, all groups at once; in a larger one each row found is taken off the
    list of rows to compare, so the pairs returned stay fewer than the rows.
    """
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    size = np.diff(first, append=len(group))
    in_small = np.repeat(size <= small, size)
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]

    def keep(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        near = close(i, j)
        left.append(i[near])
        right.append(j[near])
        return near

    for step in range(1, min(small, int(size.max()))):
        i = np.flatnonzero((group[step:] == group[:-step]) & in_small[step:])
        keep(i, i + step)
    for at in np.flatnonzero(size > small):
        todo = np.arange(first[at] + 1, first[at] + size[at])
        front = [first[at]]
        while len(todo):
            x = front.pop() if front else todo[0]
            todo = todo[todo != x]
            near = keep(np.full(len(todo), x), todo)
            front.extend(todo[near])
            todo = todo[~near]
    return np.concatenate(left), np.concatenate(right)
