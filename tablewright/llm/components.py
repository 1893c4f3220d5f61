"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import cut_lineage


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them; links run from a down to b."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    rest = links.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return rest.union(low.select("a", "low")).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node that it reaches: columns ``node``, ``root``.

    ``links`` has two integer columns. Nodes without a link, and links of a node to itself, are
    left out. Alternating star rounds shorten all paths until each component is one star; every
    round is a few grouped minima and equi-joins over links and is stored in the shared working
    folder, so no component is gathered in one task and a lost executor costs one round at most.
    """
    a, b = links.columns[:2]
    now = cut_lineage(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).cast("long").alias("a"), F.least(a, b).cast("long").alias("b"))
        .distinct()
    )
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if state == seen or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        now = cut_lineage(_small_star(_large_star(now)))
