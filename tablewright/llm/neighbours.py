"""Approximate nearest neighbours by learned partitions.

A bounded sample gives a neighbour graph, which is cut into balanced partitions with few links
between them. A small softmax classifier learns which partitions a vector's neighbours lie in. It
files every row under its likeliest partition and sends each query to as many partitions as the
sample needed to reach the wanted recall; those rows are ranked by exact inner products.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _top(scores: np.ndarray, k: int) -> np.ndarray:
    return np.argpartition(-scores, min(k, scores.shape[1] - 1), axis=1)[:, :k]


def _halve(links: np.ndarray, members: np.ndarray, vectors: np.ndarray, sweeps: int = 12) -> np.ndarray:
    """Cut ``members`` into two equal halves with few links between them; True marks the second half."""
    own = vectors[members] - vectors[members].mean(axis=0)
    axis = np.linalg.svd(own, full_matrices=False)[2][0]
    side = np.zeros(len(members), bool)
    side[np.argsort(own @ axis, kind="stable")[len(members) // 2 :]] = True
    place = np.full(len(vectors), -1)
    place[members] = np.arange(len(members))
    near = place[links[members]]
    for _ in range(sweeps):
        other = ((side[near] != side[:, None]) & (near >= 0)).sum(axis=1)
        gain = 2 * other - (near >= 0).sum(axis=1)
        a, b = (np.flatnonzero(side == s) for s in (False, True))
        a, b = (x[np.argsort(-gain[x], kind="stable")] for x in (a, b))
        n = min(len(a), len(b))
        swap = np.flatnonzero(gain[a[:n]] + gain[b[:n]] > 0)[: max(1, n // 4)]
        if not len(swap):
            break
        side[a[swap]], side[b[swap]] = True, False
    return side


class PartitionRouter:
    """Balanced partitions of a sample and the classifier that finds them for any vector."""

    def __init__(self, sample: np.ndarray, partitions: int, k: int, recall: float):
        near = np.vstack([_top(self._without_self(sample, i), k) for i in range(0, len(sample), 1024)])
        part = np.zeros(len(sample), np.int64)
        levels = partitions.bit_length() - 1
        for _ in range(levels):
            halves = [(np.flatnonzero(part == p)) for p in range(part.max() + 1)]
            part = part * 2
            for members in halves:
                part[members[_halve(near, members, sample)]] += 1
        wanted = np.zeros((len(sample), partitions))
        np.add.at(wanted, (np.arange(len(sample))[:, None], part[near]), 1 / near.shape[1])
        wanted = (wanted + np.eye(partitions)[part]) / 2
        self.weights = self._fit(sample, wanted)
        filed = self.order(sample)
        home = filed[:, 0]
        # Recall on the sample if each vector visits its first 1, 2, ... partitions.
        rank = np.argsort(filed, axis=1)
        visit = np.take_along_axis(rank, home[near], axis=1)
        reached = [(visit < n).mean() for n in range(1, partitions + 1)]
        self.probes = 1 + int(np.argmax(np.array(reached) >= recall))

    @staticmethod
    def _without_self(sample: np.ndarray, start: int) -> np.ndarray:
        scores = sample[start : start + 1024] @ sample.T
        scores[np.arange(len(scores)), start + np.arange(len(scores))] = -np.inf
        return scores

    @staticmethod
    def _fit(x: np.ndarray, wanted: np.ndarray, steps: int = 150) -> np.ndarray:
        """Softmax regression by gradient steps of adapted size."""
        x = np.hstack([x, np.ones((len(x), 1))])
        w = np.zeros((x.shape[1], wanted.shape[1]))
        m, v = np.zeros_like(w), np.zeros_like(w)
        for step in range(1, steps + 1):
            z = x @ w
            p = np.exp(z - z.max(axis=1, keepdims=True))
            g = x.T @ (p / p.sum(axis=1, keepdims=True) - wanted) / len(x)
            m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
            w -= 0.3 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        return w

    def order(self, x: np.ndarray) -> np.ndarray:
        """All partitions of each vector, the likeliest first."""
        return np.argsort(-(x @ self.weights[:-1] + self.weights[-1]), axis=1, kind="stable")


def _search(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best rows for each query by inner product, ties to the smaller id."""
    out = []
    x, ids = np.array(rows["vector"].tolist(), np.float64), rows["id"].to_numpy()
    if not len(rows):
        queries = queries.iloc[:0]
    step = max(1, 4_000_000 // max(1, len(ids)))
    for at in range(0, len(queries), step):
        part = queries.iloc[at : at + step]
        q = np.array(part["vector"].tolist(), np.float64)
        scores = q @ x.T
        scores[part["id"].to_numpy()[:, None] == ids] = -np.inf
        least = -np.partition(-scores, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
        for query, vector, row, low in zip(part["id"], q, scores, least):
            # Products of matrices may round equal vectors differently, so near ties are summed anew.
            close = np.flatnonzero((row >= low - 1e-9 * (1 + abs(low))) & (row > -np.inf))
            exact = (x[close] * vector).sum(axis=1)
            best = np.lexsort((ids[close], -exact))[:k]
            out.append(pd.DataFrame({"query_id": query, "vec_id": ids[close][best], "score": exact[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_neighbours(
    vectors: DataFrame, is_query, k: int = 20, partitions: int = 16, recall: float = 0.97, sample_rows: int = 6000,
    block_rows: int = 20_000, key: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """Each query's ``k`` nearest other rows: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Nearness is the inner product in double precision. The router is fitted on at most
    ``sample_rows`` rows; every row is filed. Rows whose vector is null, all zero, of another length
    than most, or has null or non-finite parts take no part. Partitions are searched in blocks of
    about ``block_rows`` rows, so equal vectors may fill any number of blocks.
    """
    parts = F.col("vector")
    sound = F.exists(parts, lambda v: v != 0) & F.forall(parts, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    all_rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks")).where(sound)
    sample = all_rows.orderBy(F.xxhash64("id")).limit(sample_rows).select("vector").toPandas()["vector"]
    width = int(sample.map(len).mode()[0]) if len(sample) else 0
    form = "query_id long, vec_id long, score double"
    if not width:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    kept = np.array(sample[sample.map(len) == width].tolist())
    while partitions > 1 and len(kept) < 4 * k * partitions:
        partitions //= 2
    router = PartitionRouter(kept, partitions, min(k, max(1, len(kept) - 1)), recall)

    @F.pandas_udf("array<int>")
    def route(column: pd.Series) -> pd.Series:
        return pd.Series(list(router.order(np.array(column.tolist())).astype(np.int32)), index=column.index)

    filed = all_rows.where(F.size("vector") == width).withColumn("parts", route("vector"))
    rows = filed.select("id", "vector", F.element_at("parts", 1).alias("part"))
    asked = filed.where("asks").select("id", "vector", F.explode(F.slice("parts", 1, router.probes)).alias("part"))
    sizes = rows.groupBy("part").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    crowds = asked.groupBy("part").agg(F.ceil(F.count("*") / block_rows).alias("crowds"))
    grid = F.broadcast(sizes.join(crowds, "part"))  # one row per partition
    to = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    rows = rows.join(grid, "part").select("id", "vector", "part", own("blocks").alias("block"), to("crowds").alias("crowd"))
    asked = asked.join(grid, "part").select("id", "vector", "part", to("blocks").alias("block"), own("crowds").alias("crowd"))
    rows = rows.toDF("id", "vector", "part_", "block_", "crowd_")  # the two sides come from one table

    def search(queries: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        return _search(queries, found, k)

    cells = asked.groupBy("part", "block", "crowd").cogroup(rows.groupBy("part_", "block_", "crowd_"))
    found = cells.applyInPandas(search, form)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of every ``embeddings`` row whose id is divisible by 20."""
    return nearest_neighbours(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
