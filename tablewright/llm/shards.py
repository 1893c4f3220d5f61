"""Sharding documents into leaves of equal bytes by a k-d tree over their metadata.

Every node is split at the weighted median of its widest dimension until its leaves have the target
size. A median is searched digit by digit in sums over all rows, so each search step brings at most
65,536 sums a node to the driver, whatever the number of documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.ranks import number_rows
from tablewright.session import cut_lineage

_DIGITS = (46, 30, 14, 0)  # the lowest bit of each digit of a 62-bit position


def _case(choices: dict[int, Column], on: Column) -> Column:
    return reduce(lambda when, item: when.when(on == item[0], item[1]), choices.items(), F.when(F.lit(False), None))


def _cut_points(rows: DataFrame, place: Column, shares: dict[int, float]) -> dict[int, int]:
    """For each node, the position below which about its share of the bytes lies."""
    found = {node: 0 for node in shares}
    goal: dict[int, float] = {}
    for step, low in enumerate(_DIGITS):
        high = _DIGITS[step - 1] if step else 62
        open_ = F.lit(True) if not step else F.shiftright("_at", high) == F.shiftright(_case({n: F.lit(v) for n, v in found.items()}, F.col("_node")), high)
        sums = (
            rows.where(F.col("_node").isin(list(shares)))
            .withColumn("_at", place)
            .where(open_)
            .groupBy("_node", (F.shiftright("_at", low).bitwiseAND((1 << (high - low)) - 1)).alias("digit"))
            .agg(F.sum("size").alias("bytes"))
            .toPandas()
            .sort_values("digit")
        )
        for node, part in sums.groupby("_node"):
            total = part["bytes"].cumsum()
            want = goal.setdefault(node, shares[node] * int(total.iloc[-1]))
            at = min(int((total <= want).sum()), len(part) - 1)
            before = int(total.iloc[at] - part["bytes"].iloc[at])
            goal[node] = want - before
            found[node] |= int(part["digit"].iloc[at]) << low
            if not low and goal[node] > part["bytes"].iloc[at] / 2:
                found[node] += 1  # the row at the cut goes to the side that is short of it
    return found


def kd_shards(
    docs: DataFrame, shards: int = 8, dimensions: tuple[str, ...] = ("lang", "source"), key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for every document.

    A size is the text's UTF-8 bytes plus one (a null text has none), and shards get nearly equal
    sums. Dimensions are the logarithm of the size and the named columns, numbers scaled to 0..1 and
    anything else hashed to 0..1. Within equal values rows lie in the order of a hash of their text,
    so equal texts with equal metadata are parted by a cut only where that keeps sizes equal. Slots
    number a shard's rows from 0. With fewer rows than shards, some shards stay empty.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    numeric = {f.name for f in docs.schema if f.dataType.typeName() in ("long", "integer", "short", "double", "float")}
    raw = {"_d0": F.log2(size.cast("double"))}
    for i, name in enumerate(dimensions, 1):
        hashed = F.shiftrightunsigned(F.xxhash64(name), 48) / 65536.0
        raw[f"_d{i}"] = F.coalesce(F.col(name).cast("double"), F.lit(0.0)) if name in numeric else hashed
    body = F.coalesce(F.col(text), F.lit(""))
    tie = F.shiftleft(F.shiftrightunsigned(F.xxhash64(body), 34), 16).bitwiseOR(F.shiftrightunsigned(F.xxhash64(key), 48))
    rows = cut_lineage(docs.select(key, size.alias("size"), F.crc32(body.cast("binary")).alias("text_crc32"), tie.alias("_tie"), *(c.alias(n) for n, c in raw.items())))
    ends = rows.agg(*(f(n).alias(f"{f.__name__}{n}") for n in raw for f in (F.min, F.max))).first()
    scaled = {n: (F.col(n) - F.lit(ends[f"min{n}"])) / F.lit((ends[f"max{n}"] or 0) - (ends[f"min{n}"] or 0) or 1.0) for n in raw}
    place = {n: F.shiftleft((c * 65535).cast("long"), 46).bitwiseOR(F.col("_tie")) for n, c in scaled.items()}

    node, leaves = F.lit(0), {0: shards}  # nodes are named by their first shard
    while any(n > 1 for n in leaves.values()):
        now = rows.withColumn("_node", node)
        spread = [F.var_pop(c).alias(n) for n, c in scaled.items()]
        wide = {r["_node"]: max(raw, key=lambda n: r[n] or 0) for r in now.groupBy("_node").agg(*spread).collect()}
        split = {n: k for n, k in leaves.items() if k > 1 and n in wide}
        if not split:
            break
        at = _case({n: place[wide[n]] for n in split}, F.col("_node"))
        cuts = _cut_points(now, at, {n: (k // 2) / k for n, k in split.items()})
        moved = {n: F.when(place[wide[n]] < cuts[n], n).otherwise(n + k // 2) for n, k in split.items()}
        node = F.coalesce(_case(moved, node), node)
        leaves = {m: c for n, k in leaves.items() for m, c in (((n, k // 2), (n + k // 2, k - k // 2)) if n in split else ((n, 1),))}
    dealt = rows.withColumn("shard", node.cast("int"))
    return number_rows(dealt, "shard", key, "slot").select(key, "size", "text_crc32", "shard", "slot")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all ``documents`` into eight shards of nearly equal bytes."""
    shards = kd_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return shards.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})
