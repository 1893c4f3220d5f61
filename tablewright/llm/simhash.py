"""Near-duplicate documents by 64-bit SimHash fingerprints and pigeonring filtering.

A fingerprint is cut into a ring of equal segments. If two fingerprints differ in at most ``t``
bits, then some segment starts a chain whose cumulative difference after ``l`` segments stays
within ``l * t / segments`` for every ``l``. The first budgets are below one and below two, so the
leading segments agree exactly and one half of the next ones does as well: those bits are an
equi-join key, and the rest of the chain is tested before anything counts as a link.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.components import component_roots
from tablewright.llm.words import text_blocks, whole_groups
from tablewright.session import cut_lineage

_LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: str, words: int) -> list[int]:
    """XXH64 (seed 42) of every run of ``words`` words, ASCII letters lower-cased, joined by spaces."""
    found = text.encode().lower().split()
    if not found:
        return []
    runs = zip(*(found[i:] for i in range(words))) if len(found) >= words else [found]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    return [digest(join(run), 42) for run in runs]


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One 64-bit value per document whose bits are those set in over half of its hashes.

    ``hashes`` holds the documents' hashes one after the other, ``counts`` their numbers. Every
    eighth bit is summed at once in the byte lanes of a word, over runs of at most 255 hashes.
    """
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    n = counts[full]
    runs = -(-n // 255)
    first_run = np.cumsum(runs) - runs
    first_hash = np.cumsum(n) - n
    starts = np.repeat(first_hash - 255 * first_run, runs) + 255 * np.arange(runs.sum())
    for shift in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(shift)) & _LANES, starts)
        ones = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first_run, axis=0)
        for byte in range(8):
            out[full] |= (2 * ones[:, byte] > n).astype(np.uint64) << np.uint64(8 * byte + shift)
    return out


def fingerprints(docs: DataFrame, words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``fp`` (the fingerprint as a signed long) for every document; whole texts are read."""

    def run(batches):
        for batch in batches:
            values = []
            for _, block in text_blocks(batch.column(1)):
                each = [shingle_hashes(t, words) for t in block]
                flat = np.fromiter((h for hs in each for h in hs), np.uint64, sum(map(len, each)))
                values.append(majority_bits(flat, np.array([len(hs) for hs in each])))
            if values:
                fp = pa.array(np.concatenate(values).view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column(0), fp], names=[key, "fp"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, fp long")


def _chain(max_bits: int, segments: int) -> tuple[int, int]:
    """How many leading segments must agree exactly, and how many more may differ in one bit."""
    budget = [length * max_bits // segments for length in range(1, segments + 1)]
    return budget.count(0), budget.count(1)


def chain_keys(fp, max_bits: int, segments: int):
    """The equi-join keys of a fingerprint: two for each segment that a chain may start at."""
    width = 64 // segments
    exact, near = _chain(max_bits, segments)
    low = near * width // 2
    keys = []
    for i in range(segments):
        turned = fp if not i else F.shiftleft(fp, i * width).bitwiseOR(F.shiftrightunsigned(fp, 64 - i * width))
        head = F.shiftrightunsigned(turned, 64 - exact * width)
        rest = F.shiftrightunsigned(turned, 64 - (exact + near) * width)
        halves = [(F.shiftrightunsigned(rest, low), near * width - low), (rest, low)]
        for half, (part, bits) in enumerate(halves):
            part = part.bitwiseAND(F.lit((1 << bits) - 1).cast("long"))
            tag = F.lit((2 * i + half) << 56).cast("long")
            keys.append(tag.bitwiseOR(F.shiftleft(head, max(low, near * width - low))).bitwiseOR(part))
    return F.array(*keys)


def _within_budget(a: np.ndarray, b: np.ndarray, start: np.ndarray, max_bits: int, segments: int) -> np.ndarray:
    """True where the chain from segment ``start`` keeps every cumulative budget, the last being ``max_bits``."""
    width = 64 // segments
    diff = a ^ b
    turn = (start * width).astype(np.uint64)
    diff = np.where(turn > 0, (diff << turn) | (diff >> (np.uint64(64) - np.maximum(turn, np.uint64(1)))), diff)
    alive = np.arange(len(diff))
    for length in range(1, segments + 1):
        bits = np.bitwise_count(diff[alive] >> np.uint64(64 - length * width))
        alive = alive[bits <= length * max_bits // segments]
    out = np.zeros(len(diff), bool)
    out[alive] = True
    return out


def group_links(key: np.ndarray, fp: np.ndarray, max_bits: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of links that connect, within each run of equal keys, all rows that chains connect.

    Small groups are compared pair by pair in one vectorised pass; in a large group each row found
    is taken off the list of rows to compare, so the links stay fewer than the rows.
    """
    start = ((key >> 57) & 63).astype(np.int64)
    first = np.flatnonzero(np.diff(key, prepend=key[0] - 1))
    size = np.diff(first, append=len(key))
    small = np.repeat(size <= 8, size)
    left, right = [], []
    for step in range(1, min(8, int(size.max()))):
        i = np.flatnonzero((key[step:] == key[:-step]) & small[step:])
        i = i[_within_budget(fp[i], fp[i + step], start[i], max_bits, segments)]
        left.append(i)
        right.append(i + step)
    for at in np.flatnonzero(size > 8):
        todo = np.arange(first[at], first[at] + size[at])
        while len(todo):
            front, todo = [todo[0]], todo[1:]
            while front and len(todo):
                x = front.pop()
                near = _within_budget(fp[todo], fp[x], start[todo], max_bits, segments)
                left.append(np.full(near.sum(), x))
                right.append(todo[near])
                front.extend(todo[near])
                todo = todo[~near]
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def near_links(nodes: DataFrame, max_bits: int = 3, segments: int = 8, block: int = 20_000) -> DataFrame:
    """Links (``a``, ``b``) between nodes whose fingerprints differ in at most ``max_bits`` bits.

    ``nodes`` has ``node`` and ``fp``, one row per distinct fingerprint. The links join up exactly
    the nodes that all close pairs would join up, without listing those pairs. A key shared by more
    than ``block`` nodes is cut into parts, and each pair of parts is compared in a group of its own.
    """
    keyed = nodes.select("node", "fp", F.explode(chain_keys(F.col("fp"), max_bits, segments)).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / block)
    mine = F.pmod(F.xxhash64("fp"), parts)
    other = F.explode(F.when(parts == 1, F.array(F.lit(0).cast("long"))).otherwise(F.sequence(F.lit(0).cast("long"), parts - 1)))
    met = (
        keyed.join(shared, "key")
        .select("key", "node", "fp", mine.alias("mine"), other.alias("other"))
        .select("key", "node", "fp", F.xxhash64("key", F.least("mine", "other"), F.greatest("mine", "other")).alias("meet"))
    )

    def run(batches):
        for table in whole_groups(batches, "meet"):
            key, node, fp = (table.column(c).to_numpy() for c in ("key", "node", "fp"))
            a, b = group_links(key, fp.view(np.uint64), max_bits, segments)
            yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], names=["a", "b"])

    return met.repartition("meet").sortWithinPartitions("meet", "key").mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame, words: int = 3, max_bits: int = 3, segments: int = 8, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id`` for every document.

    Documents link when their fingerprints differ in at most ``max_bits`` bits; the component id is
    the smallest key reachable over links, the document's own included. A null or wordless text
    has fingerprint zero and links like any other; an empty table gives no rows; repeated keys are
    answered once per row.
    """
    marked = cut_lineage(fingerprints(docs, words, key, text))
    nodes = cut_lineage(marked.groupBy("fp").agg(F.min(key).alias("node")))
    roots = component_roots(near_links(nodes, max_bits, segments))
    named = nodes.join(roots, "node", "left").select("fp", F.coalesce("root", "node").alias("component_id"))
    return marked.join(named, "fp").select(
        key, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table, by three-word shingles and three bits."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
