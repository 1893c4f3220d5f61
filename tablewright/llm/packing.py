"""Packing tokenised documents into as few fixed-size training sequences as possible.

Packing depends on lengths alone, so it is planned from the count of pieces per length: a table no
longer than a sequence, however many documents there are. The plan says which pieces of each length,
by their running number, go where; pieces then look up their own place in parallel.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.ranks import number_rows
from tablewright.llm.tokens import load_tokenizer
from tablewright.llm.words import text_blocks
from tablewright.session import cut_lineage


#: Worker processes outlive a job, so the cache is small and emptied after each task.
CACHED_WORDS = 150_000


def document_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and cut those over ``capacity`` ids.

    Returns ``key``, ``piece`` (from 0), ``start`` (ids of the document before the piece), ``length``
    and ``ids`` (little-endian unsigned 32-bit integers). A null or empty text gives the end id alone.
    """
    end = end_id.to_bytes(4, "little")
    names = [key, "piece", "start", "length", "ids"]

    def run(batches):
        words = load_tokenizer(tokenizer, CACHED_WORDS)
        for batch in batches:
            keys = batch.column(0)
            for first, block in text_blocks(batch.column(1), 2_000_000):
                row, start, ids = [], [], []
                for i, raw in enumerate(words.encode(block)):
                    raw += end
                    for at in range(0, len(raw), 4 * capacity):
                        row.append(first + i)
                        start.append(at // 4)
                        ids.append(raw[at : at + 4 * capacity])
                start = np.array(start)
                columns = [keys.take(pa.array(row)), start // capacity, start, [len(x) // 4 for x in ids], ids]
                types = [keys.type, pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)
        words.forget_words()

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, piece int, start long, length long, ids binary")


def _exact_fill(gap: int, left: np.ndarray, top: int | None = None, parts: int = 3) -> list[int] | None:
    """One, two or three lengths in stock that sum to ``gap``, the longest first; none over ``top``."""
    top = gap if top is None else min(top, gap)
    if gap <= top and left[gap]:
        return [gap]
    if parts >= 2:
        a = np.arange(min(top, gap - 1), (gap - 1) // 2, -1)
        fits = np.flatnonzero((left[a] > 0) & (left[gap - a] > (a == gap - a)))
        if len(fits):
            a = int(a[fits[0]])
            return [a, gap - a]
    if parts >= 3:
        a = np.arange(min(top, gap - 2), (gap - 1) // 3, -1)
        for a in a[left[a] > 0].tolist():
            left[a] -= 1
            rest = _exact_fill(gap - a, left, a, 2)
            left[a] += 1
            if rest:
                return [a, *rest]
    return None


def plan_sequences(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces of every length go.

    Takes the longest length in stock, looks up one to three lengths that exactly fill what is left,
    and repeats the combination as often as the stock allows. Where nothing fills the gap exactly, the
    longest length that fits is added first. Each row of the result places ``times`` pieces of
    ``length``, numbered from ``first``, at ``offset`` of consecutive sequences from ``sequence``.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    used = np.zeros_like(left)
    rows, sequence, longest = [], 0, capacity
    while True:
        while longest and not left[longest]:
            longest -= 1
        if not longest:
            return pd.DataFrame(rows, columns=["length", "first", "times", "sequence", "offset"], dtype="int64")
        trial = left.copy()
        chosen, gap = [longest], capacity - longest
        trial[longest] -= 1
        while gap:
            fill = _exact_fill(gap, trial)
            if not fill:
                fitting = np.flatnonzero(trial[: gap + 1])
                if not len(fitting):
                    break
                fill = [int(fitting[-1])]
            for length in fill:
                trial[length] -= 1
            chosen += fill
            gap -= sum(fill)
        lengths, need = np.unique(chosen, return_counts=True)
        times = int((left[lengths] // need).min())
        offset = 0
        for length in chosen:
            rows.append((length, used[length], times, sequence, offset))
            used[length] += times
            left[length] -= times
            offset += length
        sequence += times


def pack_pieces(pieces: DataFrame, capacity: int = 2048, keys: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens; other columns stay.

    Sequences are filled from offset 0 without gaps. Needs a ``length`` column; an empty table stays empty,
    repeated rows get places of their own, and columns that already have one of the two names are replaced.
    """
    stored = cut_lineage(pieces)
    counts = {r["length"]: r["count"] for r in stored.groupBy("length").count().collect()}
    plan = plan_sequences(counts, capacity).sort_values(["length", "first"])
    # Pieces of a length are numbered from 0, so length and number together sort like one integer.
    span = 1 + max(counts.values(), default=0)
    edge = (plan["length"] * span + plan["first"]).to_numpy()
    first, sequence, offset = (plan[c].to_numpy() for c in ("first", "sequence", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(edge, (length * span + number).to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + number.to_numpy() - first[at], "offset": offset[at]})

    rows = stored.select(F.struct("*").alias("row"), "length", F.xxhash64(*keys).alias("key"))
    placed = number_rows(rows, "length", "key", "number").withColumn("place", place("length", "number"))
    kept = [F.col("row").getField(c).alias(c) for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    return placed.select(*kept, "place.*")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 2048 word-level BPE ids; each piece's ids as a checksum."""
    pieces = document_pieces(docs, "word_bpe_49k.json")
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of the ``documents`` table goes."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
