"""Finding benchmark passages in training documents with spaced seeds.

A seed hashes the words at fixed places of a short window and ignores those between, so a few
substituted words leave most seeds intact. Seeds that documents share with a benchmark are joined,
and the words around each hit are compared one by one along the hit's alignment.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.sketch import hash_filter, passing, unpack_filter
from tablewright.llm.words import hash_words, mix, text_blocks
from tablewright.session import cut_lineage

#: 1 marks a word that counts, 0 one that may differ. Wherever 2 of 13 words, 3 of 16 or 4 of 21 differ, one
#: of these fits between them. A longer passage with over 80 % equal words has a part of 13 to 25 words that has too.
MASKS = ("111011011", "11010010111", "11110111", "111001000111", "1110101000011")


def _item_masks(n: int, min_words: int, share: float) -> tuple[str, ...]:
    """The masks for an item of ``n`` words; one that must match as a whole gets masks of its own length.

    As many words as may differ lie in as many of its parts at most, and some mask leaves out just those.
    """
    if n >= min_words:
        return MASKS
    differ = max((k for k in range(n) if n - k > share * n + 1e-9), default=0)
    part = np.arange(n) * (differ + 2) // max(n, 1)
    return tuple(dict.fromkeys("".join("01"[p not in out] for p in part) for out in combinations(range(differ + 2), differ))) if n else ()


def _seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """A hash for each start of a window, over the words that the mask marks."""
    n = len(words) - len(mask) + 1
    total = np.zeros(max(n, 0), np.uint64)
    for i in np.flatnonzero(np.array(list(mask)) == "1").tolist():
        total = (total + words[i : i + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
    return mix(total + np.uint64(int("1" + mask, 2)))


def _benchmark_seeds(items: DataFrame, key: str, text: str, min_words: int, share: float) -> DataFrame:
    """``item``, its word hashes, and its seeds with their places, one row per item."""

    def run(batches):
        for batch in batches:
            for first, block in text_blocks(batch.column(1)):
                words, starts = hash_words(block)
                each = [words[a:b] for a, b in zip(starts, starts[1:])]
                seeds = [[np.zeros(0, np.uint64), *(_seeds(w, m) for m in _item_masks(len(w), min_words, share))] for w in each]
                flat = [np.concatenate(s).view(np.int64) for s in seeds]
                at = [np.concatenate([np.arange(len(x)) for x in s]) for s in seeds]
                lists = [pa.array(c, pa.list_(pa.int64())) for c in ([w.view(np.int64) for w in each], flat, at)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(block)), *lists], names=["item", "words", "seeds", "at"])

    form = f"item {items.schema[key].dataType.simpleString()}, words array<long>, seeds array<long>, at array<long>"
    return items.select(key, text).mapInArrow(run, form)


def _regions(docs: DataFrame, known: bytes, masks: list[str], key: str, text: str, around: int) -> DataFrame:
    """Stretches of documents near seeds that may be in the benchmark, with the words and the seeds."""
    def run(batches):
        table = unpack_filter(known)
        for batch in batches:
            keys, out = batch.column(0), []
            for first, block in text_blocks(batch.column(1)):
                words, starts = hash_words(block)
                hits = []
                for mask in masks:
                    seeds = _seeds(words, mask)
                    at = passing(table, seeds)
                    hits.append((at, seeds[at], at + len(mask)))
                at, seeds, end = (np.concatenate(h) for h in zip(*hits))
                doc = np.searchsorted(starts, at, "right") - 1
                inside = end <= starts[np.minimum(doc + 1, len(starts) - 1)]
                order = np.lexsort((at[inside], doc[inside]))
                at, seeds, doc = at[inside][order], seeds[inside][order], doc[inside][order]
                if not len(at):
                    continue
                new = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(at, prepend=-1) > 2 * around))
                for i, j in zip(new, [*new[1:], len(at)]):
                    d = int(doc[i])
                    low = max(int(starts[d]), int(at[i]) - around)
                    high = min(int(starts[d + 1]), int(at[j - 1]) + max(map(len, masks)) + around)
                    out.append((first + d, low - int(starts[d]), words[low:high].view(np.int64), seeds[i:j].view(np.int64), at[i:j] - low))
            row, start, *lists = zip(*out) if out else [()] * 5
            columns = [keys.take(pa.array(row, pa.int64())), pa.array(start, pa.int64()), *(pa.array(x, pa.list_(pa.int64())) for x in lists)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc", "start", "words", "seeds", "at"])

    form = f"doc {docs.schema[key].dataType.simpleString()}, start long, words array<long>, seeds array<long>, at array<long>"
    return docs.select(key, text).mapInArrow(run, form)


def _overlap(a: np.ndarray, b: np.ndarray, shift: int, share: float) -> tuple[int, int]:
    """The longest stretch of ``b`` against ``a`` moved by ``shift`` with over ``share`` equal words: start in ``b``, length.

    An equal word earns what a different one costs at just that share, so such a stretch has points
    left. Of several equally long ones, the first with the most equal words counts.
    """
    low, high = max(0, -shift), min(len(b), len(a) - shift)
    same = a[low + shift : high + shift] == b[low:high]
    if not same.any():
        return 0, 0
    total = np.concatenate([[0], np.cumsum(np.where(same, 1 - share, -share))])
    begin = np.searchsorted(-np.minimum.accumulate(total), 1e-9 - total, "right")  # the first place with fewer points
    length = np.arange(len(total)) - begin
    longest = np.flatnonzero(length == length.max())
    end = longest[np.argmax(total[longest] - total[begin[longest]])]
    return low + int(begin[end]), int(length[end])


def contaminated(
    docs: DataFrame, benchmark: DataFrame, min_words: int = 13, share: float = 0.8, around: int = 48,
    key: str = "doc_id", item_key: str = "item_id", text: str = "text",
) -> DataFrame:
    """Documents that hold benchmark passages: one row for each document and item with the longest overlap.

    Columns: ``key``, ``item_key``, ``doc_start`` and ``item_start`` (in words), ``n_words`` and
    ``n_equal``. An overlap has at least ``min_words`` aligned words, or the whole item if that is
    shorter, and over ``share`` of them are equal; the columns describe it from its first equal word
    to its last. Case and punctuation don't count. Items and texts without words, null texts
    included, match nothing.
    """
    items = cut_lineage(_benchmark_seeds(benchmark, item_key, text, min_words, share))
    seeds = items.select("item", F.explode(F.arrays_zip("seeds", "at")).alias("s")).select("item", F.col("s.seeds").alias("seed"), F.col("s.at").alias("item_at"))
    short = items.select(F.size("words").alias("n")).where(F.col("n") < min_words).distinct().collect()
    masks = list(dict.fromkeys([*MASKS, *(m for r in short for m in _item_masks(r["n"], min_words, share))]))
    regions = cut_lineage(_regions(docs, hash_filter(seeds.select("seed")), masks, key, text, around))
    hits = regions.select("doc", "start", F.explode(F.arrays_zip("seeds", "at")).alias("s")).select("doc", "start", F.col("s.seeds").alias("seed"), F.col("s.at").alias("doc_at"))
    aligned = hits.join(seeds, "seed").select("doc", "start", "item", (F.col("doc_at") - F.col("item_at")).alias("shift")).distinct()
    pairs = aligned.join(regions.select("doc", "start", "words"), ["doc", "start"]).join(items.select("item", F.col("words").alias("item_words")), "item")

    def run(batches):
        for batch in batches:
            doc, start, item, shift, a, b = (batch.column(c) for c in ("doc", "start", "item", "shift", "words", "item_words"))
            rows = []
            for i, (at, by) in enumerate(zip(start.to_pylist(), shift.to_pylist())):
                x, y = a[i].values.to_numpy(), b[i].values.to_numpy()
                begin, n = _overlap(x, y, by, share)
                if n >= min(min_words, len(y)):
                    same = begin + np.flatnonzero(x[begin + by : begin + by + n] == y[begin : begin + n])
                    first, last = int(same[0]), int(same[-1])
                    rows.append((i, at + by + first, first, last - first + 1, len(same)))
            row, *numbers = zip(*rows) if rows else [()] * 5
            row = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays([doc.take(row), item.take(row), *(pa.array(c, pa.int64()) for c in numbers)], names=["doc", "item", "doc_start", "item_start", "n_words", "n_equal"])

    kinds = {c: pairs.schema[c].dataType.simpleString() for c in ("doc", "item")}
    found = pairs.mapInArrow(run, f"doc {kinds['doc']}, item {kinds['item']}, doc_start long, item_start long, n_words long, n_equal long")
    best = F.max(F.struct("n_equal", "n_words", -F.col("doc_start"), "item_start")).alias("best")
    best = found.groupBy("doc", "item").agg(best)
    return best.select(
        F.col("doc").alias(key), F.col("item").alias(item_key), (-F.col("best.col3")).alias("doc_start"), "best.item_start", "best.n_words", "best.n_equal"
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which ``documents`` hold passages of which ``benchmark`` items."""
    return contaminated(*(spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark")))
