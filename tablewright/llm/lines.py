"""Removing lines that nearly repeat an earlier line, by an exact set-similarity join.

A line counts as its set of words, the rarest first. Two sets that are similar enough share a word
among the first few of each, so only those prefixes are joined. Sizes, the places of the shared word
and a 128-bit signature rule out most pairs that meet; the rest are compared word by word.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.sketch import hash_filter, passing, unpack_filter
from tablewright.llm.words import hash_line_words, hash_words, mix, text_blocks, whole_groups
from tablewright.session import cut_lineage, in_small_batches

#: Words are counted by the leading bits of their hash; a shared counter only makes the order less sharp.
_COUNTERS = 18
#: A word is 8 bits of rarity over 38 bits of hash, so sorting words puts the rarest first.
_WORD_BITS = 46
_MANY = 1 << (64 - _WORD_BITS)


def _word_rarity(docs: DataFrame, text: str) -> np.ndarray:
    """The logarithm of how often the words of each counter occur in the whole corpus, as small integers."""

    def run(batches):
        seen = np.zeros(1 << _COUNTERS, np.int64)
        for batch in batches:
            for _, block in text_blocks(batch.column(0)):
                seen += np.bincount((hash_words(block)[0] >> np.uint64(64 - _COUNTERS)).astype(np.int64), minlength=len(seen))
        rows = seen.reshape(-1, len(eight))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows))), *map(pa.array, rows.T)], names=["row", *eight])

    eight = list("abcdefgh")  # counters side by side in one row
    counts = docs.select(text).mapInArrow(run, ", ".join(f"{c} long" for c in ["row", *eight]))
    counts = counts.groupBy("row").agg(*(F.sum(c).alias(c) for c in eight)).toPandas()
    total = np.zeros(((1 << _COUNTERS) // len(eight), len(eight)))
    total[counts["row"].to_numpy(np.int64)] = counts[eight].to_numpy(np.float64)
    return np.minimum(255, 6 * np.log2(1 + total.ravel())).astype(np.uint8)


class WordSets:
    """The word sets of all lines of some texts, one after the other, each sorted by rarity."""

    def __init__(self, texts: list[str], rarity: np.ndarray):
        words, starts = hash_line_words(texts)
        size = np.diff(starts)
        ranked = (rarity[words >> np.uint64(64 - _COUNTERS)].astype(np.uint64) << np.uint64(38)) | (words & np.uint64((1 << 38) - 1))
        self.line = np.flatnonzero(size)  # lines without a word have no set
        line = np.repeat(np.cumsum(size > 0) - 1, size)
        parts = []
        for low in range(0, len(self.line), _MANY):  # so many lines fit beside a word in 64 bits
            a, b = np.searchsorted(line, [low, low + _MANY])
            key = np.sort(((line[a:b] - low).astype(np.uint64) << np.uint64(_WORD_BITS)) | ranked[a:b])
            key = key[np.append(True, key[1:] != key[:-1])[: len(key)]]
            parts.append((key & np.uint64((1 << _WORD_BITS) - 1), low + (key >> np.uint64(_WORD_BITS)).astype(np.int64)))
        self.words = np.concatenate([np.zeros(0, np.uint64), *(p[0] for p in parts)])
        owner = np.concatenate([np.zeros(0, np.int64), *(p[1] for p in parts)])
        self.starts = np.searchsorted(owner, np.arange(len(self.line) + 1))
        self.size = np.diff(self.starts)
        self._spread = mix(self.words)
        # The least and greatest whole hash keep sets of one or two words apart, for which 46 bits a word are few.
        least, most = (f.reduceat(words, starts[self.line]) if len(self.line) else words for f in (np.minimum, np.maximum))
        self.id = mix(self._per_line(np.add, self._spread) + self.size.astype(np.uint64) + mix(least) + mix(~most))

    def _per_line(self, combine: np.ufunc, values: np.ndarray) -> np.ndarray:
        return combine.reduceat(values, self.starts[:-1]) if len(self.line) else np.zeros(0, np.uint64)

    def signatures(self) -> list[np.ndarray]:
        """Two halves of 128 bits, one of which each word flips, so sets differ in at least as many words as bits."""
        bit, half = np.uint64(1) << (self._spread >> np.uint64(58)), (self._spread >> np.uint64(57)) & np.uint64(1)
        return [self._per_line(np.bitwise_xor, bit * (half == h)) for h in (0, 1)]


def _needed(a: np.ndarray, b: np.ndarray, share: float) -> np.ndarray:
    """How many words sets of sizes ``a`` and ``b`` must have in common."""
    return np.ceil(share / (1 + share) * (a + b) - 1e-9).astype(np.int64)


def _may_match(x: dict, i: np.ndarray, j: np.ndarray, share: float) -> np.ndarray:
    """Whether sizes, places of the shared word and signatures leave room for a match to be tested here.

    Sets that share the word before this one as well are left to an earlier shared word, so each
    pair is tested where a run of shared words begins.
    """
    out = np.zeros(len(i), bool)
    apart = sum(np.bitwise_count(x[s][i] ^ x[s][j]) for s in ("sign_0", "sign_1"))  # at most 128
    at = np.flatnonzero(apart <= (1 - share) / (1 + share) * (x["size"][i] + x["size"][j]) + 1e-9)
    i, j, apart = i[at], j[at], apart[at]
    a, b, p, q = x["size"][i], x["size"][j], x["place"][i], x["place"][j]
    need = _needed(a, b, share)
    common = np.minimum(p, q) + np.minimum(a - p, b - q)
    begins = (x["before"][i] != x["before"][j]) | (x["before"][i] < 0)
    fits = (np.minimum(a, b) >= share * np.maximum(a, b) - 1e-9) & (common >= need) & (apart <= a + b - 2 * need)
    out[at] = begins & fits
    return out


def _pairs_in_small_groups(key: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of rows with equal key in groups of up to ``most`` rows, and the groups' starts with a last end."""
    first = np.append(np.flatnonzero(np.append(True, key[1:] != key[:-1])), len(key))
    size = np.diff(first)
    small = np.repeat(size <= most, size)
    steps = [np.flatnonzero((key[d:] == key[:-d]) & small[d:]) for d in range(1, min(most, int(size.max())))]
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *steps]), np.concatenate([none, *(i + d for d, i in enumerate(steps, 1))]), first


def partnered(x: dict, share: float, small: int = 512) -> np.ndarray:
    """Which rows have another one in their group of equal ``word`` that the filters let pass.

    Rows are sorted by word and size, so a row is compared with the following ones until their size
    is out of reach, all rows at once. In large groups, rows with a partner are not searched for again.
    """
    word, size = x["word"], x["size"]
    found = np.zeros(len(word), bool)
    first = np.append(np.flatnonzero(np.append(True, word[1:] != word[:-1])), len(word))
    count = np.diff(first)
    i, step = np.flatnonzero(np.repeat(count <= small, count)), 1
    while len(i):
        i = i[i + step < len(word)]
        i = i[(word[i] == word[i + step]) & (size[i] >= share * size[i + step] - 1e-9)]
        ok = i[_may_match(x, i, i + step, share)]
        found[ok] = found[ok + step] = True
        step += 1
    for a, b in zip(first[:-1][count > small], first[1:][count > small]):
        for row in range(a, b):
            if not found[row]:
                low, high = np.searchsorted(size[a:b], [share * size[row] - 1e-9, size[row] / share + 1e-9]) + a
                group = np.arange(low, high)
                near = group[_may_match(x, np.full(len(group), row), group, share) & (group != row)]
                found[near] = True
                found[row] = len(near) > 0
    return found


def _similar(words: np.ndarray, starts: np.ndarray, i: np.ndarray, j: np.ndarray, share: float) -> np.ndarray:
    """Whether the sets of each pair reach the Jaccard similarity ``share``."""
    out = []
    size = np.diff(starts)
    for at in range(0, len(i), 20_000):
        pair = np.stack([i[at : at + 20_000], j[at : at + 20_000]], axis=1).ravel()
        n = size[pair]
        ends = np.cumsum(n)
        flat = words[np.arange(ends[-1]) + np.repeat(starts[pair] - ends + n, n)]
        key = np.sort((np.repeat(np.arange(len(pair)) // 2, n).astype(np.uint64) << np.uint64(_WORD_BITS)) | flat)
        both = np.bincount((key[1:][key[1:] == key[:-1]] >> np.uint64(_WORD_BITS)).astype(np.int64), minlength=len(pair) // 2)
        out.append(both >= _needed(n[::2], n[1::2], share))
    return np.concatenate([np.zeros(0, bool), *out])


def later_matches(group: np.ndarray, words: np.ndarray, starts: np.ndarray, share: float, small: int = 8) -> np.ndarray:
    """Which rows match an earlier row of their group; rows are in order within each group.

    In large groups every row is compared with the later rows that nothing has matched so far, so a
    group of copies is done after one comparison each.
    """
    gone = np.zeros(len(group), bool)
    i, j, first = _pairs_in_small_groups(group, small)
    gone[j[_similar(words, starts, i, j, share)]] = True
    for a, b in zip(first[:-1][np.diff(first) > small], first[1:][np.diff(first) > small]):
        left = np.arange(a + 1, b)
        for row in range(a, b - 1):
            left = left[left > row]
            if not len(left):
                break
            hit = _similar(words, starts, np.full(len(left), row), left, share)
            gone[left[hit]] = True
            left = left[~hit]
    return gone


def _flat_lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    lists = column.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.values.to_numpy().view(np.uint64), offsets


def remove_repeated_lines(docs: DataFrame, share: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``text`` cut, and ``removed_lines``: lines similar to an earlier line are gone.

    Lines are ordered by ``key`` and place in the text; two match if the Jaccard similarity of their
    word sets is ``share`` or more. Case and punctuation don't count; text written without spaces is
    one word. Lines without any word stay. A null text stays null, other columns stay as they are. Keys may be
    null or repeat; rows that agree in key and text count as one document, so both keep the same lines.
    """
    docs = in_small_batches(docs)
    row = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text")).alias("doc")
    kind = docs.select(row).schema["doc"].dataType.simpleString()
    rarity = _word_rarity(docs, text)

    def read(batches):
        for batch in batches:
            for start, block in text_blocks(batch.column(1)):
                sets = WordSets(block, rarity)
                counts = np.array([t.count("\n") + 1 for t in block])
                doc = np.repeat(np.arange(len(block)), counts)
                number = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
                n = sets.size - np.ceil(share * sets.size - 1e-9).astype(np.int64) + 1
                again = np.ones(len(n), bool)
                again[np.unique(sets.id, return_index=True)[1]] = False
                n[again] = 0  # equal sets need to meet others only once
                n[sets.size < share * (sets.size + 1) - 1e-9] = 0  # one word more or less is too much: only equal sets match
                ends = np.cumsum(n)
                flat = sets.words[np.arange(n.sum()) + np.repeat(sets.starts[:-1] - ends + n, n)]
                prefix = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), flat.view(np.int64))
                columns = [number[sets.line], sets.id.view(np.int64), sets.size, *((x * (n > 0)).view(np.int64) for x in sets.signatures())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(start + doc[sets.line])), *map(pa.array, columns), prefix],
                    names=["doc", "line", "id", "size", "sign_0", "sign_1", "prefix"],
                )

    lines = cut_lineage(docs.select(row, text).mapInArrow(read, f"doc {kind}, line long, id long, size long, sign_0 long, sign_1 long, prefix array<long>"))
    firsts = lines.groupBy("id").agg(F.min(F.struct("doc", "line")).alias("first"))

    def meet(batches):
        for table in whole_groups(batches, "word"):
            x = {c: table.column(c).to_numpy() for c in ("word", "id", "before", "sign_0", "sign_1", "sizes")}
            order = np.lexsort((x["id"], x["sizes"], x["word"]))
            x = {c: v[order] for c, v in x.items()}
            new = np.append(True, (x["word"][1:] != x["word"][:-1]) | (x["id"][1:] != x["id"][:-1]))
            x = {c: v[new] for c, v in x.items()}
            x |= {"sign_0": x["sign_0"].view(np.uint64), "sign_1": x["sign_1"].view(np.uint64), "size": x["sizes"] >> 32, "place": x["sizes"] & 0xFFFFFFFF}
            keep = partnered(x, share)
            yield pa.RecordBatch.from_arrays([pa.array(x["word"][keep]), pa.array(x["id"][keep])], names=["word", "id"])

    words = lines.select("id", "size", "sign_0", "sign_1", "prefix", F.posexplode("prefix").alias("place", "word"))
    before = F.when(F.col("place") > 0, F.expr("prefix[place - 1]")).otherwise(-1)
    sizes = F.shiftleft("size", 32).bitwiseOR(F.col("place").cast("long"))  # two small numbers in one column
    words = words.select("word", "id", before.alias("before"), "sign_0", "sign_1", sizes.alias("sizes"))
    met = cut_lineage(words.repartition("word").sortWithinPartitions("word").mapInArrow(meet, "word long, id long"))
    known = hash_filter(met.select("id"))

    def fetch(batches):
        table = unpack_filter(known)
        for batch in batches:
            for _, block in text_blocks(batch.column(0)):
                sets = WordSets(block, rarity)
                at = passing(table, sets.id)
                at = at[np.unique(sets.id[at], return_index=True)[1]]
                found = [sets.words[sets.starts[i] : sets.starts[i + 1]].view(np.int64) for i in at]
                yield pa.RecordBatch.from_arrays([pa.array(sets.id[at].view(np.int64)), pa.array(found, pa.list_(pa.int64()))], names=["id", "words"])

    def compare(batches):
        for table in whole_groups(batches, "word"):
            word, ids = table.column("word").to_numpy(), table.column("id").to_numpy()
            new = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (ids[1:] != ids[:-1])))  # several tasks may fetch one set
            gone = later_matches(word[new], *_flat_lists(table.column("words").take(pa.array(new))), share)
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(ids[new][gone]))], names=["id"])

    known_sets = docs.select(text).mapInArrow(fetch, "id long, words array<long>").join(firsts, "id")
    dealt = met.join(known_sets, "id").repartition("word").sortWithinPartitions("word", "first")
    matched = dealt.select("word", "id", "words").mapInArrow(compare, "id long").distinct().withColumn("matched", F.lit(True))

    state = lines.select("doc", "line", "id").join(firsts.join(matched, "id", "left"), "id")
    gone = state.where("matched or struct(doc, line) != first").groupBy("doc").agg(F.collect_set("line").alias("gone"))

    @F.pandas_udf("string")
    def without(texts: pd.Series, numbers: pd.Series) -> pd.Series:
        out = []
        for value, drop in zip(texts, numbers):
            drop = set(drop)
            out.append("\n".join(x for i, x in enumerate(value.split("\n")) if i not in drop))
        return pd.Series(out, index=texts.index, dtype=object)

    cut = docs.select(F.struct("*").alias("given"), F.col(text).alias("text"), row).join(gone, "doc", "left")
    left = without(F.when(F.col("gone").isNotNull(), F.col("text")).otherwise(""), F.coalesce("gone", F.array().cast("array<long>")))
    new = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.col("left")).alias(text)
    kept = [new if c == text else F.col("given").getField(c).alias(c) for c in docs.columns if c.lower() != "removed_lines"]
    return cut.withColumn("left", left).select(*kept, F.coalesce(F.array_size("gone"), F.lit(0)).alias("removed_lines"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` without lines that nearly repeat an earlier one."""
    return remove_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
