"""Removing long byte strings that occur more than once in a corpus, with suffix arrays.

Every window of ``length`` bytes picks an anchor: the short string in it with the smallest hash.
Equal windows pick the same anchor, so repeats can be found among the places of one anchor. Where the
whole neighbourhood of an anchor recurs, all its windows do. Where neighbourhoods differ, one of each
kind goes into a suffix array, and suffixes whose neighbours share ``length`` bytes are repeats.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.sketch import hash_filter, passing, unpack_filter
from tablewright.llm.words import mix, rolling_sums, text_blocks, whole_groups
from tablewright.session import cut_lineage

_ANCHOR = 32  # bytes


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value in each run of ``width`` values."""
    n = len(values) - width + 1
    rows = -(-len(values) // width) + 1
    padded = np.full(rows * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    grid = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def neighbourhoods(raw: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text number, first and last window start, anchor and content hash."""
    buf = np.frombuffer(b"".join(raw), np.uint8)
    ends = np.cumsum([len(r) for r in raw])
    starts = ends - [len(r) for r in raw]
    if len(buf) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    span = rolling_sums(buf)
    grams = np.arange(len(buf) - _ANCHOR + 1)
    hashes = mix(span(grams, grams + _ANCHOR))
    # The place lies below the hash, so of equal hashes the leftmost is smallest.
    ordered = (hashes & np.uint64(0xFFFFFFFF00000000)) | grams.astype(np.uint64)
    anchor = (_window_minimum(ordered, length - _ANCHOR + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(raw)), ends - starts)[: len(anchor)]
    inside = np.arange(len(anchor)) + length <= ends[text]
    change = np.ones(len(anchor), bool)
    change[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(change & inside)
    stop = np.flatnonzero(np.append(change, True) | np.append(~inside, True))
    last = stop[np.searchsorted(stop, first, "right")] - 1
    at = anchor[first]
    content = mix(span(first, last + length) + (at - first).astype(np.uint64))
    text = text[first]
    return text, first - starts[text], last - starts[text], hashes[at], content


def sort_suffixes(buf: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes in the order of their first ``depth`` bytes at least, in two stages.

    Only suffixes smaller than their successor are sorted directly. The others follow from them: going
    through the buckets of first bytes upwards, every suffix found puts the one before it, if that is
    larger, next in its own bucket. ``buf`` should end in a byte smaller than all others.
    """
    n = len(buf)
    padded = np.concatenate([buf, np.zeros(depth + 8, np.uint8)])
    change = np.append(np.flatnonzero(buf[1:] != buf[:-1]), n - 1)
    after = change[np.searchsorted(change, np.arange(n))]  # the last byte of each run of equal bytes
    rising = buf[after] < padded[after + 1]
    rising[-1] = True
    order = np.flatnonzero(rising)
    words = np.lib.stride_tricks.as_strided(padded, (n + depth, 8), (1, 1))
    rank = np.zeros(len(order), np.int64)
    todo = np.arange(len(order))  # places in ``order`` whose suffix still equals a neighbour
    for at in range(0, depth, 8):
        key = np.ascontiguousarray(words[order[todo] + at]).view(">u8").ravel().astype(np.uint64)
        by = np.lexsort((key, rank[todo]))
        key, group = key[by], rank[todo][by]
        order[todo] = order[todo][by]
        new = np.ones(len(todo), bool)
        new[1:] = (key[1:] != key[:-1]) | (group[1:] != group[:-1])
        rank[todo] = todo[np.maximum.accumulate(np.where(new, np.arange(len(todo)), 0))]
        alone = new & np.append(new[1:], True)
        todo = todo[~alone]
        if not len(todo):
            break
    bytes_of = buf[order]
    direct = np.searchsorted(bytes_of, np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []
    for byte in range(256):
        found = [np.concatenate([np.zeros(0, np.int64), *waiting[byte]])]
        while len(found[-1]):  # runs of the same byte
            before = found[-1] - 1
            before = before[before >= 0]
            found.append(before[buf[before] == byte])
        bucket = np.concatenate([*found, order[direct[byte] : direct[byte + 1]]])
        out.append(bucket)
        before = bucket - 1
        before = before[before >= 0]
        before = before[buf[before] > byte]
        before = before[np.argsort(buf[before], kind="stable")]
        for part in np.split(before, np.flatnonzero(np.diff(buf[before])) + 1):
            if len(part):
                waiting[buf[part[0]]].append(part)
    return np.concatenate(out)


def repeated_starts(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece, the starts of its windows of ``length`` bytes that recur at another place."""
    buf = np.frombuffer(b"".join(pieces) + b"\0", np.uint8)
    size = np.array([len(p) for p in pieces])
    ends = np.cumsum(size)
    left = np.repeat(ends, size) - np.arange(len(buf) - 1)
    suffixes = sort_suffixes(buf, length)
    suffixes = suffixes[suffixes < len(buf) - 1]
    suffixes = suffixes[left[suffixes] >= length]
    # Common prefixes of neighbours, followed eight bytes at a time up to the length that matters.
    padded = np.concatenate([buf, np.zeros(8, np.uint8)])
    words = np.lib.stride_tricks.as_strided(padded, (len(buf), 8), (1, 1))
    same = np.arange(1, len(suffixes))
    for at in [*range(0, length - 7, 8), length - 8]:
        a, b = (np.ascontiguousarray(words[suffixes[same - back] + at]).view(np.uint64).ravel() for back in (0, 1))
        same = same[a == b]
    starts = np.unique(np.concatenate([suffixes[same], suffixes[same - 1]]))
    cut = np.searchsorted(starts, ends)
    return [s - (e - n) for s, e, n in zip(np.split(starts, cut[:-1]), ends, size)]


def _spans(docs: DataFrame, length: int, key: str, text: str) -> DataFrame:
    """Stretches ``low`` to ``high`` (bytes) of documents that are covered by repeats."""
    kind = docs.schema[key].dataType.simpleString()

    def places(batches):
        for batch in batches:
            for start, block in text_blocks(batch.column(1)):
                doc, first, last, anchor, content = neighbourhoods([t.encode() for t in block], length)
                columns = [first, last, anchor.view(np.int64), content.view(np.int64)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(start + doc)), *map(pa.array, columns)], names=["doc", "first", "last", "anchor", "content"])

    def compare(batches):
        for table in whole_groups(batches, "anchor"):
            anchor, content = (table.column(c).to_numpy() for c in ("anchor", "content"))
            new_anchor = np.append(True, anchor[1:] != anchor[:-1])
            new = new_anchor | np.append(True, content[1:] != content[:-1])
            twice = ~(new & np.append(new[1:], True))
            ends = np.flatnonzero(np.append(new_anchor, True))
            kinds = np.add.reduceat(new.astype(np.int64), ends[:-1])
            varied = np.repeat(kinds > 1, np.diff(ends))
            keep = np.flatnonzero(twice | varied)
            columns = [table.column("doc").combine_chunks().take(pa.array(keep)), *(table.column(c).combine_chunks().take(pa.array(keep)) for c in ("first", "last", "anchor"))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(twice[keep]), pa.array(varied[keep])], names=["doc", "first", "last", "anchor", "twice", "varied"])

    found = docs.select(key, text).mapInArrow(places, f"doc {kind}, first long, last long, anchor long, content long")
    dealt = found.repartition("anchor").sortWithinPartitions("anchor", "content")
    met = cut_lineage(dealt.mapInArrow(compare, f"doc {kind}, first long, last long, anchor long, twice boolean, varied boolean"))
    known = hash_filter(met.where("varied").select("anchor"))

    def contexts(batches):
        table = unpack_filter(known)
        for batch in batches:
            for start, block in text_blocks(batch.column(1)):
                raw = [t.encode() for t in block]
                doc, first, last, anchor, content = neighbourhoods(raw, length)
                at = passing(table, anchor)
                # Equal neighbourhoods are known to recur; one of them is enough to compare others with.
                at = at[np.unique(anchor[at] ^ mix(content[at]), return_index=True)[1]]
                piece = [raw[d][a : b + length] for d, a, b in zip(doc[at], first[at], last[at])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(start + doc[at])), *map(pa.array, (first[at], anchor[at].view(np.int64), content[at].view(np.int64))), pa.array(piece, pa.binary())],
                    names=["doc", "first", "anchor", "content", "piece"],
                )

    def search(batches):
        for table in whole_groups(batches, "anchor"):
            content = table.column("content").to_numpy()
            table = table.take(pa.array(np.flatnonzero(np.append(True, content[1:] != content[:-1]))))
            doc, first = table.column("doc").combine_chunks(), table.column("first").to_numpy()
            row, low, high = [], [], []
            for i, starts in enumerate(repeated_starts(table.column("piece").to_pylist(), length)):
                for run in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1):
                    if len(run):
                        row.append(i)
                        low.append(first[i] + run[0])
                        high.append(first[i] + run[-1] + length)
            yield pa.RecordBatch.from_arrays([doc.take(pa.array(row, pa.int64())), pa.array(low, pa.int64()), pa.array(high, pa.int64())], names=["doc", "low", "high"])

    pieces = docs.select(key, text).mapInArrow(contexts, f"doc {kind}, first long, anchor long, content long, piece binary")
    partly = pieces.repartition("anchor").sortWithinPartitions("anchor", "content").mapInArrow(search, f"doc {kind}, low long, high long")
    return met.where("twice").select("doc", F.col("first").alias("low"), (F.col("last") + length).alias("high")).union(partly)


def remove_repeats(docs: DataFrame, length: int = 200, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``kept`` (the bytes left), ``n_bytes``, ``n_removed`` and ``n_spans`` for every document.

    A byte goes if a string of ``length`` bytes around it also starts at another place, in the same
    document or another one; every occurrence goes, the first included. Texts are judged as UTF-8
    bytes and as they came in. Null and empty texts have no bytes; shorter texts than ``length`` stay whole.
    Every row is a document, so a repeated row of ``length`` bytes or more loses all its text; keys may be
    null or repeat.
    """
    kind = docs.schema[key].dataType.simpleString()
    # Rows with one key and one text have the same repeats, so key and text tell enough.
    row = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text"))
    spans = _spans(docs.select(row.alias("doc"), F.col(text).alias("text")), length, "doc", "text").groupBy("doc").agg(F.collect_list("low").alias("low"), F.collect_list("high").alias("high"))
    joined = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), row.alias("doc")).join(spans, "doc", "left").select("key", "text", "low", "high")

    def cut(batches):
        for batch in batches:
            out = []
            for value, low, high in zip(*(batch.column(i) for i in (1, 2, 3))):
                raw = np.frombuffer((value.as_py() or "").encode(), np.uint8)
                gone = np.zeros(len(raw) + 1, np.int64)
                if low.is_valid:
                    np.add.at(gone, low.values.to_numpy(), 1)
                    np.add.at(gone, high.values.to_numpy(), -1)
                covered = np.cumsum(gone)[:-1] > 0
                out.append((raw[~covered].tobytes(), len(raw), int(covered.sum()), int((np.diff(covered, prepend=False) & covered).sum())))
            columns = zip([pa.binary(), pa.int64(), pa.int64(), pa.int64()], zip(*out) if out else [()] * 4)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for t, c in columns)], names=[key, "kept", "n_bytes", "n_removed", "n_spans"])

    return joined.mapInArrow(cut, f"`{key}` {kind}, kept binary, n_bytes long, n_removed long, n_spans long")


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all ``documents`` without repeated strings of 200 bytes, as a checksum."""
    left = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return left.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
