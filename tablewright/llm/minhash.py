"""Near-duplicate documents by b-bit MinHash, confirmed on whole shingle sets.

A document's set of word shingles is summed up by the smallest value that each of many hash
functions takes on it; two sets agree in such a minimum with the probability of their Jaccard
similarity. Bands of whole minima find the candidates. Of each minimum only the lowest bits are
kept, packed into a short signature: different minima still agree in ``bits`` bits with
probability ``2**-bits``, so the share of equal places is corrected for such collisions before
it estimates the similarity. What passes is compared on the full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.components import component_roots
from tablewright.llm.groups import connecting_pairs, meetings
from tablewright.llm.simhash import shingle_hashes
from tablewright.llm.words import mix, text_blocks, whole_groups
from tablewright.session import cut_lineage

#: Number of hash functions, how many of their minima make a band, and the bits kept of each minimum.
MINIMA, ROWS, BITS = 128, 4, 2
_FACTORS = np.random.default_rng(13).integers(1, 1 << 63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    return [np.unique(np.array(shingle_hashes(text, words), np.uint64)) for text in texts]


def set_id(hashes: np.ndarray) -> int:
    """A signed 64-bit name of a set; equal sets have equal names."""
    return xxhash.xxh3_64_intdigest(hashes.tobytes()) - (1 << 63)


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """One row per non-empty set with its smallest value under every hash function."""
    flat = np.concatenate(sets)
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    return np.stack([np.minimum.reduceat(flat * factor, starts) for factor in _FACTORS], axis=1)


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of whole minima."""
    bands = least.reshape(len(least), -1, ROWS)
    keys = np.arange(bands.shape[1], dtype=np.uint64) + np.zeros((len(least), 1), np.uint64)
    for row in range(ROWS):
        keys = mix(keys ^ bands[:, :, row])
    return keys.view(np.int64)


def pack_low_bits(least: np.ndarray) -> np.ndarray:
    """The lowest ``BITS`` bits of the upper half of every minimum, packed into 64-bit words."""
    low = (least >> np.uint64(32)).astype(np.uint8)[:, :, None] >> np.arange(BITS, dtype=np.uint8) & 1
    return np.packbits(low.reshape(len(least), -1), axis=1).view(np.uint64)


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity estimated from packed low bits, row by row, corrected for chance agreement."""
    unequal = a ^ b
    for shift in range(1, BITS):
        unequal = unequal | ((a ^ b) >> np.uint64(shift))
    lanes = np.uint64(sum(1 << place for place in range(0, 64, BITS)))
    equal = 1 - np.bitwise_count(unequal & lanes).sum(axis=1, dtype=np.int64) / MINIMA
    chance = 2.0**-BITS
    return (equal - chance) / (1 - chance)


def signatures(docs: DataFrame, words: int, key: str, text: str) -> DataFrame:
    """Per document: ``n`` (size of its set), ``node`` (name of its set), ``low`` (packed bits) and ``bands``.

    The last three are null for an empty set. Whole texts are read.
    """

    def run(batches):
        for batch in batches:
            for start, block in text_blocks(batch.column(1)):
                sets = shingle_sets(block, words)
                full = [s for s in sets if len(s)]
                low, bands = [], []
                if full:
                    least = minima(full)
                    low, bands = [row.tobytes() for row in pack_low_bits(least)], list(band_keys(least))
                low, bands = iter(low), iter(bands)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, len(block)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                        pa.array([next(low) if len(s) else None for s in sets], pa.binary()),
                        pa.array([next(bands) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    ],
                    names=["doc", "n", "node", "low", "bands"],
                )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"doc {kind}, n long, node long, low binary, bands array<long>")


def likely_links(nodes: DataFrame, least: float, block: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all sets which share a band and are estimated as similar as ``least``."""
    banded = nodes.select("node", "low", F.explode("bands").alias("band"))

    def run(batches):
        for table in whole_groups(batches, "meet"):
            low = np.frombuffer(b"".join(table.column("low").to_pylist()), np.uint64).reshape(table.num_rows, -1)
            node = table.column("node").to_numpy()
            a, b = connecting_pairs(
                table.column("meet").to_numpy(), lambda i, j: estimated_similarity(low[i], low[j]) >= least
            )
            yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], names=["a", "b"])

    met = meetings(banded, "band", "node", block).select("meet", "node", "low")
    return met.repartition("meet").sortWithinPartitions("meet").mapInArrow(run, "a long, b long")


def overlap_test(hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, percent: int):
    """A function of two arrays of row numbers: which pairs of sets have at least this Jaccard similarity."""
    place = np.unique(hashes, return_inverse=True)[1]
    marked = np.zeros(len(hashes), bool)

    def close(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        out = np.zeros(len(i), bool)
        able = np.flatnonzero(100 * np.minimum(sizes[i], sizes[j]) >= percent * np.maximum(sizes[i], sizes[j]))
        for run in np.split(able, np.flatnonzero(np.diff(i[able])) + 1):
            if not len(run):
                continue
            one, others = i[run[0]], j[run]
            mine = place[starts[one] : starts[one] + sizes[one]]
            marked[mine] = True
            ends = np.cumsum(sizes[others])
            begins = ends - sizes[others]
            at = np.arange(ends[-1]) + np.repeat(starts[others] - begins, sizes[others])
            common = np.add.reduceat(marked[place[at]], begins, dtype=np.int64)
            marked[mine] = False
            out[run] = 100 * common >= percent * (sizes[one] + sizes[others] - common)
        return out

    return close


def confirmed_links(docs: DataFrame, groups: DataFrame, words: int, percent: int, block: int) -> DataFrame:
    """Links that connect, within each of the ``groups``, all sets whose full sets are similar enough.

    ``docs`` has ``doc`` and ``text``; ``groups`` has ``doc``, ``node`` and ``root``, one row per
    distinct set. The sets are made again from the texts, for documents that have a candidate only.
    """

    def sets(batches):
        seen = set()
        for batch in batches:
            for start, block_texts in text_blocks(batch.column("text")):
                named = zip(batch.column("node").to_pylist()[start:], batch.column("meet").to_pylist()[start:])
                found = [(s, n, m) for s, (n, m) in zip(shingle_sets(block_texts, words), named) if len(s)]
                found = [(s, n, m) for s, n, m in found if set_id(s) == n and (n, m) not in seen]
                seen.update((n, m) for _, n, m in found)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([m for _, _, m in found], pa.int64()),
                        pa.array([n for _, n, _ in found], pa.int64()),
                        pa.array([s.view(np.int64) for s, _, _ in found], pa.list_(pa.int64())),
                    ],
                    names=["meet", "node", "hashes"],
                )

    def links(batches):
        for table in whole_groups(batches, "meet"):
            table = table.combine_chunks()
            hashes = table.column("hashes").combine_chunks()
            sizes = hashes.value_lengths().to_numpy().astype(np.int64)
            close = overlap_test(hashes.flatten().to_numpy(), np.cumsum(sizes) - sizes, sizes, percent)
            node = table.column("node").to_numpy()
            a, b = connecting_pairs(table.column("meet").to_numpy(), close)
            yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], names=["a", "b"])

    asked = meetings(groups, "root", "node", block).select("doc", "node", "meet")
    return (
        docs.join(asked, "doc")
        .select("node", "meet", "text")
        .mapInArrow(sets, "meet long, node long, hashes array<long>")
        .repartition("meet")
        .sortWithinPartitions("meet")
        .mapInArrow(links, "a long, b long")
    )


def similar_documents(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    slack: float = 0.2,
    block: int = 4_000,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Documents link when the Jaccard similarity of their sets of ``words``-word shingles is at least
    ``percent`` per cent; ``component_id`` is the smallest key reachable over links, the document's
    own included, and ``kept`` marks the document that has it. A text of fewer words is one
    shingle. A null, empty or wordless text has an empty set and links with nothing. Repeated
    keys and rows are answered once per row; an empty table gives no rows; other columns are ignored.

    A pair at the limit fails to share a band once in 20 million times, and ``slack``, the margin by
    which estimates may fall short before the full sets are asked, is over four standard deviations.
    """
    marked = cut_lineage(signatures(docs, words, key, text), "signatures")
    sketch = F.struct("doc", "low", "bands")
    nodes = cut_lineage(
        marked.where("n > 0").groupBy("node").agg(F.min(sketch).alias("s")).select("node", "s.doc", "s.low", "s.bands"),
        "distinct-sets",
    )
    likely = component_roots(likely_links(nodes, percent / 100 - slack, block))
    grouped = nodes.select("doc", "node").join(likely, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = cut_lineage(grouped, "candidates")
    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    roots = component_roots(confirmed_links(texts, groups, words, percent, block))
    ids = nodes.select("node", "doc").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = ids.groupBy("root").agg(F.min("doc").alias("component_id"))
    named = ids.join(first, "root").select("node", "component_id")
    return (
        marked.select("doc", "n", "node")
        .join(named, "node", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc"))
        .select(
            F.col("doc").alias(key),
            F.col("n").alias("n_shingles"),
            "component_id",
            F.col("doc").eqNullSafe(F.col("component_id")).alias("kept"),
        )
    )


def similar_document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of the ``documents`` table by two-word shingles and 80 per cent similarity."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), words=2)
