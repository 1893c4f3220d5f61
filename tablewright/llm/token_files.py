"""Token-id files with short codes for frequent ids.

Ids are renumbered by falling frequency over the whole corpus, and each rank is stored in as many
whole bytes as it needs (1 to 4). The byte counts lie apart from the data: two bits per id, four ids
to a control byte. Decoding looks all four lengths of a control byte up in a table, so it needs no
loop over ids. Files are Parquet, one row per document in ascending key order, beside a table of
the ids by rank; any storage that Spark reaches can hold them.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.tokens import load_tokenizer
from tablewright.llm.words import text_blocks
from tablewright.session import cut_lineage, fresh_path

#: The four byte counts that each control byte stands for.
_LENGTHS = np.array([[(c >> 2 * i & 3) + 1 for i in range(4)] for c in range(256)], np.int64)


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of a list of ranks."""
    raw = np.ascontiguousarray(ranks, "<u4").view(np.uint8).reshape(-1, 4)
    size = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[: len(ranks)] = size - 1
    control = codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)
    return np.bitwise_or.reduce(control, axis=1).tobytes(), raw[np.arange(4) < size[:, None]].tobytes()


def decode_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ranks that ``encode_ranks`` was given."""
    size = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    raw = np.zeros((count, 4), np.uint8)
    raw[np.arange(4) < size[:, None]] = np.frombuffer(data, np.uint8)
    return raw.view("<u4").ravel()


def token_ids(docs: DataFrame, tokenizer: str, end_id: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` (little-endian unsigned 32-bit) of each whole text, ended by ``end_id``.

    A null or empty text gives the end id alone.
    """
    end = end_id.to_bytes(4, "little")

    def run(batches):
        encode = load_tokenizer(tokenizer).encode
        for batch in batches:
            for first, block in text_blocks(batch.column(1), 2_000_000):
                ids = pa.array([x + end for x in encode(block)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(block)), ids], names=[key, "ids"])

    return docs.select(key, text).mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, ids binary")


def _id_counts(ids: DataFrame) -> DataFrame:
    """How often each id occurs: counted per task, then summed over the vocabulary."""

    def run(batches):
        n = np.zeros(0, np.int64)
        for batch in batches:
            more = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4"), minlength=len(n))
            more[: len(n)] += n
            n = more
        at = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(n[at])], names=["id", "n"])

    return ids.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(ids: DataFrame, folder: str, key: str = "doc_id") -> None:
    """Write ``ids`` (one row per document, integer keys) under ``folder``: ``ranks``, then ``tokens`` in key order.

    The table of ranks has one row per id of the vocabulary that occurs, so every task can hold it.
    """
    spark = ids.sparkSession
    path = fresh_path(spark, "ids")
    ids.write.option("compression", "zstd").parquet(path)
    stored = spark.read.schema(ids.schema).parquet(path)
    order = Window.orderBy(F.desc("n"), "id")
    ranks = _id_counts(stored).select((F.row_number().over(order) - 1).cast("long").alias("rank"), "id", "n")
    ranks.write.parquet(f"{folder}/ranks")
    table = spark.read.parquet(f"{folder}/ranks").select("id", "rank").toPandas()
    rank_of = np.zeros(int(table["id"].max()) + 1 if len(table) else 1, np.uint32)
    rank_of[table["id"]] = table["rank"]
    # Key ranges of about equal row counts, from the keys alone: Spark's own would encode all rows twice.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = np.array(stored.approxQuantile(key, [i / parts for i in range(1, parts)], 0.2 / parts), np.int64)

    def run(batches):
        for batch in batches:
            lists = [np.frombuffer(x, "<u4") for x in batch.column(1).to_pylist()]
            coded = [encode_ranks(rank_of[x]) for x in lists]
            part = np.searchsorted(bounds, batch.column(0).fill_null(-(1 << 63)).to_numpy(), "right")
            columns = [[len(x) for x in lists], [c for c, _ in coded], [d for _, d in coded], part]
            types = [pa.int64(), pa.binary(), pa.binary(), pa.int32()]
            arrays = [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))]
            yield pa.RecordBatch.from_arrays(arrays, names=[key, "n_tokens", "control", "data", "part"])

    form = f"`{key}` long, n_tokens long, control binary, data binary, part int"
    coded = stored.select(F.col(key).cast("long").alias(key), "ids").mapInArrow(run, form)
    coded.repartitionById(parts, "part").sortWithinPartitions(key).drop("part").write.parquet(f"{folder}/tokens")


def _read_files(spark: SparkSession, folder: str, key: str, value: Callable[[np.ndarray], object], kind: pa.DataType, form: str) -> DataFrame:
    """``key``, ``file``, ``n_tokens`` and what ``value`` makes of the ids of every document in the files."""
    table = spark.read.parquet(f"{folder}/ranks").select("id", "rank").toPandas().sort_values("rank")
    id_of = table["id"].to_numpy().astype("<u4")

    def run(batches):
        for batch in batches:
            rows = zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)))
            found = [value(id_of[decode_ranks(control, data, n)]) for n, control, data in rows]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, kind)], names=[key, "file", "n_tokens", form.split()[0]])

    stored = spark.read.parquet(f"{folder}/tokens").select(key, F.input_file_name().alias("file"), "n_tokens", "control", "data")
    return stored.mapInArrow(run, f"`{key}` {stored.schema[key].dataType.simpleString()}, file string, n_tokens long, {form}")


def read_token_files(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """``key`` and ``ids`` (little-endian unsigned 32-bit) of every document in the files."""
    return _read_files(spark, folder, key, np.ndarray.tobytes, pa.binary(), "ids binary").select(key, "ids")


def token_positions(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """``key``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document, as decoded from the files.

    ``start`` counts the ids of all documents before this one; rows that repeat a key stand in any order.
    Each file holds a range of keys, so totals are run up inside each file and over one row per file.
    """
    sized = cut_lineage(_read_files(spark, folder, key, zlib.crc32, pa.int64(), "ids_crc32 long"))
    before = Window.orderBy("_low").rowsBetween(Window.unboundedPreceding, -1)
    files = sized.groupBy("file").agg(F.min(key).alias("_low"), F.sum("n_tokens").alias("_n"))
    files = files.select("file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    inside = Window.partitionBy("file").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    run_up = sized.withColumn("_before", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
    return run_up.join(files, "file").select(key, (F.col("_first") + F.col("_before")).alias("start"), "n_tokens", "ids_crc32")


def stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ``documents`` as byte-level BPE ids, read the files back and report what they hold."""
    folder = fresh_path(spark, "tokens")
    write_token_files(token_ids(spark.read.parquet(f"{data_dir}/documents.parquet"), "byte_bpe_50k.json"), folder)
    return token_positions(spark, folder)
