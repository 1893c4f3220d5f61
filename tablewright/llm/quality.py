"""Document quality by co-training a text classifier and a metadata classifier.

The text view sees which words occur; the metadata view sees language, source, length and layout.
Each is fitted on labelled documents, labels the unlabelled ones that it is sure of for the other,
and both are fitted again. Each view's scores are calibrated on labelled documents that neither has
seen, and a document is as good as the worse of its two views.

A document is reduced to two lists of small numbers: its distinct words, hashed, and its facts, each
a value or a level of one measure. The text view is a logistic regression over the words that tell
good documents from bad ones best; facts are few, so the metadata view adds up their log odds.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tablewright.llm.words import hash_words, text_blocks
from tablewright.session import cut_lineage, fresh_path, in_small_batches

#: Bits of a word's number, and how many facts there can be.
WORD_BITS, FACTS = 18, 4096
#: How many words the text view weighs, how clearly each must tell the classes apart (in standard
#: errors), and how strongly its weights are held near zero.
WORDS, CLEAR, STRENGTH = 4096, 2.5, 0.3
#: Kinds of bytes: blanks, letters, capitals, digits, symbols, line breaks.
_KIND = np.array(
    [5 if c in "\r\n" else 0 if c.isspace() else 3 if c.isdigit() else 2 if c.isupper() else 1 if c.isalpha() else 4
     for c in map(chr, range(128))] + [1] * 128, np.int32
)


def word_numbers(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word numbers of all texts, how many each text has, and how many words it has in all."""
    hashes, starts = hash_words(texts)
    words = np.diff(starts)
    rows = np.repeat(np.arange(len(texts)), words) << WORD_BITS
    distinct = np.unique(rows | (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64))
    return distinct & ((1 << WORD_BITS) - 1), np.bincount(distinct >> WORD_BITS, minlength=len(texts)), words


def fact_numbers(texts: list[str], langs: list, sources: list, distinct: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One row of fact numbers per text: levels of seven measures, its language and its source."""
    raw = [text.encode() for text in texts]
    size = np.array([len(r) for r in raw])
    kinds = np.repeat(np.arange(len(raw), dtype=np.int32) * 6, size) + _KIND[np.frombuffer(b"".join(raw), np.uint8)]
    count = np.bincount(kinds, minlength=6 * len(raw)).reshape(-1, 6)
    size, words = np.maximum(size, 1), np.maximum(words, 1)
    levels = [2 * np.log2(1 + size), 2 * np.log2(1 + count[:, 5]), 4 * np.log2(1 + size / words)]
    levels += [20 * np.sqrt(count[:, kind] / size) for kind in (2, 3, 4)] + [20 * distinct / words]
    facts = [np.minimum(level.astype(np.int64), 63) + 64 * i for i, level in enumerate(levels)]
    code = lambda values, first, n: first + np.array([zlib.crc32((v or "").encode()) % n for v in values])
    return np.stack([*facts, code(langs, 512, 512), code(sources, 1024, FACTS - 1024)], axis=1)


def _blocks(text: pa.Array, lang: pa.Array, source: pa.Array):
    """Word numbers, their counts and fact numbers for consecutive parts of a batch; nulls count as empty."""
    langs, sources = lang.to_pylist(), source.to_pylist()
    for start, block in text_blocks(text, 300_000):
        numbers, distinct, words = word_numbers(block)
        end = start + len(block)
        yield numbers, distinct, fact_numbers(block, langs[start:end], sources[start:end], distinct, words)


def features(text: pa.Array, lang: pa.Array, source: pa.Array) -> pa.Array:
    """Both views of whole texts."""
    words, sizes, facts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], [np.zeros((0, 9), np.int64)]
    for numbers, distinct, rows in _blocks(text, lang, source):
        words.append(numbers.astype(np.int32)), sizes.append(distinct), facts.append(rows)
    lists = lambda values, size: pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(size)), pa.int32()), pa.array(values, pa.int32())
    )
    every = np.concatenate(facts)
    return pa.StructArray.from_arrays(
        [lists(np.concatenate(words), np.concatenate(sizes)), lists(every.ravel(), np.full(len(every), 9))], ["words", "facts"]
    )


@dataclass
class Model:
    """Weights of the numbers that a view knows, an offset, and the calibration of their sum."""

    numbers: np.ndarray
    weights: np.ndarray
    offset: float
    scale: tuple[float, float] = (1.0, 0.0)

    def log_odds(self, numbers: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Calibrated log odds of being good, for lists of numbers laid end to end."""
        table = np.zeros(max(1 << WORD_BITS, FACTS))
        table[self.numbers] = self.weights
        total = np.bincount(np.repeat(np.arange(len(sizes)), sizes), table[numbers], len(sizes)) + self.offset
        return total * self.scale[0] + self.scale[1]


def _log_odds(rows: DataFrame, text: Model, meta: Model) -> DataFrame:
    """Add ``by_text`` and ``by_meta`` to stored features."""

    def scorer(model: Model):
        @F.arrow_udf("double")
        def score(numbers: pa.Array) -> pa.Array:
            return pa.array(model.log_odds(numbers.flatten().to_numpy(), numbers.value_lengths().to_numpy()))

        return score

    return rows.withColumns({"by_text": scorer(text)("words"), "by_meta": scorer(meta)("facts")})


def _odds(rows: DataFrame, view: str, label: str) -> tuple[DataFrame, float, int]:
    """For each number of a view its log odds in good against bad rows with their standard error; also
    the log odds of all rows and how many there are. Tasks add up their rows before the shuffle."""
    known = rows.where(F.col(label).isNotNull())
    bad, good = known.agg(F.count_if(F.col(label) == 0), F.count_if(F.col(label) == 1)).first()

    def count(batches):
        found = np.zeros((2, max(1 << WORD_BITS, FACTS)), np.int64)
        for batch in batches:
            numbers, sizes = batch.column(0).flatten().to_numpy(), batch.column(0).value_lengths().to_numpy()
            fine = np.repeat(batch.column(1).to_numpy() == 1, sizes)
            for row, part in enumerate((numbers[~fine], numbers[fine])):
                found[row] += np.bincount(part, minlength=found.shape[1])
        seen = np.flatnonzero(found.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, found[:, seen])], names=["number", "b", "g"])

    seen = known.select(view, label).mapInArrow(count, "number long, b long, g long").groupBy("number")
    seen = seen.agg((F.sum("g") + 0.5).alias("g"), (F.sum("b") + 0.5).alias("b"))
    odds = F.log(F.col("g") / (good + 1)) - F.log(F.col("b") / (bad + 1))
    error = F.sqrt(1 / F.col("g") + 1 / F.col("b"))
    return seen.select("number", odds.alias("odds"), error.alias("error")), math.log(good / bad), good + bad


def fit_meta(rows: DataFrame, label: str) -> Model:
    """Log odds of every fact, drawn towards zero by half their standard error."""
    odds, offset, _ = _odds(rows, "facts", label)
    found = odds.toPandas()
    weights = np.sign(found["odds"]) * np.maximum(found["odds"].abs() - found["error"] / 2, 0)
    return Model(found["number"].to_numpy(np.int64), weights.to_numpy(), offset)


def fit_text(rows: DataFrame, label: str) -> Model:
    """A logistic regression over the words that tell the classes apart most clearly.

    A word enters with its log odds, so the penalty on weights spares the telling words."""
    odds, offset, n = _odds(rows, "words", label)
    clear = F.abs("odds") / F.col("error")
    chosen = odds.where(clear > CLEAR).orderBy(clear.desc(), "number").limit(WORDS).select("number", "odds").collect()
    numbers, values = np.array([r["number"] for r in chosen], np.int64), np.array([r["odds"] for r in chosen])
    if not len(numbers):
        return Model(numbers, np.zeros(0), offset)

    @F.arrow_udf("struct<type: tinyint, size: int, indices: array<int>, values: array<double>>")
    def vector(words: pa.Array) -> pa.Array:
        place = np.full(1 << WORD_BITS, -1)
        place[numbers] = np.arange(len(numbers))
        at, sizes = place[words.flatten().to_numpy()], words.value_lengths().to_numpy()
        row, at = np.repeat(np.arange(len(sizes)), sizes)[at >= 0], at[at >= 0]
        at = at[np.lexsort((at, row))]
        starts = pa.array(np.append(0, np.cumsum(np.bincount(row, minlength=len(sizes)))), pa.int32())
        lists = [pa.ListArray.from_arrays(starts, pa.array(v)) for v in (at.astype(np.int32), values[at])]
        same = lambda value, kind: pa.array(np.full(len(sizes), value), kind)
        return pa.StructArray.from_arrays(
            [same(0, pa.int8()), same(len(numbers), pa.int32()), *lists], ["type", "size", "indices", "values"]
        )

    # Stored as the parts of a sparse vector, the column is read back as vectors.
    path = fresh_path(rows.sparkSession, "word-vectors")
    rows.where(F.col(label).isNotNull()).select(F.col(label).cast("double").alias("label"), vector("words").alias("features")).write.parquet(path)
    kinds = StructType([StructField("label", DoubleType()), StructField("features", VectorUDT())])
    table = rows.sparkSession.read.schema(kinds).parquet(path)
    fitted = LogisticRegression(regParam=STRENGTH / n, standardization=False, maxIter=25, tol=1e-4).fit(table)
    return Model(numbers, fitted.coefficients.toArray() * values, float(fitted.intercept))


def calibration(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into log odds: a logistic regression by Newton's steps, each
    halved until the fit improves."""
    spread = float(np.abs(margins).max()) or 1.0
    x = np.stack([margins / spread, np.ones(len(margins))], axis=1)

    def loss(line: np.ndarray) -> float:
        return np.logaddexp(0, x @ line).sum() - good @ (x @ line) + 1e-4 * line @ line

    line = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ line, -500, 500)))
        bend = (x * (chance * (1 - chance))[:, None]).T @ x + 2e-4 * np.eye(2)
        step = np.linalg.solve(bend, x.T @ (good - chance) - 2e-4 * line)
        while np.abs(step).max() > 1e-6 and loss(line + step) > loss(line):
            step = step / 2
        line = line + step
        if np.abs(step).max() <= 1e-6:
            break
    return float(line[0]) / spread, float(line[1])


def taught(by: str, of: str, good: float, bad: float, agreed: float) -> Column:
    """The class that one view is sure of, unless the view to be taught is against it.

    A view never sees all that can be wrong with a document, so it is surer of bad ones: ``bad`` is
    the chance asked for there, ``good`` that for a good document, of which the other view must be
    ``agreed`` sure as well. Without good documents among the lessons, the views would drift.
    """
    odds = lambda chance: math.log(chance / (1 - chance))
    fine = (F.col(by) > odds(good)) & (F.col(of) > odds(agreed))
    return F.when(fine, 1).when((F.col(by) < -odds(bad)) & (F.col(of) < odds(bad)), 0)


def cotrain(
    docs: DataFrame, labels: DataFrame, good: Column, rounds: int = 2, sample_rows: int = 12_000,
    sure: tuple[float, float, float] = (0.85, 0.99, 0.9),
) -> tuple[Model, Model] | None:
    """Fit and calibrate both views; None if the labels do not hold both good and bad documents.

    ``labels`` has ``doc_id`` and the columns that ``good`` reads. At most ``sample_rows`` labelled
    documents are used, picked by a hash of their id; a fifth of them are kept for the calibration and
    all other documents count as unlabelled. Both views score all of these in every round and pass on
    those that they are sure of (see :func:`taught`).
    """
    chance = F.xxhash64("doc_id")
    known = labels.select("doc_id", good.cast("int").alias("good")).where("good is not null").groupBy("doc_id").agg(F.min("good").alias("good"))
    picked = known.orderBy(chance, "doc_id").limit(sample_rows).withColumn("held", F.pmod(chance, F.lit(5)) == 0)
    given = docs.select("doc_id", "text", "lang", "source").join(F.broadcast(picked), "doc_id", "left")
    both = F.arrow_udf(features, "struct<words: array<int>, facts: array<int>>")
    views = given.select("good", "held", both("text", "lang", "source").alias("view"))
    rows = cut_lineage(views.select("good", "held", "view.*"), "document-views")
    counts = {tuple(r) for r in rows.where("good is not null").select("held", "good").distinct().collect()}
    if len(counts) < 4:
        return None
    proof = rows.where("held")

    def fitted(table: DataFrame, for_text: str, for_meta: str) -> tuple[Model, Model]:
        text, meta = fit_text(table, for_text), fit_meta(table, for_meta)
        margins = _log_odds(proof, text, meta).select("good", "by_text", "by_meta").toPandas()
        for model, name in ((text, "by_text"), (meta, "by_meta")):
            model.scale = calibration(margins[name].to_numpy(), margins["good"].to_numpy())
        return text, meta

    text, meta = fitted(rows.where("not held"), "good", "good")
    for _ in range(rounds):
        scored = _log_odds(rows.where("held is null or not held"), text, meta)
        for_text = F.coalesce("good", taught("by_meta", "by_text", *sure)).alias("for_text")
        for_meta = F.coalesce("good", taught("by_text", "by_meta", *sure)).alias("for_meta")
        lessons = scored.select(for_text, for_meta, "words", "facts").where("for_text is not null or for_meta is not null")
        text, meta = fitted(cut_lineage(lessons, "lessons"), "for_text", "for_meta")
    return text, meta


def score_documents(docs: DataFrame, labels: DataFrame, good: Column, reject_below: float = 0.35, **fit) -> DataFrame:
    """Score every document: ``document`` (its row), ``text_score``, ``meta_score``, ``score`` and ``keep``.

    Scores are probabilities that a document is good; ``keep`` is false below ``reject_below``. Reads the
    columns ``doc_id``, ``text``, ``lang`` and ``source``; nulls in the last three count as empty.
    Repeated rows are scored each, and of several labels of one id the lowest counts. If the labels
    do not hold enough good and bad documents to learn from, all scores are null and every document is kept.
    """
    docs = in_small_batches(docs)
    models = cotrain(docs, labels, good, **fit)
    if models is None:
        none = F.lit(None).cast("double")
        return docs.select(
            F.struct("*").alias("document"), none.alias("text_score"), none.alias("meta_score"), none.alias("score"), F.lit(True).alias("keep")
        )
    text_model, meta_model = models

    @F.arrow_udf("struct<text: double, meta: double>")
    def scores(text: pa.Array, lang: pa.Array, source: pa.Array) -> pa.Array:
        both = [np.zeros((2, 0))]
        for numbers, distinct, facts in _blocks(text, lang, source):
            by_meta = meta_model.log_odds(facts.ravel(), np.full(len(facts), facts.shape[1]))
            both.append(np.stack([text_model.log_odds(numbers, distinct), by_meta]))
        odds = np.clip(np.concatenate(both, axis=1), -500, 500)
        return pa.StructArray.from_arrays([pa.array(row) for row in 1 / (1 + np.exp(-odds))], ["text", "meta"])

    scored = docs.select(F.struct("*").alias("document"), scores("text", "lang", "source").alias("by"))
    return scored.select(
        "document",
        F.col("by.text").alias("text_score"),
        F.col("by.meta").alias("meta_score"),
        F.least("by.text", "by.meta").alias("score"),
        (F.least("by.text", "by.meta") >= reject_below).alias("keep"),
    )


def good_documents(spark: SparkSession, data_dir: str, docs: DataFrame) -> DataFrame:
    """Scores of ``docs`` by the ``labels`` table; good documents are of high quality and not toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return score_documents(docs, labels, (F.col("quality") == 1) & (F.col("toxic") == 0))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all ``documents``."""
    scored = good_documents(spark, data_dir, spark.read.parquet(f"{data_dir}/documents.parquet"))
    return scored.select("document.doc_id", "text_score", "meta_score", "score", "keep")
