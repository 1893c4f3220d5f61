"""Spelling variants: words one edit apart, found by asymmetric chunks and grams.

Of two words that differ by one inserted, deleted or replaced letter, the shorter one (either, if
they are as long) is cut into two disjoint chunks. The edit leaves one of them whole, and the other
word has it as a gram at the same place or, behind an inserted letter, one place on. Of all grams of
the other word only those at such places can match, so only those enter the join. Pairs that meet
are verified by their edit distance.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.words import text_blocks
from tablewright.session import cut_lineage

LETTERS = re.compile("[a-zÀ-ÿ]+")


def word_counts(docs: DataFrame, text: str = "text", held: int = 500_000) -> DataFrame:
    """``word`` and ``n`` for every run of letters in the whole texts, A-Z lower-cased.

    Each task adds up its own words first and keeps at most about ``held`` of them at once.
    """

    def flush(found: Counter) -> pa.RecordBatch:
        columns = [pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())]
        found.clear()
        return pa.RecordBatch.from_arrays(columns, names=["word", "n"])

    def run(batches):
        found: Counter = Counter()
        for batch in batches:
            for _, block in text_blocks(batch.column(0)):
                for one in block:
                    found.update(LETTERS.findall(one.encode().lower().decode()))
                if len(found) > held:
                    yield flush(found)
        yield flush(found)

    return docs.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _meeting_key(windows: DataFrame) -> DataFrame:
    """Add ``key``: what a word shows outside its window, with the window's place and the compared length."""
    head = F.substring("word", F.lit(1), F.col("low"))
    tail = F.substring("word", F.col("high") + F.col("longer") + 1, F.col("size"))
    return windows.withColumn("key", F.xxhash64("size", "low", "high", head, tail))


def close_words(words: DataFrame, block: int = 100) -> DataFrame:
    """Pairs (``a``, ``b``) of distinct words that differ by exactly one edit, each pair once.

    ``words`` has ``word``, at least two letters each and without repeats. A chunk shared by more
    than ``block`` words would bring together too many pairs: there the part that is free to differ
    is halved, and the words meet again by the chunk and either half. At a free part of one letter
    a meeting is no larger than the alphabet allows, so no frequent beginning or ending is left out.
    """
    length = F.char_length("word")
    roles = F.explode(F.array(F.lit(0), F.lit(1))).alias("longer")
    halves = F.array(
        F.struct(F.lit(0).alias("low"), F.expr("size div 2").cast("int").alias("high")),
        F.struct(F.expr("size div 2").cast("int").alias("low"), F.col("size").alias("high")),
    )
    open_ = (
        words.select("word", roles)
        .withColumn("size", (length - F.col("longer")).cast("int"))
        .where("size > 1")
        .select("word", "longer", "size", F.explode(halves).alias("w"))
        .select("word", "longer", "size", "w.low", "w.high")
    )
    found = []
    while True:
        keyed = cut_lineage(_meeting_key(open_), "word-chunks")
        counts = keyed.groupBy("key").agg(F.count("*").alias("n"), F.count_if(F.col("longer") == 0).alias("shorter"))
        counts = counts.where("n > 1 and shorter > 0").withColumn("crowded", F.col("n") > block)
        met = keyed.join(counts.select("key", "crowded"), "key").withColumn(
            "crowded", F.col("crowded") & (F.col("high") - F.col("low") > 1)
        )
        calm = met.where("not crowded")
        a = calm.where("longer = 0").select("key", F.col("word").alias("a"))
        b = calm.select("key", F.col("word").alias("b"), "longer")
        near = (F.col("longer") == 1) | (F.col("a") < F.col("b"))
        pairs = a.join(b, "key").where(near & (F.levenshtein("a", "b", 1) == 1)).select("a", "b")
        found.append(cut_lineage(pairs, "close-words"))
        crowded = met.where("crowded")
        if crowded.isEmpty():
            break
        middle = F.expr("(low + high) div 2").cast("int")
        parts = F.array(
            F.struct(F.col("low"), middle.alias("high")), F.struct(middle.alias("low"), F.col("high"))
        )
        open_ = crowded.select("word", "longer", "size", F.explode(parts).alias("w")).select(
            "word", "longer", "size", "w.low", "w.high"
        )
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out.distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``word`` -> ``form`` to the last form, by doubling the steps taken in every round."""
    now = cut_lineage(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = cut_lineage(now.join(onward, "root", "left"), "word-roots")
        if joined.where("next is not null").isEmpty():
            return now
        now = joined.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(
    docs: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5, text: str = "text"
) -> DataFrame:
    """Group the spellings of frequent words: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    Words are runs of letters with at least ``min_letters`` letters and ``min_count`` occurrences
    (``n``) in all texts. ``n_near`` counts the words one edit away. ``form`` is the most frequent of
    them (ties: the first in code-point order) if it occurs at least ``ratio`` times as often, else
    null, and ``form_n`` its count; ``root`` follows forms to the last one and is the word itself
    without a form. Null and empty texts have no words, repeated rows count each time, other
    columns are ignored, and an empty table gives no rows.
    """
    counted = word_counts(docs, text).where((F.char_length("word") >= min_letters) & (F.col("n") >= min_count))
    words = cut_lineage(counted, "words")
    pairs = close_words(words.select("word"))
    near = pairs.union(pairs.select("b", "a")).toDF("word", "near")
    sizes = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = (
        near.join(sizes, "near")
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    )
    frequent = -F.col("best.less") >= ratio * F.col("n")
    table = cut_lineage(
        words.join(best, "word", "left").select(
            "word",
            F.when(frequent, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = last_forms(table.where("form is not null"))
    return table.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
