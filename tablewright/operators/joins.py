"""Joins: plain equi-joins, one-hop parent lookups, ratio pairing and reference expansion.

No join carries a strategy hint; Spark picks broadcast or sort-merge from statistics and
adaptive execution splits skewed partitions at run time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.strings import regex_literal
from tablewright.operators.filters import filter_suffix


def inner_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Equi-join keeping matched rows only; NULL keys never match."""
    return left.join(right, on=on, how="inner")


def parent_lookup(
    df: DataFrame, id_col: str, parent_col: str, attrs: Mapping[str, str]
) -> DataFrame:
    """Adds attributes of each row's parent (the row whose ``id_col`` equals ``parent_col``).

    ``attrs`` maps a parent column to its output name. One hop only; a NULL or unknown
    parent gives NULL attributes. The parent side is projected to the key and the wanted
    columns before the join, and ``id_col`` must be unique for one row out per row in.
    """
    parents = df.select(
        F.col(id_col).alias("_parent_key"),
        *[F.col(src).alias(dst) for src, dst in attrs.items()],
    )
    return df.join(parents, F.col(parent_col) == F.col("_parent_key"), "left").drop("_parent_key")


def ratio_metrics(
    df: DataFrame,
    id_col: str,
    dims: Sequence[str],
    value: str,
    num: str = "n",
    den: str = "d",
) -> DataFrame:
    """Pairs numerator and denominator rows by (id stem, dims) and divides them.

    Numerators end in ``num`` and denominators in ``den``; the stem drops that final letter
    only. Every numerator row pairs with every denominator row of the same stem and dims,
    so repeated rows multiply. Equal rows are first counted per side, the counted rows are
    joined, and each pair is expanded back to its multiplicity, so the join sees each
    distinct value once however often it repeats. The ratio is NULL when either count is
    NULL or the denominator is 0. Returns (id_col = stem, dims..., value = ratio as double).
    """
    def side(suffix: str, name: str) -> DataFrame:
        rows = filter_suffix(df, id_col, suffix).select(
            F.expr(f"substring({id_col}, 1, length({id_col}) - {len(suffix)})").alias("_stem"),
            *dims,
            F.col(value).cast("double").alias(f"_{name}"),
        )
        return rows.groupBy("_stem", *dims, f"_{name}").agg(F.count(F.lit(1)).alias(f"_{name}_times"))

    pairs = side(num, "num").join(side(den, "den"), ["_stem", *dims], "inner")
    ratio = F.try_divide(F.col("_num"), F.nullif(F.col("_den"), F.lit(0.0)))
    counted = pairs.select(
        F.col("_stem").alias(id_col),
        *dims,
        ratio.alias(value),
        (F.col("_num_times") * F.col("_den_times")).alias("_times"),
    )
    return expand_counts(counted, "_times")


def expand_counts(df: DataFrame, times: str, chunk: int = 10_000) -> DataFrame:
    """Repeats each row ``times`` times (a 64-bit count) and drops that column.

    Rows are first split into chunks of at most ``chunk`` copies, so no single row ever
    builds an array of all its copies, and the chunks of a very frequent row are
    independent rows that later stages can spread over tasks.
    """
    t = F.col(times).cast("long")
    n_chunks = F.call_function("div", t + F.lit(chunk - 1), F.lit(chunk))
    chunked = df.where(t > 0).select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), n_chunks - 1)).alias("_chunk")
    )
    size = F.least(F.lit(chunk).cast("long"), t - F.col("_chunk") * chunk).cast("int")
    expanded = chunked.select("*", F.explode(F.array_repeat(F.lit(0), size)).alias("_copy"))
    return expanded.drop("_copy", "_chunk", times)


def resolve_references(df: DataFrame, key: str, value: str, sep: str = ":") -> DataFrame:
    """Expands values of the form ``ref<sep>tail`` into the value of key ``ref`` plus tail.

    ``ref`` is the text before the first separator and ``tail`` the text up to the second
    one (anything after it is dropped). One hop: a referenced value that is itself a
    reference is used as written. Values without a separator, or NULL, pass unchanged.
    A reference to a missing key fails the job. Returns (key, ``resolved``).
    """
    parts = F.split(F.col(value), regex_literal(sep), -1)
    is_ref = F.col(value).contains(sep)
    refs = df.select(
        F.col(key),
        F.col(value),
        F.when(is_ref, F.get(parts, 0)).alias("_ref"),
        F.when(is_ref, F.get(parts, 1)).alias("_tail"),
    )
    targets = df.select(F.col(key).alias("_target_key"), F.col(value).alias("_target_value"))
    joined = refs.join(targets, F.col("_ref") == F.col("_target_key"), "left")
    checked = joined.where(
        F.when(
            F.col("_ref").isNotNull() & F.col("_target_key").isNull(),
            F.raise_error(F.concat(F.lit("unresolved reference: "), F.col("_ref"))),
        ).otherwise(F.lit(True))
    )
    resolved = F.when(
        F.col("_ref").isNotNull(), F.concat(F.col("_target_value"), F.col("_tail"))
    ).otherwise(F.col(value))
    return checked.select(F.col(key), resolved.alias("resolved"))
