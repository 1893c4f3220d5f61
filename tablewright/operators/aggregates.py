"""Grouped aggregates: pivots, integer means, list items, word counts, map merging.

Every aggregate here is a native Spark aggregate with a partial (map-side) step, so a hot
key costs one partial row per task rather than all of its rows in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.aggregates import int_mean
from tablewright.functions.strings import split_items, tokens


def _pivot_values(values):
    return list(values) if values is not None else None


def pivot_count(
    df: DataFrame, keys: Sequence[str], on: str, col: str, values: Sequence | None = None
) -> DataFrame:
    """Non-NULL ``col`` values per key, one column per ``on`` value; absent cells are NULL.

    Pass ``values`` to skip the extra job that discovers them.
    """
    return df.groupBy(*keys).pivot(on, _pivot_values(values)).agg(F.count(col))


def pivot_sum(
    df: DataFrame, keys: Sequence[str], on: str, col: str, values: Sequence | None = None
) -> DataFrame:
    """64-bit sum of ``col`` per key, one column per ``on`` value; absent cells are NULL."""
    return df.groupBy(*keys).pivot(on, _pivot_values(values)).agg(F.sum(F.col(col).cast("long")))


def pivot_diagonal(df: DataFrame, key: str, col: str, values: Sequence | None = None) -> DataFrame:
    """Pivots a sum on the grouping key itself: the total sits on the diagonal, NULL elsewhere."""
    return df.groupBy(key).pivot(key, _pivot_values(values)).agg(F.sum(F.col(col).cast("long")))


def group_int_mean(df: DataFrame, keys: Sequence[str], col: str, out: str = "int_mean") -> DataFrame:
    """Per key: 64-bit sum of non-NULL ``col`` divided by their number, truncated toward zero."""
    return df.groupBy(*keys).agg(int_mean(F.col(col)).alias(out))


def explode_items(df: DataFrame, col: str, sep: str = ",", out: str = "item", trim: bool = False) -> DataFrame:
    """One row per item of a delimited list; a NULL list drops its row, '' gives ''."""
    item = F.explode(split_items(F.col(col), sep))
    rest = [c for c in df.columns if c != col]
    exploded = df.select(*rest, item.alias(out))
    return exploded.withColumn(out, F.trim(F.col(out))) if trim else exploded


def tag_counts(df: DataFrame, keys: Sequence[str], col: str, sep: str = ",", out: str = "item") -> DataFrame:
    """Per key, the number of occurrences of each trimmed list item (column ``n``)."""
    items = explode_items(df.select(*keys, col), col, sep, out, trim=True)
    return items.groupBy(*keys, out).agg(F.count(F.lit(1)).alias("n"))


def tag_memberships(df: DataFrame, id_col: str, col: str, sep: str = ",", out: str = "item") -> DataFrame:
    """Distinct (untrimmed item, id) pairs, each with ``ids``: a one-element array of the id."""
    items = explode_items(df.select(id_col, col), col, sep, out).distinct()
    return items.select(out, id_col, F.array(F.col(id_col)).alias("ids"))


def group_collect(df: DataFrame, keys: Sequence[str], col: str, out: str = "values") -> DataFrame:
    """Per key, the ascending list of ``col`` values, duplicates kept.

    The list is the result, so a key holding many rows yields one long array; it is built
    from per-task partial lists.
    """
    return df.groupBy(*keys).agg(F.sort_array(F.collect_list(col)).alias(out))


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Removes duplicate rows (over ``cols`` when given), NULLs equal to NULLs."""
    return (df.select(*cols) if cols else df).distinct()


def word_count(df: DataFrame, col: str = "value", out: str = "word") -> DataFrame:
    """Count per token of each line (see ``functions.strings.tokens``), column ``n``."""
    words = df.select(F.explode(tokens(F.col(col))).alias(out))
    return words.groupBy(out).agg(F.count(F.lit(1)).alias("n"))


_COMBINERS: Mapping[str, Callable[[Column], Column]] = {
    "sum": F.sum,
    "max": F.max,
    "min": F.min,
}


def _fold(rows: DataFrame, keys: Sequence[str], col: str, combine: Callable[[Column, Column], Column]) -> DataFrame:
    """Joins the non-NULL values of ``col`` per key with ``combine`` (NULL if there are none)."""
    values = F.collect_list(col)
    return rows.groupBy(*keys).agg(values.alias("_all")).select(
        *keys, F.reduce(F.slice("_all", 2, F.size("_all")), F.get("_all", F.lit(0)), combine).alias(col)
    )


def combine_maps(
    df: DataFrame,
    keys: Sequence[str],
    col: str,
    combine: str | Callable[[Column, Column], Column] = "sum",
    out: str = "merged",
) -> DataFrame:
    """One map per group: values of equal map keys across the group's maps are combined.

    NULL maps count as empty and NULL values are skipped; a map key whose values are all
    NULL is absent; a group with only empty maps gets an empty map. ``combine`` names an
    aggregate ("sum", "max" or "min") or is an associative, commutative function of two
    values. The maps are exploded and combined per (group, map key): named aggregates
    partially before the shuffle, functions first among the rows of one input task and
    then across tasks, so neither a large group nor a popular map key is ever gathered whole.
    """
    entries = df.select(*keys, F.explode_outer(F.col(col)).alias("_k", "_v"))
    if callable(combine):
        by_task = _fold(entries.withColumn("_task", F.spark_partition_id()), [*keys, "_k", "_task"], "_v", combine)
        per_key = _fold(by_task, [*keys, "_k"], "_v", combine)
    else:
        per_key = entries.groupBy(*keys, "_k").agg(_COMBINERS[combine]("_v").alias("_v"))
    entry = F.when(F.col("_k").isNotNull() & F.col("_v").isNotNull(), F.struct("_k", "_v"))
    value_type = df.schema[col].dataType.valueType.simpleString()
    key_type = df.schema[col].dataType.keyType.simpleString()
    merged = F.map_from_entries(F.collect_list(entry)).cast(f"map<{key_type},{value_type}>")
    return per_key.groupBy(*keys).agg(merged.alias(out))


def collate_metrics(
    items: Sequence[tuple[Sequence[str], DataFrame]], key_names: Sequence[str], col: str = "value"
) -> DataFrame:
    """Many small results, each under a fixed key, as one table of text values.

    Each item is (key parts, frame). The key parts become literal columns named by
    ``key_names``; the frame's other columns are kept as further key parts; ``col``
    becomes its decimal text (no separators or exponent). Every frame row is one output
    row, so a multi-row result stays multi-row.
    """
    frames = []
    for parts, frame in items:
        carried = [c for c in frame.columns if c != col]
        frames.append(
            frame.select(
                *[F.lit(p).alias(n) for p, n in zip(parts, key_names)],
                *carried,
                F.col(col).cast("string").alias(col),
            )
        )
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def totals_by_levels(
    df: DataFrame, levels: Sequence[Sequence[str]], flags: Mapping[str, str], sums: Sequence[Column]
) -> DataFrame:
    """The aggregates ``sums`` for several groupings of ``df`` at once, from one scan.

    Each of ``levels`` lists the columns of one grouping. ``flags`` names, for every grouping column,
    a column that is true where a row adds up over it; the grouping column is NULL there, so such
    a total is told apart from the group of NULL values.
    """
    marks = [F.grouping(c).cast("boolean").alias(flag) for c, flag in flags.items()]
    return df.groupingSets(levels, *flags).agg(*marks, *sums)
