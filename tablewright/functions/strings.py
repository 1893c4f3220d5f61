"""String Column helpers: ordered regex rewrites, list splitting, tokenising, tagging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered abbreviation rules for saved query texts: (pattern, replacement), applied in
# this order, each to the previous rule's output. "$1" refers to the first captured group.
QUERY_ABBREVIATIONS = [
    ("group by", "GB"),
    ("select", "SEL"),
    (r"count\((\w+)\)", "CNT[$1]"),
    ("SEL", "S"),
]


def replace_many(col: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Applies regex replacements in order; each rule sees the previous rule's output."""
    out = col
    for pattern, replacement in rules:
        out = F.regexp_replace(out, pattern, replacement)
    return out


def split_items(col: Column, sep: str = ",") -> Column:
    """Splits a delimited list on every ``sep``; NULL stays NULL, '' gives ['']."""
    return F.split(col, regex_literal(sep), -1)


def tokens(col: Column) -> Column:
    """Words of a line: trailing spaces removed, then split on each single space.

    An empty line gives one empty token, an all-space line none, and leading or doubled
    spaces give empty tokens. Tabs stay inside tokens; no case folding.
    """
    trimmed = F.rtrim(col)
    return F.when(
        (F.length(trimmed) == 0) & (F.length(col) > 0), F.array().cast("array<string>")
    ).otherwise(F.split(trimmed, " ", -1))


def token_count(col: Column) -> Column:
    """Number of :func:`tokens` in a line, without building the array."""
    trimmed = F.rtrim(col)
    spaces = F.length(trimmed) - F.length(F.regexp_replace(trimmed, " ", ""))
    return F.when((F.length(trimmed) == 0) & (F.length(col) > 0), F.lit(0)).otherwise(spaces + 1)


def contains_any(col: Column, needles: Sequence[str]) -> Column:
    """True when ``col`` contains any of the substrings (case-sensitive)."""
    out = None
    for needle in needles:
        test = col.contains(needle)
        out = test if out is None else (out | test)
    return out


def regex_literal(text: str) -> str:
    """``text`` with regex metacharacters escaped, for splitting on a literal separator."""
    special = set(r"\.^$|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in text)
