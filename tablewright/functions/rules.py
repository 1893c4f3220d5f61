"""Rule-based tagging and recoding, as native Column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country name to continent, for the continent tag of the employee table.
COUNTRY_CONTINENTS = {
    "Russia": "Europe",
    "UK": "Europe",
    "India": "Asia",
    "China": "Asia",
    "Brazil": "South America",
    "Argentina": "South America",
    "Canada": "North America",
    "USA": "North America",
}

# Staff tag rules, first match wins: (name is NULL, name length, minimum truncated rate, tag).
STAFF_TAG_RULES = [
    (True, None, 50, "DDD, DDDE"),
    (True, None, 45, "DDDE"),
    (False, 7, 45, "DDE"),
]
STAFF_TAG_DEFAULT = "SSS"


def classify(name: Column, rate: Column, rules=STAFF_TAG_RULES, default: str = STAFF_TAG_DEFAULT) -> Column:
    """First-match tag on a missing or fixed-length name and the truncated rate.

    The rate is truncated toward zero; a NULL rate gives a NULL tag. Name length counts
    Unicode code points, spaces included, without trimming.
    """
    pay = rate.cast("double").try_cast("long")
    out = None
    for name_is_null, length, min_pay, tag in rules:
        cond = name.isNull() if name_is_null else (F.length(name) == length)
        cond = cond & (pay >= min_pay)
        out = F.when(cond, F.lit(tag)) if out is None else out.when(cond, F.lit(tag))
    out = out.otherwise(F.lit(default))
    return F.when(pay.isNotNull(), out)


def map_values(col: Column, mapping: Mapping[str, str]) -> Column:
    """Many-to-one recode by exact match; unmapped values and NULL give NULL."""
    groups: dict[str, list[str]] = {}
    for key, value in mapping.items():
        groups.setdefault(value, []).append(key)
    out = None
    for value, keys in groups.items():
        cond = col.isin(*keys)
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return out if out is not None else F.lit(None).cast("string")


def append_type_suffix(
    type_col: Column, text_col: Column, suffixes: Mapping[str, str], default: str
) -> tuple[Column, Column]:
    """(suffix, text + ' ' + suffix): suffix chosen by exact type, ``default`` otherwise."""
    suffix = None
    for value, tag in suffixes.items():
        cond = type_col == value
        suffix = F.when(cond, F.lit(tag)) if suffix is None else suffix.when(cond, F.lit(tag))
    suffix = suffix.otherwise(F.lit(default)) if suffix is not None else F.lit(default)
    return suffix, F.concat(text_col, F.lit(" "), suffix)


def flag(cond: Column) -> Column:
    """1 when the condition holds, 0 when not, NULL when it is unknown."""
    return F.when(cond, F.lit(1)).when(~cond, F.lit(0))


def row_sum(cols: Sequence[Column]) -> Column:
    """Sum of columns; any NULL makes the sum NULL."""
    out = cols[0]
    for col in cols[1:]:
        out = out + col
    return out
