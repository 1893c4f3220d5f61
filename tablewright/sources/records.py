"""Turning delimited text lines into typed records, with the bad lines kept aside."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.strings import regex_literal

# Patterns a field must match before it is cast: base-10 integers with an optional
# leading minus, and plain decimal numbers.
INT_PATTERN = r"^-?[0-9]+$"
DECIMAL_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _typed_field(raw: Column, kind: str) -> tuple[Column, Column]:
    """(value, ok) for one raw text field: ok is false when the text does not parse."""
    if kind == "string":
        return raw, raw.isNotNull()
    if kind in ("int", "bigint"):
        value = F.when(raw.rlike(INT_PATTERN), raw.try_cast(kind))
        return value, value.isNotNull()
    if kind == "double":
        value = F.when(raw.rlike(DECIMAL_PATTERN), raw.try_cast("double"))
        value = F.when(F.abs(value) < float("inf"), value)
        return value, value.isNotNull()
    raise ValueError(f"unsupported field type {kind}")


def parse_delimited(
    df: DataFrame,
    fields: Sequence[tuple[str, str]],
    sep: str = ", ",
    column: str = "value",
) -> DataFrame:
    """Splits each line on the exact separator ``sep`` (no quoting, no trimming) and casts.

    ``fields`` lists (name, type) for the leading fields; later fields are ignored.
    Returns the typed columns plus ``_line`` (the raw text) and ``_ok`` (whether the line
    has enough fields and every field parsed). Use :func:`split_parsed` to separate good
    from bad lines. Casting is strict: numbers that overflow their type make a line bad.
    """
    parts = F.split(F.col(column), regex_literal(sep), -1)
    typed = []
    oks = [F.size(parts) >= len(fields)]
    for i, (name, kind) in enumerate(fields):
        raw = F.get(parts, i)
        value, ok = _typed_field(raw, kind)
        typed.append(value.alias(name))
        oks.append(ok)
    ok_all = oks[0]
    for ok in oks[1:]:
        ok_all = ok_all & ok
    return df.select(
        *typed,
        F.col(column).alias("_line"),
        F.coalesce(ok_all, F.lit(False)).alias("_ok"),
    )


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good typed rows, bad raw lines) from the output of :func:`parse_delimited`."""
    good = parsed.where(F.col("_ok")).drop("_line", "_ok")
    bad = parsed.where(~F.col("_ok")).select(F.col("_line").alias("value"))
    return good, bad
