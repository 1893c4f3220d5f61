"""Free-form JSON documents as typed fields, read through the VARIANT type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_objects(rows: DataFrame, col: str) -> DataFrame:
    """Adds ``document``: the JSON object in the text ``col`` as a VARIANT, NULL if it is not exactly one.

    The parser accepts anything behind the first value. So the text is read as the first of two
    array elements; the second is the text's own hash, and it must come out again. An object that
    names a field twice, at any depth, is not accepted either.
    """
    mark = F.xxhash64(col)
    pair = F.try_parse_json(F.concat(F.lit("["), F.col(col), F.lit(","), mark.cast("string"), F.lit("]")))
    parsed = rows.withColumn("__pair", pair)
    first = F.try_variant_get("__pair", "$[0]", "variant")
    whole = F.try_variant_get("__pair", "$[1]", "bigint").eqNullSafe(mark)
    return parsed.withColumn(
        "document", F.when(whole & F.schema_of_variant(first).startswith("OBJECT"), first)
    ).drop("__pair")


def top_level_fields(rows: DataFrame, key: str, document: str = "document") -> DataFrame:
    """One row per top-level field of each document: ``key``, ``field``, ``kind`` and its typed value.

    ``kind`` is string, number, boolean, null, array or object; ``text``, ``number`` and ``flag`` hold
    the value of the first three, ``nested`` the JSON text of an array or object.
    """
    each = rows.sparkSession.tvf.variant_explode(F.col(document).outer())
    fields = rows.select(key, document).where(F.col(document).isNotNull()).lateralJoin(each)
    shape = F.schema_of_variant("value")
    kind = (
        F.when(shape == "STRING", "string").when(shape == "BOOLEAN", "boolean").when(shape == "VOID", "null")
        .when(shape.startswith("ARRAY"), "array").when(shape.startswith("OBJECT"), "object").otherwise("number")
    )
    value_if = lambda kinds, target: F.when(F.col("kind").isin(*kinds), F.try_variant_get("value", "$", target))
    return fields.select(key, F.col("key").alias("field"), kind.alias("kind"), "value").select(
        key,
        "field",
        "kind",
        value_if(["string"], "string").alias("text"),
        value_if(["number"], "double").alias("number"),
        value_if(["boolean"], "boolean").alias("flag"),
        value_if(["array", "object"], "string").alias("nested"),
    )
