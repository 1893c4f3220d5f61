"""Batch sources and sinks: Parquet, CSV, JSON, text and catalog tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Schema = StructType | str | None


def from_rows(spark: SparkSession, rows: Iterable, schema: Schema = None) -> DataFrame:
    """A table from literal tuples, dicts or Rows (small, hand-written inputs only)."""
    return spark.createDataFrame(list(rows), schema=schema)


def read_parquet(spark: SparkSession, path: str, schema: Schema = None) -> DataFrame:
    """Parquet scan of a file, folder or object-store URI.

    Passing ``schema`` keeps partition values in their text form (``007`` stays ``007``)
    and lets an empty table be read.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Parquet sink; by default fails when the path already exists."""
    df.write.mode(mode).parquet(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: Schema = None) -> DataFrame:
    """UTF-8 CSV with a header row. Without a schema every column is read as text.

    Quoted values may hold line breaks, so a file is read whole by one task; export several files.
    """
    reader = spark.read.option("header", True).option("encoding", "UTF-8").option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """UTF-8 CSV with a header row; spaces around values are kept."""
    spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.mode(mode).options(header=True, encoding="UTF-8", **spaces).csv(path)
    return path


def read_json_lines(spark: SparkSession, path: str, schema: Schema = None) -> DataFrame:
    """One JSON object per line. A declared schema avoids the inference pass."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_json_multiline(spark: SparkSession, path: str, schema: Schema = None) -> DataFrame:
    """One JSON document per file; a top-level array gives one row per element."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, in a single ``value`` column."""
    return spark.read.text(path)


def write_text(df: DataFrame, path: str, column: str = "value", mode: str = "errorifexists") -> str:
    """Writes one string column as text lines."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)
    return path


def save_table(df: DataFrame, name: str, mode: str = "overwrite", path: str | None = None) -> DataFrame:
    """Writes a catalog table (replacing one of that name by default) and reads it back by name.

    With ``path`` the table's files live there (an external table), so replacing it never
    collides with files left in the warehouse folder by an earlier session.
    """
    writer = df.write.mode(mode)
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def sql_over_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Names each DataFrame as a temporary view and runs ``sql`` over them."""
    for name, frame in tables.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql)


def copy_tables(
    spark: SparkSession, sources: Mapping[str, str], destinations: Mapping[str, str]
) -> DataFrame:
    """Copies Parquet tables, each to its own destination, refusing to overwrite one.

    Returns one row per table with the row counts read back from source and copy.
    """
    missing = set(sources) - set(destinations)
    if missing:
        raise ValueError(f"no destination for {sorted(missing)}")
    if len(set(destinations.values())) != len(destinations):
        raise ValueError("each table needs its own destination")
    counts = []
    for name, src in sources.items():
        dst = destinations[name]
        read_parquet(spark, src).write.mode("errorifexists").parquet(dst)
        tagged = read_parquet(spark, src).select(F.lit(1).alias("s"), F.lit(0).alias("c")).unionByName(
            read_parquet(spark, dst).select(F.lit(0).alias("s"), F.lit(1).alias("c"))
        )
        counts.append(
            tagged.agg(
                F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("n_source"),
                F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("n_copy"),
            ).select(F.lit(name).alias("table_name"), "n_source", "n_copy")
        )
    out = counts[0]
    for frame in counts[1:]:
        out = out.unionByName(frame)
    return out
