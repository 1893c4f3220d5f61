"""Jobs over text: received lines, saved query texts and student record lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.rules import append_type_suffix
from tablewright.functions.strings import QUERY_ABBREVIATIONS, replace_many, tokens
from tablewright.functions.aggregates import int_mean
from tablewright.operators.aggregates import word_count
from tablewright.operators.filters import filter_keywords
from tablewright.operators.joins import resolve_references
from tablewright.plans.tables import SCHEMAS, load
from tablewright.sources.files import read_json_multiline, read_text
from tablewright.sources.records import parse_delimited

# Fields of a student line "id, name, school, FM, SM": (name, type).
STUDENT_FIELDS = [("id", "int"), ("name", "string"), ("school", "string"), ("fm", "double"), ("sm", "int")]

# Saved-query tags by exact query type; any other selected type gets the default.
QUERY_TYPE_SUFFIXES = {"count": "_gbCs_", "medianALL": "_gbMsALL_"}
QUERY_TYPE_DEFAULT_SUFFIX = "_gbMs_"


def line_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each space-separated token over all received lines."""
    return word_count(load(spark, data_dir, "socket_lines"), "value", "word")


_TOKENS_SQL = """
WITH t AS (
  SELECT unnest(CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM socket_lines
)
"""

LINE_WORD_COUNT_SQL = _TOKENS_SQL + "SELECT word, count(*) AS n FROM t GROUP BY word"


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 200) -> DataFrame:
    """The ``k`` most frequent non-empty tokens with their counts.

    Counting is exact: per-task partial counts are merged by word, which keeps memory at
    one row per distinct word and task, so every error bound of an estimate holds
    trivially. Ties at the cut are broken by the word text.
    """
    lines = load(spark, data_dir, "socket_lines")
    words = lines.select(F.explode(tokens(F.col("value"))).alias("word")).where(F.length("word") > 0)
    counts = words.groupBy("word").agg(F.count(F.lit(1)).cast("double").alias("est_n"))
    return counts.orderBy(F.col("est_n").desc(), F.col("word")).limit(k)


def query_abbreviation_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved query with the ordered abbreviation rules applied."""
    log = load(spark, data_dir, "query_log").select("query_id", "query")
    return log.withColumn("rewritten", replace_many(F.col("query"), QUERY_ABBREVIATIONS))


QUERY_ABBREVIATION_REWRITE_SQL = """
SELECT query_id, query,
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(query,
    'group by', 'GB', 'g'), 'select', 'SEL', 'g'), 'count\\(([A-Za-z0-9_]+)\\)', 'CNT[\\1]', 'g'), 'SEL', 'S', 'g') AS rewritten
FROM query_log
"""


def resolve_query_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved queries with one-hop ``ref: tail`` references expanded."""
    log = load(spark, data_dir, "query_log").select("query_id", "query")
    return resolve_references(log, "query_id", "query", ":")


RESOLVE_QUERY_REFERENCES_SQL = """
WITH r AS (
  SELECT query_id, query,
    CASE WHEN contains(query, ':') THEN string_split(query, ':')[1] END AS ref,
    CASE WHEN contains(query, ':') THEN string_split(query, ':')[2] END AS tail
  FROM query_log
)
SELECT r.query_id, CASE WHEN r.ref IS NULL THEN r.query ELSE t.query || r.tail END AS resolved
FROM r LEFT JOIN query_log t ON t.query_id = r.ref
"""


def tag_queries(log: DataFrame) -> DataFrame:
    """Unquoted count and median queries with a tag appended by exact type."""
    kept = filter_keywords(log, "type", ["count", "median"], "query", '"')
    suffix, tagged = append_type_suffix(
        F.col("type"), F.col("query"), QUERY_TYPE_SUFFIXES, QUERY_TYPE_DEFAULT_SUFFIX
    )
    return kept.select("query_id", "type", "query", suffix.alias("suffix"), tagged.alias("tagged_query"))


def query_tagging(spark: SparkSession, json_path: str) -> DataFrame:
    """:func:`tag_queries` over saved queries stored as multi-line JSON documents."""
    return tag_queries(read_json_multiline(spark, json_path, SCHEMAS["query_log"]))


QUERY_TAGGING_SQL = """
SELECT query_id, type, query,
  CASE WHEN type = 'count' THEN '_gbCs_' WHEN type = 'medianALL' THEN '_gbMsALL_' ELSE '_gbMs_' END AS suffix,
  query || ' ' || (CASE WHEN type = 'count' THEN '_gbCs_' WHEN type = 'medianALL' THEN '_gbMsALL_' ELSE '_gbMs_' END) AS tagged_query
FROM query_log
WHERE (contains(type, 'count') OR contains(type, 'median')) AND NOT starts_with(query, '"')
"""


def parse_student_file(spark: SparkSession, text_path: str, out_path: str) -> tuple[DataFrame, DataFrame]:
    """Parses student text lines once and stores the outcome under ``out_path``.

    One scan writes a table partitioned by ``outcome``: ``parsed`` rows carry the typed
    fields, ``bad`` rows carry the raw line unchanged (the quarantine). Bad lines never
    fail the run. Returns (typed rows, quarantined lines) read back from the table.
    """
    parsed = parse_delimited(read_text(spark, text_path), STUDENT_FIELDS, ", ")
    outcome = F.when(F.col("_ok"), F.lit("parsed")).otherwise(F.lit("bad"))
    stored = parsed.select(
        *[F.when(F.col("_ok"), F.col(name)).alias(name) for name, _ in STUDENT_FIELDS],
        F.when(~F.col("_ok"), F.col("_line")).alias("line"),
        outcome.alias("outcome"),
    )
    stored.write.mode("errorifexists").partitionBy("outcome").parquet(out_path)
    schema = ", ".join(f"{n} {t}" for n, t in STUDENT_FIELDS) + ", line string, outcome string"
    table = spark.read.schema(schema).parquet(out_path)
    good = table.where(F.col("outcome") == "parsed").select(*[n for n, _ in STUDENT_FIELDS])
    bad = table.where(F.col("outcome") == "bad").select(F.col("line").alias("value"))
    return good, bad


def school_mark_mean(good: DataFrame) -> DataFrame:
    """Per school: truncated mean second mark (64-bit sum div count) and the line count."""
    return good.groupBy("school").agg(
        int_mean(F.col("sm")).alias("mean_sm"), F.count(F.lit(1)).alias("n_lines")
    )


_STUDENT_SQL = """
WITH p AS (SELECT value, string_split(value, ', ') AS f FROM student_lines),
g AS (
  SELECT TRY_CAST(f[1] AS INTEGER) AS id, f[2] AS name, f[3] AS school,
         TRY_CAST(f[4] AS DOUBLE) AS fm, TRY_CAST(f[5] AS INTEGER) AS sm
  FROM p
  WHERE len(f) >= 5 AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[5], '-?[0-9]+')
    AND regexp_full_match(f[4], '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
    AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL
)
"""

PARSE_STUDENT_RECORDS_SQL = _STUDENT_SQL + "SELECT id, name, school, fm, sm FROM g"

SCHOOL_MARK_MEAN_SQL = _STUDENT_SQL + """
SELECT school, CAST(trunc(sum(CAST(sm AS BIGINT)) / count(*)) AS BIGINT) AS mean_sm, count(*) AS n_lines
FROM g GROUP BY school
"""
