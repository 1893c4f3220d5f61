"""Sources and sinks: round trips return their input, line parsing keeps bad lines aside,
copies refuse to overwrite. All rows are invented for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import same_rows, spark_rows
from tablewright.operators.changes import scd2_apply, upsert
from tablewright.plans.text import STUDENT_FIELDS, parse_student_file
from tablewright.session import fresh_path
from tablewright.sources.files import (
    from_rows,
    copy_tables,
    read_csv,
    read_json_lines,
    read_json_multiline,
    read_parquet,
    save_table,
    sql_over_views,
    write_csv,
    write_parquet,
    write_text,
)
from tablewright.sources.records import parse_delimited, split_parsed


def test_parse_delimited_strictness(spark):
    lines = [
        "1, Ann, North School, 76.1, 50",
        "2, Bo, North School, 60.0, -3, extra, fields",
        "3, Cy, South School, 1.5, abs",
        "4, Di, South School, 2.0",
        "5,Ed,South School,3.0,4",
        "99999999999, Fa, South School, 1.0, 2",
        "",
        "6, Gu, South School, .5, 007",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    good, bad = split_parsed(parse_delimited(df, STUDENT_FIELDS, ", "))
    assert sorted(spark_rows(good)) == [
        (1, "Ann", "North School", 76.1, 50),
        (2, "Bo", "North School", 60.0, -3),
        (6, "Gu", "South School", 0.5, 7),
    ]
    assert sorted(r["value"] for r in bad.collect()) == sorted(
        [lines[2], lines[3], lines[4], lines[5], lines[6]]
    )


def test_student_file_writes_typed_rows_and_quarantine(spark):
    text_path = fresh_path(spark, "students-in")
    rows = spark.createDataFrame([("1, A, S, 1.0, 2",), ("bad line",), ("1, A, S, 1.0, 2",)], "value string")
    write_text(rows, text_path)
    good, bad = parse_student_file(spark, text_path, fresh_path(spark, "students-out"))
    assert good.count() == 2 and [r["value"] for r in bad.collect()] == ["bad line"]


def test_format_round_trips(spark):
    df = spark.createDataFrame(
        [(1, "a, b", None, dt.date(2024, 1, 2)), (2, 'quote "x"', 1.5, None)],
        "id int, text string, x double, d date",
    )
    schema = "id int, text string, x double, d date"
    parquet = write_parquet(df, fresh_path(spark, "rt-parquet"))
    assert same_rows(spark_rows(read_parquet(spark, parquet)), spark_rows(df))
    with pytest.raises(Exception):
        write_parquet(df, parquet)
    csv = write_csv(df, fresh_path(spark, "rt-csv"))
    assert same_rows(spark_rows(read_csv(spark, csv, schema)), spark_rows(df))
    assert read_csv(spark, csv).dtypes[0] == ("id", "string")
    lines = fresh_path(spark, "rt-jsonl")
    df.write.json(lines)
    assert same_rows(spark_rows(read_json_lines(spark, lines, schema)), spark_rows(df))
    doc = fresh_path(spark, "rt-json-doc")
    text = df.select(F.to_json(F.struct(*df.columns)).alias("j")).coalesce(1).agg(
        F.concat(F.lit("[\n"), F.array_join(F.collect_list("j"), ",\n"), F.lit("\n]")).alias("value")
    )
    write_text(text, doc)
    assert same_rows(spark_rows(read_json_multiline(spark, doc, schema)), spark_rows(df))


def test_copy_tables_and_catalog_and_sql(spark):
    src = write_parquet(spark.range(5), fresh_path(spark, "copy-src"))
    dst = fresh_path(spark, "copy-dst")
    counts = copy_tables(spark, {"t": src}, {"t": dst})
    assert spark_rows(counts) == [("t", 5, 5)]
    with pytest.raises(Exception):
        copy_tables(spark, {"t": src}, {"t": dst})
    back = save_table(spark.range(3), "roundtrip_test", path=fresh_path(spark, "catalog"))
    assert back.count() == 3
    again = save_table(spark.range(4), "roundtrip_test", path=fresh_path(spark, "catalog"))
    assert again.count() == 4
    out = sql_over_views(spark, "SELECT count(*) AS n FROM a JOIN b USING (id)", a=spark.range(4), b=spark.range(2))
    assert out.first()["n"] == 2


HISTORY_SCHEMA = "customer_id long, address string, current boolean, effective_date date, end_date date"

addresses = st.sampled_from(["a", "b", "B", "b ", None])
days = st.integers(min_value=0, max_value=40).map(lambda n: dt.date(2020, 1, 1) + dt.timedelta(days=n))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    current=st.dictionaries(st.integers(0, 6), st.tuples(addresses, days), max_size=6),
    updates=st.dictionaries(st.integers(0, 9), st.tuples(addresses, days), max_size=8),
)
def test_scd2_and_upsert_properties(spark, current, updates):
    history = spark.createDataFrame(
        [(k, a, True, d, None) for k, (a, d) in current.items()], HISTORY_SCHEMA
    )
    batch = spark.createDataFrame([(k, a, d) for k, (a, d) in updates.items()], "customer_id long, address string, effective_date date")
    once, _ = scd2_apply(history, batch)
    once_rows = spark_rows(once)
    per_key = {}
    for row in once_rows:
        if row[2]:
            per_key[row[0]] = per_key.get(row[0], 0) + 1
    assert all(n == 1 for n in per_key.values())
    twice, _ = scd2_apply(spark.createDataFrame(once_rows, HISTORY_SCHEMA), batch)
    assert same_rows(spark_rows(twice), once_rows)
    target = batch.select("customer_id", "address")
    merged = upsert(target, target, ["customer_id"])
    assert same_rows(spark_rows(merged), spark_rows(target))


def test_rows_given_in_code_become_a_table(spark):
    table = from_rows(spark, [(1, None), (2, "x")], "id int, name string")
    assert [tuple(r) for r in table.orderBy("id").collect()] == [(1, None), (2, "x")]
