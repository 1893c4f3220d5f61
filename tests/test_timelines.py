"""Joins along time and JSON documents against brute force; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewright.operators.documents import parse_objects, top_level_fields
from tablewright.operators.timelines import as_of_join, interval_join

START = dt.datetime(2024, 3, 31, 0, 30)


def made_rows(rng: random.Random, n: int) -> list[tuple]:
    """One key holds half of the rows; times repeat and fall on both sides of slot limits."""
    return [
        (
            rng.choice([1, 1, 1, 2, 3, None]),
            None if rng.random() < 0.05 else START + dt.timedelta(minutes=30 * rng.randrange(60)),
            rng.randrange(5),
            rng.choice(["x", "x", "x", "y", "z", None]),
        )
        for _ in range(n)
    ]


def latest(row: tuple, others: list[tuple], unlike: bool) -> tuple | None:
    able = [
        o for o in others
        if None not in (row[0], row[1], o[0], o[1]) and o[0] == row[0] and o[1] < row[1]
        and (not unlike or None not in (row[3], o[3]) and row[3] != o[3])
    ]
    return max(((o[1], o[2], o[3] or "") for o in able), default=None)


@pytest.mark.parametrize("unlike", [None, "kind"])
@pytest.mark.parametrize("two_tables", [False, True])
def test_as_of_join_matches_a_search_of_all_rows(spark, unlike, two_tables):
    rng = random.Random(5)
    schema = "who int, at timestamp_ntz, n int, kind string"
    rows, others = made_rows(rng, 400), made_rows(rng, 300)
    left = spark.createDataFrame(rows, schema)
    right = spark.createDataFrame(others, schema) if two_tables else None
    ties = ["n", "kind"]
    got = as_of_join(left, "who", "at", right, ties=ties, unlike=unlike).collect()
    found = Counter((*r[:4], r["prior"] and (r["prior"]["at"], r["prior"]["n"], r["prior"]["kind"] or "")) for r in got)
    assert found == Counter((*r, latest(r, others if two_tables else rows, bool(unlike))) for r in rows)


def test_interval_join_matches_all_pairs(spark):
    rng = random.Random(6)
    time = lambda: START + dt.timedelta(minutes=rng.randrange(600))
    points = [(i, time()) for i in range(80)] + [(80, None)]
    spans = [(i, a, a + dt.timedelta(minutes=rng.choice([0, 5, 200]))) for i, a in enumerate(time() for _ in range(60))]
    got = interval_join(
        spark.createDataFrame(points, "p int, at timestamp_ntz"),
        spark.createDataFrame([*spans, (60, None, None)], "s int, a timestamp_ntz, b timestamp_ntz"), "at", "a", "b",
    )
    want = Counter((p, s) for p, at in points if at for s, a, b in spans if a <= at <= b)
    assert Counter((r["p"], r["s"]) for r in got.collect()) == want


DOCUMENTS = [
    '{"a":1.50,"b":"x\\u00e9\\n","c":null,"d":true,"e":[1,{"z":2}],"f":{"q":1e2},"":" s ","A b":"1"}',
    '{}', ' {"a" : -3}\n', '{"n":12345678901234567890123456789012345678901234567890,"m":9007199254740993,"o":1e-5}',
    '{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1},5] ', '{"a":1,"a":2}', '{"b":{"a":1,"\\u0061":2}}',
    '[1]', "3", "null", '"a"', '{"a":NaN}', '{"a":01}', "", " ", '{"a":1,}', "{'a':1}", '{"a":1', '{"a":"tab\there"}', '{"a":1}//c',
]


def strict_object(text: str) -> dict | None:
    def unique(pairs):
        if len({name for name, _ in pairs}) < len(pairs):
            raise ValueError("a name is repeated")
        return dict(pairs)

    def refuse(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, object_pairs_hook=unique, parse_constant=refuse)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_documents_match_a_strict_parser(spark):
    parsed = parse_objects(spark.createDataFrame(list(enumerate(DOCUMENTS)), "i int, text string"), "text")
    good = {i: strict_object(text) for i, text in enumerate(DOCUMENTS)}
    bad = {r["i"] for r in parsed.where("document is null").collect()}
    assert bad == {i for i, value in good.items() if value is None}
    kinds = {str: "string", bool: "boolean", type(None): "null", list: "array", dict: "object"}
    want = {(i, name): value for i, fields in good.items() for name, value in (fields or {}).items()}
    got = {(r["i"], r["field"]): r for r in top_level_fields(parsed, "i").collect()}
    assert got.keys() == want.keys()
    for at, value in want.items():
        row, kind = got[at], kinds.get(type(value), "number")
        nested = value if kind in ("array", "object") else None
        assert (row["kind"], row["text"], row["flag"]) == (
            kind, value if kind == "string" else None, value if kind == "boolean" else None
        )
        assert row["number"] == (float(value) if kind == "number" else None)
        assert (json.loads(row["nested"]) if row["nested"] else None) == nested


def test_documents_keep_their_row(spark):
    rows = spark.createDataFrame([(1, None, "x")], "i int, text string, note string")
    assert parse_objects(rows, "text").select("i", "note", F.col("document").isNull()).first()[:] == (1, "x", True)
