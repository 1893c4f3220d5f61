"""Totals from stored row changes and daily summaries over several deliveries; rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from tablewright.session import fresh_path
from tablewright.tables.feeds import store_changes, update_totals
from tablewright.tables.snapshots import latest_version, read_version, write_snapshot
from tablewright.tables.summaries import add_delivery, rolling_distinct

ROW = "dep string, pay int, note string"


def test_totals_follow_every_version(spark):
    base = fresh_path(spark, "feed")
    versions = [
        [("a", 5, "x"), ("a", 5, "x"), ("b", None, "y"), (None, 1, None)],
        [("a", 5, "x"), ("b", 7, "y"), ("b", None, "y"), (None, 1, None)],
        [("a", None, "x"), ("c", 2_000_000_000, "z"), ("c", 2_000_000_000, "w")],
    ]

    def totals():
        store_changes(spark, f"{base}/table", f"{base}/changes", ROW)
        rows = update_totals(spark, f"{base}/changes", f"{base}/totals", "dep", "pay", ROW).collect()
        return sorted((tuple(r) for r in rows), key=str)

    want = []
    for number, rows in enumerate(versions):
        write_snapshot(spark.createDataFrame(rows, ROW), f"{base}/table", mode="overwrite")
        for dep in {r[0] for r in rows}:
            known = [r[1] for r in rows if r[0] == dep and r[1] is not None]
            want.append((number, dep, sum(r[0] == dep for r in rows), len(known), sum(known) if known else None))
        assert totals() == sorted(want, key=str)
        assert totals() == sorted(want, key=str)  # nothing is applied twice
    assert latest_version(spark, f"{base}/changes") == latest_version(spark, f"{base}/totals") == 2
    changes = read_version(spark, f"{base}/changes", 1).collect()
    assert {(r["dep"], r["pay"], r["change"]) for r in changes} == {("a", 5, -1), ("b", 7, 1)}


def test_summaries_merge_deliveries_and_periods(spark):
    root = fresh_path(spark, "viewers")
    day = lambda n: dt.date(2024, 2, 26) + dt.timedelta(days=n)
    first = [(day(0), f"v{i}") for i in range(3_000)] + [(day(3), None), (None, "v")]
    second = [(day(0), f"v{i}") for i in range(2_000, 5_000)] + [(day(6), "v1"), (day(6), "w"), (day(7), "w")]
    for name, rows in [("first", first), ("second", second), ("second", [(day(9), "never read")])]:
        add_delivery(spark.createDataFrame(rows, "day date, viewer string"), root, name, "day", "viewer")
    got = {r["day"]: (r["one"], r["week"]) for r in rolling_distinct(spark, root, {"one": 1, "week": 7}).collect()}
    want = {day(0): (5_000, 5_000), day(3): (0, 5_000), day(6): (2, 5_001), day(7): (1, 2)}
    assert got.keys() == want.keys()
    assert all(abs(g - w) <= 0.05 * w for d in want for g, w in zip(got[d], want[d]))
