"""Jobs whose exact output is not fixed (estimates, layouts, pivots with data-driven
columns) checked against brute-force computations of the bounds they promise."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewright.functions.strings import tokens
from tablewright.plans import staff, text, upkeep, views
from tablewright.plans.tables import load


@pytest.fixture(params=["tiny_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_viewer_estimates_within_error(spark, data_dir):
    est = {r["show"]: r["est_viewers"] for r in views.approx_distinct_viewers_per_show(spark, data_dir).collect()}
    exact = {
        r["show"]: r["n"]
        for r in load(spark, data_dir, "show_views").groupBy("show").agg(F.count_distinct("viewer").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    within_10 = sum(abs(est[s] - n) <= 0.10 * n for s, n in exact.items())
    assert within_10 >= 0.95 * len(exact)
    assert all(abs(est[s] - n) <= 0.25 * n for s, n in exact.items())


def _rank_ok(values, v, q, n):
    smaller = sum(x < v for x in values)
    not_larger = sum(x <= v for x in values)
    target = math.ceil(q * n)
    return smaller + 1 - 0.01 * n <= target <= not_larger + 0.01 * n


def test_delay_quantiles_within_rank_error(spark, data_dir):
    got = {r["service_provider"]: r for r in views.approx_view_delay_quantiles(spark, data_dir).collect()}
    rows = load(spark, data_dir, "show_views").dropDuplicates(["view_id"]).select(
        "service_provider", F.timestamp_diff("MICROSECOND", "viewed_at", "logged_at").alias("us")
    ).collect()
    delays = {}
    for r in rows:
        delays.setdefault(r["service_provider"], []).append(r["us"] / 1e6)
    assert got.keys() == delays.keys()
    for provider, values in delays.items():
        row = got[provider]
        assert row["n_views"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert row[col] in values and _rank_ok(values, row[col], q, len(values))


def test_median_salary_within_rank_error(spark, data_dir):
    got = {r["dep_name"]: r for r in staff.approx_median_salary_by_dept(spark, data_dir).collect()}
    joined = staff.staff_departments(spark, data_dir).collect()
    salaries = {}
    for r in joined:
        salaries.setdefault(r["dep_name"], [])
        if r["salary"] is not None:
            salaries[r["dep_name"]].append(r["salary"])
    for dep, values in salaries.items():
        n = len(values)
        assert got[dep]["n_sal"] == n
        if n == 0:
            assert got[dep]["approx_median"] is None
            continue
        m = got[dep]["approx_median"]
        bound = math.ceil(0.5 * n + 0.01 * n)
        assert m in values and sum(x < m for x in values) <= bound and sum(x > m for x in values) <= bound


def test_top_words_cover_frequent_tokens(spark, data_dir):
    got = {r["word"]: r["est_n"] for r in text.approx_top_words(spark, data_dir).collect()}
    lines = load(spark, data_dir, "socket_lines").select(F.explode(tokens(F.col("value"))).alias("w"))
    counts = Counter(r["w"] for r in lines.collect() if r["w"] != "")
    total = sum(counts.values())
    assert len(got) <= 200
    for word, n in counts.items():
        if n >= 0.005 * total:
            assert word in got
    for word, est in got.items():
        assert abs(est - counts[word]) <= 0.0005 * total


def test_diagonal_pivot(spark, data_dir):
    pivot = staff.dept_diagonal_pivot(spark, data_dir)
    sums = {
        r["dep_id"]: r["s"]
        for r in staff.staff_departments(spark, data_dir).groupBy("dep_id").agg(F.sum("salary").alias("s")).collect()
    }
    for row in pivot.collect():
        cells = {k: v for k, v in row.asDict().items() if k != "dep_id" and v is not None}
        assert cells == ({row["dep_id"]: sums[row["dep_id"]]} if sums[row["dep_id"]] is not None else {})


@pytest.mark.parametrize("job,limit", [(upkeep.views_round_robin_layout, 5), (upkeep.views_salted_layout, 100)])
def test_layout_file_counts(spark, tiny_dir, job, limit):
    got = {r["country"]: (r["n_files"], r["n_rows"]) for r in job(spark, tiny_dir).collect()}
    expected = Counter(r["country"] for r in load(spark, tiny_dir, "show_views").select("country").collect())
    assert {c: n for c, (_, n) in got.items()} == dict(expected)
    assert all(1 <= f <= min(limit, n) for f, n in got.values())
