"""Hierarchy walks against a brute-force walk (including cycles), versioned tables,
layouts, vacuum and query plans. All rows are invented for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from helpers import spark_rows
from tablewright.operators.hierarchy import reporting_chain, team_sizes
from tablewright.plans import upkeep
from tablewright.plans.tables import SCHEMAS
from tablewright.session import fresh_path
from tablewright.tables.layout import append_evolving, file_inventory, files_per_partition, write_salted
from tablewright.tables.snapshots import latest_version, read_latest, read_version, version_path, write_snapshot
from tablewright.tables.upkeep import compact, expire_snapshots


def brute_chain(parent: dict):
    out = {}
    for start in parent:
        seen, node, hops = {start}, start, 0
        result = None
        while True:
            up = parent[node]
            if up is None or up not in parent:
                result = (node, hops, up is not None)
                break
            node, hops = up, hops + 1
            if node in seen:
                break
            seen.add(node)
        out[start] = result if result else (None, None, None)
    return out


def brute_sizes(parent: dict):
    below = {k: set() for k in parent}
    for start in parent:
        node, seen = start, set()
        while parent[node] is not None and parent[node] in parent and parent[node] not in seen:
            node = parent[node]
            seen.add(node)
            if node != start:
                below[node].add(start)
    direct = {k: sum(1 for v in parent.values() if v == k) for k in parent}
    return {k: (direct[k], len(below[k])) for k in parent}


def graph_with_cycles(seed: int, n: int = 60):
    rnd = random.Random(seed)
    parent = {}
    for i in range(n):
        r = rnd.random()
        parent[i] = None if r < 0.08 else (1000 + i if r < 0.12 else rnd.randrange(n))
    parent[0], parent[1], parent[2] = 1, 2, 0
    parent[5] = 5
    return parent


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_hierarchy_walks_match_brute_force(spark, seed):
    parent = graph_with_cycles(seed)
    nodes = spark.createDataFrame(list(parent.items()), "emp_id long, supervisor_id long")
    chains = {r["emp_id"]: (r["head_id"], r["depth"], r["broken"]) for r in reporting_chain(nodes).collect()}
    assert chains == brute_chain(parent)
    sizes = {r["emp_id"]: (r["n_direct"], r["n_total"]) for r in team_sizes(nodes).collect()}
    assert sizes == brute_sizes(parent)


def test_deep_chain_needs_few_rounds(spark):
    parent = {i: (i - 1 if i else None) for i in range(300)}
    nodes = spark.createDataFrame(list(parent.items()), "emp_id long, supervisor_id long")
    sizes = {r["emp_id"]: r["n_total"] for r in team_sizes(nodes).collect()}
    assert sizes[0] == 299 and sizes[299] == 0 and sizes[150] == 149
    depth = {r["emp_id"]: r["depth"] for r in reporting_chain(nodes).collect()}
    assert depth[299] == 299


def test_versions_stay_readable(spark):
    root = fresh_path(spark, "versions-test")
    first = spark.createDataFrame([(1, "a")], "k int, v string")
    assert write_snapshot(first, root) == 0
    with pytest.raises(FileExistsError):
        write_snapshot(first, root)
    write_snapshot(spark.createDataFrame([(2, "b"), (3, "c")], "k int, v string"), root, mode="overwrite")
    assert latest_version(spark, root) == 1
    assert spark_rows(read_version(spark, root, 0)) == [(1, "a")]
    assert sorted(spark_rows(read_latest(spark, root))) == [(2, "b"), (3, "c")]
    with pytest.raises(ValueError):
        read_version(spark, root, 7)


def test_abandoned_attempt_does_not_block_the_next_write(spark):
    root = fresh_path(spark, "attempt-test")
    write_snapshot(spark.createDataFrame([(1,)], "k int"), root)
    spark.createDataFrame([(9,)], "k int").write.parquet(f"{root}/v000001-deadbeef")
    assert latest_version(spark, root) == 0
    assert write_snapshot(spark.createDataFrame([(2,)], "k int"), root, mode="overwrite") == 1
    assert spark_rows(read_latest(spark, root)) == [(2,)]


def test_compaction_and_vacuum(spark):
    root = fresh_path(spark, "vacuum-test")
    rows = spark.range(100).withColumn("g", F.col("id") % 3)
    write_snapshot(rows, root, num_files=4)
    compact(spark, root, num_files=1)
    assert sorted(spark_rows(read_latest(spark, root))) == sorted(spark_rows(rows))
    assert file_inventory(spark, version_path(spark, root, 1)).count() == 1
    future = dt.datetime.now() + dt.timedelta(hours=2)
    listed = expire_snapshots(spark, root, retain_hours=1.0, as_of=future)
    assert {r["version"] for r in listed.collect()} == {0}
    assert read_version(spark, root, 0).count() == 100
    assert expire_snapshots(spark, root, retain_hours=1.0, as_of=dt.datetime.now() - dt.timedelta(hours=2)).count() == 0
    deleted = expire_snapshots(spark, root, retain_hours=1.0, as_of=future, dry_run=False)
    assert deleted.count() == 4
    assert read_latest(spark, root).count() == 100


def test_salted_layout_is_stable_and_bounded(spark):
    views = spark.range(2000).select(
        F.when(F.col("id") % 10 == 0, F.lit(None)).otherwise(F.concat(F.lit("C"), (F.col("id") % 3).cast("string"))).alias("country"),
        F.col("id").alias("view_id"),
    )
    first = write_salted(views, fresh_path(spark, "salted-a"), ["country"], 7)
    second = write_salted(views, fresh_path(spark, "salted-b"), ["country"], 7)
    schema = "view_id bigint, country string"
    a = {r["country"]: (r["n_files"], r["n_rows"]) for r in files_per_partition(spark, first, "country", schema).collect()}
    b = {r["country"]: (r["n_files"], r["n_rows"]) for r in files_per_partition(spark, second, "country", schema).collect()}
    assert a == b
    assert all(1 <= n <= 7 for n, _ in a.values()) and a[None][1] == 200

    def grouping(path):
        files = spark.read.schema(schema).parquet(path).withColumn("f", F.input_file_name())
        per_file = files.groupBy("f").agg(F.sort_array(F.collect_list("view_id")).alias("ids"))
        return sorted(tuple(r["ids"]) for r in per_file.collect())

    assert grouping(first) == grouping(second)


def test_append_with_other_layout_is_refused(spark):
    path = fresh_path(spark, "append-test")
    df = spark.createDataFrame([(1, "UK")], "id int, country string")
    df.write.partitionBy("country").parquet(path)
    with pytest.raises(ValueError):
        append_evolving(df.withColumn("extra", F.lit(1)), path, ["id"])


def test_prefix_scan_prunes_partitions_and_pushes_prefix(spark):
    path = fresh_path(spark, "prefix-test")
    rows = [(1, "p", "IND", "The Wire", "v", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1))]
    spark.createDataFrame(rows, SCHEMAS["show_views"]).write.partitionBy("country").parquet(path)
    plan = upkeep.prefix_scan(spark, path, "IND", "The ")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(country" in plan and "StringStartsWith(show,The )" in plan


def test_rankings_reduce_rows_before_shuffle(spark, tiny_dir):
    from tablewright.plans.staff import second_highest_salary_per_dept, second_lowest_salary_per_dept
    from tablewright.plans.views import top_shows_per_country

    plan = top_shows_per_country(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    for job in (second_lowest_salary_per_dept, second_highest_salary_per_dept):
        plan = job(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
        assert "partial_count" in plan, job.__name__


def test_top_words_aggregate_partially_and_take_ordered(spark, tiny_dir):
    from tablewright.plans.text import approx_top_words

    plan = approx_top_words(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan and "TakeOrderedAndProject" in plan


def test_native_expressions_stay_out_of_python(spark, tiny_dir):
    from tablewright.plans.metrics import normalized_make_value
    from tablewright.plans.staff import classify_staff

    for df in (classify_staff(spark, tiny_dir), normalized_make_value(spark, tiny_dir)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan


def test_sorted_output_is_totally_ordered(spark, tiny_dir):
    from tablewright.plans.staff import staff_sorted_by_supervisor

    rows = staff_sorted_by_supervisor(spark, tiny_dir).collect()
    keys = [(r["supervisor_id"] is not None, r["supervisor_id"] or 0, r["emp_id"]) for r in rows]
    assert keys == sorted(keys)


def test_work_folder_is_per_call(spark):
    assert fresh_path(spark, "x") != fresh_path(spark, "x")
    assert os.path.basename(fresh_path(spark, "y")).startswith("y-")
