"""Jobs that mend or extend stored tables: doing them twice changes nothing, and what they need not touch stays."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import same_rows, spark_rows
from tablewright.operators.aggregates import combine_maps
from tablewright.operators.history import backfill_late, history_checks, repair_history
from tablewright.plans import upkeep
from tablewright.plans.tables import SCHEMAS, load
from tablewright.session import cut_lineage, fresh_path
from tablewright.streaming import jobs
from tablewright.streaming.sources import read_batches, stream_files
from tablewright.tables.layout import file_inventory, write_partitioned, write_round_robin
from tablewright.tables.snapshots import append_widening, read_latest, read_version, version_path, write_snapshot


@pytest.fixture(params=["tiny_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_repaired_history_is_consistent_and_stays_as_it_is(spark, data_dir):
    records = load(spark, data_dir, "address_records")
    once = cut_lineage(repair_history(records))
    assert history_checks(once).count() == 0
    assert same_rows(spark_rows(repair_history(once)), spark_rows(once))
    assert once.select("customer_id").distinct().count() == records.select("customer_id").distinct().count()


def test_late_updates_are_placed_once(spark, data_dir):
    history, updates = load(spark, data_dir, "address_history"), load(spark, data_dir, "address_updates")
    once = cut_lineage(backfill_late(history, updates)[0])
    assert not same_rows(spark_rows(once), spark_rows(history))
    assert same_rows(spark_rows(backfill_late(once, updates)[0]), spark_rows(once))
    assert same_rows(spark_rows(once.where("current")), spark_rows(history.where("current")))


def test_late_update_of_a_faulty_history_is_reported(spark):
    history = spark.createDataFrame(
        [(1, "Elm 4", True, "2022-05-01", None), (1, "Oak 9", True, "2023-02-01", None)],
        "customer_id long, address string, current boolean, effective_date string, end_date string",
    ).withColumns({c: F.col(c).cast("date") for c in ("effective_date", "end_date")})
    updates = spark.sql("select 1L as customer_id, 'Ash 2' as address, date'2021-01-01' as effective_date")
    unchanged, skipped = backfill_late(history, updates)
    assert same_rows(spark_rows(unchanged), spark_rows(history))
    assert [r["address"] for r in skipped.collect()] == ["Ash 2"]


def test_maps_merge_by_any_function(spark, data_dir):
    maps = load(spark, data_dir, "score_maps")
    added = combine_maps(maps, ["id"], "score_map", lambda a, b: a + b)
    assert same_rows(spark_rows(added), spark_rows(combine_maps(maps, ["id"], "score_map", "sum")))


def test_compaction_to_size_gives_even_files(spark, data_dir):
    views = load(spark, data_dir, "show_views")
    root = fresh_path(spark, "sized")
    write_snapshot(views, root, partition_by=["country"], num_files=4)
    report = upkeep.compact_table_to_size(spark, root, "country", SCHEMAS["show_views"], 6000).collect()
    rows = Counter(r["country"] for r in views.select("country").collect())
    assert {r["country"]: r["n_rows"] for r in report} == rows
    assert all(r["n_files_after"] == max(1, r["bytes_before"] // 6000) for r in report)
    assert max(r["n_files_after"] for r in report) > 1
    stored = spark.read.schema(SCHEMAS["show_views"]).parquet(version_path(spark, root, 1))
    per_file = stored.groupBy("country", F.input_file_name().alias("file")).count().collect()
    n_files = {r["country"]: r["n_files_after"] for r in report}
    assert all(r["count"] <= math.ceil(rows[r["country"]] / n_files[r["country"]]) for r in per_file)
    old = read_version(spark, root, 0, SCHEMAS["show_views"])
    assert same_rows(spark_rows(stored.select(*views.columns)), spark_rows(old.select(*views.columns)))


def test_refresh_adds_once_and_leaves_other_days(spark, data_dir):
    views = load(spark, data_dir, "show_views")
    path = fresh_path(spark, "daily")
    is_old = F.col("logged_at") < F.lit("2024-12-01").cast("timestamp_ntz")
    write_partitioned(views.where(is_old).distinct().withColumn("day", F.to_date("viewed_at")), path, ["day"])

    def files():
        return {(r["path"], r["size_bytes"], r["modified_at"]) for r in file_inventory(spark, path).collect()}

    before = files()
    report = upkeep.refresh_days(spark, path, views.where(~is_old)).collect()
    after = files()
    assert before < after
    touched = {str(r["day"]) for r in report if r["n_added"]}
    assert {p.split("/day=")[1].split("/")[0] for p, _, _ in after - before} == touched
    stored = spark.read.schema(SCHEMAS["show_views"]).parquet(path)
    assert same_rows(spark_rows(stored.select(*views.columns)), spark_rows(views.distinct()))
    assert sum(r["n_added"] for r in upkeep.refresh_days(spark, path, views.where(~is_old)).collect()) == 0
    assert files() == after


def test_widened_version_leaves_the_one_before(spark):
    root = fresh_path(spark, "widened")
    write_snapshot(spark.createDataFrame([(1, "a")], "id int, name string"), root)
    assert append_widening(spark.createDataFrame([(2, 0.5)], "id int, weight double"), root) == 1
    assert read_version(spark, root, 0).columns == ["id", "name"]
    assert same_rows(spark_rows(read_latest(spark, root)), [(1, "a", None), (2, None, 0.5)])


def test_fan_out_over_several_batches_and_a_restart(spark, tiny_dir):
    base = fresh_path(spark, "fan-out")
    lines = load(spark, tiny_dir, "socket_lines")
    write_round_robin(lines.withColumn("part", F.lit(1)), f"{base}/source", ["part"], 4)

    def deliver(sinks):
        source = stream_files(spark, f"{base}/source/part=1", SCHEMAS["socket_lines"], max_files_per_trigger=1)
        jobs.fan_out(source, sinks, f"{base}/checkpoint")

    sinks = [(f"{base}/raw", lambda batch: batch), (f"{base}/words", jobs.word_counts_by_arrival)]
    for _ in range(2):
        deliver(sinks)
        raw = read_batches(spark, f"{base}/raw", SCHEMAS["socket_lines"])
        assert raw.select("batch_id").distinct().count() == 4
        assert same_rows(spark_rows(raw.select(*lines.columns)), spark_rows(lines))
        counts = jobs.read_word_counts(spark, f"{base}/words")
        assert same_rows(spark_rows(counts), spark_rows(jobs.word_counts_by_arrival(lines)))
