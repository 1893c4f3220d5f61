"""Tasks stay small as tables grow: partitioned writes, compaction, sessions and late updates."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from helpers import same_rows
from tablewright.operators.history import backfill_late
from tablewright.operators.partitions import partition_count
from tablewright.operators.windows import sessions
from tablewright.session import fresh_path, in_small_batches
from tablewright.tables import layout
from tablewright.tables.snapshots import read_latest, write_snapshot
from tablewright.tables.upkeep import compact, compact_to_size

SCHEMA = "id BIGINT, place STRING"


def placed_rows(spark, n=200, places=7):
    place = F.when(F.col("id") % places > 0, F.concat(F.lit("p "), (F.col("id") % places).cast("string")))
    return spark.range(n).select("id", place.alias("place"))


def write_plans(spark, job) -> list[str]:
    """Physical plans of the partitioned writes that ``job`` runs."""
    store = spark._jsparkSession.sharedState().statusStore()
    bus = spark.sparkContext._jsc.sc().listenerBus()
    bus.waitUntilEmpty()
    before = {store.executionsList().apply(i).executionId() for i in range(store.executionsList().size())}
    job()
    bus.waitUntilEmpty()
    runs = store.executionsList()
    new = [runs.apply(i) for i in range(runs.size()) if runs.apply(i).executionId() not in before]
    return [p for p in (run.physicalPlanDescription() for run in new) if "InsertIntoHadoopFsRelationCommand" in p and "[place" in p]


def test_compaction_by_value_writes_without_sorting(spark):
    root = fresh_path(spark, "compacted")
    write_snapshot(placed_rows(spark), root, partition_by=["place"], num_files=5)
    plans = write_plans(spark, lambda: compact(spark, root, partition_by=["place"], schema=SCHEMA))
    assert plans and not any("Sort" in p for p in plans)
    assert same_rows(read_latest(spark, root, SCHEMA).collect(), placed_rows(spark).collect())


def test_round_robin_write_does_not_sort(spark):
    path = fresh_path(spark, "round-robin")
    plans = write_plans(spark, lambda: layout.write_round_robin(placed_rows(spark), path, ["place"], 5))
    assert plans and not any("Sort" in p for p in plans)


def test_partitioned_write_does_not_sort(spark):
    path = fresh_path(spark, "partitioned")
    plans = write_plans(spark, lambda: layout.write_partitioned(placed_rows(spark), path, ["place"]))
    assert plans and not any("Sort" in p for p in plans)


@pytest.mark.parametrize("open_files", [1, 3, 128])
def test_one_file_per_value_however_many_are_open(spark, monkeypatch, open_files):
    monkeypatch.setattr(layout, "OPEN_FILES", open_files)
    path = layout.write_partitioned(placed_rows(spark).coalesce(1), fresh_path(spark, "open-files"), ["place"])
    files = layout.file_inventory(spark, path, ["place"])
    assert sorted(str(r["place"]) for r in files.collect()) == ["None", *(f"p {i}" for i in range(1, 7))]
    assert same_rows(spark.read.schema(SCHEMA).parquet(path).collect(), placed_rows(spark).collect())
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) in (None, "0")


def test_file_count_of_a_table_written_without_sorting(spark):
    path, counted = fresh_path(spark, "counted"), []

    def job():
        layout.write_partitioned(placed_rows(spark), path, ["place"])
        counted.extend(layout.target_file_count(layout.file_inventory(spark, path), target_bytes=1000).collect())

    assert not any("Sort" in p for p in write_plans(spark, job))
    total = sum(r["size_bytes"] for r in layout.file_inventory(spark, path).collect())
    assert [tuple(r) for r in counted] == [(total, max(1, total // 1000))]


def test_compaction_to_size_shuffles_rows_once(spark):
    root = fresh_path(spark, "sized")
    write_snapshot(placed_rows(spark), root, partition_by=["place"], num_files=5)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = write_plans(spark, lambda: compact_to_size(spark, root, "place", SCHEMA))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plans and not any("hashpartitioning(_file" in p for p in plans)
    assert same_rows(read_latest(spark, root, SCHEMA).collect(), placed_rows(spark).collect())


def test_sessions_use_the_given_number_of_partitions(spark):
    views = spark.range(300).select(
        F.concat(F.lit("v"), (F.col("id") % 9).cast("string")).alias("who"),
        F.timestamp_seconds(F.col("id") * 400).cast("timestamp_ntz").alias("at"),
    )
    assert partition_count(views, 10) == 30
    spread = sessions(views, "who", "at", 1800, partitions=30)
    assert spread.rdd.getNumPartitions() == 30
    assert same_rows(spread.collect(), sessions(views, "who", "at", 1800).collect())


def test_late_updates_are_placed_in_as_many_partitions_as_the_history_needs(spark, monkeypatch):
    monkeypatch.setattr("tablewright.operators.history.partition_count", lambda rows: 30, raising=False)
    history = spark.sql(
        "SELECT id AS customer_id, 'new' AS address, true AS current, DATE'2024-05-01' AS effective_date, "
        "CAST(NULL AS DATE) AS end_date FROM range(50)"
    )
    updates = spark.sql("SELECT id AS customer_id, 'old' AS address, DATE'2024-02-01' AS effective_date FROM range(20)")
    filled, skipped = backfill_late(history, updates)
    assert filled.rdd.getNumPartitions() >= 30
    assert filled.count() == 70 and skipped.count() == 0


def test_long_texts_reach_python_in_small_batches(spark):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key, None)
    texts = spark.range(0, 400, 1, 1).select(F.repeat(F.lit("long "), 10_000).alias("text"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    try:
        spark.conf.unset(key)
        found = [r["size"] for r in in_small_batches(texts).mapInArrow(sizes, "size long").collect()]
        assert max(found) < 10_000_000 < sum(found)
        spark.conf.set(key, "3m")
        in_small_batches(texts)
        assert spark.conf.get(key) == "3m"
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
