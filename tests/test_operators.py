"""Operator tests on small tables with results worked out by hand, one case per tricky rule."""

from __future__ import annotations

import datetime as dt

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from helpers import same_rows, spark_rows
from tablewright.functions.aggregates import int_mean, register_sum_product, sum_product
from tablewright.functions.dates import days_since, months_since, strict_iso_date, year_offset_365
from tablewright.functions.rules import COUNTRY_CONTINENTS, classify, map_values
from tablewright.functions.strings import QUERY_ABBREVIATIONS, replace_many, tokens
from tablewright.operators.aggregates import (
    collate_metrics,
    combine_maps,
    group_int_mean,
    pivot_diagonal,
    pivot_sum,
    tag_counts,
    tag_memberships,
    word_count,
)
from tablewright.operators.changes import delete_where, merge_rows, scd2_apply, update_where, upsert
from tablewright.operators.filters import filter_keywords, filter_not_equal, filter_row_sum
from tablewright.operators.joins import inner_join, parent_lookup, ratio_metrics, resolve_references
from tablewright.operators.ranking import nth_highest, nth_lowest, top_k_by_count
from tablewright.operators.windows import window_report
from tablewright.plans.text import tag_queries

# A failing Spark job surfaces as a captured Spark error, or as a Java error when several
# stages fail at once.
JOB_FAILURE = (PySparkException, Py4JJavaError)

# A garden shop: "seed" has a tie at the bottom, "pots" one at the top, "tools" three equal
# salaries. One employee has no department, one assignment has no employee.
EMPLOYEES = [
    (7, "Mira", 410), (8, "Tove", 385), (9, "Ilan", 385), (12, "Roza", 520), (15, "Kemal", 300), (16, "Aoife", 300),
    (17, "Suda", 300), (20, "Nils", 705), (21, "Wen", 640), (30, "Pau", 250), (31, "Ruta", 260), (32, "Obi", 260),
]
ASSIGNMENTS = [(team, team, emp) for team, emps in {"seed": (7, 8, 9, 12), "tools": (15, 16, 17, 20, 99), "pots": (30, 31, 32)}.items() for emp in emps]


@pytest.fixture()
def emp_dept(spark):
    emps = spark.createDataFrame(EMPLOYEES, "emp_id long, emp_name string, salary int")
    depts = spark.createDataFrame(ASSIGNMENTS, "dep_id string, dep_name string, emp_id long")
    return inner_join(emps, depts, "emp_id")


def test_window_report_worked_example(emp_dept):
    out = window_report(emp_dept, ["dep_name"], "salary", "emp_id")
    got = {
        r["emp_id"]: (r["rank"], r["dense_rank"], r["row_number"], r["ntile"], round(r["percent_rank"], 4),
                      round(r["cume_dist"], 4), r["lag_salary"], r["lead_salary"])
        for r in out.collect()
    }
    assert got == {
        8: (1, 1, 1, 1, 0.0, 0.5, None, 410),
        9: (1, 1, 2, 1, 0.0, 0.5, 385, 520),
        7: (3, 2, 3, 2, 0.6667, 0.75, 385, None),
        12: (4, 3, 4, 2, 1.0, 1.0, 410, None),
        15: (1, 1, 1, 1, 0.0, 0.75, None, 300),
        16: (1, 1, 2, 1, 0.0, 0.75, 300, 705),
        17: (1, 1, 3, 2, 0.0, 0.75, 300, None),
        20: (4, 2, 4, 2, 1.0, 1.0, 300, None),
        30: (1, 1, 1, 1, 0.0, 0.3333, None, 260),
        31: (2, 2, 2, 1, 0.5, 1.0, 250, None),
        32: (2, 2, 3, 2, 0.5, 1.0, 260, None),
    }
    sums = {r["dep_name"]: (r["sum_salary"], r["n_salary"]) for r in out.collect()}
    assert sums == {"seed": (1700, 4), "tools": (1605, 4), "pots": (770, 3)}


def test_second_lowest_skips_tied_first_place(emp_dept):
    assert sorted(r["emp_id"] for r in nth_lowest(emp_dept, ["dep_name"], "salary", 2).collect()) == [31, 32]


def test_second_highest_sorts_descending(emp_dept):
    got = sorted(r["emp_id"] for r in nth_highest(emp_dept, ["dep_name"], "salary", 2).collect())
    assert got == [7, 15, 16, 17]


def test_top_two_shows_per_country(spark):
    audience = {"NZL": {"Tide": 3, "Lantern": 2, "Orbit": 1}, "PER": {"Orbit": 4, "Tide": 2, "Lantern": 2}}
    rows = [("Puka", land, show, f"w{i}") for land, shows in audience.items() for show, n in shows.items() for i in range(n)]
    views = spark.createDataFrame(rows, "service_provider string, country string, show string, viewer string")
    out = top_k_by_count(views, ["country"], "show", "viewer", 2, carry=["service_provider"])
    assert {(r["country"], r["rank"], r["show"]) for r in out.collect()} == {
        ("NZL", 1, "Tide"), ("NZL", 2, "Lantern"), ("PER", 1, "Orbit"), ("PER", 2, "Tide"), ("PER", 2, "Lantern"),
    }


def test_top_k_keeps_ties_and_null_country(spark):
    rows = [("p", None, "A", "x"), ("p", None, "B", "y"), ("q", None, "A", "z"), ("p", "X", "C", None)]
    views = spark.createDataFrame(rows, "service_provider string, country string, show string, viewer string")
    out = top_k_by_count(views, ["country"], "show", "viewer", 1, carry=["service_provider"], count_out="n")
    got = sorted(((r["service_provider"], r["country"], r["show"], r["n"], r["rank"]) for r in out.collect()), key=str)
    assert got == sorted([("p", None, "A", 2, 1), ("p", "X", "C", 0, 1), ("q", None, "A", 2, 1)], key=str)


def test_combine_maps_adds_equal_keys_and_skips_nulls(spark):
    rows = [
        (10, {"kiwi": 1.25, "fig": 2.0}), (10, {"fig": 0.5}), (11, {"plum": -3.0, "fig": 3.0}), (11, {"plum": 3.0}),
        (12, None), (12, {}), (13, {"fig": None}), (13, {"fig": None, "Fig": 7.0}),
    ]
    maps = spark.createDataFrame(rows, "id long, score_map map<string,double>")
    got = {r["id"]: dict(r["merged"]) for r in combine_maps(maps, ["id"], "score_map").collect()}
    assert got == {10: {"kiwi": 1.25, "fig": 2.5}, 11: {"plum": 0.0, "fig": 3.0}, 12: {}, 13: {"Fig": 7.0}}


def test_combine_maps_does_not_depend_on_partitioning(spark):
    rows = [(i % 3, {f"k{i % 5}": float(i)}) for i in range(60)]
    maps = spark.createDataFrame(rows, "id long, score_map map<string,double>")
    one = spark_rows(combine_maps(maps.coalesce(1), ["id"], "score_map"))
    many = spark_rows(combine_maps(maps.repartition(7), ["id"], "score_map"))
    assert same_rows(one, many)


HISTORY_SCHEMA = "customer_id long, address string, current boolean, effective_date date, end_date date"
UPDATE_SCHEMA = "customer_id long, address string, effective_date date"


def d(text):
    return dt.date.fromisoformat(text) if text else None


def test_scd2_closes_changed_rows_and_adds_new_ones(spark):
    history = [
        (21, "Mill 1", False, None, d("2021-05-10")), (21, "Quay 4", True, d("2021-05-10"), None),
        (22, "Hill 9", True, None, None), (23, "Dock 2", True, d("2022-01-01"), None),
    ]
    updates = [(21, "Quay 4", d("2022-03-01")), (22, "Hill 10", d("2022-06-15")), (40, "Pier 1", d("2022-07-01"))]
    out, rejected = scd2_apply(spark.createDataFrame(history, HISTORY_SCHEMA), spark.createDataFrame(updates, UPDATE_SCHEMA))
    want = [row for row in history if row[0] != 22] + [
        (22, "Hill 9", False, None, d("2022-06-15")), (22, "Hill 10", True, d("2022-06-15"), None),
        (40, "Pier 1", True, d("2022-07-01"), None),
    ]
    assert sorted(spark_rows(out), key=str) == sorted(want, key=str)
    assert rejected.count() == 0


def test_scd2_nulls_reopen_reject_and_idempotence(spark):
    history = spark.createDataFrame(
        [(1, None, True, d("2019-01-01"), None), (2, "x", False, d("2019-01-01"), d("2019-06-01")),
         (3, "y", True, d("2020-01-01"), None), (4, "z", True, None, None)],
        HISTORY_SCHEMA,
    )
    updates = spark.createDataFrame(
        [(1, "n", d("2020-01-01")), (2, "w", d("2020-01-01")), (3, "q", d("2019-01-01")), (4, None, d("2020-01-01"))],
        UPDATE_SCHEMA,
    )
    out, rejected = scd2_apply(history, updates)
    assert [r["customer_id"] for r in rejected.collect()] == [3]
    assert out.count() == 4 + 3
    current = out.where("current").groupBy("customer_id").count().collect()
    assert all(r["count"] == 1 for r in current)
    again, _ = scd2_apply(out, updates)
    assert same_rows(spark_rows(again), spark_rows(out))


def test_scd2_fails_on_two_updates_for_one_key(spark):
    history = spark.createDataFrame([(1, "a", True, d("2019-01-01"), None)], HISTORY_SCHEMA)
    updates = spark.createDataFrame([(1, "b", d("2020-01-01")), (1, "c", d("2020-02-01"))], UPDATE_SCHEMA)
    out, _ = scd2_apply(history, updates)
    with pytest.raises(JOB_FAILURE):
        out.collect()


def test_merge_updates_changed_inserts_new_and_rejects_double_match(spark):
    target = spark.createDataFrame(
        [(1, "a", True, d("2019-01-01"), None), (1, "old", False, None, d("2019-01-01")),
         (2, "b", True, d("2019-01-01"), None), (5, "e", False, None, d("2019-01-01"))],
        HISTORY_SCHEMA,
    )
    updates = spark.createDataFrame(
        [(1, "A", d("2020-01-01")), (2, "b", d("2020-01-01")), (5, "E", d("2020-01-01")), (None, "n", d("2020-01-01"))],
        UPDATE_SCHEMA,
    )
    merged = merge_rows(
        target, updates, ["customer_id"], matchable=F.col("current"),
        update_if=lambda t, s: ~t("address").eqNullSafe(s("address")),
        update={"address": lambda t, s: s("address"), "effective_date": lambda t, s: s("effective_date")},
        insert={"customer_id": lambda s: s("customer_id"), "address": lambda s: s("address"),
                "current": lambda s: F.lit(True), "effective_date": lambda s: s("effective_date")},
    )
    assert sorted(spark_rows(merged), key=str) == sorted(
        [(1, "A", True, d("2020-01-01"), None), (1, "old", False, None, d("2019-01-01")),
         (2, "b", True, d("2019-01-01"), None), (5, "e", False, None, d("2019-01-01")),
         (5, "E", True, d("2020-01-01"), None), (None, "n", True, d("2020-01-01"), None)],
        key=str,
    )
    doubled = updates.unionByName(updates.where("customer_id = 2"))
    with pytest.raises(JOB_FAILURE):
        merge_rows(target, doubled, ["customer_id"], matchable=F.col("current"),
                   update={"address": lambda t, s: s("address")}).collect()


def test_upsert_takes_source_values_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a", 10), (1, "a", 10), (2, "b", 20)], "k long, name string, v int")
    source = spark.createDataFrame([(1, None, 11), (3, "c", 30)], "k long, name string, v int")
    once = upsert(target, source, ["k"])
    assert sorted(spark_rows(once), key=str) == sorted([(1, None, 11), (1, None, 11), (2, "b", 20), (3, "c", 30)], key=str)
    assert same_rows(spark_rows(upsert(once, source, ["k"])), spark_rows(once))
    with pytest.raises(JOB_FAILURE):
        upsert(target, source.unionByName(source), ["k"]).collect()


def test_update_and_delete_treat_null_conditions_as_false(spark):
    df = spark.createDataFrame([(1, "Russia", 5), (2, None, 6), (3, "UK", 7)], "id int, country string, s int")
    assert sorted(r["id"] for r in delete_where(df, F.col("country") == "Russia").collect()) == [2, 3]
    assert sorted(r["id"] for r in filter_not_equal(df, "country", "Russia").collect()) == [3]
    raised = update_where(df, F.col("country") == "UK", {"s": F.col("s") + 100000})
    assert sorted(spark_rows(raised)) == [(1, "Russia", 5), (2, None, 6), (3, "UK", 100007)]


def test_parent_lookup_one_hop(spark):
    staff = spark.createDataFrame(
        [(1, "head", 99), (2, "m", 1), (3, "w", 2), (4, "x", None)], "id long, name string, sup long"
    )
    got = {r["id"]: r["sup_name"] for r in parent_lookup(staff, "id", "sup", {"name": "sup_name"}).collect()}
    assert got == {1: None, 2: "head", 3: "m", 4: None}


def test_ratio_metrics_strips_only_the_suffix_and_multiplies_repeats(spark):
    rows = [("D_n_1n", "c", 100), ("D_n_1d", "c", 50), ("D_n_1n", "c", 100), ("Xd", "c", 0), ("Xn", "c", 5),
            ("Yn", "c", None), ("Yd", "c", 4)]
    counts = spark.createDataFrame(rows, "metric_id string, center_id string, count int")
    got = sorted(spark_rows(ratio_metrics(counts, "metric_id", ["center_id"], "count")), key=str)
    assert got == sorted([("D_n_1", "c", 2.0), ("D_n_1", "c", 2.0), ("X", "c", None), ("Y", "c", None)], key=str)


def test_resolve_references_one_hop_and_missing_fails(spark):
    df = spark.createDataFrame([("p", "q: per day"), ("q", "sum rain"), ("r", "p:!:rest")], "key string, value string")
    assert dict(spark_rows(resolve_references(df, "key", "value"))) == {"p": "sum rain per day", "q": "sum rain", "r": "q: per day!"}
    lost = spark.createDataFrame([("p", "nowhere:1")], "key string, value string")
    with pytest.raises(JOB_FAILURE):
        resolve_references(lost, "key", "value").collect()


def test_collate_metrics_keeps_one_row_per_result_row(spark):
    one = spark.createDataFrame([(1,)], "value long")
    two = spark.createDataFrame([(2,), (3,)], "value long")
    out = collate_metrics([(["a", "c"], one), (["b", "d"], two)], ["key1", "key2"])
    assert sorted(spark_rows(out)) == [("a", "c", "1"), ("b", "d", "2"), ("b", "d", "3")]


def test_pivots(spark):
    harvest = spark.createDataFrame(
        [("north", "jan", 5), ("north", "jan", 6), ("North", "feb", 2), ("south", "feb", None)], "site string, month string, kg int"
    )
    got = {r["site"]: (r["jan"], r["feb"]) for r in pivot_sum(harvest, ["site"], "month", "kg", ["jan", "feb"]).collect()}
    assert got == {"north": (11, None), "North": (None, 2), "south": (None, None)}
    beds = spark.createDataFrame([(7, 30), (9, 45), (9, 5)], "bed int, plants int")
    rows = {r["bed"]: r.asDict() for r in pivot_diagonal(beds, "bed", "plants").collect()}
    assert (rows[7]["7"], rows[7]["9"], rows[9]["7"], rows[9]["9"]) == (30, None, None, 50)


def test_integer_mean_truncates_toward_zero(spark):
    df = spark.createDataFrame([(1, 5), (1, 6), (2, -5), (2, -6), (3, None), (4, 7), (4, None)], "k int, v int")
    assert dict(spark_rows(group_int_mean(df, ["k"], "v"))) == {1: 5, 2: -5, 3: None, 4: 7}


def test_row_sum_filter_drops_null_flags(spark):
    days = spark.createDataFrame([(1, 1, 1, 0), (2, 0, 1, 0), (3, None, 1, 1), (4, 1, 1, 1)], "day int, wet int, cold int, dark int")
    assert sorted(r["day"] for r in filter_row_sum(days, ["wet", "cold", "dark"], 2).collect()) == [1, 4]


def test_classify_rules(spark):
    # Invented names: 4 letters, missing, exactly 7 code points (one non-ASCII), 8 letters.
    rows = [("Anna", 55.0), (None, 55.0), ("Zoë Kim", 55.0), ("Abcdefgh", 55.0), (None, 47.9), (None, 44.9),
            ("Abcdefg", 45.0), ("Abcdefg", None)]
    df = spark.createDataFrame(rows, "name string, rate double")
    got = [r["tag"] for r in df.select(classify(F.col("name"), F.col("rate")).alias("tag")).collect()]
    assert got == ["SSS", "DDD, DDDE", "DDE", "SSS", "DDDE", "SSS", "DDE", None]


def test_tag_counts_and_memberships(spark):
    df = spark.createDataFrame([(1, "chess, go,chess"), (2, None), (3, ""), (4, " go ,Go")], "id long, items string")
    counts = {(r["id"], r["item"]): r["n"] for r in tag_counts(df, ["id"], "items").collect()}
    assert counts == {(1, "chess"): 2, (1, "go"): 1, (3, ""): 1, (4, "go"): 1, (4, "Go"): 1}
    members = spark_rows(tag_memberships(df, "id", "items"))
    assert (" go", 1, [1]) in members and (" go ", 4, [4]) in members and ("chess", 1, [1]) in members


def test_tokens_follow_single_space_splitting(spark):
    lines = spark.createDataFrame([("a b  a ",), ("",), ("   ",), (" x\ty",)], "value string")
    got = [r["t"] for r in lines.select(tokens(F.col("value")).alias("t")).collect()]
    assert got == [["a", "b", "", "a"], [""], [], ["", "x\ty"]]
    counts = dict(spark_rows(word_count(lines)))
    assert counts == {"a": 2, "b": 1, "": 3, "x\ty": 1}


def test_replace_many_is_ordered_and_uses_groups(spark):
    df = spark.createDataFrame([("select a, count(b) from t group by a",), (None,)], "q string")
    got = [r["r"] for r in df.select(replace_many(F.col("q"), QUERY_ABBREVIATIONS).alias("r")).collect()]
    assert got == ["S a, CNT[b] from t GB a", None]


def test_query_tags_follow_exact_type(spark):
    rows = [("1", "count", "q1"), ("2", "countALL", "q2"), ("3", "medianALL", "q3"), ("4", "Count", "q4"),
            ("5", "median", '"quoted'), ("6", None, "q6"), ("7", "p90median", "q7")]
    log = spark.createDataFrame(rows, "query_id string, type string, query string")
    got = {r["query_id"]: r["tagged_query"] for r in tag_queries(log).collect()}
    assert got == {"1": "q1 _gbCs_", "2": "q2 _gbMs_", "3": "q3 _gbMsALL_", "7": "q7 _gbMs_"}


def test_keyword_filter_is_case_sensitive(spark):
    log = spark.createDataFrame([("Count", "x"), ("count", "y")], "type string, query string")
    assert [r["query"] for r in filter_keywords(log, "type", ["count"], "query", '"').collect()] == ["y"]


def test_elapsed_days_and_months(spark):
    texts = ["2024-02-29", "2023-03-31", "2024-03-15", "2023-02-29", "15/03/2024", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string").select(strict_iso_date(F.col("s")).alias("d"))
    now = "2024-03-31"
    rows = df.select(
        days_since(F.col("d"), now).alias("days"), months_since(F.col("d"), now, 2).alias("months"),
        year_offset_365(F.col("d"), now).alias("offset"),
    ).collect()
    assert [r["days"] for r in rows] == [31, 366, 16, None, None, None]
    assert [r["months"] for r in rows[:3]] == [1.0, 12.0, 0.52]  # month ends count as whole months
    assert rows[2]["offset"] == pytest.approx(-16 / 365)


def test_continent_mapping(spark):
    df = spark.createDataFrame([(c,) for c in ["Russia", "UK", "India", "Brazil", "Canada", "usa", None]], "c string")
    got = [r["m"] for r in df.select(map_values(F.col("c"), COUNTRY_CONTINENTS).alias("m")).collect()]
    assert got == ["Europe", "Europe", "Asia", "South America", "North America", None, None]


def test_sum_product_native_and_sql_agree(spark):
    rows = [("A", 2.5, 4), ("A", None, 3), ("A", 1.0, -2), ("B", None, None), (None, 3.0, 1)]
    inv = spark.createDataFrame(rows, "make string, retail_value double, stock long")
    native = dict(spark_rows(inv.groupBy("make").agg(sum_product(F.col("retail_value"), F.col("stock")))))
    assert native == {"A": 8.0, "B": 0.0, None: 3.0}
    register_sum_product(spark, "SUMPRODUCT")
    inv.createOrReplaceTempView("inventory_test")
    via_sql = dict(spark_rows(spark.sql(
        "SELECT make, SUMPRODUCT(retail_value, stock) FROM inventory_test GROUP BY make"
    )))
    assert via_sql == native
    empty = inv.where("false").agg(sum_product(F.col("retail_value"), F.col("stock")).alias("v"))
    assert empty.first()["v"] == 0.0
    assert inv.agg(int_mean(F.col("stock")).alias("m")).first()["m"] == 1


@pytest.mark.parametrize("seed,buckets", [(1, 2), (2, 3), (3, 5)])
def test_group_based_window_report_equals_plain_windows(spark, seed, buckets):
    import random

    from tablewright.operators.windows import window_report_by_groups

    rnd = random.Random(seed)
    rows = [
        (rnd.choice(["a", "b", "c", None]), rnd.choice([None, 1, 2, 2, 3, 5, 8]), i, rnd.choice(["x", "y"]))
        for i in range(120)
    ]
    rows += [("a", 2, 7, "z"), ("solo", 4, 1, "x")]
    df = spark.createDataFrame(rows, "dep string, sal int, emp long, tag string")
    plain = window_report(df, ["dep"], "sal", ["emp", "tag"], ntile_buckets=buckets)
    grouped = window_report_by_groups(df, ["dep"], "sal", ["emp", "tag"], ntile_buckets=buckets)
    assert grouped.columns == plain.columns
    assert same_rows(spark_rows(grouped), spark_rows(plain))


def test_bucketed_previous_row_equals_plain_lag(spark):
    import random

    from pyspark.sql import Window

    from tablewright.operators.windows import previous_in_order

    rnd = random.Random(7)
    start = dt.datetime(2024, 1, 1)
    rows = [
        (i, rnd.choice(["hot", "hot", "hot", "b", None]), start + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 5)))
        for i in range(400)
    ]
    rows += [(1000, "hot", rows[0][2]), (1001, "solo", start)]
    df = spark.createDataFrame(rows, "view_id long, viewer string, viewed_at timestamp_ntz")
    plain = df.withColumn(
        "prev", F.lag("viewed_at").over(Window.partitionBy("viewer").orderBy("viewed_at", "view_id"))
    )
    bucketed = previous_in_order(df, "viewer", "viewed_at", "view_id", "prev")
    assert same_rows(spark_rows(bucketed), spark_rows(plain.select(*bucketed.columns)))


def test_viewer_pivot_matches_grouped_counts(spark, tiny_dir):
    from tablewright.plans.tables import load
    from tablewright.plans.views import viewer_pivot_by_country

    pivot = viewer_pivot_by_country(spark, tiny_dir)
    cells = {}
    for row in pivot.collect():
        for col, value in row.asDict().items():
            if col != "service_provider" and value is not None:
                cells[(row["service_provider"], None if col == "null" else col)] = value
    views = load(spark, tiny_dir, "show_views")
    grouped = views.groupBy("service_provider", "country").agg(F.count("viewer").alias("n"))
    assert cells == {(r["service_provider"], r["country"]): r["n"] for r in grouped.collect()}


def test_history_overlaps_match_pairwise_count(spark):
    import itertools
    import random

    from tablewright.operators.history import history_checks

    rnd = random.Random(11)
    base = dt.date(2020, 1, 1)

    def day():
        return None if rnd.random() < 0.15 else base + dt.timedelta(days=rnd.randrange(0, 30))

    rows = [(rnd.randrange(0, 8), None, rnd.random() < 0.5, day(), day()) for _ in range(80)]
    history = spark.createDataFrame(rows, HISTORY_SCHEMA)
    got = {r["customer_id"]: r["n_overlaps"] for r in history_checks(history).collect()}

    def overlap(a, b):
        if a[3] and a[4] and a[4] <= a[3] or b[3] and b[4] and b[4] <= b[3]:
            return False
        return (a[3] is None or b[4] is None or a[3] < b[4]) and (b[3] is None or a[4] is None or b[3] < a[4])

    for key in got:
        mine = [r for r in rows if r[0] == key]
        assert got[key] == sum(overlap(a, b) for a, b in itertools.combinations(mine, 2))


def test_expand_counts_in_chunks(spark):
    from tablewright.operators.joins import expand_counts

    df = spark.createDataFrame([("a", 25), ("b", 0), ("c", 3)], "k string, t long")
    out = expand_counts(df, "t", chunk=7)
    assert out.columns == ["k"]
    assert sorted(_first_column_counts(out).items()) == [("a", 25), ("c", 3)]


def _first_column_counts(df):
    from collections import Counter

    return Counter(r[0] for r in df.collect())


def test_time_differences_ignore_the_session_zone(spark):
    from tablewright.functions.dates import seconds_between

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2024, 3, 9, 1, 44, 22, 544790), dt.datetime(2024, 3, 10, 2, 16, 6, 728136))],
            "a timestamp_ntz, b timestamp_ntz",
        )
        gap = df.select(seconds_between(F.col("a"), F.col("b")).alias("g")).first()["g"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert gap == pytest.approx(88304.183346)


def test_sessions_match_plain_windows_across_days(spark):
    import random

    from pyspark.sql import Window

    from tablewright.operators.windows import sessions

    rnd = random.Random(5)
    t = dt.datetime(2024, 1, 1, 22, 0)
    rows = []
    for i in range(300):
        t += dt.timedelta(minutes=rnd.choice([5, 10, 20, 29, 31, 90, 600]))
        rows.append((i, rnd.choice(["hot", "hot", "hot", "x", None]), t))
    rows.append((999, "hot", rows[10][2]))
    df = spark.createDataFrame(rows, "id long, who string, at timestamp_ntz")
    w = Window.partitionBy("who").orderBy("at", "id")
    gap = F.col("at").cast("timestamp").cast("long") - F.lag("at").over(w).cast("timestamp").cast("long")
    plain = (
        df.withColumn("st", F.when(F.lag("at").over(w).isNull() | (gap > 1800), F.col("at")))
        .withColumn("session_start", F.max("st").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("who", "session_start")
        .agg(F.max("at").alias("session_end"), F.count(F.lit(1)).alias("n_rows"))
    )
    got = sessions(df, "who", "at", 1800, bucket_seconds=3600)
    assert same_rows(spark_rows(got), spark_rows(plain.select(*got.columns)))


def test_key_counts_keep_rows_and_count_null_keys_alone(spark):
    from tablewright.operators.changes import with_key_counts

    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "e")], "k long, v string")
    got = sorted(spark_rows(with_key_counts(df, ["k"], "n")), key=str)
    assert got == sorted([(1, "a", 2), (1, "b", 2), (2, "c", 1), (None, "d", 1), (None, "e", 1)], key=str)


def test_tokens_keep_a_trailing_line_break(spark):
    df = spark.createDataFrame([("a b \r",), ("a b  ",), ("   ",)], "value string")
    assert [r[0] for r in df.select(tokens(F.col("value"))).collect()] == [["a", "b", "\r"], ["a", "b"], []]
