"""Jobs over employees (``staff``) and their department assignments.

The employee-department join is an equi-join on ``emp_id``; an employee with two
assignment rows appears twice. Department-level statistics are plain grouped aggregates;
rankings use windows over the department name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.aggregates import int_mean
from tablewright.functions.dates import (
    days_since,
    months_since,
    strict_iso_date,
    year_offset_365,
    years_since,
)
from tablewright.functions.rules import classify, flag
from tablewright.functions.strings import split_items
from tablewright.operators.aggregates import (
    collate_metrics,
    explode_items,
    group_collect,
    pivot_diagonal,
    tag_counts,
    tag_memberships,
)
from tablewright.operators.filters import filter_not_equal
from tablewright.operators.hierarchy import reporting_chain as chain_to_head
from tablewright.operators.hierarchy import team_sizes
from tablewright.operators.joins import inner_join, parent_lookup
from tablewright.operators.ranking import dense_top_k, nth_highest, nth_lowest, sort_rows
from tablewright.operators.windows import window_report_by_groups
from tablewright.plans.tables import load
from tablewright.sources.files import sql_over_views

TENURE_AS_OF = "2025-01-01"


def staff_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees inner-joined to their department assignments on emp_id."""
    staff = load(spark, data_dir, "staff").select("emp_id", "emp_name", "salary")
    depts = load(spark, data_dir, "dept_assignments")
    return inner_join(staff, depts, "emp_id")


_STAFF_DEPT_SQL = """
WITH j AS (
  SELECT d.dep_name, d.dep_id, s.emp_id, s.emp_name, s.salary
  FROM staff s JOIN dept_assignments d ON s.emp_id = d.emp_id
)
"""


def salary_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee-department row with its department's salary statistics and rankings.

    Position-dependent columns (row number, ntile, lag, lead) break salary ties by emp_id
    and then dep_id, so an employee assigned twice under one department name still gets
    a deterministic order.
    """
    joined = staff_departments(spark, data_dir)
    report = window_report_by_groups(joined, ["dep_name"], "salary", tie_breaker=["emp_id", "dep_id"])
    return report.select(
        "dep_name", "dep_id", "emp_id", "emp_name", "salary",
        F.col("max_salary").alias("max_sal"),
        F.col("min_salary").alias("min_sal"),
        F.col("avg_salary").alias("avg_sal"),
        F.col("sum_salary").alias("sum_sal"),
        F.col("n_salary").alias("n_emp"),
        "rank", "dense_rank", "row_number", "ntile", "percent_rank", "cume_dist",
        F.col("lag_salary").alias("lag_sal"),
        F.col("lead_salary").alias("lead_sal"),
    )


SALARY_WINDOW_REPORT_SQL = _STAFF_DEPT_SQL + """
SELECT dep_name, dep_id, emp_id, emp_name, salary,
  max(salary) OVER p AS max_sal, min(salary) OVER p AS min_sal, avg(salary) OVER p AS avg_sal,
  CAST(sum(salary) OVER p AS BIGINT) AS sum_sal, count(salary) OVER p AS n_emp,
  CAST(rank() OVER o AS INTEGER) AS rank, CAST(dense_rank() OVER o AS INTEGER) AS dense_rank,
  CAST(row_number() OVER t AS INTEGER) AS row_number, CAST(ntile(2) OVER t AS INTEGER) AS ntile,
  percent_rank() OVER o AS percent_rank, cume_dist() OVER o AS cume_dist,
  lag(salary, 1) OVER t AS lag_sal, lead(salary, 2) OVER t AS lead_sal
FROM j
WINDOW p AS (PARTITION BY dep_name),
       o AS (PARTITION BY dep_name ORDER BY salary ASC NULLS FIRST),
       t AS (PARTITION BY dep_name ORDER BY salary ASC NULLS FIRST, emp_id, dep_id)
"""


def second_lowest_salary_per_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows ranked exactly second by ascending salary (gaps after ties) per department name."""
    ranked = nth_lowest(staff_departments(spark, data_dir), ["dep_name"], "salary", 2)
    return ranked.select("dep_name", "dep_id", "emp_id", "emp_name", "salary", "rank")


SECOND_LOWEST_SALARY_PER_DEPT_SQL = _STAFF_DEPT_SQL + """
SELECT * FROM (
  SELECT dep_name, dep_id, emp_id, emp_name, salary,
    CAST(rank() OVER (PARTITION BY dep_name ORDER BY salary ASC NULLS FIRST) AS INTEGER) AS rank
  FROM j) WHERE rank = 2
"""


def second_highest_salary_per_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows ranked exactly second by descending salary (gaps after ties) per department name."""
    ranked = nth_highest(staff_departments(spark, data_dir), ["dep_name"], "salary", 2)
    return ranked.select("dep_name", "dep_id", "emp_id", "emp_name", "salary", "rank")


SECOND_HIGHEST_SALARY_PER_DEPT_SQL = _STAFF_DEPT_SQL + """
SELECT * FROM (
  SELECT dep_name, dep_id, emp_id, emp_name, salary,
    CAST(rank() OVER (PARTITION BY dep_name ORDER BY salary DESC NULLS LAST) AS INTEGER) AS rank
  FROM j) WHERE rank = 2
"""


def dept_salary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department name: row count and max, min, mean, truncated mean, total and count
    of known salaries."""
    joined = staff_departments(spark, data_dir)
    sal = F.col("salary")
    return joined.groupBy("dep_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(sal).alias("n_sal"),
        F.max(sal).alias("max_sal"),
        F.min(sal).alias("min_sal"),
        F.sum(sal.cast("long")).alias("sum_sal"),
        F.avg(sal).alias("avg_sal"),
        int_mean(sal).alias("int_mean"),
    )


DEPT_SALARY_SUMMARY_SQL = _STAFF_DEPT_SQL + """
SELECT dep_name, count(*) AS n_rows, count(salary) AS n_sal, max(salary) AS max_sal,
  min(salary) AS min_sal, CAST(sum(salary) AS BIGINT) AS sum_sal, avg(salary) AS avg_sal,
  CAST(trunc(sum(salary) / count(salary)) AS BIGINT) AS int_mean
FROM j GROUP BY dep_name
"""


def dept_diagonal_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary totals per department code, pivoted on the code itself (a diagonal table)."""
    joined = staff_departments(spark, data_dir)
    return pivot_diagonal(joined, "dep_id", "salary")


def supervisor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee with the name of their supervisor (one hop; NULL when unknown)."""
    staff = load(spark, data_dir, "staff").select("emp_id", "emp_name", "supervisor_id")
    return parent_lookup(staff, "emp_id", "supervisor_id", {"emp_name": "supervisor_name"}).select(
        "emp_id", "emp_name", "supervisor_id", "supervisor_name"
    )


SUPERVISOR_NAMES_SQL = """
SELECT s.emp_id, s.emp_name, s.supervisor_id, p.emp_name AS supervisor_name
FROM staff s LEFT JOIN staff p ON p.emp_id = s.supervisor_id
"""


def staff_sorted_by_supervisor(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`supervisor_names` in one total order: supervisor id (NULL first), then emp_id."""
    return sort_rows(
        supervisor_names(spark, data_dir),
        F.col("supervisor_id").asc_nulls_first(),
        F.col("emp_id").asc(),
    )


STAFF_SORTED_BY_SUPERVISOR_SQL = SUPERVISOR_NAMES_SQL + " ORDER BY s.supervisor_id NULLS FIRST, s.emp_id"


def staff_tenure(spark: SparkSession, data_dir: str, as_of: str = TENURE_AS_OF) -> DataFrame:
    """Days, months and years from each strictly parsed start date to ``as_of``."""
    staff = load(spark, data_dir, "staff").select("emp_id", "start_date")
    start = strict_iso_date(F.col("start_date"))
    return staff.select(
        "emp_id",
        "start_date",
        days_since(start, as_of).alias("days"),
        months_since(start, as_of).alias("months"),
        months_since(start, as_of, 2).alias("months_2"),
        years_since(start, as_of).alias("years"),
        years_since(start, as_of, 2).alias("years_2"),
        year_offset_365(start, as_of).alias("year_offset"),
    )


STAFF_TENURE_SQL = """
WITH p AS (
  SELECT emp_id, start_date,
    CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(start_date, '%Y-%m-%d')::DATE END AS s,
    DATE '2025-01-01' AS a
  FROM staff
), m AS (
  SELECT *, 12 * (year(a) - year(s)) + (month(a) - month(s))
     + CASE WHEN day(a) = day(s) OR (a = last_day(a) AND s = last_day(s)) THEN 0
            ELSE (day(a) - day(s)) / 31.0 END AS months
  FROM p
)
SELECT emp_id, start_date, CAST(a - s AS INTEGER) AS days, months, round(months, 2) AS months_2,
  months / 12 AS years, round(months / 12, 2) AS years_2, (s - a) / 365.0 AS year_offset
FROM m
"""


# The SQL that keeps employees with at least two of the three flags set; {view} names
# the flag table.
MULTI_FLAG_SUM_FILTER = (
    "SELECT emp_id, f_salary, f_rate, f_age FROM {view} WHERE f_salary + f_rate + f_age >= 2"
)


def multi_flag_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with at least two of three yes/no flags set, kept by a SQL filter on the sum."""
    staff = load(spark, data_dir, "staff")
    flags = staff.select(
        "emp_id",
        flag(F.col("salary") >= 10000).alias("f_salary"),
        flag(F.col("rate") >= 45.0).alias("f_rate"),
        flag(F.col("age") >= 40).alias("f_age"),
    )
    view = f"staff_flags_{uuid.uuid4().hex[:8]}"
    kept = sql_over_views(spark, MULTI_FLAG_SUM_FILTER.format(view=view), **{view: flags})
    spark.catalog.dropTempView(view)
    return kept


MULTI_FLAG_FILTER_SQL = """
SELECT * FROM (
  SELECT emp_id, CAST(salary >= 10000 AS INTEGER) AS f_salary, CAST(rate >= 45.0 AS INTEGER) AS f_rate,
         CAST(age >= 40 AS INTEGER) AS f_age FROM staff)
WHERE f_salary + f_rate + f_age >= 2
"""


def classify_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee tagged by the first matching name-and-rate rule."""
    staff = load(spark, data_dir, "staff").select("emp_id", "emp_name", "rate")
    return staff.withColumn("tag", classify(F.col("emp_name"), F.col("rate")))


CLASSIFY_STAFF_SQL = """
SELECT emp_id, emp_name, rate,
  CASE WHEN rate IS NULL THEN NULL
       WHEN emp_name IS NULL AND trunc(rate) >= 50 THEN 'DDD, DDDE'
       WHEN emp_name IS NULL AND trunc(rate) >= 45 THEN 'DDDE'
       WHEN length(emp_name) = 7 AND trunc(rate) >= 45 THEN 'DDE'
       ELSE 'SSS' END AS tag
FROM staff
"""


def interest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee, how often each trimmed sport occurs in their interest list."""
    staff = load(spark, data_dir, "staff")
    return tag_counts(staff, ["emp_id"], "sport_interests", out="sport")


INTEREST_COUNTS_SQL = """
SELECT emp_id, trim(item) AS sport, count(*) AS n
FROM (SELECT emp_id, unnest(string_split(sport_interests, ',')) AS item FROM staff WHERE sport_interests IS NOT NULL)
GROUP BY 1, 2
"""


def interest_member_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each untrimmed sport item, the ascending list of emp_ids listing it (repeats kept)."""
    items = explode_items(load(spark, data_dir, "staff").select("emp_id", "sport_interests"), "sport_interests", out="sport")
    return group_collect(items, ["sport"], "emp_id", out="emp_ids")


INTEREST_MEMBER_LISTS_SQL = """
SELECT sport, list_sort(list(emp_id)) AS emp_ids
FROM (SELECT emp_id, unnest(string_split(sport_interests, ',')) AS sport FROM staff WHERE sport_interests IS NOT NULL)
GROUP BY sport
"""


def interest_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (untrimmed sport item, emp_id) pairs, each with a one-element id array."""
    staff = load(spark, data_dir, "staff")
    return tag_memberships(staff, "emp_id", "sport_interests", out="sport")


INTEREST_MEMBERSHIPS_SQL = """
SELECT DISTINCT sport, emp_id, [emp_id] AS ids
FROM (SELECT emp_id, unnest(string_split(sport_interests, ',')) AS sport FROM staff WHERE sport_interests IS NOT NULL)
"""


def interest_popularity_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three most popular normalised sports per country by distinct employees (ties kept)."""
    staff = load(spark, data_dir, "staff").where(F.col("country").isNotNull())
    items = staff.select(
        "country", "emp_id",
        F.explode(split_items(F.col("sport_interests"))).alias("_item"),
    ).select("country", "emp_id", F.lower(F.trim(F.col("_item"))).alias("sport"))
    items = items.where(F.length("sport") > 0)
    counts = items.groupBy("country", "sport").agg(F.count_distinct("emp_id").alias("n_emp"))
    return dense_top_k(counts, ["country"], "n_emp", 3, "rank")


INTEREST_POPULARITY_BY_COUNTRY_SQL = """
WITH i AS (
  SELECT country, emp_id, lower(trim(item)) AS sport
  FROM (SELECT country, emp_id, unnest(string_split(sport_interests, ',')) AS item
        FROM staff WHERE sport_interests IS NOT NULL AND country IS NOT NULL)
), c AS (
  SELECT country, sport, count(DISTINCT emp_id) AS n_emp FROM i WHERE length(sport) > 0 GROUP BY 1, 2
)
SELECT * FROM (SELECT *, CAST(dense_rank() OVER (PARTITION BY country ORDER BY n_emp DESC) AS INTEGER) AS rank FROM c)
WHERE rank <= 3
"""


def exclude_country(spark: SparkSession, data_dir: str, country: str = "Russia") -> DataFrame:
    """Employees whose country is known and differs from ``country`` (case-sensitive)."""
    return filter_not_equal(load(spark, data_dir, "staff"), "country", country)


EXCLUDE_COUNTRY_SQL = "SELECT * FROM staff WHERE country <> 'Russia'"


def staff_reference_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken references: unknown supervisors, assignments of unknown employees, and
    employees without any department."""
    staff = load(spark, data_dir, "staff").select("emp_id", "supervisor_id")
    depts = load(spark, data_dir, "dept_assignments").select("dep_id", "emp_id")
    ids = staff.select(F.col("emp_id").alias("_id"))
    unknown_supervisor = (
        staff.where(F.col("supervisor_id").isNotNull())
        .join(ids, F.col("supervisor_id") == F.col("_id"), "left_anti")
        .select(
            F.lit("unknown_supervisor").alias("kind"), "emp_id",
            F.col("supervisor_id").alias("ref_id"), F.lit(None).cast("string").alias("dep_id"),
        )
    )
    unknown_employee = depts.join(ids, F.col("emp_id") == F.col("_id"), "left_anti").select(
        F.lit("unknown_employee").alias("kind"), F.lit(None).cast("bigint").alias("emp_id"),
        F.col("emp_id").alias("ref_id"), "dep_id",
    )
    assigned = depts.select(F.col("emp_id").alias("_assigned"))
    no_department = staff.join(assigned, F.col("emp_id") == F.col("_assigned"), "left_anti").select(
        F.lit("no_department").alias("kind"), "emp_id",
        F.col("emp_id").alias("ref_id"), F.lit(None).cast("string").alias("dep_id"),
    )
    return unknown_supervisor.unionByName(unknown_employee).unionByName(no_department)


STAFF_REFERENCE_VIOLATIONS_SQL = """
SELECT 'unknown_supervisor' AS kind, emp_id, supervisor_id AS ref_id, CAST(NULL AS VARCHAR) AS dep_id
FROM staff s WHERE supervisor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff p WHERE p.emp_id = s.supervisor_id)
UNION ALL
SELECT 'unknown_employee', CAST(NULL AS BIGINT), emp_id, dep_id
FROM dept_assignments d WHERE NOT EXISTS (SELECT 1 FROM staff s WHERE s.emp_id = d.emp_id)
UNION ALL
SELECT 'no_department', emp_id, emp_id, CAST(NULL AS VARCHAR)
FROM staff s WHERE NOT EXISTS (SELECT 1 FROM dept_assignments d WHERE d.emp_id = s.emp_id)
"""


def supervisor_team_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supervisor id: name, direct report count, and the reports' salary total and
    truncated mean."""
    staff = load(spark, data_dir, "staff")
    teams = (
        staff.where(F.col("supervisor_id").isNotNull())
        .groupBy("supervisor_id")
        .agg(
            F.count(F.lit(1)).alias("n_reports"),
            F.sum(F.col("salary").cast("long")).alias("sum_sal"),
            int_mean(F.col("salary")).alias("int_mean"),
        )
    )
    names = staff.select(F.col("emp_id").alias("_sid"), F.col("emp_name").alias("supervisor_name"))
    return teams.join(names, F.col("supervisor_id") == F.col("_sid"), "left").select(
        "supervisor_id", "supervisor_name", "n_reports", "sum_sal", "int_mean"
    )


SUPERVISOR_TEAM_SALARY_SQL = """
SELECT t.supervisor_id, p.emp_name AS supervisor_name, t.n_reports, t.sum_sal, t.int_mean
FROM (SELECT supervisor_id, count(*) AS n_reports, CAST(sum(salary) AS BIGINT) AS sum_sal,
             CAST(trunc(sum(salary) / count(salary)) AS BIGINT) AS int_mean
      FROM staff WHERE supervisor_id IS NOT NULL GROUP BY 1) t
LEFT JOIN staff p ON p.emp_id = t.supervisor_id
"""


def approx_median_salary_by_dept(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median salary per department name (rank error about 1/accuracy)."""
    joined = staff_departments(spark, data_dir)
    return joined.groupBy("dep_name").agg(
        F.count("salary").alias("n_sal"),
        F.percentile_approx("salary", 0.5, accuracy).alias("approx_median"),
    )


def metric_collation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four headline numbers, each under a two-part key, as one table of text values."""
    views = load(spark, data_dir, "show_views").select("view_id")
    staff = load(spark, data_dir, "staff").select("salary")
    view_stats = views.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("view_id").alias("distinct_ids")
    ).unpivot([], ["rows", "distinct_ids"], "key2", "value")
    staff_stats = staff.agg(
        F.count(F.lit(1)).alias("rows"), int_mean(F.col("salary")).alias("mean_salary")
    ).unpivot([], ["rows", "mean_salary"], "key2", "value")
    return collate_metrics([(["views"], view_stats), (["staff"], staff_stats)], ["key1"]).select(
        "key1", "key2", "value"
    )


METRIC_COLLATION_SQL = """
SELECT 'views' AS key1, 'rows' AS key2, CAST(count(*) AS VARCHAR) AS value FROM show_views
UNION ALL SELECT 'views', 'distinct_ids', CAST(count(DISTINCT view_id) AS VARCHAR) FROM show_views
UNION ALL SELECT 'staff', 'rows', CAST(count(*) AS VARCHAR) FROM staff
UNION ALL SELECT 'staff', 'mean_salary', CAST(CAST(trunc(sum(salary) / count(salary)) AS BIGINT) AS VARCHAR) FROM staff
"""


def reporting_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each employee, the head reached through supervisor links, the hops, and whether
    the chain ended at an unknown supervisor id."""
    return chain_to_head(load(spark, data_dir, "staff").select("emp_id", "supervisor_id"))


REPORTING_CHAIN_SQL = """
WITH RECURSIVE walk(emp_id, cur, depth) AS (
  SELECT emp_id, emp_id, 0 FROM staff
  UNION ALL
  SELECT w.emp_id, p.emp_id, w.depth + 1
  FROM walk w JOIN staff s ON s.emp_id = w.cur JOIN staff p ON p.emp_id = s.supervisor_id
  WHERE w.depth <= (SELECT count(*) FROM staff)
), last AS (
  SELECT emp_id, arg_max(cur, depth) AS head, max(depth) AS depth FROM walk GROUP BY emp_id
)
SELECT l.emp_id,
  CASE WHEN l.depth <= (SELECT count(*) FROM staff) THEN l.head END AS head_id,
  CASE WHEN l.depth <= (SELECT count(*) FROM staff) THEN CAST(l.depth AS INTEGER) END AS depth,
  CASE WHEN l.depth <= (SELECT count(*) FROM staff) THEN h.supervisor_id IS NOT NULL END AS broken
FROM last l JOIN staff h ON h.emp_id = l.head
"""


def transitive_team_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each employee, the number of direct reports and of everyone below at any depth."""
    return team_sizes(load(spark, data_dir, "staff").select("emp_id", "supervisor_id"))


TRANSITIVE_TEAM_SIZE_SQL = """
WITH RECURSIVE walk(src, cur, depth) AS (
  SELECT emp_id, emp_id, 0 FROM staff
  UNION ALL
  SELECT w.src, p.emp_id, w.depth + 1
  FROM walk w JOIN staff s ON s.emp_id = w.cur JOIN staff p ON p.emp_id = s.supervisor_id
  WHERE w.depth < (SELECT count(*) FROM staff)
), below AS (
  SELECT cur AS emp_id, count(DISTINCT src) FILTER (WHERE src <> cur) AS n_total
  FROM walk WHERE depth >= 1 GROUP BY cur
), direct AS (
  SELECT supervisor_id AS emp_id, count(*) AS n_direct FROM staff WHERE supervisor_id IS NOT NULL GROUP BY 1
)
SELECT s.emp_id, coalesce(d.n_direct, 0) AS n_direct, coalesce(b.n_total, 0) AS n_total
FROM staff s LEFT JOIN direct d ON d.emp_id = s.emp_id LEFT JOIN below b ON b.emp_id = s.emp_id
"""
