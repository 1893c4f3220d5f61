"""Jobs over the ``show_views`` event table: popularity, de-duplication, shares, delays.

Re-delivered events are exact copies that share a ``view_id``, so "distinct rows" is
computed as one row per ``view_id`` over just the columns a job needs; that shuffles the
pruned columns by one key instead of comparing whole rows.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.dates import micros_between, seconds_between
from tablewright.operators.aggregates import distinct_rows, pivot_count
from tablewright.operators.partitions import partition_count
from tablewright.operators.ranking import dense_top_k, top_k_by_count, top_k_distinct
from tablewright.operators.windows import previous_in_order, sessions
from tablewright.plans.tables import SCHEMAS, load
from tablewright.session import fresh_path
from tablewright.tables.summaries import add_delivery, rolling_distinct


def distinct_views(views: DataFrame, cols: list[str]) -> DataFrame:
    """One row per view_id over ``cols`` (copies of a view share all values)."""
    if "view_id" not in cols:
        cols = ["view_id", *cols]
    return views.select(*cols).distinct()


def top_shows_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two most-viewed shows per country (ties kept), one row per carried provider.

    Views are counted as rows with a known viewer, per exact (country, show); NULL
    country is a country of its own.
    """
    views = load(spark, data_dir, "show_views")
    return top_k_shows(views)


def top_k_shows(views: DataFrame, k: int = 2) -> DataFrame:
    out = top_k_by_count(
        views, ["country"], "show", "viewer", k=k, carry=["service_provider"],
        count_out="n_viewers", rank_out="rank",
    )
    return out.select("service_provider", "country", "show", "n_viewers", "rank")


TOP_SHOWS_PER_COUNTRY_SQL = """
WITH pair AS (
  SELECT country, "show", count(viewer) AS n_viewers FROM show_views GROUP BY country, "show"
), ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY country ORDER BY n_viewers DESC) AS rank FROM pair
)
SELECT DISTINCT v.service_provider, r.country, r."show", r.n_viewers, CAST(r.rank AS INTEGER) AS rank
FROM ranked r JOIN show_views v
  ON v.country IS NOT DISTINCT FROM r.country AND v."show" = r."show"
WHERE r.rank <= 2
"""


def dedupe_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct event row once; all seven columns compared, NULL equal to NULL."""
    return distinct_rows(load(spark, data_dir, "show_views"))


DEDUPE_VIEWS_SQL = "SELECT DISTINCT * FROM show_views"


def provider_country_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each provider's share of a country's distinct views (NULL country left out)."""
    views = distinct_views(load(spark, data_dir, "show_views"), ["country", "service_provider"])
    per_pair = (
        views.where(F.col("country").isNotNull())
        .groupBy("country", "service_provider")
        .agg(F.count(F.lit(1)).alias("n_views"))
    )
    n_country = F.sum("n_views").over(Window.partitionBy("country"))
    return per_pair.select(
        "country", "service_provider", "n_views",
        n_country.alias("n_country"),
        (F.col("n_views") / n_country).alias("share"),
    )


PROVIDER_COUNTRY_SHARE_SQL = """
WITH d AS (SELECT DISTINCT * FROM show_views WHERE country IS NOT NULL),
p AS (SELECT country, service_provider, count(*) AS n_views FROM d GROUP BY 1, 2)
SELECT country, service_provider, n_views,
       sum(n_views) OVER (PARTITION BY country)::BIGINT AS n_country,
       n_views / sum(n_views) OVER (PARTITION BY country) AS share
FROM p
"""


def late_view_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider and viewing month: views, views logged over an hour late, and the share."""
    views = distinct_views(
        load(spark, data_dir, "show_views"), ["service_provider", "viewed_at", "logged_at"]
    )
    delay = micros_between(F.col("viewed_at"), F.col("logged_at"))
    month = F.trunc(F.to_date("viewed_at"), "month")
    out = views.groupBy("service_provider", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n_views"),
        F.count(F.when(delay > 3600 * 1_000_000, F.lit(1))).alias("n_late"),
    )
    return out.withColumn("late_share", F.col("n_late") / F.col("n_views"))


LATE_VIEW_SHARE_SQL = """
WITH d AS (SELECT DISTINCT * FROM show_views)
SELECT service_provider, CAST(date_trunc('month', viewed_at) AS DATE) AS month,
       count(*) AS n_views,
       count(*) FILTER (WHERE epoch_us(logged_at) - epoch_us(viewed_at) > 3600000000) AS n_late,
       n_late / n_views AS late_share
FROM d GROUP BY 1, 2
"""


def monthly_show_rank_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's top-ten shows by distinct views, with the rank held the month before."""
    views = distinct_views(load(spark, data_dir, "show_views"), ["show", "viewed_at"])
    month = F.trunc(F.to_date("viewed_at"), "month")
    counts = views.groupBy(month.alias("month"), "show").agg(F.count(F.lit(1)).alias("n_views"))
    top = dense_top_k(counts, ["month"], "n_views", 10, "rank")
    prev = top.select(
        F.add_months(F.col("month"), 1).alias("month"), "show", F.col("rank").alias("prev_rank")
    )
    return top.join(prev, ["month", "show"], "left").select(
        "month", "show", "n_views", "rank", "prev_rank"
    )


MONTHLY_SHOW_RANK_CHANGE_SQL = """
WITH d AS (SELECT DISTINCT * FROM show_views),
c AS (SELECT CAST(date_trunc('month', viewed_at) AS DATE) AS month, "show", count(*) AS n_views FROM d GROUP BY 1, 2),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY month ORDER BY n_views DESC) AS INTEGER) AS rank FROM c),
t AS (SELECT * FROM r WHERE rank <= 10)
SELECT t.month, t."show", t.n_views, t.rank, p.rank AS prev_rank
FROM t LEFT JOIN t p ON p."show" = t."show" AND p.month = CAST(t.month - INTERVAL 1 MONTH AS DATE)
"""


def top_shows_distinct_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three shows per normalised country code by distinct known viewers."""
    views = load(spark, data_dir, "show_views").select(
        F.upper(F.trim(F.col("country"))).alias("country_code"), "show", "viewer"
    ).where(F.col("country_code").isNotNull())
    out = top_k_distinct(views, ["country_code"], "show", "viewer", 3, "n_viewers", "rank")
    return out.select("country_code", "show", "n_viewers", "rank")


TOP_SHOWS_DISTINCT_VIEWERS_SQL = """
WITH c AS (
  SELECT upper(trim(country)) AS country_code, "show", count(DISTINCT viewer) AS n_viewers
  FROM show_views WHERE country IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT viewer) > 0
), r AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY country_code ORDER BY n_viewers DESC) AS INTEGER) AS rank FROM c
)
SELECT * FROM r WHERE rank <= 3
"""


def viewer_view_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each distinct view with a known viewer, that viewer's previous view and the gap.

    The ordering per viewer is done per (viewer, day) so one very active viewer is not
    sorted by a single task (see ``operators.windows.previous_in_order``).
    """
    views = distinct_views(load(spark, data_dir, "show_views"), ["viewer", "viewed_at"]).where(
        F.col("viewer").isNotNull()
    )
    with_prev = previous_in_order(views, "viewer", "viewed_at", "view_id", "prev_viewed_at")
    return with_prev.select(
        "view_id", "viewer", "viewed_at", "prev_viewed_at",
        seconds_between(F.col("prev_viewed_at"), F.col("viewed_at")).alias("gap_seconds"),
    )


VIEWER_VIEW_GAPS_SQL = """
WITH d AS (SELECT DISTINCT * FROM show_views WHERE viewer IS NOT NULL)
SELECT view_id, viewer, viewed_at,
       lag(viewed_at) OVER w AS prev_viewed_at,
       (epoch_us(viewed_at) - epoch_us(lag(viewed_at) OVER w)) / 1000000.0 AS gap_seconds
FROM d WINDOW w AS (PARTITION BY viewer ORDER BY viewed_at, view_id)
"""


def viewer_pivot_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views with a known viewer per provider, one column per country (repeats counted;
    not a distinct count). Cells with no views are NULL; the NULL country gets a column
    named ``null``. Country values are found with one small distinct job first."""
    views = load(spark, data_dir, "show_views").select("service_provider", "country", "viewer")
    return pivot_count(views, ["service_provider"], "country", "viewer")


SESSION_GAP_SECONDS = 1800


def viewer_sessions(spark: SparkSession, data_dir: str, gap_seconds: float = SESSION_GAP_SECONDS) -> DataFrame:
    """Each viewer's distinct views split into sessions wherever more than ``gap_seconds``
    (30 minutes) pass between consecutive views; one row per session with its first and
    last view time and number of views."""
    stored = load(spark, data_dir, "show_views")
    views = distinct_views(stored, ["viewer", "viewed_at"]).where(F.col("viewer").isNotNull())
    out = sessions(views, "viewer", "viewed_at", gap_seconds, partitions=partition_count(stored))
    return out.select("viewer", "session_start", "session_end", F.col("n_rows").alias("n_views"))


VIEWER_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM show_views WHERE viewer IS NOT NULL),
g AS (SELECT viewer, view_id, viewed_at, lag(viewed_at) OVER w AS prev FROM d
      WINDOW w AS (PARTITION BY viewer ORDER BY viewed_at, view_id)),
s AS (SELECT *, CASE WHEN prev IS NULL OR epoch_us(viewed_at) - epoch_us(prev) > 1800000000 THEN viewed_at END AS st FROM g),
c AS (SELECT viewer, viewed_at, max(st) OVER (PARTITION BY viewer ORDER BY viewed_at, view_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_start FROM s)
SELECT viewer, session_start, max(viewed_at) AS session_end, count(*) AS n_views FROM c GROUP BY 1, 2
"""


def approx_distinct_viewers_per_show(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct known viewers per show (HyperLogLog++, relative std. error ``rsd``)."""
    views = load(spark, data_dir, "show_views")
    return views.groupBy("show").agg(
        F.approx_count_distinct("viewer", rsd).cast("double").alias("est_viewers")
    )


def approx_view_delay_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile logging delay (seconds) per provider."""
    views = distinct_views(
        load(spark, data_dir, "show_views"), ["service_provider", "viewed_at", "logged_at"]
    )
    delay = seconds_between(F.col("viewed_at"), F.col("logged_at"))
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    out = views.groupBy("service_provider").agg(F.count(F.lit(1)).alias("n_views"), q.alias("_q"))
    return out.select(
        "service_provider", "n_views",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def viewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many viewers of each starting month come back in each later month.

    A viewer is reduced to the set of months with a view, which the calendar bounds."""
    months = (
        load(spark, data_dir, "show_views")
        .where(F.col("viewer").isNotNull())
        .groupBy("viewer")
        .agg(F.collect_set(F.trunc(F.to_date("viewed_at"), "month")).alias("months"))
    )
    active = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    month_no = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    counts = active.groupBy("cohort", month_no.cast("int").alias("month_no")).agg(F.count(F.lit(1)).alias("n_active"))
    size = F.max("n_active").over(Window.partitionBy("cohort"))
    return counts.select(
        "cohort", "month_no", size.alias("cohort_size"), "n_active", (F.col("n_active") / size).alias("retention")
    )


VIEWER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT viewer, date_trunc('month', viewed_at)::DATE AS month FROM show_views WHERE viewer IS NOT NULL),
c AS (SELECT viewer, min(month) AS cohort FROM m GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort, date_diff('month', cohort, month)::INTEGER AS month_no, cohort_size, count(*) AS n_active,
  count(*) / max(cohort_size) AS retention
FROM m JOIN c USING (viewer) JOIN s USING (cohort) GROUP BY cohort, month, cohort_size
"""


def also_watched_shows(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each show, the ``k`` other shows whose audiences overlap most with its own.

    Overlap is viewers in common over viewers of either. A viewer is reduced to the set of shows
    seen, which the catalogue bounds, and pairs of shows are counted before they are shuffled."""
    seen = (
        load(spark, data_dir, "show_views")
        .where(F.col("viewer").isNotNull())
        .groupBy("viewer")
        .agg(F.collect_set("show").alias("shows"))
    )
    audience = seen.select(F.explode("shows").alias("show")).groupBy("show").agg(F.count(F.lit(1)).alias("n"))
    common = (
        seen.select("shows", F.explode("shows").alias("show"))
        .select("show", F.explode("shows").alias("other_show"))
        .where(F.col("show") < F.col("other_show"))
        .groupBy("show", "other_show")
        .agg(F.count(F.lit(1)).alias("n_common"))
    )
    either = F.col("n_show") + F.col("n_other") - F.col("n_common")
    pairs = (
        common.join(audience.select("show", F.col("n").alias("n_show")), "show")
        .join(audience.select(F.col("show").alias("other_show"), F.col("n").alias("n_other")), "other_show")
        .withColumn("similarity", F.col("n_common") / either)
    )
    both_ways = pairs.select(
        F.explode(F.array(F.struct("show", "other_show"), F.struct(F.col("other_show").alias("show"), F.col("show").alias("other_show")))).alias("_pair"),
        "n_common", "similarity",
    ).select("_pair.*", "n_common", "similarity")
    nearest = Window.partitionBy("show").orderBy(F.desc("similarity"), "other_show")
    return both_ways.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)


ALSO_WATCHED_SHOWS_SQL = """
WITH a AS (SELECT DISTINCT "show", viewer FROM show_views WHERE viewer IS NOT NULL),
n AS (SELECT "show", count(*) AS n FROM a GROUP BY 1),
c AS (SELECT x."show", y."show" AS other_show, count(*) AS n_common
      FROM a x JOIN a y ON x.viewer = y.viewer AND x."show" <> y."show" GROUP BY 1, 2)
SELECT c."show", other_show, n_common, n_common / (n.n + o.n - n_common) AS similarity,
  row_number() OVER (PARTITION BY c."show" ORDER BY n_common / (n.n + o.n - n_common) DESC, other_show)::INTEGER AS rank
FROM c JOIN n ON n."show" = c."show" JOIN n o ON o."show" = other_show QUALIFY rank <= 5
"""


def main(argv: list[str] | None = None) -> None:
    """Standalone top-shows job: ``--input`` view table (Parquet), ``--output`` folder."""
    parser = argparse.ArgumentParser(description="Top shows per country")
    parser.add_argument("--input", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--k", type=int, default=2)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("top-shows-per-country").getOrCreate()
    views = spark.read.schema(SCHEMAS["show_views"]).parquet(args.input)
    top_k_shows(views, args.k).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()


def rolling_show_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct views of each show per day, in the seven days up to it and in the seven before those.

    The windows are measured in calendar days over one row per show and day, so days without views
    count as zero and the calendar bounds what a show puts in order.
    """
    views = distinct_views(load(spark, data_dir, "show_views"), ["show", "viewed_at"])
    daily = views.groupBy("show", F.to_date("viewed_at").alias("day")).agg(F.count(F.lit(1)).alias("n_day"))
    in_order = Window.partitionBy("show").orderBy(F.unix_date("day"))
    week = F.sum("n_day").over(in_order.rangeBetween(-6, Window.currentRow))
    week_before = F.sum("n_day").over(in_order.rangeBetween(-13, -7))
    return daily.select(
        "show", "day", "n_day", week.alias("n_week"), F.coalesce(week_before, F.lit(0)).alias("n_week_before")
    )


ROLLING_SHOW_VIEWS_SQL = """
WITH d AS (SELECT DISTINCT * FROM show_views),
c AS (SELECT "show", CAST(viewed_at AS DATE) AS day, count(*) AS n_day FROM d GROUP BY 1, 2)
SELECT "show", day, n_day,
       CAST(sum(n_day) OVER (PARTITION BY "show" ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS n_week,
       CAST(coalesce(sum(n_day) OVER (PARTITION BY "show" ORDER BY day
         RANGE BETWEEN INTERVAL 13 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING), 0) AS BIGINT) AS n_week_before
FROM c
"""


def active_viewers_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated daily, weekly and monthly active viewers for every day with a view.

    Each day's viewers are stored as one small mergeable summary; the estimates for 1, 7 and 30 days
    come from these alone, and later deliveries can be added to them (see ``tables.summaries``).
    """
    root = fresh_path(spark, "daily-viewers")
    views = load(spark, data_dir, "show_views").select("viewer", F.to_date("viewed_at").alias("day"))
    add_delivery(views, root, "first", "day", "viewer")
    return rolling_distinct(spark, root, {"dau": 1, "wau": 7, "mau": 30})
