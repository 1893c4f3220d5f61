"""Each job over the standard tables against its SQL statement of the same result,
run on the small tables and on the copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from helpers import diff_message, duck_rows, same_rows, spark_rows
from tablewright.plans import addresses, events, metrics, orders, staff, streams, text, upkeep, views

CASES = [
    (views.top_shows_per_country, views.TOP_SHOWS_PER_COUNTRY_SQL),
    (views.dedupe_views, views.DEDUPE_VIEWS_SQL),
    (views.provider_country_share, views.PROVIDER_COUNTRY_SHARE_SQL),
    (views.late_view_share, views.LATE_VIEW_SHARE_SQL),
    (views.monthly_show_rank_change, views.MONTHLY_SHOW_RANK_CHANGE_SQL),
    (views.top_shows_distinct_viewers, views.TOP_SHOWS_DISTINCT_VIEWERS_SQL),
    (views.viewer_view_gaps, views.VIEWER_VIEW_GAPS_SQL),
    (views.viewer_sessions, views.VIEWER_SESSIONS_SQL),
    (staff.salary_window_report, staff.SALARY_WINDOW_REPORT_SQL),
    (staff.second_lowest_salary_per_dept, staff.SECOND_LOWEST_SALARY_PER_DEPT_SQL),
    (staff.second_highest_salary_per_dept, staff.SECOND_HIGHEST_SALARY_PER_DEPT_SQL),
    (staff.dept_salary_summary, staff.DEPT_SALARY_SUMMARY_SQL),
    (staff.supervisor_names, staff.SUPERVISOR_NAMES_SQL),
    (staff.staff_tenure, staff.STAFF_TENURE_SQL),
    (staff.multi_flag_filter, staff.MULTI_FLAG_FILTER_SQL),
    (staff.classify_staff, staff.CLASSIFY_STAFF_SQL),
    (staff.interest_counts, staff.INTEREST_COUNTS_SQL),
    (staff.interest_member_lists, staff.INTEREST_MEMBER_LISTS_SQL),
    (staff.interest_memberships, staff.INTEREST_MEMBERSHIPS_SQL),
    (staff.interest_popularity_by_country, staff.INTEREST_POPULARITY_BY_COUNTRY_SQL),
    (staff.exclude_country, staff.EXCLUDE_COUNTRY_SQL),
    (staff.staff_reference_violations, staff.STAFF_REFERENCE_VIOLATIONS_SQL),
    (staff.supervisor_team_salary, staff.SUPERVISOR_TEAM_SALARY_SQL),
    (staff.metric_collation, staff.METRIC_COLLATION_SQL),
    (staff.reporting_chain, staff.REPORTING_CHAIN_SQL),
    (staff.transitive_team_size, staff.TRANSITIVE_TEAM_SIZE_SQL),
    (metrics.metric_pivot_sum, metrics.METRIC_PIVOT_SUM_SQL),
    (metrics.ratio_metrics, metrics.RATIO_METRICS_SQL),
    (metrics.normalized_make_value, metrics.NORMALIZED_MAKE_VALUE_SQL),
    (metrics.merge_score_maps, metrics.MERGE_SCORE_MAPS_SQL),
    (text.line_word_count, text.LINE_WORD_COUNT_SQL),
    (text.query_abbreviation_rewrite, text.QUERY_ABBREVIATION_REWRITE_SQL),
    (text.resolve_query_references, text.RESOLVE_QUERY_REFERENCES_SQL),
    (addresses.address_as_of_date, addresses.ADDRESS_AS_OF_DATE_SQL),
    (addresses.address_history_checks, addresses.ADDRESS_HISTORY_CHECKS_SQL),
    (addresses.changed_addresses, addresses.CHANGED_ADDRESSES_SQL),
    (addresses.scd2_address_history, addresses.SCD2_ADDRESS_HISTORY_SQL),
    (addresses.current_address_snapshot, addresses.CURRENT_ADDRESS_SNAPSHOT_SQL),
    (addresses.address_type1_merge, addresses.ADDRESS_TYPE1_MERGE_SQL),
    (addresses.catalog_table_roundtrip, addresses.CATALOG_TABLE_ROUNDTRIP_SQL),
    (upkeep.staff_table_versions, upkeep.STAFF_TABLE_VERSIONS_SQL),
    (upkeep.staff_version_diff, upkeep.STAFF_VERSION_DIFF_SQL),
    (upkeep.delete_country_rows, upkeep.DELETE_COUNTRY_ROWS_SQL),
    (upkeep.continent_append, upkeep.CONTINENT_APPEND_SQL),
    (upkeep.views_partitioned_by_country, upkeep.VIEWS_PER_COUNTRY_SQL),
    (upkeep.copy_tables, upkeep.COPY_TABLES_SQL),
    (views.viewer_retention, views.VIEWER_RETENTION_SQL),
    (views.also_watched_shows, views.ALSO_WATCHED_SHOWS_SQL),
    (metrics.merge_maps_by_function, metrics.MERGE_MAPS_BY_PRODUCT_SQL),
    (addresses.address_history_repair, addresses.ADDRESS_HISTORY_REPAIR_SQL),
    (addresses.late_address_backfill, addresses.LATE_ADDRESS_BACKFILL_SQL),
    (upkeep.widen_versioned_table, upkeep.WIDEN_VERSIONED_TABLE_SQL),
    (streams.stream_fan_out, streams.STREAM_FAN_OUT_SQL),
    (streams.socket_word_count_batches, streams.SOCKET_WORD_COUNT_BATCHES_SQL),
    (streams.stream_batch_line_stats, streams.STREAM_BATCH_LINE_STATS_SQL),
    (streams.stream_running_word_totals, text.LINE_WORD_COUNT_SQL),
    (streams.stream_hourly_show_counts, streams.STREAM_HOURLY_SHOW_COUNTS_SQL),
    (streams.stream_dedupe_views, streams.STREAM_DEDUPE_VIEWS_SQL),
    (streams.late_view_quarantine, streams.LATE_VIEW_QUARANTINE_SQL),
    (streams.stream_staff_upsert, streams.STREAM_STAFF_UPSERT_SQL),
    (streams.stream_scd2_addresses, addresses.SCD2_ADDRESS_HISTORY_SQL),
    (events.latest_other_event, events.LATEST_OTHER_EVENT_SQL),
    (events.events_in_other_sessions, events.EVENTS_IN_OTHER_SESSIONS_SQL),
    (events.event_props_fields, events.EVENT_PROPS_FIELDS_SQL),
    (orders.revenue_by_region_levels, orders.REVENUE_BY_REGION_LEVELS_SQL),
    (views.rolling_show_views, views.ROLLING_SHOW_VIEWS_SQL),
    (streams.stream_signup_purchases, streams.STREAM_SIGNUP_PURCHASES_SQL),
    (streams.stream_user_sessions, events.USER_SESSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    df = job(spark, data_dir)
    cols, want = duck_rows(data_dir, sql)
    assert df.columns == cols
    got = spark_rows(df)
    assert same_rows(got, want), diff_message(got, want)
