"""Check that every query expressible in SQL matches its reference SQL in DuckDB."""

import pytest

from playtrail.jobs import (
    backfill,
    compaction,
    dumps,
    erasure,
    exports,
    funnel_report,
    payments,
    player_summary,
    versions,
)
from playtrail.jobs import results_sql as jobs_sql
from playtrail.plans import (
    accounts,
    accounts_sql,
    breakdowns,
    breakdowns_sql,
    cohorts,
    cohorts_sql,
    diagnostics,
    diagnostics_sql,
    flow,
    flow_sql,
    funnel,
    funnel_sql,
    requests,
    requests_sql,
    rule_tables,
    rule_tables_sql,
    timelines,
    timelines_sql,
    traffic,
    traffic_sql,
    views,
    views_sql,
    windows,
    windows_sql,
)
from playtrail.streaming import activation, hourly, ingest, sessions, stalls
from playtrail.streaming import funnel as live_funnel
from playtrail.streaming import results_sql as streaming_sql
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    funnel_report.run_funnel_report: jobs_sql.FUNNEL_REPORT,
    funnel_report.run_funnel_report_export: jobs_sql.FUNNEL_REPORT,
    funnel_report.run_transposed_funnel_report: jobs_sql.TRANSPOSED_FUNNEL_REPORT,
    windows.run_windowed_log: windows_sql.WINDOWED_LOG,
    windows.run_day_slice: windows_sql.DAY_SLICE,
    windows.run_window_counts: windows_sql.WINDOW_COUNTS,
    windows.run_new_users: windows_sql.NEW_USERS,
    windows.run_active_players: windows_sql.ACTIVE_PLAYERS,
    windows.run_transposed_window_summary: windows_sql.TRANSPOSED_WINDOW_SUMMARY,
    views.run_sql_over_views: views_sql.NEW_USER_ACTIVITY,
    views.run_mapped_table_views: views_sql.EVENT_REACH,
    requests.run_start_date_windows: requests_sql.START_DATE_WINDOWS,
    timelines.run_player_event_sequences: timelines_sql.PLAYER_EVENT_SEQUENCES,
    timelines.run_sort_users_by_sequence: timelines_sql.USERS_BY_SEQUENCE,
    funnel.run_classify_events: funnel_sql.CLASSIFIED_EVENTS,
    funnel.run_ordered_funnel: funnel_sql.ORDERED_FUNNEL,
    funnel.run_funnel_with_cancel: funnel_sql.FUNNEL_WITH_CANCEL,
    funnel.run_funnel_flags: funnel_sql.FUNNEL_FLAGS,
    funnel.run_funnel_rounds: funnel_sql.FUNNEL_ROUNDS,
    funnel.run_funnel_totals: funnel_sql.FUNNEL_TOTALS,
    funnel.run_flag_vector_sums: funnel_sql.FLAG_VECTOR_SUMS,
    funnel.run_games_per_day_distribution: funnel_sql.GAMES_PER_DAY_DISTRIBUTION,
    funnel.run_new_user_time_to_convert: funnel_sql.NEW_USER_TIME_TO_CONVERT,
    rule_tables.run_funnel_rule_audit: rule_tables_sql.FUNNEL_RULE_AUDIT,
    rule_tables.run_configured_funnel_totals: rule_tables_sql.CONFIGURED_FUNNEL_TOTALS,
    breakdowns.run_funnel_by_segment: breakdowns_sql.FUNNEL_BY_SEGMENT,
    breakdowns.run_funnel_by_entry: breakdowns_sql.FUNNEL_BY_ENTRY,
    breakdowns.run_funnel_experiment_lift: breakdowns_sql.FUNNEL_EXPERIMENT_LIFT,
    diagnostics.run_cancel_impact: diagnostics_sql.CANCEL_IMPACT,
    diagnostics.run_cancel_recovery: diagnostics_sql.CANCEL_RECOVERY,
    diagnostics.run_step_duration_percentiles: diagnostics_sql.STEP_DURATION_PERCENTILES,
    diagnostics.run_drop_off_next_event: diagnostics_sql.DROP_OFF_NEXT_EVENT,
    diagnostics.run_premature_step_audit: diagnostics_sql.PREMATURE_STEP_AUDIT,
    diagnostics.run_late_row_impact: diagnostics_sql.LATE_ROW_IMPACT,
    diagnostics.run_conversion_correlates: diagnostics_sql.CONVERSION_CORRELATES,
    cohorts.run_new_user_retention: cohorts_sql.NEW_USER_RETENTION,
    cohorts.run_new_user_history_audit: cohorts_sql.NEW_USER_HISTORY_AUDIT,
    cohorts.run_player_lifecycle: cohorts_sql.PLAYER_LIFECYCLE,
    cohorts.run_rolling_active_players: cohorts_sql.ROLLING_ACTIVE_PLAYERS,
    flow.run_event_transitions: flow_sql.EVENT_TRANSITIONS,
    flow.run_top_new_user_paths: flow_sql.TOP_NEW_USER_PATHS,
    traffic.run_event_volume_rollup: traffic_sql.EVENT_VOLUME_ROLLUP,
    traffic.run_peak_concurrent_players: traffic_sql.PEAK_CONCURRENT_PLAYERS,
    traffic.run_log_quality_profile: traffic_sql.LOG_QUALITY_PROFILE,
    accounts.run_linked_accounts: accounts_sql.LINKED_ACCOUNTS,
    backfill.run_requested_reports_backfill: jobs_sql.REQUESTED_REPORTS,
    dumps.run_log_dump_load: jobs_sql.PARSED_DUMP_LINES,
    dumps.run_log_dump_merge: jobs_sql.MERGED_EVENTS,
    compaction.run_log_compaction: jobs_sql.COMPACTED_LOG,
    erasure.run_closed_account_erasure: jobs_sql.LOG_WITHOUT_CLOSED_ACCOUNTS,
    player_summary.run_player_summary_upsert: jobs_sql.PLAYER_SUMMARY,
    payments.run_cohort_lifetime_value: jobs_sql.COHORT_LIFETIME_VALUE,
    versions.run_client_version_health: jobs_sql.CLIENT_VERSION_HEALTH,
    exports.run_dropout_audience_export: jobs_sql.DROPOUT_AUDIENCE,
    ingest.run_stream_log_ingest: streaming_sql.INGESTED_EVENTS,
    live_funnel.run_stream_funnel_depths: streaming_sql.FUNNEL_DEPTHS,
    hourly.run_stream_hourly_activity: streaming_sql.HOURLY_ACTIVITY,
    activation.run_stream_new_user_activation: streaming_sql.NEW_USER_ACTIVATION,
    sessions.run_stream_player_sessions: streaming_sql.PLAYER_SESSIONS,
    stalls.run_stream_stalled_steps: streaming_sql.STALLED_STEPS,
}

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), REFERENCE_SQL[query], sample_dir)


@parametrize_queries
def test_matches_sql_on_edge_case_tables_with_stress_conf(
    spark, awkward_dir, strained, query
):
    assert_matches_sql(query(spark, awkward_dir), REFERENCE_SQL[query], awkward_dir)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), REFERENCE_SQL[query], empty_dir)
