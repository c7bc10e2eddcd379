"""Query edge-case tests with hand-computed expected results. All payloads are synthetic."""

from datetime import date, timedelta

import pytest

from playtrail import MATCH_FLOW, FunnelSpec
from playtrail.jobs import payments, versions
from playtrail.operators.funnel import classify_events
from playtrail.plans import (
    breakdowns,
    cohorts,
    diagnostics,
    flow,
    funnel,
    requests,
    rule_tables,
    traffic,
    windows,
)
from playtrail.sources.tables import SnapshotTable
from playtrail.window import STANDARD_WINDOW
from tests.support import (
    DAY,
    HOUR,
    MINUTE,
    T0,
    make_log,
    make_table,
    make_player_events,
    row,
    collect_sorted,
    write_log,
)

FULL_GAME_CODES = [1, 2, 4, 8, 9]
DATES = [date(2017, 11, 18) + timedelta(days=n) for n in range(9)]
PROFILE_SCHEMA = "player_uid bigint, channel string, platform string, test_group string"
LOG_TYPE_SCHEMA = "logtype bigint, category string"


def players(spark, *sequences):
    """Build a log with one player per code sequence, with IDs from 0 and events a second apart."""
    return make_log(
        spark,
        [r for n, codes in enumerate(sequences) for r in make_player_events(n, codes)],
    )


def visits(spark, *entries):
    """Build a log with one row per (player ID, day offset, event code) tuple."""
    return make_log(
        spark,
        [row(player_uid, T0 + day * DAY, code) for player_uid, day, code in entries],
    )


def test_cancel_impact_distinguishes_final_peak_and_no_cancel_depths(spark):
    log_df = players(spark, [1, 2, 4, 6, 8], [*FULL_GAME_CODES, 6], [7])
    assert collect_sorted(diagnostics.cancel_impact(log_df)) == [
        (DATES[0], 0, 0, 0, 1),
        (DATES[0], 1, 3, 4, 1),
        (DATES[0], 5, 5, 5, 1),
    ]


def test_nested_rollback_does_not_end_cancel_recovery(spark):
    log_df = players(spark, [1, 2, 4, 6, 2, 6, 2, 4], [1, 2, 6, 6])
    recoveries_df = diagnostics.cancel_recovery(log_df)
    assert collect_sorted(recoveries_df) == [
        (DATES[0], 2, 2, 1, 1000),
        (DATES[0], 3, 1, 1, 4000),
    ]


def test_step_duration_starts_at_last_depth_change_including_cancels(spark):
    log_df = players(spark, [1, 7, 7, 2, 7, 6, 2])
    assert collect_sorted(diagnostics.step_duration_percentiles(log_df)) == [
        (DATES[0], 2, 2, 2000, 1000, 3000, 3000)
    ]


def test_drop_off_next_event_ignores_nulls_and_duplicates(spark):
    rows = (
        make_player_events(1, [1, 2, None, 7]) * 2
        + make_player_events(2, [1, 2, 6])
        + make_player_events(3, [*FULL_GAME_CODES, 7])
    )
    drop_offs_df = diagnostics.drop_off_next_event(make_log(spark, rows))
    assert collect_sorted(drop_offs_df) == [(1, None, 1), (2, 7, 1)]


def test_step_is_premature_only_if_prior_step_is_skipped(spark):
    log_df = make_log(
        spark,
        make_player_events(1, [1, 1, 4, 6, 2, 2]) * 2 + make_player_events(None, [2]),
    )
    audit_df = diagnostics.premature_step_audit(log_df)
    assert collect_sorted(audit_df) == [(DATES[0], 2, 0, 1, 1), (DATES[0], 4, 1, 2, 1)]


def test_row_is_late_when_stored_at_or_after_25_hour_cutoff(spark):
    cutoff_ms = T0 + 25 * HOUR
    rows = [row(player_uid, T0, 1) for player_uid in (1, 2, 3)]
    rows += [
        row(1, T0 + 1, 2, stored_ms=cutoff_ms - 1),
        row(2, T0 + 1, 2, stored_ms=cutoff_ms),
    ]
    rows += [row(3, T0 + 1, 2), row(3, T0 + 2, 6, stored_ms=cutoff_ms)]
    impact_rows = collect_sorted(diagnostics.late_row_impact(make_log(spark, rows)))
    assert impact_rows[:3] == [
        (DATES[0], 1, 3, 3, 0, 0),
        (DATES[0], 2, 2, 2, 1, 1),
        (DATES[0], 3, 0, 0, 0, 0),
    ]


def test_odds_ratio_counts_distinct_player_days_that_entered_funnel(spark):
    log_df = players(
        spark,
        [7, 7, *FULL_GAME_CODES],
        [*FULL_GAME_CODES, 7, 10],
        FULL_GAME_CODES,
        [1, 7],
        [1],
        [1, 2],
        [7, 11],
    )
    assert collect_sorted(diagnostics.conversion_correlates(log_df)) == [
        (7, 2, 1, 1, 2, 4.0),
        (10, 1, 2, 0, 3, None),
    ]


def test_reinstall_adds_player_to_second_cohort(spark):
    log_df = visits(
        spark, (1, 0, 2010), (1, 2, 2010), (2, 0, 2010), (3, 0, 1), (None, 0, 2010)
    )
    assert collect_sorted(cohorts.new_user_retention(log_df)) == [
        (DATES[0], 0, 2, 2, 1.0),
        (DATES[0], 2, 2, 1, 0.5),
        (DATES[2], 0, 1, 1, 1.0),
    ]


def test_new_user_flags_are_audited_against_history(spark):
    log_df = visits(
        spark, (1, 0, 2010), (1, 1, 2010), (2, 0, 1), (2, 1, 2010), (3, 1, None)
    )
    assert collect_sorted(cohorts.new_user_history_audit(log_df)) == [
        (DATES[0], 1, 2, 0, 0, 1),
        (DATES[1], 2, 1, 2, 1, 1),
    ]


def test_lifecycle_omits_empty_day_and_counts_player_as_returning(spark):
    log_df = visits(spark, (1, 0, 1), (1, 1, 1), (1, 3, 1), (2, 0, 1))
    assert collect_sorted(cohorts.player_lifecycle(log_df)) == [
        (DATES[0], 2, 0, 0, 0),
        (DATES[1], 0, 1, 0, 1),
        (DATES[3], 0, 0, 1, 0),
    ]


def test_weekly_active_count_drops_player_on_eighth_day(spark):
    log_df = visits(spark, (1, 0, 1), (None, 4, 1), (2, 6, 1), (2, 7, 1))
    assert collect_sorted(cohorts.rolling_active_players(log_df))[2:] == [
        (DATES[6], 1, 2, 3, 1 / 3),
        (DATES[7], 1, 1, 2, 1 / 2),
    ]


def test_rollup_counts_distinct_players_and_separates_subtotals_from_null_category(
    spark,
):
    log_types_df = make_table(spark, LOG_TYPE_SCHEMA, [(1, "match"), (2, "match")])
    assert collect_sorted(
        traffic.event_volume_rollup(players(spark, [1, 2, 77]), log_types_df)
    ) == [
        (0, None, None, None, 3, 1),
        (1, DATES[0], None, None, 3, 1),
        (2, DATES[0], None, None, 1, 1),
        (2, DATES[0], "match", None, 2, 1),
        (3, DATES[0], None, 77, 1, 1),
        (3, DATES[0], "match", 1, 1, 1),
        (3, DATES[0], "match", 2, 1, 1),
    ]


def test_rollup_handles_incomplete_and_duplicate_rows(spark, either_way):
    log_types_df = make_table(
        spark, LOG_TYPE_SCHEMA, [(1, "match"), (2, ""), (2, ""), (3, None)]
    )
    out_of_range_ms = 2**62
    rows = [
        *make_player_events(None, [1, 1, None]),
        *make_player_events(1, [1, 2, 3]),
        row(1, T0 + DAY, 1),
    ]
    rows += [row(2, None, 1), row(3, out_of_range_ms, 1)]
    assert collect_sorted(
        traffic.event_volume_rollup(make_log(spark, rows * 2), log_types_df)
    ) == [
        (0, None, None, None, 18, 3),
        (1, None, None, None, 2, 1),
        (1, DATES[0], None, None, 14, 2),
        (1, DATES[1], None, None, 2, 1),
        (2, None, "match", None, 2, 1),
        (2, DATES[0], None, None, 4, 2),
        (2, DATES[0], "", None, 4, 1),
        (2, DATES[0], "match", None, 6, 2),
        (2, DATES[1], "match", None, 2, 1),
        (3, None, "match", 1, 2, 1),
        (3, DATES[0], None, None, 2, 1),
        (3, DATES[0], None, 3, 2, 1),
        (3, DATES[0], "", 2, 4, 1),
        (3, DATES[0], "match", 1, 6, 2),
        (3, DATES[1], "match", 1, 2, 1),
    ]
    assert (
        collect_sorted(
            traffic.event_volume_rollup(
                make_log(spark, [row(2, None, 1)]), log_types_df
            )
        )
        == []
    )


def test_session_ending_on_hour_boundary_counts_toward_new_hour_peak(spark):
    next_hour_ms = T0 + HOUR
    session_start_ms = T0 + 30 * MINUTE
    rows = [
        row(1, session_start_ms, 1),
        row(1, next_hour_ms, 1),
        row(2, next_hour_ms, 1),
        row(3, next_hour_ms + 1, 1),
    ]
    peaks_df = traffic.peak_concurrent_players(make_log(spark, rows))
    assert collect_sorted(peaks_df) == [
        (T0, 1, session_start_ms),
        (next_hour_ms, 2, next_hour_ms),
    ]


def test_quality_profile_counts_each_issue_at_boundary_values(spark):
    rows = [row(1, T0, 1, stored_ms=T0 + HOUR), row(1, T0, 1, stored_ms=T0 + HOUR + 1)]
    rows += [row(2, T0 + 1, 77, stored_ms=T0), row(None, None, None)]
    log_types_df = make_table(spark, LOG_TYPE_SCHEMA, [(1,)])
    profiles_df = make_table(spark, PROFILE_SCHEMA, [(1,)])
    quality_df = traffic.log_quality_profile(
        make_log(spark, rows), log_types_df, profiles_df
    )
    assert collect_sorted(quality_df) == [(DATES[0], 4, *[1] * 8)]


def test_funnel_by_segment_normalizes_channel_names(spark):
    profiles_df = make_table(
        spark, PROFILE_SCHEMA, [(0, " Ads", "phone"), (1, "ads ", ""), (2, " ")]
    )
    totals_df = breakdowns.funnel_by_segment(
        players(spark, [2010, 1], [7], [1], [1]), profiles_df
    )
    assert collect_sorted(totals_df.where("step_no = 1").drop("step_no")) == [
        ("channel", None, 2, 1.0),
        ("channel", "ads", 1, 0.5),
        ("platform", None, 2, 2 / 3),
        ("platform", "phone", 1, 1.0),
        ("tenure", "known", 2, 2 / 3),
        ("tenure", "new", 1, 1.0),
    ]


def test_funnel_by_entry_normalizes_map_names(spark):
    map_pings = [
        ("Moor", 50),
        ("moor ", 99),
        ("moor", 100),
        ("雾岛 ", 0),
        ("雾岛", 49),
        ("", 0),
    ]
    payloads = [f'{{"map": "{name}", "ping": {ping}}}' for name, ping in map_pings] + [
        '{"ping": 1}'
    ]
    log_df = make_log(
        spark, [row(n, T0, 1, extra=payload) for n, payload in enumerate(payloads)]
    )
    totals_df = breakdowns.funnel_by_entry(log_df).where("step_no = 1")
    assert collect_sorted(totals_df, "map", "ping_from", "player_days") == [
        (None, 0, 2),
        ("moor", 50, 2),
        ("moor", 100, 1),
        ("雾岛", 0, 2),
    ]


def test_experiment_lift_is_weighted_by_player_not_player_day(spark):
    rows = (
        make_player_events(0, FULL_GAME_CODES)
        + make_player_events(0, [1], start=T0 + DAY)
        + make_player_events(1, [1])
    )
    log_df = make_log(
        spark,
        rows
        + make_player_events(2, FULL_GAME_CODES)
        + make_player_events(3, FULL_GAME_CODES),
    )
    profile_rows = [(n, None, None, "control" if n < 2 else "trial") for n in range(4)]
    lift_df = breakdowns.funnel_experiment_lift(
        log_df, make_table(spark, PROFILE_SCHEMA, profile_rows)
    )
    assert collect_sorted(lift_df) == [
        ("control", 2, 0.25, 0, 0),
        ("trial", 2, 1, 0.75, pytest.approx(3)),
    ]


def test_new_user_path_covers_six_events_after_first_registration(spark):
    common_prefix = [2010, 1, 2010, 2, 3, 4, 5]
    log_df = players(spark, [7, *common_prefix, 8], [*common_prefix, 9], [2010], [1])
    assert collect_sorted(flow.top_new_user_paths(log_df)) == [
        (1, "1>2010>2>3>4>5", 2),
        (2, "", 1),
    ]


def test_configured_funnels_track_depth_independently(spark):
    specs = {"match": MATCH_FLOW.first_steps(2), "shop": FunnelSpec(((2,), (1,)))}
    totals_df = rule_tables.configured_funnel_totals(specs, players(spark, [1, 2], [2]))
    assert collect_sorted(totals_df.drop("log_day")) == [
        ("match", 1, 1),
        ("match", 2, 1),
        ("shop", 1, 2),
        ("shop", 2, 0),
    ]


def test_game_count_is_uncapped_but_flag_vector_is_capped_at_five_games(spark):
    log_df = players(spark, FULL_GAME_CODES * 7, [*FULL_GAME_CODES, 1, 2, 6], [7])
    assert collect_sorted(funnel.games_per_day_distribution(log_df)) == [
        (DATES[0], n, 1) for n in (0, 1, 7)
    ]
    flag_sums = [
        total for _, _, total in collect_sorted(funnel.flag_vector_sums(log_df))
    ]
    assert (
        flag_sums
        == [2] * 5 + [0] * 5 + [2, 1, 1, 1, 1] + [0] * 5 + ([1] * 5 + [0] * 5) * 3
    )


def test_events_are_classified_by_funnel_rule(spark):
    classified_df = classify_events(players(spark, [None, 1, 3, 6, 7]), MATCH_FLOW)
    assert collect_sorted(classified_df, "logtype", "step_index", "cancel_to") == [
        (None, None, None),
        (1, 0, None),
        (3, 1, None),
        (6, 4, 1),
        (7, None, None),
    ]


def test_window_summary_includes_empty_day_and_excludes_end_bound(spark):
    log_df = visits(
        spark, (1, 0, 2010), (1, 0, 2010), (None, 0, 6), (1, 2, 1), (1, 3, 1)
    )
    summary_rows = collect_sorted(
        windows.transposed_window_summary(log_df, STANDARD_WINDOW)
    )
    assert {name: values for name, *values in summary_rows} == {
        "log_day": ["20171118", "20171119", "20171120"],
        "n_rows": ["3", "0", "1"],
        "n_players": ["2", "0", "1"],
        "new_users": ["1", "0", "0"],
        "cancel_rows": ["1", "0", "0"],
    }


def test_tied_timestamps_share_rank_and_leave_gap(spark):
    timestamps = [T0 - 1, T0, T0, T0 + DAY, T0 + 3 * DAY, T0 + 3 * DAY + 1, None]
    ranked_df = windows.windowed_log(
        make_log(spark, [row(1, t, 1) for t in timestamps]), STANDARD_WINDOW
    )
    assert collect_sorted(ranked_df, "dayid", "time_rank") == [
        (1, 1),
        (1, 1),
        (2, 3),
        (4, 4),
    ]


def test_request_window_bounds_are_inclusive(spark):
    start_ms = T0 - 8 * HOUR
    timestamps = [
        start_ms - 1,
        start_ms,
        start_ms,
        start_ms + 3 * DAY,
        start_ms + 3 * DAY + 1,
    ]
    schema = "request_id bigint, start_date string, time_zone string"
    requests_df = make_table(
        spark, schema, [(1, "20171118", "Asia/Shanghai"), (2, "20180101", None)]
    )
    counts_df = requests.start_date_windows(
        requests_df, make_log(spark, [row(1, t, 1) for t in timestamps])
    )
    assert collect_sorted(counts_df, "request_id", "window_rows") == [(1, 3), (2, 0)]


def test_ledger_accepts_positive_integer_amounts_and_quarantines_invalid_rows(
    spark, tmp_path
):
    invalid_inputs = ['"5"', "5.0", "5e0", "0", "2147483648", "null", "true", "[5]"]
    invalid_inputs = [f'{{"gems": {amount}}}' for amount in invalid_inputs]
    invalid_inputs += [
        None,
        "",
        '{"gems": 5',
        '{"gems": 5} x',
        '[{"gems": 5}]',
        '{"a": {"gems": 5}}',
    ]
    invalid_inputs += ['{"gems": 5}, 1', "{'gems': 5}", '{"Gems": 5}']
    valid_payload = ' {"gems": 2147483647}\n'
    rows = [
        row(1, T0, 3003, n, extra=payload)
        for n, payload in enumerate([valid_payload, *invalid_inputs])
    ]
    rows += [
        row(None, T0, 3003, extra=valid_payload),
        row(1, None, 3003, extra=valid_payload),
    ]
    ledger_df = payments.write_ledger(make_log(spark, rows), str(tmp_path))
    assert collect_sorted(ledger_df) == [(1, T0, 0, 2**31 - 1, DATES[0])]
    quarantine_df = SnapshotTable(spark, str(tmp_path / "quarantine")).read()
    expected = {
        ("no_player", valid_payload),
        ("no_time", valid_payload),
        *[("bad_amount", payload) for payload in invalid_inputs],
    }
    assert set(collect_sorted(quarantine_df, "reason", "extra")) == expected


def test_lifetime_value_counts_payments_from_first_registration_day(spark, tmp_path):
    def make_payment(player_uid, day, gems):
        return row(player_uid, T0 + day * DAY, 3003, extra=f'{{"gems": {gems}}}')

    rows = [
        row(n, T0 + day * DAY + HOUR, 2010)
        for n, day in [(1, 1), (1, 2), (2, 1), (3, 4)]
    ]
    rows += [
        make_payment(1, 0, 99),
        make_payment(1, 1, 10),
        make_payment(1, 1, 12),
        make_payment(1, 3, 20),
        make_payment(2, 3, 30),
    ]
    log_df = make_log(spark, [*rows, make_payment(4, 1, 99)])
    ledger_df = payments.write_ledger(log_df, str(tmp_path))
    assert ledger_df.count() == 5
    assert collect_sorted(
        payments.compute_cohort_lifetime_value(log_df, ledger_df)
    ) == [
        (DATES[1], 0, 2, 1, 10, 1, 5.0),
        (DATES[1], 2, 2, 2, 50, 2, 30.0),
        (DATES[4], 0, 1, 0, 0, 0, 0.0),
    ]


def test_client_version_is_forward_filled_until_next_change(spark, either_way):
    def make_version_event(time_ms, version):
        return row(1, time_ms, 2001, extra=f'{{"ver": {version}}}')

    later_ms = T0 + 5 * DAY
    rows = [
        row(1, T0, 9001),
        make_version_event(T0 + 1, '"b"'),
        make_version_event(T0 + 1, '"a"'),
        row(1, T0 + 1, 2001),
    ]
    rows += [
        make_version_event(T0 + 2, '""'),
        make_version_event(T0 + 3, "7"),
        make_version_event(T0 + 4, '"a"'),
    ]
    rows += [
        *make_player_events(1, [1] * 30 + [9001], start=later_ms) * 2,
        make_version_event(later_ms + HOUR, '"c"'),
    ]
    log_df = make_log(spark, [*rows, make_version_event(later_ms + 2 * HOUR, '"a"')])
    assert collect_sorted(versions.compute_client_version_health(log_df)) == [
        (DATES[0], None, 1, 1, 1, 1, 0.0),
        (DATES[0], "a", 4, 1, 0, 0, 1.0),
        (DATES[5], "a", 32, 1, 1, 1, 0.0),
        (DATES[5], "c", 1, 1, 0, 0, 1.0),
    ]
    assert collect_sorted(
        versions.build_version_history(log_df), "start_ms", "end_ms", "client_version"
    ) == [
        (T0 + 1, later_ms + HOUR, "a"),
        (later_ms + HOUR, later_ms + 2 * HOUR, "c"),
        (later_ms + 2 * HOUR, None, "a"),
    ]


def test_version_job_handles_incomplete_and_duplicate_rows(spark, either_way, tmp_path):
    def make_version_event(player_uid, time_ms, version, code=2001, event_id=0):
        return row(player_uid, time_ms, code, event_id, extra=f'{{"ver": "{version}"}}')

    out_of_range_ms = 2**62
    rows = [
        make_version_event(None, T0, "x"),
        make_version_event(1, None, "x"),
        make_version_event(1, T0, "x", code=None),
    ]
    rows += [
        make_version_event(1, T0, "a", event_id=None),
        make_version_event(1, T0, "b"),
        make_version_event(1, T0, "a", 2010),
    ]
    rows += [
        row(1, T0 + 1, 2001),
        make_version_event(1, T0 + 1, "c"),
        make_version_event(1, T0 + 1, "b"),
    ] * 10
    rows += [
        *make_player_events(1, [1] * 20 + [9001] * 2, start=T0 + DAY),
        make_version_event(1, T0 + DAY + HOUR, "b"),
    ]
    rows += [
        make_version_event(2, T0, "x", code=9001),
        row(2, T0, 2001, extra='{"ver": "x"'),
    ]
    rows += [make_version_event(3, out_of_range_ms, "d")]
    write_log(tmp_path / "common_log.parquet", rows * 2)
    output_path = str(tmp_path / "history")
    assert collect_sorted(
        versions.run_client_version_health(spark, str(tmp_path), output_path)
    ) == [
        (None, "d", 1, 1, 0, 0, 1.0),
        (DATES[0], None, 2, 1, 1, 1, 0.0),
        (DATES[0], "a", 2, 1, 0, 0, 1.0),
        (DATES[0], "b", 2, 1, 0, 0, 1.0),
        (DATES[1], "b", 23, 1, 2, 1, 0.0),
    ]
    assert collect_sorted(SnapshotTable(spark, output_path).read()) == [
        (1, "a", T0, None, T0, 0),
        (1, "a", T0, 0, T0 + 1, 0),
        (1, "b", T0, 0, T0, 0),
        (1, "b", T0 + 1, 0, None, None),
        (3, "d", out_of_range_ms, 0, None, None),
    ]
