"""Tests for analysis window bounds, day IDs and named SQL views."""

import pytest
from pyspark.sql import functions as F

from playtrail import AnalysisWindow
from playtrail.functions.times import zone_names
from playtrail.plans.requests import resolve_request_windows
from playtrail.plans.views import sql_over_views
from playtrail.plans.windows import active_players, new_users, window_counts
from playtrail.window import STANDARD_WINDOW
from tests.support import DAY, HOUR, T0, make_log, make_table, row, collect_sorted

REQUEST_SCHEMA = "request_id bigint, start_date string, time_zone string"


def test_window_bounds_are_inclusive(spark):
    offsets = [-1, 0, DAY - 1, DAY, 3 * DAY - 1, 3 * DAY, 3 * DAY + 1]
    log_df = make_log(
        spark, [row(1, T0 + offset, 1) for offset in offsets] + [row(1, None, 1)]
    )
    windowed_df = STANDARD_WINDOW.rows(log_df)
    assert windowed_df.columns == ["dayid", *log_df.columns]
    expected = [(0, 1), (DAY - 1, 1), (DAY, 2), (3 * DAY - 1, 3), (3 * DAY, 4)]
    assert collect_sorted(windowed_df, F.col("time_ms") - T0, "dayid") == expected
    for dayid in STANDARD_WINDOW.day_ids:
        day_df = windowed_df.where(F.col("dayid") == dayid)
        assert collect_sorted(
            STANDARD_WINDOW.day_rows(log_df, dayid)
        ) == collect_sorted(day_df)


@pytest.mark.parametrize(
    "start, zone, start_ms, hours, last_dayid",
    [
        ("20171118", "UTC", 1510963200000, 72, 4),
        ("20171118", "Asia/Shanghai", 1510934400000, 72, 4),
        ("20171105", "America/New_York", 1509854400000, 73, 4),
        ("20170312", "America/New_York", 1489294800000, 71, 3),
    ],
)
def test_bounds_respect_time_zone_and_dst(start, zone, start_ms, hours, last_dayid):
    window = AnalysisWindow.parse(start, zone)
    assert (window.start_ms, window.end_ms) == (start_ms, start_ms + hours * HOUR)
    assert window.day_ids[-1] == last_dayid


@pytest.mark.parametrize(
    "start, zone",
    [
        ("20171332", "UTC"),
        ("2017118", "UTC"),
        ("20171118\n", "UTC"),
        ("２０１７１１１８", "UTC"),
        ("20171118", "+08:00"),
        ("20171118", ""),
    ],
)
def test_parse_rejects_invalid_date_or_time_zone(start, zone):
    with pytest.raises(ValueError):
        AnalysisWindow.parse(start, zone)


def test_request_windows_match_parsed_windows_when_midnight_is_skipped_or_repeated(
    spark,
):
    cases = [
        ("20171015", "America/Sao_Paulo"),
        ("20171105", "America/Havana"),
        ("20111229", "Pacific/Apia"),
        ("20171118", "ROC"),
        ("20171118", "EST"),
        ("20171118", "Etc/GMT+8"),
    ]
    requests_df = make_table(
        spark, REQUEST_SCHEMA, [(n, *case) for n, case in enumerate(cases)]
    )
    expected = [
        (n, *[AnalysisWindow.parse(*case).midnight_ms(days) for days in (0, 1, 3)])
        for n, case in enumerate(cases)
    ]
    assert (
        collect_sorted(
            resolve_request_windows(requests_df), "request_id", "t0", "t1", "t3"
        )
        == expected
    )


def test_time_zone_unknown_to_jvm_is_flagged_as_bad_zone(spark, monkeypatch):
    monkeypatch.setattr(
        "playtrail.functions.times.zone_names", lambda: {"Asia/Next_Year"}
    )
    requests_df = make_table(spark, REQUEST_SCHEMA, [(0, "20171118", "Asia/Next_Year")])
    assert collect_sorted(resolve_request_windows(requests_df), "status", "t0") == [
        ("bad_zone", None)
    ]


def test_every_time_zone_is_resolved_or_flagged(spark):
    requests_df = make_table(
        spark, REQUEST_SCHEMA, [(0, "20171118", zone) for zone in zone_names()]
    )
    for window in resolve_request_windows(requests_df).collect():
        assert window.status == "bad_zone" or abs(window.t0 - T0) <= 14 * HOUR


def test_new_and_active_players(spark):
    rows = [
        row(1, T0, 2010),
        row(1, T0 + 1, 2010),
        row(2, T0 + DAY, 2010),
        row(None, T0, None),
    ]
    log_df = make_log(spark, rows + [row(3, T0 + 3 * DAY, 1), row(4, T0 - 1, 2010)])
    assert collect_sorted(new_users(log_df, STANDARD_WINDOW)) == [(1,)]
    assert collect_sorted(active_players(log_df, STANDARD_WINDOW)) == [
        (None,),
        (1,),
        (2,),
        (3,),
    ]
    expected_counts = [(0, 5, 4), (1, 3, 2), (2, 1, 1), (3, 0, 0), (4, 1, 1)]
    assert collect_sorted(window_counts(log_df, STANDARD_WINDOW)) == expected_counts


def test_sql_over_views_supports_parameters_chaining_and_reruns(spark):
    log_df = make_log(spark, [row(1, T0 + 5, 2010), row(2, T0 + DAY + 7, 77)])
    statements = {
        "firsts": "SELECT * FROM log3 NATURAL JOIN new_user WHERE logtype = :new_user_code",
        "delays": "SELECT player_uid, time_ms - :start_ms, :note FROM firsts",
    }
    sql_params = {"note": "it's bound"}
    first_run_df = sql_over_views(
        log_df, statements, STANDARD_WINDOW, parameters=sql_params
    )
    assert collect_sorted(first_run_df) == [(1, 5, "it's bound")]
    sql_over_views(log_df, statements, AnalysisWindow.parse("20171119"), 77, sql_params)
    assert collect_sorted(spark.table("delays")) == [(2, 7, "it's bound")]
