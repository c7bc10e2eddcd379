"""Tests for streaming tables with late data, out-of-order batches and crash recovery."""

import pytest
from pyspark.errors import StreamingQueryException

from playtrail.sources import tables
from playtrail.streaming import results_sql
from playtrail.streaming.activation import NewUserActivation
from playtrail.streaming.funnel import FunnelDepths
from playtrail.streaming.hourly import HourlyActivity
from playtrail.streaming.ingest import LogIngest
from playtrail.streaming.live_table import read_event_stream
from playtrail.streaming.sessions import PlayerSessions
from playtrail.streaming.stalls import StalledSteps
from tests.awkward_tables import make_edge_case_log
from tests.support import (
    DAY,
    HOUR,
    MINUTE,
    T0,
    assert_matches_sql,
    make_player_events,
    recorded_work,
    row,
    collect_sorted,
    write_log,
)

FINAL_TABLE_QUERIES = {
    LogIngest: results_sql.INGESTED_EVENTS,
    FunnelDepths: results_sql.FUNNEL_DEPTHS,
    HourlyActivity: results_sql.HOURLY_ACTIVITY,
    NewUserActivation: results_sql.NEW_USER_ACTIVATION,
    PlayerSessions: results_sql.PLAYER_SESSIONS,
    StalledSteps: results_sql.STALLED_STEPS,
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that appends a batch, runs the job once and returns its output table."""
    source_dir = tmp_path / "source"

    def run_batch(job, *rows):
        write_log(source_dir / f"{len(list(source_dir.glob('*')))}.parquet", list(rows))
        return job.catch_up(read_event_stream(spark, str(source_dir)))

    return run_batch


@pytest.mark.parametrize("kind", FINAL_TABLE_QUERIES)
def test_matches_sql_after_unordered_batches_merge_and_crash(
    spark, tmp_path, monkeypatch, kind
):
    monkeypatch.setattr(tables, "BATCHES_PER_MERGE", 2)
    rows = make_edge_case_log(seed=2)
    source_dir = tmp_path / "common_log.parquet"
    for file_index in range(3):
        write_log(source_dir / f"{file_index}.parquet", rows[file_index::3])
    stream_df = read_event_stream(spark, str(source_dir), files_per_batch=1)

    class CrashingJob(kind):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped before the progress was recorded")

    with pytest.raises(StreamingQueryException, match="stopped before"):
        CrashingJob(spark, str(tmp_path / "live")).catch_up(stream_df)
    restarted_job = kind(spark, str(tmp_path / "live"))
    result_df = restarted_job.catch_up(stream_df)
    if kind is LogIngest:
        result_df = result_df.select(
            "player_uid", "time_ms", "event_id", "logtype", "log_day"
        )
        assert (
            restarted_job.quarantine.read().count()
            == sum(r["time_ms"] is None for r in rows)
            > 0
        )
    assert_matches_sql(result_df, FINAL_TABLE_QUERIES[kind], tmp_path)


def test_history_replay_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        sessions_df = PlayerSessions.from_history(spark, awkward_dir, str(tmp_path))
        assert_matches_sql(sessions_df, results_sql.PLAYER_SESSIONS, awkward_dir)


def test_late_event_merges_sessions_across_midnight(spark, tmp_path, deliver):
    job = PlayerSessions(spark, str(tmp_path / "live"))
    start_ms = T0 - 30 * MINUTE
    end_ms = T0 + 30 * MINUTE
    assert deliver(job, row(1, start_ms, 1), row(1, end_ms, 1)).count() == 2
    assert collect_sorted(deliver(job, row(1, T0, None))) == [(1, start_ms, end_ms, 3)]


def test_out_of_order_follow_up_retracts_or_suppresses_stall_alert(
    spark, tmp_path, deliver
):
    job = StalledSteps(spark, str(tmp_path / "live"))
    queued_ms = T0 - 2 * MINUTE
    assert collect_sorted(deliver(job, row(1, queued_ms, 2), row(2, T0, 6))) == [
        (1, queued_ms, 0, 2)
    ]
    assert deliver(job, row(1, T0, 4)).isEmpty()
    alerts_df = deliver(job, row(2, queued_ms, 3), row(2, queued_ms - 1, 3))
    assert collect_sorted(alerts_df) == [(2, queued_ms - 1, 0, 3)]


def test_late_registration_shifts_activation_window(spark, tmp_path, deliver):
    def collect_activation_times(df):
        return collect_sorted(df, "new_user_ms", "activated_ms")

    job = NewUserActivation(spark, str(tmp_path / "live"))
    game_result_ms = T0 + DAY + HOUR
    assert deliver(job, row(1, game_result_ms, 9)).isEmpty()
    assert collect_activation_times(deliver(job, row(1, T0 + HOUR, 2010))) == [
        (T0 + HOUR, game_result_ms)
    ]
    assert collect_activation_times(deliver(job, row(1, T0, 2010))) == [(T0, None)]


def test_late_events_and_extreme_timestamps_are_bucketed_by_event_hour(
    spark, tmp_path, deliver
):
    job = HourlyActivity(spark, str(tmp_path / "live"))
    time_ns, min_long = T0 * 10**6, -(2**63)
    deliver(job, row(1, T0, 1), row(None, T0, 2010), row(1, time_ns + 1, 1))
    late_rows = [row(1, T0, 2010), row(None, T0, 2010), row(2, T0 + HOUR - 1, None)]
    hourly_df = deliver(job, *late_rows, row(1, time_ns, 1), row(1, min_long, 1))
    assert collect_sorted(hourly_df) == [
        (min_long, 1, 1, 0),
        (T0, 5, 3, 2),
        (time_ns, 2, 1, 0),
    ]
    assert not (tmp_path / "live" / "progress" / "state").exists()


def test_hourly_counts_recover_from_crash_between_table_writes(
    spark, tmp_path, deliver
):
    def fail_upsert(*_):
        raise RuntimeError("stopped before the visits were stored")

    failing_job, restarted_job = (
        HourlyActivity(spark, str(tmp_path / "live")) for _ in range(2)
    )
    failing_job.visits.upsert = fail_upsert
    with pytest.raises(StreamingQueryException, match="stopped before"):
        deliver(failing_job, row(1, T0, 2010))
    assert collect_sorted(deliver(restarted_job, row(1, T0, 2010))) == [(T0, 2, 1, 1)]


def test_hourly_activity_preaggregates_skewed_player_before_shuffle(
    spark, tmp_path, deliver
):
    with recorded_work(spark) as metrics:
        deliver(
            HourlyActivity(spark, str(tmp_path / "live")),
            *make_player_events(1, [1] * 3000),
        )
    assert metrics.rows_shuffled < 50


@pytest.mark.parametrize("kind", FINAL_TABLE_QUERIES)
def test_small_batch_does_not_shuffle_history(spark, tmp_path, deliver, kind):
    job = kind(spark, str(tmp_path / "live"))
    codes = [2010, 1, 2, 4, 9, 2]
    deliver(
        job,
        *[
            r
            for n in range(2000)
            for r in make_player_events(n, codes, start=T0 + n % 2 * DAY)
        ],
    )
    with recorded_work(spark) as metrics:
        deliver(job, *make_player_events(0, codes, start=T0 + 1))
    assert 0 < metrics.rows_shuffled < 100
