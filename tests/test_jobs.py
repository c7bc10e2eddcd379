"""Test batch job output, recovery after interruption, and idempotency."""

import csv
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from playtrail.jobs import compaction, dumps, exports, results_sql
from playtrail.jobs.backfill import ReportBackfill
from playtrail.jobs.funnel_report import write_funnel_report
from playtrail.jobs.player_summary import PlayerSummary
from playtrail.sources.parquet import read_log, read_table
from playtrail.sources.tables import SnapshotTable
from playtrail.window import STANDARD_WINDOW
from tests.support import (
    DAY,
    T0,
    as_exported,
    assert_matches_sql,
    sort_rows,
    make_log,
    get_physical_plan,
    make_player_events,
    read_records,
    recorded_work,
    row,
    collect_sorted,
    settings,
)


def read_csv_part_lines(export_dir):
    """Return the parsed rows of each CSV part file in an export directory."""
    parts = sorted(Path(export_dir).glob("*.csv"))
    return [list(csv.reader(part.read_text("gb2312").splitlines())) for part in parts]


def flags(depth):
    return "[" + ",".join("1" * depth + "0" * (50 - depth)) + "]"


def test_report_has_one_row_per_player_active_on_start_day(spark, tmp_path):
    log = make_log(
        spark,
        make_player_events(1, [1, 2, 4])
        + make_player_events(None, [7])
        + make_player_events(3, [1], start=T0 + DAY),
    )
    path = write_funnel_report(log, STANDARD_WINDOW, f"{tmp_path}/")
    assert re.fullmatch(rf"{tmp_path}/\d{{8}}_\d{{6}}_job_result_from_{T0}\.csv", path)
    ((header, *lines),) = read_csv_part_lines(path)
    assert header == ["player_uid", "depth", "flags"]
    assert sorted(lines) == [["", "0", flags(0)], ["1", "3", flags(3)]]


def test_empty_report_contains_only_header(spark, tmp_path):
    path = write_funnel_report(make_log(spark, []), STANDARD_WINDOW, str(tmp_path))
    assert read_csv_part_lines(path) == [[["player_uid", "depth", "flags"]]]


def test_transposed_report_orders_players_by_timeline(spark, tmp_path):
    rows = [row(1, T0 + 5, 1), row(2, T0 + 3, 1), row(2, T0 + 9, 2), row(3, T0 + 3, 1)]
    log = make_log(spark, rows)
    path = write_funnel_report(
        log, STANDARD_WINDOW, str(tmp_path), "wide.csv", transposed=True
    )
    ((ids, vectors),) = read_csv_part_lines(path)
    assert ids == ["player_uid", "3", "2", "1", *[""] * 47]
    assert vectors == ["flags", flags(1), flags(2), flags(1), *[""] * 47]


def test_named_log_export_round_trips_within_gb2312_limits(
    spark, awkward_dir, either_way
):
    profiles = read_records(awkward_dir, "player_profiles")
    nicknames = {r["player_uid"]: r["nickname"] for r in profiles}
    type_names = {
        r["logtype"]: r["type_name"] for r in read_records(awkward_dir, "log_types")
    }

    def to_export_row(r):
        text_fields = (
            nicknames.get(r["player_uid"]),
            type_names.get(r["logtype"]),
            r["extra"],
        )
        return (
            r["time_ms"],
            r["player_uid"],
            r["event_id"],
            *map(as_exported, text_fields),
        )

    expected = sort_rows(map(to_export_row, read_records(awkward_dir)))
    assert collect_sorted(exports.run_named_log_export(spark, awkward_dir)) == expected


def test_dropout_export_writes_audience_with_headers(spark, sample_dir, tmp_path):
    audience_df = exports.run_dropout_audience_export(
        spark, sample_dir, output=str(tmp_path)
    )
    parts = read_csv_part_lines(tmp_path / "dropouts_20171118.csv")
    assert all(
        part[0] == ["player_uid", "depth", "is_new", "channel"] for part in parts
    )
    written_rows = [(int(line[0]), line[3]) for part in parts for line in part[1:]]
    assert sorted(written_rows) == collect_sorted(
        audience_df.fillna(""), "player_uid", "channel"
    )


def test_interrupted_backfill_resumes_without_rerunning_completed_reports(
    spark, awkward_dir, tmp_path, monkeypatch
):
    requests_df = read_table(spark, awkward_dir, "run_requests")
    log = read_log(spark, awkward_dir)
    interrupted_job = ReportBackfill(spark, str(tmp_path))
    original_append = interrupted_job.finished.append

    def append_once_then_fail(rows):
        if interrupted_job.finished.exists():
            raise InterruptedError
        original_append(rows)

    monkeypatch.setattr(interrupted_job.finished, "append", append_once_then_fail)
    with pytest.raises(InterruptedError):
        interrupted_job.run(requests_df, log, requests_per_pass=6)
    completed_before_resume = collect_sorted(interrupted_job.finished.read())
    assert len(completed_before_resume) == 6

    resumed_job = ReportBackfill(spark, str(tmp_path))
    resumed_job.run(requests_df, log, requests_per_pass=6)
    assert_matches_sql(
        resumed_job.read().drop("flags"), results_sql.REQUESTED_REPORTS, awkward_dir
    )
    completed = collect_sorted(resumed_job.finished.read())
    assert len(completed) == 12 and set(completed_before_resume) < set(completed)
    for request_id, pass_name in completed:
        first_part, *_ = read_csv_part_lines(
            tmp_path / "reports" / pass_name / f"request_id={request_id}"
        )
        assert first_part[0] == ["player_uid", "depth", "flags"]
    reasons = Counter(
        request.reason for request in resumed_job.rejected.read().collect()
    )
    assert reasons == {"bad_date": 9, "bad_zone": 6}


def test_compaction_partitions_by_day_and_enables_pruning(spark, tmp_path):
    rows = [row(1, T0, 1), row(1, T0, 1), row(1, None, 1), row(1, T0 + 9 * DAY, 1)]
    compaction.compact_log(
        make_log(spark, make_player_events(5, [1, 2])), str(tmp_path)
    )
    compacted_df = compaction.compact_log(make_log(spark, rows), str(tmp_path))
    assert collect_sorted(compacted_df, "time_ms", "copies") == [
        (None, 1),
        (T0, 2),
        (T0 + 9 * DAY, 1),
    ]
    partition_dirs = Path(SnapshotTable(spark, str(tmp_path)).location()).glob(
        "log_day=*"
    )
    days = sorted(path.name.removeprefix("log_day=") for path in partition_dirs)
    assert days == ["2017-11-18", "2017-11-27", "__HIVE_DEFAULT_PARTITION__"]
    assert re.search(
        r"PartitionFilters: .*<= 2017-11-21",
        get_physical_plan(STANDARD_WINDOW.rows(compacted_df)),
    )


def test_compaction_splits_large_partition_across_tasks(spark, tmp_path):
    payload = F.sha2(F.col("id").cast("string"), 256)
    log = spark.range(20_000).withColumns(
        {
            **dict.fromkeys(
                ["time_ms", "stored_ms", "player_uid", "logtype"], F.lit(T0)
            ),
            **dict.fromkeys(["extra", "device_id"], payload),
            "event_id": F.col("id"),
        }
    )
    partition_size_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k",
    }
    with settings(spark, partition_size_conf):
        assert len(compaction.compact_log(log, str(tmp_path)).inputFiles()) >= 4


def test_compaction_does_not_publish_on_row_count_mismatch(
    spark, tmp_path, monkeypatch
):
    log = make_log(spark, make_player_events(1, [1, 2, 4]))
    compaction.compact_log(log, str(tmp_path))
    deduplicate = compaction.first_deliveries
    monkeypatch.setattr(
        compaction, "first_deliveries", lambda df: deduplicate(df).limit(2)
    )
    with pytest.raises(compaction.RowCountMismatch):
        compaction.compact_log(log, str(tmp_path))
    assert SnapshotTable(spark, str(tmp_path)).read().count() == 3


def test_reloading_dump_appends_only_new_lines(spark, awkward_dir, tmp_path):
    lines_df = read_table(spark, awkward_dir, "log_dump_lines")
    dumps.load_dump(lines_df.where("file_name = 'gate0.tsv'"), str(tmp_path))
    loaded_df = dumps.load_dump(lines_df, str(tmp_path))
    assert_matches_sql(loaded_df, results_sql.PARSED_DUMP_LINES, awkward_dir)
    invalid_df = (
        loaded_df.where("status != 'ok'")
        .select("line_id", "status")
        .join(lines_df, "line_id")
    )
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "quarantine")), *invalid_df.columns
    ) == collect_sorted(invalid_df)


def test_partial_merge_completes_without_rewriting_existing_files(
    spark, awkward_dir, tmp_path
):
    log = read_log(spark, awkward_dir)
    lines_df = read_table(spark, awkward_dir, "log_dump_lines")
    dumps.merge_dump(
        log.where(F.col("time_ms") < T0 + DAY), lines_df.limit(0), str(tmp_path)
    )
    existing_files = {file: file.read_bytes() for file in tmp_path.rglob("*.parquet")}
    for _ in range(2):
        merged_df = dumps.merge_dump(log, lines_df, str(tmp_path))
        assert_matches_sql(
            merged_df.drop("log_day"), results_sql.MERGED_EVENTS, awkward_dir
        )
    assert existing_files and all(
        file.read_bytes() == content for file, content in existing_files.items()
    )


def test_player_summary_applies_each_load_exactly_once(spark, tmp_path):
    first_load = [
        row(1, T0 + 5, 1),
        row(1, T0 + 5, 1),
        row(None, T0, 1),
        row(1, None, 1),
    ]
    second_load = [row(1, T0 + 2, 2010, stored_ms=T0 + DAY), row(2, T0 + DAY, 1)]
    PlayerSummary(spark, str(tmp_path)).catch_up(make_log(spark, first_load))

    restarted_job = PlayerSummary(spark, str(tmp_path))
    assert collect_sorted(restarted_job.read()) == [(1, T0 + 5, T0 + 5, None, 1, 2)]
    restarted_job.catch_up(make_log(spark, first_load + second_load))
    restarted_job.apply_loads(make_log(spark, first_load))
    restarted_job.catch_up(make_log(spark, first_load + second_load))
    expected = [(1, T0 + 2, T0 + 5, T0 + 2, 1, 3), (2, T0 + DAY, T0 + DAY, None, 1, 1)]
    assert collect_sorted(restarted_job.read()) == expected


def test_next_run_completes_partially_loaded_day(spark, tmp_path):
    rows = make_player_events(1, [1, 2, 4])
    summary = PlayerSummary(spark, str(tmp_path))
    summary.catch_up(make_log(spark, rows[:2]))
    summary.catch_up(make_log(spark, rows))
    assert collect_sorted(summary.read()) == [(1, T0, T0 + 2000, None, 1, 3)]
    with pytest.raises(ValueError, match="too late"):
        summary.apply_loads(make_log(spark, [row(2, T0 - DAY, 1)]))


def test_late_row_at_high_watermark_is_counted_once(spark, tmp_path):
    first_load = [row(1, T0 + 5, 1)]
    summary = PlayerSummary(spark, str(tmp_path))
    summary.catch_up(make_log(spark, first_load))
    for _ in range(2):
        summary.catch_up(
            make_log(spark, [*first_load * 2, row(2, T0 + 5, 1), row(3, T0 + 9, 1)])
        )
        assert collect_sorted(summary.read(), "player_uid", "n_rows") == [
            (1, 2),
            (2, 1),
            (3, 1),
        ]


def test_small_load_does_not_shuffle_unaffected_players(spark, tmp_path):
    summary = PlayerSummary(spark, str(tmp_path))
    summary.apply_loads(make_log(spark, [row(player, T0, 1) for player in range(3000)]))
    with recorded_work(spark) as metrics:
        summary.apply_loads(make_log(spark, [row(1, T0 + DAY, 1)]))
    assert 0 < metrics.rows_shuffled < 30
