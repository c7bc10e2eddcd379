"""Tests for closed-account erasure: physical deletion, the erasure report and retries."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from playtrail.jobs import erasure
from playtrail.jobs.compaction import RowCountMismatch
from playtrail.jobs.erasure import ErasableLog, StaleVersionsError
from playtrail.sources import tables
from tests.support import DAY, T0, sort_rows, make_log, make_table, row, collect_sorted

RETAINED_ROWS = [(1, T0), (1, T0), (None, T0), (1, None)]
ERASED_ROWS = [(2, T0), (2, T0), (2, None), (3, T0 + DAY)]
EXPECTED_ERASURE_REPORT = [
    (None, 2, 1, 1),
    (date(2017, 11, 18), 5, 2, 3),
    (date(2017, 11, 19), 1, 1, 0),
]


@pytest.fixture
def stored(spark, tmp_path):
    log = ErasableLog(spark, str(tmp_path))
    log.store(
        make_log(
            spark,
            [row(player, time, None) for player, time in RETAINED_ROWS + ERASED_ROWS],
        )
    )
    return log


def make_profiles(spark, *players):
    return make_table(
        spark, "player_uid bigint, nickname string", [(n, None) for n in players]
    )


def read_rows_from_all_files(table_dir):
    files = (
        pq.ParquetFile(file).read() for file in (table_dir / "data").rglob("*.parquet")
    )
    return sort_rows(
        (r["player_uid"], r["time_ms"]) for file in files for r in file.to_pylist()
    )


def test_erasure_removes_rows_from_all_files_and_is_idempotent(
    spark, stored, tmp_path, either_way
):
    stored.erase_closed_accounts(make_profiles(spark, 1, 1, 4, None))
    files = set(tmp_path.rglob("*"))
    stored.erase_closed_accounts(make_profiles(spark, 1))
    assert set(tmp_path.rglob("*")) == files
    assert read_rows_from_all_files(tmp_path) == sort_rows(RETAINED_ROWS)
    assert collect_sorted(stored.receipt()) == EXPECTED_ERASURE_REPORT


def test_writes_only_erasure_report_when_no_accounts_are_closed(spark, stored):
    location = stored.table.location()
    stored.erase_closed_accounts(make_profiles(spark, 1, 2, 3))
    assert stored.table.location() == location
    assert collect_sorted(stored.receipt()) == [
        (day, n, 0, n) for day, n, _, _ in EXPECTED_ERASURE_REPORT
    ]


@pytest.mark.parametrize(
    "step",
    [(tables, "create_file"), (tables.ErasableTable, "remove_own_old_versions")],
    ids=["before the commit", "after the commit"],
)
def test_interrupted_erasure_can_be_retried(spark, stored, tmp_path, monkeypatch, step):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(*step, interrupt)
        stored.erase_closed_accounts(make_profiles(spark, 1))
    stored.erase_closed_accounts(make_profiles(spark, 1))
    assert collect_sorted(stored.table.read(), "player_uid", "time_ms") == sort_rows(
        RETAINED_ROWS
    )
    assert read_rows_from_all_files(tmp_path) == sort_rows(RETAINED_ROWS)
    assert collect_sorted(stored.receipt()) == EXPECTED_ERASURE_REPORT


def test_rewrite_is_not_committed_on_row_count_mismatch(spark, stored, monkeypatch):
    monkeypatch.setattr(
        erasure, "join_lookup", lambda df, *_: df.where("player_uid = 1")
    )
    with pytest.raises(RowCountMismatch):
        stored.erase_closed_accounts(make_profiles(spark, 1))
    assert collect_sorted(stored.table.read(), "player_uid", "time_ms") == sort_rows(
        RETAINED_ROWS + ERASED_ROWS
    )


def test_stale_version_from_previous_run_is_reported_but_not_deleted(
    spark, stored, tmp_path
):
    stale_location = stored.table.location()
    reopened_log = ErasableLog(spark, str(tmp_path))
    with pytest.raises(StaleVersionsError) as exc_info:
        reopened_log.erase_closed_accounts(make_profiles(spark, 1))
    assert exc_info.value.folders == [stale_location]
    assert spark.read.parquet(stale_location).count() == len(
        RETAINED_ROWS + ERASED_ROWS
    )
    assert collect_sorted(
        reopened_log.table.read(), "player_uid", "time_ms"
    ) == sort_rows(RETAINED_ROWS)
