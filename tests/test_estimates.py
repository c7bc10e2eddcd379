"""Compare sketch estimates with exact counts on a log large enough to force approximation."""

from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playtrail.plans import estimates
from playtrail.sources.tables import SnapshotTable
from tests.support import DAY, T0, make_log, read_records, row, collect_sorted

N_ROWS = 800_000
DAYS = {offset: date(2017, 11, 18 + offset) for offset in (0, 1, 2, 5)}
HEAVY_HITTER_SHARES = {-1: 0.3, -2: 0.005, -3: 0.0039}


@pytest.fixture(scope="module")
def large(tmp_path_factory):
    rng = np.random.default_rng(0)
    player_ids = rng.integers(0, 300_000, N_ROWS)
    heavy_hitters = np.repeat(
        list(HEAVY_HITTER_SHARES),
        [round(N_ROWS * s) for s in HEAVY_HITTER_SHARES.values()],
    )
    player_ids[: len(heavy_hitters)] = heavy_hitters
    rng.shuffle(player_ids)
    day_offsets = rng.choice(list(DAYS), N_ROWS)
    lag_ms = rng.lognormal(9, 3, N_ROWS).astype("int64") - 500
    time_ms = T0 + day_offsets * DAY
    table = pa.table(
        {"player_uid": player_ids, "time_ms": time_ms, "stored_ms": time_ms + lag_ms}
    )
    data_dir = tmp_path_factory.mktemp("large")
    pq.write_table(table, data_dir / "common_log.parquet", row_group_size=50_000)
    return str(data_dir), player_ids, day_offsets, lag_ms


def test_stored_sketches_estimate_active_players_for_any_date_range(
    spark, large, tmp_path
):
    data_dir, player_ids, day_offsets, _ = large

    def expected_count(first, last):
        return pytest.approx(
            len(np.unique(player_ids[(day_offsets >= first) & (day_offsets <= last)])),
            rel=0.05,
        )

    actual = estimates.run_approx_active_players(spark, data_dir, str(tmp_path))
    assert collect_sorted(actual) == [
        (day, expected_count(n, n), expected_count(n, n + 2)) for n, day in DAYS.items()
    ]

    sketches = SnapshotTable(spark, str(tmp_path)).read()
    assert max(len(day.sketch) for day in sketches.collect()) < 20_000
    assert estimates.estimate_players(
        sketches, DAYS[1], DAYS[5]
    ).first().players == expected_count(1, 5)


def test_stored_sketches_merge_incremental_loads_idempotently(spark, tmp_path):
    first_batch = [row(1, T0, 1)]
    second_batch = [row(2, T0, 1), row(1, T0 + DAY, 1)]
    for batch in (first_batch, second_batch, second_batch):
        sketches = estimates.store_player_sketches(
            make_log(spark, batch), str(tmp_path)
        )
    assert collect_sorted(estimates.approx_active_players(sketches)) == [
        (DAYS[0], 2, 2),
        (DAYS[1], 1, 1),
    ]


def test_day_overlap(spark, large):
    data_dir, player_ids, day_offsets, _ = large
    players = {day: set(player_ids[day_offsets == n]) for n, day in DAYS.items()}
    expected = [
        (
            a,
            b,
            pytest.approx(
                len(players[a] & players[b]), abs=0.03 * len(players[a] | players[b])
            ),
        )
        for a in players
        for b in players
        if a < b
    ]
    assert collect_sorted(estimates.run_approx_day_overlap(spark, data_dir)) == expected
    log = spark.read.parquet(f"{data_dir}/common_log.parquet")
    assert (
        collect_sorted(estimates.approx_day_overlap(log, days_per_block=2)) == expected
    )


def test_lag_quantiles_are_observed_values_within_rank_error(spark, large):
    data_dir, _, day_offsets, lag_ms = large
    actual = collect_sorted(estimates.run_approx_arrival_lag_quantiles(spark, data_dir))
    assert [day for day, *_ in actual] == list(DAYS.values())
    for n, (_, n_rows, *quantiles) in zip(DAYS, actual):
        lags = np.sort(lag_ms[day_offsets == n])
        assert n_rows == len(lags)
        for q, value in zip((0.5, 0.95, 0.99), quantiles):
            assert value in lags[int((q - 0.001) * n_rows) : int((q + 0.001) * n_rows)]


def test_heavy_hitters_include_only_players_above_threshold(spark, large):
    expected = {
        p: pytest.approx(HEAVY_HITTER_SHARES[p] * N_ROWS, abs=N_ROWS / 1000)
        for p in (-1, -2)
    }
    assert (
        dict(estimates.run_approx_heavy_players(spark, large[0]).collect()) == expected
    )


def test_low_cardinality_counts_are_exact_with_null_as_one_player(spark, awkward_dir):
    player_days = {
        (r["time_ms"] // DAY, r["player_uid"])
        for r in read_records(awkward_dir)
        if r["time_ms"] is not None
    }
    expected = [
        tuple(
            len({p for day, p in player_days if 0 <= day - start < n_days})
            for n_days in (1, 3)
        )
        for start in sorted({day for day, _ in player_days})
    ]
    actual = collect_sorted(estimates.run_approx_active_players(spark, awkward_dir))
    assert [counts[1:] for counts in actual] == expected


@pytest.mark.parametrize(
    "query",
    [
        estimates.run_approx_active_players,
        estimates.run_approx_day_overlap,
        estimates.run_approx_arrival_lag_quantiles,
        estimates.run_approx_heavy_players,
    ],
)
def test_empty_log_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
