"""Test model accuracy on held-out days and check for leakage of future data."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from playtrail.models import next_event, returns, segments, unusual
from playtrail.models.holdout import HOLDOUT_START_DATE, is_before
from playtrail.sources.parquet import read_log, read_table
from playtrail.sources.tables import SnapshotTable
from tests.support import (
    DAY,
    T0,
    player_day_sequences,
    make_log,
    make_player_events,
    read_records,
    row,
    collect_sorted,
)

EPOCH = date(1970, 1, 1)
FIRST_HELD_OUT_EPOCH_DAY = (HOLDOUT_START_DATE - EPOCH).days


def read_snapshot(spark, path):
    return SnapshotTable(spark, str(path)).read()


def test_return_model_meets_auc_threshold(spark, sample_dir, tmp_path):
    scores_df = returns.run_next_day_return_model(
        spark, sample_dir, output=str(tmp_path)
    )
    active_player_days = {
        (r["player_uid"], r["time_ms"] // DAY)
        for r in read_records(sample_dir)
        if None not in (r["player_uid"], r["time_ms"])
    }
    assert collect_sorted(scores_df, "player_uid", "log_day", "returned") == sorted(
        (player, EPOCH + timedelta(day), (player, day + 1) in active_player_days)
        for player, day in active_player_days
        if 0 <= day - FIRST_HELD_OUT_EPOCH_DAY < 3
    )
    scores_pdf = scores_df.toPandas()
    assert scores_pdf.score.between(0, 1).all()
    score = scores_pdf.score.to_numpy()
    returned = scores_pdf.returned.to_numpy()
    margins = np.subtract.outer(score[returned], score[~returned])
    auc = (np.sign(margins).mean() + 1) / 2
    assert auc >= 0.62
    assert read_snapshot(spark, tmp_path / "quality").first().auc == pytest.approx(auc)


def test_return_scores_do_not_leak_future_data(spark, awkward_dir):
    log = read_log(spark, awkward_dir)
    profiles_df = read_table(spark, awkward_dir, "player_profiles")

    def score_first_holdout_day(events_df):
        scores_df = returns.score_returns(events_df, profiles_df, HOLDOUT_START_DATE)
        first_day_df = scores_df.where(F.col("log_day") == HOLDOUT_START_DATE)
        return dict(collect_sorted(first_day_df, "player_uid", "score"))

    point_in_time_scores = score_first_holdout_day(
        log.where(is_before(HOLDOUT_START_DATE + timedelta(1)))
    )
    assert point_in_time_scores
    assert score_first_holdout_day(log) == pytest.approx(point_in_time_scores)


@pytest.mark.parametrize(
    "past", [[], [row(2, T0, 1)]], ids=["no past", "nobody returned"]
)
def test_scores_players_with_insufficient_training_data(spark, awkward_dir, past):
    log = make_log(spark, [row(1, FIRST_HELD_OUT_EPOCH_DAY * DAY, None), *past])
    profiles_df = read_table(spark, awkward_dir, "player_profiles")
    assert (
        0
        <= returns.score_returns(log, profiles_df, HOLDOUT_START_DATE).first().score
        <= 0.5
    )


def test_next_event_model_matches_or_beats_bigram_baseline(spark, sample_dir, tmp_path):
    transition_counts = defaultdict(Counter)
    holdout = {}
    for (player, day), codes in player_day_sequences(read_records(sample_dir)).items():
        for seq_no, (code, next_code) in enumerate(itertools.pairwise(codes), 1):
            if day < FIRST_HELD_OUT_EPOCH_DAY:
                transition_counts[code][next_code] += 1
            else:
                holdout[player, EPOCH + timedelta(day), seq_no] = code, next_code
    baseline = {
        code: max(sorted(counts), key=counts.get)
        for code, counts in transition_counts.items()
    }
    baseline_hits = sum(
        baseline.get(code) == next_code for code, next_code in holdout.values()
    )

    predictions = collect_sorted(
        next_event.run_next_event_model(spark, sample_dir, output=str(tmp_path))
    )
    assert [r[:4] for r in predictions] == sorted(
        (*key, next_code) for key, (_, next_code) in holdout.items()
    )
    hits = sum(next_code == predicted for *_, next_code, predicted in predictions)
    assert hits >= baseline_hits

    quality = read_snapshot(spark, tmp_path / "quality").collect()
    assert sum(q.accuracy * q.n_rows for q in quality) == pytest.approx(hits)
    assert sum(q.baseline_accuracy * q.n_rows for q in quality) == pytest.approx(
        baseline_hits
    )


def test_prediction_uses_previous_event_and_backs_off_for_unseen_context(
    spark, either_way
):
    training_events = [
        make_player_events(player, [1, 5, 2] if player < 30 else [3, 5, 4])
        for player in range(50)
    ]
    model = next_event.NextEventModel.learn(
        make_log(spark, list(itertools.chain(*training_events)))
    )
    predictions_df = model.predict(
        make_log(spark, make_player_events(1, [3, 5, 77, 5, 0]))
    )
    assert collect_sorted(predictions_df, "seq_no", "predicted_logtype") == [
        (1, 5),
        (2, 4),
        (3, 5),
        (4, 2),
    ]


def best_cost_over_restarts(points, n_segments=5):
    rng, costs = np.random.default_rng(0), []
    for _ in range(30):
        centroids = rng.choice(np.unique(points, axis=0), n_segments, replace=False)
        for _ in range(40):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == k].mean(axis=0) for k in np.unique(labels)]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_segments_converge_with_low_clustering_cost(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    category_by_code = {
        r["logtype"]: r["category"] for r in read_records(data_dir, "log_types")
    }
    category_counts = defaultdict(Counter)
    for r in read_records(data_dir):
        if r["player_uid"] is not None:
            category_counts[r["player_uid"]][category_by_code.get(r["logtype"])] += 1

    actual = collect_sorted(
        segments.run_player_segments(spark, data_dir, str(tmp_path))
    )
    assert [r[:2] for r in actual] == sorted(
        (player, counts.total()) for player, counts in category_counts.items()
    )
    points = np.array(
        [
            [category_counts[p][name] / n for name in segments.CATEGORIES]
            for p, n, _ in actual
        ]
    )
    labels = np.array([segment for *_, segment in actual])
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    assert ((points - centroids[labels]) ** 2).sum() <= 1.5 * best_cost_over_restarts(
        points
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95

    expected_profiles = [
        pytest.approx((k, (labels == k).sum(), *centroids[k])) for k in range(5)
    ]
    assert (
        collect_sorted(read_snapshot(spark, tmp_path / "segments")) == expected_profiles
    )


def test_fewer_distinct_players_than_segments(spark, awkward_dir):
    log = make_log(
        spark,
        make_player_events(1, [1])
        + make_player_events(2, [1, 2])
        + make_player_events(3, [None]),
    )
    activity_mix_df = segments.compute_activity_mix(
        log, read_table(spark, awkward_dir, "log_types")
    )
    segment_by_player = dict(
        collect_sorted(
            segments.assign_segments(activity_mix_df), "player_uid", "segment"
        )
    )
    assert segment_by_player[1] == segment_by_player[2] != segment_by_player[3]


def test_flags_scripted_and_high_volume_accounts_as_unusual(spark, either_way):
    rng = random.Random(6)

    def make_account_events(player, gaps_ms):
        times = itertools.accumulate(gaps_ms, initial=T0)
        return [row(player, int(time), n % 8, n) for n, time in enumerate(times)]

    def sample_human_gaps(count):
        return [rng.lognormvariate(10, 1.3) for _ in range(count)]

    rows = [
        r
        for player in range(100)
        for r in make_account_events(player, sample_human_gaps(rng.randrange(40)))
    ]
    rows += make_account_events(
        200, [rng.gauss(4000 * 1.5 ** (n % 8), 20) for n in range(40)]
    )
    rows += make_account_events(201, sample_human_gaps(1500))
    rows += [row(202, T0, 1)] * 500 + [row(None, T0, 1), row(1, None, 1)]
    log = make_log(spark, rows)
    scores_df = unusual.unusual_player_scores(log)
    flagged = dict(
        collect_sorted(scores_df.where("is_unusual"), "player_uid", "main_signal")
    )
    assert flagged.keys() == {200, 201}
    assert flagged[200] == "rhythm" != flagged[201]
    assert (
        unusual.exclude_unusual_players(log, scores_df).count() == len(rows) - 41 - 1501
    )


@pytest.mark.parametrize(
    "query",
    [
        returns.run_next_day_return_model,
        next_event.run_next_event_model,
        segments.run_player_segments,
        unusual.run_unusual_player_scores,
    ],
)
def test_empty_log_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
