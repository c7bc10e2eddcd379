"""Test Markov chain probabilities and sequential patterns against brute-force references."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from playtrail.operators.markov import (
    compute_hitting_probabilities,
    compute_removal_effects,
)
from playtrail.plans import flow
from tests.support import (
    player_day_sequences,
    make_log,
    make_table,
    make_player_events,
    read_records,
    collect_sorted,
)


def absorption_probabilities_by_iteration(sequences, removed_state=None):
    """Compute the probability of reaching code 9 from each code by fixed-point iteration."""
    event_counts = Counter(code for codes in sequences for code in codes)
    transition_counts = Counter(
        pair for codes in sequences for pair in itertools.pairwise(codes)
    )
    probs = {}
    for _ in range(1000):
        next_probs = {code: float(code == 9) for code in event_counts}
        for (source, target), count in transition_counts.items():
            if source not in (9, removed_state):
                next_probs[source] += (
                    count / event_counts[source] * probs.get(target, 0)
                )
        probs = next_probs
    return probs


def test_completion_probability(spark, awkward_dir):
    sequences = player_day_sequences(read_records(awkward_dir)).values()
    result_df = flow.run_completion_probability(spark, awkward_dir)
    assert dict(collect_sorted(result_df, "logtype", "n_events")) == Counter(
        itertools.chain(*sequences)
    )
    expected = absorption_probabilities_by_iteration(sequences)
    assert dict(collect_sorted(result_df, "logtype", "probability")) == pytest.approx(
        expected, abs=1e-12
    )


def test_event_removal_effect(spark, awkward_dir):
    sequences = player_day_sequences(read_records(awkward_dir)).values()

    def expected_completion_probability(removed_state):
        probs = absorption_probabilities_by_iteration(sequences, removed_state)
        mean = sum(probs[codes[0]] for codes in sequences) / len(sequences)
        return pytest.approx(mean, abs=1e-12)

    codes = sorted(set(itertools.chain(*sequences)) - {9})
    expected = [
        (
            code,
            expected_completion_probability(None),
            expected_completion_probability(code),
        )
        for code in codes
    ]
    assert collect_sorted(flow.run_event_removal_effect(spark, awkward_dir)) == expected


def test_unreachable_goal_has_exactly_zero_probability(spark):
    log = make_log(
        spark,
        make_player_events(1, [1, 8, 1, 8, 9, 7, 7]) + make_player_events(2, [1, 7]),
    )
    assert (
        dict(
            collect_sorted(flow.completion_probability(log), "logtype", "probability")
        )[7]
        == 0
    )
    probs_after_removal = dict(
        collect_sorted(flow.event_removal_effect(log), "logtype", "probability_without")
    )
    assert probs_after_removal == {1: 0, 7: pytest.approx(0.5), 8: 0}
    assert collect_sorted(flow.event_removal_effect(log.where("logtype = 1"))) == [
        (1, 0, 0)
    ]


def make_transitions_table(spark, transition_counts):
    edges = [(*pair, count) for pair, count in transition_counts.items()]
    return make_table(spark, "source bigint, target bigint, transitions bigint", edges)


def absorption_probabilities_by_linear_solve(
    transition_counts, n_states, goal, removed_state=None
):
    count_matrix = np.zeros((n_states, n_states + 1))
    for (source, target), count in transition_counts.items():
        count_matrix[
            source, -1 if target is None or source in (goal, removed_state) else target
        ] += count
    transition_matrix = (count_matrix / count_matrix.sum(axis=1, keepdims=True))[:, :-1]
    return np.linalg.solve(
        np.eye(n_states) - transition_matrix, np.arange(n_states) == goal
    )


@pytest.mark.parametrize("n_states, goal", [(29, 9), (29, 99), (2000, 9)])
def test_small_and_large_chains_match_linear_solve(spark, n_states, goal):
    rng = random.Random(4)
    walks = [
        [start, *rng.choices(range(n_states), k=4), None] for start in range(n_states)
    ]
    transition_counts = Counter(
        pair for walk in walks for pair in itertools.pairwise(walk)
    )
    transitions_df = make_transitions_table(spark, transition_counts)
    expected = absorption_probabilities_by_linear_solve(
        transition_counts, n_states, goal
    )
    actual = [
        prob
        for _, _, prob in collect_sorted(
            compute_hitting_probabilities(transitions_df, goal)
        )
    ]
    assert actual == pytest.approx(expected, abs=1e-12)
    effects = collect_sorted(compute_removal_effects(transitions_df, goal))
    assert len(effects) == n_states
    for state in (
        0,
        17,
        n_states - 1,
        next(source for source, target in transition_counts if target == 9 != source),
    ):
        prob_after_removal = absorption_probabilities_by_linear_solve(
            transition_counts, n_states, goal, state
        ).mean()
        assert effects[state] == pytest.approx(
            (state, expected.mean(), prob_after_removal), abs=1e-12
        )


def test_solves_cycle_with_billions_of_transitions(spark):
    transition_counts = {
        (1, 2): 10**9,
        (2, 1): 10**9 - 4,
        (2, 9): 1,
        (2, None): 3,
        (9, None): 1,
    }
    transition_counts |= {(code, None): 1 for code in range(10, 50)}
    probs = dict(
        collect_sorted(
            compute_hitting_probabilities(
                make_transitions_table(spark, transition_counts), 9
            ),
            "state",
            "chance",
        )
    )
    assert (probs[1], probs[2], probs[10]) == (
        pytest.approx(0.25),
        pytest.approx(0.25),
        0,
    )


def mine_patterns_brute_force(sequences, min_support):
    """Mine frequent patterns by extending each with every code and scanning all sequences."""

    def contains_subsequence(codes, pattern):
        remaining = iter(codes)
        return all(code in remaining for code in pattern)

    alphabet, patterns, frontier = set(itertools.chain(*sequences)), [], [()]
    for length in range(1, 6):
        candidates = [(*pattern, code) for pattern in frontier for code in alphabet]
        support = {
            p: sum(contains_subsequence(codes, p) for codes in sequences)
            for p in candidates
        }
        frontier = [p for p in candidates if support[p] >= min_support * len(sequences)]
        patterns += [
            (">".join(map(str, p)), length, support[p]) for p in frontier if length > 1
        ]
    return sorted(patterns)


def test_frequent_sequences_match_brute_force_on_edge_cases(spark, awkward_dir):
    expected = mine_patterns_brute_force(
        list(player_day_sequences(read_records(awkward_dir)).values()), 0.25
    )
    assert expected
    assert (
        collect_sorted(flow.run_frequent_event_sequences(spark, awkward_dir))
        == expected
    )


def test_finds_patterns_completed_at_end_of_long_sequences(spark, either_way):
    rng = random.Random(5)
    sequences = [
        rng.choices([1, -2, 2**40, 100 + n], [200, 2, 1, 5], k=400)
        + rng.choices([-2, 2**40], k=2)
        for n in range(8)
    ]
    log = make_log(
        spark,
        [r for n, codes in enumerate(sequences) for r in make_player_events(n, codes)],
    )
    assert collect_sorted(
        flow.frequent_event_sequences(log)
    ) == mine_patterns_brute_force(sequences, 0.25)


@pytest.mark.parametrize(
    "query",
    [
        flow.run_completion_probability,
        flow.run_event_removal_effect,
        flow.run_frequent_event_sequences,
    ],
)
def test_empty_log_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
