"""Test funnel rules against hand-computed cases and a pure Python reference."""

import random
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playtrail import MATCH_FLOW, Cancel, FunnelSpec
from playtrail.events import EVENT_ORDER, project_events
from playtrail.operators.funnel import (
    FunnelStateMachine,
    compute_final_progress,
    flag_vector,
    compute_funnel_progress,
    with_running_depth,
)
from playtrail.operators.reshape import sum_vectors
from playtrail.operators.sequences import Sequences
from playtrail.plans import funnel
from playtrail.plans.rule_tables import validate_funnels, load_specs
from playtrail.sources.parquet import read_table
from tests.support import DAY, T0, make_log, make_player_events, row, collect_sorted

# Each case is (event codes in time order, depth per game, depth with cancel rules disabled).
CASES = {
    "full path": ([1, 2, 4, 8, 9], [5], 5),
    "alternative codes": ([1, 3, 5, 8, 9], [5], 5),
    "entry only": ([1], [1], 1),
    "stops short": ([1, 2, 4, 8], [4], 4),
    "never enters": ([2, 4, 8, 9], [0], 0),
    "no skipping": ([1, 4, 8, 9], [1], 1),
    "an early event is not remembered": ([1, 4, 2], [2], 2),
    "order matters": ([9, 8, 4, 2, 1], [1], 1),
    "cancel at the bottom of its range": ([1, 2, 6], [1], 2),
    "cancel at the top of its range": ([1, 2, 4, 8, 6, 9], [1], 5),
    "recovery needs no second entry": ([1, 2, 4, 6, 3, 5, 8, 9], [5], 5),
    "no cancel after finishing": ([1, 2, 4, 8, 9, 6], [5], 5),
    "cancel below its range": ([6, 1, 6, 2], [2], 2),
    "entry does not restart": ([1, 2, 4, 1], [3], 3),
    "repeats do nothing": ([1, 2, 3, 2, 4, 5], [3], 3),
    "other codes are ignored": ([1, 7, 2010, None, 2**32 + 2, 2], [2], 2),
    "no funnel event at all": ([2010], [0], 0),
    "second game": ([1, 2, 4, 8, 9, 1, 3], [5, 2], 5),
    "cancel stays in its game": ([1, 2, 4, 8, 9, 1, 3, 5, 6], [5, 1], 5),
    "six games": ([1, 2, 4, 8, 9] * 6, [5] * 5, 5),
}
CASE_NAMES = list(CASES)


@pytest.fixture(scope="module")
def cases(spark):
    rows = [
        r
        for player, case in enumerate(CASES.values())
        for r in make_player_events(player, case[0])
    ]
    random.Random(0).shuffle(rows)
    return make_log(spark, rows).repartition(5)


def collect_by_case(df, column):
    return {
        CASE_NAMES[player]: value
        for player, value in collect_sorted(df, "player_uid", column)
    }


def test_final_depth(cases, either_way):
    expected = {name: game_depths[0] for name, (_, game_depths, _) in CASES.items()}
    assert collect_by_case(funnel.player_day_depths(cases), "depth") == expected


def test_depth_without_cancels(cases):
    depths_df = funnel.player_day_depths(cases, MATCH_FLOW.without_cancels())
    assert collect_by_case(depths_df, "depth") == {
        name: depth for name, (_, _, depth) in CASES.items()
    }


def test_depth_per_game(cases, either_way):
    expected = [
        (player, game_no, depth)
        for player, (_, game_depths, _) in enumerate(CASES.values())
        for game_no, depth in enumerate(game_depths, 1)
    ]
    assert (
        collect_sorted(funnel.funnel_rounds(cases), "player_uid", "game_no", "depth")
        == expected
    )


def test_flags_encode_depth_and_sum_to_step_totals(cases):
    flags_df = funnel.funnel_flags(cases)
    expected = {
        name: ([1] * game_depths[0] + [0] * 50)[:50]
        for name, (_, game_depths, _) in CASES.items()
    }
    assert collect_by_case(flags_df, "flags") == expected

    totals = [18, 13, 10, 8, 7]
    assert collect_sorted(funnel.funnel_totals(cases), "step_no", "players") == list(
        enumerate(totals, 1)
    )
    assert sum_vectors(flags_df, [], "flags").first().flags == totals + [0] * 45


def test_funnel_resets_at_midnight_except_for_new_user_conversion(spark):
    log = make_log(
        spark, make_player_events(1, [2010, 1, 2, 6, 2, 4, 8, 9], start=T0 + DAY - 5000)
    )
    expected_depths = [(date(2017, 11, 18), 2), (date(2017, 11, 19), 0)]
    assert (
        collect_sorted(funnel.player_day_depths(log), "log_day", "depth")
        == expected_depths
    )
    assert collect_sorted(funnel.new_user_time_to_convert(log)) == [
        (1, T0 + DAY - 5000, 5, 7000, 1)
    ]


def test_timestamp_ties_break_by_event_id_then_code(spark):
    log = make_log(spark, [row(1, T0, 2, event_id=1), row(1, T0, 1, event_id=2)])
    log_without_ids = project_events(
        log, player="player_uid", time="time_ms", code="logtype"
    )
    assert collect_sorted(funnel.player_day_depths(log), "depth") == [(1,)]
    assert collect_sorted(funnel.player_day_depths(log_without_ids), "depth") == [(2,)]


def test_single_step_funnel_ignores_duplicate_rows(spark, either_way):
    log = make_log(spark, make_player_events(1, [7] * 20) * 3)
    assert collect_sorted(
        compute_funnel_progress(log, ["player_uid"], FunnelSpec(((7,),)))
    ) == [(1, 20)]


def compute_expected_progress(spec, codes):
    """Return the cumulative progress after each event by applying the funnel rules directly."""
    completed_games, depth, progress = 0, 0, []
    for code in codes:
        if code in spec.steps[depth]:
            depth += 1
        for cancel in spec.cancels:
            if code == cancel.code and cancel.to < depth <= cancel.upto:
                depth = cancel.to
        if depth == spec.n_steps:
            completed_games, depth = completed_games + 1, 0
        progress.append(completed_games * spec.n_steps + depth)
    return progress


def make_random_spec(rng):
    codes = rng.sample(range(8), 8)
    n_steps = rng.randint(2, 6)
    cancels = [
        Cancel(code, *sorted(rng.sample(range(n_steps), 2))) for code in codes[6:]
    ]
    return FunnelSpec(tuple((code,) for code in codes[:n_steps]), tuple(cancels))


def test_random_funnels_match_python_reference(spark, either_way):
    rng = random.Random(3)
    specs = {f"funnel_{n}": make_random_spec(rng) for n in range(8)}
    codes_by_player = {
        player: rng.choices(range(8), k=rng.choice([3, 40, 400]))
        for player in range(20)
    }
    log = make_log(
        spark,
        [
            r
            for player, codes in codes_by_player.items()
            for r in make_player_events(player, codes)
        ],
    )
    sequences = Sequences.of(log, ["player_uid"], EVENT_ORDER)
    assert sequences.is_split == (either_way == "strained")

    progress_df = compute_final_progress(
        sequences, **{name: FunnelStateMachine(spec) for name, spec in specs.items()}
    )
    assert collect_sorted(progress_df) == [
        (
            player,
            *[compute_expected_progress(spec, codes)[-1] for spec in specs.values()],
        )
        for player, codes in codes_by_player.items()
    ]

    spec = max(specs.values(), key=lambda candidate: candidate.n_steps)
    expected = []
    for player, codes in codes_by_player.items():
        states = [0, *compute_expected_progress(spec, codes)]
        expected += [
            (player, n, states[n], states[n + 1])
            for n, code in enumerate(codes)
            if code in spec.codes and states[n] < spec.n_steps
        ]
    running_depth_df = with_running_depth(sequences, spec).rows
    assert (
        collect_sorted(
            running_depth_df, "player_uid", "event_id", "depth_before", "depth"
        )
        == expected
    )


def test_state_propagates_across_multilevel_segment_tree(spark, strained, monkeypatch):
    monkeypatch.setattr("playtrail.operators.sequences.CUTS_PER_NODE", 6)
    codes = random.Random(1).choices([1, 2, 4, 6, 8], k=400) + [1, 2, 4, 8, 9] * 9 + [1]
    sequences = Sequences.of(
        make_log(spark, make_player_events(None, codes)), ["player_uid"], EVENT_ORDER
    )
    assert len(sequences.radixes) == 3
    states = compute_expected_progress(MATCH_FLOW, codes)
    assert collect_sorted(
        compute_final_progress(sequences, progress=FunnelStateMachine(MATCH_FLOW))
    ) == [(None, states[-1])]
    running_depth_df = with_running_depth(sequences, MATCH_FLOW).rows
    assert collect_sorted(running_depth_df, "event_id", "depth") == list(
        enumerate(states[: states.index(5) + 1])
    )


@given(st.randoms(), st.lists(st.integers(0, 7), min_size=1, max_size=60))
def test_truncated_funnel_completes_iff_depth_is_reached(rng, codes):
    spec = make_random_spec(rng)
    for depth in range(1, spec.n_steps + 1):
        is_complete = (
            compute_expected_progress(spec.first_steps(depth), codes)[-1] >= depth
        )
        assert is_complete == (max(compute_expected_progress(spec, codes)) >= depth)


@given(
    st.randoms(), st.lists(st.integers(0, 7)), st.lists(st.integers(0, 7), min_size=1)
)
def test_prepended_entry_step_ignores_earlier_events(rng, codes_before, codes_after):
    spec = make_random_spec(rng)
    progress = compute_expected_progress(
        spec.preceded_by([99]), [*codes_before, 99, *codes_after]
    )[-1]
    assert min(progress - 1, spec.n_steps) == min(
        compute_expected_progress(spec, codes_after)[-1], spec.n_steps
    )


@pytest.mark.parametrize(
    "steps, cancels",
    [
        ((), ()),
        (((1,), ()), ()),
        (((1,), (1,)), ()),
        (((1,), (2,)), (Cancel(2, 0, 1),)),
        (((1,), (2,)), (Cancel(6, 1, 1),)),
        (((1,), (2,)), (Cancel(6, 1, 2),)),
        (((1,), (2,)), (Cancel(6, -1, 1),)),
    ],
)
def test_rejects_invalid_spec(steps, cancels):
    with pytest.raises(ValueError):
        FunnelSpec(steps, cancels)


def test_flag_vector_rejects_too_many_steps(spark):
    with pytest.raises(ValueError):
        flag_vector(F.lit(0), n_steps=11)


def test_load_specs_returns_standard_funnel_and_skips_invalid_funnels(
    spark, sample_dir
):
    rules_df = read_table(spark, sample_dir, "funnel_rules")
    specs = load_specs(rules_df)
    assert specs["match_flow"] == MATCH_FLOW
    invalid = dict(
        collect_sorted(
            validate_funnels(rules_df).where("status != 'ok'"), "funnel", "status"
        )
    )
    assert invalid == {
        "draft_a": "missing_step",
        "draft_b": "bad_cancel",
        "draft_c": "bad_cancel",
    }
    assert not specs.keys() & invalid.keys()
