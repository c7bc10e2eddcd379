"""Track funnel progress over event sequences.

Whether a cancel applies depends on the current depth, so the usual shortcut of taking each step's
first timestamp is incorrect and events must be folded in order. The fold state is a single integer,
the *progress*: the net number of completed steps across all games, where completing the last step
starts a new game. Cancels never affect a completed game, so depths, game counts and flags can all
be derived from the progress.

The progress gained over consecutive events depends only on the starting depth. The segments of a
long sequence are therefore folded independently, once per starting depth, and then composed.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.events import EVENT_ORDER
from playtrail.functions.arrays import projection_barrier, let, array_scan
from playtrail.functions.times import floor_div
from playtrail.funnel_spec import FunnelSpec
from playtrail.operators.joins import join_null_safe
from playtrail.operators.sequences import SEGMENT, Sequences
from playtrail.workspace import materialize_as_parquet

# Flag vector layout: ten slots for each of five games.
SLOTS_PER_GAME = 10
MAX_GAMES = 5


class FunnelStateMachine:
    """Funnel transitions as column expressions. ``only`` names a boolean event filter column."""

    def __init__(self, spec: FunnelSpec, only: str | None = None) -> None:
        self.spec = spec
        self.only = only
        depths = range(spec.n_steps)
        gains = [
            {
                "code": code,
                "gains": [spec.next_depth(depth, code) - depth for depth in depths],
            }
            for code in spec.codes
        ]
        self._gains = F.map_from_entries(
            F.from_json(
                F.lit(json.dumps(gains)),
                "array<struct<code:bigint,gains:array<bigint>>>",
            )
        )

    def gains(self, events: Column) -> Column:
        """Return each event's change in progress at each depth, or null if no rule applies."""

        def lookup_gains(event: Column) -> Column:
            gains = F.try_element_at(self._gains, event["logtype"])
            return F.when(event[self.only], gains) if self.only else gains

        return F.transform(events, lookup_gains)

    def advance(self, progress: Column, gains: Column) -> Column:
        """Return the progress after applying one event or segment."""
        gain = F.get(gains, (progress % self.spec.n_steps).cast("int"))
        return F.coalesce(progress + gain, progress)

    def fold(self, gains: Column, start: Column | int = 0) -> Column:
        """Return the progress after applying an array of events or segments in order."""
        return F.aggregate(gains, F.lit(start).cast("long"), self.advance)

    def joint_gains(self, gains: Column) -> Column:
        """Compose consecutive events or segments into per-depth gains that fold like one event."""
        max_start_depth = F.when(F.col(SEGMENT) > 0, self.spec.n_steps - 1).otherwise(0)
        start_depths = F.sequence(F.lit(0), max_start_depth)

        def fold_from_each_depth(bound_gains: Column) -> Column:
            return F.transform(
                start_depths, lambda depth: self.fold(bound_gains, depth) - depth
            )

        return let(gains, fold_from_each_depth)


def classify_events(df: DataFrame, spec: FunnelSpec) -> DataFrame:
    """Add ``step_index`` and ``cancel_to`` from each event's rule, or nulls if it has none."""
    step_index = cancel_to = F.lit(None).cast("int")
    for code, index, cancel_depth in spec.rules:
        has_code = F.col("logtype") == code
        step_index = F.when(has_code, index).otherwise(step_index)
        if cancel_depth is not None:
            cancel_to = F.when(has_code, cancel_depth).otherwise(cancel_to)
    return df.withColumns({"step_index": step_index, "cancel_to": cancel_to})


def compute_final_progress(
    sequences: Sequences, **funnels: FunnelStateMachine
) -> DataFrame:
    """Return one row per sequence with its keys and a final progress column for each funnel.

    Events are shuffled and sorted once, regardless of the number of funnels.
    """
    codes = sorted({code for funnel in funnels.values() for code in funnel.spec.codes})
    payload = sorted({funnel.only for funnel in funnels.values() if funnel.only})
    segments = sequences.gather(payload, where=F.col("logtype").isin(codes))
    progress_cols = [
        funnel.fold(funnel.gains(F.col("events"))).alias(name)
        for name, funnel in funnels.items()
    ]
    unsplit_progress = segments.short.select(
        *segments.keys, projection_barrier(*progress_cols)
    )
    if not segments.is_split:
        return unsplit_progress
    summaries = _compute_segment_gains(segments, funnels)
    for radix in segments.radixes:
        summaries = _merge_segment_gains(
            _group_adjacent_segments(summaries, segments.keys, radix), funnels
        )
    return unsplit_progress.union(
        summaries.select(*segments.keys, *[F.col(name)[0] for name in funnels])
    )


def compute_funnel_progress(
    df: DataFrame, keys: Sequence[str], spec: FunnelSpec
) -> DataFrame:
    """Return the final ``progress`` across all games per key, including keys with zero progress."""
    sequences = Sequences.of(df, keys, EVENT_ORDER)
    if spec.n_steps == 1:
        # Only single-step funnels need deduplication: a duplicate would count as the next game.
        sequences = sequences.distinct()
    return compute_final_progress(sequences, progress=FunnelStateMachine(spec))


def compute_funnel_depths(
    df: DataFrame, keys: Sequence[str], spec: FunnelSpec
) -> DataFrame:
    """Return the final ``depth`` of the first game for each key."""
    depth = game_depth(F.col("progress"), spec.n_steps)
    return compute_funnel_progress(df, keys, spec).select(*keys, depth.alias("depth"))


def with_running_depth(
    sequences: Sequences, spec: FunnelSpec, payload: Sequence[str] = ()
) -> Sequences:
    """Return the funnel events, each with its ``depth_before`` and resulting ``depth``.

    Events after funnel completion are dropped because the depth can no longer change.
    """
    funnel = FunnelStateMachine(spec)
    events = F.col("events")
    segments = sequences.where(F.col("logtype").isin(spec.codes)).gather(payload)
    n_events = F.size("depths") - 1
    transitions = F.arrays_zip(
        F.slice(events, 1, n_events).alias("event"),
        F.slice("depths", 1, n_events).alias("depth_before"),
        F.slice("depths", 2, n_events).alias("depth"),
    )

    def explode_with_depths(df: DataFrame, group_cols: tuple[str, ...]) -> DataFrame:
        entry_progress = F.lit(0)
        if SEGMENT in group_cols:
            summaries = _compute_segment_gains(segments, {"gains": funnel})
            entry_states = _compute_entry_progress(
                summaries, segments.keys, segments.radixes, funnel
            )
            df = segments.attach(df, entry_states)
            entry_progress = F.col("entry")
        depths = array_scan(
            funnel.gains(events), entry_progress, funnel.advance, stop_at=spec.n_steps
        )
        df = df.withColumn("depths", depths).select(*group_cols, F.inline(transitions))
        return df.select(*group_cols, "event.*", "depth_before", "depth")

    return segments.transform(explode_with_depths)


def game_depth(progress: Column, n_steps: int, game: int | Column = 1) -> Column:
    """Return the depth in the given 1-based ``game``, or 0 if it has not started."""
    game_progress = F.greatest(progress - n_steps * (game - 1), F.lit(0))
    return F.least(game_progress, F.lit(n_steps)).cast("long")


def flag_vector(progress: Column, n_steps: int, games: int = MAX_GAMES) -> Column:
    """Encode progress as 0/1 flags: ``SLOTS_PER_GAME`` slots per game, set for completed steps.

    Only the first ``games`` games are populated; the vector is zero-padded to ``MAX_GAMES`` games.
    """
    if n_steps > SLOTS_PER_GAME or games > MAX_GAMES:
        raise ValueError(
            f"a flag vector holds {MAX_GAMES} games of up to {SLOTS_PER_GAME} steps"
        )

    def repeat_flag(flag: int, count: int | Column) -> Column:
        return F.array_repeat(F.lit(flag).cast("long"), count)

    parts = []
    for game in range(1, games + 1):
        depth = game_depth(progress, n_steps, game).cast("int")
        parts += [repeat_flag(1, depth), repeat_flag(0, SLOTS_PER_GAME - depth)]
    return F.concat(*parts, repeat_flag(0, SLOTS_PER_GAME * (MAX_GAMES - games)))


def _compute_segment_gains(
    segments: Sequences, funnels: dict[str, FunnelStateMachine]
) -> DataFrame:
    """Compute per-funnel gains for each gathered segment of the long sequences."""
    events = F.col("events")
    gains = [
        funnel.joint_gains(funnel.gains(events)).alias(name)
        for name, funnel in funnels.items()
    ]
    return segments.long.select(*segments.group, *gains)


def _group_adjacent_segments(
    summaries: DataFrame, keys: Sequence[str], radix: int
) -> DataFrame:
    """Collect up to ``radix`` adjacent summaries into each parent segment's ``segments`` array."""
    summary = F.struct(*summaries.drop(*keys).columns).alias("summary")
    return (
        summaries.select(
            *keys, floor_div(F.col(SEGMENT), radix).alias(SEGMENT), summary
        )
        .groupBy(*keys, SEGMENT)
        .agg(F.sort_array(F.collect_list("summary")).alias("segments"))
    )


def _merge_segment_gains(
    parents: DataFrame, funnels: dict[str, FunnelStateMachine]
) -> DataFrame:
    gains = [
        funnel.joint_gains(F.col("segments")[name]).alias(name)
        for name, funnel in funnels.items()
    ]
    return parents.select(*parents.drop("segments").columns, projection_barrier(*gains))


def _compute_entry_progress(
    summaries: DataFrame,
    keys: Sequence[str],
    radixes: Sequence[int],
    funnel: FunnelStateMachine,
) -> DataFrame:
    """Return one row per summarised segment with its starting progress as ``entry``."""
    parents = _group_adjacent_segments(summaries, keys, radixes[0])
    entry_progress = F.lit(0)
    if radixes[1:]:
        parents = materialize_as_parquet(parents)
        parent_states = _compute_entry_progress(
            _merge_segment_gains(parents, {"gains": funnel}), keys, radixes[1:], funnel
        )
        parents = join_null_safe(parents, parent_states, [*keys, SEGMENT], "inner")
        entry_progress = F.col("entry")
    segments = F.col("segments")
    states = array_scan(segments["gains"], entry_progress, funnel.advance)
    entry_states = F.arrays_zip(
        segments[SEGMENT].alias(SEGMENT),
        F.slice(states, 1, F.size(segments)).alias("entry"),
    )
    return parents.select(*keys, F.inline(entry_states))
