"""Funnel breakdowns by player segment, entry attributes and experiment group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.events import EVENT_ORDER, NEW_USER, PLAYER_DAY_KEY, filter_player_rows
from playtrail.funnel_spec import MATCH_FLOW, FunnelSpec
from playtrail.operators.funnel import (
    FunnelStateMachine,
    compute_final_progress,
    compute_funnel_depths,
    game_depth,
)
from playtrail.operators.sequences import Sequences
from playtrail.plans.funnel import compute_step_totals
from playtrail.sources.parquet import read_log, read_table
from playtrail.workspace import checkpoint

PING_BANDS_MS = [0, 50, 100, 200]

_REGISTRATION = FunnelSpec(steps=((NEW_USER,),))


def depths_with_new_user_flag(
    events: DataFrame, keys: tuple[str, ...], spec: FunnelSpec
) -> DataFrame:
    """Return each key's final funnel ``depth``, with ``is_new`` set if it has a new-user event."""
    sequences = Sequences.of(events, keys, EVENT_ORDER)
    final_progress = compute_final_progress(
        sequences,
        progress=FunnelStateMachine(spec),
        registrations=FunnelStateMachine(_REGISTRATION),
    )
    depth = game_depth(F.col("progress"), spec.n_steps)
    return final_progress.select(
        *keys, depth.alias("depth"), (F.col("registrations") > 0).alias("is_new")
    )


def funnel_by_segment(
    log: DataFrame, profiles: DataFrame, spec: FunnelSpec = MATCH_FLOW
) -> DataFrame:
    """Count player-days per funnel step by acquisition channel, platform and tenure (new or known).

    Channel names are trimmed and lowercased. Missing or empty values are grouped into the null
    segment.
    """
    depths = depths_with_new_user_flag(filter_player_rows(log), PLAYER_DAY_KEY, spec)
    segments = F.create_map(
        F.lit("channel"),
        _normalize_name(F.col("channel")),
        F.lit("platform"),
        F.nullif(F.col("platform"), F.lit("")),
        F.lit("tenure"),
        F.when(F.col("is_new"), "new").otherwise("known"),
    )
    labelled = depths.join(profiles, "player_uid", "left").select(
        "depth", F.explode(segments).alias("dimension", "segment")
    )
    totals = compute_step_totals(labelled, ["dimension", "segment"], spec.n_steps)
    return totals.withColumnRenamed("players", "player_days")


def funnel_by_entry(log: DataFrame, spec: FunnelSpec = MATCH_FLOW) -> DataFrame:
    """Count player-days per funnel step by map and network latency at entry.

    Both come from the JSON payload of the day's first entry event; ``ping_from`` is the lower bound
    of the latency band. Either is null if the payload is missing, truncated or lacks that field.
    Map names are trimmed and lowercased, and empty names become null.
    """
    events = filter_player_rows(log)
    first_event = F.min(F.struct(*EVENT_ORDER, "stored_ms", "extra"))
    payload = F.col("payload")
    ping = F.try_variant_get(payload, "$.ping", "double")
    lower_bounds = F.filter(F.lit(PING_BANDS_MS), lambda bound: bound <= ping)
    entries = (
        events.where(F.col("logtype").isin(list(spec.steps[0])))
        .groupBy(*PLAYER_DAY_KEY)
        .agg(F.try_parse_json(first_event["extra"]).alias("payload"))
        .withColumn(
            "map", _normalize_name(F.try_variant_get(payload, "$.map", "string"))
        )
        .select(
            *PLAYER_DAY_KEY,
            "map",
            F.array_max(lower_bounds).cast("long").alias("ping_from"),
        )
    )
    depths = compute_funnel_depths(events, PLAYER_DAY_KEY, spec).join(
        entries, list(PLAYER_DAY_KEY)
    )
    totals = compute_step_totals(depths, ["map", "ping_from"], spec.n_steps)
    return totals.withColumnRenamed("players", "player_days")


def funnel_experiment_lift(
    log: DataFrame,
    profiles: DataFrame,
    spec: FunnelSpec = MATCH_FLOW,
    control: str = "control",
) -> DataFrame:
    """Compute each test group's completion-rate lift over the control group, with a Welch z-score.

    Groups are assigned per player and a player's days are not independent, so the unit of analysis
    is the player. The metric is the fraction of a player's funnel-entry days with a completion.
    """
    entered = compute_funnel_depths(
        filter_player_rows(log), PLAYER_DAY_KEY, spec
    ).where(F.col("depth") > 0)
    completed = (F.col("depth") == spec.n_steps).cast("double")
    group_stats = (
        entered.groupBy("player_uid")
        .agg(F.avg(completed).alias("share"))
        .join(profiles.where(F.col("test_group").isNotNull()), "player_uid")
        .groupBy("test_group")
        .agg(
            F.count("*").alias("players"),
            F.avg("share").alias("completion_rate"),
            (F.var_samp("share") / F.count("*")).alias("uncertainty"),
        )
    )
    group_stats = checkpoint(group_stats)
    baseline = group_stats.where(F.col("test_group") == control)
    lift = F.col("completion_rate") - baseline.select("completion_rate").scalar()
    standard_error = F.sqrt(
        F.col("uncertainty") + baseline.select("uncertainty").scalar()
    )
    return group_stats.select(
        "test_group",
        "players",
        "completion_rate",
        lift.alias("lift"),
        F.try_divide(lift, standard_error).alias("z_score"),
    )


def _normalize_name(name: Column) -> Column:
    return F.nullif(F.lower(F.trim(name)), F.lit(""))


def run_funnel_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel step totals by channel, platform and tenure (new or known)."""
    profiles = read_table(spark, data_dir, "player_profiles")
    return funnel_by_segment(read_log(spark, data_dir), profiles)


def run_funnel_by_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel step totals by map and network latency at entry."""
    return funnel_by_entry(read_log(spark, data_dir))


def run_funnel_experiment_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each test group's funnel completion rate with the control group's."""
    profiles = read_table(spark, data_dir, "player_profiles")
    return funnel_experiment_lift(read_log(spark, data_dir), profiles)
