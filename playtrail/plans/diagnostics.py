"""Funnel diagnostics: cancels, step durations, drop-offs, and missing or late-arriving events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.events import EVENT_ORDER, PLAYER_DAY_KEY, filter_dated_rows
from playtrail.functions.counts import count_players
from playtrail.functions.times import DAY_MS, HOUR_MS, utc_day_start
from playtrail.funnel_spec import MATCH_FLOW, FunnelSpec
from playtrail.operators.funnel import (
    FunnelStateMachine,
    classify_events,
    compute_final_progress,
    compute_funnel_depths,
    game_depth,
    with_running_depth,
)
from playtrail.operators.joins import join_null_safe
from playtrail.operators.ranking import exact_percentiles
from playtrail.operators.sequences import Sequences, lead_value, lag_value
from playtrail.plans.funnel import explode_steps
from playtrail.sources.parquet import read_log
from playtrail.workspace import checkpoint


def cancel_impact(log: DataFrame, spec: FunnelSpec = MATCH_FLOW) -> DataFrame:
    """Count players per day by final depth, peak depth, and depth with cancels ignored.

    A player reached a depth if and only if they completed the funnel truncated at that step.
    """
    prefix_depths = {f"reached_{depth}": depth for depth in range(1, spec.n_steps)}
    progress = compute_final_progress(
        Sequences.of(filter_dated_rows(log), PLAYER_DAY_KEY, EVENT_ORDER),
        final=FunnelStateMachine(spec),
        plain=FunnelStateMachine(spec.without_cancels()),
        **{
            name: FunnelStateMachine(spec.first_steps(depth))
            for name, depth in prefix_depths.items()
        },
    )
    final, no_cancel = (
        game_depth(F.col(name), spec.n_steps) for name in ("final", "plain")
    )
    reached_depths = [
        F.when(F.col(name) >= depth, depth) for name, depth in prefix_depths.items()
    ]
    peak = F.array_max(F.array(final, *reached_depths))
    return progress.groupBy(
        "log_day",
        final.alias("final_depth"),
        peak.alias("peak_depth"),
        no_cancel.alias("plain_depth"),
    ).agg(F.count("*").alias("players"))


def cancel_recovery(log: DataFrame, spec: FunnelSpec = MATCH_FLOW) -> DataFrame:
    """Count rollbacks and same-day recoveries per day and depth, with the mean time to recover.

    A depth must be regained before it can be lost again, so within a ``from_depth`` partition the
    change that follows a rollback is always its recovery.
    """
    higher_depth = F.greatest("depth", "depth_before")
    by_depth = _find_depth_changes(log, spec).divided_by("from_depth", higher_depth)
    changes = by_depth.annotate(regained_ms=lead_value(F.col("time_ms"))).rows
    return (
        changes.where(F.col("depth") < F.col("depth_before"))
        .groupBy("log_day", "from_depth")
        .agg(
            F.count("*").alias("rollbacks"),
            F.count("regained_ms").alias("regained"),
            F.avg(F.col("regained_ms") - F.col("time_ms")).alias("mean_regain_ms"),
        )
    )


def step_duration_percentiles(
    log: DataFrame,
    spec: FunnelSpec = MATCH_FLOW,
    percentiles: tuple[int, ...] = (50, 90, 99),
) -> DataFrame:
    """Compute exact daily percentiles of the time from the previous depth change to each step."""
    changes = (
        _find_depth_changes(log, spec)
        .annotate(changed_ms=lag_value(F.col("time_ms")))
        .rows
    )
    advances = changes.where(
        (F.col("depth") > F.col("depth_before")) & (F.col("depth") > 1)
    )
    durations = advances.select(
        "log_day",
        F.col("depth").alias("step_no"),
        (F.col("time_ms") - F.col("changed_ms")).alias("duration_ms"),
    )
    renames = {
        "n": "n_durations",
        "mean": "mean_ms",
        **{f"p{p}": f"p{p}_ms" for p in percentiles},
    }
    summary = exact_percentiles(
        durations, ["log_day", "step_no"], "duration_ms", percentiles
    )
    return summary.withColumnsRenamed(renames)


def drop_off_next_event(log: DataFrame, spec: FunnelSpec = MATCH_FLOW) -> DataFrame:
    """Count drop-offs by final depth and the event after the last depth change (null if none)."""
    valid_rows = filter_dated_rows(log).where(F.col("logtype").isNotNull())
    events = Sequences.of(valid_rows, PLAYER_DAY_KEY, EVENT_ORDER).distinct()
    events = events.annotate(next_logtype=lead_value(F.col("logtype")))
    running_depths = with_running_depth(events, spec, payload=["next_logtype"]).rows
    last_change = F.max_by(F.struct("depth", "next_logtype"), F.struct(*EVENT_ORDER))
    return (
        running_depths.where(F.col("depth") != F.col("depth_before"))
        .groupBy(*PLAYER_DAY_KEY)
        .agg(last_change.alias("last"))
        .select("last.*")
        .where(F.col("depth").between(1, spec.n_steps - 1))
        .groupBy("depth", "next_logtype")
        .agg(F.count("*").alias("player_days"))
    )


def premature_step_audit(log: DataFrame, spec: FunnelSpec = MATCH_FLOW) -> DataFrame:
    """Count step events ignored due to a missing prior step, a sign of lost or misordered rows."""
    events = with_running_depth(
        _build_funnel_sequences(log, spec), spec, payload=["copies"]
    ).rows
    is_premature = F.col("cancel_to").isNull() & (
        F.col("depth_before") < F.col("step_index")
    )
    return (
        classify_events(events, spec)
        .where(is_premature)
        .groupBy("log_day", "logtype", "depth_before")
        .agg(F.sum("copies").alias("n_rows"), count_players().alias("n_players"))
    )


def late_row_impact(
    log: DataFrame, spec: FunnelSpec = MATCH_FLOW, grace_period_ms: int = HOUR_MS
) -> DataFrame:
    """Compare final step totals with those of a report run ``grace_period_ms`` after midnight.

    Late steps add players and late cancels remove them, so gains and losses are counted separately.
    """
    cutoff_ms = utc_day_start(F.col("log_day")) + DAY_MS + grace_period_ms
    events = filter_dated_rows(log).withColumn(
        "on_time", F.col("stored_ms") < cutoff_ms
    )
    progress = compute_final_progress(
        Sequences.of(events, PLAYER_DAY_KEY, EVENT_ORDER, payload=["on_time"]),
        final=FunnelStateMachine(spec),
        early=FunnelStateMachine(spec, only="on_time"),
    )
    in_final, in_early = (
        F.col(name) >= F.col("step_no") for name in ("final", "early")
    )
    return (
        explode_steps(progress, spec.n_steps)
        .groupBy("log_day", "step_no")
        .agg(
            F.count_if(in_final).alias("players"),
            F.count_if(in_early).alias("early_players"),
            F.count_if(in_final & ~in_early).alias("gained"),
            F.count_if(in_early & ~in_final).alias("lost"),
        )
    )


def conversion_correlates(log: DataFrame, spec: FunnelSpec = MATCH_FLOW) -> DataFrame:
    """Compute the odds ratio of conversion versus drop-off for each non-funnel event type."""
    events = filter_dated_rows(log)
    depths = checkpoint(compute_funnel_depths(events, PLAYER_DAY_KEY, spec))
    entrants = depths.where(F.col("depth") > 0)
    converted = F.col("depth") == spec.n_steps

    non_funnel = events.where(~F.col("logtype").isin(spec.codes)).select(
        *PLAYER_DAY_KEY, "logtype"
    )
    outcome_counts = (
        join_null_safe(non_funnel.distinct(), entrants, PLAYER_DAY_KEY, "inner")
        .groupBy("logtype")
        .agg(
            F.count_if(converted).alias("done_with"),
            F.count_if(~converted).alias("dropped_with"),
        )
    )
    n_converted, n_dropped = entrants.agg(
        F.count_if(converted), F.count_if(~converted)
    ).first()
    converted_with = F.col("done_with")
    dropped_with = F.col("dropped_with")
    converted_without = n_converted - converted_with
    dropped_without = n_dropped - dropped_with
    odds_ratio = F.try_divide(
        converted_with.cast("double") * dropped_without,
        converted_without.cast("double") * dropped_with,
    )
    return outcome_counts.select(
        "logtype",
        converted_with,
        converted_without.alias("done_without"),
        dropped_with,
        dropped_without.alias("dropped_without"),
        odds_ratio.alias("odds_ratio"),
    )


def _build_funnel_sequences(log: DataFrame, spec: FunnelSpec) -> Sequences:
    funnel_events = filter_dated_rows(log).where(F.col("logtype").isin(spec.codes))
    return Sequences.of(funnel_events, PLAYER_DAY_KEY, EVENT_ORDER)


def _find_depth_changes(log: DataFrame, spec: FunnelSpec) -> Sequences:
    running_depths = with_running_depth(_build_funnel_sequences(log, spec), spec)
    return running_depths.where(F.col("depth") != F.col("depth_before"))


def run_cancel_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily impact of cancels on funnel depth."""
    return cancel_impact(read_log(spark, data_dir))


def run_cancel_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and how quickly players recover cancelled progress."""
    return cancel_recovery(read_log(spark, data_dir))


def run_step_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of the time between funnel steps."""
    return step_duration_percentiles(read_log(spark, data_dir))


def run_drop_off_next_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which events directly follow a funnel drop-off."""
    return drop_off_next_event(read_log(spark, data_dir))


def run_premature_step_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count step events that the funnel ignores because an earlier step is missing."""
    return premature_step_audit(read_log(spark, data_dir))


def run_late_row_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare final step totals with those of a report run one hour after midnight."""
    return late_row_impact(read_log(spark, data_dir))


def run_conversion_correlates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which non-funnel events correlate with conversion."""
    return conversion_correlates(read_log(spark, data_dir))
