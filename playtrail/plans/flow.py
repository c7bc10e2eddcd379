"""Event transition and path analysis per player-day, covering funnel and non-funnel events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtrail.events import (
    EVENT_ORDER,
    GAME_RESULT,
    NEW_USER,
    PLAYER_DAY_KEY,
    filter_complete_rows,
)
from playtrail.functions.arrays import format_path
from playtrail.operators.markov import (
    compute_hitting_probabilities,
    compute_removal_effects,
)
from playtrail.operators.patterns import mine_frequent_patterns
from playtrail.operators.sequences import Sequences, lead_value, total_before
from playtrail.sources.parquet import read_log


def event_sequences(log: DataFrame) -> Sequences:
    """Build ordered, deduplicated event sequences per player-day, excluding incomplete rows."""
    return Sequences.of(
        filter_complete_rows(log), PLAYER_DAY_KEY, EVENT_ORDER
    ).distinct()


def event_transitions(log: DataFrame) -> DataFrame:
    """Compute the count, probability and mean time gap of each event-to-event transition.

    A null ``to_logtype`` marks the end of a sequence.
    """
    events = event_sequences(log).annotate(
        to_logtype=lead_value(F.col("logtype")), next_ms=lead_value(F.col("time_ms"))
    )
    pairs = events.rows.groupBy(
        F.col("logtype").alias("from_logtype"), "to_logtype"
    ).agg(
        F.count("*").alias("transitions"),
        F.avg(F.col("next_ms") - F.col("time_ms")).alias("mean_gap_ms"),
    )
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_logtype"))
    probability = (F.col("transitions") / total_outgoing).alias("probability")
    return pairs.select(
        "from_logtype", "to_logtype", "transitions", probability, "mean_gap_ms"
    )


def completion_probability(log: DataFrame, goal: int = GAME_RESULT) -> DataFrame:
    """Compute the probability of reaching ``goal`` from each event in the observed Markov chain."""
    return compute_hitting_probabilities(_count_transitions(log), goal).select(
        F.col("state").alias("logtype"),
        "n_events",
        F.col("chance").alias("probability"),
    )


def event_removal_effect(log: DataFrame, goal: int = GAME_RESULT) -> DataFrame:
    """Compute the probability that a player-day reaches ``goal``, with and without each event.

    A removed event is treated as an absorbing state that never converts.
    """
    return (
        compute_removal_effects(_count_transitions(log), goal)
        .where(F.col("state") != goal)
        .select(
            F.col("state").alias("logtype"),
            F.col("base_chance").alias("base_probability"),
            F.col("chance_without").alias("probability_without"),
        )
    )


def top_new_user_paths(
    log: DataFrame, max_length: int = 6, top_n: int = 100
) -> DataFrame:
    """Rank the top paths of up to ``max_length`` events after a player-day's first registration."""
    is_registration = F.col("logtype") == NEW_USER
    since_registration = (
        event_sequences(log)
        .annotate(registrations_before=total_before(is_registration.cast("long")))
        .where(is_registration | (F.col("registrations_before") > 0))
    )
    indexed_events = since_registration.annotate(place=total_before(F.lit(1))).rows
    codes = F.sort_array(F.collect_list(F.struct("place", "logtype")))["logtype"]
    top_paths = (
        indexed_events.where(F.col("place") <= max_length)
        .groupBy(*PLAYER_DAY_KEY)
        .agg(format_path(F.slice(codes, 2, max_length)).alias("event_path"))
        .groupBy("event_path")
        .agg(F.count("*").alias("player_days"))
        .orderBy(F.desc("player_days"), "event_path")
        .limit(top_n)
    )
    entry = F.struct(
        (-F.col("player_days")).alias("rarity"), "event_path", "player_days"
    )
    ranked = top_paths.agg(F.sort_array(F.collect_list(entry)).alias("ranking"))
    return ranked.select(F.posexplode("ranking").alias("index", "entry")).select(
        (F.col("index") + 1).cast("long").alias("path_rank"),
        "entry.event_path",
        "entry.player_days",
    )


def frequent_event_sequences(
    log: DataFrame, min_support: float = 0.25, max_length: int = 5
) -> DataFrame:
    """Mine candidate funnels: sequential patterns in at least ``min_support`` of player-days."""
    patterns = mine_frequent_patterns(
        event_sequences(log), "logtype", min_support, max_length
    )
    return patterns.where(F.size("pattern") >= 2).select(
        format_path(F.col("pattern")).alias("event_pattern"),
        F.size("pattern").cast("long").alias("n_steps"),
        F.col("support").alias("player_days"),
    )


def _count_transitions(log: DataFrame) -> DataFrame:
    counts = event_transitions(log).select("from_logtype", "to_logtype", "transitions")
    return counts.toDF("source", "target", "transitions")


def run_event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition statistics for consecutive events."""
    return event_transitions(read_log(spark, data_dir))


def run_completion_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of reaching a game result from each event."""
    return completion_probability(read_log(spark, data_dir))


def run_event_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event's removal effect on the probability of reaching a game result."""
    return event_removal_effect(read_log(spark, data_dir))


def run_top_new_user_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common event paths after registration."""
    return top_new_user_paths(read_log(spark, data_dir))


def run_frequent_event_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequential event patterns that occur in at least 25% of player-days."""
    return frequent_event_sequences(read_log(spark, data_dir))
