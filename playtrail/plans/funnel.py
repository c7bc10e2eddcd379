"""Funnel depth and conversion metrics. Each player-day is evaluated as a separate funnel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.events import (
    EVENT_KEY,
    EVENT_ORDER,
    NEW_USER,
    PLAYER_DAY_KEY,
    filter_dated_rows,
    filter_player_rows,
)
from playtrail.functions.arrays import format_vector
from playtrail.functions.times import floor_div
from playtrail.funnel_spec import MATCH_FLOW, FunnelSpec
from playtrail.operators.funnel import (
    MAX_GAMES,
    classify_events,
    flag_vector,
    compute_funnel_depths,
    compute_funnel_progress,
    game_depth,
    with_running_depth,
)
from playtrail.operators.reshape import sum_slots
from playtrail.operators.sequences import Sequences
from playtrail.sources.parquet import read_log


def explode_steps(df: DataFrame, n_steps: int | Column) -> DataFrame:
    """Explode each row into one per 1-based ``step_no``, so steps with no players still appear."""
    return df.withColumn(
        "step_no", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(n_steps)))
    )


def compute_step_totals(
    depths: DataFrame, keys: Sequence[str], n_steps: int
) -> DataFrame:
    """Count the ``players`` at or beyond each step per key, with the step conversion rate.

    ``step_rate`` is relative to the previous step's count, or to all players for the first step.
    """
    depth, step_no = F.col("depth"), F.col("step_no")
    n_players = F.count_if(depth >= step_no)
    conversion_rate = F.try_divide(n_players, F.count_if(depth >= step_no - 1))
    return (
        explode_steps(depths, n_steps)
        .groupBy(*keys, "step_no")
        .agg(n_players.alias("players"), conversion_rate.alias("step_rate"))
    )


def player_day_depths(log: DataFrame, spec: FunnelSpec = MATCH_FLOW) -> DataFrame:
    """Compute each player-day's final depth, which can be below its peak after a cancel."""
    return compute_funnel_depths(filter_dated_rows(log), PLAYER_DAY_KEY, spec)


def funnel_flags(log: DataFrame, spec: FunnelSpec = MATCH_FLOW) -> DataFrame:
    """Encode each player-day's first game as a 0/1 vector, with a 1 for each completed step."""
    flags = flag_vector(F.col("depth"), spec.n_steps, games=1)
    return player_day_depths(log, spec).select(*PLAYER_DAY_KEY, flags.alias("flags"))


def funnel_totals(log: DataFrame, spec: FunnelSpec = MATCH_FLOW) -> DataFrame:
    """Count the players at or beyond each step at the end of each day."""
    return compute_step_totals(player_day_depths(log, spec), ["log_day"], spec.n_steps)


def funnel_rounds(
    log: DataFrame, spec: FunnelSpec = MATCH_FLOW, max_games: int = MAX_GAMES
) -> DataFrame:
    """Compute the depth of each game in a player-day, up to ``max_games``.

    The first game is always included; later games need at least one completed step.
    """
    progress = F.col("progress")
    games_started = floor_div(progress + spec.n_steps - 1, spec.n_steps)
    last_game = F.least(F.greatest(games_started, F.lit(1)), F.lit(max_games))
    depth = game_depth(progress, spec.n_steps, F.col("game_no"))
    return (
        compute_funnel_progress(filter_dated_rows(log), PLAYER_DAY_KEY, spec)
        .withColumn("game_no", F.explode(F.sequence(F.lit(1), last_game)))
        .select(*PLAYER_DAY_KEY, "game_no", depth.alias("depth"))
    )


def flag_vector_sums(log: DataFrame, spec: FunnelSpec = MATCH_FLOW) -> DataFrame:
    """Sum each day's flag vectors element-wise to count players per game and step."""
    progress = compute_funnel_progress(filter_dated_rows(log), PLAYER_DAY_KEY, spec)
    progress_counts = progress.groupBy("log_day", "progress").count()
    vectors = progress_counts.withColumn(
        "flags", flag_vector(F.col("progress"), spec.n_steps)
    )
    return sum_slots(vectors, ["log_day"], "flags", weight="count")


def games_per_day_distribution(
    log: DataFrame, spec: FunnelSpec = MATCH_FLOW
) -> DataFrame:
    """Count players per day by number of completed games, including zero and with no cap."""
    games = floor_div(F.col("progress"), spec.n_steps).alias("games")
    progress = compute_funnel_progress(filter_dated_rows(log), PLAYER_DAY_KEY, spec)
    return progress.groupBy("log_day", games).agg(F.count("*").alias("players"))


def new_user_time_to_convert(
    log: DataFrame, spec: FunnelSpec = MATCH_FLOW
) -> DataFrame:
    """Compute each new user's depth and time from first registration to conversion, across days.

    Registration is prepended as an extra step to avoid a join back to the log. It sorts first
    within its millisecond, so all events with the same timestamp are counted.
    """
    extended_spec = spec.preceded_by([NEW_USER])
    events = filter_player_rows(log).where(F.col("logtype").isin(extended_spec.codes))
    events = events.withColumn(
        "event_id", F.when(F.col("logtype") != NEW_USER, F.col("event_id"))
    )
    running_depths = with_running_depth(
        Sequences.of(events, ["player_uid"], EVENT_ORDER), extended_spec
    ).rows

    depth_change = F.col("depth") - F.col("depth_before")
    converted_at_ms = F.max(
        F.when(F.col("depth") == extended_spec.n_steps, F.col("time_ms"))
    )
    return (
        running_depths.where(depth_change != 0)
        .groupBy("player_uid")
        .agg(
            F.min("time_ms").alias("new_user_ms"),
            (F.sum(depth_change) - 1).alias("depth"),
            (converted_at_ms - F.min("time_ms")).alias("convert_ms"),
            F.count_if(depth_change < 0).alias("cancels"),
        )
    )


def run_classify_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each log row with the funnel step or cancel that its code maps to."""
    return classify_events(read_log(spark, data_dir).select(*EVENT_KEY), MATCH_FLOW)


def run_funnel_with_cancel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player-day's final depth with cancels applied."""
    return player_day_depths(read_log(spark, data_dir))


def run_ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player-day's final depth with cancels ignored."""
    return player_day_depths(read_log(spark, data_dir), MATCH_FLOW.without_cancels())


def run_funnel_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player-day's step flags formatted as a string."""
    flags = funnel_flags(read_log(spark, data_dir))
    return flags.withColumn("flags", format_vector(F.col("flags")))


def run_funnel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily player counts for each funnel step."""
    return funnel_totals(read_log(spark, data_dir))


def run_funnel_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the depth of each of a player-day's first five games."""
    return funnel_rounds(read_log(spark, data_dir))


def run_flag_vector_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily step totals for each of the first five games."""
    return flag_vector_sums(read_log(spark, data_dir))


def run_games_per_day_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily distribution of completed games per player."""
    return games_per_day_distribution(read_log(spark, data_dir))


def run_new_user_time_to_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each new user's funnel depth and time to convert."""
    return new_user_time_to_convert(read_log(spark, data_dir))
