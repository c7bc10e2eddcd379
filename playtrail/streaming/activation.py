"""Streaming job that joins registrations to game results to track new user activation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.events import GAME_RESULT, NEW_USER, filter_player_rows
from playtrail.functions.times import DAY_MS, utc_day, utc_day_start
from playtrail.operators.joins import join_lookup
from playtrail.sources.daily import TouchedTimes
from playtrail.sources.files import join_path
from playtrail.sources.tables import AppendTable, UpsertTable
from playtrail.streaming.live_table import LiveTable
from playtrail.workspace import checkpoint

_ACTIVATION_SCHEMA = (
    "player_uid bigint, cohort_day date, new_user_ms bigint, activated_ms bigint"
)
_GAME_RESULT_SCHEMA = "player_uid bigint, time_ms bigint"
_ACTIVATION_KEY = ["cohort_day", "player_uid"]


class NewUserActivation(LiveTable):
    """Track the first game result within 24 hours, if any, per player and registration day.

    Events can arrive out of order, and a late registration shifts the 24-hour window. Results are
    therefore persisted too, and each batch recomputes its players' activations for nearby days.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        day_start_ms = utc_day_start(F.col("cohort_day"))
        self.activations = UpsertTable(
            spark,
            join_path(folder, "activations"),
            _ACTIVATION_SCHEMA,
            _ACTIVATION_KEY,
            day_start_ms,
        )
        self.results = AppendTable(
            spark,
            join_path(folder, "results"),
            _GAME_RESULT_SCHEMA,
            ["time_ms"],
            F.col("time_ms"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        df = filter_player_rows(stream_df).where(
            F.col("logtype").isin(NEW_USER, GAME_RESULT)
        )
        return df.select("player_uid", "time_ms", "logtype", "log_day")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        is_result = F.col("logtype") == GAME_RESULT
        self.results.append(
            batch_df.where(is_result).select("player_uid", "time_ms"), batch_id
        )

        batch_times = TouchedTimes.of(batch_df, F.col("time_ms"))
        players_df = checkpoint(batch_df.select("player_uid").distinct())
        existing_df = self.activations.read(
            batch_times.widened(DAY_MS, 0).days, matching=players_df
        )
        incoming_df = batch_df.where(~is_result).select(
            "log_day", "player_uid", "time_ms"
        )
        registrations_df = checkpoint(
            existing_df.select(*_ACTIVATION_KEY, "new_user_ms")
            .union(incoming_df)
            .groupBy(*_ACTIVATION_KEY)
            .agg(F.min("new_user_ms").alias("new_user_ms"))
        )
        results_df = self.results.read(batch_times.widened(DAY_MS, DAY_MS).days)
        self.activations.upsert(
            _join_activations(registrations_df, results_df),
            batch_id,
            instead_of=existing_df,
        )

    def read(self) -> DataFrame:
        return self.activations.read()


def _join_activations(registrations_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Join each registration to its first game result within 24 hours, if any.

    A result can only activate a registration from the same or the previous day, so it is exploded
    to those two join keys.
    """
    event_time = F.col("time_ms")
    event_day = utc_day(F.col("time_ms"))
    candidates_df = results_df.withColumn(
        "cohort_day", F.explode(F.array(event_day, F.date_sub(event_day, 1)))
    )
    matched_df = join_lookup(
        candidates_df, registrations_df, _ACTIVATION_KEY, "inner"
    ).where((event_time - F.col("new_user_ms")).between(0, DAY_MS))
    return (
        matched_df.unionByName(registrations_df, allowMissingColumns=True)
        .groupBy(*_ACTIVATION_KEY, "new_user_ms")
        .agg(F.min(event_time).alias("activated_ms"))
    )


def run_stream_new_user_activation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the log into the live table of new user activations."""
    return NewUserActivation.from_history(spark, data_dir, output)
