"""Player sessions built from the event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.events import filter_player_rows
from playtrail.functions.times import DAY_MS, floor_div
from playtrail.operators.sessions import (
    SESSION_GAP_MS,
    SPAN_SCHEMA,
    to_activity_spans,
    merge_spans,
)
from playtrail.sources.daily import TouchedTimes
from playtrail.sources.files import join_path
from playtrail.sources.tables import UpsertTable
from playtrail.streaming.live_table import LiveTable
from playtrail.workspace import checkpoint


class PlayerSessions(LiveTable):
    """Maintain one row per session, including open sessions.

    A late event can extend any session or merge two, so sessions are never final. Each batch is
    merged with its players' existing sessions around the same hours, and the result replaces them.
    A session is stored in every day partition it spans, so lookups find it whenever it started.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap_ms: int = SESSION_GAP_MS
    ) -> None:
        super().__init__(spark, folder)
        self.gap_ms = gap_ms
        self.sessions = UpsertTable(
            spark,
            join_path(folder, "sessions"),
            f"{SPAN_SCHEMA}, later_day bigint",
            keys=["start_ms", "end_ms", "player_uid", "later_day"],
            time=F.coalesce(F.col("later_day") * DAY_MS, "start_ms"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_player_rows(stream_df).select("player_uid", "time_ms")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        lookup_times = TouchedTimes.of(batch_df, F.col("time_ms")).widened(
            self.gap_ms, self.gap_ms
        )
        may_overlap = lookup_times.may_include(F.col("start_ms"), F.col("end_ms"))
        players_df = checkpoint(batch_df.select("player_uid").distinct())
        session_days_df = self.sessions.read(lookup_times.days, may_overlap, players_df)
        existing_df = checkpoint(session_days_df.drop("later_day").distinct())
        merged_df = merge_spans(
            existing_df.unionByName(to_activity_spans(batch_df)), self.gap_ms
        )
        self.sessions.upsert(
            _explode_session_days(merged_df),
            batch_id,
            instead_of=_explode_session_days(existing_df),
        )

    def read(self) -> DataFrame:
        return self.sessions.read(where=F.col("later_day").isNull()).drop("later_day")


def _explode_session_days(sessions_df: DataFrame) -> DataFrame:
    """Explode each session to one row per day it spans. ``later_day`` is null on the first day."""
    first_day, last_day = (floor_div(F.col(c), DAY_MS) for c in ("start_ms", "end_ms"))
    exploded_df = sessions_df.withColumn(
        "later_day", F.explode(F.sequence(first_day, last_day))
    )
    return exploded_df.withColumn("later_day", F.nullif(F.col("later_day"), first_day))


def run_stream_player_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the log into the live session table."""
    return PlayerSessions.from_history(spark, data_dir, output)
