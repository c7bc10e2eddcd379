"""Streaming job that incrementally updates funnel depth per player-day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.events import EVENT_KEY, EVENT_SCHEMA, PLAYER_DAY_KEY, filter_dated_rows
from playtrail.functions.times import utc_day_start
from playtrail.funnel_spec import MATCH_FLOW, FunnelSpec
from playtrail.operators.funnel import compute_funnel_depths
from playtrail.operators.joins import join_lookup
from playtrail.sources.daily import TouchedTimes
from playtrail.sources.files import join_path
from playtrail.sources.tables import AppendTable, UpsertTable
from playtrail.streaming.live_table import LiveTable
from playtrail.workspace import checkpoint

_SCHEMA = "player_uid bigint, log_day date, depth bigint"


class FunnelDepths(LiveTable):
    """Track the funnel depth of every player-day seen so far.

    A late event can fall in the middle of a sequence and change the effect of every later event.
    Funnel events are therefore persisted, and each batch recomputes the player-days it affects.
    """

    def __init__(
        self, spark: SparkSession, folder: str, spec: FunnelSpec = MATCH_FLOW
    ) -> None:
        super().__init__(spark, folder)
        self.spec = spec
        self.moves = AppendTable(
            spark,
            join_path(folder, "moves"),
            EVENT_SCHEMA,
            ["time_ms"],
            F.col("time_ms"),
        )
        self.depths = UpsertTable(
            spark, join_path(folder, "depths"), _SCHEMA, keys=["log_day", "player_uid"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_dated_rows(stream_df.select(*EVENT_KEY))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        is_funnel_event = F.col("logtype").isin(self.spec.codes)
        self.moves.append(batch_df.where(is_funnel_event).select(*EVENT_KEY), batch_id)

        player_days_df = checkpoint(batch_df.select(*PLAYER_DAY_KEY).distinct())
        day_events_df = self.moves.read(
            TouchedTimes.of(player_days_df, utc_day_start(F.col("log_day"))).days
        )
        events_df = join_lookup(
            filter_dated_rows(day_events_df), player_days_df, PLAYER_DAY_KEY, "inner"
        )
        # Placeholder rows with a null logtype give depth 0 to player-days with no funnel events.
        padded_df = events_df.unionByName(player_days_df, allowMissingColumns=True)
        self.depths.upsert(
            compute_funnel_depths(padded_df, PLAYER_DAY_KEY, self.spec), batch_id
        )

    def read(self) -> DataFrame:
        return self.depths.read()


def run_stream_funnel_depths(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the log into the live table of funnel depths."""
    return FunnelDepths.from_history(spark, data_dir, output)
