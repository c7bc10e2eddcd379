"""Live hourly counts of rows, active players and new users, by event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.events import NEW_USER
from playtrail.functions.times import HOUR_MS
from playtrail.operators.joins import join_null_safe
from playtrail.sources.daily import TouchedTimes
from playtrail.sources.files import join_path
from playtrail.sources.tables import UpsertTable
from playtrail.streaming.live_table import LiveTable
from playtrail.workspace import checkpoint

_SCHEMA = "hour_ms bigint, n_rows bigint, n_players bigint, new_users bigint"
_VISIT_SCHEMA = "hour_ms bigint, player_uid bigint, is_new boolean"
_VISIT_KEY = ["hour_ms", "player_uid"]


class HourlyActivity(LiveTable):
    """Maintain exact counts per UTC hour. Each batch writes only the hours that it changes.

    Lateness is unbounded, so state can never be evicted. Player visits per hour are therefore kept
    in a table instead of Spark's state store. Each batch is pre-aggregated to one row per player
    and hour before any shuffle, and only those keys are looked up.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.hours = UpsertTable(
            spark, join_path(folder, "hours"), _SCHEMA, ["hour_ms"]
        )
        self.visits = UpsertTable(
            spark,
            join_path(folder, "visits"),
            _VISIT_SCHEMA,
            _VISIT_KEY,
            F.col("hour_ms"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        event_time = F.col("time_ms")
        # The start of the earliest hour underflows a 64-bit integer, so clamp it to the minimum.
        hour = F.coalesce(
            F.try_subtract(event_time, F.pmod(event_time, F.lit(HOUR_MS))),
            F.lit(-(2**63)),
        )
        is_new = F.col("logtype").eqNullSafe(NEW_USER).alias("is_new")
        return stream_df.where(event_time.isNotNull()).select(
            hour.alias("hour_ms"), "player_uid", is_new
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        hour = F.col("hour_ms")
        metric_cols = ["n_rows", "n_players", "new_users"]
        incoming_df = checkpoint(
            batch_df.groupBy(_VISIT_KEY).agg(
                F.count("*").alias("n_rows"), F.max("is_new").alias("is_new")
            )
        )
        batch_times = TouchedTimes.of(incoming_df, hour)
        hour_filter = batch_times.may_include(hour, hour)
        existing_visits_df = self.visits.read(
            batch_times.days, hour_filter, incoming_df.select(_VISIT_KEY)
        )
        is_first_visit = F.col("was_new").isNull()
        is_new_registration = F.col("is_new") & ~F.col("was_new").eqNullSafe(True)
        joined_df = checkpoint(
            join_null_safe(
                incoming_df,
                existing_visits_df.toDF(*_VISIT_KEY, "was_new"),
                _VISIT_KEY,
                "left",
            )
        )

        existing_totals_df = self.hours.read(where=hour_filter)
        increments_df = joined_df.select(
            hour,
            "n_rows",
            is_first_visit.cast("long"),
            is_new_registration.cast("long"),
        )
        totals_df = (
            existing_totals_df.union(increments_df)
            .groupBy(hour)
            .agg(*[F.sum(c).alias(c) for c in metric_cols])
        )
        # Commit the counts first. If the job failed after committing only the visits, the retry
        # would treat every player as already counted.
        self.hours.upsert(totals_df, batch_id, instead_of=existing_totals_df)
        self.visits.upsert(
            joined_df.where(is_first_visit | is_new_registration).select(
                *_VISIT_KEY, "is_new"
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.hours.read()


def run_stream_hourly_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the log into the live hourly counts."""
    return HourlyActivity.from_history(spark, data_dir, output)
