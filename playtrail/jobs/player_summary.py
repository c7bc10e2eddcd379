"""Incrementally updated summary table of every player's first and last activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.events import NEW_USER, filter_player_rows
from playtrail.functions.times import DAY_MS, floor_div
from playtrail.sources.parquet import read_log
from playtrail.sources.tables import UpsertTable
from playtrail.workspace import new_scratch_path, materialize_as_parquet

# Store the active dates rather than a count, because late-arriving rows repeat dates across loads.
# ``load_rows`` is the contribution of the player's latest load (``load_day``) to ``n_rows``.
_SCHEMA = (
    "player_uid bigint, first_ms bigint, last_ms bigint, new_user_ms bigint, "
    "days array<date>, n_rows bigint, load_day bigint, load_rows bigint"
)


class PlayerSummary:
    """Player summary table at ``path``. A load consists of the rows ingested on one UTC date.

    Loads are applied in date order. The latest load may be incomplete, so it can be reapplied in
    full, replacing its previous contribution. Earlier loads are final: reapplying one is a no-op,
    and applying one that was skipped is an error.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = UpsertTable(spark, path, _SCHEMA, keys=["player_uid"])

    def catch_up(self, log_df: DataFrame) -> None:
        """Reapply the last committed load and apply all newer loads in the log."""
        if (last_load_day := self.table.last_batch()) is not None:
            log_df = log_df.where(F.col("stored_ms") >= last_load_day * DAY_MS)
        self.apply_loads(log_df)

    def apply_loads(self, log_df: DataFrame) -> None:
        """Read ``log_df`` once and commit each load separately. Loads must be passed in full."""
        event_time = F.col("time_ms")
        loads_df = materialize_as_parquet(
            filter_player_rows(log_df)
            .groupBy(
                floor_div(F.col("stored_ms"), DAY_MS).alias("load_day"), "player_uid"
            )
            .agg(
                F.min(event_time).alias("first_ms"),
                F.max(event_time).alias("last_ms"),
                F.min(F.when(F.col("logtype") == NEW_USER, event_time)).alias(
                    "new_user_ms"
                ),
                F.collect_set("log_day").alias("days"),
                F.count("*").alias("load_rows"),
            )
            .sortWithinPartitions("load_day")
        )
        for (load_day,) in sorted(loads_df.select("load_day").distinct().collect()):
            self._upsert(loads_df.where(F.col("load_day") == load_day), load_day)

    def _upsert(self, load_df: DataFrame, load_day: int) -> None:
        """Insert the load's new players and update existing players that have new rows."""
        existing_df = self.table.read(matching=load_df.select("player_uid"))
        joined_df = load_df.alias("new").join(
            existing_df.alias("old"), "player_uid", "left"
        )
        applied_row_count = F.when(
            F.col("old.load_day") == load_day, F.col("old.load_rows")
        ).otherwise(0)
        row_count_delta = F.col("new.load_rows") - applied_row_count
        updates_df = joined_df.where(row_count_delta > 0).select(
            "player_uid",
            F.least("new.first_ms", "old.first_ms").alias("first_ms"),
            F.greatest("new.last_ms", "old.last_ms").alias("last_ms"),
            F.least("new.new_user_ms", "old.new_user_ms").alias("new_user_ms"),
            F.coalesce(F.array_union("old.days", "new.days"), "new.days").alias("days"),
            (F.coalesce("old.n_rows", F.lit(0)) + row_count_delta).alias("n_rows"),
            "new.load_day",
            "new.load_rows",
        )
        self.table.upsert(updates_df, batch=load_day, amend=True)

    def read(self) -> DataFrame:
        """Return the summary with one row per player."""
        active_days = F.size("days").cast("long").alias("active_days")
        return self.table.read().select(
            "player_uid", "first_ms", "last_ms", "new_user_ms", active_days, "n_rows"
        )


def run_player_summary_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the player summary table, one daily load at a time."""
    summary = PlayerSummary(spark, output or new_scratch_path(spark, "players"))
    summary.catch_up(read_log(spark, data_dir))
    return summary.read()
