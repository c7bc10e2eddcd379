"""Client version history per player and crash metrics per version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.events import CRASH, EVENT_ORDER, LOGIN, NEW_USER, filter_complete_rows
from playtrail.functions.payloads import extract_json_field
from playtrail.functions.times import utc_day
from playtrail.operators.sequences import (
    SEGMENT,
    Sequences,
    lead_value,
    last_non_null,
    lag_value,
)
from playtrail.sources.parquet import read_log
from playtrail.sources.tables import SnapshotTable
from playtrail.workspace import new_scratch_path, materialize_as_parquet

_VERSION_EVENT_CODES = [LOGIN, NEW_USER]


def forward_fill_versions(log_df: DataFrame) -> Sequences:
    """Deduplicate each player's events and forward-fill ``client_version`` with no lookback limit.

    Filling along the player's sequence avoids a join to a history table and stays parallel for
    heavily skewed accounts. Conflicting duplicates of an event use the minimum version.
    """
    version = extract_json_field(F.col("extra"), "ver", "string")
    reported_version = F.when(F.col("logtype").isin(_VERSION_EVENT_CODES), version)
    events_df = (
        filter_complete_rows(log_df)
        .withColumn("reported", reported_version)
        .withColumn("reported", F.nullif(F.col("reported"), F.lit("")))
    )
    # Lag each column separately, because a struct of them would be shuffled with every row.
    lag_measures = {f"{name}_before": lag_value(F.col(name)) for name in EVENT_ORDER}
    current_version = F.coalesce("reported", "earlier_version")
    return (
        Sequences.of(events_df, ["player_uid"], EVENT_ORDER, payload=["reported"])
        .annotate_within_segments(
            then_by=[F.asc_nulls_last("reported")], **lag_measures
        )
        .where(~F.struct(*lag_measures).eqNullSafe(F.struct(*EVENT_ORDER)))
        .annotate(earlier_version=last_non_null(F.col("reported")))
        .transform(lambda df, _: df.withColumn("client_version", current_version))
    )


def count_events_by_version(log_df: DataFrame) -> Sequences:
    """Count each player's events and crashes by day and version.

    An event that changes the version is counted in a separate row that retains its ordering
    columns, such as ``time_ms``. Those columns are null in all other rows.
    """
    log_day = utc_day(F.col("time_ms")).alias("log_day")
    is_version_change = ~F.col("client_version").eqNullSafe(F.col("earlier_version"))

    def count_events(
        events_df: DataFrame, partition_cols: tuple[str, ...]
    ) -> DataFrame:
        order_cols = (
            [SEGMENT, *EVENT_ORDER] if SEGMENT in partition_cols else EVENT_ORDER
        )
        change_keys = [
            F.when(is_version_change, F.col(name)).alias(name) for name in order_cols
        ]
        return events_df.groupBy(
            "player_uid", log_day, "client_version", *change_keys
        ).agg(
            F.count("*").alias("n_events"),
            F.count_if(F.col("logtype") == CRASH).alias("crashes"),
        )

    return forward_fill_versions(log_df).transform(count_events)


def build_version_history(
    log_df: DataFrame, version_counts: Sequences | None = None
) -> DataFrame:
    """Return one row per player and contiguous version interval. The latest has a null end.

    If given, ``version_counts`` from :func:`count_events_by_version` is read instead of the log.
    """
    version_counts = version_counts or count_events_by_version(
        log_df.where(F.col("logtype").isin(_VERSION_EVENT_CODES))
    )
    version_changes = version_counts.where(F.col("time_ms").isNotNull())
    intervals = version_changes.annotate(
        end_ms=lead_value(F.col("time_ms")), end_event_id=lead_value(F.col("event_id"))
    )
    start_cols = F.col("time_ms").alias("start_ms"), F.col("event_id").alias(
        "start_event_id"
    )
    return intervals.rows.select(
        "player_uid", "client_version", *start_cols, "end_ms", "end_event_id"
    )


def compute_client_version_health(
    log_df: DataFrame, version_counts: Sequences | None = None
) -> DataFrame:
    """Compute event, player and crash counts and the crash-free player rate per day and version.

    If given, ``version_counts`` from :func:`count_events_by_version` is read instead of the log.
    """
    version_counts = version_counts or count_events_by_version(log_df)
    player_counts_df = version_counts.rows.groupBy(
        "log_day", "client_version", "player_uid"
    ).agg(F.sum("n_events").alias("n_events"), F.sum("crashes").alias("crashes"))
    n_players = F.count("*")
    n_crashed_players = F.count_if(F.col("crashes") > 0)
    return player_counts_df.groupBy("log_day", "client_version").agg(
        F.sum("n_events").alias("n_events"),
        n_players.alias("n_players"),
        F.sum("crashes").alias("crashes"),
        n_crashed_players.alias("crashed_players"),
        ((n_players - n_crashed_players) / n_players).alias("crash_free"),
    )


def run_client_version_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each player's client version history and return crash metrics per day and version."""
    log_df = read_log(spark, data_dir)
    version_counts = count_events_by_version(log_df).transform(
        lambda df, _: materialize_as_parquet(df)
    )
    history_table = SnapshotTable(spark, output or new_scratch_path(spark, "versions"))
    history_table.replace(build_version_history(log_df, version_counts))
    return compute_client_version_health(log_df, version_counts)
