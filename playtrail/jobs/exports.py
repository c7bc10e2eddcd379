"""CSV extracts for people outside the data team."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.functions.times import DAY_MS
from playtrail.funnel_spec import MATCH_FLOW, FunnelSpec
from playtrail.operators.joins import join_lookup
from playtrail.plans.breakdowns import depths_with_new_user_flag
from playtrail.sources.csv_files import export_csv, create_export_reader
from playtrail.sources.parquet import read_log, read_table
from playtrail.window import STANDARD_WINDOW, AnalysisWindow, filter_time_range
from playtrail.workspace import checkpoint, new_scratch_path


def named_log(
    log_df: DataFrame, profiles_df: DataFrame, log_types_df: DataFrame
) -> DataFrame:
    """Enrich every log row with the player's nickname and the event type name."""
    with_types_df = join_lookup(
        log_df, log_types_df.select("logtype", "type_name"), ["logtype"]
    )
    events_df = with_types_df.select(
        "time_ms", "player_uid", "event_id", "type_name", "extra"
    )
    enriched_df = join_lookup(
        events_df, profiles_df.select("player_uid", "nickname"), ["player_uid"]
    )
    return enriched_df.select(
        "time_ms", "player_uid", "event_id", "nickname", "type_name", "extra"
    )


def export_named_log(
    log_df: DataFrame,
    profiles_df: DataFrame,
    log_types_df: DataFrame,
    output_dir: str,
    name: str = "named_log.csv",
    overwrite: bool = False,
) -> DataFrame:
    """Write :func:`named_log` as CSV and return the data read back from the exported files."""
    enriched_df = named_log(log_df, profiles_df, log_types_df)
    path = export_csv(enriched_df, output_dir, name, overwrite=overwrite)
    return create_export_reader(log_df.sparkSession, enriched_df.schema).load(path)


def build_dropout_audience(
    log_df: DataFrame,
    profiles_df: DataFrame,
    window: AnalysisWindow,
    spec: FunnelSpec = MATCH_FLOW,
) -> DataFrame:
    """Build a win-back audience of start-day funnel dropouts who did not return in the window."""
    events_df = log_df.where(F.col("player_uid").isNotNull())
    depths_df = depths_with_new_user_flag(
        window.day_rows(events_df), ("player_uid",), spec
    )
    retained_df = filter_time_range(
        events_df, window.start_ms + DAY_MS, window.end_ms
    ).select("player_uid")
    return (
        depths_df.where(F.col("depth").between(1, spec.n_steps - 1))
        .join(retained_df.distinct(), "player_uid", "left_anti")
        .join(profiles_df.select("player_uid", "channel"), "player_uid", "left")
    )


def export_dropout_audience(
    log_df: DataFrame,
    profiles_df: DataFrame,
    window: AnalysisWindow,
    output_dir: str,
    overwrite: bool = False,
) -> DataFrame:
    """Write :func:`build_dropout_audience` as CSV and return it with its original string values."""
    audience_df = checkpoint(build_dropout_audience(log_df, profiles_df, window))
    export_csv(
        audience_df,
        output_dir,
        f"dropouts_{window.start:%Y%m%d}.csv",
        overwrite=overwrite,
    )
    return audience_df


def run_named_log_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Export the log with player and event names, and read it back."""
    return export_named_log(
        read_log(spark, data_dir),
        read_table(spark, data_dir, "player_profiles"),
        read_table(spark, data_dir, "log_types"),
        output or new_scratch_path(spark, "export"),
        overwrite=overwrite,
    )


def run_dropout_audience_export(
    spark: SparkSession,
    data_dir: str,
    window: AnalysisWindow = STANDARD_WINDOW,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Export the players who dropped out on the start day and did not return in the window."""
    profiles_df = read_table(spark, data_dir, "player_profiles")
    output_dir = output or new_scratch_path(spark, "export")
    return export_dropout_audience(
        read_log(spark, data_dir), profiles_df, window, output_dir, overwrite
    )
