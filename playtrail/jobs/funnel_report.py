"""Daily CSV report of each player's funnel depth on the start day."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.functions.arrays import format_vector
from playtrail.funnel_spec import MATCH_FLOW, FunnelSpec
from playtrail.operators.funnel import flag_vector, compute_funnel_depths
from playtrail.operators.joins import join_null_safe
from playtrail.operators.reshape import transpose_pages
from playtrail.plans.timelines import order_by_timeline
from playtrail.sources.csv_files import export_csv, create_export_reader
from playtrail.sources.parquet import read_log
from playtrail.window import STANDARD_WINDOW, AnalysisWindow
from playtrail.workspace import new_scratch_path

REPORT_SCHEMA = "player_uid bigint, depth bigint, flags string"
PLAYERS_PER_PAGE = 50

# The default filename includes the write timestamp and the start of the analysis window.
DEFAULT_FILENAME_TEMPLATE = "{now:%Y%m%d_%H%M%S}_job_result_from_{start_ms}.csv"


def format_depth_flags(spec: FunnelSpec) -> Column:
    """Format the ``depth`` column as a flag vector string."""
    return format_vector(flag_vector(F.col("depth"), spec.n_steps, games=1))


def build_funnel_report(
    log_df: DataFrame, window: AnalysisWindow, spec: FunnelSpec = MATCH_FLOW
) -> DataFrame:
    """Return the final funnel depth and step flags for each player active on the start day."""
    depths_df = compute_funnel_depths(window.day_rows(log_df), ["player_uid"], spec)
    return depths_df.withColumn("flags", format_depth_flags(spec))


def build_transposed_funnel_report(
    log_df: DataFrame,
    window: AnalysisWindow,
    spec: FunnelSpec = MATCH_FLOW,
    players_per_page: int = PLAYERS_PER_PAGE,
) -> DataFrame:
    """Transpose the report to one column per player, with an ID row and a flags row per page.

    Players are ordered by timeline, so the player with the earliest event is leftmost.
    """
    positions_df = order_by_timeline(window.day_rows(log_df), ["player_uid"])
    report_df = join_null_safe(
        build_funnel_report(log_df, window, spec), positions_df, ["player_uid"], "inner"
    )
    player_flags_df = report_df.select("position", "player_uid", "flags")
    return transpose_pages(
        player_flags_df, "position", players_per_page, prefix="player"
    )


def write_funnel_report(
    log_df: DataFrame,
    window: AnalysisWindow,
    output_dir: str,
    name: str | None = None,
    *,
    spec: FunnelSpec = MATCH_FLOW,
    transposed: bool = False,
    overwrite: bool = False,
) -> str:
    """Write the report as GB2312-encoded CSV and return the directory containing its files."""
    name = name or DEFAULT_FILENAME_TEMPLATE.format(
        now=datetime.now(), start_ms=window.start_ms
    )
    if transposed:
        pages_df = build_transposed_funnel_report(log_df, window, spec)
        report_df = pages_df.orderBy("page_no", "field_no").drop("page_no", "field_no")
    else:
        report_df = build_funnel_report(log_df, window, spec)
    return export_csv(
        report_df, output_dir, name, overwrite=overwrite, header=not transposed
    )


def run_funnel_report(
    spark: SparkSession, data_dir: str, window: AnalysisWindow = STANDARD_WINDOW
) -> DataFrame:
    """Return the funnel depth and step flags for each player active on the start day."""
    return build_funnel_report(read_log(spark, data_dir), window)


def run_transposed_funnel_report(
    spark: SparkSession, data_dir: str, window: AnalysisWindow = STANDARD_WINDOW
) -> DataFrame:
    """Return the start day's funnel report, paginated with one column per player."""
    return build_transposed_funnel_report(read_log(spark, data_dir), window)


def run_funnel_report_export(
    spark: SparkSession,
    data_dir: str,
    window: AnalysisWindow = STANDARD_WINDOW,
    output: str | None = None,
    name: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write the start day's funnel report as CSV and read it back."""
    output_dir = output or new_scratch_path(spark, "report")
    path = write_funnel_report(
        read_log(spark, data_dir), window, output_dir, name, overwrite=overwrite
    )
    return create_export_reader(spark, REPORT_SCHEMA).load(path)
