"""Events, active players and new users within an analysis window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.events import CANCEL, EVENT_KEY, NEW_USER
from playtrail.operators.joins import join_lookup
from playtrail.operators.ranking import with_total_before
from playtrail.operators.reshape import transpose_pages
from playtrail.sources.parquet import read_log
from playtrail.window import STANDARD_WINDOW, AnalysisWindow


def windowed_log(log: DataFrame, window: AnalysisWindow) -> DataFrame:
    """Return the window's rows with ``dayid`` and ``time_rank``; equal timestamps share a rank.

    Ranks are computed from per-millisecond row counts, so the wide rows are shuffled at most once.
    """
    events = window.rows(log)
    counts_by_time = with_total_before(
        events.groupBy("time_ms").count(), ["time_ms"], "count"
    )
    ranks = counts_by_time.select(
        "time_ms", (F.col("total_before") + 1).alias("time_rank")
    )
    return join_lookup(events, ranks, ["time_ms"], "inner")


def day_slice(log: DataFrame, window: AnalysisWindow, dayid: int = 1) -> DataFrame:
    """Return the rows for window day ``dayid``, with only the columns needed for funnels."""
    return window.day_rows(log, dayid).select("dayid", *EVENT_KEY)


def new_users(
    log: DataFrame, window: AnalysisWindow, code: int = NEW_USER
) -> DataFrame:
    """Return players with a new-user event on the start day, regardless of earlier activity."""
    return (
        window.day_rows(log)
        .where(F.col("logtype") == code)
        .select("player_uid")
        .distinct()
    )


def active_players(log: DataFrame, window: AnalysisWindow) -> DataFrame:
    """Return the distinct players with at least one event in the window."""
    return window.rows(log).select("player_uid").distinct()


def window_counts(log: DataFrame, window: AnalysisWindow) -> DataFrame:
    """Count rows and distinct players per window day, with the grand total as ``dayid`` 0."""
    daily_counts = [F.count_if(F.col("dayid") == dayid) for dayid in window.day_ids]
    counts = F.array(F.count("*"), *daily_counts)
    per_player = window.rows(log).groupBy("player_uid").agg(counts.alias("rows"))

    def build_day_metrics(dayid: int) -> Column:
        n_rows = F.col("rows")[dayid]
        return F.struct(
            F.lit(dayid).cast("long").alias("dayid"),
            F.coalesce(F.sum(n_rows), F.lit(0)).alias("n_rows"),
            F.count_if(n_rows > 0).alias("n_players"),
        )

    daily_metrics = F.array(*map(build_day_metrics, [0, *window.day_ids]))
    return per_player.agg(daily_metrics.alias("days")).select(F.inline("days"))


def daily_summary(log: DataFrame, window: AnalysisWindow) -> DataFrame:
    """Compute summary metrics for each full day of the window, including days with no events."""
    per_player = (
        window.rows(log)
        .groupBy("dayid", "player_uid")
        .agg(
            F.count("*").alias("n_rows"),
            F.lit(1).alias("n_players"),
            F.max((F.col("logtype") == NEW_USER).cast("long")).alias("new_users"),
            F.count_if(F.col("logtype") == CANCEL).alias("cancel_rows"),
        )
    )
    metrics = ["n_rows", "n_players", "new_users", "cancel_rows"]
    day_spine = log.sparkSession.range(1, window.days + 1, numPartitions=1).toDF(
        "dayid"
    )
    dates = F.lit(
        [f"{window.start + timedelta(days=n):%Y%m%d}" for n in range(window.days)]
    )
    return (
        per_player.where(F.col("dayid") <= window.days)
        .unionByName(day_spine, allowMissingColumns=True)
        .groupBy("dayid")
        .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metrics])
        .select(
            "dayid",
            F.element_at(dates, F.col("dayid").cast("int")).alias("log_day"),
            *metrics,
        )
    )


def transposed_window_summary(log: DataFrame, window: AnalysisWindow) -> DataFrame:
    """Transpose :func:`daily_summary` to one row per metric and one string column per day."""
    transposed = transpose_pages(
        daily_summary(log, window), "dayid", window.days, prefix="day"
    )
    return transposed.drop("page_no", "field_no")


def run_windowed_log(
    spark: SparkSession, data_dir: str, window: AnalysisWindow = STANDARD_WINDOW
) -> DataFrame:
    """Read the log and return the window's rows with their day number and time rank."""
    return windowed_log(read_log(spark, data_dir), window)


def run_day_slice(
    spark: SparkSession, data_dir: str, window: AnalysisWindow = STANDARD_WINDOW
) -> DataFrame:
    """Read the log and return the start day's rows as funnel input."""
    return day_slice(read_log(spark, data_dir), window)


def run_new_users(
    spark: SparkSession, data_dir: str, window: AnalysisWindow = STANDARD_WINDOW
) -> DataFrame:
    """Read the log and return the start day's new users."""
    return new_users(read_log(spark, data_dir), window)


def run_active_players(
    spark: SparkSession, data_dir: str, window: AnalysisWindow = STANDARD_WINDOW
) -> DataFrame:
    """Read the log and return the players active at any time in the window."""
    return active_players(read_log(spark, data_dir), window)


def run_window_counts(
    spark: SparkSession, data_dir: str, window: AnalysisWindow = STANDARD_WINDOW
) -> DataFrame:
    """Read the log and count rows and distinct players per window day and in total."""
    return window_counts(read_log(spark, data_dir), window)


def run_transposed_window_summary(
    spark: SparkSession, data_dir: str, window: AnalysisWindow = STANDARD_WINDOW
) -> DataFrame:
    """Read the log and return the window's summary metrics with one column per day."""
    return transposed_window_summary(read_log(spark, data_dir), window)
