"""Sessionization: group each player's activity into sessions separated by an inactivity gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtrail.events import filter_player_rows
from playtrail.functions.times import MINUTE_MS, floor_div

SESSION_GAP_MS = 30 * MINUTE_MS
SPAN_SCHEMA = "player_uid bigint, start_ms bigint, end_ms bigint, n_rows bigint"


def to_activity_spans(log: DataFrame) -> DataFrame:
    """Convert each row that has a player and a timestamp to a zero-length activity span."""
    event_time = F.col("time_ms")
    return filter_player_rows(log).select(
        "player_uid",
        event_time.alias("start_ms"),
        event_time.alias("end_ms"),
        F.lit(1).cast("long").alias("n_rows"),
    )


def merge_spans(spans: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Merge each player's spans at most ``gap_ms`` apart into sessions, which are also spans.

    Spans that start in the same ``gap_ms``-wide time bucket always share a session, so they are
    pre-aggregated before the shuffle. The per-player window then sees at most one row per bucket,
    regardless of the player's event volume.
    """
    span_aggs = [
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
        F.sum("n_rows").alias("n_rows"),
    ]
    time_bucket = floor_div(F.col("start_ms"), gap_ms).alias("slot")
    bucketed = spans.groupBy("player_uid", time_bucket).agg(*span_aggs)
    player_window = Window.partitionBy("player_uid").orderBy("slot")
    prev_end_ms = F.max("end_ms").over(
        player_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed.withColumn("after_pause", F.col("start_ms") - prev_end_ms > gap_ms)
        .withColumn("session_no", F.count_if("after_pause").over(player_window))
        .groupBy("player_uid", "session_no")
        .agg(*span_aggs)
        .drop("session_no")
    )
