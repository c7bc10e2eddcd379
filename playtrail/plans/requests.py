"""Validate analysts' raw report requests and resolve them to time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.functions.times import (
    SECOND_MS,
    floor_to,
    local_day_start,
    parse_start_date,
    parse_zone,
)
from playtrail.operators.ranking import with_total_before
from playtrail.sources.parquet import read_log, read_table
from playtrail.window import WINDOW_DAYS, filter_time_range

_QUARTER_HOUR_MS = 900_000


def resolve_request_windows(requests: DataFrame) -> DataFrame:
    """Add a validation ``status`` to each request, and window bounds to those that are ``ok``.

    ``t0``, ``t1`` and ``t3`` are the local start-of-day times for the start date and the dates one
    and three days later. Invalid requests have status ``bad_date`` or ``bad_zone``.
    """
    parsed = requests.withColumns(
        {
            "day": parse_start_date(F.col("start_date")),
            "zone": parse_zone(F.col("time_zone")),
        }
    )
    day, zone = F.col("day"), F.col("zone")
    status = (
        F.when(day.isNull(), "bad_date").when(zone.isNull(), "bad_zone").otherwise("ok")
    )
    bounds = {
        f"t{days}": local_day_start(day, zone, days) for days in (0, 1, WINDOW_DAYS)
    }
    return parsed.withColumns({"status": status, **bounds}).drop("day", "zone")


def start_date_windows(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Return each request's status, window bounds, and count of log rows in the window."""
    windows = resolve_request_windows(requests).select(
        "request_id", "status", "t0", "t1", "t3"
    )
    valid_windows = windows.where(F.col("status") == "ok")
    return windows.join(
        _count_rows_per_window(valid_windows, log), "request_id", "left"
    )


def _count_rows_per_window(windows: DataFrame, log: DataFrame) -> DataFrame:
    """Count log rows per window as the difference of two running totals, avoiding a range join.

    Bounds align to quarter hours, or to whole seconds under some historical time zone rules. The
    log is pre-aggregated into buckets of that size, with two counts each: rows exactly at the
    bucket start, and rows after it.
    """
    is_unaligned = (F.col("t0") % _QUARTER_HOUR_MS != 0) | (
        F.col("t3") % _QUARTER_HOUR_MS != 0
    )
    window_stats = windows.agg(F.min("t0"), F.max("t3"), F.bool_or(is_unaligned))
    start_ms, end_ms, needs_seconds = window_stats.first()
    if start_ms is None:
        return windows.select("request_id", F.lit(0).cast("long").alias("window_rows"))

    event_time = F.col("time_ms")
    bucket_start = floor_to(
        event_time, SECOND_MS if needs_seconds else _QUARTER_HOUR_MS
    )
    counts = (
        filter_time_range(log, start_ms, end_ms)
        .groupBy(F.least(event_time, bucket_start + 1).alias("instant"))
        .agg(F.lit(0).alias("side"), F.count("*").alias("n_rows"))
    )
    window_start = F.struct(F.col("t0").alias("instant"), F.lit(-1).alias("side"))
    window_end = F.struct(F.col("t3").alias("instant"), F.lit(1).alias("side"))
    bounds = windows.select("request_id", F.inline(F.array(window_start, window_end)))
    timeline = counts.unionByName(
        bounds.withColumn("n_rows", F.lit(0)), allowMissingColumns=True
    )
    return (
        with_total_before(timeline, ["instant", "side", "request_id"], "n_rows")
        .where(F.col("side") != 0)
        .groupBy("request_id")
        .agg(F.sum(F.col("side") * F.col("total_before")).alias("window_rows"))
    )


def run_start_date_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the report requests and count the log rows in each valid window."""
    requests = read_table(spark, data_dir, "run_requests")
    return start_date_windows(requests, read_log(spark, data_dir))
