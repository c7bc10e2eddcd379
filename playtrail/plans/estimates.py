"""Sketch-based estimates that scan the log once, with shuffle size independent of row count."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.events import filter_dated_rows, filter_player_rows
from playtrail.functions.times import floor_div
from playtrail.operators.ranking import with_position
from playtrail.sources.parquet import read_log
from playtrail.sources.tables import SnapshotTable
from playtrail.window import WINDOW_DAYS
from playtrail.workspace import new_scratch_path

# Sketch sizes and their error bounds.
_HLL_LOG2_BUCKETS = 14  # 0.8% standard error, 16 KB per sketch
_THETA_LOG2_ENTRIES = 16  # Standard error is 0.4% of the union size
_KLL_K = 16_384  # 0.025% rank error at 99% confidence
_MAX_TRACKED_PLAYERS = 10_000  # Count error is at most 0.025% of all rows

# Pre-aggregate into salt buckets so that no task receives a sketch from every input split.
_SALT_BUCKETS = 512


def daily_player_sketches(log: DataFrame) -> DataFrame:
    """Build an HLL ``sketch`` of distinct players per ``log_day``; null counts as one player."""
    player_hash = F.xxhash64("player_uid")
    return _aggregate_sketches(
        filter_dated_rows(log),
        ["log_day"],
        F.hll_sketch_agg(player_hash, _HLL_LOG2_BUCKETS),
        F.hll_union_agg,
    )


def store_player_sketches(log: DataFrame, path: str) -> DataFrame:
    """Merge the log's daily sketches into the table at ``path``, and return the table.

    The merge is idempotent, so ``log`` may be an incremental batch, include late-arriving rows for
    earlier days, or replay data that was already merged.
    """
    table = SnapshotTable(log.sparkSession, path)
    sketches = daily_player_sketches(log)
    if table.exists():
        combined = sketches.unionByName(table.read())
        sketches = combined.groupBy("log_day").agg(
            F.hll_union_agg("sketch").alias("sketch")
        )
    table.replace(sketches)
    return table.read()


def estimate_players(sketches: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Estimate distinct ``players`` over an inclusive date range from the daily sketches."""
    in_range = sketches.where(F.col("log_day").between(first_day, last_day))
    return in_range.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("players")
    )


def approx_active_players(
    sketches: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Estimate active players for each day and for the ``window_days`` starting on that day."""
    day_estimate = F.when(F.col("days_in") == 0, F.hll_sketch_estimate("sketch"))
    return (
        sketches.withColumn(
            "days_in", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_sub("log_day", "days_in").alias("start_day"))
        .agg(
            F.max(day_estimate).alias("day_players"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("window_players"),
        )
        .where(F.col("day_players").isNotNull())
    )


def approx_day_overlap(log: DataFrame, days_per_block: int = 32) -> DataFrame:
    """Estimate the player overlap of each pair of days by intersecting their Theta sketches.

    Days are grouped into blocks, so sketches are shuffled once per block pair, not per day pair.
    """
    sketches = _aggregate_sketches(
        filter_player_rows(log),
        ["log_day"],
        F.theta_sketch_agg("player_uid", _THETA_LOG2_ENTRIES),
        lambda sketch: F.theta_union_agg(sketch, _THETA_LOG2_ENTRIES),
    )
    ranked_days = with_position(sketches, ["log_day"], keep=["log_day", "sketch"])
    block_id = floor_div(F.col("position") - 1, days_per_block).alias("block")
    blocks = ranked_days.groupBy(block_id).agg(
        F.collect_list(F.struct("log_day", "sketch"))
    )
    join_key = F.explode(F.sequence(F.lit(0), F.col("block")))
    later_blocks = blocks.toDF("block", "later").withColumn("block", join_key)

    def estimate_overlaps(a: Column) -> Column:
        def intersect_with(b: Column) -> Column:
            overlap = F.theta_sketch_estimate(
                F.theta_intersection(a["sketch"], b["sketch"])
            )
            return F.struct(
                a["log_day"].alias("a"), b["log_day"].alias("b"), overlap.alias("n")
            )

        return F.transform(
            F.filter("later", lambda b: b["log_day"] > a["log_day"]), intersect_with
        )

    day_pairs = F.inline(F.flatten(F.transform("earlier", estimate_overlaps)))
    block_pairs = later_blocks.join(blocks.toDF("block", "earlier"), "block")
    return block_pairs.select(day_pairs.alias("day_a", "day_b", "shared_players"))


def approx_arrival_lag_quantiles(
    log: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate arrival lag quantiles per day, to help set the daily report's grace period."""
    sketches = _aggregate_sketches(
        filter_dated_rows(log),
        ["log_day"],
        F.kll_sketch_agg_bigint(F.col("stored_ms") - F.col("time_ms"), _KLL_K),
        lambda sketch: F.kll_merge_agg_bigint(sketch, _KLL_K),
    )
    quantiles = [
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(p / 100)).alias(f"p{p}_ms")
        for p in percentiles
    ]
    n_rows = F.kll_sketch_get_n_bigint("sketch").alias("n_rows")
    return sketches.select("log_day", n_rows, *quantiles)


def approx_heavy_players(log: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find heavy hitters with at least ``min_share`` of the rows, such as shared guest accounts.

    The threshold is lowered by 10% to cover the sketch error and avoid false negatives.
    """
    threshold = 0.9 * min_share
    max_tracked = F.lit(max(_MAX_TRACKED_PLAYERS, int(50 / min_share)))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("player_uid"), max_tracked
    )
    partial_sketches = (
        log.where(F.col("player_uid").isNotNull())
        .withColumn("lane", _partition_salt())
        .groupBy("lane")
        .agg(sketch.alias("sketch"), F.count("*").alias("n_rows"))
    )
    # Group by a constant so that an empty log, which has no sketch to read, returns no rows.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("n_rows").alias("n_rows"),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(int(2 / threshold))
    )
    return (
        merged.select("n_rows", F.inline(top_k).alias("player_uid", "est_rows"))
        .where(F.col("est_rows") >= threshold * F.col("n_rows"))
        .drop("n_rows")
    )


def _partition_salt() -> Column:
    return F.spark_partition_id() % _SALT_BUCKETS


def _aggregate_sketches(
    df: DataFrame,
    keys: Sequence[str],
    sketch_agg: Column,
    merge_agg: Callable[[str], Column],
) -> DataFrame:
    partial_sketches = (
        df.withColumn("lane", _partition_salt())
        .groupBy(*keys, "lane")
        .agg(sketch_agg.alias("sketch"))
    )
    return partial_sketches.groupBy(*keys).agg(merge_agg("sketch").alias("sketch"))


def run_approx_active_players(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store daily player sketches, and use them to estimate daily and three-day active players."""
    path = output or new_scratch_path(spark, "player-sketches")
    return approx_active_players(store_player_sketches(read_log(spark, data_dir), path))


def run_approx_day_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the player overlap of each pair of days."""
    return approx_day_overlap(read_log(spark, data_dir))


def run_approx_arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival lag quantiles per day."""
    return approx_arrival_lag_quantiles(read_log(spark, data_dir))


def run_approx_heavy_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with approximately 0.5% or more of the log rows."""
    return approx_heavy_players(read_log(spark, data_dir))
