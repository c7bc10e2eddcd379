"""Event volume, player concurrency and daily data quality metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtrail.events import EVENT_KEY, filter_dated_rows
from playtrail.functions.counts import count_players, sum_if
from playtrail.functions.times import HOUR_MS, floor_to, utc_day
from playtrail.operators.joins import join_lookup
from playtrail.operators.sessions import SESSION_GAP_MS, to_activity_spans, merge_spans
from playtrail.sources.parquet import read_log, read_table


def event_volume_rollup(log: DataFrame, log_types: DataFrame) -> DataFrame:
    """Count rows and distinct players by day, category and event code, with subtotals.

    ``detail_level`` is the number of dimensions a row is grouped by. It distinguishes a subtotal
    from a group whose category or code is null.

    Pre-aggregated counts are repartitioned by player, so no rollup level needs another shuffle to
    deduplicate players. Skew is bounded because each player has only one row per day and code.
    """
    per_player = (
        filter_dated_rows(log).groupBy("log_day", "logtype", "player_uid").count()
    )
    enriched = join_lookup(
        per_player, log_types.select("logtype", "category"), ["logtype"]
    )
    dimensions = ["log_day", "category", "logtype"]
    detail_levels = F.sequence(F.lit(0), F.lit(len(dimensions)).cast("long"))
    grouping_keys = [
        F.when(F.col("detail_level") > i, F.col(name)).alias(name)
        for i, name in enumerate(dimensions)
    ]
    # Each task holds both hash tables of the distinct count, so halve the rows per partition.
    n_partitions = 2 * int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        enriched.repartition(n_partitions, "player_uid")
        # Unlike rollup(), explode() preserves the partitioning.
        .withColumn("detail_level", F.explode(detail_levels))
        .groupBy("detail_level", *grouping_keys)
        .agg(F.sum("count").alias("n_rows"), count_players().alias("n_players"))
    )


def peak_concurrent_players(log: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Return each hour's peak concurrent player count and the millisecond it is first reached.

    Sessions are split at hour boundaries, so each hour's running sum is independent. Session starts
    and ends are first aggregated per millisecond, capping each hour at 3.6 million rows.
    """
    start = F.col("start_ms")
    end = F.col("end_ms")
    hour = F.col("hour_ms")
    hours = F.sequence(floor_to(start, HOUR_MS), floor_to(end, HOUR_MS), F.lit(HOUR_MS))
    start_delta = F.struct(
        F.greatest(start, hour).alias("at_ms"), F.lit(1).alias("change")
    )
    end_delta = F.struct((end + 1).alias("at_ms"), F.lit(-1).alias("change"))
    deltas = (
        merge_spans(to_activity_spans(log), gap_ms)
        .withColumn("hour_ms", F.explode(hours))
        .select(hour, F.inline(F.array(start_delta, end_delta)))
        .where(F.col("at_ms") < hour + HOUR_MS)
        .groupBy("hour_ms", "at_ms")
        .agg(F.sum("change").alias("change"))
    )
    concurrent_players = F.sum("change").over(
        Window.partitionBy("hour_ms").orderBy("at_ms")
    )
    first_peak_ms = F.max_by("at_ms", F.struct("online", -F.col("at_ms")))
    return (
        deltas.withColumn("online", concurrent_players)
        .groupBy("hour_ms")
        .agg(F.max("online").alias("peak_players"), first_peak_ms.alias("peak_ms"))
    )


def log_quality_profile(
    log: DataFrame,
    log_types: DataFrame,
    profiles: DataFrame,
    late_threshold_ms: int = HOUR_MS,
) -> DataFrame:
    """Count nulls, unknown IDs, late or future-dated events, and duplicates per load day."""
    event_time = F.col("time_ms")
    ingest_time = F.col("stored_ms")
    load_day = utc_day(ingest_time).alias("load_day")
    partial_counts = log.groupBy(load_day, "player_uid", "logtype").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("time_ms").isNull()).alias("null_time"),
        F.count_if(event_time < ingest_time - late_threshold_ms).alias("late_rows"),
        F.count_if(event_time > ingest_time).alias("future_rows"),
    )
    known_types = log_types.select("logtype", F.lit(True).alias("has_type"))
    known_players = profiles.select("player_uid", F.lit(True).alias("has_profile"))
    player = F.col("player_uid")
    code = F.col("logtype")
    daily_metrics = (
        join_lookup(partial_counts, known_types, ["logtype"])
        .join(known_players, "player_uid", "left")
        .groupBy("load_day")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("null_time").alias("null_time"),
            sum_if(player.isNull(), "n_rows").alias("null_player"),
            sum_if(code.isNull(), "n_rows").alias("null_logtype"),
            sum_if(code.isNotNull() & F.isnull("has_type"), "n_rows").alias(
                "unknown_logtype"
            ),
            sum_if(player.isNotNull() & F.isnull("has_profile"), "n_rows").alias(
                "unknown_player"
            ),
            F.sum("late_rows").alias("late_rows"),
            F.sum("future_rows").alias("future_rows"),
        )
    )
    # Count duplicates as total rows minus first deliveries to avoid a window over the event key.
    unique_counts = (
        log.groupBy(*EVENT_KEY)
        .agg(utc_day(F.min("stored_ms")).alias("load_day"))
        .groupBy("load_day")
        .agg(F.count("*").alias("originals"))
    )
    n_duplicates = (F.col("n_rows") - F.coalesce("originals", F.lit(0))).alias(
        "repeat_rows"
    )
    return daily_metrics.join(unique_counts, "load_day", "left").select(
        *daily_metrics.columns, n_duplicates
    )


def run_event_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log and count rows and players by day, category and code, with subtotals."""
    return event_volume_rollup(
        read_log(spark, data_dir), read_table(spark, data_dir, "log_types")
    )


def run_peak_concurrent_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log and compute peak concurrent players per hour."""
    return peak_concurrent_players(read_log(spark, data_dir))


def run_log_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log and compute data quality metrics per load day."""
    return log_quality_profile(
        read_log(spark, data_dir),
        read_table(spark, data_dir, "log_types"),
        read_table(spark, data_dir, "player_profiles"),
    )
