"""Cohort analyses: new users, retention and churn.

The log is first aggregated to one row per player and date. Subsequent per-player windows and joins
see at most one row per calendar day, regardless of the player's event volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from playtrail.events import (
    NEW_USER,
    PLAYER_DAY_KEY,
    filter_dated_rows,
    filter_player_rows,
)
from playtrail.sources.parquet import read_log


def player_days(log: DataFrame) -> DataFrame:
    """Return each known player's active dates; ``is_new`` flags those with a new-user event."""
    is_new = F.count_if(F.col("logtype") == NEW_USER) > 0
    return filter_player_rows(log).groupBy(*PLAYER_DAY_KEY).agg(is_new.alias("is_new"))


def player_history_window() -> WindowSpec:
    """Return a window partitioned by player and ordered by date."""
    return Window.partitionBy("player_uid").orderBy("log_day")


def new_user_retention(log: DataFrame) -> DataFrame:
    """Compute day-N retention: how many of each day's new users are active N days later.

    An active date counts once for each cohort the player has joined by then. Almost all players
    belong to a single cohort.
    """
    cohort_day = F.when(F.col("is_new"), F.col("log_day"))
    cohorts_to_date = F.collect_list(cohort_day).over(player_history_window())
    retained_counts = (
        player_days(log)
        .withColumn("cohorts", cohorts_to_date)
        .select("log_day", F.explode("cohorts").alias("cohort_day"))
        .groupBy(
            "cohort_day",
            F.datediff("log_day", "cohort_day").cast("long").alias("day_offset"),
        )
        .agg(F.count("*").alias("retained"))
    )
    cohort_size = F.max("retained").over(Window.partitionBy("cohort_day"))
    rate = F.col("retained") / cohort_size
    return retained_counts.select(
        "cohort_day",
        "day_offset",
        cohort_size.alias("cohort_players"),
        "retained",
        rate.alias("rate"),
    )


def new_user_history_audit(log: DataFrame) -> DataFrame:
    """Audit new-user events against player history, counting false and missing flags per day."""
    is_flagged = F.col("is_new")
    is_first_day = F.col("day_no") == 1
    history = player_days(log).withColumns(
        {
            "day_no": F.row_number().over(player_history_window()),
            "times_flagged": F.count_if(is_flagged).over(player_history_window()),
        }
    )
    return history.groupBy("log_day").agg(
        F.count_if(is_flagged).alias("flagged"),
        F.count_if(is_first_day).alias("first_seen"),
        F.count_if(is_flagged & ~is_first_day).alias("flagged_seen_before"),
        F.count_if(is_flagged & (F.col("times_flagged") > 1)).alias("flagged_again"),
        F.count_if(is_first_day & ~is_flagged).alias("first_seen_unflagged"),
    )


def player_lifecycle(log: DataFrame) -> DataFrame:
    """Count daily first-seen, retained and returned players, and those lapsed since the prior day."""
    days_since_prev = F.datediff(
        "log_day", F.lag("log_day").over(player_history_window())
    )
    days_until_next = F.datediff(
        F.lead("log_day").over(player_history_window()), "log_day"
    )
    current_stage = (
        F.when(days_since_prev.isNull(), "first_seen")
        .when(days_since_prev == 1, "retained")
        .otherwise("returned")
    )
    next_day_stage = F.when(~days_until_next.eqNullSafe(1), "lapsed")
    stages = ["first_seen", "retained", "returned", "lapsed"]
    return (
        player_days(log)
        .withColumn("stages", F.array(current_stage, next_day_stage))
        .select("log_day", F.posexplode("stages").alias("days_later", "stage"))
        .groupBy(F.date_add("log_day", "days_later").alias("log_day"))
        .agg(*[F.count_if(F.col("stage") == stage).alias(stage) for stage in stages])
        .where(F.col("first_seen") + F.col("retained") + F.col("returned") > 0)
    )


def rolling_active_players(
    log: DataFrame, window_days: tuple[int, ...] = (3, 7)
) -> DataFrame:
    """Count exact distinct players per date and over each trailing window in ``window_days``.

    Each active date is carried forward only until the player's next one. This avoids double
    counting, so plain counts replace one distinct count per window.
    """
    max_window_days = max(window_days)
    days_until_next = F.datediff(
        F.lead("log_day").over(player_history_window()), "log_day"
    )
    return (
        filter_dated_rows(log)
        .select(*PLAYER_DAY_KEY)
        .distinct()
        .withColumn("reach", F.least(days_until_next, F.lit(max_window_days)))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("reach") - 1)))
        .groupBy(F.date_add("log_day", "age").alias("log_day"))
        .agg(
            *[
                F.count_if(F.col("age") < days).alias(f"active_{days}")
                for days in (1, *window_days)
            ]
        )
        .where(F.col("active_1") > 0)
        .withColumn(
            "stickiness", F.col("active_1") / F.col(f"active_{max_window_days}")
        )
    )


def run_new_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each daily cohort of new users."""
    return new_user_retention(read_log(spark, data_dir))


def run_new_user_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit new-user events against player history."""
    return new_user_history_audit(read_log(spark, data_dir))


def run_player_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the daily change in active players by lifecycle stage."""
    return player_lifecycle(read_log(spark, data_dir))


def run_rolling_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, three-day and seven-day active player counts."""
    return rolling_active_players(read_log(spark, data_dir))
