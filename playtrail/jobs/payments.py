"""Payment ledger and lifetime value by daily registration cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtrail.events import (
    NEW_USER,
    PAYMENT,
    PLAYER_DAY_KEY,
    filter_dated_rows,
    filter_player_rows,
)
from playtrail.functions.payloads import extract_json_field
from playtrail.plans.cohorts import player_history_window
from playtrail.sources.daily import by_day
from playtrail.sources.files import join_path
from playtrail.sources.parquet import read_log
from playtrail.sources.tables import SnapshotTable
from playtrail.workspace import checkpoint, new_scratch_path

MAX_GEMS = 2**31 - 1


def write_ledger(log_df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the ``ledger`` and ``quarantine`` tables in ``output_dir`` and return the ledger.

    The ledger is deduplicated and partitioned by day; conflicting duplicates use the minimum amount.
    Payment rows without a player, a timestamp or a valid positive integer amount are quarantined
    unchanged, with an added ``reason`` column.
    """
    gems = F.col("gems")
    rejection_reason = (
        F.when(F.isnull("player_uid"), "no_player")
        .when(F.isnull("time_ms"), "no_time")
        .when(gems.isNull() | ~gems.between(1, MAX_GEMS), "bad_amount")
    )
    parsed_df = checkpoint(
        log_df.where(F.col("logtype") == PAYMENT)
        .withColumn("gems", extract_json_field(F.col("extra"), "gems", "bigint"))
        .withColumn("reason", rejection_reason)
    )
    ledger_table = SnapshotTable(log_df.sparkSession, join_path(output_dir, "ledger"))
    quarantine_table = SnapshotTable(
        log_df.sparkSession, join_path(output_dir, "quarantine")
    )
    quarantine_table.replace(parsed_df.where(F.isnotnull("reason")).drop("gems"))
    valid_df = parsed_df.where(F.isnull("reason"))
    payments_df = valid_df.groupBy("player_uid", "time_ms", "event_id").agg(
        F.min(gems).alias("gems")
    )
    ledger_table.replace(
        by_day(filter_dated_rows(payments_df)), partition_by=["log_day"]
    )
    return ledger_table.read()


def compute_cohort_lifetime_value(log_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Compute each cohort's daily spend and cumulative spend per player.

    A player's cohort is the date of their first registration. Payments before that date or from
    players who never registered are excluded. Every cohort has a row for day 0.
    """
    registrations_df = filter_player_rows(log_df).where(F.col("logtype") == NEW_USER)
    # Pre-aggregate to one row per player and date to keep the window partitions small.
    player_days_df = (
        ledger_df.select(*PLAYER_DAY_KEY, "gems")
        .unionByName(registrations_df.select(*PLAYER_DAY_KEY), allowMissingColumns=True)
        .groupBy(*PLAYER_DAY_KEY)
        .agg(
            F.bool_or(F.isnull("gems")).alias("registered"),
            F.count("gems").alias("payments"),
            F.coalesce(F.sum("gems"), F.lit(0)).alias("gems"),
        )
    )
    cohort_day = F.min(F.when(F.col("registered"), F.col("log_day"))).over(
        player_history_window()
    )
    day_offset = F.datediff("log_day", "cohort_day").cast("long")
    has_payment = F.col("payments") > 0
    cohort_daily_df = (
        player_days_df.withColumn("cohort_day", cohort_day)
        .where((day_offset == 0) | ((day_offset > 0) & has_payment))
        .withColumn(
            "first_paid",
            has_payment & (F.count_if(has_payment).over(player_history_window()) == 1),
        )
        .groupBy("cohort_day", day_offset.alias("day_offset"))
        .agg(
            F.count("*").alias("players"),
            F.count_if("first_paid").alias("first_payers"),
            F.sum("payments").alias("payments"),
            F.sum("gems").alias("gems"),
        )
    )
    cumulative_window = Window.partitionBy("cohort_day").orderBy("day_offset")
    cohort_size = F.first("players").over(cumulative_window)
    return cohort_daily_df.select(
        "cohort_day",
        "day_offset",
        cohort_size.alias("cohort_players"),
        "payments",
        "gems",
        F.sum("first_payers").over(cumulative_window).alias("payers_to_date"),
        (F.sum("gems").over(cumulative_window) / cohort_size).alias("value_per_player"),
    )


def run_cohort_lifetime_value(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the payment ledger and compute lifetime value by registration cohort."""
    log_df = read_log(spark, data_dir)
    return compute_cohort_lifetime_value(
        log_df, write_ledger(log_df, output or new_scratch_path(spark, "payments"))
    )
