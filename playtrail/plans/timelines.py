"""Per-player event sequences in chronological order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.events import EVENT_ORDER, PLAYER_DAY_KEY, filter_dated_rows
from playtrail.operators.ranking import sort_by_sequence
from playtrail.operators.reshape import replicate_rows
from playtrail.operators.sequences import Sequences, lag_value, total_before
from playtrail.sources.parquet import read_log


def with_sequence_numbers(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number rows per key in event order, including duplicates, and compute inter-event gaps."""
    sequences = Sequences.of(df, keys, EVENT_ORDER)
    annotated = sequences.annotate(
        rows_before=total_before(F.col("copies")),
        previous_ms=lag_value(F.col("time_ms")),
    ).rows
    if sequences.is_collapsed:
        annotated = replicate_rows(annotated)
    else:
        annotated = annotated.withColumn("copy_no", F.lit(0))
    gap = F.when(
        F.col("copy_no") == 0, F.col("time_ms") - F.col("previous_ms")
    ).otherwise(0)
    seq_no = F.col("rows_before") + F.col("copy_no") + 1
    return annotated.select(
        *keys, seq_no.alias("seq_no"), *EVENT_ORDER, gap.alias("gap_ms")
    )


def player_event_sequences(log: DataFrame) -> DataFrame:
    """Return dated rows with their sequence number and inter-event gap within each player-day."""
    return with_sequence_numbers(filter_dated_rows(log), PLAYER_DAY_KEY)


def order_by_timeline(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank keys by their (time, code) sequences, returning ``position`` and ``n_rows`` per key.

    The order is lexicographic: the earliest first event ranks first, and later events break ties.
    """
    items = with_sequence_numbers(df, keys).select(
        *keys,
        (F.col("seq_no") - 1).alias("item_no"),
        F.struct("time_ms", "logtype").alias("item"),
    )
    return sort_by_sequence(items, keys).withColumnRenamed("n_items", "n_rows")


def sort_users_by_sequence(log: DataFrame) -> DataFrame:
    """Rank all player-days by their event sequences."""
    return order_by_timeline(filter_dated_rows(log), PLAYER_DAY_KEY).select(
        "position", *PLAYER_DAY_KEY, "n_rows"
    )


def run_player_event_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log and number each player-day's events chronologically."""
    return player_event_sequences(read_log(spark, data_dir))


def run_sort_users_by_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log and rank player-days by their full event sequences."""
    return sort_users_by_sequence(read_log(spark, data_dir))
