"""Event log schema, well-known event codes and the base views used by most analyses.

Each log row is one *delivery* of an event. Rows with the same ``EVENT_KEY`` are duplicates of one
*event*. A *player-day* is one player's activity on one UTC date.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from playtrail.functions.times import SECOND_MS, utc_day

LOG_SCHEMA = (
    "time_ms bigint, player_uid bigint, extra string, logtype bigint, "
    "event_id bigint, device_id string, stored_ms bigint"
)
EVENT_SCHEMA = "player_uid bigint, time_ms bigint, event_id bigint, logtype bigint"

EVENT_ORDER = ("time_ms", "event_id", "logtype")
EVENT_KEY = ("player_uid", *EVENT_ORDER)
PLAYER_DAY_KEY = ("player_uid", "log_day")

# Event codes that analyses reference by name.
CANCEL = 6
GAME_RESULT = 9
LOGIN = 2001
NEW_USER = 2010
PAYMENT = 3003
CRASH = 9001


@dataclass(frozen=True)
class EventColumns:
    """Source column names for the event time, player ID and event code."""

    time: str = "time_ms"
    player: str = "player_uid"
    code: str = "logtype"


def get_column_type(table: DataFrame, name: str) -> str:
    """Return a column's SQL type, following Spark's column name resolution."""
    return dict(table.dtypes).get(name) or table.select(name).dtypes[0][1]


def to_epoch_ms(table: DataFrame, name: str) -> Column:
    """Convert a timestamp or numeric column to epoch ms, treating ``timestamp_ntz`` as UTC."""
    dtype = get_column_type(table, name)
    time_col = F.col(name)
    if dtype == "timestamp_ntz":
        since_epoch = time_col - F.lit("1970-01-01").cast(dtype)
        return F.floor(since_epoch.cast("decimal(19, 6)") * SECOND_MS).cast("long")
    return F.unix_millis(time_col) if dtype == "timestamp" else time_col.cast("long")


def project_events(
    table: DataFrame, *, player: str, time: str, code: str, tie_break: str | None = None
) -> DataFrame:
    """Project a table with custom column names onto the four event key columns.

    ``time`` holds epoch milliseconds or timestamps. Without a ``tie_break`` column, events in the
    same millisecond are ordered by code. ``log_day`` is kept if present, to allow partition pruning
    on tables partitioned by it.
    """
    sequence_number = F.col(tie_break) if tie_break else F.lit(0)
    return table.select(
        F.col(player).cast("long").alias("player_uid"),
        to_epoch_ms(table, time).alias("time_ms"),
        sequence_number.cast("long").alias("event_id"),
        F.col(code).cast("long").alias("logtype"),
        *[name for name in table.columns if name == "log_day"],
    )


def group_by_event(df: DataFrame) -> GroupedData:
    """Group rows by event key.

    Time is the first grouping column: the log is nearly sorted by time, so Spark's sort is cheap.
    """
    return df.groupBy(*EVENT_ORDER, "player_uid")


def filter_dated_rows(log: DataFrame) -> DataFrame:
    """Keep rows with a non-null event time and add its UTC date as ``log_day``."""
    return log.where(F.col("time_ms").isNotNull()).withColumn(
        "log_day", utc_day(F.col("time_ms"))
    )


def filter_player_rows(log: DataFrame) -> DataFrame:
    """Keep rows with a non-null event time and player ID, and add ``log_day``."""
    return filter_dated_rows(log).where(F.col("player_uid").isNotNull())


def filter_complete_rows(log: DataFrame) -> DataFrame:
    """Keep rows with a non-null event time, player ID and event code, and add ``log_day``."""
    return filter_player_rows(log).where(F.col("logtype").isNotNull())
