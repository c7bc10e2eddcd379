"""Filter the log to an analysis window: a fixed number of days from a start date."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.events import get_column_type, to_epoch_ms
from playtrail.functions.times import DAY_MS, SECOND_MS, floor_div, utc_day, zone_names

WINDOW_DAYS = 3


def filter_time_range(
    log_df: DataFrame, start_ms: int, end_ms: int, clock: str = "time_ms"
) -> DataFrame:
    """Return the rows between ``start_ms`` and ``end_ms``, inclusive.

    ``clock`` names a column of epoch milliseconds or timestamps; timestamps without a time zone are
    treated as UTC. Filtering on the raw column allows predicate pushdown. If the log is partitioned
    by ``log_day``, partitions outside the range are pruned.
    """
    if get_column_type(log_df, clock).startswith("timestamp"):
        start, end_exclusive = (
            _time_literal(log_df, clock, ms) for ms in (start_ms, end_ms + 1)
        )
        filtered_df = log_df.where(
            (F.col(clock) >= start) & (F.col(clock) < end_exclusive)
        )
    else:
        filtered_df = log_df.where(F.col(clock).between(start_ms, end_ms))
    if "log_day" in log_df.columns:
        first_day, last_day = (
            utc_day(F.lit(ms).cast("long")) for ms in (start_ms, end_ms)
        )
        filtered_df = filtered_df.where(F.col("log_day").between(first_day, last_day))
    return filtered_df


def _time_literal(log_df: DataFrame, clock: str, time_ms: int) -> Column:
    """Convert ``time_ms`` to a literal with the same timestamp type as the ``clock`` column."""
    if get_column_type(log_df, clock) == "timestamp":
        return F.timestamp_millis(F.lit(time_ms))
    return F.lit(str(datetime(1970, 1, 1) + timedelta(milliseconds=time_ms))).cast(
        "timestamp_ntz"
    )


@dataclass(frozen=True)
class AnalysisWindow:
    """The inclusive range from local midnight on ``start`` to local midnight ``days`` later.

    The bounds use calendar days, but day IDs are fixed 24-hour buckets. The inclusive end therefore
    starts an extra day ID, and a DST transition makes the last day longer or shorter.
    """

    start: date
    zone: str = "UTC"
    days: int = WINDOW_DAYS

    def __post_init__(self) -> None:
        if self.zone != "UTC" and self.zone not in zone_names():
            raise ValueError(f"{self.zone!r} is not an IANA time zone")
        if self.days < 1:
            raise ValueError("a window has at least one day")

    @classmethod
    def parse(
        cls, start: str, zone: str = "UTC", days: int = WINDOW_DAYS
    ) -> AnalysisWindow:
        """Create a window from a ``yyyyMMdd`` start date. Raise ``ValueError`` if it is invalid."""
        if not re.fullmatch("[0-9]{8}", start):
            raise ValueError(f"{start!r} is not a yyyyMMdd date")
        return cls(date(int(start[:4]), int(start[4:6]), int(start[6:])), zone, days)

    def midnight_ms(self, day_offset: int) -> int:
        """Return the local start of day ``day_offset`` calendar days after ``start``, in epoch ms."""
        day = self.start + timedelta(days=day_offset)
        return (
            int(datetime.combine(day, time(), ZoneInfo(self.zone)).timestamp())
            * SECOND_MS
        )

    @property
    def start_ms(self) -> int:
        return self.midnight_ms(0)

    @property
    def end_ms(self) -> int:
        return self.midnight_ms(self.days)

    @property
    def day_ids(self) -> range:
        """The range of valid day IDs in the window."""
        return range(1, (self.end_ms - self.start_ms) // DAY_MS + 2)

    def rows(self, log_df: DataFrame, clock: str = "time_ms") -> DataFrame:
        """Filter the log to the window and prepend a 1-based ``dayid`` column."""
        return self._with_day_id(
            filter_time_range(log_df, self.start_ms, self.end_ms, clock), clock
        )

    def day_rows(
        self, log_df: DataFrame, dayid: int = 1, clock: str = "time_ms"
    ) -> DataFrame:
        """Return the rows for ``dayid``, scanning only that day."""
        if dayid not in self.day_ids:
            raise ValueError(f"the window has no day {dayid}")
        day_start_ms = self.start_ms + (dayid - 1) * DAY_MS
        day_end_ms = min(day_start_ms + DAY_MS - 1, self.end_ms)
        return self._with_day_id(
            filter_time_range(log_df, day_start_ms, day_end_ms, clock), clock
        )

    def _with_day_id(self, df: DataFrame, clock: str) -> DataFrame:
        dayid = floor_div(to_epoch_ms(df, clock) - self.start_ms, DAY_MS) + 1
        return df.select(dayid.alias("dayid"), "*")


# Default window for the ``run_`` functions.
STANDARD_WINDOW = AnalysisWindow(date(2017, 11, 18))
