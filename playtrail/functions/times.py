"""Date and epoch-millisecond expressions, all independent of the session time zone."""

from __future__ import annotations

import functools
import operator
import zoneinfo
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# Placeholder entries in the tz database, and IANA aliases that Java only accepts by canonical name.
_PLACEHOLDER_ZONES = {"Factory", "localtime", "posixrules"}
_ZONE_LINKS = {
    "EST": "America/Panama",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


def floor_to(value: Column, width: int) -> Column:
    """Round ``value`` toward negative infinity to a multiple of ``width``."""
    return value - F.pmod(value, F.lit(width))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide using exact integer arithmetic, rounding toward negative infinity."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def utc_day(time_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date, or null if the value overflows the date range."""
    return F.date_from_unix_date(floor_div(time_ms, DAY_MS).try_cast("int"))


def utc_day_start(day: Column) -> Column:
    """Return the start of a UTC date in epoch milliseconds."""
    return F.unix_date(day).cast("long") * DAY_MS


def overlaps_any_range(
    start: Column, end: Column, ranges: Iterable[tuple[int, int]]
) -> Column:
    """Check whether the interval ``[start, end]`` overlaps any of the inclusive ``ranges``.

    Uses only simple comparisons, so the predicate can be pushed down to a Parquet scan.
    """
    merged: list[list[int]] = []
    for low, high in sorted(ranges):
        if merged and low <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], high)
        else:
            merged.append([low, high])
    predicates = [(end >= low) & (start <= high) for low, high in merged]
    return functools.reduce(operator.or_, predicates, F.lit(False))


def parse_start_date(text: Column) -> Column:
    """Parse a ``yyyyMMdd`` date of exactly eight digits; return null for any other input."""
    return F.when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), F.try_to_date(text, "yyyyMMdd"))


@functools.cache
def zone_names() -> frozenset[str]:
    """Return all IANA time zone names."""
    return frozenset(zoneinfo.available_timezones() - _PLACEHOLDER_ZONES)


def parse_zone(name: Column) -> Column:
    """Return the zone ID for an exact IANA name, UTC for null, and null for anything else.

    Spark alone would accept offsets and abbreviations, and fail the job on an unknown name. It also
    fails on zones newer than the Java runtime, so those are treated as unknown too.
    """
    iana_names = F.split(F.lit(" ".join(sorted(zone_names()))), " ")
    aliases = F.map_from_arrays(
        F.lit(list(_ZONE_LINKS)), F.lit(list(_ZONE_LINKS.values()))
    )
    java_name = F.coalesce(F.try_element_at(aliases, name), name)
    java_zone_id = F.try_reflect(F.lit("java.time.ZoneId"), F.lit("of"), java_name)
    return F.when(name.isNull(), "UTC").when(
        F.array_contains(iana_names, name), java_zone_id
    )


def local_day_start(day: Column, zone: Column, offset_days: int = 0) -> Column:
    """Return the start of ``day`` plus ``offset_days`` calendar days in ``zone``, in epoch ms."""
    date = F.date_add(day, offset_days)
    zero = F.lit(0)
    midnight = F.make_timestamp(
        F.year(date), F.month(date), F.day(date), zero, zero, zero, zone
    )
    return F.unix_millis(midnight)
