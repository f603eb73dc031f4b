"""Calendar arithmetic in UTC.

Dates are derived from epoch seconds, so no result depends on the session's time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY
MICROS = 1_000_000

# The source's weeks start on Sunday, and its per-day arrays follow this order.
WEEKDAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)

# Inclusive bounds, in epoch seconds, of timestamps with a four-digit year.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def time_bucket_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the timestamp's bucket index, using buckets of width `seconds` counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def truncate_time(timestamp: Column | str, seconds: int) -> Column:
    """Round the timestamp down to a multiple of `seconds`."""
    return F.timestamp_seconds(time_bucket_index(timestamp, seconds) * seconds)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def weekday_index(day: Column | str) -> Column:
    """Return the weekday index, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(day) - 1


def weekday_name(index: Column) -> Column:
    """Return the English weekday name for an index from 0 (Sunday) to 6, or null if out of range."""
    return F.get(F.lit(list(WEEKDAY_NAMES)), index.try_cast("int"))


def period_start(timestamp: Column | str, grain: str) -> Column:
    """Return the start date of the timestamp's `day`, `week` (from Sunday), `month`, `quarter` or `year`."""
    day = utc_date(timestamp)
    if grain == "day":
        return day
    if grain == "week":
        return F.date_sub(day, weekday_index(day))
    if grain in ("month", "quarter", "year"):
        return F.trunc(day, grain)
    raise ValueError(f"Unknown grain: {grain!r}")


def month_number(day: Column | str) -> Column:
    """Return the number of months since year 0, for computing differences in calendar months."""
    return F.year(day) * 12 + F.month(day) - 1


def date_label(day: Column | str) -> Column:
    return F.date_format(day, "yyyy-MM-dd")


def month_label(day: Column | str) -> Column:
    return F.date_format(day, "yyyy-MM")


def year_label(day: Column | str) -> Column:
    return F.date_format(day, "yyyy")


def epoch_to_date_label(seconds: Column) -> Column:
    """Format epoch seconds as `yyyy-MM-dd`, returning null outside the supported date range."""
    timestamp = F.timestamp_seconds(
        F.when(seconds.between(_FIRST_SECOND, _LAST_SECOND), seconds)
    )
    return date_label(utc_date(timestamp))
