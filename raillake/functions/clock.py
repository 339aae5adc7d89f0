"""Timetable times, calendar dates and fixed-interval time grids, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from raillake.functions.numbers import ceil_div, floor_div
from raillake.functions.text import is_full_match

MICROS_PER_SECOND = 1_000_000
MINUTES_PER_DAY = 24 * 60

_STRICT_TIME_PATTERN = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9](?::|\z)"
_LENIENT_HOUR_PATTERN = r"\s*+[+-]?[0-9]++\s*+"
_LENIENT_MINUTE_PATTERN = r"\s*+(?:-0++|\+?0*([0-5]?[0-9]))\s*+"
_LENIENT_TIME_PATTERN = (
    rf"(?U)\A{_LENIENT_HOUR_PATTERN}:{_LENIENT_MINUTE_PATTERN}(?::|\z)"
)


def parse_time_of_day(text: Column) -> Column:
    """Normalise ``hour:minute[:anything]`` to ``HH:MM``, or return null if it cannot be parsed.

    Both numbers may be signed, padded or surrounded by spaces. Timetables use hours past 23 for
    trains that run after midnight, so the hour is reduced modulo 24, digit by digit to avoid
    overflow. The minute must be 0 to 59.
    """
    hour_text = F.substring_index(text, ":", 1)
    digits = F.regexp_extract_all(hour_text, F.lit("[0-9]"), 0)
    hour_mod_24 = F.aggregate(
        digits, F.lit(0), lambda acc, digit: (acc * 10 + digit.cast("int")) % 24
    )
    hour = F.pmod(
        hour_mod_24 * F.when(hour_text.contains("-"), -1).otherwise(1), F.lit(24)
    )
    minute = F.regexp_extract(text, _LENIENT_TIME_PATTERN, 1)
    normalised = F.concat(
        F.lpad(hour.cast("string"), 2, "0"), F.lit(":"), F.lpad(minute, 2, "0")
    )
    fast_path = F.when(text.rlike(_STRICT_TIME_PATTERN), F.substring(text, 1, 5))
    return fast_path.when(text.rlike(_LENIENT_TIME_PATTERN), normalised)


def is_gtfs_time(text: Column) -> Column:
    """Check whether the text is in ``H:MM:SS`` or ``HH:MM:SS`` format."""
    return is_full_match(text, "[0-9]{1,2}:[0-9]{2}:[0-9]{2}")


def parse_service_day_time(text: Column) -> Column:
    """Truncate a GTFS time to ``HH:MM``, preserving hours past 23. Return null for other formats."""
    return F.when(is_gtfs_time(text), F.substring(F.lpad(text, 8, "0"), 1, 5))


def extract_iso_time(text: Column) -> Column:
    """Extract ``HH:MM`` from an ISO timestamp without time zone conversion, or return null if absent."""
    time = F.substring(text, 12, 5)
    return F.when(is_full_match(time, "[0-9]{2}:[0-9]{2}"), time)


def minutes_between(start: Column, end: Column) -> Column:
    """Return the minutes between two ``HH:MM`` times on the same clock; negative if ``end`` is earlier."""

    def to_minutes(time: Column) -> Column:
        return F.substring(time, 1, 2).try_cast("int") * 60 + F.substring(
            time, 4, 2
        ).try_cast("int")

    return to_minutes(end) - to_minutes(start)


def parse_iso_date_prefix(text: Column) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date, or return null if it is missing or invalid."""
    starts_with_date = text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
    return F.when(starts_with_date, F.substring(text, 1, 10).try_cast("date"))


def parse_compact_date(text: Column) -> Column:
    """Parse exactly eight digits as ``yyyyMMdd``. Return null for other formats and invalid dates."""
    parts = F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2)
    return F.when(
        is_full_match(text, "(?!0000)[0-9]{8}"),
        F.concat_ws("-", *parts).try_cast("date"),
    )


def floor_to_tick(timestamp: Column, interval_seconds: int) -> Column:
    """Return the index of the last tick at or before the timestamp, counting fixed intervals from the Unix epoch."""
    return floor_div(F.unix_micros(timestamp), interval_seconds * MICROS_PER_SECOND)


def ceil_to_tick(timestamp: Column, interval_seconds: int) -> Column:
    """Return the index of the first tick at or after the timestamp."""
    return ceil_div(F.unix_micros(timestamp), interval_seconds * MICROS_PER_SECOND)


def tick_to_timestamp(tick: Column, interval_seconds: int) -> Column:
    """Convert a tick index to a timestamp."""
    return F.timestamp_seconds(tick * interval_seconds)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the fractional seconds elapsed from ``start`` to ``end``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND
