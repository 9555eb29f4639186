"""Time expressions.

Event and envelope times are ISO-8601 text with 'Z' or a numeric offset; they are
read as instants. Calendar fields are always taken in UTC, computed from the
instant's epoch offset, so neither the session time zone nor its daylight-saving
gaps can move them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# An ISO-8601 instant: date, 'T', time with optional fraction, and 'Z' or a numeric offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"


def instant(text: Column) -> Column:
    """ISO-8601 text with date, time and zone as a timestamp instant; NULL for any other text.

    A text without a date or a zone names no instant: it would depend on the day of the
    run or on the session's time zone.
    """
    return F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(text))


_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, from its epoch offset (no time zone involved)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """UTC hour of day (0-23) of an instant."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_week(ts: Column) -> Column:
    """The Monday starting the UTC week of an instant."""
    return F.trunc(utc_date(ts), "week")


def utc_hour_start(ts: Column) -> Column:
    """The instant at the start of the UTC hour holding `ts`."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR)) * F.lit(3600))


def utc_parts(ts: Column) -> dict[str, Column]:
    """Zero-padded UTC year, month, day and hour of an instant, as strings."""
    d = utc_date(ts)
    return {
        "year": F.lpad(F.year(d).cast("string"), 4, "0"),
        "month": F.lpad(F.month(d).cast("string"), 2, "0"),
        "day": F.lpad(F.dayofmonth(d).cast("string"), 2, "0"),
        "hour": F.lpad(utc_hour(ts).cast("string"), 2, "0"),
    }


def millis_between(later: Column, earlier: Column) -> Column:
    """later - earlier in whole milliseconds, rounded down."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1000)).cast("bigint")


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds, with millisecond precision."""
    return millis_between(later, earlier) / F.lit(1000.0)
