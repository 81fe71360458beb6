"""UTC timestamp helpers. They use epoch microseconds, so the session time zone has no effect."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Senders use the start of year 1 as an "unset" sentinel; with a negative UTC offset it is year 0.
_RFC_3339 = (
    r"^(?!000[01])\d{4}-\d\d-\d\d[Tt]\d\d:\d\d:\d\d(\.\d{1,9})?([Zz]|[+-]\d\d:\d\d)\z"
)
_UTC_OFFSET_PATTERN = r"[+-]([01]\d|2[0-3]):[0-5]\d$"


def parse_time(text: Column | str) -> Column:
    """Parse an RFC 3339 timestamp, truncated to microseconds. Return null if invalid or unset."""
    normalized = F.replace(
        F.replace(text, F.lit("t"), F.lit("T")), F.lit("z"), F.lit("Z")
    )
    parsed = F.coalesce(
        normalized.try_cast("timestamp"), _parse_time_fallback(normalized)
    )
    return F.when(F.rlike(text, F.lit(_RFC_3339)), parsed)


def _parse_time_fallback(text: Column) -> Column:
    """Parse timestamps that a cast rejects: leap seconds and offsets beyond 18 hours.

    A leap second rolls over to the next second.
    """
    offset = F.regexp_substr(
        F.replace(text, F.lit("Z"), F.lit("+00:00")), F.lit(_UTC_OFFSET_PATTERN)
    )
    local = F.regexp_replace(text, r"(Z|[+-]..:..)$", "Z")
    is_leap = F.substring(text, 18, 2) == "60"
    leap_ts = F.overlay(local, F.lit("59"), 18).try_cast("timestamp") + F.expr(
        "INTERVAL 1 SECOND"
    )
    local_ts = F.when(is_leap, leap_ts).otherwise(local.try_cast("timestamp"))
    return local_ts - offset.try_cast("interval hour to minute")


def epoch_micros(timestamp: datetime) -> int:
    """Convert a timezone-aware datetime to microseconds since the Unix epoch."""
    return (timestamp - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / SECOND


def time_bucket(timestamp: Column | str, width: int) -> Column:
    """Return the index of the epoch-aligned, `width`-microsecond bucket containing `timestamp`."""
    micros = F.unix_micros(timestamp)
    return F.call_function("div", micros - F.pmod(micros, F.lit(width)), F.lit(width))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the UTC week containing `timestamp`."""
    return F.trunc(utc_date(timestamp), "week")


def format_utc(timestamp: Column | str, length: int) -> Column:
    """Format `timestamp` as `yyyy-MM-dd HH:mm:ss` in UTC, truncated to `length` characters."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_ntz = F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)
    return F.left(utc_ntz.cast("string"), F.lit(length))


def iso_millis(timestamp: Column | str) -> Column:
    """Format `timestamp` as ISO 8601, truncated to milliseconds, e.g. 2026-01-02T03:04:05.678Z."""
    iso_seconds = F.replace(format_utc(timestamp, 19), F.lit(" "), F.lit("T"))
    millis = F.lpad(
        F.pmod(F.unix_millis(timestamp), F.lit(1000)).cast("string"), 3, "0"
    )
    return F.concat(iso_seconds, F.lit("."), millis, F.lit("Z"))


def explode_date_range(first_day: date, last_day: date) -> Column:
    """Explode each row into one row per date from `first_day` to `last_day`, inclusive."""
    return F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
