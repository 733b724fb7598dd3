"""UTC date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from fieldtrail.functions.syntax import quote

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_MISSING_SECONDS_PATTERN = r"(T\d\d:\d\d)(?=[Z+-])"


def parse_iso_timestamp(text: str) -> str:
    """Parse an ISO 8601 datetime with an offset into a timestamp; null for any other input."""
    with_seconds = f"regexp_replace({text}, {quote(_MISSING_SECONDS_PATTERN)}, '$1:00')"
    return f"IF({text} RLIKE {quote(_ISO_TIMESTAMP_PATTERN)}, try_cast({with_seconds} AS TIMESTAMP), NULL)"


def format_iso_timestamp(timestamp: str) -> str:
    """Format a timestamp as an ISO 8601 string in UTC, with microsecond precision."""
    micros = f"pmod(unix_micros({timestamp}), 1000000)"
    fraction = f"IF({micros} = 0, '', format_string('.%06d', {micros}))"
    return f"concat(string({utc_date(timestamp)}), 'T', {utc_time(timestamp)}, {fraction}, 'Z')"


def time_bucket(timestamp: str, bucket_seconds: int) -> str:
    """Return the index of the fixed-width bucket containing ``timestamp``, from the epoch."""
    return f"floor(unix_seconds({timestamp}) / {bucket_seconds})"


def utc_date(timestamp: str) -> str:
    """Return the calendar date in UTC."""
    return f"date_from_unix_date(int({time_bucket(timestamp, DAY)}))"


def utc_hour(timestamp: str) -> str:
    """Return the hour of the day in UTC, from 0 to 23."""
    return f"int(pmod({time_bucket(timestamp, HOUR)}, 24))"


def utc_time(timestamp: str, separator: str = ":") -> str:
    """Format the UTC time as two-digit hours, minutes and seconds."""
    time_format = quote(separator.join(["%02d"] * 3))
    minute = f"pmod({time_bucket(timestamp, MINUTE)}, 60)"
    second = f"pmod(unix_seconds({timestamp}), 60)"
    return f"format_string({time_format}, {utc_hour(timestamp)}, {minute}, {second})"


def seconds_between(start: str, end: str) -> str:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return f"(unix_micros({end}) - unix_micros({start})) / 1e6"
