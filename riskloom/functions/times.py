"""Window label parsing and SQL expressions for exact time arithmetic, independent of the session time zone."""

from __future__ import annotations

import re
from datetime import date, datetime, timezone

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Microseconds per window label unit; "m" is a 30-day month.
_UNITS = {"h": HOUR, "d": DAY, "w": 7 * DAY, "m": 30 * DAY}
_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"


def window_length(label: str) -> int:
    """Parse a window label such as ``6h``, ``7d``, ``2w`` or ``1m`` into a length in microseconds."""
    match = re.fullmatch(r"([1-9][0-9]*)([hdwm])", label)
    if not match:
        raise ValueError(
            f"window {label!r} is not a positive number followed by one of the units h, d, w, m"
        )
    return int(match[1]) * _UNITS[match[2]]


def month_starts(start_date: date, end_date: date) -> list[date]:
    """Return all month start dates between ``start_date`` and ``end_date``, inclusive."""
    months = range(
        start_date.year * 12 + start_date.month - 1, end_date.year * 12 + end_date.month
    )
    candidates = (date(month // 12, month % 12 + 1, 1) for month in months)
    return [month_start for month_start in candidates if month_start >= start_date]


def to_micros(timestamp: str) -> str:
    """Convert a ``timestamp_ntz`` to epoch microseconds."""
    return f"CAST(CAST({timestamp} - {_EPOCH} AS DECIMAL(18,6)) * {SECOND} AS BIGINT)"


def from_micros(micros: str) -> str:
    """Convert epoch microseconds to a ``timestamp_ntz``; the inverse of :func:`to_micros`."""
    return f"timestampadd(MICROSECOND, {micros}, {_EPOCH})"


def block_number(epoch_time: str, bucket_size: int) -> str:
    """Return the bucket index of an integer time using floor division, so pre-epoch times also round down."""
    return f"(({epoch_time} - pmod({epoch_time}, {bucket_size})) DIV {bucket_size})"


def midnight(date_expr: str) -> str:
    """Convert a date to a timestamp at 00:00."""
    return f"CAST({date_expr} AS TIMESTAMP_NTZ)"


def next_midnight_day(timestamp: str) -> str:
    """Return the epoch day of the first midnight at or after ``timestamp``."""
    return f"(unix_date(CAST({timestamp} - INTERVAL 1 MICROSECOND AS DATE)) + 1)"


def month_of(date_expr: str) -> str:
    """Truncate a date or timestamp to the first day of its month."""
    return f"trunc(CAST({date_expr} AS DATE), 'month')"


def hours_between(start: str, end: str) -> str:
    """Return the fractional hours from ``start`` to ``end``."""
    return f"(({to_micros(end)} - {to_micros(start)}) / {HOUR}D)"


def exceeds_hours(start: str, end: str, hours: float) -> str:
    """Check whether ``end`` is strictly more than ``hours`` after ``start``."""
    return f"({end} > {start} + INTERVAL {round(hours * HOUR)} MICROSECONDS)"


def utc_now() -> str:
    """Return the current UTC time as a literal, so all rows and task retries get the same timestamp."""
    return f"TIMESTAMP_NTZ '{datetime.now(timezone.utc):%Y-%m-%d %H:%M:%S.%f}'"


def is_weekend(timestamp: str) -> str:
    """Return 1 on Saturday and Sunday, else 0."""
    return f"CAST(weekday({timestamp}) >= 5 AS INT)"


def is_night(timestamp: str) -> str:
    """Return 1 from 22:00 through 05:59, else 0."""
    return f"CAST(hour({timestamp}) NOT BETWEEN 6 AND 21 AS INT)"


def is_business_hours(timestamp: str) -> str:
    """Return 1 from 09:00 through 17:59 on any day of the week, else 0."""
    return f"CAST(hour({timestamp}) BETWEEN 9 AND 17 AS INT)"
