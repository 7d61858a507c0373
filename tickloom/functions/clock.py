"""Arithmetic on UTC ``TIMESTAMP_NTZ`` values, independent of the session time zone.

``date_trunc``, ``date_format`` and ``timestampdiff`` all convert through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These helpers avoid that conversion. String
arguments are column names or SQL expressions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, window

MINUTES_PER_DAY = 24 * 60

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def minutes(count: int) -> Column:
    """Return an interval literal of `count` minutes."""
    return expr(f"INTERVAL '{count}' MINUTE")


def time_literal(timestamp: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal. ``lit`` would interpret the value in the system's local time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def floor_minutes(timestamp: str, period_minutes: int = 1) -> Column:
    """Round a timestamp down to the start of its tumbling window of `period_minutes` minutes.

    As with any time window, only one is allowed per projection, and rows with a null timestamp are dropped.
    """
    return window(timestamp, f"{period_minutes} minutes")["start"]


def seconds_between(start: str, end: str) -> Column:
    """Return the exact number of seconds from `start` to `end` as a decimal."""
    return expr(f"CAST({end} - {start} AS DECIMAL(18, 6))")


def minutes_between(start: str, end: str) -> Column:
    """Return the number of whole minutes from `start` to `end`."""
    return expr(f"CAST({end} - {start} AS BIGINT) DIV 60")


def period_number(timestamp: str, period_minutes: int) -> Column:
    """Return the index of the period containing the timestamp, counted from the epoch in steps of `period_minutes`."""
    return expr(
        f"floor(CAST({timestamp} - {_EPOCH} AS BIGINT) / {60 * period_minutes})"
    )


def from_minute_number(epoch_minute: Column) -> Column:
    """Convert minutes since the epoch (see `period_number`) to the timestamp at the start of that minute."""
    return expr(_EPOCH) + minutes(1) * epoch_minute


def to_instant(timestamp: str, fractional_seconds: bool = False) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to a ``TIMESTAMP``, which watermarks require.

    The result is truncated to whole seconds unless `fractional_seconds` is true.
    """
    seconds_type = "DECIMAL(18, 6)" if fractional_seconds else "BIGINT"
    return expr(f"timestamp_seconds(CAST({timestamp} - {_EPOCH} AS {seconds_type}))")


def from_instant(instant: str) -> Column:
    """Convert a ``TIMESTAMP`` to a UTC ``TIMESTAMP_NTZ``."""
    return expr(f"timestampadd(MICROSECOND, unix_micros({instant}), {_EPOCH})")
