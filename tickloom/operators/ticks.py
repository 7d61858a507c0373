"""Common filters and projections that prepare archived ticks for analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from tickloom.functions.clock import minutes
from tickloom.functions.wire import PRICE_COLUMNS, with_default

PRICE_FIELDS = tuple(PRICE_COLUMNS.values())

# Maximum delay between event time and arrival time before a tick counts as late.
LATE_AFTER_MINUTES = 10

# SQL predicate for archived ticks whose close is a valid price for a symbol.
IS_QUOTE = "symbol IS NOT NULL AND price_data.close_price > 0"


def priced(ticks: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten ticks that have price data to the columns and defaults of a decoded message, plus `extra_cols`."""
    return ticks.filter("price_data IS NOT NULL").selectExpr(
        "tick_id",
        "arrival_time",
        "feed_id",
        "symbol",
        "coalesce(tick_count, 1) AS tick_count",
        "event_time",
        *(with_default(field, f"price_data.{field}") for field in PRICE_FIELDS),
        *extra_cols,
    )


def timed(ticks: DataFrame) -> DataFrame:
    """Return ticks with price data and an event time, the input to every window measure."""
    return priced(ticks.filter("event_time IS NOT NULL"))


def quoted(ticks: DataFrame) -> DataFrame:
    """Return ticks with an event time, a symbol and a positive close, for calculations that divide by price."""
    return timed(ticks.filter(IS_QUOTE))


def deduplicate_ticks(ticks: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``tick_id`` and the given columns, dropping duplicate rows."""
    return ticks.select("tick_id", *columns).distinct()


def tradable(ticks: DataFrame) -> DataFrame:
    """Return deduplicated quotes with a positive open, keeping the columns needed for profit and volume."""
    positive_open_ticks = ticks.filter("price_data.open_price > 0")
    return deduplicate_ticks(
        quoted(positive_open_ticks),
        "symbol",
        "event_time",
        "close_price",
        "open_price",
        "volume",
    )


def is_on_time(max_delay_minutes: int = LATE_AFTER_MINUTES) -> Column:
    """Check whether a tick arrived between its event time and `max_delay_minutes` later, inclusive."""
    event_time = col("event_time")
    return col("arrival_time").between(
        event_time, event_time + minutes(max_delay_minutes)
    )


def timing_rejection_reason(max_delay_minutes: int) -> Column:
    """Return the rejection reason for a tick with an event time: 'future', 'late', or null if it is on time."""
    return when(expr("event_time > arrival_time"), "future").when(
        ~is_on_time(max_delay_minutes), "late"
    )
