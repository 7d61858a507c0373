"""Reports at several grains. Each scans the ticks once and builds the coarser grains from the finest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    to_date,
    try_divide,
    when,
)

from tickloom.functions import exact
from tickloom.functions.clock import floor_minutes, minutes, period_number
from tickloom.operators.measures import PROFIT, VOLUME
from tickloom.operators.running import (
    RunningAggregate,
    with_running_aggregates_by_block,
)
from tickloom.operators.ticks import deduplicate_ticks, quoted, timed
from tickloom.operators.windows import WINDOW_BOUNDS, TEN_MINUTES, aggregate_windows
from tickloom.session import checkpoint

CANDLE_PRICES = ("open_price", "high_price", "low_price", "close_price")

_DIMENSIONS = ("event_date", "symbol", "feed_id")
_GROUPING_SETS = {
    "day_symbol_feed": ("event_date", "symbol", "feed_id"),
    "day_symbol": ("event_date", "symbol"),
    "day_feed": ("event_date", "feed_id"),
    "day": ("event_date",),
    "symbol": ("symbol",),
    "all": (),
}


def candle_aggs() -> list[Column]:
    """Return the aggregates for one candle. ``opening`` and ``closing`` hold its first and last tick with their prices."""
    return [
        count("*").alias("n"),
        F.min(struct("event_time", "tick_id", "open_price")).alias("opening"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max(struct("event_time", "tick_id", "close_price")).alias("closing"),
        *exact.part_totals("volume", "volume"),
    ]


def candles(ticks: DataFrame, bar_lengths: Sequence[int] = (5, 60, 1440)) -> DataFrame:
    """Compute OHLCV bars per symbol for each of `bar_lengths`, given in minutes."""
    base_length = min(bar_lengths)
    if any(length % base_length for length in bar_lengths):
        raise ValueError(
            f"bar lengths must be multiples of the shortest: {bar_lengths}"
        )
    valid_ticks = deduplicate_ticks(
        quoted(ticks).filter(least(*CANDLE_PRICES) > 0),
        "symbol",
        "event_time",
        *CANDLE_PRICES,
        "volume",
    )
    bucketed_ticks = valid_ticks.withColumn(
        "fine_start", floor_minutes("event_time", base_length)
    )
    base_bars = bucketed_ticks.groupBy("fine_start", "symbol").agg(*candle_aggs())
    bar_offset = minutes(1) * pmod(period_number("fine_start", 1), "bar_minutes")
    bars = (
        base_bars.withColumn("bar_minutes", explode(lit(sorted(set(bar_lengths)))))
        .groupBy(
            "bar_minutes", (col("fine_start") - bar_offset).alias("bar_start"), "symbol"
        )
        .agg(
            F.sum("n").alias("n"),
            min_by("opening.open_price", "fine_start").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("closing.close_price", "fine_start").alias("close_price"),
            *(F.sum(part).alias(part) for part in exact.part_columns("volume")),
        )
    )
    return (
        exact.combine_parts(bars)
        .withColumn("volume", VOLUME.value())
        .drop(*exact.columns("volume"))
    )


def compute_volume_rollup(ticks: DataFrame) -> DataFrame:
    """Aggregate tick count, volume, turnover and active minutes by day, symbol and feed, with subtotals and a grand total.

    Active minutes are stored as one 60-bit mask per hour. Merging masks with bitwise OR avoids a distinct
    count over six copies of every tick, one per grouping set.
    """
    sum_aggs = [F.sum(name).alias(name) for name in ("n", "volume", "turnover")]
    hourly = (
        timed(ticks)
        .withColumn("minute", period_number("event_time", 1))
        .withColumns(
            {"hour": floor(col("minute") / 60), "event_date": to_date("event_time")}
        )
        .groupBy("hour", *_DIMENSIONS)
        .agg(
            count("*").alias("n"),
            F.sum("volume").alias("volume"),
            expr("sum(close_price * volume) AS turnover"),
            expr("bit_or(shiftleft(1L, CAST(pmod(minute, 60) AS INT))) AS mask"),
        )
    )
    grain_label = lit(None)
    for name, columns in _GROUPING_SETS.items():
        grouping_id = int(
            "".join("0" if dimension in columns else "1" for dimension in _DIMENSIONS),
            2,
        )
        grain_label = when(F.grouping_id() == grouping_id, name).otherwise(grain_label)
    return (
        hourly.groupingSets(
            [("hour", *columns) for columns in _GROUPING_SETS.values()],
            "hour",
            *_DIMENSIONS,
        )
        .agg(grain_label.alias("grain"), *sum_aggs, bit_or("mask").alias("mask"))
        .groupBy("grain", *_DIMENSIONS)
        .agg(*sum_aggs, F.sum(bit_count("mask")).alias("active_minutes"))
    )


def compute_running_vwap(ticks: DataFrame) -> DataFrame:
    """Compute each symbol's volume-weighted average price per ten-minute window and cumulatively for the day."""
    by_symbol_day = Window.partitionBy("symbol", to_date("window_start")).orderBy(
        "window_start"
    )
    running_frame = by_symbol_day.rowsBetween(Window.unboundedPreceding, 0)
    valid_ticks = deduplicate_ticks(
        quoted(ticks), "symbol", "event_time", "close_price", "volume"
    )
    sum_aggs = [
        F.sum("volume").alias("volume"),
        expr("sum(close_price * volume) AS turnover"),
    ]
    return aggregate_windows(valid_ticks, TEN_MINUTES, sum_aggs).select(
        *WINDOW_BOUNDS,
        "symbol",
        "volume",
        try_divide("turnover", "volume").alias("vwap"),
        F.sum("volume").over(running_frame).alias("day_volume"),
        try_divide(
            F.sum("turnover").over(running_frame), F.sum("volume").over(running_frame)
        ).alias("day_vwap"),
    )


def compute_market_breadth(sums: DataFrame) -> DataFrame:
    """Compute gainer and loser counts, their volumes and the running advance-decline line from window sums."""
    profit_sign = PROFIT.amount.sign
    breadth = sums.groupBy(*WINDOW_BOUNDS).agg(
        expr(f"count_if({profit_sign} > 0) AS gainers"),
        expr(f"count_if({profit_sign} < 0) AS losers"),
        expr(f"count_if({profit_sign} = 0) AS flat"),
        VOLUME.amount.summed(f"{profit_sign} > 0").to_double().alias("up_volume"),
        VOLUME.amount.summed(f"{profit_sign} < 0").to_double().alias("down_volume"),
    )
    net_advances = RunningAggregate(F.sum, col("gainers") - col("losers"))
    return with_running_aggregates_by_block(
        checkpoint(breadth),
        [],
        to_date("window_start"),
        ["window_start"],
        advance_line=net_advances,
    )
