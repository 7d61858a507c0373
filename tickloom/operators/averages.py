"""Moving average backfills, multi-window averages and event-time vs. arrival-time comparisons."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    to_date,
    try_divide,
    when,
)

from tickloom.functions import exact
from tickloom.functions.clock import MINUTES_PER_DAY, floor_minutes, minutes
from tickloom.functions.exact import Amount
from tickloom.operators.joins import join_lookup
from tickloom.operators.measures import (
    AVG_CLOSE,
    AVG_HIGH,
    AVG_LOW,
    AVG_OPEN,
    compute_window_measures,
)
from tickloom.operators.ticks import deduplicate_ticks, quoted, timed
from tickloom.operators.windows import (
    WINDOW_BOUNDS,
    FIVE_MINUTES,
    SLIDING,
    TimeWindows,
    aggregate_windows,
    tick_sum_aggs,
    window_sums,
)
from tickloom.session import checkpoint, materialize
from tickloom.sinks.tables import overwrite_date_partition, overwrite_date_partitions


def backfill_averages(
    ticks: DataFrame, path: str, windows: TimeWindows = SLIDING, day: date | None = None
) -> DataFrame:
    """Write the average OHLC prices per window and symbol, partitioned by window start date.

    If `day` is given, aggregate only the ticks needed for its windows and overwrite only that partition.
    """
    if day is not None:
        range_start = lit(day).cast("timestamp_ntz")
        range_end = range_start + minutes(MINUTES_PER_DAY + windows.length)
        ticks = ticks.filter(col("event_time").between(range_start, range_end))
    averages = compute_window_measures(
        timed(ticks), windows, AVG_CLOSE, AVG_OPEN, AVG_HIGH, AVG_LOW
    )
    averages = averages.withColumn("window_date", to_date("window_start"))
    written = (
        overwrite_date_partitions(averages, path, "window_date")
        if day is None
        else overwrite_date_partition(averages, path, "window_date", day)
    )
    return written.drop("window_date")


def trailing_averages(ticks: DataFrame) -> DataFrame:
    """Compute each symbol's trailing one-day, one-hour and ten-minute average close at five-minute intervals.

    Exploding each tick into its 288 windows would inflate the shuffle by the same factor. Instead, ticks are
    pre-aggregated into five-minute buckets, gaps are forward-filled for up to a day, and each
    trailing sum is computed as the difference of two cumulative sums.
    """
    step = FIVE_MINUTES.length
    symbol_window = Window.partitionBy("symbol").orderBy("window_end")
    cumulative_window = symbol_window.rowsBetween(Window.unboundedPreceding, 0)
    sum_columns = ("n", *exact.columns("close_price", "volume"))
    fill_end = least(
        lead("window_end").over(symbol_window),
        col("window_end") + minutes(MINUTES_PER_DAY),
    )
    cumulative_sums = (
        window_sums(timed(ticks), FIVE_MINUTES, ("close_price", "volume"))
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in sum_columns}
            | {"silence_end": fill_end}
        )
        .withColumn("last_mark", col("silence_end") - minutes(step))
        .withColumn(
            "window_end", explode(sequence("window_end", "last_mark", minutes(step)))
        )
    )

    def trailing_sum(name: str, length: int) -> Column:
        # Buckets are missing only after a full day without ticks, so a row-based lag is correct across gaps.
        return col(name) - lag(name, length // step, 0).over(symbol_window)

    def trailing_amount_columns(field: str, length: int, name: str) -> list[Column]:
        return [
            trailing_sum(part, length).alias(alias)
            for part, alias in zip(exact.columns(field), exact.columns(name))
        ]

    lookbacks = {"day": MINUTES_PER_DAY, "hour": 60, "ten": 10}
    sums = cumulative_sums.select(
        "window_end",
        "symbol",
        *(
            trailing_sum("n", length).alias(f"n_{period}")
            for period, length in lookbacks.items()
        ),
        *(
            part
            for period, length in lookbacks.items()
            for part in trailing_amount_columns("close_price", length, period)
        ),
        *trailing_amount_columns("volume", MINUTES_PER_DAY, "volume"),
    )
    return sums.select(
        "window_end",
        "symbol",
        "n_day",
        *(
            Amount.named(period).mean(f"n_{period}").alias(f"sma_{period}")
            for period in lookbacks
        ),
        Amount.named("volume").to_double().alias("volume_day"),
    )


def clock_drift(ticks: DataFrame, windows: TimeWindows = SLIDING) -> DataFrame:
    """Return windows where a symbol's set of ticks differs by event time and arrival time, with both averages."""
    stacked = timed(ticks).selectExpr(
        "*", "stack(2, true, event_time, false, arrival_time) AS (by_event, time)"
    )
    arrival = col("arrival_time")
    end = col("window_end")
    arrived_in_window = (arrival < end) & (arrival >= end - minutes(windows.length))
    aggregates = [
        count_if("by_event").alias("n_event"),
        count_if(~col("by_event")).alias("n_arrival"),
        count_if(col("by_event") & arrived_in_window).alias("n_both"),
        *exact.totals("close_price", "event", where="by_event"),
        *exact.totals("close_price", "arrival", where="NOT by_event"),
    ]
    sums = aggregate_windows(stacked, windows, aggregates, "time")
    return sums.filter("n_both < greatest(n_event, n_arrival)").select(
        *WINDOW_BOUNDS,
        "symbol",
        "n_event",
        "n_arrival",
        "n_both",
        Amount.named("event").mean("n_event").alias("sma_event"),
        Amount.named("arrival").mean("n_arrival").alias("sma_arrival"),
    )


def with_last_completed_average(ticks: DataFrame) -> DataFrame:
    """Join each quoted tick to its symbol's latest completed ten-minute moving average, regardless of age.

    All ticks in a five-minute pane share that average, so it is computed per pane and joined back on
    (symbol, pane), which avoids sorting a symbol's ticks in one task. The latest completed window ends with
    the previous non-empty pane if that pane is adjacent, and otherwise starts with it.
    """
    pane, step = col("pane"), minutes(SLIDING.slide)
    quotes = deduplicate_ticks(quoted(ticks), "symbol", "event_time", "close_price")
    quotes = materialize(quotes, "quotes").withColumn(
        "pane", floor_minutes("event_time", SLIDING.slide)
    )
    symbol_window = Window.partitionBy("symbol").orderBy("pane")
    previous_pane = lag("pane").over(symbol_window)
    has_two_panes = lag("pane", 2).over(symbol_window) == pane - step - step

    def window_total(name: str) -> Column:
        older_pane_sum = when(
            has_two_panes, lag(name, 2).over(symbol_window)
        ).otherwise(0)
        return (lag(name).over(symbol_window) + older_pane_sum).alias(name)

    window_end = (
        when(previous_pane + step == pane, pane)
        .otherwise(previous_pane + step + step)
        .alias("window_end")
    )
    averages = (
        quotes.groupBy("symbol", "pane")
        .agg(*tick_sum_aggs(AVG_CLOSE.fields))
        .select(
            "symbol",
            "pane",
            window_end,
            *map(window_total, ["n", *exact.columns("close_price")]),
        )
        .select("symbol", "pane", "window_end", AVG_CLOSE.value())
    )
    return join_lookup(
        quotes, checkpoint(averages), ["pane", "symbol"], spread_by="tick_id"
    ).select(
        "tick_id",
        "symbol",
        "event_time",
        "close_price",
        "window_end",
        "avg_close",
        try_divide("close_price", "avg_close").alias("price_ratio"),
    )
