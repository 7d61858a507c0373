"""Technical indicators, risk metrics and backtests over each symbol's one-minute closes."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    exp,
    expr,
    get,
    inline,
    lag,
    lead,
    lit,
    log,
    row_number,
    sort_array,
    stddev_pop,
    struct,
    to_date,
    when,
)

from tickloom.functions import exact
from tickloom.functions.exact import Amount
from tickloom.operators.series import CLOSE_COLUMNS, in_time_order


def bollinger_bands(
    closes: DataFrame, length: int = 20, num_stddev: float = 2.0
) -> DataFrame:
    """Compute the mean of the last `length` closes, with bands at `num_stddev` population standard deviations."""
    rolling_window = in_time_order().rowsBetween(1 - length, 0)
    width = num_stddev * col("deviation")
    middle = when(width == 0, col("close_price")).otherwise(col("mean"))
    rolling_stats = {
        "position": row_number().over(in_time_order()),
        "mean": F.sum("close_price").over(rolling_window) / length,
        "deviation": stddev_pop("close_price").over(rolling_window),
    }
    return (
        closes.withColumns(rolling_stats)
        .filter(col("position") >= length)
        .select(
            *CLOSE_COLUMNS,
            middle.alias("middle_band"),
            (middle + width).alias("upper_band"),
            (middle - width).alias("lower_band"),
        )
    )


def best_single_trade(closes: DataFrame) -> DataFrame:
    """Find the most profitable buy and later sell per symbol and day by comparing each close to the prior low."""
    preceding_window = in_time_order("event_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    price, buy_price, sell_price = (
        Amount.named(name) for name in ("price", "trade.buy.price", "trade.price")
    )
    loss = Amount.named("buy.price") - price
    best_trade = F.min(
        struct(*loss.order(), "minute_start", *exact.columns("price"), "buy")
    )
    return (
        closes.withColumns(
            {"event_date": to_date("minute_start")}
            | Amount.of("close_price").as_columns("price")
        )
        .withColumn(
            "buy",
            F.min(struct(price.excess, price.micros, "minute_start")).over(
                preceding_window
            ),
        )
        .filter("buy IS NOT NULL")
        .groupBy("symbol", "event_date")
        .agg(best_trade.alias("trade"))
        .select(
            "symbol",
            "event_date",
            col("trade.buy.minute_start").alias("buy_minute"),
            col("trade.minute_start").alias("sell_minute"),
            buy_price.to_double().alias("buy_price"),
            sell_price.to_double().alias("sell_price"),
            (sell_price - buy_price).to_double().alias("gain"),
        )
    )


def daily_risk(closes: DataFrame) -> DataFrame:
    """Compute realized volatility, the 5th percentile log return and maximum drawdown per symbol and day."""
    day_window = in_time_order("event_date")
    close, peak = col("close_price"), col("peak")
    returns = closes.withColumn("event_date", to_date("minute_start")).withColumns(
        {
            "step": log(close / lag(close).over(day_window)),
            "peak": F.max(close).over(
                day_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    )
    # A day has fewer than 1,440 returns, so it is safe to collect them into one array.
    p5_return = get(
        sort_array(collect_list("step")),
        expr("CAST((count(step) + 19) DIV 20 - 1 AS INT)"),
    )
    return (
        returns.groupBy("symbol", "event_date")
        .agg(
            count("step").alias("step_count"),
            expr("sqrt(sum(step * step)) AS volatility"),
            p5_return.alias("bad_step"),
            F.max((peak - close) / peak).alias("max_drawdown"),
        )
        .filter("step_count > 0")
    )


def crossover_sweep(
    closes: DataFrame,
    fast_lengths: Sequence[int] = (5, 10, 20),
    slow_lengths: Sequence[int] = (30, 60),
) -> DataFrame:
    """Backtest holding each symbol while its fast moving average exceeds its slow one, for every pair of lengths.

    All pairs share a single sort, because each moving sum is derived from the same exact cumulative sum.
    """
    symbol_window = in_time_order()
    length_pairs = list(product(fast_lengths, slow_lengths))
    log_return = col("step")
    parts = exact.columns("total")
    series = closes.withColumns(
        Amount.of("close_price").as_columns("total")
    ).withColumns(
        {
            "position": row_number().over(symbol_window),
            "step": log(lead("close_price").over(symbol_window) / col("close_price")),
            **{
                part: F.sum(part).over(
                    symbol_window.rowsBetween(Window.unboundedPreceding, 0)
                )
                for part in parts
            },
        }
    )
    moving_sums = {
        column: col(part) - lag(part, length, 0).over(symbol_window)
        for length in {*fast_lengths, *slow_lengths}
        for column, part in zip(exact.columns(f"sum_{length}"), parts)
    }

    def has_long_signal(fast: int, slow: int) -> Column:
        scaled_spread = (
            Amount.named(f"sum_{fast}") * slow - Amount.named(f"sum_{slow}") * fast
        )
        return expr(f"position >= {slow} AND {scaled_spread.sign} > 0")

    signals = {
        f"in_{fast}_{slow}": has_long_signal(fast, slow) for fast, slow in length_pairs
    }
    previous_signals = {
        f"was_{name}": lag(name, 1, False).over(symbol_window) for name in signals
    }
    series = (
        series.withColumns(moving_sums)
        .withColumns(signals)
        .withColumns(previous_signals)
    )

    def summarize_strategy(fast: int, slow: int) -> Column:
        is_long = col(f"in_{fast}_{slow}")
        was_long = col(f"was_in_{fast}_{slow}")
        is_held = is_long & log_return.isNotNull()
        return struct(
            lit(fast).alias("fast_length"),
            lit(slow).alias("slow_length"),
            count_if(is_long & ~was_long).alias("entries"),
            count_if(is_held).alias("held"),
            exp(F.sum(when(is_held, log_return).otherwise(0.0))).alias("growth"),
        )

    return (
        series.groupBy("symbol")
        .agg(
            count("*").alias("closes"),
            array(*(summarize_strategy(*pair) for pair in length_pairs)).alias(
                "outcomes"
            ),
        )
        .select("symbol", "closes", inline("outcomes"))
        .filter("closes > slow_length")
        .drop("closes")
    )
