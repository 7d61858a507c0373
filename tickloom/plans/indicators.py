"""Candles, rollups and technical indicators over the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import indicators, rollups, sketches, smoothing
from tickloom.operators.series import fill_gaps, minute_closes
from tickloom.session import new_scratch_path
from tickloom.sinks.tables import write_table
from tickloom.sources.tables import TICKS


def _read_minute_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return minute_closes(TICKS.read(spark, data_dir))


def ohlc_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute, hourly and daily OHLC candles per symbol across all feeds.

    Uses quoted ticks whose four prices are all positive. Longer bars are rolled up from the shortest,
    so all intervals are consistent.
    """
    return rollups.candles(TICKS.read(spark, data_dir))


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trading activity by day, symbol and feed, with subtotals and a grand total.

    Each row has the count, volume, turnover and active minutes of its timed ticks. ``grain`` identifies the
    grouping set, which distinguishes a subtotal from a null symbol or feed.
    """
    return rollups.compute_volume_rollup(TICKS.read(spark, data_dir))


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's volume-weighted average price (VWAP) from its quoted closes.

    Returns one row per symbol and ten-minute window, with the window VWAP and the cumulative daily VWAP.
    VWAP is null when volume is zero.
    """
    return rollups.compute_running_vwap(TICKS.read(spark, data_dir))


def minute_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill minute closes for models and charts that need a regular time series.

    A close is carried forward for at most ten minutes, and ``stale_minutes`` holds its age.
    """
    return fill_gaps(_read_minute_closes(spark, data_dir))


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands: the 20-period mean of minute closes, plus and minus two standard deviations.

    Returns one row per close, starting at each symbol's twentieth. Empty minutes do not count as periods.
    """
    return indicators.bollinger_bands(_read_minute_closes(spark, data_dir))


def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's relative strength index (RSI), from 0 (all losses) to 100 (all gains).

    Gains and losses between minute closes are smoothed over 14 periods. Returns one row per close,
    starting at the fifteenth. A constant price has an RSI of 50.
    """
    return smoothing.compute_rsi(_read_minute_closes(spark, data_dir))


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-period EMAs of the minute closes and their difference (MACD).

    The signal line is the 9-period EMA of the MACD. Returns one row per close; every EMA covers
    the symbol's full history.
    """
    return smoothing.macd(_read_minute_closes(spark, data_dir))


def crossover_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a moving-average crossover on minute closes over a grid of fast and slow lengths.

    Returns one row per symbol and pair of lengths, with the number of entries, the periods held and
    the growth factor, excluding transaction costs.
    """
    return indicators.crossover_sweep(_read_minute_closes(spark, data_dir))


def best_single_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's most profitable intraday buy-then-sell trade, as a benchmark for strategies.

    Returns one row per symbol and day with at least two minute closes, even if the best trade is a loss.
    Ties are broken by earliest sell time, then earliest buy time.
    """
    return indicators.best_single_trade(_read_minute_closes(spark, data_dir))


def daily_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized volatility, 5th-percentile return and maximum drawdown per symbol and day.

    Uses log returns between the day's consecutive minute closes, including across gaps.
    """
    return indicators.daily_risk(_read_minute_closes(spark, data_dir))


def approx_active_symbols(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct active symbols and bars per hour, per day and overall, with about 1% error.

    Hourly sketches of the timed ticks with a symbol are stored under `output`, and longer periods
    are computed by merging only those sketches. The tick counts are exact.
    """
    summaries = sketches.hourly_summaries(TICKS.read(spark, data_dir))
    return sketches.estimate_active_symbols(
        write_table(summaries, output or new_scratch_path(spark, "hourly-summaries"))
    )


def approx_close_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of quoted closes per symbol and day.

    The estimates are robust to a few outliers. Each is an observed close with a rank error of at most 0.1%.
    """
    return sketches.estimate_close_quantiles(TICKS.read(spark, data_dir))
