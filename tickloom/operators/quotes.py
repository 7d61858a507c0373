"""Cross-feed quote comparison and consensus prices per symbol and minute.

Ticks are deduplicated to one quote per feed, symbol and minute. The size of a symbol-minute group is
therefore bounded by the number of feeds, so it can be sorted within one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, row_number, struct

from tickloom.functions.clock import floor_minutes
from tickloom.functions.exact import Amount
from tickloom.operators.ticks import quoted
from tickloom.operators.windows import TimeWindows, aggregate_windows

SYMBOL_MINUTE_KEYS = ("minute_start", "symbol")

_DOUBLED_MEDIAN = Amount.named("twice_median")


def _bucket_quotes_by_minute(ticks: DataFrame) -> DataFrame:
    return (
        quoted(ticks)
        .filter("feed_id IS NOT NULL")
        .withColumn("minute_start", floor_minutes("event_time"))
    )


def get_latest_feed_quotes(ticks: DataFrame) -> DataFrame:
    """Return the latest quote by arrival time for each feed, symbol and minute."""
    latest_tick = F.max(struct("arrival_time", "tick_id", "close_price"))
    per_feed = _bucket_quotes_by_minute(ticks).groupBy(*SYMBOL_MINUTE_KEYS, "feed_id")
    return per_feed.agg(
        latest_tick["tick_id"].alias("tick_id"),
        latest_tick["close_price"].alias("close_price"),
    )


def _with_median(quotes: DataFrame) -> DataFrame:
    """Add each quote's ``position`` by price, and its symbol-minute's ``feeds`` count and ``twice_median`` amount.

    Doubling the median keeps the mean of the two middle prices an integer amount.
    """
    by_price = Window.partitionBy(*SYMBOL_MINUTE_KEYS).orderBy("close_price")
    full_frame = by_price.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def get_close_at(position_expr: str) -> Column:
        return F.max(expr(f"IF(position = {position_expr}, close_price, NULL)")).over(
            full_frame
        )

    return (
        quotes.withColumns(
            {
                "position": row_number().over(by_price),
                "feeds": count("*").over(full_frame),
            }
        )
        .withColumns(
            {
                "lower": get_close_at("(feeds + 1) DIV 2"),
                "upper": get_close_at("feeds DIV 2 + 1"),
            }
        )
        .withColumns(
            (Amount.of("lower") + Amount.of("upper")).as_columns("twice_median")
        )
    )


def find_price_outliers(
    ticks: DataFrame, min_feeds: int = 3, percent: int = 1
) -> DataFrame:
    """Return quotes deviating by more than `percent` from the median of a symbol-minute with at least `min_feeds` quotes."""
    deviation = (Amount.of("close_price") * 2 - _DOUBLED_MEDIAN) * 100
    threshold = _DOUBLED_MEDIAN * percent
    is_outlier = expr(
        f"{(deviation - threshold).sign} > 0 OR {(deviation + threshold).sign} < 0"
    )
    # Decimal arithmetic is slow, so first filter out quotes whose unrounded prices are well within the threshold.
    is_candidate = expr(
        f"abs(2 * close_price - lower - upper) + 1e-5 > (lower + upper) * {percent} / 101"
    )
    return (
        _with_median(get_latest_feed_quotes(ticks))
        .filter((col("feeds") >= min_feeds) & is_candidate & is_outlier)
        .withColumn("median_close", _DOUBLED_MEDIAN.mean("2"))
        .select(
            "tick_id",
            "feed_id",
            "symbol",
            "minute_start",
            "close_price",
            "median_close",
            "feeds",
        )
    )


def compute_consensus_averages(ticks: DataFrame, windows: TimeWindows) -> DataFrame:
    """Average the per-minute median closes for each window and symbol, with minute and quote counts."""
    minute_medians = _with_median(get_latest_feed_quotes(ticks)).filter("position = 1")
    aggs = [
        count("*").alias("minutes"),
        F.sum("feeds").alias("quotes"),
        _DOUBLED_MEDIAN.summed().mean("2 * count(*)").alias("avg_close"),
    ]
    return aggregate_windows(minute_medians, windows, aggs, "minute_start")


def compute_feed_coverage(ticks: DataFrame) -> DataFrame:
    """Count the symbols and symbol-minutes each feed quotes, and how many are exclusive to that feed."""
    return (
        _bucket_quotes_by_minute(ticks)
        .select(*SYMBOL_MINUTE_KEYS, "feed_id")
        .distinct()
        .withColumn(
            "alone", count("*").over(Window.partitionBy(*SYMBOL_MINUTE_KEYS)) == 1
        )
        .groupBy("symbol", "feed_id")
        .agg(count("*").alias("minutes"), count_if("alone").alias("sole_minutes"))
        .withColumn("alone", count("*").over(Window.partitionBy("symbol")) == 1)
        .groupBy("feed_id")
        .agg(
            count("*").alias("symbols"),
            count_if("alone").alias("sole_symbols"),
            F.sum("minutes").alias("symbol_minutes"),
            F.sum("sole_minutes").alias("sole_symbol_minutes"),
        )
    )
