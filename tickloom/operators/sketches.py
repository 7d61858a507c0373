"""Mergeable sketches for distinct counts and quantiles that are too expensive to compute exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    to_date,
    xxhash64,
)

from tickloom.functions.clock import floor_minutes
from tickloom.operators.ticks import deduplicate_ticks, quoted, timed

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# The quantile rank error is at most 1/1000 of a group's tick count.
_QUANTILE_ACCURACY = 1000


def hourly_summaries(ticks: DataFrame) -> DataFrame:
    """Compute hourly tick counts and HyperLogLog sketches of the distinct symbols and bars."""
    return (
        timed(ticks)
        .filter("symbol IS NOT NULL")
        .withColumn("hour_start", floor_minutes("event_time", 60))
        .groupBy("hour_start")
        .agg(
            count("*").alias("n"),
            # Hash the symbol first, because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("symbol"), _HLL_LG_CONFIG_K).alias("symbols"),
            hll_sketch_agg(
                xxhash64("symbol", "event_time", "feed_id"), _HLL_LG_CONFIG_K
            ).alias("bars"),
        )
    )


def estimate_active_symbols(summaries: DataFrame) -> DataFrame:
    """Estimate distinct symbol and bar counts per hour, per day and overall by merging hourly summaries."""
    day_start_expr = "CAST(to_date(hour_start) AS TIMESTAMP_NTZ)"
    periods_expr = f"stack(3, 'hour', hour_start, 'day', {day_start_expr}, 'all', NULL) AS (grain, period_start)"
    return (
        summaries.selectExpr("*", periods_expr)
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n").alias("n"),
            hll_sketch_estimate(hll_union_agg("symbols")).alias("symbol_estimate"),
            hll_sketch_estimate(hll_union_agg("bars")).alias("bar_estimate"),
        )
    )


def estimate_close_quantiles(ticks: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of the close price per symbol and day."""
    probabilities = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    quantiles = percentile_approx(
        "close_price", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        deduplicate_ticks(
            quoted(ticks),
            "symbol",
            to_date("event_time").alias("event_date"),
            "close_price",
        )
        .groupBy("symbol", "event_date")
        .agg(
            count("*").alias("n"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )
