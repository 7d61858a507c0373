"""Backtests of ranking-based trading strategies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lag,
    lit,
    log,
    to_date,
    when,
)

from tickloom.operators.measures import Measure
from tickloom.operators.ranking import get_top_n, with_growth
from tickloom.operators.running import (
    RunningAggregate,
    with_running_aggregates_by_block,
)
from tickloom.operators.windows import WINDOW_BOUNDS
from tickloom.session import checkpoint


def _window_outcomes(
    growth_df: DataFrame, measure: Measure, top_n: int, cost_rate: float
) -> DataFrame:
    """Compute a strategy's number of selected symbols, new positions and net growth factor per window."""
    previous_pick_end = lag("window_end").over(
        Window.partitionBy("symbol").orderBy("window_start")
    )
    net_growth = coalesce("growth", lit(1.0)) * when(
        col("is_bought"), 1 - cost_rate
    ).otherwise(1.0)
    return (
        get_top_n(growth_df, measure, top_n)
        .withColumn("is_bought", ~previous_pick_end.eqNullSafe(col("window_start")))
        .groupBy(lit(measure.name).alias("pick_rule"), *WINDOW_BOUNDS)
        .agg(
            count("*").alias("picks"),
            count_if("is_bought").alias("bought"),
            avg(net_growth).alias("growth"),
        )
    )


def backtest_rankings(
    sums: DataFrame,
    first_measure: Measure,
    second_measure: Measure,
    top_n: int,
    cost_rate: float,
) -> DataFrame:
    """Compare two equal-weight strategies that hold each tumbling window's `top_n` symbols for the next window.

    New positions pay the proportional transaction cost `cost_rate`. A position with no ticks in the
    next window keeps its value. ``equity`` is the cumulative product of the strategy's growth factors.
    """
    growth_df = checkpoint(with_growth(sums))
    outcomes = _window_outcomes(growth_df, first_measure, top_n, cost_rate).unionByName(
        _window_outcomes(growth_df, second_measure, top_n, cost_rate)
    )
    log_growth = coalesce(log("growth"), lit(float("-inf")))
    compounded = with_running_aggregates_by_block(
        checkpoint(outcomes),
        ["pick_rule"],
        to_date("window_start"),
        ["window_start"],
        equity=RunningAggregate(F.sum, log_growth),
    )
    return compounded.withColumn("equity", exp("equity"))
