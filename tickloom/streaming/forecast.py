"""Online volume forecasting, with the model refitted as the stream runs.

The model is a single market-wide least-squares regression on pairs (x, y) of a symbol's log
volume in two consecutive windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, lag, lit, when

from tickloom.functions.clock import minutes, time_literal
from tickloom.operators.joins import join_lookup
from tickloom.operators.measures import VOLUME, log_volume
from tickloom.operators.windows import TimeWindows
from tickloom.session import cached
from tickloom.sinks.batches import AppendTable, BatchStateStore, write_batch
from tickloom.sources.streams import StreamSource
from tickloom.streaming.admission import TickFilter
from tickloom.streaming.state import (
    to_window_sums,
    emit_closed_groups,
    state_sum_aggs,
    aggregate_stream_windows,
)

# Sufficient statistics for the regression. Sums are mean-centered to avoid catastrophic cancellation.
_MOMENT_EXPRS = {
    "pair_count": "double(count(x))",
    "mean_x": "avg(x)",
    "mean_y": "avg(y)",
    "spread_xx": "regr_sxx(y, x)",
    "spread_xy": "regr_sxy(y, x)",
    "least_x": "min(x)",
    "greatest_x": "max(x)",
}
_FORECAST_EXPR = "IF(least_x < greatest_x, mean_y + try_divide(spread_xy, spread_xx) * (log_volume - mean_x), NULL)"

_VOLUME_SCHEMA = "symbol STRING, window_start TIMESTAMP_NTZ, log_volume DOUBLE"
_MODEL_SCHEMA = ", ".join(
    ["window_start TIMESTAMP_NTZ", *(f"{name} DOUBLE" for name in _MOMENT_EXPRS)]
)


def _compute_window_moments(
    new_df: DataFrame, previous_df: DataFrame, window_minutes: int
) -> DataFrame:
    """Compute the moments of the pairs ending in each new window. The earliest pairs may start in `previous_df`."""
    symbol_window = Window.partitionBy("symbol").orderBy("window_start")
    is_adjacent = lag("window_start").over(symbol_window) == col(
        "window_start"
    ) - minutes(window_minutes)
    pair_cols = {
        "x": when(is_adjacent, lag("log_volume").over(symbol_window)),
        "y": when(is_adjacent, col("log_volume")),
    }
    return (
        new_df.withColumn("is_new", lit(True))
        .unionByName(previous_df, allowMissingColumns=True)
        .withColumns(pair_cols)
        .filter("is_new")
        .groupBy("window_start")
        .agg(
            *(expr(aggregate).alias(name) for name, aggregate in _MOMENT_EXPRS.items())
        )
    )


def _accumulate_moments(moments_df: DataFrame) -> DataFrame:
    """Compute cumulative moments as of each window. The batch has one row per window, regardless of symbol count."""
    cumulative_window = Window.orderBy("window_start")
    origins = {
        f"origin_{axis}": first(f"mean_{axis}", ignorenulls=True).over(
            cumulative_window
        )
        for axis in "xy"
    }
    dx = "(mean_x - origin_x)"
    dy = "(mean_y - origin_y)"
    terms = {
        "pairs": "pair_count",
        "sum_x": f"pair_count * {dx}",
        "sum_y": f"pair_count * {dy}",
        "sum_xx": f"spread_xx + pair_count * {dx} * {dx}",
        "sum_xy": f"spread_xy + pair_count * {dx} * {dy}",
    }
    running_sums = {
        name: F.sum(expr(term)).over(cumulative_window) for name, term in terms.items()
    }
    x_bounds = {
        "least_x": F.min("least_x").over(cumulative_window),
        "greatest_x": F.max("greatest_x").over(cumulative_window),
    }
    return (
        moments_df.withColumns(origins)
        .withColumns(running_sums | x_bounds)
        .selectExpr(
            "window_start",
            "pairs AS pair_count",
            *(
                f"origin_{axis} + try_divide(sum_{axis}, pairs) AS mean_{axis}"
                for axis in "xy"
            ),
            *(
                f"sum_x{axis} - try_divide(sum_x * sum_{axis}, pairs) AS spread_x{axis}"
                for axis in "xy"
            ),
            *x_bounds,
        )
    )


def forecast_volume_online(
    source: StreamSource, folder: str, window_minutes: int = 10
) -> DataFrame:
    """Forecast each symbol's next log volume from its current one, using a regression fitted to all pairs so far.

    Only the model's moments and the volumes of the last closed window are persisted between batches.
    """
    spark = source.rows.sparkSession
    windows = TimeWindows.tumbling(window_minutes)
    forecasts_table = AppendTable(
        spark,
        f"{folder}/forecasts",
        f"{_VOLUME_SCHEMA}, pair_count BIGINT, forecast DOUBLE",
    )
    last_volumes_store = BatchStateStore(
        spark, f"{folder}/last_volumes", _VOLUME_SCHEMA
    )
    model_store = BatchStateStore(spark, f"{folder}/model", _MODEL_SCHEMA)

    def process_batch(closed_df: DataFrame, batch_id: int) -> None:
        new_df = to_window_sums(closed_df, windows).select(
            "symbol", "window_start", log_volume(VOLUME.value()).alias("log_volume")
        )
        previous_df = last_volumes_store.read(before=batch_id)
        moments_df = _compute_window_moments(
            new_df, previous_df, window_minutes
        ).unionByName(model_store.read(before=batch_id))
        with cached(_accumulate_moments(moments_df)) as models_df:
            latest_start = models_df.agg(F.max("window_start")).first()[0]
            is_latest = (
                col("window_start") == time_literal(latest_start)
                if latest_start
                else lit(False)
            )
            joined_df = join_lookup(
                new_df, models_df, ["window_start"], spread_by="symbol"
            )
            outputs = {
                forecasts_table: joined_df.withColumn("forecast", expr(_FORECAST_EXPR)),
                model_store: models_df.filter(is_latest),
                last_volumes_store: new_df.unionByName(previous_df).filter(is_latest),
            }
            write_batch(batch_id, outputs)

    tick_stream = TickFilter(
        VOLUME.fields, condition="symbol IS NOT NULL"
    ).into_windows(source, windows, folder)
    emit_closed_groups(
        tick_stream,
        aggregate_stream_windows(
            tick_stream.rows, windows, state_sum_aggs(VOLUME.fields)
        ),
        process_batch,
        folder,
        drain=True,
    )
    return forecasts_table.read()
