"""Indicators built on exponential moving averages (EMAs), which depend on a symbol's full history.

A window frame cannot express that recursion. Instead, series are sorted within partitions and streamed
through pandas in Arrow batches. Only the last average is carried between batches, so memory use does
not grow with the length of the history.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lag, lit, rint, row_number, when

from tickloom.kernels import register_pickle_by_value
from tickloom.operators.series import CLOSE_COLUMNS, in_time_order

register_pickle_by_value(__name__)

_CLOSES_SCHEMA = "symbol STRING, minute_start TIMESTAMP_NTZ, close_price DOUBLE"


class _ExponentialSmoother:
    """A per-symbol EMA that is seeded with the symbol's first value and keeps state across batches."""

    def __init__(self, alpha: float):
        self._weight = alpha
        self._last_symbol: str | None = None
        self._last_average = np.nan

    def __call__(self, symbols: pd.Series, values: pd.Series) -> np.ndarray:
        """Return the EMAs for one batch, prepending the previous batch's last average to seed its symbol."""
        group_ids = np.cumsum(
            symbols.to_numpy() != symbols.shift(fill_value=self._last_symbol).to_numpy()
        )
        by_symbol = pd.Series(np.append(self._last_average, values)).groupby(
            np.append(0, group_ids)
        )
        averages = by_symbol.ewm(alpha=self._weight, adjust=False).mean().to_numpy()[1:]
        self._last_symbol, self._last_average = symbols.iloc[-1], averages[-1]
        return averages


def macd(
    closes: DataFrame, fast_span: int = 12, slow_span: int = 26, signal_span: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the closes, their difference (MACD) and its EMA (the signal line)."""

    def smooth_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fast_ema, slow_ema, signal_ema = (
            _ExponentialSmoother(2 / (span + 1))
            for span in (fast_span, slow_span, signal_span)
        )
        for batch in batches:
            batch["ema_fast"] = fast_ema(batch["symbol"], batch["close_price"])
            batch["ema_slow"] = slow_ema(batch["symbol"], batch["close_price"])
            batch["macd"] = batch["ema_fast"] - batch["ema_slow"]
            batch["signal_line"] = signal_ema(batch["symbol"], batch["macd"])
            yield batch

    return (
        closes.repartition("symbol")
        .sortWithinPartitions("symbol", "minute_start")
        .mapInPandas(
            smooth_batches,
            f"{_CLOSES_SCHEMA}, ema_fast DOUBLE, ema_slow DOUBLE, macd DOUBLE, signal_line DOUBLE",
        )
        .withColumns(
            {
                name: rint(F.col(name) * 1e9) / 1e9 + 0.0
                for name in ("macd", "signal_line")
            }
        )
    )


def compute_rsi(closes: DataFrame, periods: int = 14) -> DataFrame:
    """Compute the relative strength index: smoothed gain as a percentage of gain plus loss, or 50 if both are zero.

    Gains and losses are seeded with their simple average over the first `periods` price changes.
    """

    def smooth_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        smoothers = {
            "gain": _ExponentialSmoother(1 / periods),
            "loss": _ExponentialSmoother(1 / periods),
        }
        for batch in batches:
            yield batch.assign(
                **{
                    name: smoother(batch["symbol"], batch[name])
                    for name, smoother in smoothers.items()
                }
            )

    change = F.col("change")
    change_count = F.col("moves")
    running_frame = in_time_order().rowsBetween(Window.unboundedPreceding, 0)
    gain_loss_cols = {
        "gain": greatest(change, lit(0.0)),
        "loss": greatest(-change, lit(0.0)),
    }
    seeded_cols = (
        when(
            change_count == periods, F.sum(col).over(running_frame) / periods
        ).otherwise(col)
        for col in gain_loss_cols.values()
    )
    return (
        closes.withColumn(
            "change", F.col("close_price") - lag("close_price").over(in_time_order())
        )
        .withColumn("moves", row_number().over(in_time_order()) - 1)
        .withColumns(dict(zip(gain_loss_cols, seeded_cols)))
        .where(change_count >= periods)
        .select(*CLOSE_COLUMNS, *gain_loss_cols)
        .sortWithinPartitions("symbol", "minute_start")
        .mapInPandas(smooth_batches, f"{_CLOSES_SCHEMA}, gain DOUBLE, loss DOUBLE")
        .selectExpr(
            *CLOSE_COLUMNS, "coalesce(100 * try_divide(gain, gain + loss), 50) AS rsi"
        )
    )
