"""Per-symbol window measures: moving average, profit and traded volume."""

from __future__ import annotations

import sys
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, lit, log1p

from tickloom.functions.exact import Amount
from tickloom.operators.windows import WINDOW_BOUNDS, TimeWindows, window_sums


@dataclass(frozen=True)
class Measure:
    """A metric derived from window sums: `amount`, divided by the tick count if `averaged`."""

    name: str
    fields: tuple[str, ...]
    amount: Amount
    averaged: bool

    def value(self) -> Column:
        return (self.amount.mean() if self.averaged else self.amount.to_double()).alias(
            self.name
        )

    def best_first(self) -> list[Column]:
        """Return ascending sort keys: highest exact value first, then symbol (code point order, nulls first)."""
        return [*(-self.amount).order("n" if self.averaged else None), col("symbol")]


def _average(name: str, field: str) -> Measure:
    return Measure(name, (field,), Amount.named(field), averaged=True)


AVG_CLOSE = _average("avg_close", "close_price")
AVG_OPEN = _average("avg_open", "open_price")
AVG_HIGH = _average("avg_high", "high_price")
AVG_LOW = _average("avg_low", "low_price")
PROFIT = Measure(
    "profit",
    ("close_price", "open_price"),
    AVG_CLOSE.amount - AVG_OPEN.amount,
    averaged=True,
)
VOLUME = Measure("volume", ("volume",), Amount.named("volume"), averaged=False)


def log_volume(volume: Column) -> Column:
    """Return ln(1 + volume) as a model feature. A sum that overflowed is capped at the largest finite double."""
    return log1p(least(volume, lit(sys.float_info.max)))


def get_required_fields(*measures: Measure) -> tuple[str, ...]:
    """Return the distinct price fields that the measures sum."""
    return tuple(
        dict.fromkeys(field for measure in measures for field in measure.fields)
    )


def compute_measure_sums(
    ticks: DataFrame, windows: TimeWindows, *measures: Measure
) -> DataFrame:
    """Compute the event-time window sums that the measures are derived from."""
    return window_sums(ticks, windows, get_required_fields(*measures))


def compute_window_measures(
    ticks: DataFrame, windows: TimeWindows, *measures: Measure
) -> DataFrame:
    """Return the window bounds, symbol, tick count and measures for each window and symbol with ticks."""
    measure_cols = (measure.value() for measure in measures)
    return compute_measure_sums(ticks, windows, *measures).select(
        *WINDOW_BOUNDS, "symbol", "n", *measure_cols
    )


def field_sum_columns() -> list[Column]:
    """Return the sums of all six price fields as double columns."""
    return [
        Amount.named("total").to_double().alias("sum_total"),
        *(
            Amount.named(f"{name}_price").to_double().alias(f"sum_{name}")
            for name in ("close", "high", "low", "open")
        ),
        VOLUME.value(),
    ]
