"""Time windows and the per-window sums that every measure is derived from."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, pmod, sequence, window

from tickloom.functions import exact
from tickloom.functions.clock import minutes, period_number

WINDOW_BOUNDS = ("window_start", "window_end")
WINDOW_BOUNDS_SCHEMA = "window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ"

# Up to this many windows per tick, replicating the tick is cheaper than a second shuffle over panes.
_MAX_FANOUT = 4


@dataclass(frozen=True)
class TimeWindows:
    """Half-open windows of `length` minutes, one every `slide` minutes.

    They start on multiples of the slide from the epoch, or end on them if `align_end` is set. The
    length need not be a multiple of the slide, and may be shorter, which leaves gaps between windows.
    """

    length: int
    slide: int
    align_end: bool = False

    def __post_init__(self) -> None:
        if self.length < 1 or self.slide < 1:
            raise ValueError(
                f"window and slide must be at least a minute, not {self.length} and {self.slide}"
            )

    def __str__(self) -> str:
        """Return a canonical description, identical for equivalent windows however alignment was specified."""
        return f"{self.length} minutes ending every {self.slide} from minute {self._end_offset}"

    @classmethod
    def tumbling(cls, length: int) -> TimeWindows:
        return cls(length, length)

    @property
    def pane(self) -> TimeWindows:
        """The largest tumbling windows that never cross a boundary of these windows."""
        return TimeWindows.tumbling(math.gcd(self.length, self.slide))

    @property
    def needs_panes(self) -> bool:
        return self.length > _MAX_FANOUT * self.slide

    @property
    def _end_offset(self) -> int:
        return 0 if self.align_end else self.length % self.slide

    def _spans(self, time_col: str | Column, length: int) -> Column:
        start_offset = (self._end_offset - length) % self.slide
        return window(
            time_col,
            f"{length} minutes",
            f"{self.slide} minutes",
            f"{start_offset} minutes",
        )

    def column(self, time_col: str | Column) -> Column:
        """Return Spark's ``window`` column. Spark disallows gaps, so each window includes any preceding gap."""
        return self._spans(time_col, max(self.length, self.slide))

    def next_end(self, time_col: str) -> Column:
        """Return the first window end after the timestamp."""
        return self._spans(time_col, self.slide)["end"]

    def covers(self, time_col: str) -> Column:
        """Return whether the timestamp falls in a window rather than in a gap."""
        if self.length >= self.slide:
            return lit(True)
        offset_in_slide = pmod(
            period_number(time_col, 1) - self._end_offset, lit(self.slide)
        )
        return offset_in_slide >= self.slide - self.length

    def bounds(self, end: Column) -> list[Column]:
        return [
            (end - minutes(self.length)).alias("window_start"),
            end.alias("window_end"),
        ]


SLIDING = TimeWindows(10, 5)
TEN_MINUTES = TimeWindows.tumbling(10)
FIVE_MINUTES = TimeWindows.tumbling(5)


def tick_sum_aggs(fields: Sequence[str]) -> list[Column]:
    """Return aggregate expressions for the tick count ``n`` and each field's exact sum, as an amount of that name."""
    return [
        count("*").alias("n"),
        *(agg for field in fields for agg in exact.totals(field, field)),
    ]


def add_up(
    sums: DataFrame, keys: Sequence[str] = (*WINDOW_BOUNDS, "symbol")
) -> DataFrame:
    """Merge partial sums by grouping on `keys` and summing all other columns, including counts."""
    return sums.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in sums.columns if name not in keys)
    )


def merge_panes(
    panes: DataFrame, windows: TimeWindows, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Roll up sums per pane (or any shorter interval that evenly divides a pane) into sums per window."""
    window_ends = sequence(
        "next_end",
        col("window_start") + minutes(windows.length),
        minutes(windows.slide),
    )
    exploded = (
        panes.filter(windows.covers("window_start"))
        .withColumn("next_end", windows.next_end("window_start"))
        .withColumn("end", explode(window_ends))
    )
    data_cols = [name for name in panes.columns if name not in WINDOW_BOUNDS]
    return add_up(
        exploded.select(*windows.bounds(col("end")), *data_cols),
        (*WINDOW_BOUNDS, *keys),
    )


def aggregate_windows(
    df: DataFrame,
    windows: TimeWindows,
    aggregates: Sequence[Column],
    time_col: str = "event_time",
    keys: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Return bounds, keys and aggregates per window and key. The aggregates may reference ``window_end``."""
    windowed = df.filter(windows.covers(time_col)).withColumn(
        "window_end", windows.column(time_col)["end"]
    )
    aggregated = windowed.groupBy("window_end", *keys).agg(*aggregates)
    return aggregated.select(
        *windows.bounds(col("window_end")), *aggregated.columns[1:]
    )


def window_sums(
    ticks: DataFrame,
    windows: TimeWindows,
    fields: Sequence[str],
    time_col: str = "event_time",
    keys: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Return bounds, keys and `tick_sum_aggs` for each window and key that has ticks.

    Map-side partial aggregation before the shuffle prevents skew from heavily traded symbols.
    """
    if windows.needs_panes:
        return merge_panes(
            window_sums(ticks, windows.pane, fields, time_col, keys), windows, keys
        )
    return aggregate_windows(ticks, windows, tick_sum_aggs(fields), time_col, keys)
