"""Final event-time results, appended once when their window closes and never updated.

A window closes when a tick's event time passes the window end by the watermark delay. Only ticks that
arrive within that delay are included, so none can miss its window regardless of batch boundaries, clock
skew cannot close windows early, and state holds only the open windows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from tickloom.operators.measures import VOLUME, Measure
from tickloom.operators.programs import Program
from tickloom.operators.ranking import leaders
from tickloom.operators.rollups import CANDLE_PRICES, candle_aggs
from tickloom.operators.ticks import LATE_AFTER_MINUTES
from tickloom.operators.windows import WINDOW_BOUNDS_SCHEMA, TimeWindows
from tickloom.sinks.batches import AppendTable
from tickloom.sources.streams import StreamSource
from tickloom.streaming.admission import TickFilter
from tickloom.streaming.state import (
    to_window_sums,
    emit_closed_groups,
    state_sum_aggs,
    aggregate_stream_windows,
)


@dataclass(frozen=True)
class _ReportSpec:
    """The aggregates per window and symbol, and the transform that turns closed windows into rows of `schema`."""

    aggregates: Sequence[Column]
    finish: Callable[[DataFrame], DataFrame]
    schema: str
    once_by: str | None = None


def _append_closed_windows(
    source: StreamSource,
    tick_filter: TickFilter,
    windows: TimeWindows,
    report_spec: _ReportSpec,
    folder: str,
) -> DataFrame:
    results_table = AppendTable(
        source.rows.sparkSession, f"{folder}/results", report_spec.schema
    )
    tick_stream = tick_filter.into_windows(source, windows, folder)

    def process_batch(closed_df: DataFrame, batch_id: int) -> None:
        results_table.write(
            report_spec.finish(to_window_sums(closed_df, windows)), batch_id
        )

    aggregated_df = aggregate_stream_windows(
        tick_stream.rows,
        windows,
        report_spec.aggregates,
        f"age < {windows.length}",
        report_spec.once_by,
    )
    emit_closed_groups(tick_stream, aggregated_df, process_batch, folder, drain=False)
    return results_table.read()


def append_final_reports(
    source: StreamSource,
    program: Program,
    windows: TimeWindows,
    folder: str,
    wait_minutes: int = LATE_AFTER_MINUTES,
) -> DataFrame:
    """Append a program's report for each closed window. A window closes for all symbols at once, so rankings are complete."""
    fields = program.measure.fields
    report_spec = _ReportSpec(state_sum_aggs(fields), program.report, program.schema)
    return _append_closed_windows(
        source, TickFilter(fields, wait_minutes), windows, report_spec, folder
    )


def append_final_leaders(
    source: StreamSource,
    measure: Measure,
    windows: TimeWindows,
    folder: str,
    wait_minutes: int = LATE_AFTER_MINUTES,
) -> DataFrame:
    """Append the top-ranked symbol for each closed window."""
    schema = f"{WINDOW_BOUNDS_SCHEMA}, symbol STRING, {measure.name} DOUBLE, symbol_count BIGINT"
    report_spec = _ReportSpec(
        state_sum_aggs(measure.fields),
        lambda sums_df: leaders(sums_df, measure),
        schema,
    )
    return _append_closed_windows(
        source, TickFilter(measure.fields, wait_minutes), windows, report_spec, folder
    )


def append_final_candles(
    source: StreamSource,
    window_minutes: int,
    folder: str,
    wait_minutes: int = LATE_AFTER_MINUTES,
) -> DataFrame:
    """Append a candle per symbol and closed tumbling window, from deduplicated ticks with positive OHLC prices."""
    condition = " AND ".join(
        ["symbol IS NOT NULL", *(f"price_data.{price} > 0" for price in CANDLE_PRICES)]
    )
    ohlcv_schema = ", ".join(f"{name} DOUBLE" for name in (*CANDLE_PRICES, "volume"))
    report_spec = _ReportSpec(
        candle_aggs(),
        lambda bars_df: bars_df.select(
            "*", "opening.open_price", "closing.close_price", VOLUME.value()
        ),
        f"{WINDOW_BOUNDS_SCHEMA}, symbol STRING, n BIGINT, {ohlcv_schema}",
        once_by="tick_id",
    )
    tick_filter = TickFilter([*CANDLE_PRICES, "volume"], wait_minutes, condition)
    return _append_closed_windows(
        source, tick_filter, TimeWindows.tumbling(window_minutes), report_spec, folder
    )
