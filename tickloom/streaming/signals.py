"""Alerts and comparisons computed from streaming ticks, each appended once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, count, expr, lag, lead, when

from tickloom.functions import exact
from tickloom.functions.exact import Amount
from tickloom.operators.decode import (
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    decode,
    filter_topics,
    rejection_reason,
)
from tickloom.operators.ticks import (
    IS_QUOTE,
    LATE_AFTER_MINUTES,
    timing_rejection_reason,
)
from tickloom.operators.watchlists import join_watchlists
from tickloom.operators.windows import WINDOW_BOUNDS, WINDOW_BOUNDS_SCHEMA, TimeWindows
from tickloom.session import cached
from tickloom.sinks.batches import AppendTable, BatchStateStore, write_batch
from tickloom.sources.streams import StreamSource
from tickloom.streaming.admission import TickFilter, WatermarkSpec, ValidatedStream
from tickloom.streaming.state import (
    BatchHandler,
    to_window_sums,
    emit_closed_groups,
    aggregate_stream_windows,
)

_SPIKE_SCHEMA = f"{WINDOW_BOUNDS_SCHEMA}, symbol STRING, volume DOUBLE, baseline DOUBLE"


def detect_crossovers(
    source: StreamSource,
    folder: str,
    fast_minutes: int = 10,
    slow_minutes: int = 30,
    slide_minutes: int = 5,
) -> DataFrame:
    """Signal 'buy' when a symbol's fast moving average crosses above its slow one, and 'sell' when it crosses below.

    Both averages are computed from one window of `slow_minutes`. Each symbol's last side is persisted between
    batches, so a crossover is detected after a gap of any length.
    """
    spark = source.rows.sparkSession
    windows = TimeWindows(slow_minutes, slide_minutes, align_end=True)
    mark_schema = "symbol STRING, mark_time TIMESTAMP_NTZ, side STRING"
    signals_table = AppendTable(
        spark, f"{folder}/signals", f"{mark_schema}, fast_sma DOUBLE, slow_sma DOUBLE"
    )
    last_sides_store = BatchStateStore(spark, f"{folder}/last_sides", mark_schema)
    tick_stream = TickFilter(["close_price"], condition=IS_QUOTE).into_windows(
        source, windows, folder
    )
    aggregates = [
        expr(f"count_if(age < {fast_minutes}) AS n_fast"),
        count("*").alias("n_slow"),
        *exact.part_totals("close_price", "fast", where=f"age < {fast_minutes}"),
        *exact.part_totals("close_price", "slow"),
    ]

    def process_batch(closed_df: DataFrame, batch_id: int) -> None:
        fast_sum = Amount.named("fast")
        slow_sum = Amount.named("slow")
        sma_diff_sign = expr((fast_sum * "n_slow" - slow_sum * "n_fast").sign)
        marks_df = (
            to_window_sums(closed_df, windows)
            .filter(sma_diff_sign != 0)
            .select(
                "symbol",
                col("window_end").alias("mark_time"),
                when(sma_diff_sign > 0, "buy").otherwise("sell").alias("side"),
                fast_sum.mean("n_fast").alias("fast_sma"),
                slow_sum.mean("n_slow").alias("slow_sma"),
            )
        )
        symbol_window = Window.partitionBy("symbol").orderBy("mark_time")
        adjacent_sides = {
            "previous_side": lag("side").over(symbol_window),
            "next_side": lead("side").over(symbol_window),
        }
        marks_df = marks_df.unionByName(
            last_sides_store.read(before=batch_id), allowMissingColumns=True
        ).withColumns(adjacent_sides)
        with cached(marks_df):
            crossovers_df = marks_df.filter("side <> previous_side")
            latest_df = marks_df.filter("next_side IS NULL")
            write_batch(
                batch_id, {signals_table: crossovers_df, last_sides_store: latest_df}
            )

    emit_closed_groups(
        tick_stream,
        aggregate_stream_windows(tick_stream.rows, windows, aggregates),
        process_batch,
        folder,
        drain=True,
    )
    return signals_table.read()


@dataclass(frozen=True)
class SpikeRule:
    """A spike is a `length`-minute window whose volume exceeds `factor` times the mean of the previous `lookback` windows."""

    length: int = 10
    lookback: int = 6
    factor: int = 3

    def __post_init__(self) -> None:
        if not 1 <= self.lookback <= 63:
            raise ValueError(
                f"the baseline must be of 1 to 63 windows, not {self.lookback}"
            )


def _emit_spikes(
    source: StreamSource, rule: SpikeRule, batch_handler: BatchHandler, folder: str
) -> None:
    """Pass each symbol's spikes to `batch_handler` as their windows close.

    One sliding window spans the current window and its baseline. A bitmask records which sub-windows
    contain ticks; all of them must for the baseline to be valid.
    """
    aggregates = [
        expr(f"bit_or(shiftleft(1L, CAST(age DIV {rule.length} AS INT))) AS occupied"),
        *exact.part_totals("volume", "current", where=f"age < {rule.length}"),
        *exact.part_totals("volume", "past", where=f"age >= {rule.length}"),
    ]
    current_volume = Amount.named("current")
    past_volume = Amount.named("past")
    has_baseline = expr(
        f"bit_count(occupied) > {rule.lookback} AND {past_volume.sign} > 0"
    )
    exceeds_threshold = (
        expr((current_volume * rule.lookback - past_volume * rule.factor).sign) > 0
    )
    metric_cols = {
        "volume": current_volume.to_double(),
        "baseline": past_volume.mean(str(rule.lookback)),
    }

    def process_batch(closed_df: DataFrame, batch_id: int) -> None:
        spikes_df = to_window_sums(closed_df, TimeWindows.tumbling(rule.length)).filter(
            has_baseline & exceeds_threshold
        )
        batch_handler(
            spikes_df.withColumns(metric_cols).select(
                *WINDOW_BOUNDS, "symbol", *metric_cols
            ),
            batch_id,
        )

    sliding_windows = TimeWindows((rule.lookback + 1) * rule.length, rule.length)
    tick_stream = TickFilter(["volume"]).into_windows(source, sliding_windows, folder)
    emit_closed_groups(
        tick_stream,
        aggregate_stream_windows(tick_stream.rows, sliding_windows, aggregates),
        process_batch,
        folder,
        drain=True,
    )


def detect_volume_spikes(
    source: StreamSource, rule: SpikeRule, folder: str
) -> DataFrame:
    """Append an alert for every spike."""
    alerts_table = AppendTable(
        source.rows.sparkSession, f"{folder}/alerts", _SPIKE_SCHEMA
    )
    _emit_spikes(source, rule, alerts_table.write, folder)
    return alerts_table.read()


def append_watchlist_alerts(
    source: StreamSource,
    rule: SpikeRule,
    load_watchlists: Callable[[], DataFrame],
    folder: str,
) -> DataFrame:
    """Append an alert per spike and watchlist containing its symbol. Watchlists are reloaded for each batch."""
    alerts_table = AppendTable(
        source.rows.sparkSession,
        f"{folder}/alerts",
        f"watchlist_id BIGINT, {_SPIKE_SCHEMA}",
    )

    def write_alerts(spikes_df: DataFrame, batch_id: int) -> None:
        alerts_table.write(
            join_watchlists(spikes_df, load_watchlists(), "window_start", "symbol"),
            batch_id,
        )

    _emit_spikes(source, rule, write_alerts, folder)
    return alerts_table.read()


def compute_topic_spread(
    source: StreamSource, main_topic: str, alt_topic: str, folder: str
) -> DataFrame:
    """Compare two topics' mean close price per symbol and minute, including those quoted by only one topic.

    The streams are combined in one aggregation rather than an outer join, so state holds one row per symbol
    and open minute instead of every tick. Rejected messages are recorded in ``FOLDER/set_aside``.
    """
    minute_windows = TimeWindows.tumbling(1)
    topics = {"main": main_topic, "alt": alt_topic}
    spreads_table = AppendTable(
        source.rows.sparkSession,
        f"{folder}/spreads",
        "symbol STRING, minute_start TIMESTAMP_NTZ, n_main BIGINT, n_alt BIGINT, "
        "close_main DOUBLE, close_alt DOUBLE, spread DOUBLE",
    )
    unusable_reason = when(expr("symbol IS NULL OR close_price <= 0"), "unusable")
    reason = coalesce(
        rejection_reason(), unusable_reason, timing_rejection_reason(LATE_AFTER_MINUTES)
    ).alias("reason")

    def decode_close_prices(messages_df: DataFrame) -> DataFrame:
        decoded_df = decode(filter_topics(messages_df, topics.values()))
        return decoded_df.select(
            *POSITION_COLUMNS,
            "arrival_time",
            "symbol",
            "event_time",
            "close_price",
            reason,
        )

    rejected_table = AppendTable(
        spreads_table.spark, f"{folder}/set_aside", f"{POSITION_SCHEMA}, reason STRING"
    )
    validated_stream = ValidatedStream(
        source.prepared(decode_close_prices),
        WatermarkSpec.of_windows("event_time", LATE_AFTER_MINUTES, minute_windows),
        rejected_table,
    )
    price_cols = {
        side: when(col("topic") == topic, col("close_price"))
        for side, topic in topics.items()
    }
    tick_stream = validated_stream.prepared(lambda df: df.withColumns(price_cols))
    aggregates = [
        agg
        for side in topics
        for agg in (count(side).alias(f"n_{side}"), *exact.part_totals(side, side))
    ]

    def process_batch(closed_df: DataFrame, batch_id: int) -> None:
        price_sums = {side: Amount.named(side) for side in topics}
        metric_cols = {
            f"close_{side}": price_sums[side].mean(f"n_{side}") for side in topics
        }
        metric_cols["spread"] = (
            price_sums["main"] * "n_alt" - price_sums["alt"] * "n_main"
        ).mean("n_main * n_alt")
        sums_df = to_window_sums(closed_df, minute_windows).withColumnRenamed(
            "window_start", "minute_start"
        )
        spreads_table.write(sums_df.withColumns(metric_cols), batch_id)

    emit_closed_groups(
        tick_stream,
        aggregate_stream_windows(tick_stream.rows, minute_windows, aggregates),
        process_batch,
        folder,
        drain=True,
    )
    return spreads_table.read()
