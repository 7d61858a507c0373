"""Streaming upserts into tables that accept arbitrarily late ticks.

Without a watermark, Spark could never evict state, so these queries are stateless. Each micro-batch
is aggregated independently and merged into a persisted table under its batch ID, which makes
batch replays idempotent.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from tickloom.functions import exact
from tickloom.operators.decode import decode_valid_ticks
from tickloom.operators.measures import AVG_CLOSE, VOLUME
from tickloom.operators.ranking import get_top_n
from tickloom.operators.ticks import priced, timed
from tickloom.operators.window_tables import WindowSumsTable
from tickloom.operators.windows import (
    WINDOW_BOUNDS,
    WINDOW_BOUNDS_SCHEMA,
    TimeWindows,
    add_up,
    aggregate_windows,
    merge_panes,
    tick_sum_aggs,
    window_sums,
)
from tickloom.sinks.merged import (
    NUM_TIME_PARTITIONS,
    LoadId,
    MergedTable,
    time_partition_id,
)
from tickloom.sources.streams import StreamSource
from tickloom.streaming.state import foreach_batch_writer

_CLOSE_SUMS_SCHEMA = (
    f"{WINDOW_BOUNDS_SCHEMA}, symbol STRING, {exact.schema('close_price')}"
)


def upsert_moving_averages(
    source: StreamSource, windows: TimeWindows, base_dir: str
) -> DataFrame:
    """Upsert event-time moving averages and their latest tick arrival times, updating both for late ticks."""
    schema = f"{_CLOSE_SUMS_SCHEMA}, n BIGINT, last_arrival TIMESTAMP_NTZ"
    table = MergedTable(
        source.rows.sparkSession,
        f"{base_dir}/averages",
        schema,
        time_partition_id("window_start"),
    )

    def merge_aggregates(df: DataFrame) -> DataFrame:
        sum_aggs = (
            F.sum(col_name).alias(col_name)
            for col_name in ("n", *exact.columns("close_price"))
        )
        return df.groupBy(*WINDOW_BOUNDS, "symbol").agg(
            *sum_aggs, F.max("last_arrival").alias("last_arrival")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        aggregates = [
            *tick_sum_aggs(AVG_CLOSE.fields),
            F.max("arrival_time").alias("last_arrival"),
        ]
        table.merge(
            batch_id, aggregate_windows(batch_df, windows, aggregates), merge_aggregates
        )

    close_prices_df = timed(source.rows).select(
        "symbol", "event_time", "arrival_time", "close_price"
    )
    source.run(foreach_batch_writer(close_prices_df, process_batch, base_dir))
    return table.read().select(
        *WINDOW_BOUNDS, "symbol", "n", AVG_CLOSE.value(), "last_arrival"
    )


def upsert_volume_leaderboard(
    source: StreamSource, windows: TimeWindows, base_dir: str, top_n: int = 5
) -> DataFrame:
    """Upsert the top N symbols by volume per window. Sums are stored for all symbols, so late entrants rank on full totals."""
    spark = source.rows.sparkSession
    sums_table = WindowSumsTable(spark, f"{base_dir}/sums", windows, VOLUME.fields)
    schema = f"{WINDOW_BOUNDS_SCHEMA}, rank INT, symbol STRING, volume DOUBLE"
    leaderboard_table = MergedTable(
        spark, f"{base_dir}/leaderboard", schema, time_partition_id("window_start")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sums_table.add_sums(batch_id, window_sums(batch_df, windows, VOLUME.fields))
        changed_partitions = sums_table.last_changed()
        leaderboard_table.replace(
            batch_id,
            changed_partitions,
            get_top_n(sums_table.read(changed_partitions), VOLUME, top_n).select(
                "*", VOLUME.value()
            ),
        )

    source.run(
        foreach_batch_writer(
            timed(source.rows).select("symbol", "event_time", "volume"),
            process_batch,
            base_dir,
        )
    )
    return leaderboard_table.read()


def upsert_latest_quotes(
    source: StreamSource, base_dir: str, num_buckets: int = 8
) -> DataFrame:
    """Upsert each symbol's latest quote and earliest event time. Older ticks never overwrite a newer quote."""
    table = MergedTable(
        source.rows.sparkSession,
        f"{base_dir}/quotes",
        "symbol STRING, tick_id BIGINT, feed_id BIGINT, event_time TIMESTAMP_NTZ, close_price DOUBLE, "
        "volume DOUBLE, first_time TIMESTAMP_NTZ, arrival_time TIMESTAMP_NTZ",
        pmod(xxhash64("symbol"), lit(num_buckets)),
    )

    def get_latest_quotes(df: DataFrame) -> DataFrame:
        latest_quote = F.max(
            struct(
                "event_time",
                "arrival_time",
                "tick_id",
                "feed_id",
                "close_price",
                "volume",
            )
        )
        per_symbol_df = df.groupBy("symbol").agg(
            latest_quote.alias("quote"), F.min("first_time").alias("first_time")
        )
        return per_symbol_df.select("symbol", "quote.*", "first_time")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(batch_id, get_latest_quotes(batch_df), get_latest_quotes)

    quotes_df = (
        priced(source.rows)
        .filter("event_time <= arrival_time")
        .withColumn("first_time", col("event_time"))
    )
    source.run(
        foreach_batch_writer(
            quotes_df.select(*table.schema.names), process_batch, base_dir
        )
    )
    return table.read().drop("arrival_time")


def upsert_warm_start_averages(
    source: StreamSource, archive_df: DataFrame, windows: TimeWindows, base_dir: str
) -> DataFrame:
    """Upsert moving averages over live messages, bootstrapped with ticks archived before the stream started.

    The archive is the initial load of a pane sums table and is not reapplied on restart.
    Each micro-batch merges its panes and recomputes the hourly partitions whose windows overlap them.
    """
    spark = source.rows.sparkSession
    counts_schema = "n_live BIGINT, n_archive BIGINT"
    panes_table = MergedTable(
        spark,
        f"{base_dir}/panes",
        f"{_CLOSE_SUMS_SCHEMA}, {counts_schema}",
        time_partition_id("window_start"),
    )
    schema = f"{WINDOW_BOUNDS_SCHEMA}, symbol STRING, {counts_schema}, avg_close DOUBLE"
    averages_table = MergedTable(
        spark, f"{base_dir}/averages", schema, time_partition_id("window_start")
    )
    hour_offsets = range(math.ceil(windows.length / 60) + 1)

    def upsert_panes(
        load_id: LoadId, ticks_df: DataFrame, count_col: str, other_count_col: str
    ) -> None:
        sums_df = window_sums(ticks_df, windows.pane, AVG_CLOSE.fields)
        panes_table.merge(
            load_id,
            sums_df.withColumns({count_col: col("n"), other_count_col: lit(0)}),
            add_up,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_panes(batch_id, batch_df, "n_live", "n_archive")
        stale_partitions = {
            (hour - offset) % NUM_TIME_PARTITIONS
            for hour in panes_table.last_changed()
            for offset in hour_offsets
        }
        sums_df = merge_panes(
            panes_table.read(
                {
                    (hour + offset) % NUM_TIME_PARTITIONS
                    for hour in stale_partitions
                    for offset in hour_offsets
                }
            ),
            windows,
        )
        live_windows_df = sums_df.filter(
            averages_table.part.isin(*stale_partitions) & (col("n_live") > 0)
        )
        combined_avg = AVG_CLOSE.amount.mean("n_live + n_archive")
        averages_table.replace(
            batch_id,
            stale_partitions,
            live_windows_df.withColumn("avg_close", combined_avg),
        )

    upsert_panes("archive", timed(archive_df), "n_archive", "n_live")
    source.run(
        foreach_batch_writer(
            decode_valid_ticks(source.rows).select(
                "symbol", "event_time", "close_price"
            ),
            process_batch,
            base_dir,
        )
    )
    return averages_table.read()
