"""Stream monitoring: batch previews and feed activity sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, session_window, when

from tickloom.functions.clock import MINUTES_PER_DAY, floor_minutes, minutes
from tickloom.operators.decode import (
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    decode_valid_ticks,
)
from tickloom.operators.ticks import LATE_AFTER_MINUTES
from tickloom.session import cached, settings
from tickloom.sinks.batches import AppendTable
from tickloom.sinks.merged import MergedTable, time_partition_id
from tickloom.sources.streams import StreamSource
from tickloom.streaming.admission import WatermarkSpec, validate_tick_stream
from tickloom.streaming.jobs import PREVIEW_ROWS
from tickloom.streaming.state import foreach_batch_writer, emit_closed_groups


def _get_first_ticks_per_batch(ticks_df: DataFrame) -> DataFrame:
    """Return the first ticks of each batch interval. Tasks discard their other rows before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy("batch_start").orderBy("arrival_time", *POSITION_COLUMNS)
    )
    return ticks_df.withColumn("place", row_number).filter(col("place") <= PREVIEW_ROWS)


def _merge_previews(previews: DataFrame) -> DataFrame:
    """Merge the stored and new previews into one per batch interval."""
    batch_size = F.sum(expr("IF(place = 1, batch_ticks, 0)")).over(
        Window.partitionBy("batch_start")
    )
    return _get_first_ticks_per_batch(previews.withColumn("batch_ticks", batch_size))


def store_batch_previews(
    source: StreamSource, folder: str, batch_minutes: int = 5, show: bool = False
) -> DataFrame:
    """Store the first ten valid ticks and the tick count of each batch interval. Print them only if `show` is set."""
    previews = MergedTable(
        source.rows.sparkSession,
        f"{folder}/previews",
        "batch_start TIMESTAMP_NTZ, place INT, symbol STRING, close_price DOUBLE, batch_ticks BIGINT, "
        + POSITION_SCHEMA,
        time_partition_id("batch_start", MINUTES_PER_DAY),
    )
    batch_start = floor_minutes("arrival_time", batch_minutes).alias("batch_start")
    ticks_df = decode_valid_ticks(source.rows).select(
        batch_start, "symbol", "close_price", "arrival_time", *POSITION_COLUMNS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            tick_counts_df = batch_df.groupBy("batch_start").agg(
                count("*").alias("batch_ticks")
            )
            preview_df = _get_first_ticks_per_batch(batch_df).join(
                tick_counts_df, "batch_start"
            )
            previews.merge(batch_id, preview_df, _merge_previews)
            if show:
                preview_df.orderBy(desc("batch_start"), "place").show(
                    PREVIEW_ROWS, truncate=False
                )

    source.run(foreach_batch_writer(ticks_df, process_batch, folder))
    return previews.read().drop("arrival_time", *POSITION_COLUMNS)


def compute_feed_sessions(
    source: StreamSource, folder: str, gap_minutes: int = 3
) -> DataFrame:
    """Sessionize each feed by arrival time, starting a new session after more than `gap_minutes` of inactivity."""
    sessions_table = AppendTable(
        source.rows.sparkSession,
        f"{folder}/sessions",
        "feed_id BIGINT, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, n BIGINT, late BIGINT",
    )
    is_late = col("arrival_time") > col("event_time") + minutes(LATE_AFTER_MINUTES)
    watermark_spec = WatermarkSpec(
        "arrival_time", 1, deadline=col("clock") + minutes(gap_minutes), fractions=True
    )
    tick_stream = validate_tick_stream(
        source,
        when(col("feed_id").isNull(), "unusable"),
        ["feed_id"],
        watermark_spec,
        folder,
    )
    sessions_df = tick_stream.rows.groupBy(
        session_window("clock", f"{gap_minutes} minutes"), "feed_id"
    ).agg(
        F.min("arrival_time").alias("session_start"),
        F.max("arrival_time").alias("session_end"),
        count("*").alias("n"),
        count_if(is_late).alias("late"),
    )
    # Without this setting, every tick of a high-volume feed would be shuffled to the one task holding its session state.
    local_merge_conf = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    with settings(sessions_table.spark, local_merge_conf):
        emit_closed_groups(
            tick_stream, sessions_df, sessions_table.write, folder, drain=True
        )
    return sessions_table.read()
