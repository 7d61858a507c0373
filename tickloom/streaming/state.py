"""Stateful streaming helpers: watermarked windows, deduplication, and draining state at the end of input."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    explode,
    expr,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructField, StructType

from tickloom.files import HadoopPath
from tickloom.functions import exact
from tickloom.functions.clock import from_instant, to_instant
from tickloom.operators.windows import TimeWindows
from tickloom.session import cached
from tickloom.sources.streams import StreamSource

BatchHandler = Callable[[DataFrame, int], None]

# Spark's ``window`` inlines each of a row's windows in the query plan. Above this limit, use ``explode`` instead.
_MAX_INLINED_WINDOWS = 16


def foreach_batch_writer(
    df: DataFrame, batch_handler: BatchHandler, folder: str, output_mode: str = "append"
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch to `batch_handler` and checkpoints to ``FOLDER/checkpoint``."""
    return (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(batch_handler)
        .option("checkpointLocation", f"{folder}/checkpoint")
    )


def _next_batch_id(spark: SparkSession, folder: str) -> int:
    """Return the ID of the first uncommitted micro-batch of the query checkpointed in `folder`."""
    return (
        max(
            map(int, HadoopPath(spark, f"{folder}/checkpoint/commits").names()),
            default=-1,
        )
        + 1
    )


def with_watermark(
    df: DataFrame, time_col: str, wait_minutes: int, fractions: bool = False
) -> DataFrame:
    """Add a ``clock`` column derived from `time_col`, with a watermark delay of `wait_minutes`."""
    return df.withColumn("clock", to_instant(time_col, fractions)).withWatermark(
        "clock", f"{wait_minutes} minutes"
    )


def state_sum_aggs(fields: Sequence[str]) -> list[Column]:
    """Return aggregates for the tick count and the exact-sum components that `to_window_sums` combines."""
    return [
        count("*").alias("n"),
        *(part for field in fields for part in exact.part_totals(field, field)),
    ]


def _assign_windows(df: DataFrame, windows: TimeWindows) -> DataFrame:
    """Expand each row into one row per ``window`` containing its ``clock``. The new column inherits the watermark."""
    if windows.length <= _MAX_INLINED_WINDOWS * windows.slide:
        return df.withColumn("window", windows.column("clock"))
    # Use epoch seconds, since adding an interval to a ``timestamp`` would depend on the session time zone.
    length_seconds = 60 * windows.length
    slide_seconds = 60 * windows.slide
    window_ends = sequence(
        unix_seconds("next_end"),
        unix_seconds("clock") + length_seconds,
        lit(slide_seconds),
    )
    start = timestamp_seconds(col("end") - length_seconds)
    end = timestamp_seconds("end")
    window = struct(start.alias("start"), end.alias("end")).alias(
        "window", metadata=df.schema["clock"].metadata
    )
    exploded_df = df.withColumn("next_end", windows.next_end("clock")).withColumn(
        "end", explode(window_ends)
    )
    return exploded_df.select(*df.columns, window)


def aggregate_stream_windows(
    df: DataFrame,
    windows: TimeWindows,
    aggregates: Sequence[Column],
    condition: str = "true",
    dedup_key: str | None = None,
) -> DataFrame:
    """Aggregate a stream by ``clock`` window and symbol, including each row in the windows where `condition` holds.

    The condition and the aggregates may reference ``age``: the whole minutes from the row's timestamp to the last
    second of the window. If `dedup_key` is set, rows are deduplicated on that column within each window.
    """
    age = expr("(unix_seconds(window.end) - unix_seconds(clock) - 1) DIV 60")
    windowed_df = _assign_windows(df, windows).withColumn("age", age).filter(condition)
    if dedup_key:
        windowed_df = windowed_df.drop("clock").dropDuplicates(["window", dedup_key])
    return windowed_df.groupBy("window", "symbol").agg(*aggregates)


def to_window_sums(aggregated_df: DataFrame, windows: TimeWindows) -> DataFrame:
    """Convert the output of `aggregate_stream_windows` to the window-sums schema used by batch jobs."""
    return exact.combine_parts(
        aggregated_df.select(
            *windows.bounds(from_instant("window.end")), *aggregated_df.columns[1:]
        )
    )


def emit_closed_groups(
    source: StreamSource,
    aggregated_df: DataFrame,
    batch_handler: BatchHandler,
    folder: str,
    *,
    drain: bool,
) -> None:
    """Run a streaming aggregation, passing each group to `batch_handler` once, when the watermark closes it.

    The watermark never closes the last groups of a bounded input. With `drain`, they are read from the
    checkpoint and emitted under the next batch ID. State is left unchanged: if more input arrives,
    that batch overwrites the drained output and the groups are emitted again when they actually close.
    Draining requires aggregates whose state equals their result, such as count, min, max and integer sums.
    """
    spark = aggregated_df.sparkSession
    start_batch_id = _next_batch_id(spark, folder)

    def emit_if_needed(batch_df: DataFrame, batch_id: int) -> None:
        # Spark fails to cache a micro-batch with a known sort order. This coalesce only clears the ordering metadata.
        with cached(batch_df.coalesce(2**31 - 1)) as closed_df:
            may_overwrite_drain = batch_id == start_batch_id and start_batch_id > 0
            if closed_df.count() > 0 or may_overwrite_drain:
                batch_handler(closed_df, batch_id)

    input_exhausted = source.run(
        foreach_batch_writer(aggregated_df, emit_if_needed, folder)
    )
    batch_id = _next_batch_id(spark, folder)
    if drain and input_exhausted and batch_id > 0:
        emit_if_needed(_read_open_groups(aggregated_df, folder), batch_id)


def _read_open_groups(aggregated_df: DataFrame, folder: str) -> DataFrame:
    """Read the groups remaining in a stopped query's state, using Spark's state data source."""
    state_df = aggregated_df.sparkSession.read.format("statestore").load(
        f"{folder}/checkpoint"
    )
    # Value fields are named after their aggregate functions, so names repeat. They map to the last columns of `aggregated_df`.
    stored_schema = state_df.schema["value"].dataType
    value_cols = aggregated_df.columns[-len(stored_schema) :]
    value_schema = StructType(
        [
            StructField(name, field.dataType)
            for name, field in zip(value_cols, stored_schema)
        ]
    )
    key_cols = [
        f"key.{name}" for name in aggregated_df.columns if name not in value_cols
    ]
    return state_df.withColumn("value", col("value").cast(value_schema)).select(
        *key_cols, "value.*"
    )


def keep_first_arrivals(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate on ``clock`` and `key_cols`, emitting each key in the first micro-batch containing it. Requires update mode.

    Unlike ``dropDuplicates``, this deterministically picks the minimum row by the remaining columns, and
    combines duplicates map-side instead of shuffling them all to one task.
    """
    value_cols = [name for name in df.columns if name not in ("clock", *key_cols)]
    aggregates = [expr("min(batch_time) = max(batch_time) AS is_new")]
    aggregates += [F.min(struct(*value_cols))[name].alias(name) for name in value_cols]
    timestamped_df = df.withColumn("batch_time", current_timestamp())
    return (
        timestamped_df.groupBy("clock", *key_cols)
        .agg(*aggregates)
        .filter("is_new")
        .select(*key_cols, *value_cols)
    )
