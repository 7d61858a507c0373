"""The sma, profit and volume jobs, which read raw messages and write one text directory per window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, max_by, min_by, when

from tickloom.operators.decode import (
    POSITION_COLUMNS,
    QUARANTINE_SCHEMA,
    DecodingMode,
    decode,
    is_heartbeat,
    rejection_reason,
)
from tickloom.operators.programs import Program
from tickloom.operators.ticks import timing_rejection_reason
from tickloom.operators.windows import WINDOW_BOUNDS, TimeWindows
from tickloom.session import run_concurrently
from tickloom.sinks.batches import AppendTable
from tickloom.sinks.text_folders import read_windows
from tickloom.sources.streams import StreamSource
from tickloom.streaming.admission import WatermarkSpec, ValidatedStream, claim_job_dir
from tickloom.streaming.state import (
    to_window_sums,
    emit_closed_groups,
    state_sum_aggs,
    aggregate_stream_windows,
)

PREVIEW_ROWS = 10


def _show_ticks(batch: DataFrame) -> None:
    ticks_df = batch.filter(col("reason").isNull() & ~is_heartbeat()).drop(
        "reason", "payload"
    )
    if not ticks_df.isEmpty():
        ticks_df.show(PREVIEW_ROWS, truncate=False)


def run_job(
    source: StreamSource,
    program: Program,
    windows: TimeWindows,
    folder: str,
    topics: Sequence[str] | None = None,
    *,
    wait_minutes: int | None = None,
    decoding: DecodingMode = DecodingMode.STANDARD,
    show: bool = False,
) -> DataFrame:
    """Run a program over a stream of messages, and return all the results it has emitted.

    Windows use arrival time by default. If `wait_minutes` is set, they use event time and include only ticks
    that arrive within that delay. The job stores everything in `folder`, and resumes from there on restart:

    * ``text``: a directory per window with one file of ``(symbol,value)`` lines, in rank order;
    * ``results``: the same rows as a typed table;
    * ``quarantine``: every rejected message, with its rejection reason;
    * ``checkpoint``: source offsets and the state of open windows;
    * ``job.txt``: the measure, windows, watermark delay, topics and decoding, which a resumed run must not change.

    With `show`, print the first decoded ticks of each input batch and the first sums and results of each output batch.
    """
    spark = source.rows.sparkSession
    fields = program.measure.fields
    topics = None if topics is None else sorted(set(topics))
    claim_job_dir(
        spark,
        folder,
        program.measure.name,
        windows=windows,
        wait=wait_minutes,
        topics=topics,
        decoding=decoding,
    )
    results_table = AppendTable(spark, f"{folder}/results", program.schema)
    quarantine_table = AppendTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)
    if wait_minutes is None:
        watermark_spec, reason = WatermarkSpec.of_windows(
            "arrival_time", 0, windows
        ), col("fault")
    else:
        watermark_spec = WatermarkSpec.of_windows("event_time", wait_minutes, windows)
        reason = coalesce(rejection_reason(), timing_rejection_reason(wait_minutes))

    def decode_messages(messages_df: DataFrame) -> DataFrame:
        subscribed_df = (
            messages_df
            if topics is None
            else messages_df.filter(is_heartbeat() | col("topic").isin(topics))
        )
        decoded_df = decode(subscribed_df, decoding).withColumn(
            "reason", when(~is_heartbeat(), reason)
        )
        payload = expr("IF(reason IS NULL, NULL, payload) AS payload")
        return decoded_df.select(
            *POSITION_COLUMNS,
            *sorted({"arrival_time", watermark_spec.time}),
            "symbol",
            *fields,
            "reason",
            payload,
        )

    def process_batch(closed_df: DataFrame, batch_id: int) -> None:
        sums_df = to_window_sums(closed_df, windows)
        report_df = program.report(sums_df)
        run_concurrently(
            spark,
            lambda: program.write_text(sums_df, f"{folder}/text"),
            lambda: results_table.write(report_df, batch_id),
        )
        if show:
            for df in (sums_df, report_df):
                df.show(PREVIEW_ROWS, truncate=False)

    tick_stream = ValidatedStream(
        source.prepared(decode_messages),
        watermark_spec,
        quarantine_table,
        _show_ticks if show else None,
    )
    # Use a single predicate so that heartbeats (null topic) are dropped only after they advance the watermark.
    aggregated_df = aggregate_stream_windows(
        tick_stream.rows,
        windows,
        state_sum_aggs(fields),
        f"age < IF(topic IS NULL, 0, {windows.length})",
    )
    emit_closed_groups(tick_stream, aggregated_df, process_batch, folder, drain=True)
    return results_table.read()


def audit_text(results_df: DataFrame, folder: str) -> DataFrame:
    """Summarize the text output for each window of a job's results: file count, line count, first and last value."""
    text_stats_df = (
        read_windows(results_df.sparkSession, f"{folder}/text")
        .groupBy("window_start")
        .agg(
            expr("CAST(count_if(line_no = 1) AS INT) AS folder_count"),
            count("*").alias("line_count"),
            min_by("value", "line_no").alias("top_value"),
            max_by("value", "line_no").alias("bottom_value"),
        )
    )
    tick_counts_df = results_df.groupBy(*WINDOW_BOUNDS).agg(F.sum("n").alias("n"))
    return tick_counts_df.join(text_stats_df, "window_start", "full").select(
        *WINDOW_BOUNDS, *text_stats_df.columns[1:], "n"
    )
