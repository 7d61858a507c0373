"""End-to-end jobs for the sma, profit and volume programs, from the message log to text output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.operators import launches
from tickloom.operators.measures import VOLUME, compute_measure_sums
from tickloom.operators.programs import PROGRAMS, run_all_on_event_time
from tickloom.operators.ticks import timed
from tickloom.operators.windows import SLIDING, TEN_MINUTES, TimeWindows
from tickloom.session import new_scratch_path
from tickloom.sinks.text_folders import read_windows
from tickloom.sources import broker
from tickloom.sources.streams import BacklogSource, ReplaySource
from tickloom.sources.tables import LAUNCHES, MESSAGES, TICKS
from tickloom.streaming.admission import claim_job_dir
from tickloom.streaming.jobs import audit_text, run_job
from tickloom.streaming.monitoring import store_batch_previews


def _replay_job(
    spark: SparkSession,
    data_dir: str,
    program: str,
    windows: TimeWindows,
    topics: Sequence[str] | None,
    output: str | None,
) -> DataFrame:
    output_dir = output or new_scratch_path(spark, program)
    return run_job(
        ReplaySource(spark, MESSAGES, data_dir, output_dir),
        PROGRAMS[program],
        windows,
        output_dir,
        topics,
    )


def sma_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topics: Sequence[str] | None = None,
    window: int = 10,
    slide: int = 5,
) -> DataFrame:
    """Stream the log and write each symbol's mean close per sliding arrival-time window.

    Every valid payload is counted, including redeliveries, regardless of event time. Each window is written
    to a directory under ``OUTPUT/text``, and invalid payloads go to ``OUTPUT/quarantine``. Rerunning with
    the same output resumes from the checkpoint. Returns one row per window and symbol.
    """
    return _replay_job(
        spark,
        data_dir,
        "sma",
        TimeWindows(window, slide, align_end=True),
        topics,
        output,
    )


def profit_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topics: Sequence[str] | None = None,
    window: int = 10,
    slide: int = 5,
) -> DataFrame:
    """Stream the log and write a ranking by mean close minus mean open per sliding window.

    Runs like `sma_job`, on arrival time. Each window's file is sorted by descending profit and includes losses.
    """
    return _replay_job(
        spark,
        data_dir,
        "profit",
        TimeWindows(window, slide, align_end=True),
        topics,
        output,
    )


def volume_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topics: Sequence[str] | None = None,
    batch: int = 5,
) -> DataFrame:
    """Stream the log and write a ranking by traded volume per batch interval.

    Runs like `sma_job`, but with tumbling arrival-time windows.
    """
    return _replay_job(
        spark, data_dir, "volume", TimeWindows.tumbling(batch), topics, output
    )


def event_time_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    program: str = "profit",
    topics: Sequence[str] | None = None,
    batch: int = 5,
    window: int = 10,
    slide: int = 5,
    wait: int = 10,
) -> DataFrame:
    """Stream the log through sma, profit or volume on event time, so delays do not affect window assignment.

    The output layout matches `sma_job`. Messages with a missing or future event time, or more than `wait`
    minutes late, are also quarantined.
    """
    output_dir = output or new_scratch_path(spark, "event-time")
    source = ReplaySource(spark, MESSAGES, data_dir, output_dir)
    windows = PROGRAMS[program].windows(batch, window, slide)
    return run_job(
        source, PROGRAMS[program], windows, output_dir, topics, wait_minutes=wait
    )


def job_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Test checkpoint recovery by stopping the profit job midway, restarting it and auditing its output.

    The first run stops with unread messages and open windows; the second resumes from its checkpoint.
    Returns one row per window with the file and line counts on disk, which must match an uninterrupted run.
    """
    output_dir = output or new_scratch_path(spark, "restart")
    interrupted_source = ReplaySource(
        spark, MESSAGES, data_dir, output_dir, least_slices=2, stop_after=1
    )
    run_job(interrupted_source, PROGRAMS["profit"], SLIDING, output_dir)
    results = run_job(
        ReplaySource(spark, MESSAGES, data_dir, output_dir),
        PROGRAMS["profit"],
        SLIDING,
        output_dir,
    )
    return audit_text(results, output_dir).withColumnsRenamed(
        {"top_value": "top_profit", "bottom_value": "bottom_profit"}
    )


def broker_wall_clock_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    program: str = "profit",
    brokers: str | None = None,
    topics: Sequence[str] | None = None,
    batch: int = 5,
    window: int = 10,
    slide: int = 5,
) -> DataFrame:
    """Run sma, profit or volume on processing time, timestamping each message when it is read.

    With `brokers`, the job subscribes to `topics` and runs until stopped. Otherwise it backfills downtime
    from the stored log, which records the wall-clock time of every delivery.
    """
    windows = PROGRAMS[program].windows(batch, window, slide)
    if not brokers:
        return _replay_job(spark, data_dir, program, windows, topics, output)
    source = broker.create_live_source(broker.subscribe(spark, brokers, topics or ()))
    return run_job(
        source,
        PROGRAMS[program],
        windows,
        output or new_scratch_path(spark, "wall-clock"),
        topics,
    )


def launch_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every stored command line in a dry run to catch errors before any job starts.

    Returns one row per launch with 'ok' or the rejection reason. Valid launches also include the effective
    window and slide, and the number of topics and logged messages they would read.
    """
    return launches.check_launches(
        LAUNCHES.read(spark, data_dir), MESSAGES.read(spark, data_dir)
    )


def launch_dispatch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the program of every valid command line over the log, each with its own output directory.

    Rejected launches are logged and do not block the others. Returns one row per launch, arrival-time
    window and symbol; the rank is null for sma.
    """
    messages = MESSAGES.read_for_decoding(spark, data_dir)
    return launches.dispatch(
        LAUNCHES.read(spark, data_dir),
        messages,
        output or new_scratch_path(spark, "launches"),
    )


def job_all(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run all three programs on event time in one pass over the log, and return a long-format table.

    Unlike the live jobs' results, these do not depend on arrival time. Payloads that are invalid or have
    no event time go to ``OUTPUT/quarantine``. Returns one row per program, window and symbol.
    """
    return run_all_on_event_time(
        MESSAGES.read_for_decoding(spark, data_dir),
        output or new_scratch_path(spark, "all-jobs"),
    )


def batch_preview(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    show: bool = False,
    batch: int = 5,
) -> DataFrame:
    """Preview the first ten valid ticks of every batch interval, along with the batch size.

    Ticks are ordered by arrival time, then log position. They are printed only if `show` is set.
    """
    output_dir = output or new_scratch_path(spark, "preview")
    claim_job_dir(spark, output_dir, "preview", batch=batch)
    return store_batch_previews(
        BacklogSource.of_table(spark, MESSAGES, data_dir), output_dir, batch, show
    )


def text_sink_readback(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the timed ticks' volume rankings to the text sink and read them back, preserving line order.

    Shows how a consumer can load a job's text output as a table. A null symbol is read back as the string
    'null'. Symbols containing line breaks are excluded because they cannot round-trip.
    """
    output_dir = output or new_scratch_path(spark, "volume-text")
    symbol = col("symbol")
    ticks = timed(TICKS.read(spark, data_dir)).filter(
        symbol.isNull() | ~(symbol.contains("\n") | symbol.contains("\r"))
    )
    PROGRAMS["volume"].write_text(
        compute_measure_sums(ticks, TEN_MINUTES, VOLUME), output_dir
    )
    return read_windows(spark, output_dir).selectExpr(
        "window_start", "line_no", "symbol", "value AS volume"
    )
