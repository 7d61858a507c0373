"""Validate program launch arguments and run a table of launches over a message log."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    expr,
    floor,
    least,
    lit,
    sequence,
    split,
    try_mod,
    when,
    zeroifnull,
)

from tickloom.functions import exact
from tickloom.functions.clock import from_minute_number, period_number
from tickloom.functions.exact import Amount
from tickloom.operators.decode import filter_topics, decode_valid_ticks
from tickloom.operators.joins import join_lookup
from tickloom.operators.measures import Measure
from tickloom.operators.programs import PROGRAM_FIELDS, PROGRAMS
from tickloom.operators.running import RunningAggregate, with_running_aggregates
from tickloom.operators.windows import TimeWindows, window_sums
from tickloom.session import checkpoint
from tickloom.sinks.tables import write_table
from tickloom.sinks.text_folders import write_windows

log = logging.getLogger(__name__)

ARGUMENTS = ("program", "brokers", "topics", "batch", "window", "slide", "folder")

REJECTION_REASONS = {
    "missing_args": f"expected the arguments {', '.join(ARGUMENTS)}",
    "bad_number": "batch, window and slide must be whole numbers of minutes",
    "unknown_program": "the program must be sma, profit or volume",
    "bad_interval": "batch must be positive, and window and slide positive multiples of it",
}

# Every program's value is an amount divided by a divisor, so one measure covers all launches.
_VALUE_MEASURE = Measure("value", PROGRAM_FIELDS, Amount.named("amount"), averaged=True)

# The launch ID followed by its folder, sanitized and truncated to a valid directory name on any file system.
_FOLDER_NAME_SQL = (
    "concat(launch_id, '-', left(regexp_replace(folder, '[^A-Za-z0-9.-]', '_'), 100))"
)


@dataclass(frozen=True)
class Launch:
    """Validated command-line arguments for one program run."""

    program: str
    brokers: str
    topics: tuple[str, ...]
    windows: TimeWindows
    folder: str

    @classmethod
    def from_row(cls, row: Row) -> Launch:
        """Build a launch from a `resolve_launches` row, raising ValueError with the reason if it was rejected."""
        if row.status != "ok":
            raise ValueError(f"{row.status}: {REJECTION_REASONS[row.status]}")
        windows = TimeWindows(row.window_minutes, row.slide_minutes, align_end=True)
        return cls(row.program, row.brokers, tuple(row.topics), windows, row.folder)

    @classmethod
    def parse(cls, spark: SparkSession, arguments: Sequence[str]) -> Launch:
        """Parse a single command line using the validation rules of `resolve_launches`."""
        launch_args = lit(list(arguments)).cast("array<string>").alias("launch_args")
        launches = spark.range(1, numPartitions=1).select(
            col("id").alias("launch_id"), launch_args
        )
        return cls.from_row(resolve_launches(launches).first())


def resolve_launches(launches: DataFrame) -> DataFrame:
    """Validate each launch, returning its status ('ok' or a `REJECTION_REASONS` key) and its settings if valid."""
    named_args = launches.selectExpr(
        "launch_id",
        *(f"get(launch_args, {i}) AS {name}" for i, name in enumerate(ARGUMENTS)),
    )
    batch, window, slide = (
        when(col(name).rlike(r"\A[+-]?[0-9]+\z"), col(name).try_cast("int"))
        for name in ("batch", "window", "slide")
    )
    is_per_batch = col("program").isin(
        [name for name, program in PROGRAMS.items() if program.per_batch]
    )
    is_batch_aligned = (
        (least(window, slide) > 0)
        & (try_mod(window, batch) == 0)
        & (try_mod(slide, batch) == 0)
    )
    status = (
        when(concat(*ARGUMENTS).isNull(), "missing_args")
        .when(batch.isNull() | window.isNull() | slide.isNull(), "bad_number")
        .when(~col("program").isin(*PROGRAMS), "unknown_program")
        .when((batch < 1) | ~(is_per_batch | is_batch_aligned), "bad_interval")
        .otherwise("ok")
    )
    settings = {
        "program": col("program"),
        "window_minutes": when(is_per_batch, batch).otherwise(window),
        "slide_minutes": when(is_per_batch, batch).otherwise(slide),
        "brokers": col("brokers"),
        "topics": array_distinct(array_remove(split("topics", ","), "")),
        "folder": col("folder"),
    }
    return named_args.withColumn("status", status).select(
        "launch_id",
        "status",
        *(
            when(col("status") == "ok", value).alias(name)
            for name, value in settings.items()
        ),
    )


def check_launches(launches: DataFrame, messages: DataFrame) -> DataFrame:
    """Dry-run each launch, reporting its status, intervals and how many topics and messages it would read."""
    subscriptions = resolve_launches(launches).withColumn(
        "topic", explode_outer("topics")
    )
    is_valid = col("status") == "ok"
    return (
        subscriptions.join(messages.groupBy("topic").count(), "topic", "left")
        .groupBy("launch_id", "status", "program", "window_minutes", "slide_minutes")
        .agg(
            when(is_valid, count("topic").cast("int")).alias("topic_count"),
            when(is_valid, F.sum(zeroifnull("count"))).alias("message_count"),
        )
    )


def _topics_to_read(resolved: DataFrame) -> list[str]:
    """Collect the valid launches' topics up front so the scan can prune the rest, and log rejected launches."""
    topics = set()
    for row in resolved.toLocalIterator():
        try:
            topics.update(Launch.from_row(row).topics)
        except ValueError as error:
            log.warning("launch %s refused, %s", row.launch_id, error)
    return sorted(topics)


def _launch_sums(minute_sums: DataFrame) -> DataFrame:
    """Roll up minute sums joined with launch settings into `_VALUE_MEASURE` inputs per launch, window and symbol."""
    program = col("program")
    length = col("window_minutes")
    slide = col("slide_minutes")
    amounts_by_program = {
        name: spec.measure.amount.as_columns("amount")
        for name, spec in PROGRAMS.items()
    }
    amount_aggs = (
        F.sum(
            coalesce(
                *(
                    when(program == name, amounts_by_program[name][column])
                    for name in amounts_by_program
                )
            )
        ).alias(column)
        for column in exact.columns("amount")
    )
    is_averaged = program.isin(
        [name for name, spec in PROGRAMS.items() if spec.measure.averaged]
    )
    minute = period_number("window_start", 1)
    first_end = (floor(minute / slide) + 1) * slide
    last_end = minute + length
    return (
        minute_sums.filter(first_end <= last_end)
        .withColumn("end", explode(sequence(first_end, last_end, slide.cast("bigint"))))
        .groupBy("launch_id", "end", "symbol", program, length, "folder")
        .agg(*amount_aggs, when(is_averaged, F.sum("n")).otherwise(1).alias("n"))
    )


def _launch_reports(sums: DataFrame) -> DataFrame:
    """Compute each launch's value and rank per window and symbol, with its output folder name in ``launch``."""
    is_ranked = col("program").isin(
        [name for name, spec in PROGRAMS.items() if spec.ranked]
    )
    return with_running_aggregates(
        sums,
        ["launch_id", "end"],
        _VALUE_MEASURE.best_first(),
        rank=RunningAggregate(F.sum, lit(1)),
    ).select(
        "launch_id",
        "program",
        from_minute_number(col("end") - col("window_minutes")).alias("window_start"),
        from_minute_number(col("end")).alias("window_end"),
        "symbol",
        _VALUE_MEASURE.value(),
        when(is_ranked, col("rank").cast("int")).alias("rank"),
        expr(_FOLDER_NAME_SQL).alias("launch"),
    )


def dispatch(launches: DataFrame, messages: DataFrame, root: str) -> DataFrame:
    """Run every valid launch over a recorded log and return the combined results.

    All launches share one query plan: the log is decoded once, aggregated by topic, symbol and minute, and
    joined to the subscriptions. Each launch's text output is written to ``ROOT/text/launch=ID-FOLDER``,
    so no launch can write outside the root or into another launch's folder.
    """
    resolved = checkpoint(resolve_launches(launches))
    ticks = decode_valid_ticks(filter_topics(messages, _topics_to_read(resolved)))
    minute_sums = window_sums(
        ticks,
        TimeWindows.tumbling(1),
        PROGRAM_FIELDS,
        "arrival_time",
        ("topic", "symbol"),
    )
    subscriptions = resolved.withColumn("topic", explode("topics")).drop(
        "topics", "brokers", "status"
    )
    subscribed_sums = join_lookup(
        minute_sums, subscriptions, ["topic"], spread_by="symbol", how="inner"
    )
    results = write_table(
        _launch_reports(_launch_sums(subscribed_sums)), f"{root}/results"
    )
    write_windows(
        results, f"{root}/text", col("value"), ["rank", "symbol"], within=["launch"]
    )
    return results.drop("launch")
