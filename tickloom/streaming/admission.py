"""Row validation for watermarked streams. Rejected rows go to a side table and never enter state."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    struct,
    unix_micros,
    unix_millis,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tickloom.files import HadoopPath
from tickloom.functions.clock import to_instant
from tickloom.operators.ticks import (
    LATE_AFTER_MINUTES,
    PRICE_FIELDS,
    priced,
    timing_rejection_reason,
)
from tickloom.operators.windows import TimeWindows
from tickloom.session import run_concurrently
from tickloom.sinks.batches import AppendTable, BatchStateStore
from tickloom.sources.streams import StreamSource
from tickloom.sources.tables import TICKS
from tickloom.streaming.state import foreach_batch_writer, with_watermark


def claim_job_dir(
    spark: SparkSession, folder: str, job: str, **parameters: object
) -> None:
    """Record which job owns a directory, or raise if another does. Spark would silently resume the other job's state."""
    job = ", ".join(
        [job, *(f"{name}={value}" for name, value in sorted(parameters.items()))]
    )
    root = HadoopPath(spark, folder)
    if not (root / "job.txt").exists():
        root.publish("job.txt", job)
    elif (owner := (root / "job.txt").read_text()) != job:
        raise ValueError(f"{folder} belongs to the job '{owner}', not to '{job}'")


@dataclass(frozen=True)
class WatermarkSpec:
    """A timestamp column and its watermark delay. A row is late once the watermark reaches its `deadline`."""

    time: str
    wait_minutes: int
    deadline: Column
    fractions: bool = False

    @classmethod
    def of_windows(
        cls, time_col: str, wait_minutes: int, windows: TimeWindows
    ) -> WatermarkSpec:
        return cls(time_col, wait_minutes, windows.next_end("clock"))


class ValidatedStream(StreamSource):
    """A stream of the source rows whose ``reason`` is null, with the watermarked column ``clock``.

    A stateless query runs alongside the main queries and appends rejected rows to `side_table`. It also tracks
    the watermark and records as 'closed' any row that arrives after one of its windows has closed, e.g. when an
    old file is added to a recording. Such a row is still aggregated in its remaining open windows.
    `on_batch` is called with every micro-batch.
    """

    def __init__(
        self,
        source: StreamSource,
        watermark_spec: WatermarkSpec,
        side_table: AppendTable,
        on_batch: Callable[[DataFrame], None] | None = None,
    ):
        self._source = source
        self._clock = watermark_spec
        self._side_table = side_table
        self._watch = on_batch
        self._folder = f"{side_table.path}_progress"
        self._newest = BatchStateStore(
            side_table.spark, f"{self._folder}/newest", "newest TIMESTAMP"
        )
        self.rows = with_watermark(
            source.rows.filter("reason IS NULL"),
            watermark_spec.time,
            watermark_spec.wait_minutes,
            watermark_spec.fractions,
        )

    def run(self, *writers: DataStreamWriter) -> bool:
        return self._source.run(
            *writers,
            foreach_batch_writer(self._source.rows, self._set_aside, self._folder),
        )

    def _set_aside(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._watch:
            self._watch(batch_df)
        timestamped_df = batch_df.withColumn(
            "clock", to_instant(self._clock.time, self._clock.fractions)
        )
        previous_max_df = self._newest.read(before=batch_id)
        watermark_ms = (
            unix_millis(previous_max_df.scalar()) - 60_000 * self._clock.wait_minutes
        )
        # Window assignment drops rows with null timestamps, so invalid rows are selected separately.
        valid_df = timestamped_df.filter("reason IS NULL")
        late_df = valid_df.filter(
            unix_micros(self._clock.deadline) <= 1000 * watermark_ms
        ).select(*timestamped_df.columns)
        rejected_df = timestamped_df.filter("reason IS NOT NULL").union(
            late_df.withColumn("reason", lit("closed"))
        )
        max_time_df = previous_max_df.union(valid_df.select("clock")).agg(
            F.max("newest").alias("newest")
        )

        def write_rejected() -> None:
            """Write the rejected rows. The first batch always creates the table; later ones are skipped if empty."""
            if batch_id == 0 or not rejected_df.isEmpty():
                self._side_table.write(rejected_df.hint("rebalance"), batch_id)

        run_concurrently(
            batch_df.sparkSession,
            write_rejected,
            lambda: self._newest.write(max_time_df, batch_id),
        )


def validate_tick_stream(
    source: StreamSource,
    reason: Column,
    required_cols: Sequence[str],
    watermark_spec: WatermarkSpec,
    folder: str,
) -> ValidatedStream:
    """Return the archived ticks with no rejection `reason`. Rejected ticks are written in full to ``FOLDER/set_aside``.

    Valid ticks retain only their ID, timestamps, and the columns and price fields in `required_cols`.
    """

    def prepare(ticks_df: DataFrame) -> DataFrame:
        def null_if_unused(name: str, value: Column) -> Column:
            return (
                value
                if name in required_cols
                else when(col("reason").isNotNull(), value)
            ).alias(name)

        prices = struct(
            *(null_if_unused(field, col("price_data")[field]) for field in PRICE_FIELDS)
        )
        pruned_cols = {
            name: null_if_unused(name, col(name))
            for name in ("feed_id", "symbol", "tick_count")
        }
        pruned_cols["price_data"] = when(col("price_data").isNotNull(), prices)
        return ticks_df.withColumn("reason", reason).withColumns(pruned_cols)

    rejected_table = AppendTable(
        source.rows.sparkSession,
        f"{folder}/set_aside",
        f"{TICKS.schema}, reason STRING",
    )
    return ValidatedStream(source.prepared(prepare), watermark_spec, rejected_table)


@dataclass(frozen=True)
class TickFilter:
    """A tick filter for event-time processing. `used` lists the columns and price fields needed besides the symbol.

    Valid ticks have an event time and price data, satisfy the SQL `condition`, and arrive no earlier than
    their event time and at most `wait_minutes` after it.
    """

    used: Sequence[str]
    wait_minutes: int = LATE_AFTER_MINUTES
    condition: str = "true"

    def admit(
        self, source: StreamSource, watermark_spec: WatermarkSpec, folder: str
    ) -> StreamSource:
        """Return the valid ticks, flattened, with the watermarked ``clock`` column."""
        is_unusable = expr(
            f"event_time IS NULL OR price_data IS NULL OR ({self.condition}) IS NOT TRUE"
        )
        reason = coalesce(
            when(is_unusable, "unusable"), timing_rejection_reason(self.wait_minutes)
        )
        validated_stream = validate_tick_stream(
            source, reason, ["symbol", *self.used], watermark_spec, folder
        )
        return validated_stream.prepared(lambda df: priced(df, "clock"))

    def into_windows(
        self, source: StreamSource, windows: TimeWindows, folder: str
    ) -> StreamSource:
        return self.admit(
            source,
            WatermarkSpec.of_windows("event_time", self.wait_minutes, windows),
            folder,
        )
