"""Streaming sources. A job written against `StreamSource` runs on either live or replayed data."""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from copy import copy
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.files import HadoopPath
from tickloom.session import cached, estimate_input_bytes, settings, estimate_task_slots
from tickloom.sources.tables import Table

log = logging.getLogger(__name__)

# Bytes of a stored table to read per micro-batch. Defaults to one task's input size per task slot.
BATCH_BYTES_CONF_KEY = "spark.tickloom.batchBytes"
_BYTES_PER_TASK = 128 * 1024**2


class StreamSource:
    """A streaming DataFrame and the strategy for running queries on it."""

    rows: DataFrame

    def prepared(self, transform: Callable[[DataFrame], DataFrame]) -> StreamSource:
        """Return a copy with a row-wise filter or projection applied. `transform` must preserve ``arrival_time``."""
        new_source = copy(self)
        new_source.rows = transform(self.rows)
        return new_source

    def run(self, *writers: DataStreamWriter) -> bool:
        """Run queries built on `rows` until they terminate. Return True if the input was exhausted."""
        raise NotImplementedError


def _warn_of_dropped_rows(query: StreamingQuery, last_batch_id: int) -> int:
    """Warn if the watermark dropped rows in any batch after `last_batch_id`, and return the last batch ID checked."""
    new_progress = [
        progress
        for progress in query.recentProgress
        if progress.numInputRows and progress.batchId > last_batch_id
    ]
    if any(
        operator.numRowsDroppedByWatermark
        for progress in new_progress
        for operator in progress.stateOperators
    ):
        log.warning(
            "query %s got input out of arrival order, which its closed windows do not count",
            query.id,
        )
    return new_progress[-1].batchId if new_progress else last_batch_id


def _run_queries_concurrently(
    writers: Sequence[DataStreamWriter], **trigger_options
) -> None:
    """Run streaming queries concurrently. If one fails, stop the others and raise its error."""
    last_batch_ids: dict[StreamingQuery, int] = {}
    try:
        for writer in writers:
            last_batch_ids[writer.trigger(**trigger_options).start()] = -1
        active_queries = list(last_batch_ids)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(5)
            ]
            last_batch_ids = {
                query: _warn_of_dropped_rows(query, batch_id)
                for query, batch_id in last_batch_ids.items()
            }
    finally:
        for query in last_batch_ids:
            query.stop()


def _batch_bytes(spark: SparkSession) -> int:
    return int(
        spark.conf.get(
            BATCH_BYTES_CONF_KEY, str(_BYTES_PER_TASK * estimate_task_slots(spark))
        )
    )


def _read_file_stream(
    spark: SparkSession, table: Table, data_dir: str, **options
) -> DataFrame:
    """Read a table as a file stream. The checkpoint tracks processed files regardless of their age."""
    # The file source accepts a directory or a glob, but not a single file. A glob matches files and directories.
    parent_dir, _, name = table.path(data_dir).rpartition("/")
    reader = spark.readStream.schema(table.schema).options(
        maxFileAge="36500d", **options
    )
    return table.spread(reader.parquet(f"{parent_dir}/{{{name}}}"), data_dir)


@dataclass
class LiveSource(StreamSource):
    """An unbounded stream, polled at a fixed interval until its queries are stopped."""

    rows: DataFrame
    poll_seconds: int = 10

    def run(self, *writers: DataStreamWriter) -> bool:
        _run_queries_concurrently(
            writers, processingTime=f"{self.poll_seconds} seconds"
        )
        return False


@dataclass
class BacklogSource(StreamSource):
    """A stream that processes all currently available data and then stops."""

    rows: DataFrame

    @classmethod
    def of_table(
        cls, spark: SparkSession, table: Table, data_dir: str
    ) -> BacklogSource:
        """Stream a table's files in place, in batches of bounded size and with no ordering guarantee."""
        return cls(
            _read_file_stream(
                spark, table, data_dir, maxBytesPerTrigger=_batch_bytes(spark)
            )
        )

    def run(self, *writers: DataStreamWriter) -> bool:
        """Process the backlog with one shuffle partition per task slot.

        A batch is a single wave of tasks, so more partitions would only add state files.
        """
        spark = self.rows.sparkSession
        with settings(
            spark, {"spark.sql.shuffle.partitions": str(estimate_task_slots(spark))}
        ):
            _run_queries_concurrently(writers, availableNow=True)
        return True


class ReplaySource(StreamSource):
    """A table replayed in ``arrival_time`` order, for jobs whose watermark relies on that order.

    Stored tables have no ordering guarantee, so a stateless stream first reads all unprocessed files, applies
    the transforms passed to `prepared`, and range-partitions the result into files under `folder`. The job then
    streams those in one run, in batches of bounded size. Progress is tracked by input file, never by timestamp.

    `least_slices` requests a minimum number of batches, and `stop_after` limits the run to the first N batches.
    Jobs with large per-row state can set `batch_share` to use a fraction of the normal batch size.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: Table,
        data_dir: str,
        folder: str,
        least_slices: int = 1,
        stop_after: int | None = None,
        batch_share: float = 1.0,
    ):
        self._root = HadoopPath(spark, f"{folder}/replay")
        self._sorted = self._root / "sorted"
        self._unsorted = _read_file_stream(spark, table, data_dir)
        self._least_slices = least_slices
        self._stop_after = stop_after
        self._batch_bytes = batch_share * _batch_bytes(spark)
        max_batch_bytes = min(
            self._batch_bytes, table.size(spark, data_dir) / least_slices
        )
        self._files_per_batch = max(1, math.ceil(max_batch_bytes / _BYTES_PER_TASK))
        self.rows = self._read_sorted()

    def prepared(self, transform: Callable[[DataFrame], DataFrame]) -> ReplaySource:
        new_source = copy(self)
        new_source._unsorted = transform(self._unsorted)
        new_source.rows = new_source._read_sorted()
        return new_source

    def run(self, *writers: DataStreamWriter) -> bool:
        """Replay the table, draining previously sorted files first so that new files see an up-to-date watermark."""
        backlog = BacklogSource(self.rows)
        existing_dirs = self._sorted.names()
        if existing_dirs:
            backlog.run(*writers)
        if not (existing_dirs and self._stop_after):
            sort_writer = self._unsorted.writeStream.foreachBatch(self._sort)
            BacklogSource(self._unsorted).run(
                sort_writer.option(
                    "checkpointLocation", f"{self._root.path}/checkpoint"
                )
            )
        if self._sorted.names() != existing_dirs:
            backlog.run(*writers)
        return not self._stop_after

    def _read_sorted(self) -> DataFrame:
        reader = self._root.spark.readStream.schema(self._unsorted.schema)
        if self._stop_after:
            file_numbers = ",".join(
                f"{number:05d}"
                for number in range(self._stop_after * self._files_per_batch)
            )
            reader = reader.option("pathGlobFilter", f"part-{{{file_numbers}}}-*")
        return reader.option("maxFilesPerTrigger", self._files_per_batch).parquet(
            f"{self._sorted.path}/*"
        )

    def _sort(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch to a new directory of files range-partitioned by arrival time.

        The file source reads files by modification time, so those times are set in arrival order.
        """
        target_dir = self._sorted / str(batch_id)
        staging_dir = self._root / f"draft-{uuid.uuid4().hex}"
        if target_dir.exists():
            return
        num_files = self._files_per_batch * max(
            self._least_slices, math.ceil(estimate_input_bytes(df) / self._batch_bytes)
        )
        # Range partitioning samples its input first, so cache it to avoid running the transforms twice.
        with cached(df) if num_files > 1 else nullcontext():
            # The other columns break ties, so a bulk load with a single arrival time spreads across many tasks.
            partitioned_df = df.repartitionByRange(
                num_files, "arrival_time", *df.columns
            )
            partitioned_df.write.option("maxRecordsPerFile", 0).parquet(
                staging_dir.path
            )
        staging_dir.date_in_order(
            sorted(staging_dir.names(), key=lambda name: int(name.split("-")[1]))
        )
        self._sorted.make_folder()
        staging_dir.move_to(target_dir)
