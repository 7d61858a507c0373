"""Source tables and their declared schemas. All timestamps are timezone-naive UTC."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickloom.files import HadoopPath
from tickloom.session import estimate_task_slots

# One core parses this many bytes of a stored log in about 250 ms.
_PAYLOAD_BYTES_PER_TASK = 384 * 1024


@dataclass(frozen=True)
class Table:
    """A Parquet file or directory named ``NAME.parquet`` in a data directory."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def size(self, spark: SparkSession, data_dir: str) -> int:
        return HadoopPath(spark, self.path(data_dir)).size()

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def spread(self, df: DataFrame, data_dir: str) -> DataFrame:
        """Repartition the table's batch or streaming DataFrame to suit its workload. No-op by default."""
        return df


class PayloadTable(Table):
    """A table of text payloads that are much more expensive to parse than to read."""

    def spread(self, df: DataFrame, data_dir: str) -> DataFrame:
        """Repartition only if the table is too small for Spark to split, to avoid parsing it on a single core."""
        task_slots = estimate_task_slots(df.sparkSession)
        num_tasks = self.size(df.sparkSession, data_dir) // _PAYLOAD_BYTES_PER_TASK
        return (
            df.repartition(min(num_tasks, task_slots))
            if 1 < num_tasks <= 5 * task_slots
            else df
        )

    def read_for_decoding(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.spread(self.read(spark, data_dir), data_dir)


TICK_CONTENT_SCHEMA = (
    "feed_id BIGINT, symbol STRING, tick_count INT, event_time TIMESTAMP_NTZ, "
    "price_data STRUCT<total DOUBLE, close_price DOUBLE, high_price DOUBLE, low_price DOUBLE, "
    "open_price DOUBLE, volume DOUBLE>"
)

# The typed tick archive. Rows with the same tick_id are exact duplicates.
TICKS = Table(
    "ticks", f"tick_id BIGINT, arrival_time TIMESTAMP_NTZ, {TICK_CONTENT_SCHEMA}"
)

# The Kafka message log. Rows with the same topic, partition and offset are exact duplicates.
MESSAGES = PayloadTable(
    "tick_messages",
    "topic STRING, partition_id BIGINT, msg_offset BIGINT, arrival_time TIMESTAMP_NTZ, "
    "msg_key STRING, payload STRING",
)

# Corrections to the archive; each updates, inserts or deletes a whole tick.
REVISIONS = Table(
    "tick_revisions",
    f"revision_id BIGINT, tick_id BIGINT, revised_at TIMESTAMP_NTZ, withdrawn BOOLEAN, {TICK_CONTENT_SCHEMA}",
)

# Uploaded text files with one payload per line.
UPLOADS = Table(
    "tick_files",
    "file_id BIGINT, file_name STRING, landed_at TIMESTAMP_NTZ, file_text STRING",
)

# The symbols on each user's watchlist.
WATCHLISTS = Table("watchlists", "watchlist_id BIGINT, symbols ARRAY<STRING>")

# The command-line arguments of each job launch.
LAUNCHES = Table("job_launches", "launch_id BIGINT, launch_args ARRAY<STRING>")
