"""Kafka message source. Requires Spark's Kafka connector on the cluster's classpath."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tickloom.functions.clock import from_instant
from tickloom.session import estimate_task_slots
from tickloom.sources.streams import LiveSource

# Maximum messages per task slot in a micro-batch, which take a few seconds to decode.
_MESSAGES_PER_TASK = 250_000


def build_kafka_options(brokers: str, topics: Sequence[str]) -> dict[str, str]:
    """Build the Kafka source options. New jobs start at the latest offsets; restarted jobs resume from the checkpoint."""
    if not topics:
        raise ValueError("a subscription needs at least one topic")
    return {
        "kafka.bootstrap.servers": brokers,
        "subscribe": ",".join(sorted(set(topics))),
        "startingOffsets": "latest",
    }


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message log schema."""
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        from_instant("timestamp").alias("arrival_time"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("payload"),
    )


def subscribe(
    spark: SparkSession,
    brokers: str,
    topics: Sequence[str],
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return a stream of messages from the given topics. `options` adds or overrides Kafka source options.

    Offset ranges are split across all cores, so a hot Kafka partition is not read by a single task. The
    backlog after an outage is consumed in batches of bounded size.
    """
    task_slots = estimate_task_slots(spark)
    sizing_options = {
        "minPartitions": task_slots,
        "maxOffsetsPerTrigger": task_slots * _MESSAGES_PER_TASK,
    }
    reader = spark.readStream.format("kafka").options(**sizing_options)
    return kafka_records_to_messages(
        reader.options(
            **{**build_kafka_options(brokers, topics), **(options or {})}
        ).load()
    )


def with_wall_clock_arrival_time(
    messages: DataFrame, poll_seconds: int = 0
) -> DataFrame:
    """Set each message's ``arrival_time`` to the start of the poll interval in which it was received.

    The micro-batch timestamp is stored in the checkpoint, so a retried batch gets the same arrival times.
    """
    interval_start = from_instant("current_timestamp()") - expr(
        f"INTERVAL '{poll_seconds}' SECOND"
    )
    return messages.withColumn("arrival_time", interval_start)


def create_live_source(
    messages: DataFrame, poll_seconds: int = 10, wall_clock: bool = True
) -> LiveSource:
    """Create a live source that uses wall-clock arrival times by default.

    Heartbeats (rows with only an arrival time) advance the watermark while the topics are idle, so
    windows still close on time.

    Event-time jobs disable `wall_clock`. Messages then keep their broker timestamps and no heartbeats
    are added, so job downtime does not make a tick late.
    """
    if not wall_clock:
        return LiveSource(messages, poll_seconds)
    heartbeats = (
        messages.sparkSession.readStream.format("rate")
        .option("numPartitions", 1)
        .load()
        .select()
    )
    stream_df = messages.unionByName(heartbeats, allowMissingColumns=True)
    return LiveSource(
        with_wall_clock_arrival_time(stream_df, poll_seconds), poll_seconds
    )
