"""Exactly-once ingestion of streamed messages and bars into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, to_date

from tickloom.functions import exact
from tickloom.functions.clock import time_literal
from tickloom.operators.decode import (
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    QUARANTINE_SCHEMA,
    TICK_SCHEMA,
    decode,
    rejection_reason,
)
from tickloom.operators.ticks import LATE_AFTER_MINUTES
from tickloom.session import cached
from tickloom.sinks.batches import AppendTable, write_batch
from tickloom.sinks.merged import time_partition_id
from tickloom.sources.streams import StreamSource
from tickloom.streaming.admission import TickFilter, WatermarkSpec
from tickloom.streaming.state import foreach_batch_writer, keep_first_arrivals


class LandingZone:
    """A typed tick table partitioned by event date, and a quarantine table for invalid messages.

    The stream has no watermark, since one would drop messages that arrive too far out of order. Instead, a
    ledger partitioned by arrival hour records the ingested log positions. Duplicates of a message share
    its arrival time, so each batch is deduplicated against only the ledger partitions it overlaps.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        schema = f"{POSITION_SCHEMA}, {TICK_SCHEMA}, event_date DATE"
        self.ticks = AppendTable(
            spark, f"{folder}/ticks", schema, divided_by="event_date"
        )
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)
        self.ledger = AppendTable(
            spark,
            f"{folder}/ledger",
            f"{POSITION_SCHEMA}, hour BIGINT",
            divided_by="hour",
        )

    def ingest(self, source: StreamSource) -> None:
        """Ingest each message exactly once, even if it is redelivered or arrives out of order."""
        decoded_df = decode(source.rows).withColumns(
            {"reason": rejection_reason(), "event_date": to_date("event_time")}
        )
        decoded_df = decoded_df.select(
            *self.ticks.schema.names,
            "reason",
            expr("IF(reason IS NULL, NULL, payload) AS payload"),
            time_partition_id("arrival_time").alias("hour"),
        )
        source.run(foreach_batch_writer(decoded_df, self._land, self.folder))

    def _land(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as incoming_df:
            min_arrival_by_hour = dict(
                incoming_df.groupBy("hour").agg(F.min("arrival_time")).collect()
            )
            if not min_arrival_by_hour:
                return
            ingested_df = self.ledger.read_divisions(
                min_arrival_by_hour.keys(), before=batch_id
            )
            ingested_df = ingested_df.filter(
                col("arrival_time") >= time_literal(min(min_arrival_by_hour.values()))
            )
            new_df = incoming_df.join(ingested_df, list(POSITION_COLUMNS), "left_anti")
            is_valid = col("reason").isNull()
            write_batch(
                batch_id,
                {
                    self.ticks: new_df.filter(is_valid),
                    self.quarantine: new_df.filter(~is_valid),
                    self.ledger: new_df,
                },
            )

    def reconciliation(self) -> DataFrame:
        """Summarize ingested messages by topic, outcome and event date. The counts sum to the log's message count."""
        stored_df = (
            self.ticks.read()
            .groupBy("topic", lit("stored").alias("outcome"), "event_date")
            .agg(
                count("*").alias("message_count"),
                count_distinct("symbol").alias("symbol_count"),
                exact.total("volume").to_double().alias("volume"),
            )
        )
        outcome = expr("IF(reason = 'bad_time', 'no_time', 'invalid') AS outcome")
        rejected_df = (
            self.quarantine.read()
            .groupBy("topic", outcome)
            .agg(count("*").alias("message_count"))
        )
        return stored_df.unionByName(rejected_df, allowMissingColumns=True)


def deduplicate_bars(
    source: StreamSource, folder: str, wait_minutes: int = LATE_AFTER_MINUTES
) -> DataFrame:
    """Append each feed's bar once, on first arrival, dropping later duplicates and revisions.

    Late ticks go to ``FOLDER/set_aside``, so a bar is evicted from state once any further revision would be late.
    """
    bars_table = AppendTable(
        source.rows.sparkSession,
        f"{folder}/bars",
        "tick_id BIGINT, feed_id BIGINT, symbol STRING, event_time TIMESTAMP_NTZ, arrival_time TIMESTAMP_NTZ, "
        "close_price DOUBLE, volume DOUBLE",
    )
    key_cols = ("event_time", "feed_id", "symbol")
    # Add a minute: Spark drops timestamps equal to the watermark, but a tick delayed by exactly `wait_minutes` is valid.
    watermark_spec = WatermarkSpec(
        "event_time", wait_minutes + 1, deadline=col("clock")
    )
    tick_stream = TickFilter(["feed_id", "close_price", "volume"], wait_minutes).admit(
        source, watermark_spec, folder
    )
    deduplicated_df = keep_first_arrivals(
        tick_stream.rows.select(
            "clock", *key_cols, "arrival_time", "tick_id", "close_price", "volume"
        ),
        key_cols,
    )
    tick_stream.run(
        foreach_batch_writer(deduplicated_df, bars_table.write, folder, "update")
    )
    return bars_table.read()
