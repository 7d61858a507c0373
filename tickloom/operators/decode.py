"""Decode raw payloads into typed ticks and encode ticks back into payloads."""

from __future__ import annotations

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    expr,
    format_string,
    from_json,
    spark_partition_id,
    struct,
    when,
)

from tickloom.functions import wire
from tickloom.operators.ticks import PRICE_FIELDS, deduplicate_ticks, priced

# Columns that uniquely identify a message in the log.
POSITION_COLUMNS = ("topic", "partition_id", "msg_offset")

POSITION_SCHEMA = (
    "topic STRING, partition_id BIGINT, msg_offset BIGINT, arrival_time TIMESTAMP_NTZ"
)
QUARANTINE_SCHEMA = f"{POSITION_SCHEMA}, reason STRING, payload STRING"
TICK_SCHEMA = "symbol STRING, tick_count INT, event_time TIMESTAMP_NTZ, " + ", ".join(
    f"{field} DOUBLE" for field in PRICE_FIELDS
)


class DecodingMode(StrEnum):
    """How to handle a payload that violates the wire format.

    Standard mode records the error in ``fault``. Lenient mode first coerces quoted numbers to numbers.
    Strict mode fails the job and reports the message's position.
    """

    STANDARD = "standard"
    LENIENT = "lenient"
    STRICT = "strict"


def is_heartbeat() -> Column:
    """Return whether a row is a synthetic heartbeat, emitted by a live source only to advance time."""
    return col("topic").isNull()


def filter_topics(messages: DataFrame, topics: Sequence[str] | None) -> DataFrame:
    """Filter messages to `topics`, or keep all if None. Repeating a topic does not duplicate its messages."""
    return (
        messages if topics is None else messages.filter(col("topic").isin(list(topics)))
    )


def _as_nondeterministic(value: Column) -> Column:
    """Mark an expression as nondeterministic so the optimizer does not inline it into each downstream filter."""
    return when(spark_partition_id() >= 0, value)


def decode(
    messages: DataFrame, mode: DecodingMode = DecodingMode.STANDARD
) -> DataFrame:
    """Parse ``payload`` into tick columns and add ``fault``, the validation error or null if valid.

    Missing numbers default to 0 and a missing count to 1. Volume is an absolute value, and ``event_time`` is
    null unless the timestamp is valid. Supports batch and streaming DataFrames. Filter the messages first,
    because decoding blocks predicate pushdown.
    """
    mode = DecodingMode(mode)
    payload = col("payload")
    text = col("wire_text")
    parsed = col("wire_parsed")
    unwrapped = wire.extract_json_object(payload)
    prices = (
        wire.with_default(column, f"wire_tick.priceData.{key}")
        for key, column in wire.PRICE_COLUMNS.items()
    )
    decoded = (
        messages.withColumn(
            "wire_text",
            (
                wire.unquote_numbers(unwrapped)
                if mode is DecodingMode.LENIENT
                else unwrapped
            ),
        )
        .withColumn("wire_parsed", _as_nondeterministic(wire.parse(text)))
        .withColumn("wire_tick", wire.parsed_tick(parsed))
        .select(
            *messages.columns,
            _as_nondeterministic(wire.fault(text, parsed)).alias("fault"),
            wire.pair_label(payload).alias("pair_label"),
            "wire_tick.symbol",
            expr("coalesce(wire_tick.count, 1) AS tick_count"),
            wire.event_time(col("wire_tick.timestamp")).alias("event_time"),
            *map(expr, prices),
        )
    )
    if mode is not DecodingMode.STRICT:
        return decoded
    error_message = format_string(
        "%s payload at topic %s, partition %d, offset %d", "fault", *POSITION_COLUMNS
    )
    return decoded.filter(
        assert_true(col("fault").isNull() | is_heartbeat(), error_message).isNull()
    )


def decode_valid_ticks(
    messages: DataFrame, mode: DecodingMode = DecodingMode.STANDARD
) -> DataFrame:
    """Decode messages and keep those with a valid payload."""
    return decode(messages, mode).filter("fault IS NULL").drop("fault")


def audit_pair_payloads(messages: DataFrame) -> DataFrame:
    """Decode valid ``(LABEL,{...})`` payloads and flag whether the label matches the symbol ('null' if missing)."""
    pairs = decode_valid_ticks(messages.filter(col("payload").startswith("(")))
    return pairs.withColumn(
        "label_matches", expr("pair_label = coalesce(symbol, 'null')")
    )


def recover_malformed_ticks(messages: DataFrame) -> DataFrame:
    """Decode the distinct messages that only lenient mode accepts, from a log or a quarantine table."""
    raw_messages = messages.select(*POSITION_COLUMNS, "arrival_time", "payload")
    rejected = decode(
        raw_messages.filter(wire.has_quoted_number(col("payload"))).distinct()
    ).filter("fault IS NOT NULL")
    return decode_valid_ticks(
        rejected.select(*raw_messages.columns), DecodingMode.LENIENT
    )


def rejection_reason() -> Column:
    """Return why a decoded row is invalid for event-time processing (``fault`` or 'bad_time'), or null if valid."""
    return coalesce("fault", when(col("event_time").isNull(), "bad_time"))


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the distinct rejected messages with their rejection reason and raw payload."""
    reasons = decode(messages).select(
        *POSITION_COLUMNS, "arrival_time", rejection_reason().alias("reason"), "payload"
    )
    return reasons.filter("reason IS NOT NULL").distinct()


def with_rejected_record(
    decoded: DataFrame, fields: Sequence[str], reason: Column
) -> DataFrame:
    """Select the symbol and `fields` for valid rows, and a ``rejected`` quarantine record for invalid rows.

    With ``rejected`` as an additional grouping key, one aggregation produces both the sums and the
    quarantine records, so each message is fetched and parsed once.
    """
    rejected = when(
        reason.isNotNull(),
        struct(*POSITION_COLUMNS, "arrival_time", reason.alias("reason"), "payload"),
    )
    valid_columns = (
        when(reason.isNull(), col(name)).alias(name) for name in ("symbol", *fields)
    )
    return decoded.select(
        "arrival_time", "event_time", rejected.alias("rejected"), *valid_columns
    )


def encode(ticks: DataFrame) -> DataFrame:
    """Deduplicate archived ticks that have price data and serialize them to ``json_text`` for republishing."""
    deduplicated = deduplicate_ticks(
        priced(ticks), "symbol", "tick_count", "event_time", *PRICE_FIELDS
    )
    return deduplicated.select("tick_id", wire.to_json_text().alias("json_text"))


def with_round_trip_columns(encoded: DataFrame) -> DataFrame:
    """Add each encoded tick's ``(LABEL,{...})`` text and its main fields as a consumer would parse them."""
    consumer_schema = "symbol STRING, count INT, timestamp STRING, priceData STRUCT<close DOUBLE, volume DOUBLE>"
    return encoded.withColumn(
        "tick", _as_nondeterministic(from_json("json_text", consumer_schema))
    ).select(
        *encoded.columns,
        wire.to_pair_text(col("tick.symbol"), col("json_text")).alias("pair_text"),
        "tick.symbol",
        col("tick.count").alias("tick_count"),
        col("tick.timestamp").alias("wire_timestamp"),
        col("tick.priceData.close").alias("close_price"),
        "tick.priceData.volume",
    )
