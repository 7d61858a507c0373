"""Audits of the message log. Log partitions can be arbitrarily large, so none is sorted in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, least, shiftright, struct, when

from tickloom.functions.clock import floor_minutes
from tickloom.operators.decode import decode
from tickloom.operators.joins import join_lookup
from tickloom.session import checkpoint

_PARTITION_KEYS = ("topic", "partition_id")

# Offsets are stored in bitmaps of one 64-bit word each. Duplicates set the same bit, and adjacent offsets are
# combined map-side, so the first shuffle handles only a small fraction of the log's rows.
_WORD_START = "shiftleft(shiftright(msg_offset, 6), 6) AS word_start"
_OFFSET_BIT = "shiftleft(1L, CAST(msg_offset & 63 AS INT))"

# Offset runs are merged hierarchically: in blocks of 2^18, then 2^36, then across the whole partition.
_BLOCK_BITS = (18, 36)


def _summarize_offset_runs(bitmaps: DataFrame) -> DataFrame:
    """Summarize each run of consecutive offsets in a bitmap, attributing all its redeliveries to the first run."""
    starts, ends = (
        f"filter(sequence(0, 63), bit -> getbit(present & ~{shift}(present, 1), bit) = 1)"
        for shift in ("shiftleft", "shiftrightunsigned")
    )
    runs = bitmaps.selectExpr("*", f"{starts} AS starts", f"{ends} AS ends")
    return runs.selectExpr("*", "posexplode(starts) AS (run, start)").selectExpr(
        *_PARTITION_KEYS,
        "word_start + start AS first_offset",
        "word_start + ends[run] AS last_offset",
        "ends[run] - start + 1 AS message_count",
        "IF(run = 0, deliveries - bit_count(present), 0) AS redelivered",
        "0 AS holes",
        "CAST(NULL AS STRUCT<minus_length BIGINT, hole_start BIGINT>) AS longest",
    )


def _merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the summaries of disjoint offset spans, including the gaps between consecutive spans."""
    gap_start = (
        lag("last_offset").over(Window.partitionBy(*keys).orderBy("first_offset")) + 1
    )
    preceding_gap = when(
        col("hole") > 0, struct((-col("hole")).alias("minus_length"), "hole_start")
    )
    return (
        spans.withColumn("hole_start", gap_start)
        .withColumn("hole", col("first_offset") - col("hole_start"))
        .groupBy(*keys)
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("message_count").alias("message_count"),
            F.sum("redelivered").alias("redelivered"),
            (F.sum("holes") + count(preceding_gap)).alias("holes"),
            F.min(least("longest", preceding_gap)).alias("longest"),
        )
    )


def offset_audit(messages: DataFrame) -> DataFrame:
    """Report the offset range, redelivery count and offset gaps for each log partition."""
    bitmaps = messages.groupBy(*_PARTITION_KEYS, expr(_WORD_START)).agg(
        expr(f"bit_or({_OFFSET_BIT}) AS present"), count("*").alias("deliveries")
    )
    spans = _summarize_offset_runs(bitmaps)
    for bits in _BLOCK_BITS:
        spans = _merge_spans(
            spans.withColumn("block", shiftright("first_offset", bits)),
            ("block", *_PARTITION_KEYS),
        )
    return _merge_spans(spans, _PARTITION_KEYS).selectExpr(
        *_PARTITION_KEYS,
        "first_offset",
        "last_offset",
        "message_count",
        "redelivered",
        "holes",
        "last_offset - first_offset - message_count + 1 AS missing",
        "coalesce(-longest.minus_length, 0) AS longest_hole",
        "longest.hole_start AS longest_hole_start",
    )


def audit_strict_decoding(messages: DataFrame) -> DataFrame:
    """Report where strict decoding would fail in each log partition, with accepted, blocked and invalid counts."""
    bitmaps = checkpoint(
        decode(messages)
        .groupBy(*_PARTITION_KEYS, expr(_WORD_START))
        .agg(
            expr(f"bit_or(IF(fault IS NULL, {_OFFSET_BIT}, 0)) AS valid"),
            expr(f"bit_or(IF(fault IS NULL, 0, {_OFFSET_BIT})) AS invalid"),
            expr("min(msg_offset) FILTER (WHERE fault IS NOT NULL) AS first_invalid"),
        )
    )
    halt_offsets = bitmaps.groupBy(*_PARTITION_KEYS).agg(
        F.min("first_invalid").alias("halt_offset")
    )
    below_halt_mask = """
        CASE WHEN halt_offset <= word_start THEN 0
             WHEN halt_offset <= word_start + 63 THEN ~shiftleft(-1L, CAST(halt_offset - word_start AS INT))
             ELSE -1 END"""
    return (
        join_lookup(bitmaps, halt_offsets, _PARTITION_KEYS, spread_by="word_start")
        .withColumn("below_halt", expr(below_halt_mask))
        .groupBy(*_PARTITION_KEYS, "halt_offset")
        .agg(
            expr("sum(bit_count(valid & below_halt)) AS accepted"),
            expr("sum(bit_count(valid & ~below_halt)) AS blocked"),
            expr("sum(bit_count(invalid)) AS invalid"),
        )
    )


def batch_load(messages: DataFrame, batch_minutes: int = 5) -> DataFrame:
    """Report the delivery count, payload bytes and busiest log partition for each batch interval."""
    partition_load = (
        messages.withColumn("batch_start", floor_minutes("arrival_time", batch_minutes))
        .groupBy("batch_start", *_PARTITION_KEYS)
        .agg(
            count("*").alias("deliveries"),
            expr("coalesce(sum(octet_length(payload)), 0) AS payload_bytes"),
        )
    )
    busiest = F.min(struct(-col("deliveries"), *_PARTITION_KEYS))
    return partition_load.groupBy("batch_start").agg(
        F.sum("deliveries").alias("deliveries"),
        F.sum("payload_bytes").alias("payload_bytes"),
        count("*").alias("active_partitions"),
        busiest["topic"].alias("busiest_topic"),
        busiest["partition_id"].alias("busiest_partition"),
        (F.max("deliveries") / F.sum("deliveries")).alias("busiest_share"),
    )
