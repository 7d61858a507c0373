"""Running aggregates over groups of any size.

A window function processes each group in a single task. This module splits a group into consecutive
blocks, computes their starting offsets from one summary row per block, then processes them in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import IntEnum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import asc_nulls_last, col, lit, spark_partition_id

from tickloom.session import checkpoint, estimate_input_bytes

# Up to this input size, every derived group is small enough for one task to sort.
SPLIT_THRESHOLD_CONF_KEY = "spark.tickloom.splitGroupsAboveBytes"
_DEFAULT_SPLIT_THRESHOLD_BYTES = 2 * 1024**3


class FrameEnd(IntEnum):
    """The upper bound of a running aggregate's window frame, relative to the current row."""

    PREVIOUS_ROW = -1
    THIS_ROW = Window.currentRow
    WHOLE_GROUP = Window.unboundedFollowing

    def frame(self, window_spec: WindowSpec) -> WindowSpec:
        return window_spec.rowsBetween(Window.unboundedPreceding, self.value)


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate of `value`, starting at the first row of each group.

    The aggregate function must be able to merge its own partial results, as ``F.sum`` and ``F.max`` can.
    """

    aggregate: Callable[[Column | str], Column]
    value: Column
    reach: FrameEnd = FrameEnd.THIS_ROW


def _compute_block_offsets(
    df: DataFrame, keys: Sequence[str], aggs: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Return one offset row per block, aggregating the preceding blocks (or all blocks for ``WHOLE_GROUP``)."""
    by_block = Window.partitionBy(*keys).orderBy("block")

    def compute_offset(name: str, agg: RunningAggregate) -> Column:
        frame_end = (
            FrameEnd.WHOLE_GROUP
            if agg.reach is FrameEnd.WHOLE_GROUP
            else FrameEnd.PREVIOUS_ROW
        )
        return agg.aggregate(name).over(frame_end.frame(by_block))

    block_totals = df.groupBy(*keys, "block").agg(
        *(agg.aggregate(name).alias(name) for name, agg in aggs.items())
    )
    return block_totals.withColumns(
        {name: compute_offset(name, agg) for name, agg in aggs.items()}
        | {"opening": lit(True)}
    )


def with_running_aggregates_by_block(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate, partitioned by `keys` and sorted by `order_by`.

    `block` must be non-decreasing in that order. `df` is read twice, so checkpoint it first if it is expensive.
    """
    df = df.withColumns(
        {"block": block} | {name: agg.value for name, agg in aggs.items()}
    )
    within_block = Window.partitionBy("block", *keys).orderBy(
        asc_nulls_last("opening"), *order_by
    )
    # Offset rows already hold the final whole-group aggregates, so the block's rows must not contribute again.
    whole_group_cols = [
        name for name, agg in aggs.items() if agg.reach is FrameEnd.WHOLE_GROUP
    ]
    return (
        df.drop(*whole_group_cols)
        .unionByName(_compute_block_offsets(df, keys, aggs), allowMissingColumns=True)
        .withColumns(
            {
                name: agg.aggregate(name).over(agg.reach.frame(within_block))
                for name, agg in aggs.items()
            }
        )
        .filter("opening IS NULL")
        .drop("block", "opening")
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggs: RunningAggregate,
) -> DataFrame:
    """Like `with_running_aggregates_by_block`, for a sort order without natural blocks, such as a ranking.

    Input known to be within the split threshold uses a plain window. Other input is range-partitioned into blocks.
    """
    threshold_bytes = int(
        df.sparkSession.conf.get(
            SPLIT_THRESHOLD_CONF_KEY, str(_DEFAULT_SPLIT_THRESHOLD_BYTES)
        )
    )
    if estimate_input_bytes(df) <= threshold_bytes:
        window_spec = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumns(
            {
                name: agg.aggregate(agg.value).over(agg.reach.frame(window_spec))
                for name, agg in aggs.items()
            }
        )
    # Range boundaries are sampled, so checkpoint to ensure both reads see the same partitions.
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "block", spark_partition_id()
        )
    )
    return with_running_aggregates_by_block(
        partitioned, keys, col("block"), order_by, **aggs
    )
