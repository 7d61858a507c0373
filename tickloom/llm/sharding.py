"""Uniformly shuffle rows into shards of exact sizes using a random communication matrix (Gustedt, SPAA 2003).

Each input partition is permuted and split into one contiguous range per destination. The rows are then exchanged,
and each destination is permuted again. Drawing the range lengths from the multivariate hypergeometric
distribution makes every row order equally likely without a global sort.

Each destination is a bounded-size part of a shard, so a shard does not have to fit in one task. The full matrix
is never materialized: each task derives the row it needs from the seed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from tickloom.kernels import register_pickle_by_value
from tickloom.session import materialize

register_pickle_by_value(__name__)

# Number of low bits that monotonically_increasing_id uses for the row position. The high bits hold the partition id.
_POSITION_BITS = 33


def draw_without_replacement(
    rng: np.random.Generator, group_sizes: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample `sample_size` items uniformly without replacement and return the count drawn from each group.

    NumPy's hypergeometric sampler is limited to a billion items. Instead, select each item with equal probability,
    then remove the surplus or draw the shortfall in the same way. Every step treats all items equally, so the
    result is exactly hypergeometric.
    """
    counts = np.zeros_like(group_sizes)
    while shortfall := sample_size - int(counts.sum()):
        pool = group_sizes - counts if shortfall > 0 else counts
        counts += np.sign(shortfall) * rng.binomial(pool, abs(shortfall) / pool.sum())
    return counts


def _split_evenly(totals: np.ndarray, num_parts: int) -> np.ndarray:
    """Split each total into `num_parts` integers that differ by at most one, largest first."""
    return (totals[..., None] + np.arange(num_parts)[::-1]) // num_parts


@dataclass(frozen=True)
class CommunicationMatrix:
    """Row counts for each sender-receiver pair, given the totals per sender and per receiver."""

    sent: np.ndarray
    received: np.ndarray
    seed: int

    def row(self, sender: int) -> np.ndarray:
        """Compute a sender's row by bisecting the senders. Each split is seeded by its range, so all tasks agree."""
        start = 0
        end = len(self.sent)
        received = self.received
        while end - start > 1:
            mid = (start + end) // 2
            rng = np.random.default_rng([self.seed, start, end])
            left_counts = draw_without_replacement(
                rng, received, int(self.sent[start:mid].sum())
            )
            start, end, received = (
                (start, mid, left_counts)
                if sender < mid
                else (mid, end, received - left_counts)
            )
        return received


def _destination(
    row_id: Column, matrix: CommunicationMatrix, part_sizes: np.ndarray
) -> Column:
    """Return each row's part index, numbered across all shards, and that part's first slot within its shard."""
    first_slots = np.cumsum(part_sizes, axis=1) - part_sizes

    def assign_parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        current_sender, range_ends = None, None
        for batch in batches:
            senders, positions = np.divmod(batch.to_numpy(), 2**_POSITION_BITS)
            parts = np.empty(len(senders), np.int32)
            for sender in np.unique(senders):
                if sender != current_sender:
                    current_sender = sender
                    range_ends = np.cumsum(matrix.row(sender))
                sender_mask = senders == sender
                parts[sender_mask] = np.searchsorted(
                    range_ends, positions[sender_mask], side="right"
                )
            yield pa.StructArray.from_arrays(
                [parts, first_slots.ravel()[parts]], ["part", "first_slot"]
            )

    return arrow_udf(assign_parts, "STRUCT<part INT, first_slot BIGINT>")(row_id)


def shuffle_into_shards(
    df: DataFrame, num_shards: int, seed: int = 0, rows_per_part: int = 10**6
) -> DataFrame:
    """Shuffle rows into shards, adding ``shard`` and ``slot``, a contiguous zero-based position within the shard.

    Shard sizes differ by at most one row, largest first. With fewer rows than shards, the trailing shards are empty.
    Empty input produces empty output. Assignment ignores row content, so nulls, long texts and duplicates get no
    special handling, and no value can cause skew. The result is deterministic for the same seed, input partitioning
    and row order. Each task receives one part, which has at most `rows_per_part` rows and is no larger than the
    average input partition. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if num_shards < 1 or seed < 0:
        raise ValueError("need at least one shard, and a seed that is not negative")

    def random_sort_key(stage: str) -> Column:
        return xxhash64(lit(f"{stage}-{seed}"), "place")

    row_id = monotonically_increasing_id()
    permuted = df.select(
        struct("*").alias("row"), row_id.alias("place")
    ).sortWithinPartitions(random_sort_key("send"))
    # Materialize so that the counts and the exchange see the same partitions, even if executors are added or lost.
    indexed = materialize(
        permuted.withColumn("place", monotonically_increasing_id()), "permuted"
    )
    partition_sizes = dict(
        indexed.groupBy(shiftright("place", _POSITION_BITS)).count().collect()
    )
    sent_counts = np.array(
        [
            partition_sizes.get(sender, 0)
            for sender in range(max(partition_sizes, default=0) + 1)
        ]
    )
    shard_sizes = _split_evenly(np.array(sent_counts.sum()), num_shards)
    parts_per_shard = max(
        1,
        math.ceil(shard_sizes[0] / rows_per_part),
        math.ceil(len(partition_sizes) / num_shards),
    )
    part_sizes = _split_evenly(shard_sizes, parts_per_shard)
    destination = _destination(
        col("place"),
        CommunicationMatrix(sent_counts, part_sizes.ravel(), seed),
        part_sizes,
    )
    routed = indexed.withColumns(
        {name: destination[name] for name in ("part", "first_slot")}
    )
    routed = routed.repartitionById(part_sizes.size, "part")
    part_window = Window.partitionBy("part").orderBy(
        random_sort_key("receive"), "place"
    )
    slot = col("first_slot") + row_number().over(part_window) - 1
    data_columns = (
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    )
    return routed.select(
        *data_columns,
        expr(f"int(part DIV {parts_per_shard}) AS shard"),
        slot.alias("slot"),
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by ``shard``, with each file sorted by ``slot``."""
    df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
