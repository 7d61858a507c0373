"""Shared helpers for the two vector searches: input filtering, bounded-size blocks and result merging.

Candidates and queries are both partitioned into blocks, and each query block is searched against each candidate
block within a single task. Neither side is broadcast, so both can be arbitrarily large. Blocks are hash-partitioned
by id, which spreads identical vectors across blocks and co-locates duplicate ids without an extra shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from tickloom.kernels import register_pickle_by_value
from tickloom.session import estimate_task_slots

register_pickle_by_value(__name__)

# Minimum and maximum target number of queries per block.
_QUERY_BLOCK_SIZES = (2048, 32768)


def select_finite_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select (id, vector) from the rows with a non-null id and only finite vector components."""
    vectors = df.select(
        col(id_column).cast("bigint").alias("id"), col(vector_column).alias("vector")
    )
    return vectors.filter(
        "id IS NOT NULL AND forall(vector, x -> abs(CAST(x AS DOUBLE)) < double('inf'))"
    )


@dataclass(frozen=True)
class Blocks:
    """Vectors packed into one row per block, with a ``block`` index less than `count`."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, vectors: DataFrame, num_blocks: int) -> Blocks:
        """Hash-partition (id, vector) rows into blocks with ``ids`` and ``vectors`` arrays sorted by id.

        Rows are deduplicated by id, keeping the lexicographically smallest vector.
        """
        num_blocks = max(1, num_blocks)
        members = sort_array(collect_list(struct("id", "vector"))).alias("members")
        packed = vectors.groupBy(pmod(xxhash64("id"), num_blocks).alias("block")).agg(
            members
        )
        deduped = packed.selectExpr(
            "block",
            "filter(members, (own, i) -> i = 0 OR own.id <> members[i - 1].id) AS firsts",
        )
        return cls(
            deduped.selectExpr("block", "firsts.id AS ids", "firsts.vector AS vectors"),
            num_blocks,
        )


def cell(block: pa.Table, column_name: str) -> np.ndarray:
    """Return a numeric array column of a single-row block as a NumPy array."""
    return block[column_name][0].values.to_numpy()


def as_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Convert vectors to a zero-padded matrix with one row per vector.

    If `width` is given, components beyond it are truncated, since they would only be multiplied by zeros.
    """
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros(
        (len(lengths), max(lengths.max(initial=1), width or 0)), values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def matrices(candidates: pa.Table, queries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Convert a candidate block and a query block to matrices of equal width."""
    candidate_matrix = as_matrix(candidates["vectors"][0].values)
    return candidate_matrix, as_matrix(
        queries["vectors"][0].values, candidate_matrix.shape[1]
    )


def search_blocks(
    candidates: Blocks,
    query_df: DataFrame,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
    k: int,
) -> DataFrame:
    """Run `search` on every block pair and return each query's overall top k as (query_id, rank, vec_id, score)."""
    slots = estimate_task_slots(query_df.sparkSession)
    num_queries = query_df.count()
    # Candidates are replicated for each query block, so use the largest blocks that still keep every core busy.
    block_size = np.clip(
        math.ceil(num_queries * candidates.count / slots), *_QUERY_BLOCK_SIZES
    )
    queries = Blocks.of(query_df, math.ceil(num_queries / block_size))
    num_tasks = min(candidates.count * queries.count, 64 * slots)

    def group_by_tile(
        blocks: Blocks, other_blocks: Blocks, tile_expr: str
    ) -> GroupedData:
        """Replicate blocks into tiles (block pairs) and assign the tiles to tasks round-robin.

        Hash partitioning would leave some tasks idle and give others several tiles.
        """
        replicated = blocks.rows.selectExpr(
            "*", f"explode(sequence(0L, {other_blocks.count - 1}L)) AS other"
        )
        tiles = replicated.selectExpr(
            "*", f"{tile_expr} AS tile", f"int(({tile_expr}) % {num_tasks}) AS task"
        )
        return tiles.repartitionById(num_tasks, "task").groupBy("task", "tile")

    def search_tile(candidate_block: pa.Table, query_block: pa.Table) -> pa.Table:
        return (
            search(candidate_block, query_block)
            if len(candidate_block) and len(query_block)
            else pa.table({})
        )

    candidate_tiles = group_by_tile(
        candidates, queries, f"block * {queries.count} + other"
    )
    query_tiles = group_by_tile(queries, candidates, f"other * {queries.count} + block")
    hits = candidate_tiles.cogroup(query_tiles).applyInArrow(
        search_tile, f"query_id BIGINT, vec_id BIGINT, score {score_type}"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
